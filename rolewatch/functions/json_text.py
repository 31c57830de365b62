"""Parse external JSON that may be truncated or may not match the expected schema."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL = uuid.uuid4().hex
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_STRING_MAP_SCHEMA = "MAP<STRING, STRING>"


def parse_json(text: Column | str, schema: DataType | str) -> Column:
    """Parse ``text``. Type mismatches become null, except that string fields accept any value as JSON text."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def json_field_types(text: Column, field_names: Sequence[str]) -> dict[str, Column]:
    """Return each named field's actual type, such as ``STRING`` or ``ARRAY<BIGINT>``; ``VOID`` if null or missing."""
    values = parse_json(text, ", ".join(f"{name} VARIANT" for name in field_names))
    return {
        name: F.coalesce(F.schema_of_variant(values[name]), F.lit("VOID"))
        for name in field_names
    }


def json_string(text: Column) -> Column:
    """Quote and escape ``text`` as a JSON string."""
    return F.regexp_replace(F.to_json(F.array(text)), r"^\[|\]\z", "")


def _is_single_json_value(text: Column, prefix_pattern: str) -> Column:
    # The parser returns partial results for malformed JSON and ignores trailing content. Wrap the text in an array
    # followed by a random sentinel, which is the second element only if the text is exactly one valid value.
    elements = parse_json(
        F.concat(F.lit("["), text, F.lit(f',"{_SENTINEL}"]')), "ARRAY<STRING>"
    )
    return (text.rlike(prefix_pattern) & (F.get(elements, 1) == _SENTINEL)).eqNullSafe(
        True
    )


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one complete JSON object. Never returns null."""
    return _is_single_json_value(text, r"^\s*\{")


def is_json_array(text: Column) -> Column:
    """Check whether ``text`` is exactly one complete JSON array. Never returns null."""
    return _is_single_json_value(text, r"^\s*\[")


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator so predicate pushdown doesn't re-evaluate it in each downstream filter."""
    return F.explode(F.array(value))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _parse_member(entry: Column, blanked: Column) -> Column:
    kind = (
        F.when(blanked == "", "string")
        .when(blanked.isin("true", "false"), "boolean")
        .when(blanked.startswith("{") | blanked.startswith("["), "json")
        .when(blanked.try_cast("bigint").isNotNull(), "bigint")
        .when(blanked.isNotNull(), "double")
    )
    # The parser returns numbers that overflow a double as "Infinity", including the quotes.
    text = F.when(blanked.startswith('"'), F.btrim(entry.value, F.lit('"'))).otherwise(
        entry.value
    )
    return F.struct(entry.key.alias("field"), kind.alias("kind"), text.alias("text"))


def _deduplicate_members(members: Column) -> Column:
    def is_last_occurrence(member: Column, index: Column) -> Column:
        return (
            F.array_position(F.reverse(members.field), member.field)
            == F.size(members) - index
        )

    has_duplicates = F.size(F.array_distinct(members.field)) < F.size(members)
    return F.when(has_duplicates, F.filter(members, is_last_occurrence)).otherwise(
        members
    )


def json_members(text: Column, without: Sequence[str] = ()) -> Column:
    """Parse an object's members into ``field``, ``kind`` and ``text`` structs. Duplicate keys keep the last value.

    ``kind`` is ``string``, ``boolean``, ``bigint`` for an in-range number with no fraction or exponent, ``double``
    for any other number, ``json`` for an object or array, or null. For strings, ``text`` is the unquoted value.
    """

    def is_included(name: Column) -> Column:
        return ~name.isin(list(without))

    def parse_entries(entries: Column) -> Column:
        # The parser returns the same value for 7 and "7". Emptying all strings first makes them distinguishable.
        blanked = F.map_values(
            parse_json(
                F.regexp_replace(text, _JSON_STRING_PATTERN, '""'), _STRING_MAP_SCHEMA
            )
        )
        members = F.filter(
            F.zip_with(entries, blanked, _parse_member),
            lambda member: is_included(member.field),
        )
        return F.when(
            F.exists(entries.key, is_included),
            _bind_once(members, _deduplicate_members),
        ).otherwise(F.array())

    return _bind_once(
        F.map_entries(parse_json(text, _STRING_MAP_SCHEMA)), parse_entries
    )
