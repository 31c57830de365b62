"""Payload field profiling to detect schema drift in each source.

Payloads vary far more in their values than in their structure. Each payload is therefore reduced to a skeleton (JSON
with placeholder values) at scan time. Identical skeletons are counted, and only distinct ones are parsed and traversed.
"""

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolewatch.functions.times import hours_interval, to_utc_ntz
from rolewatch.operators.keyed import join_skewed
from rolewatch.operators.roles import ACTIVE_HOURS
from rolewatch.session import stored

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
}

# \G anchors each match to the end of the last, so none starts inside a string and matching stops at a malformed string.
_STRING = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_UP_TO_TEXT_VALUE = rf'\G(?<kept>(?:[^"]++|{_STRING}(?=\s*+:))*+){_STRING}'
_UP_TO_DIGITS = rf'\G(?<kept>(?:[^"1-9]++|{_STRING})*+)\d++'


def json_skeleton(text: Column) -> Column:
    """Empty the string values and collapse digit runs in ``text``. The result is valid JSON iff ``text`` is."""
    return F.regexp_replace(
        F.regexp_replace(text, _UP_TO_TEXT_VALUE, '${kept}""'),
        _UP_TO_DIGITS,
        "${kept}1",
    )


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _walk_json(document: object) -> Iterator[tuple[str, str]]:
    unvisited = [("$", document)]
    while unvisited:
        path, value = unvisited.pop()
        # An escape sequence in a key can produce an unpaired surrogate, which a string column cannot store.
        yield path.encode(errors="replace").decode(), _JSON_TYPES[type(value)]
        if isinstance(value, dict):
            unvisited += ((f"{path}.{key}", child) for key, child in value.items())
        elif isinstance(value, list):
            unvisited += ((f"{path}[]", element) for element in value)


def extract_typed_paths(text: str | None) -> set[tuple[str, str]]:
    """Return the path and JSON type of every value in ``text``. Duplicate keys resolve to the last value."""
    try:
        return set(_walk_json(json.loads(text, parse_constant=_reject_json_constant)))
    except (TypeError, ValueError, RecursionError):
        return {("$", "unreadable")}


def _extract_fields(skeletons: pd.Series) -> pd.Series:
    return pd.Series(
        [
            [
                {"path": path, "json_type": json_type}
                for path, json_type in extract_typed_paths(text)
            ]
            for text in skeletons
        ]
    )


def profile_payload_fields(
    raw_log: DataFrame, lookback_hours: int = ACTIVE_HOURS
) -> DataFrame:
    """Return one row per ``source``, ``path`` and ``json_type`` in the ``raw_log`` payloads, including nested fields.

    Paths start with ``$`` and append ``.name`` for an object member and ``[]`` for an array element. Payloads that are
    null, malformed or nested beyond the recursion limit are reported as ``$`` with type ``unreadable``. ``n_rows``,
    ``share`` (of the source's rows), ``first_seen`` and ``last_seen`` describe the rows containing the field.
    ``is_current`` is true if the field was seen within ``lookback_hours`` of the source's latest poll.
    """
    skeleton_stats = stored(
        raw_log.groupBy(
            "source", json_skeleton(F.col("raw_payload")).alias("skeleton")
        ).agg(
            F.count("*").alias("n_rows"),
            to_utc_ntz(F.min("ingested_at")).alias("first_seen"),
            to_utc_ntz(F.max("ingested_at")).alias("last_seen"),
        )
    )
    source_stats = skeleton_stats.groupBy("source").agg(
        F.sum("n_rows").alias("all_rows"), F.max("last_seen").alias("last_poll")
    )
    extract_fields_udf = F.pandas_udf(
        _extract_fields, "ARRAY<STRUCT<path: STRING, json_type: STRING>>"
    )
    field_stats = (
        skeleton_stats.select(
            "source",
            "n_rows",
            "first_seen",
            "last_seen",
            F.inline(extract_fields_udf("skeleton")),
        )
        .groupBy("source", "path", "json_type")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    return join_skewed(field_stats, source_stats, ["source"]).select(
        "source",
        "path",
        "json_type",
        "n_rows",
        (F.col("n_rows") / F.col("all_rows")).alias("share"),
        "first_seen",
        "last_seen",
        (
            F.col("last_seen") >= F.col("last_poll") - hours_interval(lookback_hours)
        ).alias("is_current"),
    )
