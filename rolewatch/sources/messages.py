"""Serialization of topic messages: one JSON object per posting, keyed by listing ID."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from rolewatch.functions.identity import listing_id
from rolewatch.functions.json_text import (
    with_pushdown_barrier,
    is_json_object,
    json_field_types,
    json_members,
    json_string,
    parse_json,
)
from rolewatch.functions.numbers import parse_number
from rolewatch.functions.times import parse_iso_time
from rolewatch.schemas import POSTING

# A message missing any of these cannot be matched to a listing or role.
REQUIRED_FIELDS = ("source", "source_posting_id", "location_norm")

_TIME_FORMAT = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx", "timeZone": "UTC"}

# Read numbers and timestamps as strings and convert them later, so a malformed value nulls only its own field.
_WIRE_SCHEMA = StructType(
    [
        StructField(name, BooleanType() if name == "remote" else StringType())
        for name in POSTING.names
    ]
)
_CONVERSIONS = {
    "salary_min": parse_number,
    "salary_max": parse_number,
    "posted_at": parse_iso_time,
    "ingested_at": parse_iso_time,
}


def encode_postings(postings_df: DataFrame) -> DataFrame:
    """Serialize normalized postings to ``msg_key`` and ``msg_value``.

    Deduplication keeps the first message to land per key and ``msg_poll``, so messages must be sent in ``msg_order``.
    """
    fields_json = F.to_json(
        F.struct(*(name for name in POSTING.names if name != "raw_payload")),
        _TIME_FORMAT,
    )
    # The payload is already JSON. Concatenating it preserves it verbatim and is much cheaper than reserializing it.
    payload = F.when(
        is_json_object(F.col("raw_payload")), F.col("raw_payload")
    ).otherwise("null")
    value = F.concat(
        F.lit('{"raw_payload":'), payload, F.lit(","), F.substr(fields_json, F.lit(2))
    )
    return postings_df.select(
        listing_id().cast("binary").alias("msg_key"),
        value.cast("binary").alias("msg_value"),
        F.col("ingested_at").alias("msg_poll"),
        F.struct("board_id", "response_id", "record_no").alias("msg_order"),
    )


def _extract_posting(parsed: Column, text: Column) -> Column:
    """Extract the posting from a parsed message.

    The parser coerces any value in a string field to a string, so the original JSON type is checked in ``text``.
    """

    def is_string(name: str) -> Column:
        return json_field_types(text, [name])[name] == "STRING"

    def extract_field(name: str) -> Column:
        value = parsed[name]
        if name == "raw_payload":
            return F.when(
                text.rlike(r'"raw_payload"\s*:\s*"') & is_string(name),
                json_string(value),
            ).otherwise(value)
        if POSTING[name].dataType == StringType():
            return F.when(
                ~(value.startswith("{") | value.startswith("[")) | is_string(name),
                value,
            )
        return _CONVERSIONS[name](value) if name in _CONVERSIONS else value

    return F.struct(*(extract_field(name).alias(name) for name in POSTING.names))


def _extract_extra_fields(members: Column) -> Column:
    non_null_members = F.filter(members, lambda member: member.kind.isNotNull())
    values, types = (
        F.map_from_arrays(non_null_members.field, non_null_members[attr])
        for attr in ("text", "kind")
    )
    return F.struct(values.alias("extra_values"), types.alias("extra_kinds"))


def decode_messages(messages_df: DataFrame) -> DataFrame:
    """Add the posting columns, ``extra_values`` and ``extra_kinds`` for unknown fields, and a ``reject_reason``.

    ``reject_reason`` is null for valid messages. An object or array in a string field is decoded as null. Malformed
    input never raises an error, and streaming DataFrames are supported.
    """
    text = F.col("msg_text")
    posting = F.transform(
        F.array(parse_json(text, _WIRE_SCHEMA)),
        lambda parsed: _extract_posting(parsed, text),
    )
    reject_reason = F.coalesce(
        F.when(F.isnull("msg_value") | (F.length("msg_value") == 0), "no value"),
        F.when(text.isNull(), "not UTF-8"),
        F.when(~is_json_object(text), "not a JSON object"),
        *(F.when(F.isnull(name), f"no {name}") for name in REQUIRED_FIELDS),
        F.when(F.isnull("ingested_at"), "no readable ingested_at"),
    )
    extra_fields = F.transform(
        F.array(json_members(text, without=POSTING.names)), _extract_extra_fields
    )[0]
    return (
        messages_df.withColumn(
            "msg_text", F.try_validate_utf8(F.col("msg_value").cast("string"))
        )
        .select("*", F.inline(posting))
        .withColumn("reject_reason", with_pushdown_barrier(reject_reason))
        .withColumn("extras", extra_fields)
        .select("*", "extras.*")
        .drop("msg_text", "extras")
    )


def accepted_postings(df: DataFrame) -> DataFrame:
    """Decode messages and return only the valid ones."""
    return decode_messages(df).filter(F.isnull("reject_reason")).drop("reject_reason")


def rejected_messages(df: DataFrame) -> DataFrame:
    """Return the invalid messages with their original columns and a ``reject_reason``."""
    return (
        decode_messages(df)
        .filter(F.isnotnull("reject_reason"))
        .select(*df.columns, "reject_reason")
    )
