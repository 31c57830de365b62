"""Schema evolution for the raw log: promote new message fields to typed columns.

Each field gets one column per observed value type (its ``kind``). A type change adds a column instead of casting, so
no values are lost and existing loads are never rewritten.
"""

import hashlib
import logging
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from rolewatch.sources.logs import AppendLog

logger = logging.getLogger(__name__)

# Spark and Parquet performance degrades sharply on much wider tables.
MAX_COLUMNS = 5000

# Spark data type for each kind of JSON value. Objects and arrays are stored as JSON strings.
KIND_TYPES = {
    "boolean": BooleanType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "string": StringType(),
    "json": StringType(),
}

_NAME_CHARS = 64


@dataclass(frozen=True, order=True)
class FieldColumn:
    """A typed column for one message ``field`` and value ``kind``, with the ID of the load that added it."""

    field: str
    kind: str
    load_id: str | None = None

    @property
    def name(self) -> str:
        """Column name, e.g. ``team_size__bigint``. A hash disambiguates fields that differ in case or punctuation."""
        slug = (
            "_".join(re.findall("[a-z0-9]+", self.field[:_NAME_CHARS].lower()))
            or "field"
        )
        digest = (
            []
            if slug == self.field
            else [hashlib.sha256(self.field.encode()).hexdigest()[:12]]
        )
        return "__".join([slug, *digest, self.kind])

    def declaration(self) -> StructField:
        """Return the ``StructField`` for this column."""
        return StructField(
            self.name,
            KIND_TYPES[self.kind],
            True,
            {"field": self.field, "kind": self.kind},
        )

    def value(self) -> Column:
        """Return an expression that extracts this column's value from a decoded message."""
        kind_matches = F.col("extra_kinds")[self.field] == self.kind
        return F.when(
            kind_matches,
            F.col("extra_values")[self.field].try_cast(KIND_TYPES[self.kind]),
        )


def get_field_columns(log: AppendLog) -> list[FieldColumn]:
    """Return the columns added to ``log`` by schema evolution, in the order they were added."""
    return [FieldColumn(**column.metadata) for column in log.layout().added_columns]


def find_missing_columns(
    messages: DataFrame, existing: list[FieldColumn], max_columns: int = MAX_COLUMNS
) -> list[FieldColumn]:
    """Return the columns that the decoded ``messages`` need but ``existing`` lacks. Scans every message.

    A publisher that uses data as field names could create an unbounded number of columns. If the total would exceed
    ``max_columns``, the most frequent fields fill the remaining slots and a warning is logged. The other fields are
    still preserved in ``extra_values``.
    """
    field_counts = (
        messages.select(F.explode("extra_kinds").alias("field", "kind"))
        .groupBy("field", "kind")
        .count()
    )
    top_fields = field_counts.orderBy(F.desc("count"), "field", "kind").take(
        max(max_columns, len(existing)) + 1
    )
    existing_keys = {(column.field, column.kind) for column in existing}
    free_slots = max(max_columns - len(existing), 0)
    missing = [
        FieldColumn(field, kind)
        for field, kind, _ in top_fields
        if (field, kind) not in existing_keys
    ]
    if len(missing) > free_slots:
        logger.warning(
            "The log has no room for %s and others; they stay in extra_values",
            missing[free_slots].name,
        )
    return sorted(missing[:free_slots])


def unpivot_field_values(log: AppendLog) -> DataFrame:
    """Unpivot the added columns to long format, with one row per message and non-null field of any kind.

    Each row contains the ``field``, its ``kind``, the ``column_name`` and the load that added it (``added_by``).
    The value is in the column matching its kind, such as ``bigint_value``.
    """
    metadata_cols = ("field", "kind", "column_name", "added_by")
    field_types = {name: StringType() for name in metadata_cols} | {
        f"{kind}_value": dtype for kind, dtype in KIND_TYPES.items()
    }
    null_defaults = {
        name: F.lit(None).cast(dtype) for name, dtype in field_types.items()
    }

    def build_entry(column: FieldColumn) -> Column:
        metadata = map(F.lit, (column.field, column.kind, column.name, column.load_id))
        fields = (
            null_defaults
            | dict(zip(metadata_cols, metadata, strict=True))
            | {f"{column.kind}_value": F.col(column.name)}
        )
        return F.when(
            F.isnotnull(column.name),
            F.struct(*(value.alias(name) for name, value in fields.items())),
        )

    entry_type = StructType(
        [StructField(*field_spec) for field_spec in field_types.items()]
    )
    entries = F.array(*map(build_entry, get_field_columns(log))).cast(
        ArrayType(entry_type)
    )
    return log.read().select(
        "msg_partition", "msg_offset", F.inline(F.array_compact(entries))
    )
