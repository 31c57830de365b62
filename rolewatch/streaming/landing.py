"""Ingest messages from the topic into the raw log."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rolewatch.functions.times import as_utc
from rolewatch.session import create_local_dataframe
from rolewatch.sources.evolution import (
    MAX_COLUMNS,
    FieldColumn,
    get_field_columns,
    find_missing_columns,
)
from rolewatch.sources.logs import AppendLog
from rolewatch.sources.messages import decode_messages
from rolewatch.streaming.runner import run_stream

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestResult:
    """The ID of a raw log load and the columns it added to the schema."""

    load_id: str
    added: list[FieldColumn]


def _with_row_ids(messages: DataFrame, next_id: int) -> DataFrame:
    """Assign row IDs in partition and offset order by concatenating the partitions' offset ranges.

    Unlike a sort, this does not shuffle the messages, and the IDs are deterministic across task retries.
    """
    offset_ranges = messages.groupBy("msg_partition").agg(
        F.min("msg_offset"), F.max("msg_offset")
    )
    shifts = []
    for partition, min_offset, max_offset in sorted(
        offset_ranges.collect()
    ):  # One row per topic partition
        shifts.append((partition, next_id - min_offset))
        next_id += max_offset - min_offset + 1
    lookup = create_local_dataframe(
        messages.sparkSession,
        shifts,
        StructType.fromDDL("msg_partition INT, shift BIGINT"),
    )
    joined = messages.join(F.broadcast(lookup), "msg_partition")
    return joined.select(
        *messages.columns, (F.col("msg_offset") + F.col("shift")).alias("row_id")
    )


def ingest_batch(
    messages: DataFrame,
    label: str,
    raw_log: AppendLog,
    quarantine: AppendLog,
    *,
    as_of: datetime | None = None,
    max_columns: int = MAX_COLUMNS,
) -> IngestResult:
    """Append valid ``messages`` to a new or existing raw log as one load, and quarantine the invalid ones.

    Fields outside the posting schema become typed columns, committed together with the load's rows. Replaying an
    already committed ``label`` is idempotent: it adds no rows or columns and returns the same result.
    """
    is_rejected = F.isnotnull("reject_reason")
    decoded = (
        decode_messages(messages)
        .withColumn("msg_value", F.when(is_rejected, F.col("msg_value")))
        .persist()
    )
    try:
        if not (load_id := raw_log.find(label)):
            accepted = decoded.filter(~is_rejected)
            existing_cols = get_field_columns(raw_log)
            new_cols = find_missing_columns(accepted, existing_cols, max_columns)
            exprs = {"loaded_at": F.lit(as_utc(as_of))} | {
                col.name: col.value() for col in existing_cols + new_cols
            }
            rows = _with_row_ids(accepted, raw_log.next_number("row_id")).withColumns(
                exprs
            )
            load_id = raw_log.append(
                rows, label, new_columns=[col.declaration() for col in new_cols]
            )
        quarantine.append(decoded.filter(is_rejected).hint("rebalance"), label)
    finally:
        decoded.unpersist()
    if added_cols := [
        col for col in get_field_columns(raw_log) if col.load_id == load_id
    ]:
        logger.info(
            "Load %s added the columns %s",
            load_id,
            ", ".join(col.name for col in added_cols),
        )
    return IngestResult(load_id, added_cols)


def ingest_message_stream(
    messages: DataFrame,
    raw_log: AppendLog,
    quarantine: AppendLog,
    checkpoint_dir: str,
    *,
    as_of: datetime | None = None,
    every: str | None = None,
    max_columns: int = MAX_COLUMNS,
) -> None:
    """Append each unprocessed message to the raw log, or quarantine it with a rejection reason.

    There is no deduplication or watermark. Each micro-batch becomes one load per table, so messages are written
    exactly once across restarts. Row IDs increase monotonically. ``as_of`` sets ``loaded_at`` and defaults to
    the batch's processing time.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        ingest_batch(
            batch_df, label, raw_log, quarantine, as_of=as_of, max_columns=max_columns
        )

    run_stream(messages, checkpoint_dir, process_batch, every)
