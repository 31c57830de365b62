"""Update the snapshot table incrementally, without a full scan of the raw log."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rolewatch.functions.times import as_utc, ntz_to_date, utc_literal, to_utc_ntz
from rolewatch.operators.staging import (
    day_counts,
    filter_ingested_since,
    is_usable,
    snapshots_by_day,
    stage_postings,
)
from rolewatch.session import create_local_dataframe
from rolewatch.sources.logs import AppendLog
from rolewatch.sources.tables import NO_VALIDATION, WriteValidator


def high_water_mark(snapshots: AppendLog) -> datetime | None:
    """Return the table's maximum ``ingested_at``, reading only its latest daily partition."""
    last_day = snapshots.last_day()
    if last_day is None:
        return None
    return as_utc(snapshots.read_days([last_day]).agg(F.max("ingested_at")).first()[0])


def filter_newer_than(raw: DataFrame, mark: datetime | None) -> DataFrame:
    """Return the raw rows ingested strictly after the high-water ``mark``, or all rows if it is None."""
    return (
        raw if mark is None else filter_ingested_since(raw, mark + timedelta.resolution)
    )


def count_late_rows(incoming: DataFrame, mark: datetime | None) -> int:
    """Count the usable ``incoming`` rows that a merge skips because they are at or before the high-water ``mark``."""
    return incoming.filter(is_usable() & (F.col("ingested_at") <= F.lit(mark))).count()


@dataclass(frozen=True)
class StagedBatch:
    """Counts of the staged rows from the day of the high-water ``mark`` onward, or of all rows if it is None.

    Not-null checks run on ``counts``, weighted by ``n_rows``, instead of on the staged rows. ``new_days`` holds daily
    counts of the rows after the mark and is used to partition their snapshots. Both have a few rows per calendar day.
    """

    mark: datetime | None
    counts: DataFrame
    new_days: list[Row]


def count_staged_batch(
    raw: DataFrame, mark: datetime | None, not_null_columns: Sequence[str]
) -> StagedBatch:
    """Compute a :class:`StagedBatch` in one pass, counting rows with nulls in ``not_null_columns`` separately."""
    recent = (
        raw
        if mark is None
        else filter_ingested_since(raw, datetime.combine(mark.date(), time.min))
    )
    is_new = F.lit(True) if mark is None else F.col("ingested_at") > utc_literal(mark)
    not_null_flags = {
        name: F.when(F.isnotnull(name), True) for name in not_null_columns
    }
    counts = day_counts(stage_postings(recent), is_new=is_new, **not_null_flags)
    count_rows = counts.collect()
    new_days = [row for row in count_rows if row.is_new]
    return StagedBatch(
        mark,
        create_local_dataframe(raw.sparkSession, count_rows, counts.schema).coalesce(1),
        new_days,
    )


def merge_new_snapshots(
    raw: DataFrame,
    snapshots: AppendLog,
    label: str | None = None,
    check: WriteValidator = NO_VALIDATION,
    intake: StagedBatch | None = None,
) -> str:
    """Append the snapshots newer than the table's high-water mark and return the load ID.

    A ``snapshot_id`` includes its timestamp, so new snapshots cannot already exist and the merge is a single append.
    The append is atomic: an interrupted build leaves the mark unchanged. Late-arriving rows at or before the mark
    are skipped until :func:`rebuild_snapshots` runs. Pass an ``intake`` computed at the current mark to avoid
    looking up the mark and recounting the new rows.
    """
    mark, days = (
        (intake.mark, intake.new_days) if intake else (high_water_mark(snapshots), None)
    )
    return snapshots.append(
        snapshots_by_day(stage_postings(filter_newer_than(raw, mark)), days),
        label,
        check,
        gathered=True,
    )


def rebuild_snapshots(
    raw: DataFrame,
    snapshots: AppendLog,
    label: str | None = None,
    check: WriteValidator = NO_VALIDATION,
    intake: StagedBatch | None = None,
) -> str:
    """Rebuild the table from the full raw log, recovering late-arriving rows that incremental merges skipped.

    Pass an ``intake`` computed without a high-water mark to avoid recounting the rows.
    """
    days = intake.new_days if intake else None
    return snapshots.rebuild(
        snapshots_by_day(stage_postings(raw), days), label, check, gathered=True
    )


def _month_after(month: date) -> datetime:
    return as_utc(datetime(month.year + month.month // 12, month.month % 12 + 1, 1))


def landed_by_month(raw: DataFrame) -> Iterator[tuple[date, DataFrame]]:
    """Yield the first day of each ``loaded_at`` month and all rows loaded by the end of that month, oldest first."""
    load_month = F.trunc(ntz_to_date(to_utc_ntz("loaded_at")), "month").alias("month")
    for month in sorted(
        row.month for row in raw.select(load_month).distinct().collect()
    ):
        yield month, raw.filter(F.col("loaded_at") < _month_after(month))


def backfill_monthly(raw: DataFrame, snapshots: AppendLog) -> DataFrame:
    """Run one merge per calendar month of ``loaded_at``, using only the rows loaded by the end of that month.

    Returns the table with the ``build_month`` that added each row.
    """
    for month, raw_to_date in landed_by_month(raw):
        merge_new_snapshots(raw_to_date, snapshots, label=f"month.{month}")
    return snapshots.read().withColumn(
        "build_month", F.substring_index("load_id", ".", -1).try_cast("date")
    )
