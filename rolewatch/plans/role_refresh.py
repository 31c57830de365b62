"""Incrementally refresh the role tables and posting marts, and track role status changes."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolewatch.functions.times import as_utc
from rolewatch.operators.quality import union_all
from rolewatch.plans.build import TableSpec, build_tables
from rolewatch.plans.snapshots import landed_by_month
from rolewatch.plans.warehouse import Warehouse
from rolewatch.schemas import MONTHLY_STATES
from rolewatch.session import create_local_dataframe

CHANGE_TABLE = TableSpec("role_changes", key="posting_key", not_null=("is_active",))


def track_changes(warehouse: Warehouse, run_label: str) -> DataFrame:
    """Write ``role_changes`` with each role's ``is_active``, ``was_active`` as of the previous run, and ``change``.

    ``change`` is ``new``, ``closed``, ``reopened`` or null. The baseline is the table's own latest version, so no
    changes are missed after an interrupted run. Rerunning with the last ``run_label`` reuses the same baseline.
    """
    current = warehouse.read("role_lifecycle").select("posting_key", "is_active")
    if previous := warehouse.version(CHANGE_TABLE.name):
        baseline = F.col(
            "was_active" if previous.mark == run_label else "is_active"
        ).alias("was_active")
        comparison = current.join(
            previous.rows.select("posting_key", baseline), "posting_key", "left"
        )
    else:
        comparison = current.withColumn("was_active", F.lit(None).cast("boolean"))
    is_active = F.col("is_active")
    was_active = F.col("was_active")
    change = (
        F.when(was_active.isNull(), "new")
        .when(was_active & ~is_active, "closed")
        .when(is_active & ~was_active, "reopened")
    )
    return warehouse.replace(
        CHANGE_TABLE.name,
        comparison.withColumn("change", change),
        CHANGE_TABLE.guard([]),
        run_label,
    )


def refresh_roles(
    raw: DataFrame,
    warehouse: Warehouse,
    as_of: datetime | None = None,
    run_label: str | None = None,
) -> DataFrame:
    """Merge new rows from the ``raw`` log and refresh every table that depends only on postings.

    The result matches a full build over the stored snapshots, without reading any snapshot from before the day of the
    high-water mark. Each table is validated before it is published, and an interrupted run is always safe to rerun.
    ``run_label`` identifies the run and defaults to the ``as_of`` timestamp.

    Returns the lifecycle mart as of this run, with each role's ``n_snapshots`` and ``change``.
    """
    as_of = as_utc(as_of)
    build_tables(warehouse, ["postings"], as_of=as_of, raw=raw, incremental=True)
    changes = track_changes(warehouse, run_label or as_of.isoformat()).select(
        "posting_key", "change"
    )
    snapshot_counts = warehouse.read("role_lifecycle").select(
        "posting_key", "n_snapshots"
    )
    return (
        warehouse.read("posting_lifecycle")
        .join(snapshot_counts, "posting_key")
        .join(changes, "posting_key")
    )


def refresh_monthly(
    raw: DataFrame, warehouse: Warehouse, as_of: datetime | None = None
) -> DataFrame:
    """Run one refresh per calendar month of ``loaded_at``, and return the role states after each ``build_month``."""
    states = (
        refresh_roles(raw_to_date, warehouse, as_of, f"month.{month}").withColumn(
            "build_month", F.lit(month)
        )
        for month, raw_to_date in landed_by_month(raw)
    )
    empty_df = create_local_dataframe(warehouse.spark, [], MONTHLY_STATES)
    return union_all(
        [empty_df, *(state.select(MONTHLY_STATES.names) for state in states)]
    )
