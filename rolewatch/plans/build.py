"""Build the derived tables in dependency order, validating each one before it is published."""

import logging
import re
import uuid
from collections.abc import Iterable
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime
from itertools import chain

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rolewatch.operators.matches import sort_by_score
from rolewatch.operators.quality import (
    NullCountObserver,
    column_checks,
    find_duplicate_values,
)
from rolewatch.plans.catch_up import INCREMENTAL_TABLES, compute_incremental_update
from rolewatch.plans.market import Market
from rolewatch.plans.snapshots import (
    StagedBatch,
    count_staged_batch,
    high_water_mark,
    count_late_rows,
    merge_new_snapshots,
    rebuild_snapshots,
)
from rolewatch.plans.warehouse import Warehouse
from rolewatch.schemas import CHECK_RESULTS
from rolewatch.session import create_local_dataframe, materialize, run_concurrently
from rolewatch.sources.tables import WriteValidator

logger = logging.getLogger(__name__)

_CheckResult = Row(*CHECK_RESULTS.names)


class CheckFailedError(RuntimeError):
    """A table failed its data quality checks, so it and the tables in later steps were left unchanged."""

    def __init__(self, failures: list[Row]):
        details = (
            f"{row.relation}.{row.column_name} {row.check_name}: {row.violations}"
            for row in failures
        )
        super().__init__(f"Checks with violations: {'; '.join(details)}")
        self.failures = failures


def _raise_on_failed_checks(results: Iterable[Row]) -> None:
    if failures := [row for row in results if not row.passed]:
        raise CheckFailedError(failures)


@dataclass(frozen=True)
class TableSpec:
    """A :class:`Market` relation and its data quality checks. Its ``key`` must be unique and not null.

    A table depends only on tables from an earlier ``step``, so tables in the same step are built concurrently.
    """

    name: str
    step: int = 0
    key: str | None = None
    not_null: tuple[str, ...] = ()

    @property
    def _filled(self) -> list[str]:
        return [self.key, *self.not_null] if self.key else list(self.not_null)

    def check(self, df: DataFrame, weight: str | None = None) -> list[Row]:
        """Validate ``df`` in one pass, counting each row ``weight`` times, and return one result per check."""
        checks_df = column_checks(df, self._filled, self.key, weight)
        return checks_df.select(F.lit(self.name).alias("relation"), "*").collect()

    def require(self, df: DataFrame) -> None:
        """Raise :class:`CheckFailedError` unless ``df`` passes every check."""
        _raise_on_failed_checks(self.check(df))

    def guard(self, results: list[Row]) -> WriteValidator:
        """Return a validator for one write that appends to ``results`` and blocks publishing if a check fails.

        Row and null counts are observed during the write. Only the key column is read back, which needs no shuffle
        in a bucketed table.
        """
        observer = NullCountObserver(self._filled)

        def validate(written_df: DataFrame) -> None:
            n_rows, null_counts = observer.result()
            violations = {
                (name, "not_null"): count for name, count in null_counts.items()
            }
            if self.key:
                violations[self.key, "unique"] = find_duplicate_values(
                    self.name, written_df, self.key
                ).count()
            results.extend(
                _CheckResult(self.name, *check, n_rows, n, not n)
                for check, n in violations.items()
            )
            _raise_on_failed_checks(results)

        return WriteValidator(validate, observer)


STAGING_TABLE = TableSpec(
    "stage_postings", 1, not_null=("posting_key", "listing_id", "source")
)
SNAPSHOT_TABLE = TableSpec(
    "posting_snapshots", 2, key="snapshot_id", not_null=("posting_key",)
)
LISTING_TABLE = TableSpec("role_listings", 3, not_null=("posting_key", "listing_id"))
MATCH_TABLE = TableSpec("active_matches", 6, key="posting_key", not_null=("fit_score",))

TABLE_GROUPS = {
    "postings": (
        STAGING_TABLE,
        SNAPSHOT_TABLE,
        LISTING_TABLE,
        TableSpec("market_trends", 4, key="snapshot_date"),
        TableSpec("resolve_postings", 4, key="posting_key"),
        TableSpec(
            "role_lifecycle",
            4,
            key="posting_key",
            not_null=("first_seen", "last_seen", "repost_count"),
        ),
        TableSpec(
            "posting_lifecycle",
            5,
            key="posting_key",
            not_null=("is_active", "ghost_suspected"),
        ),
        TableSpec("salary_benchmarks", 5, not_null=("role_category",)),
    ),
    "skills": (
        TableSpec("posting_skills", 2, not_null=("posting_key", "skill")),
        TableSpec("enrich_postings", 5, key="posting_key", not_null=("remote_type",)),
        TableSpec("skill_demand", 6, key="skill"),
    ),
    "matches": (MATCH_TABLE,),
}


def _write_snapshots(
    market: Market, warehouse: Warehouse, batch: StagedBatch, validator: WriteValidator
) -> None:
    """Merge or rebuild the snapshots. The load label records the raw load count, used to detect late-arriving rows."""
    raw_load_ids = warehouse.raw_log.load_ids()
    snapshots = warehouse.snapshots
    incremental = batch.mark is not None
    if incremental and (
        load_counts := re.findall(r"-raw\.(\d+)", " ".join(snapshots.load_ids()))
    ):
        n_late_rows = count_late_rows(
            warehouse.raw_log.read_loads(raw_load_ids[int(load_counts[-1]) :]),
            batch.mark,
        )
        logger.log(
            logging.WARNING if n_late_rows else logging.INFO,
            "%d late rows wait for a full build",
            n_late_rows,
        )
    update_fn = merge_new_snapshots if incremental else rebuild_snapshots
    update_fn(
        market.job_postings,
        snapshots,
        f"raw.{len(raw_load_ids)}.{uuid.uuid4().hex}",
        validator,
        batch,
    )


def _write_table(
    table: TableSpec,
    market: Market,
    warehouse: Warehouse,
    batch: StagedBatch | None,
    results: list[Row],
) -> None:
    """Write, validate and publish one relation. Staging is a view over the raw log, so it is only validated."""
    if table == STAGING_TABLE:
        results += table.check(batch.counts, weight="n_rows")
    elif table == SNAPSHOT_TABLE:
        _write_snapshots(market, warehouse, batch, table.guard(results))
    elif table.name in INCREMENTAL_TABLES:
        updated_df, watermark = compute_incremental_update(
            table.name, market, warehouse
        )
        warehouse.replace(table.name, updated_df, table.guard(results), watermark)
    elif table == MATCH_TABLE:
        # A global sort samples its input first, which would scan and join all roles twice. Materialize the join
        # output first, preserving the roles' bucketing, and sort only that result.
        matches_df = materialize(warehouse.buckets.gather(market.active_matches))
        warehouse.replace(table.name, sort_by_score(matches_df), table.guard(results))
    else:
        warehouse.replace(table.name, getattr(market, table.name), table.guard(results))


def build_tables(
    warehouse: Warehouse,
    groups: Iterable[str] = tuple(TABLE_GROUPS),
    *,
    as_of: datetime | None = None,
    aliases: DataFrame | None = None,
    raw: DataFrame | None = None,
    incremental: bool = False,
    keep_snapshots: bool = False,
) -> DataFrame:
    """Rebuild the tables in ``groups``, then log and return their check results.

    ``postings`` needs only the raw log, ``skills`` should run after extraction and ``matches`` after scoring.
    A group can run on its own: it reads the upstream tables that exist and derives the missing ones on the fly.
    ``aliases`` replaces the stored alias table, and ``raw`` is read instead of the warehouse's raw log. Raises
    :class:`CheckFailedError` at the first step with a violation; the failing table keeps its previous version.

    An ``incremental`` build merges only new snapshots, and reads none from before the date of the high-water mark. A
    full build also picks up late-arriving rows. With ``keep_snapshots`` (e.g. after a repair), the snapshot table
    is left unchanged and the other tables are updated from it.
    """
    groups, market = set(groups), warehouse.market(as_of)
    if unknown := groups - TABLE_GROUPS.keys():
        raise ValueError(
            f"Unknown groups {sorted(unknown)}; choose from {list(TABLE_GROUPS)}"
        )
    if aliases is not None:
        warehouse.load_aliases(aliases)
    if raw is not None:
        market = market.with_tables({"job_postings": raw})

    tables = [
        table
        for group in TABLE_GROUPS
        if group in groups
        for table in TABLE_GROUPS[group]
    ]
    pending_tables = {
        table.name: table
        for table in tables
        if not (keep_snapshots and table == SNAPSHOT_TABLE)
    }
    batch = None
    if STAGING_TABLE in tables:
        watermark = high_water_mark(warehouse.snapshots) if incremental else None
        batch = count_staged_batch(
            market.job_postings, watermark, STAGING_TABLE.not_null
        )

    def build_table(table: TableSpec) -> list[Row]:
        # Treat pending tables as missing until they are written, so nothing is derived from a stale version.
        table_results = []
        source_market = market.with_tables(dict.fromkeys(pending_tables))
        # Defer the failure until the other tables in this step have finished and all results are logged.
        with suppress(CheckFailedError):
            _write_table(table, source_market, warehouse, batch, table_results)
        logger.info("%s: %d rows checked", table.name, table_results[0].row_count)
        return table_results

    results: list[Row] = []
    for step in sorted({table.step for table in pending_tables.values()}):
        step_tables = [table for table in pending_tables.values() if table.step == step]
        results += chain.from_iterable(
            run_concurrently(warehouse.spark, build_table, step_tables)
        )
        if not all(row.passed for row in results):
            break
        for table in step_tables:
            del pending_tables[table.name]

    load_id = warehouse.check_results.append(
        create_local_dataframe(warehouse.spark, results, CHECK_RESULTS).coalesce(1)
    )
    _raise_on_failed_checks(results)
    return warehouse.check_results.read_loads([load_id]).drop("load_id")
