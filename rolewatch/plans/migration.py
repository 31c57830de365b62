"""Migrate role keys, preserving existing extractions and scores to avoid paying for inference again."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rolewatch.functions.identity import key_without_location
from rolewatch.operators.enrichment import extraction_order, score_order
from rolewatch.operators.keyed import first_per_key, join_skewed
from rolewatch.operators.roles import resolve_postings
from rolewatch.operators.staging import posting_snapshots, stage_postings
from rolewatch.plans.build import TableSpec
from rolewatch.session import run_concurrently, stored, write_and_read_parquet
from rolewatch.sources.tables import latest_version_path, new_version, table_path

logger = logging.getLogger(__name__)

# Returns an expression that derives a role's new key from its latest staged row.
KeyRule = Callable[[], Column]

_KEY_MAP = TableSpec("key_map", key="old_key", not_null=("new_key",))


class MigrationMismatchError(RuntimeError):
    """The migrated and orphaned rows do not reconcile with the source log, so nothing was published."""


@dataclass(frozen=True)
class _LogSpec:
    """A model log, the sort ``order`` that ranks a role's current row first, and its two report column names."""

    name: str
    rows: DataFrame
    order: Sequence[Column | str]
    count_column: str
    origin_column: str


def _count_and_checksum(df: DataFrame) -> Row:
    """Return the row count and an order-independent checksum of all columns except ``posting_key``."""
    row_hash = F.xxhash64(F.to_json(F.struct(*df.drop("posting_key").columns)))
    return df.agg(
        F.count("*").alias("n_rows"),
        F.sum(row_hash.cast("decimal(38,0)")).alias("checksum"),
    ).first()


def _migrate_log(log: _LogSpec, key_map: DataFrame, output_dir: str) -> DataFrame:
    """Write the rekeyed log and its orphaned rows as separate tables. Return all rows with their old and new keys."""
    mapped = stored(
        join_skewed(
            log.rows.withColumnRenamed("posting_key", "old_key"),
            key_map,
            ["old_key"],
            "left",
        )
    )

    def write_table(df: DataFrame, key_column: str, name: str) -> DataFrame:
        return write_and_read_parquet(
            df.withColumnRenamed(key_column, "posting_key").select(log.rows.columns),
            table_path(output_dir, name),
        )

    migrated = write_table(mapped.filter(F.isnotnull("new_key")), "new_key", log.name)
    orphans = write_table(
        mapped.filter(F.isnull("new_key")), "old_key", f"{log.name}_orphans"
    )
    expected = _count_and_checksum(log.rows)
    actual = _count_and_checksum(migrated.unionByName(orphans))
    if expected != actual:
        raise MigrationMismatchError(
            f"{log.name}: given {expected}, but wrote {actual}"
        )
    logger.info(
        "%s: %d rows copied, %d of them orphans",
        log.name,
        actual.n_rows,
        orphans.count(),
    )
    return mapped


def _build_migration_report(
    key_map: DataFrame, logs: Sequence[_LogSpec], mapped_logs: Sequence[DataFrame]
) -> DataFrame:
    old_keys = key_map
    new_keys = key_map.groupBy("new_key").agg(F.count("*").alias("merged_roles"))
    for log, mapped in zip(logs, mapped_logs, strict=True):
        row_counts = mapped.groupBy("old_key").agg(F.count("*").alias(log.count_column))
        latest = first_per_key(
            mapped.filter(F.isnotnull("new_key")), ["new_key"], [*log.order, "old_key"]
        )
        old_keys = old_keys.join(row_counts, "old_key", "full")
        new_keys = new_keys.join(
            latest.select("new_key", F.col("old_key").alias(log.origin_column)),
            "new_key",
            "left",
        )
    count_columns = [log.count_column for log in logs]
    origin_columns = [log.origin_column for log in logs]
    return join_skewed(
        old_keys.fillna(0, count_columns), new_keys, ["new_key"], "left"
    ).select("old_key", "new_key", *count_columns, "merged_roles", *origin_columns)


def migrate_role_keys(
    raw: DataFrame,
    enrichment_log: DataFrame,
    fit_log: DataFrame,
    output_dir: str,
    key_rule: KeyRule = key_without_location,
) -> DataFrame:
    """Copy both model logs with new keys from ``key_rule``, without calling a model or modifying the source logs.

    Writes a new version in ``output_dir`` with the tables ``key_map``, ``job_enrichment``, ``job_fit`` and ``report``,
    plus ``*_orphans`` for log rows whose key matches no role. The version is published only if every role has a new
    key and no row was lost or duplicated.

    Returns the report, with one row per ``old_key``: its ``new_key``, its row count in each log, the number of
    ``merged_roles`` sharing the new key, and the old keys whose extraction and score now apply to the merged role.
    Orphaned keys have only row counts.
    """
    spark = raw.sparkSession
    logs = [
        _LogSpec(
            "job_enrichment",
            enrichment_log,
            extraction_order(),
            "enrichment_rows",
            "extraction_from",
        ),
        _LogSpec("job_fit", fit_log, score_order(), "fit_rows", "score_from"),
    ]
    roles = resolve_postings(posting_snapshots(stage_postings(raw)))
    key_pairs = roles.select(
        F.col("posting_key").alias("old_key"), key_rule().alias("new_key")
    )
    with new_version(spark, output_dir) as staging_dir:
        key_map = write_and_read_parquet(
            key_pairs, table_path(staging_dir, _KEY_MAP.name)
        )
        _KEY_MAP.require(key_map)
        report = _build_migration_report(
            key_map,
            logs,
            run_concurrently(
                spark, lambda log: _migrate_log(log, key_map, staging_dir), logs
            ),
        )
        report.write.parquet(table_path(staging_dir, "report"))
    return spark.read.schema(report.schema).parquet(
        table_path(latest_version_path(spark, output_dir), "report")
    )
