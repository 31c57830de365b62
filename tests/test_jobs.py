"""Tests for builds, incremental snapshots, the end-to-end refresh and the report, including failure handling."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rolewatch import cli, schemas
from rolewatch.plans import serving, snapshots
from rolewatch.plans.build import CheckFailedError, build_tables
from rolewatch.plans.warehouse import Warehouse
from rolewatch.queries import DEFAULT_AS_OF, roles
from rolewatch.sources.tables import read_table
from tests.hostile import AdversarialTableGenerator
from tests.support import (
    assert_same_rows,
    at,
    connect_duckdb,
    query_reference,
    make_df,
    assign_row_ids,
    posting,
    raw_log,
    collect_tuples,
    write_tables,
    naive_at,
)

EXAMPLES_DIR = Path(__file__).parent.parent / "examples"


def test_merge_skips_rows_at_or_before_the_watermark_until_a_rebuild(spark, tmp_path):
    table = Warehouse(spark, tmp_path).snapshots

    def read_posting_ids() -> list[str]:
        return sorted(
            posting_id
            for (posting_id,) in collect_tuples(table.read(), "source_posting_id")
        )

    initial_rows = [posting(listing="first", seen=at(hours=12))]
    snapshots.merge_new_snapshots(raw_log(spark, initial_rows), table)
    offsets = {"before": -1, "level": 0, "after": 1}
    new_rows = [
        posting(listing=name, seen=at(hours=12, microseconds=offset))
        for name, offset in offsets.items()
    ]
    for _ in range(2):
        snapshots.merge_new_snapshots(raw_log(spark, initial_rows + new_rows), table)
        assert read_posting_ids() == ["after", "first"]
    snapshots.rebuild_snapshots(raw_log(spark, initial_rows + new_rows), table)
    assert read_posting_ids() == ["after", "before", "first", "level"]


def test_incremental_builds_match_a_full_build_without_late_rows(spark, tmp_path):
    postings = AdversarialTableGenerator(seed=3).tables()["job_postings"]
    full_data_dir = write_tables(tmp_path, job_postings=postings)
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    cutoff = at(67, hours=6)
    for is_after_cutoff in (False, True):
        batch = [
            row for row in postings if (row["ingested_at"] > cutoff) == is_after_cutoff
        ]
        warehouse.raw_log.append(make_df(spark, batch, schemas.RAW_LOG))
        checks_df = build_tables(
            warehouse, ["postings"], as_of=DEFAULT_AS_OF, incremental=True
        )

    for name in (
        "resolve_postings",
        "role_lifecycle",
        "market_trends",
        "salary_benchmarks",
    ):
        assert_same_rows(warehouse.read(name), query_reference(full_data_dir, name))
    assert (
        dict(collect_tuples(checks_df, "relation", "row_count"))["posting_snapshots"]
        < warehouse.snapshots.read().count()
    )
    assert_same_rows(
        roles.ghost_summary(spark, warehouse.raw_dir),
        query_reference(full_data_dir, "ghost_summary"),
    )


def test_failed_check_blocks_downstream_tables_and_is_logged(spark, tmp_path):
    history_dir = write_tables(
        tmp_path, job_postings=assign_row_ids([posting(), posting(location_norm=None)])
    )
    warehouse = Warehouse(spark, tmp_path / "warehouse", history_dir)
    with pytest.raises(
        CheckFailedError, match=r"stage_postings\.posting_key not_null: 1"
    ):
        build_tables(warehouse)
    assert (
        warehouse.read("posting_snapshots") is None
        and warehouse.read("active_matches") is None
    )
    assert collect_tuples(
        warehouse.check_results.read().filter("NOT passed"), "column_name"
    ) == [("posting_key",)]


def test_duplicate_key_fails_the_unique_check(spark, tmp_path):
    history_dir = write_tables(tmp_path, job_postings=assign_row_ids([posting()]))
    warehouse = Warehouse(spark, tmp_path / "warehouse", history_dir)
    resolved_df = warehouse.market().resolve_postings
    warehouse.replace("resolve_postings", resolved_df.union(resolved_df))
    with pytest.raises(
        CheckFailedError, match=r"enrich_postings\.posting_key unique: 1"
    ):
        build_tables(warehouse, ["skills"])
    assert (
        warehouse.read("skill_demand") is None
        and warehouse.read("enrich_postings") is None
    )


def test_failed_check_write_or_export_preserves_existing_tables(spark, tmp_path):
    def make_score_row(fit_score: int | None, day: int) -> dict:
        return {
            "posting_key": "acme|analyst|remote",
            "fit_score": fit_score,
            "scored_at": naive_at(day),
        }

    def inject_failure(df):
        return df.filter(F.raise_error(F.lit("disk full")).cast("boolean"))

    history_dir = write_tables(
        tmp_path,
        job_postings=assign_row_ids([posting()]),
        job_fit=[make_score_row(80, 0)],
    )
    warehouse = Warehouse(spark, tmp_path / "warehouse", history_dir)
    export_dir = str(tmp_path / "serving")
    build_tables(warehouse, ["matches"])
    serving.export_marts(warehouse.market(), export_dir)
    snapshots.rebuild_snapshots(warehouse.raw_log.read(), warehouse.snapshots)

    warehouse.fit_log.append(make_df(spark, [make_score_row(None, 1)], schemas.FIT_LOG))
    with pytest.raises(CheckFailedError, match="fit_score not_null"):
        build_tables(warehouse, ["matches"])
    with pytest.raises(Exception, match="disk full"):
        warehouse.replace(
            "active_matches", inject_failure(warehouse.read("active_matches"))
        )
    with pytest.raises(Exception, match="disk full"):
        snapshots.rebuild_snapshots(
            inject_failure(warehouse.raw_log.read()), warehouse.snapshots
        )
    assert (
        collect_tuples(warehouse.read("active_matches"), "fit_score") == [(80,)]
        and warehouse.snapshots.read().count() == 1
    )

    market = warehouse.market()
    overrides = {
        "posting_lifecycle": market.posting_lifecycle.limit(0),
        "active_matches": inject_failure(market.active_matches),
    }
    with pytest.raises(Exception, match="disk full"):
        serving.export_marts(market.with_tables(overrides), export_dir)
    assert [
        mart_df.count() for mart_df in serving.read_export(spark, export_dir).values()
    ] == [1, 1, 1, 0, 1]


def test_incremental_build_logs_skipped_late_rows(spark, tmp_path, caplog):
    warehouse = Warehouse(spark, tmp_path)
    for days in ([4, 5], [3, 5, 6]):
        batch = assign_row_ids(posting(listing=str(days), seen=at(day)) for day in days)
        warehouse.raw_log.append(make_df(spark, batch, schemas.RAW_LOG))
        build_tables(warehouse, ["postings"], incremental=True)
    assert "2 late rows" in caplog.text and warehouse.snapshots.read().count() == 3


def test_build_rejects_unknown_table_group(spark, tmp_path):
    with pytest.raises(ValueError, match="postings"):
        build_tables(Warehouse(spark, tmp_path), ["posting"])


def read_column_in_file_order(table_dir: Path, column: str) -> list:
    return [
        value
        for file in sorted(table_dir.glob("*.parquet"))
        for value in pq.read_table(file)[column].to_pylist()
    ]


def test_cli_builds_a_sorted_report_from_an_empty_warehouse(spark, tiny_dir, tmp_path):
    warehouse_dir, export_dir, report_dir = (
        str(tmp_path / name) for name in ("warehouse", "serving", "report")
    )
    input_files = {
        "boards": "boards.yml",
        "aliases": "skill_aliases.csv",
        "profiles": "profile.json",
    }
    input_args = [
        f"--{option}={EXAMPLES_DIR / name}" for option, name in input_files.items()
    ]
    cli.main(["refresh", warehouse_dir, f"--replay={tiny_dir}", *input_args])
    for _ in range(2):
        cli.main(["export", warehouse_dir, export_dir])
        cli.main(["report", export_dir, report_dir])

    scores = read_column_in_file_order(
        tmp_path / "serving" / "version=00000002" / "active_matches", "fit_score"
    )
    assert scores and scores == sorted(scores, reverse=True)
    assert len(scores) == Warehouse(spark, warehouse_dir).read("active_matches").count()
    assert read_column_in_file_order(
        tmp_path / "report" / "version=00000002" / "summary", "active_postings"
    ) == [len(scores)]
    assert len(list((tmp_path / "report" / "version=00000002").iterdir())) == 13


def test_cli_runs_a_query_as_of_a_given_date(spark, tmp_path):
    input_dir = write_tables(tmp_path, job_postings=assign_row_ids([posting()]))
    output_dir = tmp_path / "result"
    cli.main(
        [
            "query",
            "role_lifecycle",
            input_dir,
            "--as-of=2025-01-11",
            f"--output={output_dir}",
        ]
    )
    assert read_column_in_file_order(output_dir, "days_since_first_seen") == [10]
