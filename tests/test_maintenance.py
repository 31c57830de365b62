"""Tests for snapshot repair, role key migration and validated model calls. All test data is synthetic."""

import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from rolewatch import cli, schemas
from rolewatch.inference.calls import RequestRefused, ServiceBusy
from rolewatch.inference.dry_run import UNTHROTTLED_LIMITS
from rolewatch.operators.staging import posting_snapshots, stage_postings
from rolewatch.plans import migration
from rolewatch.plans.build import CheckFailedError
from rolewatch.plans.checked_calls import run_checked_calls
from rolewatch.plans.repair import repair_snapshots
from rolewatch.plans.snapshots import merge_new_snapshots
from rolewatch.plans.warehouse import Warehouse
from rolewatch.sources import files
from rolewatch.sources.tables import latest_version_path, table_path
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    assign_row_ids,
    posting,
    raw_log,
    collect_tuples,
    write_tables,
    naive_at,
)

ROLE = "acme|analyst|remote"
LATE_ROLE = "acme|tester|oslo"
ON_TIME_POSTINGS = [posting(ROLE, "1", at(70), url="stored")]
LATE_POSTINGS = [
    posting(ROLE, "1", at(70), url="reloaded"),
    posting(ROLE, "1", at(10), url="first", description="Text."),
    posting(ROLE, "1", at(10), url="second"),
    posting(LATE_ROLE, "2", at(5)),
    posting("|unusable|", "3", at(5)),
]


def stop(*_, **__):
    raise OSError("the job was stopped")


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return a warehouse whose snapshot table is missing the raw log's late-arriving rows."""
    warehouse = Warehouse(
        spark,
        tmp_path / "warehouse",
        write_tables(
            tmp_path, job_postings=assign_row_ids(ON_TIME_POSTINGS + LATE_POSTINGS)
        ),
    )
    merge_new_snapshots(raw_log(spark, ON_TIME_POSTINGS), warehouse.snapshots)
    return warehouse


def test_repair_backfills_missing_snapshots_exactly_once_after_interruption(
    warehouse, monkeypatch
):
    raw_df = warehouse.raw_log.read()
    snapshots = warehouse.snapshots
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(files, "rename", stop)
        repair_snapshots(raw_df, snapshots)

    result = repair_snapshots(raw_df, snapshots)
    assert result.skipped == 2
    assert sorted(collect_tuples(result.corrections)) == [
        (
            ROLE,
            1,
            naive_at(10),
            naive_at(70),
            0,
            True,
            True,
            naive_at(70),
            naive_at(70),
            0,
            True,
            False,
        ),
        (
            LATE_ROLE,
            1,
            naive_at(5),
            naive_at(5),
            0,
            False,
            False,
            None,
            None,
            None,
            None,
            None,
        ),
    ]
    stored_rows = collect_tuples(
        snapshots.read().orderBy("ingested_at"), "url", "description"
    )
    assert stored_rows == [(None, None), ("first", "Text."), ("stored", None)]

    rerun = repair_snapshots(raw_df, snapshots)
    assert (rerun.skipped, rerun.corrections.count(), len(snapshots.load_ids())) == (
        0,
        0,
        2,
    )


def test_repair_writes_nothing_when_table_has_duplicate_snapshots(spark, warehouse):
    warehouse.snapshots.append(
        posting_snapshots(stage_postings(raw_log(spark, ON_TIME_POSTINGS)))
    )
    with pytest.raises(CheckFailedError, match="snapshot_id unique"):
        repair_snapshots(warehouse.raw_log.read(), warehouse.snapshots)
    assert warehouse.snapshots.read().count() == 2


def test_repair_command_backfills_marts(warehouse, tmp_path):
    first_load_id = warehouse.snapshots.load_ids()[0]
    cli.main(["repair", warehouse.root, f"--history={tmp_path}"])
    assert warehouse.read("market_trends").count() == 3
    assert warehouse.snapshots.load_ids()[:-1] == [first_load_id]


OSLO = "acme|analyst|oslo"
ROME = "acme|analyst|rome"
OTHER = "acme|tester|"
POSTINGS = assign_row_ids(posting(role, role) for role in (OSLO, ROME, OTHER))
EXTRACTIONS = [
    {"posting_key": role, "skills": ["SQL"], "extracted_at": naive_at(1)}
    for role in (ROME, OSLO, OSLO, "acme|analyst")
]
SCORES = [
    {"posting_key": role, "fit_score": score, "scored_at": naive_at(day)}
    for role, score, day in [(OSLO, 90, 1), (OSLO, 10, 2), (ROME, 20, 2)]
]


@pytest.fixture
def logs(spark):
    inputs = [
        (POSTINGS, schemas.JOB_POSTINGS),
        (EXTRACTIONS, schemas.ENRICHMENT_LOG),
        (SCORES, schemas.FIT_LOG),
    ]
    return [make_df(spark, rows, schema) for rows, schema in inputs]


def test_migration_rekeys_results_and_quarantines_orphans(spark, logs, tmp_path):
    output_dir = str(tmp_path / "migrated")

    def read_migrated(name: str):
        return spark.read.parquet(
            table_path(latest_version_path(spark, output_dir), name)
        )

    assert collect_tuples(
        migration.migrate_role_keys(*logs, output_dir).orderBy("old_key")
    ) == [
        ("acme|analyst", None, 1, 0, None, None, None),
        (OSLO, "acme|analyst", 2, 2, 2, OSLO, ROME),
        (ROME, "acme|analyst", 1, 1, 2, OSLO, ROME),
        (OTHER, "acme|tester", 0, 0, 1, None, None),
    ]
    assert_same_rows(
        read_migrated("job_fit"),
        logs[2].withColumn("posting_key", F.lit("acme|analyst")),
    )
    assert_same_rows(
        read_migrated("job_enrichment_orphans"),
        logs[1].filter("posting_key = 'acme|analyst'"),
    )
    assert [
        read_migrated(name).count()
        for name in ("key_map", "job_enrichment", "job_fit_orphans")
    ] == [3, 3, 0]

    first_run_df = read_migrated("job_enrichment")
    history_dir = write_tables(
        tmp_path, job_postings=POSTINGS, job_enrichment=EXTRACTIONS, job_fit=SCORES
    )
    cli.main(
        ["migrate", str(tmp_path / "warehouse"), output_dir, f"--history={history_dir}"]
    )
    assert latest_version_path(spark, output_dir).endswith("2")
    assert_same_rows(read_migrated("job_enrichment"), first_run_df)


def test_migration_publishes_nothing_when_new_key_is_null(spark, logs, tmp_path):
    with pytest.raises(CheckFailedError, match="new_key not_null"):
        migration.migrate_role_keys(
            *logs, str(tmp_path), lambda: F.nullif("location_norm", F.lit(""))
        )
    assert latest_version_path(spark, str(tmp_path)) is None


def test_migration_publishes_nothing_when_rows_are_lost(
    spark, logs, tmp_path, monkeypatch
):
    monkeypatch.setattr(migration, "stored", lambda df: df.distinct())
    with pytest.raises(migration.MigrationMismatchError, match="job_enrichment"):
        migration.migrate_role_keys(*logs, str(tmp_path))
    assert latest_version_path(spark, str(tmp_path)) is None


SCORE_RESPONSE = json.dumps(
    {"fit_score": 70, "verdict": "possible", "reason": "Close enough."}
)


def make_prompts_df(spark, keys):
    return make_df(
        spark,
        [{"posting_key": key, "prompt": key} for key in keys],
        "posting_key STRING, prompt STRING",
    )


def test_stores_only_valid_responses_and_retries_failures_on_next_run(spark, tmp_path):
    responses = {
        "good": SCORE_RESPONSE,
        "cut": SCORE_RESPONSE[:-1],
        "wordy": SCORE_RESPONSE.replace("70", '"70"'),
    }

    def fake_model(prompt: str) -> str:
        key, _, schema = prompt.partition("\n")
        if key in responses and '"fit_score"' in schema:
            return responses[key]
        raise (
            RequestRefused("wrong key")
            if key == "denied"
            else ServiceBusy("slow down", 3 if key == "told" else None)
        )

    warehouse = Warehouse(spark, tmp_path)
    requests = {"score": make_prompts_df(spark, [*responses, "busy", "denied", "told"])}
    calls_df = run_checked_calls(
        warehouse,
        requests,
        fake_model,
        replace(UNTHROTTLED_LIMITS, backoff_seconds=2),
        at(1),
    )
    assert sorted(
        collect_tuples(
            calls_df,
            "posting_key",
            "attempts",
            "outcome",
            "waited_ms",
            F.isnotnull("error"),
        )
    ) == [
        ("busy", 3, "exhausted", 2000 + 4000, True),
        ("cut", 1, "invalid", 0, True),
        ("denied", 1, "refused", 0, True),
        ("good", 1, "stored", 0, False),
        ("told", 3, "exhausted", 3000 + 4000 + 3000, True),
        ("wordy", 1, "invalid", 0, True),
    ]
    assert collect_tuples(warehouse.fit_log.read().drop("load_id")) == [
        ("good", 70, "possible", "Close enough.", naive_at(1))
    ]

    calls_df = run_checked_calls(
        warehouse, requests, lambda _: responses["good"], UNTHROTTLED_LIMITS
    )
    assert dict(collect_tuples(calls_df, "posting_key", "outcome")) == dict.fromkeys(
        ["busy", "cut", "denied", "told", "wordy"], "stored"
    )
    assert warehouse.fit_log.read().count() == 6


def test_reuses_response_from_interrupted_run_without_calling_model_again(
    spark, tmp_path, monkeypatch
):
    labels = {"seniority": "mid", "remote_type": "hybrid", "role_category": "BI"}
    response = json.dumps(labels | {"skills": [], "min_years_experience": 120})
    warehouse = Warehouse(spark, tmp_path)
    requests = {"extract": make_prompts_df(spark, ["role"])}
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(warehouse.enrichment_log, "append", stop)
        run_checked_calls(warehouse, requests, lambda _: response, UNTHROTTLED_LIMITS)
    run_checked_calls(warehouse, requests, lambda _: "asked twice", UNTHROTTLED_LIMITS)
    assert collect_tuples(
        warehouse.enrichment_log.read(), "posting_key", "min_years_experience"
    ) == [("role", 120)]
