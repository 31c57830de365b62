"""Tests for re-extracting and rescoring stale roles. All roles and model responses are synthetic."""

from collections import defaultdict
from pathlib import Path

import pytest

from rolewatch import cli, schemas
from rolewatch.inference.extraction_rules import RuleExtractor
from rolewatch.plans.renewal import renew_stale_results
from rolewatch.plans.warehouse import Warehouse
from tests.support import (
    at,
    connect_duckdb,
    query_reference,
    fetch_rows,
    make_df,
    assign_row_ids,
    posting,
    collect_tuples,
    write_tables,
    naive_at,
)

EXAMPLES_DIR = Path(__file__).parent.parent / "examples"
EDITED, FAILING, SAME, BLANKED = (
    f"{name}|Data Engineer|" for name in ("edited", "failing", "same", "blanked")
)


def reference_changes(data_dir: str, output_dir: Path) -> list[dict]:
    """Append the new extractions to a copy of the tables and return the changes relative to the original."""

    def index_by_role(tables_dir: str, relation: str) -> dict:
        return defaultdict(
            dict,
            {row["posting_key"]: row for row in query_reference(tables_dir, relation)},
        )

    def get_role_skills(tables_dir: str) -> set[tuple]:
        return {
            (row["posting_key"], row["skill"])
            for row in query_reference(tables_dir, "posting_skills")
        }

    new_extractions = query_reference(data_dir, "renewed_extractions")
    tables = {
        name: fetch_rows(connect_duckdb(data_dir), f"FROM {name}")
        for name in schemas.INPUT_TABLES
    }
    updated_dir = write_tables(
        output_dir,
        **tables | {"job_enrichment": tables["job_enrichment"] + new_extractions},
    )
    old_extractions = index_by_role(data_dir, "latest_extractions")
    old_scores = index_by_role(data_dir, "latest_scores")
    new_scores = index_by_role(updated_dir, "main_profile_scores")
    old_skills = get_role_skills(data_dir)
    new_skills = get_role_skills(updated_dir)
    return [
        {
            "posting_key": (role := row["posting_key"]),
            "old_role_category": old_extractions[role]["role_category"],
            "role_category": row["role_category"],
            "skills_added": sorted(
                skill for key, skill in new_skills - old_skills if key == role
            ),
            "skills_removed": sorted(
                skill for key, skill in old_skills - new_skills if key == role
            ),
            "old_fit_score": old_scores[role].get("fit_score"),
            "fit_score": new_scores[role].get("fit_score"),
            "verdict": new_scores[role].get("verdict"),
            "renewed_at": row["extracted_at"],
        }
        for row in new_extractions
    ]


@pytest.fixture
def history(tmp_path):
    latest_descriptions = {
        EDITED: "Now with dbt.",
        FAILING: "Now with dbt.",
        SAME: "SQL.",
        BLANKED: "",
    }
    postings = [
        posting(role, role, at(day), description=text)
        for role in latest_descriptions
        for day, text in ((1, "SQL."), (3, latest_descriptions[role]))
    ]
    extractions = [
        {"posting_key": role, "skills": ["SQL"], "extracted_at": naive_at(2)}
        for role in [*latest_descriptions, EDITED]
    ]
    scores = [{"posting_key": EDITED, "fit_score": 999, "scored_at": naive_at(2)}]
    return write_tables(
        tmp_path,
        job_postings=assign_row_ids(postings),
        job_enrichment=extractions,
        job_fit=scores,
    )


def test_renewal_retries_failed_and_interrupted_work_and_skips_completed_work(
    spark, tmp_path, history
):
    warehouse = Warehouse(spark, tmp_path / "warehouse", history)
    calls = []
    rule_extractor = RuleExtractor(
        make_df(spark, [{"alias": "dbt", "canonical": "dbt"}], schemas.SKILL_ALIASES)
    )

    def renew(failing_key: str = "", interrupt: bool = False):
        def fake_extractor(roles_df):
            calls.append(
                (
                    "extract",
                    *sorted(
                        role for (role,) in collect_tuples(roles_df, "posting_key")
                    ),
                )
            )
            return rule_extractor(roles_df.filter(roles_df.posting_key != failing_key))

        def fake_scorer(roles_df, _):
            calls.append(
                (
                    "score",
                    *sorted(
                        role for (role,) in collect_tuples(roles_df, "posting_key")
                    ),
                )
            )
            if interrupt:
                raise OSError("stopped")
            return roles_df.selectExpr(
                "posting_key",
                "10 * size(skills) AS fit_score",
                "'weak' verdict",
                "'Few.' reason",
            )

        return renew_stale_results(
            warehouse,
            make_df(spark, [], schemas.CANDIDATE_PROFILES),
            fake_extractor,
            fake_scorer,
        )

    with pytest.raises(OSError, match="stopped"):
        renew(FAILING, interrupt=True)
    second_run = renew(FAILING)
    assert (
        second_run.extraction.stored,
        second_run.extraction.failed,
        second_run.scoring.stored,
    ) == (0, 1, 1)
    expected_change = (
        EDITED,
        None,
        "Data Engineer",
        ["dbt"],
        ["SQL"],
        999,
        10,
        "weak",
        naive_at(3, seconds=1),
    )
    assert collect_tuples(second_run.changes) == [expected_change]
    assert collect_tuples(renew().changes, "posting_key", "old_fit_score") == [
        (FAILING, None)
    ]
    assert renew().changes.isEmpty()
    assert calls == [
        ("extract", EDITED, FAILING),
        ("score", EDITED),
        ("extract", FAILING),
        ("score", EDITED),
        ("extract", FAILING),
        ("score", FAILING),
    ]
    assert (
        warehouse.enrichment_log.read().count(),
        warehouse.fit_log.read().count(),
    ) == (7, 3)


def test_renew_command_updates_scores_in_active_matches(spark, tmp_path, history):
    root = str(tmp_path / "warehouse")
    cli.main(
        [
            "renew",
            root,
            f"--history={history}",
            f"--profiles={EXAMPLES_DIR / 'profile.json'}",
            "--limit=1",
        ]
    )
    [(role, score)] = collect_tuples(
        Warehouse(spark, root).read("active_matches"), "posting_key", "fit_score"
    )
    assert role == EDITED and score <= 100
