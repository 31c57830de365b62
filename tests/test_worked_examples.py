"""Edge-case tests for analytical queries, using small synthetic tables and hand-computed results."""

import json
from datetime import date

import pytest

from rolewatch.queries.catalog import QUERIES
from tests.support import (
    at,
    assign_row_ids,
    posting,
    collect_tuples,
    write_tables,
    naive_at,
)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(
        query_name: str, postings=(), extractions=(), aliases=()
    ) -> list[tuple]:
        alias_rows = [
            {"alias": alias, "canonical": canonical} for alias, canonical in aliases
        ]
        tables = {
            "job_postings": assign_row_ids(postings),
            "job_enrichment": extractions,
            "skill_aliases": alias_rows,
        }
        return sorted(
            collect_tuples(QUERIES[query_name](spark, write_tables(tmp_path, **tables)))
        )

    return run_query


def seen(name: str, day: float = 0, listing: str = "", **fields) -> dict:
    return posting(f"{name}|x|", name + listing, at(day), **fields)


def make_extraction(name: str, skills=None, day: float = 0, **fields) -> dict:
    return {
        "posting_key": f"{name}|x|",
        "skills": skills,
        "extracted_at": naive_at(day),
        **fields,
    }


def test_extracts_first_plausible_salary_range(run):
    texts = {
        "a": "$40 - $60 an hour, so $80k–$120K a year, later $200,000 to $300,000",
        "b": "$30,000to$10,000",
        "c": "$19,998-$20,000",
        "d": "$1,000,000 - $1000k",
        "e": "$1,000,000 - $1,000,002",
        "f": "$1 - $2 - $90,000",
        "g": "$90,000 or 80,000 - $95,000",
    }
    postings = [seen(name, description=text) for name, text in texts.items()]
    postings += [
        seen("h", description=texts["a"], salary_max=5.0),
        seen("i", description=texts["a"]),
        seen("i", 1),
    ]
    assert run("extract_salary_text", postings) == [
        ("a|x|", "adzuna", 80_000, 120_000, 100_000),
        ("b|x|", "adzuna", 30_000, 10_000, 20_000),
        ("d|x|", "adzuna", 1_000_000, 1_000_000, 1_000_000),
    ]


def test_backfills_salaries_from_earlier_snapshots_and_hourly_rates(run):
    def make_payload(*intervals: str) -> str:
        entries = [{"RateIntervalCode": interval} for interval in intervals]
        return json.dumps(
            {"MatchedObjectDescriptor": {"PositionRemuneration": entries}}
        )

    postings = [
        seen("hidden", 0, salary_min=50_000),
        seen("hidden", 1, salary_max=60_000),
        seen("hidden", 2),
        seen(
            "hourly", salary_min=20, salary_max=30, raw_payload=make_payload("PH", "PA")
        ),
        seen("second", salary_min=25, raw_payload=make_payload("PA", "PH")),
        seen("lower", salary_min=25, raw_payload=make_payload("ph")),
        seen("cut", salary_min=25, raw_payload=make_payload("PH")[:-1]),
        seen("tie", listing="2", salary_min=70_000),
        seen("tie", listing="10", salary_min=20_000),
    ]
    assert run("payload_salary_backfill", postings) == [
        ("hidden|x|", "adzuna:hidden", naive_at(1), False, 60_000, True),
        ("hourly|x|", "adzuna:hourly", naive_at(0), True, 52_000, True),
        ("tie|x|", "adzuna:tie10", naive_at(0), False, 20_000, False),
    ]


def test_extraction_is_stale_when_its_input_differs_from_current_description(run):
    histories = {
        "edited": ["a", "a", "b"],
        "back": ["a", "a", "b", "a"],
        "blank": [None, None, ""],
        "just": ["a", "b"],
    }
    postings = [
        seen(name, day, description=t)
        for name, texts in histories.items()
        for day, t in enumerate(texts)
    ]
    postings += [
        seen("moved", 0, description="a"),
        seen("moved", 3, "2"),
        seen("later", 2, description="a"),
    ]
    extractions = [
        make_extraction(name, day=day)
        for name in (*histories, "moved", "later")
        for day in (0, 1)
    ]
    assert run("stale_enrichment", [*postings, seen("later", 3)], extractions) == [
        ("edited|x|", naive_at(1), naive_at(1), naive_at(2), True),
        ("moved|x|", naive_at(1), naive_at(0), naive_at(3), False),
    ]


def test_flags_volume_below_half_of_trailing_week_average(run):
    postings = [seen("a", day) for day in [*range(7), *range(7), 7]]
    postings += [
        seen("b", 9, source="usajobs", loaded_at=at(9, hours=4, microseconds=offset))
        for offset in (0, 1)
    ]
    assert run("source_volume_monitor", postings) == [
        *(("adzuna", date(2025, 1, day), 2, 0, None, False) for day in range(1, 8)),
        ("adzuna", date(2025, 1, 8), 1, 0, 2, False),
        ("adzuna", date(2025, 1, 9), 0, 0, 13 / 7, True),
        ("adzuna", date(2025, 1, 10), 0, 0, 11 / 7, True),
        ("usajobs", date(2025, 1, 10), 2, 1, None, False),
    ]


def test_open_roles_are_right_censored(run):
    spans = {"a": (0, 0), "b": (0, 2), "c": (1, 3), "open": (18, 20), "d": (0, 5)}
    assert run(
        "time_to_close_curve",
        [seen(name, day) for name, days in spans.items() for day in days],
    ) == [
        ("Other", 0, 5, 1, pytest.approx(0.8)),
        ("Other", 2, 4, 2, pytest.approx(0.4)),
        ("Other", 5, 1, 1, 0),
    ]


def test_weeks_start_on_monday_and_missing_weeks_count_as_zero_demand(run):
    postings = [
        seen("a", 4.99),
        seen("a", 5),
        seen("a", 6),
        seen("b", 11),
        seen("plain", 5),
        seen("a", 19),
    ]
    assert run(
        "skill_demand_trend",
        postings,
        [make_extraction("a", ["SQL"]), make_extraction("b", ["SQL", "sql"])],
    ) == [
        (date(2024, 12, 30), "SQL", 1, 1, 1),
        (date(2025, 1, 6), "SQL", 2, 2 / 3, 1),
        (date(2025, 1, 6), "sql", 1, 1 / 3, 1),
        (date(2025, 1, 20), "SQL", 1, 1, 1),
    ]


def test_lift_counts_each_known_role_with_skills_once(run):
    stacks = {
        "a": ["Go", "golang", "dbt"],
        "b": ["Go", "dbt", "R"],
        "c": ["Go"],
        "none": [],
    }
    extractions = [
        *(make_extraction(name, stack) for name, stack in stacks.items()),
        make_extraction("unknown", ["R", "dbt"]),
    ]
    assert run("skill_pairs", map(seen, stacks), extractions, [("GoLang", "Go")]) == [
        ("Go", "R", 1, 1),
        ("Go", "dbt", 2, 1),
        ("R", "dbt", 1, 1.5),
    ]


def test_skill_salary_is_relative_to_role_category(run):
    salaries = {"a": 50_000, "b": 70_000, "plain": 90_000, "rich": 400_000, "junk": 5}
    postings = [seen(name, salary_min=amount) for name, amount in salaries.items()]
    postings.append(seen("alone", title="Data Engineer", salary_min=200_001))
    stacks = {"a": ["R", "SQL"], "b": ["SQL"], "alone": ["R", "SQL"], "junk": ["Go"]}
    assert run(
        "skill_salary",
        postings,
        [make_extraction(name, stack) for name, stack in stacks.items()],
    ) == [
        ("R", 2, 125_000.5, (0.625 + 1) / 2),
        ("SQL", 3, 70_000, 0.875),
    ]


def test_all_matching_aliases_apply_without_chaining(run):
    aliases = [
        ("pg", "Postgres"),
        ("postgres", "PostgreSQL"),
        ("TF", "Terraform"),
        ("tf", "TensorFlow"),
        ("r", None),
    ]
    skills = [" PG ", "Tf", "R", "\tpg", " ", None]
    actual = run(
        "posting_skills",
        [],
        [make_extraction("a", ["Old"]), make_extraction("a", skills, 1)],
        aliases,
    )
    assert [skill for _, skill in actual] == [
        "\tpg",
        "Postgres",
        "R",
        "TensorFlow",
        "Terraform",
    ]


def test_extraction_timestamp_ties_break_by_value_with_nulls_first(run):
    extractions = [
        make_extraction("a", ["lost"], seniority="junior"),
        make_extraction("a", ["won"], remote_type="remote"),
        make_extraction("b", ["lost"], min_years_experience=10),
        make_extraction("b", ["won"], min_years_experience=9),
        make_extraction("c", ["Z", "lost"]),
        make_extraction("c", ["a"]),
        make_extraction("c", ["Z"]),
    ]
    assert run("posting_skills", [], extractions) == [
        ("a|x|", "won"),
        ("b|x|", "won"),
        ("c|x|", "Z"),
    ]


def test_column_anomaly_requires_baseline_of_seven_recent_days(run):
    days = [*range(8), 8, 17]
    postings = [
        seen("a", day, str(i), url=" " if i else "") for day in days for i in range(10)
    ]
    postings += [seen("a", 8, "more", url=None, remote=False, salary_min=float("nan"))]
    metrics = {
        (row[1].day - 1, row[2]): row[3:] for row in run("column_anomalies", postings)
    }
    assert metrics[6, "url"] == metrics[17, "url"] == (10, 1, 0.1, None, None, False)
    assert metrics[7, "url"] == (10, 1, 0.1, 0.1, 0.0, False)
    assert metrics[8, "url"] == (11, 2, 2 / 11, 0.1, 0.0, True)
    assert (
        metrics[8, "remote"]
        == metrics[8, "salary_min"]
        == (11, 10, 10 / 11, 1.0, 0.0, True)
    )
