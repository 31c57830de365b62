"""Tests for snapshots, roles and ghost flags against hand-computed results."""

import hashlib
from datetime import date, datetime

import pytest

from rolewatch.operators import ghosts, history, reports
from rolewatch.plans.market import Market
from tests.support import (
    at,
    collect_by_key,
    posting,
    raw_log,
    collect_dicts,
    collect_tuples,
    naive_at,
)

ACME = "acme|data-engineer|remote"
BETA = "beta|data-analyst|washington-dc"
GAMMA = "gamma|bi-analyst|austin-tx"


def make_market(spark, postings, as_of=None) -> Market:
    return Market({"job_postings": raw_log(spark, postings)}.get, as_of)


@pytest.fixture(scope="module")
def market(spark):
    def parse_ts(text: str) -> datetime:
        return datetime.fromisoformat(f"2024-{text}Z")

    acme = {"title": "Sr. Data Engineer", "remote": True}
    beta = {
        "source": "usajobs",
        "title": "Data Analyst",
        "salary_min": 80_000,
        "salary_max": 100_000,
    }
    duplicate = posting(
        ACME,
        "1",
        parse_ts("03-30T08:00"),
        company="Acme, Inc.",
        salary_min=100_000,
        **acme,
    )
    postings = [
        duplicate,
        duplicate,
        posting(
            ACME,
            "2",
            parse_ts("03-31T08:00"),
            company="Acme",
            salary_min=120_000,
            **acme,
        ),
        posting(
            ACME,
            "9",
            parse_ts("03-31T20:00"),
            company="Acme",
            source="ats:greenhouse",
            **acme,
        ),
        posting(BETA, "7", parse_ts("01-30T23:00"), **beta),
        posting(BETA, "7", parse_ts("03-30T08:00"), **beta),
        posting(
            GAMMA,
            "3",
            parse_ts("03-30T07:59:59"),
            title="BI Analyst",
            salary_min=1,
            salary_max=25,
        ),
        posting("|data-engineer|austin-tx", "4", parse_ts("04-05T08:00")),
    ]
    return make_market(spark, postings, as_of=datetime(2024, 4, 1))


def test_removes_invalid_and_duplicate_rows(market):
    assert (market.stage_postings.count(), market.posting_snapshots.count()) == (7, 6)


def test_lifecycle_uses_calendar_days_and_inclusive_36_hour_window(market):
    columns = (
        "posting_key",
        "repost_count",
        "days_span",
        "is_active",
        "days_since_first_seen",
        "ghost_reason",
    )
    assert sorted(collect_tuples(market.posting_lifecycle, *columns)) == [
        (ACME, 2, 1, True, 2, "reposted 2 times"),
        (BETA, 0, 60, True, 62, "open 60 days"),
        (GAMMA, 0, 0, False, 2, None),
    ]


def test_resolved_posting_uses_latest_snapshot_including_nulls(market):
    acme = collect_by_key(market.resolve_postings)[ACME]
    assert (acme["source"], acme["salary_min"]) == ("ats:greenhouse", None)


def test_trends_count_unnormalized_company_names(market):
    assert collect_tuples(market.market_trends) == [
        (date(2024, 1, 30), 1, 0, 0.0, 1, 1),
        (date(2024, 3, 30), 3, 1, 0.333, 3, 2),
        (date(2024, 3, 31), 1, 1, 1.0, 1, 2),
    ]


def test_benchmarks_include_segments_without_salaries(market):
    assert collect_tuples(
        market.salary_benchmarks,
        "role_category",
        "n_postings",
        "n_with_salary",
        "median_salary",
    ) == [
        ("Data Analyst", 1, 1, 90_000),
        ("Data Engineer", 1, 0, None),
        ("Other", 1, 0, None),
    ]


def test_ghost_summary(market):
    assert collect_tuples(reports.ghost_summary(market.posting_lifecycle)) == [
        (2, 2, 100.0, 1.0, 31.0)
    ]


def test_ghost_rule_thresholds_are_configurable(market):
    flagged_df = ghosts.flag_ghosts(
        market.role_lifecycle, ghosts.GhostRule(min_reposts=3, min_days_open=61)
    )
    assert flagged_df.filter("ghost_suspected").isEmpty()


def test_first_loaded_duplicate_determines_snapshot_role(spark):
    seen_at = at(seconds=5.12)
    market = make_market(
        spark,
        [
            posting("a|x|here", "1", seen_at),
            posting("a|x|there", "1", seen_at, url="u"),
        ],
    )
    snapshot_id = hashlib.md5(b"adzuna:1|2025-01-01 00:00:05.120000").hexdigest()
    assert collect_tuples(market.posting_snapshots, "snapshot_id", "url") == [
        (snapshot_id, None)
    ]
    assert list(collect_by_key(market.role_lifecycle)) == ["a|x|here"]


def test_latest_listing_ties_break_by_code_point(spark):
    market = make_market(
        spark, [posting(listing=name, url=name) for name in ("é", "a", "Z")]
    )
    assert (
        collect_tuples(market.resolve_postings, "url")
        == collect_tuples(market.posting_lifecycle, "url")
        == [("Z",)]
    )


def test_spell_ends_only_when_gap_exceeds_36_hours(spark):
    observations = [
        ("1", at()),
        ("2", at(hours=36)),
        ("1", at(hours=72, microseconds=1)),
        ("3", at(hours=80)),
    ]
    market = make_market(
        spark,
        [posting(listing=listing, seen=seen_at) for listing, seen_at in observations],
    )
    spells_df = history.role_spells(market.posting_snapshots).orderBy("spell_no")
    assert collect_tuples(
        spells_df, "ended_at", "n_listings", "new_listings", "gap_hours"
    ) == [
        (naive_at(hours=36), 2, 2, None),
        (naive_at(hours=80), 2, 1, pytest.approx(36)),
    ]


def test_reverting_to_earlier_values_creates_new_version(spark):
    salaries = {at(0): None, at(9): None, at(9.25): 5.0, at(9.5): None, at(30): None}
    market = make_market(
        spark,
        [
            posting(seen=seen_at, salary_min=amount)
            for seen_at, amount in salaries.items()
        ],
    )
    versions_df = history.listing_change_history(market.posting_snapshots).orderBy(
        "version_no"
    )
    assert collect_tuples(versions_df, "salary_min", "valid_to", "n_snapshots") == [
        (None, naive_at(9.25), 2),
        (5.0, naive_at(9.5), 1),
        (None, None, 2),
    ]


def test_last_day_of_ghost_rate_history_matches_summary(market):
    last_day = collect_dicts(
        ghosts.ghost_rate_history(market.posting_snapshots, market.stage_postings)
    )[-1]
    assert (
        last_day["total_active"],
        last_day["ghost_count"],
        last_day["new_roles"],
    ) == (2, 2, 0)
