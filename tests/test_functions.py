"""Tests for column expressions against hand-computed expected values."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from rolewatch.functions import identity, json_text, numbers, text, times
from tests.support import make_df, collect_tuples


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


TEXT_CASES = {
    identity.normalize_company: {
        "Acme, Inc.": "acme",
        "  The ACME Company ": "acme",
        "Acme Corporation": "acme-corporation",
        "Acme L.L.C.": "acme-l-l-c",
        "Co-op Foods": "op-foods",
        "Coöperative": "co-perative",
        "acme_inc": "acme-inc",
        "AT&T": "at-t",
        "Nestlé": "nestl",
        "The Company": "",
        "株式会社": "",
        None: "",
    },
    identity.normalize_title: {
        "Sr. Analytics Engineer II (Remote)": "analytics-engineer",
        "Contract Specialist (Senior)": "specialist",
        "Full-Time Data Analyst IV": "data-analyst",
        "Parttime Analyst, full  time": "analyst-full-time",
        "Data Engineer VI": "data-engineer-vi",
        "On-site Data Engineer": "on-site-data-engineer",
        "I/O Engineer": "o-engineer",
        "Staff Lead": "",
    },
    identity.normalize_location: {
        "Remote - US": "remote",
        "Not REMOTE": "remote",
        "Washington, DC": "washington-dc",
        "": "",
        None: "",
    },
    text.is_relevant_title: {
        "BI Analyst": True,
        "Head of Analytics": True,
        "Head of BI": True,
        "Product Analyst": False,
        "Mobile Engineer": False,
        "BI-Developer": False,
    },
    text.title_category: {
        "BI Analytics Engineer": "Analytics Engineer",
        "DATA ENGINEERING LEAD": "Data Engineer",
        "Senior BI Developer": "BI",
        "BI Analyst": "Other",
        None: "Other",
    },
    text.mentions_remote: {"REMOTEly": True, "Austin": None, None: None},
    numbers.parse_number: {
        "85000.0": 85000,
        " -3 ": -3,
        "1.2E7": 12e6,
        "": None,
        "1,000": None,
        "NaN": None,
        "12d": None,
    },
    times.parse_iso_time: {
        "2025-03-09T02:30:00.123456+00:00": utc(2025, 3, 9, 2, 30, 0, 123456),
        "2025-03-09T02:30:00.0000": utc(2025, 3, 9, 2, 30),
        "2025-03-01T23:00:00-05:00": utc(2025, 3, 2, 4),
        "2025-03-01 08:00+0130": utc(2025, 3, 1, 6, 30),
        "2025-03-01T08:00": utc(2025, 3, 1, 8),
        "2025-03-01": utc(2025, 3, 1),
        "20250301T080000Z": utc(2025, 3, 1, 8),
        "20250301T0800-0130": utc(2025, 3, 1, 9, 30),
        "2025-03-01T08:00:00,5Z": utc(2025, 3, 1, 8, 0, 0, 500000),
        "2025-03-01T08:00:00.1234569+01": utc(2025, 3, 1, 7, 0, 0, 123456),
        "2025-03-01T08Z": utc(2025, 3, 1, 8),
        "2025-03-01T08.25": utc(2025, 3, 1, 8, 15),
        "2025-02-28T24:00:00Z": utc(2025, 3, 1),
        "2025-W09-6T08:00": utc(2025, 3, 1, 8),
        "2025-W01-1": utc(2024, 12, 30),
        "2024-366": utc(2024, 12, 31),
        "2025-366": None,
        "2025-W53-1": None,
        "20250230": None,
        "2025-03-01T24:01": None,
        "2025-03-01T08:60": None,
        "2025-02-30T00:00:00Z": None,
        "2025": None,
        "now": None,
        "": None,
    },
    times.parse_epoch_millis: {
        "1700000000123": utc(2023, 11, 14, 22, 13, 20, 123000),
        "soon": None,
        "1.5": None,
        "9" * 18: None,
        "9" * 30: None,
        None: None,
    },
    # The malformed JSON in the next two groups is synthetic test data.
    json_text.is_json_object: {
        "{}": True,
        ' {"a": [1, {"b": null}]}\n': True,
        '{"a": [1': False,
        '{"a": 1} more': False,
        '{"a": 1}, {"a": 2}': False,
        '{"a": 1},"x":1': False,
        '{"a": 1},"reached":true} junk': False,
        '{"a": 1},': False,
        '{"a": 1}]': False,
        '{"a": 1}}': False,
        "{'a': 1}": False,
        "{\"a\": 'b'}": False,
        '{"a": "raw\nline feed"}': False,
        '{"a": [1, oops, 2]}': False,
        '{"a": 1, "a": 2}': True,
        "[{}]": False,
        "": False,
        None: False,
    },
    json_text.is_json_array: {
        "[]": True,
        "[[1], 2]": True,
        "[1, 2": False,
        "[1]]": False,
        '[1],"x":1': False,
        "[1],[2]": False,
        "{}": False,
    },
}


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_text_expression(spark, function):
    cases = TEXT_CASES[function]
    df = make_df(spark, [{"text": input_text} for input_text in cases], "text STRING")
    assert dict(collect_tuples(df.select("text", function(F.col("text"))))) == cases


def test_salary_range_check_applies_only_to_the_midpoint(spark):
    cases = {
        (100_000, 140_000): 120_000,
        (20_000, None): 20_000,
        (None, 1_000_000): 1_000_000,
        (1, 99_999): 50_000,
        (19_999, None): None,
        (1, 25): None,
        (None, None): None,
    }
    df = make_df(
        spark,
        [{"salary_min": low, "salary_max": high} for low, high in cases],
        "salary_min DOUBLE, salary_max DOUBLE",
    )
    assert {
        (low, high): mid
        for low, high, mid in collect_tuples(df.select("*", numbers.salary_midpoint()))
    } == cases


def test_ratios_round_exact_halves_away_from_zero(spark):
    cases = {
        (201, 400): 0.503,
        (-201, 400): -0.503,
        (1, 3): 0.333,
        (1, 0): None,
        (10**15, 3 * 10**15): 0.333,
    }
    df = make_df(spark, [{"a": a, "b": b} for a, b in cases], "a BIGINT, b BIGINT")
    ratios = collect_tuples(
        df.select("a", "b", numbers.rounded_ratio(F.col("a"), F.col("b"), 3))
    )
    assert {(a, b): ratio for a, b, ratio in ratios} == cases


def test_utc_timestamps_ignore_session_time_zone_dst(spark):
    instants = [
        utc(2025, 3, 9, 2, 30),
        utc(2025, 11, 2, 5, 30),
        utc(2025, 11, 2, 6, 30, 5, 120000),
    ]
    df = make_df(
        spark, [{"instant": instant} for instant in instants], "instant TIMESTAMP"
    )
    formatted_df = df.select(times.format_timestamp_micros(times.to_utc_ntz("instant")))
    assert collect_tuples(formatted_df) == [
        (f"{instant:%Y-%m-%d %H:%M:%S.%f}",) for instant in instants
    ]
