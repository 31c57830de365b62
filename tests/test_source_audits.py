"""Tests for search page yield, payload schema drift and score ceilings. All input data is synthetic."""

import json
import random
from collections import defaultdict
from datetime import timedelta

from pyspark.sql import functions as F

from rolewatch import schemas
from rolewatch.operators.matches import score_ceilings
from rolewatch.queries.quality import payload_schema_drift
from rolewatch.sources import drift
from rolewatch.sources.search_yield import page_yield
from tests.support import (
    at,
    connect_duckdb,
    make_df,
    posting,
    raw_log,
    collect_tuples,
    naive_at,
)


def test_page_yield_counts_first_seen_and_exclusive_listings(spark):
    pages = [
        (1, "sql", 1, ["a", "a", "b", "", None]),
        (1, "sql", 4, ["b", "c"]),
        (1, "bi", 1, []),
        (1, "bi", 2, ["after the empty page"]),
        (1, "sql", 5, None),
        (1, "ml", 1, ["after the failure"]),
        (2, "sql", 1, ["a"]),
    ]
    rows = [
        {
            "response_id": response_id,
            "run_id": run_id,
            "source": "adzuna",
            "keyword": keyword,
            "page": page,
        }
        | (
            {}
            if ids is None
            else {
                "status": 200,
                "body": json.dumps({"results": [{"id": id_} for id_ in ids]}),
            }
        )
        for response_id, (run_id, keyword, page, ids) in enumerate(pages)
    ]
    responses_df = make_df(spark, rows, schemas.SEARCH_RESPONSES)
    assert sorted(collect_tuples(page_yield(responses_df).drop("source"))) == [
        ("bi", 1, 1, 0, 0, 0, 0, False),
        ("sql", 1, 2, 0, 6, 3, 2, False),
        ("sql", 4, 1, 0, 2, 1, 1, True),
        ("sql", 5, 1, 1, 0, 0, 0, True),
    ]
    first_page_df = page_yield(responses_df, max_pages=1)
    assert sorted(collect_tuples(first_page_df, "keyword", "sole_listings")) == [
        ("bi", 0),
        ("ml", 1),
        ("sql", 3),
    ]


def test_each_path_and_type_is_counted_once_per_row(spark):
    payloads = [
        ('{"id": {"gone": 1}, "\\u0069d": 7, "a.b": "{}", "a": {"b": "x"}}', at(0)),
        ('{"id": "7", "Id": [[1, 2.5e3], [null, true]]}', at(microseconds=1)),
        ('{"id": 7} and more', at(hours=36, microseconds=1)),
        (None, at(0)),
    ]
    fields_df = drift.profile_payload_fields(
        raw_log(spark, [posting(seen=ts, raw_payload=text) for text, ts in payloads])
    )
    assert sorted(
        collect_tuples(fields_df, "path", "json_type", "n_rows", "share", "is_current")
    ) == [
        ("$", "object", 2, 0.5, True),
        ("$", "unreadable", 2, 0.5, True),
        ("$.Id", "array", 1, 0.25, True),
        ("$.Id[]", "array", 1, 0.25, True),
        ("$.Id[][]", "boolean", 1, 0.25, True),
        ("$.Id[][]", "null", 1, 0.25, True),
        ("$.Id[][]", "number", 1, 0.25, True),
        ("$.a", "object", 1, 0.25, False),
        ("$.a.b", "string", 1, 0.25, False),
        ("$.id", "number", 1, 0.25, False),
        ("$.id", "string", 1, 0.25, True),
    ]


def test_json_skeleton_preserves_fields_and_syntax_errors(spark):
    valid_json = '{"a1": "x\\": 20\\\\", "\\u00e9" : [105, -0.05e+10, "\\u0041\\n😀", {"": null}], "b": true}'
    rng = random.Random(1)

    def mutate_json() -> str:
        pos = rng.randrange(len(valid_json))
        return (
            valid_json[:pos]
            + rng.choice(["", *'"\\:,09-.eu \t{]'])
            + valid_json[pos + rng.choice([0, 1, 1, 5]) :]
        )

    large = [
        json.dumps({"text": 'a"\n' * 200_000}),
        json.dumps({str(i): None for i in range(50_000)}),
    ]
    texts = [
        valid_json,
        "",
        "NaN",
        "012",
        "12",
        '"a"',
        *large,
        large[0][:-2],
        *(mutate_json() for _ in range(5000)),
    ]
    df = make_df(spark, [{"text": text} for text in texts], "text STRING")
    skeletons = dict(collect_tuples(df, "text", drift.json_skeleton(F.col("text"))))
    assert (
        skeletons[valid_json]
        == '{"a1": "", "\\u00e9" : [1, -0.01e+1, "", {"": null}], "b": true}'
    )
    assert skeletons[large[0]] == '{"text": ""}'
    assert [
        text
        for text in texts
        if drift.extract_typed_paths(text) != drift.extract_typed_paths(skeletons[text])
    ] == []


def test_schema_drift_matches_full_payload_traversal(spark, data_dir):
    poll_times = defaultdict(list)
    field_times = defaultdict(list)
    rows = connect_duckdb(data_dir).sql(
        "SELECT source, ingested_at::TIMESTAMP, raw_payload FROM job_postings"
    )
    for source, ingested_at, payload in rows.fetchall():
        poll_times[source].append(ingested_at)
        for field in drift.extract_typed_paths(payload):
            field_times[source, field].append(ingested_at)
    cutoffs = {
        source: max(times) - timedelta(hours=36) for source, times in poll_times.items()
    }
    assert sorted(collect_tuples(payload_schema_drift(spark, data_dir))) == sorted(
        (
            src,
            *field,
            len(times),
            len(times) / len(poll_times[src]),
            min(times),
            max(times),
            max(times) >= cutoffs[src],
        )
        for (src, field), times in field_times.items()
    )


def test_modal_score_uses_latest_scores_and_breaks_ties_by_highest(spark):
    histories = {
        "a": [0],
        "b": [0],
        "c": [99, 60],
        "d": [60],
        "e": [100],
        "f": [0, 101],
        "unknown": [0],
    }
    roles = [
        {"posting_key": key, "source": "adzuna", "remote_type": "remote"}
        for key in "abcdefg"
    ]
    scores = [
        {"posting_key": key, "fit_score": score, "scored_at": naive_at(day)}
        for key, history in histories.items()
        for day, score in enumerate(history)
    ]
    enriched_df = make_df(
        spark, roles, "posting_key STRING, source STRING, remote_type STRING"
    )
    ceilings_df = score_ceilings(enriched_df, make_df(spark, scores, schemas.FIT_LOG))
    assert collect_tuples(ceilings_df) == [("adzuna", "remote", 5, 44.0, 100, 60, 2, 1)]
