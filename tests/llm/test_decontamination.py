import math
import re

import pytest

from rolewatch.llm.decontamination import (
    OverlapRules,
    benchmark_overlaps,
    drop_contaminated,
)
from rolewatch.operators import keyed
from tests.llm.support import (
    make_documents_df,
    edge_case_rows,
    random_prose,
    assert_rows_equal,
)


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def window_matches_passage(window, passage, rules):
    shingle_size = min(len(window), rules.shingle_words)
    positions = range(len(window) - shingle_size + 1)
    n_matches = sum(
        window[pos : pos + shingle_size] == passage[pos : pos + shingle_size]
        for pos in positions
    )
    return n_matches >= math.ceil(round(rules.containment * len(positions), 9))


def reference_contamination(doc_id, text, items, rules):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item_text)) for item_id, item_text in items
    ):
        window_size = min(len(item_words), rules.window_words)
        for start in range(
            len(item_words) - window_size + 1 if set(item_words) & set(words) else 0
        ):
            for pos in range(len(words) - window_size + 1):
                if window_matches_passage(
                    item_words[start : start + window_size],
                    words[pos : pos + window_size],
                    rules,
                ):
                    hit_positions.update(range(pos, pos + window_size))
                    matched_ids.add(item_id)
    item_ids = sorted(map(str, matched_ids - {None}))
    return (
        doc_id,
        len(words),
        sorted(hit_positions),
        item_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def make_benchmark_df(spark, items):
    return (
        spark.createDataFrame(items, "item_id long, text string")
        .coalesce(2)
        .selectExpr("*", "1 AS words")
    )


@pytest.mark.parametrize(
    ("rules", "broadcast_rows"),
    [(OverlapRules(window_words=6), 10_000), (OverlapRules(8, 2, 0.7), 0)],
)
def test_overlaps_match_brute_force_on_small_vocabulary(
    spark, monkeypatch, rules, broadcast_rows
):
    monkeypatch.setattr(keyed, "BROADCAST_MAX_ROWS", broadcast_rows)
    rows = [
        (doc_id, random_prose(doc_id, doc_id % 40, vocabulary=4))
        for doc_id in range(120)
    ]
    items = [
        (item_id, random_prose(-item_id, item_id, vocabulary=4))
        for item_id in range(3, 16)
    ]
    expected = [reference_contamination(*row, items, rules) for row in rows]
    assert 20 < sum(row[-1] for row in expected) < 100
    assert_rows_equal(
        benchmark_overlaps(
            make_documents_df(spark, rows), make_benchmark_df(spark, items), rules
        ),
        expected,
    )


def test_handles_threshold_boundaries_and_edge_case_rows(spark):
    words = [f"w{i}" for i in range(20)]
    items = [
        (10, " ".join(words)),
        (10, " ".join(words)),
        (9, " ".join(words[:13])),
        (2, "Zoé, ZOÉ"),
        (3, "solo"),
    ]
    items += [(4, None), (5, "?!"), (None, "nameless item")]
    rows = [
        (1, "-".join(words[:13]).upper() + " " + random_prose(1, 247)),
        (2, random_prose(2, 248) + " " + "_".join(words[7:])),
        (3, " ".join([*words[:12], "gap", *words[12:]])),
        (4, "ZOé zoÉ zoé zoé"),
        (5, "solos solo nameless item"),
        *edge_case_rows(),
    ]
    expected = [reference_contamination(*row, items, OverlapRules()) for row in rows]
    assert [
        (len(hits), item_ids, is_contaminated)
        for _, _, hits, item_ids, is_contaminated in expected[:5]
    ] == [
        (13, ["10", "9"], True),
        (13, ["10"], False),
        (0, [], False),
        (2, ["2"], True),
        (3, ["3"], True),
    ]
    docs = make_documents_df(spark, rows, clashing=True)
    assert_rows_equal(
        benchmark_overlaps(docs, make_benchmark_df(spark, items)), expected
    )
    clean_rows = [
        (doc_id, text, "theirs") for doc_id, text in rows if doc_id not in (1, 4, 5)
    ]
    assert_rows_equal(
        drop_contaminated(docs, make_benchmark_df(spark, items)).select(
            "doc_id", "text", "contaminated"
        ),
        clean_rows,
    )


def test_handles_empty_inputs(spark):
    assert_rows_equal(
        benchmark_overlaps(
            make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
        ),
        [(1, 2, [], [], False)],
    )
    assert (
        benchmark_overlaps(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a b")])
        ).collect()
        == []
    )
