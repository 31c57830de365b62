"""Test the filter audit against a brute-force run of every filter permutation."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from rolewatch.llm import filter_audit
from rolewatch.llm.filter_audit import (
    FilterRecipe,
    audit_filters,
    basic_recipe,
    document_failures,
)
from tests.llm.support import (
    make_documents_df,
    edge_case_rows,
    random_prose,
    collect_python_operators,
    assert_rows_equal,
)

LABEL_SCHEMA = "doc_id long, quality int, toxic int"


def reference_failed_filters(rows):
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        same_text_ids = [
            other_id
            for other_id, other_text, *_ in rows
            if other_id is not None and (other_text or "") == text
        ]
        failure_flags = (
            len(words) < 200,
            100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            any(symbol in text for symbol in "#$%&*|"),
            doc_id is not None and min(same_text_ids) < doc_id,
        )
        yield {
            filter_name
            for filter_name, failed in zip("ABCDE", failure_flags, strict=True)
            if failed
        }


def reference_filter_audit(rows, labels):
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[column] == 1} - {None} for column in (1, 2)
    )
    evaluated = [
        (row[3] or "", row[0], failed)
        for row, failed in zip(rows, reference_failed_filters(rows), strict=True)
    ]
    report, shapley = [], Counter()
    for group in {group for group, *_ in evaluated}:
        group_docs = [
            (doc_id, failed)
            for doc_group, doc_id, failed in evaluated
            if doc_group == group
        ]
        for order in permutations("ABCDE"):
            remaining, already_removed = group_docs, []
            for step, name in enumerate(order, 1):
                removed, remaining = [doc for doc in remaining if name in doc[1]], [
                    doc for doc in remaining if name not in doc[1]
                ]
                overlaps = sum(name in failed for _, failed in already_removed), sum(
                    failed == {name} for _, failed in group_docs
                )
                removed_by_label = (
                    sum(doc_id in ids for doc_id, _ in removed)
                    for ids in (good_ids, toxic_ids)
                )
                report.append(
                    (
                        group,
                        "".join(order),
                        step,
                        len(remaining),
                        len(removed),
                        *overlaps,
                        *removed_by_label,
                    )
                )
                shapley[group, name] += len(removed)
                already_removed += removed
    return [(*row, shapley[row[0], row[1][row[2] - 1]]) for row in report]


def random_rows(count):
    rng = random.Random(1)

    def make_text(seed):
        words = random_prose(
            seed, rng.choice([40, 199, 200, 260]), rng.choice([12, 5000])
        )
        return rng.choice([words, words.title()]) + rng.choice(["", "", "|", "\x85é"])

    texts = [make_text(seed) for seed in range(count // 2)]
    sampled_texts = (
        texts[0] if doc_id % 3 == 0 else rng.choice(texts) for doc_id in range(count)
    )
    return [
        (doc_id, text, None, rng.choice(["web", "web", "", None]))
        for doc_id, text in enumerate(sampled_texts)
    ]


def test_report_matches_brute_force_over_all_filter_orders(spark):
    rows = random_rows(240) + [(*row, None, "odd") for row in edge_case_rows()]
    labels = [(doc_id, doc_id % 2, doc_id % 5 // 4) for doc_id in range(0, 300, 3)]
    labels += [
        (9007, 1, None),
        (9007, 0, 1),
        (9007, 1, 1),
        (None, 1, 1),
        (9003, None, None),
    ]
    docs = make_documents_df(spark, rows, clashing=True).selectExpr(
        "*", "0 hash", "0 part", "0 salt", "0 failures", "1 toxic"
    )
    assert_rows_equal(
        audit_filters(docs, spark.createDataFrame(labels, LABEL_SCHEMA)),
        reference_filter_audit(rows, labels),
    )


def test_thresholds_are_strict(spark):
    texts = [
        "a a b b",
        "a a b b b",
        "A" + "😀" * 49,
        "A" + "😀" * 48,
        "a A\x0bb\x0cB" + " " * 100,
    ]
    failures_df = document_failures(
        make_documents_df(spark, list(enumerate(texts))), basic_recipe()
    )
    assert_rows_equal(
        failures_df.select("doc_id", "failures"),
        enumerate([0b1, 0b11, 0b1, 0b101, 0b1]),
    )


def test_hash_collisions_are_not_treated_as_duplicates(spark, monkeypatch):
    monkeypatch.setattr(
        filter_audit, "text_hash", lambda: F.length("text").cast("long")
    )
    rows = [(doc_id, "xyz"[doc_id % 3]) for doc_id in range(60)]
    failures_df = document_failures(
        make_documents_df(spark, rows), FilterRecipe({}, copies="E")
    )
    assert_rows_equal(
        failures_df.select("doc_id", "failures"),
        [(doc_id, int(doc_id > 2)) for doc_id in range(60)],
    )


def test_audits_custom_recipe_by_any_column_without_python_workers(spark):
    docs = make_documents_df(
        spark,
        [
            (1, "a", "en"),
            (2, "a", "en"),
            (3, "bb", "en"),
            (4, "bb", "en"),
            (5, "c", "de"),
        ],
    )
    recipe = FilterRecipe({"s": F.length("text") < 2}, copies="c")
    labels = spark.createDataFrame([], LABEL_SCHEMA)
    report_rows = []
    assert not collect_python_operators(
        spark,
        lambda: report_rows.extend(
            audit_filters(docs, labels, recipe, "lang").collect()
        ),
    )
    assert sorted(row[1:] for row in report_rows if row.part == "en") == [
        ("cs", 1, 2, 2, 0, 1, 0, 0, 3),
        ("cs", 2, 1, 1, 1, 1, 0, 0, 3),
        ("sc", 1, 2, 2, 0, 1, 0, 0, 3),
        ("sc", 2, 1, 1, 1, 1, 0, 0, 3),
    ]


def test_empty_table_returns_empty_report(spark):
    assert (
        audit_filters(
            make_documents_df(spark, []),
            spark.createDataFrame([(1, 1, 1)], LABEL_SCHEMA),
        ).collect()
        == []
    )


@pytest.mark.parametrize("names", [["E"], ["long"], "ABCDFGH"])
def test_recipe_rejects_invalid_names_or_too_many_filters(names):
    with pytest.raises(ValueError, match="filter"):
        FilterRecipe(dict.fromkeys(names), copies="E")
