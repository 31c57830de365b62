import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rolewatch.llm.corpus import read_corpus
from rolewatch.llm.quality import ABSTAIN, BAD, GOOD, fit_quality_model, score_quality
from tests.llm.support import (
    make_documents_df,
    edge_case_rows,
    random_prose,
    collect_python_operators,
    assert_rows_equal,
)


def reference_quality_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference_without_python_workers(spark):
    rng = random.Random(0)
    fragments = ["a", "A", "é😀", "#|", " ", " ", " ", "\n", "\r\n", "\t", "\xa0"]
    rows = [
        (size, "".join(rng.choices(fragments, k=size))) for size in range(300)
    ] + edge_case_rows()
    repeated_text = f"{random_prose('twice', 25)} {random_prose('twice', 25)} "
    rows += [
        (400, random_prose(0, 49)),
        (401, random_prose(0, 50)),
        (402, repeated_text + random_prose(1, 50)),
        (403, repeated_text + random_prose(1, 49)),
    ]
    assert [reference_quality_metrics(text)[-1] for _, text in rows[-4:]] == [
        True,
        False,
        False,
        True,
    ]
    docs = make_documents_df(spark, [*rows, (404, "la " * 100_000)], clashing=True)
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    expected = [
        *((doc_id, *reference_quality_metrics(text)) for doc_id, text in rows),
        (404, 100_000, 200_000, 0, 0, 100_000, True),
    ]

    def assert_expected_rows():
        assert_rows_equal(
            score_quality(docs).filter("NOT (kept AND base_failed)").select(columns),
            expected,
        )

    assert collect_python_operators(spark, assert_expected_rows) == set()


def test_accuracies_are_recovered_without_labels():
    rng, pattern_counts = random.Random(0), Counter()
    true_accuracies = [
        {GOOD: 0.95, BAD: 0.9},
        {GOOD: 0.7, BAD: 0.8},
        {GOOD: 0.9, BAD: 0.6},
        {GOOD: 0.55, BAD: 0.55},
    ] * 2
    for _ in range(20_000):
        label = GOOD if rng.random() < 0.7 else BAD
        votes = (
            label if rng.random() < accuracy[label] else -label
            for accuracy in true_accuracies[:6]
        )
        pattern_counts[
            tuple(vote if rng.random() < 0.8 else ABSTAIN for vote in votes)
        ] += 1
    model = fit_quality_model(pattern_counts, 6)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracies == [
        pytest.approx(accuracy, abs=0.03) for accuracy in true_accuracies[:6]
    ]
    assert model.probability([GOOD, BAD, ABSTAIN, BAD, ABSTAIN, ABSTAIN]) > 0.5


def test_predictions_match_labels_and_one_bad_vote_does_not_reject(spark, data_dir):
    labels = read_corpus(spark, data_dir, "labels").select(
        "doc_id", (F.col("quality") == 1).alias("good")
    )
    docs = read_corpus(spark, data_dir)
    repeated_line_text = "".join(
        f"{random_prose(seed, 6)} is in {random_prose(-seed - 1, 6)} of the end.\nOh.\n"
        for seed in range(9)
    )
    scored_df = score_quality(
        docs.union(make_documents_df(spark, [(-1, repeated_line_text)]))
    ).filter(~F.col("base_failed"))
    assert (
        scored_df.join(labels, "doc_id")
        .agg(F.avg((F.col("kept") == F.col("good")).cast("int")))
        .first()[0]
        > 0.98
    )
    assert_rows_equal(
        scored_df.filter("doc_id = -1").select("kept", F.array_contains("votes", BAD)),
        [(True, True)],
    )

    good_docs = docs.join(labels.filter("good"), "doc_id")
    assert (
        score_quality(good_docs).filter(~F.col("base_failed") & ~F.col("kept")).count()
        <= 1
    )


def test_posterior_matches_bayes_rule(spark, tiny_dir):
    scored_rows = score_quality(read_corpus(spark, tiny_dir)).collect()
    model = fit_quality_model(
        Counter(tuple(row.votes) for row in scored_rows), len(scored_rows[0].votes)
    )
    for row in scored_rows:
        joint_probabilities = {GOOD: model.good_share, BAD: 1 - model.good_share}
        for vote, accuracy in zip(row.votes, model.accuracies, strict=True):
            for label in (
                joint_probabilities
                if vote != ABSTAIN and accuracy[GOOD] + accuracy[BAD] > 1
                else ()
            ):
                joint_probabilities[label] *= (
                    accuracy[label] if vote == label else 1 - accuracy[label]
                )
        assert row.quality == pytest.approx(
            joint_probabilities[GOOD] / sum(joint_probabilities.values()), abs=1e-9
        )
        assert row.kept == (row.quality >= 0.5 and not row.base_failed)


def test_empty_table(spark):
    assert score_quality(make_documents_df(spark, [])).collect() == []
