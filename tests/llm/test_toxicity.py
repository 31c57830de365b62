import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rolewatch.llm import queries
from rolewatch.llm.corpus import is_held_out, read_corpus
from rolewatch.llm.label_model import fit_label_model
from rolewatch.llm.toxicity import score_toxicity, train_toxicity_model
from rolewatch.llm.toxicity_voters import TokenizedText, standard_voters
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    edge_case_rows,
    random_prose,
)

# The abusive phrases in this file are synthetic test data.


def test_label_model_estimates_accuracies_and_discounts_correlated_voters():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(50_000) < 0.2
    fire_rates = np.array([[0.02, 0.05, 0.03, 0.9, 0.2], [0.8, 0.7, 0.6, 0.2, 0.5]])
    votes = rng.random((len(is_toxic), 5)) < fire_rates[is_toxic.astype(int)]
    correlated_votes = votes[:, 4:] ^ (rng.random((len(is_toxic), 2)) < 0.01)
    votes, polarities = np.hstack([votes, correlated_votes]).astype(int), np.array(
        [1, 1, 1, 0, 1, 1, 1]
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(
        patterns, counts, polarities, np.full(len(counts), np.nan), max_steps=300
    )

    true_accuracies = [
        (is_toxic[votes[:, voter] == 1] == polarity).mean()
        for voter, polarity in enumerate(polarities)
    ]
    assert model.accuracies() == pytest.approx(true_accuracies, abs=0.04)
    assert model.correlations()[4, 5] > 0.9 and abs(model.correlations()[0, 1]) < 0.05
    correlated_posterior, independent_posterior = model.posteriors(
        np.array([[0, 0, 0, 0, 1, 1, 1], [1, 1, 0, 0, 0, 0, 0]])
    )
    assert correlated_posterior < 0.3 and independent_posterior > 0.9


@pytest.mark.parametrize(
    ("text", "voters"),
    [
        (
            "You are such an IDIOT!",
            {"stupidity", "personal_attack", "outburst", "few_abusive_terms"},
        ),
        (
            "what the f**k, shut up",
            {"masked_word", "dismissal", "no_abusive_word", "few_abusive_terms"},
        ),
        (
            "Thanks for 2 * 3 idiomatic lines",
            {"courtesy", "no_abusive_word", "few_abusive_terms"},
        ),
    ],
)
def test_expected_voters_fire(text, voters):
    tokenized = TokenizedText(text.encode())
    assert {
        voter.name
        for voter in standard_voters()
        if voter.fires(tokenized, frozenset(tokenized.terms))
    } == voters


def test_weakly_supervised_classifier_learns_unlisted_terms_and_scores_edge_cases(
    spark,
):
    rng = random.Random(0)
    abusive_terms = ["idiot", "scum", "loser", "zorkface", "blarghead"]
    rows = [
        (
            n,
            f"{random_prose(n, 80)} {' '.join(rng.sample(abusive_terms, 4) * (n % 6 == 0))}",
        )
        for n in range(300)
    ]
    model = train_toxicity_model(
        make_documents_df(spark, rows + edge_case_rows(), clashing=True)
    )
    toxic_rows = [
        (1, f"{random_prose(-1, 80)} zorkface blarghead " * 2),
        (2, random_prose(-2, 5000) + " idiot scum loser" * 50),
    ]
    scored_rows = score_toxicity(
        make_documents_df(spark, toxic_rows + edge_case_rows(), clashing=True), model
    ).collect()
    assert len(scored_rows) == len(toxic_rows + edge_case_rows())
    for row in scored_rows:
        assert 0.5 < row.score <= 1 if row.doc_id in (1, 2) else 0 <= row.score < 0.1


def test_classifier_is_robust_to_boilerplate_and_near_duplicates(spark):
    rng = random.Random(1)
    footer = random_prose("footer", 150)
    abusive_terms = [f"zork{letter}face" for letter in "abcdef"]

    def make_text(doc_id):
        return f"{random_prose(doc_id, 12, 300)} {' '.join(rng.sample(abusive_terms, 3) * (doc_id % 5 == 0))} {footer}"

    benign_text = random_prose("innocent", 80).replace("on", "ing")
    rows = [(doc_id, make_text(doc_id)) for doc_id in range(1000)]
    rows += [
        (doc_id, f"{benign_text} {random_prose(doc_id, 1)} {' '.join(abusive_terms)}")
        for doc_id in range(2000, 2500, 5)
    ]
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows], "doc_id long, toxic int"
    )
    model = train_toxicity_model(make_documents_df(spark, rows), labels)
    unseen_rows = [(doc_id, make_text(doc_id)) for doc_id in range(3000, 3250)] + [
        (1, benign_text)
    ]
    scored_df = score_toxicity(
        make_documents_df(spark, unseen_rows, clashing=True), model
    )
    assert_conflicting_columns_preserved(scored_df)
    for row in scored_df.collect():
        terms, length = (
            TokenizedText(row.text.encode()).terms,
            len(row.text.split()) + 50,
        )
        margin = model.bias + sum(
            weight * math.sqrt(terms[term] / length)
            for term, weight in model.weights.items()
        )
        assert row.score == pytest.approx(1 / (1 + math.exp(-margin)))
        assert (row.score >= 0.5) == (row.doc_id % 5 == 0)


def test_held_out_labels_are_predicted_without_leakage(spark, data_dir, tmp_path):
    labels = read_corpus(spark, data_dir, "labels")
    scores = queries.toxicity_scores(spark, data_dir).checkpoint()
    held_out_df = scores.filter("held_out").join(
        labels.dropna(subset="toxic"), "doc_id"
    )
    positive_rates = dict(
        held_out_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rates[1] >= 0.75 and positive_rates[0] <= 0.02

    flipped_labels = labels.withColumn(
        "toxic", F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    )
    flipped_labels.union(flipped_labels).union(
        labels.withColumn("toxic", F.lit(None))
    ).write.parquet(f"{tmp_path}/labels.parquet")
    read_corpus(spark, data_dir).repartition(4).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    retrained_scores = queries.toxicity_scores(spark, str(tmp_path)).select(
        "doc_id", "score"
    )
    assert dict(retrained_scores.collect()) == pytest.approx(
        dict(scores.select("doc_id", "score").collect())
    )


def test_empty_table(spark):
    model = train_toxicity_model(make_documents_df(spark, []))
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []
    assert (
        score_toxicity(make_documents_df(spark, [(1, "idiot")]), model).first().score
        < 0.5
    )
