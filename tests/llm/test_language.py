import numpy as np
import pytest
from pyspark.sql import functions as F

from rolewatch.llm import gru
from rolewatch.llm.corpus import is_held_out, read_corpus, training_rows
from rolewatch.llm.language import (
    LanguageModel,
    identify_languages,
    is_identified,
    train_language_model,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    edge_case_rows,
    assert_rows_equal,
)


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    return read_corpus(spark, data_dir)


@pytest.fixture(scope="module")
def model(docs):
    return train_language_model(training_rows(docs))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.Network(
        *(param.astype(np.float64) for param in gru.init_network(3, 2, rng))
    )
    symbols = np.array([[1, 2, 0], [2, 2, 1], [0, 1, gru.PAD], [1, gru.PAD, gru.PAD]])
    labels = np.array([0, 1, 1])

    def compute_loss():
        label_probabilities = gru.predict_position_probabilities(network, symbols)[
            :, labels, np.arange(3)
        ]
        return -np.log(label_probabilities[symbols != gru.PAD]).mean()

    for weights, gradient in zip(
        network, gru.gradients(network, symbols, labels), strict=True
    ):
        perturbation = rng.normal(0, 1e-6, weights.shape)
        loss_before = compute_loss()
        weights += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_network_is_bidirectional_and_ignores_padding():
    network = gru.init_network(4, 2, np.random.default_rng(0))
    symbols = np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]]).T
    middle_probabilities = gru.predict_position_probabilities(network, symbols)[1, 0]
    assert len(set(middle_probabilities)) == 3
    padded_probabilities = gru.predict_position_probabilities(
        network, np.vstack([symbols, np.full((5, 3), gru.PAD)])
    )
    assert (
        padded_probabilities[1, 0] == pytest.approx(middle_probabilities)
        and not padded_probabilities[3:].any()
    )


def test_held_out_accuracy(docs, model):
    predictions = identify_languages(
        docs.filter(is_held_out()).dropna(subset=["text", "lang"]), model
    )
    is_correct = (F.col("lang") == F.col("lang_pred")) & is_identified()
    assert predictions.agg(F.avg(is_correct.cast("int"))).first()[0] >= 0.98


def test_probabilities_are_pooled_over_the_full_text(docs, model):
    texts = dict(
        docs.filter("length(text) > 3000 AND text NOT RLIKE '[!|#]'")
        .select("lang", "text")
        .collect()
    )
    mixed_text = texts["de"].encode()[:3000] + texts["en"].encode()[:3000] * 3
    probabilities = dict(
        zip(model.languages, model.probabilities([mixed_text])[0], strict=True)
    )
    assert (probabilities["de"], probabilities["en"]) == pytest.approx(
        (0.25, 0.75), abs=0.04
    )


def test_held_out_rows_and_partitioning_do_not_affect_the_model(docs):
    relabelled = docs.withColumn(
        "lang", F.when(is_held_out(), "xx").otherwise(F.col("lang"))
    ).repartition(5)
    baseline, retrained = (
        train_language_model(training_rows(df), steps_per_language=2)
        for df in (docs, relabelled)
    )
    assert baseline.languages == retrained.languages == ("de", "en", "es", "fr")
    assert all(map(np.array_equal, baseline.network, retrained.network))


def test_duplicate_texts_do_not_affect_the_model(spark, docs):
    french_row = (
        docs.filter("lang = 'fr'")
        .select("lang", "text")
        .orderBy(F.length("text"), "text")
        .first()
    )
    duplicates = spark.range(200_000).select(
        F.lit("fr").alias("lang"), F.lit(french_row.text).alias("text")
    )
    training_dfs = (docs, docs.select("lang", "text").union(duplicates))
    baseline, retrained = (
        train_language_model(df, steps_per_language=2, excerpt_chars=None)
        for df in training_dfs
    )
    assert baseline.languages == retrained.languages == ("de", "en", "es", "fr")
    assert all(map(np.array_equal, baseline.network, retrained.network))


def reference_probabilities(network, text):
    """Compute mean language probabilities with a byte-by-byte GRU forward pass."""

    def softsign(values):
        return values / (1 + abs(values))

    def iter_logits(direction, symbols):
        state = np.zeros(network.inputs.shape[-1])
        for symbol in symbols:
            input_proj = network.inputs[direction, :, symbol]
            hidden_proj = state @ network.recurrent[direction]
            reset, update = (1 + softsign(input_proj[:2] + hidden_proj[:2])) / 2
            state = (1 - update) * state + update * softsign(
                input_proj[2] + reset * hidden_proj[2]
            )
            yield network.output[direction] @ state

    probabilities = []
    for segment in (text[start : start + 96] for start in range(0, len(text), 96)):
        logits = (
            np.array(list(iter_logits(0, segment)))
            + list(iter_logits(1, segment[::-1]))[::-1]
            + network.bias[:, 0]
        )
        probabilities += list(
            np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)
        )
    return np.mean(probabilities, axis=0)


def test_predictions_match_reference_forward_pass(docs, model):
    for row in identify_languages(
        docs.filter("length(text) BETWEEN 20 AND 400"), model
    ).take(40):
        probabilities = reference_probabilities(model.network, row.text.encode())
        assert row.lang_pred == model.languages[probabilities.argmax()]
        assert row.score == pytest.approx(probabilities.max(), abs=1e-4)


def test_ties_resolve_to_the_first_language(spark):
    network = gru.init_network(2, 2, np.random.default_rng(0))
    uniform_model = LanguageModel(
        ("de", "en"), network._replace(output=0 * network.output)
    )
    predictions = identify_languages(
        make_documents_df(spark, [(1, "either")], clashing=True), uniform_model
    )
    assert_rows_equal(predictions.select("lang_pred", "score"), [("de", 0.5)])
    assert_conflicting_columns_preserved(predictions)


def test_edge_case_rows(spark, model):
    rows = identify_languages(
        make_documents_df(spark, edge_case_rows(), clashing=True), model
    ).collect()
    assert len(rows) == len(edge_case_rows())
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in model.languages and 0.25 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_training_on_empty_or_single_language_data(spark):
    empty_df = make_documents_df(spark, [])
    single_lang_df = make_documents_df(
        spark, [(1, "hello", "en"), (2, "12", "de"), (3, "hi", None)]
    )
    empty_model = train_language_model(empty_df)
    assert identify_languages(empty_df, empty_model).collect() == []
    assert_rows_equal(
        identify_languages(single_lang_df, empty_model).select("lang_pred", "score"),
        [("und", 0.0)] * 3,
    )
    predictions = identify_languages(
        single_lang_df, train_language_model(single_lang_df)
    )
    assert_rows_equal(
        predictions.select("doc_id", "lang_pred"), [(1, "en"), (2, "und"), (3, "en")]
    )
