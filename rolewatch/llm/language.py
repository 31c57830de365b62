"""Language identification with a byte-level bidirectional GRU.

Texts are split into consecutive segments of ``SEGMENT_BYTES``, so long and short texts are batched the same way.
The network classifies every byte, and a document's probabilities are the mean over its bytes.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolewatch.llm import gru
from rolewatch.llm.batches import Columns, map_texts
from rolewatch.operators.keyed import broadcast_if_small
from rolewatch.session import stored

UNDETERMINED = "und"
SEGMENT_BYTES = 96
SEGMENT_BATCH_SIZE = 1024
EXCERPT_CHARS = 512
TRAINING_BATCH_SIZE = 32


@dataclass(frozen=True)
class LanguageModel:
    """The supported languages and a network with one output class per language."""

    languages: tuple[str, ...]
    network: gru.Network

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return the language probabilities of each text, averaged over its bytes."""
        segments, text_indices = _segment_texts(texts)
        totals = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(text_indices), SEGMENT_BATCH_SIZE):
            batch = slice(start, start + SEGMENT_BATCH_SIZE)
            np.add.at(
                totals,
                text_indices[batch],
                gru.predict_position_probabilities(
                    self.network, segments[batch].T.copy()
                )
                .sum(axis=0)
                .T,
            )
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)


def _segment_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded segments. Return one row per segment and the index of each segment's text."""
    segment_counts = np.array([-(-len(text) // SEGMENT_BYTES) for text in texts])
    symbols = np.full(segment_counts.sum() * SEGMENT_BYTES, gru.PAD, np.int16)
    for text, start in zip(
        texts, (np.cumsum(segment_counts) - segment_counts) * SEGMENT_BYTES, strict=True
    ):
        symbols[start : start + len(text)] = np.frombuffer(text, np.uint8)
    return symbols.reshape(-1, SEGMENT_BYTES), np.repeat(
        np.arange(len(texts)), segment_counts
    )


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def _sample_training_texts(
    labelled_docs: DataFrame, per_language: int, max_rows: int, max_chars: int | None
) -> list[tuple[str, bytes]]:
    """Sample texts by content hash, so that ids, partitioning and duplicates do not affect the model.

    Scaling the hash by a language's distinct text count gives each text's expected rank in that language. This avoids
    a per-language sort, keeps small languages in full, and lets ``max_rows`` cap all languages at the same rank.
    """
    text_hash = F.xxhash64("text")
    valid_docs = labelled_docs.select("lang", "text").filter(_has_letter())
    excerpt = F.col("text")
    if max_chars:
        start = (
            F.pmod(text_hash, F.greatest(F.length("text") - max_chars + 1, F.lit(1)))
            + 1
        )
        excerpt = F.substring("text", start, max_chars)
    language_counts = stored(
        valid_docs.groupBy("lang").agg(
            F.approx_count_distinct(text_hash).alias("count")
        )
    )
    excerpts = (
        valid_docs.join(broadcast_if_small(language_counts), "lang")
        .withColumn("place", (text_hash / 2.0**64 + 0.5) * F.col("count"))
        .filter(F.col("place") <= per_language)
        .select("place", "lang", excerpt.cast("binary").alias("excerpt"))
    )
    sample = excerpts.distinct().orderBy(excerpts.columns).limit(max_rows)
    return [(row.lang, bytes(row.excerpt)) for row in sample.collect()]


def train_language_model(
    labelled_docs: DataFrame,
    *,
    per_language: int = 1000,
    max_rows: int = 50_000,
    excerpt_chars: int | None = EXCERPT_CHARS,
    units: int = 16,
    steps_per_language: int = 60,
    learning_rate: float = 0.03,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows with a null language or no letters.

    The training sample has about ``per_language`` distinct texts per language and at most ``max_rows`` in total. Each
    text contributes ``excerpt_chars`` characters from a random offset, or its full content if that is None. If there
    are no valid rows, the model only predicts ``und``.
    """
    sample = _sample_training_texts(
        labelled_docs, per_language, max_rows, excerpt_chars
    )
    languages = tuple(sorted({lang for lang, _ in sample})) or (UNDETERMINED,)
    labels = np.array([languages.index(lang) for lang, _ in sample])
    rng = np.random.default_rng(seed)

    def next_batch() -> tuple[np.ndarray, np.ndarray]:
        indices = rng.integers(len(sample), size=TRAINING_BATCH_SIZE)
        excerpts = [sample[index][1] for index in indices]
        starts = rng.integers(
            [max(len(excerpt) - SEGMENT_BYTES, 0) + 1 for excerpt in excerpts]
        )
        # Truncate some sequences so the network also learns to classify very short texts.
        ends = starts + np.minimum(
            rng.integers(8, 3 * SEGMENT_BYTES, TRAINING_BATCH_SIZE), SEGMENT_BYTES
        )
        segments, _ = _segment_texts(
            [
                text[start:end]
                for text, start, end in zip(excerpts, starts, ends, strict=True)
            ]
        )
        return segments.T, labels[indices]

    network = gru.init_network(units, len(languages), rng)
    if len(languages) > 1:
        gru.train(
            network, next_batch, steps_per_language * len(languages), learning_rate
        )
    return LanguageModel(languages, network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full ``text``, and its probability as ``score``.

    A text that is null or has no letters gets ``und`` with score 0. Ties go to the first language in sort order.
    Rows are classified independently. Existing ``lang_pred`` and ``score`` columns are replaced; others pass through.
    Texts are never truncated, and empty input gives an empty result.
    """

    def predict_batch(texts: list[bytes]) -> Columns:
        probabilities = model.probabilities(texts)
        return [
            model.languages[index] for index in probabilities.argmax(axis=1)
        ], probabilities.max(axis=1)

    return (
        map_texts(docs, predict_batch, "lang_pred string, score double", keep_text=True)
        .withColumn(
            "lang_pred",
            F.when(_has_letter(), F.col("lang_pred")).otherwise(UNDETERMINED),
        )
        .withColumn(
            "score",
            F.when(F.col("lang_pred") != UNDETERMINED, F.col("score")).otherwise(0.0),
        )
    )


def is_identified(min_score: float = 0.5) -> Column:
    """Return a predicate for :func:`identify_languages` rows with a known language scoring at least ``min_score``."""
    return (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
