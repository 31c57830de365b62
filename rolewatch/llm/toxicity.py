"""Toxicity scoring with weak supervision (Ratner et al., "Snorkel", 2017).

Lexicon and regex voters (labeling functions) are applied to every document. A generative label model turns their
votes into probabilistic labels, which train a logistic regression on words and stems that generalizes beyond the
lexicons. Optional gold labels are used to mine additional lexicons and to anchor the label model.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rolewatch.llm.batches import (
    Columns,
    flat_map_texts,
    map_texts,
    shingle_hashes,
    word_hashes,
)
from rolewatch.llm.corpus import DOC_KEY, document_key
from rolewatch.llm.label_model import LabelModel, fit_label_model
from rolewatch.llm.toxicity_voters import (
    TOXIC,
    LexiconVoter,
    TokenizedText,
    Voter,
    standard_voters,
)
from rolewatch.operators.keyed import broadcast_if_small, first_per_key, join_skewed
from rolewatch.session import create_local_dataframe, stored

# Thresholds for mining a toxic term: toxic document count, toxic-to-clean rate ratio and statistical significance.
MIN_TOXIC_DOCS = 2.5
MIN_RATE_RATIO = 10
MIN_LOG_LIKELIHOOD_RATIO = 11
MAX_USES_PER_DOC = 3

LENGTH_SMOOTHING = 50
L2_PENALTY = 0.003
FIT_STEPS = 400


@dataclass(frozen=True)
class ToxicityModel:
    """Classifier parameters, with the voters and label model that produced its training labels."""

    weights: Mapping[str, float]
    bias: float
    voters: Sequence[Voter]
    label_model: LabelModel


def _extract_features(
    tokenized: TokenizedText, vocabulary: frozenset[str]
) -> dict[str, float]:
    """Return smoothed term frequencies, square-root scaled to limit how much long texts dilute abusive terms."""
    length = len(tokenized.words) + LENGTH_SMOOTHING
    return {
        term: math.sqrt(tokenized.terms[term] / length)
        for term in sorted(vocabulary.intersection(tokenized.terms))
    }


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, key: str, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` labeled documents, with each class capped at half of that limit.

    Returns ``text``, ``toxic`` and ``family``, deduplicated by text and label. ``family`` is a MinHash of word
    shingles, so texts that share a long passage usually have the same value.
    """
    is_toxic = F.col("toxic") >= 0.5
    toxic, clean = (
        labels.filter(cond).orderBy(F.xxhash64(key)).limit(max_rows // 2)
        for cond in (is_toxic, ~is_toxic)
    )
    sample = docs.join(
        F.broadcast(toxic.union(clean).select(key, "toxic").distinct()), key
    ).select(key, "text", "toxic")

    def compute_minhashes(texts: list[bytes]) -> Columns:
        hashes = (word_hashes(text.split() or [b""]) for text in texts)
        return [
            [
                shingle_hashes(words, min(len(words), 5)).view(np.int64).min()
                for words in hashes
            ]
        ]

    deduplicated = (
        first_per_key(sample, [key], ["text"]).select("text", "toxic").distinct()
    )
    return stored(
        map_texts(deduplicated, compute_minhashes, "family long", keep_text=True)
    )


def mine_toxic_terms(sample: DataFrame) -> frozenset[str]:
    """Find terms that indicate toxicity in a bounded ``sample`` of ``text``, ``family`` and ``toxic`` probability.

    A term found in most texts of a family is treated as copied content and weighted as a single document.
    Otherwise, near-duplicates would make all their words look toxic. Their other terms keep full weight.
    """

    def count_terms(texts: list[bytes]) -> tuple[np.ndarray, Columns]:
        doc_terms = [TokenizedText(text).terms for text in texts]
        row_indices = np.repeat(
            np.arange(len(texts)), [len(terms) for terms in doc_terms]
        )
        return row_indices, [
            [term for terms in doc_terms for term in terms],
            [n for terms in doc_terms for n in terms.values()],
        ]

    capped_count = F.least("uses", F.lit(MAX_USES_PER_DOC))
    toxic = F.col("toxic").cast("decimal(7, 6)")
    metrics = {
        "toxic_docs": toxic,
        "in_toxic": toxic * capped_count,
        "in_clean": (1 - toxic) * capped_count,
    }
    sizes = F.broadcast(
        sample.groupBy("family").agg(F.count("*").alias("members"))
    )  # Bounded by the sample size
    # Pool single-document families under a null key to keep the first aggregation small.
    with_sizes = sample.join(sizes, "family").withColumn(
        "family", F.when(F.col("members") > 1, F.col("family"))
    )
    is_copied = F.isnotnull("family") & (2 * F.col("holders") > F.col("members"))
    n_copies = F.when(is_copied, F.col("holders")).otherwise(1)
    counts = stored(
        flat_map_texts(with_sizes, count_terms, "term string, uses int")
        .groupBy("family", "members", "term")
        .agg(
            F.count("*").alias("holders"),
            *(F.sum(expr).alias(name) for name, expr in metrics.items()),
        )
        .groupBy("term")
        .agg(
            *(
                F.sum((F.col(name) / n_copies).cast("decimal(18, 6)"))
                .cast("double")
                .alias(name)
                for name in metrics
            )
        )
    )
    total_toxic, total_clean = (
        1 + (total or 0)
        for total in counts.agg(F.sum("in_toxic"), F.sum("in_clean")).first()
    )
    in_toxic = F.col("in_toxic")
    in_clean = F.col("in_clean") + 1e-9
    rate = (in_toxic + in_clean) / (total_toxic + total_clean)
    llr = in_toxic * F.log(in_toxic / total_toxic / rate) + in_clean * F.log(
        in_clean / total_clean / rate
    )
    toxic_terms = counts.filter(
        (F.col("toxic_docs") >= MIN_TOXIC_DOCS)
        & (in_toxic / total_toxic >= MIN_RATE_RATIO * in_clean / total_clean)
        & (llr >= MIN_LOG_LIKELIHOOD_RATIO)
    )
    return frozenset(row.term for row in toxic_terms.select("term").collect())


def weak_labels(
    docs: DataFrame, voters: Sequence[Voter], labels: DataFrame
) -> tuple[DataFrame, LabelModel]:
    """Return each document's key and posterior ``toxic`` probability, plus the label model fitted on all votes."""
    voter_terms = frozenset().union(*(voter.terms for voter in voters))

    def encode_votes(tokenized: TokenizedText) -> int:
        matched_terms = voter_terms.intersection(tokenized.terms)
        return sum(
            voter.fires(tokenized, matched_terms) << bit
            for bit, voter in enumerate(voters)
        )

    def apply_voters(texts: list[bytes]) -> Columns:
        return [[encode_votes(TokenizedText(text)) for text in texts]]

    vote_masks = stored(
        map_texts(
            docs.select("doc_id", document_key(), "text"), apply_voters, "ballot long"
        )
    )
    mask_counts = (
        join_skewed(vote_masks, labels, ["doc_id"], "left")
        .groupBy("ballot", "toxic")
        .count()
        .collect()
    )
    mask_counts.sort(key=lambda row: (row.ballot, str(row.toxic)))
    masks = np.array([row.ballot for row in mask_counts], np.int64)
    vote_matrix = masks[:, None] >> np.arange(len(voters)) & 1
    counts, gold_labels = (
        np.array([row[name] for row in mask_counts], float)
        for name in ("count", "toxic")
    )
    model = fit_label_model(
        vote_matrix, counts, np.array([voter.side for voter in voters]), gold_labels
    )
    posteriors = dict(
        zip(masks.tolist(), model.posteriors(vote_matrix).tolist(), strict=True)
    )
    lookup = create_local_dataframe(
        docs.sparkSession,
        posteriors.items(),
        StructType.fromDDL("ballot long, toxic double"),
    )
    return (
        join_skewed(vote_masks, broadcast_if_small(lookup), ["ballot"]).select(
            DOC_KEY, "toxic"
        ),
        model,
    )


def _fit_classifier(
    sample: DataFrame, vocabulary: frozenset[str]
) -> tuple[dict[str, float], float]:
    """Fit an L2-regularized logistic regression on soft labels.

    Term weights are constrained to be non-negative, so no term can offset an abusive one.
    """
    term_index = {term: index for index, term in enumerate(sorted(vocabulary))}

    def vectorize(texts: list[bytes]) -> Columns:
        vectors = [_extract_features(TokenizedText(text), vocabulary) for text in texts]
        return [[term_index[term] for term in vec] for vec in vectors], [
            list(vec.values()) for vec in vectors
        ]

    table = map_texts(
        sample, vectorize, "slots array<int>, values array<double>"
    ).toArrow()
    rows = pc.list_parent_indices(table["slots"]).to_numpy()
    columns = pc.list_flatten(table["slots"]).to_numpy()
    values = pc.list_flatten(table["values"]).to_numpy()
    targets = table["toxic"].to_numpy()
    # Model the bias as an extra weight on a constant feature of 1.
    rows = np.append(rows, np.arange(len(targets)))
    columns = np.append(columns, np.full(len(targets), len(term_index)))
    values, weights = np.append(values, np.ones(len(targets))), np.append(
        np.zeros(len(term_index)), -1.0
    )
    row_sums = np.bincount(rows, values)
    prev_weights = weights
    for step in range(FIT_STEPS if len(targets) else 0):
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
        scores = (1 + np.tanh(np.bincount(rows, lookahead[columns] * values) / 2)) / 2
        gradient = (
            np.bincount(columns, (scores - targets)[rows] * values, len(weights))
            + L2_PENALTY * lookahead
        )
        curvature = (
            np.bincount(columns, row_sums[rows] * values / 4, len(weights)) + L2_PENALTY
        )
        prev_weights, weights = weights, lookahead - gradient / curvature
        weights[:-1] = weights[:-1].clip(min=0)
    return {
        term: float(weights[index])
        for term, index in term_index.items()
        if weights[index]
    }, float(weights[-1])


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    *,
    extra_voters: Sequence[Voter] = (),
    max_rows: int = 16_000,
) -> ToxicityModel:
    """Train a toxicity model on ``docs`` and optional gold ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Votes are counted over all documents. Lexicons are mined from at most ``max_rows`` gold-labeled documents,
    and the classifier is fitted on at most ``max_rows`` weakly labeled ones. Null labels are ignored, and
    conflicting labels resolve to toxic. With no training data, every text scores below 0.5.
    """
    docs = docs.select("doc_id", "text")
    if labels is None:
        labels = create_local_dataframe(
            docs.sparkSession, [], StructType.fromDDL("doc_id long, toxic int")
        )
    labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    voters = [
        *standard_voters(
            mine_toxic_terms(_sample_training_docs(docs, labels, "doc_id", max_rows))
        ),
        *extra_voters,
    ]
    if len(voters) > 63:
        raise ValueError("At most 63 voters fit in a ballot")
    soft_labels, label_model = weak_labels(docs, voters, labels)
    sample = _sample_training_docs(
        docs.select(document_key(), "text"), soft_labels, DOC_KEY, max_rows
    )
    lexicons = (
        voter.terms
        for voter in voters
        if isinstance(voter, LexiconVoter) and voter.side == TOXIC
    )
    return ToxicityModel(
        *_fit_classifier(sample, mine_toxic_terms(sample).union(*lexicons)),
        voters,
        label_model,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 for each row's full ``text``, without a shuffle.

    Null and empty texts get the lowest score. An existing ``score`` column is replaced; other columns pass through.
    Duplicate rows are each scored, texts are never truncated, and empty input produces an empty result.
    """
    weights = model.weights
    bias = model.bias
    vocabulary = frozenset(model.weights)

    def score_batch(texts: list[bytes]) -> Columns:
        vectors = (_extract_features(TokenizedText(text), vocabulary) for text in texts)
        margins = np.array(
            [
                bias + sum(weights[term] * value for term, value in vec.items())
                for vec in vectors
            ]
        )
        return [(1 + np.tanh(margins / 2)) / 2]

    return map_texts(docs, score_batch, "score double", keep_text=True)
