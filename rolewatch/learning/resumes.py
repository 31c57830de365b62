"""Rank roles against free-text resumes using TF-IDF vectors and pseudo-relevance feedback (Rocchio, 1971).

All terms are used, with rare terms weighted highest. An initial search retrieves roles that share terms with a
resume. Their terms then expand the query for a second search, which also finds similar roles that use different
vocabulary. Resumes stay on the executors and are never written to a table.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolewatch.learning.features import weighted_tokens, words
from rolewatch.operators.keyed import join_skewed, top_per_key
from rolewatch.session import materialize

FEEDBACK_ROLES = 5
ROLES_PER_BLOCK = 4096
RESUMES_PER_BLOCK = 1024

_ROLE_OUTPUT_COLUMNS = ("posting_key", "company", "title", "url")


def _word_counts(documents: DataFrame, key: str) -> DataFrame:
    exploded = documents.select(key, F.explode("words").alias("word"))
    return exploded.groupBy(key, F.xxhash64("word").alias("term")).agg(
        F.count("*").alias("uses")
    )


def _unit_vectors(weights: DataFrame, key: str) -> DataFrame:
    """Aggregate ``term`` and ``weight`` rows into one L2-normalized sparse ``vector`` per key."""
    entries = F.sort_array(F.collect_list(F.struct("term", "weight"))).alias("entries")
    normalized = F.transform(
        "entries",
        lambda entry: entry.withField("weight", entry.weight / F.col("length")),
    )
    aggregated = weights.groupBy(key).agg(
        entries, F.sqrt(F.sum(F.col("weight") ** 2)).alias("length")
    )
    return aggregated.select(key, normalized.alias("vector"))


def _to_coo_entries(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert a block's sparse vectors to COO arrays of row indices, terms and weights."""
    vectors = block["vector"].combine_chunks()
    terms, weights = vectors.flatten().flatten()
    return (
        pc.list_parent_indices(vectors).to_numpy(),
        terms.to_numpy(),
        weights.to_numpy(),
    )


def _find_nearest_roles(
    roles: DataFrame, resumes: DataFrame, num_blocks: tuple[int, int], count: int
) -> DataFrame:
    """Find the exact ``count`` nearest roles per resume. Tasks load one block pair and emit only its top matches."""

    def score_block_pair(role_block: pa.Table, resume_block: pa.Table) -> pa.Table:
        role_block = role_block.sort_by("posting_key")
        role_rows, role_terms, role_weights = _to_coo_entries(role_block)
        resume_rows, resume_terms, resume_weights = _to_coo_entries(resume_block)
        vocabulary, term_indices = np.unique(
            np.append(role_terms, resume_terms), return_inverse=True
        )
        term_indices, resume_term_indices = np.split(term_indices, [len(role_terms)])
        resume_indices = []
        role_indices = []
        similarities = []
        for resume_index, (start, end) in enumerate(
            pairwise(np.searchsorted(resume_rows, range(len(resume_block) + 1)))
        ):
            query_vector = np.bincount(
                resume_term_indices[start:end],
                resume_weights[start:end],
                len(vocabulary),
            )
            cosines = np.bincount(
                role_rows, role_weights * query_vector[term_indices]
            ).round(6)
            top_indices = np.argsort(-cosines, kind="stable")[:count]
            resume_indices += [resume_index] * len(top_indices)
            role_indices += top_indices.tolist()
            similarities += cosines[top_indices].tolist()
        return pa.table(
            {
                "resume_id": resume_block["resume_id"].take(
                    pa.array(resume_indices, pa.int64())
                ),
                "posting_key": role_block["posting_key"].take(
                    pa.array(role_indices, pa.int64())
                ),
                "similarity": pa.array(similarities, pa.float64()),
            }
        )

    def group_by_block_pair(vectors: DataFrame, partition_axis: int):
        assigned_block = F.array(
            F.pmod(F.hash(vectors.columns[0]), F.lit(num_blocks[partition_axis]))
        )
        for axis, name in enumerate(("role_block", "resume_block")):
            all_blocks = F.sequence(F.lit(0), F.lit(num_blocks[axis] - 1))
            vectors = vectors.withColumn(
                name,
                F.explode(assigned_block if axis == partition_axis else all_blocks),
            )
        return vectors.groupBy("role_block", "resume_block")

    block_pairs = group_by_block_pair(roles, 0).cogroup(group_by_block_pair(resumes, 1))
    candidates = block_pairs.applyInArrow(
        score_block_pair, "resume_id BIGINT, posting_key STRING, similarity DOUBLE"
    )
    return top_per_key(
        candidates.filter("similarity > 0"),
        ["resume_id"],
        [F.desc("similarity"), "posting_key"],
        count,
    )


def match_resumes(
    enriched: DataFrame,
    resumes: DataFrame,
    count: int = 20,
    feedback_weight: float = 0.5,
) -> DataFrame:
    """Return the ``count`` enriched roles most similar to the ``resume`` text of each ``resume_id``.

    ``feedback_weight`` weights the initial search results relative to the resume's own vector, which has weight 1.
    A resume that shares no terms with any role produces no rows.
    """
    metadata_text = F.concat_ws(
        " ", "title", "role_category", "seniority", "location", "remote_type", "skills"
    )
    role_words = weighted_tokens((words(metadata_text), 4), (words("description"), 1))
    roles = materialize(
        enriched.select(*_ROLE_OUTPUT_COLUMNS, role_words.alias("words"))
    )
    num_roles = roles.count()
    role_term_counts = materialize(_word_counts(roles, "posting_key"))
    idf = role_term_counts.groupBy("term").agg(
        F.log((num_roles + 1) / F.count("*")).alias("rarity")
    )
    num_blocks = math.ceil((num_roles or 1) / ROLES_PER_BLOCK), math.ceil(
        (resumes.count() or 1) / RESUMES_PER_BLOCK
    )

    def build_tfidf_vectors(term_counts: DataFrame, key: str) -> DataFrame:
        weights = join_skewed(term_counts, idf, ["term"]).withColumn(
            "weight", F.sqrt("uses") * F.col("rarity")
        )
        return _unit_vectors(weights, key)

    role_vectors = materialize(build_tfidf_vectors(role_term_counts, "posting_key"))
    tokenized_resumes = resumes.select(
        F.col("resume_id").cast("bigint"), words("resume").alias("words")
    )
    resume_vectors = build_tfidf_vectors(
        _word_counts(tokenized_resumes, "resume_id"), "resume_id"
    )
    feedback_roles = join_skewed(
        _find_nearest_roles(role_vectors, resume_vectors, num_blocks, FEEDBACK_ROLES),
        role_vectors,
        ["posting_key"],
    )
    expanded_queries = (
        feedback_roles.select(
            "resume_id",
            "vector",
            F.lit(feedback_weight / FEEDBACK_ROLES).alias("share"),
        )
        .union(resume_vectors.withColumn("share", F.lit(1.0)))
        .select("resume_id", "share", F.inline("vector"))
        .groupBy("resume_id", "term")
        .agg(F.sum(F.col("share") * F.col("weight")).alias("weight"))
    )
    nearest = _find_nearest_roles(
        role_vectors, _unit_vectors(expanded_queries, "resume_id"), num_blocks, count
    )
    return join_skewed(nearest, roles, ["posting_key"]).select(
        "resume_id", "place", *_ROLE_OUTPUT_COLUMNS, "similarity"
    )
