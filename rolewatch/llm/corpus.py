"""Shared helpers for corpus operators: table reads, the train/holdout split, and document keys."""

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rolewatch.operators.bloom import split_by_keys
from rolewatch.operators.keyed import join_skewed
from rolewatch.sources.tables import table_path

DOC_KEY = "_doc"
NUM_FOLDS = 5
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``pages``, ``benchmark`` or ``labels`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def _fold() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS


def is_held_out() -> Column:
    """Return a predicate that is true for the fifth of documents held out for model evaluation."""
    return _fold().eqNullSafe(0)


def training_rows(df: DataFrame) -> DataFrame:
    """Return the training split. Rows with a null ``doc_id`` are in neither the training nor the holdout split."""
    return df.filter(_fold() != 0)


def document_key() -> Column:
    """Build a non-null join key that sorts by ``doc_id`` and distinguishes different texts with the same id.

    Rows with the same id and text are treated as one document and get the same results.
    """
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("digest")
    ).alias(DOC_KEY)


def keeps_other_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Temporarily rename underscore-prefixed input columns to avoid collisions with the operator's internal ones."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        temp_names = {
            name: f"theirs_{uuid.uuid4().hex}"
            for name in df.columns
            if name.startswith("_")
        }
        result = operator(df.withColumnsRenamed(temp_names), *args, **kwargs)
        return result.withColumnsRenamed(
            {temp_name: name for name, temp_name in temp_names.items()}
        )

    return wrapper


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``docs`` with ``results``, which must have at most one row per :func:`document_key`.

    Documents that definitely have no match bypass the join, so their texts are not shuffled.
    """
    keyed_df = docs.drop(*results.columns).select("*", document_key())
    candidate_df, unmatched_df = split_by_keys(keyed_df, results, [DOC_KEY])
    return (
        join_skewed(candidate_df, results, [DOC_KEY], "left")
        .unionByName(unmatched_df, allowMissingColumns=True)
        .drop(DOC_KEY)
    )


def remove_at_indices(array_col: str, indices_col: str) -> Column:
    """Remove the elements of ``array_col`` at the 0-based indices in ``indices_col``, in linear time."""
    remaining_indices = F.array_except(
        F.sequence(F.lit(0), F.size(array_col) - 1), indices_col
    )
    return F.transform(remaining_indices, lambda index: F.get(array_col, index))
