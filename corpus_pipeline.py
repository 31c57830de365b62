"""Convert raw documents to token ids for training: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All stages process texts
without truncation, return no rows for empty input, and drop any input columns not in ``COLUMNS``, regardless of
name. Each stage documents how it handles null texts and duplicate rows.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rolewatch.llm.corpus import WORD_PATTERN, read_corpus, training_rows
from rolewatch.llm.decontamination import drop_contaminated
from rolewatch.llm.language import (
    UNDETERMINED,
    LanguageModel,
    identify_languages,
    is_identified,
    train_language_model,
)
from rolewatch.llm.line_templates import TemplateRules, drop_recurring_lines
from rolewatch.llm.pieces import PieceModel, encode_pieces
from rolewatch.llm.simhash import drop_near_duplicates
from rolewatch.session import build_session, stored

logger = logging.getLogger(__name__)

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Drop documents that contain no letters or have no known language with a probability of at least 0.5.

    If ``model`` is omitted, train one on the ``lang`` column. If no document is labeled, as in a raw crawl, log a
    warning and keep every document containing a letter. Duplicate rows are kept or dropped together.
    """
    model = model or train_language_model(training_rows(docs))
    if model.languages == (UNDETERMINED,):
        logger.warning(
            "There is no language to learn from; pass a trained model to filter by language"
        )
        return docs.select(COLUMNS).filter(F.col("text").rlike(r"\p{L}"))
    return (
        identify_languages(docs.select(COLUMNS), model)
        .filter(is_identified())
        .select(COLUMNS)
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines matching recurring templates, and drop documents left with no words as a result.

    The first occurrence of each template is kept. Exact and near-duplicate documents are left for the next stage
    rather than reduced to fragments. Null and blank texts are unchanged, and duplicate rows count as one document.
    """
    cleaned_df = drop_recurring_lines(
        docs.select(COLUMNS), TemplateRules(copy_share=0.8), keep_first=True
    )
    filtered_df = cleaned_df.filter(
        (F.col("n_dropped_lines") == 0) | F.col("text").rlike(WORD_PATTERN)
    )
    return filtered_df.withColumn("n_chars", F.length("text").cast("long")).select(
        COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Duplicate rows collapse to one row. All null and blank texts are treated as duplicates of each other.
    """
    return drop_near_duplicates(docs.select(COLUMNS))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark.

    Null and blank texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(
        docs.select(COLUMNS), read_corpus(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ``ids``, their byte ``offsets``, and the ``decoded`` text.

    Null texts are encoded as empty strings. Duplicate rows are encoded independently.
    """
    return encode_pieces(docs.select(COLUMNS), PieceModel.load(), round_trip=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared directory and reading it back."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and tokenize a corpus."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
