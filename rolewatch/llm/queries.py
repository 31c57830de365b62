"""Predefined queries over a directory containing the ``documents``, ``pages``, ``benchmark`` and ``labels`` tables."""

from collections.abc import Iterable
from datetime import datetime, timezone
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rolewatch.llm.capture_index import build_capture_index
from rolewatch.llm.corpus import is_held_out, read_corpus, training_rows
from rolewatch.llm.decontamination import benchmark_overlaps
from rolewatch.llm.filter_audit import audit_filters
from rolewatch.llm.language import identify_languages, train_language_model
from rolewatch.llm.line_templates import drop_recurring_lines
from rolewatch.llm.main_text import extract_main_text
from rolewatch.llm.manifest import (
    LEAF_FIELDS,
    build_manifest,
    compute_merkle_root,
    leaf_digest,
    proof_digest,
)
from rolewatch.llm.passages import cut_repeated_passages
from rolewatch.llm.pieces import PieceModel, encode_pieces
from rolewatch.llm.quality import score_quality
from rolewatch.llm.simhash import simhash_components
from rolewatch.llm.token_ledger import TokenLedger, count_tokens
from rolewatch.llm.toxicity import score_toxicity, train_toxicity_model
from rolewatch.llm.warc import read_archives, resolve_revisits, write_archives
from rolewatch.session import new_scratch_path

# Pages have no capture timestamp, so use a fixed one to keep the WARC records deterministic.
CAPTURED_AT = datetime(2025, 5, 1, tzinfo=timezone.utc)


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return encode_pieces(docs, PieceModel.load(), pack=True, round_trip=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that match a recurring template and report the number removed from each document."""
    return drop_recurring_lines(read_corpus(spark, data_dir).select("doc_id", "text"))


def totals_after_batches(
    spark: SparkSession, batches: Iterable[tuple[str, DataFrame]]
) -> DataFrame:
    """Commit ``batches`` of inserts, updates and deletes to a new ledger and return its totals. Replays are ignored."""
    ledger = TokenLedger(spark, new_scratch_path(spark))
    for batch_id, changes in batches:
        ledger.commit(batch_id, changes)
    return ledger.totals()


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all documents and tokens by source, language and tokenizer version, using a new ledger."""
    return totals_after_batches(
        spark,
        [("count", count_tokens(read_corpus(spark, data_dir), [PieceModel.load()]))],
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in characters."""
    texts = extract_main_text(
        read_corpus(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that nearly duplicate an earlier document and report their sources for each document."""
    return cut_repeated_passages(read_corpus(spark, data_dir).select("doc_id", "text"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 13-gram benchmark overlap (matched word and item counts) and contamination flag."""
    return benchmark_overlaps(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label, using a model trained without the held-out labels."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    model = train_toxicity_model(
        docs, training_rows(read_corpus(spark, data_dir, "labels"))
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text statistics, filter flags and probability of being good quality."""
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return score_quality(read_corpus(spark, data_dir)).select(
        "doc_id", *stat_cols, "base_failed", "kept", "quality"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its connected component of near duplicates."""
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
        "fingerprint"
    )
    return simhash_components(read_corpus(spark, data_dir)).select(
        "doc_id", fingerprint_hex, "component_id"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using a network trained without the held-out documents."""
    docs = read_corpus(spark, data_dir)
    predictions = identify_languages(
        docs.select("doc_id", "text"), train_language_model(training_rows(docs))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return kept, removed, redundant and lost counts by source, ordering of the five basic filters and step."""
    return audit_filters(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, read them back, and return each page's record and capture index position."""
    archive_dir = new_scratch_path(spark)
    write_archives(read_corpus(spark, data_dir, "pages"), archive_dir, CAPTURED_AT)
    index = resolve_revisits(
        build_capture_index(read_archives(spark, archive_dir, payloads=False))
    )
    record_cols = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return index.select(*record_cols, "url_key", "position", "capture_no")


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's Merkle manifest entry and whether its inclusion proof verifies.

    To demonstrate tamper detection, a fifth of the texts are ASCII-lowercased before verification.
    """
    lowercased = F.translate("text", ascii_uppercase, ascii_lowercase)
    tampered = F.when(
        is_held_out(),
        leaf_digest([lowercased if name == "text" else name for name in LEAF_FIELDS]),
    )
    proofs = build_manifest(read_corpus(spark, data_dir), carry=tampered).proofs()
    return proofs.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        proof_digest("proof").alias("proof_sha256"),
        compute_merkle_root(F.coalesce("carried", "leaf"), "proof").alias(
            "folded_root"
        ),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
