"""Detect benchmark contamination in documents with a prefix-filtered set similarity join (Xiao et al., 2008).

A benchmark window is represented as a set of positional word shingles. A passage that contains ``required`` of
a window's ``n`` shingles must contain at least one of any ``n - required + 1``. The window's prefix is that many
of its rarest shingles by corpus frequency, and only prefixes are joined with the documents. Length and position
filters prune the candidates, and the rest are verified against the actual words.

Python only hashes shingles and probes a fixed-size Bloom filter, so most of the corpus is never exploded into
rows. The benchmark may be of any size.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolewatch.llm.batches import (
    Columns,
    flat_map_texts,
    to_list_array,
    map_texts,
    shingle_hashes,
    word_hashes,
)
from rolewatch.llm.corpus import (
    DOC_KEY,
    document_key,
    keeps_other_columns,
    join_document_results,
)
from rolewatch.operators.bloom import BIT_SHIFTS, WORDS, build_bloom_filter
from rolewatch.operators.keyed import broadcast_if_small, join_skewed
from rolewatch.session import materialize, stored

_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else ord(" ") for byte in range(256)
).lower()

Probe = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class OverlapRules:
    """Thresholds for benchmark overlap detection.

    A window is ``window_words`` consecutive words of a benchmark item, or the whole item if it is shorter. It
    matches a passage of the same length that has at least the fraction ``containment`` of its shingles at the
    same positions; 1 requires an exact match. A document is contaminated if matches cover at least one word and
    at least ``min_percent`` percent of its words.
    """

    window_words: int = 13
    shingle_words: int = 3
    containment: float = 1.0
    min_percent: int = 5

    def __post_init__(self):
        if not (
            1 <= self.shingle_words <= self.window_words and 0 < self.containment <= 1
        ):
            raise ValueError(
                "Shingles must fit in a window, and containment must be above 0 and at most 1"
            )


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _split_words(column: str) -> Column:
    return F.split(F.col(column).cast("string"), " ")


def _build_benchmark_windows(benchmark: DataFrame, rules: OverlapRules) -> DataFrame:
    """Return each item's distinct windows, with their ``words`` and their ``shingles`` of ``width`` words."""

    def extract_windows(texts: list[bytes]) -> tuple[np.ndarray, Columns]:
        text_indices, windows, shingles = [], [], []
        for text_index, words in enumerate(map(_tokenize, texts)):
            length = min(len(words), rules.window_words)
            width = min(len(words), rules.shingle_words)
            hashes = shingle_hashes(word_hashes(words), width).view(np.int64)
            for start in range(len(words) - length + 1 if words else 0):
                text_indices.append(text_index)
                windows.append(b" ".join(words[start : start + length]))
                shingles.append(hashes[start : start + length - width + 1])
        return np.array(text_indices, np.int64), [
            windows,
            to_list_array(shingles) if shingles else [],
        ]

    items = benchmark.select(F.col("item_id").cast("string"), "text")
    return (
        flat_map_texts(items, extract_windows, "words binary, shingles array<long>")
        .distinct()
        .withColumn("words", _split_words("words"))
        .withColumn("width", F.size("words") - F.size("shingles") + 1)
        .withColumn(
            "required",
            F.ceil(F.round(F.size("shingles") * rules.containment, 9)).cast("int"),
        )
    )


def _build_probe(shingles_df: DataFrame, widths: list[int]) -> Probe:
    """Build a Bloom filter probe for ``shingles_df``.

    The probe takes a text's words and returns the positions and hashes of the shingles that may be present.
    """
    bloom_words = build_bloom_filter(shingles_df, F.col("shingle")).toArrow()
    bloom_filter = np.zeros(WORDS, np.int64)
    bloom_filter[bloom_words[0].to_numpy()] = bloom_words[1].to_numpy()
    broadcast_filter = shingles_df.sparkSession.sparkContext.broadcast(bloom_filter)

    def probe(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        hashes = word_hashes(words)
        positions = []
        candidates = []
        for width in widths:
            shingles = shingle_hashes(hashes, width).view(np.int64)
            bits = broadcast_filter.value[shingles & (WORDS - 1)]
            might_contain = 1
            for shift in BIT_SHIFTS:
                might_contain &= bits >> (shingles >> shift & 63)
            positions.append(np.flatnonzero(might_contain))
            candidates.append(shingles[positions[-1]])
        return np.concatenate(positions), np.concatenate(candidates)

    return probe


def _build_prefix_index(
    docs: DataFrame, windows: DataFrame, widths: list[int]
) -> DataFrame:
    """Return one row per window and prefix shingle, with the shingle's ``offset`` in the window."""
    window_shingles = windows.select(
        "*", F.posexplode("shingles").alias("offset", "shingle")
    ).drop("shingles")
    probe = _build_probe(window_shingles, widths)

    def count_shingles(texts: list[bytes]) -> tuple[np.ndarray, Columns]:
        shingles, counts = np.unique(
            np.concatenate([probe(_tokenize(text))[1] for text in texts]),
            return_counts=True,
        )
        return np.zeros_like(counts), [shingles, counts]

    partial_counts = flat_map_texts(
        docs.select("text"), count_shingles, "shingle long, uses long"
    )
    counts = partial_counts.groupBy("shingle").agg(F.sum("uses").alias("uses"))
    rarest_first = F.sort_array(F.collect_list(F.struct("uses", "offset", "shingle")))
    return (
        join_skewed(window_shingles, counts, ["shingle"], "left")
        .groupBy("item_id", "words", "width", "required")
        .agg(
            F.slice(rarest_first, 1, F.count("*") - F.col("required") + 1).alias(
                "prefix"
            )
        )
        .select("item_id", "words", "width", "required", F.inline("prefix"))
        .filter(F.col("uses").isNotNull())
    )


def _scan_documents(docs: DataFrame, probe: Probe, context_words: int) -> DataFrame:
    """Return each document's word count (``n_words``) and candidate prefix shingles (``leads``).

    Each candidate includes up to ``context_words`` words on either side of its position.
    """

    def find_candidates(texts: list[bytes]) -> Columns:
        word_counts, candidates = [], []
        for words in map(_tokenize, texts):
            positions, shingles = (array.tolist() for array in probe(words))
            contexts = (
                b" ".join(words[max(pos - context_words, 0) : pos + context_words + 1])
                for pos in positions
            )
            word_counts.append(len(words))
            candidates.append(list(zip(positions, shingles, contexts, strict=True)))
        return word_counts, candidates

    result_ddl = (
        "n_words long, leads array<struct<place: int, shingle: long, context: binary>>"
    )
    return map_texts(docs.select(document_key(), "text"), find_candidates, result_ddl)


def _verify_occurrences(
    scanned_docs: DataFrame, prefixes: DataFrame, context_words: int
) -> DataFrame:
    """Verify candidate window matches and return the ``first`` and ``last`` word position of each occurrence."""
    length = F.size("words")
    first = F.col("place") - F.col("offset")
    length_filter = F.col("n_words") >= length
    position_filter = (first >= 0) & (first + length <= F.col("n_words"))
    passage = F.slice(
        _split_words("context"),
        F.least("place", F.lit(context_words)) - F.col("offset") + 1,
        length,
    )
    matching_positions = F.filter(
        F.sequence(F.lit(1), length - F.col("width") + 1),
        lambda pos: F.slice(passage, pos, "width") == F.slice("words", pos, "width"),
    )
    is_match = F.when(
        length_filter & position_filter,
        (passage == F.col("words")) | (F.size(matching_positions) >= F.col("required")),
    )
    return (
        scanned_docs.select(DOC_KEY, "n_words", F.inline("leads"))
        .join(broadcast_if_small(prefixes), "shingle")
        .filter(is_match)
        .select(
            DOC_KEY, "item_id", first.alias("first"), (first + length - 1).alias("last")
        )
    )


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, rules: OverlapRules
) -> DataFrame:
    windows = materialize(_build_benchmark_windows(benchmark, rules))
    widths = windows.agg(F.collect_set("width")).first()[0] or [rules.shingle_words]
    prefixes = materialize(_build_prefix_index(docs, windows, widths))
    context_words = rules.window_words - 1
    scanned_docs = stored(
        _scan_documents(docs, _build_probe(prefixes, widths), context_words)
    )
    covered_positions = F.transform(
        F.collect_set(F.struct("first", "last")),
        lambda span: F.sequence(span.first, span.last),
    )
    hits = (
        _verify_occurrences(scanned_docs, prefixes, context_words)
        .groupBy(DOC_KEY)
        .agg(
            F.array_distinct(F.flatten(covered_positions)).alias("hit_words"),
            F.collect_set("item_id").alias("item_ids"),
        )
    )
    n_hit_words = F.size("hit_words").cast("long")
    return (
        join_skewed(scanned_docs.drop("leads"), hits, [DOC_KEY], "left")
        .withColumns(
            {
                name: F.sort_array(F.coalesce(name, F.array()))
                for name in ("hit_words", "item_ids")
            }
        )
        .withColumn(
            "contaminated",
            (n_hit_words > 0)
            & (100 * n_hit_words >= rules.min_percent * F.col("n_words")),
        )
    )


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, rules: OverlapRules = OverlapRules()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words``, ``item_ids`` and ``contaminated`` for each row of ``docs``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. ``hit_words`` holds the
    sorted 0-based positions of the words covered by a matching window, and ``item_ids`` the sorted string ids of
    the items with such a window. Null and empty texts have no words. An item with a null id contributes to
    ``hit_words`` but not to ``item_ids``, and duplicate items count once. Texts are never truncated. An empty
    corpus produces no rows, and an empty benchmark produces no hits.
    """
    return _compute_overlaps(docs, benchmark, rules).select(
        f"{DOC_KEY}.doc_id", "n_words", "hit_words", "item_ids", "contaminated"
    )


@keeps_other_columns
def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: OverlapRules = OverlapRules()
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`benchmark_overlaps` flags as contaminated, preserving all columns."""
    contaminated_df = (
        _compute_overlaps(docs, benchmark, rules)
        .filter("contaminated")
        .select(DOC_KEY, F.lit(True).alias("_contaminated"))
    )
    return (
        join_document_results(docs, materialize(contaminated_df.distinct()))
        .filter(F.isnull("_contaminated"))
        .drop("_contaminated")
    )
