"""Find and remove passages that are near duplicates of a passage in an earlier document.

1. Each text is indexed as :mod:`compact windows <.compact_windows>` under several hash functions.
2. A window *collides* with the first window in the corpus that has the same min-hash. A passage shared by a third
   of all documents therefore costs one comparison per document, not one per pair.
3. Overlapping collisions with the same source document are merged into a chain. A chain is a candidate if enough
   hash functions vote for it.
4. Words are fetched only for the candidates, which are verified by exact Jaccard similarity.
5. The first occurrence of a min-hash may be a fragment or a distant variant, which can mask a closer source.
   Unmatched subsequences therefore probe for their rarest shingles using a :mod:`lossless prefix filter
   <.prefix_filter>`. Step 4 is repeated with the most typical posting (occurrence) of each shingle, and then with
   one plausible posting from increasingly large samples. A subsequence leaves the search at its first match. Of
   the remaining probes, one representative per family is compared with all postings, and the other members only
   with the postings that it matched.
6. These subsequences are also grouped by their full content, so that a near match never truncates an exact one.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from enum import IntEnum
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from rolewatch.llm import batches
from rolewatch.llm.batches import Columns
from rolewatch.llm.compact_windows import (
    find_candidate_alignments,
    compact_windows,
    coverage,
    find_first_shared_shingle,
    jaccard,
    find_first_indices,
    runs,
    subsequence_digests,
    word_ids,
)
from rolewatch.llm.corpus import (
    DOC_KEY,
    document_key,
    keeps_other_columns,
    join_document_results,
)
from rolewatch.llm.hash_counts import count_shared_hashes
from rolewatch.llm.prefix_filter import SKETCH_WORDS, PrefixFilter
from rolewatch.operators.bloom import prefilter, split_by_keys
from rolewatch.operators.keyed import first_per_key, join_skewed
from rolewatch.operators.quality import union_all
from rolewatch.session import stored

# Approximate number of postings per shingle from which each stage picks one. The last stage takes all that may match.
HOLDERS_BY_STAGE = (1, 16, 256, None)

_DOC_KEY_TYPE = "struct<doc_id: long, digest: long>"
_WINDOW_SCHEMA = (
    f"{DOC_KEY} {_DOC_KEY_TYPE}, node int, first int, last int, signature long"
)
_SKETCH_COLUMNS = [f"bits{word}" for word in range(SKETCH_WORDS)]
_LOW_32_BITS_MASK = (1 << 32) - 1
_WORD_WITH_SPACE = r"(?:^\s++)?\S++\s*+"


class _IntervalKind(IntEnum):
    """The type of a document interval. ``PASSAGE`` spans word positions; the others span subsequence starts."""

    PASSAGE = 0
    MATCHED = 1
    VERBATIM = 2
    FIRST_HOLDER = 3
    COLLIDES_WITHIN = 4
    COLLIDES_ACROSS = 5

    def rows(self) -> Column:
        return F.col("kind") == self.value


@dataclass(frozen=True)
class PassageRules:
    """Two sequences of ``min_words`` words are near duplicates if their shingle sets reach Jaccard ``similarity``.

    A pair is compared if at least ``min_votes`` of ``hashes`` min-hashes agree. With the defaults, recall is 99.3%
    for pairs right at the threshold and 100% for exact duplicates, regardless of how many other documents contain
    those min-hashes.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 5
    min_votes: int = 2

    def __post_init__(self):
        if not (
            1 <= self.shingle_words <= self.min_words < 4096
            and 1 <= self.min_votes <= self.hashes < 32
        ):
            raise ValueError(
                "Shingles must fit in under 4,096 words, and votes must be from 1 to at most 31 hashes"
            )

    @property
    def span(self) -> int:
        """The number of shingles in a subsequence."""
        return self.min_words - self.shingle_words + 1

    def shingles(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the shingle hashes of a word sequence."""
        return batches.shingle_hashes(word_ids, self.shingle_words)


def _get_word_hashes(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return the hashed ``words`` for a superset of the ``wanted`` documents, deduplicated by document key."""

    def hash_words(text_batch: list[bytes]) -> Columns:
        return [pa.ListArray.from_arrays(*word_ids(text_batch))]

    words = batches.map_texts(
        prefilter(texts, wanted, [DOC_KEY]), hash_words, "words array<int>"
    )
    # Cast to the exact type of the stored keys so that a join can reuse the deduplication shuffle.
    return words.withColumn(DOC_KEY, F.col(DOC_KEY).cast(_DOC_KEY_TYPE)).dropDuplicates(
        [DOC_KEY]
    )


def _index_texts(texts: DataFrame, rules: PassageRules) -> DataFrame:
    """Compute each text's number of ``starts`` and its compact windows, as ``signatures`` and packed ``extents``."""

    def index_batch(text_batch: list[bytes]) -> Columns:
        bounds, words = word_ids(text_batch)
        lengths = (np.diff(bounds) - rules.shingle_words + 1).clip(min=0)
        shingles = rules.shingles(words)[batches.concat_ranges(bounds[:-1], lengths)]
        row_starts = np.cumsum(lengths) - lengths
        parts = []
        for hash_index in range(rules.hashes):
            shingles = batches.mix64(shingles)
            rows, nodes, firsts, lasts = compact_windows(shingles, lengths, rules.span)
            extents = (
                nodes << 32 | (nodes - firsts) << 20 | (nodes - lasts) << 8 | hash_index
            )
            parts.append(
                np.stack(
                    [rows, shingles[row_starts[rows] + nodes].view(np.int64), extents]
                )
            )
        windows = np.hstack(parts)
        rows, *fields = windows.take(windows[0].argsort(kind="stable"), axis=1)
        offsets = np.searchsorted(rows, range(len(text_batch) + 1))
        return [
            lengths - rules.span + 1,
            *(pa.ListArray.from_arrays(offsets, field) for field in fields),
        ]

    return batches.map_texts(
        texts, index_batch, "starts int, signatures array<long>, extents array<long>"
    )


def _find_exact_duplicates(indexed: DataFrame, rules: PassageRules) -> DataFrame:
    """Return each exact duplicate of an earlier text as a single passage, so that the search can skip it."""
    texts = indexed.filter(F.col("starts") > 0).select(
        DOC_KEY,
        F.struct(f"{DOC_KEY}.digest", F.get("signatures", 0).alias("signature")).alias(
            "content"
        ),
        (F.col("starts") + rules.min_words - 2).alias("last"),
    )
    originals = texts.groupBy("content").agg(F.min(DOC_KEY).alias("source"))
    copies = join_skewed(texts, originals, ["content"]).filter(
        F.col(DOC_KEY) != F.col("source")
    )
    return copies.drop("content").withColumns(
        {"first": F.lit(0), "source_first": F.lit(0), "similarity": F.lit(1.0)}
    )


def _shared_windows(indexed: DataFrame, copies: DataFrame) -> DataFrame:
    """Return a superset of the windows whose signature occurs in multiple documents, excluding ``copies``.

    Most signatures occur once. Counting just the signatures first keeps those windows out of all shuffles.
    """
    possible_copies, non_copies = split_by_keys(indexed, copies, [DOC_KEY])
    originals = non_copies.unionByName(
        join_skewed(possible_copies, copies, [DOC_KEY], "left_anti")
    )
    shared = count_shared_hashes(originals, "signatures").withColumnRenamed(
        "hash", "signature"
    )
    exploded = originals.select(
        DOC_KEY, "extents", F.posexplode("signatures").alias("at", "signature")
    )

    def extract_bits(offset: int, width: int) -> Column:
        return F.shiftright("extent", offset).bitwiseAND((1 << width) - 1).cast("int")

    node = extract_bits(32, 31)
    hash_bit = F.call_function("shiftleft", F.lit(1), extract_bits(0, 8))
    return (
        prefilter(
            exploded.withColumn("extent", F.get("extents", "at")), shared, ["signature"]
        )
        .select(
            DOC_KEY,
            node,
            node - extract_bits(20, 12),
            node - extract_bits(8, 12),
            "signature",
            hash_bit,
        )
        .toDF(DOC_KEY, "node", "first", "last", "signature", "hash_bit")
    )


def _place() -> Column:
    return F.struct(DOC_KEY, "node", "first", "last")


def _collisions(pairs: DataFrame) -> DataFrame:
    """Convert windows paired with an earlier occurrence (``holder``) into collisions with source positions."""
    return pairs.select(
        DOC_KEY,
        "first",
        "last",
        "hash_bit",
        F.col("holder")[DOC_KEY].alias("source"),
        F.col("holder.first").alias("source_first"),
        F.col("holder.last").alias("source_last"),
        (F.col("holder.node") - F.col("node")).alias("shift"),
    )


def _with_first_occurrences(windows: DataFrame) -> DataFrame:
    first_occurrences = first_per_key(
        windows.select("signature", _place().alias("holder")), ["signature"], ["holder"]
    )
    return join_skewed(windows, first_occurrences, ["signature"]).filter(
        F.col("holder") < _place()
    )


def _group_overlapping_intervals(intervals: DataFrame) -> GroupedData:
    """Group transitively overlapping ``[first, last]`` intervals for each document and source."""
    # Sorting on one number is several times faster than on two structs.
    window_spec = Window.partitionBy("pair").orderBy("first", "last")
    max_end = F.max("last").over(window_spec.rowsBetween(Window.unboundedPreceding, -1))
    flagged = intervals.withColumn("pair", F.xxhash64(DOC_KEY, "source")).withColumn(
        "opens", F.col("first") > max_end
    )
    return flagged.withColumn("chain", F.count_if("opens").over(window_spec)).groupBy(
        "pair", "chain", DOC_KEY, "source"
    )


def _find_candidates(collisions: DataFrame, rules: PassageRules) -> DataFrame:
    """Return the collision chains with enough votes, along with their range of starts in both documents."""
    first = F.col("first")
    last = F.col("last")
    shift = F.col("shift")
    chains = _group_overlapping_intervals(
        collisions.filter(F.col(DOC_KEY) != F.col("source"))
    ).agg(
        F.min(first).alias("first"),
        F.max(last).alias("last"),
        F.greatest(F.min(F.least("source_first", first + shift)), F.lit(0)).alias(
            "source_first"
        ),
        F.max(F.greatest("source_last", last + shift)).alias("source_last"),
        (F.bit_count(F.bit_or("hash_bit")) >= rules.min_votes).alias("is_candidate"),
    )
    return chains.filter("is_candidate").drop("is_candidate", "pair", "chain")


def _concat_excerpt_shingles(
    excerpts: pa.ListArray, separator: int, rules: PassageRules
) -> tuple[np.ndarray, np.ndarray]:
    """Return the excerpts' shingles and start offsets. Words are tagged by row to prevent cross-row matches."""
    lengths = excerpts.value_lengths().to_numpy().astype(np.int64)
    starts = np.cumulative_sum(lengths + 1, include_initial=True)
    words = np.full(starts[-1], separator, np.int64)
    rows = np.arange(1, len(lengths) + 1).repeat(lengths)
    words[batches.concat_ranges(starts[:-1], lengths)] = (
        excerpts.flatten().to_numpy() + (rows << 32)
    )
    return rules.shingles(batches.mix64(words.view(np.uint64))), starts


def _verify_candidate_batch(
    batch: pa.RecordBatch, rules: PassageRules
) -> Iterator[Columns]:
    """Verify a batch of candidates, yielding their passages (trimmed to shared shingles) and matching starts."""
    (shingles, row_starts), span = (
        _concat_excerpt_shingles(batch["excerpt"], 1, rules),
        rules.span,
    )
    source_shingles, source_row_starts = _concat_excerpt_shingles(
        batch["source_excerpt"], 2, rules
    )
    offsets = row_starts[:-1] - batch["first"].to_numpy()
    source_offsets = source_row_starts[:-1] - batch["source_first"].to_numpy()
    matches = find_first_indices(
        subsequence_digests(shingles, span), subsequence_digests(source_shingles, span)
    )
    is_verbatim = matches >= 0

    starts, aligned = find_candidate_alignments(
        shingles, source_shingles, ~is_verbatim, span, rules.similarity
    )
    rows = np.searchsorted(row_starts, starts, "right") - 1
    aligned = aligned.clip(
        source_row_starts[rows], source_row_starts[rows + 1] - 1 - rules.min_words
    )
    in_one_excerpt = starts + rules.min_words < row_starts[rows + 1]
    starts = starts[in_one_excerpt]
    aligned = aligned[in_one_excerpt]
    similarities = jaccard(shingles, source_shingles, starts, aligned, span)
    best_scores = is_verbatim.astype(float)
    np.maximum.at(best_scores, starts, similarities)
    matches[starts[similarities == best_scores[starts]]] = aligned[
        similarities == best_scores[starts]
    ]

    def to_intervals(
        kind: _IntervalKind,
        firsts: np.ndarray,
        lasts: np.ndarray,
        source_firsts: np.ndarray,
    ) -> Columns:
        rows = np.searchsorted(row_starts, firsts, "right") - 1
        positions = (
            firsts - offsets[rows],
            lasts - offsets[rows],
            source_firsts - source_offsets[rows],
        )
        return (
            batch[DOC_KEY].take(rows),
            batch["source"].take(rows),
            np.full(len(rows), kind.value),
            *positions,
        )

    firsts, lasts = runs(best_scores >= rules.similarity)
    begins, source_begins = find_first_shared_shingle(
        shingles, source_shingles, firsts, matches[firsts], np.arange(span)
    )
    ends, _ = find_first_shared_shingle(
        shingles, source_shingles, lasts, matches[lasts], np.arange(span)[::-1]
    )
    run_scores = np.maximum.reduceat(best_scores, firsts)
    yield *to_intervals(
        _IntervalKind.PASSAGE, begins, ends + rules.shingle_words - 1, source_begins
    ), run_scores
    yield *to_intervals(
        _IntervalKind.MATCHED, firsts, lasts, matches[firsts]
    ), run_scores
    firsts, lasts = runs(is_verbatim)
    yield *to_intervals(
        _IntervalKind.VERBATIM, firsts, lasts, matches[firsts]
    ), np.ones(len(firsts))


def _verified(
    words_of: Callable[[DataFrame], DataFrame],
    candidates: DataFrame,
    rules: PassageRules,
) -> DataFrame:
    """Verify ``candidates`` and return passages and runs of matched and verbatim starts, labelled by ``kind``."""

    def with_excerpt(joined: DataFrame, prefix: str) -> DataFrame:
        first = F.col(f"{prefix}first")
        last = F.col(f"{prefix}last")
        excerpt = F.slice("words", first + 1, last - first + rules.min_words)
        return joined.withColumn(f"{prefix}excerpt", excerpt).drop("words")

    sources = words_of(
        candidates.select(F.col("source").alias(DOC_KEY))
    ).withColumnRenamed(DOC_KEY, "source")
    source_excerpts = with_excerpt(
        join_skewed(candidates, sources, ["source"]), "source_"
    )
    pairs = with_excerpt(source_excerpts.join(words_of(candidates), DOC_KEY), "")
    schema = f"{DOC_KEY} {_DOC_KEY_TYPE}, source {_DOC_KEY_TYPE}, kind int, first int, last int, source_first int, similarity double"
    return batches.map_batches(
        pairs, lambda batch: _verify_candidate_batch(batch, rules), schema
    )


def _flatten_list_column(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of an array column and the row index of each value."""
    rows = np.arange(len(column)).repeat(column.value_lengths().fill_null(0).to_numpy())
    return column.flatten().to_numpy(zero_copy_only=False), rows


def _find_unresolved_spans(
    texts: DataFrame, collisions: DataFrame, verified: DataFrame, rules: PassageRules
) -> DataFrame:
    """Return the spans of ``shingles``, starting at ``origin``, whose subsequences may have or be a missed source.

    These subsequences share enough min-hashes, are not the first occurrence of all of them, and have no exact match
    yet. Per-position flags indicate whether one starts there (``unsettled``), still lacks a source (``open``), or
    may be an exact duplicate (``may_repeat``).
    """

    def extract_spans(batch: pa.RecordBatch) -> Iterator[Columns]:
        (words, word_rows), (kinds, interval_rows) = _flatten_list_column(
            batch["words"]
        ), _flatten_list_column(batch["kind"])
        row_starts = np.searchsorted(word_rows, range(len(batch)))
        firsts, lasts = (
            _flatten_list_column(batch[name])[0] + row_starts[interval_rows]
            for name in ("first", "last")
        )
        depth = {
            kind: coverage(firsts[kinds == kind], lasts[kinds == kind], len(words))
            for kind in _IntervalKind
        }
        n_collisions = (
            depth[_IntervalKind.COLLIDES_WITHIN] + depth[_IntervalKind.COLLIDES_ACROSS]
        )
        n_shared = n_collisions + depth[_IntervalKind.FIRST_HOLDER]
        is_unresolved = (
            (n_collisions > 0)
            & (n_shared >= rules.min_votes)
            & (depth[_IntervalKind.VERBATIM] == 0)
        )
        uncut = subsequence_digests(
            np.pad(depth[_IntervalKind.PASSAGE] == 0, (0, rules.min_words - 1)),
            rules.min_words,
        )
        is_open = (
            (depth[_IntervalKind.COLLIDES_ACROSS] >= rules.min_votes)
            & (depth[_IntervalKind.MATCHED] == 0)
            & (uncut > 0)
        )
        may_repeat = (
            is_unresolved
            & (n_shared >= rules.hashes)
            & (n_collisions > rules.hashes - rules.min_votes)
        )

        starts = np.flatnonzero(is_unresolved)
        is_new_span = (np.diff(word_rows[starts], prepend=-1) > 0) | (
            np.diff(starts, prepend=0) >= rules.span
        )
        span_starts = starts[is_new_span]
        lengths = starts[np.roll(is_new_span, -1)] + rules.span - span_starts
        positions = batches.concat_ranges(span_starts, lengths)
        offsets = np.cumulative_sum(lengths, include_initial=True)
        fields = (
            rules.shingles(words).view(np.int64),
            is_unresolved,
            is_open,
            may_repeat,
        )
        arrays = (
            pa.ListArray.from_arrays(offsets, field[positions]) for field in fields
        )
        yield batch[DOC_KEY].take(word_rows[span_starts]), span_starts - row_starts[
            word_rows[span_starts]
        ], *arrays

    kind = F.when(
        F.col(DOC_KEY) == F.col("source"), _IntervalKind.COLLIDES_WITHIN.value
    ).otherwise(_IntervalKind.COLLIDES_ACROSS.value)
    first_occurrences = collisions.select(
        "source", "source_first", "source_last", "hash_bit"
    ).distinct()
    candidate_docs = stored(
        verified.select(DOC_KEY, "first", "last", "kind")
        .union(collisions.select(DOC_KEY, "first", "last", kind))
        .union(
            first_occurrences.withColumn(
                "hash_bit", F.lit(_IntervalKind.FIRST_HOLDER.value)
            )
        )
        .groupBy(DOC_KEY)
        .agg(F.collect_list(F.struct("first", "last", "kind")).alias("each"))
        .filter(
            (F.size("each") >= rules.min_votes)
            & (F.array_max("each.kind") > _IntervalKind.FIRST_HOLDER.value)
        )
    )
    inputs = candidate_docs.select(
        DOC_KEY, "each.first", "each.last", "each.kind"
    ).join(_get_word_hashes(texts, candidate_docs), DOC_KEY)
    flags_schema = (
        "unsettled array<boolean>, open array<boolean>, may_repeat array<boolean>"
    )
    spans = batches.map_batches(
        inputs,
        extract_spans,
        f"{DOC_KEY} {_DOC_KEY_TYPE}, origin int, shingles array<long>, {flags_schema}",
    )
    return spans.withColumn("stretch", F.xxhash64(DOC_KEY, "origin"))


def _with_shingle_counts(spans: DataFrame, rules: PassageRules) -> DataFrame:
    """Keep the spans that share enough shingles with others, adding each ``shared`` shingle's position and frequency.

    Both are packed into one long, which shuffles fewer bytes than a struct. The frequency is only used for ranking.
    """
    shared = stored(
        count_shared_hashes(spans, "shingles").withColumnRenamed("hash", "shingle")
    )
    packed = F.shiftleft(F.col("at").cast("long"), 32) + F.least(
        "count", F.lit(_LOW_32_BITS_MASK)
    )
    positions = spans.select("stretch", F.posexplode("shingles").alias("at", "shingle"))
    counts = (
        join_skewed(prefilter(positions, shared, ["shingle"]), shared, ["shingle"])
        .groupBy("stretch")
        .agg(F.collect_list(packed).alias("shared"))
    )
    min_set_size = (
        rules.span - F.size("shingles") + F.size(F.array_distinct("shingles"))
    )
    has_min_overlap = (F.size("shared") >= rules.span) | (
        F.size("shared") >= rules.similarity * min_set_size - 1e-9
    )
    return spans.join(counts, "stretch").filter(has_min_overlap)


class _SpanBatch:
    """A batch of spans flattened into contiguous arrays of ``shingles`` and their ``counts``."""

    def __init__(self, batch: pa.RecordBatch):
        (shingles, self.rows), (shared, shared_rows) = _flatten_list_column(
            batch["shingles"]
        ), _flatten_list_column(batch["shared"])
        self.batch = batch
        self.shingles = shingles.view(np.uint64)
        self.bounds = np.searchsorted(self.rows, range(len(batch) + 1))
        self.shifts = batch["origin"].to_numpy() - self.bounds[:-1]
        self.counts = np.ones(len(shingles), np.int64)
        self.counts[self.bounds[shared_rows] + (shared >> 32)] = (
            shared & _LOW_32_BITS_MASK
        )

    def per_place(self, column: str) -> np.ndarray:
        """Return the flattened values of an array column."""
        return _flatten_list_column(self.batch[column])[0]

    def prefixes(self, rules: PassageRules) -> PrefixFilter:
        """Build a prefix filter over all spans in the batch."""
        return PrefixFilter(self.shingles, self.counts, rules.span, rules.similarity)

    def windows(
        self, keys: np.ndarray, nodes: np.ndarray, firsts: np.ndarray, lasts: np.ndarray
    ) -> Columns:
        """Return the ``_WINDOW_SCHEMA`` columns, with positions relative to each document."""
        rows = self.rows[nodes]
        positions = (indices + self.shifts[rows] for indices in (nodes, firsts, lasts))
        return self.batch[DOC_KEY].take(rows), *positions, keys[nodes].view(np.int64)


def _schema_with_sketch(columns: str, prefix: str = "") -> str:
    return ", ".join(
        [_WINDOW_SCHEMA, columns, *(f"{prefix}{name} long" for name in _SKETCH_COLUMNS)]
    )


def _build_probes(
    spans: DataFrame, verified: list[DataFrame], rules: PassageRules
) -> DataFrame:
    """Build prefix filter probes for the open starts in ``spans`` that have no match in ``verified``."""

    def extract_probes(batch: pa.RecordBatch) -> Iterator[Columns]:
        span_batch = _SpanBatch(batch)
        is_open = span_batch.per_place("open")
        if "first" in batch.column_names:
            (firsts, rows), lasts = _flatten_list_column(
                batch["first"]
            ), span_batch.per_place("last")
            firsts, ends = (
                np.stack([firsts, lasts + 1]) - span_batch.shifts[rows]
            ).clip(*span_batch.bounds[[rows, rows + 1]])
            is_open = is_open & (coverage(firsts, ends - 1, len(is_open)) == 0)
        nodes, firsts, lasts, *attributes = span_batch.prefixes(rules).probes(is_open)
        yield *span_batch.windows(
            span_batch.shingles, nodes, firsts, lasts
        ), *attributes

    if verified:
        matches = union_all(verified).filter(_IntervalKind.MATCHED.rows())
        matches_by_doc = matches.groupBy(DOC_KEY).agg(
            F.collect_set(F.struct("first", "last")).alias("each")
        )
        spans = spans.join(
            matches_by_doc.select(DOC_KEY, "each.first", "each.last"), DOC_KEY, "left"
        )
    inputs = spans.drop("unsettled", "may_repeat")
    return batches.map_batches(
        inputs, extract_probes, _schema_with_sketch("size int, rest int, family long")
    )


def _meets_similarity_threshold(
    overlap: Column, posting_size: Column | int, rules: PassageRules
) -> Column:
    """Check whether a probe and a posting that share ``overlap`` shingles meet the Jaccard threshold."""
    union_size = F.greatest(F.col("size") + posting_size - overlap, "size")
    return overlap >= rules.similarity * union_size - 1e-9


def _build_ranked_postings(
    spans: DataFrame, probes: DataFrame, rules: PassageRules
) -> DataFrame:
    """Build postings for the shingles in ``probes``, one per context, with a rank (``turn``) for the staged search.

    A shingle's most typical posting has rank 1. The others are ranked by a hash modulo their count to avoid a sort.
    """

    def extract_postings(batch: pa.RecordBatch) -> Iterator[Columns]:
        span_batch = _SpanBatch(batch)
        nodes, *attributes = span_batch.prefixes(rules).holders(
            span_batch.per_place("unsettled")
        )
        firsts = np.maximum(
            nodes - rules.span + 1, span_batch.bounds[span_batch.rows[nodes]]
        )
        lasts = np.minimum(
            nodes, span_batch.bounds[span_batch.rows[nodes] + 1] - rules.span
        )
        yield *span_batch.windows(
            span_batch.shingles, nodes, firsts, lasts
        ), *attributes

    schema = _schema_with_sketch("own_size int, context long, typicality long", "own_")
    all_postings = batches.map_batches(
        spans.drop("open", "may_repeat"), extract_postings, schema
    )
    # A probe with a small ``rest`` can only match a posting that contains duplicate shingles, which is rare.
    size_flags = F.explode(
        F.array(
            F.lit(False), _meets_similarity_threshold(F.col("rest"), rules.span, rules)
        )
    )
    flagged_postings = all_postings.withColumn(
        "is_full", F.col("own_size") == rules.span
    )
    flagged_probes = probes.withColumn("is_full", size_flags)
    probed_postings = prefilter(
        flagged_postings, flagged_probes, ["signature", "is_full"]
    )
    postings = stored(
        first_per_key(probed_postings, ["signature", "context"], [DOC_KEY, "node"])
    )
    sort_key = F.struct(-F.col("typicality"), _place())
    signature_stats = postings.groupBy("signature").agg(
        F.min(sort_key).alias("best"), F.count("*").alias("count")
    )
    rank = F.when(sort_key == F.col("best"), 1).otherwise(
        2 + F.pmod(F.xxhash64(DOC_KEY), F.col("count"))
    )
    attributes = (
        "own_size",
        "typicality",
        *(f"own_{name}" for name in _SKETCH_COLUMNS),
    )
    return join_skewed(postings, signature_stats, ["signature"]).select(
        "signature", _place().alias("holder"), rank.alias("turn"), *attributes
    )


def _may_match(rules: PassageRules) -> Column:
    """Check that a posting precedes its probe and that the pair passes the size and sketch filters."""
    n_missing = sum(
        F.bit_count(F.col(name).bitwiseAND(F.bitwise_not(f"own_{name}")))
        for name in _SKETCH_COLUMNS
    )
    return _meets_similarity_threshold(
        F.col("rest") - n_missing, F.col("own_size"), rules
    ) & (F.col("holder") < _place())


def _find_candidate_pairs(
    probes: DataFrame, postings: DataFrame, rules: PassageRules
) -> DataFrame:
    pairs = join_skewed(probes, postings, ["signature"]).filter(_may_match(rules))
    return pairs.select(
        DOC_KEY, "node", "first", "last", "family", "holder", "typicality"
    )


def _get_representative_probes(probes: DataFrame) -> DataFrame:
    """Return the last probe of each family, since its earlier postings include those of every other member."""
    return first_per_key(probes, ["family"], [_place().desc()])


def _filter_matchable_probes(
    probes: DataFrame, postings: DataFrame, rules: PassageRules
) -> DataFrame:
    """Return a superset of the ``probes`` that may match a posting. The semi join stops at each family's first hit."""
    size_flags = F.explode(F.array(F.lit(True), F.col("own_size") == rules.span))
    flagged_probes = probes.withColumn(
        "is_full", _meets_similarity_threshold(F.col("rest"), rules.span, rules)
    )
    eligible_probes = prefilter(
        flagged_probes,
        postings.withColumn("is_full", size_flags),
        ["signature", "is_full"],
    ).drop("is_full")
    join_condition = (F.col("signature") == F.col("held")) & _may_match(rules)
    families = _get_representative_probes(eligible_probes).join(
        postings.withColumnRenamed("signature", "held"), join_condition, "left_semi"
    )
    return prefilter(probes, families, ["family"])


def _filter_unmatched_probes(probes: DataFrame, verified: DataFrame) -> DataFrame:
    """Return the ``probes`` that are not fully covered by any single run of matched starts."""
    matched = (
        verified.filter(_IntervalKind.MATCHED.rows())
        .select(DOC_KEY, "first", "last")
        .toDF("owner", "start", "end")
    )
    is_covered = (
        (F.col(DOC_KEY) == F.col("owner"))
        & (F.col("start") <= F.col("first"))
        & (F.col("last") <= F.col("end"))
    )
    return probes.join(matched, is_covered, "left_anti")


def _select_most_typical_source(pairs: DataFrame) -> DataFrame:
    return first_per_key(
        pairs, [F.xxhash64(_place())], [F.desc("typicality"), "holder"]
    )


def _pair_with_representative_matches(
    probes: DataFrame, representative_pairs: DataFrame, verified: DataFrame
) -> DataFrame:
    """Pair ``probes`` with those postings of their family's representative whose source has a ``verified`` match."""
    sources = verified.filter(_IntervalKind.MATCHED.rows()).select(DOC_KEY, "source")
    hits = representative_pairs.withColumn("source", F.col("holder")[DOC_KEY]).join(
        sources, [DOC_KEY, "source"], "left_semi"
    )
    pairs = join_skewed(
        probes, hits.select("family", "holder", _place().alias("delegate")), ["family"]
    )
    return pairs.filter((F.col("holder") < _place()) & (_place() != F.col("delegate")))


def _find_missed_matches(
    texts: DataFrame, spans: DataFrame, rules: PassageRules
) -> list[DataFrame]:
    """Search for the sources of open starts in stages, and return the verified matches from each stage."""
    probes = stored(
        _build_probes(spans.filter(F.array_contains("open", True)), [], rules)
    )
    stage_results = []
    if probes.isEmpty():
        return stage_results
    postings = stored(_build_ranked_postings(spans, probes, rules))
    probes = stored(_filter_matchable_probes(probes, postings, rules))
    words = stored(
        _get_word_hashes(
            texts,
            probes.select(DOC_KEY).union(postings.select(F.col("holder")[DOC_KEY])),
        )
    )

    def verify_pairs(pairs: DataFrame) -> bool:
        # Open starts have already met the vote threshold, so set every hash bit.
        collisions = _collisions(
            pairs.withColumn("hash_bit", F.lit((1 << rules.hashes) - 1))
        )
        if has_candidates := not (
            candidates := stored(_find_candidates(collisions, rules))
        ).isEmpty():
            stage_results.append(
                stored(
                    _verified(
                        lambda wanted: prefilter(words, wanted, [DOC_KEY]),
                        candidates,
                        rules,
                    )
                )
            )
        return has_candidates

    for prev_limit, limit in pairwise((0, *filter(None, HOLDERS_BY_STAGE))):
        if verify_pairs(
            _select_most_typical_source(
                _find_candidate_pairs(
                    probes,
                    postings.filter(F.col("turn").between(prev_limit + 1, limit)),
                    rules,
                )
            )
        ):
            probes = stored(_filter_unmatched_probes(probes, stage_results[-1]))
    # Rebuild partially matched probes so that they cover only the starts that are still open.
    probes = stored(
        _build_probes(prefilter(spans, probes, [DOC_KEY]), stage_results, rules)
    )
    representative_pairs = stored(
        _find_candidate_pairs(_get_representative_probes(probes), postings, rules)
    )
    if verify_pairs(representative_pairs):
        verify_pairs(
            _pair_with_representative_matches(
                probes, representative_pairs, stage_results[-1]
            )
        )
    return stage_results


def _build_content_windows(spans: DataFrame, rules: PassageRules) -> DataFrame:
    """Build a window for each subsequence that may be an exact duplicate, with its content hash as the signature."""

    def extract_windows(batch: pa.RecordBatch) -> Iterator[Columns]:
        span_batch = _SpanBatch(batch)
        is_all_shared = subsequence_digests(span_batch.counts == 1, rules.span) == 0
        starts = np.flatnonzero(
            span_batch.per_place("may_repeat")[: len(is_all_shared)] & is_all_shared
        )
        yield span_batch.windows(
            subsequence_digests(span_batch.shingles, rules.span), starts, starts, starts
        )

    inputs = spans.filter(F.array_contains("may_repeat", True)).drop(
        "unsettled", "open"
    )
    return batches.map_batches(inputs, extract_windows, _WINDOW_SCHEMA)


def _find_missed_exact_repeats(
    content_windows: DataFrame, rules: PassageRules
) -> DataFrame:
    """Return a passage for each subsequence that exactly duplicates one in an earlier document."""
    earliest = first_per_key(content_windows, ["signature"], [DOC_KEY, "first"])
    sources = earliest.select(
        "signature",
        F.col(DOC_KEY).alias("source"),
        F.col("first").alias("source_first"),
    )
    repeats = join_skewed(content_windows, sources, ["signature"]).filter(
        F.col(DOC_KEY) != F.col("source")
    )
    return repeats.withColumns(
        {"last": F.col("first") + rules.min_words - 1, "similarity": F.lit(1.0)}
    )


def _find_passages(docs: DataFrame, rules: PassageRules) -> DataFrame:
    texts = docs.select(document_key(), "text")
    indexed = stored(_index_texts(texts, rules))
    copies = stored(_find_exact_duplicates(indexed, rules))
    windows = stored(_shared_windows(indexed, copies))
    collisions = stored(_collisions(_with_first_occurrences(windows)))
    verified = stored(
        _verified(
            partial(_get_word_hashes, texts),
            stored(_find_candidates(collisions, rules)),
            rules,
        )
    )

    spans = stored(
        _with_shingle_counts(
            stored(_find_unresolved_spans(texts, collisions, verified, rules)), rules
        )
    )
    verified = union_all([verified, *_find_missed_matches(texts, spans, rules)])
    repeats = _find_missed_exact_repeats(
        stored(_build_content_windows(spans, rules)), rules
    ).select(copies.columns)
    passages = copies.union(repeats).union(
        verified.filter(_IntervalKind.PASSAGE.rows()).select(copies.columns)
    )
    return _group_overlapping_intervals(passages).agg(
        F.min("first").alias("first_word"),
        F.max("last").alias("last_word"),
        F.min(F.struct("first", "source_first")).source_first.alias("source_word"),
        F.max("similarity").alias("similarity"),
    )


def repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Find passages that are near duplicates of one in a document with a smaller ``doc_id``.

    Returns ``doc_id`` with ``first_word`` and ``last_word``, ``source_id`` with the passage's start in the source
    (``source_word``), and the ``similarity`` of its best-matching part. Words are zero-indexed, split on ASCII
    whitespace, and compared with A-Z lowercased. Repetition within a document and duplicate rows are not reported.
    Null ids sort first, and different texts with the same id are treated as separate documents.
    """
    passages = _find_passages(docs, rules).withColumn(
        "source_id", F.col("source.doc_id")
    )
    return passages.select(
        f"{DOC_KEY}.doc_id",
        "first_word",
        "last_word",
        "source_id",
        "source_word",
        "similarity",
    )


@keeps_other_columns
def cut_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Return every row of ``docs`` with its :func:`repeated_passages` removed from ``text``; sources keep theirs.

    Adds ``n_cut_words``, the sorted ``source_ids``, and ``shares_passage``, which is also true for sources. Words
    are removed with their trailing whitespace. Null, empty and short texts are unchanged, as are other columns.
    Texts are read in full regardless of length, and an empty input produces an empty result.
    """
    passages = stored(_find_passages(docs, rules))
    spans = passages.select(DOC_KEY, F.lit(None), "first_word", "last_word").toDF(
        DOC_KEY, "source", "first", "last"
    )
    gap = F.struct(F.min("first").alias("start"), (F.max("last") + 1).alias("end"))
    doc_results = (
        _group_overlapping_intervals(spans)
        .agg(gap.alias("gap"))
        .select(DOC_KEY, "gap")
        .unionByName(
            passages.select(DOC_KEY, "source.doc_id"), allowMissingColumns=True
        )
        .unionByName(
            passages.select(F.col("source").alias(DOC_KEY)), allowMissingColumns=True
        )
        .groupBy(DOC_KEY)
        .agg(F.sort_array(F.collect_list("gap")), F.sort_array(F.collect_set("doc_id")))
        .toDF(DOC_KEY, "_gaps", "source_ids")
    )
    n_cut = F.aggregate(
        "_gaps", F.lit(0), lambda total, gap: total + gap.end - gap.start
    )
    starts = F.array_prepend("_gaps.end", 0)
    ends = F.array_append("_gaps.start", F.size("_words"))
    retained_words = F.flatten(
        F.zip_with(
            starts, ends, lambda start, end: F.slice("_words", start + 1, end - start)
        )
    )
    has_cuts = F.size("_gaps") > 0
    return (
        join_document_results(docs, stored(doc_results))
        .withColumn(
            "_words",
            F.when(has_cuts, F.regexp_extract_all("text", F.lit(_WORD_WITH_SPACE), 0)),
        )
        .withColumn(
            "text",
            F.when(has_cuts, F.concat_ws("", retained_words)).otherwise(F.col("text")),
        )
        .withColumn("n_cut_words", F.coalesce(n_cut, F.lit(0)).cast("long"))
        .withColumns(
            {
                "source_ids": F.coalesce("source_ids", F.array()),
                "shares_passage": F.isnotnull("_gaps"),
            }
        )
        .drop("_gaps", "_words")
    )
