"""Compact window generation and exact verification of candidate subsequence pairs.

A *subsequence* is ``span`` consecutive shingles, identified by its start position. In the Cartesian tree of a
text's shingle hashes, a node's hash is the min-hash of every subsequence that contains the node and lies within
its subtree. One *compact window* per node with a wide enough subtree therefore represents all those
subsequences, giving about ``2n / span`` windows for ``n`` shingles (Peng, Wang and Deng, "Near-Duplicate
Sequence Search at Scale", 2023).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from rolewatch.llm.batches import ODD_MULTIPLIER, concat_ranges, mix64, word_hashes

COMPARISON_BATCH_SIZE = 8192
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_HASH_MULTIPLIER_INVERSE = np.uint32(pow(0x9E3779B1, -1, 1 << 32))


def word_ids(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word offset plus a final end offset, and a 32-bit hash of every ASCII-lowercased word.

    Words of up to 16 bytes are hashed from their length and their first and last eight bytes, read as two integers.
    """
    joined = b" ".join([b"", *texts, b" " * 8]).lower()
    data = np.frombuffer(joined, np.uint8)
    uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts, ends = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
    sizes = (ends - starts).astype(np.uint64)
    hashes = mix64(uint64_view[starts] << 8 * (8 - sizes.clip(max=8))) + sizes
    hashes = mix64(hashes) + uint64_view[ends - 8] * (sizes > 8)
    is_long = sizes > 16
    hashes[is_long] = word_hashes(
        [
            joined[start:end]
            for start, end in zip(starts[is_long], ends[is_long], strict=True)
        ]
    )
    text_offsets = np.searchsorted(
        starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
    )
    return text_offsets, (mix64(hashes) >> 32).astype(np.int32)


def compact_windows(hashes: np.ndarray, lengths: np.ndarray, span: int) -> np.ndarray:
    """Compute the compact windows of several texts from their concatenated ``hashes``.

    Returns four rows: the text index and, relative to that text, the node position and the first and last start
    that the window represents. All trees are built together from the root down, one level per step. Hash ties
    are broken by a pseudorandom permutation of the positions, which keeps the tree of a repetitive text shallow.
    """
    text_offsets = np.cumsum(lengths) - lengths
    positions = concat_ranges(np.zeros_like(lengths), lengths).astype(np.uint32)
    ranks = np.append(
        hashes << np.uint64(32) | positions * _HASH_MULTIPLIER, np.uint64(0)
    )
    text_indices = np.arange(len(lengths))
    lefts = np.zeros_like(lengths)
    rights = lengths
    levels = [np.empty((4, 0), np.int64)]
    while (fits_span := rights - lefts >= span).any():
        text_indices = text_indices[fits_span]
        lefts = lefts[fits_span]
        rights = rights[fits_span]
        bounds = np.column_stack([lefts, rights]) + text_offsets[text_indices, None]
        nodes = (
            np.minimum.reduceat(ranks, bounds.ravel())[::2].astype(np.uint32)
            * _HASH_MULTIPLIER_INVERSE
        ).astype(np.int64)
        levels.append(
            np.stack(
                [
                    text_indices,
                    nodes,
                    np.maximum(lefts, nodes - span + 1),
                    np.minimum(nodes, rights - span),
                ]
            )
        )
        text_indices = text_indices.repeat(2)
        lefts = np.column_stack([lefts, nodes + 1]).ravel()
        rights = np.column_stack([nodes, rights]).ravel()
    return np.hstack(levels)


def subsequence_digests(shingles: np.ndarray, span: int) -> np.ndarray:
    """Return a 64-bit rolling-sum digest of every subsequence."""
    prefix_sums = np.cumulative_sum(shingles, include_initial=True)
    return prefix_sums[span:] - prefix_sums[:-span]


def coverage(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Count the closed intervals that cover each of ``size`` positions."""
    return np.cumsum(
        np.bincount(starts, minlength=size + 1)
        - np.bincount(ends + 1, minlength=size + 1)
    )[:size]


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and inclusive end index of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2] - 1


def find_first_indices(values: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence in ``target``, or -1 if it is absent.

    A direct-mapped hash table resolves most lookups, several times faster than the hash join used for collisions.
    """
    bits = len(target).bit_length() + 2
    slots, target_slots = (
        (array * ODD_MULTIPLIER >> np.uint64(64 - bits)).view(np.int64)
        for array in (values, target)
    )
    table = np.full(1 << bits, len(target), np.int32)
    padded = np.append(target, np.uint64(0))
    np.minimum.at(table, target_slots, np.arange(len(target), dtype=np.int32))
    indices = table[slots].astype(np.int64)
    indices[indices == len(target)] = -1
    collisions = np.flatnonzero((indices >= 0) & (padded[indices] != values))
    overflow = np.flatnonzero(target[table[target_slots]] != target)
    indices[collisions] = np.append(overflow, -1)[
        pc.index_in(values[collisions], pa.array(target[overflow])).fill_null(-1)
    ]
    return indices


def find_candidate_alignments(
    query: np.ndarray,
    target: np.ndarray,
    start_mask: np.ndarray,
    span: int,
    min_similarity: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each start in ``start_mask`` that can reach ``min_similarity`` with up to three starts in ``target``.

    A query subsequence is pruned if too many of its shingles are missing from ``target``. Otherwise its first,
    middle and last shared shingle each anchor a candidate alignment.
    """
    target_indices = find_first_indices(query, target)
    shared = np.flatnonzero(target_indices >= 0)
    missing = np.flatnonzero(target_indices < 0)
    is_first_missing = np.zeros(len(query), bool)
    is_first_missing[missing[find_first_indices(query[missing], query[missing])]] = True
    cum_missing, cum_shared = (
        np.cumulative_sum(mask, include_initial=True)
        for mask in (is_first_missing, target_indices >= 0)
    )
    is_candidate = (
        cum_missing[span:] - cum_missing[:-span] <= (1 - min_similarity) * span + 1e-9
    ) & (cum_shared[span:] > cum_shared[:-span])
    query_starts = np.flatnonzero(start_mask & is_candidate)
    first = cum_shared[query_starts]
    last = cum_shared[query_starts + span] - 1
    anchors = shared[np.stack([first, (first + last) // 2, last])]
    target_starts = query_starts + target_indices[anchors] - anchors
    is_new_alignment = (
        np.diff(target_starts, axis=0, prepend=target_starts[:1] - 1) != 0
    )
    return (
        np.broadcast_to(query_starts, target_starts.shape)[is_new_alignment],
        target_starts[is_new_alignment],
    )


def _distinct_per_row(matrix: np.ndarray) -> np.ndarray:
    return 1 + np.count_nonzero(np.diff(np.sort(matrix)), axis=1)


def _select_covered_shingles(
    shingles: np.ndarray, starts: np.ndarray, span: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingles covered by the subsequences at ``starts``, and the starts reindexed into that selection."""
    is_covered = coverage(starts, starts + span - 1, len(shingles)) > 0
    return shingles[is_covered], np.cumsum(is_covered)[starts] - 1


def _all_first_occurrences(shingles: np.ndarray, span: int) -> np.ndarray:
    """Return a mask of the starts whose subsequence contains only first occurrences of shingles."""
    return (
        subsequence_digests(
            find_first_indices(shingles, shingles) != np.arange(len(shingles)), span
        )
        == 0
    )


def jaccard(
    query: np.ndarray,
    target: np.ndarray,
    query_starts: np.ndarray,
    target_starts: np.ndarray,
    span: int,
) -> np.ndarray:
    """Compute the exact Jaccard similarity of the shingle sets of each subsequence pair."""
    if not len(query_starts):
        return np.empty(0)
    (query, query_starts), (target, target_starts) = _select_covered_shingles(
        query, query_starts, span
    ), _select_covered_shingles(target, target_starts, span)
    similarities = np.empty(len(query_starts))
    target_indices = sliding_window_view(
        find_first_indices(query, target).astype(np.int32), span
    )
    has_no_repeats = (
        _all_first_occurrences(query, span)[query_starts]
        & _all_first_occurrences(target, span)[target_starts]
    )
    for offset in range(0, len(query_starts), COMPARISON_BATCH_SIZE):
        # Fast path: without repeats, a shingle is shared if its target index falls within the target subsequence.
        batch = slice(offset, offset + COMPARISON_BATCH_SIZE)
        distances = target_indices[query_starts[batch]] - target_starts[
            batch, None
        ].astype(np.int32)
        intersection = np.count_nonzero(distances.view(np.uint32) < span, axis=1)
        similarities[batch] = intersection / (2 * span - intersection)

        batch = offset + np.flatnonzero(~has_no_repeats[batch])
        query_rows = sliding_window_view(query, span)[query_starts[batch]]
        target_rows = sliding_window_view(target, span)[target_starts[batch]]
        union = _distinct_per_row(np.hstack([query_rows, target_rows]))
        similarities[batch] = (
            _distinct_per_row(query_rows) + _distinct_per_row(target_rows) - union
        ) / union
    return similarities


def find_first_shared_shingle(
    query: np.ndarray,
    target: np.ndarray,
    query_starts: np.ndarray,
    target_starts: np.ndarray,
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return both positions of the first shared shingle of each subsequence pair, scanning in ``offsets`` order."""
    is_equal = (
        query[query_starts[:, None] + offsets][:, :, None]
        == target[target_starts[:, None] + offsets][:, None, :]
    )
    query_step, target_step = np.divmod(
        is_equal.reshape(len(query_starts), len(offsets) ** 2).argmax(axis=1),
        len(offsets),
    )
    return query_starts + offsets[query_step], target_starts + offsets[target_step]
