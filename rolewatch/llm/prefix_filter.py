"""Lossless prefix filtering for subsequence similarity search (Xiao, Wang, Lin and Yu, 2008).

Similar subsequences differ in only a few shingles, so it is enough to probe the few rarest ones. Shingles that occur
nowhere else need no lookup at all. A frequent fragment surrounded by other words is therefore never probed.

A candidate is found through the rarest shingle it shares, so the overlap is bounded by the *suffix*: that shingle and
all later ones in frequency order. Both sides carry a 512-bit *sketch* of their shingles, and each suffix bit missing
from the candidate lowers the bound by one. This prunes most non-matching candidates without comparing their words.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from rolewatch.llm.batches import concat_ranges, mix64
from rolewatch.llm.compact_windows import (
    COMPARISON_BATCH_SIZE,
    coverage,
    subsequence_digests,
)

SKETCH_WORDS = 8

_EPSILON = 1e-9


def _sliding_bitwise_or(bits: np.ndarray, width: int) -> np.ndarray:
    """Return the bitwise OR of each row of ``bits`` with up to ``width - 1`` following rows."""
    bits, covered = bits.copy(), 1
    while step := min(covered, width - covered):
        bits[:-step] |= bits[step:]
        covered += step
    return bits


class PrefixFilter:
    """A prefix filter over concatenated ``shingles``, given their global frequencies in ``counts``.

    The *size* of a subsequence is its distinct shingle count. Start positions are passed as a boolean mask.
    """

    def __init__(
        self, shingles: np.ndarray, counts: np.ndarray, span: int, similarity: float
    ):
        self.shingles = shingles
        self.counts = counts
        self.span = span
        self.similarity = similarity
        self.is_shared = counts > 1
        self.by_rarity = np.lexsort((shingles, counts))
        positions = np.arange(len(shingles))
        prev_pos = self.by_rarity[:-1]
        next_pos = self.by_rarity[1:]
        after_previous = np.zeros_like(positions)
        after_previous[next_pos] = np.where(
            shingles[prev_pos] == shingles[next_pos], prev_pos + 1, 0
        )
        # A shingle is a first occurrence in subsequences that start between ``since`` and its own position.
        self.since = np.maximum(positions - span + 1, after_previous)
        self.sizes = coverage(self.since, positions, len(positions))
        shared_counts = coverage(
            self.since[self.is_shared], positions[self.is_shared], len(positions)
        )
        self.can_match = shared_counts >= similarity * self.sizes - _EPSILON

    def holders(self, starts: np.ndarray) -> np.ndarray:
        """Return the index postings for ``starts``, as rows: position, minimum size, context, typicality and sketch.

        Postings with the same shingle and context differ only in unshared shingles, so one can represent them all.
        Typicality grows with the frequency of nearby shingles; among near duplicates, higher means fewer edits.
        """
        starts = starts & self.can_match
        margin = self.span - 1
        sizes = np.pad(
            np.where(starts, self.sizes, self.span).astype(np.int16),
            (margin, 0),
            constant_values=self.span,
        )
        covered = np.flatnonzero(
            subsequence_digests(np.pad(starts, (margin, 0)), self.span)
        )
        positions = covered[self.is_shared[covered]]
        shared_digests = subsequence_digests(
            np.pad(self.shingles * self.is_shared, (0, margin)), self.span
        )
        content_hashes = mix64(shared_digests + self.sizes.astype(np.uint64)) * starts
        context_hashes = subsequence_digests(
            np.pad(content_hashes, (margin, 0)), self.span
        ).view(np.int64)
        log_freqs = (
            subsequence_digests(
                np.pad(np.log2(self.counts).astype(np.int64), (0, margin)), self.span
            )
            * starts
        )
        typicality = subsequence_digests(np.pad(log_freqs, (margin, 0)), self.span)
        min_sizes = sliding_window_view(sizes, self.span)[positions].min(axis=1)
        window_sketches = (
            _sliding_bitwise_or(self._bits(covered), self.span) * starts[covered, None]
        )
        sketches = _sliding_bitwise_or(window_sketches[::-1], self.span)[::-1][
            self.is_shared[covered]
        ]
        return np.vstack(
            [
                positions,
                min_sizes,
                context_hashes[positions],
                typicality[positions],
                sketches.T,
            ]
        )

    def probes(self, starts: np.ndarray) -> np.ndarray:
        """Return the probes for ``starts``, as rows: position, first and last start, size, suffix size, family, sketch.

        Probes in a family have the same suffix shingles at the same offsets, so a suffix match for one applies to all.
        """
        starts = np.flatnonzero(starts & self.can_match)
        batches = np.split(
            starts, range(COMPARISON_BATCH_SIZE, len(starts), COMPARISON_BATCH_SIZE)
        )
        ranks = np.argsort(self.by_rarity)
        return np.hstack([self._probes_of(batch[:, None], ranks) for batch in batches])

    def _bits(self, positions: np.ndarray) -> np.ndarray:
        """Return the single-bit sketch of the shingle at each position, or all zeros if it is not shared."""
        word, bit = np.divmod(
            (self.shingles[positions] % np.uint64(64 * SKETCH_WORDS)).astype(np.int64),
            64,
        )
        bits = np.zeros((len(positions), SKETCH_WORDS), np.int64)
        bits[np.arange(len(positions)), word] = (
            self.is_shared[positions].astype(np.int64) << bit
        )
        return bits

    def _probes_of(self, starts: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        windows = starts + np.arange(self.span)
        sizes = self.sizes[starts]
        n_missing = np.arange(
            min(int((1 - self.similarity) * self.span + _EPSILON) + 1, self.span)
        )
        prefix_ranks = np.sort(
            np.where(self.since[windows] <= starts, ranks[windows], len(ranks))
        )[:, n_missing]
        rows, columns = np.nonzero(
            sizes - n_missing >= self.similarity * sizes - _EPSILON
        )
        probes = np.stack(
            [
                starts[rows, 0],
                sizes[rows, 0],
                columns,
                self.by_rarity[prefix_ranks[rows, columns]],
            ]
        )
        probes = probes[:, self.is_shared[probes[3]]]
        probes = probes[:, np.lexsort(probes)]
        # Consecutive starts usually have the same probe, so merge each run. Its sketch holds the shingles all need.
        is_run_start = (np.diff(probes, prepend=-1) != [[1], [0], [0], [0]]).any(axis=0)
        (firsts, sizes, n_rarer, positions), lasts = (
            probes[:, is_run_start],
            probes[0, np.roll(is_run_start, -1)],
        )
        lengths = firsts + self.span - lasts
        overlap = concat_ranges(lasts, lengths)
        required_bits = (
            self._bits(overlap)
            * (ranks[overlap] > ranks[positions].repeat(lengths))[:, None]
        )
        sketches = np.bitwise_or.reduceat(required_bits, np.cumsum(lengths) - lengths)
        families = self._rest_digests(
            firsts, lasts, ranks, ranks[positions]
        ) + sizes.astype(np.uint64)
        return np.vstack(
            [
                positions,
                firsts,
                lasts,
                sizes,
                sizes - n_rarer,
                families.view(np.int64),
                sketches.T,
            ]
        )

    def _rest_digests(
        self,
        firsts: np.ndarray,
        lasts: np.ndarray,
        ranks: np.ndarray,
        cutoff: np.ndarray,
    ) -> np.ndarray:
        lengths = lasts + self.span - firsts
        union = concat_ranges(firsts, lengths)
        offsets = concat_ranges(np.ones_like(firsts), lengths).astype(np.uint64)
        suffix = self.shingles[union] * (ranks[union] >= cutoff.repeat(lengths))
        return np.add.reduceat(mix64(suffix + offsets), np.cumsum(lengths) - lengths)
