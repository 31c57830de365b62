"""SentencePiece normalization that tracks the source offset of every output byte."""

import re
from dataclasses import dataclass

import numpy as np

from rolewatch.llm.batches import concat_ranges

SPACE = ord(" ")
SPACE_MARK = "▁".encode()


class CharacterMap:
    """A model's compiled rewrite rules: a double-array trie over source bytes, followed by the replacements."""

    def __init__(self, precompiled_charsmap: bytes):
        trie_size = int.from_bytes(precompiled_charsmap[:4], "little")
        units = np.frombuffer(precompiled_charsmap[4 : 4 + trie_size], "<u4").astype(
            np.int64
        )
        self.labels = units & 0x800000FF
        self.children = np.arange(len(units)) ^ (
            (units >> 10) << ((units & 0x200) >> 6)
        )
        self.ends_rule = units & 0x100 > 0
        self.values = units & 0x7FFFFFFF
        self.replacements = np.frombuffer(
            precompiled_charsmap[4 + trie_size :], np.uint8
        )
        self.terminators = np.flatnonzero(self.replacements == 0)

    def longest_rules(
        self, source: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte length (0 if none) and replacement offset of the longest matching rule at each start.

        The trie traversal is vectorized over all starts and advances one byte per step.
        """
        match_lengths, replacement_offsets = np.zeros((2, len(starts)), np.int64)
        active_indices = np.arange(len(starts) if len(self.labels) else 0)
        nodes, depth = np.zeros_like(active_indices), 0
        while len(active_indices):
            byte = source[starts[active_indices] + depth]
            nodes = self.children[nodes] ^ byte
            depth = depth + 1
            has_transition = self.labels[nodes] == byte
            is_match = has_transition & self.ends_rule[nodes]
            match_lengths[active_indices[is_match]] = depth
            replacement_offsets[active_indices[is_match]] = self.values[
                self.children[nodes[is_match]]
            ]
            can_advance = has_transition & (
                starts[active_indices] + depth < len(source)
            )
            active_indices = active_indices[can_advance]
            nodes = nodes[can_advance]
        return match_lengths, replacement_offsets

    def replacement_sizes(self, offsets: np.ndarray) -> np.ndarray:
        """Return the byte lengths of the null-terminated replacements that start at ``offsets``."""
        return self.terminators[np.searchsorted(self.terminators, offsets)] - offsets


@dataclass(frozen=True)
class Normalizer:
    """A model's normalization settings. ``protected`` matches the symbols that rules must not rewrite."""

    rules: CharacterMap
    protected: re.Pattern[bytes] | None
    squeeze_spaces: bool
    dummy_space: bool
    dummy_is_suffix: bool
    space: bytes

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalized text and the source offset of each of its bytes, plus the end offset."""
        output, starts, sizes = self._rewritten(text)
        source_offsets = np.repeat(starts, sizes)
        n_skipped = 0
        if self.squeeze_spaces:
            n_skipped = min(
                _count_leading_true(output == SPACE), _count_leading_true(sizes == 1)
            )
            output, source_offsets = _collapse_spaces(output, source_offsets)
        if n_skipped == len(starts):
            return b"", np.zeros(1, np.int32)
        if self.dummy_space and not self.dummy_is_suffix:
            output = np.append(np.uint8(SPACE), output)
            source_offsets = np.append(starts[n_skipped], source_offsets)

        source_offsets = np.append(
            np.repeat(source_offsets, np.where(output == SPACE, len(self.space), 1)),
            len(text),
        )
        normalized = output.tobytes().replace(b" ", self.space)
        size = len(normalized)
        while self.squeeze_spaces and normalized.endswith(self.space, 0, size):
            size -= len(self.space)
        suffix = self.space * (self.dummy_space and self.dummy_is_suffix)
        return normalized[:size] + suffix, np.append(
            source_offsets[:size], [source_offsets[size]] * (len(suffix) + 1)
        ).astype("i4")

    def _rewritten(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scan left to right, applying the longest matching rule or copying the character unchanged.

        Returns the output bytes, and the source offset and output length of each rewrite.
        """
        source = np.frombuffer(text, np.uint8)
        starts = np.flatnonzero(source & 0xC0 != 0x80)
        char_widths = np.diff(starts, append=len(source))
        match_lengths, replacement_offsets = self.rules.longest_rules(source, starts)
        has_rule = match_lengths > 0
        if not has_rule.any() and not self.protected:
            return source, starts, char_widths

        sizes = char_widths.copy()
        sizes[has_rule] = self.rules.replacement_sizes(replacement_offsets[has_rule])
        for match in self.protected.finditer(text) if self.protected else ():
            index = np.searchsorted(starts, match.start())
            match_lengths[index], sizes[index], has_rule[index] = (
                len(match[1]),
                len(match[1]),
                False,
            )
        next_index = 0
        for index in np.flatnonzero(match_lengths > char_widths):
            if index >= next_index:
                next_index = np.searchsorted(
                    starts, starts[index] + match_lengths[index]
                )
                sizes[index + 1 : next_index] = -1

        starts, replacement_offsets, has_rule, sizes = (
            values[sizes >= 0]
            for values in (starts, replacement_offsets, has_rule, sizes)
        )
        byte_indices = concat_ranges(
            np.where(has_rule, replacement_offsets, starts), sizes
        )
        is_replaced = np.repeat(has_rule, sizes)
        output = source.take(byte_indices, mode="clip")
        output[is_replaced] = self.rules.replacements[byte_indices[is_replaced]]
        return output, starts, sizes


def _count_leading_true(mask: np.ndarray) -> int:
    return int(np.append(mask, False).argmin())


def _collapse_spaces(
    output: np.ndarray, source_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop the leading spaces of every rewrite that starts the text or follows a space."""
    is_space = output == SPACE
    last_non_space = np.maximum.accumulate(
        np.where(is_space, -1, np.arange(len(output)))
    )
    rewrite_start = np.searchsorted(source_offsets, source_offsets)
    is_redundant = is_space & (
        (last_non_space < 0) | (last_non_space < rewrite_start - 1)
    )
    return output[~is_redundant], source_offsets[~is_redundant]
