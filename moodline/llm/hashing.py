"""64-bit hashes of the words, lines and n-grams of a batch of texts, computed on its Arrow buffer.

Operators treat equal hashes as equal strings. Two different strings collide with a probability of 1 in 2**64.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values.view(np.uint64) + _GOLDEN_GAMMA
    values ^= values >> 30
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values.view(np.int64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def positions_within_groups(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group, given the group sizes."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Split the values into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def window_coverage_mask(
    starts: np.ndarray, length: int, n_positions: int
) -> np.ndarray:
    """Return a mask of the positions covered by any window of the given length. The starts must be distinct."""
    deltas = np.zeros(n_positions + 1, np.int32)
    deltas[starts] += 1
    deltas[starts + length] -= 1
    return np.cumsum(deltas[:-1]) > 0


@dataclass(frozen=True)
class Tokens:
    """The hashes of a batch's words or lines in reading order, with the token count of each text."""

    hashes: np.ndarray
    counts: np.ndarray

    def rows(self) -> np.ndarray:
        """Return the row index of the text that contains each token."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def per_text(self) -> list[np.ndarray]:
        """Split the hashes into one array per text."""
        return np.split(self.hashes, np.cumsum(self.counts)[:-1])

    def ngram_starts(self, n: int) -> np.ndarray:
        """Return the start index of each n-gram. N-grams never cross text boundaries."""
        ngram_counts = np.maximum(self.counts - n + 1, 0)
        return np.repeat(
            counts_to_offsets(self.counts)[:-1], ngram_counts
        ) + positions_within_groups(ngram_counts)

    def ngrams(self, n: int) -> Tokens:
        """Hash the n-grams of each text, in the order of ``ngram_starts``."""
        tokens = self.hashes.view(np.uint64)
        n_windows = max(len(tokens) - n + 1, 0)
        window_hashes = tokens[:n_windows].copy()
        for offset in range(1, n):
            window_hashes *= _GOLDEN_GAMMA
            window_hashes += tokens[offset : offset + n_windows]
        return Tokens(
            mix64(window_hashes[self.ngram_starts(n)]),
            np.maximum(self.counts - n + 1, 0),
        )


class TextBytes:
    """The UTF-8 bytes of a batch of non-null texts, each followed by a line feed."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        batch_bytes = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
        self.bytes = np.insert(batch_bytes, offsets[1:] - offsets[0], ord("\n"))
        self.offsets = offsets - offsets[0] + np.arange(len(offsets))

    def in_words(self) -> np.ndarray:
        """Return a mask of the bytes that are not ASCII whitespace (space, or tab through carriage return)."""
        return (self.bytes != ord(" ")) & (
            (self.bytes < ord("\t")) | (self.bytes > ord("\r"))
        )

    def in_letters(self) -> np.ndarray:
        """Return a mask of the bytes that are ASCII alphanumeric or part of a non-ASCII character."""
        return (
            ((self.bytes | 0x20) - ord("a") < 26)
            | (self.bytes - ord("0") < 10)
            | (self.bytes >= 0x80)
        )

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of all lines."""
        ends = np.flatnonzero(self.bytes == ord("\n"))
        return np.concatenate(([0], ends[:-1] + 1)), ends

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.add.reduceat(mask, self.offsets[:-1], dtype=np.int64)

    def tokens(self, starts: np.ndarray, ends: np.ndarray) -> Tokens:
        """Hash byte spans, eight bytes at a time. The spans must be non-empty and in ascending order."""
        lengths = ends - starts
        n_blocks = (lengths + 7) >> 3
        block_offsets = positions_within_groups(n_blocks) << 3
        padded = np.concatenate((self.bytes, np.zeros(8, np.uint8)))
        blocks = np.ndarray(len(self.bytes), "<u8", padded, strides=(1,))[
            np.repeat(starts, n_blocks) + block_offsets
        ]
        remaining = np.repeat(lengths, n_blocks) - block_offsets
        blocks &= _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        prefix_sums = counts_to_offsets(mix64(blocks.view(np.int64) ^ mix64(remaining)))
        return Tokens(
            np.diff(prefix_sums[counts_to_offsets(n_blocks)]),
            np.diff(np.searchsorted(starts, self.offsets)),
        )


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values in ``mask``."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]
