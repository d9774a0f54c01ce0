"""Vectorized 64-bit hashing of words, byte ranges and sliding windows."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from skylag.llm.blocks import PackedTexts, enumerate_runs, lengths_to_offsets

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
# Bases for two independent rolling hashes. Both are 5 modulo 8, so their powers have the maximum period.
BASES = (0xD1342543DE82EF95, 0x5851F42D4C957F2D)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= MULTIPLIERS[0]
    values ^= values >> 27
    values *= MULTIPLIERS[1]
    values ^= values >> 31
    return values


def uint64_prefixes(data: np.ndarray) -> np.ndarray:
    """Read the 8 bytes at each position as a big-endian uint64, which preserves sort order. The end is zero-padded."""
    return np.ndarray(
        len(data), ">u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def range_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash each byte range. Ranges must be non-empty."""
    lengths = stops - starts
    chunk_counts = (lengths + 7) >> 3
    range_idx, chunk_idx = enumerate_runs(chunk_counts)
    remaining = (lengths[range_idx] - 8 * chunk_idx).view(np.uint64)
    chunks = uint64_prefixes(data)[starts[range_idx] + 8 * chunk_idx] >> (
        64 - 8 * np.minimum(remaining, 8)
    )
    return mix64(
        np.add.reduceat(
            mix64(chunks + mix64(remaining)), lengths_to_offsets(chunk_counts)[:-1]
        )
    )


def window_hashes(
    values: np.ndarray, width: int, starts: np.ndarray | slice, base: int = BASES[0]
) -> np.ndarray:
    """Compute polynomial rolling hashes of `width` well-mixed values at `starts`, in time independent of `width`."""
    num_windows = max(len(values) - width + 1, 0)
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        values * np.cumprod(np.full(len(values), base, np.uint64)), out=prefix_sums[1:]
    )
    inverse_powers = np.cumprod(np.full(num_windows, pow(base, -1, 2**64), np.uint64))
    return mix64(
        (prefix_sums[width:][starts] - prefix_sums[:num_windows][starts])
        * inverse_powers[starts]
    )


class Words(NamedTuple):
    """Byte ranges of words delimited by ASCII whitespace. Text i contains words `offsets[i]` to `offsets[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: PackedTexts) -> Words:
        in_word = (texts.data != 0x20) & ((texts.data < 0x09) | (texts.data > 0x0D))
        same_word = np.zeros(len(in_word) + 1, bool)
        same_word[1:-1] = in_word[:-1] & in_word[1:]
        same_word[texts.offsets] = False
        starts = np.flatnonzero(in_word & ~same_word[:-1])
        return cls(
            texts.data,
            starts,
            np.flatnonzero(in_word & ~same_word[1:]) + 1,
            np.searchsorted(starts, texts.offsets),
        )

    def hashes(self) -> np.ndarray:
        return range_hashes(self.data, self.starts, self.stops)


def sliding_windows(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and relative start of every window of `width` elements that fits within one text."""
    return enumerate_runs(np.maximum(np.diff(offsets) - width + 1, 0))
