"""Word shingle multisets, and MinHash signatures whose per-slot collision probability is weighted Jaccard similarity.

Implements BagMinHash (Ertl, 2018) for integer weights. Each unit of a shingle's weight has a unit-rate Poisson process
whose points are assigned to random signature slots, and each slot keeps its earliest point. Two bags keep the same
point if and only if it comes from a unit they share. Rather than simulating each unit, one process covers each level
(unit 1, unit 2, units 3-4, units 5-8, ...) and its points are assigned to units by random bisection. A process
terminates once its arrival time exceeds that of every slot in its signature.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skylag.llm.blocks import PackedTexts, enumerate_runs, lengths_to_offsets
from skylag.llm.hashing import BASES, GOLDEN_RATIO_64, Words, mix64

SHINGLE_BITS = 48
MAX_POINTS_PER_PASS = 64


class ShingleBags(NamedTuple):
    """Shingle counts for `size` texts. Keys are sorted and pack the text index (high bits) with the shingle hash."""

    size: int
    keys: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleBags:
        """Count case-insensitive shingles of `width` words. A text with fewer words yields a single shingle."""
        words = Words.of(PackedTexts.of(pc.utf8_lower(texts)))
        word_counts = np.diff(words.offsets)
        # Zero-pad each text so that a short one still fills a whole shingle.
        hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], width - 1), 0)
        row, start = enumerate_runs(
            np.maximum(word_counts - width + 1, word_counts > 0)
        )
        start += words.offsets[row] + (width - 1) * row
        shingles = np.zeros(len(hashes), np.uint64)
        for offset in range(width):
            shingles *= BASES[0]
            shingles[: len(hashes) - offset] += hashes[offset:]
        keys = row.view(np.uint64) << SHINGLE_BITS | mix64(shingles[start]) >> (
            64 - SHINGLE_BITS
        )
        return cls(len(texts), *np.unique(keys, return_counts=True))

    def rows(self) -> np.ndarray:
        return (self.keys >> SHINGLE_BITS).view(np.int64)

    def shingles(self) -> np.ndarray:
        return self.keys & (2**SHINGLE_BITS - 1)

    def totals(self) -> np.ndarray:
        return np.bincount(self.rows(), self.weights, self.size)

    def digests(self) -> np.ndarray:
        """Return a 64-bit digest per text. Identical bags have identical digests."""
        digests = np.zeros(self.size, np.uint64)
        np.add.at(
            digests, self.rows(), mix64(self.shingles()) * self.weights.view(np.uint64)
        )
        return digests.view(np.int64)


def compute_signatures(bags: ShingleBags, num_slots: int) -> np.ndarray:
    """Return a signature of `num_slots` bytes per text. Each byte is a random label of its slot's earliest point."""
    key_idx, level = enumerate_runs(np.frexp(bags.weights - 1)[1] + 1)
    level_start = (1 << level) >> 1
    rate = (1 << level) - level_start
    row = bags.rows()[key_idx]
    residual = bags.weights[key_idx] - level_start
    seed = mix64(bags.shingles()[key_idx] << 6 | level.view(np.uint64))
    time = np.zeros(len(key_idx))

    # Positive floats sort like their bit patterns, so store each point as its time with the label in the low byte.
    min_points = np.full(bags.size * num_slots, np.inf).view(np.uint64)
    num_drawn = 0
    while len(row):
        steps = min(num_drawn // 2 + 1, MAX_POINTS_PER_PASS)
        random_bits = mix64(
            seed
            + np.arange(num_drawn, num_drawn + steps, dtype=np.uint64)[:, None]
            * GOLDEN_RATIO_64
        )
        times = (
            time
            - np.cumsum(
                np.log(((random_bits >> 24).view(np.int64) + 0.5) / 2**40), axis=0
            )
            / rate
        )
        points = times.view(np.uint64) >> 8 << 8 | random_bits & 0xFF
        partial = np.flatnonzero(residual < rate)
        unit = (mix64(random_bits[:, partial]) >> 1).view(np.int64) & (
            rate[partial] - 1
        )
        points[:, partial] = np.where(
            unit < residual[partial], points[:, partial], np.iinfo(np.uint64).max
        )
        slot = (random_bits >> 8 & 0xFFFF).view(np.int64) * num_slots >> 16
        np.minimum.at(min_points, (row * num_slots + slot).ravel(), points.ravel())

        active = np.flatnonzero(
            times[-1]
            < min_points.reshape(-1, num_slots).max(axis=1).view(np.float64)[row]
        )
        row = row[active]
        rate = rate[active]
        residual = residual[active]
        seed = seed[active]
        time = times[-1, active]
        num_drawn += steps
    return min_points.astype(np.uint8).reshape(-1, num_slots)


def weighted_jaccard(left: ShingleBags, right: ShingleBags) -> np.ndarray:
    """Compute the exact row-wise weighted Jaccard similarity between `left` and `right`."""
    _, left_idx, right_idx = np.intersect1d(
        left.keys, right.keys, assume_unique=True, return_indices=True
    )
    overlap = np.bincount(
        left.rows()[left_idx],
        np.minimum(left.weights[left_idx], right.weights[right_idx]),
        left.size,
    )
    return overlap / np.maximum(left.totals() + right.totals() - overlap, 1)


class JaccardScorer:
    """Computes the exact weighted Jaccard similarity of one text to every text in `bags`. No bag may be empty."""

    def __init__(self, bags: ShingleBags) -> None:
        self.weights = bags.weights
        self.totals = bags.totals()
        self.offsets = lengths_to_offsets(np.bincount(bags.rows()))
        self.distinct, self.columns = np.unique(bags.shingles(), return_inverse=True)

    def __call__(self, text: int) -> np.ndarray:
        row_slice = slice(self.offsets[text], self.offsets[text + 1])
        dense_weights = np.zeros(len(self.distinct), self.weights.dtype)
        dense_weights[self.columns[row_slice]] = self.weights[row_slice]
        overlap = np.add.reduceat(
            np.minimum(dense_weights[self.columns], self.weights), self.offsets[:-1]
        )
        return overlap / (self.totals + self.totals[text] - overlap)
