"""Restoring words that were disguised by leetspeak, spacing or repeated letters, as decoding of a noisy channel.

Each suspicious stretch of a text becomes a lattice of the readings of its characters. The Viterbi algorithm picks the
path that is likeliest under the channel's costs and a character language model of the corpus itself. Leaving the
stretch as it is is always one of the paths.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skylag.llm.blocks import apply_block_udf, map_blocks
from skylag.llm.corpus import sanitized_text, with_struct_fields
from skylag.llm.hashing import GOLDEN_RATIO_64
from skylag.llm.letters import SPACE, code_points, case_folding_table, normalize_letters

NGRAM_ORDER = 4
SLOT_BITS = 22
# How many observations the estimate from a shorter context is worth, and the alphabet size assumed without any.
SMOOTHING, ALPHABET = 5, 100

# The letters that a sign can stand for, and the signs that letters are held apart with.
LEET = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}
SEPARATORS = " .-_*"
# The channel's costs in nats: a sign for a letter, a sign or gap meant as such, a gap inside a word, a letter drawn
# out, and each copy that it is drawn out by.
LEET_COST = 1.0
LITERAL_COST = 4.0
GAP_COST = 0.5
REPEAT_COST = 6.0
COPY_COST = 1.0
# A doubled letter is suspicious between neighbours that have it single this many times as often.
DOUBLING_ODDS = 1000


class CharacterModel(NamedTuple):
    """The counts of all n-grams of letters and word gaps up to ORDER, hashed to 2**SLOT_BITS slots."""

    slots: np.ndarray
    counts: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame) -> CharacterModel:
        """Count over all texts. The number of slots bounds what is collected."""
        folding = case_folding_table()
        counted = map_blocks(
            documents.select(sanitized_text()),
            lambda block: _count_ngrams(block, folding),
            "slot int, count long",
            2 << 20,
        )
        totals = counted.groupBy("slot").sum("count").toArrow()
        return cls(*(column.to_numpy() for column in totals))


def _pack_ngrams(letters: np.ndarray) -> np.ndarray:
    """The ORDER letters up to each one as one number, with 16 bits for each."""
    padded = np.concatenate(
        [np.full(NGRAM_ORDER - 1, SPACE), letters], dtype=">u2", casting="unsafe"
    )
    return np.ndarray(len(letters), ">u8", padded, strides=(2,))


def _hash_to_slots(grams: np.ndarray) -> np.ndarray:
    return grams * GOLDEN_RATIO_64 >> (64 - SLOT_BITS)


def _count_ngrams(block: pa.RecordBatch, folding: np.ndarray) -> dict:
    letters = normalize_letters(block["text"], folding).data
    grams, counts = np.unique(
        _pack_ngrams(letters).astype(np.uint64), return_counts=True
    )
    endings = np.concatenate(
        [grams & (2 ** (16 * length) - 1) for length in range(1, NGRAM_ORDER + 1)]
    )
    slots, place = np.unique(_hash_to_slots(endings), return_inverse=True)
    return {
        "slot": slots,
        "count": np.bincount(place, np.tile(counts, NGRAM_ORDER)).astype(np.int64),
    }


class TextRestorer:
    """Restores the texts of one task."""

    def __init__(self, model: CharacterModel) -> None:
        self.counts = np.zeros(2**SLOT_BITS, np.float32)
        self.counts[model.slots] = model.counts
        self.total = float(model.counts.sum()) / NGRAM_ORDER
        self.folding = case_folding_table()
        self.surprise = lru_cache(maxsize=200_000)(
            lambda gram: -math.log(self._chance(gram))
        )
        self.decode = lru_cache(maxsize=50_000)(self._decode)

    def __call__(self, texts: pa.Array) -> pa.Array:
        codes, offsets = code_points(texts)
        starts, stops = self._suspicious(codes)
        rows = np.searchsorted(offsets, starts) - 1
        restored = texts.to_pylist()
        stretches = zip(
            rows.tolist(),
            (starts - offsets[rows] - 1).tolist(),
            (stops - offsets[rows] - 1).tolist(),
        )
        for row, own in groupby(stretches, key=lambda stretch: stretch[0]):
            text, parts, done = restored[row], [], 0
            for _, start, stop in own:
                parts += text[done:start], self.decode(text[start:stop])
                done = stop
            restored[row] = "".join([*parts, text[done:]])
        return pa.array(restored, pa.string())

    def _suspicious(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The stretches with a sign among letters, a letter tripled or oddly doubled, or characters held apart."""

        def ahead(marks: np.ndarray, places: int = 1) -> np.ndarray:
            return np.roll(marks, -places)

        def among(signs: str) -> np.ndarray:
            table = np.zeros(len(self.folding), bool)
            table[list(map(ord, signs))] = True
            return table[codes]

        folded = self.folding[codes]
        sign = among("".join(LEET))
        gap = among(SEPARATORS)
        letter = folded != SPACE
        solid = letter | sign
        lone = solid & ~ahead(letter) & ~ahead(solid, -1)
        spacing = gap & ahead(lone) & ahead(lone, -1)
        splitting = gap & (codes != SPACE) & ahead(letter) & ahead(letter, -1)
        # At the end of a word, an exclamation mark or a row of three signs is only decoration.
        ending = (
            ahead(letter, -1) & (codes != ord("!")) & ~(ahead(sign) & ahead(sign, 2))
        )
        tripled = letter & (folded == ahead(folded)) & (folded == ahead(folded, 2))
        telling = (
            sign & (ahead(letter) | ending)
            | tripled
            | spacing & ahead(spacing, 2)
            | splitting
        )

        doubled = np.flatnonzero(letter & (folded == ahead(folded)))
        twice = _pack_ngrams(folded)[doubled + 2]
        once = twice >> 32 << 16 | twice & 0xFFFF
        telling[doubled] |= (
            self.counts[_hash_to_slots(twice)] * DOUBLING_ODDS
            < self.counts[_hash_to_slots(once)]
        )

        inside = solid | spacing | splitting
        edges = np.flatnonzero(inside != ahead(inside)) + 1
        chosen = np.unique(
            np.searchsorted(edges[::2], np.flatnonzero(telling), side="right") - 1
        )
        return edges[::2][chosen], edges[1::2][chosen]

    def _count(self, gram: str) -> float:
        packed = sum(
            (ord(letter) & 0xFFFF) << 16 * place
            for place, letter in enumerate(reversed(gram))
        )
        return (
            float(
                self.counts[packed * int(GOLDEN_RATIO_64) % 2**64 >> (64 - SLOT_BITS)]
            )
            if gram
            else self.total
        )

    def _chance(self, gram: str) -> float:
        """The chance of the last character after those before it."""
        shorter = math.exp(-self.surprise(gram[1:])) if len(gram) > 1 else 1 / ALPHABET
        return min(
            1.0,
            (self._count(gram) + SMOOTHING * shorter)
            / (self._count(gram[:-1]) + SMOOTHING),
        )

    def _read(self, context: str, written: str) -> tuple[str, float]:
        """The model's context after more characters, and its surprise at them."""
        cost = 0.0
        for character in written:
            letter = chr(self.folding[ord(character)])
            if letter != " " or context != " ":
                cost += self.surprise(context + letter)
                context = (
                    " " if letter == " " else (context + letter)[1 - NGRAM_ORDER :]
                )
        return context, cost

    def _decode(self, stretch: str) -> str:
        if not any(map(str.isalpha, stretch)):
            return stretch
        # Per context of the model, the least cost of reaching it and that path as a chain of (earlier, written).
        paths: dict[str, tuple[float, tuple]] = {" ": (0.0, ())}
        for _, run in groupby(stretch, key=str.lower):
            before, paths = paths, {}
            for written, channel_cost in _lattice_edges("".join(run)):
                for context, (so_far, chain) in before.items():
                    reached, surprise = self._read(context, written)
                    if (cost := so_far + channel_cost + surprise) < paths.get(
                        reached, (math.inf,)
                    )[0]:
                        paths[reached] = cost, (chain, written)
        chain = paths[
            min(
                paths,
                key=lambda context: paths[context][0] + self._read(context, " ")[1],
            )
        ][1]
        parts = []
        while chain:
            chain, written = chain
            parts.append(written)
        return "".join(reversed(parts))


def _lattice_edges(run: str) -> Iterator[tuple[str, float]]:
    """The edges of the lattice for a run of one character: what may have been meant, and the channel's cost."""
    is_letter = run[0].isalpha()
    yield run, 0.0 if is_letter else LITERAL_COST
    if run[0] in SEPARATORS:
        yield "", GAP_COST
    for letter in run[0] if is_letter else LEET.get(run[0], ""):
        for copies in range(1, min(len(run), 2) + 1):
            written = run[:copies] if is_letter else letter * copies
            surplus = len(run) - copies
            yield written, LEET_COST * (not is_letter) + REPEAT_COST * (
                surplus > 0
            ) + COPY_COST * surplus


def restore_texts(documents: DataFrame, model: CharacterModel) -> DataFrame:
    """Add `restored_text`, which differs from the text only in suspicious stretches. For a null text it is empty."""

    def start():
        restore = TextRestorer(model)
        return lambda block: {"restored_text": restore(block["text"])}

    return with_struct_fields(
        documents, apply_block_udf(start, "restored_text string", sanitized_text())
    )
