"""Conversion of texts to code point arrays, for models that use only letters."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skylag.llm.blocks import PackedTexts, lengths_to_offsets

SPACE = ord(" ")


def case_folding_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to a space."""
    codes = np.arange(sys.maxunicode + 1, dtype="<u4")
    is_letter = np.char.isalpha(codes.view("<U1"))
    for code in np.flatnonzero(np.char.istitle(codes.view("<U1"))):
        codes[code] = ord(chr(code).lower()[0])
    return np.where(is_letter, codes, SPACE)


def code_points(texts: pa.Array) -> PackedTexts:
    """Return the code points of each text, padded with a leading and a trailing space."""
    padded = pc.binary_join_element_wise("", texts.cast(pa.string()), "", " ")
    codes = np.frombuffer(
        PackedTexts.of(padded).data.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return PackedTexts(codes, lengths_to_offsets(pc.utf8_length(padded).to_numpy()))


def normalize_letters(texts: pa.Array, folding_table: np.ndarray) -> PackedTexts:
    """Reduce each text to its lowercased runs of letters, separated and surrounded by single spaces."""
    codes, offsets = code_points(texts)
    folded = folding_table[codes]
    drop_mask = folded == SPACE
    drop_mask[1:] &= drop_mask[:-1]
    drop_mask[offsets[:-1]] = False
    return PackedTexts(
        folded[~drop_mask],
        offsets - np.searchsorted(np.flatnonzero(drop_mask), offsets),
    )
