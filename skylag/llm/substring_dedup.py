"""Cross-document passage deduplication using difference-cover anchors.

A difference cover is a set of residues whose differences yield every residue modulo a period. Any two occurrences of
a passage therefore align on a cover position within their first `period` words. It is enough to hash the short
windows at those positions (the anchors), about one word in five. Only duplicate anchors are extended to the
surrounding full windows, which determine the words to remove. Document pairs are never generated.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, count
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.llm.blocks import (
    PackedTexts,
    apply_block_udf,
    range_coverage_mask,
    flatten_lists,
)
from skylag.llm.corpus import (
    KEY,
    select_keyed_documents,
    read_corpus_table,
    join_document_results,
)
from skylag.llm.hashing import Words, mix64, window_hashes, sliding_windows
from skylag.llm.occurrences import Pieces, flag_duplicate_pieces
from skylag.operators.skew import with_group_min
from skylag.workspace import materialize_as_table

MAX_PERIOD = 31


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a minimum-size set of residues whose pairwise differences cover every residue modulo `period`."""
    if period == 1:
        return (0,)
    sizes = count(max(isqrt(period), 2))
    candidates = (
        (0, 1, *rest)
        for size in sizes
        for rest in combinations(range(2, period), size - 2)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


def remove_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared byte for byte. All windows are matched against the original input.
    Adds `n_words`, `n_removed` and `kept_text`, the remaining words joined by single spaces.

    Nothing is removed from texts that are null, empty or shorter than `window`. Repeats within a text or between rows
    with the same ID are ignored, so duplicate rows get identical results. Null IDs rank after all non-null IDs.
    Texts are never truncated, empty input gives empty output, and existing columns with an output column's name are
    overwritten.
    """
    if window < 1:
        raise ValueError("window must be positive")
    period = min(MAX_PERIOD, max(1, 2 * window // 3))
    texts = select_keyed_documents(documents)

    # Exact duplicates of an earlier text skip matching: all their windows are removed, and they add no new ones.
    digests = texts.select(*KEY, F.unhex(F.sha2("text", 256)).alias("digest"))
    exact_duplicates = (
        with_group_min(digests, ["digest"], "doc", "first")
        .filter("doc > first")
        .select(*KEY)
        .distinct()
    )
    exact_duplicates = materialize_as_table(exact_duplicates)
    originals = texts.join(
        exact_duplicates.withColumn("copy", F.lit(True)), KEY, "left"
    ).filter("copy IS NULL")

    extract_anchors = partial(
        _extract_anchors,
        period=period,
        cover=difference_cover(period),
        width=window - period + 1,
    )
    anchors = flag_duplicate_pieces(
        originals.select("text", "doc_id", *KEY), extract_anchors
    )
    duplicate_anchors = (
        anchors.filter("repeated")
        .groupBy(*KEY)
        .agg(F.collect_set("start").alias("anchors"))
    )
    candidate_texts = texts.join(duplicate_anchors, KEY).select(
        "text", "doc_id", *KEY, "anchors"
    )
    full_windows = flag_duplicate_pieces(
        candidate_texts, partial(_extend_anchors, period=period, window=window)
    )
    removals = (
        full_windows.filter("preceded")
        .select(*KEY, "start")
        .unionByName(exact_duplicates, allowMissingColumns=True)
        .groupBy(*KEY)
        .agg(
            F.collect_set("start").alias("starts"),
            F.bool_or(F.isnull("start")).alias("copy"),
        )
    )
    return join_document_results(
        documents,
        removals,
        lambda removal: apply_block_udf(
            lambda: partial(_remove_duplicate_windows, window=window),
            "n_words long, n_removed long, kept_text string",
            "text",
            removal["starts"].alias("starts"),
            removal["copy"].eqNullSafe(True).alias("copy"),
        ),
    )


def _extract_anchors(
    block: pa.RecordBatch, period: int, cover: tuple[int, ...], width: int
) -> Pieces:
    words = Words.of(PackedTexts.of(block["text"]))
    row, start = sliding_windows(words.offsets, width)
    is_anchor = np.isin(np.arange(period), cover)[start % period]
    row, start = row[is_anchor], start[is_anchor]
    key = window_hashes(words.hashes(), width, words.offsets[row] + start)
    # Anchors need no secondary hash, since a collision only costs an unnecessary extension.
    return Pieces(row, start, np.full(len(row), width), key, np.zeros_like(key))


def _extend_anchors(block: pa.RecordBatch, period: int, window: int) -> Pieces:
    """Return every full window that contains a duplicate anchor."""
    words = Words.of(PackedTexts.of(block["text"]))
    parent_rows, anchors = flatten_lists(block["anchors"])
    row_offsets = words.offsets[parent_rows]
    anchors = anchors.to_numpy()
    start_mask = range_coverage_mask(
        len(words.starts),
        row_offsets + np.maximum(anchors - period + 1, 0),
        row_offsets + anchors + 1,
    )
    row, start = sliding_windows(words.offsets, window)
    has_anchor = start_mask[words.offsets[row] + start]
    return Pieces.windows(
        words.hashes(), words.offsets, row[has_anchor], start[has_anchor], window
    )


def _remove_duplicate_windows(block: pa.RecordBatch, window: int) -> dict:
    words = Words.of(PackedTexts.of(block["text"]))
    parent_rows, starts = flatten_lists(block["starts"])
    is_flagged = np.zeros(len(words.starts), bool)
    is_flagged[words.offsets[parent_rows] + starts.to_numpy()] = True

    # A window that occurs several times in one text may have been flagged only once.
    row, start = sliding_windows(words.offsets, window)
    start += words.offsets[row]
    window_keys = window_hashes(words.hashes(), window, start) + mix64(
        row.view(np.uint64)
    )
    removed_starts = start[
        np.isin(window_keys, window_keys[is_flagged[start]])
        | block["copy"].to_numpy(zero_copy_only=False)[row]
    ]

    kept_indices = np.flatnonzero(
        ~range_coverage_mask(len(words.starts), removed_starts, removed_starts + window)
    )
    kept_offsets = np.searchsorted(kept_indices, words.offsets)
    n_words = np.diff(words.offsets)
    return {
        "n_words": n_words,
        "n_removed": n_words - np.diff(kept_offsets),
        "kept_text": _join_kept_words(words, kept_indices, kept_offsets),
    }


def _join_kept_words(
    words: Words, kept_indices: np.ndarray, kept_offsets: np.ndarray
) -> pa.Array:
    """Join the words at `kept_indices` with spaces, producing one text per consecutive pair of `kept_offsets`."""
    words_and_gaps = PackedTexts(
        words.data,
        np.append(np.column_stack([words.starts, words.stops]), len(words.data)),
    )
    word_lists = pa.LargeListArray.from_arrays(
        kept_offsets, words_and_gaps.to_arrow().take(2 * kept_indices)
    )
    return pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary())).view(
        pa.large_string()
    )


def dedup_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-word passages and return each document's word counts and the SHA-256 of its remaining text."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )
