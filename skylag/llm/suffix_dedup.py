"""Deduplication of long byte strings using suffix sorting with bucket-pointer refinement.

Suffixes are first partitioned into buckets by their minimizer: the q-gram with the smallest hash in their first
`length` bytes. Suffixes that share that prefix have the same minimizer, as do most adjacent suffixes in a text, which
are therefore shuffled together as one segment. A segment alone in its bucket has no duplicates, and one that occurs
twice is duplicated in full. The rest are grouped by bucket, and tasks sort their suffixes to a depth of `length`
(Schürmann and Stoye, "An incomplex algorithm for fast suffix array construction", 2007).
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.llm.blocks import (
    PackedTexts,
    apply_block_udf,
    range_coverage_mask,
    enumerate_runs,
    flatten_lists,
    map_blocks,
    lengths_to_offsets,
    run_start_mask,
)
from skylag.llm.corpus import (
    KEY,
    select_keyed_documents,
    read_corpus_table,
    join_document_results,
)
from skylag.llm.hashing import (
    GOLDEN_RATIO_64,
    mix64,
    uint64_prefixes,
    range_hashes,
    window_hashes,
)
from skylag.llm.occurrences import Pieces, flag_duplicate_pieces
from skylag.operators.skew import salted_join
from skylag.workspace import materialize_as_table

BYTE_HASHES = mix64(np.arange(256, dtype=np.uint64) + GOLDEN_RATIO_64)
# Longer texts are hashed in overlapping chunks, because hashing uses many times the input size in memory.
CHUNK_BYTES = 1 << 20
# Below 2**16 bytes, four bucket pointers fit into one sort key.
SORT_BYTES = 50_000


def remove_repeated_bytes(
    documents: DataFrame, length: int = 400, segments_per_bucket: int = 512
) -> DataFrame:
    """Remove every substring of `length` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones within a text. Substrings never span texts and are matched
    against the original input. Adds `n_bytes`, `n_removed`, `removed_spans` (maximal spans, each with `start` and
    `stop`) and `kept_bytes`, which is binary because a span may end inside a multibyte character.

    Nothing is removed from texts that are null, empty or shorter than `length`. IDs are ignored, so duplicate rows
    count as repeats too.
    Buckets with more than `segments_per_bucket` distinct segments are refined with a shuffle instead of in a single
    task, with the same result.
    Texts are never truncated, empty input gives empty output, and existing columns with an output column's name are
    overwritten.
    """
    if length < 1:
        raise ValueError("length must be positive")
    texts = select_keyed_documents(documents)
    segments = flag_duplicate_pieces(
        texts.select("text", *KEY), partial(_extract_segments, length=length)
    )
    segments = materialize_as_table(
        segments.drop("preceded").withColumnRenamed("check", "bucket")
    )
    distinct_segments = segments.filter("leads").select(
        "bucket", *KEY, "start", "length"
    )
    bucket_sizes = materialize_as_table(
        distinct_segments.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter("size > 1")
    )
    candidates = materialize_as_table(
        salted_join(distinct_segments, bucket_sizes, ["bucket"])
    )

    def join_texts(selected_segments: DataFrame) -> DataFrame:
        sorted_segments = F.sort_array(
            F.collect_set(F.struct("bucket", "start", "length"))
        )
        segments_by_doc = selected_segments.groupBy(*KEY).agg(
            sorted_segments.alias("segments")
        )
        return texts.join(segments_by_doc, KEY).select(
            "text", "doc_id", *KEY, "segments"
        )

    fits_in_task = F.col("size") <= segments_per_bucket
    small_bucket_spans = _refine_in_tasks(
        join_texts(candidates.filter(fits_in_task)), length
    )
    large_bucket_suffixes = flag_duplicate_pieces(
        join_texts(candidates.filter(~fits_in_task)),
        partial(_fingerprint_suffixes, length=length),
    )
    # Pack each span into a long (start in the high bits, length in the low bits), as numeric sets are the cheapest.
    span_columns = [
        *KEY,
        (F.shiftleft(F.col("start").cast("long"), 32) + F.col("length")).alias("span"),
    ]
    removals = (
        segments.filter("repeated")
        .select(*span_columns)
        .union(small_bucket_spans.select(*span_columns))
        .union(large_bucket_suffixes.filter("repeated").select(*span_columns))
        .groupBy(*KEY)
        .agg(F.collect_set("span").alias("spans"))
    )
    return join_document_results(
        documents,
        removals,
        lambda removal: apply_block_udf(
            lambda: _remove_duplicate_spans,
            "n_bytes long, n_removed long, removed_spans array<struct<start: long, stop: long>>, kept_bytes binary",
            "text",
            removal["spans"].alias("spans"),
        ),
    )


def bucket_pointers(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start index of each suffix's bucket in the suffix array sorted by the first `depth` bytes.

    Suffixes are initially bucketed by their first eight bytes. Each pass sorts the members of unresolved buckets by
    the pointers of later suffixes. The previous pass updated those pointers, so the sorted depth grows geometrically.
    Pointers are undefined for suffixes shorter than `depth`.
    """
    pointers = np.arange(len(data) + depth, dtype=np.uint64)
    pointer_bits = len(pointers).bit_length()
    sorted_depth = min(8, depth)
    keys = uint64_prefixes(data) >> (64 - 8 * sorted_depth)
    suffixes = np.arange(len(data))
    slots = np.arange(len(data), dtype=np.uint64)
    while True:
        order = np.argsort(keys)
        suffixes = suffixes[order]
        is_bucket_start = run_start_mask(keys[order])
        pointers[suffixes] = np.maximum.accumulate(slots * is_bucket_start)
        unresolved = np.flatnonzero(~(is_bucket_start & np.roll(is_bucket_start, -1)))
        if sorted_depth == depth or not len(unresolved):
            return pointers[: len(data)].view(np.int64)
        suffixes = suffixes[unresolved]
        slots = slots[unresolved]
        next_depth = min(depth, sorted_depth * (64 // pointer_bits))
        keys = pointers[suffixes]
        for offset in range(sorted_depth, next_depth, sorted_depth):
            keys = (
                keys << pointer_bits
                | pointers[min(offset, next_depth - sorted_depth) :][suffixes]
            )
        sorted_depth = next_depth


def _extract_segments(block: pa.RecordBatch, length: int) -> Pieces:
    """Return runs of consecutive suffixes that share a minimizer, with the minimizer's hash stored in `check`."""
    data, offsets = PackedTexts.of(block["text"])
    chunk_results = []
    for chunk_start in range(0, len(data) + 1, CHUNK_BYTES):
        chunk = data[chunk_start : chunk_start + CHUNK_BYTES + length - 1]
        row, starts, stops, bucket = _segment_bounds(
            chunk, np.clip(offsets - chunk_start, 0, len(chunk)), length
        )
        chunk_results.append(
            (
                row,
                chunk_start + starts - offsets[row],
                stops - starts,
                range_hashes(chunk, starts, stops),
                bucket,
            )
        )
    return Pieces(*map(np.concatenate, zip(*chunk_results)))


def _segment_bounds(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the row index, start, stop and minimizer hash of each segment."""
    q = (length + 2) // 3
    qgram_hashes = window_hashes(BYTE_HASHES[data], q, slice(None))
    minimizers, width = qgram_hashes, 1
    while step := min(width, length - q + 1 - width):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step

    def find_rows(positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(offsets, positions, side="right") - 1

    start_limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    boundaries = np.unique(
        np.concatenate(
            [np.flatnonzero(run_start_mask(minimizers)), offsets, start_limits]
        )
    )
    run_starts = boundaries[:-1][
        boundaries[:-1] < start_limits[find_rows(boundaries[:-1])]
    ]
    # A run can contain internal duplicates only if its minimizer repeats within the text. Split such runs in two so
    # they are not skipped as singleton buckets.
    candidate_positions = np.flatnonzero(
        qgram_hashes <= minimizers[run_starts].max(initial=0)
    )
    qgram_keys = np.sort(
        qgram_hashes[candidate_positions]
        + mix64(find_rows(candidate_positions).view(np.uint64))
    )
    is_repeated = np.isin(
        minimizers[run_starts] + mix64(find_rows(run_starts).view(np.uint64)),
        qgram_keys[~run_start_mask(qgram_keys)],
    )
    boundaries = np.union1d(boundaries, run_starts[is_repeated] + 1)

    # The minimizer never changes in periodic text, so runs are also split every `length` suffixes.
    row = find_rows(boundaries[:-1])
    run, split_index = enumerate_runs(
        np.where(
            boundaries[:-1] < start_limits[row], -(-np.diff(boundaries) // length), 0
        )
    )
    starts = boundaries[run] + split_index * length
    return (
        row[run],
        starts,
        np.minimum(starts + length, boundaries[run + 1]) + length - 1,
        minimizers[starts],
    )


def _refine_in_tasks(texts: DataFrame, length: int) -> DataFrame:
    """Group segment bytes by bucket and return the duplicate spans among them."""
    segments = map_blocks(
        texts,
        _slice_segment_bytes,
        "bucket long, doc long, version long, start int, data binary",
    )
    buckets = segments.groupBy("bucket").agg(
        F.collect_set(F.struct(*KEY, "start", "data")).alias("segments")
    )
    n_bytes = F.aggregate(
        "segments", F.lit(0), lambda acc, segment: acc + F.length(segment["data"])
    )
    sized_buckets = buckets.select(n_bytes.alias("n_bytes"), "segments")
    span_schema = "doc long, version long, start int, length int"
    return map_blocks(
        sized_buckets,
        partial(_find_repeated_spans, length=length),
        span_schema,
        SORT_BYTES,
    )


def _slice_segment_bytes(block: pa.RecordBatch) -> dict:
    data, offsets = PackedTexts.of(block["text"])
    row, segments = flatten_lists(block["segments"])
    bucket, start, length = (field.to_numpy() for field in segments.flatten())
    buffer = data.tobytes()
    segment_bytes = [
        buffer[offset : offset + size]
        for offset, size in zip((offsets[row] + start).tolist(), length.tolist())
    ]
    return {"bucket": bucket, "start": start, "data": segment_bytes} | {
        name: block[name].take(row) for name in KEY
    }


def _find_repeated_spans(block: pa.RecordBatch, length: int) -> dict:
    doc, version, start, segment_bytes = block["segments"].flatten().flatten()
    data, offsets = PackedTexts.of(segment_bytes)
    segment, position = enumerate_runs(np.diff(offsets) - length + 1)
    bucket = bucket_pointers(data, length)[offsets[segment] + position]
    is_duplicate = np.bincount(bucket)[bucket] > 1
    segment = segment[is_duplicate]
    position = position[is_duplicate]
    run_starts = np.flatnonzero(
        run_start_mask(segment, position - np.arange(len(position)))
    )
    parent_segments = segment[run_starts]
    return {
        "doc": doc.take(parent_segments),
        "version": version.take(parent_segments),
        "start": start.to_numpy()[parent_segments] + position[run_starts],
        "length": np.diff(run_starts, append=len(position)) + length - 1,
    }


def _fingerprint_suffixes(block: pa.RecordBatch, length: int) -> Pieces:
    """Fingerprint the first `length` bytes of each suffix in the given segments to identify its full-depth bucket."""
    data, offsets = PackedTexts.of(block["text"])
    row, segments = flatten_lists(block["segments"])
    _, start, size = (field.to_numpy() for field in segments.flatten())
    segment, position = enumerate_runs(size - length + 1)
    return Pieces.windows(
        BYTE_HASHES[data], offsets, row[segment], start[segment] + position, length
    )


def _remove_duplicate_spans(block: pa.RecordBatch) -> dict:
    data, offsets = PackedTexts.of(block["text"])
    row, packed_spans = flatten_lists(block["spans"])
    start, length = np.divmod(packed_spans.to_numpy(), 1 << 32)
    is_removed = range_coverage_mask(
        len(data), offsets[row] + start, offsets[row] + start + length
    )

    boundaries = np.union1d(np.flatnonzero(run_start_mask(is_removed)), offsets)
    starts = boundaries[:-1][is_removed[boundaries[:-1]]]
    stops = boundaries[1:][is_removed[boundaries[:-1]]]
    span_offsets = np.searchsorted(starts, offsets)
    row_offsets = np.repeat(offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - row_offsets, stops - row_offsets], ["start", "stop"]
    )
    cumulative_removed = lengths_to_offsets(stops - starts)[span_offsets]
    return {
        "n_bytes": np.diff(offsets),
        "n_removed": np.diff(cumulative_removed),
        "removed_spans": pa.ListArray.from_arrays(span_offsets, spans),
        "kept_bytes": PackedTexts(
            data[~is_removed], offsets - cumulative_removed
        ).to_arrow(),
    }


def dedup_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 400-byte strings and return per-document byte and span counts and the remainder's SHA-256."""
    deduplicated = remove_repeated_bytes(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
