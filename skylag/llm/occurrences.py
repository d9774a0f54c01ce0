"""Detection of duplicate pieces of text in a single shuffle that frequent passages cannot skew."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylag.llm.blocks import (
    arrow_schema,
    to_record_batch,
    split_into_blocks,
    run_start_mask,
)
from skylag.llm.corpus import KEY
from skylag.llm.hashing import BASES, window_hashes

# Hashing produces several intermediate values per byte. Blocks of this size keep them in the CPU cache.
BLOCK_BYTES = 1 << 17
PIECES_PER_COMBINE = 500_000
SCHEMA = "key long, check long, start int, length int, doc long, version long, repeated boolean, preceded boolean"


class Pieces(NamedTuple):
    """Pieces of the texts in a block, ordered by `row`. Two pieces are equal if both `key` and `check` match."""

    row: np.ndarray
    start: np.ndarray
    length: np.ndarray
    key: np.ndarray
    check: np.ndarray

    @classmethod
    def windows(
        cls,
        values: np.ndarray,
        offsets: np.ndarray,
        row: np.ndarray,
        start: np.ndarray,
        width: int,
    ) -> Pieces:
        """Build fixed-width windows with 96-bit fingerprints, enough to distinguish trillions of windows."""
        key, check = (
            window_hashes(values, width, offsets[row] + start, base) for base in BASES
        )
        return cls(row, start, np.full(len(row), width), key, check >> 32)


def flag_duplicate_pieces(
    texts: DataFrame, extract_pieces: Callable[[pa.RecordBatch], Pieces]
) -> DataFrame:
    """Return one flagged row per extracted piece. `texts` must have the text column first and include the KEY columns.

    - `repeated`: an identical piece occurs anywhere else.
    - `preceded`: one occurs under a smaller id. Within a text, only the first occurrence is guaranteed to be flagged.
    - `leads`: this is the first occurrence under the smallest id. Only these pieces are guaranteed to keep `check`.

    Each task runs a map-side combine and shuffles one representative of each distinct piece by fingerprint. The rest
    are already resolved and are partitioned by document. Rows are sorted first so that a retried task picks the same
    representatives. Each task emits at most two copies of a duplicate row.
    """
    output_schema = arrow_schema(SCHEMA)

    def combine_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for pieces in _batch_pieces(batches, extract_pieces):
            yield from pa.table(
                to_record_batch(_combine(pieces), output_schema)
            ).to_batches(max_chunksize=50_000)

    fingerprint_window = Window.partitionBy("key", "check")
    preceded = F.col("preceded") | (
        F.col("doc") > F.min("doc").over(fingerprint_window)
    )
    pieces = texts.sortWithinPartitions(*KEY).mapInArrow(combine_partition, SCHEMA)
    return pieces.select(
        *KEY,
        "start",
        "length",
        "check",
        (F.col("repeated") | (F.count("*").over(fingerprint_window) > 1)).alias(
            "repeated"
        ),
        preceded.alias("preceded"),
        (F.col("check").isNotNull() & ~preceded).alias("leads"),
    )


def _keep_first_two_per_key(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep the first two rows per KEY, since further copies add no information. Input must be sorted by KEY."""
    previous_keys = np.empty((0, len(KEY)), np.int64)
    for batch in batches:
        keys = np.concatenate(
            [previous_keys, np.column_stack([batch[name].to_numpy() for name in KEY])]
        )
        keep_mask = np.ones(len(keys), bool)
        keep_mask[2:] = (keys[2:] != keys[:-2]).any(axis=1)
        yield (
            batch if keep_mask.all() else batch.filter(keep_mask[len(previous_keys) :])
        )
        previous_keys = keys[-2:]


def _batch_pieces(
    batches: Iterator[pa.RecordBatch],
    extract_pieces: Callable[[pa.RecordBatch], Pieces],
) -> Iterator[dict[str, np.ndarray]]:
    """Yield the pieces of consecutive blocks with their document keys, in batches of about PIECES_PER_COMBINE."""
    buffer: list[dict[str, np.ndarray]] = []
    num_buffered = 0

    def flush() -> dict[str, np.ndarray]:
        columns = {
            name: np.concatenate([part[name] for part in buffer]) for name in buffer[0]
        }
        buffer.clear()
        return columns

    for block in split_into_blocks(_keep_first_two_per_key(batches), BLOCK_BYTES):
        pieces = extract_pieces(block)
        keys = {name: block[name].to_numpy()[pieces.row] for name in KEY}
        buffer.append(pieces._asdict() | keys)
        num_buffered += len(pieces.row)
        if num_buffered >= PIECES_PER_COMBINE:
            num_buffered = 0
            yield flush()
    if num_buffered:
        yield flush()


def _combine(pieces: dict[str, np.ndarray]) -> dict[str, np.ndarray | pa.Array]:
    order = np.argsort(pieces["key"], kind="stable")
    key, check, doc, version = (pieces[name][order] for name in ("key", "check", *KEY))
    is_run_start = run_start_mask(key, check)
    group_ids = np.cumsum(is_run_start) - 1
    repeated, preceded, is_representative = np.empty((3, len(order)), bool)
    repeated[order] = np.bincount(group_ids)[group_ids] > 1
    preceded[order] = (
        doc > np.minimum.reduceat(doc, np.flatnonzero(is_run_start))[group_ids]
    )
    is_representative[order] = is_run_start | run_start_mask(version)
    is_representative &= ~preceded
    return pieces | {
        "key": np.where(
            is_representative,
            pieces["key"].view(np.int64),
            pieces["doc"] ^ pieces["version"],
        ),
        "check": pa.array(pieces["check"].view(np.int64), mask=~is_representative),
        "repeated": repeated,
        "preceded": preceded,
    }
