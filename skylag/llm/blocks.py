"""Running array code in tasks on blocks of a bounded number of bytes, however long or short the rows are."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 20
# What a row counts for beyond its text, so that the rows of a block are bounded too.
ROW_BYTES = 64

# Takes a block of rows and returns columns by name.
BlockFunction = Callable[[pa.RecordBatch], Mapping[str, Any]]


class PackedTexts(NamedTuple):
    """Texts laid end to end: text i is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> PackedTexts:
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int64)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of runs of these lengths, the number of its run and its place in it."""
    run = np.repeat(np.arange(len(lengths)), lengths)
    return run, np.arange(len(run)) - lengths_to_offsets(lengths)[run]


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Marks the first element and each one that differs from the one before it in any column."""
    heads = np.zeros(len(columns[0]), bool)
    heads[:1] = True
    for column in columns:
        heads[1:] |= column[1:] != column[:-1]
    return heads


def range_coverage_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Marks the positions below `size` that lie in any of the ranges."""
    starts, stops = np.sort(starts), np.sort(stops)
    # Sorted apart, and each cut off where the next begins, the ranges cover the same and no longer overlap.
    stops[:-1] = np.minimum(stops[:-1], starts[1:])
    lengths = np.diff(np.column_stack([starts, stops]).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The row of every item of a column of lists, and the items."""
    return (
        np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0)),
        lists.flatten(),
    )


def _row_bytes(column: pa.Array) -> np.ndarray:
    if pa.types.is_integer(column.type):
        return column.to_numpy()
    if pa.types.is_list(column.type):
        return (
            column.value_lengths().fill_null(0).to_numpy()
            * column.type.value_type.byte_width
        )
    return pc.binary_length(column).fill_null(0).to_numpy()


def split_into_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slices of about `block_bytes`, going by the first column: a text, a list of numbers or a size in bytes."""
    for batch in batches:
        starts = np.flatnonzero(
            run_start_mask(
                lengths_to_offsets(_row_bytes(batch[0]) + ROW_BYTES)[:-1] // block_bytes
            )
        )
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, stop - start)


def to_record_batch(columns: Mapping[str, Any], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema=schema
    )


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def map_blocks(
    rows: DataFrame, work: BlockFunction, schema: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """The rows that `work` makes of each block, which may be any number."""
    fields = arrow_schema(schema)
    return rows.mapInArrow(
        lambda batches: (
            to_record_batch(work(block), fields)
            for block in split_into_blocks(batches, block_bytes)
        ),
        schema,
    )


def apply_block_udf(
    start: Callable[[], BlockFunction],
    schema: str,
    *inputs: Column | str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """A struct column with one result per row. Each task calls `start` once and gives its blocks to what that returns.

    Only `inputs` travel to Python; the other columns of the rows stay in the JVM.
    """
    fields = arrow_schema(schema)

    @F.arrow_udf(schema)
    def in_blocks(rows: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = start()
        for block in split_into_blocks(
            map(pa.RecordBatch.from_struct_array, rows), block_bytes
        ):
            yield to_record_batch(work(block), fields).to_struct_array()

    return in_blocks(F.struct(*inputs))
