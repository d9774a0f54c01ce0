"""Read text files as numbered lines with columns file_name, line_no and line.

`file_name` is the path relative to the input folder. Large files are split across multiple tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylag.filesystem import Folder, escape_glob
from skylag.operators.joins import broadcast_if_small
from skylag.sources.feed import file_stream_reader
from skylag.workspace import materialize_as_table

SCHEME_AND_HOST_PATTERN = r"\A[^:/]+:(?://[^/]*)?"


def read_text_files(
    spark: SparkSession, folder: str, names: Sequence[str] = ("",), file_glob: str = "*"
) -> DataFrame:
    """Recursively read `folder`, or only its entries in `names`, keeping files whose base name matches `file_glob`."""
    root = Folder(spark, folder)
    paths = [escape_glob(root.path_of(name)) for name in names]
    text_df = spark.read.text(paths, pathGlobFilter=file_glob, recursiveFileLookup=True)
    return number_lines(
        materialize_as_table(with_place(_with_file_metadata(text_df, root)))
    )


def read_new_text_files(
    spark: SparkSession, folder: str, known_files: DataFrame
) -> DataFrame:
    """Read the files under `folder` whose `file_name` is not in `known_files`. Known files are not opened."""
    root = Folder(spark, folder)
    files = spark.read.load(
        escape_glob(root.path), "binaryFile", recursiveFileLookup=True
    ).select(_file_name(root))
    # Safe to collect: these names are a subset of the file listing that Spark already holds on the driver.
    new_file_names = [
        row.file_name
        for row in files.join(known_files, "file_name", "left_anti").collect()
    ]
    return read_text_files(spark, folder, new_file_names)


def watch_text_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of files arriving under `folder`, as input for `with_place` and `number_lines`.

    Files must be moved into the folder when complete, or be written under a name starting with '_'.
    """
    root = Folder(spark, folder)
    return _with_file_metadata(
        file_stream_reader(spark, files_per_batch).text(
            root.path, recursiveFileLookup=True
        ),
        root,
    )


def _file_name(root: Folder) -> Column:
    """Return the source file's path relative to `root`, decoded from the URL that Spark reports."""
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    root_length = F.length(
        F.regexp_replace(F.lit(root.path), SCHEME_AND_HOST_PATTERN, "")
    )
    return F.substr(
        F.regexp_replace(path, SCHEME_AND_HOST_PATTERN, ""), root_length + 2
    ).alias("file_name")


def _with_file_metadata(text_df: DataFrame, root: Folder) -> DataFrame:
    """Add each line's source file name and the byte offset of its input split."""
    split_start = F.col("_metadata.file_block_start").alias("split_start")
    return text_df.select(_file_name(root), split_start, F.col("value").alias("line"))


def with_place(lines: DataFrame) -> DataFrame:
    """Add `place`, a row ID that is consecutive within each partition. Call this directly after reading."""
    return lines.withColumn("place", F.monotonically_increasing_id())


def number_lines(indexed_lines: DataFrame) -> DataFrame:
    """Assign 1-based line numbers within each file, without shuffling the lines.

    A first pass counts the lines in each split. A line's number is its position in its split plus the
    line count of the file's earlier splits. `indexed_lines` must be cached or materialized: split
    boundaries depend on the number of executors, so two separate scans may not see the same splits.
    """
    split_key = ["file_name", "split_start"]
    split_stats = indexed_lines.groupBy(*split_key).agg(
        F.count("*").alias("lines"), F.max("place").alias("last_place")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    line_offsets = split_stats.select(
        *split_key, (last_line_no - F.col("last_place")).alias("shift")
    )
    return indexed_lines.join(broadcast_if_small(line_offsets), split_key).select(
        "file_name", (F.col("place") + F.col("shift")).alias("line_no"), "line"
    )
