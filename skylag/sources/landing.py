"""Read the landing area: numbered folders of CSV part files awaiting import."""

from __future__ import annotations

import time
from collections import defaultdict
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.filesystem import Folder
from skylag.functions.text import pushdown_barrier
from skylag.operators.filters import filter_not_null
from skylag.operators.joins import broadcast_if_small
from skylag.sources.text_files import read_text_files

# Folders are named KIND.NUMBER, where a higher number is newer. These are the kinds that producers use.
ORIGIN_CARRIER_KIND = "group2_1"
ORIGIN_DEST_KIND = "group2_2"
ROUTE_CARRIER_KIND = "group2_3"
LEGS_KIND = "group3_2"
KINDS = (ORIGIN_CARRIER_KIND, ORIGIN_DEST_KIND, ROUTE_CARRIER_KIND, LEGS_KIND)

FOLDER_NUMBER_PATTERN = "[0-9]{1,18}"
FOLDER_NAME_PATTERN = rf"(?:{'|'.join(KINDS)})\.{FOLDER_NUMBER_PATTERN}\z"
FOLDER_ORDER = ("snapshot_no", "dir_path")

# File name substring that distinguishes data files from markers and logs.
DATA_FILE_MARKER = "part"

# Spark and Hadoop keep a _temporary subfolder while writing and create a _SUCCESS file on completion.
IN_PROGRESS_MARKER = "_temporary"
SUCCESS_MARKER = "_SUCCESS"
QUIET_PERIOD_SECONDS = 600


class LandingArea(Protocol):
    """Interface for reading landed lines as dir_path, file_name, line_no and line. Only data files are read."""

    def paths(self) -> DataFrame:
        """Return one `dir_path` per complete folder, with a `stamp` fingerprint that changes if it later grows."""

    def folder_lines(self, dir_path: str) -> DataFrame:
        """Read the lines of one folder."""

    def lines(self, folders: DataFrame) -> DataFrame:
        """Read the lines of multiple folders, joined to `folders` on `dir_path`."""


class LandingFolders:
    """A read-only landing area on a file system. Only the requested folders are opened.

    A folder is complete when it contains a SUCCESS_MARKER. For producers that write no marker, it also
    counts as complete once it has data files and has not changed for `quiet_seconds`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        quiet_seconds: float = QUIET_PERIOD_SECONDS,
    ) -> None:
        self._spark = spark
        self._root = Folder(spark, path)
        self._quiet_seconds = quiet_seconds

    def paths(self) -> DataFrame:
        names_by_folder = defaultdict(set)
        for path in self._root.names(f"*{{{','.join(KINDS)}}}.[0-9]*/*"):
            folder, name = path.split("/")
            names_by_folder[folder].add(name)
        stamps = {
            self._root.path_of(folder): self._stamp(folder, names)
            for folder, names in names_by_folder.items()
        }
        schema = pa.schema({"dir_path": pa.string(), "stamp": pa.string()})
        listing = pa.table([list(stamps), list(stamps.values())], schema=schema)
        return filter_not_null(self._spark.createDataFrame(listing), "stamp")

    def _stamp(self, folder: str, names: set[str]) -> str | None:
        """Return the folder's fingerprint for change detection, or None if the folder is incomplete."""
        file_count = sum(
            DATA_FILE_MARKER in name and not name.startswith((".", "_"))
            for name in names
        )
        if IN_PROGRESS_MARKER in names:
            return None
        if SUCCESS_MARKER in names:
            return f"{file_count} files"
        if (
            file_count
            and time.time() - self._root.changed_at(folder) >= self._quiet_seconds
        ):
            return f"{file_count} files, {self._root.size(folder)} bytes"
        return None

    def folder_lines(self, dir_path: str) -> DataFrame:
        return self._read([dir_path])

    def lines(self, folders: DataFrame) -> DataFrame:
        lines = self._read(
            [row.dir_path for row in folders.select("dir_path").collect()]
        )
        return lines.join(broadcast_if_small(folders), "dir_path")

    def _read(self, dir_paths: list[str]) -> DataFrame:
        folder_names = [path.rpartition("/")[2] for path in dir_paths]
        lines = read_text_files(
            self._spark, self._root.path, folder_names, f"*{DATA_FILE_MARKER}*"
        )
        folder_and_file = F.split("file_name", "/", 2)
        return lines.select(
            F.concat(F.lit(self._root.path_of("")), folder_and_file[0]).alias(
                "dir_path"
            ),
            folder_and_file[1].alias("file_name"),
            "line_no",
            "line",
        )


class LandingTable:
    """A landing area backed by a single table, with one row per line of each file.

    All folders count as complete unless `needs_mark` is set, which requires a SUCCESS_MARKER.
    """

    def __init__(self, files: DataFrame, needs_mark: bool = False) -> None:
        self._signs = (
            files.filter(F.col("file_name") == SUCCESS_MARKER) if needs_mark else files
        )
        self._data = files.filter(F.col("file_name").contains(DATA_FILE_MARKER))

    def paths(self) -> DataFrame:
        return (
            self._signs.select("dir_path")
            .distinct()
            .withColumn("stamp", F.lit("gathered"))
        )

    def folder_lines(self, dir_path: str) -> DataFrame:
        return self._data.filter(F.col("dir_path") == dir_path)

    def lines(self, folders: DataFrame) -> DataFrame:
        return self._data.join(broadcast_if_small(folders), "dir_path")


def with_folder_number(df: DataFrame) -> DataFrame:
    """Add `kind` and `snapshot_no`, parsed from the end of `dir_path`. Rows whose path does not match are dropped."""
    named_df = df.withColumn(
        "name",
        pushdown_barrier(F.regexp_substr("dir_path", F.lit(FOLDER_NAME_PATTERN))),
    )
    return filter_not_null(named_df, "name").select(
        *df.columns,
        F.substring_index("name", ".", 1).alias("kind"),
        F.substring_index("name", ".", -1).cast("bigint").alias("snapshot_no"),
    )


def discover_folders(landing: LandingArea, *kinds: str) -> DataFrame:
    """Return dir_path, stamp, kind and snapshot_no for the complete folders of the given kinds."""
    return with_folder_number(landing.paths()).filter(F.col("kind").isin(*kinds))


def get_latest_paths(folders: DataFrame, limit: int) -> list[str]:
    """Return the paths of the latest `limit` folders, newest first."""
    return [
        row.dir_path for row in folders.orderBy(*map(F.desc, FOLDER_ORDER)).take(limit)
    ]
