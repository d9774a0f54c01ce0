"""Atomic, idempotent writes on plain Parquet.

Spark writes every change to a new folder. A small versioned manifest then lists each table's folders
and the last committed micro-batch. Readers use the latest manifest, so partial writes are never
visible, multi-table commits are atomic, and replayed batches are detected. Upserts are merge-on-read,
so their cost scales with the batch size. Only partitions with multiple folders need merging, and small
folders are compacted as they accumulate.
"""

from __future__ import annotations

import json
import logging
import math
import threading
import time
import uuid
from collections import Counter, defaultdict, deque
from collections.abc import Collection, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from skylag.filesystem import Folder, escape_glob
from skylag.sinks.table import WriteMode, Change, Table
from skylag.workspace import make_scratch_path

log = logging.getLogger(__name__)

MANIFEST_DIR = "_manifests"

# The manifest records which folders are complete, so _SUCCESS markers are unnecessary.
WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

# Maximum bytes of a table to auto-compact per commit, to bound micro-batch latency. `compact` has no such limit.
FOLD_BYTES = 1024**3

# For this long after a commit, the writer only checks for the next version instead of listing all manifests.
RECENT_SECONDS = 60


class MicroBatchId(NamedTuple):
    """Identifies a micro-batch by its streaming query and its batch number within that query."""

    query_id: str
    batch_id: int


@dataclass(frozen=True)
class _Manifest:
    """Records each table's folders and their sizes. Folders are named TABLE/write=ID[/PARTITION]."""

    version: int = 0
    folders: dict[str, dict[str, int]] = field(default_factory=dict)
    last_batches: dict[str, int] = field(default_factory=dict)


def _manifest_name(version: int) -> str:
    return f"{MANIFEST_DIR}/{version:012d}.json"


def _parse_partition(folder: str) -> tuple[str, ...]:
    return tuple(folder.split("/")[2:])


def _find_fragmented_folders(folders: Collection[str]) -> set[str]:
    """Return folders that share a partition with another folder and so may have overlapping keys."""
    folder_counts = Counter(map(_parse_partition, folders))
    return {name for name in folders if folder_counts[_parse_partition(name)] > 1}


def _resolve_folders(change: Change, existing: Mapping[str, int]) -> dict[str, int]:
    if change.action is WriteMode.REPLACE:
        return dict(change.folders)
    overwritten = (
        set(map(_parse_partition, change.folders))
        if change.action is WriteMode.REPLACE_PARTITIONS
        else set()
    )
    return {
        name: size
        for name, size in existing.items()
        if _parse_partition(name) not in overwritten
    } | change.folders


class Store:
    """Stores one job's result tables under a single path. Supports one writer and any number of readers.

    Compaction is triggered when a partition has `fold_after` folders of similar size, or has had no writes
    for `fold_after` commits. Superseded folders and manifests written by this instance are deleted after
    `retention_seconds`, giving readers time to finish. Files written by earlier runs are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fold_after: int = 16,
        retention_seconds: float = 3600,
    ) -> None:
        if fold_after < 2:
            raise ValueError("fold_after must be at least 2")
        self.spark = spark
        self._root = Folder(spark, path)
        self._fold_after = fold_after
        self._retention_seconds = retention_seconds
        self._lock = threading.Lock()
        self._last_published: _Manifest | None = None
        self._published_at = 0.0
        self._own: set[str] = set()
        self._written_at: dict[tuple[str, tuple[str, ...]], int] = {}
        self._superseded: deque[tuple[float, str]] = deque()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Create an empty store in the cluster's shared scratch folder."""
        return cls(spark, make_scratch_path(spark, "store"))

    def path_of(self, name: str) -> str:
        """Return a path under the store's root, for the job's non-table files."""
        return self._root.path_of(name)

    def table_names(self) -> list[str]:
        return sorted(self._manifest().folders)

    def exists(self, table: Table) -> bool:
        """Return whether the table has ever been committed, even if empty."""
        return table.name in self._manifest().folders

    def holds(self, mark: MicroBatchId) -> bool:
        """Return whether this micro-batch, or a later one from the same query, has been committed."""
        return mark.batch_id <= self._manifest().last_batches.get(mark.query_id, -1)

    def read(self, table: Table) -> DataFrame:
        """Read the table as of the latest commit. The result is empty if it has never been committed."""
        return self.read_partitioned(table).select(*table.columns)

    def read_partitioned(self, table: Table) -> DataFrame:
        """Like `read`, but include any derived partition column so that filters on it can prune partitions."""
        folders = self._manifest().folders.get(table.name, {})
        unmerged = _find_fragmented_folders(folders) if table.merge else set()
        merged_df = self._scan(table, folders.keys() - unmerged)
        if not unmerged:
            return merged_df
        return merged_df.unionByName(
            table.with_partition(table.conform(self._scan(table, unmerged)))
        )

    def compact(self, table: Table) -> None:
        """Compact each fragmented partition into one folder, regardless of size, so that reads need no merge."""
        if fragmented := _find_fragmented_folders(
            self._manifest().folders.get(table.name, {})
        ):
            self.commit(
                Change(
                    table, WriteMode.REPLACE_PARTITIONS, self._as_one(table, fragmented)
                )
            )

    def save(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite a table and return it as stored."""
        self.commit(table.replace(rows))
        return self.read(table)

    def seed(self, table: Table, rows: DataFrame) -> None:
        """Initialize a table with `rows` unless it already exists."""
        if not self.exists(table):
            self.commit(table.replace(rows))

    def stage(self, *changes: Change) -> list[Change]:
        """Write changes in parallel without making them visible to readers.

        The `rows` of a staged change are read from its files, so other changes in the same commit
        can be derived from them without recomputation.
        """
        return [
            replace(
                change,
                rows=self._scan(change.table, change.folders).select(
                    *change.table.columns
                ),
            )
            for change in self._write_all(changes)
        ]

    def commit(self, *changes: Change, mark: MicroBatchId | None = None) -> None:
        """Apply all changes atomically. A micro-batch that has already been committed is skipped."""
        if mark and self.holds(mark):
            return
        staged = self._write_all(changes)
        with self._lock:
            previous = self._manifest()
            folders = dict(previous.folders)
            for change in staged:
                self._own.update(change.folders)
                name = change.table.name
                self._written_at |= {
                    (name, _parse_partition(folder)): previous.version
                    for folder in change.folders
                }
                folders[name] = self._fold(
                    change.table,
                    _resolve_folders(change, folders.get(name, {})),
                    previous.version,
                )
            last_batches = previous.last_batches | dict([mark] if mark else [])
            self._publish(_Manifest(previous.version + 1, folders, last_batches))
        summary = ", ".join(
            f"{sum(change.folders.values())} bytes to {change.table.name}"
            for change in staged
        )
        log.info(
            "%s is at version %d: wrote %s",
            self._root.path,
            previous.version + 1,
            summary or "nothing",
        )

    def _manifest(self) -> _Manifest:
        cached = self._last_published
        is_recent = time.monotonic() - self._published_at < RECENT_SECONDS
        if (
            cached
            and is_recent
            and not self._root.has(_manifest_name(cached.version + 1))
        ):
            return cached
        names = self._root.names(f"{MANIFEST_DIR}/*.json")
        return (
            _Manifest(**json.loads(self._root.read_text(names[-1])))
            if names
            else _Manifest()
        )

    def _scan(self, table: Table, folders: Collection[str]) -> DataFrame:
        if not folders:
            return table.with_partition(table.empty(self.spark))
        partition_ddl = f", {table.partition} string" if table.derived_by else ""
        reader = self.spark.read.schema(table.schema + partition_ddl)
        paths = (escape_glob(self._root.path_of(name)) for name in sorted(folders))
        return (
            reader.option("basePath", self._root.path_of(table.name))
            .parquet(*paths)
            .drop("write")
        )

    def _write_all(self, changes: Sequence[Change]) -> list[Change]:
        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(self._write), change)
                for change in changes
            ]
        return [future.result() for future in futures]

    def _write(self, change: Change) -> Change:
        if change.folders is not None:
            return change
        table = change.table
        target = f"{table.name}/write={uuid.uuid4()}"
        rows = table.with_partition(change.rows)
        rows = (
            rows.sortWithinPartitions(*table.file_order) if table.file_order else rows
        )
        rows.write.options(**WRITE_OPTIONS).parquet(
            self._root.path_of(target), partitionBy=table.partition
        )
        names = (
            self._root.names(f"{target}/{table.partition}=*")
            if table.partition
            else [target]
        )
        return replace(change, folders={name: self._root.size(name) for name in names})

    def _fold(
        self, table: Table, folders: dict[str, int], version: int
    ) -> dict[str, int]:
        """Compact groups of small folders, smallest first. Size-tiered grouping limits write amplification."""
        groups = defaultdict(list)
        for name in _find_fragmented_folders(folders):
            is_idle = (
                version - self._written_at.get((table.name, _parse_partition(name)), 0)
                >= self._fold_after
            )
            groups[
                _parse_partition(name),
                None if is_idle else int(math.log10(folders[name] + 1)),
            ].append(name)
        candidates = [
            group
            for (_, tier), group in groups.items()
            if tier is None or len(group) >= self._fold_after
        ]
        to_compact, remaining_bytes = set(), FOLD_BYTES
        for size, group in sorted(
            (sum(map(folders.get, group)), group) for group in candidates
        ):
            if (remaining_bytes := remaining_bytes - size) >= 0:
                to_compact.update(group)
        if not to_compact:
            return folders
        compacted = self._write(
            Change(table, WriteMode.ADD, self._as_one(table, to_compact))
        ).folders
        self._own.update(compacted)
        return {
            name: size for name, size in folders.items() if name not in to_compact
        } | compacted

    def _as_one(self, table: Table, folders: Collection[str]) -> DataFrame:
        """Merge the rows of several folders and repartition them to produce few files with disjoint key ranges."""
        rows = table.with_partition(table.conform(self._scan(table, folders)))
        return (
            rows.repartitionByRange(*table.file_order)
            if table.key
            else rows.hint("rebalance", *table.file_order)
        )

    def _publish(self, manifest: _Manifest) -> None:
        name = _manifest_name(manifest.version)
        staging_file = f"{MANIFEST_DIR}/draft-{uuid.uuid4().hex}"
        self._root.create_text(staging_file, json.dumps(asdict(manifest)))
        self._root.publish(staging_file, name)
        self._last_published, self._published_at = manifest, time.monotonic()
        self._own.add(name)
        self._retire(in_use={name}.union(*manifest.folders.values()))

    def _retire(self, in_use: set[str]) -> None:
        now = time.monotonic()
        self._superseded.extend((now, name) for name in self._own - in_use)
        self._own &= in_use
        while (
            self._superseded and now - self._superseded[0][0] >= self._retention_seconds
        ):
            self._root.remove(self._superseded.popleft()[1])
