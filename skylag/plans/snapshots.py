"""Import and publish CSV folders in the landing area.

A snapshot folder holds a full table of mean delays, so only the latest is needed. Leg folders hold
incremental trip candidates, so all of them are needed. Importers track the folders they have
processed and never modify the landing area.
"""

from __future__ import annotations

import re
import uuid
from collections import deque
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.filesystem import Folder
from skylag.functions.text import (
    format_decimal,
    pushdown_barrier,
    plain_decimal,
    signed_int,
)
from skylag.operators.merges import drop_copies, keep_last
from skylag.operators.ranking import number_rows
from skylag.plans.counters import (
    ORIGIN_CARRIER,
    ORIGIN_DEST,
    ROUTE_CARRIER,
    CounterQuestion,
)
from skylag.sinks.store import Store
from skylag.sinks.table import Table
from skylag.sources import landing as area
from skylag.sources.flight_lines import filter_rejected, filter_valid
from skylag.sources.landing import (
    LandingArea,
    LandingFolders,
    LandingTable,
    discover_folders,
    get_latest_paths,
)
from skylag.sources.tables import read_table
from skylag.workspace import materialize

LINE_ORDER = ("file_name", "line_no")
BYTE_ORDER_MARK = "\ufeff"

PROCESSED_FOLDERS = Table(
    "handled_folders", "kind string, snapshot_no bigint, dir_path string, stamp string"
)
LANDING_REJECTS = Table(
    "rejected_csv_lines",
    "dir_path string, file_name string, line_no bigint, reason string, line string",
    key=("dir_path", *LINE_ORDER),
    merge=drop_copies,
)

# CSV field order in leg folders.
LEG_FIELDS = (
    "leg_id",
    "flightno",
    "origin",
    "dest",
    "carrier",
    "flight_date",
    "dep_time",
    "arrival_delay",
)
LEG_BUCKETS = 16

# Each row stores its source position, so a late-arriving folder cannot overwrite newer data.
IMPORTED_LEGS = Table(
    "imported_legs",
    "leg_id string, flightno int, origin string, dest string, carrier string, flight_date string, dep_time int, "
    "arrival_delay int, snapshot_no bigint, dir_path string, file_name string, line_no bigint",
    key=("leg_id",),
    merge=keep_last(*area.FOLDER_ORDER, *LINE_ORDER),
    partition="id_bucket",
    derived_by=f"pmod(xxhash64(leg_id), {LEG_BUCKETS})",
)

# Parsers for the validated fields. Each returns null for an invalid value.
FIELD_PARSERS: Mapping[str, Callable[[Column], Column]] = {
    "delayavg": plain_decimal,
    "leg_id": lambda text: F.nullif(text, F.lit("")),
    "flightno": signed_int,
    "dep_time": signed_int,
    "arrival_delay": signed_int,
}


def parse_csv_lines(lines: DataFrame, field_names: tuple[str, ...]) -> DataFrame:
    """Parse headerless CSV lines into typed columns and add a rejection `reason`, which is null for valid lines."""
    field_exprs = {
        name: F.get("fields", position) for position, name in enumerate(field_names)
    }
    reason = F.when(F.array_size("fields") != len(field_names), "field_count")
    for name in field_names:
        if name in FIELD_PARSERS:
            field_exprs[name] = FIELD_PARSERS[name](field_exprs[name])
            reason = reason.when(F.isnull(name), f"bad_{name}")
    tokenized = lines.withColumn("fields", pushdown_barrier(F.split("line", ",")))
    return tokenized.withColumns(field_exprs).withColumn("reason", reason)


@dataclass(frozen=True)
class SnapshotFormat:
    """The snapshot layout for a question's mean delays: folder kind and CSV field order."""

    question: CounterQuestion
    kind: str
    fields: tuple[str, ...]

    @property
    def table(self) -> Table:
        key_schema = ", ".join(f"{column} string" for column in self.question.key)
        return Table(
            f"{self.question.name}_means",
            f"{key_schema}, delayavg double",
            self.question.key,
        )

    def means(self, lines: DataFrame) -> DataFrame:
        """Parse one snapshot's lines into mean delays, keeping the last valid line per key."""
        key = self.question.key
        valid_lines = filter_valid(parse_csv_lines(lines, self.fields)).select(
            *key, *LINE_ORDER, "delayavg"
        )
        return keep_last(*LINE_ORDER)(valid_lines, key).select(*key, "delayavg")


ORIGIN_CARRIER_SNAPSHOT = SnapshotFormat(
    ORIGIN_CARRIER, area.ORIGIN_CARRIER_KIND, ("origin", "delayavg", "carrier")
)
ORIGIN_DEST_SNAPSHOT = SnapshotFormat(
    ORIGIN_DEST, area.ORIGIN_DEST_KIND, ("origin", "delayavg", "dest")
)
ROUTE_CARRIER_SNAPSHOT = SnapshotFormat(
    ROUTE_CARRIER, area.ROUTE_CARRIER_KIND, ("origin", "dest", "delayavg", "carrier")
)
SNAPSHOT_FORMATS = (
    ORIGIN_CARRIER_SNAPSHOT,
    ORIGIN_DEST_SNAPSHOT,
    ROUTE_CARRIER_SNAPSHOT,
)
SNAPSHOTS_BY_NAME = {snapshot.question.name: snapshot for snapshot in SNAPSHOT_FORMATS}


def _get_pending_folders(landing: LandingArea, kind: str, store: Store) -> DataFrame:
    """Return folders that are new or have grown, materialized so that any arriving mid-run wait for the next run."""
    return materialize(
        discover_folders(landing, kind).join(
            store.read(PROCESSED_FOLDERS), ["dir_path", "stamp"], "left_anti"
        )
    )


def import_snapshot(
    snapshot: SnapshotFormat,
    landing: LandingArea,
    store: Store,
    target: Table | None = None,
) -> None:
    """Overwrite a means table with the latest complete snapshot, if unprocessed. Older snapshots are never read."""
    pending = _get_pending_folders(landing, snapshot.kind, store)
    if pending.isEmpty():
        return
    changes = [PROCESSED_FOLDERS.add(pending)]
    processed = store.read(PROCESSED_FOLDERS).filter(F.col("kind") == snapshot.kind)
    (latest_path,) = get_latest_paths(pending.unionByName(processed), 1)
    if not pending.filter(F.col("dir_path") == latest_path).isEmpty():
        lines = landing.folder_lines(latest_path)
        changes.append((target or snapshot.table).replace(snapshot.means(lines)))
        changes.append(
            LANDING_REJECTS.add_merged(
                filter_rejected(parse_csv_lines(lines, snapshot.fields))
            )
        )
    store.commit(*changes)


def import_legs(
    landing: LandingArea, store: Store, target: Table = IMPORTED_LEGS
) -> None:
    """Upsert legs by id from complete folders that are new or have grown. The first import truncates the table."""
    is_first_import = (
        store.read(PROCESSED_FOLDERS).filter(F.col("kind") == area.LEGS_KIND).isEmpty()
    )
    if is_first_import and store.exists(target):
        store.commit(target.replace(target.empty(store.spark)))
    pending = _get_pending_folders(landing, area.LEGS_KIND, store)
    if pending.isEmpty():
        return
    parsed = parse_csv_lines(landing.lines(pending), LEG_FIELDS)
    store.commit(
        target.add(filter_valid(parsed)),
        LANDING_REJECTS.add_merged(filter_rejected(parsed)),
        PROCESSED_FOLDERS.add(pending),
    )


def read_latest_snapshots(
    spark: SparkSession, snapshot: SnapshotFormat, landing: LandingArea, count: int
) -> list[DataFrame]:
    """Read the latest `count` snapshots, newest first, padding with empty DataFrames if fewer exist."""
    paths = get_latest_paths(discover_folders(landing, snapshot.kind), count)
    snapshot_dfs = [snapshot.means(landing.folder_lines(path)) for path in paths]
    return snapshot_dfs + [
        snapshot.table.empty(spark) for _ in range(count - len(snapshot_dfs))
    ]


def diff_snapshots(old: DataFrame, new: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Return the keys whose mean was added, removed or changed between two snapshots."""
    outcome = (
        F.when(F.isnull("old_avg"), "added")
        .when(F.isnull("new_avg"), "removed")
        .when(F.col("old_avg") != F.col("new_avg"), "changed")
    )
    return (
        old.withColumnRenamed("delayavg", "old_avg")
        .join(new.withColumnRenamed("delayavg", "new_avg"), list(key), "full")
        .select(*key, outcome.alias("outcome"), "old_avg", "new_avg")
        .filter(F.isnotnull("outcome"))
    )


def build_import_plan(files: DataFrame, sample_interval: int = 4) -> DataFrame:
    """Number the folders of a landing table in order and flag those to import.

    Intended for replaying a backlog to see how a table evolves: full snapshots are downsampled to the
    first, one per `sample_interval` and the last, while all leg folders are imported.
    """
    line_counts = files.groupBy("dir_path").agg(
        F.count_if(F.col("file_name").contains(area.DATA_FILE_MARKER)).alias(
            "data_lines"
        )
    )
    numbered = number_rows(
        area.with_folder_number(line_counts), ["kind"], area.FOLDER_ORDER, "seq_no"
    )
    seq_no = F.col("seq_no")
    to_import = (
        (F.col("kind") == area.LEGS_KIND)
        | ((seq_no - 1) % sample_interval == 0)
        | (seq_no == F.col("count"))
    )
    return numbered.join(numbered.groupBy("kind").count(), "kind").select(
        "dir_path",
        "kind",
        "snapshot_no",
        seq_no.cast("int"),
        "data_lines",
        to_import.alias("to_import"),
    )


class SnapshotPublisher:
    """Writes means tables as sequentially numbered snapshot folders.

    The landing area is listed once, and again only if another job has taken the next number. If `keep` is
    set, only the latest `keep` snapshots published by this instance are retained. Snapshots from other
    publishers are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        snapshot: SnapshotFormat,
        landing_path: str,
        keep: int | None = None,
    ) -> None:
        if keep is not None and keep < 1:
            raise ValueError("at least the newest snapshot must be kept")
        self._root = Folder(spark, landing_path)
        self._snapshot = snapshot
        self._keep = keep
        self._last_number: int | None = None
        self._own: deque[str] = deque()

    def publish(self, means: DataFrame) -> str:
        """Write a snapshot to a staging folder that importers ignore, rename it and return its final path."""
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        self._as_lines(means).write.option("maxRecordsPerFile", 0).text(
            self._root.path_of(staging_dir)
        )
        if not self._root.has(success_marker := f"{staging_dir}/{area.SUCCESS_MARKER}"):
            self._root.create_text(success_marker, "")
        name = self._next_name()
        self._root.publish(staging_dir, name)
        if self._keep:
            self._own.append(name)
            while len(self._own) > self._keep:
                self._root.remove(self._own.popleft())
        return self._root.path_of(name)

    def publish_counters(self, store: Store) -> str:
        """Publish the means of a stored counter table."""
        question = self._snapshot.question
        return self.publish(question.means(store.read(question.table)))

    def _as_lines(self, means: DataFrame) -> DataFrame:
        """Format means as CSV lines.

        Readers strip a file's leading byte order mark (BOM), so an extra one is prepended if the first
        code in a file starts with a BOM.
        """
        formatted = means.withColumn("delayavg", format_decimal(F.col("delayavg")))
        is_first_line = F.monotonically_increasing_id() == F.shiftleft(
            F.spark_partition_id().cast("bigint"), 33
        )
        lines = formatted.select(
            F.concat_ws(",", *self._snapshot.fields).alias("line"),
            is_first_line.alias("opens_file"),
        )
        bom_prefix = F.when(
            F.col("opens_file") & F.col("line").startswith(BYTE_ORDER_MARK),
            BYTE_ORDER_MARK,
        )
        return lines.select(F.concat_ws("", bom_prefix, "line"))

    def _next_name(self) -> str:
        kind = self._snapshot.kind
        if self._last_number is None or self._root.has(
            f"{kind}.{self._last_number + 1}"
        ):
            name_pattern = re.compile(rf".*{kind}\.({area.FOLDER_NUMBER_PATTERN})")
            numbers = [
                int(match[1])
                for match in map(name_pattern.fullmatch, self._root.names())
                if match
            ]
            self._last_number = max(numbers, default=0)
        self._last_number += 1
        return f"{kind}.{self._last_number}"


def read_landing_table(spark: SparkSession, data_dir: str) -> LandingTable:
    return LandingTable(read_table(spark, data_dir, "snapshot_files"))


def _import_and_read_snapshot(
    spark: SparkSession, data_dir: str, store: Store | None, snapshot: SnapshotFormat
) -> DataFrame:
    store = store or Store.scratch(spark)
    import_snapshot(snapshot, read_landing_table(spark, data_dir), store)
    return store.read(snapshot.table)


def import_origin_carrier_snapshot(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Refresh the `origin_carrier_means` table from the latest snapshot in the landing area.

    The snapshot overwrites the whole table, so keys missing from it are deleted. Duplicate keys keep their
    last valid line. Invalid lines go to `rejected_csv_lines`, and no folder is imported twice. This reads
    the landing area from the `snapshot_files` table; `skylag import` does the same for filesystem folders.
    """
    return _import_and_read_snapshot(spark, data_dir, store, ORIGIN_CARRIER_SNAPSHOT)


def import_origin_dest_snapshot(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Refresh the `origin_dest_means` table from the latest snapshot in the landing area.

    Follows the same rules as `import_origin_carrier_snapshot`.
    """
    return _import_and_read_snapshot(spark, data_dir, store, ORIGIN_DEST_SNAPSHOT)


def import_route_carrier_snapshot(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Refresh the `route_carrier_means` table from the latest snapshot in the landing area.

    Follows the same rules as `import_origin_carrier_snapshot`.
    """
    return _import_and_read_snapshot(spark, data_dir, store, ROUTE_CARRIER_SNAPSHOT)


def import_leg_folders(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Import trip candidates from all leg folders in the landing area into the `imported_legs` table.

    Unlike snapshots, leg folders are incremental. Duplicate leg ids keep the last line from the newest
    folder. Invalid lines go to `rejected_csv_lines`, and no folder is imported twice.
    """
    store = store or Store.scratch(spark)
    import_legs(read_landing_table(spark, data_dir), store)
    return store.read(IMPORTED_LEGS).select(*LEG_FIELDS)


def plan_snapshot_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landing area's folders with their sequence numbers, line counts and import flags.

    To replay a long backlog it is enough to load every fourth snapshot of each kind, plus the latest.
    `to_import` flags those snapshots and every leg folder.
    """
    return build_import_plan(read_table(spark, data_dir, "snapshot_files"))


def diff_latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the changes in the latest origin-destination snapshot before importing it.

    Returns one row per route whose mean was 'added', 'removed' or 'changed' since the previous snapshot.
    """
    new, old = read_latest_snapshots(
        spark, ORIGIN_DEST_SNAPSHOT, read_landing_table(spark, data_dir), 2
    )
    return diff_snapshots(old, new, ORIGIN_DEST.key)


def export_route_snapshot(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Write the monthly files' mean arrival delay per route and carrier as the next snapshot folder.

    The folder is written to `landing` under the store's path. Returns the snapshot as the importer
    reads it back, to show that the CSV round trip is lossless.
    """
    flights = filter_valid(
        ROUTE_CARRIER.rule.parse(read_table(spark, data_dir, "flight_files"))
    )
    means = flights.groupBy(*ROUTE_CARRIER.key).agg(
        F.avg("arr_delay").alias("delayavg")
    )
    landing_path = (store or Store.scratch(spark)).path_of("landing")
    folder = SnapshotPublisher(spark, ROUTE_CARRIER_SNAPSHOT, landing_path).publish(
        means
    )
    lines = LandingFolders(spark, landing_path).folder_lines(folder)
    return ROUTE_CARRIER_SNAPSHOT.means(lines).select(*ROUTE_CARRIER_SNAPSHOT.fields)
