"""Landing table ingestion and cleanup: import completed folders before deleting their rows."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.operators.joins import broadcast_if_small
from skylag.plans.snapshots import (
    PROCESSED_FOLDERS,
    IMPORTED_LEGS,
    SNAPSHOT_FORMATS,
    import_legs,
    import_snapshot,
)
from skylag.sinks.store import Store
from skylag.sinks.table import Table
from skylag.sources.landing import (
    FOLDER_NAME_PATTERN,
    FOLDER_ORDER,
    LEGS_KIND,
    LandingTable,
)
from skylag.sources.tables import SCHEMAS, read_table

# Landing table in the store, with one row per line of each file. Upstream producers append to it.
LANDING = Table("landing_area", SCHEMAS["snapshot_files"], key=("dir_path",))

# Target table for each folder kind.
TARGETS = {snapshot.kind: snapshot.table for snapshot in SNAPSHOT_FORMATS} | {
    LEGS_KIND: IMPORTED_LEGS
}


def ingest_landing_folders(
    store: Store,
    landing: Table = LANDING,
    targets: Mapping[str, Table] = TARGETS,
    clear: bool = True,
) -> None:
    """Import folders of every kind that have a _SUCCESS marker and, if `clear` is set, delete them from the landing table.

    A folder is marked as processed in the same commit that writes its rows, or the rows that supersede
    it, and only processed folders are deleted. The next run can therefore resume after any interruption.
    """
    completed_folders = LandingTable(store.read(landing), needs_mark=True)
    for snapshot in SNAPSHOT_FORMATS:
        import_snapshot(snapshot, completed_folders, store, targets[snapshot.kind])
    import_legs(completed_folders, store, targets[LEGS_KIND])
    if (
        clear
        and not completed_folders.paths()
        .join(store.read(PROCESSED_FOLDERS), "dir_path", "left_semi")
        .isEmpty()
    ):
        processed_paths = broadcast_if_small(
            store.read(PROCESSED_FOLDERS).select("dir_path")
        )
        store.commit(
            landing.replace(
                store.read(landing).join(processed_paths, "dir_path", "left_anti")
            )
        )


def landing_ingest_report(
    store: Store, landing: Table = LANDING, targets: Mapping[str, Table] = TARGETS
) -> DataFrame:
    """Report the status of every folder in the landing table or already processed. See `drain_landing_area`."""
    processed_folders = store.read(PROCESSED_FOLDERS)
    latest_folders = processed_folders.groupBy("kind").agg(
        F.max(F.struct(*FOLDER_ORDER))["dir_path"].alias("dir_path")
    )
    snapshot_rows = (
        store.read(targets[snapshot.kind]).select(F.lit(snapshot.kind).alias("kind"))
        for snapshot in SNAPSHOT_FORMATS
    )
    row_counts = (
        reduce(DataFrame.union, snapshot_rows)
        .groupBy("kind")
        .count()
        .join(latest_folders.filter(F.col("kind") != LEGS_KIND), "kind", "right")
        .select("dir_path", F.zeroifnull("count").alias("count"))
        .union(store.read(targets[LEGS_KIND]).groupBy("dir_path").count())
    )
    outcome = (
        F.when(~F.col("dir_path").rlike(FOLDER_NAME_PATTERN), "foreign")
        .when(F.isnull("kind"), "waiting")
        .when(F.isnull("count") & (F.col("kind") != LEGS_KIND), "superseded")
        .otherwise("imported")
    )
    landing_folders = (
        store.read(landing)
        .select("dir_path")
        .distinct()
        .withColumn("present", F.lit(True))
    )
    return (
        landing_folders.join(processed_folders, "dir_path", "full")
        .join(row_counts, "dir_path", "left")
        .select("dir_path", outcome, F.zeroifnull("count"), F.isnull("present"))
        .toDF("dir_path", "outcome", "table_rows", "cleared")
    )


def drain_landing_area(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Import and delete all completed landing folders, and return the status of each folder.

    The job operates on the store's `landing_area` table, which is seeded from `snapshot_files`. `outcome`
    is 'foreign' (unrecognised folder name), 'waiting' (no _SUCCESS marker), 'superseded' (a newer completed
    snapshot exists) or 'imported'. `table_rows` is the number of stored rows that came from the folder.
    """
    store = store or Store.scratch(spark)
    store.seed(LANDING, read_table(spark, data_dir, "snapshot_files"))
    ingest_landing_folders(store)
    return landing_ingest_report(store)
