from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from skylag.operators.merges import add_up, keep_last
from skylag.sinks.store import MicroBatchId, Store
from skylag.sinks.table import Table
from skylag.workspace import get_checkpoint_dir
from tests.support import make_df, get_physical_plan, rows

SCHEMA = "code string, total bigint"
LOG_TABLE = Table("log", SCHEMA)
COUNTS_TABLE = Table("counts", SCHEMA, key=("code",), merge=add_up)
PEAKS_TABLE = Table("peaks", SCHEMA, key=("code",), merge=keep_last("total"))
CODE_PARTITIONED_TABLE = Table("by_code", SCHEMA, partition="code")
INITIAL_PARTITIONED_TABLE = replace(
    COUNTS_TABLE, partition="initial", derived_by="left(code, 1)"
)


@pytest.fixture
def given(spark):
    return lambda *values: make_df(spark, values, SCHEMA)


def test_table_is_empty_before_first_commit(store):
    assert not store.exists(COUNTS_TABLE)
    assert store.read(COUNTS_TABLE).dtypes == [("code", "string"), ("total", "bigint")]
    assert rows(store.read(COUNTS_TABLE)) == []


def test_added_rows_are_appended_or_merged_by_key(store, given):
    for batch_df in (given(("a", 5), ("a", 1)), given(("a", 2), ("b", 3))):
        store.commit(
            LOG_TABLE.add(batch_df),
            COUNTS_TABLE.add(batch_df),
            PEAKS_TABLE.add(batch_df),
        )
    assert rows(store.read(LOG_TABLE)) == [("a", 1), ("a", 2), ("a", 5), ("b", 3)]
    assert rows(store.read(COUNTS_TABLE)) == [("a", 8), ("b", 3)]
    assert rows(store.read(PEAKS_TABLE)) == [("a", 5), ("b", 3)]


def test_batch_commit_is_idempotent_per_query_across_restarts(spark, tmp_path, given):
    for batch_key in [
        ("first", 0),
        ("first", 1),
        ("first", 1),
        ("first", 0),
        ("second", 0),
    ]:
        Store(spark, str(tmp_path)).commit(
            COUNTS_TABLE.add(given(("a", 1))), mark=MicroBatchId(*batch_key)
        )
    assert rows(Store(spark, str(tmp_path)).read(COUNTS_TABLE)) == [("a", 3)]


def test_multi_table_commit_is_atomic(store, given):
    valid_df = given(("a", 1))
    failing_df = valid_df.repartition(1).withColumn(
        "total", F.raise_error("disk full").cast("bigint")
    )
    batch_id = MicroBatchId("query", 0)
    with pytest.raises(PySparkException, match="disk full"):
        store.commit(
            COUNTS_TABLE.add(valid_df), LOG_TABLE.add(failing_df), mark=batch_id
        )
    assert rows(store.read(COUNTS_TABLE)) == []

    store.commit(COUNTS_TABLE.add(valid_df), LOG_TABLE.add(valid_df), mark=batch_id)
    assert rows(store.read(COUNTS_TABLE)) == rows(store.read(LOG_TABLE)) == [("a", 1)]


def test_reader_keeps_its_snapshot_after_table_overwrite(store, given):
    before_df = store.save(LOG_TABLE, given(("a", 1)))
    after_df = store.save(LOG_TABLE, before_df.withColumn("total", F.col("total") + 1))
    assert (rows(before_df), rows(after_df)) == ([("a", 1)], [("a", 2)])


def test_seed_skips_existing_table(store, given):
    store.seed(COUNTS_TABLE, given())
    store.seed(COUNTS_TABLE, given(("a", 1)))
    assert rows(store.read(COUNTS_TABLE)) == []


def test_partition_overwrite_preserves_files_in_other_partitions(store, given):
    old_files = store.save(
        CODE_PARTITIONED_TABLE, given(("007", 1), ("b/c", 2))
    ).inputFiles()
    store.commit(CODE_PARTITIONED_TABLE.replace_partitions(given(("b/c", 3), ("d", 4))))
    assert rows(store.read(CODE_PARTITIONED_TABLE)) == [
        ("007", 1),
        ("b/c", 3),
        ("d", 4),
    ]
    assert set(old_files) & set(store.read(CODE_PARTITIONED_TABLE).inputFiles()) == {
        path for path in old_files if "code=007" in path
    }


def test_auto_compaction_merges_batches_and_deletes_only_own_directories(
    spark, tmp_path, given
):
    Store(spark, str(tmp_path)).commit(COUNTS_TABLE.add(given(("a", 100))))
    previous_run_paths = set(tmp_path.rglob("*"))

    store = Store(spark, str(tmp_path), fold_after=2, retention_seconds=0)
    for i in range(7):
        store.commit(
            COUNTS_TABLE.add(given(("a", 1))),
            CODE_PARTITIONED_TABLE.add(given(("ab"[i % 2], i))),
        )

    assert rows(store.read(COUNTS_TABLE)) == [("a", 107)]
    assert sorted(
        total for _, total in rows(store.read(CODE_PARTITIONED_TABLE))
    ) == list(range(7))
    assert len(store.read(COUNTS_TABLE).inputFiles()) == 1
    assert len(list((tmp_path / "counts").iterdir())) == 2
    assert previous_run_paths <= set(tmp_path.rglob("*"))


def test_read_merges_only_uncompacted_partitions(spark, tmp_path, given):
    store = Store(spark, str(tmp_path), fold_after=4)
    for code in ["a1", "a1", "a2", "b1", "c1", "d1", "d1"]:
        store.commit(INITIAL_PARTITIONED_TABLE.add(given((code, 1))))
    expected = [("a1", 2), ("a2", 1), ("b1", 1), ("c1", 1), ("d1", 2)]
    assert rows(store.read(INITIAL_PARTITIONED_TABLE)) == expected

    merged_files = []
    store.read(
        replace(
            INITIAL_PARTITIONED_TABLE,
            merge=lambda df, key: merged_files.extend(df.inputFiles()) or df,
        )
    )
    assert [path.split("/")[-2] for path in merged_files] == ["initial=d"] * 2

    store.compact(INITIAL_PARTITIONED_TABLE)
    assert rows(store.read(INITIAL_PARTITIONED_TABLE)) == expected
    assert "Exchange" not in get_physical_plan(store.read(INITIAL_PARTITIONED_TABLE))


def test_commit_defers_large_rewrites_to_explicit_compaction(
    spark, tmp_path, given, monkeypatch
):
    monkeypatch.setattr("skylag.sinks.store.FOLD_BYTES", 100)
    store = Store(spark, str(tmp_path), fold_after=2)
    for _ in range(3):
        store.commit(COUNTS_TABLE.add(given(("a", 1))))
    assert len(store.read(COUNTS_TABLE).inputFiles()) == 3
    store.compact(COUNTS_TABLE)
    assert (
        len(store.read(COUNTS_TABLE).inputFiles()),
        rows(store.read(COUNTS_TABLE)),
    ) == (1, [("a", 3)])


def test_commits_are_visible_across_store_instances(spark, tmp_path, given):
    first_store = Store(spark, str(tmp_path))
    second_store = Store(spark, str(tmp_path))
    for writer in (first_store, second_store, first_store):
        writer.commit(COUNTS_TABLE.add(given(("a", 1))))
    assert (
        rows(first_store.read(COUNTS_TABLE))
        == rows(second_store.read(COUNTS_TABLE))
        == [("a", 3)]
    )


def test_cluster_requires_configured_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=cluster_context, conf={}))
