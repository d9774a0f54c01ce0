from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from skylag.session import build_session
from skylag.sinks.store import Store
from tests.odd_tables import generate_edge_case_tables
from tests.support import DATA_KINDS, get_physical_plan, write_tables

OUTCOME = pytest.StashKey[Future]()
SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    # Use a time zone far from UTC to catch results that depend on the session time zone.
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    # Fail on accidental cross joins caused by missing join keys, anywhere in a job.
    "spark.sql.crossJoin.enabled": "false",
    "spark.driver.memory": "4g",
    # The tests run thousands of tiny jobs, so the JVM's optimising JIT compiler is not worth its overhead.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        SETTINGS | {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))},
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_tasks(spark: SparkSession) -> Iterator[None]:
    """Disable partition coalescing and automatic broadcast joins so that small data is executed like large data."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture
def stored_plans(monkeypatch: pytest.MonkeyPatch, spark: SparkSession) -> list[str]:
    """Capture the physical plan of every written or checkpointed DataFrame, since the final plan omits them."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_write = dataframe_cls.write.fget
    original_checkpoint = dataframe_cls.checkpoint

    def record_plan(df: DataFrame) -> DataFrame:
        plans.append(get_physical_plan(df))
        return df

    monkeypatch.setattr(
        dataframe_cls, "write", property(lambda df: original_write(record_plan(df)))
    )
    monkeypatch.setattr(
        dataframe_cls, "checkpoint", lambda df: original_checkpoint(record_plan(df))
    )
    return plans


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "store"))


def _sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _sample_path("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def data_dirs(sample_dir: str, odd_dir: str, empty_dir: str) -> dict[str, str]:
    return dict(zip(DATA_KINDS, (sample_dir, odd_dir, empty_dir)))


@pytest.fixture(params=DATA_KINDS)
def data_dir(request: pytest.FixtureRequest, data_dirs: dict[str, str]) -> str:
    return data_dirs[request.param]


@pytest.fixture
def side_by_side(request: pytest.FixtureRequest) -> Callable[[Callable], None]:
    """Run a check concurrently for all parametrized cases of the current test.

    Jobs on tiny data are mostly idle, so running them concurrently is much faster. The first case
    runs all selected cases, and each case reports its own result.
    """

    def run(check: Callable) -> None:
        if OUTCOME not in request.node.stash:
            with ThreadPoolExecutor(6) as pool:
                for item in request.session.items:
                    if item.function is request.function:
                        item.stash[OUTCOME] = pool.submit(check, **item.callspec.params)
        request.node.stash[OUTCOME].result()

    return run
