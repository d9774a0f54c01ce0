"""Run streaming queries that commit each micro-batch to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skylag.sinks.store import MicroBatchId, Store
from skylag.sinks.table import Change
from skylag.sources.feed import read_feed_stream
from skylag.sources.tables import table_path

BatchReducer = Callable[[DataFrame], DataFrame]
"""Reduces a micro-batch to the data its handler needs, in a single pass over the source."""

BatchHandler = Callable[[DataFrame], Sequence[Change]]
"""Returns the changes to commit to the store for one micro-batch."""

QUERY_ID_PROPERTY = "sql.streaming.queryId"

# Applied to the session that Spark creates for each streaming query. A batch is cached for only a few
# seconds, so compression is not worth the cost, and a reduced batch may be coalesced into fewer partitions.
BATCH_SETTINGS = {
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


@dataclass(frozen=True)
class Subscription:
    """Source, checkpoint location and trigger settings for a streaming job.

    `source` is kafka://host:port/topic, or a directory whose `file_format` is 'parquet' or 'text'.
    `batch_size` limits the messages or files per micro-batch; by default a backlog is read in batches
    sized to roughly fill each shuffle partition. With `until_caught_up`, the job stops after processing
    the data that was available when it started.
    """

    source: str
    checkpoint: str
    interval: str = "1 second"
    batch_size: int | None = None
    until_caught_up: bool = False
    file_format: str = "parquet"

    def messages(self, spark: SparkSession) -> DataFrame:
        return read_feed_stream(spark, self.source, self.batch_size, self.file_format)


@dataclass(frozen=True)
class StreamJob:
    """A handle to a running streaming query."""

    query: StreamingQuery

    def wait(self) -> None:
        """Block until the query terminates, raising its exception if it failed. An interrupt stops the query."""
        try:
            while not self.query.awaitTermination(1):
                pass
        finally:
            self.stop()

    def stop(self) -> None:
        self.query.stop()


def start_query(
    stream: DataFrame,
    subscription: Subscription,
    store: Store,
    handler: BatchHandler,
    *,
    condense: BatchReducer | None = None,
    after_batch: Callable[[], None] | None = None,
) -> StreamJob:
    """Start a query that commits the changes from `handler` per micro-batch, skipping empty and replayed batches."""

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        session = batch_df.sparkSession
        micro_batch_id = MicroBatchId(
            session.sparkContext.getLocalProperty(QUERY_ID_PROPERTY), batch_id
        )
        for key, value in BATCH_SETTINGS.items():
            session.conf.set(key, value)
        cached_df = (condense(batch_df) if condense else batch_df).persist()
        try:
            # count() populates the cache, so the source is read once for all outputs.
            if not store.holds(micro_batch_id) and cached_df.count():
                store.commit(*handler(cached_df), mark=micro_batch_id)
        finally:
            cached_df.unpersist()
        if after_batch:
            after_batch()

    trigger = (
        {"availableNow": True}
        if subscription.until_caught_up
        else {"processingTime": subscription.interval}
    )
    writer = stream.writeStream.foreachBatch(commit_batch).trigger(**trigger)
    return StreamJob(writer.start(checkpointLocation=f"{subscription.checkpoint}/main"))


def run_over_feed(
    spark: SparkSession,
    data_dir: str,
    store: Store | None,
    start_job: Callable[..., StreamJob],
    *args: object,
) -> Store:
    """Run a job until it has processed all available feed data in `data_dir`, and return its store.

    The checkpoint is kept in the store, so a second run on the same store reads only new files.
    """
    store = store or Store.scratch(spark)
    subscription = Subscription(
        table_path(data_dir, "flight_feed"),
        store.path_of("_progress"),
        until_caught_up=True,
    )
    start_job(subscription, store, *args).wait()
    return store
