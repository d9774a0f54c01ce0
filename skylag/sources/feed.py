"""Read the flight feed as a stream of messages with columns msg_id, msg_key, line and logged_at."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from skylag.filesystem import Folder, escape_glob
from skylag.session import get_shuffle_partitions
from skylag.sources.tables import SCHEMAS

KAFKA_SCHEME = "kafka"
FILE_FORMATS = ("parquet", "text")
OFFSET_BITS = 48

# Default micro-batch limits per shuffle partition, used when a job does not set a batch size.
BYTES_PER_PARTITION = 64 * 1024**2
MESSAGES_PER_PARTITION = 1_000_000


def read_feed_stream(
    spark: SparkSession,
    source: str,
    batch_size: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream messages from `kafka://host:port[,host:port]/topic`, or from a Parquet or text file or folder.

    `batch_size` limits each micro-batch, in messages for a topic and in files for a folder. Any remaining
    backlog is read in later batches. Reading a topic requires Spark's Kafka connector on the classpath.
    """
    url = urlsplit(str(source))
    if url.scheme == KAFKA_SCHEME:
        max_offsets = batch_size or MESSAGES_PER_PARTITION * get_shuffle_partitions(
            spark
        )
        options = build_kafka_options(url.netloc, url.path.strip("/"), max_offsets)
        return messages_from_records(
            spark.readStream.format("kafka").options(**options).load()
        )
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"a feed folder holds {' or '.join(FILE_FORMATS)}, not {file_format}"
        )
    reader = file_stream_reader(spark, batch_size)
    path = _to_stream_path(Folder(spark, source))
    if file_format == "text":
        return messages_from_text(reader.text(path))
    return reader.schema(SCHEMAS["flight_feed"]).parquet(path)


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Return a stream reader that limits each micro-batch by file count or, by default, by size in bytes."""
    if files_per_batch:
        return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.option(
        "maxBytesPerTrigger", BYTES_PER_PARTITION * get_shuffle_partitions(spark)
    )


def build_kafka_options(
    servers: str, topic: str, batch_size: int | None = None
) -> dict[str, str]:
    """Build the Kafka source options. No consumer group is set, so each job reads the whole topic independently."""
    if not servers or not topic:
        raise ValueError("a topic is named as kafka://host:port/topic")
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    return options | ({"maxOffsetsPerTrigger": str(batch_size)} if batch_size else {})


def messages_from_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. `msg_id` encodes partition and offset, so it is stable on redelivery."""
    return records.select(
        (
            F.shiftleft(F.col("partition").cast("bigint"), OFFSET_BITS)
            + F.col("offset")
        ).alias("msg_id"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("line"),
        F.col("timestamp").alias("logged_at"),
    )


def messages_from_text(text_df: DataFrame) -> DataFrame:
    """Convert text file lines to messages, using the file modification time as `logged_at`.

    IDs start from a hash of the file path and increase with line position, so identical lines get distinct
    IDs. Spark does not support row numbering on streams, so the lines of each split are numbered in Arrow.
    """

    def assign_msg_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        line_counts: Counter[int] = Counter()
        for batch in batches:
            ids = batch["msg_id"].to_numpy().copy()
            for base_id, start, count in zip(
                *np.unique(ids, return_index=True, return_counts=True)
            ):
                ids[start : start + count] += line_counts[base_id] + np.arange(count)
                line_counts[base_id] += count
            yield batch.set_column(0, "msg_id", pa.array(ids))

    # A split of n bytes has at most n + 1 lines, so doubling the offset keeps the splits' ID ranges from overlapping.
    base_id = F.shiftrightunsigned(F.xxhash64("_metadata.file_path"), 2) + 2 * F.col(
        "_metadata.file_block_start"
    )
    messages = text_df.select(
        base_id.alias("msg_id"),
        F.col("_metadata.file_name").alias("msg_key"),
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("logged_at"),
    )
    return messages.mapInArrow(assign_msg_ids, SCHEMAS["flight_feed"])


def _to_stream_path(source: Folder) -> str:
    """Return the path to stream from. Spark's file source rejects a single file's path, so use a glob for it."""
    if not source.is_file():
        return source.path
    parent, _, name = escape_glob(source.path).rpartition("/")
    return f"{parent}/{{{name}}}"
