"""File-backed topics.

A topic folder holds Parquet files of messages partitioned by ``topic``,
the same frame a Kafka source produces (topic, partition, offset,
timestamp, value).  Streams read it with the file source; with a Kafka
connector on the classpath the same jobs read ``format("kafka")`` instead.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.feeds import MESSAGE_SCHEMA

_FRAME = ["topic", "partition", "offset", "timestamp", "value"]


def write_topic_folder(messages: DataFrame, folder: str) -> str:
    """Append messages to a topic folder, one sub-folder per topic.

    Every task writes its own files.  Returns ``folder``.
    """
    messages.select(*_FRAME).write.mode("append").partitionBy("topic").parquet(folder)
    return folder


def with_delivery(messages: DataFrame, deliveries: int) -> DataFrame:
    """Add ``_delivery``, from 0: the slice of its topic partition's offset
    range that a message falls in, like successive polls of a broker."""
    key = ["topic", "partition"]
    ranges = messages.groupBy(*key).agg(F.min("offset").alias("_low"), F.max("offset").alias("_high"))
    share = (F.col("offset") - F.col("_low")) / (F.col("_high") - F.col("_low") + 1)
    return (
        messages.join(F.broadcast(ranges), key, "left")  # one row a topic partition; a shuffle would gather each in one task
        .withColumn("_delivery", F.coalesce(F.floor(share * deliveries), F.lit(0)))
        .drop("_low", "_high")
    )


def land_in_batches(messages: DataFrame, folder: str, batches: int) -> str:
    """Replay stored messages into a topic folder as ``batches`` deliveries.

    Each delivery is a separate append of all tasks (newer files), so a stream
    that reads the folder with ``maxFilesPerTrigger`` takes them in order.
    Returns ``folder``.
    """
    cut = with_delivery(messages.select(*_FRAME), batches)
    for i in range(batches):
        write_topic_folder(cut.where(F.col("_delivery") == i), folder)
    return folder


def publish(messages: DataFrame, folder: str | None = None, kafka: dict[str, str] | None = None) -> None:
    """Publish messages (topic, value and any other columns).

    With ``kafka`` options (``kafka.bootstrap.servers`` and so on) they go to a
    broker.  Otherwise they are appended to a topic folder and get what a broker
    would add: partition, offset and timestamp.  Offsets start from the time of
    publishing, so those of a later call are greater.
    """
    value = F.col("value").cast("binary")
    if kafka is not None:
        messages.select("topic", value.alias("value")).write.format("kafka").options(**kafka).save()
        return
    first = int(time.time() * 1000) << 22
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    (
        messages.withColumns(
            {"value": value, "partition": F.spark_partition_id(), "offset": place + F.lit(first), "timestamp": F.current_timestamp()}
        )
        .write.mode("append")
        .partitionBy("topic")
        .parquet(folder)
    )


def read_stored_stream(spark: SparkSession, path: str, topics: list[str] | None = None) -> DataFrame:
    """Stream a stored table of messages, a file or a folder, without copying it."""
    # A plain path must be a folder; a pattern may match a single file.
    stored = spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{path[:-1]}[{path[-1]}]")
    return stored.where(F.col("topic").isin(topics)) if topics else stored


def read_topics(spark: SparkSession, folder: str) -> DataFrame:
    """All messages of a topic folder so far, as a table."""
    return spark.read.schema(_folder_schema()).parquet(folder).select(*_FRAME)


def read_topics_stream(
    spark: SparkSession,
    folder: str,
    topics: list[str] | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Stream messages of one or more topics.

    ``fmt="kafka"`` reads a broker instead (``options`` carries
    ``kafka.bootstrap.servers``, ``startingOffsets`` and so on) and
    subscribes to ``topics``; the file form reads ``folder``.
    """
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").options(**(options or {}))
        reader = reader.option("subscribe", ",".join(topics or []))
        return reader.load().select(*_FRAME)
    reader = spark.readStream.schema(_folder_schema()).option("recursiveFileLookup", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    df = reader.format(fmt).load(folder).select(*_FRAME)
    if topics:
        df = df.where(F.col("topic").isin(topics))
    return df


def _folder_schema():
    from pyspark.sql import types as T

    fields = [f for f in MESSAGE_SCHEMA.fields if f.name != "topic"]
    return T.StructType(fields + [T.StructField("topic", T.StringType(), True)])
