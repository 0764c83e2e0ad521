"""Continuous publishing: stored responses to topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotewise.operators.responses import to_messages


def polled_messages(polled: DataFrame) -> DataFrame:
    """Messages of a stream of responses, with their place on the topic.

    An endpoint's records share a partition; offsets rise with tick and position.
    """
    records = to_messages(polled, keep=("url", "tick", "fetched_at"))
    return records.select(
        "topic",
        F.hash("url").bitwiseAND(F.lit(0x7FFFFFFF)).alias("partition"),
        (F.shiftleft("tick", 32) + F.col("position")).alias("offset"),
        F.col("fetched_at").alias("timestamp"),
        F.col("value").cast("binary").alias("value"),
    )


def start_publishing(polled: DataFrame, folder: str, checkpoint: str, interval: str = "30 seconds") -> StreamingQuery:
    """Append the records of new responses to a topic folder on every ``interval``.

    Readers of the folder see a tick's messages once it is committed, so a
    restart neither loses nor repeats any.
    """
    return (
        polled_messages(polled)
        .writeStream.format("parquet")
        .partitionBy("topic")
        .option("path", folder)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=interval)
        .start()
    )
