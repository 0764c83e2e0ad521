"""Streaming ingest: topic messages to typed, append-only staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotewise.feeds import DEFAULT_YEAR, FEEDS, MESSAGE_KEY, Feed
from quotewise.operators import ingest
from quotewise.streaming.sinks import read_if_written, write_batch

#: How long a message key is remembered to drop stored copies of it.
DEDUPE_WINDOW = "1 day"
#: Ingest trigger interval.
INGEST_TRIGGER = "30 seconds"


def dedupe_messages(stream: DataFrame, within: str = DEDUPE_WINDOW) -> DataFrame:
    """Drop repeated (topic, partition, offset) keys from a stream.

    Keys are remembered for ``within`` of processing time (the watermark is
    on the arrival time), so the state stays bounded and no message is ever
    dropped as late; only copies arriving within the window are removed.
    """
    return (
        stream.withColumn("_seen", F.current_timestamp())
        .withWatermark("_seen", within)
        .dropDuplicatesWithinWatermark(MESSAGE_KEY)
        .drop("_seen")
    )


def staged_stream(
    messages: DataFrame,
    feed: Feed | str,
    year: int | None = DEFAULT_YEAR,
    keep: list[str] | None = None,
    within: str = DEDUPE_WINDOW,
) -> DataFrame:
    """A message stream to the feed's typed staging rows, copies removed.

    Records are parsed and typed before the de-duplication so the state
    store shuffle carries typed rows rather than raw JSON.
    """
    feed = ingest.feed_of(feed)
    keep = list(keep or [])
    carry = list(dict.fromkeys(MESSAGE_KEY + keep))
    rows = ingest.stage(messages, feed, year=year, keep=carry, dedupe=False)
    return dedupe_messages(rows, within).select(*keep, *feed.field_names)


def start_position(topic: DataFrame, path: str) -> DataFrame:
    """The greatest offset of each topic partition when a job first starts.

    ``topic`` reads the stored messages as a table. The position is kept in ``path``,
    beside the job's checkpoint, and a restart takes it from there.
    """
    spark = topic.sparkSession
    # A row without a topic is always written, so a folder without rows is no position.
    schema = "topic string, partition int, start bigint"
    stored = read_if_written(spark, path, schema)
    if stored.isEmpty():
        newest = topic.groupBy("topic", "partition").agg(F.max("offset").alias("start"))
        newest.unionByName(spark.createDataFrame([(None, None, None)], schema)).coalesce(1).write.mode("overwrite").parquet(path)
        stored = spark.read.schema(schema).parquet(path)
    return stored


def since_start(stream: DataFrame, position: DataFrame) -> DataFrame:
    """Messages after the start position; all of partitions that came later."""
    placed = stream.join(position, ["topic", "partition"], "left")
    return placed.where(F.col("start").isNull() | (F.col("offset") > F.col("start"))).select(*stream.columns)


def start_ingest(
    stream: DataFrame,
    feed: Feed | str,
    table_dir: str,
    checkpoint: str,
    year: int | None = DEFAULT_YEAR,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start appending a feed's staged rows to ``table_dir``, micro-batch by
    micro-batch, with a checkpoint so restarts neither lose nor repeat rows.

    ``trigger`` defaults to a 30-second processing-time trigger; pass
    ``{"availableNow": True}`` for backfills.
    """
    feed = ingest.feed_of(feed)
    rows = staged_stream(stream, feed, year)
    return (
        rows.writeStream.foreachBatch(lambda df, bid: write_batch(df, table_dir, bid))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": INGEST_TRIGGER}))
        .queryName(f"ingest_{feed.name}_{abs(hash(table_dir)) % 10**8}")
        .start()
    )


def start_ingest_all(
    stream: DataFrame,
    tables_dir: str,
    checkpoint: str,
    year: int | None = DEFAULT_YEAR,
    trigger: dict | None = None,
    dedupe: bool = True,
) -> StreamingQuery:
    """One read of all topics; each micro-batch is routed to the four staging
    tables (``<tables_dir>/<feed>``), each batch written idempotently.

    ``dedupe=False`` suits topics that store no message twice."""
    deduped = dedupe_messages(stream) if dedupe else stream

    def route(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for name, feed in FEEDS.items():
                staged = ingest.stage(batch, feed, year=year, dedupe=False)
                write_batch(staged, f"{tables_dir}/{name}", batch_id)
        finally:
            batch.unpersist()

    return (
        deduped.writeStream.foreachBatch(route)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": INGEST_TRIGGER}))
        .start()
    )
