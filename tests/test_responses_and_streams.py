"""Endpoint response handling and streaming restarts on small made-up input."""

import json
import time

from pyspark.sql import functions as F

from quotewise.feeds import FEEDS, MARKETS
from quotewise.session import work_dir
from quotewise.sources.topics import land_in_batches, read_topics, read_topics_stream, write_topic_folder
from quotewise.streaming.ingest import since_start, start_ingest, start_position
from quotewise.streaming.sinks import read_batches


def test_ingest_restart_neither_loses_nor_repeats(spark):
    # Invented market messages, with a stored copy of one message.
    recs = []
    for i in range(30):
        body = {"exchangeId": f"ex{i % 3}", "baseId": f"b{i}", "quoteId": "usd", "priceUsd": str(i), "updated": 1717200000000 + i}
        recs.append(("markets", i % 2, i, json.dumps(body).encode()))
    recs.append(recs[5])
    df = spark.createDataFrame(recs, "topic string, partition int, offset long, value binary").withColumn(
        "timestamp", F.timestamp_seconds(F.lit(1717200000) + F.col("offset"))
    )
    base = work_dir(spark, "restart_test")
    land_in_batches(df, f"{base}/topics", 3)
    table, ckpt = f"{base}/table", f"{base}/ckpt"

    def stream():
        return read_topics_stream(spark, f"{base}/topics", ["markets"], max_files_per_trigger=1)

    # The first run stops after one of three deliveries.
    q1 = start_ingest(stream(), "markets", table, ckpt, trigger={"processingTime": "1 hour"})
    while not q1.lastProgress:
        assert q1.isActive
        time.sleep(0.1)
    q1.stop()
    assert 0 < read_batches(spark, table, MARKETS.staging_schema()).count() < 30
    q2 = start_ingest(stream(), "markets", table, ckpt, trigger={"availableNow": True})
    q2.awaitTermination()
    out = read_batches(spark, table, MARKETS.staging_schema())
    assert out.count() == 30
    assert out.select("baseId").distinct().count() == 30


def test_start_from_latest_survives_restarts(spark, tmp_path):
    def send(partition, offsets):
        # Invented rates, one for each offset.
        rows = [("rates", partition, i, json.dumps({"id": f"{partition}-{i}"}).encode()) for i in offsets]
        sent = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
        write_topic_folder(sent.withColumn("timestamp", F.current_timestamp()), str(tmp_path / "topics"))

    def run():
        folder = str(tmp_path / "topics")
        start = start_position(read_topics(spark, folder), str(tmp_path / "start"))
        fresh = since_start(read_topics_stream(spark, folder, ["rates"]), start)
        start_ingest(fresh, "rates", str(tmp_path / "table"), str(tmp_path / "ckpt"), trigger={"availableNow": True}).awaitTermination()
        return sorted(r.id for r in read_batches(spark, str(tmp_path / "table"), FEEDS["rates"].staging_schema()).collect())

    send(0, range(3))
    assert run() == []
    send(0, range(3, 5))  # while the job is down
    send(1, range(2))  # a partition that was not there at the start
    assert run() == ["0-3", "0-4", "1-0", "1-1"]
    send(0, [5])
    assert run() == ["0-3", "0-4", "0-5", "1-0", "1-1"]
