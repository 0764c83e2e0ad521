"""Small made-up snapshots and messages with results worked out by hand."""

import datetime as dt
import json

from pyspark.sql import functions as F

from quotewise.feeds import FEEDS
from quotewise.operators import lineage
from quotewise.operators.analytics import ranks
from quotewise.plans import checks

NOON = dt.datetime(2024, 6, 1, 12)


def staging(spark):
    # Invented snapshots: asset a changed its rank; exchange e only its time.
    market = {"exchangeId": "e", "baseId": "a", "quoteId": "usd", "updated": NOON}
    rows = {
        "assets": [{"id": "a", "rank": 1}, {"id": "a", "rank": 2}, {"id": "b", "rank": 3}, {"id": "b", "rank": 4}],
        "rates": [{"id": "usd", "rateUsd": 1.0}],
        "exchanges": [{"exchangeId": "e", "updated": NOON}, {"exchangeId": "e", "updated": NOON + dt.timedelta(1)}],
        "markets": [market | {"priceQuote": p, "rank": r} for p, r in ((1.0, 1), (1.0, 1), (2.0, 1), (2.0, 9))],
    }
    return {name: spark.createDataFrame(rows[name], feed.staging_schema()) for name, feed in FEEDS.items()}


def test_only_traded_ids_with_changed_attributes_repeat(spark):
    found = lineage.dimension_key_repeats(**staging(spark)).collect()
    assert [tuple(r) for r in found] == [("assets", "a", 2)]


def test_growth_counts_distinct_staged_and_wide_rows(spark):
    found = lineage.join_growth_report(**staging(spark)).collect()
    assert [tuple(r) for r in found] == [("e", "a", "usd", 3, 4, 4 / 3)]


def test_rejected_messages_name_the_first_reason(spark, tmp_path):
    # Invented messages, one of them stored twice.
    good = {"exchangeId": "e", "rank": "1", "updated": 1717200000000}
    values = [
        ("exchanges", good),
        ("exchanges", good | {"updated": None, "rank": "x"}),
        ("exchanges", good | {"rank": "x", "socket": "maybe"}),
        ("exchanges", good | {"socket": "maybe"}),
        ("assets", {"other": 1}),
        ("assets", {"id": "a", "rank": "1.9"}),
        ("rates", {"id": "r", "rateUsd": "n/a"}),
        ("rates", {"id": "r", "rateUsd": "NaN"}),
    ]
    rows = [(topic, 0, i, NOON, json.dumps(v).encode()) for i, (topic, v) in enumerate(values)]
    schema = "topic string, partition int, offset long, timestamp timestamp, value binary"
    spark.createDataFrame([*rows, rows[1]], schema).write.parquet(str(tmp_path / "feed_messages.parquet"))
    found = {r["offset"]: r["reason"] for r in checks.quarantine_bad_messages(spark, str(tmp_path)).collect()}
    assert found == {1: "bad_time", 2: "bad_number", 3: "bad_boolean", 4: "malformed", 6: "bad_number"}


def test_ranks_share_ties_and_skip_after_them(spark):
    values = spark.range(1000).select(F.floor(F.col("id") / 3).cast("double").alias("v"))
    ordered = sorted((r["v"] for r in values.collect()), reverse=True)
    assert {r["v"]: r["r"] for r in ranks(values, "v", "r").collect()} == {v: ordered.index(v) + 1 for v in ordered}
