"""The dashboard's table after every delivery, in any order and over restarts."""

import json
import random
from datetime import UTC, datetime, timedelta

from quotewise.feeds import MESSAGE_SCHEMA
from quotewise.sources.topics import read_topics_stream, write_topic_folder
from quotewise.streaming.dashboard import read_dashboard, start_dashboard

START = datetime(2024, 5, 1, tzinfo=UTC)


def message(topic, offset, **record):
    """An invented message, sent ``offset`` minutes after the start."""
    if "updated" in record:
        record["updated"] = int((START + timedelta(minutes=record["updated"])).timestamp() * 1000)
    return topic, 0, offset, START + timedelta(minutes=offset), json.dumps(record).encode()


def deliver(spark, folder, messages):
    write_topic_folder(spark.createDataFrame(messages, MESSAGE_SCHEMA).coalesce(1), str(folder / "topics"))


def refresh(spark, folder, whole_every=2):
    stream = read_topics_stream(spark, str(folder / "topics"))
    start_dashboard(stream, str(folder / "table"), str(folder / "checkpoint"), trigger={"availableNow": True}, whole_every=whole_every).awaitTermination()
    return {(r.exchangeId, r.baseId, r.quoteId): r for r in read_dashboard(spark, str(folder / "table"), whole_every).collect()}


def test_later_lookups_update_markets_already_shown(spark, tmp_path):
    market = dict(exchangeId="ex", baseId="coin", quoteId="usd")
    deliver(spark, tmp_path, [
        message("markets", 1, **market, updated=1, priceUsd="5"),
        message("markets", 2, exchangeId="ex", baseId="other", quoteId="usd", updated=1, priceUsd=1),
        message("markets", 3, exchangeId="ex", baseId=None, quoteId="usd", updated=1),
    ])
    shown = refresh(spark, tmp_path)
    assert len(shown) == 2 and shown["ex", "coin", "usd"].price_usd == 5 and shown["ex", "coin", "usd"].asset_name is None
    steps = [
        (message("assets", 1, id="coin", name="Coin", marketCapUsd="9"), "asset_name", "Coin"),
        (message("rates", 1, id="usd", rateUsd="1.5"), "rate_usd", 1.5),
        (message("exchanges", 2, exchangeId="ex", name="New", rank="2", updated=9), "exchange_name", "New"),
        (message("exchanges", 3, exchangeId="ex", name="Old", rank="1", updated=3), "exchange_name", "New"),
        (message("markets", 9, **market, updated=0, priceUsd="4"), "price_usd", 5),
        (message("assets", 2, id="coin", name="Renamed"), "market_cap_usd", None),
        (message("markets", 10, **market, updated=1, priceUsd="7"), "price_usd", 7),
    ]
    for sent, column, wanted in steps:
        deliver(spark, tmp_path, [sent, sent])
        shown = refresh(spark, tmp_path)
        assert shown["ex", "coin", "usd"][column] == wanted
    assert len(shown) == 2
    other = shown["ex", "other", "usd"]
    assert (other.rate_usd, other.exchange_rank, other.price_usd) == (1.5, 2, 1)


def test_order_of_arrival_makes_no_difference(spark, tmp_path):
    rng = random.Random(4)
    ids = ["a", "b", "c"]
    messages = []
    for i in range(120):
        topic, key = rng.choice(["assets", "rates", "exchanges", "markets"]), rng.choice(ids)
        if topic in ("assets", "rates"):
            messages.append(message(topic, i, id=key, name=f"n{i}", marketCapUsd=i, rateUsd=i))
        else:
            messages.append(message(topic, i, exchangeId=key, baseId=rng.choice(ids), quoteId="a", name=f"n{i}", rank=i, priceUsd=i, updated=rng.randint(0, 20)))
    results = []
    for name, parts in (("once", 1), ("shuffled", 5)):
        folder = tmp_path / name
        for part in range(parts):
            deliver(spark, folder, messages[part::parts])
            shown = refresh(spark, folder, whole_every=3)
        results.append(shown)
        rng.shuffle(messages)
    assert results[0] == results[1] and len(results[0]) > 5


def test_nothing_sent(spark, tmp_path):
    deliver(spark, tmp_path, [message("assets", 1, id=None)])
    assert refresh(spark, tmp_path) == {}
    assert read_dashboard(spark, str(tmp_path / "nowhere")).count() == 0
