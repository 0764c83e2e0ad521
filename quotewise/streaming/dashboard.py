"""The table behind a live market dashboard, kept by one stream of all topics.

The stream's state holds the current record of every asset, rate, exchange and
market. Each micro-batch logs the records that changed, joins them with what is
known and logs the dashboard rows they touch: a market's own update, and all
markets of an asset, rate or exchange that has a newer record. Every so many
batches both logs start from a whole table again, so that reading one and writing
the next takes time in proportion to the markets, not to the messages so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quotewise.feeds import DEFAULT_YEAR, EXCHANGES, MARKETS
from quotewise.functions.casts import epoch_millis_to_timestamp, lenient_double, lenient_int, year_bounds
from quotewise.operators.ingest import value_text
from quotewise.streaming.ingest import INGEST_TRIGGER
from quotewise.streaming.sinks import read_batches, write_batch

#: Batches from one whole table to the next.
WHOLE_EVERY = 20
#: Text fields that name a record, and those shown, by topic.
KEYS = {"assets": ["id"], "rates": ["id"], "exchanges": ["exchangeId"], "markets": ["exchangeId", "baseId", "quoteId"]}
_TEXT = ["id", "exchangeId", "baseId", "quoteId", "name"]
_DOUBLES = ["marketCapUsd", "rateUsd", "priceQuote", "priceUsd", "volumeUsd24Hr"]
_KEY = ["topic", "k1", "k2", "k3"]
CHANGES = (
    "topic string, k1 string, k2 string, k3 string, "
    f"record struct<updated timestamp, name string, rank int, {', '.join(f'{f} double' for f in _DOUBLES)}>"
)
_SHOWN = {
    "exchangeId": "string", "baseId": "string", "quoteId": "string", "updated": "timestamp", "price_quote": "double",
    "price_usd": "double", "volume_usd": "double", "exchange_name": "string", "exchange_rank": "int",
    "asset_name": "string", "market_cap_usd": "double", "rate_usd": "double",
}
DASHBOARD = ", ".join(f"{name} {kind}" for name, kind in _SHOWN.items())


def current_records(stream: DataFrame, year: int | None = DEFAULT_YEAR) -> DataFrame:
    """Streaming state: the current record of each asset, rate, exchange and market.

    That is the last message of an asset or rate, by (timestamp, partition,
    offset), and the record of an exchange or market with the greatest ``updated``,
    ties to the last message. Exchanges and markets outside ``year`` and records
    without a full key are skipped. Copies of a message change nothing.
    """
    wire = T.StructType([T.StructField(f, T.StringType()) for f in [*_TEXT, "rank", "updated", *_DOUBLES]])
    rows = stream.where(F.col("topic").isin(list(KEYS))).select(
        "topic", "partition", "offset", "timestamp", F.from_json(value_text("value"), wire).alias("r")
    )
    timed = F.col("topic").isin(EXCHANGES.name, MARKETS.name)
    keys = {}
    for i in range(3):
        named = [F.when(F.col("topic") == topic, F.col(f"r.{fields[i]}")) for topic, fields in KEYS.items() if i < len(fields)]
        keys[f"k{i + 1}"] = F.coalesce(*named)
    rows = rows.withColumns({**keys, "updated": F.when(timed, epoch_millis_to_timestamp("r.updated"))})
    whole = F.col("k1").isNotNull() & ((F.col("topic") != MARKETS.name) | (F.col("k2").isNotNull() & F.col("k3").isNotNull()))
    if year is not None:
        start, end = year_bounds(year)
        whole &= ~timed | ((F.col("updated") >= start) & (F.col("updated") < end))
    shown = F.struct(
        "updated", F.col("r.name").alias("name"), lenient_int("r.rank").alias("rank"), *[lenient_double(f"r.{f}").alias(f) for f in _DOUBLES]
    )
    order = F.struct("updated", "timestamp", "partition", "offset")
    return rows.where(whole).groupBy(*_KEY).agg(F.max_by(shown, order).alias("record"))


def _newest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the last batch for each key; keeps the number of the batch."""
    rest = [c for c in rows.columns if c not in keys and c != "batch_id"]
    best = F.max_by(F.struct(*rest), "batch_id").alias("_best")
    return rows.groupBy(*keys).agg(best, F.max("batch_id").alias("batch_id")).select(*keys, "_best.*", "batch_id")


def _joined(records: DataFrame) -> DataFrame:
    """Each market with its exchange, asset and rate; ``batch_id`` is that of the newest of them."""

    def part(topic: str, key: str, *shown: F.Column) -> DataFrame:
        return records.where(F.col("topic") == topic).select(F.col("k1").alias(key), *shown, F.col("batch_id").alias(f"_{topic}"))

    markets = records.where(F.col("topic") == "markets").select(
        F.col("k1").alias("exchangeId"), F.col("k2").alias("baseId"), F.col("k3").alias("quoteId"), "record", "batch_id"
    )
    exchanges = part("exchanges", "exchangeId", F.col("record.name").alias("exchange_name"), F.col("record.rank").alias("exchange_rank"))
    assets = part("assets", "baseId", F.col("record.name").alias("asset_name"), F.col("record.marketCapUsd").alias("market_cap_usd"))
    rates = part("rates", "quoteId", F.col("record.rateUsd").alias("rate_usd"))
    joined = markets.join(exchanges, "exchangeId", "left").join(assets, "baseId", "left").join(rates, "quoteId", "left")
    own = {"updated": "updated", "price_quote": "priceQuote", "price_usd": "priceUsd", "volume_usd": "volumeUsd24Hr"}
    joined = joined.withColumns({name: F.col(f"record.{f}") for name, f in own.items()})
    return joined.select(*_SHOWN, F.greatest("batch_id", "_exchanges", "_assets", "_rates").alias("batch_id"))


def start_dashboard(
    stream: DataFrame, folder: str, checkpoint: str, year: int | None = DEFAULT_YEAR, trigger: dict | None = None, whole_every: int = WHOLE_EVERY
) -> StreamingQuery:
    """Start keeping the dashboard's table in ``folder``; ``read_dashboard`` returns it.

    A batch that runs again after a failure writes the same files again.
    """

    def refresh(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(batch, f"{folder}/changes", batch_id)
        changes = read_batches(spark, f"{folder}/changes", CHANGES, since=_last_whole(batch_id - 1, whole_every) + 1, until=batch_id)
        if batch_id:
            last = _last_whole(batch_id - 1, whole_every)
            changes = changes.unionByName(read_batches(spark, f"{folder}/records", CHANGES, since=last, until=last))
        records = _newest(changes, _KEY)
        whole = batch_id % whole_every == 0
        if whole:
            write_batch(records.drop("batch_id"), f"{folder}/records", batch_id)
        shown = _joined(records)
        touched = shown if whole else shown.where(F.col("batch_id") == batch_id)
        write_batch(touched.drop("batch_id"), f"{folder}/shown", batch_id)

    return (
        current_records(stream, year).writeStream.outputMode("update")
        .foreachBatch(refresh)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": INGEST_TRIGGER}))
        .start()
    )


def _last_whole(batch_id: int, whole_every: int) -> int:
    """The last batch up to this one that wrote whole tables; -1 before the first."""
    return batch_id - batch_id % whole_every if batch_id >= 0 else -1


def read_dashboard(spark: SparkSession, folder: str, whole_every: int = WHOLE_EVERY) -> DataFrame:
    """Every market's current row; none before the first batch."""
    shown = read_batches(spark, f"{folder}/shown", DASHBOARD, since=0)
    last = shown.agg(F.max("batch_id")).first()[0]
    current = shown.where(F.col("batch_id") >= _last_whole(-1 if last is None else last, whole_every))
    return _newest(current, KEYS["markets"]).select(*_SHOWN)
