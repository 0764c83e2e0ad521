"""Message-history operators: versioned history, as-of join, 24-hour change.

All order messages by (timestamp, partition, offset) within an asset id.
They run as windows over a union of events, so no pairs are formed. An id's
history is sorted hour by hour, each hour starting from what the hours before it
left, so that a frequent id is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from quotewise.feeds import DEFAULT_YEAR, FEEDS
from quotewise.functions.casts import (
    epoch_millis_to_timestamp,
    format_timestamp,
    is_finite,
    lenient_double,
    lenient_int,
    year_bounds,
)
from quotewise.operators.ingest import value_text
from quotewise.operators.quality import ALL_FIELDS, parsed_messages
from quotewise.session import materialise

ORDER = ["timestamp", "partition", "offset"]


def last_seen(events: DataFrame, key: str, order: list[str], value: str, alias: str, itself: bool = True) -> DataFrame:
    """Add the last non-null ``value`` of the same ``key`` up to each event.

    ``order`` starts with a timestamp. ``itself=False`` leaves out the event's
    own value. The events are stored first, as they are read twice.
    """
    events = materialise(events.withColumn("_hour", F.date_trunc("hour", order[0])), "events")
    within = Window.partitionBy(key, "_hour").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if itself else -1)
    before = Window.partitionBy(key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    place = F.when(F.col(value).isNotNull(), F.struct(*order))
    hours = events.groupBy(key, "_hour").agg(F.max_by(value, place).alias("_end"))
    starts = hours.select(key, "_hour", F.last("_end", ignorenulls=True).over(before).alias("_start"))
    return (
        events.withColumn(alias, F.last(value, ignorenulls=True).over(within))
        .join(starts, [key, "_hour"], "left")
        .withColumn(alias, F.coalesce(alias, "_start"))
        .drop("_hour", "_start")
    )


def asset_history_scd(messages: DataFrame) -> DataFrame:
    """Versions of each asset's (symbol, name, rank) with validity intervals."""
    rows = parsed_messages(messages, ["assets"]).select(
        F.col("f_id").alias("id"),
        F.col("f_symbol").alias("symbol"),
        F.col("f_name").alias("name"),
        lenient_int("f_rank").alias("rank"),
        *ORDER,
    ).where(F.col("id").isNotNull())
    seen = last_seen(rows.withColumn("_now", F.struct("symbol", "name", "rank")), "id", ORDER, "_now", "_before", itself=False)
    changed = seen.where(~F.col("_now").eqNullSafe(F.col("_before"))).drop("_now", "_before")
    versions = materialise(changed.withColumn("_day", F.to_date("timestamp")), "versions")
    by_day = Window.partitionBy("id").orderBy("_day")
    days = versions.groupBy("id", "_day").agg(F.count("*").alias("_n"), F.min("timestamp").alias("_first")).select(
        "id",
        "_day",
        (F.sum("_n").over(by_day) - F.col("_n")).alias("_earlier"),
        F.lead("_first").over(by_day).alias("_next"),
    )
    within = Window.partitionBy("id", "_day").orderBy(*ORDER)
    return (
        versions.withColumns({"_number": F.row_number().over(within), "_until": F.lead("timestamp").over(within)})
        .join(days, ["id", "_day"])
        .select(
            "id",
            (F.col("_number") + F.col("_earlier")).cast("int").alias("version"),
            "symbol",
            "name",
            "rank",
            F.col("timestamp").alias("valid_from"),
            F.coalesce("_until", "_next").alias("valid_to"),
        )
    )


def asof_market_asset_join(messages: DataFrame) -> DataFrame:
    """Attach to each market message the asset message current at its time.

    Asset and market events are unioned per asset id and ordered by time,
    assets before markets at equal times; the last asset event seen is the
    match (a forward fill), so no candidate pairs are built.
    """
    parsed = parsed_messages(messages, ["assets", "markets"])
    assets = parsed.where((F.col("topic") == "assets") & F.col("f_id").isNotNull()).select(
        F.col("f_id").alias("_id"),
        F.lit(0).alias("_kind"),
        *ORDER,
        F.struct(
            F.col("offset").alias("asset_offset"),
            F.col("timestamp").alias("asset_time"),
            lenient_double("f_priceUsd").alias("asset_price_usd"),
        ).alias("_asset"),
        F.lit(None).cast("double").alias("market_price_usd"),
    )
    markets = parsed.where((F.col("topic") == "markets") & F.col("f_baseId").isNotNull()).select(
        F.col("f_baseId").alias("_id"),
        F.lit(1).alias("_kind"),
        *ORDER,
        F.lit(None).cast("struct<asset_offset:bigint,asset_time:timestamp,asset_price_usd:double>").alias("_asset"),
        lenient_double("f_priceUsd").alias("market_price_usd"),
    )
    filled = last_seen(assets.unionByName(markets), "_id", ["timestamp", "_kind", "partition", "offset"], "_asset", "_m")
    return filled.where(F.col("_kind") == 1).select(
        "partition",
        "offset",
        F.col("_id").alias("baseId"),
        "market_price_usd",
        F.col("_m.asset_offset").alias("asset_offset"),
        F.col("_m.asset_time").alias("asset_time"),
        F.col("_m.asset_price_usd").alias("asset_price_usd"),
    )


def point_in_time_fact(messages: DataFrame, year: int | None = DEFAULT_YEAR) -> DataFrame:
    """The market fact with the values that were current when each market message was sent.

    A market message asks three questions: which asset, which rate and which exchange
    was the last before it. All questions and all answers are events of one table,
    by kind and id, and one pass over each id's history answers them; the answers
    then meet again at their message. Messages lacking one of the three are left out.
    Copies of a message ask and answer the same, so they need no step of their own.
    """
    wire = T.StructType([T.StructField(f, T.StringType()) for f in ALL_FIELDS])
    topic = F.col("topic")
    rows = messages.select(*ORDER, "topic", F.from_json(value_text("value"), wire).alias("r")).withColumn(
        "updated", epoch_millis_to_timestamp("r.updated")
    )
    if year is not None:
        start, end = year_bounds(year)
        rows = rows.where(topic.isin("assets", "rates") | ((F.col("updated") >= start) & (F.col("updated") < end)))
    doubles = ["supply", "marketCapUsd", "priceUsd", "volumeUsd24Hr", "changePercent24Hr", "vwap24Hr", "rateUsd", "percentTotalVolume"]
    known = F.struct(*[lenient_double(f"r.{f}").alias(f) for f in doubles], lenient_int("r.tradingPairs").alias("tradingPairs"))
    own = F.struct(
        F.col("r.exchangeId").alias("exchange_id"), F.col("r.baseId").alias("base_id"), F.col("r.quoteId").alias("quote_id"),
        lenient_double("r.priceQuote").alias("price_quote"), lenient_double("r.percentExchangeVolume").alias("percent_exchange_volume"),
        format_timestamp("updated").alias("updated"),
    )

    def event(kind: str, field: str) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.col(f"r.{field}").alias("id"))

    questions = F.array(event("assets", "baseId"), event("rates", "quoteId"), event("exchanges", "exchangeId"))
    answers = F.array(F.struct(topic.alias("kind"), F.when(topic == "exchanges", F.col("r.exchangeId")).otherwise(F.col("r.id")).alias("id")))
    asks = topic == "markets"
    events = rows.where(topic.isin(list(FEEDS))).withColumns({"known": known, "own": own}).select(
        *ORDER,
        F.explode(F.when(asks, questions).otherwise(answers)).alias("_about"),
        asks.cast("int").alias("_asks"),
        F.when(~asks, F.col("known")).alias("_known"),
        F.when(asks, F.col("own")).alias("_own"),
    )
    # One question carries the message's own columns.
    events = events.where("_about.id IS NOT NULL").withColumn("_own", F.when(F.col("_about.kind") == "assets", F.col("_own")))
    answered = last_seen(events, "_about", ["timestamp", "_asks", "partition", "offset"], "_known", "_answer")

    def answer(kind: str) -> Column:
        return F.max(F.when(F.col("_about.kind") == kind, F.col("_answer"))).alias(kind)

    facts = answered.where("_asks = 1").groupBy("partition", "offset").agg(*map(answer, ("assets", "rates", "exchanges")), F.max("_own").alias("m"))
    return facts.where("assets IS NOT NULL AND rates IS NOT NULL AND exchanges IS NOT NULL").select(
        "partition",
        "offset",
        "m.exchange_id",
        "m.base_id",
        "m.quote_id",
        "assets.supply",
        F.col("assets.marketCapUsd").alias("market_cap_usd"),
        "m.price_quote",
        F.col("assets.priceUsd").alias("price_usd"),
        F.col("rates.rateUsd").alias("rates_usd"),
        F.col("assets.volumeUsd24Hr").alias("volume_usd"),
        F.col("assets.changePercent24Hr").alias("change_percent"),
        F.col("assets.vwap24Hr").alias("vwap"),
        "m.percent_exchange_volume",
        F.col("exchanges.percentTotalVolume").alias("percent_total_volume"),
        F.col("exchanges.tradingPairs").alias("trading_pairs"),
        "m.updated",
        (F.col("m.price_quote") * F.col("rates.rateUsd")).alias("market_price_usd"),
    )


def price_change_recompute(messages: DataFrame, hours: int = 24) -> DataFrame:
    """Each asset message's price change against its price ``hours`` earlier.

    Every valid message is both a point (at its time) and a probe (at its
    time minus ``hours``); a forward fill over points gives each probe the
    last message at least ``hours`` older.
    """
    rows = parsed_messages(messages, ["assets"]).select(
        F.col("f_id").alias("id"),
        *ORDER,
        lenient_double("f_priceUsd").alias("price_usd"),
        lenient_double("f_changePercent24Hr").alias("reported_change"),
    ).where(F.col("id").isNotNull() & is_finite("price_usd") & (F.col("price_usd") > 0))
    shift = F.make_dt_interval(F.lit(0), F.lit(hours))
    points = rows.select(
        "id", F.col("timestamp").alias("_t"), F.lit(0).alias("_kind"), "partition", "offset",
        F.col("price_usd").alias("_p"),
        F.lit(None).cast("timestamp").alias("timestamp"),
        F.lit(None).cast("double").alias("price_usd"),
        F.lit(None).cast("double").alias("reported_change"),
    )
    probes = rows.select(
        "id", (F.col("timestamp") - shift).alias("_t"), F.lit(1).alias("_kind"), "partition", "offset",
        F.lit(None).cast("double").alias("_p"), "timestamp", "price_usd", "reported_change",
    )
    filled = last_seen(points.unionByName(probes), "id", ["_t", "_kind", "partition", "offset"], "_p", "price_24h_ago")
    return filled.where(F.col("_kind") == 1).select(
        "partition",
        "offset",
        "id",
        "timestamp",
        "price_usd",
        "price_24h_ago",
        (100 * (F.col("price_usd") / F.col("price_24h_ago") - 1)).alias("computed_change"),
        "reported_change",
    )
