"""Market analytics over staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotewise.functions.casts import is_finite
from quotewise.functions.ordering import keys_not_null, pick_greatest
from quotewise.operators.snapshots import MARKET_KEY, latest_markets
from quotewise.session import materialise


def exchange_market_summary(markets: DataFrame) -> DataFrame:
    pair = F.when(F.col("baseId").isNotNull() & F.col("quoteId").isNotNull(), F.struct("baseId", "quoteId"))
    return markets.where(F.col("exchangeId").isNotNull()).groupBy("exchangeId").agg(
        F.count("*").alias("snapshots"),
        F.count_distinct(pair).alias("markets"),
        F.count_distinct("baseId").alias("base_assets"),
        F.count_distinct("quoteId").alias("quotes"),
        F.min("updated").alias("first_update"),
        F.max("updated").alias("last_update"),
    )


def best_market_cap(assets: DataFrame) -> DataFrame:
    """Per non-NULL id, its greatest finite market cap."""
    return (
        assets.where(F.col("id").isNotNull() & is_finite("marketCapUsd"))
        .groupBy("id")
        .agg(F.max("marketCapUsd").alias("market_cap_usd"))
    )


def top_assets_by_market_cap(assets: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` assets with the largest market cap (ties by id).

    A top-k: ``orderBy(...).limit(n)`` plans as TakeOrderedAndProject, so
    each task keeps only its best ``n`` rows before the final merge.
    """
    top = best_market_cap(assets).orderBy(F.desc("market_cap_usd"), F.asc("id")).limit(n)
    w = Window.orderBy(F.desc("market_cap_usd"), F.asc("id"))
    return top.select(F.row_number().over(w).cast("int").alias("position"), "id", "market_cap_usd")


def ranks(rows: DataFrame, column: str, alias: str) -> DataFrame:
    """Each distinct ``column`` and its rank from the largest; equal rows share one.

    Ranges of the values are ranked apart, each from the number of rows in the
    ranges above it, so no task orders all rows.
    """
    counts = rows.groupBy(column).agg(F.count("*").alias("_n"))
    ranged = materialise(
        counts.repartitionByRange(F.desc(column)).withColumn("_range", F.spark_partition_id()), "ranges"
    )
    above = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("_range").agg(F.sum("_n").alias("_rows")).select(
        "_range", F.coalesce(F.sum("_rows").over(above), F.lit(0)).alias("_above")
    )
    within = Window.partitionBy("_range").orderBy(F.desc(column)).rowsBetween(Window.unboundedPreceding, -1)
    larger = F.col("_above") + F.coalesce(F.sum("_n").over(within), F.lit(0))
    return ranged.join(starts, "_range").select(column, (larger + 1).cast("int").alias(alias))


def asset_rank_recompute(assets: DataFrame) -> DataFrame:
    """Rank by best finite market cap beside the smallest reported rank."""
    caps = best_market_cap(assets)
    reported = assets.where(F.col("id").isNotNull()).groupBy("id").agg(F.min("rank").alias("reported_rank"))
    ranked = caps.join(ranks(caps, "market_cap_usd", "computed_rank"), "market_cap_usd")
    return ranked.join(reported, "id", "left").select(
        "id", "market_cap_usd", "computed_rank", F.col("reported_rank").cast("int")
    )


def top_markets_per_exchange(markets: DataFrame, n: int = 5) -> DataFrame:
    latest = latest_markets(markets).where(is_finite("volumeUsd24Hr"))
    w = Window.partitionBy("exchangeId").orderBy(F.desc("volumeUsd24Hr"), F.asc("baseId"), F.asc("quoteId"))
    return (
        latest.withColumn("position", F.row_number().over(w).cast("int"))
        .where(F.col("position") <= n)
        .select("exchangeId", "position", "baseId", "quoteId", "volumeUsd24Hr")
    )


def _finite_volume():
    return F.when(is_finite("volumeUsd24Hr"), F.col("volumeUsd24Hr"))


def quote_currency_share(markets: DataFrame) -> DataFrame:
    per_quote = latest_markets(markets).groupBy("quoteId").agg(
        F.count("*").alias("markets"),
        F.coalesce(F.sum(_finite_volume()), F.lit(0.0)).alias("volume_usd"),
    )
    total = per_quote.agg(F.sum("volume_usd")).scalar()
    return per_quote.select(
        "quoteId", "markets", "volume_usd",
        F.when(total != 0, 100 * F.col("volume_usd") / total).alias("share"),
    )


def asset_price_spread(markets: DataFrame) -> DataFrame:
    latest = latest_markets(markets).where(is_finite("priceUsd") & (F.col("priceUsd") > 0))
    return (
        latest.groupBy("baseId")
        .agg(
            F.count("*").alias("markets"),
            F.min("priceUsd").alias("min_price"),
            F.max("priceUsd").alias("max_price"),
            F.avg("priceUsd").alias("avg_price"),
        )
        .where(F.col("markets") >= 2)
        .withColumn("spread_pct", 100 * (F.col("max_price") - F.col("min_price")) / F.col("min_price"))
    )


def cross_exchange_arbitrage(markets: DataFrame) -> DataFrame:
    """Cheapest and dearest exchange per (base, quote) pair.

    min over (price, exchange) and over (-price, exchange) structs: partial
    aggregates, no window.  Price ties go to the smallest exchange id.
    """
    latest = latest_markets(markets).where(is_finite("priceQuote") & (F.col("priceQuote") > 0))
    agg = latest.groupBy("baseId", "quoteId").agg(
        F.count("*").alias("n"),
        F.min(F.struct("priceQuote", "exchangeId")).alias("buy"),
        F.min(F.struct((-F.col("priceQuote")).alias("neg"), "exchangeId")).alias("sell"),
    )
    return (
        agg.where(F.col("n") >= 2)
        .select(
            "baseId",
            "quoteId",
            F.col("buy.exchangeId").alias("buy_exchange"),
            F.col("buy.priceQuote").alias("buy_price"),
            F.col("sell.exchangeId").alias("sell_exchange"),
            (-F.col("sell.neg")).alias("sell_price"),
        )
        .withColumn("gap_pct", 100 * (F.col("sell_price") - F.col("buy_price")) / F.col("buy_price"))
    )


def volume_rollup_exchange_quote(markets: DataFrame) -> DataFrame:
    """Volume by exchange and quote currency, by exchange, and of all markets."""
    latest = latest_markets(markets)
    measures = [F.count("*").alias("markets"), F.coalesce(F.sum(_finite_volume()), F.lit(0.0)).alias("volume_usd")]
    rolled = latest.rollup("exchangeId", "quoteId").agg(*measures, F.grouping_id().alias("_g")).where("_g < 3")
    level = F.when(F.col("_g") == 0, "pair").otherwise("exchange")
    rows = rolled.select(level.alias("level"), "exchangeId", "quoteId", "markets", "volume_usd")
    nothing = F.lit(None).cast("string")
    # Summed apart, the total is there without any market too.
    total = latest.agg(*measures).select(F.lit("all").alias("level"), nothing.alias("exchangeId"), nothing.alias("quoteId"), "markets", "volume_usd")
    return rows.unionByName(total)


def daily_active_markets(markets: DataFrame) -> DataFrame:
    market = F.when(keys_not_null(MARKET_KEY), F.struct(*MARKET_KEY))
    return (
        markets.where(F.col("updated").isNotNull())
        .groupBy(F.to_date("updated").alias("day"))
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct(market).alias("markets"),
            F.count_distinct("exchangeId").alias("exchanges"),
        )
    )


def volume_weighted_asset_price(markets: DataFrame) -> DataFrame:
    latest = latest_markets(markets).where(
        is_finite("priceUsd") & is_finite("volumeUsd24Hr") & (F.col("volumeUsd24Hr") > 0)
    )
    return latest.groupBy("baseId").agg(
        F.count("*").alias("markets"),
        F.sum("volumeUsd24Hr").alias("volume_usd"),
        (F.sum(F.col("priceUsd") * F.col("volumeUsd24Hr")) / F.sum("volumeUsd24Hr")).alias("vw_price_usd"),
    )


def stale_markets(markets: DataFrame, days: float = 7.0) -> DataFrame:
    """Markets whose last update trails the table's newest by over ``days``.

    The newest time is a scalar subquery, evaluated once and inlined.
    """
    last = (
        markets.where(keys_not_null(MARKET_KEY) & F.col("updated").isNotNull())
        .groupBy(*MARKET_KEY)
        .agg(F.max("updated").alias("last_updated"))
    )
    newest = markets.agg(F.max("updated")).scalar()
    gap = F.unix_micros(newest) - F.unix_micros("last_updated")
    return last.where(gap > F.lit(int(days * 86_400_000_000))).select(
        *MARKET_KEY, "last_updated", (gap / F.lit(3_600_000_000.0)).alias("hours_behind")
    )


def market_price_ohlc_hourly(markets: DataFrame) -> DataFrame:
    """Hourly OHLC per market: open/close via min/max over (time, price)
    structs, so one partial aggregate computes all four prices."""
    snap = markets.where(
        keys_not_null(MARKET_KEY) & F.col("updated").isNotNull() & is_finite("priceUsd")
    ).distinct()
    return snap.groupBy(*MARKET_KEY, F.date_trunc("hour", "updated").alias("hour")).agg(
        F.min(F.struct("updated", "priceUsd")).getField("priceUsd").alias("open"),
        F.max("priceUsd").alias("high"),
        F.min("priceUsd").alias("low"),
        F.max(F.struct("updated", "priceUsd")).getField("priceUsd").alias("close"),
        F.count("*").alias("snapshots"),
    )


def market_update_sessions(markets: DataFrame, gap_hours: float = 12.0) -> DataFrame:
    """Sessions of each market's distinct update times split by long gaps.

    A window over one market's distinct times (a market holds at most a few
    snapshots per poll), then a running sum of session starts.
    """
    times = (
        markets.where(keys_not_null(MARKET_KEY) & F.col("updated").isNotNull())
        .select(*MARKET_KEY, "updated")
        .distinct()
    )
    w = Window.partitionBy(*MARKET_KEY).orderBy("updated")
    gap = F.unix_micros("updated") - F.unix_micros(F.lag("updated").over(w))
    starts = times.withColumn(
        "_new", F.when(gap.isNull() | (gap > F.lit(int(gap_hours * 3_600_000_000))), 1).otherwise(0)
    )
    sessions = starts.withColumn("_s", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return sessions.groupBy(*MARKET_KEY, "_s").agg(
        F.min("updated").alias("session_start"),
        F.max("updated").alias("session_end"),
        F.count("*").alias("updates"),
    ).drop("_s")


def approx_distinct_markets(markets: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct (base, quote) pairs per exchange."""
    pair = F.when(
        F.col("baseId").isNotNull() & F.col("quoteId").isNotNull(),
        F.concat_ws("\u0000", "baseId", "quoteId"),
    )
    return (
        markets.where(F.col("exchangeId").isNotNull())
        .groupBy("exchangeId")
        .agg(F.approx_count_distinct(pair, rsd).cast("double").alias("markets_estimate"))
    )


def approx_price_quantiles(markets: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 95th percentile of each base asset's USD prices (GK sketch)."""
    rows = markets.where(F.col("baseId").isNotNull() & is_finite("priceUsd"))
    return rows.groupBy("baseId").agg(
        F.count("*").alias("n"),
        F.percentile_approx("priceUsd", [0.5, 0.95], accuracy).alias("_q"),
    ).select("baseId", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def exchange_volume_check(exchanges: DataFrame) -> DataFrame:
    from quotewise.operators.snapshots import latest_exchanges

    latest = latest_exchanges(exchanges, ["volumeUsd", "percentTotalVolume", "rank", "tradingPairs"])
    fin = F.when(is_finite("volumeUsd"), F.col("volumeUsd"))
    total = latest.agg(F.sum(fin)).scalar()
    # One row per exchange (a bounded set), so a global ordering is cheap.
    rank = F.rank().over(Window.orderBy(F.desc_nulls_last(fin)))
    return latest.select(
        "exchangeId",
        "updated",
        "volumeUsd",
        F.col("percentTotalVolume").alias("reported_share"),
        F.when(fin.isNotNull(), F.try_divide(100 * fin, total)).alias("computed_share"),
        F.col("rank").alias("reported_rank"),
        F.when(fin.isNotNull(), rank).cast("int").alias("computed_rank"),
    )


def market_volume_share(markets: DataFrame) -> DataFrame:
    latest = latest_markets(markets)
    fin = _finite_volume()
    per_ex = latest.groupBy("exchangeId").agg(F.sum(fin).alias("_s"))
    joined = latest.join(per_ex, "exchangeId")
    return joined.select(
        "exchangeId", "baseId", "quoteId", "volumeUsd24Hr",
        F.col("percentExchangeVolume").alias("reported"),
        F.when(fin.isNotNull() & (F.col("_s") != 0), 100 * F.col("volumeUsd24Hr") / F.col("_s")).alias("computed"),
    )


def quote_rates(rates: DataFrame) -> DataFrame:
    """USD rate per currency id: mean of its distinct finite positive rates."""
    return (
        rates.where(F.col("id").isNotNull() & is_finite("rateUsd") & (F.col("rateUsd") > 0))
        .select("id", "rateUsd")
        .distinct()
        .groupBy("id")
        .agg(F.avg("rateUsd").alias("quote_rate_usd"))
    )


def market_usd_price_check(markets: DataFrame, rates: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Latest market snapshots whose USD price departs from price in quote
    units times the quote currency's USD rate by more than ``tolerance``.

    One row per market and a rate table of one row per currency, so the
    join is small on both sides after the snapshot aggregate.
    """
    latest = latest_markets(markets).where(
        is_finite("priceQuote") & (F.col("priceQuote") > 0) & is_finite("priceUsd")
    )
    rated = latest.join(quote_rates(rates), latest["quoteId"] == F.col("id"), "inner")
    expected = F.col("priceQuote") * F.col("quote_rate_usd")
    return rated.where(F.abs(F.col("priceUsd") - expected) > tolerance * expected).select(
        "exchangeId", "baseId", "quoteId", "priceQuote", "priceUsd", "quote_rate_usd",
        expected.alias("expected_usd"),
        (100 * (F.col("priceUsd") / expected - 1)).alias("deviation_pct"),
    )
