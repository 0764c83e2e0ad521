"""Reports on the daily history of assets, and price loops between markets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotewise.functions.casts import is_finite, lenient_double
from quotewise.operators.ingest import parsed_record, value_text
from quotewise.operators.snapshots import latest_markets


def daily_values(messages: DataFrame, field: str) -> DataFrame:
    """Each asset's last finite, positive ``field`` of each UTC day with one.

    Last is by (timestamp, partition, offset), so copies of a message change
    nothing. Columns: id, day and value.
    """
    record = parsed_record(value_text("value"), "assets")
    rows = messages.where(F.col("topic") == "assets").select(
        record["id"].alias("id"), lenient_double(record[field]).alias("value"), F.struct("timestamp", "partition", "offset").alias("at")
    )
    valid = rows.where(F.col("id").isNotNull() & is_finite("value") & (F.col("value") > 0))
    return valid.groupBy("id", F.to_date("at.timestamp").alias("day")).agg(F.max_by("value", "at").alias("value"))


def _blocks(first: Column, end: Column) -> Column:
    """Days from ``first`` to before ``end`` as few whole blocks (level, number).

    A block of level k holds 2**k days and starts at a multiple of that. At most two
    of each level are needed, those whose next larger block sticks out.
    """

    def of_level(level: Column) -> Column:
        size = F.call_function("shiftleft", F.lit(1).cast("bigint"), level)
        low, high = F.floor((first + size - 1) / size), F.floor(end / size)
        block = lambda number: F.struct(level.alias("level"), number.alias("number"))
        left = F.when((low < high) & (low % 2 != 0), block(low))
        right = F.when((low < high) & (high % 2 != 0), block(high - 1))
        return F.array_compact(F.array(left, right))

    levels = F.sequence(F.lit(0), F.floor(F.log2(end - first)).cast("int"))
    return F.flatten(F.transform(levels, of_level))


def market_dominance_daily(messages: DataFrame) -> DataFrame:
    """Per day, the total market cap of all assets and the share of the largest.

    An asset keeps its market cap until a later day brings another. Such a stretch
    of days is split into blocks of doubling length, which are added up first; a day
    then sums the few blocks that hold it. So assets are never listed day by day, and
    nothing is subtracted that could leave rounding errors.
    """
    caps = daily_values(messages, "marketCapUsd").withColumn("first", F.unix_date("day").cast("bigint"))
    begin, last = caps.agg(F.min("first"), F.max("first")).first()
    if begin is None:
        begin, last = 0, -1
    following = F.lead("first").over(Window.partitionBy("id").orderBy("first"))
    stretches = caps.withColumn("end", F.coalesce(following, F.lit(last + 1)))
    # The smallest (-cap, id) is the largest cap, ties to the smallest id.
    leader = F.min(F.struct((-F.col("value")).alias("minus"), "id"))
    blocks = (
        stretches.select("id", "value", F.explode(_blocks(F.col("first"), F.col("end"))).alias("block"))
        .groupBy("block.level", "block.number")
        .agg(F.count("*").alias("assets"), F.sum("value").alias("total"), leader.alias("leader"))
    )
    span = max(last - begin + 1, 0)
    level = F.explode(F.sequence(F.lit(0), F.lit(span.bit_length())))
    days = messages.sparkSession.range(begin, last + 1).select("id", level.alias("level"))
    days = days.select(F.col("id").alias("date"), "level", F.expr("shiftright(id, level)").alias("number"))
    summed = days.join(blocks, ["level", "number"]).groupBy("date").agg(
        F.sum("assets").alias("assets"), F.sum("total").alias("total_market_cap_usd"), F.min("leader").alias("leader")
    )
    return summed.select(
        F.date_from_unix_date(F.col("date").cast("int")).alias("day"),
        "assets",
        "total_market_cap_usd",
        F.col("leader.id").alias("leader_id"),
        (-100 * F.col("leader.minus") / F.col("total_market_cap_usd")).alias("leader_share_pct"),
    )


def asset_performance(messages: DataFrame) -> DataFrame:
    """Return, worst fall and volatility of each asset's daily closing prices.

    Messages are reduced to one price a day before an asset's days are put in order,
    so a task sorts no more rows for an asset than its history has days.
    """
    closes = daily_values(messages, "priceUsd")
    by_day = Window.partitionBy("id").orderBy("day")
    steps = closes.select(
        "id",
        "day",
        "value",
        F.log(F.col("value") / F.lag("value").over(by_day)).alias("change"),
        (1 - F.col("value") / F.max("value").over(by_day)).alias("fall"),
    )
    return steps.groupBy("id").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count("*").alias("days"),
        (100 * (F.max_by("value", "day") / F.min_by("value", "day") - 1)).alias("return_pct"),
        (100 * F.max("fall")).alias("max_drawdown_pct"),
        F.stddev_samp("change").alias("volatility"),
    )


def triangular_arbitrage(markets: DataFrame) -> DataFrame:
    """Assets that sell for more or less through a third currency than directly.

    Three currencies form a loop if each two of them are traded on the exchange.
    Loops are looked for from the currency with the fewest partners: of two traded
    currencies only the one with fewer keeps the pair, so that a currency traded
    against everything does not join all its markets with each other.
    """
    latest = latest_markets(markets).where(is_finite("priceQuote") & (F.col("priceQuote") > 0) & (F.col("baseId") != F.col("quoteId")))
    listed = latest.select("exchangeId", "priceQuote", F.col("baseId").alias("a"), F.col("quoteId").alias("b"))
    both = listed.unionByName(listed.select("exchangeId", "priceQuote", F.col("b").alias("a"), F.col("a").alias("b")))
    partners = both.groupBy("exchangeId", F.col("a").alias("currency")).agg(F.count_distinct("b").alias("n"))

    def ranked(side: str) -> DataFrame:
        return partners.select("exchangeId", F.col("currency").alias(side), F.struct("n", "currency").alias(f"_{side}"))

    rank = listed.join(ranked("a"), ["exchangeId", "a"]).join(ranked("b"), ["exchangeId", "b"])
    sold = F.col("_a") < F.col("_b")  # the currency with fewer partners is sold
    pairs = rank.groupBy("exchangeId", F.least("_a", "_b").alias("few"), F.greatest("_a", "_b").alias("many")).agg(
        F.max(F.when(sold, F.col("priceQuote"))).alias("sell"), F.max(F.when(~sold, F.col("priceQuote"))).alias("buy")
    )

    def named(first: str, second: str) -> DataFrame:
        """Pairs of two corners of a loop, x having the fewest partners and z the most."""
        prices = [F.col("sell").alias(first + second), F.col("buy").alias(second + first)]
        return pairs.select("exchangeId", F.col("few").alias(first), F.col("many").alias(second), *prices)

    loops = named("x", "y").join(named("x", "z"), ["exchangeId", "x"]).where("y < z").join(named("y", "z"), ["exchangeId", "y", "z"])

    def route(asset: str, via: str, target: str) -> Column:
        ids = [F.col(f"{c}.currency").alias(name) for c, name in ((asset, "asset"), (via, "via"), (target, "target"))]
        return F.struct(*ids, F.col(asset + target).alias("direct_price"), (F.col(asset + via) * F.col(via + target)).alias("route_price"))

    routes = F.array(*[route(*order) for order in ("xyz", "xzy", "yxz", "yzx", "zxy", "zyx")])
    found = loops.select("exchangeId", F.explode(routes).alias("r")).select("exchangeId", "r.*")
    complete = found.where(F.col("direct_price").isNotNull() & F.col("route_price").isNotNull())
    return complete.withColumn("gain_pct", 100 * (F.col("route_price") / F.col("direct_price") - 1))
