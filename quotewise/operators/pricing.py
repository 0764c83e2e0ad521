"""USD prices reached by following quote chains from known rates."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.functions.casts import is_finite
from quotewise.operators.snapshots import latest_markets
from quotewise.session import cut_lineage


def usd_price_via_quote_chain(markets: DataFrame, rates: DataFrame) -> DataFrame:
    """Price assets in USD round by round.

    Round 0 prices each rate id at the mean of its distinct finite positive
    rates.  Round k prices every still unpriced base asset with a latest
    snapshot quoted in a currency priced before round k, at the median of
    priceQuote times the quote's price.  Each round joins the market edges
    (one per market) with the newly priced frontier and cuts lineage, so
    the plan does not grow with the number of rounds.
    """
    edges = cut_lineage(
        latest_markets(markets)
        .where(is_finite("priceQuote") & (F.col("priceQuote") > 0))
        .select("baseId", "quoteId", "priceQuote")
    )
    priced = cut_lineage(
        rates.where(F.col("id").isNotNull() & is_finite("rateUsd") & (F.col("rateUsd") > 0))
        .select("id", "rateUsd")
        .distinct()
        .groupBy("id")
        .agg(F.avg("rateUsd").alias("usd_price"))
        .withColumn("hops", F.lit(0))
    )
    for hop in count(1):
        known = priced.select(F.col("id").alias("quoteId"), F.col("usd_price").alias("_qp"))
        cand = edges.join(known, "quoteId").join(
            priced.select(F.col("id").alias("baseId")), "baseId", "left_anti"
        )
        new = cut_lineage(
            cand.groupBy(F.col("baseId").alias("id"))
            .agg(F.median(F.col("priceQuote") * F.col("_qp")).alias("usd_price"))
            .withColumn("hops", F.lit(hop))
        )
        if new.isEmpty():
            break
        priced = cut_lineage(priced.unionByName(new))
    return priced.select("id", "usd_price", F.col("hops").cast("int"))
