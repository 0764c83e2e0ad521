"""How staging rows flow into the wide table, and plausibility checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.functions.casts import is_finite
from quotewise.operators import warehouse
from quotewise.operators.snapshots import MARKET_KEY


def unmatched_markets(assets, rates, exchanges, markets) -> DataFrame:
    """Markets that lose rows in the wide join, with the lookups they miss.

    Each lookup is a left join against a de-duplicated id list (small,
    broadcastable by AQE); no wide rows are built.
    """
    per_market = markets.groupBy(*MARKET_KEY).agg(F.count("*").alias("rows"))
    a_ids = assets.where(F.col("id").isNotNull()).select(F.col("id").alias("_a"), F.lit(True).alias("_ha")).distinct()
    r_ids = rates.where(F.col("id").isNotNull()).select(F.col("id").alias("_r"), F.lit(True).alias("_hr")).distinct()
    e_ids = (
        exchanges.where(F.col("exchangeId").isNotNull() & F.col("updated").isNotNull())
        .select(F.col("exchangeId").alias("_e"), F.lit(True).alias("_he"))
        .distinct()
    )
    j = (
        per_market.join(a_ids, per_market["baseId"] == a_ids["_a"], "left")
        .join(r_ids, per_market["quoteId"] == r_ids["_r"], "left")
        .join(e_ids, per_market["exchangeId"] == e_ids["_e"], "left")
    )
    out = j.select(
        *MARKET_KEY,
        F.col("_ha").isNull().alias("missing_base"),
        F.col("_hr").isNull().alias("missing_quote"),
        F.col("_he").isNull().alias("missing_exchange"),
        "rows",
    )
    return out.where(F.col("missing_base") | F.col("missing_quote") | F.col("missing_exchange"))


def untraded_entities(assets, rates, exchanges, markets) -> DataFrame:
    """Assets, rates and exchanges that no staged market refers to (anti-joins)."""
    def unused(ids: DataFrame, col: str, used_col: str, kind: str) -> DataFrame:
        mine = ids.select(F.col(col).alias("id")).where(F.col("id").isNotNull()).distinct()
        used = markets.select(F.col(used_col).alias("id")).where(F.col("id").isNotNull()).distinct()
        return mine.join(used, "id", "left_anti").select(F.lit(kind).alias("kind"), "id")

    return (
        unused(assets, "id", "baseId", "asset")
        .unionByName(unused(rates, "id", "quoteId", "rate"))
        .unionByName(unused(exchanges, "exchangeId", "exchangeId", "exchange"))
    )


def dimension_key_repeats(assets, rates, exchanges, markets) -> DataFrame:
    """Ids with more than one attribute tuple in a dimension."""
    dims = {
        "assets": (warehouse.dim_assets(assets, rates, exchanges, markets), "id"),
        "rates": (warehouse.dim_rates(assets, rates, exchanges, markets), "id"),
        "exchanges": (warehouse.dim_exchanges(assets, rates, exchanges, markets), "exchange_id"),
    }
    out = None
    for name, (dim, key) in dims.items():
        part = (
            dim.where(F.col(key).isNotNull())
            .groupBy(F.col(key).alias("id"))
            .agg(F.count("*").alias("versions"))
            .where(F.col("versions") > 1)
            .select(F.lit(name).alias("dimension"), "id", "versions")
        )
        out = part if out is None else out.unionByName(part)
    return out


def join_growth_report(assets, rates, exchanges, markets) -> DataFrame:
    """Per market in the wide table: distinct staged rows, wide rows, growth.

    Wide rows per market are counted as a product of per-key counts of the
    de-duplicated join inputs, so the wide table itself is never built.
    """
    a, r, e, m = warehouse.wide_inputs(assets, rates, exchanges, markets)
    a_n = a.groupBy("asset_id").agg(F.count("*").alias("_na"))
    r_n = r.groupBy("rates_id").agg(F.count("*").alias("_nr"))
    e_n = e.groupBy("exchange_id").agg(F.count("*").alias("_ne"))
    m_n = m.groupBy(*MARKET_KEY).agg(F.count("*").alias("_nm"))
    staged = (
        markets.where(F.col("exchangeId").isNotNull() & F.col("baseId").isNotNull() & F.col("quoteId").isNotNull())
        .distinct()
        .groupBy(*MARKET_KEY)
        .agg(F.count("*").alias("staged_rows"))
    )
    joined = (
        m_n.join(e_n, m_n["exchangeId"] == e_n["exchange_id"])
        .join(r_n, m_n["quoteId"] == r_n["rates_id"])
        .join(a_n, m_n["baseId"] == a_n["asset_id"])
        .join(staged, MARKET_KEY)
    )
    wide_rows = F.col("_nm") * F.col("_ne") * F.col("_nr") * F.col("_na")
    return joined.select(
        F.col("exchangeId").alias("exchange_id"),
        F.col("baseId").alias("asset_id"),
        "quoteId",
        "staged_rows",
        wide_rows.cast("bigint").alias("wide_rows"),
        (wide_rows / F.col("staged_rows")).cast("double").alias("growth"),
    )


def market_cap_check(assets: DataFrame, tolerance: float = 0.01) -> DataFrame:
    rows = assets.select("id", "supply", "priceUsd", "marketCapUsd").where(
        F.col("id").isNotNull() & is_finite("supply") & is_finite("priceUsd") & is_finite("marketCapUsd")
    ).distinct()
    expected = F.col("supply") * F.col("priceUsd")
    return rows.where(F.abs(F.col("marketCapUsd") - expected) > tolerance * F.abs(expected)).select(
        "id", "supply", "priceUsd", "marketCapUsd",
        F.when(expected != 0, F.col("marketCapUsd") / expected).alias("ratio"),
    )


def supply_over_max_check(assets: DataFrame) -> DataFrame:
    rows = assets.select("id", "supply", "maxSupply").where(
        is_finite("supply") & is_finite("maxSupply")
    ).distinct()
    return rows.where(F.col("supply") > F.col("maxSupply")).withColumn(
        "excess", F.col("supply") - F.col("maxSupply")
    )
