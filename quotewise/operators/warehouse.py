"""Wide market table and star schema.

The wide row joins every staged market to every snapshot of its base
asset, its quote currency's rate and its exchange (exact ids, inner joins,
many-to-many).  Each wide column comes from exactly one input and every
join key is itself a wide column, so de-duplicating each projected input
and then joining yields exactly the distinct wide rows, without a final
DISTINCT over the (much larger) joined result.  The same argument builds
the dimensions with semi-joins and the fact from narrower projections, so
none of them materialises the full wide table.

Join strategy is left to Catalyst and adaptive execution: the rate and
exchange sides are de-duplicated aggregates whose measured size lets AQE
broadcast them; otherwise a sort-merge join runs, with skew splitting for
hot exchanges or quote currencies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.functions.casts import boolean_label, format_timestamp

#: Column order of the wide table.
WIDE_COLUMNS = [
    "asset_id",
    "asset_rank",
    "asset_symbol",
    "asset_name",
    "supply",
    "marketCapUsd",
    "volumeUsd24Hr",
    "priceUsd",
    "changePercent24Hr",
    "vwap24Hr",
    "explorer",
    "rates_id",
    "rates_symbol",
    "rates_currency_symbol",
    "rates_type",
    "rateUsd",
    "exchange_id",
    "exchange_name",
    "exchange_rank",
    "socket",
    "percentTotalVolume",
    "volumeUsd",
    "tradingPairs",
    "exchange_url",
    "quoteSymbol",
    "quoteId",
    "priceQuote",
    "percentExchangeVolume",
    "updated",
]

# Projections of each staging table onto its wide columns (source -> wide name).
ASSET_PART = [
    ("id", "asset_id"),
    ("rank", "asset_rank"),
    ("symbol", "asset_symbol"),
    ("name", "asset_name"),
    ("supply", "supply"),
    ("marketCapUsd", "marketCapUsd"),
    ("volumeUsd24Hr", "volumeUsd24Hr"),
    ("priceUsd", "priceUsd"),
    ("changePercent24Hr", "changePercent24Hr"),
    ("vwap24Hr", "vwap24Hr"),
    ("explorer", "explorer"),
]
RATE_PART = [
    ("id", "rates_id"),
    ("symbol", "rates_symbol"),
    ("currencySymbol", "rates_currency_symbol"),
    ("type", "rates_type"),
    ("rateUsd", "rateUsd"),
]
EXCHANGE_PART = [
    ("exchangeId", "exchange_id"),
    ("name", "exchange_name"),
    ("rank", "exchange_rank"),
    ("socket", "socket"),
    ("percentTotalVolume", "percentTotalVolume"),
    ("volumeUsd", "volumeUsd"),
    ("tradingPairs", "tradingPairs"),
    ("exchangeUrl", "exchange_url"),
]
MARKET_PART = [
    ("exchangeId", "exchangeId"),
    ("baseId", "baseId"),
    ("quoteSymbol", "quoteSymbol"),
    ("quoteId", "quoteId"),
    ("priceQuote", "priceQuote"),
    ("percentExchangeVolume", "percentExchangeVolume"),
    ("updated", "updated"),
]

#: Star schema: (output name, wide column) per table, in output order.
DIM_ASSETS = [
    ("id", "asset_id"),
    ("name", "asset_name"),
    ("rank", "asset_rank"),
    ("symbol", "asset_symbol"),
    ("explorer", "explorer"),
]
DIM_RATES = [
    ("id", "rates_id"),
    ("symbol", "rates_symbol"),
    ("currency_Symbol", "rates_currency_symbol"),
    ("type", "rates_type"),
]
DIM_EXCHANGES = [
    ("exchange_id", "exchange_id"),
    ("name", "exchange_name"),
    ("rank", "exchange_rank"),
    ("socket", "socket"),
    ("exchange_url", "exchange_url"),
]
FACT_MARKETS = [
    ("exchange_id", "exchange_id"),
    ("base_id", "asset_id"),
    ("quote_id", "quoteId"),
    ("supply", "supply"),
    ("market_cap_usd", "marketCapUsd"),
    ("price_quote", "priceQuote"),
    ("price_usd", "priceUsd"),
    ("rates_usd", "rateUsd"),
    ("volume_usd", "volumeUsd24Hr"),
    ("change_percent", "changePercent24Hr"),
    ("vwap", "vwap24Hr"),
    ("percent_exchange_volume", "percentExchangeVolume"),
    ("percent_total_volume", "percentTotalVolume"),
    ("trading_pairs", "tradingPairs"),
    ("updated", "updated"),
]


def _project(df: DataFrame, part: list[tuple[str, str]], only: set[str] | None = None) -> DataFrame:
    cols = [F.col(src).alias(dst) for src, dst in part if only is None or dst in only]
    return df.select(*cols)


def wide_inputs(
    assets: DataFrame,
    rates: DataFrame,
    exchanges: DataFrame,
    markets: DataFrame,
    *,
    updated_as_text: bool = False,
    columns: set[str] | None = None,
    many_snapshots: bool = False,
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Filtered, projected and de-duplicated join inputs.

    ``columns`` limits the wide columns carried (join keys are always kept),
    which lets narrower outputs such as the fact shuffle less.
    ``many_snapshots`` says that each market row will match very many others.
    """
    keep = None if columns is None else set(columns) | {
        "asset_id",
        "rates_id",
        "exchange_id",
        "exchangeId",
        "baseId",
        "quoteId",
    }
    a = _project(assets.where(F.col("id").isNotNull()), ASSET_PART, keep).distinct()
    r = _project(rates.where(F.col("id").isNotNull()), RATE_PART, keep).distinct()
    e_src = exchanges.where(F.col("exchangeId").isNotNull() & F.col("updated").isNotNull())
    e_src = e_src.withColumn("socket", boolean_label("socket"))
    e = _project(e_src, EXCHANGE_PART, keep).distinct()
    m_src = markets.where(
        F.col("exchangeId").isNotNull() & F.col("baseId").isNotNull() & F.col("quoteId").isNotNull()
    )
    if updated_as_text:
        m_src = m_src.withColumn("updated", format_timestamp("updated"))
    m = _project(m_src, MARKET_PART, keep)
    if many_snapshots:
        m = _spread(m, ["exchangeId", "baseId", "quoteId", "updated"])
    return a, r, e, m.distinct()


def _spread(rows: DataFrame, by: list[str]) -> DataFrame:
    """Deal rows over all shuffle partitions, however small they are.

    Where market rows multiply a thousandfold in the joins, their own size says
    nothing about the work that follows; adaptive execution would put a few
    megabytes of them, and with them all joined rows, into one task.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(parts, *[c for c in by if c in rows.columns])


def wide(
    assets: DataFrame,
    rates: DataFrame,
    exchanges: DataFrame,
    markets: DataFrame,
    *,
    updated_as_text: bool = False,
    limit: int | None = None,
    columns: list[str] | None = None,
    many_snapshots: bool = False,
) -> DataFrame:
    """The distinct wide rows (29 columns, or ``columns`` of them).

    ``updated_as_text`` renders the market time as 'YYYY-MM-DD HH:MM:SS'.
    ``limit`` applies an unordered row cap after de-duplication; it is off
    by default because a mid-plan limit funnels rows through one task.
    """
    cols = list(columns) if columns else list(WIDE_COLUMNS)
    a, r, e, m = wide_inputs(
        assets, rates, exchanges, markets, updated_as_text=updated_as_text, columns=set(cols),
        many_snapshots=many_snapshots,
    )
    joined = (
        m.join(e, m["exchangeId"] == e["exchange_id"], "inner")
        .join(r, m["quoteId"] == r["rates_id"], "inner")
        .join(a, m["baseId"] == a["asset_id"], "inner")
    )
    out = joined.select(*cols)
    if limit is not None:
        out = out.limit(limit)
    return out


def joinable_markets(
    assets: DataFrame, rates: DataFrame, exchanges: DataFrame, markets: DataFrame
) -> DataFrame:
    """Distinct (exchangeId, baseId, quoteId) of markets that reach a wide row."""
    ids = markets.select("exchangeId", "baseId", "quoteId").where(
        F.col("exchangeId").isNotNull() & F.col("baseId").isNotNull() & F.col("quoteId").isNotNull()
    ).distinct()
    a_ids = assets.select(F.col("id").alias("_a")).where(F.col("_a").isNotNull()).distinct()
    r_ids = rates.select(F.col("id").alias("_r")).where(F.col("_r").isNotNull()).distinct()
    e_ids = (
        exchanges.where(F.col("updated").isNotNull())
        .select(F.col("exchangeId").alias("_e"))
        .where(F.col("_e").isNotNull())
        .distinct()
    )
    return (
        ids.join(e_ids, ids["exchangeId"] == e_ids["_e"], "left_semi")
        .join(r_ids, ids["quoteId"] == r_ids["_r"], "left_semi")
        .join(a_ids, ids["baseId"] == a_ids["_a"], "left_semi")
    )


def dim_assets(assets, rates, exchanges, markets) -> DataFrame:
    """Distinct asset attributes of assets that reach a wide row."""
    a, _, _, _ = wide_inputs(assets, rates, exchanges, markets, columns={c for _, c in DIM_ASSETS})
    used = joinable_markets(assets, rates, exchanges, markets).select("baseId").distinct()
    return a.join(used, a["asset_id"] == used["baseId"], "left_semi").select(
        *[F.col(w).alias(n) for n, w in DIM_ASSETS]
    )


def dim_rates(assets, rates, exchanges, markets) -> DataFrame:
    """Distinct currency attributes of rates that reach a wide row."""
    _, r, _, _ = wide_inputs(assets, rates, exchanges, markets, columns={c for _, c in DIM_RATES})
    used = joinable_markets(assets, rates, exchanges, markets).select("quoteId").distinct()
    return r.join(used, r["rates_id"] == used["quoteId"], "left_semi").select(
        *[F.col(w).alias(n) for n, w in DIM_RATES]
    )


def dim_exchanges(assets, rates, exchanges, markets) -> DataFrame:
    """Distinct exchange attributes of exchanges that reach a wide row."""
    _, _, e, _ = wide_inputs(
        assets, rates, exchanges, markets, columns={c for _, c in DIM_EXCHANGES}
    )
    used = joinable_markets(assets, rates, exchanges, markets).select("exchangeId").distinct()
    return e.join(used, e["exchange_id"] == used["exchangeId"], "left_semi").select(
        *[F.col(w).alias(n) for n, w in DIM_EXCHANGES]
    )


def fact_markets(assets, rates, exchanges, markets, many_snapshots: bool = False) -> DataFrame:
    """Distinct market facts: 15 measures of the wide rows, updated as text.

    Joins only the columns the fact needs, each input de-duplicated first.
    Every input column the fact keeps is recoverable from the fact row, so
    the joined rows are already distinct and need no final DISTINCT.
    """
    cols = [w for _, w in FACT_MARKETS]
    rows = wide(assets, rates, exchanges, markets, updated_as_text=True, columns=cols, many_snapshots=many_snapshots)
    return rows.select(*[F.col(w).alias(n) for n, w in FACT_MARKETS])


def star_from_wide(wide_rows: DataFrame) -> dict[str, DataFrame]:
    """The three dimensions and the fact, each a DISTINCT over a wide table.

    The fact is nearly as long as the wide table. Its rows are dealt out by market
    and time, so that those of one snapshot, alike in most columns, stay neighbours
    and compress well on the way and in the table.
    """
    def project(spec, together=()):
        rows = wide_rows.select(*[F.col(w).alias(n) for n, w in spec])
        return (rows.repartition(*together) if together else rows).distinct()

    return {
        "dim_assets": project(DIM_ASSETS),
        "dim_rates": project(DIM_RATES),
        "dim_exchanges": project(DIM_EXCHANGES),
        "fact_markets": project(FACT_MARKETS, ("exchange_id", "base_id", "quote_id", "updated")),
    }
