"""Market analytics jobs over the staging tables and the message history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotewise.operators import analytics, pricing, snapshots, timeseries
from quotewise.plans import duckdb_fragments as _D
from quotewise.session import use_utc
from quotewise.sources.tables import read_messages, read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name)


def exchange_market_summary(spark, data_dir):
    return analytics.exchange_market_summary(_t(spark, data_dir, "markets"))


def top_assets_by_market_cap(spark, data_dir, n: int = 10):
    return analytics.top_assets_by_market_cap(_t(spark, data_dir, "assets"), n)


def asset_rank_recompute(spark, data_dir):
    return analytics.asset_rank_recompute(_t(spark, data_dir, "assets"))


def exchange_volume_check(spark, data_dir):
    return analytics.exchange_volume_check(_t(spark, data_dir, "exchanges"))


def market_volume_share(spark, data_dir):
    return analytics.market_volume_share(_t(spark, data_dir, "markets"))


def top_markets_per_exchange(spark, data_dir, n: int = 5):
    return analytics.top_markets_per_exchange(_t(spark, data_dir, "markets"), n)


def quote_currency_share(spark, data_dir):
    return analytics.quote_currency_share(_t(spark, data_dir, "markets"))


def asset_price_spread(spark, data_dir):
    return analytics.asset_price_spread(_t(spark, data_dir, "markets"))


def cross_exchange_arbitrage(spark, data_dir):
    return analytics.cross_exchange_arbitrage(_t(spark, data_dir, "markets"))


def volume_rollup_exchange_quote(spark, data_dir):
    return analytics.volume_rollup_exchange_quote(_t(spark, data_dir, "markets"))


def daily_active_markets(spark, data_dir):
    return analytics.daily_active_markets(_t(spark, data_dir, "markets"))


def volume_weighted_asset_price(spark, data_dir):
    return analytics.volume_weighted_asset_price(_t(spark, data_dir, "markets"))


def latest_market_state(spark, data_dir):
    return snapshots.latest_markets(_t(spark, data_dir, "markets"))


def stale_markets(spark, data_dir, days: float = 7.0):
    return analytics.stale_markets(_t(spark, data_dir, "markets"), days)


def market_price_ohlc_hourly(spark, data_dir):
    return analytics.market_price_ohlc_hourly(_t(spark, data_dir, "markets"))


def market_update_sessions(spark, data_dir, gap_hours: float = 12.0):
    return analytics.market_update_sessions(_t(spark, data_dir, "markets"), gap_hours)


def approx_distinct_markets(spark, data_dir):
    return analytics.approx_distinct_markets(_t(spark, data_dir, "markets"))


def approx_price_quantiles(spark, data_dir):
    return analytics.approx_price_quantiles(_t(spark, data_dir, "markets"))


def market_usd_price_check(spark, data_dir, tolerance: float = 0.01):
    """Latest market snapshots whose USD price disagrees with quote price
    times the quote currency's rate by more than ``tolerance``."""
    return analytics.market_usd_price_check(
        _t(spark, data_dir, "markets"), _t(spark, data_dir, "rates"), tolerance
    )


def usd_price_via_quote_chain(spark, data_dir):
    return pricing.usd_price_via_quote_chain(_t(spark, data_dir, "markets"), _t(spark, data_dir, "rates"))


def asset_history_scd(spark, data_dir):
    use_utc(spark)
    return timeseries.asset_history_scd(read_messages(spark, data_dir))


def asof_market_asset_join(spark, data_dir):
    use_utc(spark)
    return timeseries.asof_market_asset_join(read_messages(spark, data_dir))


def price_change_recompute(spark, data_dir):
    use_utc(spark)
    return timeseries.price_change_recompute(read_messages(spark, data_dir))


def market_state_upsert(spark, data_dir, batches: int = 3):
    """Merge the markets table into a keyed state table in ``batches``
    batches, writing the state after each merge; returns the final state."""
    from pyspark.sql import functions as F

    from quotewise.session import work_dir

    markets = _t(spark, data_dir, "markets")
    base = work_dir(spark, "market_state")
    split = markets.withColumn("_b", F.pmod(F.xxhash64(*markets.columns), F.lit(batches)))
    state = None
    for i in range(batches):
        batch = split.where(F.col("_b") == i).drop("_b")
        merged = snapshots.merge_latest(state, batch)
        path = f"{base}/v{i:05d}"
        merged.write.parquet(path)
        state = spark.read.parquet(path)
    return state


# Reference SQL (DuckDB; tables registered as views by name) stating what the
# jobs above return; tests compare the jobs with it.

_KEYS_NOT_NULL = "exchangeId IS NOT NULL AND baseId IS NOT NULL AND quoteId IS NOT NULL"

LATEST_MARKET_STATE_SQL = f"""
SELECT exchangeId, rank, baseSymbol, baseId, quoteSymbol, quoteId, priceQuote, priceUsd,
       volumeUsd24Hr, percentExchangeVolume, tradesCount24Hr, timezone('UTC', updated) AS updated
FROM (SELECT *, row_number() OVER (
        PARTITION BY exchangeId, baseId, quoteId
        ORDER BY updated DESC, volumeUsd24Hr DESC NULLS LAST, priceUsd DESC NULLS LAST,
                 priceQuote DESC NULLS LAST, percentExchangeVolume DESC NULLS LAST,
                 tradesCount24Hr DESC NULLS LAST, rank DESC NULLS LAST,
                 baseSymbol DESC NULLS LAST, quoteSymbol DESC NULLS LAST) AS rn
      FROM markets WHERE {_KEYS_NOT_NULL} AND updated IS NOT NULL) x
WHERE rn = 1
"""

LATEST = f"({LATEST_MARKET_STATE_SQL})"
_FIN = "isfinite(volumeUsd24Hr)"

EXCHANGE_MARKET_SUMMARY_SQL = """
SELECT exchangeId, CAST(count(*) AS BIGINT) AS snapshots,
       CAST(count(DISTINCT CASE WHEN baseId IS NOT NULL AND quoteId IS NOT NULL THEN (baseId, quoteId) END) AS BIGINT) AS markets,
       CAST(count(DISTINCT baseId) AS BIGINT) AS base_assets, CAST(count(DISTINCT quoteId) AS BIGINT) AS quotes,
       timezone('UTC', min(updated)) AS first_update, timezone('UTC', max(updated)) AS last_update
FROM markets WHERE exchangeId IS NOT NULL GROUP BY exchangeId
"""

_CAPS = """(SELECT id, max(marketCapUsd) AS market_cap_usd FROM assets
            WHERE id IS NOT NULL AND isfinite(marketCapUsd) GROUP BY id)"""

TOP_ASSETS_BY_MARKET_CAP_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY market_cap_usd DESC, id) AS INTEGER) AS position, id, market_cap_usd
FROM {_CAPS} c ORDER BY market_cap_usd DESC, id LIMIT 10
"""

ASSET_RANK_RECOMPUTE_SQL = f"""
SELECT c.id, c.market_cap_usd, CAST(rank() OVER (ORDER BY c.market_cap_usd DESC) AS INTEGER) AS computed_rank,
       CAST((SELECT min(rank) FROM assets a WHERE a.id = c.id) AS INTEGER) AS reported_rank
FROM {_CAPS} c
"""

TOP_MARKETS_PER_EXCHANGE_SQL = f"""
SELECT exchangeId, position, baseId, quoteId, volumeUsd24Hr FROM (
  SELECT exchangeId, CAST(row_number() OVER (PARTITION BY exchangeId ORDER BY volumeUsd24Hr DESC, baseId, quoteId) AS INTEGER) AS position,
         baseId, quoteId, volumeUsd24Hr
  FROM {LATEST} l WHERE {_FIN}) x
WHERE position <= 5
"""

QUOTE_CURRENCY_SHARE_SQL = f"""
WITH q AS (SELECT quoteId, CAST(count(*) AS BIGINT) AS markets,
                  coalesce(sum(volumeUsd24Hr) FILTER (WHERE {_FIN}), 0.0) AS volume_usd
           FROM {LATEST} l GROUP BY quoteId)
SELECT quoteId, markets, volume_usd,
       CASE WHEN (SELECT sum(volume_usd) FROM q) <> 0 THEN 100 * volume_usd / (SELECT sum(volume_usd) FROM q) END AS share
FROM q
"""

ASSET_PRICE_SPREAD_SQL = f"""
SELECT baseId, CAST(count(*) AS BIGINT) AS markets, min(priceUsd) AS min_price, max(priceUsd) AS max_price,
       avg(priceUsd) AS avg_price, 100 * (max(priceUsd) - min(priceUsd)) / min(priceUsd) AS spread_pct
FROM {LATEST} l WHERE isfinite(priceUsd) AND priceUsd > 0
GROUP BY baseId HAVING count(*) >= 2
"""

CROSS_EXCHANGE_ARBITRAGE_SQL = f"""
SELECT baseId, quoteId,
       arg_min(exchangeId, (priceQuote, exchangeId)) AS buy_exchange, min(priceQuote) AS buy_price,
       arg_min(exchangeId, (-priceQuote, exchangeId)) AS sell_exchange, max(priceQuote) AS sell_price,
       100 * (max(priceQuote) - min(priceQuote)) / min(priceQuote) AS gap_pct
FROM {LATEST} l WHERE isfinite(priceQuote) AND priceQuote > 0
GROUP BY baseId, quoteId HAVING count(*) >= 2
"""

VOLUME_ROLLUP_EXCHANGE_QUOTE_SQL = f"""
SELECT CASE grouping(exchangeId, quoteId) WHEN 0 THEN 'pair' WHEN 1 THEN 'exchange' ELSE 'all' END AS level,
       exchangeId, quoteId, CAST(count(*) AS BIGINT) AS markets,
       coalesce(sum(volumeUsd24Hr) FILTER (WHERE {_FIN}), 0.0) AS volume_usd
FROM {LATEST} l GROUP BY ROLLUP (exchangeId, quoteId)
"""

DAILY_ACTIVE_MARKETS_SQL = f"""
SELECT CAST(timezone('UTC', updated) AS DATE) AS day, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT CASE WHEN {_KEYS_NOT_NULL} THEN (exchangeId, baseId, quoteId) END) AS BIGINT) AS markets,
       CAST(count(DISTINCT exchangeId) AS BIGINT) AS exchanges
FROM markets WHERE updated IS NOT NULL GROUP BY 1
"""

VOLUME_WEIGHTED_ASSET_PRICE_SQL = f"""
SELECT baseId, CAST(count(*) AS BIGINT) AS markets, sum(volumeUsd24Hr) AS volume_usd,
       sum(priceUsd * volumeUsd24Hr) / sum(volumeUsd24Hr) AS vw_price_usd
FROM {LATEST} l WHERE isfinite(priceUsd) AND {_FIN} AND volumeUsd24Hr > 0 GROUP BY baseId
"""

STALE_MARKETS_SQL = f"""
WITH last AS (SELECT exchangeId, baseId, quoteId, max(updated) AS last_updated FROM markets
              WHERE {_KEYS_NOT_NULL} AND updated IS NOT NULL GROUP BY ALL),
     t AS (SELECT max(updated) AS t FROM markets)
SELECT exchangeId, baseId, quoteId, timezone('UTC', last_updated) AS last_updated,
       (epoch_us(t.t) - epoch_us(last_updated)) / 3600000000.0 AS hours_behind
FROM last, t WHERE last_updated < t.t - INTERVAL 7 DAY
"""

MARKET_PRICE_OHLC_HOURLY_SQL = f"""
SELECT exchangeId, baseId, quoteId, date_trunc('hour', timezone('UTC', updated)) AS hour,
       arg_min(priceUsd, (updated, priceUsd)) AS open, max(priceUsd) AS high, min(priceUsd) AS low,
       arg_max(priceUsd, (updated, priceUsd)) AS close, CAST(count(*) AS BIGINT) AS snapshots
FROM (SELECT DISTINCT * FROM markets
      WHERE {_KEYS_NOT_NULL} AND updated IS NOT NULL AND isfinite(priceUsd)) x
GROUP BY ALL
"""

MARKET_UPDATE_SESSIONS_SQL = f"""
WITH t AS (SELECT DISTINCT exchangeId, baseId, quoteId, timezone('UTC', updated) AS u FROM markets
           WHERE {_KEYS_NOT_NULL} AND updated IS NOT NULL),
     g AS (SELECT *, CASE WHEN lag(u) OVER w IS NULL OR u - lag(u) OVER w > INTERVAL 12 HOUR THEN 1 ELSE 0 END AS s
           FROM t WINDOW w AS (PARTITION BY exchangeId, baseId, quoteId ORDER BY u)),
     n AS (SELECT *, sum(s) OVER (PARTITION BY exchangeId, baseId, quoteId ORDER BY u) AS sid FROM g)
SELECT exchangeId, baseId, quoteId, min(u) AS session_start, max(u) AS session_end,
       CAST(count(*) AS BIGINT) AS updates
FROM n GROUP BY exchangeId, baseId, quoteId, sid
"""

MARKET_VOLUME_SHARE_SQL = f"""
WITH l AS {LATEST},
     s AS (SELECT exchangeId, sum(volumeUsd24Hr) FILTER (WHERE {_FIN}) AS s FROM l GROUP BY exchangeId)
SELECT l.exchangeId, baseId, quoteId, volumeUsd24Hr, percentExchangeVolume AS reported,
       CASE WHEN {_FIN} AND s.s <> 0 THEN 100 * volumeUsd24Hr / s.s END AS computed
FROM l JOIN s USING (exchangeId)
"""

EXCHANGE_VOLUME_CHECK_SQL = """
WITH l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY exchangeId
          ORDER BY updated DESC, volumeUsd DESC NULLS LAST, percentTotalVolume DESC NULLS LAST,
                   rank DESC NULLS LAST, tradingPairs DESC NULLS LAST) AS rn
        FROM exchanges WHERE exchangeId IS NOT NULL AND updated IS NOT NULL) x WHERE rn = 1),
     v AS (SELECT *, CASE WHEN isfinite(volumeUsd) THEN volumeUsd END AS fin FROM l)
SELECT exchangeId, timezone('UTC', updated) AS updated, volumeUsd, percentTotalVolume AS reported_share,
       CASE WHEN fin IS NOT NULL THEN 100 * fin / (SELECT sum(fin) FROM v) END AS computed_share,
       rank AS reported_rank,
       CASE WHEN fin IS NOT NULL THEN CAST(1 + (SELECT count(*) FROM v v2 WHERE v2.fin > v.fin) AS INTEGER) END AS computed_rank
FROM v
"""


APPROX_DISTINCT_MARKETS_EXACT_SQL = """
SELECT exchangeId, CAST(count(DISTINCT CASE WHEN baseId IS NOT NULL AND quoteId IS NOT NULL THEN (baseId, quoteId) END) AS DOUBLE) AS markets_estimate
FROM markets WHERE exchangeId IS NOT NULL GROUP BY exchangeId
"""

_ASSET_MSGS = """
(SELECT DISTINCT topic, "partition", "offset", timezone('UTC', "timestamp") AS ts,
        CASE WHEN value IS NOT NULL THEN TRY(decode(value)) END AS v
 FROM feed_messages WHERE topic = 'assets')
"""


_f = _D.field
_dbl = _D.to_double
_int = _D.to_int


ASSET_HISTORY_SCD_SQL = f"""
WITH a AS (SELECT {_f('id')} AS id, {_f('symbol')} AS symbol, {_f('name')} AS name, {_int(_f('rank'))} AS rank,
                  ts, "partition", "offset" FROM {_ASSET_MSGS} m),
     c AS (SELECT *, CASE WHEN lag(struct_pack(s := symbol, n := name, r := rank)) OVER w IS NOT DISTINCT FROM
                               struct_pack(s := symbol, n := name, r := rank)
                           AND row_number() OVER w > 1 THEN 0 ELSE 1 END AS chg
           FROM a WHERE id IS NOT NULL WINDOW w AS (PARTITION BY id ORDER BY ts, "partition", "offset"))
SELECT id, CAST(row_number() OVER v AS INTEGER) AS version, symbol, name, rank, ts AS valid_from,
       lead(ts) OVER v AS valid_to
FROM c WHERE chg = 1 WINDOW v AS (PARTITION BY id ORDER BY ts, "partition", "offset")
"""

PRICE_CHANGE_RECOMPUTE_SQL = f"""
WITH a AS (SELECT "partition", "offset", {_f('id')} AS id, ts, {_dbl(_f('priceUsd'))} AS price_usd,
                  {_dbl(_f('changePercent24Hr'))} AS reported_change FROM {_ASSET_MSGS} m),
     v AS (SELECT * FROM a WHERE id IS NOT NULL AND isfinite(price_usd) AND price_usd > 0),
     p AS (SELECT x."partition", x."offset", x.id, x.ts, x.price_usd, x.reported_change,
                  (SELECT y.price_usd FROM v y WHERE y.id = x.id AND y.ts <= x.ts - INTERVAL 24 HOUR
                   ORDER BY y.ts DESC, y."partition" DESC, y."offset" DESC LIMIT 1) AS price_24h_ago
           FROM v x)
SELECT "partition", "offset", id, ts AS "timestamp", price_usd, price_24h_ago,
       100 * (price_usd / price_24h_ago - 1) AS computed_change, reported_change
FROM p
"""


MARKET_USD_PRICE_CHECK_SQL = f"""
WITH r AS (SELECT id, avg(rateUsd) AS quote_rate_usd
           FROM (SELECT DISTINCT id, rateUsd FROM rates WHERE id IS NOT NULL AND isfinite(rateUsd) AND rateUsd > 0) d
           GROUP BY id)
SELECT l.exchangeId, l.baseId, l.quoteId, l.priceQuote, l.priceUsd, r.quote_rate_usd,
       l.priceQuote * r.quote_rate_usd AS expected_usd,
       100 * (l.priceUsd / (l.priceQuote * r.quote_rate_usd) - 1) AS deviation_pct
FROM {LATEST} l JOIN r ON r.id = l.quoteId
WHERE isfinite(l.priceQuote) AND l.priceQuote > 0 AND isfinite(l.priceUsd)
  AND abs(l.priceUsd - l.priceQuote * r.quote_rate_usd) > 0.01 * (l.priceQuote * r.quote_rate_usd)
"""
