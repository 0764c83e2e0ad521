"""Data-quality jobs over stored topic messages and staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.feeds import DEFAULT_YEAR, FEEDS
from quotewise.operators import ingest, lineage, quality
from quotewise.plans import duckdb_fragments as _D
from quotewise.session import use_utc, work_dir
from quotewise.sources.tables import read_messages, read_staging, read_table


def _parsed(spark: SparkSession, data_dir: str, topics=None) -> DataFrame:
    use_utc(spark)
    return quality.parsed_messages(read_messages(spark, data_dir), topics)


def malformed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose value yields no known field of their topic's record."""
    return quality.malformed_messages(_parsed(spark, data_dir))


def quarantine_bad_messages(spark: SparkSession, data_dir: str, year: int | None = DEFAULT_YEAR) -> DataFrame:
    """Ingest all topics, diverting bad messages with a reason to a reject
    table; returns the reject table."""
    parsed = _parsed(spark, data_dir).withColumn("reason", quality.reject_reason())
    base = work_dir(spark, "quarantine")
    parsed.write.partitionBy("reason").parquet(f"{base}/classified")
    classified = spark.read.schema(parsed.schema).parquet(f"{base}/classified")
    accepted = classified.where(F.col("reason").isNull())
    for name, feed in FEEDS.items():
        rows = accepted.where(F.col("topic") == name).select(
            *[F.col(f"f_{f}").alias(f) for f in feed.field_names]
        )
        staged = ingest.typed(rows, feed)
        if feed.time_field:
            staged = ingest.in_year(staged, year, feed.time_field)
        staged.write.parquet(f"{base}/staging/{name}")
    rejects = classified.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason")
    rejects.write.parquet(f"{base}/rejects")
    return spark.read.schema(rejects.schema).parquet(f"{base}/rejects")


def cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and typed field: non-null texts and failed casts."""
    return quality.cast_failures(_parsed(spark, data_dir))


def year_filter_drops(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """What the year filter keeps and drops, per topic and outcome."""
    return quality.year_filter_drops(_parsed(spark, data_dir, ["exchanges", "markets"]), year)


def epoch_unit_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose ``updated`` looks like epoch seconds, not milliseconds."""
    return quality.epoch_unit_anomalies(_parsed(spark, data_dir, ["exchanges", "markets"]))


def duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition per topic: stored copies, repeated values, distinct values."""
    use_utc(spark)
    return quality.duplicate_messages(read_messages(spark, data_dir))


def messages_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct messages per topic and UTC hour."""
    use_utc(spark)
    return quality.messages_per_hour(read_messages(spark, data_dir))


def message_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far record times lag message times, per topic."""
    return quality.message_lag(_parsed(spark, data_dir, ["exchanges", "markets"]))


def _staging(spark: SparkSession, data_dir: str):
    use_utc(spark)
    t = read_staging(spark, data_dir)
    return t["assets"], t["rates"], t["exchanges"], t["markets"]


def unmatched_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged markets that miss a lookup of the wide join."""
    return lineage.unmatched_markets(*_staging(spark, data_dir))


def untraded_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assets, rates and exchanges no staged market refers to."""
    return lineage.untraded_entities(*_staging(spark, data_dir))


def dimension_key_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension ids with several attribute versions."""
    return lineage.dimension_key_repeats(*_staging(spark, data_dir))


def join_growth_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many wide rows each market's staged rows multiply into."""
    return lineage.join_growth_report(*_staging(spark, data_dir))


def market_cap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asset snapshots whose market cap is off supply x price by over 1%."""
    use_utc(spark)
    return lineage.market_cap_check(read_table(spark, data_dir, "assets"))


def supply_over_max_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asset snapshots whose supply exceeds the maximum supply."""
    use_utc(spark)
    return lineage.supply_over_max_check(read_table(spark, data_dir, "assets"))


# Reference SQL (DuckDB; tables registered as views by name) stating what the
# jobs above return; tests compare the jobs with it.

_TYPED_PAIRS = [(name, f, t) for name, feed in FEEDS.items() for f, t in feed.typed_fields]


def _is_malformed_sql() -> str:
    cases = " ".join(
        f"WHEN topic = '{name}' THEN " + " AND ".join(f"{_D.field(f)} IS NULL" for f in feed.field_names)
        for name, feed in FEEDS.items()
    )
    return f"(CASE {cases} ELSE false END)"


MALFORMED_MESSAGES_SQL = f"""
SELECT topic, "partition", "offset", v AS value_text FROM {_D.MESSAGES} m WHERE {_is_malformed_sql()}
"""


def _cast_null_sql(f: str, t: str) -> str:
    text = _D.field(f)
    typed = _D.epoch_seconds(text) if t == "timestamp" else _D.typed(f, t)
    return f"({text} IS NOT NULL AND ({typed}) IS NULL)"


CAST_FAILURES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS topic, '{f}' AS field,
       CAST(count(*) FILTER (WHERE topic = '{name}' AND {_D.field(f)} IS NOT NULL) AS BIGINT) AS non_null,
       CAST(count(*) FILTER (WHERE topic = '{name}' AND {_cast_null_sql(f, t)}) AS BIGINT) AS failures
FROM {_D.MESSAGES} m"""
    for name, f, t in _TYPED_PAIRS
)

YEAR_FILTER_DROPS_SQL = f"""
WITH o AS (
  SELECT topic, CASE WHEN s IS NULL THEN 'null_time'
                     WHEN s < 1704067200 THEN 'before'
                     WHEN s < 1735689600 THEN 'kept' ELSE 'after' END AS outcome
  FROM (SELECT topic, {_D.epoch_seconds(_D.field('updated'))} AS s FROM {_D.MESSAGES} m
        WHERE topic IN ('exchanges', 'markets')) x
), combos AS (
  SELECT * FROM (VALUES ('exchanges'), ('markets')) t(topic),
                (VALUES ('null_time'), ('before'), ('kept'), ('after')) u(outcome)
)
SELECT c.topic, c.outcome, CAST(count(o.topic) AS BIGINT) AS records
FROM combos c LEFT JOIN o ON o.topic = c.topic AND o.outcome = c.outcome
GROUP BY c.topic, c.outcome
"""

EPOCH_UNIT_ANOMALIES_SQL = f"""
SELECT topic, "partition", "offset", updated_raw, make_timestamp(updated_raw * 1000000) AS as_seconds
FROM (SELECT topic, "partition", "offset", {_D.whole_number(_D.field('updated'))} AS updated_raw
      FROM {_D.MESSAGES} m WHERE topic IN ('exchanges', 'markets')) x
WHERE updated_raw BETWEEN 1 AND 99999999999
"""

DUPLICATE_MESSAGES_SQL = """
WITH k AS (SELECT topic, "partition", "offset", any_value(value) AS value, count(*) AS copies
           FROM feed_messages GROUP BY ALL),
     v AS (SELECT topic, value, sum(copies) AS rows, count(*) AS msgs FROM k GROUP BY ALL)
SELECT topic, CAST(sum(rows) AS BIGINT) AS rows, CAST(sum(msgs) AS BIGINT) AS messages,
       CAST(count(value) AS BIGINT) AS distinct_values,
       CAST(coalesce(sum(msgs) FILTER (WHERE value IS NOT NULL AND msgs > 1), 0) AS BIGINT) AS repeated_values
FROM v GROUP BY topic
"""

MESSAGES_PER_HOUR_SQL = f"""
SELECT topic, date_trunc('hour', ts) AS hour, CAST(count(*) AS BIGINT) AS messages,
       CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS null_values
FROM {_D.MESSAGES} m GROUP BY ALL
"""

MESSAGE_LAG_SQL = f"""
WITH l AS (
  SELECT topic, epoch_ms(ts) - {_D.whole_number(_D.field('updated'))} AS lag_ms
  FROM {_D.MESSAGES} m WHERE topic IN ('exchanges', 'markets')
)
SELECT topic, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE lag_ms > 3600000) AS BIGINT) AS late_records,
       CAST(count(*) FILTER (WHERE lag_ms < 0) AS BIGINT) AS ahead_records,
       CAST(max(lag_ms) AS BIGINT) AS max_lag_ms,
       CAST(quantile_disc(lag_ms, 0.5) AS BIGINT) AS median_lag_ms
FROM l WHERE lag_ms IS NOT NULL GROUP BY topic
"""

UNMATCHED_MARKETS_SQL = """
SELECT m.exchangeId, m.baseId, m.quoteId,
       NOT EXISTS (SELECT 1 FROM assets a WHERE a.id = m.baseId) AS missing_base,
       NOT EXISTS (SELECT 1 FROM rates r WHERE r.id = m.quoteId) AS missing_quote,
       NOT EXISTS (SELECT 1 FROM exchanges e WHERE e.exchangeId = m.exchangeId AND e.updated IS NOT NULL) AS missing_exchange,
       CAST(m.rows AS BIGINT) AS rows
FROM (SELECT exchangeId, baseId, quoteId, count(*) AS rows FROM markets GROUP BY ALL) m
WHERE NOT EXISTS (SELECT 1 FROM assets a WHERE a.id = m.baseId)
   OR NOT EXISTS (SELECT 1 FROM rates r WHERE r.id = m.quoteId)
   OR NOT EXISTS (SELECT 1 FROM exchanges e WHERE e.exchangeId = m.exchangeId AND e.updated IS NOT NULL)
"""

UNTRADED_ENTITIES_SQL = """
SELECT DISTINCT 'asset' AS kind, id FROM assets WHERE id IS NOT NULL AND id NOT IN (SELECT baseId FROM markets WHERE baseId IS NOT NULL)
UNION ALL
SELECT DISTINCT 'rate', id FROM rates WHERE id IS NOT NULL AND id NOT IN (SELECT quoteId FROM markets WHERE quoteId IS NOT NULL)
UNION ALL
SELECT DISTINCT 'exchange', exchangeId FROM exchanges WHERE exchangeId IS NOT NULL AND exchangeId NOT IN (SELECT exchangeId FROM markets WHERE exchangeId IS NOT NULL)
"""

MARKET_CAP_CHECK_SQL = """
SELECT id, supply, priceUsd, marketCapUsd,
       CASE WHEN supply * priceUsd <> 0 THEN marketCapUsd / (supply * priceUsd) END AS ratio
FROM (SELECT DISTINCT id, supply, priceUsd, marketCapUsd FROM assets
      WHERE id IS NOT NULL AND isfinite(supply) AND isfinite(priceUsd) AND isfinite(marketCapUsd)) a
WHERE abs(marketCapUsd - supply * priceUsd) > 0.01 * abs(supply * priceUsd)
"""

SUPPLY_OVER_MAX_CHECK_SQL = """
SELECT id, supply, maxSupply, supply - maxSupply AS excess
FROM (SELECT DISTINCT id, supply, maxSupply FROM assets WHERE isfinite(supply) AND isfinite(maxSupply)) a
WHERE supply > maxSupply
"""
