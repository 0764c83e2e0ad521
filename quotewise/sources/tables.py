"""Read the stored tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STAGING_TABLES = ("assets", "rates", "exchanges", "markets")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_staging(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four typed staging tables, keyed by feed name."""
    return {name: read_table(spark, data_dir, name) for name in STAGING_TABLES}


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored topic messages: topic, partition, offset, timestamp, value."""
    return read_table(spark, data_dir, "feed_messages")


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored endpoint responses."""
    return read_table(spark, data_dir, "api_responses")
