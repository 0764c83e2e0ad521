"""Sinks: Parquet exports, catalog tables and partitioned writes.

Every write runs on the executors; nothing is collected to the driver.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from quotewise.session import setting

#: Tasks of a load for each core. With about one, a few left over take a whole second turn.
TASKS_PER_CORE = 4


def export_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as a Parquet folder; returns ``path``."""
    df.write.mode(mode).parquet(path)
    return path


def unique_table_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def warehouse_of(data_dir: str) -> str:
    """The name of the warehouse built from a data folder, the same on every run."""
    return f"warehouse_{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:12]}"


def load_parquet_into_table(
    spark: SparkSession, export_path: str, table: str, location: str, mode: str = "append"
) -> DataFrame:
    """Load a Parquet export into a catalog table, schema taken from the files.

    The first load creates the table at ``location``; later loads append
    (``mode="append"``) or replace (``mode="overwrite"``).  Write errors
    propagate to the caller.  The files are dealt over several tasks a core,
    so that all cores are busy to the end of a load.
    """
    rows = spark.read.parquet(export_path)
    writer = rows.write.mode(mode).format("parquet")
    if not spark.catalog.tableExists(table):
        writer = writer.option("path", location)
    with setting(spark, "spark.sql.files.minPartitionNum", TASKS_PER_CORE * spark.sparkContext.defaultParallelism):
        writer.saveAsTable(table)
    return spark.table(table)


def materialize(
    spark: SparkSession, df: DataFrame, table: str, location: str
) -> DataFrame:
    """Rebuild a table from a query result (overwrite), at ``location``."""
    df.write.mode("overwrite").format("parquet").option("path", location).saveAsTable(table)
    return spark.table(table)
