"""Idempotent micro-batch sinks.

``foreachBatch`` may run a batch again after a failure.  Each batch is
written to its own ``batch_id=<n>`` folder with overwrite, so a replay
replaces the batch's earlier output instead of adding to it.  Tie one
output folder to one checkpoint: batch ids restart with a new checkpoint.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")


def read_if_written(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A Parquet folder, or no rows where there is none yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_batches(
    spark: SparkSession, table_dir: str, schema: T.StructType | str, since: int | None = None, until: int | None = None
) -> DataFrame:
    """All batches written to ``table_dir``; no rows if there are none.

    ``since`` and ``until`` choose batches by number and keep the column
    ``batch_id``, which is left out otherwise.
    """
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType(), True)])
    rows = read_if_written(spark, table_dir, full)
    if since is None and until is None:
        return rows.drop("batch_id")
    return rows.where(F.col("batch_id").between(since or 0, until if until is not None else (1 << 62)))


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                column_types: str | None = None) -> None:
    """Append a batch to a JDBC table (at-least-once: a replay repeats rows)."""
    writer = df.write.mode("append").format("jdbc").option("url", url).option("dbtable", table)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
