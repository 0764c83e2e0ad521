"""JDBC staging database: write tables, push a query down, read in parallel.

Any JDBC database works through ``url``; without one, jobs use an embedded
Derby database that lives inside the Spark process.  Doubles travel as
their canonical text so NaN and infinities survive databases without them.
Spark binds NULL text as CLOB for Derby, so text columns stay CLOB there
and queries compare them through ``CAST(... AS VARCHAR(4000))``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VARCHAR = "VARCHAR(4000)"


def embedded_url(base: str) -> str:
    """An in-memory Derby database private to this process."""
    name = "qw" + str(abs(hash(base)) % 10**12)
    return f"jdbc:derby:memory:{name};create=true"


def column_types(schema: T.StructType) -> str:
    """createTableColumnTypes: text and doubles as VARCHAR, the rest as-is."""
    parts = []
    for f in schema.fields:
        if isinstance(f.dataType, (T.StringType, T.DoubleType)):
            parts.append(f"`{f.name}` {VARCHAR}")
    return ", ".join(parts)


def to_jdbc_safe(df: DataFrame) -> DataFrame:
    """Doubles as canonical text (-0.0 folded into 0.0)."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.DoubleType):
            c = F.when(F.col(f.name) == 0, F.lit(0.0)).otherwise(F.col(f.name))
            cols.append(c.cast("string").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def from_jdbc_safe(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Restore the staging types of a table read back from the database."""
    return df.select(*[F.col(f'{f.name}').cast(f.dataType).alias(f.name) for f in schema.fields])


def write_table(df: DataFrame, url: str, table: str, mode: str = "append") -> None:
    to_jdbc_safe(df).write.mode(mode).format("jdbc").option("url", url).option("dbtable", table).save()


def read_table(spark: SparkSession, url: str, table: str) -> DataFrame:
    return spark.read.format("jdbc").option("url", url).option("dbtable", table).load()


def read_query(
    spark: SparkSession,
    url: str,
    query: str,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 1,
) -> DataFrame:
    """Read a query's result; with a numeric ``partition_column`` and bounds,
    ``partitions`` tasks read ranges of it in parallel."""
    reader = spark.read.format("jdbc").option("url", url)
    if partition_column and partitions > 1 and lower is not None and upper is not None:
        reader = (
            reader.option("dbtable", f"({query}) q")
            .option("partitionColumn", partition_column)
            .option("lowerBound", str(lower))
            .option("upperBound", str(upper))
            .option("numPartitions", str(partitions))
        )
    else:
        reader = reader.option("query", query)
    return reader.load()
