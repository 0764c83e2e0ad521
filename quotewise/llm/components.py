"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.session import materialise


def components(edges: DataFrame) -> DataFrame:
    """Rows (a, b): each node but the smallest of its component, and that smallest.

    ``edges`` has columns a and b of one orderable type. Every round links the
    neighbours of each node to the smallest of them, first the larger ones,
    then the smaller; the edges end as one star per component. Rounds grow with
    the logarithm of a component's diameter, and no node's neighbours are ever
    collected.
    """
    ordered = lambda df: df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges, before = materialise(ordered(edges), "edges"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = materialise(ordered(smaller.unionByName(least.withColumnRenamed("m", "b"))), "edges")
