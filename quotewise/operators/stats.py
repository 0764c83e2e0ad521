"""Exact order statistics per group, without gathering a group in one task.

A group's k-th smallest value is found by repeated histogram narrowing:
each round buckets the values still in play into a fixed number of ranges
per group (a partial aggregate, so hot groups shuffle only bucket counts),
picks the bucket holding rank k, and narrows to it.  When a group's bucket
holds one distinct value, or few enough rows to rank directly, the value is
read off.  Each round stores the per-group state as a table, whose measured
size decides how Spark joins it with the values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotewise.session import materialise

#: Buckets per group and round.
BUCKETS = 1024
#: A bucket with at most this many rows is ranked directly.
DIRECT_RANK_ROWS = 50_000


def kth_smallest(values: DataFrame, keys: list[str], value: str, targets: DataFrame) -> DataFrame:
    """Exact k-th smallest ``value`` per group.

    ``values``: group ``keys`` and a finite double ``value``.
    ``targets``: ``keys``, a target id ``tid`` and a 1-based rank ``k`` that
    must not exceed the group's count.  Returns ``keys, tid, value``.
    """
    vals = values.select(*keys, F.col(value).cast("double").alias("_v"))
    bounds = vals.groupBy(*keys).agg(F.min("_v").alias("lo"), F.max("_v").alias("hi"))
    state = materialise(
        targets.select(*keys, "tid", "k")
        .join(bounds, keys, "inner")
        .withColumn("below", F.lit(0).cast("bigint"))
        .withColumn("answer", F.when(F.col("lo") == F.col("hi"), F.col("lo"))),
        "ranges",
    )
    gkeys = keys + ["tid"]
    done = []
    while True:
        solved = state.where(F.col("answer").isNotNull()).select(*gkeys, F.col("answer").alias("value"))
        done.append(solved)
        active = state.where(F.col("answer").isNull()).drop("answer")
        if active.isEmpty():
            break
        cand = vals.join(active, keys).where(
            F.col("_v").between(F.col("lo"), F.col("hi"))
        )
        # Halved, so that the width of any finite range is finite: each round
        # then parts the smallest value from the largest.
        width = F.col("hi") / 2 - F.col("lo") / 2
        bucket = F.least(
            F.floor((F.col("_v") / 2 - F.col("lo") / 2) / width * BUCKETS).cast("int"), F.lit(BUCKETS - 1)
        )
        hist = cand.groupBy(*gkeys, "k", "below", bucket.alias("b")).agg(
            F.count("*").alias("c"), F.min("_v").alias("bmin"), F.max("_v").alias("bmax")
        )
        w = Window.partitionBy(*gkeys).orderBy("b").rowsBetween(Window.unboundedPreceding, 0)
        hist = hist.withColumn("cum", F.col("below") + F.sum("c").over(w))
        first = Window.partitionBy(*gkeys).orderBy("b")
        pick = (
            hist.where(F.col("cum") >= F.col("k"))
            .withColumn("_r", F.row_number().over(first))
            .where(F.col("_r") == 1)
            .select(
                *gkeys,
                "k",
                (F.col("cum") - F.col("c")).alias("below"),
                F.col("bmin").alias("lo"),
                F.col("bmax").alias("hi"),
                "c",
            )
        )
        pick = materialise(pick, "picked")
        small = pick.where((F.col("c") <= DIRECT_RANK_ROWS) & (F.col("lo") < F.col("hi")))
        if not small.isEmpty():
            rows = vals.join(small.drop("c"), keys).where(
                F.col("_v").between(F.col("lo"), F.col("hi"))
            )
            order = Window.partitionBy(*gkeys).orderBy("_v")
            ranked = rows.withColumn("_pos", F.row_number().over(order) + F.col("below"))
            done.append(
                ranked.where(F.col("_pos") == F.col("k")).select(*gkeys, F.col("_v").alias("value"))
            )
        state = materialise(
            pick.where(~((F.col("c") <= DIRECT_RANK_ROWS) & (F.col("lo") < F.col("hi"))))
            .drop("c")
            .withColumn("answer", F.when(F.col("lo") == F.col("hi"), F.col("lo"))),
            "ranges",
        )
    out = done[0]
    for d in done[1:]:
        out = out.unionByName(d)
    return out


def lower_median(values: DataFrame, keys: list[str], value: str, alias: str) -> DataFrame:
    """Exact lower median per group (rank ceil(n / 2))."""
    clean = values.where(F.col(value).isNotNull() & ~F.isnan(F.col(value).cast("double")))
    counts = clean.groupBy(*keys).agg(F.count("*").alias("n"))
    targets = counts.select(*keys, F.lit(0).alias("tid"), F.ceil(F.col("n") / 2).cast("bigint").alias("k"))
    return kth_smallest(clean, keys, value, targets).select(*keys, F.col("value").alias(alias))


def median(values: DataFrame, keys: list[str], value: str, alias: str) -> DataFrame:
    """Exact median per group; an even count takes the mean of the middle two."""
    clean = values.where(F.col(value).isNotNull() & ~F.isnan(F.col(value).cast("double")))
    counts = clean.groupBy(*keys).agg(F.count("*").alias("n"))
    low = counts.select(*keys, F.lit(0).alias("tid"), ((F.col("n") + 1) / 2).cast("bigint").alias("k"))
    high = counts.select(*keys, F.lit(1).alias("tid"), (F.col("n") / 2 + 1).cast("bigint").alias("k"))
    picked = kth_smallest(clean, keys, value, low.unionByName(high))
    return picked.groupBy(*keys).agg(F.avg("value").alias(alias))
