"""Nearest vectors by inner product from low-dimensional stable projections.

One more component makes all vectors equally long, so that the largest inner
product is the smallest distance. Distances are projected to eight Gaussian
directions: the squared projected distance, over the true one, has a chi-square
distribution. A kd-tree gives the vectors near a projected query box by box;
they are verified on the original vectors, until a vector as near as the worst
one found would have shown up already with the confidence asked for.

Vectors and queries are dealt into blocks of bounded size, and each two blocks
meet in a task.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PROJECTED = 8  # even, for the closed form of the distribution
LEAF = 128
#: Confidence that the search needs where vectors tie for the last place.
TIED = 1 - 1e-9
BLOCK_VECTORS = 50_000
BLOCK_QUERIES = 5_000


def chi_square(x: np.ndarray | float) -> np.ndarray | float:
    """Distribution function of chi-square with PROJECTED degrees of freedom."""
    return 1 - np.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(PROJECTED // 2))


def kd_leaves(points: np.ndarray) -> list[np.ndarray]:
    """Point numbers of each leaf, halving the widest side of a box each time."""
    leaves, open_boxes = [], [np.arange(len(points))]
    while open_boxes:
        box = open_boxes.pop()
        if len(box) <= LEAF:
            leaves.append(box)
            continue
        side = np.argmax(np.ptp(points[box], axis=0))
        order = np.argpartition(points[box, side], len(box) // 2)
        open_boxes += [box[order[: len(box) // 2]], box[order[len(box) // 2 :]]]
    return leaves


def search(vectors: np.ndarray, queries: np.ndarray, k: int, confidence: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """Numbers and inner products of the k vectors found for each query.

    All that tie with the last one are among them. While there are such ties, the
    search goes on until another is next to impossible.
    """
    norms = np.linalg.norm(vectors, axis=1)
    longest = norms.max()
    lifted = np.column_stack([vectors / longest, np.sqrt(np.maximum(0, 1 - (norms / longest) ** 2))])
    directions = np.random.default_rng(0).normal(size=(lifted.shape[1], PROJECTED))
    points = lifted @ directions
    leaves = kd_leaves(points)
    low = np.array([points[b].min(axis=0) for b in leaves])
    high = np.array([points[b].max(axis=0) for b in leaves])
    out = []
    for query in queries:
        length = np.linalg.norm(query)
        at = (query / length) @ directions[:-1]
        bounds = (np.maximum(0, np.maximum(low - at, at - high)) ** 2).sum(axis=1)
        order = np.argsort(bounds)
        found, scores, step, done = np.zeros(0, np.int64), np.zeros(0), 4, 0
        while done < len(order):
            if len(scores) >= k:
                farthest = max(2 - 2 * scores.min() / (length * longest), 1e-12)
                if chi_square(bounds[order[done]] / farthest) >= (confidence if len(scores) == k else TIED):
                    break
            box = np.concatenate([leaves[i] for i in order[done : done + step]])
            found, scores = np.concatenate([found, box]), np.concatenate([scores, vectors[box] @ query])
            if len(scores) > k:
                best = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
                found, scores = found[best], scores[best]
            done += step
            step *= 2
        out.append((found, scores))
    return out


def nearest(
    vectors: DataFrame, queries: DataFrame, *, key: str = "vec_id", vector: str = "embedding", k: int = 20, confidence: float = 0.97
) -> DataFrame:
    """Rows query_id, rank, vec_id, score: the k vectors of largest inner product.

    A query is not its own neighbour. Ties go to the smaller key. Vectors that
    are null, zero, or hold null or non-finite components take no part, nor do
    rows without a key; other columns are ignored. All vectors have one length.
    """

    def usable(df: DataFrame) -> DataFrame:
        v = F.col(f"`{vector}`").cast("array<double>")
        fit = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
        return df.select(F.col(f"`{key}`").alias("id"), v.alias("v")).where(fit & F.col("id").isNotNull())

    vectors, queries = usable(vectors), usable(queries)
    n_blocks = max(1, -(-vectors.count() // BLOCK_VECTORS))
    n_queries = max(1, -(-queries.count() // BLOCK_QUERIES))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    met = vectors.select("id", "v", F.lit(False).alias("query"), own(n_blocks).alias("block"), every(n_queries).alias("part")).unionByName(
        queries.select("id", "v", F.lit(True).alias("query"), own(n_queries).alias("part"), every(n_blocks).alias("block"))
    )

    def run(group: pd.DataFrame) -> pd.DataFrame:
        asked, given = group[group["query"]], group[~group["query"]].sort_values("id")
        columns = {"query_id": [], "vec_id": [], "score": []}
        if len(asked) and len(given):
            # Equal vectors are one point, with the smallest keys it may need.
            values, ids = np.stack(given["v"].to_numpy()), given["id"].to_numpy()
            distinct, which = np.unique(values, axis=0, return_inverse=True)
            order = np.argsort(which.ravel(), kind="stable")
            starts = np.searchsorted(which.ravel()[order], np.arange(len(distinct) + 1))
            for query, (found, scores) in zip(
                asked["id"], search(distinct, np.stack(asked["v"].to_numpy()), min(k + 1, len(distinct)), confidence), strict=True
            ):
                rows = [(-s, i) for f, s in zip(found, scores, strict=True) for i in ids[order[starts[f] : starts[f + 1]][: k + 1]] if i != query]
                for score, i in sorted(rows)[:k]:
                    columns["query_id"].append(query)
                    columns["vec_id"].append(i)
                    columns["score"].append(-score)
        return pd.DataFrame(columns)

    kind = vectors.schema["id"].dataType.simpleString()
    found = met.groupBy("block", "part").applyInPandas(run, f"query_id {kind}, vec_id {kind}, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, among all."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
