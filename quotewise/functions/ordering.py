"""Orderings used to pick one snapshot among many.

Spark compares doubles with NaN above every number, and structs field by
field with NULL below any value, which is exactly the tie-break order the
snapshot rules ask for.  ``max(struct(order..., payload...))`` therefore picks
the winning row with a partial (map-side) aggregate instead of a window over
all rows, so only one candidate per key and task crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tie-break order of market snapshots after ``updated``.
MARKET_TIE_BREAK = [
    "volumeUsd24Hr",
    "priceUsd",
    "priceQuote",
    "percentExchangeVolume",
    "tradesCount24Hr",
    "rank",
    "baseSymbol",
    "quoteSymbol",
]

#: Tie-break order of exchange snapshots after ``updated``.
EXCHANGE_TIE_BREAK = ["volumeUsd", "percentTotalVolume", "rank", "tradingPairs", "name"]


def pick_greatest(
    df: DataFrame, keys: list[str], order: list[str], payload: list[str] | None = None
) -> DataFrame:
    """One row per ``keys``: the row greatest in ``order`` (then ``payload``).

    Returns ``keys`` followed by the ``order`` and ``payload`` columns, each
    once, in the order given.
    """
    payload = [c for c in (payload or []) if c not in order and c not in keys]
    fields = order + payload
    packed = F.struct(*[F.col(c).alias(f"_{i}") for i, c in enumerate(fields)])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(
        *keys, *[F.col(f"_best._{i}").alias(c) for i, c in enumerate(fields)]
    )


def keys_not_null(keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond
