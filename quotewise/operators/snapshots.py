"""Latest snapshots and keyed current-state tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.feeds import EXCHANGES, MARKETS
from quotewise.functions.ordering import EXCHANGE_TIE_BREAK, MARKET_TIE_BREAK, keys_not_null, pick_greatest

MARKET_KEY = ["exchangeId", "baseId", "quoteId"]


def latest_markets(markets: DataFrame) -> DataFrame:
    """Each market's latest staged snapshot, all twelve staging columns.

    The winner has the greatest non-NULL ``updated``; ties go to the
    greatest (volume, prices, shares, trades, rank, symbols), NaN above
    numbers and NULL below.  Computed as a max over a struct, so map-side
    partial aggregation leaves one candidate per market and task.
    """
    rows = markets.where(keys_not_null(MARKET_KEY) & F.col("updated").isNotNull())
    best = pick_greatest(rows, MARKET_KEY, ["updated"] + MARKET_TIE_BREAK, MARKETS.field_names)
    return best.select(*MARKETS.field_names)


def latest_exchanges(exchanges: DataFrame, tie_break: list[str] | None = None) -> DataFrame:
    """Each exchange's latest snapshot (greatest non-NULL ``updated``)."""
    order = ["updated"] + (tie_break or EXCHANGE_TIE_BREAK)
    rows = exchanges.where(F.col("exchangeId").isNotNull() & F.col("updated").isNotNull())
    best = pick_greatest(rows, ["exchangeId"], order, EXCHANGES.field_names)
    return best.select(*EXCHANGES.field_names)


def merge_latest(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of market snapshots into a keyed current-state table.

    A row replaces the stored one only if it is later in snapshot order, so
    late rows never overwrite newer state and replaying a batch changes
    nothing.  The merge is the same max-over-struct aggregate as
    :func:`latest_markets`, applied to state plus batch.
    """
    rows = batch if state is None else state.unionByName(batch)
    return latest_markets(rows)
