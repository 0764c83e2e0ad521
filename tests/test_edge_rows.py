"""Hand-worked rows that reference SQL could repeat a mistake on."""

from datetime import datetime

from quotewise.operators.analytics import exchange_volume_check, market_price_ohlc_hourly


def test_snapshots_that_differ_only_in_volume_both_count(spark):
    at = datetime(2024, 3, 1, 10, 5)
    rows = [("x", "a", "b", 2.0, 10.0, at), ("x", "a", "b", 2.0, 11.0, at), ("x", "a", "b", 2.0, 11.0, at)]
    markets = spark.createDataFrame(
        rows, "exchangeId string, baseId string, quoteId string, priceUsd double, volumeUsd24Hr double, updated timestamp"
    )
    assert [r.snapshots for r in market_price_ohlc_hourly(markets).collect()] == [2]


def test_no_volume_at_all(spark):
    rows = [("x", 0.0, 1.0, 1, 5, datetime(2024, 3, 1), "X", True, "u"), ("y", 0.0, 1.0, 2, 5, datetime(2024, 3, 1), "Y", None, "u")]
    exchanges = spark.createDataFrame(
        rows,
        "exchangeId string, volumeUsd double, percentTotalVolume double, rank int, tradingPairs int, "
        "updated timestamp, name string, socket boolean, exchangeUrl string",
    )
    assert {r.computed_share for r in exchange_volume_check(exchanges).collect()} == {None}
