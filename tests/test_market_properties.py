"""Jobs without a closed SQL form, checked against brute-force pandas
versions, stated tolerances, or properties of the pipeline."""

import math

import pandas as pd
import pytest

from quotewise.operators import snapshots
from quotewise.plans import market_reports


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def test_approx_distinct_markets_within_five_percent(spark, sf):
    got = {r[0]: r[1] for r in market_reports.approx_distinct_markets(spark, sf).collect()}
    m = pd.read_parquet(f"{sf}/markets.parquet")
    m = m[m.exchangeId.notna()]
    for ex, grp in m.groupby("exchangeId"):
        exact = len(grp.dropna(subset=["baseId", "quoteId"])[["baseId", "quoteId"]].drop_duplicates())
        assert abs(got[ex] - exact) <= 0.05 * exact + 1e-9


def test_approx_price_quantiles_within_rank_error(spark, sf):
    got = {r["baseId"]: r for r in market_reports.approx_price_quantiles(spark, sf).collect()}
    m = pd.read_parquet(f"{sf}/markets.parquet")
    m = m[m.baseId.notna() & m.priceUsd.notna() & m.priceUsd.apply(lambda x: math.isfinite(x))]
    for base, grp in m.groupby("baseId"):
        vals = sorted(grp.priceUsd)
        n = len(vals)

        def q(p):
            return vals[max(1, math.ceil(p * n)) - 1]

        r = got[base]
        assert r["n"] == n
        assert q(0.49) <= r["p50"] <= q(0.51)
        assert q(0.94) <= r["p95"] <= q(0.96)


def test_usd_price_chain_matches_round_by_round_brute_force(spark, sf):
    got = {r["id"]: (r["usd_price"], r["hops"]) for r in market_reports.usd_price_via_quote_chain(spark, sf).collect()}
    latest = snapshots.latest_markets(spark.read.parquet(f"{sf}/markets.parquet")).toPandas()
    latest = latest[latest.priceQuote.apply(lambda x: x is not None and math.isfinite(x) and x > 0)]
    rates = pd.read_parquet(f"{sf}/rates.parquet")
    rates = rates[rates.id.notna() & rates.rateUsd.apply(lambda x: x is not None and math.isfinite(x) and x > 0)]
    priced = {i: (g.rateUsd.drop_duplicates().mean(), 0) for i, g in rates.groupby("id")}
    hop = 0
    while True:
        hop += 1
        known = dict(priced)
        cand = latest[latest.quoteId.isin(known) & ~latest.baseId.isin(known)]
        if cand.empty:
            break
        vals = cand.assign(p=cand.priceQuote * cand.quoteId.map(lambda q: known[q][0]))
        for base, grp in vals.groupby("baseId"):
            priced[base] = (float(grp.p.median()), hop)
    assert set(got) == set(priced)
    for k, (price, hops) in priced.items():
        assert got[k][1] == hops
        assert math.isclose(got[k][0], price, rel_tol=1e-9)


def test_asof_join_matches_brute_force(spark, sf):
    got = market_reports.asof_market_asset_join(spark, sf).toPandas().set_index(["partition", "offset"])
    msgs = pd.read_parquet(f"{sf}/feed_messages.parquet").drop_duplicates(["topic", "partition", "offset"])
    import json

    def rec(v):
        try:
            o = json.loads(bytes(v).decode("utf-8")) if v is not None else None
        except Exception:
            return {}
        return o if isinstance(o, dict) else {}

    msgs["r"] = msgs.value.map(rec)
    assets = msgs[msgs.topic == "assets"].copy()
    assets["id"] = assets.r.map(lambda r: r.get("id"))
    assets = assets[assets.id.notna()].sort_values(["timestamp", "partition", "offset"])
    markets = msgs[msgs.topic == "markets"].copy()
    markets["baseId"] = markets.r.map(lambda r: r.get("baseId"))
    markets = markets[markets.baseId.notna()]
    assert len(got) == len(markets)
    for _, m in markets.sample(min(200, len(markets)), random_state=1).iterrows():
        cands = assets[(assets.id == m.baseId) & (assets.timestamp <= m.timestamp)]
        row = got.loc[(m.partition, m.offset)]
        if cands.empty:
            assert pd.isna(row.asset_offset)
        else:
            assert row.asset_offset == cands.iloc[-1].offset
