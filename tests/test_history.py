"""History reports on small invented messages, against plain versions."""

import itertools
import json
import math
import random
import statistics
from collections import defaultdict
from datetime import UTC, datetime, timedelta

import pytest

from quotewise.feeds import FEEDS, MESSAGE_SCHEMA
from quotewise.operators import history

START = datetime(2024, 1, 30, tzinfo=UTC)


def assets_messages(rng, n, days):
    """Invented asset messages, some without a usable number."""
    for i in range(n):
        value = rng.choice([rng.uniform(1, 9), rng.uniform(1, 9), 0, -1, "x", None, "NaN"])
        at = START + timedelta(days=rng.randrange(days), seconds=rng.randrange(3))
        record = {"id": rng.choice(["a", "b", "c", "d", None]), "marketCapUsd": value, "priceUsd": value}
        yield "assets", rng.randrange(2), i, at, json.dumps(record).encode()


def closes(messages):
    """The last usable value of each asset and day."""
    last = {}
    for _, partition, offset, at, value in sorted(messages, key=lambda m: (m[3], m[1], m[2])):
        record = json.loads(value)
        if record["id"] and isinstance(record["priceUsd"], float):
            last[record["id"], at.date()] = record["priceUsd"]
    return last


@pytest.mark.parametrize("days", [1, 5, 200])
def test_market_dominance(spark, days):
    messages = list(assets_messages(random.Random(days), 80, days))
    last = closes(messages)
    first, end = min(d for _, d in last), max(d for _, d in last)
    wanted, now = [], {}
    for n in range((end - first).days + 1):
        day = first + timedelta(days=n)
        now |= {i: v for (i, d), v in last.items() if d == day}
        leader = min(now, key=lambda i: (-now[i], i))
        wanted.append((day, len(now), sum(now.values()), leader, 100 * now[leader] / sum(now.values())))
    got = history.market_dominance_daily(spark.createDataFrame(messages + messages[:9], MESSAGE_SCHEMA)).orderBy("day").collect()
    assert [(r.day, r.assets, r.leader_id) for r in got] == [(w[0], w[1], w[3]) for w in wanted]
    assert [x for r in got for x in (r[2], r[4])] == pytest.approx([x for w in wanted for x in (w[2], w[4])], rel=1e-12)


def test_asset_performance(spark):
    messages = list(assets_messages(random.Random(9), 120, 40))
    prices = defaultdict(list)
    for (key, day), price in sorted(closes(messages).items()):
        prices[key].append((day, price))
    got = {r.id: r for r in history.asset_performance(spark.createDataFrame(messages, MESSAGE_SCHEMA)).collect()}
    assert got.keys() == prices.keys()
    for key, series in prices.items():
        p = [v for _, v in series]
        fall = max(100 * (1 - v / max(p[: i + 1])) for i, v in enumerate(p))
        changes = [math.log(b / a) for a, b in itertools.pairwise(p)]
        r = got[key]
        assert (r.first_day, r.last_day, r.days) == (series[0][0], series[-1][0], len(p))
        assert (r.return_pct, r.max_drawdown_pct) == pytest.approx((100 * (p[-1] / p[0] - 1), fall))
        assert r.volatility == (pytest.approx(statistics.stdev(changes)) if len(changes) > 1 else None)


def test_price_loops_around_a_hub(spark):
    rng = random.Random(3)
    coins = [f"c{i}" for i in range(8)]
    prices = {(c, "usd"): rng.uniform(1, 9) for c in coins} | {("usd", "c0"): 0.5, ("usd", "usd"): 1.0}
    prices |= {pair: rng.uniform(1, 9) for pair in itertools.permutations(coins, 2) if rng.random() < 0.4}
    rows = [("e", 1, "S", a, "Q", b, p, 1.0, 1.0, 1.0, 1, datetime(2024, 1, 1)) for (a, b), p in prices.items()]
    rows += [("other", *rows[0][1:]), ("e", 1, "S", "c1", "Q", "c9", float("nan"), 1.0, 1.0, 1.0, 1, datetime(2024, 1, 1))]
    got = history.triangular_arbitrage(spark.createDataFrame(rows, FEEDS["markets"].staging_schema())).collect()
    wanted = {
        (a, v, t): (prices[a, t], prices[a, v] * prices[v, t])
        for a, v, t in itertools.permutations([*coins, "usd"], 3)
        if (a, v) in prices and (v, t) in prices and (a, t) in prices
    }
    assert len(got) == len(wanted) > 20
    assert {(r.asset, r.via, r.target): (r.direct_price, r.route_price) for r in got} == wanted
