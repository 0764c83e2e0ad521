"""Exact order statistics agree with sorting on the driver."""

import math
import random

from quotewise.operators.stats import kth_smallest, lower_median, median


def test_lower_median_and_median_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for g in range(6):
        n = [1, 2, 5, 40, 333, 2000][g]
        for _ in range(n):
            rows.append((f"g{g}", float(rng.choice([rng.randint(-50, 50), rng.random() * 1e6, 3.0]))))
    df = spark.createDataFrame(rows, "g string, v double")
    lm = {r["g"]: r["m"] for r in lower_median(df, ["g"], "v", "m").collect()}
    md = {r["g"]: r["m"] for r in median(df, ["g"], "v", "m").collect()}
    for g in {r[0] for r in rows}:
        vals = sorted(v for k, v in rows if k == g)
        n = len(vals)
        assert lm[g] == vals[math.ceil(n / 2) - 1]
        expected = vals[n // 2] if n % 2 else (vals[n // 2 - 1] + vals[n // 2]) / 2
        assert math.isclose(md[g], expected)


def test_kth_smallest_every_rank_of_a_skewed_group(spark):
    rng = random.Random(3)
    vals = [float(rng.randint(0, 10)) for _ in range(300)] + [1e12, -1e12]
    df = spark.createDataFrame([("hot", v) for v in vals], "g string, v double")
    ranks = [1, 2, 150, 301, 302]
    targets = spark.createDataFrame([("hot", i, k) for i, k in enumerate(ranks)], "g string, tid int, k bigint")
    got = {r["tid"]: r["value"] for r in kth_smallest(df, ["g"], "v", targets).collect()}
    s = sorted(vals)
    assert [got[i] for i in range(len(ranks))] == [s[k - 1] for k in ranks]
