"""Refreshes batch by batch against a full rebuild."""

import random
from datetime import datetime

from pyspark.sql import functions as F

from quotewise.feeds import FEEDS
from quotewise.operators import warehouse
from quotewise.operators.incremental import Warehouse
from tests.conftest import rows_of_spark

DIMENSIONS = {"assets": warehouse.dim_assets, "rates": warehouse.dim_rates, "exchanges": warehouse.dim_exchanges}


def made_up_rows(rng, n):
    """Invented staged rows: few ids, so that snapshots repeat and change."""
    ids, price = ["a", "b", "c", None], lambda: rng.choice([1.0, 2.5, float("nan"), None])
    day = lambda: rng.choice([datetime(2024, 1, 1), datetime(2024, 2, 2, 3), None])
    rows = {name: [] for name in FEEDS}
    for _ in range(n):
        rows["assets"].append((rng.choice(ids), rng.randint(1, 2), "S", rng.choice(["n", "n "]), 5.0, None, price(), 1.0, 1.0, 1.0, None, "u"))
        rows["rates"].append((rng.choice(ids), "S", None, "fiat", price()))
        rows["exchanges"].append((rng.choice(ids), "E", rng.randint(1, 2), 1.0, 2.0, 3, rng.choice([True, None]), None, day()))
        rows["markets"].append((rng.choice(ids), 1, "S", rng.choice(ids), "Q", rng.choice(ids), price(), 1.0, 1.0, 2.0, 3, day()))
    return rows


def test_equals_a_full_rebuild_after_each_batch(spark, tmp_path):
    rng = random.Random(6)
    batches = [made_up_rows(rng, n) for n in (6, 9, 5)]
    batches[0]["assets"] = []  # markets come before what they refer to
    kept, so_far = Warehouse(spark, str(tmp_path)), {name: [] for name in FEEDS}
    frames = lambda rows: {n: spark.createDataFrame(r, FEEDS[n].staging_schema()) for n, r in rows.items()}
    for i, rows in enumerate([*batches, batches[1]]):
        kept.refresh(frames(rows), i)
        for name in FEEDS:
            so_far[name] += rows[name]
        staged = [frames(so_far)[n] for n in ("assets", "rates", "exchanges", "markets")]
        assert rows_of_spark(kept.fact()) == rows_of_spark(warehouse.fact_markets(*staged))
    for name, rebuild in DIMENSIONS.items():
        assert rows_of_spark(kept.dimension(name)) == rows_of_spark(rebuild(*staged))
    fact = rows_of_spark(kept.fact())
    assert fact
    kept.refresh(frames(batches[1]), 3)  # the last batch again, as after a failure
    assert rows_of_spark(kept.fact()) == fact


def test_a_new_asset_reads_only_its_part_of_the_markets(spark, tmp_path):
    kept = Warehouse(spark, str(tmp_path))
    row = ("e", 1, "S", None, "Q", "usd", 1.0, 1.0, 1.0, 2.0, 3, datetime(2024, 1, 1))
    markets = [(*row[:3], f"coin{i}", *row[4:]) for i in range(100)]
    kept.refresh({"markets": spark.createDataFrame(markets, FEEDS["markets"].staging_schema())}, 0)
    new = spark.createDataFrame([("coin7",)], "asset_id string")
    found = kept.markets("assets", 0, 0, new, F.col("asset_id"))
    assert "coin7" in {r.baseId for r in found.collect()}
    assert 0 < found.count() < 30
    assert kept.markets("assets", 0, 0, new.limit(0), F.col("asset_id")).count() == 0
