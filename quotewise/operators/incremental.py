"""Keep the star schema up to date batch by batch.

A refresh takes newly staged rows of any of the four feeds and appends the fact
rows they complete: new markets join all that is known, and a new asset, rate or
exchange joins the markets stored before. Each input row and each combination is
used once, so the fact always holds the distinct rows of a full rebuild.

Markets, by far the largest input, are looked up in four ways: by day, to tell new
rows from known ones, and by the key of each lookup. They are stored once for each,
partitioned by a hash of it, and a refresh reads only the partitions that its new
rows touch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.feeds import FEEDS
from quotewise.operators import warehouse
from quotewise.streaming.sinks import read_batches, write_batch

#: Partitions of each copy of the markets.
PARTS = 16
#: The lookups: key column, its column among the markets and in the fact, dimension.
LOOKUPS = {
    "exchanges": ("exchange_id", "exchangeId", "exchange_id", warehouse.DIM_EXCHANGES),
    "rates": ("rates_id", "quoteId", "quote_id", warehouse.DIM_RATES),
    "assets": ("asset_id", "baseId", "base_id", warehouse.DIM_ASSETS),
}
_FACT_COLUMNS = {wide for _, wide in warehouse.FACT_MARKETS}


def _ddl(rows: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)


def _part(value: Column) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(PARTS)).cast("int")


class Warehouse:
    """A market fact and three dimensions in ``folder``, refreshed by batches."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.nothing = {name: spark.createDataFrame([], feed.staging_schema()) for name, feed in FEEDS.items()}
        inputs = self._inputs(self.nothing)
        self.schemas = {name: _ddl(rows) for name, rows in (inputs | self._attributes(self.nothing)).items()}
        self.schemas["fact"] = _ddl(self._joined(inputs["markets"], inputs))

    @staticmethod
    def _inputs(staged: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """The distinct rows of each feed that the fact is joined from."""
        names = ("assets", "rates", "exchanges", "markets")
        rows = warehouse.wide_inputs(*[staged[n] for n in names], updated_as_text=True, columns=_FACT_COLUMNS)
        return dict(zip(names, rows, strict=True))

    @staticmethod
    def _attributes(staged: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """The distinct rows that each dimension takes its rows from."""
        names, found = ("assets", "rates", "exchanges", "markets"), {}
        for name, (key, _, _, columns) in LOOKUPS.items():
            rows = warehouse.wide_inputs(*[staged[n] for n in names], columns={wide for _, wide in columns})[names.index(name)]
            found[f"{name}_attributes"] = rows.select(F.col(key).alias("id"), F.struct(*[F.col(w).alias(n) for n, w in columns]).alias("row"))
        return found

    @staticmethod
    def _joined(markets: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
        for name, (key, market_key, _, _) in LOOKUPS.items():
            markets = markets.join(lookups[name], F.col(market_key) == F.col(key))
        return markets.select(*[F.col(wide).alias(name) for name, wide in warehouse.FACT_MARKETS])

    def _read(self, name: str, since: int, until: int) -> DataFrame:
        return read_batches(self.spark, f"{self.folder}/{name}", self.schemas[name], since=since, until=until).drop("batch_id")

    def _append_new(self, name: str, rows: DataFrame, batch_id: int) -> None:
        write_batch(rows.subtract(self._read(name, 0, batch_id - 1)), f"{self.folder}/{name}", batch_id)

    def _write_markets(self, rows: DataFrame, by: str, value: Column, batch_id: int) -> None:
        parted = rows.withColumn("part", _part(value)).hint("rebalance", "part")
        parted.write.mode("overwrite").partitionBy("part").parquet(f"{self.folder}/markets_by_{by}/batch_id={batch_id}")

    def markets(self, by: str, since: int, until: int, touched: DataFrame | None = None, value: Column | None = None) -> DataFrame:
        """Markets of some batches; of the partitions that ``value`` of the rows ``touched`` falls in."""
        rows = read_batches(self.spark, f"{self.folder}/markets_by_{by}", f"{self.schemas['markets']}, part int", since=since, until=until)
        if touched is not None:
            parts = touched.select(_part(value)).distinct().collect()  # PARTS rows at most
            rows = rows.where(F.col("part").isin([r[0] for r in parts]))
        return rows.drop("part", "batch_id")

    def refresh(self, staged: dict[str, DataFrame], batch_id: int) -> None:
        """Take in newly staged rows, by feed; feeds may be missing.

        Batches are numbered from 0. One that runs again replaces what it wrote, and
        rows that came before, under whatever number, add nothing.
        """
        staged = self.nothing | staged
        inputs, old = self._inputs(staged), batch_id - 1
        for name in LOOKUPS:
            self._append_new(name, inputs[name], batch_id)
        markets, day = inputs["markets"], F.substring("updated", 1, 10)
        self._write_markets(markets.subtract(self.markets("day", 0, old, markets, day)), "day", day, batch_id)
        new_markets = self.markets("day", batch_id, batch_id)
        for name, (_, market_key, _, _) in LOOKUPS.items():
            self._write_markets(new_markets, name, F.col(market_key), batch_id)

        # Known markets join the new rows of one lookup, the old ones of those before
        # it and all of those after it: each combination once.
        until = dict.fromkeys(LOOKUPS, batch_id)
        added = self._joined(new_markets, {name: self._read(name, 0, batch_id) for name in LOOKUPS})
        for name, (key, _, _, _) in LOOKUPS.items() if batch_id else ():
            new = self._read(name, batch_id, batch_id)
            others = {n: self._read(n, 0, last) for n, last in until.items() if n != name}
            added = added.unionByName(self._joined(self.markets(name, 0, old, new, F.col(key)), others | {name: new}))
            until[name] = old
        write_batch(added, f"{self.folder}/fact", batch_id)

        written = self._read("fact", batch_id, batch_id)
        for name, rows in self._attributes(staged).items():
            self._append_new(name, rows, batch_id)
        for name, (_, _, fact_key, _) in LOOKUPS.items():
            write_batch(written.select(F.col(fact_key).alias("id")).distinct(), f"{self.folder}/{name}_in_fact", batch_id)

    def fact(self) -> DataFrame:
        return read_batches(self.spark, f"{self.folder}/fact", self.schemas["fact"])

    def dimension(self, name: str) -> DataFrame:
        """The dimension of assets, rates or exchanges: attributes of those in the fact."""
        used = read_batches(self.spark, f"{self.folder}/{name}_in_fact", "id string").distinct()
        return self._read(f"{name}_attributes", 0, 1 << 62).join(used, "id", "left_semi").select("row.*")
