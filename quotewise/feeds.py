"""The four market feeds: wire fields, staging types and time columns.

One definition per feed drives parsing (every wire field is read as text)
and typing (each field is cast leniently to its staging type).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

STRING = "string"
INT = "int"
DOUBLE = "double"
BOOLEAN = "boolean"
TIMESTAMP = "timestamp"

_SPARK_TYPES = {
    STRING: T.StringType(),
    INT: T.IntegerType(),
    DOUBLE: T.DoubleType(),
    BOOLEAN: T.BooleanType(),
    TIMESTAMP: T.TimestampType(),
}


@dataclass(frozen=True)
class Feed:
    """A feed: its topic name, ordered (field, staging type) pairs and the
    field that carries the record time, if any."""

    name: str
    fields: tuple[tuple[str, str], ...]
    time_field: str | None = None

    @property
    def field_names(self) -> list[str]:
        return [f for f, _ in self.fields]

    @property
    def typed_fields(self) -> list[tuple[str, str]]:
        """Fields whose staging type is not text."""
        return [(f, t) for f, t in self.fields if t != STRING]

    def wire_schema(self) -> T.StructType:
        """All-text record schema used to parse the JSON value."""
        return T.StructType([T.StructField(f, T.StringType(), True) for f in self.field_names])

    def staging_schema(self) -> T.StructType:
        return T.StructType([T.StructField(f, _SPARK_TYPES[t], True) for f, t in self.fields])


ASSETS = Feed(
    "assets",
    (
        ("id", STRING),
        ("rank", INT),
        ("symbol", STRING),
        ("name", STRING),
        ("supply", DOUBLE),
        ("maxSupply", DOUBLE),
        ("marketCapUsd", DOUBLE),
        ("volumeUsd24Hr", DOUBLE),
        ("priceUsd", DOUBLE),
        ("changePercent24Hr", DOUBLE),
        ("vwap24Hr", DOUBLE),
        ("explorer", STRING),
    ),
)

RATES = Feed(
    "rates",
    (
        ("id", STRING),
        ("symbol", STRING),
        ("currencySymbol", STRING),
        ("type", STRING),
        ("rateUsd", DOUBLE),
    ),
)

EXCHANGES = Feed(
    "exchanges",
    (
        ("exchangeId", STRING),
        ("name", STRING),
        ("rank", INT),
        ("percentTotalVolume", DOUBLE),
        ("volumeUsd", DOUBLE),
        ("tradingPairs", INT),
        ("socket", BOOLEAN),
        ("exchangeUrl", STRING),
        ("updated", TIMESTAMP),
    ),
    time_field="updated",
)

MARKETS = Feed(
    "markets",
    (
        ("exchangeId", STRING),
        ("rank", INT),
        ("baseSymbol", STRING),
        ("baseId", STRING),
        ("quoteSymbol", STRING),
        ("quoteId", STRING),
        ("priceQuote", DOUBLE),
        ("priceUsd", DOUBLE),
        ("volumeUsd24Hr", DOUBLE),
        ("percentExchangeVolume", DOUBLE),
        ("tradesCount24Hr", INT),
        ("updated", TIMESTAMP),
    ),
    time_field="updated",
)

FEEDS: dict[str, Feed] = {f.name: f for f in (ASSETS, RATES, EXCHANGES, MARKETS)}

#: Year kept by the exchanges and markets ingest unless told otherwise.
DEFAULT_YEAR = 2024

#: Message frame of a topic: key columns, time and payload.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)

MESSAGE_KEY = ["topic", "partition", "offset"]
