"""Topic messages to typed staging rows.

The same functions serve batch reads of a stored topic and streaming reads:
decode the payload, parse it against the feed's all-text schema, cast each
field leniently, and keep one calendar year for feeds that carry a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotewise.feeds import DEFAULT_YEAR, FEEDS, MESSAGE_KEY, Feed
from quotewise.functions.casts import (
    epoch_seconds_from_millis,
    typed_column,
    year_bounds,
)


def feed_of(feed: Feed | str) -> Feed:
    return FEEDS[feed] if isinstance(feed, str) else feed


def value_text(value: Column | str = "value") -> Column:
    """The message payload decoded as UTF-8 text."""
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("string")


def parsed_record(text: Column, feed: Feed | str) -> Column:
    """Parse JSON text against the feed's all-text record schema.

    Fields match by exact name, unknown keys are ignored, JSON numbers and
    booleans come back as their text, and anything that is not a JSON
    object (including NULL) yields NULL for every field.
    """
    return F.from_json(text, feed_of(feed).wire_schema())


def wire_fields(df: DataFrame, feed: Feed | str, keep: list[str] | None = None) -> DataFrame:
    """Messages of one feed to one all-text column per wire field."""
    feed = feed_of(feed)
    keep = keep or []
    rec = parsed_record(value_text("value"), feed).alias("_rec")
    return df.select(*keep, rec).select(
        *keep, *[F.col(f"_rec.{f}").alias(f) for f in feed.field_names]
    )


def typed(df: DataFrame, feed: Feed | str, keep: list[str] | None = None) -> DataFrame:
    """Cast all-text wire fields to the feed's staging types."""
    feed = feed_of(feed)
    keep = keep or []
    return df.select(
        *keep, *[typed_column(F.col(f), t).alias(f) for f, t in feed.fields]
    )


def in_year(df: DataFrame, year: int | None, column: str = "updated") -> DataFrame:
    """Keep rows whose ``column`` falls in a UTC calendar year; NULL never kept.

    ``year=None`` switches the filter off.
    """
    if year is None:
        return df
    start, end = year_bounds(year)
    return df.where((F.col(column) >= start) & (F.col(column) < end))


def stage(
    messages: DataFrame,
    feed: Feed | str,
    year: int | None = DEFAULT_YEAR,
    keep: list[str] | None = None,
    dedupe: bool = True,
) -> DataFrame:
    """Stored or streamed topic messages to the feed's typed staging rows.

    Selects the feed's topic, parses and types each record and, for feeds
    with a time field, keeps ``year``.  Copies of a message (same topic,
    partition and offset) count once; they are removed after projection so
    the shuffle carries typed rows, not raw JSON.  ``keep`` names message
    columns to carry along (e.g. ``partition``, ``offset``).
    """
    feed = feed_of(feed)
    keep = list(keep or [])
    carry = list(dict.fromkeys(MESSAGE_KEY + keep)) if dedupe else keep
    rows = typed(
        wire_fields(messages.where(F.col("topic") == feed.name), feed, keep=carry),
        feed,
        keep=carry,
    )
    if feed.time_field is not None:
        rows = in_year(rows, year, feed.time_field)
    if dedupe:
        rows = rows.dropDuplicates(MESSAGE_KEY)
    return rows.select(*keep, *feed.field_names)


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); stored copies count once."""
    return messages.dropDuplicates(MESSAGE_KEY)


def record_time_seconds(text: Column) -> Column:
    """Whole epoch seconds of an ``updated`` field given as text."""
    return epoch_seconds_from_millis(text)
