"""Fetch feed endpoints from the executors.

Each task fetches its share of the endpoint table with a timeout; a failed
request yields a row with an error and no body, never an exception, so one
bad endpoint cannot fail the job.  A retried task fetches a newer response, so
polled bodies are stored first: what reads them afterwards can start over and
finds the same ones.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotewise.feeds import FEEDS
from quotewise.session import materialise

FETCH_SCHEMA = (
    "feed string, url string, fetched_at timestamp, status_code int, body string, error string"
)

#: Stored responses: the fetch and the tick it belongs to.
POLLED_SCHEMA = "tick bigint, " + FETCH_SCHEMA


def _fetch_batches(timeout: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import urllib.error
        import urllib.request

        for pdf in batches:
            out = []
            for feed, url in zip(pdf["feed"], pdf["url"]):
                status, body, error = None, None, None
                try:
                    with urllib.request.urlopen(url, timeout=timeout) as resp:
                        status = getattr(resp, "status", None) or 200
                        body = resp.read().decode("utf-8", errors="replace")
                except urllib.error.HTTPError as exc:
                    status, error = exc.code, f"http {exc.code}"
                    try:
                        body = exc.read().decode("utf-8", errors="replace")
                    except Exception as read_exc:
                        error = f"http {exc.code}; body unreadable: {read_exc}"
                except Exception as exc:
                    error = f"{type(exc).__name__}: {exc}"
                out.append(
                    {
                        "feed": feed,
                        "url": url,
                        "fetched_at": _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None),
                        "status_code": status,
                        "body": body,
                        "error": error,
                    }
                )
            yield pd.DataFrame(out, columns=["feed", "url", "fetched_at", "status_code", "body", "error"])

    return run


def fetch(endpoints: DataFrame, timeout: float = 10.0, parallelism: int | None = None) -> DataFrame:
    """Fetch every (feed, url) row once; returns the response or the error."""
    eps = endpoints.select("feed", "url")
    if parallelism:
        eps = eps.repartition(parallelism, "url")
    return eps.mapInPandas(_fetch_batches(timeout), FETCH_SCHEMA)


def endpoint_table(responses: DataFrame) -> DataFrame:
    """Distinct (feed, url) endpoints named by stored responses."""
    return responses.select("feed", "url").where(F.col("url").isNotNull()).distinct()


def poll_stream(
    spark: SparkSession, endpoints: DataFrame, ticks: int | None = None, timeout: float = 10.0, parallelism: int | None = None
) -> DataFrame:
    """Stream of fetches of every endpoint (feed, url), once per micro-batch.

    The query's trigger sets the time between ticks. ``ticks`` ends the fetching
    after so many. Each tick is joined with the endpoints of the known feeds,
    which are dealt to ``parallelism`` tasks (by default one per core).
    """
    stored = materialise(endpoints.select("feed", "url").distinct(), "endpoints")
    tick = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).option("numPartitions", 1).load()
    if ticks is not None:
        tick = tick.where(F.col("value") < ticks)
    asked = tick.select(F.col("value").alias("tick"), F.explode(F.lit(list(FEEDS))).alias("feed"))
    dealt = asked.join(stored, "feed").repartition(parallelism or spark.sparkContext.defaultParallelism, "url")
    fetch_batch = _fetch_batches(timeout)

    def with_tick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for res in fetch_batch(iter([pdf[["feed", "url"]]])):
                res.insert(0, "tick", pdf["tick"].to_numpy())
                yield res

    return dealt.mapInPandas(with_tick, POLLED_SCHEMA)


def start_polling(polled: DataFrame, folder: str, checkpoint: str, interval: str = "60 seconds") -> StreamingQuery:
    """Fetch on every ``interval`` and store the responses in ``folder``.

    Readers see a tick once all its responses are stored, and never two versions.
    """
    return (
        polled.writeStream.format("parquet")
        .option("path", folder)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=interval)
        .start()
    )


def read_polled_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the stored responses. Its offsets name files, so a micro-batch that
    runs again works on the bodies that it had before."""
    return spark.readStream.schema(POLLED_SCHEMA).parquet(folder)
