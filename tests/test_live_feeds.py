"""Polling, publishing and ingest of endpoints that are small made-up files."""

import time

import pytest
from quotewise.sources import endpoints


def made_up_endpoints(spark, folder):
    # Invented responses: good ones, a repeated key, one cut short and one missing.
    bodies = {
        "assets": '{"data":[{"id":"a","rank":"1","priceUsd":"2.5"},{"id":"b","rank":"x"}],"timestamp":1}',
        "rates": '\n{"data":[{"id":"usd","rateUsd":"1","rateUsd":"1"}]}\n',
        "exchanges": '{"data":[{"exchangeId":"e","updated":1717200000000},{"exchangeId":"old","updated":1}]}',
        "markets": '{"data":[{"exchangeId":"e"',
    }
    for feed, body in bodies.items():
        (folder / feed).write_text(body)
    rows = [(feed, f"file://{folder}/{feed}") for feed in bodies] + [("assets", f"file://{folder}/missing")]
    return spark.createDataFrame(rows, "feed string, url string")


def test_fetching_reports_bodies_and_errors(spark, tmp_path):
    found = {r["url"].rsplit("/", 1)[1]: r for r in endpoints.fetch(made_up_endpoints(spark, tmp_path)).collect()}
    assert len(found) == 5
    assert found["markets"]["body"] == '{"data":[{"exchangeId":"e"' and found["markets"]["error"] is None
    assert found["missing"]["body"] is None and "URLError" in found["missing"]["error"]
