"""Lenient casts and JSON parsing on hand-made edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quotewise.feeds import MARKETS
from quotewise.functions.casts import (
    boolean_label,
    epoch_millis_to_timestamp,
    integer_text,
    lenient_boolean,
    lenient_double,
    lenient_int,
)
from quotewise.operators.ingest import parsed_record


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(expr(F.col("t"))).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_lenient_int(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    got = one_column(
        spark,
        [" 7 ", "+7", "1.9", "-1.9", ".5", "1e3", "1_000", "", "abc", "3000000000", "-0", "12.", None],
        lenient_int,
    )
    assert got == [7, 7, 1, -1, None, None, None, None, None, None, 0, 12, None]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_lenient_double(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    got = one_column(spark, ["1.5", "1e3", "-2.5E-1", "1.5d", "n/a", "", "0x10", ".5", None], lenient_double)
    assert got == [1.5, 1000.0, -0.25, None, None, None, None, 0.5, None]
    nan, inf, ninf = one_column(spark, ["NaN", "Infinity", "-Infinity"], lenient_double)
    assert nan != nan and inf == float("inf") and ninf == float("-inf")


def test_lenient_boolean(spark):
    got = one_column(
        spark, ["true", "T", "yes", "y", "1", "0", "no", "FALSE", "f", "n", "on", " true", None], lenient_boolean
    )
    assert got == [True, True, True, True, True, False, False, False, False, False, None, None, None]


def test_epoch_millis_truncates_to_seconds(spark):
    got = one_column(spark, ["1735689599999", "1718000000", "x", "NaN", "1e17", "1704067200000"], epoch_millis_to_timestamp)
    assert got == [
        dt.datetime(2024, 12, 31, 23, 59, 59),
        dt.datetime(1970, 1, 20, 21, 13, 20),
        None,
        None,
        None,
        dt.datetime(2024, 1, 1, 0, 0, 0),
    ]


def test_integer_text(spark):
    got = one_column(spark, ["1718000000", " 12 ", "1.0", "1e3", "-5", None], integer_text)
    assert got == [1718000000, 12, None, None, -5, None]


def test_boolean_label(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "b boolean")
    assert [r[0] for r in df.select(boolean_label("b")).collect()] == ["TRUE", "FALSE", None]


def test_parse_record_exact_names_and_non_objects(spark):
    values = [
        '{"exchangeId":"alpha","rank":5,"priceUsd":1.5,"extra":{"x":1},"BaseId":"wrong-case"}',
        "not json",
        "[]",
        "null",
        "",
        '{"exchangeId":"a","rank":"1"',
        None,
    ]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(parsed_record(F.col("v"), MARKETS).alias("r")).select("r.*").collect()
    assert rows[0]["exchangeId"] == "alpha" and rows[0]["rank"] == "5" and rows[0]["baseId"] is None
    assert float(rows[0]["priceUsd"]) == 1.5
    for r in rows[1:]:
        assert all(r[f] is None for f in MARKETS.field_names)
