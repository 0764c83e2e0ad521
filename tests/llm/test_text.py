"""Texts reach the workers in portions of bounded size."""

import pyarrow as pa
from pyspark.sql import functions as F

from quotewise.llm import text


def test_a_worker_handles_two_megabytes_of_text_at_once(spark):
    docs = text.numbered(spark.range(0, 600, 1, 1).withColumn("text", F.repeat(F.lit("word "), 2000)))
    sizes = text.map_texts(docs, lambda texts: {"held": pa.array([sum(map(len, texts))] * len(texts), pa.int64())}, "held long")
    rows, most = sizes.agg(F.count("*"), F.max("held")).first()
    assert rows == 600
    assert most <= 2 << 20
