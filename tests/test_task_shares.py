"""Work is dealt over tasks by what it grows to, not by how few keys or bytes it has."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quotewise.operators import warehouse
from quotewise.sinks import export_parquet, load_parquet_into_table
from quotewise.sources.tables import read_messages, read_staging
from quotewise.sources.topics import land_in_batches, read_topics, with_delivery


def test_joined_rows_of_a_small_market_table_come_from_many_tasks(spark, data_root):
    fact = warehouse.fact_markets(*read_staging(spark, f"{data_root}/sf0.01").values(), many_snapshots=True)
    assert fact.select(F.spark_partition_id()).distinct().count() > 1


@pytest.fixture
def large_tables(spark):
    """Every table counts as too large to broadcast unasked."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_deliveries_do_not_gather_a_topic_partition_in_one_task(spark, data_root, large_tables, capsys):
    with_delivery(read_messages(spark, f"{data_root}/sf0.001"), 2).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_every_task_lands_the_messages_it_reads(spark, large_tables, tmp_path):
    # Made-up messages of one topic partition, read by six tasks.
    messages = spark.range(0, 600, 1, 6).select(
        F.lit("markets").alias("topic"), (F.col("id") / 600).cast("int").alias("partition"), F.col("id").alias("offset"),
        F.lit(dt.datetime(2024, 1, 1)).alias("timestamp"), F.lit(b"{}").alias("value"),
    )
    folder = land_in_batches(messages, f"{tmp_path}/topics", 2)
    landed = read_topics(spark, folder)
    assert sorted(row.offset for row in landed.collect()) == list(range(600))
    assert len(landed.inputFiles()) == 6


def test_a_load_has_several_tasks_for_each_core(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    export = export_parquet(spark.range(0, 1000, 1, 4 * cores), f"{tmp_path}/export")
    try:
        for loads in (1, 2):
            table = load_parquet_into_table(spark, export, "loaded_by_many_tasks", f"{tmp_path}/table")
            assert sorted(row.id for row in table.collect()) == sorted([*range(1000)] * loads)
            assert len(table.inputFiles()) >= 3 * cores * loads
        assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None
    finally:
        spark.sql("DROP TABLE IF EXISTS loaded_by_many_tasks")
