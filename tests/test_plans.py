"""Physical-plan properties that keep the jobs cheap at scale: partial
aggregation before shuffles, a per-task top-k before the tail shuffle,
pruned scans, and checked broadcasts of small sides."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from candlewick.operators import ingest, reports
from candlewick.operators.joins import join_small
from candlewick.sources.tables import read_table
from candlewick.streaming import live


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedupe_combines_before_the_shuffle(spark):
    rows = [("A", 2024, 1, i, dt.datetime(2024, 1, 1), 1.0, 1.0, 1.0, 1.0, 1.0, 1, 1.0, "5m") for i in range(5)]
    months = spark.createDataFrame(
        rows,
        "symbol string, year int, month int, line_no bigint, timestamp timestamp_ntz, open float, high float, "
        "low float, close float, volume float, number_of_trades int, taker_buy_base float, interval string",
    )
    plan = _plan(ingest.dedupe_bars(months))
    assert "partial_min_by" in plan
    assert ingest.dedupe_bars(months).count() == 1


def test_label_tail_limits_each_task_before_the_shuffle(spark):
    labelled = spark.range(300).select(
        F.concat(F.lit("S"), (F.col("id") % 3).cast("string")).alias("symbol"),
        F.timestamp_seconds(F.col("id") * 300).cast("timestamp_ntz").alias("timestamp"),
        F.lit(1.0).cast("float").alias("close"),
        F.lit(0).cast("long").alias("target"),
    )
    tail = reports.label_tail(labelled)
    assert tail.count() == 45
    assert "WindowGroupLimit" in _plan(tail) and "Partial" in _plan(tail)


def test_live_scan_reads_only_needed_columns_and_latest_combines(spark, small_dir):
    latest = live.latest_candle(live.closed_candles(read_table(spark, small_dir, "kline_messages")))
    plan = _plan(latest)
    assert "partial_max_by" in plan
    assert "ReadSchema: struct<seq:bigint,value:string>" in plan


def test_small_sides_are_broadcast_only_under_the_bound(spark):
    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    assert "BroadcastExchange" in _plan(join_small(big, small, "k"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        unbroadcast = join_small(big, small, "k", max_rows=5)
        assert "BroadcastExchange" not in _plan(unbroadcast)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
