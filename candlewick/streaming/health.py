"""Lost and late candles of the live feed, per watched symbol and hour.

The stream keeps when each candle was first received. Every micro-batch records
the candles that it has added or found earlier, so frames that arrive late
correct hours that were already reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.operators.joins import join_small
from candlewick.sources.archives import MAX_EPOCH_MS
from candlewick.sources.storage import read_by_symbol, write_partitions
from candlewick.streaming.live import candle_frames, start_stateful, watched_symbols

INTERVAL = "5m"
INTERVAL_MS = 300_000

CANDLE_SCHEMA = T.StructType(
    [T.StructField("symbol", T.StringType()), T.StructField("open_ms", T.LongType()), T.StructField("received_at", T.TimestampType())]
)


def received_candles(messages: DataFrame, watchlist: DataFrame) -> DataFrame:
    """When each closed candle of a watched symbol was first received, by upper-cased symbol."""
    frames = candle_frames(messages).withColumn("symbol", F.upper("symbol"))
    valid = (F.col("interval") == INTERVAL) & F.col("open_ms").between(0, MAX_EPOCH_MS - 1) & (F.col("open_ms") % INTERVAL_MS == 0)
    watched = join_small(frames.filter(valid), watched_symbols(watchlist), "symbol", "left_semi")
    return watched.groupBy("symbol", "open_ms").agg(F.min("received_at").alias("received_at"))


def start_feed_watch(messages: DataFrame, watchlist: DataFrame, sink_path: str, checkpoint_path: str, trigger: dict | None = None):
    """Start the job that records received candles under ``sink_path``. It may be stopped and started again."""

    def record(batch: DataFrame, batch_id: int) -> None:
        write_partitions(batch.withColumn("batch", F.lit(batch_id)), sink_path, ["batch"], whole_symbols=False)

    writer = received_candles(messages, watchlist).writeStream.outputMode("update").foreachBatch(record)
    writer = writer.option("checkpointLocation", checkpoint_path).trigger(**(trigger or {"availableNow": True}))
    return start_stateful(messages.sparkSession, writer)


def feed_health(candles: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Due, received and missing candles of every watched symbol and hour, and the longest delay.

    A candle is due for all watched symbols once any of them has it.
    """
    first = candles.groupBy("symbol", "open_ms").agg(F.min("received_at").alias("received_at"))
    hour = F.floor(F.col("open_ms") / 3_600_000)
    due = first.select("open_ms").distinct().groupBy(hour.alias("_hour")).agg(F.count(F.lit(1)).alias("n_due"))
    delay = (F.unix_micros("received_at") - (F.col("open_ms") + INTERVAL_MS) * 1000) / 1e6
    received = first.groupBy("symbol", hour.alias("_hour")).agg(F.count(F.lit(1)).alias("_n"), F.max(delay).alias("max_delay_seconds"))
    start, end = due.agg(F.min("_hour"), F.max("_hour")).first()
    hours = F.sequence(F.lit(start or 0).cast("long"), F.lit(end or 0).cast("long"))
    expected = watched_symbols(watchlist).select("symbol", F.explode(hours).alias("_hour")).join(F.broadcast(due), "_hour")
    n = F.coalesce("_n", F.lit(0)).cast("long")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return expected.join(received, ["symbol", "_hour"], "left").select(
        "symbol", F.timestamp_add("HOUR", F.col("_hour"), epoch).alias("hour"), "n_due",
        n.alias("n_received"), (F.col("n_due") - n).alias("n_missing"), "max_delay_seconds",
    )


def read_feed_health(spark: SparkSession, sink_path: str, watchlist: DataFrame) -> DataFrame:
    """:func:`feed_health` of all candles recorded so far."""
    return feed_health(read_by_symbol(spark, sink_path, CANDLE_SCHEMA), watchlist)
