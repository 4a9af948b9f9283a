"""Small reports over labelled and feature tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.schemas import LABELLED_COLUMNS

TAIL_ROWS = 15


def label_counts(labelled: DataFrame) -> DataFrame:
    """Labelled rows per (symbol, target): profit target first, stop first, or neither."""
    return labelled.groupBy("symbol", "target").agg(F.count(F.lit(1)).cast("long").alias("n"))


def label_tail(labelled: DataFrame, k: int = TAIL_ROWS) -> DataFrame:
    """The ``k`` latest labelled rows of every symbol: timestamp, close, target.

    Each task keeps only its own top ``k`` per symbol before the shuffle, so
    at most ``k`` rows per symbol and task are exchanged.
    """
    latest = Window.partitionBy("symbol").orderBy(F.col("timestamp").desc())
    ranked = labelled.select("symbol", "timestamp", "close", "target").withColumn("_r", F.row_number().over(latest))
    return ranked.filter(F.col("_r") <= k).drop("_r")


def labels_in_range(labelled: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Labelled rows with ``start <= timestamp < end``.

    ``labelled`` must be computed on each symbol's full history; the range is
    applied afterwards so indicators and labels never depend on it.
    """
    lo = F.lit(start.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    hi = F.lit(end.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return labelled.filter((F.col("timestamp") >= lo) & (F.col("timestamp") < hi)).select(*LABELLED_COLUMNS)


def latest_indicators(features: DataFrame) -> DataFrame:
    """Each symbol's most recent feature row: close and indicator state."""
    cols = ["close", "feature_cvd", "ema_200", "feature_dist_ema_200", "feature_rsi", "atr"]
    latest = features.groupBy("symbol").agg(F.max_by(F.struct("timestamp", *cols), "timestamp").alias("_r"))
    return latest.select("symbol", F.col("_r.timestamp").alias("timestamp"), *[F.col(f"_r.{c}").alias(c) for c in cols])


def horizon_label_counts(outcomes: DataFrame) -> DataFrame:
    """Labels per (symbol, horizon, target), with how many were censored."""
    return outcomes.groupBy("symbol", "horizon", "target").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.sum(F.col("censored").cast("long")).cast("long").alias("n_censored"),
    )
