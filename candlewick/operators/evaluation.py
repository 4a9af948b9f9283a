"""What walk-forward predictions are worth: per class, per feature, per trade."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators.joins import join_small
from candlewick.operators.labels import label_rows
from candlewick.operators.series import DEFAULT_LAYOUT, SeriesLayout, materialize
from candlewick.schemas import MODEL_FEATURES

CLASSES = (0, 1, 2)
# The class that stands for a profit target reached first.
LONG_CLASS = 2
# A test value this far outside the training range, relative to its bound, is rounding.
RANGE_TOLERANCE = 1e-9


def accuracy_by_class(predictions: DataFrame) -> DataFrame:
    """Precision and recall of each class per (symbol, fold), next to plain accuracy.

    Every fold has a row for each class; a ratio without a case is null.
    """
    actual, predicted = F.col("label"), F.col("prediction")
    counts = predictions.groupBy("symbol", "fold").agg(
        F.avg((actual == predicted).cast("double")).alias("accuracy"),
        F.array(*[
            F.struct(
                F.lit(c).alias("label"),
                F.count_if(actual == c).alias("n_actual"),
                F.count_if(predicted == c).alias("n_predicted"),
                F.count_if((actual == c) & (predicted == c)).alias("n_correct"),
            )
            for c in CLASSES
        ]).alias("classes"),
    )
    rows = counts.select("symbol", "fold", "accuracy", F.inline("classes"))
    return rows.select(
        "symbol", "fold", "label", "n_actual", "n_predicted", "n_correct",
        F.try_divide("n_correct", "n_predicted").alias("precision"),
        F.try_divide("n_correct", "n_actual").alias("recall"),
        "accuracy",
    )


def feature_drift(training: DataFrame) -> DataFrame:
    """Range and mean of each model feature in a fold's training and test rows,
    and how many test rows lie outside the training range, where trees can't follow."""
    features = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in MODEL_FEATURES])
    values = materialize(training).select("symbol", "fold", "role", F.inline(features))
    key = ["symbol", "fold", "feature"]
    stats = materialize(values.groupBy(*key).agg(*[
        f(F.when(F.col("role") == role, F.col("value"))).alias(f"{role}_{name}")
        for role in ("train", "test")
        for name, f in (("min", F.min), ("max", F.max), ("mean", F.avg))
    ]))
    slack = {c: RANGE_TOLERANCE * (1 + F.abs(c)) for c in ("train_min", "train_max")}
    outside = (F.col("value") < F.col("train_min") - slack["train_min"]) | (
        F.col("value") > F.col("train_max") + slack["train_max"]
    )
    tested = join_small(values.filter(F.col("role") == "test"), stats.select(*key, "train_min", "train_max"), key)
    counts = tested.groupBy(*key).agg(F.count_if(outside).alias("n_outside"), F.count(F.lit(1)).alias("n_test"))
    return stats.join(counts, key).select(*stats.columns, "n_outside", "n_test")


def predicted_trades(predictions: DataFrame, features: DataFrame, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Predictions with the long trade each row could open: ``exit_time`` and
    ``trade_return``, without costs.

    A trade enters at the row's close and exits at the first close that reaches
    a barrier, or at the horizon's end. Both are null where the history ends
    before the horizon or the close isn't positive.
    """
    entry = F.col("close").cast("double")
    exits = label_rows(features, layout).filter(~F.col("censored") & (F.col("close") > 0)).select(
        "symbol", "timestamp", "exit_time", (F.col("exit_close") / entry - 1).alias("trade_return")
    )
    return predictions.join(exits, ["symbol", "timestamp"], "left")


def signalled_trades(trades: DataFrame) -> DataFrame:
    """The trades that the models' long signals open."""
    signalled = (F.col("prediction") == LONG_CLASS) & F.col("trade_return").isNotNull()
    return trades.filter(signalled).select(
        "symbol", "fold", F.col("timestamp").alias("entry_time"), "exit_time", "trade_return"
    )


def signal_returns(trades: DataFrame) -> DataFrame:
    """Mean return per (symbol, fold) of all possible trades and of the signalled ones."""
    signalled = F.when(F.col("prediction") == LONG_CLASS, F.col("trade_return"))
    return trades.groupBy("symbol", "fold").agg(
        F.count("trade_return").alias("n_trades"),
        F.avg("trade_return").alias("mean_return"),
        F.count(signalled).alias("n_signals"),
        F.avg(signalled).alias("signal_return"),
    )


TRADE_SCHEMA = (
    "symbol string, entry_time timestamp_ntz, entry_price double, take_profit double, stop_loss double, "
    "exit_time timestamp_ntz, exit_price double, outcome string, trade_return double"
)


def _one_at_a_time(trades: pd.DataFrame) -> pd.DataFrame:
    """One symbol's trades in time order, without those that another one was still open for."""
    trades, kept, free = trades.sort_values("entry_time"), [], None
    for i, (entry, end) in enumerate(zip(trades["entry_time"], trades["exit_time"])):
        if free is None or entry >= free:
            kept.append(i)
            if pd.isna(end):
                break
            free = end
    return trades.iloc[kept]


def simulated_trades(
    signals: DataFrame, rows: DataFrame, recorded: DataFrame | None = None, layout: SeriesLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """The long trades that ``signals`` (symbol, timestamp) open, one at a time per symbol.

    ``rows`` are the feature rows of each symbol up to now. A trade ends at the
    first close that reaches a barrier or at its horizon, and stays ``open`` while
    neither has happened; the row that ends a trade may open the next one.
    Closed trades in ``recorded`` stay as they are, and an open one goes on.
    """
    entries = signals.select("symbol", "timestamp")
    if recorded is not None:
        is_open = F.col("outcome") == "open"
        start = F.coalesce(F.max(F.when(is_open, F.col("entry_time"))), F.max("exit_time")).alias("_start")
        entries = entries.union(recorded.filter(is_open).select("symbol", "entry_time")).distinct()
        entries = entries.join(recorded.groupBy("symbol").agg(start), "symbol", "left").filter("_start is null or timestamp >= _start").drop("_start")
    outcome = (
        F.when(F.col("exit_time").isNull(), "open").when(F.col("exit_close") >= F.col("take_profit"), "take_profit")
        .when(F.col("exit_close") <= F.col("stop_loss"), "stop_loss").otherwise("timeout")
    )
    entry = F.col("close").cast("double")
    trades = label_rows(rows, layout).filter("close > 0").join(entries, ["symbol", "timestamp"], "left_semi").select(
        "symbol", F.col("timestamp").alias("entry_time"), entry.alias("entry_price"), "take_profit", "stop_loss", "exit_time",
        F.col("exit_close").alias("exit_price"), outcome.alias("outcome"), (F.col("exit_close") / entry - 1).alias("trade_return"),
    )
    new = trades.groupBy("symbol").applyInPandas(_one_at_a_time, TRADE_SCHEMA)
    return new if recorded is None else recorded.filter("outcome != 'open'").unionByName(new)
