"""Triple-barrier labels with a volume-dependent horizon.

For feature row i of a symbol with n feature rows:

* ``vol_mean`` is the mean volume of rows i-19..i (null when i < 19) and the
  horizon is 8 rows when volume beats it, else 16;
* a row with i + horizon >= n is censored and gets 0, even when a barrier is
  touched in the rows that remain;
* otherwise the closes of rows i+1..i+horizon are scanned in order: the first
  close >= take_profit gives +1, the first <= stop_loss gives -1 (take-profit
  tested first on the same row), no touch gives 0.

The barriers are those of a long position: close + pt * atr and
close - sl * atr. Only closes are tested, never highs or lows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.columns import barrier_levels, dynamic_horizon
from candlewick.operators.series import DEFAULT_LAYOUT, SeriesLayout, drop_halo, full_mean, number_rows, row_window
from candlewick.schemas import FEATURE_COLUMNS, LABELLED_COLUMNS

PT_MULTIPLIER = 2.0
SL_MULTIPLIER = 1.0
FAST_HORIZON = 8
SLOW_HORIZON = 16
VOLUME_WINDOW = 20


def label_rows(
    features: DataFrame,
    layout: SeriesLayout = DEFAULT_LAYOUT,
    pt: float = PT_MULTIPLIER,
    sl: float = SL_MULTIPLIER,
    fast: int = FAST_HORIZON,
    slow: int = SLOW_HORIZON,
    volume_window: int = VOLUME_WINDOW,
) -> DataFrame:
    """Feature rows with vol_mean, horizon, take_profit, stop_loss, censored,
    touch_offset, target and the close and time at which a long position
    would exit (null while neither a barrier nor the horizon is reached), plus internal ``_pos``/``_n``/``_bucket``."""
    longest = max(fast, slow)
    rows = number_rows(features, layout, before=volume_window - 1, after=longest)
    w = row_window(layout)
    rows = rows.withColumn("vol_mean", full_mean(F.col("volume").cast("double"), volume_window, layout))
    rows = rows.withColumn("_future", F.collect_list(F.col("close").cast("double")).over(w.rowsBetween(1, longest)))
    rows = rows.withColumn("_times", F.collect_list("timestamp").over(w.rowsBetween(1, longest)))
    rows = drop_halo(rows)
    rows = rows.withColumn("horizon", dynamic_horizon("volume", "vol_mean", fast, slow))
    take_profit, stop_loss = barrier_levels("close", "atr", pt, sl)
    rows = rows.withColumn("take_profit", take_profit).withColumn("stop_loss", stop_loss)
    rows = rows.withColumn("censored", F.col("_pos") + F.col("horizon") >= F.col("_n"))
    touches = []
    for k in range(1, longest + 1):
        c = F.get("_future", F.lit(k - 1))
        touches.append(F.when((F.col("horizon") >= k) & ((c >= F.col("take_profit")) | (c <= F.col("stop_loss"))), k))
    rows = rows.withColumn("_first", F.coalesce(*touches))
    rows = rows.withColumn("touch_offset", F.when(~F.col("censored"), F.col("_first")).cast("int"))
    target = (
        F.when(F.col("censored") | F.col("touch_offset").isNull(), F.lit(0))
        .when(F.get("_future", F.col("_first") - 1) >= F.col("take_profit"), F.lit(1))
        .otherwise(F.lit(-1))
        .cast("long")
    )
    last = (F.coalesce("_first", F.when(~F.col("censored"), F.col("horizon"))) - 1).cast("int")
    rows = rows.withColumn("exit_close", F.get("_future", last)).withColumn("exit_time", F.get("_times", last))
    return rows.withColumn("target", target).drop("_future", "_times", "_first")


def triple_barrier_labels(
    features: DataFrame,
    layout: SeriesLayout = DEFAULT_LAYOUT,
    pt: float = PT_MULTIPLIER,
    sl: float = SL_MULTIPLIER,
) -> DataFrame:
    """Every feature row and column plus ``target`` in {-1, 0, 1}."""
    return label_rows(features, layout, pt, sl).select(*LABELLED_COLUMNS)


def dynamic_horizon_table(features: DataFrame, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Per feature row: vol_mean over 20 feature rows and the look-ahead, 8 or 16."""
    return label_rows(features, layout).select("symbol", "timestamp", "vol_mean", F.col("horizon").cast("int"))


def barrier_levels_table(
    features: DataFrame, pt: float = PT_MULTIPLIER, sl: float = SL_MULTIPLIER
) -> DataFrame:
    """Per feature row: the take-profit and stop levels of a long position."""
    take_profit, stop_loss = barrier_levels("close", "atr", pt, sl)
    return features.select("symbol", "timestamp", take_profit.alias("take_profit"), stop_loss.alias("stop_loss"))


def barrier_outcomes(features: DataFrame, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Per feature row: horizon, censoring, bars until the first touch, target."""
    return label_rows(features, layout).select(
        "symbol",
        "timestamp",
        F.col("horizon").cast("int"),
        "censored",
        "touch_offset",
        "target",
    )


def label_uniqueness(outcomes: DataFrame, layout: SeriesLayout = DEFAULT_LAYOUT, longest: int = SLOW_HORIZON) -> DataFrame:
    """How little each label overlaps its neighbours, as a training weight.

    A label that isn't censored spans the rows after its own up to the first
    touch or the horizon. ``uniqueness`` is the mean, over these rows, of one
    divided by the number of labels whose span holds the row.
    """
    span = F.when(~F.col("censored"), F.coalesce("touch_offset", "horizon"))
    rows = number_rows(outcomes.withColumn("span_bars", span.cast("int")), layout, before=longest, after=longest)
    w = row_window(layout)
    earlier = F.collect_list(F.struct("_pos", "span_bars")).over(w.rowsBetween(-longest, -1))
    rows = rows.withColumn("_overlap", F.size(F.filter(earlier, lambda label: label["_pos"] + label["span_bars"] >= F.col("_pos"))))
    rows = rows.withColumn("_ahead", F.collect_list("_overlap").over(w.rowsBetween(1, longest)))
    shares = F.transform(F.slice("_ahead", 1, F.col("span_bars")), lambda n: 1.0 / n)
    mean = F.aggregate(shares, F.lit(0.0), lambda total, x: total + x) / F.col("span_bars")
    labels = drop_halo(rows).filter(F.col("span_bars").isNotNull())
    return labels.select("symbol", "timestamp", "span_bars", "target", mean.alias("uniqueness"))
