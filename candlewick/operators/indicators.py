"""Order-flow, trend, momentum and volatility indicators of bar series.

Every window counts rows of a symbol's series in timestamp order; gaps in
time are not filled. Arithmetic is in double precision on the stored values.

* ``volume_delta`` = taker_buy_base - (volume - taker_buy_base), and
  ``feature_cvd`` its running sum from the first bar, never reset;
* ``ema_200``, the bias-adjusted exponential mean of close (span 200), and
  ``feature_dist_ema_200``, the close's percentage distance from it;
* ``diff``, ``gain``, ``loss``, their simple 14-row means and ``feature_rsi``;
* ``true_range`` and ``atr``, its simple 14-row mean.

The feature table keeps the bars with no null in any column, which drops each
symbol's first 13 rows (its warm-up).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.columns import ema_distance, gain_loss, rsi, true_range, volume_delta
from candlewick.operators.series import (
    DEFAULT_LAYOUT,
    SeriesLayout,
    add_ema,
    add_running_sum,
    drop_halo,
    full_mean,
    materialize,
    number_rows,
    row_window,
)
from candlewick.schemas import BAR_COLUMNS, FEATURE_COLUMNS

RSI_PERIOD = 14
ATR_PERIOD = 14
EMA_SPAN = 200


def price_windows(
    bars: DataFrame,
    layout: SeriesLayout = DEFAULT_LAYOUT,
    rsi_period: int = RSI_PERIOD,
    atr_period: int = ATR_PERIOD,
) -> DataFrame:
    """Numbered bars with diff, gain, loss, avg_gain, avg_loss, feature_rsi,
    true_range and atr.

    The rolling means look ``period - 1`` rows back over values that
    themselves need the previous close, so each bucket receives ``period``
    halo rows from the buckets before it.
    """
    reach = max(rsi_period, atr_period)
    rows = number_rows(bars, layout, before=reach)
    w = row_window(layout)
    prev_close = F.lag("close").over(w)
    rows = rows.withColumn("_prev_close", prev_close.cast("double"))
    rows = rows.withColumn("diff", F.col("close").cast("double") - F.col("_prev_close"))
    gain, loss = gain_loss("diff")
    rows = rows.withColumn("gain", gain).withColumn("loss", loss)
    rows = rows.withColumn("true_range", true_range("high", "low", "_prev_close"))
    rows = (
        rows.withColumn("avg_gain", full_mean("gain", rsi_period, layout))
        .withColumn("avg_loss", full_mean("loss", rsi_period, layout))
        .withColumn("atr", full_mean("true_range", atr_period, layout))
    )
    rows = rows.withColumn("feature_rsi", rsi("avg_gain", "avg_loss"))
    return drop_halo(rows).drop("_prev_close")


def indicator_rows(
    bars: DataFrame,
    layout: SeriesLayout = DEFAULT_LAYOUT,
    span: float = EMA_SPAN,
) -> DataFrame:
    """Every bar with all indicator columns (and internal layout columns), no row dropped."""
    rows = materialize(price_windows(bars, layout), keep_order=True)
    rows = rows.withColumn("volume_delta", volume_delta("volume", "taker_buy_base"))
    rows = add_running_sum(rows, "volume_delta", "feature_cvd", layout)
    rows = add_ema(rows, "close", "ema_200", span, layout)
    return rows.withColumn("feature_dist_ema_200", ema_distance("close", "ema_200"))


def cumulative_volume_delta(bars: DataFrame, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Per bar: volume_delta and its running total feature_cvd."""
    rows = number_rows(bars, layout)
    rows = rows.withColumn("volume_delta", volume_delta("volume", "taker_buy_base"))
    rows = add_running_sum(rows, "volume_delta", "feature_cvd", layout)
    return rows.select("symbol", "timestamp", "volume_delta", "feature_cvd")


def ema(bars: DataFrame, span: float = EMA_SPAN, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Per bar: the bias-adjusted exponential mean of close, ``ema_200``."""
    rows = add_ema(number_rows(bars, layout), "close", "ema_200", span, layout)
    return rows.select("symbol", "timestamp", "ema_200")


def ema_distance_table(bars: DataFrame, span: float = EMA_SPAN, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Per bar: ``feature_dist_ema_200``, the close's percentage distance from its mean."""
    rows = add_ema(number_rows(bars, layout), "close", "ema_200", span, layout)
    rows = rows.withColumn("feature_dist_ema_200", ema_distance("close", "ema_200"))
    return rows.select("symbol", "timestamp", "feature_dist_ema_200")


def rsi_table(bars: DataFrame, period: int = RSI_PERIOD, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Per bar: diff, gain, loss, their simple means and feature_rsi."""
    rows = price_windows(bars, layout, rsi_period=period, atr_period=period)
    return rows.select("symbol", "timestamp", "diff", "gain", "loss", "avg_gain", "avg_loss", "feature_rsi")


def atr_table(bars: DataFrame, period: int = ATR_PERIOD, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Per bar: true_range and atr, its simple mean over ``period`` rows."""
    rows = price_windows(bars, layout, rsi_period=period, atr_period=period)
    return rows.select("symbol", "timestamp", "true_range", "atr")


def drop_warmup(rows: DataFrame) -> DataFrame:
    """Keep rows with no null in any bar or indicator column.

    This tests for null only: a NaN would be kept, so numbers are parsed
    without NaN at ingest.
    """
    keep = F.lit(True)
    for c in FEATURE_COLUMNS:
        keep = keep & F.col(c).isNotNull()
    return rows.filter(keep)


def feature_table(bars: DataFrame, layout: SeriesLayout = DEFAULT_LAYOUT, span: float = EMA_SPAN) -> DataFrame:
    """The 20-column feature table: bars plus indicators, warm-up rows dropped."""
    return drop_warmup(indicator_rows(bars.select(*BAR_COLUMNS), layout, span)).select(*FEATURE_COLUMNS)
