"""Column arithmetic for bars, indicators and barriers.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text accepted as an integer, and as a decimal number (optional sign, digits
# with an optional fraction, optional exponent). Anything else, including
# "NaN", "inf" and padded text, is not a number.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Milliseconds of the years 1 to 9999, which is what a timestamp can hold.
EPOCH_MS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)

# Added to the mean loss so that a window without losses does not divide by zero.
RSI_EPSILON = 1e-10


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_integer(text: Column | str) -> Column:
    """BIGINT from text that is an integer, else null."""
    text = _col(text)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column | str) -> Column:
    """DOUBLE from text that is a decimal number, else null (empty included)."""
    text = _col(text)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds as a UTC wall-clock TIMESTAMP_NTZ, independent of the session zone.

    Null where the year would lie outside 1 to 9999.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    valid = F.when(_col(ms).between(*EPOCH_MS_RANGE), _col(ms))
    return F.timestamp_add("MILLISECOND", valid, epoch)


def volume_delta(volume: Column | str = "volume", taker_buy: Column | str = "taker_buy_base") -> Column:
    """Aggressive buys minus aggressive sells: taker_buy - (volume - taker_buy)."""
    tb = _col(taker_buy).cast("double")
    return tb - (_col(volume).cast("double") - tb)


def gain_loss(diff: Column | str = "diff") -> tuple[Column, Column]:
    """(gain, loss): the positive and negative part of a price change; 0 for a null change."""
    d = _col(diff)
    gain = F.when(d > 0, d).otherwise(F.lit(0.0))
    loss = F.when(d < 0, -d).otherwise(F.lit(0.0))
    return gain, loss


def rsi(avg_gain: Column | str = "avg_gain", avg_loss: Column | str = "avg_loss") -> Column:
    """100 - 100 / (1 + avg_gain / (avg_loss + 1e-10)); a window without change gives 0."""
    return F.lit(100.0) - F.lit(100.0) / (
        F.lit(1.0) + _col(avg_gain) / (_col(avg_loss) + F.lit(RSI_EPSILON))
    )


def ema_distance(close: Column | str = "close", ema: Column | str = "ema_200") -> Column:
    """Percentage distance of the close from its exponential mean; null when the mean is 0."""
    c = _col(close).cast("double")
    e = _col(ema)
    return F.try_divide(c - e, e) * F.lit(100.0)


def true_range(high: Column | str, low: Column | str, prev_close: Column | str) -> Column:
    """Largest non-null of high - low, |high - prev_close| and |low - prev_close|."""
    h = _col(high).cast("double")
    lo = _col(low).cast("double")
    pc = _col(prev_close).cast("double")
    return F.greatest(h - lo, F.abs(h - pc), F.abs(lo - pc))


def dynamic_horizon(
    volume: Column | str = "volume",
    vol_mean: Column | str = "vol_mean",
    fast: int = 8,
    slow: int = 16,
) -> Column:
    """``fast`` bars when volume beats its mean, else ``slow`` (also for a null or equal mean)."""
    return F.when(_col(volume).cast("double") > _col(vol_mean), F.lit(fast)).otherwise(F.lit(slow))


def barrier_levels(
    close: Column | str = "close",
    atr: Column | str = "atr",
    pt: float = 2.0,
    sl: float = 1.0,
) -> tuple[Column, Column]:
    """(take_profit, stop_loss) of a long position: close + atr * pt and close - atr * sl."""
    c = _col(close).cast("double")
    a = _col(atr)
    return c + a * F.lit(float(pt)), c - a * F.lit(float(sl))
