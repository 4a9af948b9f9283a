"""candlewick: candlestick analytics on Spark.

Landed monthly kline archives become clean 5-minute bars; bars get order-flow,
trend, momentum and volatility indicators; feature rows get triple-barrier
labels; labelled rows feed walk-forward validated boosted-tree classifiers; and
landed live kline messages keep the latest closed candle per symbol.

Every operator is a ``DataFrame -> DataFrame`` function that works on any
number of symbols in one plan.
"""

from candlewick.session import build_session, scratch_root

__all__ = ["build_session", "scratch_root"]
