"""Indicator, label and fold rules on small bar series built here, with a
one-hour bucket so every window crosses bucket boundaries, checked against
the row-by-row versions in :mod:`tests.brute` and against the rules directly."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from candlewick.operators import folds as fold_ops
from candlewick.operators import indicators as ind
from candlewick.operators import labels as lab
from candlewick.operators.series import DAY_MS, SeriesLayout, drop_halo, materialize, number_rows, row_window
from candlewick.schemas import BAR_SCHEMA
from tests import brute
from tests.compare import assert_same

KEY = ["symbol", "timestamp"]
HOURLY = SeriesLayout(bucket_ms=DAY_MS // 24, partitions=5)


def _walk(symbol: str, n: int, seed: int, start: dt.datetime) -> list[tuple]:
    """A made-up random-walk series with flat stretches, zero-volume bars, a
    null close and gaps of one to three hours."""
    rnd = random.Random(seed)
    rows, price, t = [], 100.0, start
    for i in range(n):
        if rnd.random() < 0.03:
            t += dt.timedelta(hours=rnd.randint(1, 3))
        flat = 40 <= i < 60
        step = 0.0 if flat else rnd.gauss(0, 0.6)
        close = round(price + step, 2)
        high = round(max(price, close) + (0 if flat else rnd.random() * 0.3), 2)
        low = round(min(price, close) - (0 if flat else rnd.random() * 0.3), 2)
        volume = 0.0 if rnd.random() < 0.05 else round(rnd.random() * 50, 3)
        rows.append((symbol, t, price, high, low, None if i == n - 40 else close, volume, rnd.randint(0, 30), volume / 3))
        price = close
        t += dt.timedelta(minutes=5)
    return rows


def _rows() -> list[tuple]:
    start = dt.datetime(2024, 3, 1, 22, 0)
    return _walk("AAAUSDT", 400, 1, start) + _walk("BBBUSDT", 150, 2, start) + _walk("CCCUSDT", 10, 3, start)


@pytest.fixture(scope="module")
def bars_pd():
    return pd.DataFrame(_rows(), columns=BAR_SCHEMA.fieldNames())


@pytest.fixture(scope="module")
def bars(spark):
    return spark.createDataFrame(_rows(), BAR_SCHEMA)


def _f32(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in ["open", "high", "low", "close", "volume", "taker_buy_base"]:
        out[c] = out[c].astype("float32").astype("float64")
    return out


def test_features_match_across_bucket_edges(bars, bars_pd):
    got = ind.feature_table(bars, HOURLY).toPandas()
    assert_same(got, brute.features(_f32(bars_pd)), KEY)


def test_warmup_drops_thirteen_rows_and_short_series_vanish(bars):
    got = ind.feature_table(bars, HOURLY).groupBy("symbol").count().toPandas().set_index("symbol")["count"]
    assert "CCCUSDT" not in got.index
    assert got["BBBUSDT"] <= 150 - 13


def test_flat_window_gives_rsi_zero(bars):
    rows = ind.rsi_table(bars, layout=HOURLY).filter("symbol = 'AAAUSDT'").orderBy("timestamp").toPandas()
    assert rows["feature_rsi"].iloc[55:60].eq(0).all()
    first = ind.atr_table(bars, layout=HOURLY).filter("symbol = 'AAAUSDT'").orderBy("timestamp").first()
    src = bars.filter("symbol = 'AAAUSDT'").orderBy("timestamp").first()
    assert first["true_range"] == pytest.approx(src["high"] - src["low"])


def test_labels_match_across_bucket_edges(bars, bars_pd):
    feats = ind.feature_table(bars, HOURLY)
    got = lab.barrier_outcomes(feats, HOURLY).toPandas()
    want = brute.labels(brute.features(_f32(bars_pd)))[KEY + ["horizon", "censored", "touch_offset", "target"]]
    assert_same(got[list(want.columns)], want, KEY)
    tail = got.sort_values(KEY).groupby("symbol").tail(8)
    assert tail["target"].eq(0).all() and tail["censored"].all()


def test_zero_atr_and_unchanged_close_hits_the_profit_target(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [("FLATUSDT", start + dt.timedelta(minutes=5 * i), 1.0, 1.0, 1.0, 1.0, 1.0, 1, 0.5) for i in range(60)]
    feats = ind.feature_table(spark.createDataFrame(rows, BAR_SCHEMA), HOURLY)
    got = lab.triple_barrier_labels(feats, HOURLY).orderBy("timestamp").toPandas()
    n = len(got)
    assert n == 60 - 13
    assert got["target"].iloc[: n - 16].eq(1).all()
    assert got["target"].iloc[n - 8 :].eq(0).all()


def test_folds_skip_short_series_and_leave_the_remainder(bars, bars_pd):
    labelled = lab.triple_barrier_labels(ind.feature_table(bars, HOURLY), HOURLY)
    got = fold_ops.walk_forward_folds(labelled, HOURLY).toPandas()
    want = brute.folds(brute.labels(brute.features(_f32(bars_pd))))
    assert_same(got[["symbol", "timestamp", "fold", "role"]], want, ["symbol", "timestamp", "fold"])


def test_layout_does_not_change_results(bars):
    coarse = lab.triple_barrier_labels(ind.feature_table(bars)).toPandas()
    fine = lab.triple_barrier_labels(ind.feature_table(bars, HOURLY), HOURLY).toPandas()
    # The exponential mean is summed in different blocks, so it agrees to
    # rounding; the distance from it is a small difference of close numbers.
    assert_same(fine, coarse, KEY, rtol=1e-12, atol=1e-9)


def test_dense_series_get_short_buckets(spark, bars):
    """A made-up series of one-second bars beside the five-minute ones."""
    start = dt.datetime(2024, 3, 1)
    rows = [("SECUSDT", start + dt.timedelta(seconds=i), *[50.0 + (i * i) % 17] * 4, i % 7 + 0.5, i % 5, i % 3 + 0.25) for i in range(6000)]
    mixed = bars.union(spark.createDataFrame(rows, BAR_SCHEMA))
    small = SeriesLayout(bucket_rows=500, partitions=5)
    counts = number_rows(mixed, small).groupBy("symbol", "_bucket").count().groupBy("symbol").agg(F.max("count"), F.count("*"))
    counts = {r[0]: r[1:] for r in counts.collect()}
    assert counts["SECUSDT"][0] <= 500 and counts["AAAUSDT"][1] <= 2
    got = lab.triple_barrier_labels(ind.feature_table(mixed, small), small).toPandas()
    assert_same(got, lab.triple_barrier_labels(ind.feature_table(mixed)).toPandas(), KEY, rtol=1e-12, atol=1e-8)


def test_input_order_and_partitioning_do_not_change_results(bars):
    shuffled = bars.repartition(7).orderBy(F.rand(3))
    base = lab.triple_barrier_labels(ind.feature_table(bars, HOURLY), HOURLY).toPandas()
    again = lab.triple_barrier_labels(ind.feature_table(shuffled, HOURLY), HOURLY).toPandas()
    assert_same(again, base, KEY, rtol=1e-12, atol=1e-9)


def test_symbols_do_not_affect_each_other(bars):
    alone = ind.feature_table(bars.filter("symbol = 'BBBUSDT'"), HOURLY).toPandas()
    together = ind.feature_table(bars, HOURLY).filter("symbol = 'BBBUSDT'").toPandas()
    assert_same(alone, together, KEY, rtol=1e-12)


def test_rsi_stays_between_zero_and_hundred(bars):
    rsi = ind.rsi_table(bars, layout=HOURLY).toPandas()["feature_rsi"].dropna()
    assert rsi.between(0, 100).all()


def _plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString() + df._jdf.queryExecution().executedPlan().toString()


def test_rows_are_read_once_before_they_are_numbered(spark, bars):
    reads = spark.sparkContext.accumulator(0)

    def seen(row):
        reads.add(1)
        return row

    numbered = drop_halo(number_rows(spark.createDataFrame(bars.rdd.map(seen), bars.schema), before=2))
    assert reads.value == bars.count()
    by_hand = bars.toPandas().sort_values(KEY)
    by_hand["_pos"] = by_hand.groupby("symbol").cumcount()
    assert_same(numbered.select(*KEY, "_pos").toPandas(), by_hand[[*KEY, "_pos"]], KEY)


def test_saved_rows_are_not_shuffled_or_sorted_again(bars):
    rows = materialize(drop_halo(number_rows(bars, HOURLY, before=2)), keep_order=True)
    plan = _plan(rows.withColumn("total", F.sum("volume").over(row_window(HOURLY))))
    assert "Window" in plan and "Exchange" not in plan and "Sort" not in plan


def test_touches_are_found_by_compiled_expressions(bars):
    assert "lambda" not in _plan(lab.label_rows(bars.withColumn("atr", F.lit(1.0)), HOURLY))


def test_folds_are_looked_up_by_compiled_expressions(bars):
    assert "lambda" not in _plan(fold_ops.assign_folds(bars.withColumns({"_pos": F.lit(3), "_n": F.lit(20)})))
