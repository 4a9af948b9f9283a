"""Hand-worked indicator and label cases with values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from candlewick.operators import indicators as ind
from candlewick.operators import labels as lab
from candlewick.schemas import BAR_SCHEMA

START = dt.datetime(2024, 1, 1)


def _bars(spark, symbol, closes, spread=1.0):
    rows = [
        (symbol, START + dt.timedelta(minutes=5 * t), c, c + spread, c - spread, c, 10.0, 1, 6.0)
        for t, c in enumerate(closes)
    ]
    return spark.createDataFrame(rows, BAR_SCHEMA)


@pytest.mark.parametrize(
    "symbol, closes, spread, ema, gain, loss, rsi, atr, target",
    [
        ("RISE", [100.0 + t for t in range(30)], 1.0, 106.6624, 13 / 14, 0.0, 100.0, 2.0, 1),
        ("FALL", [200.0 - t for t in range(30)], 1.0, 193.3376, 0.0, 13 / 14, 0.0, 2.0, -1),
        ("FLAT", [100.0] * 30, 0.0, 100.0, 0.0, 0.0, 0.0, 0.0, 1),
    ],
)
def test_first_feature_row(spark, symbol, closes, spread, ema, gain, loss, rsi, atr, target):
    labelled = lab.triple_barrier_labels(ind.feature_table(_bars(spark, symbol, closes, spread)))
    rows = labelled.orderBy("timestamp").collect()
    assert len(rows) == 17
    first = rows[0]
    assert first["timestamp"] == START + dt.timedelta(minutes=5 * 13)
    assert first["feature_cvd"] == pytest.approx(28.0)
    assert first["ema_200"] == pytest.approx(ema, abs=1e-4)
    assert first["avg_gain"] == pytest.approx(gain)
    assert first["avg_loss"] == pytest.approx(loss)
    assert first["feature_rsi"] == pytest.approx(rsi, abs=1e-7)
    assert first["atr"] == pytest.approx(atr)
    assert first["target"] == target
    assert all(r["target"] == 0 for r in rows[1:])


def test_short_series_and_two_bar_ema(spark):
    assert ind.feature_table(_bars(spark, "SHORT", [100.0] * 13)).count() == 0
    got = ind.ema(_bars(spark, "TWO", [100.0, 101.0])).orderBy("timestamp").collect()
    assert [r["ema_200"] for r in got] == pytest.approx([100.0, 100.5025], abs=1e-4)


def _features(spark, closes, volumes):
    rows = [
        ("CASE", START + dt.timedelta(minutes=5 * i), closes[i], 1.0, volumes[i])
        for i in range(len(closes))
    ]
    return spark.createDataFrame(rows, "symbol string, timestamp timestamp_ntz, close double, atr double, volume double")


@pytest.mark.parametrize(
    "changes, volume_changes, ups, downs",
    [
        ({1: 99.0, 2: 102.0}, {}, [1], [0, 2]),
        ({30: 102.0}, {20: 100.0}, [14, 15, 16, 17, 18, 19, 21, 22, 23], []),
        ({17: 102.0}, {5: 100.0}, list(range(1, 17)), [17]),
    ],
)
def test_label_cases(spark, changes, volume_changes, ups, downs):
    closes = [changes.get(i, 100.0) for i in range(40)]
    volumes = [volume_changes.get(i, 10.0) for i in range(40)]
    got = lab.label_rows(_features(spark, closes, volumes)).orderBy("timestamp").collect()
    targets = [r["target"] for r in got]
    assert [i for i, t in enumerate(targets) if t == 1] == ups
    assert [i for i, t in enumerate(targets) if t == -1] == downs
