"""Class scores, feature drift and signal returns against worked or row-by-row values."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlewick.operators import evaluation
from candlewick.operators.series import SeriesLayout
from candlewick.schemas import MODEL_FEATURES

START = dt.datetime(2024, 1, 1)


def test_accuracy_by_class(spark):
    pairs = [(0, 0), (0, 2), (2, 2), (2, 2)]
    preds = spark.createDataFrame([("A", 0, *p) for p in pairs], "symbol string, fold int, label int, prediction int")
    rows = evaluation.accuracy_by_class(preds).orderBy("label").collect()
    assert [tuple(r)[2:] for r in rows] == [
        (0, 2, 1, 1, 1.0, 0.5, 0.75),
        (1, 0, 0, 0, None, None, 0.75),
        (2, 2, 3, 2, pytest.approx(2 / 3), 1.0, 0.75),
    ]


def test_feature_drift(spark):
    values = {"train": [1.0, 3.0, 5.0], "test": [0.5, 5.0 + 1e-12, 7.0, 2.0]}
    rows = [("A", 1, role, *[x * (i + 1) for i in range(3)]) for role, xs in values.items() for x in xs]
    schema = "symbol string, fold int, role string, " + ", ".join(f"{c} double" for c in MODEL_FEATURES)
    found = {r["feature"]: r for r in evaluation.feature_drift(spark.createDataFrame(rows, schema)).collect()}
    assert set(found) == set(MODEL_FEATURES)
    for i, name in enumerate(MODEL_FEATURES):
        got = found[name]
        assert (got["n_outside"], got["n_test"]) == (2, 4)
        want = [x * (i + 1) for x in (1, 5, 3, 0.5, 7, np.mean(values["test"]))]
        names = ["train_min", "train_max", "train_mean", "test_min", "test_max", "test_mean"]
        assert [got[n] for n in names] == pytest.approx(want)


def test_signal_returns_equal_a_walk_over_closes(spark):
    rnd = random.Random(3)
    closes = [0.0 if i == 30 else 100 + rnd.randint(-40, 40) / 8 for i in range(90)]
    volumes = [float(rnd.randint(1, 9)) for _ in closes]
    rows = [("A", START + dt.timedelta(minutes=5 * i), c, v, 1.5) for i, (c, v) in enumerate(zip(closes, volumes))]
    features = spark.createDataFrame(rows, "symbol string, timestamp timestamp_ntz, close float, volume float, atr double")
    classes = [rnd.randint(0, 2) for _ in closes]
    preds = [("A", i // 45, rows[i][1], 0, classes[i]) for i in range(90)]
    preds = spark.createDataFrame(preds, "symbol string, fold int, timestamp timestamp_ntz, label int, prediction int")

    want = {0: [], 1: []}
    exits = {}
    for i, close in enumerate(closes):
        busy = i >= 19 and volumes[i] > np.mean(volumes[i - 19 : i + 1])
        horizon = 8 if busy else 16
        if i + horizon >= len(closes) or close <= 0:
            continue
        hits = [j for j in range(i + 1, i + horizon + 1) if closes[j] >= close + 3 or closes[j] <= close - 1.5]
        end = hits[0] if hits else i + horizon
        want[i // 45].append((closes[end] / close - 1, classes[i] == 2))
        exits[rows[i][1]] = rows[end][1]

    trades = evaluation.predicted_trades(preds, features, SeriesLayout(bucket_ms=3_600_000))
    got = {r["fold"]: r for r in evaluation.signal_returns(trades).collect()}
    for fold, made in want.items():
        signalled = [x for x, on in made if on]
        assert (got[fold]["n_trades"], got[fold]["n_signals"]) == (len(made), len(signalled))
        assert got[fold]["mean_return"] == pytest.approx(np.mean([x for x, _ in made]))
        assert got[fold]["signal_return"] == pytest.approx(np.mean(signalled))
    record = evaluation.signalled_trades(trades).collect()
    assert len(record) == sum(on for made in want.values() for _, on in made)
    assert all(r["exit_time"] == exits[r["entry_time"]] for r in record)


def test_trades_go_on_where_the_record_ends(spark):
    """A made-up series with many signals, simulated at once and in two steps."""
    rnd = random.Random(8)
    price, made = 100.0, []
    for i in range(200):
        price += rnd.gauss(0, 0.8)
        made.append((START + dt.timedelta(minutes=5 * i), price, float(rnd.randint(1, 9)), 1.0))
    rows = spark.createDataFrame(made, "timestamp timestamp_ntz, close double, volume double, atr double").selectExpr("'A' symbol", "*")
    signals = rows.filter("second(timestamp) = 0 and minute(timestamp) % 15 = 0")

    def until(frame, i):
        return frame.filter(F.col("timestamp") <= F.lit(made[i][0]))

    whole = evaluation.simulated_trades(signals, rows).orderBy("entry_time").collect()
    recorded = None
    for i in (60, 61, 140, 199):
        recorded = evaluation.simulated_trades(until(signals, i), until(rows, i), recorded).checkpoint()
    assert recorded.orderBy("entry_time").collect() == whole

    closes, at = [m[1] for m in made], {m[0]: i for i, m in enumerate(made)}
    free = 0
    for trade in whole:
        i = at[trade["entry_time"]]
        mean = np.mean([m[2] for m in made[i - 19 : i + 1]]) if i >= 19 else None
        horizon = 8 if mean is not None and made[i][2] > mean else 16
        hits = [j for j in range(i + 1, min(i + horizon, 199) + 1) if closes[j] >= closes[i] + 2 or closes[j] <= closes[i] - 1]
        end = hits[0] if hits else i + horizon if i + horizon < 200 else None
        assert i >= free and trade["exit_time"] == (None if end is None else made[end][0])
        assert (trade["outcome"] == "open") == (end is None) and (trade["outcome"] == "timeout") == (end is not None and not hits)
        free = end if end is not None else 200
    assert len(whole) > 10
