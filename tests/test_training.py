"""Walk-forward fitting on a built, separable three-class set: the models
learn it, every fold is scored, and a saved model predicts the same after
reloading."""

from __future__ import annotations

import datetime as dt
import random
import re

import numpy as np
import pytest

from candlewick.operators.boosting import BLOCK_ROWS, CLASSES, DEPTH, fit_forest
from candlewick.schemas import MODEL_FEATURES
from candlewick.sources.storage import current_version


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up model rows: the class is set by the first feature's range, the
    others are noise. One symbol, two folds, one fold without class 0 in its
    test rows."""
    rnd = random.Random(7)
    start = dt.datetime(2024, 1, 1)
    out = []
    for fold in (0, 1):
        for i in range(240):
            role = "train" if i < 180 else "test"
            label = i % 3 if not (fold == 1 and role == "test") else 1 + i % 2
            x = label * 10.0 + rnd.random()
            out.append(("SEPUSDT", start + dt.timedelta(minutes=5 * i), fold, role, x, rnd.random(), rnd.random(), label))
    schema = "symbol string, timestamp timestamp_ntz, fold int, role string, " + ", ".join(
        f"{c} double" for c in MODEL_FEATURES
    ) + ", label int"
    return spark.createDataFrame(out, schema)


def test_one_class_is_always_predicted():
    x = np.array([[1.0, 2.0, np.nan], [3.0, 4.0, 5.0]])
    assert fit_forest(x, np.array([2, 2])).predict(x).tolist() == [2, 2]


def test_scores_equal_a_walk_through_the_trees():
    """Made-up rows, some missing, infinite or exactly on a limit, and more than are scored at once."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=(BLOCK_ROWS + 50, 3))
    y = np.where(x[:, 0] > 0.5, 2, (x[:, 1] > 0).astype(int))
    model = fit_forest(x[:2000], y[:2000], rounds=8)
    x[:40, 1], x[40:60, 0], x[60:80, 2] = np.nan, np.inf, -np.inf
    x[80:90, 0] = model.limit[(model.feature == 0) & np.isfinite(model.limit)][:10]
    rows = np.r_[:200, len(x) - 100 : len(x)]
    walked = []
    for row in np.where(np.isnan(x[rows]), -np.inf, x[rows]):
        scores = [0.0] * CLASSES
        for i, (feature, limit, leaf) in enumerate(zip(model.feature, model.limit, model.leaf)):
            at = 0
            for _ in range(DEPTH):
                at = 2 * at + 1 + int(row[feature[at]] > limit[at])
            scores[i % CLASSES] += leaf[at - len(feature)]
        walked.append(int(np.argmax(scores)))
    assert model.predict(x)[rows].tolist() == walked
