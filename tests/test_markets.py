"""Coarser bars, return correlations and label weights against plain versions."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from candlewick.operators import indicators, labels
from candlewick.plans import queries as q
from candlewick.schemas import BAR_SCHEMA
from tests.compare import assert_same
from tests.test_rules import HOURLY, _rows


@pytest.fixture(scope="module")
def bars(spark, table_dir):
    """Ingested bars and some made-up ones, which have null closes and start at the same time."""
    found = q.ingest_history(spark, table_dir).union(spark.createDataFrame(_rows(), BAR_SCHEMA)).checkpoint()
    return found, found.toPandas()


def test_label_uniqueness(spark):
    features = indicators.feature_table(spark.createDataFrame(_rows(), BAR_SCHEMA), HOURLY)
    outcomes = labels.barrier_outcomes(features, HOURLY).checkpoint()
    got = labels.label_uniqueness(outcomes, HOURLY).toPandas()
    wanted = []
    for symbol, rows in outcomes.toPandas().sort_values("timestamp").groupby("symbol"):
        rows = rows.reset_index(drop=True)
        span = rows["touch_offset"].fillna(rows["horizon"]).where(~rows["censored"])
        overlap = np.zeros(len(rows) + 1)
        for i, n in span.dropna().items():
            overlap[i + 1 : i + int(n) + 1] += 1
        for i, n in span.dropna().items():
            weight = np.mean(1 / overlap[i + 1 : i + int(n) + 1])
            wanted.append((symbol, rows["timestamp"][i], int(n), rows["target"][i], weight))
        own = got[got["symbol"] == symbol]
        assert (own["span_bars"] * own["uniqueness"]).sum() == pytest.approx((overlap > 0).sum())
    assert_same(got, pd.DataFrame(wanted, columns=["symbol", "timestamp", "span_bars", "target", "uniqueness"]), ["symbol", "timestamp"])
