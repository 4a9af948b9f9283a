"""Ingest, indicators, labels and folds against the row-by-row versions in
:mod:`tests.brute`, on the small tables and on the copy with nulls, repeated
rows and repeated keys."""

from __future__ import annotations

import pandas as pd
import pytest

from candlewick.plans import queries as q
from tests import brute
from tests.compare import assert_same

KEY = ["symbol", "timestamp"]


@pytest.fixture(scope="module")
def expected(table_dir):
    requests = pd.read_parquet(f"{table_dir}/history_symbols.parquet")
    archives = pd.read_parquet(f"{table_dir}/kline_archives.parquet")
    status, union, bars = brute.ingest(requests, archives)
    feats = brute.features(bars)
    labelled = brute.labels(feats)
    return {
        "status": status,
        "union": union,
        "bars": bars,
        "indicators": brute.indicators(bars),
        "features": feats,
        "labels": labelled,
        "folds": brute.folds(labelled),
    }


def test_archive_status(spark, table_dir, expected):
    got = q.archive_status(spark, table_dir).toPandas()
    cols = ["symbol", "year", "month", "status", "n_lines"]
    assert_same(got[cols], expected["status"][cols], ["symbol", "year", "month"])


def test_union_months_keeps_duplicates(spark, table_dir, expected):
    want = expected["union"]
    got = q.union_months(spark, table_dir).toPandas()
    assert_same(got[list(want.columns)], want, ["symbol", "year", "month", "line_no"])


def test_ingest_history(spark, table_dir, expected):
    got = q.ingest_history(spark, table_dir).toPandas()
    assert_same(got, expected["bars"], KEY)


def test_bar_counts_include_symbols_without_bars(spark, table_dir, expected):
    got = q.bar_counts(spark, table_dir).toPandas()
    requested = pd.read_parquet(f"{table_dir}/history_symbols.parquet")["symbol"].unique()
    counts = expected["bars"].groupby("symbol").size()
    assert sorted(got["symbol"]) == sorted(requested)
    for row in got.itertuples():
        assert row.n_bars == int(counts.get(row.symbol, 0))


@pytest.mark.parametrize(
    "name, cols",
    [
        ("atr", ["true_range", "atr"]),
        ("rsi", ["diff", "gain", "loss", "avg_gain", "avg_loss", "feature_rsi"]),
        ("cumulative_volume_delta", ["volume_delta", "feature_cvd"]),
    ],
)
def test_indicator(spark, table_dir, expected, name, cols):
    got = getattr(q, name)(spark, table_dir).toPandas()
    assert_same(got, expected["indicators"][KEY + cols], KEY)


def test_ema_is_the_adjusted_mean(spark, table_dir, expected):
    got = q.ema(spark, table_dir).toPandas()
    assert_same(got, expected["indicators"][KEY + ["ema_200"]], KEY, rtol=1e-12)


def test_feature_table(spark, table_dir, expected):
    got = q.feature_table(spark, table_dir).toPandas()
    assert_same(got, expected["features"], KEY)


def test_triple_barrier_labels(spark, table_dir, expected):
    got = q.triple_barrier_labels(spark, table_dir).toPandas()
    want = expected["labels"][list(got.columns)]
    assert_same(got, want, KEY)


def test_barrier_outcomes(spark, table_dir, expected):
    got = q.barrier_outcomes(spark, table_dir).toPandas()
    want = expected["labels"][KEY + ["horizon", "censored", "touch_offset", "target"]]
    assert_same(got[list(want.columns)], want, KEY)


def test_label_counts_sum_to_feature_rows(spark, table_dir, expected):
    got = q.label_counts(spark, table_dir).toPandas()
    want = expected["labels"].groupby(["symbol", "target"]).size().rename("n").reset_index()
    assert_same(got, want, ["symbol", "target"])


def test_walk_forward_folds(spark, table_dir, expected):
    got = q.walk_forward_folds(spark, table_dir).toPandas()
    assert_same(got[["symbol", "timestamp", "fold", "role"]], expected["folds"], ["symbol", "timestamp", "fold"])


def test_label_tail_is_the_latest_rows(spark, table_dir, expected):
    got = q.label_tail(spark, table_dir).toPandas()
    labelled = expected["labels"].sort_values(KEY)
    want = labelled.groupby("symbol").tail(15)[["symbol", "timestamp", "close", "target"]]
    assert_same(got, want, KEY)
