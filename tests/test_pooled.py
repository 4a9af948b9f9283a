"""One model for all symbols: binned counts against the rows they stand for,
monthly folds by calendar, and a kept model that predicts the same."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from candlewick.operators.boosting import fit_counts, fit_forest
from candlewick.operators.folds import FOLDS, month_training_rows
from candlewick.plans import pooled
from candlewick.plans import queries as q
from candlewick.schemas import MODEL_FEATURES
from candlewick.session import scratch_root

LABELLED = "symbol string, timestamp timestamp_ntz, target long, " + ", ".join(f"{c} double" for c in MODEL_FEATURES)


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up labelled rows, one in 12 hours: the first feature sets the class. One symbol is new in 2024, some
    values are missing, and some rows lie before and after the folds."""
    rng, out = np.random.default_rng(3), []
    for symbol, start in [("OLDUSDT", dt.datetime(2022, 12, 1)), ("NEWUSDT", dt.datetime(2024, 11, 1))]:
        for i in range((dt.datetime(2025, 2, 1) - start).days * 2):
            target = int(rng.integers(-1, 2))
            noise = [None, float("nan"), float(rng.normal())][int(rng.integers(0, 3))]
            out.append((symbol, start + dt.timedelta(hours=12 * i), target, target * 5.0 + float(rng.random()), noise, 1.0))
    return spark.createDataFrame(out, LABELLED)


def test_months_of_each_fold(labelled):
    rows = month_training_rows(labelled).toPandas()
    months = rows["timestamp"].dt.strftime("%Y-%m")
    spans = months.groupby([rows["fold"], rows["role"]]).agg(["min", "max", "nunique"])
    assert spans.loc[(0, "train")].tolist() == ["2023-01", "2023-12", 12]
    assert spans.loc[(0, "test")].tolist() == ["2024-01", "2024-03", 3]
    assert spans.loc[(3, "train")].tolist() == ["2023-10", "2024-09", 12]
    assert spans.loc[(3, "test")].tolist() == ["2024-10", "2024-12", 3]


def test_counts_stand_for_their_rows(spark, labelled):
    train = month_training_rows(labelled).filter("role = 'train'").checkpoint()
    cuts = pooled.feature_cuts(train).checkpoint()
    got = pooled.binned_counts(train, cuts).toPandas()
    limits = {row["fold"]: [np.array(row[c]) for c in MODEL_FEATURES] for row in cuts.collect()}
    rows = train.toPandas()
    for fold, own in rows.groupby("fold"):
        x = own[MODEL_FEATURES].fillna(-np.inf).to_numpy(float)
        codes = np.stack([np.searchsorted(cut, column, side="left") for cut, column in zip(limits[fold], x.T)])
        wanted = pd.DataFrame(codes.T, columns=pooled.CODES).groupby([*pooled.CODES, own["label"].to_numpy()]).size()
        found = got[got["fold"] == fold].set_index(pooled.CODES)[pooled.COUNTS]
        found.columns = range(3)
        found = found.stack()
        assert found[found > 0].to_dict() == wanted.to_dict()
        assert codes.max() < pooled.POOLED_BINS and len(np.unique(codes[0])) > 40


def test_counted_copies_fit_like_single_rows():
    rng = np.random.default_rng(5)
    x = rng.integers(0, 6, size=(600, 3)).astype(float)
    y = (x[:, 0] + rng.integers(0, 2, 600)).astype(int) % 3
    cuts = [np.arange(5) + 0.5] * 3
    combos, place = np.unique(x.astype(int), axis=0, return_inverse=True)
    counts = np.zeros((len(combos), 3))
    np.add.at(counts, (place.ravel(), y), 1)
    counted = fit_counts(combos.T, cuts, counts, rounds=20)
    assert (counted.predict(x) == fit_forest(x, y, rounds=20).predict(x)).all()


def test_one_model_serves_all_symbols(spark, labelled):
    root, training = scratch_root(spark, "pooled-test"), month_training_rows(labelled).checkpoint()
    got = pooled.run_pooled(spark, training, root, rounds=10).toPandas().set_index(["fold", "symbol"])
    assert list(got.sort_index().index) == [(0, "OLDUSDT"), (1, "OLDUSDT"), (2, "OLDUSDT"), (3, "NEWUSDT"), (3, "OLDUSDT")]
    assert got.loc[(3, "NEWUSDT"), ["n_train", "n_test"]].tolist() == [0, 61 * 2]
    # The bin on each of the two borders between classes may hold rows of both.
    assert (got["fold_accuracy"] > 1 - 2 / pooled.POOLED_BINS).all()
    test = training.filter((F.col("fold") == FOLDS - 1) & (F.col("role") == "test")).toPandas()
    again = pooled.final_pooled_model(spark, root).predict(test[MODEL_FEATURES].to_numpy(float)) == test["label"]
    assert again.groupby(test["symbol"]).mean().to_dict() == got.loc[FOLDS - 1, "accuracy"].to_dict()


def test_no_training_rows_give_no_rows(spark, labelled):
    training = month_training_rows(labelled.filter("symbol = 'NEWUSDT'"))
    assert pooled.run_pooled(spark, training, scratch_root(spark, "pooled-test"), rounds=2).isEmpty()


def test_pooled_validation_of_the_tables(spark, table_dir):
    got = q.pooled_model_validation(spark, table_dir).toPandas()
    assert list(got.columns) == ["fold", "symbol", "n_train", "n_test", "accuracy", "fold_accuracy"]
    for _, fold in got.groupby("fold"):
        assert np.allclose(np.average(fold["accuracy"], weights=fold["n_test"]), fold["fold_accuracy"])
    assert len(got) and got["accuracy"].between(0, 1).all()
