"""One classifier for all symbols, validated on folds of calendar months.

The rows of all symbols don't fit into a task, but boosted trees on histograms
see only how many rows of each class fall into each combination of bins. Spark
cuts the features into 64 bins and counts; a fold then has at most 64**3 counted
combinations, and one task fits its model from these, whatever the number of rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.operators.boosting import CLASSES, ROUNDS, Forest, fit_counts
from candlewick.operators.folds import FOLDS
from candlewick.plans.training import MODEL_SCHEMA, TRAINING_SCHEMA, forest_from_rows
from candlewick.schemas import MODEL_FEATURES
from candlewick.sources.storage import read_by_symbol, saved, write_table

# A power of two. Bins hold about equally many training rows.
POOLED_BINS = 64

POOLED_SCHEMA = T.StructType([f for f in MODEL_SCHEMA.fields if f.name not in ("symbol", "digest")])

CODES = [f"bin_{c}" for c in MODEL_FEATURES]
COUNTS = [f"n_{label}" for label in range(CLASSES)]


def _known(value: str) -> Column:
    return F.when(~F.isnan(value), F.col(value))


def feature_cuts(train: DataFrame) -> DataFrame:
    """Per fold, the ascending values at which each feature is cut into bins."""
    shares = [i / POOLED_BINS for i in range(1, POOLED_BINS)]
    cuts = [F.array_distinct(F.percentile_approx(_known(c), shares)) for c in MODEL_FEATURES]
    none = F.array().cast("array<double>")
    return train.groupBy("fold").agg(*[F.coalesce(cut, none).alias(c) for cut, c in zip(cuts, MODEL_FEATURES)])


def bin_of(value: Column, cuts: Column) -> Column:
    """How many of the ascending ``cuts`` lie below ``value``, by binary search; 0 for null."""
    steps = F.array(*[F.lit(POOLED_BINS >> i) for i in range(1, POOLED_BINS.bit_length())])
    return F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(F.get(cuts, at + step - 1) < value, step).otherwise(0))


def binned_counts(train: DataFrame, cuts: DataFrame) -> DataFrame:
    """Rows of each class per fold and combination of bins."""
    limits = cuts.select("fold", *[F.col(c).alias(f"cuts_{c}") for c in MODEL_FEATURES])
    # One row per fold, so the broadcast doesn't grow with the data.
    rows = train.join(F.broadcast(limits), "fold")
    codes = [bin_of(_known(c), F.col(f"cuts_{c}")).alias(code) for c, code in zip(MODEL_FEATURES, CODES)]
    counts = [F.count_if(F.col("label") == label).alias(n) for label, n in enumerate(COUNTS)]
    return rows.select("fold", "label", *codes).groupBy("fold", *CODES).agg(*counts)


def fit_pooled(train: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """The trees of one model per fold, fitted on the fold's training rows of all symbols."""
    cuts = saved(feature_cuts(train), "feature-cuts")

    def fit(rows: pd.DataFrame, cuts: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(CODES)
        limits = [np.asarray(cuts[c].iloc[0], dtype=float) for c in MODEL_FEATURES]
        model = fit_counts(rows[CODES].to_numpy().T, limits, rows[COUNTS].to_numpy(float), rounds)
        fold, trees = int(cuts["fold"].iloc[0]), zip(model.feature.tolist(), model.limit.tolist(), model.leaf.tolist())
        return pd.DataFrame([(fold, i, *tree) for i, tree in enumerate(trees)], columns=POOLED_SCHEMA.fieldNames())

    counted = binned_counts(train, cuts).groupBy("fold")
    return counted.cogroup(cuts.groupBy("fold")).applyInPandas(fit, POOLED_SCHEMA)


def load_pooled(trees: DataFrame) -> dict[int, Forest]:
    """Models by fold. Their size is set by the rounds and depth of the trees, not by the data."""
    return {int(fold): forest_from_rows(own) for fold, own in trees.toPandas().groupby("fold")}


def predict_pooled(rows: DataFrame, models: dict[int, Forest]) -> DataFrame:
    """``rows`` with ``prediction``, the class that their fold's model gives; rows of folds without a model go."""

    @F.pandas_udf("int")
    def predicted(fold: pd.Series, *features: pd.Series) -> pd.Series:
        x = np.column_stack([f.to_numpy(float) for f in features])
        found = np.zeros(len(x), dtype=np.int32)
        for own in fold.unique():
            at = (fold == own).to_numpy()
            found[at] = models[own].predict(x[at])
        return pd.Series(found)

    return rows.filter(F.col("fold").isin(list(models))).withColumn("prediction", predicted("fold", *MODEL_FEATURES))


def run_pooled(spark: SparkSession, training: DataFrame, root: str, rounds: int = ROUNDS) -> DataFrame:
    """Fit and score every fold of ``training`` (as from
    :func:`candlewick.operators.folds.month_training_rows`).

    The last fold's model is kept at ``{root}/model`` as the one for all symbols;
    without training rows in that fold, an earlier model stays. Returns
    one row per fold and symbol with test rows, with the accuracy for the symbol
    and, weighted by rows, for all symbols of the fold.
    """
    rows = saved(training.select(*TRAINING_SCHEMA.fieldNames()), "pooled-rows")
    trees = saved(fit_pooled(rows.filter("role = 'train'"), rounds), "pooled-models")
    final = trees.filter(F.col("fold") == FOLDS - 1)
    if not final.isEmpty():
        write_table(final, f"{root}/model")
    scored = predict_pooled(rows.filter("role = 'test'"), load_pooled(trees))
    correct = F.count_if(F.col("prediction") == F.col("label")).alias("correct")
    tested = scored.groupBy("fold", "symbol").agg(F.count(F.lit(1)).alias("n_test"), correct)
    trained = rows.filter("role = 'train'").groupBy("fold", "symbol").agg(F.count(F.lit(1)).alias("n_train"))
    fold = Window.partitionBy("fold")
    return tested.join(trained, ["fold", "symbol"], "left").select(
        "fold",
        "symbol",
        F.coalesce("n_train", F.lit(0)).alias("n_train"),
        "n_test",
        (F.col("correct") / F.col("n_test")).alias("accuracy"),
        (F.sum("correct").over(fold) / F.sum("n_test").over(fold)).alias("fold_accuracy"),
    )


def final_pooled_model(spark: SparkSession, root: str) -> Forest:
    """The model for all symbols that the last run under ``root`` kept."""
    return load_pooled(read_by_symbol(spark, f"{root}/model", POOLED_SCHEMA))[FOLDS - 1]
