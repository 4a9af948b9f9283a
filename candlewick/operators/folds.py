"""Sliding walk-forward folds over labelled rows.

A symbol's n labelled rows, in timestamp order, form 8 blocks of b = n div 8
rows; the last n mod 8 rows are unused. Fold f (0..3) trains on blocks
f..f+3 and tests on block f+4, so training length is fixed, folds slide, and
there is no gap between training and test rows. A symbol with b = 0 has no
folds.

Models shared by all symbols need folds that end at the same time for every
symbol: these are cut by calendar month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.operators.series import DEFAULT_LAYOUT, SeriesLayout, number_rows
from candlewick.schemas import MODEL_FEATURES

BLOCKS = 8
TRAIN_BLOCKS = 4
FOLDS = 4

# Monthly folds: twelve months of training, the next three for testing, and the next fold three months later.
FIRST_MONTH = dt.date(2023, 1, 1)
TRAIN_MONTHS = 12
TEST_MONTHS = 3


def assign_folds(
    rows: DataFrame,
    blocks: int = BLOCKS,
    train_blocks: int = TRAIN_BLOCKS,
    folds: int = FOLDS,
) -> DataFrame:
    """One row per (row, fold) it belongs to, with ``fold`` and ``role``.

    Needs ``_pos`` and ``_n`` (position and series length) on every row.
    """
    b = F.floor(F.col("_n") / blocks)
    block = F.when(b > 0, F.floor(F.col("_pos") / b)).cast("int")
    parts = [
        [(f, "train") for f in range(folds) if f <= i < f + train_blocks] + [(f, "test") for f in range(folds) if i == f + train_blocks]
        for i in range(blocks)
    ]
    return _in_folds(rows, block, parts)


def _in_folds(rows: DataFrame, block: Column, parts: list[list[tuple[int, str]]]) -> DataFrame:
    """Each row once per (fold, role) that ``parts`` lists for the number of its block; none for other numbers."""
    kind = "array<struct<fold:int,role:string>>"
    listed = [F.array(*[F.struct(F.lit(f).alias("fold"), F.lit(role).alias("role")) for f, role in part]).cast(kind) for part in parts]
    member = F.get(F.array(*listed), block)
    return (
        rows.withColumn("_fold", F.explode(member))
        .withColumn("fold", F.col("_fold.fold").cast("int"))
        .withColumn("role", F.col("_fold.role"))
        .drop("_fold")
    )


def folded_rows(labelled: DataFrame, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Labelled rows tagged with their folds; numbers the rows first if needed."""
    if "_pos" not in labelled.columns:
        labelled = number_rows(labelled, layout)
    return assign_folds(labelled)


def walk_forward_folds(labelled: DataFrame, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """(symbol, timestamp, fold, role) for every fold a labelled row belongs to."""
    return folded_rows(labelled, layout).select("symbol", "timestamp", "fold", "role")


def training_rows(labelled: DataFrame, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Model-ready rows per fold: the three feature columns in schema order and
    ``label = target + 1`` (classes 0, 1, 2 for -1, 0, +1)."""
    return _model_rows(folded_rows(labelled, layout))


def month_training_rows(labelled: DataFrame, first_month: dt.date = FIRST_MONTH, folds: int = FOLDS) -> DataFrame:
    """Like :func:`training_rows`, but every fold covers the same months of all symbols.

    With months counted from 0 at ``first_month``, fold f trains on months 3f to
    3f + 11 and tests on 3f + 12 to 3f + 14. Other months are unused.
    """
    month = (F.year("timestamp") - first_month.year) * 12 + F.month("timestamp") - first_month.month
    parts = [[] for _ in range((folds - 1) * TEST_MONTHS + TRAIN_MONTHS + TEST_MONTHS)]
    for f in range(folds):
        start = f * TEST_MONTHS
        for i in range(start, start + TRAIN_MONTHS + TEST_MONTHS):
            parts[i].append((f, "train" if i < start + TRAIN_MONTHS else "test"))
    return _model_rows(_in_folds(labelled, month, parts))


def _model_rows(rows: DataFrame) -> DataFrame:
    return rows.select(
        "symbol",
        "timestamp",
        "fold",
        "role",
        *MODEL_FEATURES,
        (F.col("target") + 1).cast("int").alias("label"),
    )


def fold_class_balance(training: DataFrame) -> DataFrame:
    """Rows per (symbol, fold, role, label) that occurs."""
    return training.groupBy("symbol", "fold", "role", "label").agg(F.count(F.lit(1)).cast("long").alias("n"))
