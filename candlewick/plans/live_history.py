"""Archived bars continued by live candles, and scored with saved models."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.operators.indicators import feature_table
from candlewick.operators.folds import FOLDS
from candlewick.plans.training import MODEL_SCHEMA, forest_from_rows
from candlewick.schemas import BAR_COLUMNS, BAR_SCHEMA, MODEL_FEATURES
from candlewick.sources.storage import read_by_symbol, write_by_symbol

EXTENDED_SCHEMA = T.StructType([*BAR_SCHEMA.fields, T.StructField("source", T.StringType())])

SCORED_COLUMNS = ["symbol", "timestamp", "close", *MODEL_FEATURES, "atr"]
SCORED_SCHEMA = "symbol string, timestamp timestamp_ntz, close float, " + ", ".join(
    f"{c} double" for c in [*MODEL_FEATURES, "atr"]
) + ", prediction int"


def extend_history(spark: SparkSession, archived: DataFrame, live: DataFrame, path: str) -> DataFrame:
    """Write archived bars and the live ones that no archive has yet to ``path``.

    A later run over newly landed archives writes their bars in place of the
    live ones of the same time.
    """
    missing = live.join(archived.select("symbol", "timestamp"), ["symbol", "timestamp"], "left_anti")
    both = archived.select(*BAR_COLUMNS, F.lit("archive").alias("source")).union(
        missing.select(*BAR_COLUMNS, F.lit("live").alias("source"))
    )
    write_by_symbol(both, path, EXTENDED_SCHEMA.fieldNames())
    return read_by_symbol(spark, path, EXTENDED_SCHEMA)


def score_live_bars(spark: SparkSession, extended: DataFrame, models: str) -> DataFrame:
    """Features of every live bar on top of its symbol's history, with the class
    that the last-fold model stored at ``models`` predicts. Symbols without a
    model give no rows.
    """
    live = extended.filter(F.col("source") == "live").select("symbol", "timestamp")
    return score_rows(spark, feature_table(extended).join(live, ["symbol", "timestamp"], "left_semi"), models)


def score_rows(spark: SparkSession, features: DataFrame, models: str) -> DataFrame:
    """Feature rows with the class that their symbol's last-fold model predicts.

    Rows are scored by symbol and month, so a long series fills no single task.
    """
    features = features.select(*SCORED_COLUMNS)
    month = F.date_format("timestamp", "yyyy-MM").alias("month")
    last = read_by_symbol(spark, models, MODEL_SCHEMA).filter(F.col("fold") == FOLDS - 1)
    needed = last.join(features.select("symbol", month).distinct(), "symbol")

    def score(rows: pd.DataFrame, trees: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or trees.empty:
            return pd.DataFrame(columns=[*SCORED_COLUMNS, "prediction"])
        found = forest_from_rows(trees).predict(rows[MODEL_FEATURES].to_numpy(float))
        return rows[SCORED_COLUMNS].assign(prediction=found)

    key = ["symbol", "month"]
    grouped = features.select("*", month).groupBy(*key).cogroup(needed.groupBy(*key))
    return grouped.applyInPandas(score, SCORED_SCHEMA)
