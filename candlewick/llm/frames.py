"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.session import ensure_checkpoint_dir

ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
# Whole texts that a Python worker takes at once. Spark's default of 10,000 suits numbers, not documents.
TEXTS_AT_ONCE = 1000


def without(df: DataFrame, names: list[str]) -> list[Column]:
    """Columns of ``df`` except those named, whatever their letter case."""
    taken = {name.lower() for name in names}
    return [F.col(f"`{c}`") for c in df.columns if c.lower() not in taken]


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, or what it takes to tell it from the columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def set_aside(df: DataFrame, names: list[str]) -> tuple[DataFrame, dict[str, str]]:
    """``df`` without columns of these names, which an operator needs for itself.

    Such columns are renamed; the second value names them back at the end.
    """
    moved = {c: unused_name(df, f"{c}_own") for c in df.columns if c.lower() in names}
    return df.withColumnsRenamed(moved), {new: old for old, new in moved.items()}


def with_fields(df: DataFrame, result: Column, names: list[str]) -> DataFrame:
    """``df`` plus the fields ``names`` of the struct column ``result``.

    A column of ``df`` that already has one of these names is replaced.
    """
    kept = without(df, names)
    holder = unused_name(df, "_made")
    made = df.select(*kept, result.alias(holder))
    return made.select(*kept, *[F.col(f"{holder}.{name}").alias(name) for name in names])


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the session's shared checkpoint folder and read back,
    so that later steps neither recompute it nor depend on one executor."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def send_few_texts(spark: SparkSession) -> None:
    """Lower the session's rows per Arrow batch to ``TEXTS_AT_ONCE``; a smaller setting stays."""
    rows = int(spark.conf.get(ARROW_ROWS))
    if rows <= 0 or rows > TEXTS_AT_ONCE:
        spark.conf.set(ARROW_ROWS, TEXTS_AT_ONCE)


def hash_unit(*cols: Column) -> Column:
    """A uniform number in [0, 1) that depends on the given columns only."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / F.lit(float(2**53))


def learned_from(doc_id: str, folds: int, held_out: int) -> Column:
    """Whether a row may teach a model: its crc32 remainder is not the held-out one."""
    return ~is_held_out(doc_id, folds, held_out)


def is_held_out(doc_id: str, folds: int, held_out: int) -> Column:
    """Whether crc32 of the id as text leaves the held-out remainder; false for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == held_out, F.lit(False))
