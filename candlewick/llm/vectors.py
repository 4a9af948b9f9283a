"""What the vector searches share: usable rows, top candidates and their merge."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

RESULT = "query_id long, vec_id long, score {}"


def is_finite(vector: Column) -> Column:
    """Whether a vector is present and holds finite numbers only."""
    ok = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & ok, F.lit(False))


def candidates(rows: DataFrame, k: int) -> DataFrame:
    """``rows`` (id, v) without those that can't be among any query's ``k`` results.

    Equal vectors are equally near to every query and ties go to smaller ids, so
    of each distinct vector only the ``k`` + 1 smallest ids can appear (one may
    be the query's own). Each task cuts its copies down before the shuffle.
    """
    order = W.partitionBy("v").orderBy("id")
    return rows.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= k + 1).drop("_n")


def matrix(column: pa.ChunkedArray | pa.Array, dtype: type) -> np.ndarray:
    """A list column whose rows have one length as a two-dimensional array."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def ranked(found: DataFrame, k: int, best: Column) -> DataFrame:
    """The best ``k`` rows of each query over all groups that were searched."""
    order = W.partitionBy("query_id").orderBy(best, "vec_id")
    top = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return top.select("query_id", "rank", "vec_id", "score")
