"""Joins against small request tables (symbols, watchlists, manifests)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side with at most this many rows is broadcast to every task.
BROADCAST_MAX_ROWS = 200_000


def join_small(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join ``big`` with a side that is usually small.

    The small side is counted first; it is broadcast only when it holds at
    most ``max_rows`` rows. Beyond that the join is left to the planner
    (shuffle join, with adaptive execution splitting skewed keys).
    """
    if small.isStreaming or small.count() > max_rows:
        return big.join(small, on, how)
    return big.join(F.broadcast(small), on, how)
