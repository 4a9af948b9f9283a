"""Connected components of a link table, by alternating star joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.frames import saved


def _lowest(edges: DataFrame) -> DataFrame:
    """Smallest neighbour per node. The added zero hides the grouping key from
    the planner: the join then shuffles both sides and can split a hot node."""
    low = edges.groupBy("u").agg(F.min("v").alias("low"))
    return low.select((F.col("u") + F.lit(0)).alias("u"), "low")


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v") % 1_000_003), F.bit_xor(F.xxhash64("u", "v"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that has a link to another node.

    ``links`` has two long columns, ``a`` and ``b``; direction, repeats and
    self-links do not matter and rows with a null are ignored. ``component``
    is the smallest node that can be reached. Each round attaches nodes to
    their smallest neighbour and is saved, so the rounds grow with the
    logarithm of the longest chain and a lost executor repeats one round.
    """
    pairs = links.filter(F.col("a") != F.col("b"))
    edges = saved(pairs.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        far = (
            both.join(_lowest(both), "u")
            .filter(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.least("low", "u").alias("v"))
            .distinct()
        )
        near = far.join(_lowest(far), "u").select(F.explode(F.array(
            F.struct(F.col("u"), F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v"))
        )).alias("e"))
        edges = saved(near.select("e.u", "e.v").filter(F.col("u") != F.col("v")).distinct())
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
