"""Reproducible shuffled shards from a permutation of global row numbers.

Rows get gapless numbers by their content. A Feistel network over two digits
permutes the numbers; a result outside the range is permuted again until it
falls inside (cycle walking). Shard and slot follow from the permuted number,
so any row's place can be computed without moving the table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from candlewick.llm.frames import set_aside, without

ROUNDS = 8
# Numbers outside the range are fewer than one per row of the digit grid. With up to
# 64 of them, 64 walks always suffice; beyond that the chance of a longer walk is under 64**-64.
WALKS = 64
# Rows per block that one task numbers.
BLOCK_ROWS = 250_000


def permuted(number: Column, n: int, seed: int) -> Column:
    """The place of ``number`` in a pseudo-random permutation of 0 to n - 1."""
    rows = max(1, math.isqrt(max(n - 1, 0)) + 1)
    cols = max(1, -(-n // rows))

    def one_round(digits: Column, i: Column) -> Column:
        left, right = digits["l"], digits["r"]
        return F.when(
            i % 2 == 0, F.struct(F.pmod(left + F.pmod(F.xxhash64(F.lit(seed), i, right), F.lit(rows)), F.lit(rows)).alias("l"), right.alias("r"))
        ).otherwise(
            F.struct(left.alias("l"), F.pmod(right + F.pmod(F.xxhash64(F.lit(seed), i, left), F.lit(cols)), F.lit(cols)).alias("r"))
        )

    def network(x: Column) -> Column:
        start = F.struct(F.floor(x / cols).cast("long").alias("l"), F.pmod(x, F.lit(cols)).cast("long").alias("r"))
        return F.aggregate(
            F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, one_round, lambda d: d["l"] * F.lit(cols).cast("long") + d["r"]
        )

    def walk(x: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(WALKS)), x, lambda at, _: F.when(at < n, at).otherwise(network(at))
        )

    once = F.transform(F.array(network(number.cast("long"))), lambda x: F.when(x < n, x).otherwise(walk(x)))
    return F.get(once, F.lit(0))


def numbered_rows(df: DataFrame, n: int) -> DataFrame:
    """``df`` with gapless numbers from 0 in ``row``, by content and not by file order.

    Equal rows are counted before the shuffle, get one run of numbers and are
    expanded again, so many copies of a row load no task. Blocks are
    chosen by hash; only one row per block is summed in one place.
    """
    blocks = max(1, -(-n // BLOCK_ROWS))
    names = df.columns
    block = F.pmod(F.xxhash64(*names), F.lit(blocks)).alias("_block")
    counted = df.groupBy(*names).agg(F.count(F.lit(1)).alias("_copies")).select("*", block)
    totals = counted.groupBy("_block").agg(F.sum("_copies").alias("_total"))
    before = W.orderBy("_block").rowsBetween(W.unboundedPreceding, -1)
    offsets = totals.select("_block", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    inside = W.partitionBy("_block").orderBy(*names).rowsBetween(W.unboundedPreceding, W.currentRow)
    ends = counted.withColumn("_end", F.sum("_copies").over(inside)).join(offsets, "_block")
    last = F.col("_offset") + F.col("_end") - 1
    return ends.select(*names, F.explode(F.sequence(last - F.col("_copies") + 1, last)).alias("row"))


def shard_rows(df: DataFrame, shards: int, seed: int = 17) -> DataFrame:
    """Every row of ``df`` with its ``shard`` (0 to ``shards`` - 1) and ``slot``.

    Shards differ by at most one row and slots are gapless from 0. The result
    depends only on the rows' values, the seed and the shard count. All columns
    take part in the numbering, so pass ids and digests and join long texts by
    id where they are written. Null values and repeated rows are legal
    (repeated rows get places of their own); an empty table gives no rows.
    Columns named ``shard``, ``slot`` or ``row`` are replaced.
    """
    df, own_names = set_aside(
        df.select(*without(df, ["shard", "slot", "row"])), ["_block", "_copies", "_total", "_offset", "_end", "_place"]
    )
    n = df.count()
    place = numbered_rows(df, n).withColumn("_place", permuted(F.col("row"), n, seed))
    return place.select(
        *df.columns,
        F.pmod("_place", F.lit(shards)).cast("int").alias("shard"),
        F.floor(F.col("_place") / shards).cast("long").alias("slot"),
    ).withColumnsRenamed(own_names)
