"""Exact top-k search by inner product with MaxScore.

A vector's dimensions are the query's terms. A term's bound is the most it can
add to any row of a shard. Terms whose bounds together can't lift a row into
the top k are non-essential: a row is a candidate only if an essential term adds
to its score, and the other terms are read only while it can still compete.

Rows are read in blocks, the longest vectors first. Each block raises the score
to beat, and the next one has bounds of its own, so its terms are split anew.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.vectors import RESULT, candidates, matrix, ranked

# Up to so many shards for parallel work, unless that leaves a shard too few rows to skip any.
SHARDS = 16
LEAST_ROWS = 2048
SHARD_ROWS = 32_768
QUERY_BLOCK = 8192
# Rows of a shard's first block, which sets the first threshold; each further block is twice as long.
FIRST_ROWS = 256
# Non-essential terms read between two cuts of the candidates.
PROBED_AT_ONCE = 8


class Block:
    """Some rows by term, with each term's largest and smallest value."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray) -> None:
        self.ids, self.terms = ids, np.ascontiguousarray(rows.T)
        self.high, self.low = self.terms.max(axis=1, initial=0), self.terms.min(axis=1, initial=0)

    def competitive(self, query: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the rows that reach ``threshold``, and of some that don't."""
        bounds = np.maximum(query * self.high, query * self.low)
        order = np.argsort(-bounds, kind="stable")
        rest = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)  # what the terms from each place on can add
        essential = int(np.argmax(rest < threshold)) if (rest < threshold).any() else len(order)
        first, others = order[:essential], order[essential:]
        at, lists = np.arange(len(self.ids)), self.terms[first]
        if len(others):
            # Rows that no essential term adds to stay under the threshold.
            at = np.flatnonzero((lists * np.sign(query[first])[:, None] > 0).any(axis=0))
            lists = lists[:, at]
        partial = query[first] @ lists
        for i in range(0, len(others), PROBED_AT_ONCE):
            alive = partial + rest[essential + i] >= threshold
            at, partial = at[alive], partial[alive]
            probed = others[i : i + PROBED_AT_ONCE]
            partial = partial + query[probed] @ self.terms[np.ix_(probed, at)]
        return self.ids[at], partial


class Shard:
    """Rows in blocks, the longest vectors first."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray) -> None:
        order = np.lexsort((ids, -(rows.astype(float) ** 2).sum(axis=1)))
        self.blocks, start, size = [], 0, FIRST_ROWS
        while start < len(order):
            # A last block that would be short joins the one before it.
            end = start + size if start + 2 * size < len(order) else len(order)
            self.blocks.append(Block(ids[order[start:end]], rows[order[start:end]]))
            start, size = end, 2 * size

    def top(self, query: np.ndarray, own: int, k: int) -> list[tuple[int, int]]:
        """The ``k`` best (score, id) for a query, ties to smaller ids, ``own`` left out."""
        ids, scores, threshold = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=query.dtype), -math.inf
        for block in self.blocks:
            found, reached = block.competitive(query, threshold)
            others = found != own
            ids, scores = np.concatenate([ids, found[others]]), np.concatenate([scores, reached[others]])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            threshold = scores[-1] if len(scores) == k else -math.inf
        return [(int(score), int(vec_id)) for score, vec_id in zip(scores, ids)]


def _search(k: int):
    def search(data: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int]] = []
        if data.num_rows and queries.num_rows:
            rows, asked = matrix(data.column("v"), np.int64), matrix(queries.column("v"), np.int64)
            # Doubles multiply faster and are exact as long as no sum can pass 2**53.
            largest = float(np.abs(rows).max(initial=0)) * float(np.abs(asked).max(initial=0)) * max(1, rows.shape[1])
            kind = np.float64 if largest < 2**53 else np.int64
            shard = Shard(data.column("id").to_numpy(), rows.astype(kind))
            for query, vector in zip(queries.column("id").to_pylist(), asked.astype(kind)):
                found += [(query, vec_id, score) for score, vec_id in shard.top(vector, query, k)]
        columns = [pa.array([row[i] for row in found], pa.int64()) for i in range(3)]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    return search


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10, vec_id: str = "vec_id", vector: str = "v") -> DataFrame:
    """The ``k`` rows with the largest inner product for each query, exactly.

    Both tables hold an id and an array of whole numbers. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id and a
    row is never its own result. Rows with a null id, a null vector or a null
    component take no part; vectors are compared only with those of their own
    length. Repeated rows count once. An empty table gives no rows.

    Rows are dealt over shards of bounded size and every block of queries visits
    every shard; each pair sends back ``k`` rows per query.
    """
    data, asked = _usable(vectors, vec_id, vector), _usable(queries, vec_id, vector)
    n = data.count()
    shards = max(1, min(SHARDS, n // LEAST_ROWS), math.ceil(n / SHARD_ROWS))
    blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))

    dealt = F.pmod(F.xxhash64("id", F.lit("shard")), F.lit(shards)).cast("int")
    block = F.pmod(F.xxhash64("id", F.lit("block")), F.lit(blocks)).cast("int")
    rows = candidates(data, k).select("*", dealt.alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    copies = asked.select("*", block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    group = ["length", "shard", "block"]
    found = (
        rows.withColumn("length", F.size("v")).groupBy(*group)
        .cogroup(copies.withColumn("length", F.size("v")).groupBy(*group))
        .applyInArrow(_search(k), RESULT.format("long"))
    )
    return ranked(found, k, F.col("score").desc())


def _usable(rows: DataFrame, vec_id: str, vector: str) -> DataFrame:
    whole = F.forall(vector, lambda x: x.isNotNull())
    rows = rows.filter(F.col(vec_id).isNotNull() & F.col(vector).isNotNull() & whole)
    return rows.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("v")).distinct()
