"""Approximate nearest neighbours along shifted Hilbert curves.

Vectors are projected to a few dimensions and ordered along a Hilbert curve,
several times with other projections and shifts. Every ordering is cut into
ranges of about equal size; a query is compared with the vectors of its own and
the neighbouring ranges of each ordering, and the results are merged by exact
distance. How many orderings and neighbouring ranges that takes is learned from
a sample: clustered vectors need few comparisons, those without any structure
about as many as a full search.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.frames import hash_unit
from candlewick.llm.vectors import RESULT, candidates, is_finite, matrix, ranked

# Orderings, at least and at most.
CURVES = (2, 8)
PROJECTED = 4
BITS = 12
# Ranges of each ordering, at least; more when a range would exceed RANGE_ROWS.
RANGES = 20
RANGE_ROWS = 32_768
# A range holds this many times the wanted neighbours or more, so that none comes out short.
RANGE_SHARE = 4
# Share of the nearest vectors that the settings find within the sample.
RECALL = 0.95
# Vectors of the sample that are searched for to choose the settings.
TRIED = 400
# Vectors that scales and range limits are learned from, chosen by hash. All vectors are indexed.
SAMPLE = 20_000
QUERIES_AT_ONCE = 64
# Queries that one task compares with a range, about.
QUERY_BLOCK = 8192


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places of integer points (n, d), each coordinate below 2**bits, along a Hilbert curve."""
    x = points.astype(np.uint64).T.copy()
    one = np.uint64(1)
    for bit in range(bits - 1, 0, -1):
        low = np.uint64((1 << bit) - 1)
        for i in range(len(x)):
            high = (x[i] >> np.uint64(bit)) & one == 1
            swap = np.where(high, 0, (x[0] ^ x[i]) & low).astype(np.uint64)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros(x.shape[1], dtype=np.uint64)
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> np.uint64(bit)) & one == 1, np.uint64((1 << bit) - 1), np.uint64(0))
    x ^= flip
    keys = np.zeros(x.shape[1], dtype=np.uint64)
    for bit in range(bits - 1, -1, -1):
        for row in x:
            keys = keys << one | (row >> np.uint64(bit)) & one
    return keys


class Orderings:
    """Several shifted Hilbert orderings of vectors of one length, cut into ranges."""

    def __init__(self, sample: np.ndarray, ranges: int, curves: int, seed: int) -> None:
        rng = np.random.default_rng(seed)
        width = min(PROJECTED, sample.shape[1])
        self.ranges = ranges
        self.planes = [np.linalg.qr(rng.normal(size=(sample.shape[1], width)))[0] for _ in range(curves)]
        self.shifts = rng.random((curves, width))
        flat = [sample @ plane for plane in self.planes]
        self.low = [y.min(axis=0) for y in flat]
        self.span = [np.maximum(y.max(axis=0) - y.min(axis=0), 1e-300) for y in flat]
        cuts = np.linspace(0, 1, ranges + 1)[1:-1]
        self.limits = [np.quantile(self._keys(sample, c), cuts, method="nearest") for c in range(curves)]

    def _keys(self, vectors: np.ndarray, curve: int) -> np.ndarray:
        unit = np.clip((vectors @ self.planes[curve] - self.low[curve]) / self.span[curve], 0, 1)
        return hilbert_keys((unit + self.shifts[curve]) / 2 * (2**BITS - 1))

    def places(self, vectors: np.ndarray, curves: int) -> np.ndarray:
        """The range of each vector in each of the first ``curves`` orderings, as (n, curves)."""
        found = [np.searchsorted(self.limits[c], self._keys(vectors, c), side="right") for c in range(curves)]
        return np.stack(found, axis=1)

    def settings(self, sample: np.ndarray, k: int, recall: float, seed: int) -> tuple[int, int]:
        """How many orderings to use, and ranges to look at on either side, for the
        fewest comparisons that find ``recall`` of the ``k`` nearest within ``sample``."""
        kept = min(k, len(sample) - 1)
        if kept < 1 or self.ranges == 1:
            return 1, 0
        places = self.places(sample, len(self.planes))
        asked = np.random.default_rng(seed).permutation(len(sample))[:TRIED]
        apart = (sample * sample).sum(axis=1) - 2 * sample[asked] @ sample.T
        apart[np.arange(len(asked)), asked] = np.inf
        near = np.argpartition(apart, kept - 1, axis=1)[:, :kept]
        gaps = np.abs(places[asked][:, None] - places[near])
        choices = []
        for curves in range(min(CURVES[0], len(self.planes)), len(self.planes) + 1):
            gap = gaps[:, :, :curves].min(axis=2)
            window = int(np.quantile(gap, recall, method="higher"))
            at = places[asked, :curves]
            looked_at = np.minimum(at + window, self.ranges - 1) - np.maximum(at - window, 0) + 1
            choices.append((looked_at.sum(axis=1).mean(), curves, window))
        return min(choices)[1:]


def fit_orderings(
    rows: DataFrame, n: int, k: int, curves: int, recall: float, seed: int
) -> tuple[dict[int, Orderings], int, int]:
    """Orderings by vector length, from a sample of about ``SAMPLE`` vectors, with
    the number of orderings to use and of ranges to look at on either side."""
    sample = rows.filter(hash_unit(F.lit(seed), F.col("id")) < SAMPLE / max(1, n)).select("v").toArrow().column("v")
    lengths = sample.combine_chunks().value_lengths().to_numpy() if len(sample) else np.zeros(0, dtype=int)
    orderings, settings = {}, [(1, 0)]
    for d in np.unique(lengths).tolist():
        # Copies are cut down before the search, so they don't count here either.
        own = np.unique(matrix(sample.take(pa.array(np.flatnonzero(lengths == d))), np.float64), axis=0)
        ranges = max(1, min(RANGES, len(own) // (RANGE_SHARE * k)), math.ceil(n / RANGE_ROWS))
        orderings[d] = Orderings(own, ranges, curves, seed)
        settings.append(orderings[d].settings(own, k, recall, seed))
    return orderings, max(c for c, _ in settings), max(w for _, w in settings)


def _places(orderings: dict[int, Orderings], curves: int) -> Column:
    @F.arrow_udf("array<int>")
    def places(vectors: pa.Array) -> pa.Array:
        out = np.zeros((len(vectors), curves), dtype=np.int32)
        lengths = vectors.value_lengths().to_numpy()
        for d in np.unique(lengths).tolist():
            if d in orderings:
                rows = np.flatnonzero(lengths == d)
                out[rows] = orderings[d].places(matrix(vectors.take(pa.array(rows)), np.float64), curves)
        ends = pa.array(np.arange(len(vectors) + 1, dtype=np.int32) * curves)
        return pa.ListArray.from_arrays(ends, pa.array(out.ravel()))

    return places(F.col("v"))


def _nearest(k: int):
    def search(data: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[int, int, float]] = []
        if data.num_rows and queries.num_rows:
            ids, v = data.column("id").to_numpy(), matrix(data.column("v"), np.float64)
            asked, q = queries.column("id").to_numpy(), matrix(queries.column("v"), np.float64)
            norms = (v * v).sum(axis=1)
            for at in range(0, len(q), QUERIES_AT_ONCE):
                some = q[at : at + QUERIES_AT_ONCE]
                own = (some * some).sum(axis=1)
                rough = own[:, None] + norms - 2 * some @ v.T
                # Rounding may change the order of near-ties, so candidates are taken with a margin and measured again.
                margin = 1e-9 * (own + norms.max())
                kept = min(k, len(v) - 1)
                cut = np.partition(rough, kept, axis=1)[:, kept] + margin
                for i, query in enumerate(asked[at : at + QUERIES_AT_ONCE].tolist()):
                    close = np.flatnonzero((rough[i] <= cut[i]) & (ids != query))
                    distance = np.sqrt(((v[close] - some[i]) ** 2).sum(axis=1))
                    best = np.lexsort((ids[close], distance))[:k]
                    found += zip([query] * len(best), ids[close][best].tolist(), distance[best].tolist())
        columns = [[row[i] for row in found] for i in range(3)]
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds)], names=["query_id", "vec_id", "score"])

    return search


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = RECALL,
    curves: int = CURVES[1],
    seed: int = 17,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest rows found for each query, by Euclidean distance.

    Both tables hold an id and a vector; a row is never its own neighbour.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the exact
    distance; ties go to the smaller id. ``recall`` is the share of the nearest rows
    that the search should find, and ``curves`` the most orderings it may use for that.

    Rows whose id or vector is null, and vectors that are zero or hold null or
    non-finite numbers, take no part. Vectors are compared only with those of
    their own length. A repeated vector is compared once per distinct id that can still be a
    result. An empty table gives no rows.

    Queries are dealt over blocks of bounded size, and every block visits the
    ranges by itself, so no task's queries and results grow with the table.
    """
    data, asked = _usable(vectors, vec_id, vector), _usable(queries, vec_id, vector)
    n = data.count()
    blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))
    orderings, curves, window = fit_orderings(data, n, k, curves, recall, seed)
    last = max((o.ranges for o in orderings.values()), default=1) - 1

    at = F.posexplode("places").alias("curve", "range")
    placed = candidates(data, k).withColumn("places", _places(orderings, curves)).select("id", "v", at)
    placed = placed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    around = F.sequence(F.greatest(F.col("range") - window, F.lit(0)), F.least(F.col("range") + window, F.lit(last)))
    spread = asked.withColumn("places", _places(orderings, curves)).select("id", "v", at)
    block = F.pmod(F.xxhash64("id", F.lit("block")), F.lit(blocks)).cast("int")
    spread = spread.select("id", "v", "curve", F.explode(around).alias("range"), block.alias("block"))
    group = ["length", "curve", "range", "block"]
    found = (
        placed.withColumn("length", F.size("v")).groupBy(*group)
        .cogroup(spread.withColumn("length", F.size("v")).groupBy(*group))
        .applyInArrow(_nearest(k), RESULT.format("double"))
    )
    return ranked(found.dropDuplicates(["query_id", "vec_id"]), k, F.col("score").asc())


def _usable(rows: DataFrame, vec_id: str, vector: str) -> DataFrame:
    v = F.col(vector)
    rows = rows.filter(F.col(vec_id).isNotNull() & is_finite(v)).filter(F.exists(v, lambda x: x != 0))
    return rows.select(F.col(vec_id).cast("long").alias("id"), v.alias("v")).dropDuplicates(["id", "v"])
