"""Mixing, sharding, components and vector searches against plain versions."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlewick.llm import components, mixing, neighbours, sharding, topk


def test_mixture_reaches_the_target_weights(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.lit("x" * 99).alias("text"), F.when(F.col("id") < 4000, "big").when(F.col("id") < 5900, "small").alias("source"),
        F.lit("own").alias("Rate"),
    )
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0), (None, 2.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights)
    assert mixed.columns == ["doc_id", "text", "source", "copy", "rate"]
    rows = mixed.collect()
    shares = Counter(r["source"] for r in rows)
    assert abs(shares["big"] - 1500) < 150 and abs(shares["small"] - 1500) < 150 and abs(shares[None] - 3000) < 250
    # Copies follow a Poisson distribution: variance equals mean.
    copies = Counter(r["doc_id"] for r in rows if r["source"] is None)
    per_doc = [copies.get(i, 0) for i in range(5900, 6000)]
    assert 0.6 < np.var(per_doc) / np.mean(per_doc) < 1.6
    again = mixing.mix_sources(docs.repartition(3), weights).collect()
    assert [(r["doc_id"], r["copy"]) for r in again] == [(r["doc_id"], r["copy"]) for r in rows]
    order = [r["doc_id"] for r in rows]
    assert abs(np.corrcoef(order, range(len(order)))[0, 1]) < 0.05


def test_mixture_of_odd_rows(spark):
    rows = [(None, None, None), (None, "", "a"), (1, "b", "a"), (1, "b", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    copies = Counter((r["doc_id"], r["copy"]) for r in mixing.mix_sources(docs, total=400).collect() if r["doc_id"] == 1)
    assert copies and set(copies.values()) == {2}
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    assert mixing.mix_sources(docs, spark.createDataFrame([("z", 1.0)], "source string, weight double")).count() == 0


def test_permutation_covers_every_number(spark):
    for n in (1, 2, 3, 10, 97, 1000, 5003):
        places = [r[0] for r in spark.range(n).select(sharding.permuted(F.col("id"), n, 5)).collect()]
        assert sorted(places) == list(range(n))


def test_shards_are_even_gapless_and_reproducible(spark):
    rows = [(i % 700 if i % 9 else None, str(i % 50), i) for i in range(1003)] + [(5, "same", 0)] * 60
    table = spark.createDataFrame(rows, "doc_id long, text string, Slot long")
    placed = sharding.shard_rows(table, 7).collect()
    assert len(placed) == len(rows)
    slots: dict[int, list[int]] = {}
    for r in placed:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    again = sharding.shard_rows(table.repartition(5), 7).collect()
    assert sorted(map(str, again)) == sorted(map(str, placed))
    assert sharding.shard_rows(table.limit(0), 7).count() == 0


def test_components_equal_union_find(spark):
    chance = random.Random(8)
    links = [(chance.randrange(-200, 200), chance.randrange(-200, 200)) for _ in range(170)]
    links += [(i, i + 1) for i in range(1000, 1040)] + [(5000, i) for i in range(5001, 5100)] + [(None, 3), (4, 4)]
    parent: dict[int, int] = {}

    def find(x: int) -> int:
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and a != b:
            low, high = sorted((find(a), find(b)))
            parent[high] = low
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted((x, find(x)) for x in parent)


def vectors(spark, n: int = 900, seed: int = 1):
    """Clustered vectors with copies, nulls, a zero vector and one of another length."""
    chance = np.random.default_rng(seed)
    centres = chance.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + chance.normal(size=16) * 0.4).astype(np.float32).tolist()) for i in range(n)]
    rows += [(n + i, rows[0][1]) for i in range(40)]
    odd = [(None, rows[1][1]), (5000, None), (5100, [0.0] * 16), (5200, [None] * 16), (5300, [float("nan")] * 16), (5400, [1.0, 2.0])]
    return spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>"), dict(rows)


def test_hilbert_keys_visit_neighbours():
    side = np.stack(np.meshgrid(np.arange(16), np.arange(16)), axis=-1).reshape(-1, 2)
    keys = neighbours.hilbert_keys(side, bits=4)
    assert sorted(keys.tolist()) == list(range(256))
    steps = np.abs(np.diff(side[np.argsort(keys)], axis=0)).sum(axis=1)
    assert (steps == 1).all()


def test_neighbours_reach_the_recall(spark):
    table, usable = vectors(spark)
    rows = neighbours.nearest_neighbours(table, table.filter("vec_id % 50 = 0")).collect()
    ids, v = np.array(list(usable)), np.array(list(usable.values()))
    hits = total = 0
    for query in (i for i in usable if i % 50 == 0):
        distance = np.sqrt(((v - usable[query]) ** 2).sum(axis=1))
        others = ids != query
        best = ids[others][np.lexsort((ids[others], distance[others]))[:10]].tolist()
        got = sorted((r for r in rows if r["query_id"] == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in got] == list(range(1, 11))
        assert np.allclose([r["score"] for r in got], [distance[ids == r["vec_id"]][0] for r in got], rtol=0, atol=1e-12)
        hits, total = hits + len(set(best) & {r["vec_id"] for r in got}), total + 10
    assert hits / total >= 0.9
    assert {r["query_id"] for r in rows} <= set(usable)
    assert neighbours.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_neighbours_search_queries_in_blocks(spark, monkeypatch):
    table, _ = vectors(spark)
    whole = sorted(map(tuple, neighbours.nearest_neighbours(table, table).collect()))
    sizes = spark.sparkContext.accumulator(0)
    search = neighbours._nearest

    def counted(k):
        own = search(k)

        def run(data, queries):
            sizes.add(int(queries.num_rows > 150))
            return own(data, queries)

        return run

    monkeypatch.setattr(neighbours, "_nearest", counted)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 200, raising=False)
    assert sorted(map(tuple, neighbours.nearest_neighbours(table, table).collect())) == whole
    assert sizes.value == 0


def test_top_products_equal_all_products(spark):
    table, usable = vectors(spark, seed=2)
    whole = table.filter(neighbours.is_finite(F.col("embedding"))).select("vec_id", F.transform("embedding", lambda x: F.floor(x * 64)).alias("v"))
    rows = topk.top_products(whole, whole.filter("vec_id % 50 = 0")).collect()
    everyone = {**usable, 5100: [0.0] * 16}
    ids, v = np.array(list(everyone)), np.floor(np.array(list(everyone.values())) * 64).astype(int)
    for query in (i for i in everyone if i % 50 == 0):
        scores = v @ v[ids == query][0]
        others = ids != query
        best = np.lexsort((ids[others], -scores[others]))[:10]
        got = sorted((r["rank"], r["vec_id"], r["score"]) for r in rows if r["query_id"] == query)
        assert got == [(n + 1, ids[others][i], scores[others][i]) for n, i in enumerate(best)]
    assert topk.top_products(whole.limit(0), whole.limit(0)).count() == 0


@pytest.mark.parametrize("dense", [True, False])
def test_shards_of_several_blocks_find_the_top_products(dense):
    rng = np.random.default_rng(8)
    rows = rng.integers(-40, 60, size=(5000, 48))
    if not dense:
        rows *= rng.random(rows.shape) < 0.1
        rows = (rows * rng.pareto(2, (len(rows), 1))).astype(int)
    rows[100:140] = rows[3000]  # ties
    ids = rng.permutation(len(rows))
    shard = topk.Shard(ids, rows)
    assert len(shard.blocks) > 3
    for at in range(0, len(rows), 250):
        scores, others = rows @ rows[at], ids != ids[at]
        best = np.lexsort((ids[others], -scores[others]))[:10]
        wanted = list(zip(scores[others][best].tolist(), ids[others][best].tolist()))
        assert shard.top(rows[at], ids[at], 10) == wanted
        if not dense and wanted[-1][0] > 0:
            # Sparse rows without an essential term are never scored.
            assert len(shard.blocks[-1].competitive(rows[at], wanted[-1][0])[0]) < len(shard.blocks[-1].ids) / 2


def test_clustered_vectors_need_few_comparisons():
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(100, 32))
    clustered = centres[rng.integers(0, 100, 8000)] + 0.05 * rng.normal(size=(8000, 32))
    for rows, most in [(clustered, 0.3), (rng.normal(size=(8000, 32)), 1.6)]:
        orderings = neighbours.Orderings(rows, neighbours.RANGES, 8, seed=1)
        curves, window = orderings.settings(rows, 10, 0.95, seed=1)
        assert curves >= 2
        at = orderings.places(rows, curves)
        met = np.abs(at[:50, None] - at[None]) <= window
        assert met.sum(axis=2).mean() < most
        apart = ((rows[:50, None] - rows[None]) ** 2).sum(axis=2)
        near = np.argsort(apart, axis=1)[:, 1:11]
        assert np.take_along_axis(met.any(axis=2), near, axis=1).mean() > 0.9


def test_few_vectors_are_all_neighbours(spark):
    rows = spark.createDataFrame([(i, [float(i), 1.0, float(i * i % 7)]) for i in range(8)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(rows, rows).groupBy("query_id").count().collect()
    assert sorted(map(tuple, found)) == [(i, 7) for i in range(8)]
