"""Mixing sources to target weights by Poisson replication.

Every document is repeated a random number of times whose mean is its source's
repetition rate, and the copies are put in one global random order. The draw is
the inverse of the Poisson distribution at a hash of the document, so a rerun,
a retried task or another cluster size gives the same mixture.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.frames import hash_unit, saved, set_aside, without
from candlewick.operators.joins import join_small

# A rate above this is drawn as a sum of equal Poisson parts, each at most this
# large, so that the table of cumulative probabilities stays short.
PART_RATE = 8.0
# Largest count of one part; the chance of a larger one is below double precision.
PART_MAX = 60
LOG_FACTORIALS = [math.lgamma(k + 1) for k in range(PART_MAX + 1)]


def tempered_weights(sizes: DataFrame, power: float) -> DataFrame:
    """Weights that grow as a power of each source's size: below 1, small
    sources gain share and large ones lose it."""
    return sizes.select("source", F.pow("size", F.lit(power)).alias("weight"))


def source_sizes(docs: DataFrame, text: str = "text", source: str = "source") -> DataFrame:
    """UTF-8 bytes per source plus one per document, so no source has size zero."""
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1
    return docs.groupBy(F.col(source).alias("source")).agg(F.sum(size).cast("double").alias("size"))


def repetition_rates(sizes: DataFrame, weights: DataFrame, total: float | None = None) -> DataFrame:
    """Mean number of copies per document of each source.

    The mixture gets ``total`` bytes (by default as many as there are now),
    split in proportion to ``weights``. A source without a positive weight
    gets rate 0.
    """
    weighted = sizes.join(weights.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")), "left")
    weighted = weighted.select("source", "size", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight"))
    sums = weighted.agg(F.sum("weight"), F.sum("size")).first()
    if not sums[0]:
        return weighted.select("source", F.lit(0.0).alias("rate"))
    scale = (sums[1] if total is None else float(total)) / sums[0]
    return weighted.select("source", (F.col("weight") * scale / F.col("size")).alias("rate"))


def _with_distribution(rates: DataFrame) -> DataFrame:
    """Adds how many parts a rate is drawn in and one part's cumulative probabilities."""
    parts = F.greatest(F.ceil(F.col("rate") / PART_RATE), F.lit(1)).cast("int")
    logs = F.array(*[F.lit(x) for x in LOG_FACTORIALS])
    mean = F.col("rate") / F.col("parts")
    chance = F.transform(
        F.sequence(F.lit(0), F.lit(PART_MAX)), lambda k: F.exp(k * F.ln(mean) - mean - F.get(logs, k))
    )
    reached = F.transform(
        F.sequence(F.lit(1), F.lit(PART_MAX + 1)),
        lambda k: F.aggregate(F.slice("chance", 1, k), F.lit(0.0), lambda a, b: a + b),
    )
    return (
        rates.filter(F.col("rate") > 0)
        .withColumn("parts", parts)
        .withColumn("chance", chance)
        .select(F.col("source").alias("_source"), F.col("rate").alias("_rate"), F.col("parts").alias("_parts"),
                reached.alias("_reached"))
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | None = None,
    power: float = 0.7,
    total: float | None = None,
    seed: int = 17,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Documents repeated so that sources reach their target weights, in a
    global random order.

    ``weights`` has columns ``source`` and ``weight``; without it, weights are
    the source sizes to ``power``. Adds ``copy`` (from 1) and ``rate`` (the
    source's mean number of copies); columns of these names are replaced.

    A null source is a source of its own. A document without an id is drawn by
    its text, so null, empty and repeated rows are legal; repeated rows get the
    same number of copies each. An empty table gives an empty mixture. The
    copies are spread by hash before they are sorted, so a source holding most
    rows does not load one task.
    """
    docs, own_names = set_aside(docs, ["_source", "_rate", "_parts", "_reached", "_copies"])
    sizes = saved(source_sizes(docs, text, source))
    weights = tempered_weights(sizes, power) if weights is None else weights
    rates = saved(_with_distribution(repetition_rates(sizes, weights, total)))

    key = [F.lit(seed), F.col(doc_id), F.when(F.col(doc_id).isNull(), F.col(text))]
    drawn = F.aggregate(
        F.sequence(F.lit(1), F.col("_parts")),
        F.lit(0),
        lambda n, part: n + F.size(F.filter("_reached", lambda c: c <= hash_unit(*key, part))),
    )
    columns = without(docs, ["copy", "rate"])
    copies = (
        join_small(docs, rates, F.col(source).eqNullSafe(F.col("_source")))
        .withColumn("_copies", drawn)
        .filter(F.col("_copies") > 0)
        .select(*columns, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("copy"), F.col("_rate").alias("rate"))
    )
    return copies.orderBy(F.xxhash64(*key, F.col("copy"), F.lit("order"))).withColumnsRenamed(own_names)
