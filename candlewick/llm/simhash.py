"""SimHash near-duplicates, found by one-wildcard variants of half fingerprints.

Two 64-bit fingerprints that differ in at most three bits agree, in one of
their two halves, in all bits but one at most. Every half is therefore indexed
32 times, each time with one bit masked; documents that share a masked half
are compared bit by bit. Groups of documents that are linked, directly or
through others, form one class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.components import connected_components
from candlewick.llm.frames import saved, set_aside, without

# Bits by which linked fingerprints may differ: with two halves, one of them
# differs in at most one bit, which one wildcard covers.
MAX_BITS = 3
HASH_SEED = 42
# Shingles whose bits are counted at once, to bound memory on long texts.
CHUNK = 1 << 16
# Fingerprints under one masked half that are compared directly. Larger groups
# are indexed again by masked quarters of the other half; that leaves 18 free
# bits, so such a group can't exceed 2**18 distinct fingerprints.
DIRECT_GROUP = 8192


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The unsigned fingerprint of a text: per bit, the majority over the
    hashes of its word shingles; zero if the text has no word."""
    words = text.lower().split()
    if len(words) <= shingle:
        grams = [b" ".join(words)] if words else []
    else:
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(gram, HASH_SEED) for gram in grams), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), CHUNK):
        part = hashes[at : at + CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view("<u8")[0])


def fingerprint_column(text: str, shingle: int = 3) -> Column:
    """The fingerprint of a text column as a signed long; null counts as empty."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        made = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle) for t in texts]
        return pa.array(np.array(made, dtype=np.uint64).view(np.int64))

    return prints(F.col(text).cast("binary"))


def _near(one: np.uint64, others: np.ndarray) -> np.ndarray:
    return np.bitwise_count(others ^ one) <= MAX_BITS


def spanning_links(group: np.ndarray) -> list[tuple[int, int]]:
    """Links within a group that connect all that near pairs connect.

    Walks outwards from one fingerprint at a time and compares it only with
    those not yet reached, so a dense group costs little more than one pass.
    """
    links, left = [], group
    while len(left):
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            at = frontier.pop()
            near = _near(at, left)
            found, left = left[near], left[~near]
            links += [(int(at), int(x)) for x in found]
            frontier += list(found)
    return links


def _linked_runs(batches: Iterator[pa.RecordBatch], limit: int | None) -> Iterator[pa.RecordBatch]:
    """Links within each run of equal ``(key, sub)`` in sorted rows.

    The fingerprints of a run longer than ``limit`` come out with their key and
    a null ``b``, for a finer index; no more than a batch beyond ``limit`` is held.
    """

    def rows(a: list, b: list, key: int) -> pa.RecordBatch:
        signed = [pa.array(np.array(a, np.uint64).view(np.int64))]
        signed.append(pa.nulls(len(a), pa.int64()) if b is None else pa.array(np.array(b, np.uint64).view(np.int64)))
        return pa.RecordBatch.from_arrays([*signed, pa.array([key] * len(a), pa.int64())], ["a", "b", "key"])

    def linked(run: list[np.ndarray], key: int) -> pa.RecordBatch:
        links = spanning_links(np.concatenate(run))
        return rows([x for x, _ in links], [y for _, y in links], key)

    at, run, held = None, [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, subs = batch.column("key").to_numpy(), batch.column("sub").to_numpy()
        fps = batch.column("fp").to_numpy().view(np.uint64)
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (subs[1:] != subs[:-1])])
        ends = np.r_[starts[1:], len(fps)]
        # A key with one row inside the batch has no partner; at the edges a run may go on.
        for i in np.flatnonzero((ends - starts > 1) | (starts == 0) | (ends == len(fps))):
            now = (int(keys[starts[i]]), int(subs[starts[i]]))
            if now != at:
                if run and held > 1:
                    yield linked(run, at[0])
                at, run, held = now, [], 0
            run.append(fps[starts[i] : ends[i]])
            held += ends[i] - starts[i]
            if limit and held > limit:
                yield rows(np.concatenate(run), None, at[0])
                run = []
    if run and held > 1:
        yield linked(run, at[0])


def _link_groups(variants: DataFrame, limit: int | None) -> DataFrame:
    """Links between fingerprints that share a key; Spark brings each key's rows together, sorted."""
    return (
        variants.select("key", "sub", "fp")
        .repartition("key", "sub")
        .sortWithinPartitions("key", "sub")
        .mapInArrow(lambda batches: _linked_runs(batches, limit), "a long, b long, key long")
    )


# One row per half and masked bit. The key holds the half's other 31 bits and,
# above them, the place of the masked bit (0 to 63).
HALF_VARIANTS = """
explode(flatten(transform(array(0, 1), h -> transform(sequence(0, 31), i ->
    (shiftrightunsigned(fp, 32 * h) & 4294967295L & ~shiftleft(1L, i)) | shiftleft(cast(i + 32 * h AS BIGINT), 32)))))
"""

# One row per masked bit of both quarters of the half that the key does not hold.
QUARTER_VARIANTS = """
explode(flatten(transform(array(0, 1), q -> transform(sequence(0, 15), i ->
    (shiftrightunsigned(fp, if(key < shiftleft(32L, 32), 32, 0) + 16 * q) & 65535L & ~shiftleft(1L, i))
        | shiftleft(cast(i + 16 * q AS BIGINT), 16)))))
"""


def near_links(prints: DataFrame, direct_group: int = DIRECT_GROUP) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints at most three bits apart.

    ``prints`` has one row per distinct fingerprint ``fp``. Not every near pair
    gets a row, but every near pair is connected by rows.
    """
    halves = prints.select("fp", F.expr(HALF_VARIANTS).alias("key"), F.lit(0).cast("long").alias("sub"))
    found = saved(_link_groups(halves, direct_group))
    crowded = found.filter(F.col("b").isNull()).select(F.col("a").alias("fp"), "key")
    links = found.filter(F.col("b").isNotNull()).select("a", "b")
    if crowded.isEmpty():
        return links
    finer = _link_groups(crowded.select("fp", "key", F.expr(QUARTER_VARIANTS).alias("sub")), None)
    return links.union(finer.select("a", "b"))


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, direct_group: int = DIRECT_GROUP
) -> DataFrame:
    """One row per document: its id, ``fp`` (signed long), ``group`` and ``component_id``.

    ``group`` is the smallest fingerprint that can be reached over links and is
    never null; ``component_id`` is the smallest id in the group, null only if
    no document there has an id. Null and empty texts have fingerprint zero and
    are linked like any other. Equal texts are reduced to one fingerprint before
    anything is compared, so groups of copies cost no more than single documents.
    Repeated rows stay repeated; an empty table gives no rows.
    """
    prints = saved(docs.select(F.col(doc_id).alias("id"), fingerprint_column(text, shingle).alias("fp")))
    groups = _groups(saved(prints.groupBy("fp").agg(F.min("id").alias("first"))), direct_group)
    first = groups.groupBy("group").agg(F.min("first").alias("component_id"))
    classes = saved(groups.join(first, "group").select(F.col("fp").alias("_fp"), "group", "component_id"))
    found = prints.join(classes, F.col("fp") == F.col("_fp"))
    return found.select(F.col("id").alias(doc_id), "fp", "group", "component_id")


def _groups(distinct: DataFrame, direct_group: int = DIRECT_GROUP) -> DataFrame:
    """Adds ``group``, the smallest linked fingerprint, to one row per fingerprint ``fp``."""
    parts = connected_components(near_links(distinct, direct_group))
    joined = distinct.join(parts, F.col("fp") == F.col("node"), "left")
    return joined.select(*distinct.columns, F.coalesce("component", "fp").alias("group"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``docs`` with one document left of each near-duplicate group.

    The one with the smallest id stays; among rows that share it, or have none,
    the one with the smallest hash. Fully equal rows count as one. Documents
    are told apart by 128 bits of hash over all columns. The best of each group
    is found by partial aggregation, so a group of any size loads no single
    task, and only the documents that stay are compared as whole rows.
    """
    docs, own_names = set_aside(docs, ["_h1", "_h2"])
    digests = [F.xxhash64(*docs.columns).alias("_h1"), F.xxhash64(F.lit("second"), *docs.columns).alias("_h2")]
    prints = docs.select(F.col(doc_id).alias("id"), fingerprint_column(text, shingle).alias("fp"), *digests)
    best = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "_h1", "_h2")).alias("first")
    groups = _groups(saved(prints.groupBy("fp").agg(best)))
    kept = saved(groups.groupBy("group").agg(F.min("first").alias("first")).select("first._h1", "first._h2"))
    stay = docs.select("*", *digests).join(kept, ["_h1", "_h2"], "left_semi")
    return stay.dropDuplicates(["_h1", "_h2"]).select(*without(docs, [])).withColumnsRenamed(own_names)
