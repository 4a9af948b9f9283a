"""The corpus queries over whole tables, and every pipeline stage on odd rows."""

from __future__ import annotations

import hashlib
import re
import zlib

import pyarrow.parquet as pq
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from candlewick.llm import bpe, mixing, queries, sharding, simhash

KINDS = {
    "assign": (r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 6),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}


@pytest.fixture(scope="module")
def docs(table_dir) -> dict[int, str]:
    table = pq.read_table(f"{table_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in table}


def by_id(df) -> dict[int, dict]:
    return {row["doc_id"]: row.asDict() for row in df.collect()}


def digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_token_digests(spark, table_dir, docs):
    ranks = bpe.Codec(queries.rank_file()).ranks
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = by_id(queries.token_digests(spark, table_dir))
    assert set(found) == set(docs)
    for i, text in docs.items():
        ids = library.encode_ordinary(text)
        packed = b"".join(x.to_bytes(4, "little") for x in ids)
        assert found[i] == {"doc_id": i, "n_tokens": len(ids), "ids_sha256": digest(packed), "decoded_sha256": digest(text.encode())}


def test_document_shards(spark, table_dir, docs):
    found = by_id(queries.document_shards(spark, table_dir))
    assert set(found) == set(docs)
    slots: dict[int, list[int]] = {}
    for i, row in found.items():
        data = docs[i].encode()
        assert (row["size"], row["text_crc32"], row["law"], row["grown_shard"]) == (len(data) + 1, zlib.crc32(data), "rows", None)
        slots.setdefault(row["shard"], []).append(row["slot"])
    assert set(slots) <= set(range(16)) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_document_secrets(spark, table_dir, docs):
    found = by_id(queries.document_secrets(spark, table_dir))
    for i, text in docs.items():
        spans = []
        for order, (kind, (pattern, least)) in enumerate(KINDS.items()):
            matches = [m for m in re.finditer(pattern, text) if len(m[1]) >= least]
            spans += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in matches]
            assert found[i][f"n_{kind}"] == len(matches)
        assert found[i]["base_sha256"] == digest(",".join(span for *_, span in sorted(spans)).encode())


@pytest.mark.parametrize("name, folds, held_out", [("document_toxicity", 5, 0), ("document_languages", 3, 1)])
def test_held_out_documents(spark, table_dir, docs, name, folds, held_out):
    found = by_id(getattr(queries, name)(spark, table_dir))
    assert set(found) == set(docs)
    for i, row in found.items():
        assert row["held_out"] == (zlib.crc32(str(i).encode()) % folds == held_out) and 0 <= row["score"] <= 1
        assert row.get("predicted", row["score"] >= 0.5) == (row["score"] >= 0.5)


@pytest.fixture(scope="module")
def odd_docs(spark, small_dir):
    """Documents with made-up rows of nulls and blanks, a repeated row, and columns whose names the operators use."""
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = [(9000 + i, text, None, None, None) for i, text in enumerate([None, "", " \n", "x" * 100_000])]
    docs = docs.unionByName(spark.createDataFrame(rows, docs.select("doc_id", "text", "lang", "source", "n_chars").schema))
    docs = docs.union(docs.filter("doc_id = 3"))
    for name in ("_found", "_h1", "_h2", "_rate", "_Source", "_copies", "_block", "_made"):
        docs = docs.withColumn(name, F.lit("own"))
    return docs


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_on_odd_rows(spark, small_dir, odd_docs, name, stage):
    found = stage(spark, odd_docs, small_dir)
    if name != "tokens":
        assert found.columns == odd_docs.columns
        assert found.filter("_h1 != 'own' or _copies != 'own' or _found != 'own'").count() == 0
    ids = {row["doc_id"] for row in found.select("doc_id").collect()}
    assert name == "mixing" or 9003 in ids
    assert found.count() > 0.5 * odd_docs.count()
    assert stage(spark, odd_docs.limit(0), small_dir).count() == 0


def test_operators_keep_columns_with_their_own_names(spark, odd_docs):
    few = odd_docs.drop("text").withColumn("text", F.lit("t"))
    for made in (mixing.mix_sources(few), sharding.shard_rows(few, 4), simhash.drop_near_duplicates(few)):
        assert set(few.columns) <= set(made.columns) and made.filter("_block = 'own' and _rate = 'own'").count() == made.count()
