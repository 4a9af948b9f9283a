"""Each corpus operator over a whole table of a folder.

Every function takes a session and the folder that holds ``documents``,
``labels``, ``embeddings`` and ``pages`` as Parquet.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import bpe, html_text, language, mixing, neighbours, secrets, sharding, simhash, topk, toxicity, tree_bpe
from candlewick.llm.frames import is_held_out, learned_from, with_fields
from candlewick.sources.tables import read_table

SHARDS = 16
TOXICITY_FOLDS = (5, 0)
LANGUAGE_FOLDS = (3, 1)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_FILE = "word_bpe_49k.json"


def rank_file(folder: str | None = None) -> bytes:
    """The vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))


def shared_codec(spark: SparkSession) -> Broadcast[bpe.Codec]:
    """The vocabulary's codec for all workers; its file has under a megabyte."""
    return spark.sparkContext.broadcast(bpe.Codec(rank_file()))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents repeated so that small sources gain share, in random order."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the bytes they decode to."""

    @F.arrow_udf("string")
    def ids_sha256(ids: pa.Array) -> pa.Array:
        return bpe.per_list(ids, lambda x: hashlib.sha256(x.astype("<u4").tobytes()).hexdigest(), pa.string())

    codec = shared_codec(spark)
    tokens = bpe.encode(read_table(spark, folder, "documents").select("doc_id", "text"), codec)
    return tokens.select(
        "doc_id", "n_tokens", ids_sha256("ids").alias("ids_sha256"), F.sha2(bpe.decoded(codec), 256).alias("decoded_sha256")
    )


def word_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the text they decode to, with the vocabulary of word ends."""
    codec = spark.sparkContext.broadcast(tree_bpe.read_codec(os.path.join(os.environ["TOKENIZER_DIR"], WORD_FILE)))
    tokens = tree_bpe.encode(read_table(spark, folder, "documents").select("doc_id", "text"), codec)
    return tokens.select(
        "doc_id", "n_tokens", F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2(tree_bpe.decoded(codec), 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document; shards differ by one row at most."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    sizes = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = sharding.shard_rows(sizes, SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Ten near neighbours of every hundredth vector."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def secret_model(docs: DataFrame) -> secrets.TokenModel:
    """The character models learned from a sample of ``docs``."""
    return secrets.fit_token_model(secrets.labelled_tokens(docs))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and list of the secrets in every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = docs.select("doc_id", secrets.secret_spans(secret_model(docs)).alias("found"))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in secrets.KINDS[:3]
    ]
    base = F.filter("found", lambda s: s["kind"] != secrets.KINDS[3])
    return found.select(
        "doc_id", *counts, F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans")
    )


def toxicity_model(spark: SparkSession, docs: DataFrame, folder: str) -> toxicity.ToxicityModel:
    """The examples outside the held-out fifth of the labelled documents."""
    labels = read_table(spark, folder, "labels").filter(learned_from("doc_id", *TOXICITY_FOLDS))
    return toxicity.fit_toxicity(docs, labels)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score, decision and the labelled examples behind it, for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = with_fields(docs, toxicity.toxicity(docs, toxicity_model(spark, docs, folder)), ["score", "evidence"])
    return scored.select(
        "doc_id", is_held_out("doc_id", *TOXICITY_FOLDS).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence",
    )


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest whole-number inner products of every hundredth vector."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    rows = read_table(spark, folder, "embeddings").filter(neighbours.is_finite(F.col("embedding"))).select("vec_id", whole.alias("v"))
    return topk.top_products(rows, rows.filter(F.col("vec_id") % 100 == 0))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page and its length in code points."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", html_text.extracted_text("html").alias("text"))
    return pages.select("*", F.char_length("text").cast("long").alias("n_chars"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.fit_languages(docs.filter(learned_from("doc_id", *LANGUAGE_FOLDS)))
    docs = docs.select("doc_id", "text")
    found = with_fields(docs, language.language(docs, model), ["lang_pred", "score"])
    return found.select("doc_id", is_held_out("doc_id", *LANGUAGE_FOLDS).alias("held_out"), "lang_pred", "score")
