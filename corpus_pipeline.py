"""From raw documents to token ids for training a language model.

Each stage takes the documents its predecessor kept and returns documents; the
last one returns token ids. :func:`run` writes every stage's result, so a
failure repeats one stage. Every stage takes nulls in any column, repeated rows,
further columns of any name and tables without rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import bpe, mixing, queries, secrets, simhash, toxicity
from candlewick.llm.frames import unused_name, without
from candlewick.session import scratch_root
from candlewick.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is below one half.

    Null and empty texts hold nothing toxic and stay; repeated rows share their fate.
    """
    name = unused_name(docs, "_found")
    scored = docs.select("*", toxicity.toxicity(docs, queries.toxicity_model(spark, docs, folder)).alias(name))
    return scored.filter(F.col(f"{name}.score") < 0.5).select(*without(docs, []))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id.

    Null, empty and blank texts are one group; of repeated rows one stays.
    """
    return simhash.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets replaced by a mark and ``n_chars`` counted anew.

    A null text stays null, and so does its count.
    """
    clean = docs.withColumn("text", secrets.redacted(queries.secret_model(docs)))
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that small sources gain share, in random order.

    A null source is a source of its own; repeated rows are repeated alike.
    """
    return mixing.mix_sources(docs).select(*without(docs, []))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text, and whether they decode to the same bytes; none for a null or empty text."""
    tokens = bpe.encode(docs, queries.shared_codec(spark), verify=True)
    return tokens.select("doc_id", "lang", "source", "n_tokens", "ids", "decodes")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    root = scratch_root(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for i, (name, stage) in enumerate(STAGES):
        path = f"{root}/{i}-{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
