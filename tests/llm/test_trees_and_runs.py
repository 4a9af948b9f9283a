"""Word tokens, manifests and periodic runs against plain versions."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candlewick.llm import merkle, queries, repeats, tree_bpe

ODD_TEXTS = [None, "", " \n", "x", "la la la la la la", "x" * 5000, "İ ΑΣ é\x85b 12%", "same words here", "same words here"]


def odd_docs(spark, rows=None):
    """Made-up rows with null ids and columns whose names the operators also use."""
    rows = ODD_TEXTS if rows is None else rows
    schema = "doc_id long, text string, source string, ids string, runs string, leaf string, Path string"
    made = [(None if i == 3 else i, t, None if i % 3 else f"s{i % 2}", "own", "own", "own", "own") for i, t in enumerate(rows)]
    return spark.createDataFrame(made, schema)


@pytest.fixture(scope="module")
def word_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.WORD_FILE)


def test_word_tokens_equal_the_library(word_file):
    codec, library = tree_bpe.read_codec(word_file), Tokenizer.from_file(word_file)
    chance = random.Random(3)
    signs = [*"abcXY' \n\t\x1c\x85\xa0　é²½٣中,._-!'…´😀sStΣςİ019", "'s", "'ll", "the ", "<|endoftext|>", "<|EndOfText|>", "ID49407", "́"]
    texts = [None, "", *("".join(chance.choices(signs, k=chance.randint(0, 30))) for _ in range(3000))]
    # Unsplit text that becomes a tree: few letters make long chains of merges around each cut.
    for letters in ("ab", "aaaab", "etaoinshr", "!?.", "é漢字ab"):
        texts += ["".join(chance.choices(letters, k=chance.randint(1, 3000))) for _ in range(40)]
    ids = codec.encode_texts(pa.array(texts))
    back = codec.decode_lists(ids).to_pylist()
    for text, own, decoded, expected in zip(
        texts, ids.to_pylist(), back, library.encode_batch([t or "" for t in texts], add_special_tokens=False)
    ):
        assert own == expected.ids, repr(text)
        assert decoded == library.decode(expected.ids, skip_special_tokens=False)


def test_word_tokens_of_odd_rows(spark, word_file):
    codec = spark.sparkContext.broadcast(tree_bpe.read_codec(word_file))
    found = tree_bpe.encode(odd_docs(spark), codec).withColumn("back", tree_bpe.decoded(codec))
    rows = found.select("text", "ids", "n_tokens", "back", "leaf").collect()
    assert len(rows) == len(ODD_TEXTS) and all(len(r["ids"]) == r["n_tokens"] and r["leaf"] == "own" for r in rows)
    assert all(r["ids"] == [] and r["back"] == "" for r in rows if not (r["text"] or "").strip())
    assert tree_bpe.encode(odd_docs(spark, []), codec).count() == 0


def slow_runs(words: list[int]) -> list[tuple[int, int, int]]:
    n, found = len(words), {}
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted(((start, end, q) for (start, end), q in found.items()), key=lambda run: (run[0], run[2]))


def test_runs_equal_a_plain_search():
    chance = random.Random(11)
    texts = []
    for _ in range(1500):
        n, letters = chance.randint(0, 160), chance.choice([1, 2, 3, 5])
        words = [chance.randrange(letters) for _ in range(n)]
        if n and chance.random() < 0.6:
            a = chance.randrange(n)
            p = 1 + chance.randrange(max(1, (n - a) // 3))
            words = [w if i < a else words[a + (i - a) % p] for i, w in enumerate(words)]
        texts.append(words)
    flat = np.array([w for words in texts for w in words], dtype=np.int64)
    of = np.repeat(np.arange(len(texts)), [len(words) for words in texts])
    start = np.cumsum([0, *map(len, texts)])
    expected = [(start[i] + a, start[i] + b, q) for i, words in enumerate(texts) for a, b, q in slow_runs(words)]
    assert repeats.runs_by_text(flat, of) == expected


def test_runs_of_odd_rows(spark):
    rows = {r["text"]: r for r in repeats.with_runs(odd_docs(spark)).select("text", "runs", "collapsed", "ids").collect()}
    assert rows[None]["runs"] == [] and rows[None]["collapsed"] == "" and rows[" \n"]["collapsed"] == ""
    assert [tuple(r) for r in rows["la la la la la la"]["runs"]] == [(0, 6, 1)] and rows["la la la la la la"]["collapsed"] == "la"
    assert rows["same words here"]["collapsed"] == "same words here"
    assert repeats.with_runs(odd_docs(spark, [])).count() == 0


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def slow_root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0]


@pytest.mark.parametrize("sizes", [[1], [16], [17, 1], [300, 5, 16], [1] * 20])
def test_every_proof_leads_to_the_root(spark, sizes):
    made = [(None if g == 0 else f"s{g:02}", i) for g, n in enumerate(sizes) for i in range(n)]
    random.Random(1).shuffle(made)
    rows = spark.createDataFrame(made, "source string, doc_id long")
    found = merkle.manifest(rows, merkle.row_digest(F.col("doc_id"), F.col("source")), "source", "doc_id")
    got = found.select("*", merkle.folded(F.col("leaf"), F.col("path")).alias("up"), merkle.folded(F.lit("other"), F.col("path")).alias("wrong"))

    def leaf(source, i):
        return digest(f"{len(str(i))}:{i}", "-" if source is None else f"{len(source)}:{source}")

    subroots = [slow_root([leaf(None if g == 0 else f"s{g:02}", i) for i in range(n)]) for g, n in enumerate(sizes)]
    got = got.collect()
    assert len(got) == len(made)
    for r in got:
        g = int((r["source"] or "s0")[1:])
        assert (r["leaf"], r["subroot"], r["root"]) == (leaf(r["source"], r["doc_id"]), subroots[g], slow_root(subroots))
        assert r["up"] == r["root"] and (r["wrong"] != r["root"])


def test_manifest_of_odd_rows(spark):
    docs = odd_docs(spark).union(odd_docs(spark).limit(2))
    found = merkle.manifest(docs, merkle.row_digest(F.col("doc_id"), F.col("text")), "source", "doc_id")
    assert found.columns == ["doc_id", "text", "source", "ids", "runs", "leaf", "subroot", "root", "path"]
    wrong = found.filter(merkle.folded(F.col("leaf"), F.col("path")) != F.col("root"))
    assert found.count() == len(ODD_TEXTS) + 2 and wrong.count() == 0
    empty = odd_docs(spark, [])
    assert merkle.manifest(empty, merkle.row_digest(F.col("text")), "source", "doc_id").count() == 0
