"""Toxicity scores from the nearest labelled examples.

Examples and documents are TF-IDF vectors over telling terms (words, and their
first letters, so that unseen endings still match) and one more term that all
other words share. A text that holds a telling term by chance thus stays closest
to clean examples. The nearest examples by exact cosine vote, the nearer the more,
and are returned as evidence. What the votes are worth is learned from the
examples, each judged by the others.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.frames import hash_unit, send_few_texts

WORD = re.compile(r"[^\W\d_]+")
# Word beginnings that count as terms of their own, in letters.
PREFIXES = (4, 5, 6)
# Labelled rows that selection and index learn from, chosen by hash. It bounds the model, not the scored rows.
MAX_EXAMPLES = 20_000
MAX_TERMS = 5000
MIN_DOCS = 4
# A term is kept if at least this share of its documents is toxic. Terms that clean documents use
# more often would make those the nearest examples of toxic ones.
MIN_TOXIC_SHARE = 0.8
BLOCK = 64
NEIGHBOURS = 15
# Words whose terms a worker remembers.
KNOWN_WORDS = 150_000
# The term that all words without a telling one share. Every text has it, so its inverse document frequency is 1.
REST = ""
# Strength of the penalty on the constant and on the weights of toxic and clean votes.
PENALTY = np.array([1e-3, 0.1, 0.1])
# A vote weighs one divided by its distance (1 - cosine) and this.
NO_DISTANCE = 0.04


def word_terms(word: str) -> list[str]:
    """The terms of a lower-case word: itself and its beginnings, marked by a star."""
    return [word, *(f"{word[:n]}*" for n in PREFIXES if len(word) >= n)]


class Vocabulary:
    """Telling terms with their inverse document frequencies; turns texts into unit vectors.

    Term 0 is the one that all other words share.
    """

    def __init__(self, idf: dict[str, float]) -> None:
        idf = {REST: 1.0} | idf
        self.terms = {term: i for i, term in enumerate(sorted(idf))}
        # A word and its beginnings together weigh as much as one term.
        self.idf = np.array([idf[term] / (math.sqrt(1 + len(PREFIXES)) if term else 1) for term in sorted(idf)])
        self.known: dict[str, tuple[int, ...]] = {}

    def _of(self, word: str) -> tuple[int, ...]:
        found = tuple(self.terms[t] for t in word_terms(word.lower()) if t in self.terms)
        if len(self.known) >= KNOWN_WORDS:
            self.known.clear()
        self.known[word] = found
        return found

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Term numbers, ascending, and weights of length one together; nothing for a text without words."""
        counts: Counter = Counter()
        others = 0
        known, new = self.known, self._of
        for word in WORD.findall(text):
            found = known.get(word)
            if found is None:
                found = new(word)
            if found:
                counts.update(found)
            else:
                others += 1
        if others:
            counts[0] = others
        terms = np.array(sorted(counts), dtype=np.int64)
        weights = np.array([1 + math.log(counts[t]) for t in terms.tolist()]) * self.idf[terms]
        return terms, weights / (np.linalg.norm(weights) or 1.0)


class BlockMaxIndex:
    """Examples by term in blocks of neighbours, with each block's largest weight.

    A query first bounds every block from above, then scores blocks from the
    most promising down and stops when no block can reach the k-th best.
    """

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], n_terms: int) -> None:
        # Examples with alike strongest terms share a block, which keeps bounds tight.
        self.order = sorted(range(len(vectors)), key=lambda i: (int(vectors[i][0][vectors[i][1].argmax()]), i))
        self.blocks = -(-len(vectors) // BLOCK)
        postings: list[dict[int, list[tuple[int, float]]]] = [{} for _ in range(n_terms)]
        for place, i in enumerate(self.order):
            for term, weight in zip(*(x.tolist() for x in vectors[i])):
                postings[term].setdefault(place // BLOCK, []).append((place % BLOCK, weight))
        self.postings = [
            {b: (np.array([p for p, _ in own]), np.array([w for _, w in own])) for b, own in by_block.items()}
            for by_block in postings
        ]
        self.largest = [
            (np.array(list(own), dtype=np.int64), np.array([w.max() for _, w in own.values()])) for own in self.postings
        ]

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> list[tuple[float, int]]:
        """The k highest positive cosines as (similarity, example), highest first, ties to the smaller example."""
        bounds = np.zeros(self.blocks)
        query = list(zip(terms.tolist(), weights.tolist()))
        for term, weight in query:
            blocks, most = self.largest[term]
            bounds[blocks] += weight * most
        best: list[tuple[float, int]] = []
        for block in np.argsort(-bounds, kind="stable").tolist():
            if bounds[block] <= 0 or len(best) == k and bounds[block] < best[0][0] - 1e-12:
                break
            scores = np.zeros(BLOCK)
            for term, weight in query:
                if (own := self.postings[term].get(block)) is not None:
                    scores[own[0]] += weight * own[1]
            for place in np.flatnonzero(scores).tolist():
                item = (round(float(scores[place]), 12), -self.order[block * BLOCK + place])
                if len(best) < k:
                    heapq.heappush(best, item)
                elif item > best[0]:
                    heapq.heapreplace(best, item)
        return [(score, -i) for score, i in sorted(best, reverse=True)]


def fit_logistic(x: np.ndarray, y: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a squared penalty; each row stands for ``counts`` equal ones."""
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = _logistic(x @ weights)
        slope = x.T @ (counts * (p - y)) + PENALTY * weights
        step = np.linalg.solve((x.T * (counts * p * (1 - p))) @ x + np.diag(PENALTY), slope)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def is_plain(terms: np.ndarray) -> bool:
    """Whether a text has words, but no telling term. All such texts have one and the same vector."""
    return len(terms) == 1 and terms[0] == 0


class ToxicityModel:
    """Labelled examples behind a block-max index, and what their votes are worth.

    ``examples`` holds id, label, terms and weights. ``plain`` counts the clean and
    the toxic ones without a telling term. These are all equally near to any text,
    so only those with the smallest ids need to be among the examples.
    """

    def __init__(
        self, vocabulary: Vocabulary, examples: list[tuple[int, int, np.ndarray, np.ndarray]], plain: tuple[int, int]
    ) -> None:
        self.vocabulary, self.base = vocabulary, (plain[1] + 0.5) / (sum(plain) + 1)
        self.ids = [doc_id for doc_id, *_ in examples]
        self.toxic = [toxic for _, toxic, *_ in examples]
        self.index = BlockMaxIndex([(terms, weights) for *_, terms, weights in examples], len(vocabulary.terms))
        self.plain_near = self.index.nearest(np.zeros(1, dtype=np.int64), np.ones(1), NEIGHBOURS)
        rows, labels, counts = [self._signs(self.plain_near)] * 2, [0, 1], [*plain]
        # Each example is judged by the others, as a new document would be.
        for own, (_, toxic, terms, weights) in enumerate(examples):
            if not is_plain(terms):
                near = [(s, i) for s, i in self.index.nearest(terms, weights, NEIGHBOURS + 1) if i != own]
                rows.append(self._signs(near[:NEIGHBOURS]))
                labels.append(toxic)
                counts.append(1)
        self.worth = fit_logistic(np.array(rows), np.array(labels, dtype=float), np.array(counts, dtype=float))

    def _signs(self, near: list[tuple[float, int]]) -> list[float]:
        votes = [0.0, 0.0]
        for similarity, i in near:
            votes[self.toxic[i]] += 1 / (NO_DISTANCE + 1 - similarity)
        return [1.0, math.log1p(votes[1]), math.log1p(votes[0])]

    def score(self, text: str) -> tuple[float, list[tuple[float, int]]]:
        """How likely the text is toxic, 0 to 1, and the examples that voted."""
        terms, weights = self.vocabulary.vector(text)
        near = self.plain_near if is_plain(terms) else self.index.nearest(terms, weights, NEIGHBOURS)
        return (float(_logistic(np.dot(self._signs(near), self.worth))) if near else self.base), near


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs: Counter = Counter()
        toxic: Counter = Counter()
        for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            terms = {t for w in set(WORD.findall((text or "").lower())) for t in word_terms(w)}
            docs.update(terms)
            if label:
                toxic.update(terms)
        columns = [pa.array(list(docs), pa.string()), pa.array(list(docs.values()), pa.int64())]
        yield pa.RecordBatch.from_arrays([*columns, pa.array([toxic[t] for t in docs], pa.int64())], ["term", "docs", "toxic"])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Learn from about ``max_examples`` labelled documents.

    ``labels`` holds only rows that may be learned from; rows with a null id or
    label are left out. With no labelled row, or only one label, every score is
    that of the base rate.
    """
    usable = labels.select(F.col(doc_id).alias("_id"), F.col(label).alias("_toxic")).dropna().dropDuplicates(["_id"])
    share = max_examples / max(1, usable.count())
    # At most about max_examples ids and labels: small enough to send to every task.
    chosen = F.broadcast(usable.filter(hash_unit(F.lit("examples"), F.col("_id")) < share))
    sample = docs.join(chosen, F.col(doc_id) == F.col("_id")).select(
        F.col("_id").cast("long").alias("id"), F.col(text).alias("text"), (F.col("_toxic") > 0).alias("toxic")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = sample.count()
        counts = sample.mapInArrow(_term_counts, "term string, docs long, toxic long").groupBy("term").agg(
            F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic")
        )
        telling = counts.filter((F.col("toxic") >= MIN_DOCS) & (F.col("toxic") >= F.col("docs") * MIN_TOXIC_SHARE))
        kept = telling.orderBy(F.desc("toxic"), "docs", "term").limit(MAX_TERMS).collect()
        vocabulary = Vocabulary({row["term"]: math.log((1 + n) / (1 + row["docs"])) + 1 for row in kept})
        return _indexed(sample, vocabulary)
    finally:
        sample.unpersist()


def _indexed(sample: DataFrame, vocabulary: Vocabulary) -> ToxicityModel:
    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [vocabulary.vector(t or "") for t in batch.column("text").to_pylist()]
            columns = [batch.column("id"), batch.column("toxic").cast(pa.int32())]
            columns += [pa.array([m[i].tolist() for m in made], pa.list_(kind)) for i, kind in enumerate((pa.int64(), pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "toxic", "terms", "weights"])

    rows = sample.mapInArrow(vectors, "id long, toxic int, terms array<long>, weights array<double>")
    telling = F.exists("terms", lambda term: term > 0)
    plain = rows.filter(~telling).agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    first = rows.filter(~telling & (F.size("terms") > 0)).orderBy("id").limit(NEIGHBOURS)
    found = sorted(rows.filter(telling).union(first).collect(), key=lambda r: r["id"])
    examples = [(r["id"], r["toxic"], np.array(r["terms"]), np.array(r["weights"])) for r in found]
    return ToxicityModel(vocabulary, examples, (plain[0] - plain[1], plain[1]))


def toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> Column:
    """A struct column: ``score`` (0 to 1) and ``evidence``, the examples that voted.

    Whole texts are scored. A null text or one without words has no evidence and
    gets the base rate of examples without a telling term.
    """
    send_few_texts(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<score: double, evidence: array<struct<doc_id: long, similarity: double, toxic: int>>>")
    def scored(texts: pa.Array) -> pa.Array:
        own = shared.value
        made = [own.score(t.as_py() or "") for t in texts]
        kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("similarity", pa.float64()), ("toxic", pa.int32())]))
        evidence = [[{"doc_id": own.ids[i], "similarity": s, "toxic": own.toxic[i]} for s, i in near] for _, near in made]
        return pa.StructArray.from_arrays([pa.array([s for s, _ in made], pa.float64()), pa.array(evidence, kind)], ["score", "evidence"])

    return scored(F.col(text))
