"""Secret scans: known patterns plus two character Markov models.

One model has learned random strings, the other ordinary identifiers and
words. A long token counts as a secret when the first explains it so much
better than the second that the log-likelihood ratio passes a threshold.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.frames import hash_unit

# Known patterns: kind, pattern, the group whose length counts, its least length.
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGN_LENGTH = 6
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# Lower-case words one of which every assignment holds; a cheap test before the pattern.
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "api")
KINDS = ("assign", "access", "hex", "random")

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
SYMBOLS = {c: i for i, c in enumerate(ALPHABET)}
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
ORDINARY = re.compile(r"[A-Za-z0-9+/_=-]{4,}")
TRAINING_DOCS = 5000
SMOOTHING = 1.0
# Natural log of how much likelier a string must be as a random one.
THRESHOLD = 15.0


@dataclass(frozen=True)
class TokenModel:
    """Log-likelihood ratio, random over ordinary, of each character after another.

    The row after the alphabet's last holds the first characters."""

    ratio: np.ndarray
    threshold: float = THRESHOLD

    def score(self, token: str) -> float:
        at = np.array([len(ALPHABET), *(SYMBOLS[c] for c in token)])
        return float(self.ratio[at[:-1], at[1:]].sum())


def known_spans(text: str) -> list[tuple[int, int, int, int]]:
    """Spans of the known patterns as (start, kind's place, end, start of the secret part)."""
    spans = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        spans += [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_LENGTH]
    for kind, pattern in ((1, ACCESS), (2, HEX)):
        spans += [(m.start(), kind, m.end(), m.start()) for m in pattern.finditer(text)]
    return sorted(spans)


def find_spans(text: str, model: TokenModel | None) -> list[tuple[int, int, int]]:
    """All spans as (start, kind's place in ``KINDS``, end), sorted; the model's
    never overlap a known one."""
    spans = [(start, kind, end) for start, kind, end, _ in known_spans(text)]
    if model is None:
        return spans
    # Candidates come in text order, so one pass over the known spans finds every overlap.
    known, at, reach = len(spans), 0, 0
    for m in CANDIDATE.finditer(text):
        while at < known and spans[at][0] < m.end():
            reach = max(reach, spans[at][2])
            at += 1
        if reach <= m.start() and model.score(m[0]) > model.threshold:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def labelled_tokens(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", max_docs: int = TRAINING_DOCS) -> DataFrame:
    """Labelled samples ``(token, random, n)`` from about ``max_docs`` documents.

    The secret parts of known patterns are the random strings; all other tokens
    of those documents are ordinary. Documents are chosen by hash.
    """
    share = max_docs / max(1, docs.count())
    chosen = docs.filter(hash_unit(F.lit("tokens"), F.col(doc_id)) < share).select(F.col(text).alias("text"))

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter = Counter()
            for value in batch.column("text"):
                whole = value.as_py() or ""
                rest, end = [], 0
                for start, _, stop, secret in known_spans(whole):
                    seen[whole[secret:stop], True] += 1
                    rest.append(whole[end:start])
                    end = max(end, stop)
                for part in (*rest, whole[end:]):
                    seen.update((t, False) for t in ORDINARY.findall(part))
            yield pa.RecordBatch.from_arrays(
                [pa.array([t for t, _ in seen], pa.string()), pa.array([r for _, r in seen], pa.bool_()),
                 pa.array(list(seen.values()), pa.int64())],
                ["token", "random", "n"],
            )

    return chosen.mapInArrow(tokens, "token string, random boolean, n long")


def fit_token_model(samples: DataFrame, threshold: float = THRESHOLD) -> TokenModel:
    """The two models' ratio from labelled samples ``(token, random, n)``.

    Spark counts the transitions; the driver gets at most one number per pair of
    characters and label. Without samples every transition is equally likely
    under both models and nothing is found.
    """

    def transitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, len(ALPHABET) + 1, len(ALPHABET)), dtype=np.int64)
        for batch in batches:
            for token, random, n in zip(*(batch.column(c).to_pylist() for c in ("token", "random", "n"))):
                before = len(ALPHABET)
                for c in token or "":
                    if (now := SYMBOLS.get(c)) is not None:
                        counts[int(bool(random)), before, now] += n or 0
                        before = now
        label, before, now = np.nonzero(counts)
        columns = [pa.array(x.astype(np.int32)) for x in (label, before, now)]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(counts[label, before, now])], ["label", "before", "now", "n"])

    rows = samples.mapInArrow(transitions, "label int, before int, now int, n long")
    counts = np.full((2, len(ALPHABET) + 1, len(ALPHABET)), SMOOTHING)
    for row in rows.groupBy("label", "before", "now").agg(F.sum("n").alias("n")).collect():
        counts[row["label"], row["before"], row["now"]] += row["n"]
    ordinary, random = counts / counts.sum(axis=2, keepdims=True)
    return TokenModel(np.log(random / ordinary), threshold)


def secret_spans(model: TokenModel | None, text: str = "text") -> Column:
    """The secrets of a text column as an array of ``(kind, start, end)``.

    Positions count code points and ``end`` is exclusive; the array is sorted by
    start, then kind. Null and empty texts have none.
    """

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def spans(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        found = (find_spans(t.as_py() or "", model) for t in texts)
        made = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans] for spans in found]
        return pa.array(made, pa.list_(kind))

    return spans(F.col(text))


def redacted(model: TokenModel | None, text: str = "text", mark: str = "[secret]") -> Column:
    """A text column with every secret replaced by ``mark``; null stays null.

    Overlapping secrets are replaced by one mark.
    """

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else redact(t, model, mark) for t in texts.to_pylist()], pa.string())

    return clean(F.col(text))


def redact(text: str, model: TokenModel | None, mark: str = "[secret]") -> str:
    parts, at = [], 0
    for start, _, end in find_spans(text, model):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])
