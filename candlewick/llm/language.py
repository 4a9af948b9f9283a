"""Language identification in two steps: the family, then the language within it.

Both steps use linear support vector machines that each tell two classes apart,
on the frequencies of letter sequences within words, counted over whole texts.
"""

from __future__ import annotations

import functools
import itertools
import sys
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.frames import hash_unit

# Letter sequences are counted in this many slots, by a hash with these factors, one per letter.
SIZE = 2048
FACTORS = np.array([2654435761, 2246822519, 3266489917], dtype=np.uint32)
# Characters looked at together, to bound memory on long texts.
CHUNK = 1 << 20
# Labelled documents per language that the machines learn from, about, chosen by hash.
PER_LANGUAGE = 800
UNKNOWN = "und"

# Close relatives by ISO 639-1 code. A language not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "uralic": "et fi hu",
    "celtic": "br cy ga gd",
    "turkic": "az kk ky tr tt uz",
    "indic": "bn gu hi mr ne pa si ur",
    "iranian": "fa ku ps tg",
    "semitic": "am ar he mt",
    "malayic": "id jv ms su tl",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}


class Machine(NamedTuple):
    """Tells ``positive`` from ``negative``; ``level`` is "" for families, else the family."""

    level: str
    positive: str
    negative: str
    weights: np.ndarray
    bias: float


@functools.cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(i).isalpha() for i in range(sys.maxunicode + 1)])


def frequencies(text: str) -> np.ndarray | None:
    """How often each sequence of one to three letters occurs, word edges included,
    as a share of all and scaled by the root of ``SIZE``; None for a text without letters."""
    text = f" {text.lower()}  "
    counts = np.zeros(SIZE, dtype=np.int64)
    for at in range(0, len(text) - 2, CHUNK):
        codes = np.frombuffer(text[at : at + CHUNK + 2].encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        codes = np.where(_letters()[codes], codes, 0).astype(np.uint32)
        one, two, three = codes[:-2], codes[1:-1], codes[2:]
        mixed = one * FACTORS[0]
        for part, kept in ((mixed, one > 0), (mixed := mixed + two * FACTORS[1], one + two > 0), (mixed + three * FACTORS[2], two > 0)):
            counts += np.bincount((part[kept] ^ part[kept] >> 15) * FACTORS[0] >> 21, minlength=SIZE)
    total = counts.sum()
    return counts * (SIZE**0.5 / total) if total else None


def fit_machine(x: np.ndarray, y: np.ndarray, cost: float = 10.0, rounds: int = 30, seed: int = 17) -> tuple[np.ndarray, float]:
    """A linear support vector machine by dual coordinate descent; ``y`` is 1 or -1."""
    x = np.hstack([x, np.ones((len(x), 1))])
    norms = (x * x).sum(axis=1).tolist()
    sides = y.tolist()
    alpha, w = [0.0] * len(x), np.zeros(x.shape[1])
    rng = np.random.default_rng(seed)
    for _ in range(rounds):
        most = 0.0
        for i in rng.permutation(len(x)).tolist():
            step = min(max(alpha[i] - (sides[i] * float(w @ x[i]) - 1) / norms[i], 0.0), cost) - alpha[i]
            if step:
                alpha[i] += step
                w += step * sides[i] * x[i]
                most = max(most, abs(step))
        if most < 1e-3:
            break
    return w[:-1], float(w[-1])


class LanguageModel:
    """All machines, evaluated together."""

    def __init__(self, machines: list[Machine], languages: list[str]) -> None:
        self.machines = machines
        self.members: dict[str, list[str]] = {}
        for code in sorted(languages):
            self.members.setdefault(FAMILY_OF.get(code, code), []).append(code)
        self.weights = np.array([m.weights for m in machines]).reshape(-1, SIZE)
        self.bias = np.array([m.bias for m in machines])

    def _choose(self, level: str, classes: list[str], margins: np.ndarray) -> tuple[str, float]:
        """The class that wins most duels, and its chance in the closest one."""
        if len(classes) == 1:
            return classes[0], 1.0
        wins, chance = Counter(), dict.fromkeys(classes, 1.0)
        for machine, margin in zip(self.machines, margins.tolist()):
            if machine.level == level:
                p = 1 / (1 + np.exp(-np.clip(2 * margin, -30, 30)))
                for name, q in ((machine.positive, p), (machine.negative, 1 - p)):
                    wins[name] += q > 0.5
                    chance[name] = min(chance[name], float(q))
        best = max(classes, key=lambda name: (wins[name], chance[name], name))
        return best, chance[best]

    def predict(self, text: str) -> tuple[str, float]:
        """The language and a score from 0 to 1; ``und`` and 0 for a text without letters."""
        x = frequencies(text)
        if x is None or not self.members:
            return UNKNOWN, 0.0
        margins = self.weights @ x + self.bias
        family, p = self._choose("", list(self.members), margins)
        code, q = self._choose(family, self.members[family], margins)
        return code, p * q


def _duels(languages: list[str]) -> list[tuple[str, str, str, str, int]]:
    """For each machine its level and two classes, with each language that takes part and its side."""
    family = {code: FAMILY_OF.get(code, code) for code in languages}
    rows = []
    for a, b in itertools.combinations(sorted(set(family.values())), 2):
        rows += [("", a, b, code, 1 if f == a else -1) for code, f in family.items() if f in (a, b)]
    for a, b in itertools.combinations(sorted(languages), 2):
        if family[a] == family[b]:
            rows += [(family[a], a, b, a, 1), (family[a], a, b, b, -1)]
    return rows


def sampled_texts(labelled: DataFrame, shares: dict[str, float]) -> DataFrame:
    """A share of each language's different texts, chosen by hash; copies count once.

    Each task keeps one copy before the shuffle, so a text with many of them loads nobody.
    """
    spark = labelled.sparkSession
    chances = F.broadcast(spark.createDataFrame(list(shares.items()), "lang string, share double"))
    chosen = labelled.join(chances, "lang").filter(hash_unit(F.lit("sample"), F.col("text")) < F.col("share"))
    return chosen.groupBy("lang", F.xxhash64("text").alias("_text")).agg(F.first("text").alias("text")).drop("_text")


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang", per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Learn from about ``per_language`` different texts of each language in ``docs``.

    Rows without a language are left out. Each pair of classes is learned by
    a task of its own from its bounded sample.
    """
    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).filter(F.col("lang").isNotNull())
    # One row per language.
    texts = F.approx_count_distinct(F.xxhash64("text")).alias("texts")
    counts = {row["lang"]: max(1, row["texts"]) for row in labelled.groupBy("lang").agg(texts).collect()}
    duels = _duels(list(counts))
    if not duels:
        return LanguageModel([], list(counts))
    spark = docs.sparkSession
    sides = spark.createDataFrame(duels, "level string, positive string, negative string, lang string, side int")

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [frequencies(t or "") for t in batch.column("text").to_pylist()]
            packed = pa.array([None if v is None else v.astype(np.float32).tobytes() for v in x], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("lang"), packed], ["lang", "x"])

    def fit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["side", "x"])  # the same order on every run
        x = np.stack([np.frombuffer(b, dtype=np.float32) for b in rows["x"]]).astype(float)
        weights, bias = fit_machine(x, rows["side"].to_numpy())
        return pd.DataFrame([(*key, weights.tolist(), bias)], columns=["level", "positive", "negative", "weights", "bias"])

    chosen = sampled_texts(labelled, {code: per_language / n for code, n in counts.items()})
    machines = (
        chosen.select("text", "lang").mapInArrow(described, "lang string, x binary").dropna().join(F.broadcast(sides), "lang")
        .groupBy("level", "positive", "negative")
        .applyInPandas(fit, "level string, positive string, negative string, weights array<double>, bias double")
        .orderBy("level", "positive", "negative").collect()
    )
    found = [Machine(r["level"], r["positive"], r["negative"], np.array(r["weights"]), r["bias"]) for r in machines]
    return LanguageModel(found, list(counts))


def language(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """A struct column: ``lang_pred`` and ``score`` of each whole text.

    A null text or one without a letter is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predicted(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t.as_py() or "") for t in texts]
        columns = [pa.array([c for c, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    return predicted(F.col(text))
