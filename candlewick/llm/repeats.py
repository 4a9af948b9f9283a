"""Periodic runs of words: the same words over and over, at least four times.

Texts are cut into blocks at dyadic scales. The sum of squared differences
between a block and every place in the two blocks after it comes from one exact
number-theoretic transform; where it is zero, the block occurs again. Its
distance is a possible period, and comparing words that far apart extends the
find to the whole run.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.frames import send_few_texts, with_fields

# A run repeats its period this often and has this many words at least.
MIN_REPEATS = 4
MIN_WORDS = 6

# A prime with roots of unity for transforms of up to 2**25 numbers, and a generator.
PRIME = 167_772_161
GENERATOR = 3
# Numbers that are transformed at once.
TRANSFORM_SIZE = 1 << 17

RESULT = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"


@cache
def _roots(half: int, inverse: bool) -> np.ndarray:
    """Powers 0 to half - 1 of a root of unity of order 2 * half."""
    root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(1, dtype=np.uint64)
    while len(powers) < half:
        powers = np.concatenate([powers, powers * np.uint64(pow(root, len(powers), PRIME)) % PRIME])
    return powers


def _transform(rows: np.ndarray) -> None:
    """Transform every row in place; frequencies end up in bit-reversed order."""
    half = rows.shape[1] // 2
    while half:
        pairs = rows.reshape(len(rows), -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        turned = (a + PRIME - b) * _roots(half, False) % PRIME
        a += b
        a %= PRIME
        b[:] = turned
        half //= 2


def _restore(rows: np.ndarray) -> None:
    """Undo :func:`_transform`, but for a factor: the length of a row."""
    half = 1
    while half < rows.shape[1]:
        pairs = rows.reshape(len(rows), -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        turned = b * _roots(half, True) % PRIME
        b[:] = (a + PRIME - turned) % PRIME
        a += turned
        a %= PRIME
        half *= 2


@cache
def _opposite(size: int) -> np.ndarray:
    """Where the negative of each frequency lies in bit-reversed order."""
    order = np.zeros(1, dtype=np.int64)
    while len(order) < size:
        order = np.concatenate([2 * order, 2 * order + 1])
    return order[-order % size]


def block_matches(words: np.ndarray, s: int) -> np.ndarray:
    """Whether block j of ``s`` words occurs again ``s + e`` words later, by j and e.

    ``e`` runs from 0 to s - 1. Squared differences are summed modulo a prime, so
    a long block of large numbers may very rarely match by chance.
    """
    blocks = len(words) // s - 2
    found = np.zeros((max(blocks, 0), s), dtype=bool)
    squares = np.concatenate([[0], np.cumsum(words * words % PRIME)]).astype(np.uint64)
    step = max(1, TRANSFORM_SIZE // (2 * s))
    for first in range(0, blocks, step):
        count = min(step, blocks - first)
        own = np.zeros((count + 2, 2 * s), dtype=np.uint64)
        own[:, :s] = words[first * s : (first + count + 2) * s].reshape(-1, s)
        _transform(own)
        # The two blocks after each one: the second is moved by half a row, which changes the sign of odd frequencies.
        later = own[1:-1] + own[2:]
        later[:, s:] = own[1:-1, s:] + PRIME - own[2:, s:]
        later %= PRIME
        product = own[:-2][:, _opposite(2 * s)] * later % PRIME
        _restore(product)
        start = (first + np.arange(count)) * s
        other = start[:, None] + s + np.arange(s)
        both = (squares[start + s] - squares[start])[:, None] + squares[other + s] - squares[other]
        found[first : first + count] = both % PRIME * (2 * s) % PRIME == 2 * product[:, :s] % PRIME
    return found


def _reach(same: np.ndarray) -> int:
    """How many leading values are true."""
    return len(same) if same.all() else int(same.argmin())


def find_runs(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """``(start, end, period)`` of every run in ``words``, with its smallest period.

    ``words`` are numbers below 2**31. Runs have up to ``longest`` words.
    """
    runs: dict[tuple[int, int], int] = {}
    s = 1
    while MIN_REPEATS * s <= longest:
        # At its period s <= d < 2 * s, a run has two neighbouring blocks or more that occur again d words later.
        matches = block_matches(words, s)
        for (start, end), period in runs.items():
            # A block and its copy in one run are explained by the shorter period. Near the end, copies lie outside.
            row, whole = -(-start // s), (end + 1) // s - 2
            matches[row : max(row, whole), -s % period :: period] = False
            for j in range(max(row, whole), end // s - 1):
                matches[j, -s % period : end - (j + 2) * s + 1 : period] = False
        twice = np.zeros((s, len(matches) + 1), dtype=np.int8)
        twice[:, 1:-1] = (matches[:-1] & matches[1:]).T
        edges = np.diff(twice, axis=1, prepend=0)
        for (e, first), last in zip(np.argwhere(edges > 0), np.argwhere(edges < 0)[:, 1]):
            d, a, b = s + e, (first - 1) * s, last * s
            left = max(a - s, 0)
            a -= _reach((words[left:a] == words[left + d : a + d])[::-1])
            right = min(b + s, len(words) - d)
            b += _reach(words[b:right] == words[b + d : right + d])
            if (words[a:b] == words[a + d : b + d]).all() and b + d - a >= max(MIN_WORDS, MIN_REPEATS * d):
                runs.setdefault((int(a), int(b + d)), int(d))
        s *= 2
    return [(start, end, period) for (start, end), period in runs.items()]


def _frequent_stretches(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of stretches that could hold a run.

    Every word of a run occurs four times or more in its text.
    """
    _, place, count = np.unique(text * (words.max() + 1) + words, return_inverse=True, return_counts=True)
    often = count[place] >= MIN_REPEATS
    joined = often[1:] & often[:-1] & (text[1:] == text[:-1])
    start = np.flatnonzero(often & ~np.concatenate([[False], joined]))
    end = np.flatnonzero(often & ~np.concatenate([joined, [False]])) + 1
    long = end - start >= MIN_WORDS
    return start[long], end[long]


def runs_by_text(words: np.ndarray, text: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, end, period)`` of every run by start, then period; none reaches from one text into the next.

    ``text`` gives the number of each word's text, in ascending order.
    """
    if not len(words):
        return []
    starts, ends = _frequent_stretches(words, text)
    runs = []
    # Stretches of similar length go together, each followed by a word of its own that nothing matches.
    size = np.frexp((ends - starts) / MIN_REPEATS)[1]
    for group in np.unique(size):
        a, b = starts[size == group], ends[size == group]
        own = words.max() + 1 + np.arange(len(a))
        line = np.concatenate([np.append(words[i:j], mark) for i, j, mark in zip(a, b, own)])
        shift = np.concatenate([[0], np.cumsum(b - a + 1)])
        line = np.append(line, words.max() + 1 + len(a) + np.arange(2 * int((b - a).max())))
        for start, end, period in find_runs(line.astype(np.int64), int((b - a).max())):
            move = a[k := np.searchsorted(shift, start, side="right") - 1] - shift[k]
            runs.append((start + int(move), end + int(move), period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _described(texts: pa.Array) -> pa.Array:
    """The runs and the collapsed text of every text."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat, text = split.flatten(), pc.list_parent_indices(split).to_numpy()
    real = pc.not_equal(flat, "")
    flat, text = flat.filter(real), text[real.to_numpy(zero_copy_only=False)]
    first = np.searchsorted(text, np.arange(len(texts) + 1))
    runs = runs_by_text(flat.dictionary_encode().indices.to_numpy().astype(np.int64), text)

    kept = np.ones(len(flat), dtype=bool)
    for start, end, period in runs:
        kept[start + period : end] = False
    table = np.array(runs, dtype=np.int64).reshape(-1, 3)
    of = text[table[:, 0]]
    fields = [table[:, 0] - first[of], table[:, 1] - table[:, 0], table[:, 2]]
    items = pa.StructArray.from_arrays([pa.array(f, pa.int64()) for f in fields], ["start", "length", "period"])
    runs_of = pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(len(texts) + 1)), pa.int32()), items)
    words_of = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(text[kept], np.arange(len(texts) + 1)), pa.int32()), flat.filter(pa.array(kept))
    )
    return pa.StructArray.from_arrays([runs_of, pc.binary_join(words_of, " ")], ["runs", "collapsed"])


def periodic_runs(text: str = "text") -> Column:
    """The runs of a text and the text with each run cut to its first period.

    Words are what lies between ASCII white space. A run is a stretch of
    consecutive words with smallest period q, at least 4 * q and 6 words long,
    that no neighbouring word continues. ``runs`` lists them by start, then
    period, and ``collapsed`` joins the words that are left with spaces.
    """

    @F.arrow_udf(RESULT)
    def described(texts: pa.Array) -> pa.Array:
        return _described(texts)

    return described(F.col(f"`{text}`"))


def with_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed`` of :func:`periodic_runs`.

    A null, empty or blank text has no runs and an empty collapsed text. Columns
    that already have these names are replaced.
    """
    send_few_texts(docs.sparkSession)
    return with_fields(docs, periodic_runs(text), ["runs", "collapsed"])
