"""Byte-level BPE encoding and decoding with a rank queue of bitmaps.

A pre-token is a linked list of byte pieces. Every neighbouring pair that the
vocabulary knows waits in the bucket of its merge rank, and a two-level bitmap
marks the ranks whose bucket holds something. The next merge is the lowest set
bit; pairs that have changed since they were queued are skipped. A merge costs
the same however long the pre-token is.
"""

from __future__ import annotations

import base64
import heapq
import re
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.frames import send_few_texts, with_fields

# The split pattern of the vocabulary; each match is encoded by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space as the split pattern sees it. A match never runs from other characters into white
# space, nor from letters or digits into other signs, so a text can be cut there first and each
# piece looked up before it is split.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECES = re.compile(rf"[{SPACE}]*(?:[^\W_]+|(?:[^\w{SPACE}]|_)+[^\W_]*)|[{SPACE}]+")

# Pieces an executor's worker remembers in each of two generations, and the longest one worth remembering.
CACHE_PIECES = 160_000
CACHE_LENGTH = 48


def read_ranks(path: str) -> bytes:
    """A rank file as it is: one line per token, base64 bytes and rank."""
    with open(path, "rb") as f:
        return f.read()


BIT = [1 << i for i in range(256)]


class Codec:
    """Encodes and decodes with one vocabulary; remembers common pieces.

    Sent to workers as the rank file alone. As a broadcast value it lives there
    between the tasks of a stage and is freed with the next one.
    """

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> None:
        self.source = (rank_file, pattern)
        lines = (line.split() for line in rank_file.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.byte_ids = [ranks[bytes([b])] for b in range(256)]
        self.ranks = ranks
        self.joined: list[dict[int, int]] = []
        self.split = regex.compile(pattern).findall
        self.cache: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _build_queue(self) -> None:
        """What encoding needs beside the vocabulary; a worker that only decodes goes without."""
        ranks = self.ranks
        # Every way to put a token together from two others: the right part's id, per id of the left part.
        self.joined = [{} for _ in range(max(self.tokens) + 1)]
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                if token[:i] in ranks and token[i:] in ranks:
                    self.joined[ranks[token[:i]]][ranks[token[i:]]] = rank
        # The rank queue; empty between calls. A bucket holds one position or a heap of several. Bit r % 256 of
        # word r // 256 is set while rank r has a bucket.
        self.buckets: list[int | list[int] | None] = [None] * len(self.joined)
        self.words = [0] * ((len(self.joined) >> 8) + 1)

    def __reduce__(self) -> tuple:
        return Codec, self.source

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one pre-token. Bit w of ``top`` is set while word w of the queue is not zero."""
        if (whole := self.ranks.get(piece)) is not None:
            return [whole]
        if not self.joined:
            self._build_queue()
        joined, buckets, words = self.joined, self.buckets, self.words
        ids = [self.byte_ids[b] for b in piece]
        n = len(ids)
        after, before = [*range(1, n), -1], [*range(-1, n - 1)]
        top = 0
        new = range(n - 1)
        while True:
            for i in new:
                rank = joined[ids[i]].get(ids[after[i]])
                if rank is None:
                    continue
                bucket = buckets[rank]
                if bucket is None:
                    buckets[rank] = i
                    word = rank >> 8
                    if not words[word]:
                        top |= 1 << word
                    words[word] |= BIT[rank & 255]
                elif bucket.__class__ is int:
                    buckets[rank] = [bucket, i] if bucket < i else [i, bucket]
                else:
                    heapq.heappush(bucket, i)
            if not top:
                return [i for i in ids if i >= 0]
            word = (top & -top).bit_length() - 1
            bits = words[word]
            rank = word << 8 | (bits & -bits).bit_length() - 1
            i = buckets[rank]
            if i.__class__ is not int and len(bucket := i) > 1:
                i = heapq.heappop(bucket)
            else:
                i = i if i.__class__ is int else i[0]
                buckets[rank] = None
                words[word] = bits = bits & (bits - 1)
                if not bits:
                    top &= top - 1
            new = ()
            j = after[i]
            if ids[i] < 0 or j < 0 or joined[ids[i]].get(ids[j]) != rank:
                continue  # the pair has changed since it was queued
            k = after[j]
            ids[i], ids[j], after[i] = rank, -1, k
            left = before[i]
            if k >= 0:
                before[k] = i
                new = (left, i) if left >= 0 else (i,)
            elif left >= 0:
                new = (left,)

    def _packed(self, piece: str) -> bytes:
        """The ids of a piece as bytes; takes it over from the older generation if it is there."""
        packed = self.older.get(piece)
        if packed is None:
            ids = [i for match in self.split(piece) for i in self.merge(match.encode())]
            packed = array("I", ids).tobytes()
        if len(piece) <= CACHE_LENGTH:
            if len(self.cache) >= CACHE_PIECES:
                self.older = dict(self.cache)
                self.cache.clear()
            self.cache[piece] = packed
        return packed

    def packed(self, text: str) -> bytes:
        """Token ids of a text as little-endian 32-bit numbers, special tokens' names being ordinary text."""
        known, new = self.cache.get, self._packed
        return b"".join([known(piece) or new(piece) for piece in PIECES.findall(text)])

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text."""
        return np.frombuffer(self.packed(text), dtype="<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def per_list(ids: pa.Array, make: Callable[[np.ndarray], object], kind: pa.DataType) -> pa.Array:
    """One value per row of an integer list column; a null row counts as empty."""
    values, offsets = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
    empty = values[:0]
    valid = ids.is_valid().to_numpy(zero_copy_only=False)
    return pa.array([make(values[a:b] if ok else empty) for a, b, ok in zip(offsets, offsets[1:], valid)], kind)


def encode(docs: DataFrame, codec: Broadcast[Codec], text: str = "text", verify: bool = False) -> DataFrame:
    """``docs`` with ``ids``, the token ids of each whole text, and ``n_tokens``.

    A null or empty text has no ids. ``verify`` adds ``decodes``: whether the ids
    decode to the text's bytes. Columns that already have these names are replaced.
    """
    send_few_texts(docs.sparkSession)
    names = ["ids", "n_tokens", *["decodes"] * verify]

    @F.arrow_udf("struct<ids: array<int>, n_tokens: long" + ", decodes: boolean" * verify + ">")
    def encoded(texts: pa.Array) -> pa.Array:
        own, ids, ends, same = codec.value, bytearray(), [0], []
        for value in texts:
            whole = value.as_py() or ""
            packed = own.packed(whole)
            ids += packed
            ends.append(len(ids) // 4)
            if verify:
                same.append(own.decode(np.frombuffer(packed, dtype="<u4")) == whole.encode())
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, dtype="<i4")))
        columns = [lists, pa.array(np.diff(ends), pa.int64()), *[pa.array(same, pa.bool_())] * verify]
        return pa.StructArray.from_arrays(columns, names)

    return with_fields(docs, encoded(F.col(text)), names)


def decoded(codec: Broadcast[Codec], ids: str = "ids") -> Column:
    """The bytes that a column of token ids stands for; null ids give none."""

    @F.arrow_udf("binary")
    def bytes_of(column: pa.Array) -> pa.Array:
        return per_list(column, codec.value.decode, pa.binary())

    return bytes_of(F.col(ids))
