"""BPE with word ends, long unsplit text being encoded as a tree of halves.

Text without a place to split is cut in halves until they are short. All leaves
are encoded side by side, together with the ordinary words of a batch. At each
join a window of tokens around the cut is encoded again; it grows until its
outermost tokens equal those of both sides, which settles the join: a token list
is right as soon as every neighbouring pair in it is.
"""

from __future__ import annotations

import json
import re
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.frames import send_few_texts, with_fields

# What is encoded by itself; white space between the matches is dropped.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_END = "</w>"

# Symbols of the longest stretch that is encoded in one go, and tokens on each side of a join's first window.
LEAF = 32
WINDOW = 4

# Different words that a worker remembers from earlier batches.
REMEMBERED_WORDS = 300_000

NO_MERGE = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if printable, else the next one from U+0100 on."""
    plain = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def _lists(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """``values`` as lists of ``counts`` numbers each."""
    ends = np.concatenate([[0], np.cumsum(counts)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()))


def _regrouped(lists: pa.ListArray, counts: np.ndarray) -> pa.ListArray:
    """Neighbouring lists put together, ``counts`` of them at a time."""
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy().astype(np.int64))])
    return _lists(lists.flatten(), np.diff(ends[np.concatenate([[0], np.cumsum(counts)])]))


class WordCodec:
    """Encodes and decodes with one tokenizer file, whose bytes are all that is sent to workers."""

    def __init__(self, source: bytes) -> None:
        self.source = source
        file = json.loads(source)
        ids: dict[str, int] = file["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        names = {i: name for name, i in [*ids.items(), *self.special.items()]}
        self.size = max(names) + 1
        self.names = pa.array([names.get(i, "") + " " for i in range(self.size)])

        letters = byte_letters()
        self.inner = np.array([ids[x] for x in letters])
        self.last = np.array([ids[x + WORD_END] for x in letters])
        merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in file["model"]["merges"]]
        keys = np.array([ids[a] * self.size + ids[b] for a, b in merges])
        order = np.argsort(keys)
        self.keys, self.rank = keys[order], order
        self.merged = np.array([ids[a + b] for a, b in merges])
        self.parts = {ids[a + b]: (ids[a], ids[b]) for a, b in reversed(merges)}
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.known = pa.array([], pa.string())
        self.known_ids = pa.array([], pa.list_(pa.int32()))

    def __reduce__(self) -> tuple:
        return WordCodec, (self.source,)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of neighbours, or ``NO_MERGE``."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank[at], NO_MERGE)

    def _merge(self, tokens: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces of ``sizes`` symbols, at least one each, side by side: all ids, and how many each piece has.

        Every step merges, in each piece, all places of its lowest rank. A merge
        only makes pairs of higher rank, so this order equals one merge at a time.
        """
        piece = np.repeat(np.arange(len(sizes)), sizes)
        rank = self._ranks(tokens, np.append(tokens[1:], 0))
        rank[np.cumsum(sizes) - 1] = NO_MERGE
        while True:
            starts = np.flatnonzero(np.diff(piece, prepend=-1))
            lowest = np.minimum.reduceat(rank, starts)
            at = np.flatnonzero((rank == lowest[piece]) & (rank != NO_MERGE))
            if not len(at):
                return tokens, np.diff(starts, append=len(tokens))
            # Of overlapping places, such as both in "aaa", every other one is merged, from the left.
            new = np.diff(at, prepend=-2) != 1
            run = at[new][np.cumsum(new) - 1]
            at = at[(at - run) % 2 == 0]
            tokens[at] = self.merged[rank[at]]
            left = np.ones(len(tokens), dtype=bool)
            left[at + 1] = False
            tokens, piece, rank = tokens[left], piece[left], rank[left]
            at -= np.arange(len(at))
            changed = np.concatenate([at, np.maximum(at - 1, 0)])
            following = np.minimum(changed + 1, len(tokens) - 1)
            ranks = self._ranks(tokens[changed], tokens[following])
            rank[changed] = np.where((piece[changed] == piece[following]) & (changed != following), ranks, NO_MERGE)

    def _merge_lists(self, pieces: list[np.ndarray]) -> list[np.ndarray]:
        tokens, counts = self._merge(np.concatenate(pieces), np.array([len(p) for p in pieces]))
        return np.split(tokens, np.cumsum(counts)[:-1])

    def _symbols(self, tokens: np.ndarray) -> np.ndarray:
        """The symbols that tokens were merged from."""
        out, waiting = [], tokens[::-1].tolist()
        while waiting:
            token = waiting.pop()
            if parts := self.parts.get(token):
                waiting += parts[::-1]
            else:
                out.append(token)
        return np.array(out)

    def _join(self, pairs: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
        """The encoding of each pair's text as a whole, from the encodings of its halves."""
        joined: list[np.ndarray] = [pairs[0][0]] * len(pairs)
        open_, w = list(range(len(pairs))), WINDOW
        while open_:
            windows = self._merge_lists([self._symbols(np.append(pairs[i][0][-w:], pairs[i][1][:w])) for i in open_])
            unsettled = []
            for i, window in zip(open_, windows):
                a, b = pairs[i]
                agrees = (w >= len(a) or window[0] == a[-w]) and (w >= len(b) or window[-1] == b[w - 1])
                if agrees:
                    joined[i] = np.concatenate([a[:-w], window, b[w:]])
                else:
                    unsettled.append(i)
            open_, w = unsettled, 2 * w
        return joined

    def _encode_long(self, pieces: list[np.ndarray]) -> list[np.ndarray]:
        """Encode long pieces, given as symbols, as trees of halves."""
        depth = [(-(-len(p) // LEAF) - 1).bit_length() for p in pieces]
        encoded = self._merge_lists([leaf for p, d in zip(pieces, depth) for leaf in np.array_split(p, 1 << d)])
        for level in range(max(depth), 0, -1):
            # Every tree of this depth loses its lowest level; its lists lie side by side.
            kept, pairs, slots, at = [], [], [], 0
            for i, d in enumerate(depth):
                own = encoded[at : at + (1 << d)]
                at += len(own)
                if d == level:
                    slots += range(len(kept), len(kept) + len(own) // 2)
                    pairs += zip(own[::2], own[1::2])
                    own, depth[i] = own[::2], d - 1
                kept += own
            for slot, tokens in zip(slots, self._join(pairs)):
                kept[slot] = tokens
            encoded = kept
        return encoded

    def encode_pieces(self, pieces: pa.StringArray) -> pa.ListArray:
        """Token ids of each piece of text, none of them empty."""
        if not len(pieces):
            return pa.array([], pa.list_(pa.int32()))
        raw = np.frombuffer("".join(pieces.to_pylist()).encode(), dtype=np.uint8)
        sizes = pc.binary_length(pieces).to_numpy().astype(np.int64)
        ends = np.cumsum(sizes)
        symbols = self.inner[raw]
        symbols[ends - 1] = self.last[raw[ends - 1]]
        long = sizes > LEAF
        tokens, counts = symbols[:0], sizes[:0]
        if not long.all():
            tokens, counts = self._merge(symbols[np.repeat(~long, sizes)], sizes[~long])
        if long.any():
            trees = self._encode_long([symbols[end - size : end] for end, size in zip(ends[long], sizes[long])])
            tokens = np.concatenate([tokens, *trees])
            counts = np.concatenate([counts, [len(tree) for tree in trees]])
        lists = _lists(tokens, counts)
        return lists.take(pa.array(np.argsort(np.argsort(long, kind="stable")))) if long.any() else lists

    def _remembered(self, pieces: pa.StringArray) -> pa.ListArray:
        """:meth:`encode_pieces`, but only for pieces that no earlier batch had."""
        place = pc.index_in(pieces, value_set=self.known)
        new = pieces.filter(place.is_null())
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known, self.known_ids, new = pieces[:0], self.known_ids[:0], pieces
        self.known_ids = pa.concat_arrays([self.known_ids, self.encode_pieces(new)])
        self.known = pa.concat_arrays([self.known, new])
        return self.known_ids.take(pc.index_in(pieces, value_set=self.known))

    def _normal(self, text: str) -> str:
        """Composed and in lower case, letter by letter: a final sigma is no exception."""
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def _prepared(self, text: str) -> str:
        """A text in normal form. A special token becomes a word in capitals, which no other word is."""
        if self.special_pattern is None or not self.special_pattern.search(text):
            return self._normal(text)
        parts = self.special_pattern.split(text)
        return " ".join(f"ID{self.special[p]}" if i % 2 else self._normal(p) for i, p in enumerate(parts))

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of every text; none for a null one. Each different word is encoded once."""
        prepared = pa.array([self._prepared(t) if t else "" for t in texts.to_pylist()], pa.string())
        split = pc.ascii_split_whitespace(prepared)
        words = split.flatten().dictionary_encode()
        names = {f"ID{i}": i for i in self.special.values()}
        parts = [[w] if w.isalpha() or w in names else self.split(w) for w in words.dictionary.to_pylist()]
        part = pa.array([p for own in parts for p in own], pa.string()).dictionary_encode()
        by_part = self._remembered(part.dictionary)
        for name, i in names.items():
            if (at := part.dictionary.index(name).as_py()) >= 0:
                by_part = pa.concat_arrays([by_part[:at], pa.array([[i]], by_part.type), by_part[at + 1 :]])
        by_word = _regrouped(by_part.take(part.indices), np.array([len(own) for own in parts], dtype=np.int64))
        return _regrouped(by_word.take(words.indices), pc.list_value_length(split).to_numpy().astype(np.int64))

    def decode_lists(self, ids: pa.ListArray) -> pa.Array:
        """The tokens of every list, joined by spaces."""
        counts = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
        spelled = self.names.take(ids.flatten())
        # The letters of neighbouring tokens lie side by side, so a list's text is one slice of them, but for the last space.
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(spelled).to_numpy())])[np.concatenate([[0], np.cumsum(counts)])]
        letters = spelled.buffers()[2].to_pybytes() if len(spelled) else b""
        return pa.array([letters[a : max(a, b - 1)].decode() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())], pa.string())


def read_codec(path: str) -> WordCodec:
    """The codec of a tokenizer file."""
    with open(path, "rb") as f:
        return WordCodec(f.read())


def encode(docs: DataFrame, codec: Broadcast[WordCodec], text: str = "text") -> DataFrame:
    """``docs`` with ``ids``, the token ids of each whole text, and ``n_tokens``.

    A null, empty or blank text has no ids. A special token's name in a text
    becomes that token. Columns that already have these names are replaced.
    """
    send_few_texts(docs.sparkSession)

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        return codec.value.encode_texts(texts)

    found = F.struct(encoded(F.col(f"`{text}`")).alias("ids"))
    return with_fields(with_fields(docs, found, ["ids"]), F.struct(F.size("ids").cast("long").alias("n_tokens")), ["n_tokens"])


def decoded(codec: Broadcast[WordCodec], ids: str = "ids") -> Column:
    """The tokens that a column of ids stands for, joined by spaces; null ids give an empty text."""

    @F.arrow_udf("string")
    def text_of(column: pa.Array) -> pa.Array:
        return codec.value.decode_lists(column)

    return text_of(F.col(ids))
