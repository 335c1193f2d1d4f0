"""Byte-level BPE encoding and decoding with a given vocabulary of ranks.

A text is cut by the vocabulary's split pattern, and each piece is merged on its
own. Words and pieces repeat a lot, so a task cuts each distinct word and merges each
distinct piece once: pieces of about the same length form the rows of one padded
matrix, and in every round each row merges its leftmost pair of least rank. Rows
without a pair to merge leave the matrix.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# The published split pattern; white space is spelled out, as regex engines differ on \s.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
           r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
NONE = np.int32(2**31 - 1)
# Distinct pieces a task keeps, and the longest piece that is merged as a matrix row.
KEPT_PIECES = 1_000_000
LONGEST_ROW = 256
# Bytes of text encoded at a time; a longer text is encoded on its own.
CHUNK = 8 << 20
# White space beyond ASCII.
WIDE_SPACES = "\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))


def read_ranks(path: str) -> bytes:
    """The contents of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as f:
        return f.read()


def default_ranks() -> bytes:
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def word_starts(data: np.ndarray) -> np.ndarray:
    """Where a single space stands between two words, in UTF-8 bytes."""
    wide = np.zeros(1 << 16, dtype=bool)
    wide[[int.from_bytes(c.encode()[-2:]) for c in WIDE_SPACES]] = True
    at = np.flatnonzero(data[2:-1] == 32) + 2
    before = data[at - 1]
    return at[(before > 32) & ~wide[data[at - 2].astype(np.int64) << 8 | before] & (data[at + 1] != 32)]


def cut_words(data: np.ndarray, starts: np.ndarray, by_words: bool = True) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of texts that stand end to end in ``data``, and where each text's first one is.

    Texts are cut before single spaces between words, where no piece of ``PATTERN`` goes on, or not at
    all without ``by_words``. The last number is that of all words.
    """
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[starts] = True
    if by_words:
        inner = word_starts(data)
        cut[inner[~cut[inner + 1]]] = True
    cuts = np.flatnonzero(cut)
    places = pa.py_buffer(np.append(cuts, len(data)).astype(np.int32))
    words = pa.Array.from_buffers(pa.binary(), len(cuts), [None, places, pa.py_buffer(data)]).dictionary_encode()
    return words, np.append(np.searchsorted(cuts, starts), len(cuts))


def chosen(values: pa.Array, which: pa.Array, bounds: np.ndarray) -> pa.Array:
    """``values`` at ``which``, joined to one binary value between every two ``bounds``."""
    joined = values.take(which)
    places = np.frombuffer(joined.buffers()[1], dtype=np.int32)[bounds] if len(which) else np.zeros(len(bounds), np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(places), joined.buffers()[2]])


def runs(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """(start, end) of consecutive rows that hold about ``limit`` together."""
    edges = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit, prepend=0)).tolist()
    return ((i, j) for i, j in zip([0, *edges], [*edges, len(sizes)], strict=True) if j > i)


class PairTable:
    """Open-addressing hash table from a pair of token ids to the id of the merged token."""

    BITS = 20

    def __init__(self, pairs: dict[tuple[int, int], int]) -> None:
        size = 1 << self.BITS
        while size < 3 * len(pairs):
            size *= 2
        self.shift, self.mask = np.uint64(64 - (size.bit_length() - 1)), size - 1
        self.keys, self.ids = np.full(size, -1, dtype=np.int64), np.full(size, NONE, dtype=np.int32)
        keys = np.array([a << 32 | b for a, b in pairs], dtype=np.int64)
        for key, at, merged in zip(keys.tolist(), self._slot(keys).tolist(), pairs.values(), strict=True):
            while self.keys[at] >= 0:
                at = at + 1 & self.mask
            self.keys[at], self.ids[at] = key, merged

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merged ids of pairs, ``NONE`` where a pair does not merge; padding (-1) never merges."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64) & 0xFFFFFFFF
        keys = np.where((left < 0) | (right < 0), np.int64(-2), keys).ravel()
        at = self._slot(keys)
        found = self.keys[at]
        out = np.where(found == keys, self.ids[at], NONE)
        open_ = np.flatnonzero((found != keys) & (found >= 0) & (keys >= 0))
        while open_.size:
            at[open_] = at[open_] + 1 & self.mask
            found = self.keys[at[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self.ids[at[open_[hit]]]
            open_ = open_[~hit & (found >= 0)]
        return out.reshape(left.shape)


class Encoder:
    """Encodes and decodes texts with one vocabulary; keeps the pieces it has merged."""

    def __init__(self, ranks: bytes) -> None:
        tokens = {base64.b64decode(t): int(r) for t, r in (line.split() for line in ranks.splitlines() if line)}
        self.ranks = tokens
        spelled = [b""] * (max(tokens.values()) + 1)
        for token, rank in tokens.items():
            spelled[rank] = token
        self.tokens = pa.array(spelled, pa.binary())
        self.bytes_ = np.array([tokens[bytes([b])] for b in range(256)], dtype=np.int32)
        self.pairs = {(tokens[t[:i]], tokens[t[i:]]): r for t, r in tokens.items() for i in range(1, len(t))
                      if t[:i] in tokens and t[i:] in tokens}
        self.table = PairTable(self.pairs)
        self.split = regex.compile(PATTERN).findall
        self.pieces: dict[str, bytes] = {}

    def _merge_rows(self, pieces: list[bytes], width: int) -> Iterator[tuple[int, bytes]]:
        """(number, ids) of each piece, in the order in which they are done."""
        rows = np.full((len(pieces), width), -1, dtype=np.int32)
        lengths = np.array([len(p) for p in pieces])
        rows[np.arange(width) < lengths[:, None]] = self.bytes_[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        numbers, ranks = np.arange(len(pieces)), self.table.merged(rows[:, :-1], rows[:, 1:])
        while len(rows):
            at = ranks.argmin(axis=1)  # the leftmost least rank
            best = ranks[np.arange(len(rows)), at]
            done = best == NONE
            if done.any():
                whole = rows[done]
                used = whole >= 0
                data, ends = whole[used].astype("<u4").tobytes(), np.cumsum(used.sum(axis=1)) * 4
                starts = [0, *ends.tolist()]
                yield from zip(numbers[done].tolist(), map(data.__getitem__, map(slice, starts, starts[1:])), strict=True)
                rows, ranks, numbers, at, best = (x[~done] for x in (rows, ranks, numbers, at, best))
                if not len(rows):
                    return
            # Put the merged token at its place and close the gap behind it.
            line, columns = np.arange(len(rows)), np.arange(rows.shape[1] - 1)
            rows = np.take_along_axis(rows, columns + (columns > at[:, None]), axis=1)
            rows[line, at] = best
            if rows.shape[1] == 1:
                ranks = np.full((len(rows), 1), NONE, dtype=np.int32)
                continue
            columns = columns[:-1]
            ranks = np.take_along_axis(ranks, columns + (columns > at[:, None]), axis=1)
            left, right = np.maximum(at - 1, 0), np.minimum(at, rows.shape[1] - 2)
            for place in (left, right):
                ranks[line, place] = self.table.merged(rows[line, place], rows[line, place + 1])

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one very long piece, with a heap, so time grows almost in proportion."""
        ids = self.bytes_[np.frombuffer(piece, dtype=np.uint8)].tolist()
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, ids[i], ids[i + 1]) for i in range(n - 1) if (r := self.pairs.get((ids[i], ids[i + 1]))) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= n or ids[j] != b:
                continue  # one of the two has been merged since
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < n and (r := self.pairs.get((ids[k], ids[after[k]]))) is not None:
                    heapq.heappush(heap, (r, k, ids[k], ids[after[k]]))
        return np.array([x for x in ids if x >= 0], dtype=np.int32)

    def learn(self, pieces: Iterable[str]) -> None:
        """Merge the given pieces and keep their ids as little-endian 32-bit integers."""
        buckets: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            data = piece.encode()
            whole = self.ranks.get(data)
            if whole is not None:
                self.pieces[piece] = whole.to_bytes(4, "little")
            elif len(data) > LONGEST_ROW:
                self.pieces[piece] = self._merge_long(data).astype("<u4").tobytes()
            else:
                buckets.setdefault(-(-len(data) // 4) * 4, []).append((piece, data))
        for width, bucket in buckets.items():
            for start in range(0, len(bucket), 20_000):
                part = bucket[start:start + 20_000]
                for number, ids in self._merge_rows([data for _, data in part], width):
                    self.pieces[part[number][0]] = ids

    def encode(self, texts: list[bytes]) -> pa.Array:
        """The ids of each text in UTF-8, as little-endian unsigned 32-bit integers."""
        words, first = cut_words(np.frombuffer(b"".join(texts), dtype=np.uint8), np.cumsum([0, *map(len, texts)])[:-1])
        pieces = [self.split(word) for word in words.dictionary.cast(pa.string()).to_pylist()]
        if len(self.pieces) > KEPT_PIECES:
            self.pieces.clear()
        self.learn({piece for word in pieces for piece in word} - self.pieces.keys())
        coded = pa.array([b"".join(map(self.pieces.__getitem__, word)) for word in pieces], pa.binary())
        return chosen(coded, words.indices, first)

    def decode(self, ids: list[bytes]) -> pa.Array:
        """The bytes that each row of ids stands for."""
        flat = np.frombuffer(b"".join(ids), dtype="<u4")
        return chosen(self.tokens, pa.array(flat), np.cumsum([0, *(len(x) // 4 for x in ids)]))


_encoders: dict[int, Encoder] = {}


def encoder(ranks: bytes) -> Encoder:
    """The process's encoder for a vocabulary, built on first use."""
    key = hash(ranks)
    if key not in _encoders:
        _encoders[key] = Encoder(ranks)
    return _encoders[key]


def _by_runs(values: pa.Array, done: Callable[[list[bytes]], pa.Array]) -> pa.Array:
    """``done`` applied to some rows at a time; NULL counts as empty."""
    sizes = pc.fill_null(pc.binary_length(values), 0).to_numpy(zero_copy_only=False)
    return pa.concat_arrays([pa.array([], pa.binary()), *(
        done([x or b"" for x in values.slice(i, j - i).to_pylist()]) for i, j in runs(sizes, CHUNK))])


def encode_column(text: Column, ranks: bytes) -> Column:
    """Ids of each whole text, as binary little-endian unsigned 32-bit integers; NULL is encoded as ''."""
    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return _by_runs(texts, encoder(ranks).encode)

    return encode(F.coalesce(text, F.lit("")).cast("binary"))


def decode_column(ids: Column, ranks: bytes) -> Column:
    """The bytes that ids stand for: the text's UTF-8 where they came from a text. NULL stays NULL."""
    @F.arrow_udf("binary")
    def decode(batch: pa.Array) -> pa.Array:
        return _by_runs(batch, encoder(ranks).decode)

    return F.when(ids.isNotNull(), decode(ids))
