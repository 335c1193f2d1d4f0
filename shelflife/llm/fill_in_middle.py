"""Documents rearranged for fill-in-the-middle training: the middle goes last, after marks.

Cuts fall between units: runs of ASCII letters, and single other characters. A learned index maps a
unit's rank to its place in the text: straight segments, fitted so that none is off by more than
127 bytes, predict the place, and a stored residual of one byte corrects it exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MAX_ERROR = 127
# Bytes of text indexed at a time; a longer text is indexed on its own.
CHUNK = 8 << 20

_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True


class RankIndex:
    """Piecewise-linear index from rank to value over sorted ``values``.

    ``starts`` are ranks at which a new piece must begin. Pieces that miss a value by more than
    ``MAX_ERROR`` are halved until none does.
    """

    def __init__(self, values: np.ndarray, starts: np.ndarray) -> None:
        self.residuals = np.zeros(len(values), dtype=np.int8)
        first, size = starts.astype(np.int64), np.diff(np.append(starts, len(values))).astype(np.int64)
        done = []
        while len(first):
            base = values[first]
            slope = (values[first + size - 1] - base) / np.maximum(size - 1, 1)
            begin = np.cumsum(size) - size
            step = np.arange(size.sum()) - np.repeat(begin, size)
            rank = step + np.repeat(first, size)
            error = values[rank] - self._line(np.repeat(base, size), np.repeat(slope, size), step)
            good = np.maximum.reduceat(np.abs(error), begin) <= MAX_ERROR
            fits = np.repeat(good, size)
            self.residuals[rank[fits]] = error[fits]
            done.append((first[good], base[good], slope[good]))
            first, size = first[~good], size[~good]
            half = size // 2
            first, size = np.concatenate([first, first + half]), np.concatenate([half, size - half])
        pieces = [np.concatenate(column) for column in zip(*done, strict=True)] if done else [np.zeros(0)] * 3
        order = np.argsort(pieces[0])
        self.first, self.base, self.slope = (column[order] for column in pieces)

    @staticmethod
    def _line(base: np.ndarray, slope: np.ndarray, step: np.ndarray) -> np.ndarray:
        return base + np.rint(slope * step).astype(np.int64)

    def value(self, rank: np.ndarray) -> np.ndarray:
        """The values at the given ranks."""
        piece = np.searchsorted(self.first, rank, "right") - 1
        return self._line(self.base[piece], self.slope[piece], rank - self.first[piece]) + self.residuals[rank]


def _draws(seed: str, doc_id: int | None) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4]) for i in range(0, 16, 4)]


def _rearranged(ids: list[int | None], texts: list[bytes], seed: str, plain: int, suffix_first: int) -> pa.RecordBatch:
    data = np.frombuffer(b"".join(t + b"\n" for t in texts), dtype=np.uint8)
    starts = np.cumsum([0] + [len(t) + 1 for t in texts])[:-1]
    letter, whole = _LETTER[data], data & 0xC0 != 0x80  # whole: not a character's second or later byte
    begins = whole.copy()
    begins[1:] &= ~(letter[1:] & letter[:-1])
    bounds = np.flatnonzero(begins)
    ranks = np.searchsorted(bounds, starts)
    units = np.diff(np.append(ranks, len(bounds))) - 1
    draws = np.array([_draws(seed, i) for i in ids], dtype=np.int64)
    cuts = np.sort(draws[:, :2] % (units + 1)[:, None], axis=1) + ranks[:, None]
    places = (RankIndex(bounds, ranks).value(cuts) - starts[:, None]).tolist()
    p, s, m = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
    forms, outputs, lengths = [], [], []
    for text, start, (a, b), (_, _, h3, h4) in zip(texts, starts.tolist(), places, draws.tolist(), strict=True):
        if not text or h3 % 100 >= 100 - plain or p in text or s in text or m in text:
            forms.append("plain")
            outputs.append(text)
            lengths.append((None, None))
            continue
        spm = h4 % 100 < suffix_first
        forms.append("spm" if spm else "psm")
        outputs.append(b"".join([s, text[b:], p, text[:a], m, text[a:b]] if spm else [p, text[:a], s, text[b:], m, text[a:b]]))
        lengths.append((int(np.count_nonzero(whole[start:start + a])), int(np.count_nonzero(whole[start + a:start + b]))))
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array(units, pa.int64()), pa.array(forms, pa.string()),
         pa.array([x for x, _ in lengths], pa.int64()), pa.array([x for _, x in lengths], pa.int64()),
         pa.array(outputs, pa.binary()).cast(pa.string())],
        ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def rearrange(docs: DataFrame, seed: str = "1", plain: int = 10, suffix_first: int = 20) -> DataFrame:
    """Each document with its middle moved to the end.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored, and rows that share a doc_id are
    cut alike. Of 100 documents, ``plain`` stay as they are, and of 100 others ``suffix_first`` have
    the suffix before the prefix. ``seed`` and doc_id decide this and both cuts, so reruns agree.
    Texts that are NULL (taken as empty), empty or hold a mark always stay plain. Returns ``doc_id``,
    ``n`` (units), ``form`` (plain, psm or spm), ``prefix_chars`` and ``middle_chars`` (characters;
    NULL if plain) and ``output``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, size = [], [], 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()), strict=True):
                text = text.as_py()
                if ids and size + len(text) > CHUNK:
                    yield _rearranged(ids, texts, seed, plain, suffix_first)
                    ids, texts, size = [], [], 0
                ids.append(doc_id)
                texts.append(text)
                size += len(text)
            if ids:
                yield _rearranged(ids, texts, seed, plain, suffix_first)

    given = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return given.mapInArrow(run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The original text, from a rearranged one and its form."""
    pieces = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", 4)
    prefix, suffix = F.when(form == "psm", pieces[1]).otherwise(pieces[2]), F.when(form == "psm", pieces[2]).otherwise(pieces[1])
    return F.when(form == "plain", output).otherwise(F.concat(prefix, pieces[3], suffix))
