"""Removal of passages that an earlier document holds already, to the byte.

The method is prefix-free parsing. A rolling hash picks trigger windows, so that every string of
``length`` bytes holds one whatever surrounds it, and the triggers cut the texts into phrases that
overlap in them. A string is then some bytes before a trigger, from the dictionary of phrases, and
the bytes from the trigger on, from the parse. Both sides are sorted as suffix arrays, and a string
is a pair of places in them. So each repeated stretch is sorted once per part of the corpus,
however many documents hold it, and triggers that occur in one document only aren't sorted at all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.llm.parts import number_of_parts, part_of
from shelflife.llm.shingles import mixed

TRIGGER = 24
# Bytes and triggers hashed at a time, and a byte that UTF-8 never uses, to stand between documents.
CHUNK = 1 << 20
ROWS = 1 << 16
GAP = b"\xff"
NO_ID = np.iinfo(np.int64).max


def _doubled(values: np.ndarray, width: int, join) -> np.ndarray:
    """``join`` applied over every run of ``width`` values, in steps that double."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = join(values[:len(values) - step], values[step:], done)
        done += step
    return values


def _hash_pair(left: np.ndarray, right: np.ndarray, done: int) -> np.ndarray:
    return (left ^ left >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9 + 2 * done) + right * np.uint64(0x9E3779B97F4A7C15)


class Texts:
    """The documents of one part in one buffer, ordered by doc_id, with their triggers.

    Documents without doc_id come last. ``order`` has each document's doc_id, ``places`` each
    trigger's place in the buffer, ``names`` a hash of its bytes, ``owner`` its document.
    """

    def __init__(self, table: pa.Table, length: int) -> None:
        self.length, self.reach = length, length - TRIGGER
        ids = table["doc_id"].fill_null(NO_ID).to_numpy()
        by_id = np.argsort(ids, kind="stable")
        texts = table["text"].cast(pa.binary()).take(pa.array(by_id)).to_pylist()
        self.ids, self.order = table["doc_id"].take(pa.array(by_id)), ids[by_id]
        gap = GAP * length
        self.data = np.frombuffer(gap + b"".join(t + gap for t in texts), dtype=np.uint8)
        self.sizes = np.array([len(t) for t in texts], dtype=np.int64)
        self.starts = length + np.cumsum(self.sizes + length) - self.sizes - length
        self.places, self.names = self._triggers()
        self.owner = np.searchsorted(self.starts, self.places, "right") - 1

    def _triggers(self) -> tuple[np.ndarray, np.ndarray]:
        edge = np.zeros(len(self.data) + 1, dtype=np.int8)
        long = self.sizes >= self.length
        edge[self.starts[long]] = 1
        edge[(self.starts + self.sizes - self.length + 1)[long]] = -1
        inside = np.cumsum(edge, dtype=np.int8).astype(bool)  # where a whole string of ``length`` bytes starts
        places, names = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        low = np.uint64(2 * CHUNK - 1)
        for start in range(0, len(self.data) - self.length + 1, CHUNK):
            data = self.data[start:start + CHUNK + self.length - 1].astype(np.uint64)
            hashes = mixed(_doubled(data, TRIGGER, _hash_pair))
            ranked = hashes & ~low | np.arange(len(hashes), dtype=np.uint64)
            least = _doubled(ranked, self.reach + 1, lambda a, b, _: np.minimum(a, b))
            at = (least[inside[start:start + len(least)]] & low).astype(np.int64)
            at = at[np.diff(at, prepend=-1) != 0]
            places.append(at + start)
            names.append(mixed(hashes[at] + np.uint64(1)))
        at, name = np.concatenate(places), np.concatenate(names)
        new = np.diff(at, prepend=-1) != 0
        return at[new], name[new]

    def surroundings(self, which: np.ndarray | slice) -> np.ndarray:
        """A row of bytes per trigger: all strings of ``length`` bytes around it."""
        rows = np.lib.stride_tricks.sliding_window_view(self.data, self.length + self.reach)
        return rows[self.places[which] - self.reach]

    def surroundings_names(self) -> np.ndarray:
        """A hash of each trigger's surroundings, which are built for a few triggers at a time."""
        named = [_row_names(self.surroundings(slice(i, i + ROWS))) for i in range(0, len(self.places), ROWS)]
        return np.concatenate([np.zeros(0, np.uint64), *named])


def _row_names(rows: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of bytes."""
    words = np.zeros((len(rows), -(-rows.shape[1] // 4) * 4), dtype=np.uint8)
    words[:, :rows.shape[1]] = rows
    named = np.zeros(len(rows), dtype=np.uint64)
    for column in words.view(np.uint32).T:
        named = (named ^ column) * np.uint64(0x9E3779B97F4A7C15)
        named ^= named >> np.uint64(32)
    return mixed(named)


def _cut(names: np.ndarray, n: int) -> np.ndarray:
    """Where the ``n`` ranges of equal width begin and end in sorted ``names``."""
    edges = [(k << 64) // n for k in range(1, n)]
    return np.concatenate([[0], np.searchsorted(names, np.array(edges, dtype=np.uint64)), [len(names)]])


def _joined(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=dtype)


def _classes(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array of equally long rows: each row's place, and the common prefix of neighbours."""
    order = np.argsort(np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel(), kind="stable")
    place = np.empty(len(rows), dtype=np.int64)
    place[order] = np.arange(len(rows))
    differ = np.ones((len(rows), rows.shape[1] + 1), dtype=bool)
    differ[1:, :-1] = rows[order[1:]] != rows[order[:-1]]
    return place, np.where(np.arange(len(rows)) > 0, differ.argmax(axis=1), -1)


def earlier_strings(rows: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each row, the strings around its trigger that a row of a smaller ``order`` also has.

    Bit k stands for the string that starts k bytes before the trigger.
    """
    reach = length - TRIGGER
    by_order = np.argsort(order, kind="stable")
    rows, order = rows[by_order], order[by_order]
    before, after = rows[:, :reach][:, ::-1], rows[:, reach:]
    gap = GAP[0]
    whole = [np.where((side == gap).any(axis=1), (side == gap).argmax(axis=1), side.shape[1]) for side in (before, after)]
    (at_before, shared_before), (at_after, shared_after) = _classes(before), _classes(after)
    found = np.zeros(len(rows), dtype=np.uint64)
    for k in range(reach + 1):
        pair = np.cumsum(shared_before < k)[at_before] * np.int64(len(rows) + 1) + np.cumsum(shared_after < length - k)[at_after]
        _, first, group = np.unique(pair, return_index=True, return_inverse=True)
        hit = (order[first[group]] < order) & (whole[0] >= k) & (whole[1] >= length - k)
        found |= hit.astype(np.uint64) << np.uint64(k)
    out = np.empty_like(found)
    out[by_order] = found
    return out


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Documents without the bytes of any ``length``-byte string that also starts in an earlier document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Earlier means a smaller doc_id.
    Rows that share a doc_id don't affect each other, and rows without one come last and affect no
    other row. Strings are compared as the texts are given, not as they are left. Returns one row per
    document: ``doc_id``, ``n_bytes``, ``kept`` (the bytes left, in order, which may cut a character)
    and ``removed`` (the removed runs as (start, end) in bytes). A NULL text counts as empty.
    ``length`` is 25 to 87.
    """
    if not TRIGGER < length < TRIGGER + 64:
        raise ValueError(f"length must be {TRIGGER + 1} to {TRIGGER + 63}")
    n = number_of_parts(docs)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    parts = texts.select("doc_id", "text", part_of(n)).groupBy("part")

    def list_triggers(key: tuple, table: pa.Table) -> pa.Table:
        with np.errstate(over="ignore"):
            names = np.unique(Texts(table, length).names)
        cut = _cut(names, n)
        used = np.flatnonzero(np.diff(cut))
        return pa.table({"range": pa.array(used, pa.int32()), "part": pa.array([key[0].as_py()] * len(used), pa.int32()),
                         "names": pa.array([names[cut[i]:cut[i + 1]].tobytes() for i in used], pa.binary())})

    def find_shared(table: pa.Table) -> pa.Table:
        names = _joined(table["names"], np.uint64)
        _, group, times = np.unique(names, return_inverse=True, return_counts=True)
        shared = times[group] > 1
        ends = np.cumsum([len(x) // 8 for x in table["names"].to_pylist()])
        found = [a[b].tobytes() for a, b in zip(np.split(names, ends[:-1]), np.split(shared, ends[:-1]), strict=True)]
        return pa.table({"part": table["part"], "names": pa.array(found, pa.binary())})

    def list_phrases(key: tuple, table: pa.Table, shared: pa.Table) -> pa.Table:
        with np.errstate(over="ignore"):
            texts = Texts(table, length)
            _, first, group = np.unique(texts.names, return_index=True, return_inverse=True)
            twice = np.zeros(len(first), dtype=bool)
            twice[group[texts.order[texts.owner] != texts.order[texts.owner[first[group]]]]] = True
            use = np.flatnonzero(twice[group] | np.isin(texts.names, _joined(shared["names"], np.uint64)))
            rows = texts.surroundings(use)
            # One row per different surroundings, for the earliest document that has them.
            use_first = np.unique(_row_names(rows), return_index=True)[1]
        rows, use = rows[use_first], use[use_first]
        by_name = np.argsort(texts.names[use], kind="stable")
        rows, use = rows[by_name], use[by_name]
        order, cut = texts.order[texts.owner[use]], _cut(texts.names[use], n)
        used = np.flatnonzero(np.diff(cut))
        return pa.table({"range": pa.array(used, pa.int32()), "part": pa.array([key[0].as_py()] * len(used), pa.int32()),
                         "phrases": pa.array([pa.compress(rows[cut[i]:cut[i + 1]].tobytes(), "zstd", asbytes=True) for i in used], pa.binary()),
                         "order": pa.array([order[cut[i]:cut[i + 1]].tobytes() for i in used], pa.binary())})

    def compare(table: pa.Table) -> pa.Table:
        width = 2 * length - TRIGGER
        counts = [len(x) // 8 for x in table["order"].to_pylist()]
        texts = [pa.decompress(x, k * width, "zstd", asbytes=True) for x, k in zip(table["phrases"].to_pylist(), counts, strict=True)]
        rows = np.frombuffer(b"".join(texts), dtype=np.uint8).reshape(-1, width)
        with np.errstate(over="ignore"):
            found, names = earlier_strings(rows, _joined(table["order"], np.int64), length), _row_names(rows)
        ends = np.cumsum(counts)
        hits = [(a[a > 0].tobytes(), b[a > 0].tobytes())
                for a, b in zip(np.split(found, ends[:-1]), np.split(names, ends[:-1]), strict=True)]
        return pa.table({"part": table["part"], "names": pa.array([b for _, b in hits], pa.binary()),
                         "strings": pa.array([a for a, _ in hits], pa.binary())})

    def cut_out(table: pa.Table, found: pa.Table) -> pa.Table:
        with np.errstate(over="ignore"):
            texts = Texts(table, length)
            names = texts.surroundings_names()
        # Where an earlier document of the part has the same surroundings, all of their strings repeat.
        known, first, group = np.unique(names, return_index=True, return_inverse=True)
        strings = np.zeros(len(known) + 1, dtype=np.uint64)
        strings[np.searchsorted(known, _joined(found["names"], np.uint64))] = _joined(found["strings"], np.uint64)
        later = texts.order[texts.owner] > texts.order[texts.owner[first[group]]]
        hit = np.where(later, ~np.uint64(0), strings[group])
        repeated = np.zeros(len(texts.data), dtype=bool)
        ends = texts.starts + texts.sizes
        for k in range(length - TRIGGER + 1):
            at = hit >> np.uint64(k) & np.uint64(1) > 0
            start, owner = texts.places[at] - k, texts.owner[at]
            repeated[start[(start >= texts.starts[owner]) & (start + length <= ends[owner])]] = True
        done = 1
        while done < length:
            step = min(done, length - done)
            repeated[step:] |= repeated[:-step].copy()
            done += step
        edges = np.flatnonzero(np.diff(repeated.astype(np.int8), prepend=np.int8(0)))
        of = np.searchsorted(texts.starts, edges[::2], "right") - 1
        spans = pa.StructArray.from_arrays([pa.array(edges[::2] - texts.starts[of]), pa.array(edges[1::2] - texts.starts[of])], ["start", "end"])
        offsets = np.searchsorted(of, np.arange(len(texts.sizes) + 1)).astype(np.int32)
        keep = ~repeated
        kept = [texts.data[a:b][keep[a:b]].tobytes() for a, b in zip(texts.starts.tolist(), ends.tolist(), strict=True)]
        return pa.table({"doc_id": texts.ids, "n_bytes": pa.array(texts.sizes), "kept": pa.array(kept, pa.binary()),
                         "removed": pa.ListArray.from_arrays(pa.array(offsets), spans)})

    triggers = parts.applyInArrow(list_triggers, "range int, part int, names binary")
    shared = triggers.groupBy("range").applyInArrow(find_shared, "part int, names binary")
    phrases = parts.cogroup(shared.groupBy("part")).applyInArrow(
        list_phrases, "range int, part int, phrases binary, order binary")
    found = phrases.groupBy("range").applyInArrow(compare, "part int, names binary, strings binary")
    return parts.cogroup(found.groupBy("part")).applyInArrow(
        cut_out, "doc_id long, n_bytes long, kept binary, removed array<struct<start: long, end: long>>")
