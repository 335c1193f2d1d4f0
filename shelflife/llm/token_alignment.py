"""Alignment of two tokenizers: which tokens of one cover the same bytes as which of the other.

Every token points to the farthest-right token of the other side that it overlaps, and the last
token of a group to itself. Following all pointers two steps at a time, for a whole part of the
corpus at once, brings every token to the last one of its group.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.llm.byte_bpe import PATTERN, cut_words, read_ranks, runs
from shelflife.llm.parts import number_of_parts, part_of

# Bytes of text encoded at a time; a longer text is encoded on its own.
CHUNK = 8 << 20
# Ids aligned at a time; a longer text is aligned on its own.
IDS = 500_000


class Coder:
    """A tokenizer as a function from texts to ids, with the bytes of each id.

    ``by_words`` says whether texts may be cut before a space between two words without changing ids.
    """

    def __init__(self, tokens: list[bytes], encode: Callable[[list[str]], list[list[int]]], by_words: bool) -> None:
        self.tokens, self.encode, self.by_words = tokens, encode, by_words


def rank_coder(ranks: bytes) -> Coder:
    """A byte-level vocabulary as a rank file's contents. Texts begin with a space."""
    known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    coding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=known, special_tokens={})
    tokens = [b""] * (max(known.values()) + 1)
    for token, rank in known.items():
        tokens[rank] = token
    return Coder(tokens, lambda texts: [coding.encode_ordinary(t) for t in texts], True)


def piece_coder(model: bytes) -> Coder:
    """A ``sentencepiece`` model, which adds the space that texts begin with by itself."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    tokens = [bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()
              for i, name in enumerate(names)]
    return Coder(tokens, lambda texts: pieces.encode([t[1:] for t in texts], num_threads=1),
                 not any("▁" in name.lstrip("▁") for name in names))


def _ids_type(coder_size: int) -> type:
    return np.uint16 if coder_size <= 1 << 16 else np.uint32


def _encoded(coder: Coder, data: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """The ids of each text in ``data``, none where their bytes aren't the text's."""
    words, first = cut_words(data, starts, coder.by_words)
    coded = pa.array(coder.encode(words.dictionary.cast(pa.string()).to_pylist()), pa.list_(pa.int32())).take(words.indices)
    bounds = coded.offsets.to_numpy()[first].tolist()
    ids = coded.flatten()
    spelled = pa.array(coder.tokens, pa.binary()).take(ids)
    places = np.frombuffer(spelled.buffers()[1], dtype=np.int32)[bounds].tolist()
    spelled, ids = np.frombuffer(spelled.buffers()[2], dtype=np.uint8), ids.to_numpy().astype(_ids_type(len(coder.tokens)))
    return [ids[a:b] if np.array_equal(spelled[p:q], data[start:end]) else ids[:0]
            for a, b, p, q, start, end in zip(bounds, bounds[1:], places, places[1:], starts.tolist(), [*starts[1:].tolist(), len(data)], strict=False)]


def _ids_type(ids: int) -> type:
    return np.uint16 if ids <= 1 << 16 else np.uint32


def _ragged(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``count`` numbers from each ``first`` on, in one array."""
    return np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)


class Alignment:
    """Groups and links of tokens that cover the same bytes from end to end on both sides.

    ``ends`` are the places where tokens end. ``groups`` has each token's group, ``links`` the token
    pairs that overlap.
    """

    def __init__(self, ends_a: np.ndarray, ends_b: np.ndarray) -> None:
        to_b, to_a = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
        own = np.arange(len(ends_b)) + len(ends_a)
        after = np.concatenate([to_b + len(ends_a), np.where(ends_a[to_a] > ends_b, to_a, own)])
        while True:
            further = after[after]
            if np.array_equal(further, after):
                break
            after = further
        last = np.zeros(len(after) + 1, dtype=np.int64)
        last[1:][after] = 1
        group = np.cumsum(last)[after]
        self.groups = group[:len(ends_a)], group[len(ends_a):]
        first = np.searchsorted(ends_b, np.concatenate([[0], ends_a[:-1]]), "right")
        count = to_b - first + 1
        self.links = np.repeat(np.arange(len(ends_a)), count), _ragged(first, count)


class Aligned:
    """The token ids of some documents, end to end, and their alignment.

    ``bounds`` are where each document's tokens begin and end, on both sides. ``pairs`` has the two
    ids of each link in one number, the second side's first.
    """

    def __init__(self, table: pa.Table, lengths: Sequence[np.ndarray]) -> None:
        self.ids, self.bounds = [], []
        for name, sizes in zip("ab", lengths, strict=True):
            texts, kind = table[name].to_pylist(), _ids_type(len(sizes))
            self.ids.append(np.frombuffer(b"".join(texts), dtype=kind).astype(np.int64))
            self.bounds.append(np.cumsum([0] + [len(t) // kind().itemsize for t in texts]))
        self.alignment = Alignment(*(np.cumsum(sizes[ids]) for sizes, ids in zip(lengths, self.ids, strict=True)))
        left, right = self.alignment.links
        self.pairs = self.ids[1][right] << 32 | self.ids[0][left]
        self.link_bounds = np.searchsorted(left, self.bounds[0])

    def per_document(self, values: np.ndarray) -> np.ndarray:
        """Sums of one value per link."""
        total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return np.diff(total[self.link_bounds])

    def group_texts(self) -> tuple[np.ndarray, pa.Array]:
        """Each document's number of groups, and their ids: ``a1,a2|b1;a3|b2,b3``."""
        (a, b), (in_a, in_b), (bounds_a, bounds_b) = self.ids, self.alignment.groups, self.bounds
        n = int(in_b[-1]) + 1 if len(in_b) else 0
        sizes_a = np.bincount(in_a, minlength=n)
        groups = np.searchsorted(in_b, np.arange(n + 1))  # the first token of each group on the second side
        at_a = np.arange(len(a)) + groups[:-1][in_a]
        at_b = np.arange(len(b)) + np.cumsum(sizes_a)[in_b]
        # Every id is followed by one of four marks: a comma, a bar, a semicolon, or nothing at a text's end.
        order = np.empty(len(a) + len(b), dtype=np.int64)
        order[at_a] = 4 * a + (np.diff(in_a, append=n) > 0)
        order[at_b] = 4 * b + 2 * (np.diff(in_b, append=n) > 0)
        order[at_b[bounds_b[1:][np.diff(bounds_b) > 0] - 1]] += 1
        written = pa.array([f"{i}{mark}" for i in range(int(order.max(initial=0)) // 4 + 1) for mark in (",", "|", ";", "")]).take(pa.array(order))
        places = np.frombuffer(written.buffers()[1], dtype=np.int32)[:len(order) + 1][bounds_a + bounds_b]
        texts = pa.Array.from_buffers(pa.string(), len(bounds_a) - 1, [None, pa.py_buffer(places.copy()), written.buffers()[2]])
        return np.diff(np.searchsorted(groups[:-1], bounds_b)), texts


def _some(table: pa.Table) -> Iterator[pa.Table]:
    """Runs of documents with up to about ``IDS`` ids."""
    return (table.slice(i, j - i) for i, j in runs(pc.binary_length(table["a"]).to_numpy() // 2, IDS))


def _encode_batches(batches: Iterator[pa.RecordBatch], a: Coder, b: Coder) -> Iterator[pa.RecordBatch]:
    """Batches of documents with the ids of both sides as bytes, ``CHUNK`` bytes of text at a time."""
    for batch in batches:
        for i, j in runs(pc.binary_length(batch["text"]).to_numpy(), CHUNK):
            some = batch.slice(i, j - i)
            texts = [b" " + t if t else b" " for t in some["text"].cast(pa.binary()).to_pylist()]
            data, starts = np.frombuffer(b"".join(texts), dtype=np.uint8), np.cumsum([0] + [len(t) for t in texts])[:-1]
            pairs = [(x, y) if len(x) and len(y) and len(t) > 1 else (x[:0], y[:0])
                     for x, y, t in zip(_encoded(a, data, starts), _encoded(b, data, starts), texts, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [some["part"], some["doc_id"], pa.array([x.tobytes() for x, _ in pairs], pa.binary()),
                 pa.array([y.tobytes() for _, y in pairs], pa.binary())], ["part", "doc_id", "a", "b"])


def align_tokens(docs: DataFrame, ranks: bytes, model: bytes) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how usual each link is.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored, and rows that share a doc_id are
    aligned each by itself. ``ranks`` is the contents of a byte-level vocabulary's rank file
    (side A), ``model`` those of a ``sentencepiece`` model (side B). Both encode the text with a space
    before it, and special tokens in it are ordinary text. Returns ``doc_id``; ``n_a`` and ``n_b``
    (tokens); ``n_groups``; ``n_links`` (pairs of tokens that overlap); ``n_best`` (links whose ids are
    linked as often in all documents as the second id is with any); ``count_sum`` (how often the ids of
    each link are linked in all documents, summed); and ``groups`` (ids as ``a1,a2|b1;a3|b2,b3``).
    Texts that are NULL or empty, or that a tokenizer doesn't spell as they are, have no tokens.
    """
    lengths = [np.array([len(t) for t in coder.tokens], dtype=np.int64) for coder in (rank_coder(ranks), piece_coder(model))]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _encode_batches(batches, rank_coder(ranks), piece_coder(model))

    def list_pairs(key: tuple, table: pa.Table) -> pa.Table:
        found = [np.unique(Aligned(some, lengths).pairs, return_counts=True) for some in _some(table)]
        pairs, place = np.unique(np.concatenate([p for p, _ in found]), return_inverse=True)
        links = np.bincount(place, weights=np.concatenate([n for _, n in found]), minlength=len(pairs)).astype(np.int64)
        return pa.table({"part": pa.array(np.full(len(pairs), key[0].as_py(), np.int32)), "pair": pairs, "links": links})

    def describe(table: pa.Table, counts: pa.Table) -> pa.Table:
        known = counts.sort_by("pair")
        pairs, best, total = (known[name].to_numpy() for name in ("pair", "best", "total"))
        out = []
        for some in _some(table):
            docs = Aligned(some, lengths)
            at = np.searchsorted(pairs, docs.pairs)
            groups, written = docs.group_texts()
            out.append(pa.table({
                "doc_id": some["doc_id"], "n_a": np.diff(docs.bounds[0]), "n_b": np.diff(docs.bounds[1]), "n_groups": groups,
                "n_links": np.diff(docs.link_bounds), "n_best": docs.per_document(best[at]),
                "count_sum": docs.per_document(total[at]), "groups": written}))
        return pa.concat_tables(out)

    coded = texts.select("doc_id", "text", part_of(number_of_parts(docs))).mapInArrow(encode, "part int, doc_id long, a binary, b binary")
    parts = coded.groupBy("part")
    pairs = parts.applyInArrow(list_pairs, "part int, pair long, links long")
    # One row per pair, whatever the number of parts that hold it.
    totals = (pairs.groupBy("pair").agg(F.sum("links").alias("total"), F.collect_list("part").alias("parts"))
              .withColumn("id", F.shiftright("pair", 32)))
    # One row per id of the vocabulary at most. With ``parts`` in it, it reads the exchange that counts reads.
    best = totals.groupBy("id").agg(F.max(F.struct("total", F.size("parts")))["total"].alias("most"))
    counts = totals.join(F.broadcast(best), "id").select(
        F.explode("parts").alias("part"), "pair", "total", (F.col("total") == F.col("most")).alias("best"))
    return parts.cogroup(counts.groupBy("part")).applyInArrow(
        describe, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")


def default_vocabularies() -> tuple[bytes, bytes]:
    """The ranks and the piece model in the folder TOKENIZER_DIR."""
    folder = os.environ["TOKENIZER_DIR"]
    return read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken")), read_ranks(os.path.join(folder, "piece_bpe_32k.model"))
