"""Compressed token-id files: canonical Huffman codes in independent blocks.

One codebook serves the whole corpus. Its code lengths come from the global id counts
and are at most ``MAX_BITS``, so a single table lookup decodes an id. Documents are
written in ascending id order: ``part=0`` holds the first range of ids, and so on. A row
holds a run of whole documents as one string of bits. Each document starts at a byte and
lists the bit offset of every ``BLOCK``-th id. The blocks between two offsets are
independent, so they are decoded side by side, one id of each block at a time.

The files are Parquet tables in one folder: ``codebook`` (token, bits) and ``blocks``.
Both are written by Spark, so any store that Spark writes to will do.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelflife.llm.byte_bpe import chosen, runs
from shelflife.session import checkpoint_dir

MAX_BITS = 18
BLOCK = 512
# Ids per row of the file; a single longer document is one row of its own.
ROW_IDS = 1 << 18
KEPT_WORDS = 1_200_000
# Bytes of text encoded at a time; a longer text is encoded on its own.
CHUNK = 8 << 20


class WordTokenizer:
    """Encodes whole texts as the ``tokenizers`` library does with a given file.

    A vocabulary that lower-cases texts and drops white space gives a text the ids of its words in
    order. Texts that hold a special token, and all texts of other vocabularies, go to the library
    as they are. Each distinct word goes through the library once per task. Words of
    ASCII and Latin-1 letters are first cut where letters meet other characters, as the
    vocabulary does too; the exception is the apostrophe, which may join letters behind it.
    """

    PLAIN = re.compile("[!-&(-~À-ÖØ-öø-ÿ]+")
    # Lower-cases ASCII letters and turns ASCII white space into spaces.
    LOWER = bytes(32 if bytes([b]).isspace() else bytes([b]).lower()[0] for b in range(256))
    PARTS = re.compile("[a-zÀ-ÖØ-öø-ÿ]+|[^a-zÀ-ÖØ-öø-ÿ]+")

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        rules = json.loads(definition)
        steps = [step.get("type") for step in (rules.get("normalizer") or {}).get("normalizers", [])]
        self.by_words = steps == ["NFC", "Replace", "Lowercase"] and bool(rules["model"].get("end_of_word_suffix"))
        self.special = [token["content"] for token in rules.get("added_tokens", [])]
        self.words: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}
        # The vocabulary writes each byte as one visible character; those without one of their own
        # take the characters from 256 on.
        hidden = iter(range(256, 512))
        self.visible = {b: b if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174 else next(hidden) for b in range(256)}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        whole = [i for i, text in enumerate(texts) if not self.by_words or any(token in text for token in self.special)]
        found = self.tokenizer.encode_batch_fast([texts[i] for i in whole], add_special_tokens=False)
        apart = {i: np.array(e.ids, dtype="<u4").tobytes() for i, e in zip(whole, found, strict=True)}
        coded = iter(self._encode_words([text for i, text in enumerate(texts) if i not in apart]))
        return [apart[i] if i in apart else next(coded) for i in range(len(texts))]

    def _encode_words(self, texts: list[str]) -> list[bytes]:
        plain = [text.encode().translate(self.LOWER) + b" " for text in texts]
        data = np.frombuffer(b"".join(plain), dtype=np.uint8)
        letters = data != 32
        starts = np.flatnonzero(letters & np.concatenate([[True], ~letters[:-1]])) if len(data) else np.zeros(0, np.int64)
        bounds = np.searchsorted(starts, np.cumsum([0, *map(len, plain)]))
        # Each word with the spaces behind it, so that the words lie end to end.
        places = pa.py_buffer(np.append(starts, len(data)).astype(np.int32))
        found = pa.Array.from_buffers(pa.binary(), len(starts), [None, places, pa.py_buffer(data)]).dictionary_encode()
        words = [word.rstrip(b" ") for word in found.dictionary.to_pylist()]
        if len(self.words) + len(self.parts) > KEPT_WORDS:
            self.words.clear()
            self.parts.clear()
        # Most words are done with at once: keeping the parts of all would have the garbage collector visit them over and over.
        waiting = {}
        for word in set(words) - self.words.keys():
            text = word.decode()
            plain_word = self.PLAIN.fullmatch(text)
            parts = self.PARTS.findall(text) if plain_word else [text]
            for part in parts:
                if part not in self.parts:
                    if not (plain_word and part.isalpha()):
                        waiting[word] = parts
                        break
                    self._merge(part)
            else:
                self.words[word] = b"".join([self.parts[part] for part in parts])
        self._learn({part for parts in waiting.values() for part in parts} - self.parts.keys())
        for word, parts in waiting.items():
            self.words[word] = b"".join(map(self.parts.__getitem__, parts))
        return chosen(pa.array(map(self.words.__getitem__, words), pa.binary()), found.indices, bounds).to_pylist()

    def _merge(self, part: str) -> None:
        """Learn a part of plain letters. There is nothing to split in it, so it goes straight to the merges."""
        letters = part if part.isascii() else part.lower().encode().decode("latin-1").translate(self.visible)
        self.parts[part] = b"".join([t.id.to_bytes(4, "little") for t in self.tokenizer.model.tokenize(letters)])

    def _learn(self, parts: set[str]) -> None:
        others = []
        for part in parts:
            if self.PLAIN.fullmatch(part) and part.isalpha():
                self._merge(part)
            else:
                others.append(part)
        for start in range(0, len(others), 10_000):
            some = others[start:start + 10_000]
            found = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
            self.parts.update((part, np.array(e.ids, dtype="<u4").tobytes()) for part, e in zip(some, found, strict=True))


_tokenizers: dict[int, WordTokenizer] = {}


def default_tokenizer() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    """(doc_id, ids) of every row of ``docs`` (doc_id, text); each text is closed by ``end_id``, NULL counts as ''."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        key, end = hash(definition), int(end_id).to_bytes(4, "little")
        if key not in _tokenizers:
            _tokenizers[key] = WordTokenizer(definition)
        for batch in batches:
            for first, after in runs(pc.binary_length(batch["text"]).to_numpy(), CHUNK):
                part = batch.slice(first, after - first)
                ids = [x + end for x in _tokenizers[key].encode(part["text"].to_pylist())]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(encode, "doc_id long, ids binary")


def joined(batch: pa.RecordBatch) -> tuple[list, np.ndarray, np.ndarray]:
    """Document ids, token counts and joined token ids of rows (doc_id, ids)."""
    ids = batch["ids"].to_pylist()
    return batch["doc_id"].to_pylist(), np.array([len(x) // 4 for x in ids]), np.frombuffer(b"".join(ids), "<u4")


def count_ids(encoded: DataFrame) -> DataFrame:
    """Corpus-wide count of each id, summed per task first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, dtype=np.int64)
        for batch in batches:
            seen = np.bincount(joined(batch)[2], minlength=len(total))
            total = np.pad(total, (0, len(seen) - len(total))) + seen
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["token", "n"])

    return encoded.mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def code_lengths(counts: dict[int, int], max_bits: int = MAX_BITS) -> dict[int, int]:
    """Optimal code length of each id among codes of at most ``max_bits`` bits (package-merge).

    Packages are kept as (weight, left, right) and counted off at the end.
    """
    leaves = sorted((n, token) for token, n in counts.items())
    if len(leaves) < 2:
        return {token: 1 for _, token in leaves}
    if len(leaves) > 1 << max_bits:
        raise ValueError(f"{len(leaves)} ids do not fit codes of {max_bits} bits")
    items = [(n, token, None) for n, token in leaves]
    level = items
    for _ in range(max_bits - 1):
        pairs = [(level[i][0] + level[i + 1][0], level[i], level[i + 1]) for i in range(0, len(level) - 1, 2)]
        level = list(heapq.merge(items, pairs, key=lambda x: x[0]))
    lengths = dict.fromkeys(counts, 0)
    open_ = list(level[: 2 * len(leaves) - 2])
    while open_:
        _, left, right = open_.pop()
        if right is None:
            lengths[left] += 1
        else:
            open_ += (left, right)
    return lengths


class Codebook:
    """Canonical codes: ordered by length, then id; so lengths alone define them."""

    def __init__(self, lengths: dict[int, int]) -> None:
        self.bits = max(lengths.values(), default=1)
        top = max(lengths, default=0) + 1
        self.code, self.length = np.zeros(top, dtype=np.uint64), np.zeros(top, dtype=np.int64)
        self.token = np.zeros(1 << self.bits, dtype=np.uint32)
        code = 0  # the next code, left-aligned to the longest length
        for n, token in sorted((n, token) for token, n in lengths.items()):
            width = 1 << self.bits - n
            self.code[token], self.length[token] = code >> self.bits - n, n
            self.token[code:code + width] = token
            code += width

    def encode(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The documents' bits, the byte at which each ends, and each id's bit offset in its document.

        ``sizes`` are the documents' numbers of ids, each above 0.
        """
        lengths = self.length[ids]
        ends, last = np.cumsum(lengths), np.cumsum(sizes) - 1
        document_bits = np.diff(ends[last], prepend=0)
        offsets = ends - lengths - np.repeat(ends[last] - document_bits, sizes)
        end_bytes = np.cumsum(document_bits + 7 >> 3)
        starts = offsets + np.repeat((end_bytes - (document_bits + 7 >> 3)) * 8, sizes)
        # A code and the bits before it in its first byte fill at most four bytes. Codes never
        # overlap, so adding them up sets their bits.
        word = self.code[ids] << (32 - lengths - (starts & 7)).astype(np.uint64)
        out = np.zeros(int(end_bytes[-1]) + 4)
        for k in range(4):
            byte = (word >> np.uint64(24 - 8 * k) & np.uint64(255)).astype(np.float64)
            out += np.bincount((starts >> 3) + k, weights=byte, minlength=len(out))
        return out[:-4].astype(np.uint8).tobytes(), end_bytes, offsets

    def decode(self, data: bytes, offsets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The ids of all blocks in order, decoded in step; ``counts`` are the blocks' numbers of ids."""
        raw = np.frombuffer(data + bytes(8), dtype=np.uint8).astype(np.uint32)
        words = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
        order = np.argsort(-counts, kind="stable")  # so that those still open are always the first ones
        at, left = offsets[order], counts[order]
        place = (np.cumsum(counts) - counts)[order]
        ids = np.empty(int(counts.sum()), dtype=np.uint32)
        for i in range(int(left[0])):
            n = np.searchsorted(-left, -i)
            at = at[:n]
            window = words[at >> 3] << (at & 7).astype(np.uint32) >> np.uint32(32 - self.bits)
            ids[place[:n] + i] = found = self.token[window]
            at += self.length[found]
        return ids


CODED = "part int, doc_id long, n_tokens long, offsets array<int>, data binary"
ROW = "part int, before long, size long, doc_ids array<long>, n_tokens array<long>, offsets array<long>, data binary"


def write_token_files(docs: DataFrame, folder: str, definition: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text) and write the ids to ``folder``, which must not exist yet.

    Every whole text is encoded with the ``tokenizers`` definition and closed by
    ``end_id``; NULL counts as ''. Documents lie in ascending doc_id order, NULL first;
    those of one doc_id are ordered by size and contents. The plain ids lie in a fresh folder under
    ``spark.checkpoint.dir`` until the files are complete. Only the vocabulary's counts and the range bounds
    visit the driver.
    """
    spark = docs.sparkSession
    plain = new_folder(spark)
    encode_documents(docs, definition, end_id).write.option("compression", "zstd").parquet(plain)
    encoded = spark.read.parquet(plain)
    lengths = code_lengths({r["token"]: r["n"] for r in count_ids(encoded).collect()})
    spark.createDataFrame(list(lengths.items()), "token long, bits int").coalesce(1).write.parquet(f"{folder}/codebook")
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = [i / ranges for i in range(1, ranges)] or [1.0]
    bounds = sorted(set(encoded.agg(F.percentile_approx("doc_id", cuts)).first()[0] or []))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(lengths)
        for doc_ids, sizes, ids in (joined(b.slice(i, 500)) for b in batches for i in range(0, len(b), 500)):
            data, ends, offsets = book.encode(ids, sizes)
            first = (np.cumsum(sizes) - sizes).tolist()
            starts = [0, *ends.tolist()]
            yield pa.RecordBatch.from_arrays([
                pa.array([0 if d is None else int(np.searchsorted(bounds, d)) for d in doc_ids], pa.int32()),
                pa.array(doc_ids, pa.int64()), pa.array(sizes),
                pa.array([offsets[a:a + n:BLOCK] for a, n in zip(first, sizes.tolist(), strict=True)], pa.list_(pa.int32())),
                pa.array([data[a:b] for a, b in zip(starts, starts[1:], strict=False)], pa.binary()),
            ], ["part", "doc_id", "n_tokens", "offsets", "data"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, docs_, size = None, 0, [], 0

        def row() -> pa.RecordBatch:
            starts = np.cumsum([0, *[len(d["data"]) for d in docs_]]) * 8
            values = [part, before, size, [d["doc_id"] for d in docs_], [d["n_tokens"] for d in docs_],
                      [int(start) + o for start, d in zip(starts, docs_, strict=False) for o in d["offsets"]],
                      b"".join(d["data"] for d in docs_)]
            kinds = [pa.int32(), pa.int64(), pa.int64(), *[pa.list_(pa.int64())] * 3, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip(values, kinds, strict=True)],
                                              ["part", "before", "size", "doc_ids", "n_tokens", "offsets", "data"])

        for batch in batches:
            for doc in batch.to_pylist():
                if docs_ and (doc["part"] != part or size + doc["n_tokens"] > ROW_IDS):
                    yield row()
                    before, docs_, size = before + size, [], 0
                if doc["part"] != part:
                    part, before = doc["part"], 0
                docs_.append(doc)
                size += doc["n_tokens"]
        if docs_:
            yield row()

    coded = encoded.mapInArrow(code, CODED).repartition(ranges, "part")
    (coded.sortWithinPartitions("part", "doc_id", "n_tokens", "data").mapInArrow(pack, ROW)
     .write.partitionBy("part").parquet(f"{folder}/blocks"))
    path = spark._jvm.org.apache.hadoop.fs.Path(plain)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def read_token_files(spark: SparkSession, folder: str, digest: Callable[[np.ndarray], object] | None = None,
                     kind: str = "binary") -> DataFrame:
    """Decode the files of ``folder``: doc_id, start, n_tokens and ids, one row per document.

    ``start`` counts the ids of all documents before it. ``ids`` are little-endian unsigned
    32-bit integers, or what ``digest`` makes of them (of the SQL type ``kind``) in the task
    that decodes them.
    """
    lengths = {r["token"]: r["bits"] for r in spark.read.parquet(f"{folder}/codebook").collect()}
    blocks = spark.read.schema(ROW).parquet(f"{folder}/blocks")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("size").alias("n"))  # one row per range of documents
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"))
    digest = digest or (lambda ids: ids.astype("<u4").tobytes())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(lengths)
        for row in (row for batch in batches for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist()):
            sizes = np.array(row["n_tokens"])
            per_doc = (sizes + BLOCK - 1) // BLOCK
            counts = np.full(int(per_doc.sum()), BLOCK)
            counts[np.cumsum(per_doc) - 1] = sizes - (per_doc - 1) * BLOCK
            ids, ends = book.decode(row["data"], np.array(row["offsets"]), counts), np.cumsum(sizes)
            values = [digest(ids[end - n:end]) for n, end in zip(sizes.tolist(), ends.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(ends - sizes + row["before"] + row["part_start"]),
                 pa.array(sizes), pa.array(values)], ["doc_id", "start", "n_tokens", "ids"])

    return blocks.join(parts, "part").mapInArrow(decode, f"doc_id long, start long, n_tokens long, ids {kind}")


def new_folder(spark: SparkSession) -> str:
    """A fresh folder for token files in the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/tokens-{uuid.uuid4().hex}"


def crc32(ids: np.ndarray) -> int:
    """Checksum of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
