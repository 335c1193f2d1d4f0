"""Near-duplicate documents by their shared word shingles.

1. Documents with equal shingle sets form a class; one signature (``COORDINATES`` MinHash
   values) stands for it.
2. Signatures are posted in an inverted index under their coordinate-value pairs. Two
   signatures that agree in ``MATCHES`` places must share a pair among each one's
   ``COORDINATES - MATCHES + 1`` rarest, so only that prefix is posted. Common passages
   are frequent pairs and stay out of it.
3. Along each posting list, whole signatures are compared, skipping pairs that are joined
   already; matches join classes into candidate groups.
4. Within each group the full shingle sets are compared, so every link is exact. Large
   groups are compared block by block, each pair of blocks in a task of its own.

Only the links needed to connect a group are written, never all of its pairs. A pair at
the similarity limit is missed if its signatures agree too rarely, with a chance of about 1 in 10,000.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.llm.components import connected_components
from shelflife.llm.shingles import mixed, shingle_sets
from shelflife.session import checkpoint_dir

PERCENT = 75
COORDINATES, MATCHES = 64, 35
# Posting lists up to this length are compared pair by pair; longer ones form one candidate group.
LIST = 1000
# Documents whose full sets are compared in one task at a time.
GROUP = 512
# Counters that estimate how frequent a coordinate-value pair is.
COUNTERS = 1 << 18
_FACTORS = mixed(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values of non-empty shingle sets: one row per set.

    A large set's least hash has few bits that differ between sets, so 32 bits are taken of a hash of it.
    """
    starts = np.cumsum([0, *[len(s) for s in sets[:-1]]])
    joined = np.concatenate(sets)
    least = np.stack([np.minimum.reduceat(joined * f, starts) for f in _FACTORS], axis=1)
    return (mixed(least) >> np.uint64(32)).astype(np.uint32)


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, class (a hash of the shingle set; NULL for the empty set) and signature."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 1000) for b in batches for i in range(0, len(b), 1000)):
            sets = list(shingle_sets(batch["text"].to_pylist()))
            full = [s for s in sets if len(s)]
            rows = iter(signatures(full) if full else [])
            keys = [int((mixed(s).sum() + np.uint64(len(s))).astype(np.int64)) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.int64()),
                 pa.array([next(rows).tobytes() if len(s) else None for s in sets], pa.binary())],
                ["doc_id", "n_shingles", "class", "signature"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(measure, "doc_id long, n_shingles long, class long, signature binary")


def _pairs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of a batch and a 64-bit hash of each coordinate-value pair."""
    rows = np.frombuffer(b"".join(batch["signature"].to_pylist()), dtype=np.uint32).reshape(-1, COORDINATES)
    return rows, mixed(rows.astype(np.uint64) << np.uint64(8) | np.arange(COORDINATES, dtype=np.uint64))


def pair_counts(classes: DataFrame) -> np.ndarray:
    """How often the coordinate-value pairs occur, in a fixed number of counters that pairs share."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            if len(batch):
                total += np.bincount((_pairs(batch)[1] % np.uint64(COUNTERS)).ravel().astype(np.int64), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])

    table = classes.select("signature").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, dtype=np.int64)
    counts[table["slot"].to_numpy()] = table["n"].to_numpy()
    return counts


def posted(classes: DataFrame) -> DataFrame:
    """The inverted index: (pair, class, signature) for each class's rarest coordinate-value pairs."""
    counts = classes.sparkSession.sparkContext.broadcast(pair_counts(classes))  # of fixed size

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefix = COORDINATES - MATCHES + 1
        for batch in (b.slice(i, 2000) for b in batches for i in range(0, len(b), 2000)):
            rows, pairs = _pairs(batch)
            order = np.lexsort((pairs, counts.value[(pairs % np.uint64(COUNTERS)).astype(np.int64)]), axis=1)[:, :prefix]
            # One byte per coordinate is enough to compare; it agrees by chance once in 256.
            short = [row.tobytes() for row in rows.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.take_along_axis(pairs, order, axis=1).ravel().astype(np.int64)),
                 pa.array(np.repeat(batch["class"].to_numpy(), prefix)),
                 pa.array([s for s in short for _ in range(prefix)], pa.binary())], ["pair", "class", "signature"])

    return classes.select("class", "signature").mapInArrow(post, "pair long, class long, signature binary")


def _list_links(pair: np.ndarray, node: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect matching signatures of each list; rows are sorted by ``pair``."""
    label = np.arange(len(pair))
    at = label[:-1][pair[1:] == pair[:-1]]
    step = 1
    while len(at):
        open_ = at[label[at] != label[at + step]]
        for i in open_[(rows[open_] == rows[open_ + step]).sum(axis=1) >= MATCHES].tolist():
            a, b = label[i], label[i + step]
            if a != b:
                yield node[i], node[i + step]
                first = np.searchsorted(pair, pair[i])
                part = label[first:first + LIST + 1]
                part[part == max(a, b)] = min(a, b)
        step += 1
        at = at[at + step < len(pair)]
        at = at[pair[at] == pair[at + step]]


def candidate_links(index: DataFrame) -> DataFrame:
    """(a, b): links that connect classes whose signatures agree in ``MATCHES`` places."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(pair: np.ndarray, node: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
            links = np.array(list(_list_links(pair, node, rows)), dtype=np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

        pair, node, rows = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, COORDINATES), np.uint8)
        going_on = np.zeros(0, np.int64)  # the pair of a long list that may have more entries
        for batch in batches:
            pair = np.concatenate([pair, batch["pair"].to_numpy()])
            node = np.concatenate([node, batch["class"].to_numpy()])
            new = np.frombuffer(b"".join(batch["signature"].to_pylist()), dtype=np.uint8).reshape(-1, COORDINATES)
            rows = np.concatenate([rows, new])
            # Long lists: everything is linked to the first entry, which alone is carried on.
            starts = np.flatnonzero(np.diff(pair, prepend=pair[:1] - 1))
            sizes = np.diff(np.append(starts, len(pair)))
            long = (sizes > LIST) | np.isin(pair[starts], going_on)
            going_on = pair[starts[-1:]][long[-1:]]
            keep = np.ones(len(pair), dtype=bool)
            for start, size in zip(starts[long].tolist(), sizes[long].tolist(), strict=True):
                rest = node[start + 1:start + size]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rest), node[start])), pa.array(rest)], ["a", "b"])
                keep[start + 1:start + size] = False
            pair, node, rows = pair[keep], node[keep], rows[keep]
            done = np.searchsorted(pair, pair[-1]) if len(pair) else 0  # the last list may go on
            yield linked(pair[:done], node[:done], rows[:done])
            pair, node, rows = pair[done:], node[done:], rows[done:]
        yield linked(pair, node, rows)

    n = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return index.repartition(n, "pair").sortWithinPartitions("pair", "class").mapInArrow(scan, "a long, b long")


def linked_sets(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """For each set, the first set that it is connected with through links of at least ``percent`` similarity."""
    sizes = np.array([len(s) for s in sets])
    values, place = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    common = np.bincount(place, minlength=len(values)) > 1  # the others are in no intersection
    column = np.cumsum(common) - 1
    owner, place = owner[common[place]], column[place[common[place]]]
    shared = np.zeros((len(sets), len(sets)), dtype=np.float32)
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    for low in range(0, int(common.sum()), 4096):
        a, b = np.searchsorted(place, [low, low + 4096])
        present = np.zeros((len(sets), 4096), dtype=np.float32)
        present[owner[a:b], place[a:b] - low] = 1
        shared += present @ present.T
    linked = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
    np.fill_diagonal(linked, True)
    label = np.arange(len(sets))
    while True:
        new = np.where(linked, label, len(sets)).min(axis=1)
        if (new == label).all():
            return label
        label = new


def exact_links(groups: DataFrame, docs: DataFrame) -> DataFrame:
    """(a, b): links that connect classes exactly as their full shingle sets do.

    ``groups`` has (class, doc_id of one of its documents, candidate group).
    """
    sizes = groups.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / GROUP).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int")
    units = (groups.join(sizes, "group").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("class", "doc_id", F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other")).alias("unit")))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("text IS NOT NULL")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(nodes: list[int], sets: list[np.ndarray]) -> tuple[list[int], list[int]]:
            first = linked_sets(sets).tolist()
            return [n for n, f in zip(nodes, first, strict=True) if nodes[f] != n], [
                nodes[f] for n, f in zip(nodes, first, strict=True) if nodes[f] != n]

        unit, nodes, sets = None, [], []
        for batch in batches:
            a, b = [], []
            found = shingle_sets(batch["text"].to_pylist())
            for key, node, one in zip(batch["unit"].to_pylist(), batch["class"].to_pylist(), found, strict=True):
                if key != unit:
                    if len(nodes) > 1:
                        x, y = linked(nodes, sets)
                        a += x
                        b += y
                    unit, nodes, sets = key, [], []
                # Another document may share this one's id; its set is not the class's.
                if len(one) and int((mixed(one).sum() + np.uint64(len(one))).astype(np.int64)) == node:
                    nodes.append(node)
                    sets.append(one)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
        if len(nodes) > 1:
            a, b = linked(nodes, sets)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (texts.join(units, "doc_id").select("unit", "class", "text").repartition(n, "unit")
            .sortWithinPartitions("unit").mapInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Component of near-duplicates of every row of ``docs`` (doc_id, text).

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over links) and
    kept (whether that is the row's own). Two documents are linked if they share at least
    ``PERCENT`` % of their distinct five-word shingles. NULL and blank texts are linked with
    nothing. Repeated rows are linked. A NULL doc_id never names a component, unless alone.
    Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    measures = measured(docs).checkpoint()
    classes = (measures.filter("class IS NOT NULL").groupBy("class")
               .agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")).checkpoint())
    groups = connected_components(candidate_links(posted(classes)))
    members = classes.select("class", "doc_id").join(
        groups.select(F.col("node").alias("class"), F.col("component").alias("group")), "class")
    parts = connected_components(exact_links(members, docs))
    named = classes.select("class", "doc_id").join(parts.withColumnRenamed("node", "class"), "class", "left")
    named = named.withColumn("component", F.coalesce("component", "class"))
    firsts = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(firsts, "component").select("class", "component_id")
    return (measures.join(named, "class", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
