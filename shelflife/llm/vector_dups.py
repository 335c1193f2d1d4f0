"""Near-duplicate embeddings: binary codes find candidates, the original vectors decide.

Iterative quantisation turns a sample of vectors until the signs of their coordinates are
balanced bits that keep directions apart. The bits are cut into substrings, each the key
of one hash table (multi-index hashing). Vectors that share a bucket are compared in
full. Longer tables need longer keys, and longer keys need more tables, so both follow
from the number of vectors and from partners at the similarity limit that are simulated on
the sample.

A pair may share several buckets; the first one counts it, so links are summed up without
ever being listed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.llm.components import connected_components
from shelflife.session import checkpoint_dir

MIN_COSINE = 0.9
RECALL = 0.998
# Vectors that the rotations are fitted on.
SAMPLE = 10_000
# Wanted vectors per bucket, and the most that one task compares with each other at a time.
BUCKET, BLOCK = 200, 1000


def fit_rotation(x: np.ndarray, seed: int, steps: int = 25) -> np.ndarray:
    """Iterative quantisation: the rotation that brings centred vectors closest to corners of the cube."""
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(x.shape[1], x.shape[1])))[0]
    for _ in range(steps):
        turned = x @ rotation
        left, _, right = np.linalg.svd(x.T @ np.where(turned > 0, 1.0, -1.0))
        rotation = left @ right
    return rotation


class Codes:
    """Rotations and the way their sign bits are cut into table keys."""

    def __init__(self, sample: np.ndarray, vectors: int, min_cosine: float, recall: float) -> None:
        dims = sample.shape[1]
        self.bits = min(dims, max(6, round(math.log2(max(vectors, 1) / BUCKET + 1))))
        self.center, self.rotations = sample.mean(axis=0), []
        noise = np.random.default_rng(1).normal(size=sample.shape)
        noise -= (noise * sample).sum(axis=1, keepdims=True) * sample
        noise /= np.linalg.norm(noise, axis=1, keepdims=True) + 1e-300
        partner = min_cosine * sample + math.sqrt(1 - min_cosine**2) * noise
        found = np.zeros(len(sample), dtype=bool)
        while found.mean() < recall and len(self.rotations) < 64:
            self.rotations.append(fit_rotation(sample - self.center, len(self.rotations)))
            found |= (self._keys(sample, self.rotations[-1]) == self._keys(partner, self.rotations[-1])).any(axis=1)

    def _keys(self, x: np.ndarray, rotation: np.ndarray) -> np.ndarray:
        signs = (x - self.center) @ rotation > 0
        tables = signs.shape[1] // self.bits
        signs = signs[:, :tables * self.bits].reshape(len(x), tables, self.bits)
        return signs @ (1 << np.arange(self.bits, dtype=np.int64))

    def keys(self, x: np.ndarray) -> np.ndarray:
        """One key per table for each vector."""
        return np.concatenate([self._keys(x, r) for r in self.rotations], axis=1)


def unit_vectors(data: list[bytes], dims: int) -> np.ndarray:
    """Vectors of length 1 in double precision; shorter ones are padded with zeros."""
    x = np.zeros((len(data), dims))
    for row, one in zip(x, data, strict=True):
        values = np.frombuffer(one, dtype=np.float64)
        row[:len(values)] = values
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def packed(vectors: DataFrame) -> DataFrame:
    """vec_id and the vector as binary doubles; NULL for vectors that cannot be compared."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for vector in batch["embedding"]:
                x = np.array(vector.as_py() or [], dtype=np.float64)  # NULL components become NaN
                top = np.abs(x).max(initial=0.0)
                rows.append((x / top + 0.0).tobytes() if 0 < top < np.inf and not np.isnan(x).any() else None)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(rows, pa.binary())], ["vec_id", "vector"])

    columns = F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")
    return vectors.select(*columns).mapInArrow(pack, "vec_id long, vector binary")


def bucket_links(classes: DataFrame, codes: Codes, dims: int, min_cosine: float) -> DataFrame:
    """(node, links, first): rows that sum up to each class's links, with one connected class each.

    ``classes`` has (node, copies, vector). Buckets above ``BLOCK`` vectors are split, and
    every pair of their blocks is compared in a task of its own.
    """
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 1000) for b in batches for i in range(0, len(b), 1000)):
            keys = codes.keys(unit_vectors(batch["vector"].to_pylist(), dims))
            tables, order = keys.shape[1], np.repeat(np.arange(len(batch)), keys.shape[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.tile(np.arange(tables, dtype=np.int32), len(batch))), pa.array(keys.ravel()),
                 *[batch[c].take(pa.array(order)) for c in ("node", "copies", "vector")]],
                ["table", "key", "node", "copies", "vector"])

    posted = classes.mapInArrow(post, "table int, key long, node long, copies long, vector binary")
    sizes = posted.groupBy("table", "key").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    units = (posted.join(sizes, ["table", "key"])
             .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(rows: list[dict]) -> pa.RecordBatch:
            x, table = unit_vectors([r["vector"] for r in rows], dims), rows[0]["table"]
            near = x @ x.T >= min_cosine
            own = np.array([r["own"] for r in rows])
            if rows[0]["low"] != rows[0]["high"]:
                near &= own[:, None] != own
            np.fill_diagonal(near, False)
            use = near.any(axis=1)
            near, kept = near[use][:, use], [r for r, u in zip(rows, use, strict=True) if u]
            keys, counted = codes.keys(x[use]), near.copy()
            for t in range(table):
                counted &= keys[:, t, None] != keys[:, t]
            copies, nodes = np.array([r["copies"] for r in kept], np.int64), np.array([r["node"] for r in kept], np.int64)
            return pa.RecordBatch.from_arrays(
                [pa.array(nodes), pa.array(counted @ copies), pa.array(_first_linked(near, nodes))],
                ["node", "links", "first"])

        unit, rows = None, []
        for batch in batches:
            for row in batch.to_pylist():
                key = row["table"], row["key"], row["low"], row["high"]
                if key != unit and rows:
                    yield linked(rows)
                    rows = []
                unit = key
                rows.append(row)
        if rows:
            yield linked(rows)

    n = int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["table", "key", "low", "high"]
    return (units.drop("blocks", "other").repartition(n, *order).sortWithinPartitions(*order)
            .mapInArrow(compare, "node long, links long, first long"))


def _first_linked(near: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """For each vector, the first one that it is connected with."""
    label = np.arange(len(nodes))
    linked = near | np.eye(len(nodes), dtype=bool)
    while len(nodes):
        new = np.where(linked, label, len(nodes)).min(axis=1)
        if (new == label).all():
            break
        label = new
    return nodes[label]


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, recall: float = RECALL) -> DataFrame:
    """Links and component of every row of ``vectors`` (vec_id, embedding).

    Returns vec_id, n_links (other rows with a cosine of ``min_cosine`` or more),
    component_id (smallest vec_id reachable over links) and kept (whether that is the row's
    own). Vectors that are NULL, empty, all zero, or hold NULL or non-finite components link
    with nothing. Equal vectors are compared once and count as often as they occur. Shorter
    vectors count as padded with zeros. Other columns are ignored.
    """
    checkpoint_dir(vectors.sparkSession)
    rows = packed(vectors).withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector"))).checkpoint()
    classes = (rows.filter("node IS NOT NULL").groupBy("node")
               .agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("vec_id"), F.first("vector").alias("vector"))
               .checkpoint())
    size = classes.agg(F.count(F.lit(1)).alias("n"), F.max(F.octet_length("vector")).alias("bytes")).first()
    if size["n"] > 1:
        dims = size["bytes"] // 8
        sample = classes.orderBy(F.xxhash64("node")).limit(SAMPLE).select("vector").toArrow()["vector"].to_pylist()
        codes = Codes(unit_vectors(sample, dims), size["n"], min_cosine, recall)
        found = bucket_links(classes.select("node", "copies", "vector"), codes, dims, min_cosine).checkpoint()
        parts = connected_components(found.select(F.col("node").alias("a"), F.col("first").alias("b")))
        links = found.groupBy("node").agg(F.sum("links").alias("links"))
        named = classes.select("node", "copies", "vec_id").join(links, "node", "left").join(parts, "node", "left")
    else:
        named = classes.select("node", "copies", "vec_id", F.lit(0).alias("links"), F.col("node").alias("component"))
    named = named.withColumn("component", F.coalesce("component", "node"))
    firsts = named.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    named = named.join(firsts, "component").select(
        "node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).cast("long").alias("n_links"))
    return (rows.select("vec_id", "node").join(named, "node", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
