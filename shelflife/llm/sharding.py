"""Uniform random shuffle into shards of exact size, in one exchange.

A communication matrix fixes in advance how many rows each part sends to each
shard. Its counts are drawn from the multivariate hypergeometric distribution,
i.e. as a uniform shuffle of all rows would produce them. Each part then deals its
rows out in random order, the rows are exchanged once, and each shard puts what it
received in random order again.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.functions.sequence import running_sum
from shelflife.llm.text import order_bucket
from shelflife.session import checkpoint_dir


def hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` places out of ``good + bad`` are good ones.

    NumPy draws this for populations below 10^9. Beyond that, the distribution is
    summed up over twelve standard deviations around its mean and inverted.
    """
    total = good + bad
    if good < 10**9 and bad < 10**9:
        return int(rng.hypergeometric(good, bad, drawn)) if total else 0
    mean = drawn * good / total
    reach = 12 * (mean * (bad / total) * max(total - drawn, 1) / total) ** 0.5 + 12
    k = np.arange(max(0, drawn - bad, int(mean - reach)), min(drawn, good, int(mean + reach)) + 1, dtype=np.float64)
    steps = np.log((good - k[:-1]) * (drawn - k[:-1])) - np.log((k[:-1] + 1) * (bad - drawn + k[:-1] + 1))
    weight = np.concatenate([[0.0], np.cumsum(steps)])
    chance = np.cumsum(np.exp(weight - weight.max()))
    return int(k[np.searchsorted(chance, rng.random() * chance[-1])])


def communication_matrix(part_rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each part sends to each shard; shard totals differ by one at most."""
    rng, total = np.random.default_rng(seed), sum(part_rows)
    left = np.full(shards, total // shards, dtype=np.int64)
    left[: total % shards] += 1
    matrix = []
    for rows in part_rows:
        sent = np.zeros(shards, dtype=np.int64)
        for s in range(shards):
            others = int(left[s + 1:].sum())
            sent[s] = hypergeometric(rng, int(left[s]), others, rows - int(sent.sum()))
        left -= sent
        matrix.append(sent.tolist())
    return matrix


def shuffle_into_shards(rows: DataFrame, key: str, shards: int = 40, parts: int = 256, seed: int = 11) -> DataFrame:
    """Deal ``rows`` into ``shards`` shards uniformly at random; adds ``shard`` and ``slot``.

    Shard sizes differ by one at most, and a shard's slots run from 0 without gaps.
    Parts and permutations come from hashes of ``key`` and of the whole row, so
    reruns and recomputed tasks agree; equal rows may swap places. Rows with NULL or
    repeated keys are dealt like any others. An empty table gives an empty result.
    Only the row count of each of the ``parts`` parts visits the driver.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    names = rows.columns
    keyed = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"),
        F.xxhash64(F.lit(seed), f"`{key}`", *[f"`{c}`" for c in names]).alias("first"))
    keyed = keyed.withColumns({"second": F.xxhash64(F.lit(seed + 1), "row"),
                               "part": F.pmod(F.col("first"), F.lit(parts)).cast("int"), "one": F.lit(1)})
    keyed = keyed.checkpoint()
    counts = {r["part"]: r["n"] for r in keyed.groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect()}
    matrix = communication_matrix([counts.get(p, 0) for p in range(parts)], shards, seed)
    sent = spark.createDataFrame([(p, np.cumsum(to).tolist()) for p, to in enumerate(matrix)],
                                 "part int, ends array<bigint>")
    # First permutation: a row's place within its part decides its shard.
    placed = running_sum(keyed, ["part"], ["first", "second"], "one", "place", order_bucket(F.col("first"), 6),
                         inclusive=False)
    dealt = placed.join(sent, "part").withColumn(
        "shard", F.size(F.filter("ends", lambda end: end <= F.col("place"))))
    # Second permutation, within the shard.
    dealt = running_sum(dealt.select("row", "first", "second", "shard", "one"), ["shard"], ["second", "first"],
                        "one", "slot", order_bucket(F.col("second")), inclusive=False)
    return dealt.select("row.*", F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot"))
