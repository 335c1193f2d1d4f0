"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.session import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b: long); ``component`` is its smallest node.

    Alternates two steps until the edges no longer change. First every node hands its
    larger neighbours to the least node it knows, then its smaller ones. This bends
    each component into a star around its smallest node in a logarithmic number of
    rounds. Neighbours are never gathered: a node with very many edges only takes part in
    a minimum and a join. Each round's edges are checkpointed.
    """
    checkpoint_dir(edges.sparkSession)
    down = (edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .distinct().checkpoint())
    state = None
    while True:
        both = down.union(down.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        wide = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = wide.groupBy("a").agg(F.min("b").alias("m"))
        down = (wide.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.*").filter("a <> b").distinct().checkpoint())
        now = down.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    return down.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        down.select("b", "b").distinct())
