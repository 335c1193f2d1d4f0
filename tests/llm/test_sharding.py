import numpy as np
from pyspark.sql import functions as F

from shelflife.llm import sharding


def test_exact_sizes_and_gapless_slots(documents):
    rows = [(i // 2, "same" if i % 3 else None) for i in range(1003)] + [(None, None)] * 4
    out = sharding.shuffle_into_shards(documents(*rows), "doc_id", shards=7, parts=5).select("doc_id", "shard", "slot")
    got = out.collect()
    by = {}
    for r in got:
        by.setdefault(r.shard, []).append(r.slot)
    assert sorted(by) == list(range(7)) and {len(s) for s in by.values()} <= {143, 144}
    assert all(sorted(s) == list(range(len(s))) for s in by.values())
    assert sorted(str(r.doc_id) for r in got) == sorted(str(r[0]) for r in rows)


def test_rows_spread_evenly_and_reruns_agree(spark):
    ids = spark.range(20000).withColumnRenamed("id", "doc_id")
    first = sharding.shuffle_into_shards(ids, "doc_id", shards=4)
    half = first.filter("doc_id < 10000").groupBy("shard").count().collect()
    assert all(abs(r["count"] - 2500) < 200 for r in half)  # five standard deviations are 180
    assert first.exceptAll(sharding.shuffle_into_shards(ids.repartition(3), "doc_id", shards=4)).count() == 0
    assert abs(first.agg(F.corr("doc_id", "slot")).first()[0]) < 0.05


def test_fewer_rows_than_shards_and_none(documents):
    few = sharding.shuffle_into_shards(documents("a", "b"), "doc_id", shards=5).collect()
    assert sorted(r.slot for r in few) == [0, 0] and len({r.shard for r in few}) == 2
    assert sharding.shuffle_into_shards(documents(), "doc_id").count() == 0


def test_large_populations_follow_the_same_distribution():
    rng = np.random.default_rng(0)
    good, bad, drawn = 4 * 10**9, 12 * 10**9, 10**6
    draws = [sharding.hypergeometric(rng, good, bad, drawn) for _ in range(300)]
    assert abs(np.mean(draws) - 250_000) < 150 and 330 < np.std(draws) < 540
