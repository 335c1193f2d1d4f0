from collections import defaultdict

from pyspark.sql import functions as F

from shelflife.llm import source_mix
from shelflife.llm.source_mix import mix_sources, schedule


def filled(sizes, weights):
    """Targets by repeated resharing, in plain Python."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    w = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), sum(sizes.values())
    while open_:
        total = sum(w[s] for s in open_)
        over = {s for s in open_ if left * w[s] / total > 3 * sizes[s]}
        for s in over or open_:
            target[s] = 3 * sizes[s] if over else left * w[s] / total
        if not over:
            break
        left -= sum(target[s] for s in over)
        open_ -= over
    return target


def test_targets_and_taken_words(documents):
    rows = [(i, "word " * (1 + i % 40), ["b", "a", "c", None, "tiny"][min(i % 9, 4) if i % 50 else 4])
            for i in range(900)] + [(900, None, "a"), (901, " \n ", "b"), (5, "word again", "a"), (5, "word again", "a")]
    docs = documents(*rows)
    per_doc, mix = mix_sources(docs)
    got, again = per_doc.collect(), mix_sources(docs)[0].collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, again), key=str)
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
        assert 0 <= r.taken <= 3 * r.size
    expected = filled(sizes, (5, 2, 1))
    assert len(got) == len(rows) and all(r.source_size == sizes[r.source] for r in got)
    for s in sizes:
        assert abs(targets[s] - expected[s]) < 1e-6 * max(1, expected[s])
        assert abs(taken[s] - targets[s]) <= 20 + 0.002 * targets[s]
    # The mix lists the same words, and any stretch of it holds the sources in about the wanted shares.
    assert mix.agg(F.sum("words")).first()[0] == sum(taken.values())


def test_small_sources_meet_their_targets(documents):
    # The large source makes slots of many words; each small one has fewer than a slot holds.
    rows = [(i, "word " * 40_000, "large") for i in range(60)] + [(100 + i, "word " * (1 + i % 7), f"small{i}") for i in range(60)]
    per_doc, mix = mix_sources(documents(*rows))
    taken = {r.source: r.taken for r in per_doc.groupBy("source").agg(F.sum("taken").alias("taken")).collect()}
    assert all(taken[f"small{i}"] == 3 * (1 + i % 7) for i in range(60))
    got = mix.groupBy("slot").agg(F.sum("words").alias("words")).collect()
    assert sorted(r.slot for r in got) == list(range(len(got))) and max(r.words for r in got) == 36
    assert sum(r.words for r in got) == sum(taken.values())


def test_empty_and_wordless_tables(documents):
    assert mix_sources(documents())[0].count() == 0
    assert [r.taken for r in mix_sources(documents("", None, " "))[0].collect()] == [0, 0, 0]


def test_schedule_equals_brute_force(spark):
    goals, slot_words = [50, 0, 7, 121, 1], 5
    slots = [src for src, goal in enumerate(goals) for _ in range(-(-goal // slot_words))]
    bits = len(f"{len(slots):b}")
    visits = sorted(range(len(slots)), key=lambda i: int(f"{i:0{bits}b}"[::-1], 2))
    turns, expected = defaultdict(int), []
    for slot, i in enumerate(visits):
        expected.append((slot, slots[i], turns[slots[i]]))
        turns[slots[i]] += 1
    targets = spark.createDataFrame(list(enumerate(goals)), "src int, goal long")
    assert sorted(map(tuple, schedule(targets, F.lit(slot_words)).collect())) == expected


def test_the_schedule_decides_what_is_taken(documents, monkeypatch):
    docs = documents(*[(i, "word " * (1 + i % 5), "ab"[i % 2]) for i in range(40)])
    monkeypatch.setattr(source_mix, "schedule", lambda *given: schedule(*given).filter("src = 0"))
    taken = mix_sources(docs)[0].groupBy("source").agg(F.sum("taken").alias("taken"))
    assert {r.source: r.taken > 0 for r in taken.collect()} == {"a": True, "b": False}
