import random
import re

from shelflife.llm import near_dups
from shelflife.llm.components import connected_components


def brute_force(rows):
    """Components by comparing all pairs of shingle sets."""
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    sets = [shingles(t) for _, t in rows]
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if label[i] != label[j] and both and 100 * both >= 75 * len(sets[i] | sets[j]):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least = {k: min(d for (d, _), x in zip(rows, label, strict=True) if x == k) for k in set(label)}
    return sorted((d, len(s), least[k]) for (d, _), s, k in zip(rows, sets, label, strict=True))


def texts(rng):
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(3000)]
    passage = " ".join(rng.choices(words, k=40))
    for _ in range(60):
        base = rng.choices(words, k=rng.choice([4, 8, 30, 120, 400]))
        for _ in range(rng.choice([1, 1, 2, 5, 12])):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            yield rng.choice(["{}", "{}", passage + " {}", "{}\n" + passage]).format(" ".join(copy))


def found(docs):
    return sorted((r.doc_id, r.n_shingles, r.component_id) for r in near_dups.near_duplicates(docs).collect())


def test_components_equal_brute_force(documents, monkeypatch):
    rng = random.Random(11)
    made = [*texts(rng), None, None, "", "  ", "One two", "one TWO", "É x", "é x", "a b c d e", "a b c d e f", "w " * 3000]
    rng.shuffle(made)
    rows = list(enumerate(made)) + [(3, made[3]), (4, "another text under a known id"), (4, "another text under a known id")]
    assert found(documents(*rows)) == brute_force(rows)


def test_large_groups_are_compared_in_blocks():
    rng = random.Random(2)
    base = [str(rng.random()) for _ in range(60)]
    copies = [" ".join(w if rng.random() > 0.02 else "x%d" % i for w in base) for i in range(40)]
    sets = list(near_dups.shingle_sets(copies))
    label = near_dups.linked_sets(sets)
    assert [r[2] for r in brute_force(list(enumerate(copies)))] == label.tolist()


def test_long_posting_lists_stay_whole_over_several_batches(spark):
    rng = random.Random(5)
    entries = [(pair, 100_000 * pair + i, rng.randbytes(near_dups.COORDINATES)) for pair, n in ((1, 10_500), (2, 3)) for i in range(n)]
    index = spark.createDataFrame(entries, "pair long, class long, signature binary")
    groups = connected_components(near_dups.candidate_links(index)).groupBy("component").count().collect()
    assert [tuple(g) for g in groups] == [(100_000, 10_500)]


def test_signatures_of_large_sets_differ():
    rng = random.Random(9)
    sets = list(near_dups.shingle_sets([" ".join(rng.choices("abcdefghijkl", k=30_000)) for _ in range(2)]))
    rows = near_dups.signatures(sets)
    assert (rows >> 24).max() > 200 and (rows[0] != rows[1]).mean() > 0.5


def test_empty_table(documents):
    assert found(documents()) == []


def test_connected_components(spark):
    chain = [(i + 1, i) for i in range(40)] + [(100, i) for i in range(101, 200)] + [(7, 7), (300, 301), (301, 300), (5, 39)]
    got = dict(connected_components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 200)}, 300: 300, 301: 300}
