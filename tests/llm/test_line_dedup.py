import random
import re
from collections import Counter

from shelflife.llm.line_dedup import drop_repeated_lines


def words(line):
    return re.findall(r"[^\x20\x09-\x0D]+", line)


def near(a, b):
    """Whether two word lists differ by at most one word replaced, added or left out per ten of the shorter."""
    most = min(len(a), len(b)) // 10
    if max(len(a), len(b)) - (Counter(a) & Counter(b)).total() > most:
        return False
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1] <= most


def expected(rows):
    seen, out = [], {}
    for doc_id, text in sorted(rows):
        kept = []
        for line in text.split("\n"):
            w = words(line)
            if not w or not any(w == s or near(w, s) for s in seen):
                kept.append(line)
            seen.append(w)
        out[doc_id] = "\n".join(kept)
    return out


def test_equals_brute_force(documents):
    rng = random.Random(6)
    base = [[rng.choice("abcdefgh") + str(rng.randrange(30)) for _ in range(rng.choice([1, 3, 9, 10, 11, 12, 25, 60]))]
            for _ in range(25)]

    def line():
        w = list(rng.choice(base))
        for _ in range(rng.choice([0, 1, 1, 1, 2])):
            i = rng.randrange(len(w) + 1)
            w[i:i + rng.choice([0, 1, 1])] = rng.choice([[], ["new"], ["word%d" % rng.randrange(50)]])
        return rng.choice([" ", " ", "\t "]).join(w)
    rows = [(i, "\n".join(line() for _ in range(rng.randrange(1, 9)))) for i in range(70)]
    rows += [(70, ""), (71, "\n \n"), (72, rows[0][1]), (73, "x " * 40), (74, "x " * 41)]
    got = {r.doc_id: r.text for r in drop_repeated_lines(documents(*rows)).collect()}
    assert got == expected(rows)


def test_edits_grow_with_length(documents):
    rng = random.Random(3)
    rows = []
    for n in (19, 20, 29, 30, 39, 40, 43, 45, 60, 99, 100, 230):
        base = [f"w{rng.randrange(200)}" for _ in range(n)]
        rows.append((len(rows), " ".join(base)))
        for edits in (n // 10, n // 10, n // 10 + 1):
            w = list(base)
            # Spread evenly, so that no longer run stays intact than must.
            for k in reversed(range(edits)):
                i = (k + 1) * n // (edits + 1)
                w[i:i + rng.choice([0, 1, 1])] = rng.choice([[], [f"new{rng.randrange(99)}"]])
            rows.append((len(rows), " ".join(w)))
    got = {r.doc_id: r.text for r in drop_repeated_lines(documents(*rows)).collect()}
    assert got == expected(rows) and sum(t == "" for t in got.values()) >= 24


def test_odd_rows_keep_their_columns(documents):
    docs = documents((1, "same line"), (1, "same line"), (2, None), (None, "same line"), (3, "same line\nnew"))
    out = drop_repeated_lines(docs)
    assert out.columns == docs.columns
    assert sorted((str(r.doc_id), r.text) for r in out.collect() if r.text) == [
        ("1", "same line"), ("1", "same line"), ("3", "new"), ("None", "same line")]
    assert drop_repeated_lines(documents()).count() == 0


def test_rows_that_share_a_doc_id_lose_their_own_lines_only(documents):
    docs = documents((1, "alpha beta\nonly here"), (1, "gamma delta\nalpha beta"), (-2, "gamma delta"), (2**62, "alpha beta\nlast"))
    assert sorted(r.text for r in drop_repeated_lines(docs).collect()) == ["", "alpha beta\nonly here", "gamma delta", "last"]


def test_texts_are_read_five_times_at_most(spark, documents):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch
    line = " ".join(f"w{i}" for i in range(30))
    docs = documents((1, line), (2, line.replace("w7 ", "new ").replace("w20", "")), (3, "another line"))
    counted = docs.mapInPandas(count, docs.schema)
    assert sorted(r.text for r in drop_repeated_lines(counted).collect()) == ["", "another line", line]
    assert read.value <= 5 * 3
