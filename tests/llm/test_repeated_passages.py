import random

import pytest

from shelflife.llm.repeated_passages import remove_repeats


def brute_force(rows, length):
    """Each document's bytes left and removed runs, by a table of all strings."""
    first = {}
    for doc, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            key, place = data[i:i + length], (doc is None, doc)
            first[key] = min(first.get(key, place), place)
    out = []
    for doc, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            if first[data[i:i + length]] < (doc is None, doc):
                gone[i:i + length] = [True] * length
        edges = [i for i in range(len(data) + 1) if (gone[i - 1] if i else False) != (gone[i] if i < len(data) else False)]
        out.append((doc, len(data), bytes(b for b, g in zip(data, gone, strict=True) if not g),
                    list(zip(edges[::2], edges[1::2], strict=True))))
    return sorted(out, key=repr)


def found(docs, length=50):
    return sorted(((r.doc_id, r.n_bytes, bytes(r.kept), [(s.start, s.end) for s in r.removed])
                   for r in remove_repeats(docs, length).collect()), key=repr)


@pytest.mark.parametrize("length", [25, 50, 87])
def test_equals_a_table_of_all_strings(documents, length):
    rng = random.Random(length)
    letters = "ab é漢\n"
    passages = ["".join(rng.choices(letters + "cdefg", k=k)) for k in (30, 49, 50, 51, 60, 200, 700)]
    passages += ["a" * 120, "ab" * 60, "\0" * 70 + "x"]
    made = ["".join(p[rng.randrange(5):] if rng.random() < 0.7 else "".join(rng.choices(letters, k=9))
                    for p in rng.choices(passages, k=rng.randrange(1, 5))) for _ in range(90)]
    made += [None, "", "short", made[5], made[5], "q" * 3000]
    rng.shuffle(made)
    ids = rng.sample(range(-50, 1000), len(made))
    rows = list(zip(ids, made, strict=True)) + [(None, made[0]), (None, made[0] + "!"), (ids[3], made[3]), (ids[3], made[4])]
    assert found(documents(*rows), length) == brute_force(rows, length)


def test_texts_longer_than_a_chunk(documents):
    rng = random.Random(1)
    long = "".join(rng.choices("abcdefghij ", k=2_500_000))
    got = found(documents((1, "x" + long[1_048_500:1_048_700]), (2, long), (3, long[10:])))
    assert [(doc, spans) for doc, _, _, spans in got] == [(1, []), (2, [(1_048_500, 1_048_700)]), (3, [(0, len(long) - 10)])]


def test_empty_table(documents):
    assert found(documents()) == []
