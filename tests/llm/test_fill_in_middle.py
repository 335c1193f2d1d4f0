import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from shelflife.llm import fill_in_middle
from shelflife.llm.fill_in_middle import RankIndex, rearrange, restored


def expected(doc_id, text):
    """The rule applied to one text by cutting it into units."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    h = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i:i + 8], 16) for i in (0, 8, 16, 24))
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text, text
    spm = h4 % 100 < 20
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(units), "spm" if spm else "psm", len(prefix), len(middle), output, text


def found(docs):
    return [tuple(r) for r in rearrange(docs).withColumn("text", restored(F.col("output"), F.col("form"))).collect()]


def test_equals_cutting_into_units(documents, monkeypatch):
    monkeypatch.setattr(fill_in_middle, "CHUNK", 1000)
    rng = random.Random(4)
    texts = ["".join(rng.choices(["word", "Éa", " ", "漢字", "\n", "<", "S>", "x" * 300, "7", "😀", "|"], k=rng.randrange(60))) for _ in range(300)]
    texts += [None, "", "a", "é", "has <P> in it", "<S>", "ends in <S", "\0\n\r\n", " ".join(["long"] * 9000) + "é" * 9000 + "a" * 9000]
    rows = [(i * 7 - 50, t) for i, t in enumerate(texts)] + [(None, texts[0]), (None, "no id"), (6, "same id"), (6, "same id")]
    assert sorted(found(documents(*rows)), key=repr) == sorted((expected(*r) for r in rows), key=repr)


def test_empty_table(documents):
    assert found(documents()) == []


def test_index_is_exact_within_its_error_bound():
    rng = np.random.default_rng(5)
    steps = np.concatenate([rng.integers(1, 5, 5000), rng.integers(1, 4000, 3000), np.ones(5000, np.int64), [10**9, 1]])
    values = np.cumsum(steps)
    index = RankIndex(values, np.array([0, 17, 9000]))
    assert (index.value(np.arange(len(values))) == values).all()
    assert len(index.first) < len(values) / 2 and {0, 17, 9000} <= set(index.first.tolist())
