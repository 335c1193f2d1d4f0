import numpy as np
import pytest

from shelflife.llm import vector_dups


def brute_force(rows):
    ids = [r[0] for r in rows]
    def good(v):
        return v and all(x is not None and np.isfinite(x) for x in v) and any(v)
    x = np.array([v if good(v) else [0.0] * 16 for _, v, _ in rows])
    norm = np.linalg.norm(x, axis=1)
    near = x @ x.T >= 0.9 * np.outer(norm, norm)
    near &= np.outer(norm > 0, norm > 0)
    np.fill_diagonal(near, False)
    label = np.array(ids)
    while True:
        new = np.minimum(label, np.where(near, label, max(ids) + 1).min(axis=1))
        if (new == label).all():
            return sorted(zip(ids, near.sum(axis=1).tolist(), label.tolist(), (label == ids).tolist(), strict=True))
        label = new


@pytest.mark.parametrize("block", [1000, 7])
def test_links_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_dups, "BLOCK", block)
    rng = np.random.default_rng(4)
    base = rng.normal(size=(150, 16))
    vectors = [*base, *(base[:60] + 0.05 * rng.normal(size=(60, 16))), *(base[[3] * 40] + 0.1 * rng.normal(size=(40, 16)))]
    vectors = [v.tolist() for v in vectors] + [base[5].tolist()] * 4 + [(3 * base[6]).tolist()]
    vectors += [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] + [1.0] * 15, [float("inf")] * 16]
    rows = [(500 - i, v, "x") for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, node string").repartition(5)
    assert sorted(map(tuple, vector_dups.near_vectors(table).collect())) == brute_force(rows)


def test_partners_at_the_limit_are_found():
    rng = np.random.default_rng(8)
    x = rng.normal(size=(4000, 32)) + 0.5
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    codes = vector_dups.Codes(x[:2000], 100_000, 0.9, 0.99)
    noise = rng.normal(size=x.shape)
    noise -= (noise * x).sum(axis=1, keepdims=True) * x
    partner = 0.9 * x + np.sqrt(0.19) * noise / np.linalg.norm(noise, axis=1, keepdims=True)
    assert (codes.keys(x[2000:]) == codes.keys(partner[2000:])).any(axis=1).mean() > 0.98


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])], [(1, None), (1, None)], [(2, [1.0]), (2, [1.0])]])
def test_tiny_tables(spark, rows):
    got = vector_dups.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert len(got) == len(rows) and all(r.kept for r in got)
