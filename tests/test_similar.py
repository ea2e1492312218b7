"""The nearest-row search against a comparison of all pairs."""

import numpy as np

from shelfwise.operators.similar import nearest_rows


def made_up_vectors(n, words, seed):
    """Means of a few random word vectors, like those of titles; many are equal, some zero."""
    rng = np.random.default_rng(seed)
    table = rng.normal(size=(words, 8)) + 0.5
    rows = [table[rng.integers(0, words, rng.integers(1, 5))].mean(axis=0) for _ in range(n)]
    for i in range(0, n, 3):
        rows[i] = rows[0]
    for i in range(1, n, 50):
        rows[i] = np.zeros(8)
    return np.array(rows)


def check(spark, vectors, k, missed, **options):
    """Laws of every list, and at most a share ``missed`` of neighbours less similar than the last one due."""
    df = spark.createDataFrame([(f"P{i}", v.tolist(), i) for i, v in enumerate(vectors)], "asin string, vec array<double>, n int")
    got = {r.asin: (r.n, r.neighbours) for r in nearest_rows(df, "asin", "vec", k, **options).collect()}
    assert len(got) == len(vectors)
    norms = np.linalg.norm(vectors, axis=1)
    usable = norms > 0
    units = vectors / np.where(usable, norms, 1)[:, None]
    worse = due = 0
    for i in range(len(vectors)):
        n, near = got[f"P{i}"]
        assert n == i
        if not usable[i]:
            assert near == []
            continue
        scores = units @ units[i]
        names = [int(x.asin[1:]) for x in near]
        assert len(set(names)) == len(near) == min(k, usable.sum() - 1) and i not in names and all(usable[names])
        values = np.array([x.similarity for x in near])
        assert np.allclose(values, scores[names], atol=1e-9) and (np.diff(values) <= 0).all()
        scores = np.delete(scores, np.flatnonzero(~usable | (np.arange(len(scores)) == i)))
        last = np.sort(scores)[-len(near)] if near else 0
        worse, due = worse + (values < last - 1e-6).sum(), due + len(near)
    assert worse <= missed * due


def test_exact_with_few_cells(spark):
    check(spark, made_up_vectors(700, 60, 1), 10, 0, cell_size=100)
    check(spark, made_up_vectors(7, 60, 2), 10, 0)
    check(spark, np.zeros((3, 4)), 10, 0)


def test_recall_with_many_cells(spark):
    check(spark, made_up_vectors(5000, 400, 3), 10, 0.1, cell_size=40, cells=16)


def test_lists_are_full_where_cells_are_small(spark):
    check(spark, made_up_vectors(400, 300, 4), 10, 1, cell_size=5, cells=1)
