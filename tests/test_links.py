"""Scores and categories that spread along product links, against plain Python and NumPy."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from shelfwise.operators.links import catalog_links, link_rank, spread_categories

LINKS = "src string, dst string"


def exact_rank(names, links, follow=0.85):
    """Solve the linear equations of the scores."""
    at = {n: i for i, n in enumerate(names)}
    move = np.zeros((len(names), len(names)))
    for s, d in links:
        move[at[d], at[s]] = 1
    leaving = move.sum(axis=0)
    move = np.where(leaving > 0, move / np.maximum(leaving, 1), 1 / len(names))
    return dict(zip(names, np.linalg.solve(np.eye(len(names)) - follow * move, np.full(len(names), 1 - follow))))


def random_links(seed, n=60, m=150):
    rng = random.Random(seed)
    pairs = {(f"P{rng.randrange(n)}", f"P{int(n * rng.random() ** 3)}") for _ in range(m)}
    return [p for p in pairs if p[0] != p[1]]


GRAPHS = {
    "random": random_links(1),
    "to and fro": [p for i in range(1, 60) for p in ((f"P{i}", "P0"), ("P0", f"P{i}"))],
    "chain": [(f"P{i}", f"P{i + 1}") for i in range(12)],
    "ring": [(f"P{i}", f"P{(i + 1) % 3}") for i in range(3)] + [(f"P{i}", "P1") for i in range(3, 30)],
    "none": [],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_rank_solves_the_equations(spark, name):
    names, links = [f"P{i}" for i in range(60)], GRAPHS[name]
    rows = link_rank(spark.createDataFrame([(n,) for n in names], "asin string"), spark.createDataFrame(links, LINKS)).collect()
    expected, counts = exact_rank(names, links), Counter(d for _, d in links)
    assert {r.asin: r.n_links for r in rows} == {n: counts[n] for n in names}
    assert all(abs(r.score / expected[r.asin] - 1) < 1e-3 for r in rows)


def test_rank_moves_the_links_once(spark, monkeypatch):
    """No step sends the links to other machines again, only what arrives over them."""
    frame = type(spark.range(1))
    plans, checkpoint = [], frame.checkpoint

    def noted(df, eager=True):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpoint(df, eager)

    monkeypatch.setattr(frame, "checkpoint", noted)
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        link_rank(spark.createDataFrame([(f"P{i}",) for i in range(60)], "asin string"), spark.createDataFrame(GRAPHS["random"], LINKS))
    finally:
        spark.conf.set(key, before)
    moves = [len(re.findall(r"Exchange hashpartitioning\(src#\d+, \d+\), ENSURE_REQUIREMENTS", p)) for p in plans]
    assert max(moves) == 1


def plain_fill(categories, links):
    near = {n: set() for n in categories}
    for s, d in links:
        near[s].add(d)
        near[d].add(s)
    held, out, number = dict(categories), {}, 0
    while True:
        number += 1
        votes = {n: Counter(held[o] for o in near[n] if held[o]) for n in categories if not held[n]}
        new = {n: min((-c, name) for name, c in v.items()) for n, v in votes.items() if v}
        if not new:
            return {n: out.get(n, (None, None, None)) for n, c in categories.items() if not c}
        for n, (less, name) in new.items():
            held[n], out[n] = name, (name, number, -less)


@pytest.mark.parametrize("seed", range(3))
def test_categories_spread_in_rounds(spark, seed):
    rng = random.Random(seed)
    categories = {f"P{i}": rng.choice(["é", "z", "A"]) if rng.random() < 0.15 else None for i in range(60)}
    links = random_links(seed, m=60) + [(f"P{i}", f"P{i + 1}") for i in range(50, 59)]
    links = list(set(links + [(d, s) for s, d in links[:20]]))
    rows = spread_categories(spark.createDataFrame(list(categories.items()), "asin string, category string"), spark.createDataFrame(links, LINKS)).collect()
    assert {r.asin: (r.category, r["round"], r.n_votes) for r in rows} == plain_fill(categories, links)
    assert len(rows) == sum(c is None for c in categories.values())


def test_links_of_a_catalogue(spark):
    rows = [("A", {"also_viewed": ["B", "B", None, "A", "gone"], "also_bought": ["B", "C"]}), ("B", {}), ("C", None), ("D", {"also_viewed": None})]
    products = spark.createDataFrame(rows, "asin string, related map<string,array<string>>")
    assert sorted(tuple(r) for r in catalog_links(products).select("src", "dst").collect()) == [("A", "B"), ("A", "C")]
