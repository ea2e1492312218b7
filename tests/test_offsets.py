"""Corrected ratings against a direct solution of the least-squares problem."""

import random

import numpy as np

from shelfwise.operators.offsets import fair_ratings

SCHEMA = "item string, rater string, value double"


def exact(ratings, penalty):
    items, raters = sorted({r[0] for r in ratings}), sorted({r[1] for r in ratings})
    a = np.zeros((len(ratings) + len(items) + len(raters), len(items) + len(raters)))
    mean = np.mean([r[2] for r in ratings])
    for row, (i, u, _) in enumerate(ratings):
        a[row, items.index(i)] = a[row, len(items) + raters.index(u)] = 1
    a[len(ratings):] = np.eye(len(items) + len(raters)) * np.sqrt(penalty)
    b = np.concatenate([[r[2] - mean for r in ratings], np.zeros(len(items) + len(raters))])
    return dict(zip(items, mean + np.linalg.lstsq(a, b, rcond=None)[0]))


def check(spark, ratings, penalty=5.0):
    rows = fair_ratings(spark.createDataFrame(ratings, SCHEMA), penalty).collect()
    expected = exact(ratings, penalty)
    assert {r["item"] for r in rows} == set(expected) and len(rows) == len(expected)
    for r in rows:
        own = [v for i, _, v in ratings if i == r["item"]]
        assert r.n_ratings == len(own) and abs(r.mean_rating - np.mean(own)) < 1e-9
        assert abs(r.fair_rating - expected[r["item"]]) < 1e-5


def test_solves_the_least_squares_problem(spark):
    rng = random.Random(1)
    ratings = [(f"P{int(30 * rng.random() ** 3)}", f"R{int(60 * rng.random() ** 2)}", float(rng.randint(1, 5))) for _ in range(600)]
    check(spark, ratings + ratings[:40])
    check(spark, ratings, penalty=0.1)


def test_single_and_equal_ratings(spark):
    check(spark, [("A", "r", 4.0)])
    check(spark, [("A", "r", 3.0), ("B", "s", 3.0), ("B", "r", 3.0)])
    assert fair_ratings(spark.createDataFrame([], SCHEMA)).collect() == []
