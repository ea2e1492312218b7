"""Distributed statistics against brute-force computations."""

import math
import random

import numpy as np
import pytest

from shelfwise.operators.stats import centred, exact_median, median_scalar, median_within, moment_sums, pearson_from_sums
from pyspark.sql import functions as F


def brute_median(values):
    v = sorted(x for x in values if x is not None and not math.isnan(x))
    if not v:
        return None
    n = len(v)
    return (v[(n - 1) // 2] + v[n // 2]) / 2


@pytest.mark.parametrize("accuracy", [10, 50, 10_000])
def test_exact_median_per_group(spark, accuracy):
    rng = random.Random(7)
    rows = []
    groups = {"one": 1, "two": 2, "three": 3, "ties": 400, "wide": 1500, None: 37}
    for g, n in groups.items():
        for _ in range(n):
            if g == "ties":
                rows.append((g, float(rng.choice([1, 2, 2, 3, 3, 3]))))
            else:
                rows.append((g, rng.uniform(-100, 100)))
    rows += [("wide", None), ("wide", float("nan"))]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: (r["n"], r["median"]) for r in exact_median(df, "v", ["g"], accuracy).collect()}
    for g in groups:
        vals = [v for gg, v in rows if gg == g]
        expected = brute_median(vals)
        n_valid = len([x for x in vals if x is not None and not math.isnan(x)])
        assert got[g][0] == n_valid
        assert got[g][1] == pytest.approx(expected, rel=1e-12)


def test_median_scalar_empty_and_even(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "v double")
    assert df.select(median_scalar(df, "v")).first()[0] == 2.5
    empty = df.where("v > 10")
    assert df.limit(1).select(median_scalar(empty, "v")).first()[0] is None


def test_pearson_matches_numpy_and_handles_constants(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(50, 20, 300)
    y = 0.3 * x + rng.normal(0, 10, 300)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    r = df.agg(*moment_sums(F.col("x"), F.col("y"))).select(pearson_from_sums()).first()[0]
    assert r == pytest.approx(np.corrcoef(x, y)[0, 1], rel=1e-9)
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    assert const.agg(*moment_sums(F.col("x"), F.col("y"))).select(pearson_from_sums()).first()[0] is None
    one = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    assert one.agg(*moment_sums(F.col("x"), F.col("y"))).select(pearson_from_sums()).first()[0] is None


def test_pre_aggregated_pairs_equal_expanded_pairs(spark):
    # One x per product, several ratings per product: pre-aggregated sums
    # must give the correlation of the expanded pairs.
    rng = random.Random(11)
    pairs = [(float(p), float(rng.randint(1, 5))) for p in range(20) for _ in range(rng.randint(1, 30))]
    df = spark.createDataFrame(pairs, "x double, y double")
    per = df.groupBy("x").agg(F.count("y").alias("c"), F.sum("y").alias("s"), F.sum(F.col("y") * F.col("y")).alias("ss"),
                              F.min("y").alias("lo"), F.max("y").alias("hi"))
    r = per.agg(*moment_sums(F.col("x"), F.col("s"), weight=F.col("c"), y_sum=F.col("s"), y_sumsq=F.col("ss"),
                             y_min=F.col("lo"), y_max=F.col("hi"))).select(pearson_from_sums()).first()[0]
    xs, ys = zip(*pairs)
    assert r == pytest.approx(np.corrcoef(xs, ys)[0, 1], rel=1e-9)


@pytest.mark.parametrize("groups", [[], ["g"]])
def test_correlation_keeps_digits_of_prices_close_together(spark, groups):
    rng = np.random.default_rng(5)
    x = 10_000 + rng.integers(-1, 2, 5000) / 100
    y = rng.integers(1, 6, 5000).astype(float)
    df = spark.createDataFrame([("a", float(a), float(b), 1) for a, b in zip(x, y)], "g string, x double, y double, w int")
    near = centred(df, "x", "w", groups).groupBy(*groups).agg(*moment_sums(F.col("x"), F.col("y")))
    assert near.select(pearson_from_sums()).first()[0] == pytest.approx(np.corrcoef(x - 10_000, y)[0, 1], rel=1e-9)


@pytest.mark.parametrize("low, high", [(0.0, 1.0), (4.0, 9.0)])
def test_a_bracket_that_misses_the_median_fails(spark, low, high):
    counts = spark.createDataFrame([("a", float(v), 1) for v in range(5)], "g string, _v double, _c long")
    bounds = spark.createDataFrame([("a", 5, low, high)], "g string, _n long, _lo double, _hi double")
    with pytest.raises(Exception, match="misses the median"):
        median_within(counts, bounds, ["g"]).collect()
