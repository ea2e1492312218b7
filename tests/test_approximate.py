"""Approximate jobs stay within their stated error bounds of exact answers."""

import math

from shelfwise.plans import catalog
from tests.compare import duckdb_views


def rank_window(sorted_vals, value):
    """1-based ranks (first, last) at which ``value`` occurs."""
    first = next(i for i, v in enumerate(sorted_vals) if v == value) + 1
    last = len(sorted_vals) - next(i for i, v in enumerate(reversed(sorted_vals)) if v == value)
    return first, last


def within(sorted_vals, value, target, tol):
    lo, hi = rank_window(sorted_vals, value)
    return lo - tol <= target <= hi + tol


def test_approx_reviewers_within_five_percent(spark, data_root):
    d = f"{data_root}/sf0.1"
    con = duckdb_views(d)
    exact = dict(con.execute("""
        SELECT nullif(p.categories[1][1], '') AS c, count(DISTINCT r.reviewerID)
        FROM reviews r JOIN products p ON p.asin = r.asin GROUP BY 1""").fetchall())
    got = {r["category"]: (r["approx_reviewers"], r["n_reviews"])
           for r in catalog.approx_reviewers_by_category(spark, d).collect()}
    assert set(got) == set(exact)
    for c, (approx, _) in got.items():
        assert abs(approx - exact[c]) <= 0.05 * exact[c], c


def test_approx_median_rank_bound(spark, data_root):
    d = f"{data_root}/sf0.1"
    con = duckdb_views(d)
    prices = sorted(v for (v,) in con.execute("SELECT price FROM products WHERE price IS NOT NULL").fetchall())
    row = catalog.approx_price_median(spark, d, accuracy=100).first()
    n = len(prices)
    assert row["n"] == n
    assert within(prices, row["median"], math.ceil(n / 2), max(1, n / 100))


def test_price_quartiles_rank_bound(spark, data_root):
    d = f"{data_root}/sf0.1"
    con = duckdb_views(d)
    groups = {}
    for c, p in con.execute("SELECT nullif(categories[1][1], ''), price FROM products WHERE price IS NOT NULL").fetchall():
        groups.setdefault(c, []).append(p)
    rows = catalog.price_quantiles_by_category(spark, d).collect()
    assert {r["category"] for r in rows} == set(groups)
    for r in rows:
        vals = sorted(groups[r["category"]])
        n = len(vals)
        assert r["n"] == n and r["q25"] <= r["q50"] <= r["q75"]
        for q, key in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert within(vals, r[key], math.ceil(q * n), max(1, n / 1000)), (r["category"], key)
