"""Jobs without a SQL statement, checked against brute-force computations."""

import ast
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfwise.functions.literals import MISSING_TOKENS
from shelfwise.plans import export, learned
from tests.compare import normalise

DECIMAL = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$")


def read_cell(cell, shape):
    """(present, ok, value) of one export cell by Python's literal reader."""
    if cell is None or cell in MISSING_TOKENS:
        return False, True, None
    if shape == "price":
        return (True, True, float(cell)) if DECIMAL.match(cell) else (True, False, None)
    try:
        v = ast.literal_eval(cell)
    except (ValueError, SyntaxError):
        return True, False, None
    s = lambda x: isinstance(x, str)
    if shape == "categories":
        ok = isinstance(v, list) and all(isinstance(p, list) and all(map(s, p)) for p in v)
    elif shape == "salesRank":
        ok = isinstance(v, dict) and all(s(k) and type(x) is int and -2**31 <= x < 2**31 for k, x in v.items())
    else:
        ok = isinstance(v, dict) and all(s(k) and isinstance(x, list) and all(map(s, x)) for k, x in v.items())
    return True, ok, v if ok else None


def test_dump_ingest_brute_force(spark, odd):
    rows = pq.read_table(f"{odd}/product_dump.parquet").to_pylist()
    distinct = {tuple(r[c] for c in ("asin", "title", "price", "categories", "salesRank", "related")) for r in rows}
    expected = []
    for asin, title, price, cats, rank, rel in distinct:
        cells = [read_cell(price, "price"), read_cell(cats, "categories"), read_cell(rank, "salesRank"),
                 read_cell(rel, "related")]
        if all(ok for _, ok, _ in cells):
            t = None if title is None or title in MISSING_TOKENS else title
            expected.append((asin, t, *[v for _, _, v in cells]))
    got = [tuple(r) for r in export.product_dump_ingest(spark, odd).collect()]
    assert normalise(got) == normalise(expected)


@pytest.fixture(scope="module")
def title_model(spark, sf001):
    tokens = learned.title_tokens(spark, sf001)
    return tokens, learned.fit_title_model(tokens, seed=7, num_partitions=1)


def test_scored_table_matches_reported_error(spark, sf001):
    scored = learned.rating_predictions(spark, sf001).collect()
    rmse = float(np.sqrt(np.mean([(r["overall"] - r["prediction"]) ** 2 for r in scored])))
    assert rmse == pytest.approx(learned.rating_regression(spark, sf001).first()["test_rmse"], rel=1e-12)
    by_features = {}
    ex = {r["example_id"]: tuple(r["features"]) for r in spark.read.parquet(f"{sf001}/rating_examples.parquet").collect()}
    for r in scored:
        by_features.setdefault(ex[r["example_id"]], set()).add(r["prediction"])
    assert all(len(v) == 1 for v in by_features.values())
