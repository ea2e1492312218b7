"""Property tests: generated literals and generated groups against Python."""

import ast
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfwise.functions import literals as L
from shelfwise.operators.stats import exact_median

# Category-like words made up for the test, with apostrophes, ampersands,
# commas, non-ASCII letters and both quote characters.
WORD = st.text(alphabet=st.sampled_from(list("abcXYZ &,'\"éÑ0-9ü")), min_size=0, max_size=8)


def py_literal(value, prefix_u=False):
    text = repr(value)
    if prefix_u:
        # Mark every string written with a single quote as u'...'.
        out, i = [], 0
        while i < len(text):
            ch = text[i]
            if ch in "'\"":
                j = i + 1
                while text[j] != ch:
                    j += 2 if text[j] == "\\" else 1
                out.append("u" + text[i:j + 1])
                i = j + 1
            else:
                out.append(ch)
                i += 1
        text = "".join(out)
    return text


SETTINGS = settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.lists(WORD, max_size=4), max_size=3), st.booleans(), st.integers(min_value=0, max_value=12))
def test_categories_literals(spark, value, prefix_u, cut):
    text = py_literal(value, prefix_u)
    cells = [text, text[:-cut] if cut else text]
    rows = spark.createDataFrame([(c,) for c in cells], "c string").select(
        "c", L.parse_literal("c", "categories").alias("v")).collect()
    for r in rows:
        try:
            expected = ast.literal_eval(r["c"])
        except (ValueError, SyntaxError):
            expected = None
        if r["c"] in L.MISSING_TOKENS:
            expected = None
        got = None if r["v"] is None else [list(p) for p in r["v"]]
        assert got == expected, r["c"]


@SETTINGS
@given(st.dictionaries(WORD, st.integers(min_value=-2**31, max_value=2**31 - 1), max_size=4))
def test_sales_rank_literals(spark, value):
    text = py_literal(value)
    got = spark.createDataFrame([(text,)], "c string").select(L.parse_literal("c", "salesRank")).first()[0]
    assert (dict(got) if got is not None else None) == value


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]),
                          st.one_of(st.none(), st.floats(-1e6, 1e6), st.just(float("nan")), st.integers(-5, 5).map(float))),
                min_size=1, max_size=300),
       st.sampled_from([20, 50, 50_000]))
def test_exact_median_matches_python(spark, rows, accuracy):
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["median"] for r in exact_median(df, "v", ["g"], accuracy).collect()}
    groups = {}
    for g, v in rows:
        if v is not None and not math.isnan(v):
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        vals.sort()
        n = len(vals)
        expected = (vals[(n - 1) // 2] + vals[n // 2]) / 2
        assert math.isclose(got[g], expected, rel_tol=1e-12, abs_tol=1e-12), (g, got[g], expected)
