"""The export's nested-literal reader against Python's own literal reader."""

import ast

import pytest

from shelfwise.functions import literals as L

# Cells made up for the test, including malformed ones.
CELLS = {
    "categories": [
        "[['Books', 'Fiction']]", "[[u'Books', 'Snacks']]", '[["Kids\' Furniture", \'Toys\']]',
        "[['Home & Kitc", "[['a', 5]]", "[['a']] junk", "[]", "[[]]", "[['Ñandú Series']]",
        "[['a'], ['b', 'c']]", "  [ [ 'a' ] ]  ", "[['a', None]]", "[['a', null]]", "['a']", "NA", "", "None",
        "[[u\"it's\"]]", "[['x'] ['y']]", "[['a'],]", "[['a', ], ['b',],\n]", "[,]", "[['a',,]]", "[[U'a']]", "[['a']]\n",
    ],
    "salesRank": [
        "{'Books': 1200}", "{}", "{'Books': '1'}", "{'Books': 1.5}", "{'Books': None}",
        "{'a': 1, \"b's\": -2}", "{u'Books': 3}", "{'Books': 12", "{'Books': 1}}", "nan", "{'Books': +7,}", "{'+1,}': 1}",
    ],
    "related": [
        "{'also_viewed': ['P0ABCDE123']}", "{'also_viewed': []}", "{'x': ['a', 1]}",
        "{'also_viewed': ['P0ABCDE123', 'P0ABC", "{'a': ['x'], 'b': ['y', 'z']}", "{'a': 'x'}", "N/A", "{'a': ['x',], }",
    ],
}


def python_reading(cell, shape):
    if cell is None or cell in L.MISSING_TOKENS:
        return None
    try:
        value = ast.literal_eval(cell)
    except (ValueError, SyntaxError):
        return None
    is_str = lambda x: isinstance(x, str)
    if shape == "categories":
        ok = isinstance(value, list) and all(isinstance(p, list) and all(map(is_str, p)) for p in value)
    elif shape == "salesRank":
        ok = isinstance(value, dict) and all(is_str(k) and type(v) is int for k, v in value.items())
    else:
        ok = isinstance(value, dict) and all(is_str(k) and isinstance(v, list) and all(map(is_str, v))
                                             for k, v in value.items())
    return value if ok else None


@pytest.mark.parametrize("shape", sorted(CELLS))
def test_nested_cells_read_like_python_literals(spark, shape):
    df = spark.createDataFrame([(c,) for c in CELLS[shape]], "cell string")
    rows = df.select("cell", L.parse_literal("cell", shape).alias("v"),
                     L.literal_fails("cell", shape).alias("failed")).collect()
    for r in rows:
        expected = python_reading(r["cell"], shape)
        got = r["v"]
        if isinstance(got, dict):
            got = {k: (list(v) if isinstance(v, list) else v) for k, v in got.items()}
        elif isinstance(got, list):
            got = [list(p) for p in got]
        assert got == expected, r["cell"]
        assert r["failed"] == (expected is None and r["cell"] not in L.MISSING_TOKENS), r["cell"]


def test_map_entries_keep_written_order(spark):
    df = spark.createDataFrame([("{'z': 1, 'a': 2, 'm': 3}",)], "cell string")
    keys = df.select(__import__("pyspark.sql.functions", fromlist=["map_keys"]).map_keys(
        L.parse_literal("cell", "salesRank"))).first()[0]
    assert keys == ["z", "a", "m"]


def test_prices(spark):
    # Price cells made up for the test.
    cells = [" 34.94 ", "12", "$5.00", "1,299.00", "NaN", "", "   ", ".5", "7.", None]
    df = spark.createDataFrame([(c,) for c in cells], "cell string")
    got = [r[0] for r in df.select(L.parse_price("cell")).collect()]
    assert got == [34.94, 12.0, None, None, None, None, None, 0.5, 7.0, None]
    fails = [r[0] for r in df.select(L.price_fails("cell")).collect()]
    assert fails == [False, False, True, True, False, False, True, False, False, False]


# Strings made up for the test, as they stand between quotes.
STRINGS = [r"Caf\xe9", r"a\\xe9", r"\\\xe9\xe8", r"\u00e9", r"\351", r"\101\0\08\1234\777", r"\U0001F600x", r"\U000000e9", r"\a\v\b",
           "tab\there", r"\d+\.\/\%", "up\\\nto\\\r\nhere", r"it\'s \"so\"", r"\n\r\t\f", "control \x01\x1f", "plus + [a,] {b,}", "u",
           # not valid
           r"\x4", r"\u12", r"\U0001F60", r"\U00110000", "line\nfeed", "line\rfeed", "end\\"]


def test_strings_read_like_python(spark):
    cells = [f"[[{q}{s}{q}, u'x']]" for s in STRINGS for q in "'\""]
    rows = (spark.createDataFrame([(c,) for c in cells], "c string")
            .select("c", L.parse_literal("c", "categories").alias("v"), L.literal_fails("c", "categories").alias("fails")).collect())
    for r in rows:
        expected = python_reading(r.c, "categories")
        assert (r.v, r.fails) == (expected, expected is None), r.c
