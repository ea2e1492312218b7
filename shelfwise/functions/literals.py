"""Reading the text export: missing-value tokens, prices and nested literals.

Nested cells hold Python-style literals such as ``[['Books', 'Fiction']]`` or
``{'also_viewed': ['P0ABCDE123']}``. They are never evaluated. A strict
regular expression checks the literal's shape (lists of quoted strings, a
dict of quoted strings to integers, ...), what JSON writes otherwise is
rewritten, and ``from_json`` with single quotes allowed turns the text into
typed Spark values. Everything stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.columns import col
from shelfwise.sources.tables import CATEGORIES, RELATED, SALES_RANK

# Cell values read as missing in the text export, compared exactly: the
# default missing-value markers of common CSV readers.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "-NaN", "nan", "-nan",
    "None", "<NA>", "#N/A", "#NA",
)

# A decimal number with optional surrounding blanks.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"

# Building blocks of the literal grammar (possessive quantifiers keep the
# match linear on long cells). Any character may follow a backslash, but the
# codes after x, u and U must be whole; characters by name (\N{...}) are not read.
_ESCAPE = r"""\\(?:x[0-9a-fA-F]{2}|u[0-9a-fA-F]{4}|U00(?:0[0-9a-fA-F]|10)[0-9a-fA-F]{4}|\r\n|[^xuUN])"""
_STR = rf"""[uU]?(?:'(?:[^'\\\n\r\x00]|{_ESCAPE})*+'|"(?:[^"\\\n\r\x00]|{_ESCAPE})*+")"""
_WS = r"\s*+"
_INT = r"[+-]?\d++"


def _several(item: str) -> str:
    """Any number of items with commas between them and perhaps after the last."""
    return rf"{_WS}(?:{item}{_WS}(?:,{_WS}{item}{_WS})*+(?:,{_WS})?)?"


_STR_LIST = rf"\[{_several(_STR)}\]"

CATEGORIES_PATTERN = rf"^{_WS}\[{_several(_STR_LIST)}\]{_WS}\z"
SALES_RANK_PATTERN = rf"^{_WS}\{{{_several(rf'{_STR}{_WS}:{_WS}{_INT}')}\}}{_WS}\z"
RELATED_PATTERN = rf"^{_WS}\{{{_several(rf'{_STR}{_WS}:{_WS}{_STR_LIST}')}\}}{_WS}\z"

# What JSON does not know outside strings: u before a string, a comma after the
# last item, plus signs. Group 1 holds the string, which stays.
_NOT_JSON = r"""[uU]?('(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+")|,(?=\s*+[\]}])|\+"""
# A backslash with all that belongs to it, or the text up to the next one.
_ESCAPED_OR_PLAIN = r"(?s)\\(?:[0-7]{1,3}|x..|u.{4}|U.{8}|\r\n|.)|[^\\]++"

_JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowBackslashEscapingAnyCharacter": "true",
    "allowUnquotedControlChars": "true",
    "mode": "PERMISSIVE",
}

SHAPES: dict[str, tuple[str, T.DataType]] = {
    "categories": (CATEGORIES_PATTERN, CATEGORIES),
    "salesRank": (SALES_RANK_PATTERN, SALES_RANK),
    "related": (RELATED_PATTERN, RELATED),
}


def is_missing_token(c: str | Column) -> Column:
    """True when a text cell is NULL or one of the missing-value tokens."""
    c = col(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def present(c: str | Column) -> Column:
    """The cell, or NULL when it is a missing-value token."""
    c = col(c)
    return F.when(~is_missing_token(c), c)


def parse_price(c: str | Column) -> Column:
    """A present cell read as a decimal number; NULL when missing or malformed."""
    c = present(c)
    return F.when(c.rlike(DECIMAL_PATTERN), F.trim(c, F.lit(" \t\r\n\f")).try_cast("double"))


def price_fails(c: str | Column) -> Column:
    """True when a price cell is present but not a decimal number."""
    c = col(c)
    return ~is_missing_token(c) & ~F.coalesce(c.rlike(DECIMAL_PATTERN), F.lit(False))


def _unicode_escape(code: Column) -> Column:
    r"""A character number as ``\uXXXX``, which JSON knows."""
    return F.concat(F.lit("\\u"), F.lpad(F.hex(code), 4, "0"))


def _json_escape(t: Column) -> Column:
    """One piece of a cell, with an escape of Python written as JSON has it."""
    kind = F.substring(t, 2, 1)
    octal = F.conv(F.substring(t, 2, 3), 8, 10).cast("long")
    number = F.conv(F.substring(t, 3, 8), 16, 10).cast("long")
    beyond = number - 0x10000  # such characters are two numbers in JSON
    return (F.when(~F.startswith(t, F.lit("\\")) | kind.isin(*"\\'\"nrtbfu"), t)
            .when(kind.between("0", "7"), _unicode_escape(octal))
            .when((kind == "x") | (kind == "U") & (beyond < 0), _unicode_escape(number))
            .when(kind == "U", F.concat(_unicode_escape(F.shiftright(beyond, 10) + 0xD800),
                                        _unicode_escape(beyond.bitwiseAND(0x3FF) + 0xDC00)))
            .when(kind == "a", F.lit("\\u0007")).when(kind == "v", F.lit("\\u000b"))
            .when(kind.isin("\n", "\r"), F.lit(""))  # the string goes on in the next line
            .otherwise(F.concat(F.lit("\\"), t)))  # not an escape: the backslash stands for itself


def _as_json(c: Column) -> Column:
    """A cell of known shape in a form that ``from_json`` reads."""
    pieces = F.regexp_extract_all(c, F.lit(_ESCAPED_OR_PLAIN), 0)
    escaped = F.when(F.contains(c, F.lit("\\")), F.array_join(F.transform(pieces, _json_escape), "")).otherwise(c)
    return F.regexp_replace(escaped, _NOT_JSON, "$1")


def parse_literal(c: str | Column, shape: str) -> Column:
    """Parse a present nested cell of the given shape; NULL when it fails.

    The result equals Python's own reading of the literal.
    """
    pattern, dtype = SHAPES[shape]
    c = present(c)
    return F.from_json(_as_json(F.when(c.rlike(pattern), c)), dtype, _JSON_OPTIONS)


def literal_fails(c: str | Column, shape: str) -> Column:
    """True when a nested cell is present but cannot be read as its shape."""
    c = col(c)
    return ~is_missing_token(c) & parse_literal(c, shape).isNull()
