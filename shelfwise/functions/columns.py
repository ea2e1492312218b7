"""Scalar column expressions.

All of them are built from ``pyspark.sql.functions``, so they run inside the
JVM under whole-stage code generation; none is a Python UDF. They are written
to be safe under ANSI mode (no failing index, cast or division) and to give
the same answer whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A product id: exactly ten upper-case letters or digits.
ASIN_PATTERN = r"^[A-Z0-9]{10}\z"
# Every non-overlapping run of ten such characters inside free text.
ID_RUN_PATTERN = "[A-Z0-9]{10}"

MICROS_PER_DAY = 86_400_000_000
SECONDS_PER_DAY = 86_400


def col(c: str | Column) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def usable(c: str | Column) -> Column:
    """The value when it is neither NULL nor NaN, else NULL."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def nested_first(c: str | Column) -> Column:
    """First element of the first inner list; NULL when absent or ''."""
    return F.nullif(F.get(F.get(col(c), 0), 0), F.lit(""))


def map_first_entry(c: str | Column) -> Column:
    """First entry of a map in stored order, as a struct(key, value)."""
    return F.get(F.map_entries(col(c)), 0)


def map_lookup(c: str | Column, key: str) -> Column:
    """Value stored under ``key``; NULL when the map or the key is absent."""
    return F.try_element_at(col(c), F.lit(key))


def nonempty_size(c: str | Column) -> Column:
    """Array length, NULL when the array is NULL or empty."""
    return F.nullif(F.array_size(col(c)), F.lit(0))


def extract_ids(c: str | Column) -> Column:
    """All non-overlapping ten-character id runs in a text, left to right."""
    return F.regexp_extract_all(col(c), F.lit(ID_RUN_PATTERN), 0)


def is_valid_asin(c: str | Column) -> Column:
    """True for exactly ten upper-case letters or digits."""
    return F.coalesce(col(c).rlike(ASIN_PATTERN), F.lit(False))


def tokenize(c: str | Column) -> Column:
    """Lower-case a text and split it on every single space.

    Punctuation stays attached and consecutive spaces give empty tokens.
    """
    return F.split(F.lower(col(c)), " ", -1)


def round_half_even(c: str | Column, digits: int) -> Column:
    """Round by scaling, then rounding halves to even (as NumPy does)."""
    scale = float(10 ** digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def utc_date_from_seconds(c: str | Column) -> Column:
    """UTC calendar date of a count of seconds since 1970."""
    return F.date_from_unix_date(F.floor(col(c) / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_date_from_timestamp(c: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(c)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_from_timestamp(c: str | Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    micros = F.unix_micros(col(c))
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(micros / hour) * hour)


def utc_month_start(date_col: str | Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(col(date_col), "month")


def date_text(date_col: str | Column) -> Column:
    """A date written as 'MM DD, YYYY' with two-digit month and day."""
    d = col(date_col)
    return F.format_string("%02d %02d, %04d", F.month(d), F.dayofmonth(d), F.year(d))

