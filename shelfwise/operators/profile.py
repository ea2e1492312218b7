"""Data-quality profiles: share of missing values per column, descriptions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.columns import round_half_even
from shelfwise.operators.stats import exact_median


def typed_missing(df: DataFrame, name: str) -> Column:
    """NULL, or NaN in a floating-point column; '' and empty lists are values."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_profile(df: DataFrame, table: str, is_missing: Callable[[DataFrame, str], Column] = typed_missing,
                    round_digits: int | None = None) -> DataFrame:
    """One row per column: table, column, pct of rows with the value missing.

    One pass over the table computes every column's share. With
    ``round_digits`` the share is rounded (halves to even) before it is
    scaled to a percentage.
    """
    cols = df.columns
    one = df.agg(*[F.avg(is_missing(df, c).cast("double")).alias(c) for c in cols])
    long = one.unpivot([], cols, "column", "share")
    share = F.col("share")
    if round_digits is not None:
        share = round_half_even(share, round_digits)
    return long.select(F.lit(table).alias("table"), "column", (share * 100).alias("pct"))


def describe_measures(df: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """n, mean, std (sample), exact median, min and max of each measure.

    Values that are NULL or NaN are ignored. The measures are stacked into
    (measure, value) rows in one scan; moments come from one grouped
    aggregation and medians from the distributed exact selection.
    """
    names = list(measures)
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("measure"), measures[n].cast("double").alias("v")) for n in names
    ])).alias("m")).select("m.measure", "m.v").where(F.col("v").isNotNull() & ~F.isnan("v"))
    moments = stacked.groupBy("measure").agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    medians = exact_median(stacked, "v", ["measure"]).select("measure", "median")
    wanted = df.sparkSession.createDataFrame([(n,) for n in names], "measure string")
    return (wanted.join(moments, "measure", "left").join(medians, "measure", "left")
            .select("measure", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                    "mean", "std", "median", "min", "max"))
