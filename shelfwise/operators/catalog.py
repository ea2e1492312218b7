"""Per-product catalogue transforms: flattening, imputation, model-ready rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import map_first_entry, nested_first
from shelfwise.operators.stats import approx_quantile

UNKNOWN = "unknown"


def flatten_catalog(products: DataFrame) -> DataFrame:
    """Super-category and first listed sales-rank entry per product.

    ``category`` is the first element of the first category path ('' and
    missing give NULL). ``bestSalesCategory``/``bestSalesRank`` are the key
    and value of the first sales-rank entry in stored order - the first, not
    the smallest, rank.
    """
    first = map_first_entry("salesRank")
    return products.select(
        "asin",
        nested_first("categories").alias("category"),
        first["key"].alias("bestSalesCategory"),
        first["value"].alias("bestSalesRank"),
    )


def with_category(products: DataFrame) -> DataFrame:
    """Products with their super-category column added."""
    return products.withColumn("category", nested_first("categories"))


def impute_title(title: str = "title"):
    """'unknown' for a NULL or exactly empty title; other text unchanged."""
    return F.coalesce(F.nullif(F.col(title), F.lit("")), F.lit(UNKNOWN))


def impute_prices(products: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Fill missing prices with the mean and with the approximate median.

    Prices are narrowed to 32-bit floats first. Both statistics come from a
    one-row aggregate that Spark evaluates once as a scalar subquery, so the
    per-product rows stay lazy and no join is planned. The median is an
    approximate quantile whose rank is within n/accuracy of the middle; it is
    always an input value.
    """
    narrowed = products.select("asin", "title", F.col("price").cast("float").cast("double").alias("p"))
    stats = narrowed.agg(F.struct(
        F.avg("p").alias("m"),
        approx_quantile("p", 0.5, accuracy).alias("d"),
    ).alias("s")).scalar()
    return narrowed.select(
        "asin",
        F.coalesce(F.col("p"), stats["m"]).alias("meanImputedPrice"),
        F.coalesce(F.col("p"), stats["d"]).alias("medianImputedPrice"),
        impute_title().alias("unknownImputedTitle"),
    )


def processed_catalog(products: DataFrame) -> DataFrame:
    """Model-ready rows: asin, imputed title, super-category or 'unknown'."""
    return products.select(
        "asin",
        impute_title().alias("title"),
        F.coalesce(nested_first("categories"), F.lit(UNKNOWN)).alias("category"),
    )
