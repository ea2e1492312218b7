"""Declared schemas of the catalogue and review tables, and their readers.

Every reader passes an explicit schema, so no job depends on schema
inference and a drifting file fails loudly instead of changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfwise.session import table_path

CATEGORIES = T.ArrayType(T.ArrayType(T.StringType()))
SALES_RANK = T.MapType(T.StringType(), T.IntegerType())
RELATED = T.MapType(T.StringType(), T.ArrayType(T.StringType()))

PRODUCTS = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("imUrl", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("categories", CATEGORIES),
    T.StructField("salesRank", SALES_RANK),
    T.StructField("related", RELATED),
    T.StructField("description", T.StringType()),
])

# The text export: every cell is text, nested cells are Python-style literals.
PRODUCT_DUMP = T.StructType([
    T.StructField(name, T.StringType())
    for name in ("asin", "title", "price", "categories", "salesRank", "related")
])

PRODUCT_UPDATES = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("asin", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("title", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("categories", CATEGORIES),
    T.StructField("salesRank", SALES_RANK),
    T.StructField("related", RELATED),
])

REVIEWS = T.StructType([
    T.StructField("reviewerID", T.StringType()),
    T.StructField("asin", T.StringType()),
    T.StructField("reviewerName", T.StringType()),
    T.StructField("helpful", T.ArrayType(T.IntegerType())),
    T.StructField("reviewText", T.StringType()),
    T.StructField("overall", T.DoubleType()),
    T.StructField("summary", T.StringType()),
    T.StructField("unixReviewTime", T.LongType()),
    T.StructField("reviewTime", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

RATING_EXAMPLES = T.StructType([
    T.StructField("example_id", T.LongType()),
    T.StructField("split", T.StringType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
    T.StructField("overall", T.DoubleType()),
])

SCHEMAS = {
    "products": PRODUCTS,
    "product_dump": PRODUCT_DUMP,
    "product_updates": PRODUCT_UPDATES,
    "reviews": REVIEWS,
    "rating_examples": RATING_EXAMPLES,
}

# Columns of the catalogue image carried by the change feed and by merges.
IMAGE_COLUMNS = ("title", "price", "categories", "salesRank", "related")
CATALOG_COLUMNS = ("asin",) + IMAGE_COLUMNS
REVIEW_COLUMNS = tuple(f.name for f in REVIEWS.fields)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table from a data folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed catalogue."""
    return read_table(spark, data_dir, "products")


def product_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text export of the catalogue."""
    return read_table(spark, data_dir, "product_dump")


def product_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue change feed."""
    return read_table(spark, data_dir, "product_updates")


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer reviews."""
    return read_table(spark, data_dir, "reviews")


def rating_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and test rows for rating prediction."""
    return read_table(spark, data_dir, "rating_examples")
