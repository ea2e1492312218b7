"""The six-question data-quality job over the product export and reviews.

Each question is its own lazy DataFrame, so callers can run one or all; the
job runner :func:`run_quality_report` answers all six and writes one JSON
report.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import literals as L
from shelfwise.functions.columns import extract_ids, nested_first, round_half_even
from shelfwise.operators.enrich import review_stats_by_product
from shelfwise.operators.integrity import orphan_summary, reconcile_keys
from shelfwise.operators.profile import missing_profile as profile_columns
from shelfwise.operators.stats import centred, median_scalar, moment_sums, pearson_from_sums
from shelfwise.sources import tables
from shelfwise.sources.sinks import write_json_document
from shelfwise.sources.text_files import read_csv_text, read_csv_typed


def _dump_missing(df: DataFrame, name: str):
    return L.is_missing_token(name)


def missing_profile_of(dump: DataFrame, reviews: DataFrame) -> DataFrame:
    """Percent missing per column, rounded to 4 decimals before scaling."""
    a = profile_columns(dump, "products", _dump_missing, round_digits=4)
    b = profile_columns(reviews, "reviews", round_digits=4)
    return a.unionByName(b)


def price_rating_corr_of(dump: DataFrame, reviews: DataFrame) -> DataFrame:
    """Pearson r of export price and review rating over matching review rows.

    Reviews are reduced to per-product rating sums before the join, so a
    product holding a large share of the reviews adds one row to the join;
    each export row still pairs with all of that product's ratings.
    """
    stats = review_stats_by_product(reviews)
    priced = dump.select("asin", L.parse_price("price").alias("price")).where(F.col("price").isNotNull())
    pairs = centred(priced.join(stats, "asin"), "price", "n_ratings")
    sums = pairs.agg(*moment_sums(F.col("price"), F.col("mean_rating"), weight=F.col("n_ratings"),
                                  y_sum=F.col("sum_rating"), y_sumsq=F.col("sumsq_rating"),
                                  y_min=F.col("min_rating"), y_max=F.col("max_rating")))
    return sums.select(round_half_even(pearson_from_sums(), 2).alias("r"),
                       F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("n_pairs"))


def price_stats_of(dump: DataFrame) -> DataFrame:
    """Mean, sample std, exact median, min, max of export prices (2 decimals)."""
    prices = dump.select(L.parse_price("price").alias("price")).where(F.col("price").isNotNull())
    agg = prices.agg(F.avg("price").alias("mean"), F.stddev_samp("price").alias("std"),
                     F.min("price").alias("min"), F.max("price").alias("max"),
                     F.count("price").alias("n"))
    med = median_scalar(prices, "price")
    return agg.select(*[round_half_even(c, 2).alias(c) for c in ("mean", "std")],
                      round_half_even(med, 2).alias("median"),
                      *[round_half_even(c, 2).alias(c) for c in ("min", "max")], "n")


def supercategory_counts_of(dump: DataFrame, ordered: bool = True) -> DataFrame:
    """Export rows per super-category, most common first, then by name.

    ``ordered=False`` skips the final sort (and its sampling pass) where the
    rows feed an unordered result.
    """
    cat = nested_first(L.parse_literal("categories", "categories"))
    counts = (dump.select(cat.alias("category")).where(F.col("category").isNotNull())
              .groupBy("category").agg(F.count(F.lit(1)).alias("n")))
    return counts.orderBy(F.desc("n"), F.asc("category")) if ordered else counts


def orphan_reviews_of(dump: DataFrame, reviews: DataFrame) -> DataFrame:
    """flag, n_rows and n_ids of reviews naming no exported product."""
    return orphan_summary(reviews.select("asin"), dump.select("asin"))


def dangling_related_of(dump: DataFrame) -> DataFrame:
    """Ids found in related text versus export ids, in both directions."""
    referenced = dump.where(F.col("related").isNotNull()).select(F.explode(extract_ids("related")).alias("id"))
    known = dump.select(F.col("asin").alias("id"))
    return reconcile_keys(referenced, known, "id")


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent missing per column of the product export and reviews."""
    return missing_profile_of(tables.product_dump(spark, data_dir), tables.reviews(spark, data_dir))


def price_rating_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of export price and review rating over matching reviews."""
    return price_rating_corr_of(tables.product_dump(spark, data_dir), tables.reviews(spark, data_dir))


def price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, std, exact median, min and max of export prices."""
    return price_stats_of(tables.product_dump(spark, data_dir))


def supercategory_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows per super-category, most common first."""
    return supercategory_counts_of(tables.product_dump(spark, data_dir))


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether any review names a product missing from the export, with counts."""
    return orphan_reviews_of(tables.product_dump(spark, data_dir), tables.reviews(spark, data_dir))


def dangling_related(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether related-text ids and export ids differ in either direction."""
    return dangling_related_of(tables.product_dump(spark, data_dir))


def quality_answers(dump: DataFrame, reviews: DataFrame, ordered: bool = True) -> dict[str, DataFrame]:
    """The six answers as separate lazy DataFrames, keyed q1 to q6."""
    return {
        "q1": missing_profile_of(dump, reviews),
        "q2": price_rating_corr_of(dump, reviews),
        "q3": price_stats_of(dump),
        "q4": supercategory_counts_of(dump, ordered),
        "q5": orphan_reviews_of(dump, reviews),
        "q6": dangling_related_of(dump),
    }


def quality_report_of(dump: DataFrame, reviews: DataFrame) -> DataFrame:
    """All six answers as (question, field, value) rows, values as doubles."""
    a = quality_answers(dump, reviews, ordered=False)
    q1 = a["q1"].select(F.lit("q1").alias("question"),
                        F.concat_ws(".", "table", "column").alias("field"),
                        F.col("pct").cast("double").alias("value"))
    q2 = a["q2"].select(F.lit("q2"), F.lit("r"), F.col("r").cast("double"))
    q3 = a["q3"].select(F.lit("q3"), F.explode(F.array(*[
        F.struct(F.lit(label).alias("f"), F.col(c).cast("double").alias("v"))
        for label, c in (("mean", "mean"), ("std", "std"), ("50%", "median"), ("min", "min"), ("max", "max"))
    ])).alias("s")).select("q3", "s.f", "s.v")
    q4 = a["q4"].select(F.lit("q4"), "category", F.col("n").cast("double"))
    q5 = a["q5"].select(F.lit("q5"), F.lit("flag"), F.col("flag").cast("double"))
    q6 = a["q6"].select(F.lit("q6"), F.lit("flag"), F.col("flag").cast("double"))
    out = q1
    for part in (q2, q3, q4, q5, q6):
        out = out.union(part.toDF("question", "field", "value"))
    return out


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All six data-quality answers as (question, field, value) rows."""
    return quality_report_of(tables.product_dump(spark, data_dir), tables.reviews(spark, data_dir))


def report_document(dump: DataFrame, reviews: DataFrame) -> DataFrame:
    """The report as one row with nested fields ``q1.reviews``, ``q1.products``
    and ``q2`` to ``q6``; per-column and per-category maps are built by Spark."""
    a = quality_answers(dump, reviews, ordered=False)

    def as_map(df: DataFrame, key: str, value: str):
        return df.agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct(key, value))))).scalar()

    q1 = a["q1"]
    rev = as_map(q1.where(F.col("table") == "reviews"), "column", "pct")
    prod = as_map(q1.where(F.col("table") == "products"), "column", "pct")
    q3 = a["q3"].select(F.struct(F.col("mean"), F.col("std"), F.col("median").alias("50%"),
                                 F.col("min"), F.col("max")).alias("v")).scalar()
    # Most common category first; equal counts by name.
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("order"), "category", "n")))
    counts = a["q4"].agg(F.map_from_entries(F.transform(ranked, lambda c: F.struct(c.category, c.n)))).scalar()
    return a["q6"].select(
        F.struct(rev.alias("reviews"), prod.alias("products")).alias("q1"),
        a["q2"].select("r").scalar().alias("q2"),
        q3.alias("q3"),
        counts.alias("q4"),
        a["q5"].select("flag").scalar().alias("q5"),
        F.col("flag").alias("q6"),
    )


def read_csv_exports(spark: SparkSession, products_csv: str, reviews_csv: str,
                     multi_line: bool = False) -> tuple[DataFrame, DataFrame]:
    """The product export (as text) and the reviews (typed) from CSV files.

    Only the columns the questions use are parsed; missing-value tokens of
    the reviews file become NULL before typing.
    """
    dump = read_csv_text(spark, products_csv, tables.PRODUCT_DUMP, multi_line)
    reviews = read_csv_typed(spark, reviews_csv, tables.REVIEWS, multi_line)
    return dump, reviews


def run_quality_report_csv(spark: SparkSession, products_csv: str, reviews_csv: str, out_path: str,
                           multi_line: bool = False) -> float:
    """The six-question report from CSV exports; returns wall-clock seconds."""
    start = time.time()
    dump, reviews = read_csv_exports(spark, products_csv, reviews_csv, multi_line)
    write_json_document(report_document(dump, reviews), out_path)
    return time.time() - start


def run_quality_report(spark: SparkSession, data_dir: str, out_path: str) -> float:
    """Answer the six questions, write one JSON report, return wall-clock seconds.

    Both sources are read with declared column types; missing-value tokens
    of the export become NULL in every parsed column; NULL fields are kept
    in the document.
    """
    start = time.time()
    doc = report_document(tables.product_dump(spark, data_dir), tables.reviews(spark, data_dir))
    write_json_document(doc, out_path)
    return time.time() - start
