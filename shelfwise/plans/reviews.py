"""Analyses and ingest jobs over the review table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.columns import date_text, tokenize, usable, utc_date_from_seconds, utc_month_start
from shelfwise.operators import catalog as C
from shelfwise.operators import enrich as E
from shelfwise.operators import reviews as R
from shelfwise.operators.co_reviews import shared_reviewers
from shelfwise.operators.offsets import fair_ratings
from shelfwise.operators.profile import describe_measures
from shelfwise.operators.stats import exact_median
from shelfwise.session import checkpoint_root
from shelfwise.sources import tables
from shelfwise.sources.sinks import write_json_document, write_table
from shelfwise.sources.text_files import read_csv_typed


def review_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, mean, std, exact median, min and max of rating and helpful votes."""
    r = tables.reviews(spark, data_dir)
    return describe_measures(r, {
        "overall": F.col("overall"),
        "helpful_votes": F.get(F.col("helpful"), 0),
        "total_votes": F.get(F.col("helpful"), 1),
    })


def review_time_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose text date is not the 'MM DD, YYYY' UTC date of the timestamp."""
    r = tables.reviews(spark, data_dir)
    expected = date_text(utc_date_from_seconds("unixReviewTime"))
    return (r.where(F.col("reviewTime").isNull() | (F.col("reviewTime") != expected))
            .select("reviewerID", "asin", "unixReviewTime", "reviewTime"))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows per (product, star) for ratings from 1 to 5."""
    r = tables.reviews(spark, data_dir)
    return (r.where(F.col("asin").isNotNull() & F.col("overall").between(1.0, 5.0))
            .groupBy("asin", F.col("overall").alias("star")).agg(F.count(F.lit(1)).alias("n")))


def helpfulness_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Helpful and total votes per rating value, with the helpful share."""
    r = tables.reviews(spark, data_dir)
    rows = r.where(F.col("helpful").isNotNull() & usable("overall").isNotNull())
    agg = rows.groupBy("overall").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.sum(F.get(F.col("helpful"), 0)).cast("long").alias("helpful_votes"),
        F.sum(F.get(F.col("helpful"), 1)).cast("long").alias("total_votes"))
    return agg.select("overall", "n_reviews", "helpful_votes", "total_votes",
                      F.when(F.col("total_votes") != 0,
                             F.col("helpful_votes") / F.col("total_votes")).alias("helpful_share"))


def reviewer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer: reviews, distinct products, mean rating, first and last date."""
    r = tables.reviews(spark, data_dir)
    agg = r.groupBy("reviewerID").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_distinct("asin").alias("n_products"),
        F.avg(usable("overall")).alias("mean_rating"),
        F.min("unixReviewTime").alias("first_ts"),
        F.max("unixReviewTime").alias("last_ts"))
    return agg.select("reviewerID", "n_reviews", "n_products", "mean_rating",
                      utc_date_from_seconds("first_ts").alias("first_review"),
                      utc_date_from_seconds("last_ts").alias("last_review"))


def monthly_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows and mean rating per (super-category, UTC month)."""
    r = tables.reviews(spark, data_dir).withColumn(
        "month", utc_month_start(utc_date_from_seconds("unixReviewTime")))
    per_product = E.review_stats_by_product(r, ("month",))
    cats = C.with_category(tables.products(spark, data_dir)).select("asin", "category")
    j = per_product.join(cats, "asin")
    return j.groupBy("category", "month").agg(
        F.sum("n_reviews").cast("long").alias("n_reviews"),
        (F.sum("sum_rating") / F.sum("n_ratings")).alias("mean_rating"))


# ---- ingest ------------------------------------------------------------------

def classify_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with a ``reason`` column: NULL when valid, else why not."""
    return reviews.withColumn("reason", R.invalid_reason())


def review_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed review rows, all columns as stored, repeats kept."""
    r = tables.reviews(spark, data_dir)
    return r.where(R.is_valid_review())


def run_review_ingest(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write clean rows, quarantined rows with a reason code, and counts per reason.

    The input is read with its declared schema. Classification is one pass;
    it is checkpointed once (into the shared checkpoint folder) so both
    outputs and the counts agree.
    """
    checkpoint_root(spark)
    classified = classify_reviews(tables.reviews(spark, data_dir)).checkpoint(eager=True)
    clean = write_table(classified.where(F.col("reason").isNull()).drop("reason"), f"{out_dir}/clean")
    quarantine = write_table(classified.where(F.col("reason").isNotNull()), f"{out_dir}/quarantine")
    counts = classified.groupBy(F.coalesce("reason", F.lit("valid")).alias("reason")).agg(
        F.count(F.lit(1)).alias("n"))
    report = write_json_document(counts, f"{out_dir}/counts")
    return {"clean": clean, "quarantine": quarantine, "counts": report}


def review_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of each (reviewer, product) review."""
    return R.current_versions(tables.reviews(spark, data_dir))


def run_review_dedup(spark: SparkSession, data_dir: str, out_path: str) -> str:
    """Write the table of current review versions."""
    return write_table(review_dedup(spark, data_dir), out_path)


def reviews_with_month(reviews: DataFrame) -> DataFrame:
    """Reviews with their UTC review month added."""
    return reviews.withColumn("review_month", utc_month_start(utc_date_from_seconds("unixReviewTime")))


def reviews_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review row unchanged plus its UTC review month."""
    return reviews_with_month(tables.reviews(spark, data_dir))


def run_reviews_to_parquet(spark: SparkSession, source_path: str, out_path: str,
                           fmt: str = "parquet", options: dict[str, str] | None = None) -> str:
    """Convert a raw review export once into a table partitioned by review month.

    The export is read with the declared review schema (never inferred) in
    any format Spark reads (parquet, json, ...); CSV columns are found by
    header name and typed column by column, nested cells from their JSON
    text. The table is written
    into a staging folder and published with one rename, so an interrupted
    write leaves no partial partition visible.
    """
    if fmt == "csv":
        multi_line = (options or {}).get("multiLine", "false").lower() == "true"
        raw = read_csv_typed(spark, source_path, tables.REVIEWS, multi_line=multi_line)
    else:
        reader = spark.read.schema(tables.REVIEWS).format(fmt)
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        raw = reader.load(source_path)
    df = reviews_with_month(raw)
    # Each task writes its own files per month (Spark sorts by the partition
    # column within a task), so a busy month is spread over many tasks.
    return write_table(df, out_path, partition_by=["review_month"])


def review_rating_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews revised to another star rating: first and current rating."""
    return R.rating_revisions(tables.reviews(spark, data_dir))


def review_length_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review length in words per rating: count, mean, exact median, maximum.

    Words are the blank-separated runs of a review text; reviews with no text
    (NULL, empty or only blanks) and without a usable rating are left out.
    """
    r = tables.reviews(spark, data_dir)
    text = F.trim(F.col("reviewText"))
    rows = (r.where(usable("overall").isNotNull() & text.isNotNull() & (text != ""))
            .select("overall", F.size(F.split(text, r"\s+")).cast("long").alias("words")))
    stats = rows.groupBy("overall").agg(F.count(F.lit(1)).alias("n_reviews"),
                                        F.avg("words").alias("mean_words"),
                                        F.max("words").alias("max_words"))
    med = exact_median(rows, "words", ["overall"]).select("overall", F.col("median").alias("median_words"))
    return stats.join(med, "overall").select("overall", "n_reviews", "mean_words", "median_words", "max_words")


def review_word_ratings(spark: SparkSession, data_dir: str, min_reviews: int = 100) -> DataFrame:
    """How many reviews use each common word, and their mean rating.

    A word counts once for each review it stands in. Repeats within a review
    are dropped before anything is shuffled, and counts are combined map-side.
    """
    rated = tables.reviews(spark, data_dir).select(usable("overall").alias("r"), "reviewText").dropna()
    return (rated.select("r", F.explode(F.array_distinct(tokenize("reviewText"))).alias("word"))
            .groupBy("word").agg(F.count("r").alias("n_reviews"), F.avg("r").alias("mean_rating"))
            .where(F.col("n_reviews") >= min_reviews))


def co_reviewed_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten other catalogue products that most reviewers of each product also reviewed."""
    visits = tables.reviews(spark, data_dir).select("asin", F.col("reviewerID").alias("reviewer")).distinct()
    known = visits.join(tables.products(spark, data_dir).select("asin"), "asin", "left_semi")
    shared = shared_reviewers(known.withColumnRenamed("asin", "item"), k)
    return shared.select(F.col("item").alias("asin"), "rank", "other", "n_shared")


def fair_product_ratings(spark: SparkSession, data_dir: str, penalty: float = 5.0) -> DataFrame:
    """Each product's mean rating, and the same corrected for generous or strict reviewers and for few ratings."""
    rated = tables.reviews(spark, data_dir).select(F.col("asin").alias("item"), F.col("reviewerID").alias("rater"), usable("overall").alias("value"))
    return fair_ratings(rated.dropna(), penalty).withColumnRenamed("item", "asin")
