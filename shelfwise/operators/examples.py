"""Training and test rows for rating prediction, built from reviews and catalogue."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import utc_date_from_seconds
from shelfwise.operators.catalog import impute_prices
from shelfwise.session import checkpoint_root

TRAIN, TEST = "train", "test"


def earlier_mean(rows: DataFrame, key: str, out: str) -> DataFrame:
    """Per ``key`` and ``unixReviewTime``: mean ``overall`` of the key's earlier rows.

    Rows are first added up per time, so that a key with very many rows has one
    row for each of its days in the running sums.
    """
    days = rows.groupBy(key, "unixReviewTime").agg(F.sum("overall").alias("s"), F.count("*").alias("n"))
    earlier = Window.partitionBy(key).orderBy("unixReviewTime").rowsBetween(Window.unboundedPreceding, -1)
    return days.select(key, "unixReviewTime", (F.sum("s").over(earlier) / F.sum("n").over(earlier)).alias(out))


def _distinct_row(df: DataFrame) -> Column:
    """Equal for equal rows only; smaller than a row with its text."""
    return F.sha2(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}), 256)


def rating_examples_from_reviews(products: DataFrame, reviews: DataFrame, cutoff: datetime) -> DataFrame:
    """One row for each distinct review of a catalogue product with a rating from 1 to 5.

    ``split`` is 'test' from ``cutoff`` on. ``features``: the product's price
    (the mean where missing), log of 1 + helpful votes, words of the text, mean
    earlier rating by the reviewer and of the product (the mean of all training
    rows where there is none), and month. Only earlier reviews enter the means,
    so nothing is known in training that was not known on the day.
    """
    checkpoint_root(reviews.sparkSession)
    votes = F.greatest(F.coalesce(F.get("helpful", F.lit(0)), F.lit(0)), F.lit(0))
    words = F.coalesce(F.array_size(F.array_remove(F.split("reviewText", " "), "")), F.lit(0))
    prices = impute_prices(products).select("asin", "meanImputedPrice")
    taken = (reviews.withColumn("row", _distinct_row(reviews)).where("overall between 1 and 5")
             .select("row", "reviewerID", "asin", "unixReviewTime", "overall", F.log1p(votes).alias("votes"), words.cast("double").alias("words"))
             .dropDuplicates(["row"]).drop("row").join(prices, "asin").checkpoint(eager=True))
    is_test = F.col("unixReviewTime") >= int(cutoff.timestamp())
    usual = taken.where(~is_test).agg(F.avg("overall")).scalar()
    features = F.array("meanImputedPrice", "votes", "words", F.coalesce("by_reviewer", usual), F.coalesce("of_product", usual),
                       F.month(utc_date_from_seconds("unixReviewTime")).cast("double"))
    return (taken.join(earlier_mean(taken, "reviewerID", "by_reviewer"), ["reviewerID", "unixReviewTime"])
            .join(earlier_mean(taken, "asin", "of_product"), ["asin", "unixReviewTime"])
            .select("reviewerID", "asin", "unixReviewTime", F.when(is_test, TEST).otherwise(TRAIN).alias("split"), features.alias("features"), "overall"))
