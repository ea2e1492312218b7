"""Incremental per-product rating enrichment.

Each run adds up the reviews that arrived since the run before, per product, and
writes these sums to a partition of its own; reading adds up the runs. A run
thus costs as much as its new reviews. The bound up to which reviews were taken
stands in the same partition. So a run that stops halfway is simply repeated: it
starts from the same bound and replaces what it wrote.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.columns import usable
from shelfwise.streaming.batches import BATCH, read_batches, write_batch

# A row without asin holds the run's bound.
SUMS = "asin string, n_reviews long, n_ratings long, sum_rating double, bound_us long"


def _micros(t: datetime) -> int:
    if t.tzinfo is None:
        t = t.replace(tzinfo=timezone.utc)
    delta = t - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


class IncrementalRatings:
    """Per-product rating sums refreshed from new reviews only."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.path = f"{state_dir.rstrip('/')}/sums"

    def last_run(self) -> tuple[int, int | None]:
        """Number of the last finished run (0 before any) and its exclusive upper
        bound of ``loaded_at``, in microseconds since 1970."""
        bounds = read_batches(self.spark, self.path, SUMS).where("asin is null")
        row = bounds.agg(F.max(BATCH).alias("run"), F.max("bound_us").alias("bound")).first()
        return row["run"] or 0, row["bound"]

    def state(self) -> DataFrame:
        """``asin, n_reviews, n_ratings, sum_rating`` over all runs."""
        runs = read_batches(self.spark, self.path, SUMS).where("asin is not null")
        return runs.groupBy("asin").agg(*[F.sum(c).alias(c) for c in ("n_reviews", "n_ratings", "sum_rating")])

    def run(self, reviews: DataFrame, upto: datetime | None = None) -> int:
        """Add the reviews that arrived since the last run, and before ``upto`` when given.

        Returns the number of the last finished run, the same as before if
        nothing is new.
        """
        done, low = self.last_run()
        arrived = F.unix_micros("loaded_at")
        new = reviews if low is None else reviews.where(F.col("loaded_at") >= F.timestamp_micros(F.lit(low)))
        if upto is not None:
            high = max(_micros(upto), low or 0)
        else:
            latest = new.agg(F.max(arrived)).first()[0]
            high = low if latest is None else latest + 1
        if high is None or high == low:
            return done
        new = new.where(F.col("loaded_at") < F.timestamp_micros(F.lit(high))).select("asin", usable("overall").alias("r"))
        sums = (new.where("asin is not null").groupBy("asin")
                .agg(F.count(F.lit(1)).alias("n_reviews"), F.count("r").alias("n_ratings"), F.sum("r").alias("sum_rating")))
        bound = self.spark.createDataFrame([(high,)], "bound_us long")
        write_batch(sums.unionByName(bound, allowMissingColumns=True), done + 1, self.path)
        return done + 1

    def enrichment(self, products: DataFrame) -> DataFrame:
        """asin, meanRating, countRating for every catalogue product."""
        return products.select("asin").join(self.state(), "asin", "left").select(
            "asin",
            F.when(F.col("n_ratings") > 0, F.col("sum_rating") / F.col("n_ratings")).alias("meanRating"),
            F.col("n_ratings").alias("countRating"))
