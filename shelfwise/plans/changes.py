"""Catalogue change-feed jobs: merge, point-in-time view, history, lateness."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.columns import nested_first, usable, utc_date_from_timestamp
from shelfwise.operators import changes as CH
from shelfwise.plans.catalog import enrichment_tables
from shelfwise.session import checkpoint_root
from shelfwise.sources import tables
from shelfwise.sources.sinks import write_table
from shelfwise.streaming.batches import batch_ids, read_batches, write_batch
from shelfwise.streaming.jobs import CATALOG, CHANGES, add_changes, read_catalog, start_catalog

# Default moment of the point-in-time view: midway through the change feed.
DEFAULT_AS_OF = datetime(2014, 8, 16, tzinfo=timezone.utc)


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue after applying the latest change per product."""
    return CH.upsert_catalog(tables.products(spark, data_dir), tables.product_updates(spark, data_dir))


def catalog_as_of(spark: SparkSession, data_dir: str, t: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The catalogue as it stood at moment ``t`` (changes made at or before it)."""
    return CH.catalog_as_of(tables.products(spark, data_dir), tables.product_updates(spark, data_dir), t)


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of every product image from the change feed."""
    return CH.history(tables.products(spark, data_dir), tables.product_updates(spark, data_dir))


def catalog_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, mean price and missing titles, prices and categories of the catalogue at the end of each day of changes."""
    price = F.col("price")
    totals = CH.daily_totals(tables.products(spark, data_dir), tables.product_updates(spark, data_dir), {
        "n_products": F.lit(1), "n_no_title": F.coalesce(F.col("title") == "", F.lit(True)).cast("int"), "n_no_price": price.isNull().cast("int"),
        "n_no_category": nested_first("categories").isNull().cast("int"),
        # One price that is not a number must not spoil the sums of later days.
        "sum_price": F.coalesce(usable(price), F.lit(0.0)), "n_nan": F.coalesce(F.isnan(price), F.lit(False)).cast("int")})
    n_priced = F.col("n_products") - F.col("n_no_price")
    mean = F.when(F.col("n_nan") > 0, F.lit(float("nan"))).when(n_priced > 0, F.col("sum_price") / n_priced)
    counts = ("n_products", "n_no_title", "n_no_price", "n_no_category")
    return totals.select("day", *[F.col(c).cast("long").alias(c) for c in counts], mean.alias("mean_price"))


def late_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes per UTC arrival day, how many arrived over 24 hours late, worst delay."""
    ch = tables.product_updates(spark, data_dir).dropDuplicates(["update_id"])
    delay_us = F.unix_micros("loaded_at") - F.unix_micros("changed_at")
    return (ch.select(utc_date_from_timestamp("loaded_at").alias("arrival_day"), delay_us.alias("d"))
            .groupBy("arrival_day").agg(F.count(F.lit(1)).alias("n_changes"),
                                        F.count_if(F.col("d") > F.lit(24 * 3_600_000_000)).alias("n_late"),
                                        (F.max("d") / F.lit(3_600_000_000.0)).alias("max_delay_hours")))


def price_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every upsert of the change feed with the price before and after it."""
    return CH.price_changes(tables.products(spark, data_dir), tables.product_updates(spark, data_dir))


def run_catalog_upsert(spark: SparkSession, data_dir: str, catalog_path: str) -> str:
    """Merge the change feed into the catalogue at ``catalog_path``.

    The base catalogue is written on first use. Each run adds one row for each
    changed product; applying the same feed again changes nothing.
    """
    start_catalog(tables.products(spark, data_dir), catalog_path)
    add_changes(tables.product_updates(spark, data_dir), catalog_path)
    return catalog_path


def read_merged_catalog(spark: SparkSession, catalog_path: str) -> DataFrame:
    """The current products of a catalogue maintained by :func:`run_catalog_upsert`."""
    return read_catalog(spark, catalog_path)


HISTORY = f"{CATALOG}, update_id long, valid_from timestamp, valid_to timestamp, is_current boolean"


def extend_history(base: DataFrame, updates: DataFrame, path: str) -> int:
    """Apply a change feed, or the part of it that is new, to the history at ``path``.

    Changes applied before are left out, redelivered or not. The intervals of
    products with new changes are worked out again, since a late change may fall
    between two others, and written as a new batch; those of all other products
    stay untouched. ``base`` is read by the first run only. Returns the number
    of products written.
    """
    spark = updates.sparkSession
    applied = read_batches(spark, f"{path}/changes", CHANGES)
    # Intervals are written last, so a batch without them was stopped and is repeated.
    done = max(batch_ids(spark, f"{path}/intervals"), default=-1)
    applied = applied.where(F.col("batch_id") <= done)
    new = CH.distinct_changes(updates).join(applied.select("update_id"), "update_id", "left_anti")
    columns = applied.drop("batch_id").columns
    write_batch(new.select(columns), done + 1, f"{path}/changes")
    new = read_batches(spark, f"{path}/changes", CHANGES).where(F.col("batch_id") == done + 1).select(columns)
    if done < 0:
        intervals = CH.history(base, new)
    else:
        touched = new.select("asin").distinct()
        originals = read_history(spark, path).where("update_id is null").select(*tables.CATALOG_COLUMNS)
        intervals = CH.history(originals.join(touched, "asin", "left_semi"),
                               applied.select(columns).join(touched, "asin", "left_semi").unionByName(new))
        if new.isEmpty():
            return 0
    # A row without asin shows that the batch is complete, also when no interval came of it.
    write_batch(intervals.unionByName(spark.createDataFrame([(None,)], "asin string"), allowMissingColumns=True), done + 1, f"{path}/intervals")
    written = read_batches(spark, f"{path}/intervals", HISTORY).where((F.col("batch_id") == done + 1) & F.col("asin").isNotNull())
    return written.select("asin").distinct().count()


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The current intervals of every product in a history kept by :func:`extend_history`."""
    batches = read_batches(spark, f"{path}/intervals", HISTORY)
    last = batches.groupBy("asin").agg(F.max("batch_id").alias("batch_id"))
    return batches.join(last, ["asin", "batch_id"]).select(*CH.HISTORY_COLUMNS)


def run_catalog_history(spark: SparkSession, data_dir: str, out_path: str) -> str:
    """Bring the validity-interval history at ``out_path`` up to date with the feed."""
    extend_history(tables.products(spark, data_dir), tables.product_updates(spark, data_dir), out_path)
    return out_path


def category_rank_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How best sales ranks moved from the base catalogue to the merged one.

    Products present in both, with the same best-sales category and a rank
    on both sides, are compared per category: n_products, how many ranks
    improved (smaller) or worsened, and the exact median rank before and
    after (distributed selections, no category gathered in one task).
    """
    from shelfwise.operators.catalog import flatten_catalog
    from shelfwise.operators.stats import exact_median
    base = tables.products(spark, data_dir)
    before = flatten_catalog(base).select("asin", F.col("bestSalesCategory").alias("c"),
                                          F.col("bestSalesRank").alias("r0"))
    after = flatten_catalog(CH.upsert_catalog(base, tables.product_updates(spark, data_dir))).select(
        "asin", F.col("bestSalesCategory").alias("c"), F.col("bestSalesRank").alias("r1"))
    both = before.join(after, ["asin", "c"]).where(F.col("r0").isNotNull() & F.col("r1").isNotNull())
    # The comparison is read by the counts and by both medians (two passes
    # each); materialise it once instead of re-merging the feed five times.
    checkpoint_root(spark)
    both = both.checkpoint(eager=True)
    counts = both.groupBy("c").agg(F.count(F.lit(1)).alias("n_products"),
                                   F.count_if(F.col("r1") < F.col("r0")).alias("n_improved"),
                                   F.count_if(F.col("r1") > F.col("r0")).alias("n_worsened"))
    m0 = exact_median(both, "r0", ["c"]).select("c", F.col("median").alias("median_rank_before"))
    m1 = exact_median(both, "r1", ["c"]).select("c", F.col("median").alias("median_rank_after"))
    return (counts.join(m0, "c").join(m1, "c")
            .select(F.col("c").alias("bestSalesCategory"), "n_products", "n_improved", "n_worsened",
                    "median_rank_before", "median_rank_after"))


def current_product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, category, sales rank, also-viewed prices and filled price and title of every current product.

    The change feed is merged into the catalogue first, so prices of related
    products and the values that fill gaps are current ones as well.
    """
    checkpoint_root(spark)
    current = catalog_upsert(spark, data_dir).checkpoint(eager=True)
    features = enrichment_tables(current, tables.reviews(spark, data_dir))
    return reduce(lambda left, right: left.join(right, "asin"), features.values())


def run_current_product_features(spark: SparkSession, data_dir: str, out_path: str) -> str:
    """Write the feature table of the current catalogue."""
    return write_table(current_product_features(spark, data_dir), out_path)
