"""Catalogue feature tasks and catalogue-wide analyses.

The four feature tasks each build a per-product table and a one-row summary
in fixed field names; :func:`run_enrichment_tasks` writes the tables and
saves the summaries as result documents ``task_1`` to ``task_4``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import nested_first
from shelfwise.operators import catalog as C
from shelfwise.operators import enrich as E
from shelfwise.operators import integrity as I
from shelfwise.operators import links as L
from shelfwise.operators.profile import missing_profile
from shelfwise.operators.stats import (approx_quantile, centred, column_summary, exact_median, join_null_safe,
                                       moment_sums, pearson_from_sums)
from shelfwise.session import checkpoint_root
from shelfwise.sources import tables
from shelfwise.sources.sinks import save_result, write_table

# Field order of each task's summary document.
TASK_FIELDS = {
    "task_1": ["count_total", "mean_meanRating", "variance_meanRating", "numNulls_meanRating",
               "mean_countRating", "variance_countRating", "numNulls_countRating"],
    "task_2": ["count_total", "mean_bestSalesRank", "variance_bestSalesRank", "numNulls_category",
               "countDistinct_category", "numNulls_bestSalesCategory", "countDistinct_bestSalesCategory"],
    "task_3": ["count_total", "mean_meanPriceAlsoViewed", "variance_meanPriceAlsoViewed",
               "numNulls_meanPriceAlsoViewed", "mean_countAlsoViewed", "variance_countAlsoViewed",
               "numNulls_countAlsoViewed"],
    "task_4": ["count_total", "mean_meanImputedPrice", "variance_meanImputedPrice",
               "numNulls_meanImputedPrice", "mean_medianImputedPrice", "variance_medianImputedPrice",
               "numNulls_medianImputedPrice", "numUnknowns_unknownImputedTitle"],
}


# ---- task 1: ratings ---------------------------------------------------------

def rating_enrichment_summary_of(enriched: DataFrame) -> DataFrame:
    """The seven summary fields of the rating enrichment table."""
    s = column_summary(enriched, "asin", ["meanRating", "countRating"],
                       null_counts=[("numNulls_meanRating", "meanRating"),
                                    ("numNulls_countRating", "countRating")])
    return s.select(*TASK_FIELDS["task_1"])


def rating_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and count of review ratings for every catalogue product."""
    return E.rating_enrichment(tables.products(spark, data_dir), tables.reviews(spark, data_dir))


def rating_enrichment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the rating enrichment in its seven fixed fields."""
    return rating_enrichment_summary_of(rating_enrichment(spark, data_dir))


# ---- task 2: flattening --------------------------------------------------------

def catalog_flatten_summary_of(flat: DataFrame) -> DataFrame:
    """The seven summary fields of the flattened catalogue."""
    s = column_summary(flat, "asin", ["bestSalesRank"],
                       null_counts=[("numNulls_category", "category"),
                                    # As in the original task: counts NULL ranks.
                                    ("numNulls_bestSalesCategory", "bestSalesRank")],
                       distinct_counts=[("countDistinct_category", "category"),
                                        ("countDistinct_bestSalesCategory", "bestSalesCategory")])
    return s.select(*TASK_FIELDS["task_2"])


def catalog_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Super-category and first listed sales-rank category and rank per product."""
    return C.flatten_catalog(tables.products(spark, data_dir))


def catalog_flatten_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the flattened catalogue in its seven fixed fields."""
    return catalog_flatten_summary_of(catalog_flatten(spark, data_dir))


# ---- task 3: also-viewed prices -----------------------------------------------

def also_viewed_prices_summary_of(prices: DataFrame) -> DataFrame:
    """The seven summary fields of the also-viewed price table."""
    s = column_summary(prices, "asin", ["meanPriceAlsoViewed", "countAlsoViewed"],
                       null_counts=[("numNulls_meanPriceAlsoViewed", "meanPriceAlsoViewed"),
                                    ("numNulls_countAlsoViewed", "countAlsoViewed")])
    return s.select(*TASK_FIELDS["task_3"])


def also_viewed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price and list length of each product's also-viewed products."""
    return E.also_viewed_prices(tables.products(spark, data_dir))


def also_viewed_prices_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the also-viewed price table in its seven fixed fields."""
    return also_viewed_prices_summary_of(also_viewed_prices(spark, data_dir))


# ---- task 4: imputation --------------------------------------------------------

def impute_catalog_summary_of(imputed: DataFrame) -> DataFrame:
    """The eight summary fields of the imputed catalogue."""
    s = column_summary(imputed, "asin", ["meanImputedPrice", "medianImputedPrice"],
                       null_counts=[("numNulls_meanImputedPrice", "meanImputedPrice"),
                                    ("numNulls_medianImputedPrice", "medianImputedPrice")])
    unknowns = imputed.agg(F.count_if(F.col("unknownImputedTitle") == C.UNKNOWN)).scalar()
    return s.select(*TASK_FIELDS["task_4"][:-1], unknowns.alias("numUnknowns_unknownImputedTitle"))


def impute_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices filled with the mean and approximate median; missing titles 'unknown'."""
    return C.impute_prices(tables.products(spark, data_dir))


def impute_catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the imputed catalogue in its eight fixed fields."""
    return impute_catalog_summary_of(impute_catalog(spark, data_dir))


def processed_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready rows: asin, imputed title and filled super-category."""
    return C.processed_catalog(tables.products(spark, data_dir))


# ---- all four tasks --------------------------------------------------------------

def enrichment_tables(products: DataFrame, reviews: DataFrame) -> dict[str, DataFrame]:
    """The four feature tasks' per-product tables, keyed task_1 to task_4."""
    return {
        "task_1": E.rating_enrichment(products, reviews),
        "task_2": C.flatten_catalog(products),
        "task_3": E.also_viewed_prices(products),
        "task_4": C.impute_prices(products),
    }


SUMMARIES = {
    "task_1": rating_enrichment_summary_of,
    "task_2": catalog_flatten_summary_of,
    "task_3": also_viewed_prices_summary_of,
    "task_4": impute_catalog_summary_of,
}


def enrichment_summaries(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """The 29 summary fields of the four tasks as (task, field, value) rows."""
    tabs = enrichment_tables(products, reviews)
    out = None
    for task, fields in TASK_FIELDS.items():
        s = SUMMARIES[task](tabs[task])
        long = s.select(F.explode(F.array(*[
            F.struct(F.lit(f).alias("field"), F.col(f).cast("double").alias("value")) for f in fields
        ])).alias("kv")).select(F.lit(task).alias("task"), "kv.field", "kv.value")
        out = long if out is None else out.union(long)
    return out


def enrichment_tasks_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four feature tasks' summary fields as (task, field, value) rows."""
    return enrichment_summaries(tables.products(spark, data_dir), tables.reviews(spark, data_dir))


def run_enrichment_tasks(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write the per-product tables and save the four result documents.

    Every output is published atomically and computed deterministically from
    its inputs, so a rerun after a stop reproduces the same documents.
    """
    products = tables.products(spark, data_dir)
    reviews = tables.reviews(spark, data_dir)
    written = {}
    tabs = enrichment_tables(products, reviews)
    for task, df in tabs.items():
        written[f"{task}_table"] = write_table(df, f"{out_dir}/tables/{task}")
    for task in TASK_FIELDS:
        table = spark.read.parquet(written[f"{task}_table"])
        written[task] = save_result(SUMMARIES[task](table), out_dir, task)
    return written


# ---- catalogue-wide analyses ---------------------------------------------------

def approx_price_median(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median price (an input value within n/accuracy ranks)."""
    p = tables.products(spark, data_dir)
    return p.agg(approx_quantile("price", 0.5, accuracy).alias("median"),
                 F.count("price").alias("n"))


def price_quantiles_by_category(spark: SparkSession, data_dir: str, accuracy: int = 1_000) -> DataFrame:
    """Approximate price quartiles per super-category (NULL is a group)."""
    p = C.with_category(tables.products(spark, data_dir)).where(F.col("price").isNotNull())
    q = approx_quantile("price", [0.25, 0.5, 0.75], accuracy)
    return (p.groupBy("category").agg(F.count("price").alias("n"), q.alias("q"))
            .select("category", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                    F.col("q")[2].alias("q75")))


def approx_reviewers_by_category(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Review rows and approximate distinct reviewers per super-category.

    Reviewers are sketched per product with mergeable HLL sketches (a hot
    product is combined map-side); the per-product sketches are joined to
    the catalogue and unioned per category.
    """
    reviews = tables.reviews(spark, data_dir)
    per_product = (reviews.where(F.col("asin").isNotNull()).groupBy("asin")
                   .agg(F.count(F.lit(1)).alias("n"), F.hll_sketch_agg("reviewerID", lg_k).alias("sk")))
    cats = C.with_category(tables.products(spark, data_dir)).select("asin", "category")
    joined = per_product.join(cats, "asin")
    return (joined.groupBy("category")
            .agg(F.sum("n").cast("long").alias("n_reviews"), F.hll_union_agg("sk").alias("sk"))
            .select("category", "n_reviews", F.hll_sketch_estimate("sk").alias("approx_reviewers")))


def catalog_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of NULL (or NaN) values per column of products and reviews."""
    a = missing_profile(tables.products(spark, data_dir), "products")
    b = missing_profile(tables.reviews(spark, data_dir), "reviews")
    return a.unionByName(b)


def catalog_supercategory_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products per super-category of the typed catalogue, most common first."""
    p = tables.products(spark, data_dir)
    return (p.select(nested_first("categories").alias("category")).where(F.col("category").isNotNull())
            .groupBy("category").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc("category")))


def category_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products, review rows, usable ratings and mean rating per super-category."""
    cats = C.with_category(tables.products(spark, data_dir)).select("asin", "category")
    stats = E.review_stats_by_product(tables.reviews(spark, data_dir))
    j = cats.join(stats, "asin", "left")
    return j.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.coalesce(F.sum("n_reviews"), F.lit(0)).cast("long").alias("n_reviews"),
        F.coalesce(F.sum("n_ratings"), F.lit(0)).cast("long").alias("n_ratings"),
        (F.sum("sum_rating") / F.sum("n_ratings")).alias("mean_rating"),
    )


def top_rated_per_category(spark: SparkSession, data_dir: str, k: int = 10,
                           min_ratings: int = 20) -> DataFrame:
    """The k best-rated products of each super-category with enough ratings.

    The row_number filter lets Spark insert a partial per-partition top-k
    before the shuffle, so a large category never moves whole.
    """
    cats = C.with_category(tables.products(spark, data_dir)).select("asin", "category") \
        .where(F.col("category").isNotNull())
    stats = E.review_stats_by_product(tables.reviews(spark, data_dir)).where(F.col("n_ratings") >= min_ratings)
    j = stats.join(cats, "asin")
    w = Window.partitionBy("category").orderBy(F.desc("mean_rating"), F.desc("n_ratings"), F.asc("asin"))
    return (j.select("category", "asin", "mean_rating", "n_ratings", F.row_number().over(w).alias("rank"))
            .where(F.col("rank") <= k)
            .select("category", "rank", "asin", "mean_rating", "n_ratings"))


def category_imputed_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill a product's missing mean rating with its super-category's average."""
    products = tables.products(spark, data_dir)
    enriched = E.rating_enrichment(products, tables.reviews(spark, data_dir))
    cats = C.with_category(products).select("asin", "category")
    j = enriched.join(cats, "asin")
    per_cat = j.groupBy("category").agg(F.avg("meanRating").alias("c"))
    out = join_null_safe(j, per_cat, ["category"], "left")
    return out.select("asin", "meanRating",
                      F.coalesce("meanRating", "c").alias("filledRating"),
                      F.col("meanRating").isNull().alias("imputed"))


def sales_rank_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, min, exact median and max of best sales ranks per category."""
    flat = C.flatten_catalog(tables.products(spark, data_dir)).where(F.col("bestSalesCategory").isNotNull())
    base = flat.groupBy("bestSalesCategory").agg(
        F.count(F.lit(1)).alias("n_products"), F.count("bestSalesRank").alias("n_ranked"),
        F.min("bestSalesRank").alias("min_rank"), F.max("bestSalesRank").alias("max_rank"))
    med = exact_median(flat, "bestSalesRank", ["bestSalesCategory"]).select(
        "bestSalesCategory", F.col("median").alias("median_rank"))
    return base.join(med, "bestSalesCategory", "left").select(
        "bestSalesCategory", "n_products", "n_ranked", "min_rank", "median_rank", "max_rank")


def price_rating_corr_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of price and rating over review rows, per super-category."""
    cats = C.with_category(tables.products(spark, data_dir)).where(F.col("price").isNotNull()) \
        .select("asin", "category", "price")
    stats = E.review_stats_by_product(tables.reviews(spark, data_dir))
    j = centred(cats.join(stats, "asin"), "price", "n_ratings", ["category"])
    sums = j.groupBy("category").agg(*moment_sums(
        F.col("price"), F.col("mean_rating"), weight=F.col("n_ratings"), y_sum=F.col("sum_rating"),
        y_sumsq=F.col("sumsq_rating"), y_min=F.col("min_rating"), y_max=F.col("max_rating")))
    return sums.where(F.col("_n") > 0).select("category", F.col("_n").alias("n_pairs"),
                                              pearson_from_sums().alias("r"))


# Modified z-score scale (0.6745 is the normal distribution's upper
# quartile) and the usual cut-off above which a value is an outlier.
MAD_SCALE = 0.6745
OUTLIER_CUTOFF = 3.5


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products priced far from their super-category's median.

    Per super-category: the exact median price m and the exact median
    absolute deviation MAD = median(|price - m|). A product is an outlier
    when its modified z-score 0.6745 * (price - m) / MAD exceeds 3.5 in
    absolute value (categories with MAD 0 flag nothing). Both medians are
    distributed selections, so no category is gathered into one task.
    """
    priced = C.with_category(tables.products(spark, data_dir)) \
        .where(F.col("price").isNotNull() & F.col("category").isNotNull()).select("asin", "category", "price")
    med = exact_median(priced, "price", ["category"]).select("category", F.col("median").alias("category_median"))
    dev = priced.join(med, "category").withColumn("_dev", F.abs(F.col("price") - F.col("category_median")))
    # The deviations feed both passes of the second median and the final
    # join; materialise them once rather than recomputing the first median.
    checkpoint_root(spark)
    dev = dev.checkpoint(eager=True)
    mad = exact_median(dev, "_dev", ["category"]).select("category", F.col("median").alias("category_mad"))
    z = F.lit(MAD_SCALE) * (F.col("price") - F.col("category_median")) / F.col("category_mad")
    return (dev.join(mad, "category")
            .where(F.col("category_mad") > 0)
            .select("asin", "category", "price", "category_median", "category_mad", z.alias("modified_z"))
            .where(F.abs("modified_z") > OUTLIER_CUTOFF))


def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One quality-and-popularity line per product."""
    products = tables.products(spark, data_dir)
    stats = E.review_stats_by_product(tables.reviews(spark, data_dir)).select(
        "asin", "n_reviews", F.col("mean_rating").alias("meanRating"))
    edges = E.relation_edges(products).where(F.col("dst").isNotNull())
    # Unknown ids first (distinct ids, a popular id collapses map-side), then
    # the edges naming them: a small set that can be broadcast.
    unknown = I.orphan_keys(edges.select(F.col("dst").alias("asin")), products.select("asin"))
    dangling = (edges.join(unknown, edges["dst"] == unknown["__k"], "left_semi").groupBy("src")
                .agg(F.count(F.lit(1)).alias("n_dangling")).withColumnRenamed("src", "asin"))
    base = products.select(
        "asin",
        F.coalesce(F.col("title").rlike(r"^\s*$"), F.lit(True)).alias("missing_title"),
        F.col("price").isNull().alias("missing_price"),
        nested_first("categories").isNull().alias("missing_category"),
    )
    return (base.join(dangling, "asin", "left").join(stats, "asin", "left")
            .select("asin", "missing_title", "missing_price", "missing_category",
                    F.coalesce("n_dangling", F.lit(0)).cast("long").alias("n_dangling"),
                    F.coalesce("n_reviews", F.lit(0)).cast("long").alias("n_reviews"),
                    "meanRating"))


def related_prices_by_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean related-product price and list length per product and relation."""
    return E.related_prices_by_relation(tables.products(spark, data_dir))


def related_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One edge per listed id of every relation: src, relation, position, dst."""
    return E.relation_edges(tables.products(spark, data_dir))


def dangling_related_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Related ids naming no product, with reference and source counts."""
    products = tables.products(spark, data_dir)
    return I.dangling_ids(E.relation_edges(products), products)


def unreferenced_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that no related list of any product mentions."""
    products = tables.products(spark, data_dir)
    return I.unreferenced(products, E.relation_edges(products))


def orphan_review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows (all columns) whose asin names no catalogue product."""
    return I.orphan_rows(tables.reviews(spark, data_dir), tables.products(spark, data_dir).select("asin"))


def related_product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly the related-product links of the whole catalogue lead shoppers to each product."""
    products = tables.products(spark, data_dir)
    return L.link_rank(products.select("asin"), L.catalog_links(products))


def fill_missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products without a super-category and the one most common among their related products."""
    products = tables.products(spark, data_dir)
    return L.spread_categories(C.flatten_catalog(products).select("asin", "category"), L.catalog_links(products))
