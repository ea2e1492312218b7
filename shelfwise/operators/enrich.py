"""Enrichment of products with review and related-product figures.

Reviews are skewed (one product can hold a large share of them), so every
review figure is first aggregated per product - Spark combines partial
aggregates map-side, which flattens hot keys - and only the one-row-per-
product result is joined to the catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import map_lookup, nonempty_size, usable


def review_stats_by_product(reviews: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Per non-NULL asin (and ``extra_keys``): review rows, usable ratings,
    their sum, sum of squares, mean, minimum and maximum."""
    r = usable("overall")
    return (reviews.where(F.col("asin").isNotNull())
            .select("asin", *extra_keys, r.alias("r"))
            .groupBy("asin", *extra_keys)
            .agg(F.count(F.lit(1)).alias("n_reviews"),
                 F.count("r").alias("n_ratings"),
                 F.sum("r").alias("sum_rating"),
                 F.sum(F.col("r") * F.col("r")).alias("sumsq_rating"),
                 F.avg("r").alias("mean_rating"),
                 F.min("r").alias("min_rating"),
                 F.max("r").alias("max_rating")))


def rating_enrichment(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Mean and count of review ratings per catalogue product.

    ``countRating`` is NULL when no review names the product and 0 when
    reviews exist but none has a usable rating; unreviewed products stay.
    """
    stats = review_stats_by_product(reviews).select(
        "asin", F.col("mean_rating").alias("meanRating"), F.col("n_ratings").alias("countRating"))
    return products.select("asin").join(stats, "asin", "left")


def relation_edges(products: DataFrame) -> DataFrame:
    """One row per listed id: src, relation, position, dst (as stored)."""
    by_relation = products.select(F.col("asin").alias("src"), F.explode("related").alias("relation", "ids"))
    return by_relation.select("src", "relation", F.posexplode("ids").alias("position", "dst"))


def _priced(products: DataFrame) -> DataFrame:
    return products.where(F.col("price").isNotNull()).select(F.col("asin").alias("dst"), "price")


def neighbour_prices(products: DataFrame, relation: str = "also_viewed") -> DataFrame:
    """Mean price of the products listed under one relation, and list length.

    The count is the raw list length (repeats, unknown and unpriced ids
    included; NULL when absent or empty). The mean keeps repeats and zero
    prices and skips ids without a priced product. Popular ids are hot join
    keys on the edge side; adaptive execution splits skewed partitions.
    """
    lists = products.select("asin", map_lookup("related", relation).alias("ids"))
    edges = lists.select(F.col("asin").alias("src"), F.explode("ids").alias("dst"))
    means = (edges.join(_priced(products), "dst")
             .groupBy("src").agg(F.avg("price").alias("meanPrice")))
    out = lists.join(means, lists["asin"] == means["src"], "left")
    return out.select("asin", F.col("meanPrice"), nonempty_size("ids").alias("count"))


def also_viewed_prices(products: DataFrame) -> DataFrame:
    """meanPriceAlsoViewed and countAlsoViewed per product."""
    out = neighbour_prices(products, "also_viewed")
    return out.select("asin", F.col("meanPrice").alias("meanPriceAlsoViewed"),
                      F.col("count").cast("long").alias("countAlsoViewed"))


def related_prices_by_relation(products: DataFrame) -> DataFrame:
    """For every (product, relation present): list length, priced ids, mean price."""
    lists = products.select("asin", F.explode("related").alias("relation", "ids"))
    edges = lists.select(F.col("asin").alias("src"), F.col("relation").alias("rel"), F.explode("ids").alias("dst"))
    priced = (edges.join(_priced(products), "dst")
              .groupBy("src", "rel")
              .agg(F.count(F.lit(1)).alias("n_priced"), F.avg("price").alias("mean_price"))
              .withColumnRenamed("src", "asin").withColumnRenamed("rel", "relation"))
    out = lists.join(priced, ["asin", "relation"], "left")
    return out.select(
        "asin", "relation",
        F.coalesce(F.array_size("ids"), F.lit(0)).cast("long").alias("n_listed"),
        F.coalesce("n_priced", F.lit(0)).cast("long").alias("n_priced"),
        "mean_price",
    )
