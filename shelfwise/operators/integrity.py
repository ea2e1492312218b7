"""Referential checks between reviews, the catalogue and related-product ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def orphan_keys(child: DataFrame, parent_keys: DataFrame, key: str = "asin") -> DataFrame:
    """Distinct child keys equal to no parent key (NULL matches only NULL)."""
    keys = child.select(F.col(key).alias("__k")).distinct()
    parents = parent_keys.select(F.col(key).alias("__parent")).distinct()
    return keys.join(parents, keys["__k"].eqNullSafe(parents["__parent"]), "left_anti")


def orphan_rows(child: DataFrame, parent_keys: DataFrame, key: str = "asin") -> DataFrame:
    """Child rows whose key equals no parent key (NULL matches only NULL).

    The orphan keys are found first from distinct keys (a hot key collapses
    map-side); the child rows are then semi-joined to that small set, which
    adaptive execution broadcasts once it has measured it, so child rows are
    not shuffled by key and a hot key never lands in one task.
    """
    bad = orphan_keys(child, parent_keys, key)
    return child.join(bad, child[key].eqNullSafe(bad["__k"]), "left_semi")


def orphan_summary(child: DataFrame, parent_keys: DataFrame, key: str = "asin") -> DataFrame:
    """flag, n_rows and n_ids of child rows whose key has no parent.

    The child is reduced to one row per key with its row count before the
    anti join, so a key holding a large share of the rows costs one row.
    """
    counts = child.groupBy(key).agg(F.count(F.lit(1)).alias("__rows"))
    parents = parent_keys.select(F.col(key).alias("__parent")).distinct()
    orphans = counts.join(parents, counts[key].eqNullSafe(parents["__parent"]), "left_anti")
    return orphans.agg(
        (F.count(F.lit(1)) > 0).cast("int").alias("flag"),
        F.coalesce(F.sum("__rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.count(key).alias("n_ids"),
    )


def reconcile_keys(referenced: DataFrame, known: DataFrame, key: str = "id") -> DataFrame:
    """Compare two key sets in both directions with one full outer join.

    Returns one row: ``n_dangling`` (referenced but unknown), ``n_unreferenced``
    (known but never referenced) and ``flag`` (1 when either is positive).
    Both sides are deduplicated first, so hot keys cost one row each.
    """
    r = referenced.select(F.col(key).alias("k")).where(F.col("k").isNotNull()).distinct() \
        .withColumn("in_r", F.lit(True))
    a = known.select(F.col(key).alias("k")).where(F.col("k").isNotNull()).distinct() \
        .withColumn("in_a", F.lit(True))
    both = r.join(a, "k", "full")
    return both.agg(
        F.count_if(F.col("in_a").isNull()).alias("n_dangling"),
        F.count_if(F.col("in_r").isNull()).alias("n_unreferenced"),
    ).select(((F.col("n_dangling") + F.col("n_unreferenced")) > 0).cast("int").alias("flag"),
             "n_dangling", "n_unreferenced")


def dangling_ids(edges: DataFrame, products: DataFrame) -> DataFrame:
    """Listed ids that name no product, with references and distinct sources.

    Edges are first reduced per (id, source), then per id, so a popular id
    is combined map-side before any shuffle of whole edges.
    """
    per_source = (edges.where(F.col("dst").isNotNull())
                  .groupBy("dst", "src").agg(F.count(F.lit(1)).alias("refs")))
    per_id = per_source.groupBy("dst").agg(F.sum("refs").cast("long").alias("n_refs"),
                                           F.count(F.lit(1)).alias("n_sources"))
    known = products.select(F.col("asin").alias("dst"))
    return per_id.join(known, "dst", "left_anti").select(F.col("dst").alias("id"), "n_refs", "n_sources")


def unreferenced(products: DataFrame, edges: DataFrame) -> DataFrame:
    """Products that no related list of any product mentions."""
    referenced = edges.select(F.col("dst").alias("asin")).where(F.col("asin").isNotNull()).distinct()
    return products.join(referenced, "asin", "left_anti").select("asin", "title")
