"""Items that share reviewers, without pairing up everything an active reviewer touched."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import checkpoint_root


def shared_reviewers(visits: DataFrame, k: int = 10, active: int = 300, part: int = 50, spare: int = 3) -> DataFrame:
    """For every item the ``k`` other items with the most reviewers in common.

    ``visits`` has ``item`` and ``reviewer``; repeats and nulls do not matter.
    Returns ``item, rank, other, n_shared``, equal counts in order of ``other``.

    Items of one reviewer meet in pairs. A reviewer of more than ``active``
    items would make far too many, so their items are dealt into parts of about
    ``part`` and meet only there: once by chance, so that all find others, and
    once beside items with the same such reviewers, which have the most in
    common. For the ``spare * k`` others that an item met most often, shared
    active reviewers are then counted in full. So ``n_shared`` is always exact.
    Without reviewers of more than ``active`` items the choice is exact as well;
    otherwise an item that shares only those may be missed.
    """
    checkpoint_root(visits.sparkSession)
    visits = visits.select("item", "reviewer").dropna().distinct().checkpoint(eager=True)
    busy = visits.groupBy("reviewer").agg(F.count("*").alias("n")).where(F.col("n") > active)
    by_busy = visits.join(busy, "reviewer").checkpoint(eager=True)

    # Items with equal signatures mostly have the same active reviewers.
    signatures = by_busy.groupBy("item").agg(F.min(F.xxhash64("reviewer")).alias("alike"))
    signed = by_busy.join(signatures, "item")
    group_sizes = signed.groupBy("reviewer", "alike").agg(F.count("*").alias("m"))
    dealt = F.xxhash64("item")
    parts = [
        visits.join(busy, "reviewer", "left_anti").select("item", "reviewer", F.lit("all").alias("kind"), F.lit(0).cast("long").alias("part")),
        by_busy.select("item", "reviewer", F.lit("chance").alias("kind"), F.pmod(dealt, F.ceil(F.col("n") / part)).alias("part")),
        signed.join(group_sizes, ["reviewer", "alike"])
              .select("item", "reviewer", F.lit("alike").alias("kind"), F.xxhash64("alike", F.pmod(dealt, F.ceil(F.col("m") / part))).alias("part")),
    ]
    together = parts[0].unionByName(parts[1]).unionByName(parts[2])
    pairs = (together.join(together.withColumnRenamed("item", "other"), ["reviewer", "kind", "part"]).where("item < other")
             .groupBy("item", "other").agg(F.count_if(F.col("kind") == "all").alias("n_others"),
                                           F.count_if(F.col("kind") == "alike").alias("n_alike")))
    sides = F.array(F.struct("item", "other"), F.struct(F.col("other").alias("item"), F.col("item").alias("other")))
    met = pairs.select(F.explode(sides).alias("s"), "n_others", "n_alike").select("s.*", "n_others", "n_alike")
    most_met = Window.partitionBy("item").orderBy(F.desc(F.col("n_others") + F.col("n_alike")), "other")
    candidates = met.withColumn("place", F.row_number().over(most_met)).where(F.col("place") <= spare * k).select("item", "other", "n_others")

    of_both = (candidates.select("item", "other").join(by_busy.select("item", "reviewer"), "item")
               .join(by_busy.select(F.col("item").alias("other"), "reviewer"), ["other", "reviewer"])
               .groupBy("item", "other").agg(F.count("*").alias("n_busy")))
    counted = candidates.join(of_both, ["item", "other"], "left").select(
        "item", "other", (F.col("n_others") + F.coalesce("n_busy", F.lit(0))).alias("n_shared"))
    best = Window.partitionBy("item").orderBy(F.desc("n_shared"), "other")
    return counted.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item", "rank", "other", "n_shared")
