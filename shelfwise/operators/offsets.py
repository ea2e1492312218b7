"""Ratings of items, corrected for how generous their raters are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import checkpoint_root


def fair_ratings(ratings: DataFrame, penalty: float = 5.0, tolerance: float = 1e-6) -> DataFrame:
    """Mean and corrected rating of each item.

    ``ratings`` has ``item, rater, value`` without nulls; repeats count. Every
    item and every rater gets an offset from the overall mean. The offsets
    minimise the squared errors of all ratings plus ``penalty`` times the squared
    offsets, which draws items and raters with few ratings towards the mean.
    Returns ``item, n_ratings, mean_rating, fair_rating`` (overall mean plus the
    item's offset).

    The raters' offsets follow from those of the items, which leaves one linear
    equation an item. Conjugate gradients solve them; each step sends one number
    an item to its raters and one number a rater back. In each equation the
    item's own coefficient outweighs all others together, by ``surplus``, so no
    offset is further from the solution than the largest residual / surplus.
    Steps end when that is at most ``tolerance``.
    """
    checkpoint_root(ratings.sparkSession)
    pairs = ratings.groupBy("item", "rater").agg(F.count("*").alias("n"), F.sum("value").alias("s")).checkpoint(eager=True)
    mean = pairs.agg(F.sum("s") / F.sum("n")).first()[0]
    if mean is None:
        mean = 0.0
    above = F.col("s") - mean * F.col("n")
    raters = pairs.groupBy("rater").agg((F.sum("n") + penalty).alias("total"), F.sum(above).alias("above_all"))
    residual = F.sum(above - F.col("n") * F.col("above_all") / F.col("total"))
    state = (pairs.join(raters, "rater").groupBy("item")
             .agg(F.sum("n").alias("n_ratings"), (F.sum("s") / F.sum("n")).alias("mean_rating"), F.lit(0.0).alias("offset"),
                  residual.alias("residual"), (penalty * (1 + F.sum(F.col("n") / F.col("total")))).alias("surplus"))
             .withColumn("direction", F.col("residual") / (F.col("n_ratings") + penalty)).checkpoint(eager=True))
    weight = F.col("n_ratings") + penalty
    measures = [F.max(F.abs("residual") / F.col("surplus")).alias("error"), F.sum(F.col("residual") * F.col("residual") / weight).alias("size")]
    left = state.agg(*measures).first()
    while left.error and left.error > tolerance:
        to_raters = (pairs.join(state.select("item", "direction"), "item").groupBy("rater")
                     .agg((F.sum(F.col("n") * F.col("direction")) / (F.sum("n") + penalty)).alias("felt")))
        back = pairs.join(to_raters, "rater").groupBy("item").agg(F.sum(F.col("n") * F.col("felt")).alias("felt"))
        state = state.join(back, "item").withColumn("change", weight * F.col("direction") - F.col("felt")).drop("felt").checkpoint(eager=True)
        step = left.size / state.agg(F.sum(F.col("direction") * F.col("change"))).first()[0]
        state = state.withColumns({"offset": F.col("offset") + step * F.col("direction"),
                                   "residual": F.col("residual") - step * F.col("change")}).drop("change")
        before, left = left, state.agg(*measures).first()
        state = state.withColumn("direction", F.col("residual") / weight + left.size / before.size * F.col("direction"))
    return state.select("item", "n_ratings", "mean_rating", (mean + F.col("offset")).alias("fair_rating"))
