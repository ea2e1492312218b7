"""Review validation and versioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import ASIN_PATTERN

from shelfwise.functions.columns import is_valid_asin

# Reason codes of quarantined review rows, in the order they are tested.
MISSING_ASIN = "missing_asin"
MALFORMED_ASIN = "malformed_asin"
INVALID_RATING = "invalid_rating"


def invalid_reason(asin: str = "asin", overall: str = "overall") -> Column:
    """Why a review row is invalid, or NULL when it is valid.

    A NULL rating is valid (the review has none); NaN and ratings outside
    1 to 5 are not.
    """
    a, r = F.col(asin), F.col(overall)
    bad_rating = r.isNotNull() & (F.isnan(r) | (r < 1) | (r > 5))
    return (F.when(a.isNull(), F.lit(MISSING_ASIN))
            .when(~is_valid_asin(a), F.lit(MALFORMED_ASIN))
            .when(bad_rating, F.lit(INVALID_RATING)))


# Among versions with the same arrival and review time, the remaining columns
# decide, so that reruns always keep the same row.
TIE_BREAK = ("overall", "summary", "reviewText", "reviewerName", "reviewTime", "helpful")


def is_valid_review(asin: str = "asin", overall: str = "overall") -> Column:
    """The same test as :func:`invalid_reason` as a plain conjunction, so the
    NULL check on ``asin`` is pushed down to the file scan."""
    a, r = F.col(asin), F.col(overall)
    return a.isNotNull() & a.rlike(ASIN_PATTERN) & (r.isNull() | (~F.isnan(r) & r.between(1.0, 5.0)))


def current_versions(reviews: DataFrame, keys: tuple[str, ...] = ("reviewerID", "asin"),
                     order: tuple[str, ...] = ("loaded_at", "unixReviewTime")) -> DataFrame:
    """One row per key: the row with the greatest ``order`` values.

    Written as a ``max_by`` aggregation rather than a window, so partial
    aggregation keeps a heavily revised review from landing whole in one
    task. NULL keys group together. Ties on ``order`` are broken by the
    other columns (NULL lowest), so the choice is deterministic.
    """
    cols = reviews.columns
    tie = [c for c in TIE_BREAK if c in cols and c not in order and c not in keys]
    best = F.max_by(F.struct(*cols), F.struct(*order, *tie)).alias("best")
    return reviews.groupBy(*keys).agg(best).select("best.*")


def rating_revisions(reviews: DataFrame, keys: tuple[str, ...] = ("reviewerID", "asin"),
                     order: tuple[str, ...] = ("loaded_at", "unixReviewTime")) -> DataFrame:
    """Reviews whose current version carries another rating than the first.

    Versions are the distinct rows of one (reviewer, product); the first and
    the current one come from ``min_by``/``max_by`` aggregations, so a much
    revised review is combined map-side.
    """
    cols = reviews.columns
    tie = [c for c in TIE_BREAK if c in cols and c not in order and c not in keys]
    ordering = F.struct(*order, *tie)
    agg = reviews.groupBy(*keys).agg(
        F.count_distinct(F.struct(*cols)).alias("n_versions"),
        F.min_by(F.struct("overall", "loaded_at"), ordering).alias("first"),
        F.max_by(F.struct("overall", "loaded_at"), ordering).alias("current"))
    return (agg.where(~F.col("first.overall").eqNullSafe(F.col("current.overall")))
            .select(*keys, "n_versions", F.col("first.overall").alias("first_rating"),
                    F.col("current.overall").alias("current_rating"),
                    F.col("first.loaded_at").alias("first_loaded_at"),
                    F.col("current.loaded_at").alias("current_loaded_at")))
