"""Statistics that stay distributed: summaries, correlation, exact medians."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import col

# Spark's quantile summaries can exceed their nominal rank error slightly
# once partial summaries are merged; asking for this many times the accuracy
# keeps results inside the stated bound.
ACCURACY_MARGIN = 4


def approx_quantile(c, q, accuracy: int) -> Column:
    """A value whose rank is within n/accuracy (at least 1) of ceil(q*n)."""
    return F.percentile_approx(c, q, accuracy * ACCURACY_MARGIN)


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL keys match each other; keys appear once."""
    keys = list(keys)
    if not keys:
        raise ValueError("join_null_safe needs at least one key")
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(r, cond, how)
    if how in ("right", "right_outer", "full", "full_outer", "outer"):
        out = out.select(*[F.coalesce(left[k], r[f"__r_{k}"]).alias(k) for k in keys],
                         *[c for c in out.columns if c not in keys and not c.startswith("__r_")])
    else:
        out = out.drop(*[f"__r_{k}" for k in keys])
    return out


def column_summary(df: DataFrame, count_col: str, measures: Sequence[str],
                   null_counts: Sequence[tuple[str, str]] = (),
                   distinct_counts: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """One-row summary in fixed field names.

    ``count_total`` counts non-NULL ``count_col``; each measure gets
    ``mean_<m>`` and ``variance_<m>`` (sample variance) over its non-NULL
    values; ``null_counts`` are (field, column) pairs counted when NULL;
    ``distinct_counts`` are (field, column) pairs of exact distinct counts.
    """
    aggs = [F.count(count_col).alias("count_total")]
    for m in measures:
        aggs.append(F.avg(m).cast("double").alias(f"mean_{m}"))
        aggs.append(F.var_samp(m).cast("double").alias(f"variance_{m}"))
    for field, c in null_counts:
        aggs.append(F.count_if(F.col(c).isNull()).alias(field))
    for field, c in distinct_counts:
        aggs.append(F.count_distinct(c).alias(field))
    return df.agg(*aggs)


def centred(df: DataFrame, value: str, weight: str, groups: Sequence[str] = ()) -> DataFrame:
    """``df`` with ``value`` as its distance from the weighted mean of its group.

    A correlation does not change by it, but the squares of large values that
    lie close together would lose the digits in which they differ.
    """
    mean = F.try_divide(F.sum(F.col(weight) * F.col(value)), F.sum(weight)).alias("_mean")
    if groups:
        with_mean = join_null_safe(df, df.groupBy(*groups).agg(mean), groups)
        return with_mean.withColumn(value, F.col(value) - F.col("_mean")).drop("_mean")
    return df.withColumn(value, F.col(value) - df.agg(mean).scalar())


def moment_sums(x: Column, y: Column, weight: Column | None = None,
                y_sum: Column | None = None, y_sumsq: Column | None = None,
                y_min: Column | None = None, y_max: Column | None = None) -> list[Column]:
    """Aggregates from which a Pearson correlation is finished.

    Rows may stand for several pairs sharing one ``x``: ``weight`` pairs whose
    ``y`` values sum to ``y_sum`` with squares ``y_sumsq``. This lets a
    skewed side be pre-aggregated per key before it is joined. Values far from
    zero should be :func:`centred` first.
    """
    w = weight if weight is not None else F.lit(1)
    sy = y_sum if y_sum is not None else y
    syy = y_sumsq if y_sumsq is not None else y * y
    lo = y_min if y_min is not None else y
    hi = y_max if y_max is not None else y
    has = w > 0
    return [
        F.sum(w).cast("long").alias("_n"),
        F.sum(w * x).alias("_sx"),
        F.sum(sy).alias("_sy"),
        F.sum(w * x * x).alias("_sxx"),
        F.sum(syy).alias("_syy"),
        F.sum(x * sy).alias("_sxy"),
        F.min(F.when(has, x)).alias("_xmin"),
        F.max(F.when(has, x)).alias("_xmax"),
        F.min(F.when(has, lo)).alias("_ymin"),
        F.max(F.when(has, hi)).alias("_ymax"),
    ]


def pearson_from_sums() -> Column:
    """Sample Pearson r from :func:`moment_sums` columns.

    NULL with fewer than two pairs or when either side is constant; the
    constancy test uses exact minima and maxima, not a rounded variance.
    """
    n = F.col("_n").cast("double")
    cov = F.col("_sxy") - F.col("_sx") * F.col("_sy") / n
    vx = F.col("_sxx") - F.col("_sx") * F.col("_sx") / n
    vy = F.col("_syy") - F.col("_sy") * F.col("_sy") / n
    r = cov / F.sqrt(vx * vy)
    ok = (F.col("_n") >= 2) & (F.col("_xmin") < F.col("_xmax")) & (F.col("_ymin") < F.col("_ymax")) \
        & (vx > 0) & (vy > 0)
    return F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def exact_median(df: DataFrame, value: str | Column, groups: Sequence[str],
                 accuracy: int = 50_000) -> DataFrame:
    """Exact median of ``value`` per group: the middle value, or the mean of
    the two middle values when the count is even.

    No group is ever gathered into one task. Rows are first counted per
    value. Another aggregation finds, per group, the number of rows and an
    approximate bracket around the middle rank (``percentile_approx`` keeps
    its rank error near n/accuracy, so a bracket five such errors wide on each
    side holds both middle ranks; for groups smaller than ``accuracy`` the
    bracket is their whole range). The middle values are read off the counts
    inside the bracket. Should a bracket miss them, the query fails rather
    than return a wrong value. NULL and NaN values are ignored. Returns
    ``groups + [n, median]`` for every group with at least one value.
    """
    return _median_frame(df, value, list(groups), accuracy)


def median_scalar(df: DataFrame, value: str | Column, accuracy: int = 50_000) -> Column:
    """The exact median over a whole frame, as a scalar-subquery column
    (NULL when there is no value). See :func:`exact_median`."""
    return _median_frame(df, value, [], accuracy).select("median").scalar()


def _median_frame(df: DataFrame, value: str | Column, g: list[str], accuracy: int) -> DataFrame:
    data = df.select(*g, col(value).cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v"))
    delta = 5.0 / accuracy
    probes = [max(0.0, 0.5 - delta), min(1.0, 0.5 + delta)]
    small = F.col("_n") < F.lit(accuracy)
    bounds = data.groupBy(*g).agg(
        F.count("_v").alias("_n"), F.min("_v").alias("_min"), F.max("_v").alias("_max"),
        F.percentile_approx("_v", probes, accuracy).alias("_q"),
    ).select(*g, "_n",
             F.when(small, F.col("_min")).otherwise(F.col("_q")[0]).alias("_lo"),
             F.when(small, F.col("_max")).otherwise(F.col("_q")[1]).alias("_hi"))

    return median_within(data.groupBy(*g, "_v").agg(F.count(F.lit(1)).alias("_c")), bounds, g)


def median_within(counts: DataFrame, bounds: DataFrame, g: list[str]) -> DataFrame:
    """Medians from row counts ``_c`` per group and value ``_v``, given each
    group's row count ``_n`` and a bracket ``_lo`` to ``_hi`` of its middle."""
    if g:
        joined = join_null_safe(counts, bounds, g)
    else:
        # One bound row for the whole frame: inline it as a scalar subquery.
        one = bounds.select(F.struct("_n", "_lo", "_hi").alias("s")).scalar()
        joined = counts.select("_v", "_c", one["_n"].alias("_n"), one["_lo"].alias("_lo"),
                               one["_hi"].alias("_hi"))
    inside = F.col("_v").between(F.col("_lo"), F.col("_hi"))
    per_group = joined.groupBy(*g, "_n").agg(
        F.coalesce(F.sum(F.when(F.col("_v") < F.col("_lo"), F.col("_c"))), F.lit(0)).alias("_below"),
        F.array_sort(F.collect_list(F.when(inside, F.struct(F.col("_v").alias("v"),
                                                            F.col("_c").alias("c"))))).alias("_hist"),
    )
    k1 = F.floor((F.col("_n") + 1) / 2)
    k2 = F.floor(F.col("_n") / 2) + 1
    init = F.struct(F.col("_below").cast("long").alias("cum"),
                    F.lit(None).cast("double").alias("a"),
                    F.lit(None).cast("double").alias("b"))

    def step(acc, x):
        cum = acc["cum"] + x["c"]
        return F.struct(
            cum.alias("cum"),
            F.when(acc["a"].isNull() & (cum >= k1), x["v"]).otherwise(acc["a"]).alias("a"),
            F.when(acc["b"].isNull() & (cum >= k2), x["v"]).otherwise(acc["b"]).alias("b"),
        )

    picked = F.aggregate("_hist", init, step)
    held = (F.col("_below") < k1) & picked["b"].isNotNull()
    missed = F.raise_error(F.lit("The bracket misses the median; ask for a higher accuracy")).cast("double")
    return per_group.select(*g, F.col("_n").alias("n"),
                            F.when(held, (picked["a"] + picked["b"]) / 2).otherwise(missed).alias("median"))
