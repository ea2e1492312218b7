"""Rating regression with decision trees: split, fit, score, tune."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIT, VALID = "fit", "valid"


def as_training_rows(examples: DataFrame) -> DataFrame:
    """example_id, features as an ML vector, label ``overall``."""
    return examples.select("example_id", array_to_vector("features").alias("features"), "overall")


def side(example_id: str | Column = "example_id", seed: int = 42, valid_share: float = 0.25) -> Column:
    """'fit' or 'valid' from a seeded hash of the id alone.

    The side never depends on row order, partitioning or reruns, unlike a
    random split of a table.
    """
    c = F.col(example_id) if isinstance(example_id, str) else example_id
    bucket = F.pmod(F.xxhash64(c, F.lit(seed)), F.lit(10_000))
    return F.when(bucket < F.lit(int(round(valid_share * 10_000))), F.lit(VALID)).otherwise(F.lit(FIT))


def fit_tree(train: DataFrame, depth: int, seed: int = 42, max_bins: int = 32) -> DecisionTreeRegressionModel:
    """Fit a seeded regression tree of the given depth."""
    dt = DecisionTreeRegressor(maxDepth=depth, maxBins=max_bins, impurity="variance", seed=seed,
                               featuresCol="features", labelCol="overall")
    return dt.fit(train)


def rmse(label: str | Column, prediction: str | Column) -> Column:
    """Root mean squared difference of two columns (an aggregate)."""
    y = F.col(label) if isinstance(label, str) else label
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    return F.sqrt(F.avg((y - p) * (y - p)))


def predictions(model: DecisionTreeRegressionModel, rows: DataFrame, out: str = "prediction") -> DataFrame:
    """Score rows with a tree into the ``out`` column."""
    m = model.copy()
    m.setPredictionCol(out)
    return m.transform(rows)


def tune_depth(fit_rows: DataFrame, valid_rows: DataFrame, depths: Sequence[int] = (5, 7, 9, 12),
               seed: int = 42, parallelism: int | None = None
               ) -> tuple[dict[int, float], int, dict[int, DecisionTreeRegressionModel]]:
    """Fit one tree per depth on ``fit_rows``; score all on ``valid_rows`` in one pass.

    Returns validation RMSE per depth, the best depth (lowest RMSE, ties to
    the shallower tree) and the fitted models. The fits are submitted
    concurrently from ``parallelism`` threads (all depths by default), as
    MLlib's tuning does, so their jobs share the cluster. The two sides are
    persisted for the duration of the sweep (recomputed from lineage if an
    executor is lost) and released afterwards.
    """
    fit_rows = fit_rows.persist(StorageLevel.MEMORY_AND_DISK)
    valid_rows = valid_rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        with ThreadPoolExecutor(max_workers=parallelism or len(depths)) as pool:
            fitted = list(pool.map(lambda d: fit_tree(fit_rows, d, seed), depths))
        models = dict(zip(depths, fitted))
        scored = valid_rows
        for d, m in models.items():
            scored = predictions(m, scored, f"p{d}")
        row = scored.agg(*[rmse("overall", f"p{d}").alias(f"d{d}") for d in depths]).first()
        scores = {d: float(row[f"d{d}"]) if row[f"d{d}"] is not None else float("nan") for d in depths}
    finally:
        fit_rows.unpersist()
        valid_rows.unpersist()
    best = min(sorted(depths), key=lambda d: (scores[d], d))
    return scores, best, models
