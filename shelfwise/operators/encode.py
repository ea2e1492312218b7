"""Category encoding: frequency index, one-hot vectors and PCA projection."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PCA, OneHotEncoder, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def category_pipeline(k: int = 15, column: str = "category", handle_invalid: str = "error") -> Pipeline:
    """Index by frequency (ties alphabetical), one-hot with every level kept, PCA."""
    return Pipeline(stages=[
        StringIndexer(inputCol=column, outputCol="categoryIndex", stringOrderType="frequencyDesc",
                      handleInvalid=handle_invalid),
        OneHotEncoder(inputCol="categoryIndex", outputCol="categoryOneHot", dropLast=False),
        PCA(k=k, inputCol="categoryOneHot", outputCol="categoryPCA"),
    ])


def fit_category_models(processed: DataFrame, k: int = 15) -> PipelineModel:
    """Fit the three stages; fails when there are fewer than ``k`` categories."""
    return category_pipeline(k).fit(processed.select("category"))


def category_index(processed: DataFrame, model) -> DataFrame:
    """category, n, categoryIndex for every distinct category."""
    indexer = model.stages[0] if isinstance(model, PipelineModel) else model
    counts = processed.groupBy("category").agg(F.count(F.lit(1)).alias("n"))
    return indexer.transform(counts).select("category", "n", "categoryIndex")


def category_vectors(processed: DataFrame, model: PipelineModel) -> DataFrame:
    """Per product: category index, one-hot vector and projection."""
    out = model.transform(processed)
    return out.select("asin", "categoryIndex", vector_to_array("categoryOneHot").alias("categoryOneHot"),
                      vector_to_array("categoryPCA").alias("categoryPCA"))


def encoding_summary(processed: DataFrame, model: PipelineModel) -> DataFrame:
    """count_total and the mean one-hot and PCA vectors (one aggregation)."""
    out = model.transform(processed)
    agg = out.agg(F.count(F.lit(1)).alias("count_total"),
                  Summarizer.mean(F.col("categoryOneHot")).alias("oh"),
                  Summarizer.mean(F.col("categoryPCA")).alias("pc"))
    return agg.select("count_total", vector_to_array("oh").alias("meanVector_categoryOneHot"),
                      vector_to_array("pc").alias("meanVector_categoryPCA"))


def pca_variance(processed: DataFrame, model: PipelineModel) -> DataFrame:
    """Eigenvalue and share of the trace for each fitted component.

    The fitted model holds each component's share of the total variance;
    the total (the trace of the covariance of one-hot vectors) is
    sum_i c_i (1 - c_i / n) / (n - 1) over category counts c_i, computed by
    Spark from the category counts.
    """
    pca = model.stages[-1]
    shares = [float(x) for x in pca.explainedVariance.toArray()]
    spark = processed.sparkSession
    counts = processed.groupBy("category").agg(F.count(F.lit(1)).alias("c"))
    n = processed.agg(F.count(F.lit(1)).cast("double")).scalar()
    trace = counts.agg(F.sum(F.col("c") * (F.lit(1.0) - F.col("c") / n)) / (n - 1)).scalar()
    ranks = spark.createDataFrame([(i + 1, s) for i, s in enumerate(shares)], "rank int, share double")
    return ranks.select("rank", (F.col("share") * trace).alias("variance"), "share")
