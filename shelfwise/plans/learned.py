"""Learned tasks: title word vectors, category encoding, rating trees.

Each query fits its model(s) and returns a DataFrame; :func:`run_learned_tasks`
runs all four tasks, keeps the fitted models and saves documents ``task_5``
to ``task_8``.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import catalog as C
from shelfwise.operators import encode as EN
from shelfwise.operators import regress as RG
from shelfwise.operators import text as TX
from shelfwise.operators.examples import TEST, TRAIN, rating_examples_from_reviews
from shelfwise.operators.similar import nearest_rows
from shelfwise.session import checkpoint_root
from shelfwise.sources import tables
from shelfwise.sources.sinks import save_model, save_result, write_table

DEFAULT_PROBES = ("the", "and", "for")
VECTOR_SIZE = 16
MIN_COUNT = 100
DEPTHS = (5, 7, 9, 12)
# Reviews from this day on test the model that earlier ones train.
REVIEW_CUTOFF = datetime(2014, 4, 1, tzinfo=timezone.utc)
# MLlib averages the word vectors that each training partition learns, so this
# number is part of the model. It does not depend on the size of the catalogue.
TRAINING_PARTITIONS = 4


def title_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """processed_catalog rows with their title tokens."""
    return TX.with_tokens(C.processed_catalog(tables.products(spark, data_dir)))


# ---- word vectors --------------------------------------------------------------

def title_vocabulary(spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """Title tokens occurring at least ``min_count`` times, with counts."""
    return TX.vocabulary(title_tokens(spark, data_dir), min_count)


def fit_title_model(tokens: DataFrame, seed: int = 42, num_partitions: int = TRAINING_PARTITIONS, min_count: int = MIN_COUNT):
    """The fitted word-vector model, or None when no token reaches ``min_count``."""
    if TX.vocabulary(tokens, min_count).isEmpty():
        return None
    return TX.fit_word_vectors(tokens, VECTOR_SIZE, min_count, seed=seed, num_partitions=num_partitions)


def _empty_neighbours(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "probe string, rank int, word string, similarity double")


def title_synonyms(spark: SparkSession, data_dir: str, probes: Sequence[str] = DEFAULT_PROBES,
                   seed: int = 42, num_partitions: int = TRAINING_PARTITIONS) -> DataFrame:
    """Ten nearest vocabulary words to each probe (probe, rank, word, similarity)."""
    model = fit_title_model(title_tokens(spark, data_dir), seed, num_partitions)
    if model is None:
        return _empty_neighbours(spark)
    return TX.nearest_words(TX.word_vectors(model), probes, 10)


def word_vector_neighbours(spark: SparkSession, data_dir: str, probes: Sequence[str] | None = None, k: int = 10,
                           seed: int = 42, num_partitions: int = TRAINING_PARTITIONS) -> DataFrame:
    """k nearest words to each probe word; by default to the 20 most frequent words."""
    tokens = title_tokens(spark, data_dir)
    model = fit_title_model(tokens, seed, num_partitions)
    if model is None:
        return _empty_neighbours(spark)
    if probes is None:
        vocab = TX.vocabulary(tokens, MIN_COUNT)
        probes = [r["word"] for r in vocab.orderBy(F.desc("occurrences"), F.asc("word")).limit(20).collect()]
    return TX.nearest_words(TX.word_vectors(model), probes, k)


def title_vectors(spark: SparkSession, data_dir: str, seed: int = 42,
                  num_partitions: int = TRAINING_PARTITIONS) -> DataFrame:
    """Mean learned word vector of each product's title tokens (length 16)."""
    tokens = title_tokens(spark, data_dir)
    model = fit_title_model(tokens, seed, num_partitions)
    if model is None:
        return tokens.select("asin", F.array_repeat(F.lit(0.0), VECTOR_SIZE).alias("titleVector"))
    return TX.title_vectors(model, tokens)


def similar_titles(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 42) -> DataFrame:
    """The ten products with the most similar titles for every product."""
    checkpoint_root(spark)
    # Trained and applied once; the search reads the vectors several times.
    vectors = title_vectors(spark, data_dir, seed).checkpoint(eager=True)
    return nearest_rows(vectors, "asin", "titleVector", k)


# ---- category encoding -------------------------------------------------------

def _processed(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.processed_catalog(tables.products(spark, data_dir))


def run_processed_catalog(spark: SparkSession, data_dir: str, out_path: str) -> str:
    """Write the model-ready catalogue read by the word-vector and encoding jobs."""
    return write_table(_processed(spark, data_dir), out_path)


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index of each processed super-category, most frequent first."""
    processed = _processed(spark, data_dir)
    indexer = EN.category_pipeline().getStages()[0].fit(processed.select("category"))
    return EN.category_index(processed, indexer)


def category_encoding(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Product count and mean one-hot and PCA vectors of the super-category."""
    processed = _processed(spark, data_dir)
    return EN.encoding_summary(processed, EN.fit_category_models(processed, k))


def category_vectors(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Per product: category index, one-hot vector and 15-component projection."""
    processed = _processed(spark, data_dir)
    return EN.category_vectors(processed, EN.fit_category_models(processed, k))


def category_pca_variance(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Variance and share of the trace captured by each principal component."""
    processed = _processed(spark, data_dir)
    return EN.pca_variance(processed, EN.fit_category_models(processed, k))


# ---- rating trees --------------------------------------------------------------

def _split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    ex = tables.rating_examples(spark, data_dir)
    return (RG.as_training_rows(ex.where(F.col("split") == "train")),
            RG.as_training_rows(ex.where(F.col("split") == "test")))


def rating_predictions(spark: SparkSession, data_dir: str, depth: int = 5, seed: int = 42) -> DataFrame:
    """Depth-5 tree predictions for every test example."""
    train, test = _split(spark, data_dir)
    model = RG.fit_tree(train, depth, seed)
    return RG.predictions(model, test).select("example_id", "overall", "prediction")


def run_rating_predictions(spark: SparkSession, data_dir: str, out_path: str, seed: int = 42) -> str:
    """Write the depth-5 tree's scored test table."""
    return write_table(rating_predictions(spark, data_dir, 5, seed), out_path)


def rating_regression(spark: SparkSession, data_dir: str, depth: int = 5, seed: int = 42) -> DataFrame:
    """Test RMSE of a depth-5 regression tree fitted on all training rows."""
    return rating_predictions(spark, data_dir, depth, seed).agg(RG.rmse("overall", "prediction").alias("test_rmse"))


def train_valid_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Fitting or validation side of every training example, three to one."""
    ex = tables.rating_examples(spark, data_dir).where(F.col("split") == "train")
    return ex.select("example_id", RG.side("example_id", seed).alias("side"))


def tune_tree_depth(spark: SparkSession, data_dir: str, depths: Sequence[int] = DEPTHS, seed: int = 42):
    """Validation RMSE per depth, best depth, fitted trees and test RMSE."""
    train, test = _split(spark, data_dir)
    s = RG.side("example_id", seed)
    scores, best, models = RG.tune_depth(train.where(s == RG.FIT), train.where(s == RG.VALID), depths, seed)
    test_rmse = RG.predictions(models[best], test).agg(RG.rmse("overall", "prediction")).first()[0]
    return scores, best, models, test_rmse


def _tuning_frame(spark: SparkSession, scores: dict[int, float], best: int, test_rmse) -> DataFrame:
    row = (float(test_rmse) if test_rmse is not None else None, *[scores[d] for d in DEPTHS], int(best))
    schema = ("test_rmse double, " + ", ".join(f"valid_rmse_depth_{d} double" for d in DEPTHS)
              + ", best_depth int")
    return spark.createDataFrame([row], schema)


def depth_tuning(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Validation RMSE per depth, the best depth, and its test RMSE."""
    scores, best, _, test_rmse = tune_tree_depth(spark, data_dir, DEPTHS, seed)
    return _tuning_frame(spark, scores, best, test_rmse)


def _leak_scores(spark: SparkSession, data_dir: str, seed: int) -> list[tuple[str, int, float, float]]:
    """fit_on, depth, validation and test RMSE of each tree."""
    train, test = _split(spark, data_dir)
    s = RG.side("example_id", seed)
    rows = []
    for fit_on, fitted in (("fit", train.where(s == RG.FIT)), ("all", train)):
        scores, _, models = RG.tune_depth(fitted, train.where(s == RG.VALID), DEPTHS, seed)
        scored = test
        for depth, model in models.items():
            scored = RG.predictions(model, scored, f"p{depth}")
        errors = scored.agg(*[RG.rmse("overall", f"p{d}").alias(f"d{d}") for d in DEPTHS]).first()
        rows += [(fit_on, d, scores[d], errors[f"d{d}"]) for d in DEPTHS]
    return rows


def tuning_leak_report(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Errors of each tree depth, trained with (``all``) and without (``fit``) its own validation rows."""
    return spark.createDataFrame(_leak_scores(spark, data_dir, seed), "fit_on string, depth int, valid_rmse double, test_rmse double")


def run_leaky_tuning(spark: SparkSession, data_dir: str, out_dir: str, seed: int = 42) -> str:
    """Save the result document of a tuning that trains on all rows: the test error at depth 5
    and the validation errors, which look better than they are (:func:`tuning_leak_report`)."""
    leaky = {d: (valid, test) for fit_on, d, valid, test in _leak_scores(spark, data_dir, seed) if fit_on == "all"}
    schema = "test_rmse double, " + ", ".join(f"valid_rmse_depth_{d} double" for d in DEPTHS)
    return save_result(spark.createDataFrame([(leaky[5][1], *[leaky[d][0] for d in DEPTHS])], schema), out_dir, "task_8_leaky")


def feature_means(spark: SparkSession, data_dir: str, width: int = 8) -> DataFrame:
    """Mean of each feature position per split (one grouped aggregation)."""
    ex = tables.rating_examples(spark, data_dir)
    agg = ex.groupBy("split").agg(F.count(F.lit(1)).alias("n"),
                                  *[F.avg(F.get(F.col("features"), i)).alias(f"m{i}") for i in range(width)])
    return agg.select("split", "n", F.explode(F.array(*[
        F.struct(F.lit(i).alias("position"), F.col(f"m{i}").alias("mean")) for i in range(width)
    ])).alias("p")).select("split", F.col("p.position").alias("position"), "n", F.col("p.mean").alias("mean"))


# ---- ratings from raw reviews ----------------------------------------------------

def _review_model(spark: SparkSession, data_dir: str, cutoff: datetime, seed: int):
    """The fitted tree and all examples with its predictions."""
    examples = rating_examples_from_reviews(tables.products(spark, data_dir), tables.reviews(spark, data_dir), cutoff)
    rows = examples.withColumn("values", F.col("features")).withColumn("features", array_to_vector("values")).checkpoint(eager=True)
    model = RG.fit_tree(rows.where(F.col("split") == TRAIN), 5, seed)
    scored = RG.predictions(model, rows).withColumn("features", F.col("values"))
    return model, scored.select(*examples.columns, "prediction")


def review_rating_model(spark: SparkSession, data_dir: str, cutoff: datetime = REVIEW_CUTOFF, seed: int = 42) -> DataFrame:
    """Ratings predicted from raw reviews and catalogue, by a tree trained on reviews before ``cutoff``."""
    return _review_model(spark, data_dir, cutoff, seed)[1]


def run_review_rating_model(spark: SparkSession, data_dir: str, out_dir: str, cutoff: datetime = REVIEW_CUTOFF, seed: int = 42) -> str:
    """Write the training and test tables, keep the model and save its test error."""
    model, scored = _review_model(spark, data_dir, cutoff, seed)
    for split in (TRAIN, TEST):
        write_table(scored.where(F.col("split") == split), f"{out_dir}/tables/{split}")
    save_model(spark, model, f"{out_dir}/models/review_rating_tree")
    test = spark.read.parquet(f"{out_dir}/tables/{TEST}")
    return save_result(test.agg(RG.rmse("overall", "prediction").alias("test_rmse")), out_dir, "review_rating_model")


# ---- all four learned tasks ------------------------------------------------------

def run_learned_tasks(spark: SparkSession, data_dir: str, out_dir: str,
                      probes: Sequence[str] = DEFAULT_PROBES, seed: int = 42) -> dict[str, object]:
    """Run tasks 5-8, save each result document and keep the fitted models.

    The four tasks are independent; they are submitted concurrently so their
    Spark jobs share the cluster instead of waiting on each other.
    """

    def words() -> str:
        tokens = title_tokens(spark, data_dir)
        model = fit_title_model(tokens, seed, TRAINING_PARTITIONS)
        vocab_size = 0 if model is None else model.getVectors().count()
        syn = _empty_neighbours(spark) if model is None else TX.nearest_words(TX.word_vectors(model), probes, 10)
        pairs = syn.groupBy("probe").agg(
            F.sort_array(F.collect_list(F.struct("rank", "word", "similarity"))).alias("l"))
        doc = tokens.agg(F.count(F.lit(1)).alias("count_total")).select(
            "count_total", F.lit(vocab_size).cast("long").alias("size_vocabulary"),
            *[pairs.where(F.col("probe") == p)
              .select(F.transform("l", lambda x: F.struct(x["word"].alias("word"), x["similarity"].alias("similarity")))).scalar()
              .alias(f"word_{i}_synonyms") for i, p in enumerate(probes)])
        path = save_result(doc, out_dir, "task_5")
        if model is not None:
            save_model(spark, model, f"{out_dir}/models/word_vectors")
        return path

    def encoding() -> str:
        processed = _processed(spark, data_dir)
        enc = EN.fit_category_models(processed)
        save_model(spark, enc, f"{out_dir}/models/category_encoding")
        return save_result(EN.encoding_summary(processed, enc), out_dir, "task_6")

    def regression() -> str:
        return save_result(rating_regression(spark, data_dir, 5, seed), out_dir, "task_7")

    def tuning() -> str:
        scores, best, models, test_rmse = tune_tree_depth(spark, data_dir, DEPTHS, seed)
        save_model(spark, models[best], f"{out_dir}/models/best_tree")
        return save_result(_tuning_frame(spark, scores, best, test_rmse), out_dir, "task_8")

    tasks = {"task_5": words, "task_6": encoding, "task_7": regression, "task_8": tuning}
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def learned_tasks_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four learned tasks into the work folder; list the saved documents."""
    from shelfwise.session import work_dir
    out = work_dir(spark, "learned_tasks", fresh=True)
    saved = run_learned_tasks(spark, data_dir, out)
    docs = [(task, path) for task, path in sorted(saved.items())]
    frames = [spark.read.json(path).select(F.lit(task).alias("task"), F.to_json(F.struct("*")).alias("document"))
              for task, path in docs]
    out_df = frames[0]
    for f in frames[1:]:
        out_df = out_df.unionByName(f)
    return out_df
