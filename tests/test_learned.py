"""Learned jobs: checked by their laws, since fitted values are not fixed."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.operators import catalog as C
from shelfwise.operators import encode as EN
from shelfwise.operators import regress as RG
from shelfwise.plans import learned as LE
from shelfwise.sources import tables


@pytest.fixture(scope="module")
def word_model(spark, sf001):
    tokens = LE.title_tokens(spark, sf001)
    return tokens, LE.fit_title_model(tokens, seed=42, num_partitions=1)


def test_category_encoding_laws(spark, sf001):
    processed = C.processed_catalog(tables.products(spark, sf001))
    model = EN.fit_category_models(processed)
    summary = EN.encoding_summary(processed, model).first()
    assert sum(summary["meanVector_categoryOneHot"]) == pytest.approx(1.0)
    vectors = EN.category_vectors(processed, model)
    pca = np.array([r["categoryPCA"] for r in vectors.collect()])
    assert np.allclose(pca.mean(axis=0), summary["meanVector_categoryPCA"])
    idx = {r["category"]: r for r in EN.category_index(processed, model).collect()}
    ordered = sorted(idx.values(), key=lambda r: r["categoryIndex"])
    assert [(r["n"], r["category"]) for r in ordered] == sorted(((r["n"], r["category"]) for r in ordered),
                                                                  key=lambda x: (-x[0], x[1]))


def test_pca_variance_against_numpy(spark, sf001):
    processed = C.processed_catalog(tables.products(spark, sf001))
    model = EN.fit_category_models(processed)
    got = EN.pca_variance(processed, model).orderBy("rank").collect()
    cats = [r["category"] for r in processed.collect()]
    levels = sorted(set(cats))
    onehot = np.array([[1.0 if c == l else 0.0 for l in levels] for c in cats])
    eig = np.sort(np.linalg.eigvalsh(np.cov(onehot, rowvar=False)))[::-1]
    assert np.allclose([r["variance"] for r in got], eig[:15], rtol=1e-6, atol=1e-9)
    assert np.allclose([r["share"] for r in got], eig[:15] / eig.sum(), rtol=1e-6, atol=1e-9)


def test_too_few_categories_fails(spark):
    few = spark.createDataFrame([(f"A{i}", "t", f"c{i % 3}") for i in range(30)], "asin string, title string, category string")
    with pytest.raises(Exception):
        EN.fit_category_models(few)


def test_tree_laws(spark, sf001):
    ex = tables.rating_examples(spark, sf001)
    train = RG.as_training_rows(ex.where("split = 'train'"))
    test = RG.as_training_rows(ex.where("split = 'test'"))
    model = RG.fit_tree(train, 5)
    pred = RG.predictions(model, test)
    lo, hi = train.agg(F.min("overall"), F.max("overall")).first()
    stats = pred.agg(F.min("prediction"), F.max("prediction"), F.count_distinct("prediction"),
                     RG.rmse("overall", "prediction")).first()
    assert lo <= stats[0] and stats[1] <= hi and stats[2] <= 32
    mean = train.agg(F.avg("overall")).first()[0]
    baseline = test.agg(RG.rmse("overall", F.lit(mean))).first()[0]
    assert stats[3] < baseline


def test_split_is_stable_and_three_to_one(spark, data_root):
    ex = tables.rating_examples(spark, f"{data_root}/sf0.1").where("split = 'train'")
    a = ex.select("example_id", RG.side().alias("s"))
    b = ex.repartition(7).select("example_id", RG.side().alias("s"))
    assert a.exceptAll(b).count() == 0
    share = a.agg(F.avg((F.col("s") == "valid").cast("double"))).first()[0]
    assert abs(share - 0.25) < 0.01


def test_depth_tuning_picks_minimum(spark, sf001):
    df = LE.depth_tuning(spark, sf001).first()
    scores = {d: df[f"valid_rmse_depth_{d}"] for d in LE.DEPTHS}
    assert df["best_depth"] == min(sorted(scores), key=lambda d: (scores[d], d))
    assert df["test_rmse"] > 0


def test_deeper_tree_can_win(spark):
    # A made-up ten-step staircase: four leaves cannot fit it, so the deeper
    # tree must be chosen.
    rows = [(i, [float(i % 100), float((i * 7) % 89)], float((i % 100) // 10)) for i in range(4000)]
    df = spark.createDataFrame(rows, "example_id long, features array<double>, overall double")
    data = RG.as_training_rows(df)
    s = RG.side()
    scores, best, _ = RG.tune_depth(data.where(s == RG.FIT), data.where(s == RG.VALID), (2, 8))
    assert best == 8 and scores[8] < scores[2]


def test_leaky_tuning_beside_the_clean_one(spark, sf001, tmp_path):
    report = {(r.fit_on, r.depth): r for r in LE.tuning_leak_report(spark, sf001).collect()}
    assert len(report) == 8
    clean = LE.depth_tuning(spark, sf001).first()
    for depth in LE.DEPTHS:
        assert report["fit", depth].valid_rmse == pytest.approx(clean[f"valid_rmse_depth_{depth}"], rel=1e-9)
    assert report["fit", clean.best_depth].test_rmse == pytest.approx(clean.test_rmse, rel=1e-9)
    original = LE.rating_regression(spark, sf001).first().test_rmse
    assert report["all", 5].test_rmse == pytest.approx(original, rel=1e-9)
    saved = spark.read.json(LE.run_leaky_tuning(spark, sf001, str(tmp_path))).first()
    assert saved.test_rmse == pytest.approx(original, rel=1e-9)
    assert saved.valid_rmse_depth_12 == pytest.approx(report["all", 12].valid_rmse, rel=1e-9)
    assert saved.valid_rmse_depth_12 < clean.valid_rmse_depth_12
