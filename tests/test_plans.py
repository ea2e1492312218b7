"""Physical plans: native expressions only, pruned scans, pushed filters,
partial aggregation and partial top-k before shuffles."""

import pytest

from tests.registry import job

BATCH_JOBS = [
    "missing_profile", "price_rating_corr", "price_stats", "supercategory_counts", "orphan_reviews",
    "dangling_related", "quality_report", "rating_enrichment", "catalog_flatten", "also_viewed_prices",
    "impute_catalog", "processed_catalog", "enrichment_tasks_run", "approx_price_median",
    "price_quantiles_by_category", "approx_reviewers_by_category", "catalog_missing_profile",
    "category_rating_stats", "top_rated_per_category", "category_imputed_rating", "sales_rank_by_category",
    "price_rating_corr_by_category", "product_scorecard", "related_prices_by_relation", "related_edges",
    "dangling_related_ids", "unreferenced_products", "orphan_review_rows", "review_describe",
    "review_time_check", "rating_histogram", "helpfulness_by_rating", "reviewer_activity",
    "monthly_category_trend", "review_ingest", "review_dedup", "reviews_to_parquet", "product_dump_ingest",
    "dump_parse_failures", "related_ids_from_text", "catalog_upsert", "catalog_as_of", "catalog_history",
    "late_change_report", "title_vocabulary", "feature_means", "train_valid_split",
]


def plan_text(df):
    qe = df._jdf.queryExecution()
    return qe.executedPlan().toString() + "\n" + qe.optimizedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_evaluation(spark, sf001, name):
    text = plan_text(job(name)(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text, marker


def test_enrichment_prunes_columns_and_aggregates_before_shuffle(spark, sf001):
    text = job("rating_enrichment")(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<asin:string,overall:double>" in text
    assert "ReadSchema: struct<asin:string>" in text
    assert "partial_avg" in text and "partial_count" in text


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    text = job("top_rated_per_category")(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text and "Partial" in text


def test_review_filter_reaches_the_scan(spark, sf001):
    text = job("review_ingest")(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(asin)" in text
