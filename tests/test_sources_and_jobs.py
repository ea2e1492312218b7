"""Sources, sinks and the job runners' written outputs."""

import json
import os

from pyspark.sql import functions as F

from shelfwise.plans import catalog, export, learned, quality, reviews
from shelfwise.sources import tables
from shelfwise.functions.literals import MISSING_TOKENS
from shelfwise.sources.text_files import read_csv_text, read_csv_typed, write_csv
from tests.compare import normalise


def read_doc(path):
    part = [f for f in os.listdir(path) if f.startswith("part-")][0]
    with open(os.path.join(path, part)) as fh:
        return json.loads(fh.readline())


def test_csv_round_trip_with_awkward_cells(spark, tmp_path):
    # Rows made up for the test: quotes, a line break, a token, a leading zero.
    rows = [("0012345678", 'He said "hi"', 1.5, [1, 2]),
            ("B000000002", "line one\nline two", None, None),
            ("B000000003", "NA", 3.0, [0, 0]),
            ("B000000004", "Kids' Furniture, Toys", 0.0, [])]
    schema = "asin string, title string, price double, helpful array<int>"
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "csv")
    write_csv(df, path)
    back = read_csv_typed(spark, path, df.schema, multi_line=True)
    expected = [(a, None if t == "NA" else t, p, h) for a, t, p, h in rows]
    assert normalise([tuple(r) for r in back.collect()]) == normalise(expected)
    assert read_csv_text(spark, path, ["asin"], multi_line=True).where("asin = '0012345678'").count() == 1


def test_reviews_to_parquet_round_trip(spark, odd, tmp_path):
    out = str(tmp_path / "reviews")
    reviews.run_reviews_to_parquet(spark, os.path.join(odd, "reviews.parquet"), out)
    assert "review_month=2013-01-01" in os.listdir(out)
    back = spark.read.parquet(out).select(*tables.REVIEW_COLUMNS)
    src = tables.reviews(spark, odd)
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0
    assert not any("__staging" in name for name in os.listdir(tmp_path))


def test_enrichment_documents_rerun_identically(spark, sf001, tmp_path):
    out = str(tmp_path / "enrich")
    catalog.run_enrichment_tasks(spark, sf001, out)
    first = {t: read_doc(f"{out}/{t}") for t in catalog.TASK_FIELDS}
    catalog.run_enrichment_tasks(spark, sf001, out)
    second = {t: read_doc(f"{out}/{t}") for t in catalog.TASK_FIELDS}
    assert first == second
    for task, fields in catalog.TASK_FIELDS.items():
        assert list(first[task]) == fields
    assert spark.read.parquet(f"{out}/tables/task_1").count() == tables.products(spark, sf001).count()


def test_quality_report_document(spark, odd, tmp_path):
    out = str(tmp_path / "report")
    seconds = quality.run_quality_report(spark, odd, out)
    assert seconds > 0
    doc = read_doc(out)
    assert set(doc) == {"q1", "q2", "q3", "q4", "q5", "q6"}
    assert set(doc["q1"]) == {"reviews", "products"}
    assert set(doc["q3"]) == {"mean", "std", "50%", "min", "max"}
    long = {(r["question"], r["field"]): r["value"] for r in quality.quality_report(spark, odd).collect()}
    assert long[("q5", "flag")] == doc["q5"] and long[("q3", "50%")] == doc["q3"]["50%"]
    for cat, n in doc["q4"].items():
        assert long[("q4", cat)] == n


def test_dump_ingest_outputs(spark, odd, tmp_path):
    out = str(tmp_path / "ingest")
    export.run_product_dump_ingest(spark, os.path.join(odd, "product_dump.parquet"), out)
    counts = read_doc(f"{out}/counts")
    dump = tables.product_dump(spark, odd)
    assert counts["read"] == dump.count()
    assert counts["repeated"] == dump.count() - dump.distinct().count()
    typed = spark.read.parquet(f"{out}/typed")
    assert counts["written"] == typed.count() == export.product_dump_ingest(spark, odd).count()
    q = spark.read.parquet(f"{out}/quarantine")
    assert q.where(F.size("failing_columns") == 0).count() == 0
    assert q.agg(F.sum("copies")).first()[0] == counts["quarantined"]


def test_review_ingest_outputs(spark, odd, tmp_path):
    out = str(tmp_path / "reviews")
    reviews.run_review_ingest(spark, odd, out)
    clean = spark.read.parquet(f"{out}/clean")
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert clean.count() + quarantine.count() == tables.reviews(spark, odd).count()
    assert clean.count() == reviews.review_ingest(spark, odd).count()
    assert set(r[0] for r in quarantine.select("reason").distinct().collect()) <= {
        "missing_asin", "malformed_asin", "invalid_rating"}


def test_learned_tasks_save_documents(spark, sf001, tmp_path):
    out = str(tmp_path / "learned")
    saved = learned.run_learned_tasks(spark, sf001, out)
    assert {"task_5", "task_6", "task_7", "task_8"} <= set(saved)
    doc5 = read_doc(f"{out}/task_5")
    assert doc5["count_total"] == tables.products(spark, sf001).count()
    assert len(doc5["word_0_synonyms"]) == min(10, doc5["size_vocabulary"] - 1)
    doc8 = read_doc(f"{out}/task_8")
    assert doc8["best_depth"] in learned.DEPTHS
    assert os.path.isdir(f"{out}/models/category_encoding")
    # A second run publishes new models and keeps the previous ones aside.
    learned.run_learned_tasks(spark, sf001, out)
    models = os.listdir(f"{out}/models")
    assert "best_tree" in models and any(m.startswith("best_tree.__previous-") for m in models)


def test_quality_report_from_csv_exports(spark, odd, tmp_path):
    exports = {}
    for name in ("product_dump", "reviews"):
        exports[name] = str(tmp_path / f"{name}.csv")
        df = tables.read_table(spark, odd, name)
        # Column order in a file does not matter: columns are found by name.
        write_csv(df.select(*reversed(df.columns)), exports[name])
    dump, revs = quality.read_csv_exports(spark, exports["product_dump"], exports["reviews"], multi_line=True)
    from_csv = quality.quality_report_of(dump, revs)
    # In a CSV export an empty or token text cell is a missing value.
    reviews = tables.reviews(spark, odd)
    as_in_csv = reviews.select(*[F.when(~F.col(f.name).isin(*MISSING_TOKENS), F.col(f.name)).alias(f.name)
                                 if f.dataType.simpleString() == "string" else F.col(f.name)
                                 for f in reviews.schema.fields])
    from_tables = quality.quality_report_of(tables.product_dump(spark, odd), as_in_csv)
    assert normalise([tuple(r) for r in from_csv.collect()]) == normalise([tuple(r) for r in from_tables.collect()])
    out = str(tmp_path / "report")
    assert quality.run_quality_report_csv(spark, exports["product_dump"], exports["reviews"], out, True) > 0


def test_table_runners(spark, sf001, tmp_path):
    from shelfwise.plans import changes
    assert changes.read_history(spark, changes.run_catalog_history(spark, sf001, str(tmp_path / "h"))).count() > 0
    assert spark.read.parquet(learned.run_rating_predictions(spark, sf001, str(tmp_path / "p"))).count() > 0
    assert spark.read.parquet(learned.run_processed_catalog(spark, sf001, str(tmp_path / "c"))).count() == \
        tables.products(spark, sf001).count()


def test_review_dedup_table(spark, odd, tmp_path):
    out = reviews.run_review_dedup(spark, odd, str(tmp_path / "dedup"))
    table = spark.read.parquet(out)
    assert table.count() == reviews.review_dedup(spark, odd).count()
    assert table.groupBy("reviewerID", "asin").count().where("count > 1").count() == 0


def test_csv_exports_convert_and_ingest(spark, odd, tmp_path):
    src = tables.reviews(spark, odd)
    csv_path = str(tmp_path / "reviews_csv")
    write_csv(src, csv_path)
    out = reviews.run_reviews_to_parquet(spark, csv_path, str(tmp_path / "reviews"), fmt="csv")
    back = spark.read.parquet(out).select(*tables.REVIEW_COLUMNS)
    # In a CSV export an empty or token cell (including NaN) is a missing value.
    def as_in_csv(f):
        c = F.col(f.name)
        if f.dataType.simpleString() == "string":
            return F.when(~c.isin(*MISSING_TOKENS), c).alias(f.name)
        if f.dataType.simpleString() == "double":
            return F.when(~F.isnan(c), c).alias(f.name)
        return c
    expected = src.select(*[as_in_csv(f) for f in src.schema.fields])
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
    dump_csv = str(tmp_path / "dump_csv")
    write_csv(tables.product_dump(spark, odd), dump_csv)
    outs = export.run_product_dump_ingest(spark, dump_csv, str(tmp_path / "ingest"), fmt="csv")
    assert read_doc(outs["counts"])["read"] == tables.product_dump(spark, odd).count()


def test_catalogue_csv_round_trip_keeps_nested_columns(spark, odd, tmp_path):
    src = tables.products(spark, odd)
    path = str(tmp_path / "products_csv")
    write_csv(src, path)
    back = read_csv_typed(spark, path, tables.PRODUCTS, multi_line=True)

    # In a CSV export an empty or token text cell is a missing value.
    def as_in_csv(f):
        c = F.col(f.name)
        if f.dataType.simpleString() == "string":
            return F.when(~c.isin(*MISSING_TOKENS), c).alias(f.name)
        return c
    expected = src.select(*[as_in_csv(f) for f in src.schema.fields])
    assert normalise([tuple(r) for r in back.collect()]) == normalise([tuple(r) for r in expected.collect()])
    # Map entries keep their written order through the text form.
    order = F.map_keys("related")
    assert back.select("asin", order.alias("k")).exceptAll(src.select("asin", order.alias("k"))).count() == 0
