"""Jobs over the text export of the catalogue: typing, parse failures, ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import literals as L
from shelfwise.functions.columns import extract_ids
from shelfwise.session import checkpoint_root
from shelfwise.sources import tables
from shelfwise.sources.sinks import write_json_document, write_table
from shelfwise.sources.text_files import read_csv_text

NESTED = ("categories", "salesRank", "related")
CHECKED = ("price",) + NESTED


def parse_export(dump: DataFrame) -> DataFrame:
    """The export with typed columns and one failure flag per checked column.

    Each cell is parsed once; a cell fails when it is present (not a
    missing-value token) but unreadable as its intended type.
    """
    parsed = dump.select(
        "*",
        L.present("title").alias("_title"),
        L.parse_price("price").alias("_price"),
        *[L.parse_literal(c, c).alias(f"_{c}") for c in NESTED],
        *[(~L.is_missing_token(c)).alias(f"_has_{c}") for c in CHECKED],
    )
    return parsed.select(
        "*", *[(F.col(f"_has_{c}") & F.col(f"_{c}").isNull()).alias(f"_fail_{c}") for c in CHECKED])


def typed_rows(parsed: DataFrame) -> DataFrame:
    """The typed columns of a parsed export."""
    return parsed.select("asin", F.col("_title").alias("title"), F.col("_price").alias("price"),
                         *[F.col(f"_{c}").alias(c) for c in NESTED])


def any_failure():
    """True when any checked cell of a parsed export row fails."""
    out = None
    for c in CHECKED:
        out = F.col(f"_fail_{c}") if out is None else out | F.col(f"_fail_{c}")
    return out


def product_dump_ingest_of(dump: DataFrame) -> DataFrame:
    """Distinct export rows with every present cell readable, typed."""
    parsed = parse_export(dump.distinct())
    return typed_rows(parsed.where(~any_failure()))


def product_dump_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct export rows whose present cells all parse, typed."""
    return product_dump_ingest_of(tables.product_dump(spark, data_dir))


def run_product_dump_ingest(spark: SparkSession, source_path: str, out_dir: str,
                            fmt: str = "parquet", options: dict[str, str] | None = None) -> dict[str, str]:
    """Type the export: typed table, quarantine of failing rows, and counts.

    The export is read with the declared all-text schema. Rows whose present
    cells all parse go to ``typed`` (exact repeats collapse); failing rows go
    unchanged to ``quarantine`` with the names of their failing columns; the
    ``counts`` document reports rows read, written, quarantined and repeated.
    """
    if fmt == "csv":
        multi_line = (options or {}).get("multiLine", "false").lower() == "true"
        dump = read_csv_text(spark, source_path, tables.PRODUCT_DUMP, multi_line=multi_line)
    else:
        reader = spark.read.schema(tables.PRODUCT_DUMP).format(fmt)
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        dump = reader.load(source_path)
    grouped = dump.groupBy(*dump.columns).agg(F.count(F.lit(1)).alias("_copies"))
    parsed = parse_export(grouped)
    failing = F.filter(F.array(*[F.when(F.col(f"_fail_{c}"), F.lit(c)) for c in CHECKED]),
                       lambda x: x.isNotNull())
    checkpoint_root(spark)
    p = parsed.withColumn("_failing", failing).checkpoint(eager=True)
    ok = F.size("_failing") == 0
    typed = write_table(typed_rows(p.where(ok)), f"{out_dir}/typed")
    quarantine = write_table(
        p.where(~ok).select(*tables.PRODUCT_DUMP.fieldNames(), F.col("_failing").alias("failing_columns"),
                            F.col("_copies").alias("copies")),
        f"{out_dir}/quarantine")
    counts = p.agg(
        F.sum("_copies").cast("long").alias("read"),
        F.count_if(ok).alias("written"),
        F.sum(F.when(~ok, F.col("_copies"))).cast("long").alias("quarantined"),
        F.sum(F.col("_copies") - 1).cast("long").alias("repeated"),
    )
    report = write_json_document(counts, f"{out_dir}/counts")
    return {"typed": typed, "quarantine": quarantine, "counts": report}


def dump_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present and failing cells per checked column of the export."""
    parsed = parse_export(tables.product_dump(spark, data_dir))
    one = parsed.agg(*[F.struct(F.count_if(F.col(f"_has_{c}")).alias("n_present"),
                                F.count_if(F.col(f"_fail_{c}")).alias("n_failed")).alias(c) for c in CHECKED])
    return one.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"{c}.n_present").alias("n_present"),
                 F.col(f"{c}.n_failed").alias("n_failed")) for c in CHECKED])).alias("r")).select("r.*")


def related_ids_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every id mentioned in the related text of each distinct export row."""
    dump = tables.product_dump(spark, data_dir).distinct()
    return (dump.where(F.col("related").isNotNull())
            .select("asin", F.posexplode(extract_ids("related")).alias("position", "id")))
