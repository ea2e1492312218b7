"""A corpus made ready for training: from raw documents to token ids.

Each stage takes the session, the documents the stage before it kept, and the
data folder with the other tables. All but the last return the columns of
documents. Of rows that repeat a ``doc_id`` and its text, one is kept. Rows
without a ``doc_id`` cannot be compared with other documents: they pass the
stages that do so as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.benchmark_overlap import benchmark_overlaps
from shelfwise.llm.byte_bpe import decode, encode
from shelfwise.llm.ngram_join import similar_documents
from shelfwise.llm.repeated_passages import without_repeats
from shelfwise.llm.storage import read, stored
from shelfwise.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier lets pass."""
    return without_toxic(docs, read(spark, data_dir, "labels", "doc_id", "toxic"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    first = similar_documents(docs).where("doc_id = component_id").select("doc_id")
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns)
    return kept.unionByName(docs.where("doc_id is null"))


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that occur earlier in the corpus."""
    others = [f for f in docs.schema.fields if f.name not in ("doc_id", "text", "n_chars")]
    typed = {f.name: f"{f.name} {f.dataType.simpleString()}" for f in others if f.dataType.simpleString() != "string"}
    # Columns pass through as strings.
    plain = docs.withColumns({c: F.to_json(F.struct(c)) for c in typed})
    kept = without_repeats(plain, keep_layout=True, others=[f.name for f in others])
    kept = kept.withColumns({c: F.from_json(c, schema)[c] for c, schema in typed.items()} | {"n_chars": F.char_length("text").cast("long")})
    return kept.select(docs.columns).unionByName(docs.where("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    benchmark = read(spark, data_dir, "benchmark", "item_id", "text")
    found = benchmark_overlaps(docs, benchmark)
    kept = docs.where("doc_id is not null").join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
    # Rows without an id are told apart by a number of their own, under a name that no column has.
    row = "_".join(["row", *docs.columns])
    unnamed = stored(docs.where("doc_id is null").withColumn(row, F.monotonically_increasing_id()), "unnamed")
    found = benchmark_overlaps(unnamed.select(F.col(row).alias("doc_id"), "text"), benchmark)
    return kept.unionByName(unnamed.join(found.select(F.col("doc_id").alias(row)).distinct(), row, "left_anti").select(docs.columns))


def to_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, with the number of bytes they decode to."""
    coded = decode(encode(docs))
    return coded.select("doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.octet_length("decoded").cast("long").alias("n_bytes"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeats),
    ("benchmark passages", drop_contaminated),
    ("token ids", to_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = read(spark, data_dir, "documents", "doc_id", "text", "lang", "source", "n_chars")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
