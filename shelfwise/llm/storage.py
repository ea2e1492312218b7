"""Intermediate tables in the shared folder of ``spark.checkpoint.dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import table_path, work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder that all executors share and read it
    back. It cuts the lineage, and losing an executor loses none of it."""
    path = work_dir(df.sparkSession, "llm", name, fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of one table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name)).select(*columns)
