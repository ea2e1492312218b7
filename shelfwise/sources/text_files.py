"""CSV exports: read as declared text, then typed column by column.

CSV readers usually take a single null marker and guess types. Here every
column is read as text with an explicit schema (so ids such as ``0012`` keep
their zeros), any of the missing-value tokens becomes NULL, and each column
is converted to its declared type with ``try_cast`` (nested columns from
their JSON or Python-literal text). ``multiLine`` is only for files with
line breaks inside quoted cells, since it stops a file from being split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.literals import MISSING_TOKENS

_NESTED_JSON = {"allowSingleQuotes": "true", "allowBackslashEscapingAnyCharacter": "true"}


def read_csv_text(spark: SparkSession, path: str, columns: list[str] | T.StructType,
                  multi_line: bool = False) -> DataFrame:
    """Read the named columns of a CSV file with a header, all as text.

    Columns are found by their header names (their order in the file does
    not matter) and nothing is inferred; Spark parses only the columns
    selected.
    """
    names = columns.fieldNames() if isinstance(columns, T.StructType) else list(columns)
    raw = (spark.read.option("header", "true").option("inferSchema", "false").option("escape", '"')
           .option("multiLine", str(multi_line).lower()).option("mode", "PERMISSIVE").csv(path))
    missing = [n for n in names if n not in raw.columns]
    if missing:
        raise ValueError(f"{path} has no column(s) {missing}")
    return raw.select(*names)


def typed(df: DataFrame, schema: T.StructType, missing_tokens=MISSING_TOKENS) -> DataFrame:
    """Convert text columns to ``schema``'s types; missing tokens become NULL."""
    out = []
    for field in schema.fields:
        c = F.col(field.name)
        present = F.when(~c.isin(*missing_tokens), c)
        if isinstance(field.dataType, T.StringType):
            out.append(present.alias(field.name))
        elif isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            out.append(F.from_json(present, field.dataType, _NESTED_JSON).alias(field.name))
        else:
            out.append(F.trim(present).try_cast(field.dataType).alias(field.name))
    return df.select(*out)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False,
                   missing_tokens=MISSING_TOKENS) -> DataFrame:
    """A CSV export read into ``schema``; only the columns used are parsed."""
    return typed(read_csv_text(spark, path, schema, multi_line), schema, missing_tokens)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV with a header; nested columns as JSON text."""
    cols = [F.to_json(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)) else F.col(f.name)
            for f in df.schema.fields]
    (df.select(*cols).write.option("header", "true").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .mode("errorifexists").csv(path))
