"""Small helpers for operators that work on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Bytes of output gathered before they are handed on, so that long texts do
# not pile up in a worker.
BYTES_AT_ONCE = 8 << 20

# Rows that Spark hands to a worker at once. Its default of 10,000 is meant for
# numbers; as many texts take hundreds of megabytes on both sides.
TEXTS_AT_ONCE = 1000

TYPES = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string(),
         "binary": pa.binary(), "array<int>": pa.list_(pa.int32()), "array<long>": pa.list_(pa.int64()),
         "array<double>": pa.list_(pa.float64())}


def arrow_schema(schema: str) -> pa.Schema:
    """The Arrow schema of a column list such as ``"id long, text string"``."""
    return pa.schema([(name, TYPES[kind]) for name, kind in (column.split() for column in schema.split(", "))])


def with_small_batches(df: DataFrame) -> DataFrame:
    """Lower the session's rows per Arrow batch to TEXTS_AT_ONCE, if it is higher."""
    conf, key = df.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(key)) <= TEXTS_AT_ONCE:
        conf.set(key, str(TEXTS_AT_ONCE))
    return df


def map_rows(df: DataFrame, rows: Callable[[Iterator[list[tuple]]], Iterator[tuple]], schema: str,
             at_once: int = 256) -> DataFrame:
    """Apply a generator to each partition's rows.

    ``rows`` gets an iterator of lists of at most ``at_once`` row tuples and
    yields output tuples that fit ``schema``. Batches travel as Arrow data.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from packed(rows(chunks(batches, at_once)), schema)

    return with_small_batches(df).mapInArrow(run, schema)


def chunks(batches: Iterable[pa.RecordBatch], at_once: int = 256) -> Iterator[list[tuple]]:
    """Lists of at most ``at_once`` row tuples."""
    for batch in batches:
        for at in range(0, batch.num_rows, at_once):
            part = batch.slice(at, at_once)
            yield list(zip(*(c.to_pylist() for c in part.columns)))


def packed(rows: Iterable[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    """Gather row tuples into record batches of bounded size."""
    fields = arrow_schema(schema)
    held: list[tuple] = []
    size = 0
    for row in rows:
        held.append(row)
        size += 64 + sum(len(x) for x in row if isinstance(x, (bytes, str)))
        if size >= BYTES_AT_ONCE:
            yield _batch(held, fields)
            held, size = [], 0
    if held:
        yield _batch(held, fields)


def _batch(rows: list[tuple], fields: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(zip(*rows), fields)], schema=fields)


def filter_rows(df: DataFrame, keep: Callable[[list[tuple]], list[bool]], *columns: str) -> DataFrame:
    """Keep the rows for which ``keep`` is true, judged by the named columns.

    ``keep`` gets short lists of tuples of these columns; all columns of the
    table are returned as they are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passes = [ok for part in chunks([batch.select(list(columns))]) for ok in keep(part)]
            yield batch.filter(pa.array(passes, type=pa.bool_()))

    return with_small_batches(df).mapInArrow(run, df.schema)


def map_arrays(df: DataFrame, arrays: Callable[[Iterator[list[tuple]]], Iterator[tuple]], schema: str,
               rows_at_once: int = 200_000) -> DataFrame:
    """Like ``map_rows`` for many small rows: the generator yields tuples of
    equally long NumPy arrays, one for each column."""
    fields = arrow_schema(schema)

    def batch(held: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), type=f.type) for c, f in zip(zip(*held), fields)], schema=fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for columns in arrays(chunks(batches)):
            held.append(columns)
            size += len(columns[0])
            if size >= rows_at_once:
                yield batch(held)
                held, size = [], 0
        if held:
            yield batch(held)

    return with_small_batches(df).mapInArrow(run, schema)
