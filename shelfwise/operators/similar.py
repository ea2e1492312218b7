"""Nearest neighbours of every row by the cosine of its vector."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import checkpoint_root

# Similarities computed at a time in a task; bounds its work arrays.
CELLS_AT_ONCE = 1 << 22


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Equally long lists of numbers as rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _in_near_cells(points: DataFrame, centres: np.ndarray, cells: int, asks: bool = True, home: bool = True) -> DataFrame:
    """Each point in the cells of its nearest ``cells`` centres.

    It ``asks`` for its neighbours there or not, and others may find it in the
    nearest one, its ``home``, or not.
    """
    centres_sent = points.sparkSession.sparkContext.broadcast(centres)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres = centres_sent.value
        size = max(1, CELLS_AT_ONCE // len(centres))
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                scores = _matrix(part["unit"]) @ centres.T
                near = np.argpartition(-scores, cells - 1, axis=1)[:, :cells] if cells < len(centres) \
                    else np.tile(np.arange(len(centres)), (len(scores), 1))
                near = np.take_along_axis(near, np.argsort(-np.take_along_axis(scores, near, 1), axis=1, kind="stable"), 1)
                rows = pa.array(np.repeat(np.arange(part.num_rows), cells))
                yield pa.RecordBatch.from_arrays(
                    [part["id"].take(rows), part["unit"].take(rows), pa.array(near.ravel().astype(np.int32)),
                     pa.array(np.full(len(rows), asks)), pa.array(np.tile(np.arange(cells) == 0, part.num_rows) & home)],
                    ["id", "unit", "cell", "asks", "home"])

    kind = points.schema["id"].dataType.simpleString()
    return points.select("id", "unit").mapInArrow(place, f"id {kind}, unit array<double>, cell int, asks boolean, home boolean")


def _best_in_cell(placed: DataFrame, k: int) -> DataFrame:
    """For each point that asks in a cell, the ``k`` most similar points that are at home there."""
    def best(table: pa.Table) -> pa.Table:
        units, ids = _matrix(table["unit"]), table["id"].combine_chunks()
        home, asking = (np.flatnonzero(table[c].to_numpy()) for c in ("home", "asks"))
        found = []
        size = max(1, CELLS_AT_ONCE // max(len(home), 1))
        for at in range(0, len(asking) if len(home) else 0, size):
            own = asking[at:at + size]
            scores = units[own] @ units[home].T
            scores[own[:, None] == home[None, :]] = -np.inf
            top = np.argpartition(-scores, k - 1, axis=1)[:, :k] if k < len(home) else np.tile(np.arange(len(home)), (len(scores), 1))
            values = np.take_along_axis(scores, top, 1)
            row, column = np.nonzero(np.isfinite(values))
            found.append((own[row], home[top[row, column]], values[row, column]))
        one, other, values = map(np.concatenate, zip(*found)) if found else (np.empty(0, int), np.empty(0, int), np.empty(0))
        return pa.table({"id": ids.take(pa.array(one)), "other": ids.take(pa.array(other)), "similarity": values})

    kind = placed.schema["id"].dataType.simpleString()
    return placed.groupBy("cell").applyInArrow(best, f"id {kind}, other {kind}, similarity double")


def nearest_rows(vectors: DataFrame, key: str, vector: str, k: int = 10, cell_size: int = 2000, cells: int = 16) -> DataFrame:
    """Add ``neighbours``: the ``k`` other rows with the highest cosine, best first.

    ``key`` is unique. Rows with equal vectors are searched as one and then
    fill up each other's lists, so that many equal rows cost no more than one.
    The different vectors are divided among cells, each around a vector chosen
    by a hash, with about ``cell_size`` vectors; a vector is compared with those
    of its nearest ``cells`` cells. With no more cells than that the result is
    exact. Beyond, some neighbours are missed at the far sides of cells: about
    3 % among 100,000 title vectors, with less similar ones in their place.
    The centres are broadcast: one vector in ``cell_size``.

    ``neighbours`` holds structs of the key and ``similarity``, fewer than ``k``
    only if there are fewer other rows. Rows whose vector is null or all zeros have none.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    length = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x))
    same = Window.partitionBy("v").orderBy("key")
    # The first k + 1 rows of each vector; they are all that any list can show.
    members = (vectors.select(F.col(key).alias("key"), F.col(vector).alias("v"), length.alias("length")).where("length > 0")
               .withColumns({"nth": F.row_number().over(same), "id": F.first("key").over(same)})
               .where(F.col("nth") <= k + 1).checkpoint(eager=True))
    points = members.where("nth = 1").select("id", F.transform("v", lambda x: x / F.col("length")).alias("unit"))
    n = points.count()
    if n == 0:
        kind = vectors.schema[key].dataType.simpleString()
        none = F.lit(None).cast(f"array<struct<{key}:{kind},similarity:double>>")
        return vectors.withColumn("neighbours", F.coalesce(none, F.array()))
    centres = np.array([r.unit for r in points.orderBy(F.xxhash64("unit"), "id").limit(-(-n // cell_size)).collect()])

    def search(wanted: DataFrame, cells: int) -> DataFrame:
        """The best ``k`` points for each of the wanted ones."""
        if wanted is points:
            found = _best_in_cell(_in_near_cells(points, centres, min(cells, len(centres))), k)
        else:
            placed = _in_near_cells(wanted, centres, min(cells, len(centres)), home=False)
            placed = placed.unionByName(_in_near_cells(points, centres, 1, asks=False))
            found = _best_in_cell(placed, k + 1).where("id <> other")  # they also meet themselves
        best = F.slice(F.sort_array(F.collect_list(F.struct("similarity", "other")), asc=False), 1, k)
        return found.groupBy("id").agg(best.alias("found"))

    found = search(points, cells).checkpoint(eager=True)
    if cells < len(centres):
        # A vector in sparse surroundings may have met too few others.
        full = found.where(F.size("found") >= min(k, n - 1)).select("id")
        lacking = points.join(full, "id", "left_anti").checkpoint(eager=True)
        if not lacking.isEmpty():
            found = found.join(lacking, "id", "left_anti").unionByName(search(lacking, len(centres)))
    # From vectors back to rows: first those of the same vector, then those of its neighbours.
    near = found.select("id", F.explode("found").alias("f")).select("id", F.col("f.other").alias("of"), "f.similarity")
    near = near.unionByName(points.select("id", F.col("id").alias("of"), F.lit(1.0).alias("similarity")))
    entry = F.struct((-F.col("similarity")).alias("order"), F.col("key").alias(key), "similarity")
    lists = (near.join(members.select(F.col("id").alias("of"), "key"), "of").groupBy("id")
             .agg(F.slice(F.sort_array(F.collect_list(entry)), 1, k + 1).alias("near")))
    lists = members.where("nth = 1").select("id", "v").join(lists, "id").select("v", "near")
    others = F.slice(F.filter("near", lambda x: x[key] != F.col(key)), 1, k)
    chosen = F.transform(others, lambda x: F.struct(x[key].alias(key), x["similarity"].alias("similarity")))
    return (vectors.join(lists, vectors[vector] == lists["v"], "left")
            .select(*[vectors[c] for c in vectors.columns], F.coalesce(chosen, F.array()).alias("neighbours")))
