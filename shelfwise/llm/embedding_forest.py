"""Near-duplicate vectors, found by comparing the vectors of common places.

Vectors are dealt out to places first. Dense groups get a place of their own, which
also takes in all vectors that a member could be near to, so none of their links
is lost. The other vectors go through a forest of random projection trees: a
tree halves them again and again by their place along a random direction, and
those near the cut go to both sides. Near vectors then share a leaf in almost
every tree. Where most vectors would be near the cut, none is made.

Large places are compared block by block. Neighbours are counted where they are
found, so that a dense group does not make a row for each of its pairs.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.arrow import map_rows, packed
from shelfwise.llm.components import components
from shelfwise.llm.storage import read, stored

TREES = 6
LEAF = 2000  # vectors that are not split any further
# Vectors go to both sides of a cut if they are nearer to it than this part of
# the largest distance between near vectors. A cut is made only if neither side
# gets more than MOST of the vectors; otherwise they stay together.
MARGIN = 0.6
MOST = 0.62
SAMPLE = 50_000  # vectors that dense groups and cuts are found with
LEAST_SAMPLED = 32  # of them in a dense group or a leaf
BLOCK = 8192  # vectors of each side that a task compares; fewer if they are long
BLOCK_NUMBERS = 4_000_000


def unit(vector: list[float] | None) -> np.ndarray | None:
    """The vector at length one; None if it is null, zero or not all finite."""
    if vector is None or None in vector:
        return None
    v = np.asarray(vector, dtype=np.float64)
    top = np.abs(v).max(initial=0.0)
    if not np.isfinite(top) or top == 0:
        return None
    v = v / top  # so that squares neither overflow nor vanish
    return v / np.sqrt(v @ v)


def leaves(node: tuple | int, vectors: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The leaves below a node that the given rows reach, each with its rows."""
    if isinstance(node, int):
        yield node, rows
    elif len(rows):
        direction, low, high, below, above = node
        at = vectors[rows] @ direction
        yield from leaves(below, vectors, rows[at <= high])
        yield from leaves(above, vectors, rows[at >= low])


class Places:
    """Where vectors of one length meet: dense groups first, then the leaves of all trees."""

    def __init__(self, sample: np.ndarray, total: int, dims: int, threshold: float):
        self.threshold = threshold
        block = max(1, min(BLOCK, BLOCK_NUMBERS // dims))
        self.scale = total / len(sample)
        self.centres = self._dense(sample)
        self.count = len(self.centres)
        free = sample[~(sample @ self.centres.T >= threshold).any(axis=1)]
        self.trees = [self._grow(free, np.random.default_rng(tree)) for tree in range(TREES)]
        sizes = np.bincount(self.of(sample)[1], minlength=self.count) * self.scale
        self.blocks = np.maximum(np.ceil(sizes / block), 1).astype(int).tolist()

    def _leaf(self) -> int:
        self.count += 1
        return self.count - 1

    def _cut(self, vectors: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, float, float] | None:
        """A random direction, and the bounds above and below which vectors go to one side only."""
        if len(vectors) * self.scale <= LEAF or len(vectors) < 2 * LEAST_SAMPLED:
            return None
        direction = rng.standard_normal(vectors.shape[1])
        direction *= np.sqrt(len(direction) / (direction @ direction))
        at = vectors @ direction
        margin = MARGIN * np.sqrt(2 - 2 * self.threshold)
        low, high = np.median(at) - margin, np.median(at) + margin
        return (direction, low, high) if max((at <= high).mean(), (at >= low).mean()) <= MOST else None

    def _grow(self, vectors: np.ndarray, rng: np.random.Generator) -> tuple | int:
        cut = self._cut(vectors, rng)
        if cut is None:
            return self._leaf()
        at = vectors @ cut[0]
        return *cut, self._grow(vectors[at <= cut[2]], rng), self._grow(vectors[at >= cut[1]], rng)

    def _dense(self, sample: np.ndarray) -> np.ndarray:
        """Centres that many vectors of the sample are near to."""
        centres, free = [], np.ones(len(sample), dtype=bool)
        order = np.argsort(sample @ np.random.default_rng(TREES).standard_normal(sample.shape[1]))
        for at in range(0, len(order), LEAF):
            rows = order[at:at + LEAF]
            near = sample[rows] @ sample[rows].T >= self.threshold
            while True:
                members = near & free[rows] & free[rows][:, None]
                best = members.sum(axis=1).argmax()
                if members[best].sum() < LEAST_SAMPLED:
                    break
                middle = unit(sample[rows[members[best]]].sum(axis=0))
                covers = [(sample @ c >= self.threshold, c) for c in (sample[rows[best]], middle) if c is not None]
                covered, centre = max(covers, key=lambda c: (free & c[0]).sum())
                centres.append(centre)
                free &= ~covered
                free[rows[best]] = False
        return np.array(centres).reshape(-1, sample.shape[1])

    def of(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows and the places they go to, and whether they are at home there.

        A vector's home is the first centre it is near to. What is near to it
        lies within twice the angle of that centre, and visits it unless its own
        home comes earlier. Vectors without a home go to the leaves.
        """
        n = len(self.centres)
        cosines, number = vectors @ self.centres.T, np.arange(n)
        near = np.hstack([cosines >= self.threshold, np.ones((len(vectors), 1), dtype=bool)])
        home = near.argmax(axis=1)
        twice = 2 * self.threshold * abs(self.threshold) - 1 - 1e-9
        rows, places = np.nonzero((cosines >= twice) & (number < home[:, None]) | (number == home[:, None]))
        free = np.flatnonzero(home == n)
        found = [(at, np.full(len(at), leaf)) for tree in self.trees for leaf, at in leaves(tree, vectors, free)]
        rows = np.concatenate([rows, *(at for at, _ in found)])
        places = np.concatenate([places, *(leaf for _, leaf in found)])
        return rows, places, (places >= n) | (places == home[rows])


def met_before(left: list[bytes], right: list[bytes]) -> np.ndarray:
    """For pairs of vectors, given the leaves each was in before, whether they shared one."""
    width = max(map(len, left + right), default=0)
    a = np.frombuffer(b"".join(x.ljust(width, b"\xff") for x in left), dtype="<i4").reshape(len(left), -1)
    b = np.frombuffer(b"".join(x.ljust(width, b"\xfe") for x in right), dtype="<i4").reshape(len(right), -1)
    return (a[:, :, None] == b[:, None, :]).any(axis=(1, 2))


def neighbours(vectors: np.ndarray, copies: np.ndarray, home: np.ndarray, earlier: list[bytes], first: np.ndarray,
               second: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Compare the first rows with the second ones, which are the same or all different.

    Returns for every row how many vectors are near it, and a row that all rows
    linked with it have in common. Pairs of visitors, and pairs that shared an
    earlier leaf, are counted elsewhere.
    """
    same = first is second
    counts, label = np.zeros(len(vectors)), np.arange(len(vectors))
    for at in range(0, len(first), 500):
        rows = first[at:at + 500]
        near = vectors[rows] @ vectors[second].T >= threshold
        near &= home[rows][:, None] | home[second]
        if same:
            near[np.arange(len(rows)), np.arange(at, at + len(rows))] = False
        if any(earlier):
            i, j = np.nonzero(near)
            for k in range(0, len(i), 50_000):
                a, b = i[k:k + 50_000], j[k:k + 50_000]
                met = met_before([earlier[x] for x in rows[a]], [earlier[x] for x in second[b]])
                near[a[met], b[met]] = False
        counts[rows] += near @ copies[second]
        if not same:
            counts[second] += copies[rows] @ near
        for i in np.flatnonzero(near.any(axis=1)):
            linked = label[second[near[i]]]
            if (linked != label[rows[i]]).any():
                label[np.isin(label, linked)] = label[rows[i]]
    return counts.astype(np.int64), label


def near_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Link vectors (``vec_id, embedding``) that point in nearly the same direction.

    Returns one row per vector: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id that links reach) and ``kept``
    (true for that smallest one). Vectors that are null, zero or hold null or
    non-finite numbers link with nothing. Equal vectors count once in the
    search, and vectors of each length have a search of their own. Rows without
    a ``vec_id`` are left out.
    """
    def describe(parts):
        for part in parts:
            for vec_id, embedding in part:
                v = unit(embedding)
                yield (vec_id, None, 0, None) if v is None else (vec_id, hashlib.blake2b(v.tobytes(), digest_size=16).digest(), len(v), v.tobytes())

    rows = stored(map_rows(vectors.select("vec_id", "embedding").where("vec_id is not null"), describe,
                           "vec_id long, digest binary, dims int, vector binary"), "vectors")
    classes = rows.where("digest is not null").groupBy("digest").agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies"))
    distinct = (rows.select("vec_id", "dims", "vector").join(classes.select(F.col("class_id").alias("vec_id"), "copies"), "vec_id")
                .dropDuplicates(["vec_id"]))
    places = {}
    for dims, total in distinct.groupBy("dims").agg(F.count("*").alias("n")).collect():
        some = distinct.where(F.col("dims") == dims).orderBy(F.xxhash64("vec_id")).limit(SAMPLE)
        sample = np.array([np.frombuffer(r["vector"]) for r in some.select("vector").collect()])
        places[dims] = Places(sample, total, dims, threshold)

    def route(parts):
        for part in parts:
            for dims in {row[1] for row in part} & places.keys():
                here = [row for row in part if row[1] == dims]
                to, leaf = places[dims], len(places[dims].centres)
                earlier = [b""] * len(here)
                for i, place, home in zip(*(x.tolist() for x in to.of(np.array([np.frombuffer(row[2]) for row in here])))):
                    vec_id, _, data, copies = here[i]
                    count = to.blocks[place]
                    own = zlib.crc32(data) % count
                    for other in range(count):
                        yield dims, place, min(own, other), max(own, other), own, vec_id, copies, home, earlier[i], data
                    if place >= leaf:
                        earlier[i] += place.to_bytes(4, "little")

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        dims, _, low, high = (k.as_py() for k in key)
        ids, copies, home, own = (table.column(c).to_numpy() for c in ("vec_id", "copies", "home", "own"))
        held = np.frombuffer(b"".join(table.column("vector").to_pylist())).reshape(len(ids), dims)
        first = np.flatnonzero(own == low)
        counts, label = neighbours(held, copies.astype(float), home, table.column("earlier").to_pylist(), first,
                                   first if low == high else np.flatnonzero(own == high), threshold)
        linked = counts > 0
        found = zip(ids[linked].tolist(), ids[label[linked]].tolist(), counts[linked].tolist())
        return pa.Table.from_batches(packed(found, "a long, b long, n long"),
                                     schema=pa.schema([("a", pa.int64()), ("b", pa.int64()), ("n", pa.int64())]))

    links = stored(map_rows(distinct.select("vec_id", "dims", "vector", "copies"), route,
                            "dims int, place int, low int, high int, own int, vec_id long, copies long, home boolean, earlier binary, vector binary",
                            at_once=1000)
                   .groupBy("dims", "place", "low", "high").applyInArrow(compare, "a long, b long, n long"), "near")
    degrees = links.groupBy(F.col("a").alias("class_id")).agg(F.sum("n").alias("near"))
    reached = components(links.select("a", "b")).withColumnRenamed("id", "class_id")
    classes = (classes.join(degrees, "class_id", "left").join(reached, "class_id", "left")
               .select("digest", (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("n_links"),
                       F.coalesce("component_id", "class_id").alias("component_id")))
    return (rows.select("vec_id", "digest").join(classes, "digest", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def near_embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95."""
    return near_vectors(read(spark, data_dir, "embeddings", "vec_id", "embedding"))
