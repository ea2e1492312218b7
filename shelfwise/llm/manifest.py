"""A Merkle manifest of a dataset: one digest for all rows, with a proof for each.

Every row is a leaf, and within its group (such as a source) leaves ascend by
key. Every 16 consecutive nodes become the digest of their digests joined, until
one is left; the groups' last nodes, in order of the group, become the root in
the same way. Whoever knows the root can check any row with the digests beside
its path, its witness, and needs no other row.

Trees grow by appending. A new node starts with an empty witness and stands in
an open subtree; when the last sibling arrives, the subtree closes, the
witnesses in it grow by one step, and its digest is appended one level up. Tasks
do so for aligned blocks of leaves; the digests of whole blocks are then
appended to a tree of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from hashlib import sha256

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.arrow import map_rows
from shelfwise.llm.storage import stored

ARITY = 16
# Levels that a task builds at once; a block has ARITY ** BLOCK_LEVELS nodes.
BLOCK_LEVELS = 2


def digest(text: str) -> str:
    """Lowercase hex SHA-256 of the UTF-8 bytes."""
    return sha256(text.encode()).hexdigest()


@dataclass(slots=True)
class Node:
    """A node of a growing tree, with the step of its witness once its subtree is closed."""
    value: str
    before: str = ""  # digests of the siblings on its left, joined
    after: str = ""
    parent: Node | None = None

    def witness(self) -> list[str]:
        """The siblings on the left and right of the path upwards, level by level, as far as closed."""
        steps, node = [], self
        while node.parent is not None:
            steps += [node.before, node.after]
            node = node.parent
        return steps


@dataclass
class GrowingTree:
    """Open subtrees on each level; the nodes below share the witness steps above them."""
    levels: int
    open: list[list[Node]] = field(init=False)

    def __post_init__(self) -> None:
        self.open = [[] for _ in range(self.levels + 1)]

    def append(self, node: Node, level: int = 0) -> Node:
        self.open[level].append(node)
        if level < self.levels and len(self.open[level]) == ARITY:
            self._close(level)
        return node

    def _close(self, level: int) -> None:
        siblings, self.open[level] = self.open[level], []
        values = [s.value for s in siblings]
        parent = Node(digest("".join(values)))
        for k, s in enumerate(siblings):
            s.before, s.after, s.parent = "".join(values[:k]), "".join(values[k + 1:]), parent
        self.append(parent, level + 1)

    def finish(self) -> Node:
        """Close what is still open; returns the top node."""
        for level in range(self.levels):
            if self.open[level]:
                self._close(level)
        return self.open[self.levels][0]


def folded(value: str, witness: list[str]) -> str:
    """The root that follows from a leaf and its witness."""
    for before, after in zip(witness[::2], witness[1::2]):
        value = digest(before + value + after)
    return value


def leaf_digest(columns: Iterable[str]) -> Column:
    """Digest of a row: each value as ``-`` if null, else its UTF-8 byte count, a colon and the value."""
    values = (F.col(c).cast("string") for c in columns)
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values)).cast("binary"), 256)


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Add ``number``, from 0, in each ``grp`` by the given order, and ``size``, the rows of the group.

    Rows are sorted over all partitions, so that a large group is spread. Only
    counts for each group and partition are added up.
    """
    placed = stored(nodes.repartitionByRange("grp", *order).sortWithinPartitions("grp", *order)
                    .withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33)), "nodes")
    counts = placed.groupBy("grp", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    group = Window.partitionBy("grp")
    so_far = group.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select(F.col("grp").alias("grp_"), F.col("part").alias("part_"), F.sum("n").over(group).alias("size"),
                            (F.sum("n").over(so_far) - F.col("n") - F.col("first")).alias("offset"))
    joined = placed.join(offsets, F.col("grp").eqNullSafe(F.col("grp_")) & (F.col("part") == F.col("part_")))
    return joined.select(*nodes.columns, (F.col("at") + F.col("offset")).alias("number"), "size")


def _levels(size: int) -> int:
    """How often ``size`` nodes must be joined until one is left."""
    levels = 0
    while size > 1:
        size, levels = -(-size // ARITY), levels + 1
    return levels


def _grown(nodes: DataFrame, outer: DataFrame | None, each: Callable[..., Iterator[tuple]], schema: str, *more: str) -> DataFrame:
    """Grow a tree over each aligned block of up to ``ARITY ** BLOCK_LEVELS`` nodes.

    ``nodes`` has ``grp, number, size, value``. Of each node, ``each`` gets its
    group, number, the nodes of the group, the block's top node, the block's row
    ``(subroot, witness)`` of ``outer``, if any, the node itself and its values of
    ``more``. A row without a number is in no tree; for it, the top node and the
    node are None.
    """
    width = ARITY ** BLOCK_LEVELS
    columns = ["grp", "block", "number", "size", "value", "subroot", "witness", *more]
    alone = F.expr("-1 - pmod(xxhash64(value), 1000000)")
    rows_ = nodes.withColumn("block", F.coalesce(F.expr(f"number div {width}"), alone))
    if outer is not None:
        rows_ = rows_.unionByName(outer.select("grp", F.col("number").alias("block"), F.lit(-1).cast("long").alias("number"),
                                               "subroot", "witness"), allowMissingColumns=True)
    else:
        rows_ = rows_.withColumns({"subroot": F.lit(None).cast("string"), "witness": F.lit(None).cast("string")})

    def rows(parts: Iterable[list[tuple]]) -> Iterator[tuple]:
        key, tree, above, held = None, None, (None, None), []

        def done() -> Iterator[tuple]:
            if held:
                top = tree.finish()
                for number, size, node, rest in held:
                    yield from each(key[0], number, size, top, above, node, *rest)

        for part in parts:
            for grp, block, number, size, value, subroot, witness, *rest in part:
                if number is None:
                    yield from each(grp, None, None, None, (None, None), None, *rest)
                    continue
                if (grp, block) != key:
                    yield from done()
                    key, tree, above, held = (grp, block), None, (None, None), []
                if number < 0:
                    above = subroot, witness
                    continue
                tree = tree or GrowingTree(min(BLOCK_LEVELS, _levels(size)))
                held.append((number, size, tree.append(Node(value)), rest))
        yield from done()

    return map_rows(rows_.repartition("grp", "block").sortWithinPartitions("grp", "block", "number").select(*columns), rows, schema)


def _tops(nodes: DataFrame) -> DataFrame:
    """The top nodes of all blocks, as numbered nodes of the next tree."""
    width = ARITY ** BLOCK_LEVELS

    def each(grp, number, size, top, above, node):
        if number % width == 0:
            yield grp, number // width, -(-size // width), top.value

    return stored(_grown(nodes, None, each, "grp string, number long, size long, value string"), "tops")


def _joined(node: Node, above: tuple) -> str:
    """The witness of a node up to the root: pairs of left and right siblings, with commas between them."""
    return ",".join([*node.witness(), *([above[1]] if above[1] else [])])


def _upwards(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, the tops of their blocks, the tops of those, ... until each group has one node."""
    tiers = [nodes]
    while tiers[-1].where("size > 1").limit(1).count():
        tiers.append(_tops(tiers[-1]))
    return tiers


def _downwards(tiers: list[DataFrame], outer: DataFrame) -> DataFrame:
    """``grp, number, subroot, witness`` of each node of the first tier, from those of the last."""
    def each(grp, number, size, top, above, node):
        yield grp, number, above[0], _joined(node, above)

    for tier in reversed(tiers):
        outer = stored(_grown(tier, outer, each, "grp string, number long, subroot string, witness string"), "witnesses")
    return outer


@dataclass(frozen=True)
class Manifest:
    """The digests of a dataset.

    ``leaves`` has one row for each row of the dataset: ``grp``, ``id``,
    ``number`` (its place in the group), ``size`` (rows of the group) and
    ``value`` (the leaf). ``blocks`` has the witness of each block of leaves.
    ``root`` is null for an empty dataset.
    """
    leaves: DataFrame
    blocks: DataFrame
    root: str | None
    columns: tuple[str, ...]
    group: str
    key: str

    def _leaves_of(self, docs: DataFrame) -> DataFrame:
        return docs.select(F.col(self.group).cast("string").alias("grp"), F.col(self.key).cast("long").alias("id"),
                           leaf_digest(self.columns).alias("value"))

    def witnesses(self) -> DataFrame:
        """``grp, id, leaf, subroot, witness`` of every row, all that a later check of it needs besides the root.

        The witness lists, level by level, the digests on the left and on the
        right of the path to the root, joined and with commas between them.
        """
        def each(grp, number, size, top, above, node, doc_id):
            yield grp, doc_id, node.value, above[0], _joined(node, above)

        return _grown(self.leaves, self.blocks, each, "grp string, id long, leaf string, subroot string, witness string", "id")

    def checked(self, docs: DataFrame) -> DataFrame:
        """Check a copy of the dataset row by row.

        Returns ``grp, id, leaf, subroot, root``, the SHA-256 of all digests of
        the witness as ``proof_sha256``, ``folded_root``, which follows from the
        given row and that witness, and ``verified``, whether it is the root.
        Missing rows have no folded root; rows that the dataset did not hold have
        no leaf; neither is verified. Of rows with the same group and id, those
        with the same place in the order of their digests are compared.
        """
        same_id = Window.partitionBy("grp", "id").orderBy("value")
        given = self._leaves_of(docs).select("grp", "id", F.col("value").alias("given"), F.row_number().over(same_id).alias("nth"))
        given = given.select(F.struct("grp", "id", "nth").alias("row"), "given")
        known = self.leaves.withColumn("nth", F.row_number().over(same_id))
        both = (known.select(F.struct("grp", "id", "nth").alias("row"), "number", "size", "value").join(given, "row", "full")
                .select("row.grp", "row.id", "number", "size", F.coalesce("value", "given").alias("value"), "given"))
        root = self.root

        def each(grp, number, size, top, above, node, doc_id, value):
            if node is None:
                yield grp, doc_id, None, None, root, None, None, False
                return
            steps = _joined(node, above)
            found = None if value is None else folded(value, steps.split(",") if steps else [])
            yield grp, doc_id, node.value, above[0], root, digest(steps.replace(",", "")), found, found == root

        return _grown(both, self.blocks, each, "grp string, id long, leaf string, subroot string, root string, "
                      "proof_sha256 string, folded_root string, verified boolean", "id", "given")


def manifest(docs: DataFrame, columns: Iterable[str], group: str = "source", key: str = "doc_id") -> Manifest:
    """Digest a dataset.

    Leaves cover the named ``columns``, in that order. Groups are in order of
    their UTF-8 bytes, null first; within a group rows ascend by ``key``, an
    integer (null first), and rows that repeat it by their digest. A single leaf
    or group needs no joining: its digest is the subroot or root itself.
    """
    columns = tuple(columns)
    empty = Manifest(docs, docs, None, columns, group, key)
    leaves = stored(_numbered(stored(empty._leaves_of(docs), "leaves"), "id", "value"), "leaves")
    tiers = _upwards(leaves)
    # The groups' last nodes are the nodes of one more tree. It has no group
    # itself; its nodes keep their group's name beside them.
    subroots = tiers[-1].select(F.lit(None).cast("string").alias("grp"), "value", F.struct(F.col("grp").alias("of")).alias("of"))
    subroots = stored(_numbered(subroots, "of"), "subroots")
    upper = _upwards(subroots.drop("of"))
    last = upper[-1].select("value").first()
    start = upper[-1].select("grp", "number", F.lit(None).cast("string").alias("subroot"), F.lit("").alias("witness"))
    witnesses = _downwards(upper[:-1], start).select("number", "witness")
    outer = subroots.join(witnesses, "number").select("of.of", F.lit(0).cast("long").alias("number"), F.col("value").alias("subroot"), "witness")
    outer = _downwards(tiers[1:-1], outer.withColumnRenamed("of", "grp"))
    return Manifest(leaves, outer, last and last.value, columns, group, key)
