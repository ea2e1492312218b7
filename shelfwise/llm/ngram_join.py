"""Documents that share most of their word n-grams, joined through prefix trees.

The n-grams of a document form a set, ordered the same way for the whole
corpus. Two sets that are similar enough share one of their first elements,
so only documents with a common first element meet. Those that meet are put
into a prefix tree, and the overlap of a common path is counted once for all
sets below it, against all sets at the same time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.arrow import map_rows, packed
from shelfwise.llm.components import components
from shelfwise.llm.selection import maybe_among
from shelfwise.llm.storage import read, stored
from shelfwise.llm.words import hashed_words, mix, ngram_hashes

# An n-gram found in this share of the documents counts as common. Common
# n-grams come last in the order, so that a passage that many documents hold
# does not bring all of them together. At most 1 / COMMON_SHARE times the mean
# set size of them exist, whatever the size of the corpus.
COMMON_SHARE = 0.002

# Sets show so many more of their first elements than could differ that similar
# ones must have this many in common. A shared passage alone seldom reaches it.
SHARED = 14
# The order among uncommon n-grams is that of their hashes, so it is random.
# Sets that are similar by 0.8 and hold at most 30 % common n-grams share at
# least 0.6 of the others. Fewer than 14 of the first 64 elements are then shared
# by one such pair in about 10 ** 10, so larger sets need not show more.
RANDOM_PREFIX = 64

# Sets that are compared in one task hold up to about this many elements in all.
BLOCK_ELEMENTS = 1_000_000
# Larger sets of documents that hang together are compared as a whole while they
# fill at most so many blocks, which is how often each is sent; beyond that, only
# those that show a common element are brought together.
WHOLE_BLOCKS = 20

TOP_BIT = np.uint64(1 << 63)


def shingle_sets(texts: list[str | None], n: int) -> Iterator[np.ndarray]:
    """The distinct n-gram hashes of each text, sorted, with the top bit clear.

    A text of fewer than ``n`` words has its whole sequence as one element, a
    text without words has none. A-Z count as a-z.
    """
    for _, offsets, words in hashed_words(texts, lower=True):
        for lo, hi in zip(offsets[:-1], offsets[1:]):
            count = hi - lo
            yield np.unique(ngram_hashes(words[lo:hi], min(n, max(count, 1))) >> np.uint64(1))


def in_order(items: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Put a set into the order of the corpus: common elements last, marked by the top bit."""
    is_common = common[np.minimum(np.searchsorted(common, items), len(common) - 1)] == items if len(common) else None
    if is_common is None or not is_common.any():
        return items
    return np.concatenate([items[~is_common], items[is_common] | TOP_BIT])


def prefix_length(size: int, n_common: int, percent: int) -> tuple[int, int]:
    """How many first elements a set must show to meet every similar set, and
    how many of them it shares with any such set."""
    least_overlap = -(-size * percent // 100)
    shared = min(SHARED, least_overlap)
    exact = size - least_overlap + shared
    mostly_own = 10 * n_common <= 3 * size
    return (RANDOM_PREFIX if mostly_own else exact, shared) if exact > RANDOM_PREFIX else (exact, shared)


def common_shingles(docs: DataFrame, n: int, share: float = COMMON_SHARE) -> np.ndarray:
    """N-grams found in at least ``share`` of the documents, sorted.

    An n-gram that frequent overall is that frequent among some thousands of
    consecutive documents, so tasks only pass on those that reach the share
    there. Which n-grams pass affects speed alone, never what is found.
    """
    def rows(parts):
        held, size, total = [], 0, 0
        for part in parts:
            sets = list(shingle_sets([t for (t,) in part], n))
            held, size, total = held + sets, size + sum(map(len, sets)), total + len(sets)
            if size > 1_000_000:
                yield from often(held, total)
                held, size, total = [], 0, 0
        if size:
            yield from often(held, total)

    def often(sets, total):
        items, counts = np.unique(np.concatenate(sets), return_counts=True)
        passes = counts >= max(2, share * total)
        return zip(items[passes].tolist(), counts[passes].tolist())

    found = map_rows(docs.select("text"), rows, "item long, n long").groupBy("item").agg(F.sum("n").alias("n"))
    # At most about mean set size / share elements pass.
    frequent = found.where(F.col("n") >= share * docs.count() / 2).select("item").toPandas()["item"]
    return np.sort(frequent.to_numpy(dtype=np.uint64))


class PrefixTree:
    """Ordered sets in a prefix tree; finds which of them are similar.

    Rows are sorted, so that a node of the tree is a run of rows with equal
    first elements, and no node is stored.
    """

    def __init__(self, sets: list[np.ndarray]):
        flat = np.concatenate(sets)
        _, ranks = np.unique(flat, return_inverse=True)
        sizes = np.array([len(s) for s in sets])
        ends = np.cumsum(sizes)
        rows = [ranks[e - s:e] for s, e in zip(sizes, ends)]
        self.order = sorted(range(len(rows)), key=lambda i: rows[i].astype(">u4").tobytes())
        self.rows = [rows[i] for i in self.order]
        self.sizes = sizes[self.order]
        # For each element, the rows that hold it.
        owner = np.repeat(np.arange(len(rows)), self.sizes)
        all_ranks = np.concatenate(self.rows)
        self.holders = owner[np.argsort(all_ranks, kind="stable")]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(all_ranks))])

    def _overlap(self, segment: np.ndarray) -> np.ndarray:
        """For every row, how many elements of the segment it holds."""
        counts = self.first[segment + 1] - self.first[segment]
        at = np.repeat(self.first[segment] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return np.bincount(self.holders[at], minlength=len(self.rows))

    def links(self, percent: int) -> Iterator[tuple[int, int]]:
        """Pairs of set numbers that connect all sets which similar pairs connect.

        Sets that are connected already are not compared again: a subtree is
        left out when no open set can be similar to anything in it.
        """
        label = np.arange(len(self.rows))
        todo = [(0, len(self.rows), 0, np.zeros(len(self.rows), dtype=np.int64))]
        while todo:
            lo, hi, depth, overlap = todo.pop()
            here = label[lo:hi]
            open_rows = label != here[0] if (here == here[0]).all() else np.ones(len(label), dtype=bool)
            longest = self.sizes[lo:hi].max()
            # The shared part can still grow by what is left of the longest
            # set below, and the union is never smaller than either set.
            reach = np.minimum(overlap + longest - depth, self.sizes)
            shortest = self.sizes[lo:hi].min()
            if not (open_rows & (100 * reach >= percent * np.maximum(self.sizes, shortest))).any():
                continue
            a, b = self.rows[lo], self.rows[hi - 1]
            limit = min(len(a), len(b))
            differ = np.flatnonzero(a[depth:limit] != b[depth:limit])
            end = depth + int(differ[0]) if len(differ) else limit
            if end > depth:
                overlap = overlap + self._overlap(a[depth:end])
            while lo < hi and len(self.rows[lo]) == end:  # a set ends here; longer ones go on below
                similar = 100 * overlap >= percent * (self.sizes + end - overlap)
                for q in np.flatnonzero(similar & (label != label[lo])):
                    if label[q] != label[lo]:
                        yield self.order[lo], self.order[q]
                        label[label == label[q]] = label[lo]
                lo += 1
            if lo < hi:
                heads = np.array([row[end] for row in self.rows[lo:hi]])
                cuts = [lo, *(lo + 1 + np.flatnonzero(heads[1:] != heads[:-1])).tolist(), hi]
                todo.extend((x, y, end, overlap) for x, y in zip(cuts[:-1], cuts[1:]))


def least_widespread(members: DataFrame) -> DataFrame:
    """The members without the most widespread elements of each document.

    Similar documents share ``least_shared`` elements. Each may leave out fewer
    than that, those found in most documents first: of the elements that two
    similar ones share, both keep the least widespread. So passages that many
    documents hold do not make all of them hang together. ``least`` is the
    smallest document that keeps the element.
    """
    widest_first = Window.partitionBy("doc_id").orderBy(F.desc("n"), "item").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kept = members.withColumn("so_far", F.sum("times").over(widest_first)).where("so_far >= least_shared").drop("so_far", "least")
    meeting = kept.groupBy("item").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("last")).where("least < last").drop("last")
    return stored(kept.join(meeting, "item"), "meeting")


def hanging_together(members: DataFrame) -> DataFrame:
    """``doc_id, size, place, elements``: one place for all documents that meet one
    another over any elements, directly or through others, and its size in all."""
    near = components(members.select(F.col("doc_id").alias("a"), F.col("least").alias("b")))
    near = near.select(F.col("id").alias("doc_id"), F.xxhash64("component_id").alias("place"))
    near = stored(near.join(members.select("doc_id", "size").distinct(), "doc_id"), "near")
    return near.join(near.groupBy("place").agg(F.sum("size").alias("elements")), "place")


def beside_alike(members: DataFrame, block_elements: int) -> DataFrame:
    """``doc_id, place, low, high``: each document in one place, most similar ones in the same.

    The place is the element whose hash is smallest. If the documents there are
    too many for one task, they are dealt out, and the first of them goes along
    with each part to represent the others.
    """
    best = members.groupBy("doc_id").agg(F.min_by("item", F.xxhash64("item")).alias("place"), F.first("size").alias("size"))
    parts = (best.groupBy("place").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"), F.ceil(F.sum("size") / block_elements).cast("long").alias("parts"))
             .where("n > 1"))
    dealt = best.join(parts, "place").select("doc_id", "place", F.pmod(F.xxhash64("doc_id"), "parts").alias("low"))
    firsts = parts.select(F.col("first").alias("doc_id"), "place", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("low"))
    return dealt.unionByName(firsts).distinct().withColumn("high", F.col("low"))


def unsettled(members: DataFrame, links: DataFrame, rounds: int = 3) -> DataFrame:
    """The members that may still be similar to a document they are not linked with.

    Such a document shares ``least_shared`` elements. Each round leaves out
    elements that only linked documents show, and documents left with too few.
    ``label`` is the smallest linked document.
    """
    linked = components(links).select(F.col("id").alias("doc_id"), "component_id")
    left = members.join(linked, "doc_id", "left").select(*members.columns, F.coalesce("component_id", "doc_id").alias("label"))
    for _ in range(rounds):
        mixed = left.groupBy("item").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
        left = left.join(mixed.select("item"), "item", "left_semi")
        able = left.groupBy("doc_id").agg(F.sum("times").alias("n"), F.first("least_shared").alias("least")).where("n >= least")
        left = stored(left.join(able.select("doc_id"), "doc_id", "left_semi"), "unsettled")
    return left


def between_groups(members: DataFrame, block_elements: int) -> DataFrame:
    """``doc_id, place, low, high``: the documents of each ``item`` in pairs of blocks.

    A group (``label``) of linked documents that fills a block has blocks of its
    own, and no two of them meet. All smaller groups share blocks.
    """
    groups = members.groupBy("item", "label").agg(F.sum("size").alias("elements"))
    kind = F.when(F.col("elements") >= block_elements, F.col("label"))
    kinds = groups.withColumn("kind", kind).groupBy("item", "kind").agg(F.ceil(F.sum("elements") / block_elements).cast("long").alias("blocks"))
    before = Window.partitionBy("item").orderBy("kind").rowsBetween(Window.unboundedPreceding, -1)
    kinds = kinds.withColumn("start", F.coalesce(F.sum("blocks").over(before), F.lit(0)))
    blocks = kinds.select("item", F.col("kind").alias("other_kind"), F.explode(F.sequence("start", F.col("start") + F.col("blocks") - 1)).alias("other"))
    kinds = groups.withColumn("kind", kind).join(kinds.withColumnsRenamed({"item": "item_", "kind": "kind_"}),
                                                 (F.col("item") == F.col("item_")) & F.col("kind").eqNullSafe(F.col("kind_")))
    own = (members.join(kinds.select("item", "label", "kind", "blocks", "start"), ["item", "label"])
           .select("doc_id", "item", "kind", (F.col("start") + F.pmod(F.xxhash64("doc_id"), "blocks")).alias("own")))
    return (own.join(blocks, "item").where(F.col("kind").isNull() | ~F.col("kind").eqNullSafe(F.col("other_kind")))
            .select("doc_id", F.col("item").alias("place"), F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80, block_elements: int = BLOCK_ELEMENTS) -> DataFrame:
    """Group documents whose sets of word n-grams are similar.

    Two documents are linked when their sets share at least ``percent`` percent
    of their union. Returns ``doc_id, n_shingles, component_id``: the set's
    size and the smallest ``doc_id`` that links reach. Documents without words
    or text have size 0 and stay alone. Rows without a ``doc_id`` are left out;
    rows that repeat one are returned as often. ``block_elements`` bounds the
    n-grams that one task compares, however many documents are similar.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    common = common_shingles(docs, n)

    def describe(parts):
        for part in parts:
            for (doc_id, _), items in zip(part, shingle_sets([t for _, t in part], n)):
                ordered = in_order(items, common)
                n_common = int((ordered >= TOP_BIT).sum())
                shown, shared = prefix_length(len(items), n_common, percent)
                yield (doc_id, len(items), int(items.sum(dtype=np.uint64).astype(np.int64)),
                       int(mix(items).sum(dtype=np.uint64).astype(np.int64)), shared, ordered[:shown].view(np.int64))

    described = stored(map_rows(docs, describe, "doc_id long, size long, sum1 long, sum2 long, least_shared int, prefix array<long>"), "sets")
    filled = described.where("size > 0")
    same = ["size", "sum1", "sum2"]
    # Equal sets count once from here on, under their smallest document.
    classes = filled.groupBy(*same).agg(F.min("doc_id").alias("doc_id"))
    described_once = filled.join(classes.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    # Elements move once, with nothing but their document; most are found in no other.
    in_all = F.count("*").over(Window.partitionBy("item"))
    shown = stored(described_once.select("doc_id", F.explode("prefix").alias("item")).withColumn("n", in_all)
                   .where("n > 1").drop("n"), "shown")
    able = (shown.groupBy("doc_id").agg(F.count("*").alias("n")).join(filled.select("doc_id", "size", "least_shared").distinct(), "doc_id")
            .where("n >= least_shared").drop("n"))
    firsts = shown.join(able, "doc_id")
    # Elements that bring the same documents together do so once.
    groups = (firsts.groupBy("item")
              .agg(F.count("*").alias("n"), F.min("doc_id").alias("least"), F.bit_xor(F.xxhash64("doc_id")).alias("who"))
              .where("n > 1").groupBy("n", "least", "who").agg(F.min("item").alias("item"), F.count("*").alias("times"))
              .select("item", "n", "least", "times"))
    members = stored(firsts.join(groups, "item"), "members")

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_pylist()
        tree = PrefixTree([in_order(items, common) for items in shingle_sets(table.column("text").to_pylist(), n)])
        found = list(packed(((ids[i], ids[j]) for i, j in tree.links(percent)), "a long, b long"))
        return pa.Table.from_batches(found, schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    def compared(places: DataFrame) -> DataFrame:
        """Links between documents that share a place and block."""
        places = stored(places.distinct(), "places")
        # Only texts that are compared move.
        sent = maybe_among(docs, places, "placed").where("placed").drop("placed").join(places, "doc_id")
        return stored(sent.groupBy("place", "low", "high").applyInArrow(compare, "a long, b long"), "links")

    # Most documents meet few others and are compared in one place. Where more
    # hang together than one task should hold, they are first compared in places
    # where nearly all that are similar meet. Those that are not settled by then
    # are compared block by block.
    one_block = [F.lit(0).cast("long").alias(c) for c in ("low", "high")]
    near = hanging_together(least_widespread(members))
    fits = F.col("elements") <= block_elements
    links = compared(near.where(fits).select("doc_id", "place", *one_block))
    apart = stored(members.join(near.where(~fits).select("doc_id"), "doc_id", "left_semi"), "apart")
    if not apart.isEmpty():
        first_links = compared(beside_alike(apart, block_elements))
        rest = least_widespread(unsettled(apart, first_links))
        near = hanging_together(rest).join(rest.select("doc_id", "label").distinct(), "doc_id")
        whole = F.col("elements") <= WHOLE_BLOCKS * block_elements
        by_element = rest.join(near.where(~whole).select("doc_id"), "doc_id", "left_semi").select("doc_id", "size", "label", "item")
        blocks = between_groups(near.where(whole).select("doc_id", "size", "label", F.col("place").alias("item")).unionByName(by_element), block_elements)
        links = links.unionByName(first_links).unionByName(compared(blocks))
    reached = components(links).withColumnRenamed("id", "class_id")
    classes = (classes.withColumnRenamed("doc_id", "class_id").join(reached, "class_id", "left")
               .select(*same, F.coalesce("component_id", "class_id").alias("component_id")))
    return (described.join(classes, same, "left")
            .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with at least 80 % of their five-word shingles in common."""
    return similar_documents(read(spark, data_dir, "documents", "doc_id", "text"))
