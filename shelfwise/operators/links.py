"""What the related-product links of the whole catalogue say about its products."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.enrich import relation_edges
from shelfwise.session import checkpoint_root


def catalog_links(products: DataFrame) -> DataFrame:
    """``src, dst``: each other catalogue product that a product lists, once."""
    known = products.select(F.col("asin").alias("dst"))
    return relation_edges(products).where("src <> dst").select("src", "dst").distinct().join(known, "dst", "left_semi")


def link_rank(nodes: DataFrame, links: DataFrame, follow: float = 0.85, tolerance: float = 4e-4, steps: int = 4) -> DataFrame:
    """Score each ``asin`` of ``nodes`` by where the ``links`` (``src, dst``, each once) lead.

    A visitor follows a random link with probability ``follow`` and otherwise,
    or where no link leaves, goes on at any node. The score is the share of
    visits times the number of nodes, so scores average 1. ``n_links`` counts
    the links that lead to a node.

    Up to a common factor the scores are the sum of what arrives from fresh
    starts after 0, 1, 2, ... links. These terms are added in blocks of ``steps``.
    At every node, each later block is at least the smallest and at most the
    largest ratio of the last two blocks times the block before it. This bounds
    all that is still to come; adding stops when it is known to ``tolerance``.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    # The links stay where their source is hashed to, so that a step moves only what arrives.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lists = links.repartition(parts, "src").groupBy("src").agg(F.collect_list("dst").alias("to")).persist()
    lists.count()  # how they are dealt out is known to later plans once they are there
    counts = lists.select(F.explode("to").alias("asin")).groupBy("asin").agg(F.count("*").alias("n_links"))
    start = F.lit(1 - follow)
    term = nodes.select("asin", start.alias("term"))
    state = nodes.join(counts, "asin", "left").select(
        "asin", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.lit(None).cast("double").alias("block"), start.alias("total"))
    while True:
        terms = []
        for _ in range(steps):
            passed = lists.join(term.withColumnRenamed("asin", "src"), "src").select(
                F.explode("to").alias("asin"), (F.col("term") * follow / F.size("to")).alias("term"))
            term = passed.groupBy("asin").agg(F.sum("term").alias("term")).checkpoint(eager=True)
            terms.append(term)
        block = reduce(DataFrame.unionByName, terms).groupBy("asin").agg(F.sum("term").alias("arrived"))
        arrived = F.coalesce("arrived", F.lit(0.0))
        state = state.join(block, "asin", "left").select(
            "asin", "n_links", F.col("block").alias("before"), arrived.alias("block"), (F.col("total") + arrived).alias("total")).checkpoint(eager=True)
        ratio = F.when(F.col("before") > 0, F.col("block") / F.col("before"))
        seen = state.agg(F.min(ratio).alias("low"), F.max(ratio).alias("high"), F.max(F.col("block") / F.col("total")).alias("part")).first()
        moving = term.agg(F.sum("term")).first()[0]
        if not moving:  # no node, or nothing arrives any more
            rest = 0.0
            break
        if seen.high is not None and seen.high < 1:
            least, most = seen.low / (1 - seen.low), seen.high / (1 - seen.high)
            rest = (least + most) / 2
            if (most - least) / 2 * seen.part <= tolerance:
                break
        # What still moves shrinks with every link, even where it only goes to and fro.
        if moving * follow / (1 - follow) ** 2 <= tolerance:
            rest = 0.0
            break
    lists.unpersist()
    scored = state.select("asin", "n_links", (F.col("total") + rest * F.col("block")).alias("score"))
    mean = scored.agg(F.avg("score")).scalar()
    return scored.withColumn("score", F.col("score") / mean)


def spread_categories(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Fill missing categories from linked products, round by round.

    ``nodes`` has ``asin, category``; ``links`` (``src, dst``) count both ways and
    once. In each round, a product without a category takes the one that most of
    its linked products held before the round, ties to the smallest, if any held
    one. Returns ``asin, category, round, n_votes`` for the products that had
    none; the last three are NULL where no category ever arrives.

    A product is filled as soon as a linked one has a category, so only those
    filled in the last round vote in the next.
    """
    checkpoint_root(nodes.sparkSession)
    missing = nodes.where("category is null").select("asin")
    both_ways = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    waiting = both_ways.join(missing.withColumnRenamed("asin", "dst"), "dst", "left_semi").checkpoint(eager=True)
    voters = nodes.where("category is not null").select("asin", "category")
    rounds = []
    while True:
        votes = (waiting.join(voters.withColumnRenamed("asin", "src"), "src")
                 .groupBy(F.col("dst").alias("asin"), "category").agg(F.count("*").alias("n")))
        best = votes.groupBy("asin").agg(F.min(F.struct((-F.col("n")).alias("less"), "category")).alias("best"))
        filled = best.select("asin", "best.category", F.lit(len(rounds) + 1).alias("round"), (-F.col("best.less")).alias("n_votes"))
        filled = filled.checkpoint(eager=True)
        rounds.append(filled)
        if filled.isEmpty():
            break
        waiting = waiting.join(filled.select(F.col("asin").alias("dst")), "dst", "left_anti").checkpoint(eager=True)
        voters = filled.select("asin", "category")
    return missing.join(reduce(DataFrame.unionByName, rounds), "asin", "left")
