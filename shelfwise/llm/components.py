"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches.

    ``edges`` has two long columns ``a`` and ``b``; order, repeats and loops
    do not matter. Returns ``id, component_id`` with one row for each id in a
    link to another id. Alternates two steps until nothing changes: every node
    hands its larger, then its smaller neighbours to its smallest neighbour.
    The number of rounds grows with the logarithm of the number of nodes, and
    neighbours are never gathered: each step is an aggregation and a join.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = (both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(low, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
                 .select("e.*").where("a <> b").distinct())
        after = stored(small, "links")
        # Both steps keep the components; the links are final once each node
        # has one link and no link leads to a node that has one itself.
        unsettled = after.join(after.select(F.col("a").alias("b")), "b", "left_semi").limit(1).count()
        links = after
        if not unsettled and links.groupBy("a").count().where("count > 1").limit(1).count() == 0:
            break
    roots = links.select("b").distinct().select(F.col("b").alias("id"), F.col("b").alias("component_id"))
    return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(roots)
