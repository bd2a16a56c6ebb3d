"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposure.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Group the nodes of ``links`` (columns ``a`` and ``b``, longs) that reach one another.

    Returns ``node`` and ``root``: one row per node that has a link to another
    node, with a root that all nodes of its component share (a node of the
    component, not always its smallest).

    Every round points each node at the neighbour that comes first in a hashed
    order and replaces both ends of each link by what they point at.  The order
    has no relation to the ids, so at least about half of the nodes drop out of
    the links in each round, long chains included, and the number of rounds grows with
    the logarithm of the component's diameter.  A node with very many links is
    reduced by partial aggregation before it is shuffled.
    """
    links = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    roots = None
    turn = 0
    while not links.isEmpty():
        turn += 1

        def rank(c: str) -> Column:
            return F.struct(F.xxhash64(F.col(c), F.lit(turn)).alias("h"), F.col(c).alias("node"))

        both = links.select(F.col("a").alias("node"), rank("b").alias("to")).union(
            links.select(F.col("b").alias("node"), rank("a").alias("to"))
        )
        step = stored(
            both.groupBy("node")
            .agg(F.min("to").alias("to"))
            .select("node", F.least(F.col("to"), rank("node"))["node"].alias("root"))
        )
        if roots is None:
            roots = step
        else:
            moved = step.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = stored(roots.join(moved, "root", "left").select("node", F.coalesce("next", "root").alias("root")))
        to_a = step.select(F.col("node").alias("a"), F.col("root").alias("to_a"))
        to_b = step.select(F.col("node").alias("b"), F.col("root").alias("to_b"))
        links = stored(
            links.join(to_a, "a")
            .join(to_b, "b")
            .where("to_a <> to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .distinct()
        )
    if roots is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots
