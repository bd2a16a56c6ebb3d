"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exposure.session import work_folder
from exposure.sources import storage
from exposure.sources.tables import shuffled_if_large

# A key's rows are linked in so many parts first, so that a key with very many rows is no single task's work.
PARTS = 256


def links_of_equal(rows: DataFrame, keys: Sequence[str], node: str) -> DataFrame:
    """Links (``a``, ``b``) that connect all nodes of ``rows`` with equal ``keys``; at most two for each row."""
    part = F.pmod(F.xxhash64(node), F.lit(PARTS))
    first = F.min("b").over(Window.partitionBy(*keys, "part"))
    near = rows.select(*keys, F.col(node).alias("b"), part.alias("part")).withColumn("a", first)
    heads = near.groupBy(*keys, "part").agg(F.min("b").alias("b"))
    far = heads.withColumn("a", F.min("b").over(Window.partitionBy(*keys)))
    return near.select("a", "b").union(far.select("a", "b")).where("a <> b")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node that is linked to another one; nodes that reach one another share a root.

    ``links`` has the columns ``a`` and ``b`` (longs).  Every round moves each node to the
    neighbour that comes first in a hashed order, which changes from round to round.  Each
    time about half of the nodes or more drop out, in long chains too.  Rounds are
    written to the shared work folder, and a round's tables are removed after the next one.
    """
    spark = links.sparkSession
    folder = f"{work_folder(spark)}/components/{uuid.uuid4().hex}"

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return shuffled_if_large(spark.read.schema(df.schema).parquet(f"{folder}/{name}"), f"{folder}/{name}")

    def rank(c: str, turn: int) -> Column:
        return F.struct(F.xxhash64(F.col(c), F.lit(turn)).alias("h"), F.col(c).alias("node"))

    links = written(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "0/links")
    roots = written(links.select(F.col("a").alias("node"), F.col("b").alias("root")).limit(0), "0/roots")
    turn = 0
    while not links.isEmpty():
        turn += 1
        ends = links.select(F.col("a").alias("node"), rank("b", turn).alias("to")).union(
            links.select(F.col("b").alias("node"), rank("a", turn).alias("to"))
        )
        nearest = ends.groupBy("node").agg(F.min("to").alias("to"))
        moved = written(nearest.select("node", F.least("to", rank("node", turn))["node"].alias("root")), f"{turn}/moved")
        # Nodes that dropped out earlier follow their root; those that never did are in the first round.
        followed = roots.join(moved.select(F.col("node").alias("root"), F.col("root").alias("next")), "root", "left")
        earlier = followed.select("node", F.coalesce("next", "root").alias("root"))
        roots = written(moved if turn == 1 else earlier, f"{turn}/roots")
        for end in ("a", "b"):
            links = links.join(moved.select(F.col("node").alias(end), F.col("root").alias(f"to_{end}")), end)
        kept = links.where("to_a <> to_b").select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
        links = written(kept.distinct(), f"{turn}/links")
        storage.delete(spark, f"{folder}/{turn - 1}")
    return roots
