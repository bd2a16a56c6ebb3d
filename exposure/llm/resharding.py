"""Move rows between shards so that new capacities are met and few bytes move.

Old shards with their sizes and new shards with their capacities form a flow
network in which staying is free and each moved byte costs one.  A minimum-cost
flow says how much each old shard sends where.  Rows are moved in blocks (hash
groups within a shard), whose number is fixed, so the driver sees only their sizes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCKS = 4096
# A file of a shard holds about so much, so that a task that gets several files still fits in little memory.
FILE_BYTES = 16 << 20


def cheapest_flow(supply: np.ndarray, capacity: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Ship all of ``supply`` into ``capacity`` (equal sums) at the least total ``cost``.

    Augments along shortest paths of the residual network until nothing is left.
    """
    flow = np.zeros(cost.shape, np.int64)
    left, room = supply.astype(np.int64).copy(), capacity.astype(np.int64).copy()
    while left.any():
        source, sink = np.where(left > 0, 0.0, np.inf), np.full(len(room), np.inf)
        to_source, to_sink = np.full(len(left), -1), np.full(len(room), -1)
        while True:
            there = source[:, None] + cost
            nearer = there.min(0) < sink
            to_sink, sink = np.where(nearer, there.argmin(0), to_sink), np.where(nearer, there.min(0), sink)
            back = np.where(flow > 0, sink - cost, np.inf)
            closer = back.min(1) < source
            if not closer.any():
                break
            to_source, source = np.where(closer, back.argmin(1), to_source), np.where(closer, back.min(1), source)
        end = at = int(np.where(room > 0, sink, np.inf).argmin())
        forward, backward = [], []
        while True:
            start = int(to_sink[at])
            forward.append((start, at))
            if to_source[start] < 0:
                break
            at = int(to_source[start])
            backward.append((start, at))
        amount = min([left[start], room[end], *(flow[x] for x in backward)])
        for x in forward:
            flow[x] += amount
        for x in backward:
            flow[x] -= amount
        left[start] -= amount
        room[end] -= amount
    return flow


def assign_blocks(old: np.ndarray, sizes: np.ndarray, shards: int) -> np.ndarray:
    """The new shard of each block, given its old shard and its size; new shards end up near equal in size.

    Large blocks first, each goes where its old shard still has most to send.
    Single blocks then move from the fullest to the emptiest shard while that evens them out.
    """
    total, n_old = int(sizes.sum()), int(old.max(initial=-1)) + 1
    capacity = np.full(shards, total // shards) + (np.arange(shards) < total % shards)
    supply = np.bincount(old, sizes, n_old).astype(np.int64)
    moving = 1.0 - np.eye(n_old, shards)
    quota = cheapest_flow(supply, capacity, moving)
    to = np.zeros(len(old), np.int64)
    for block in np.argsort(-sizes, kind="stable"):
        sends = quota[old[block]]
        to[block] = sends.argmax()
        sends[to[block]] -= sizes[block]
    filled = np.bincount(to, sizes, shards).astype(np.int64)
    while True:
        full, bare = int(filled.argmax()), int(filled.argmin())
        own = np.flatnonzero((to == full) & (sizes > 0) & (sizes < filled[full] - filled[bare]))
        if not len(own):
            return to
        block = own[np.abs(sizes[own] - (filled[full] - filled[bare]) / 2).argmin()]
        to[block] = bare
        filled[full] -= sizes[block]
        filled[bare] += sizes[block]


def reshard(rows: DataFrame, old_shard: Column, size: Column, key: Column, shards: int) -> DataFrame:
    """Every row with its new ``shard`` (0 to ``shards`` - 1) and ``slot``, gapless from 0 in each shard.

    Shards get near equal sums of ``size`` (a positive whole number).  ``old_shard``
    counts from 0; ``key`` spreads the rows of a shard over its blocks and should differ
    between rows.  The old ``shard`` or ``slot`` column of the rows, if any, is replaced.
    """
    block = F.pmod(F.xxhash64(key), F.lit(BLOCKS)).cast("int")
    placed = rows.select(F.struct("*").alias("row"), old_shard.cast("int").alias("_old"), block.alias("_block"), key.alias("key"), size.alias("size"))
    blocks = placed.groupBy("_old", "_block").agg(F.sum("size").alias("size"), F.count("*").alias("n")).toPandas()
    blocks = blocks.sort_values(["_old", "_block"]).reset_index(drop=True)
    blocks["_to"] = assign_blocks(blocks["_old"].to_numpy(np.int64), blocks["size"].to_numpy(np.int64), shards)
    by_shard = blocks.groupby("_to")
    blocks["_file"] = (by_shard["size"].cumsum() - blocks["size"]) // FILE_BYTES
    blocks["_first"] = by_shard["n"].cumsum() - blocks["n"]
    blocks["_first"] = blocks.groupby(["_to", "_file"])["_first"].transform("min")
    plan = rows.sparkSession.createDataFrame(
        blocks[["_old", "_block", "_to", "_file", "_first"]].to_numpy(np.int64).tolist(), "_old int, _block int, _to int, _file int, _first long"
    )
    # The rows are dealt out once, by the file that they go to.
    within = F.row_number().over(Window.partitionBy("_to", "_file").orderBy("key")) - 1
    own = [F.col("row")[c].alias(c) for c in rows.columns if c not in ("shard", "slot")]
    numbered = placed.join(F.broadcast(plan), ["_old", "_block"]).withColumn("place", within)
    return numbered.select(*own, F.col("_to").alias("shard"), (F.col("_first") + F.col("place")).alias("slot"))


def write_changed_shards(resharded: DataFrame, old_shard: str, folder: str) -> list[int]:
    """Write the rows of every shard that gained or lost rows to ``folder``, one sub-folder a shard, without ``old_shard``.

    Returns the shards left out: their old files hold the same rows and stay valid.
    Takes the rows as ``reshard`` deals them out, so that a task writes few files.
    """
    moves = [tuple(r) for r in resharded.select(old_shard, "shard").distinct().collect()]
    changed = {shard for old, new in moves if old != new for shard in (old, new)}
    rows = resharded.where(F.col("shard").isin(*changed)).drop(old_shard)
    rows.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
    return sorted({new for _, new in moves} - changed)


def rewrite_shards(resharded: DataFrame, old_shard: str, folder: str) -> DataFrame:
    """All rows in their new shards: those of changed shards from the files written to ``folder``, the others from where they were."""
    unchanged = write_changed_shards(resharded, old_shard, folder)
    rows = resharded.drop(old_shard)
    written = rows.sparkSession.read.schema(rows.schema).parquet(folder).select(*rows.columns)
    return written.union(rows.where(F.col("shard").isin(*unchanged))) if unchanged else written
