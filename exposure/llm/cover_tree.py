"""All pairs of vectors above a cosine, by cover trees walked two at a time.

A cover tree has nested levels of centres whose radii halve from level to level.
Two trees are walked together from their roots: a pair of nodes is dropped if no
vectors below them can be close enough, and taken whole if all are.  The result is
exact.  Cosines are turned into distances between unit vectors for this.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposure.llm.components import connected_components
from exposure.llm.storage import stored
from exposure.llm.vector_search import usable

GROUP = 8192
SLACK = 1e-7
# Pairs of nodes are handled in portions of about so many, which bounds the memory of a task.
PORTION = 200_000


class CoverTree:
    """A cover tree over unit vectors.

    ``centres[l]`` are the rows that are nodes of level ``l``, each level holding the one
    above; the last level has all rows.  ``parents[l]`` gives the node above each node of
    level ``l + 1``, ``above[l]`` the node above each row, and ``reach[l]`` the distance
    from each node to the farthest row below it.
    """

    def __init__(self, rows: np.ndarray, smallest: float) -> None:
        self.rows, self.centres, self.parents, radius = rows, [np.zeros(1, np.int64)], [], 1.0
        while radius > smallest:
            self._add_level(self._covering(self.centres[-1], radius))
            radius /= 2
        self._add_level(np.setdiff1d(np.arange(len(rows)), self.centres[-1]))
        node = np.argsort(self.centres[-1])
        self.above, self.reach = [node], [np.zeros(len(rows))]
        for level in range(len(self.parents) - 1, -1, -1):
            node = self.parents[level][node]
            apart = np.linalg.norm(rows - rows[self.centres[level][node]], axis=1)
            reach = np.zeros(len(self.centres[level]))
            np.maximum.at(reach, node, apart)
            self.above.insert(0, node)
            self.reach.insert(0, reach)

    def _add_level(self, new: np.ndarray) -> None:
        """Nodes for the last level's centres and for ``new`` rows, each below its nearest centre."""
        last = self.centres[-1]
        nearest = [(self.rows[new[i : i + 1024]] @ self.rows[last].T).argmax(1) for i in range(0, len(new), 1024)]
        self.parents.append(np.concatenate([np.arange(len(last)), *nearest]))
        self.centres.append(np.concatenate([last, new]))

    def _covering(self, centres: np.ndarray, radius: float) -> np.ndarray:
        """Rows that, with ``centres``, leave no row farther than ``radius`` from a centre."""
        least, new = 1 - radius**2 / 2, np.empty(0, np.int64)
        rest = np.setdiff1d(np.arange(len(self.rows)), centres)
        for start in range(0, len(rest), 1024):
            own = rest[start : start + 1024]
            own = own[(self.rows[own] @ self.rows[np.concatenate([centres, new])].T).max(1) < least]
            near = self.rows[own] @ self.rows[own].T >= least
            free, chosen = np.ones(len(own), bool), []
            for i in range(len(own)):
                if free[i]:
                    chosen.append(i)
                    free &= ~near[i]
            new = np.concatenate([new, own[chosen]])
        return new

    def below(self, level: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nodes of the next level in order of their parents, with each parent's first place and count."""
        count = np.bincount(self.parents[level], minlength=len(self.centres[level]))
        return np.argsort(self.parents[level], kind="stable"), np.cumsum(count) - count, count


def candidate_pairs(a: CoverTree, b: CoverTree, distance: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Walk both trees together; yields a level and pairs of its nodes.

    Above the last level, all rows below such a pair are close.  Pairs of the last
    level are rows that remain to be compared.  A tree walked with itself gives each pair
    once, and pairs each row with itself too.
    """
    last = len(a.parents)

    def children(level: int, left: np.ndarray, right: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The children of all pairs: of large pairs by matrix products, of small ones together."""
        (order_a, first_a, count_a), (order_b, first_b, count_b) = below[level - 1]
        rows_a, rows_b = a.rows[a.centres[level]], b.rows[b.centres[level]]
        product = count_a[left] * count_b[right]
        for i in np.flatnonzero(product > 4096):
            y = order_b[first_b[right[i]] :][: count_b[right[i]]]
            for start in range(0, count_a[left[i]], 1024):
                x = order_a[first_a[left[i]] :][start : min(start + 1024, count_a[left[i]])]
                span = np.minimum(distance + a.reach[level][x][:, None] + b.reach[level][y] + SLACK, 2)
                i_x, i_y = np.nonzero(rows_a[x] @ rows_b[y].T >= 1 - span**2 / 2 - SLACK)
                yield x[i_x], y[i_y]
        small = np.flatnonzero(product <= 4096)
        for start in range(0, len(small), 2048):
            own = small[start : start + 2048]
            pair = np.repeat(own, product[own])
            place = np.arange(len(pair)) - np.repeat(np.cumsum(product[own]) - product[own], product[own])
            down, along = np.divmod(place, count_b[right[pair]])
            for at in range(0, len(pair), PORTION):
                part = slice(at, at + PORTION)
                yield order_a[first_a[left[pair[part]]] + down[part]], order_b[first_b[right[pair[part]]] + along[part]]

    def walk(level: int, left: np.ndarray, right: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Children of the given pairs, one level down; a portion is followed to the last level before the next one is made."""
        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        rows_a, rows_b = a.rows[a.centres[level]], b.rows[b.centres[level]]
        for x, y in children(level, left, right):
            if a is b:
                once = (x <= y) | (a.parents[level - 1][x] != a.parents[level - 1][y])
                x, y = x[once], y[once]
            for at in range(0, len(x), PORTION):
                x_, y_ = x[at : at + PORTION], y[at : at + PORTION]
                apart = np.linalg.norm(rows_a[x_] - rows_b[y_], axis=1)
                span = a.reach[level][x_] + b.reach[level][y_]
                close = apart <= distance + span + SLACK
                if level == last:
                    yield level, a.centres[level][x_[close]], b.centres[level][y_[close]]
                    continue
                whole = apart + span <= distance - SLACK
                yield level, x_[whole], y_[whole]
                waiting.append((x_[close & ~whole], y_[close & ~whole]))
                if sum(len(own) for own, _ in waiting) > PORTION:
                    yield from walk(level + 1, *(np.concatenate(side) for side in zip(*waiting)))
                    waiting.clear()
        if waiting:
            yield from walk(level + 1, *(np.concatenate(side) for side in zip(*waiting)))

    below = [(a.below(level), b.below(level)) for level in range(last)]
    yield from walk(1, np.zeros(1, np.int64), np.zeros(1, np.int64))


def merge(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of ``a`` and ``b`` in place; a group is named by its smallest member."""
    while True:
        x, y = group[a], group[b]
        apart = x != y
        if not apart.any():
            return
        np.minimum.at(group, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (group != group[group]).any():
            group[:] = group[group]


def links_within(left: np.ndarray, right: np.ndarray | None, copies: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """For vectors of one or two sets: how many copies each links to, and a group that it shares with linked ones.

    With one set, a vector's own copies count too, itself included.  Vectors of the
    second set are numbered after those of the first.
    """
    distance = float(np.sqrt(2 - 2 * least))
    sets = [left] if right is None else [left, right]
    lengths = [np.linalg.norm(s, axis=1) for s in sets]
    trees = [CoverTree(s / n[:, None], distance / 4) for s, n in zip(sets, lengths)]
    offset = 0 if right is None else len(left)
    a, b = trees[0], trees[-1]
    weight_a, weight_b = copies[: len(a.rows)], copies[offset:]
    links, group = np.zeros(len(copies), np.int64), np.arange(len(copies))
    last = len(a.parents)
    for level, x, y in candidate_pairs(a, b, distance):
        if not len(x):
            continue
        other = x != y if a is b else np.ones(len(x), bool)
        if level == last:
            cosine = np.einsum("ij,ij->i", sets[0][x], sets[-1][y]) / (lengths[0][x] * lengths[-1][y])
            linked = (cosine >= least) | ~other
            x, y, other = x[linked], y[linked], other[linked]
            np.add.at(links, x, weight_b[y])
            np.add.at(links, offset + y[other], weight_a[x[other]])
            merge(group, x, offset + y)
            continue
        below_a, below_b = a.above[level], b.above[level]
        total_a = np.bincount(below_a, weight_a, len(a.centres[level])).astype(np.int64)
        total_b = np.bincount(below_b, weight_b, len(b.centres[level])).astype(np.int64)
        gain_a, gain_b = np.zeros(len(total_a), np.int64), np.zeros(len(total_b), np.int64)
        np.add.at(gain_a, x, total_b[y])
        np.add.at(gain_b, y[other], total_a[x[other]])
        links[: len(a.rows)] += gain_a[below_a]
        links[offset:] += gain_b[below_b]
        partner_a, partner_b = np.full(len(total_a), -1), np.full(len(total_b), -1)
        partner_a[x], partner_b[y] = b.centres[level][y], a.centres[level][x]
        rows = np.flatnonzero(partner_a[below_a] >= 0)
        merge(group, rows, offset + partner_a[below_a[rows]])
        rows = np.flatnonzero(partner_b[below_b] >= 0)
        merge(group, partner_b[below_b[rows]], offset + rows)
        merge(group, a.centres[level][x], offset + b.centres[level][y])
    return links, group


def similar_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, least: float = 0.98) -> DataFrame:
    """``id``, ``n_links`` and ``component`` of every row of ``vectors``.

    Rows are linked if their labels are equal and the cosine of their vectors is at
    least ``least``; ``component`` is the smallest id reachable by links, its own
    included.  Rows with a null label, and vectors that are null, empty, all zero or
    not finite throughout, link with nothing.  Vectors of different lengths don't link.

    Equal vectors are compared once.  A label's vectors are dealt into groups of about
    ``GROUP``, and each pair of groups is one task's work.
    """
    vector = F.col(vector_col).cast("array<double>")
    fit = F.col(label_col).isNotNull() & usable(vector) & F.coalesce(F.exists(vector, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(id_col).alias("id"), F.when(fit, F.col(label_col)).alias("label"), F.when(fit, vector).alias("vector"))
    distinct = stored(
        rows.where("vector is not null")
        .groupBy("label", "vector")
        .agg(F.min("id").alias("first"), F.count("*").alias("copies"))
        .withColumns({"size": F.size("vector"), "number": F.monotonically_increasing_id()})
    )
    sizes = distinct.groupBy("label", "size").agg(F.ceil(F.count("*") / GROUP).cast("int").alias("parts"))
    dealt = distinct.join(sizes, ["label", "size"]).withColumn("part", F.pmod(F.xxhash64("number"), F.col("parts")).cast("int"))
    paired = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "label", "size", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "part", "number", "copies", "vector"
    )

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["part", "number"])
        values, copies = np.array(part["vector"].tolist(), np.float64), part["copies"].to_numpy(np.int64)
        first = int((part["part"] == part["i"]).sum())
        two = part["i"].iloc[0] != part["j"].iloc[0]
        if two and first in (0, len(part)):
            return pd.DataFrame({"number": [], "links": [], "root": []})
        links, group = links_within(values[:first], values[first:] if two else None, copies, least)
        number = part["number"].to_numpy()
        return pd.DataFrame({"number": number, "links": links, "root": number[group]})

    found = stored(paired.groupBy("label", "size", "i", "j").applyInPandas(compare, "number long, links long, root long"))
    counted = found.groupBy("number").agg((F.sum("links") - 1).alias("n_links"))
    groups = connected_components(found.select(F.col("number").alias("a"), F.col("root").alias("b")))
    named = distinct.select("number", "label", "vector", "first").join(counted, "number").join(
        groups.withColumnRenamed("node", "number"), "number", "left"
    )
    named = stored(named.withColumn("root", F.coalesce("root", "number")))
    smallest = named.groupBy("root").agg(F.min("first").alias("component"))
    result = rows.join(named.join(smallest, "root").drop("root", "number", "first"), ["label", "vector"], "left")
    return result.select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component"))
