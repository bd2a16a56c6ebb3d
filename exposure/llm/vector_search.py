"""Exact search for the vectors with the highest inner products.

Vectors are laid out by dimension.  Products are summed over one block of dimensions
after another, and the lengths of what is left bound how far a sum can still move.
Candidates that can't reach the best ``k`` any more are dropped, and the rest packed
together before the next block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exposure.llm.storage import stored

GROUP = 8192


def usable(vector: Column) -> Column:
    """Whether a vector and all its components are there and finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def best_of_block(queries: np.ndarray, candidates: np.ndarray, k: int, width: int = 16) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query rows, candidate rows and inner products of all pairs that may be among a query's ``k`` best.

    Whole numbers in; sums are exact up to 2**53.
    """
    layout = np.ascontiguousarray(candidates.T)
    size = len(layout)
    sums = np.zeros((len(queries), len(candidates)))
    for start in range(0, size, width):
        end = min(start + width, size)
        sums += queries[:, start:end] @ layout[start:end]
        reach = np.linalg.norm(queries[:, end:], axis=1)[:, None] * np.linalg.norm(layout[end:], axis=0) * (1 + 1e-9)
        if len(candidates) <= k:
            continue
        floor = np.partition(sums - reach, len(candidates) - k, axis=1)[:, len(candidates) - k]
        alive = sums + reach >= floor[:, None]
        if end == size or np.count_nonzero(alive) < alive.size / 5:
            break
    else:
        end, alive, floor = size, np.ones(sums.shape, bool), np.full(len(queries), -np.inf)
    row, column = np.nonzero(alive)
    total = sums[row, column]
    for start in range(end, size, width):
        stop = min(start + width, size)
        total = total + np.einsum("ij,ij->i", queries[row, start:stop], candidates[column, start:stop])
        reach = np.linalg.norm(queries[:, stop:], axis=1)[row] * np.linalg.norm(layout[stop:], axis=0)[column] * (1 + 1e-9)
        keep = total + reach >= floor[row]
        row, column, total = row[keep], column[keep], total[keep]
    return row, column, total


def top_k(vectors: DataFrame, id_col: str, vector_col: str, is_query: Column, k: int = 20) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score`` of each query's ``k`` highest inner products, ties to smaller ids.

    ``vector_col`` holds whole numbers.  Every row but the query's own is a candidate
    if its vector has the query's length.  Rows with a null id or an unusable vector
    take no part.  Rows that repeat an id are queries and candidates of their own.

    Queries and candidates are dealt into groups of about ``GROUP`` rows, and each
    pair of groups is one task's work.
    """
    rows = stored(
        vectors.where(F.col(id_col).isNotNull() & usable(F.col(vector_col).cast("array<double>"))).select(
            F.col(id_col).alias("id"),
            F.monotonically_increasing_id().alias("number"),
            F.col(vector_col).alias("vector"),
            F.size(vector_col).alias("size"),
            F.coalesce(is_query, F.lit(False)).alias("asked"),
        )
    )
    asked = rows.where("asked")
    parts, asked_parts = (max(1, -(-df.count() // GROUP)) for df in (rows, asked))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def part(n: int) -> Column:
        return F.pmod(F.xxhash64("number"), F.lit(n)).cast("int")

    left = asked.select("id", "number", "vector", "size", part(asked_parts).alias("q"), every(parts).alias("c"))
    right = rows.select("id", "number", "vector", "size", part(parts).alias("c"), every(asked_parts).alias("q"))

    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = [np.empty((0, 4), np.int64)]
        if len(queries) and len(candidates):
            a, b = np.array(queries["vector"].tolist(), np.float64), np.array(candidates["vector"].tolist(), np.float64)
            own, numbers = queries[["id", "number"]].to_numpy(np.int64), candidates["number"].to_numpy()
            ids = candidates["id"].to_numpy()
            for start in range(0, len(a), 256):
                # One more than asked for, as the query itself is among the candidates.
                row, column, score = best_of_block(a[start : start + 256], b, k + 1)
                keep = own[start + row, 1] != numbers[column]
                row, column, score = row[keep], column[keep], score[keep].astype(np.int64)
                # Very many candidates may tie, so each portion keeps only what it needs.
                order = np.lexsort((ids[column], -score, row))
                row, column, score = row[order], column[order], score[order]
                best = np.arange(len(row)) - np.searchsorted(row, row) < k
                found.append(np.column_stack([own[start + row[best]], ids[column[best]], score[best]]))
        return pd.DataFrame(np.concatenate(found), columns=["query_id", "number", "id", "score"])

    keys = ("size", "q", "c")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, "query_id long, number long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
