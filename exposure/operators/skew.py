"""Joins that stay balanced when one key holds a large share of the rows.

A policy can hold a large share of all locations, and a policy number a
large share of the sheet's rows.  A plain shuffle join sends every row of
such a key to one task.  Adaptive execution splits a skewed join only when
both of its inputs come straight from a shuffle, which a chain of joins on
the same key (as the sheet has) does not satisfy; so the sheet salts its hot
keys itself:

* ``hot_keys`` counts rows per key on a narrow input and keeps the keys
  above a row threshold and a share of all rows.  At most one over that share
  of them exist, so the list is small by construction; it is broadcast.
* ``salt_big_side`` gives each row of a hot key a bucket number from a hash
  of another column (spreading the key over ``buckets`` tasks) and every
  other row bucket 0.
* ``salt_small_side`` repeats each row of a hot key once per bucket and
  gives every other row bucket 0.

Joining on (key, bucket) then returns exactly the rows of the plain join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_bucket"
HOT_FLAG = "_hot"
# A key is hot when it holds more rows than this.
HOT_KEY_ROWS = 250_000
# How many tasks the rows of one hot key are spread over.
HOT_KEY_BUCKETS = 64
# ... and more than this share of all rows, which bounds the number of hot keys.
HOT_KEY_SHARE = 1 / 2_000


def skew_settings(spark) -> tuple[int, int]:
    """Hot-key row threshold and bucket count, overridable per session.

    ``exposure.skew.hotKeyRows`` and ``exposure.skew.buckets`` in the Spark
    conf replace the defaults, e.g. to match partition sizes on a cluster.
    A threshold of 0 turns salting off for data known to have no hot keys.
    """
    rows = int(spark.conf.get("exposure.skew.hotKeyRows", str(HOT_KEY_ROWS)))
    buckets = int(spark.conf.get("exposure.skew.buckets", str(HOT_KEY_BUCKETS)))
    return rows, buckets


def hot_keys(counts: DataFrame, keys: Sequence[str], threshold: int = HOT_KEY_ROWS) -> DataFrame:
    """Keys whose row count (column ``rows`` of ``counts``) exceeds ``threshold`` and ``HOT_KEY_SHARE`` of all rows."""
    least = counts.agg(F.coalesce(F.sum("rows"), F.lit(0)) * HOT_KEY_SHARE).scalar()
    hot = (F.col("rows") > threshold) & (F.col("rows") > least)
    return counts.filter(hot).select(*keys).withColumn(HOT_FLAG, F.lit(True))


def salt_big_side(df: DataFrame, keys: Sequence[str], hot: DataFrame, spread_by: str, buckets: int) -> DataFrame:
    """Adds the bucket column: a hash of ``spread_by`` for hot keys, 0 for the rest."""
    bucket = F.when(F.col(HOT_FLAG), F.pmod(F.xxhash64(spread_by), F.lit(buckets))).otherwise(F.lit(0))
    return df.join(F.broadcast(hot), list(keys), "left").withColumn(SALT, bucket.cast("int")).drop(HOT_FLAG)


def salt_small_side(df: DataFrame, keys: Sequence[str], hot: DataFrame, buckets: int) -> DataFrame:
    """Adds the bucket column, repeating each row of a hot key once per bucket."""
    every = F.sequence(F.lit(0), F.lit(buckets - 1))
    bucket = F.explode(F.when(F.col(HOT_FLAG), every).otherwise(F.array(F.lit(0))))
    return df.join(F.broadcast(hot), list(keys), "left").withColumn(SALT, bucket).drop(HOT_FLAG)


def salted_join(
    big: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    hot: DataFrame,
    spread_by: str,
    buckets: int,
    how: str = "inner",
) -> DataFrame:
    """``big.join(small, keys, how)`` with the rows of hot keys spread over ``buckets`` tasks.

    ``how`` may be inner or left (``big`` on the left): every row of ``big``
    gets one bucket and meets every row of ``small`` with its key, so the
    result is the plain join's.
    """
    left = salt_big_side(big, keys, hot, spread_by, buckets)
    right = salt_small_side(small, keys, hot, buckets)
    # Salting is for rows that are shuffled; what looks small to Spark in compressed files may not be.
    return left.join(right.hint("merge"), [*keys, SALT], how).drop(SALT)


def sites_per_policy(locations: DataFrame) -> DataFrame:
    """Location rows per policy id (column ``rows``), the input of the hot-policy list."""
    return locations.groupBy("policy_id").agg(F.count(F.lit(1)).alias("rows"))
