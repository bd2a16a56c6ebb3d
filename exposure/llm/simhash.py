"""Near-duplicate documents: SimHash fingerprints within a few bits of each other.

Two fingerprints at an even distance ``r`` or less have a value between them that
lies within half of ``r`` of both.  So each fingerprint emits every value within
half the radius (its ball), the values are shuffled, and fingerprints that meet
on a value are linked.  All that meet on one value are within ``r`` of one
another, so a chain through them links the group without listing its pairs.

A ball is large (2,081 values for 64 bits and a radius of 4), and most
fingerprints have no partner.  A first pass therefore finds those that can have
one: of three blocks of bits, one holds at least a third of the differing bits,
so partners are closer on the other two blocks, and small balls over these do.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exposure.llm.components import connected_components
from exposure.llm.storage import stored
from exposure.operators.skew import HOT_KEY_BUCKETS, hot_keys, salted_join

BITS = 64
# A fingerprint with more rows than this, and more than one in 2,000 of all rows, is spread over tasks when rows are joined with it.
HOT_ROWS = 1000
BLOCKS = ((0, 22), (22, 43), (43, 64))


def fingerprint(text: str | None, words: int, seed: int = 42) -> int:
    """The SimHash of a text as a signed 64-bit number.

    Words are what stands between ASCII white space, with A-Z in lower case.
    Every run of ``words`` words is hashed (all words, if there are fewer); a bit
    is 1 if it is set in over half of the hashes.  Null and blank texts give 0.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    runs = zip(*(found[i:] for i in range(words))) if len(found) > words else [found]
    hashes = b"".join([xxhash.xxh64_digest(b" ".join(run), seed) for run in runs])
    counts, step = np.zeros(BITS, np.int64), BITS // 8 * 100_000
    for start in range(0, len(hashes), step):
        bits = np.unpackbits(np.frombuffer(hashes[start : start + step], np.uint8)).reshape(-1, BITS)
        counts += bits.sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes) // 8).view(">i8")[0])


def fingerprints(texts: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """``id`` and ``fingerprint`` of every row of ``texts``."""

    @F.pandas_udf("long")
    def of(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series([fingerprint(t, words) for t in part], dtype="int64")

    return texts.select(F.col(id_col).alias("id"), of(F.col(text_col)).alias("fingerprint"))


def signed(mask: int) -> int:
    """The signed 64-bit number with the same bits."""
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def ball(bits: list[int], radius: int) -> list[int]:
    """Signed 64-bit masks that flip up to ``radius`` of the given bits."""
    return [signed(sum(1 << b for b in flips)) for n in range(radius + 1) for flips in itertools.combinations(bits, n)]


def _with_possible_partner(prints: DataFrame, max_bits: int) -> DataFrame:
    """The fingerprints that share a value of the small balls with another one."""
    rest = max_bits - -(-max_bits // len(BLOCKS))
    emitted = None
    for left_out in BLOCKS:
        bits = [b for b in range(BITS) if not left_out[0] <= b < left_out[1]]
        keep = signed(sum(1 << b for b in bits))
        flips = F.explode(F.array(*[F.lit(m) for m in ball(bits, (rest + 1) // 2)])).alias("flip")
        part = prints.select("fingerprint", flips).select(
            "fingerprint",
            F.xxhash64(F.lit(left_out[0]), F.col("fingerprint").bitwiseAND(F.lit(keep)).bitwiseXOR(F.col("flip"))).alias("value"),
        )
        emitted = part if emitted is None else emitted.union(part)
    met = (
        emitted.groupBy("value")
        .agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
        .where("low <> high")
        .select("value")
    )
    return emitted.join(met, "value", "left_semi").select("fingerprint").distinct()


def similar_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct fingerprints at ``max_bits`` or fewer bits.

    The links needn't list every such pair, but connect the same groups, and each
    is such a pair.  ``max_bits`` must be even, since only then has every pair a middle.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    partners = stored(_with_possible_partner(prints, max_bits))
    flips = F.explode(F.array(*[F.lit(m) for m in ball(list(range(BITS)), max_bits // 2)])).alias("flip")
    met = partners.select("fingerprint", flips).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value")
    )
    previous = F.lag("fingerprint").over(Window.partitionBy("value").orderBy("fingerprint"))
    return (
        met.select(previous.alias("a"), F.col("fingerprint").alias("b"))
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
        .distinct()
    )


def near_duplicates(texts: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, max_bits: int = 4) -> DataFrame:
    """``id``, ``fingerprint`` (long) and ``component`` of every row of ``texts``.

    ``component`` is the smallest id that the row reaches over links between
    fingerprints at ``max_bits`` or fewer differing bits, its own included.  Rows
    without words have fingerprint 0 and are linked like any other.  A null id
    keeps its row and never names a component unless all its members' ids are null.
    """
    rows = stored(fingerprints(texts, id_col, text_col, words))
    prints = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("first"), F.count("*").alias("rows")))
    groups = connected_components(similar_fingerprints(prints.select("fingerprint"), max_bits))
    members = groups.select(F.col("node").alias("fingerprint"), "root").join(prints, "fingerprint")
    smallest = members.groupBy("root").agg(F.min("first").alias("smallest"))
    linked = groups.join(smallest, "root").select(F.col("node").alias("fingerprint"), "smallest")
    named = prints.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("smallest", "first").alias("component"))
    # Copies of one text, and all texts without words, share a fingerprint; those with many rows are spread over tasks.
    hot = hot_keys(prints.select("fingerprint", "rows"), ["fingerprint"], HOT_ROWS)
    return salted_join(rows, named, ["fingerprint"], hot, "id", HOT_KEY_BUCKETS).select("id", "fingerprint", "component")


def without_near_duplicates(texts: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of ``texts`` with one of each group of near duplicates: that with the smallest id.

    Of rows that repeat this id, one stays.  All columns stay as they are.
    """
    rows = stored(texts.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")))
    ordered = rows.select(F.struct(F.col("row")[id_col].alias("id"), "number").alias("id"), F.col("row")[text_col].alias("text"))
    groups = near_duplicates(ordered, "id", "text", words, max_bits)
    dropped = groups.where("id <> component").select(F.col("id.number").alias("number"))
    return rows.join(dropped, "number", "left_anti").select("row.*")
