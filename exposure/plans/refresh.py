"""Bringing a stored rate sheet up to date without computing all of it again.

With every sheet, one digest per policy number is stored: the sum of the hashes of all
source rows that can reach the number's part of the sheet.  The next run compares digests,
computes the numbers whose digest differs from the tables reduced to them, and takes the
other rows from the stored sheet.  Sums don't depend on the order of rows and count
repeated ones, and every row's hash covers the id of its owner, so a row that moves
changes the digests of both numbers.

A run writes to a folder of its own and is published last, so one that stops leaves the
earlier sheet in place.  Earlier runs are kept; remove them as your own rules allow.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposure.functions.columns import policy_key
from exposure.operators.locations import attribute_kinds
from exposure.operators.premium import booked_ledger_entries
from exposure.plans.accounts import sources_of_numbers
from exposure.plans.month_end import publish, published, read_closed
from exposure.plans.rate_sheet import order_sheet, rate_sheet
from exposure.rules import DEFAULT_RULES, Rules
from exposure.sources import storage
from exposure.sources.schemas import ALL_TABLES
from exposure.sources.tables import Sources, read_sources, read_stored, table_path

DIGEST = "decimal(38,0)"


def row_hash(kind: str, columns: list[str]) -> Column:
    """A hash of a row of some kind.  Whether a value is null counts too, as hashes pass over nulls."""
    return F.xxhash64(F.lit(kind), *[part for c in columns for part in (F.isnull(c), F.col(c))]).cast(DIGEST)


def _hashed(table: DataFrame, kind: str, owner: str) -> DataFrame:
    return table.select(F.col(owner).alias("owner"), row_hash(kind, table.columns).alias("digest"))


def _summed(*parts: DataFrame) -> DataFrame:
    return reduce(DataFrame.union, parts).groupBy("owner").agg(F.sum("digest").cast(DIGEST).alias("digest"))


def _passed_up(table: DataFrame, kind: str, own: str, owner: Column, belongings: DataFrame) -> DataFrame:
    """Rows of a table with the digests of what belongs to them, under the rows' own owner."""
    rows = table.select(F.col(own).alias("own"), owner.alias("up"), row_hash(kind, table.columns).alias("row"))
    total = F.col("row") + F.coalesce("digest", F.lit(0))
    return rows.join(belongings, F.col("own") == F.col("owner"), "left").select(
        F.col("up").alias("owner"), total.cast(DIGEST).alias("digest")
    )


def number_digests(src: Sources, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``policy_key`` and ``digest`` of every policy number: all that its part of the sheet at ``as_of`` rests on.

    Attributes that the sheet doesn't show and ledger entries that it doesn't count are left out, so
    notes and later bookings change no digest.  Codes count with their meaning, and so do the rules.
    """
    meanings = src.lookup_codes.distinct()
    meanings = meanings.groupBy("code").agg(F.sum(row_hash("code", meanings.columns)).alias("meaning"))
    if src.lookup_is_small():
        meanings = F.broadcast(meanings)

    def explained(table: DataFrame, code: str) -> DataFrame:
        return table.join(meanings.select(F.col("code").alias(code), F.col("meaning").alias(f"{code}_meaning")), code, "left")

    attributes = src.location_properties.join(attribute_kinds(src, rules), "definition_id").select("instance_id", "kind", "value")
    of_locations = _summed(
        _hashed(src.addresses, "address", "parent_id"),
        _hashed(src.buildings, "building", "location_id"),
        _hashed(attributes, "attribute", "instance_id"),
    )
    of_parts = _summed(
        _hashed(explained(src.policy_limits, "limit_definition_id"), "limit", "coverage_part_id"),
        _hashed(src.deductibles, "deductible", "coverage_part_id"),
    )
    of_policies = _summed(
        _passed_up(src.risk_locations, "location", "location_id", F.col("policy_id"), of_locations),
        _passed_up(src.coverage_parts, "part", "coverage_part_id", F.col("policy_id"), of_parts),
        _hashed(src.insured_names, "name", "policy_id"),
    )
    policies = explained(explained(src.policies, "division_id"), "underwriter_id")
    entries = booked_ledger_entries(src, as_of, rules).select("policy_key", "amount_type", "amount")
    register = src.policy_register.select(policy_key().alias("policy_key")).distinct()
    return (
        _summed(
            _passed_up(policies, f"policy {rules}", "policy_id", policy_key(), of_policies),
            _hashed(entries, "entry", "policy_key"),
            _hashed(register, "register", "policy_key"),
        )
        .where(F.col("owner").isNotNull())
        .withColumnRenamed("owner", "policy_key")
    )


def changed_numbers(before: DataFrame, now: DataFrame) -> DataFrame:
    """Policy numbers that are new, gone or have another digest."""
    return (
        before.withColumnRenamed("digest", "earlier")
        .join(now, "policy_key", "full")
        .where(~F.col("earlier").eqNullSafe(F.col("digest")))
        .select(F.col("policy_key").alias("changed_key"))
    )


def refresh_sheet(src: Sources, as_of: dt.date, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Bring the sheet stored under ``root`` for ``as_of`` up to date and return it; without one, build it."""
    spark, folder = src.spark, f"{root}/runs/{uuid.uuid4().hex}"
    number_digests(src, as_of, rules).write.parquet(f"{folder}/digests")
    if published(spark, root, as_of):
        now = spark.read.parquet(f"{folder}/digests")
        changed_numbers(read_closed(spark, root, as_of, "digests"), now).write.parquet(f"{folder}/changed")
        changed = read_stored(spark, f"{folder}/changed")
        is_changed = policy_key() == F.col("changed_key")
        own = sources_of_numbers(src, lambda table: table.join(changed, is_changed, "left_semi"))
        # The sheet reads most tables more than once, so they are reduced only once and stored.
        for name in ALL_TABLES:
            own.table(name).write.parquet(table_path(f"{folder}/affected", name))
        affected = read_sources(spark, f"{folder}/affected")
        kept = read_closed(spark, root, as_of, "sheet").join(changed, is_changed, "left_anti")
        sheet = kept.unionByName(rate_sheet(affected, as_of, rules, ordered=False))
    else:
        sheet = rate_sheet(src, as_of, rules, ordered=False)
    sheet.write.parquet(f"{folder}/sheet")
    publish(spark, root, as_of, folder.rpartition("/")[2])
    storage.delete(spark, f"{folder}/affected")
    return order_sheet(read_closed(spark, root, as_of, "sheet"))
