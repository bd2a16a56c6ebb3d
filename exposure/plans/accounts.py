"""Reports that follow single accounts, sites and premium through the rate sheet.

They show one policy number's sheet, where property of many insureds lies
together, how a policy's premium splits over its sites, and why booked premium
is or is not on the sheet.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposure.functions.columns import MONEY_SUM, TOTAL, cutoff, label_in, policy_key
from exposure.operators.addresses import SITE, located_sites
from exposure.operators.coverage import policy_header
from exposure.operators.policies import in_force_policy_checks, is_rated, term_contains
from exposure.operators.premium import sum_of_type
from exposure.operators.skew import hot_keys, salted_join, skew_settings
from exposure.plans.rate_sheet import rate_sheet
from exposure.rules import DEFAULT_RULES, Rules
from exposure.sources.tables import Sources


def rate_sheet_by_policy_key(src: Sources, as_of: dt.date, number: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The sheet's rows of one policy number; case and trailing spaces of ``number`` don't matter."""
    return rate_sheet(account_sources(src, F.lit(number)), as_of, rules)


def account_sources(src: Sources, number: Column) -> Sources:
    """The source tables with the rows of one policy number only, so that nothing else is joined or aggregated."""
    one = policy_key() == policy_key(number)
    return sources_of_numbers(src, lambda table: table.filter(one))


def sources_of_numbers(src: Sources, keep: Callable[[DataFrame], DataFrame]) -> Sources:
    """The source tables with only what belongs to some policy numbers.

    ``keep`` reduces a table with a ``policy_number`` column to the rows of these numbers.
    """
    policies = keep(src.policies)
    held = policies.select("policy_id")
    locations = src.risk_locations.join(held, "policy_id", "left_semi")
    parts = src.coverage_parts.join(held, "policy_id", "left_semi")

    def of_locations(table: DataFrame, key: str) -> DataFrame:
        return table.join(locations.select(F.col("location_id").alias(key)), key, "left_semi").select(table.columns)

    def of_parts(table: DataFrame) -> DataFrame:
        return table.join(parts.select("coverage_part_id"), "coverage_part_id", "left_semi").select(table.columns)

    return src.with_tables(
        policies=policies,
        risk_locations=locations.select(src.risk_locations.columns),
        addresses=of_locations(src.addresses, "parent_id"),
        buildings=of_locations(src.buildings, "location_id"),
        location_properties=of_locations(src.location_properties, "instance_id"),
        coverage_parts=parts.select(src.coverage_parts.columns),
        policy_limits=of_parts(src.policy_limits),
        deductibles=of_parts(src.deductibles),
        insured_names=src.insured_names.join(held, "policy_id", "left_semi").select(src.insured_names.columns),
        premium_ledger=keep(src.premium_ledger),
        policy_register=keep(src.policy_register),
    )


def first_number_on_sheet(src: Sources, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> str:
    """The first policy number on the sheet, in text order, found without building the sheet; empty if there is none."""
    on_sheet = "has_active_location AND has_header AND has_in_force_header AND product_rated"
    return in_force_policy_checks(src, as_of, rules).filter(on_sheet).agg(F.min(policy_key())).first()[0] or ""


def site_accumulation(src: Sources, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Policies, locations and insured contents per street address, over all policies on the sheet.

    A location counts once at each of its addresses, with its greatest contents.
    """
    insured = (
        rate_sheet(src, as_of, rules, ordered=False)
        .filter(F.col("location_id").isNotNull())
        .groupBy("location_id")
        .agg(F.max("contents").alias("contents"), F.collect_set(policy_key()).alias("keys"))
        # The contents stand on the first row of a location that several numbers share.
        .select("location_id", "contents", F.posexplode("keys").alias("place", "policy_key"))
    )
    first = F.col("place") == 0
    return located_sites(src).join(insured, "location_id").groupBy(*SITE).agg(
        F.countDistinct("policy_key").alias("policies"),
        F.count_if(first).alias("locations"),
        F.sum(F.when(first, F.col("contents"))).cast(TOTAL).alias("total_contents"),
    )


def location_premium_allocation(src: Sources, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each number's premium divided among its locations on the sheet by their greatest contents.

    Locations share equally where the number has no contents at all.  Totals are joined
    with hot numbers spread, so one with very many locations doesn't end up in one task.
    """
    locations = (
        rate_sheet(src, as_of, rules, ordered=False)
        .groupBy(policy_key().alias("policy_key"), "location_id")
        .agg(
            F.greatest(F.coalesce(F.max("contents"), F.lit(0)), F.lit(0)).alias("weight"),
            F.max("gross_policy_premium").alias("gross"),
            F.max("net_policy_premium").alias("net"),
        )
    )
    totals = locations.groupBy("policy_key").agg(
        F.sum("weight").cast("double").alias("total"), F.count(F.lit(1)).alias("locations")
    )
    part = F.when(F.col("total") > 0, F.col("weight").cast("double") / F.col("total")).otherwise(1 / F.col("locations"))
    threshold, buckets = skew_settings(src.spark)
    if threshold > 0:
        hot = hot_keys(totals.select("policy_key", F.col("locations").alias("rows")), ["policy_key"], threshold)
        shared = salted_join(locations, totals, ["policy_key"], hot, "location_id", buckets)
    else:
        shared = locations.join(totals, "policy_key")
    return shared.select(
        "policy_key",
        "location_id",
        (F.col("gross").cast("double") * part).alias("gross_premium"),
        (F.col("net").cast("double") * part).alias("net_premium"),
    )


def premium_reconciliation(src: Sources, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """All premium and deductions in the ledger by whether the sheet carries them, or the first reason why not.

    The ledger is summed per number before it meets the policies, so a number
    with a large share of the entries is one row in every join.
    """
    types = [rules.premium_type, rules.deduction_type]
    entry_status = (
        F.when(~F.coalesce(label_in("data_source", [rules.ledger_source]), F.lit(False)), "other_source")
        .when(F.col("booked_at") > cutoff(as_of), "after_cutoff")
    )
    entries = (
        src.premium_ledger.filter(label_in("amount_type", types))
        .groupBy(policy_key().alias("policy_key"), entry_status.alias("entry_status"))
        .agg(
            F.count(F.lit(1)).alias("entries"),
            sum_of_type("amount_type", "amount", rules.premium_type).alias("gross"),
            sum_of_type("amount_type", "amount", rules.deduction_type).alias("deductions"),
        )
    )
    in_force = F.coalesce(term_contains(as_of), F.lit(False))
    headers = policy_header(src, rules).groupBy("policy_key").agg(
        F.max(in_force).alias("in_force"), F.max(in_force & is_rated("product", rules)).alias("rated")
    )
    sheet = rate_sheet(src, as_of, rules, ordered=False).select(policy_key().alias("policy_key")).distinct()
    known = src.policies.select(policy_key().alias("policy_key")).distinct()
    status = (
        F.when(F.col("entry_status").isNotNull(), F.col("entry_status"))
        .when(F.col("on_sheet"), "on_sheet")
        .when(F.col("known").isNull(), "no_policy")
        .when(F.col("in_force").isNull(), "no_header")
        .when(~F.col("in_force"), "not_in_force")
        .when(~F.col("rated"), "not_rated")
        .otherwise("locations_removed")
    )
    return (
        entries.join(sheet.withColumn("on_sheet", F.lit(True)), "policy_key", "left")
        .join(known.withColumn("known", F.lit(True)), "policy_key", "left")
        .join(headers, "policy_key", "left")
        .groupBy(status.alias("status"))
        .agg(
            F.sum("entries").alias("entries"),
            F.count("policy_key").alias("policies"),
            F.sum("gross").cast(MONEY_SUM).alias("gross_premium"),
            F.sum("deductions").cast(MONEY_SUM).alias("premium_deductions"),
        )
    )
