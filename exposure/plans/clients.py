"""Client groups: policies that belong together, and what each group has insured."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposure.functions.columns import MONEY_SUM, TOTAL, norm, policy_key
from exposure.operators.components import connected_components, links_of_equal
from exposure.operators.premium import policy_premium
from exposure.plans.rate_sheet import rate_sheet
from exposure.rules import DEFAULT_RULES, Rules
from exposure.sources.tables import Sources


def client_groups(src: Sources) -> DataFrame:
    """``policy_id``, ``policy_key`` and ``group_id`` of every policy.

    Policies with an equal number or an equal insured name are linked, and a group is all that
    links connect.  It is named by its smallest policy.  Blank names link nothing.
    """
    policies = src.policies.select("policy_id", policy_key().alias("policy_key"))
    names = src.insured_names.where(F.trim("name") != "").select("policy_id", norm("name").alias("name"))
    named = names.join(policies.select("policy_id"), "policy_id", "left_semi")
    links = links_of_equal(policies, ["policy_key"], "policy_id").union(links_of_equal(named, ["name"], "policy_id"))
    roots = connected_components(links)
    smallest = roots.groupBy("root").agg(F.min("node").alias("group_id"))
    grouped = roots.join(smallest, "root").select(F.col("node").alias("policy_id"), "group_id")
    return policies.join(grouped, "policy_id", "left").withColumn("group_id", F.coalesce("group_id", "policy_id"))


def client_group_exposure(src: Sources, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Policies, insured locations, contents and booked premium of every client group.

    A location counts once for a group, with its greatest contents, and so does the premium
    of a number.  Groups without a location on the sheet stay, with none.
    """
    grouped = client_groups(src)
    numbers = grouped.select("policy_key", "group_id").distinct()
    sites = (
        rate_sheet(src, as_of, rules, ordered=False)
        .where(F.col("location_id").isNotNull())
        .groupBy(policy_key().alias("policy_key"), "location_id")
        .agg(F.max("contents").alias("contents"))
    )
    insured = (
        sites.join(numbers, "policy_key")
        .groupBy("group_id", "location_id")
        .agg(F.max("contents").alias("contents"))
        .groupBy("group_id")
        .agg(F.count(F.lit(1)).alias("locations"), F.sum("contents").cast(TOTAL).alias("total_contents"))
    )
    premium = (
        policy_premium(src, as_of, rules)
        .join(numbers, "policy_key")
        .groupBy("group_id")
        .agg(F.sum("gross_premium").cast(MONEY_SUM).alias("gross_premium"))
    )
    return (
        grouped.groupBy("group_id")
        .agg(F.count(F.lit(1)).alias("policies"))
        .join(insured, "group_id", "left")
        .join(premium, "group_id", "left")
        .select("group_id", "policies", F.coalesce("locations", F.lit(0)).alias("locations"), "total_contents", "gross_premium")
    )
