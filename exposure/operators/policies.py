"""Policy-level operators: in-force selection, directory lines and policy facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exposure.functions.columns import (
    date_lit,
    label_in,
    month_start,
    norm,
    personal_terror_flag,
    policy_key,
)
from exposure.operators.coverage import policy_header, policy_name_choice, product_and_underwriter
from exposure.operators.locations import is_active
from exposure.rules import DEFAULT_RULES, DIVISION_SET, Rules
from exposure.sources.tables import Sources


def term_contains(as_of: dt.date, effective: str = "effective_date", expiration: str = "expiration_date"):
    """Date-only term contains ``as_of``, both ends inclusive; a null end excludes."""
    return date_lit(as_of).between(F.col(effective).cast("date"), F.col(expiration).cast("date"))


def is_rated(product: str, rules: Rules = DEFAULT_RULES):
    return F.col(product).isNotNull() & ~label_in(product, rules.excluded_products)


def in_force_policies(src: Sources, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Policies whose term contains ``as_of``, with product and whether it is rated."""
    divisions = src.lookup(DIVISION_SET, "description").select(
        F.col("code").alias("division_id"), F.col("description").alias("product")
    )
    return (
        src.policies.filter(term_contains(as_of))
        .join(divisions, "division_id", "left")
        .select(
            "policy_id",
            "policy_number",
            policy_key().alias("policy_key"),
            F.col("effective_date").cast("date").alias("effective_date"),
            F.col("expiration_date").cast("date").alias("expiration_date"),
            "product",
            is_rated("product", rules).alias("rated"),
        )
    )


def in_force_policy_checks(src: Sources, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """For each in-force policy, the facts that decide whether it reaches the sheet."""
    in_force = src.policies.filter(term_contains(as_of)).select(
        "policy_id", "policy_number", policy_key().alias("policy_key")
    )
    active = (
        src.risk_locations.filter(is_active("removed_at", as_of))
        .select("policy_id")
        .distinct()
        .withColumn("has_active_location", F.lit(True))
    )
    header = policy_header(src, rules)
    header_facts = header.groupBy("policy_key").agg(
        F.lit(True).alias("has_header"),
        F.max(F.coalesce(term_contains(as_of), F.lit(False))).alias("has_in_force_header"),
        F.max(F.coalesce(term_contains(as_of) & is_rated("product", rules), F.lit(False))).alias(
            "product_rated"
        ),
    )
    out = in_force.join(active, "policy_id", "left").join(header_facts, "policy_key", "left")
    return out.select(
        "policy_id",
        "policy_number",
        *[
            F.coalesce(c, F.lit(False)).alias(c)
            for c in ("has_active_location", "has_header", "has_in_force_header", "product_rated")
        ],
    )


def policy_directory(src: Sources) -> DataFrame:
    """One line per policy with product, underwriter name, chosen insured name and name count."""
    base = product_and_underwriter(
        src, src.policies.select("policy_id", "policy_number", "division_id", "underwriter_id")
    )
    names = policy_name_choice(src)
    return base.join(names, "policy_id", "left").select(
        "policy_id",
        "policy_number",
        "product",
        "underwriter",
        F.col("best_name.raw").alias("insured_name"),
        F.coalesce("name_count", F.lit(0)).cast("bigint").alias("name_count"),
    )


def personal_terror_flags(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each policy with its personal-lines terrorism flag."""
    return src.policies.select(
        "policy_id",
        "policy_number",
        personal_terror_flag("policy_number", rules.personal_terror_prefixes).alias("personal_terror"),
    )


def register_coverage(src: Sources) -> DataFrame:
    """Per policy key: whether the register lists it, and how many policies carry it."""
    register = (
        src.policy_register.select(norm("policy_number").alias("policy_key"))
        .distinct()
        .withColumn("in_register", F.lit(True))
    )
    keys = src.policies.groupBy(policy_key().alias("policy_key")).agg(F.count(F.lit(1)).alias("policies"))
    return keys.join(register, "policy_key", "left").select(
        "policy_key", F.coalesce("in_register", F.lit(False)).alias("in_register"), "policies"
    )


def shared_policy_numbers(src: Sources) -> DataFrame:
    """Policy keys held by two or more policies."""
    return (
        src.policies.groupBy(policy_key().alias("policy_key"))
        .agg(
            F.countDistinct("policy_id").alias("policies"),
            F.countDistinct("policy_number").alias("spellings"),
            F.min(F.col("effective_date").cast("date")).alias("first_effective"),
            F.max(F.col("expiration_date").cast("date")).alias("last_expiration"),
        )
        .filter(F.col("policies") > 1)
    )


def policy_location_counts(src: Sources, as_of: dt.date) -> DataFrame:
    """Locations per policy, all and still active at ``as_of``.

    Locations are counted per policy id before the join, so the largest
    policy contributes one pre-aggregated row per task to the shuffle.
    """
    counts = src.risk_locations.groupBy("policy_id").agg(
        F.count(F.lit(1)).alias("locations"),
        F.count(F.when(is_active("removed_at", as_of), F.lit(1))).alias("active_locations"),
    )
    return (
        src.policies.select("policy_id", "policy_number")
        .join(counts, "policy_id", "left")
        .select(
            "policy_id",
            "policy_number",
            F.coalesce("locations", F.lit(0)).cast("bigint").alias("locations"),
            F.coalesce("active_locations", F.lit(0)).cast("bigint").alias("active_locations"),
        )
    )


def location_removals_by_month(src: Sources) -> DataFrame:
    """Locations taken off policies per month, and how many exactly at the month start."""
    month = month_start("removed_at")
    return (
        src.risk_locations.filter(F.col("removed_at").isNotNull())
        .groupBy(month.alias("month"))
        .agg(
            F.count(F.lit(1)).alias("removals"),
            F.count(F.when(F.col("removed_at") == month.cast("timestamp_ntz"), F.lit(1))).alias(
                "at_month_start"
            ),
        )
    )


def policies_without_active_sites(src: Sources, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """In-force rated policies whose every location is removed by ``as_of``.

    Such a policy has location rows but none on it at the cutoff, so it has
    no row on the sheet at all (a policy with no location row at all still
    shows one row without a site).  Locations are counted per policy before
    the join.
    """
    divisions = src.lookup(DIVISION_SET, "description").select(
        F.col("code").alias("division_id"), F.col("description").alias("product")
    )
    sites = src.risk_locations.groupBy("policy_id").agg(
        F.count(F.lit(1)).alias("locations"),
        F.count(F.when(is_active("removed_at", as_of), F.lit(1))).alias("active"),
        F.max("removed_at").alias("last_removed_at"),
    )
    return (
        src.policies.filter(term_contains(as_of))
        .join(divisions, "division_id", "left")
        .filter(is_rated("product", rules))
        .join(sites.filter(F.col("active") == 0), "policy_id")
        .select("policy_id", "policy_number", "product", "locations", "last_removed_at")
    )


def renewal_retention_by_month(src: Sources) -> DataFrame:
    """Expiring policies per month and product, and how many of them were renewed, with and without a gap.

    A policy is renewed by one of the same number that starts and expires later.
    Of the policies that start on one day only the latest expiration matters, so
    a number's possible successors are one short list, however many policies share it.
    """
    divisions = src.lookup(DIVISION_SET, "description").select(
        F.col("code").alias("division_id"), F.col("description").alias("product")
    )
    terms = (
        src.policies.select(
            policy_key().alias("policy_key"),
            "division_id",
            F.col("effective_date").cast("date").alias("starts"),
            F.col("expiration_date").cast("date").alias("expires"),
        )
        .filter("starts <= expires")
        .groupBy("policy_key", "division_id", "starts", "expires")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    successors = (
        terms.groupBy("policy_key", "starts")
        .agg(F.max("expires").alias("expires"))
        .groupBy("policy_key")
        .agg(F.collect_list(F.struct("starts", "expires")).alias("later"))
    )
    renewed = F.expr("exists(later, s -> s.starts > starts AND s.expires > expires)")
    at_once = F.expr("exists(later, s -> s.starts > starts AND s.expires > expires AND s.starts <= date_add(expires, 1))")
    return (
        terms.join(successors, "policy_key")
        .join(divisions, "division_id", "left")
        .groupBy(month_start("expires").alias("month"), "product")
        .agg(
            F.sum("n").alias("expiring"),
            F.sum(F.when(renewed, F.col("n")).otherwise(0)).alias("renewed"),
            F.sum(F.when(at_once, F.col("n")).otherwise(0)).alias("renewed_without_gap"),
        )
    )


def cover_gaps(src: Sources) -> DataFrame:
    """Per policy number, the unbroken runs of days between its terms without cover, and those covered twice or more.

    Terms become a change of cover on their first day and on the day after their last one.  Summed
    in order of days, these give the cover up to the next change; neighbours of one kind make a run.
    """
    start, end = F.col("effective_date").cast("date"), F.col("expiration_date").cast("date")
    terms = src.policies.select(policy_key().alias("policy_key"), start.alias("start"), end.alias("end")).where("start <= end")
    changes = (
        terms.select("policy_key", F.explode(F.array(
            F.struct(F.col("start").alias("day"), F.lit(1).alias("change")),
            F.struct(F.date_add("end", 1).alias("day"), F.lit(-1).alias("change")),
        )).alias("at"))
        .groupBy("policy_key", F.col("at.day").alias("first_day"))
        .agg(F.sum("at.change").alias("change"))
        # Where one policy follows another the next day, nothing changes.
        .where("change <> 0")
    )
    in_order = Window.partitionBy("policy_key").orderBy("first_day")
    cover = F.sum("change").over(in_order)
    spans = changes.select(
        "policy_key",
        "first_day",
        F.lead("first_day").over(in_order).alias("next_day"),
        F.when(cover == 0, "gap").when(cover > 1, "overlap").alias("kind"),
    ).where("next_day IS NOT NULL")
    new_run = (~F.col("kind").eqNullSafe(F.lag("kind").over(in_order))).cast("int")
    runs = spans.withColumn("new_run", new_run).withColumn("run", F.sum("new_run").over(in_order)).where("kind IS NOT NULL")
    return (
        runs.groupBy("policy_key", "run", "kind")
        .agg(F.min("first_day").alias("first_day"), F.max("next_day").alias("next_day"))
        .select(
            "policy_key",
            "kind",
            "first_day",
            F.date_sub("next_day", 1).alias("last_day"),
            F.date_diff("next_day", "first_day").alias("days"),
        )
    )
