"""Coverage operators: limits, deductibles, terrorism flags, header lines and shares.

All policy-level blocks are keyed by ``policy_key`` (the policy number
lower-cased, trailing spaces removed), because the sheet joins them to
locations by number: policies that share a number pool their values.

The limit, header, share, flag and flood-gate blocks all start from one
plan, ``limit_rows``; Spark reuses its scans and shuffles across the blocks
of one sheet instead of reading the limit tables once per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposure.functions.columns import (
    guarded_percent,
    label_in,
    norm,
    policy_key,
    underwriter_name,
    whole_amount,
)
from exposure.rules import DEFAULT_RULES, DIVISION_SET, LIMIT_DEFINITION_SET, UNDERWRITER_SET, Rules
from exposure.sources.tables import Sources


def limit_definitions(src: Sources) -> DataFrame:
    return src.lookup(LIMIT_DEFINITION_SET, "description").select(
        F.col("code").alias("limit_definition_id"),
        F.col("description").alias("limit_kind"),
        F.lit(True).alias("limit_defined"),
    )


def policy_parts(src: Sources) -> DataFrame:
    """Coverage parts whose policy exists, with the policy id and key."""
    policies = src.policies.select("policy_id", policy_key().alias("policy_key"))
    return src.coverage_parts.select("coverage_part_id", "policy_id").join(policies, "policy_id")


def limit_rows(src: Sources) -> DataFrame:
    """Every limit on a coverage part of an existing policy, with its kind.

    ``limit_defined`` is true when the kind's code is on the code list, even if
    the list has no description for it, and null otherwise.
    """
    limits = src.policy_limits.join(limit_definitions(src), "limit_definition_id", "left")
    return src.shuffled_if_large(limits, "policy_limits").join(policy_parts(src), "coverage_part_id")


def limit_facts(src: Sources) -> DataFrame:
    """Every policy limit resolved to its policy, coverage part and defined kind of limit."""
    return limit_rows(src).filter("limit_defined").select(
        "policy_limit_id",
        "policy_id",
        "policy_key",
        "coverage_part_id",
        "limit_kind",
        "amount",
        "full_quota_amount",
        "description",
        "is_not_covered",
    )


def part_limit_flags(limits: DataFrame) -> DataFrame:
    """Per coverage part with a limit: whether any of its limits has a defined kind.

    ``limits`` carries ``coverage_part_id`` and ``limit_defined`` (null when
    the kind is undefined).
    """
    return (
        limits.groupBy("coverage_part_id")
        .agg(F.max(F.coalesce("limit_defined", F.lit(False))).alias("has_defined_limit"))
        .withColumn("has_limit", F.lit(True))
    )


def raw_limit_kinds(src: Sources) -> DataFrame:
    """Every limit row with its kind, whether or not its part or policy exists."""
    limits = src.policy_limits.select("coverage_part_id", "limit_definition_id")
    return src.shuffled_if_large(limits.join(limit_definitions(src), "limit_definition_id", "left"), "policy_limits")


def policies_with_defined_limit(src: Sources) -> DataFrame:
    """Ids of policies with at least one limit of a defined kind on any coverage part."""
    return limit_rows(src).filter("limit_defined").select("policy_id").distinct()


def located_policy_ids(src: Sources) -> DataFrame:
    """Ids of policies holding at least one location row, removed or not."""
    return src.risk_locations.select("policy_id").distinct()


def deductible_facts(src: Sources) -> DataFrame:
    """Each deductible with its policy key and whether its own part carries a (defined) limit.

    Only the limits of the deductible's own part count; a part is flagged
    once, from the limit rows aggregated per part.
    """
    flags = src.shuffled_if_large(part_limit_flags(limit_rows(src)), "policy_limits")
    return (
        src.deductibles.join(policy_parts(src), "coverage_part_id")
        .join(flags, "coverage_part_id", "left")
        .select(
            "deductible_id",
            "policy_key",
            "coverage_part_id",
            F.col("description").alias("label"),
            "amount",
            F.coalesce("has_limit", F.lit(False)).alias("has_limit"),
            F.coalesce("has_defined_limit", F.lit(False)).alias("has_defined_limit"),
        )
    )


def policy_deductibles(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Largest policy, flood, earthquake and windstorm deductible per policy number.

    Policy, flood and windstorm deductibles count only when their own part
    has a limit of a defined kind; earthquake deductibles when it has any
    limit.  One conditional aggregation covers all four.
    """
    facts = deductible_facts(src)

    def largest(labels, gate):
        return whole_amount(F.max(F.when(label_in("label", labels) & F.col(gate), F.col("amount"))))

    out = facts.groupBy("policy_key").agg(
        largest(rules.policy_deductible_labels, "has_defined_limit").alias("policy_deductible"),
        largest(rules.flood_deductible_labels, "has_defined_limit").alias("flood_deductible"),
        largest(rules.eq_deductible_labels, "has_limit").alias("eq_deductible"),
        largest(rules.ws_deductible_labels, "has_defined_limit").alias("ws_deductible"),
    )
    return out.filter(
        F.col("policy_deductible").isNotNull()
        | F.col("flood_deductible").isNotNull()
        | F.col("eq_deductible").isNotNull()
        | F.col("ws_deductible").isNotNull()
    )


def terrorism_flags(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every distinct TRIA and terrorism answer per policy number ('Y' unless marked not covered)."""
    kind = (
        F.when(label_in("limit_kind", [rules.tria_kind]), F.lit("tria"))
        .when(label_in("limit_kind", [rules.terrorism_kind]), F.lit("terror"))
    )
    flag = F.when(F.col("is_not_covered") == F.lit(True), F.lit("N")).otherwise(F.lit("Y"))
    return (
        limit_rows(src)
        .filter(label_in("limit_kind", [rules.tria_kind, rules.terrorism_kind]))
        .join(located_policy_ids(src), "policy_id", "left_semi")
        .select("policy_key", kind.alias("kind"), flag.alias("flag"))
        .distinct()
    )


def conflicting_terror_flags(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Policy numbers whose TRIA or terrorism limits disagree."""
    return (
        terrorism_flags(src, rules)
        .groupBy("policy_key", "kind")
        .agg(F.countDistinct("flag").alias("answers"))
        .filter(F.col("answers") > 1)
        .select("policy_key", "kind")
    )


def chosen_name(name: str = "name"):
    """Sort key of an insured name: lower-cased without trailing spaces, then raw."""
    return F.when(F.col(name).isNotNull(), F.struct(norm(name).alias("k"), F.col(name).alias("raw")))


def policy_name_choice(src: Sources) -> DataFrame:
    """Per policy, the greatest insured name and the number of name rows."""
    return src.insured_names.groupBy("policy_id").agg(
        F.max(chosen_name("name")).alias("best_name"), F.count(F.lit(1)).alias("name_count")
    )


def product_and_underwriter(src: Sources, policies: DataFrame) -> DataFrame:
    """Adds ``product`` and ``underwriter`` text to rows carrying division and underwriter ids."""
    divisions = src.lookup(DIVISION_SET, "description").select(
        F.col("code").alias("division_id"), F.col("description").alias("product")
    )
    underwriters = src.lookup(UNDERWRITER_SET, "first_name", "last_name").select(
        F.col("code").alias("underwriter_id"), "first_name", "last_name"
    )
    return (
        policies.join(divisions, "division_id", "left")
        .join(underwriters, "underwriter_id", "left")
        .withColumn("underwriter", underwriter_name("first_name", "last_name"))
        .drop("first_name", "last_name")
    )


HEADER_COLUMNS = (
    "policy_key",
    "policy_limit",
    "excess",
    "effective_date",
    "expiration_date",
    "product",
    "underwriter",
)


def policy_header(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct header lines per policy number with the chosen insured name.

    Each (located policy, 'Policy Limit' limit) pair gives a line.  Names are
    reduced to one choice per policy before the join, so the grouping sees
    at most one name row per contributing policy.
    """
    policy_limits = (
        limit_rows(src)
        .filter(label_in("limit_kind", [rules.policy_limit_kind]))
        .join(located_policy_ids(src), "policy_id", "left_semi")
        .select("policy_id", "amount")
    )
    policies = product_and_underwriter(
        src,
        src.policies.select(
            "policy_id",
            policy_key().alias("policy_key"),
            F.col("attachment_point").alias("excess"),
            F.col("effective_date").cast("date").alias("effective_date"),
            F.col("expiration_date").cast("date").alias("expiration_date"),
            "division_id",
            "underwriter_id",
        ),
    )
    lines = policies.join(src.shuffled_if_large(policy_limits, "policy_limits"), "policy_id").withColumn("policy_limit", whole_amount("amount"))
    names = policy_name_choice(src).select("policy_id", "best_name")
    return (
        lines.join(names, "policy_id", "left")
        .groupBy(*HEADER_COLUMNS)
        .agg(F.max("best_name").alias("best_name"))
        .select(*HEADER_COLUMNS, F.col("best_name.raw").alias("insured_name"))
    )


def share_percent(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct shares of the 'Policy Limit' layers per policy number, as a percent of the full quota.

    The limit row's own description selects the layer; its kind does not matter.
    """
    return (
        limit_rows(src)
        .filter(label_in("description", [rules.share_limit_description]))
        .select("policy_key", guarded_percent("amount", "full_quota_amount").alias("share_percent"))
        .distinct()
    )


def deductibles_without_limits(src: Sources) -> DataFrame:
    """Deductibles ignored by the sheet because their part has no limit, or only undefined ones."""
    flags = part_limit_flags(raw_limit_kinds(src))
    reason = (
        F.when(F.col("has_limit").isNull(), F.lit("no_limit"))
        .when(~F.col("has_defined_limit"), F.lit("undefined_limit_only"))
    )
    return (
        src.deductibles.join(flags, "coverage_part_id", "left")
        .select("deductible_id", "coverage_part_id", "description", "amount", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )
