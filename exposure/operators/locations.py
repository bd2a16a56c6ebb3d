"""Location-level operators: the active-location spine and location attributes.

The spine answers "which sites does each policy insure at the valuation
date"; the attribute operators turn name/value rows into per-location amounts
(contents, earthquake, windstorm and flood limits).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposure.functions.columns import (
    clip_text,
    cutoff,
    decode_class,
    label_in,
    norm,
    street_line,
    text_amount,
    whole_amount,
)
from exposure.rules import DEFAULT_RULES, PROPERTY_DEFINITION_SET, Rules
from exposure.sources.tables import Sources

SITE_COLUMNS = (
    "street",
    "suite",
    "city",
    "state",
    "postal_code",
    "country_code",
)
BUILDING_COLUMNS = (
    "year_built",
    "number_of_stories",
    "occupancy_code",
    "occupancy_custom",
    "construction_code",
    "construction_custom",
)
SPINE_COLUMNS = ("policy_number", "location_id", "location_number", *SITE_COLUMNS, *BUILDING_COLUMNS)


def is_active(removed_at: str, as_of: dt.date):
    """A location is on its policy unless removed at or before the cutoff (midnight)."""
    return F.col(removed_at).isNull() | (F.col(removed_at) > cutoff(as_of))


def active_locations(src: Sources, as_of: dt.date) -> DataFrame:
    """Locations still on their policy at ``as_of`` (removed strictly after midnight)."""
    return src.risk_locations.filter(is_active("removed_at", as_of)).select(
        "location_id", "policy_id", F.col("sequence").alias("location_number")
    )


def located_locations(src: Sources) -> DataFrame:
    """Locations whose policy exists, with the policy id (one row per location)."""
    policies = src.policies.select("policy_id")
    return src.risk_locations.join(policies, "policy_id", "left_semi")


def policy_sites(src: Sources, as_of: dt.date) -> DataFrame:
    """Policies with their active locations: ``policy_id``, ``policy_number``, ``location_id``, ``location_number``."""
    return active_locations(src, as_of).join(src.policies.select("policy_id", "policy_number"), "policy_id")


def policies_without_locations(src: Sources) -> DataFrame:
    """``policy_id`` and ``policy_number`` of policies that never had a location."""
    policies = src.policies.select("policy_id", "policy_number")
    return policies.join(src.risk_locations.select("policy_id"), "policy_id", "left_anti")


def with_address(src: Sources, sites: DataFrame) -> DataFrame:
    """``sites`` with each of their addresses; empty columns where there is none."""
    return sites.join(src.addresses.select(F.col("parent_id").alias("location_id"), *SITE_COLUMNS), "location_id", "left")


def spine_rows(src: Sources, as_of: dt.date) -> DataFrame:
    """Policies with their active locations, addresses and buildings, not yet deduplicated.

    Locations meet their policy first, while their rows are narrow, so neither
    removed sites nor those of unknown policies reach the address and building
    joins.  A policy that has no location at all keeps one row with null
    location columns; a policy whose locations are all removed has none.
    """
    buildings = src.buildings.select("location_id", *BUILDING_COLUMNS)
    sited = with_address(src, policy_sites(src, as_of)).join(buildings, "location_id", "left")
    return sited.unionByName(policies_without_locations(src), allowMissingColumns=True)


def location_spine(src: Sources, as_of: dt.date) -> DataFrame:
    """Every policy with its active locations, addresses and buildings, one row per distinct combination."""
    return spine_rows(src, as_of).select(*SPINE_COLUMNS).distinct()


def location_street_lines(src: Sources) -> DataFrame:
    """One street line per address row: street, a space, then the suite."""
    return src.addresses.select("parent_id", street_line("street", "suite").alias("street_line"))


def building_classes(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Occupancy and construction labels of every building row."""
    return src.buildings.select(
        "location_id",
        occupancy_type(rules).alias("occupancy_type"),
        construction_type(rules).alias("construction_type"),
        F.col("construction_code").alias("construction_type_code"),
    )


def occupancy_type(rules: Rules = DEFAULT_RULES):
    label = decode_class("occupancy_code", "occupancy_custom", rules.occupancy_labels)
    return clip_text(label, rules.occupancy_width)


def construction_type(rules: Rules = DEFAULT_RULES):
    return decode_class("construction_code", "construction_custom", rules.construction_labels)


def location_attribute_values(src: Sources) -> DataFrame:
    """Attribute rows resolved to their location, policy and attribute name."""
    definitions = src.lookup(PROPERTY_DEFINITION_SET, "description").select(
        F.col("code").alias("definition_id"), F.col("description").alias("attribute_name")
    )
    locations = located_locations(src).select(F.col("location_id").alias("instance_id"), "policy_id")
    return (
        src.location_properties.join(definitions, "definition_id")
        .join(locations, "instance_id")
        .select(
            F.col("instance_id").alias("location_id"),
            "policy_id",
            "definition_id",
            "attribute_name",
            "value",
        )
    )


def is_populated(value: str = "value"):
    """An attribute value counts when it is not null and not the bare text '0'."""
    return F.col(value).isNotNull() & (F.rtrim(F.col(value)) != F.lit("0"))


def populated_attribute_values(src: Sources) -> DataFrame:
    """Attribute rows that carry a value: not null and not the bare text zero."""
    return src.location_properties.filter(is_populated("value"))


def attribute_kinds(src: Sources, rules: Rules) -> DataFrame:
    """Definition ids of the four amount attributes, tagged with their kind."""
    names = {
        "contents": rules.contents_attribute,
        "eq": rules.eq_limit_attribute,
        "ws": rules.ws_limit_attribute,
        "flood": rules.flood_limit_attribute,
    }
    kind = None
    for key, name in names.items():
        test = label_in("description", [name])
        kind = F.when(test, F.lit(key)) if kind is None else kind.when(test, F.lit(key))
    return (
        src.lookup(PROPERTY_DEFINITION_SET, "description")
        .select(F.col("code").alias("definition_id"), kind.alias("kind"))
        .filter(F.col("kind").isNotNull())
    )


def attribute_maxima(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One pass over the attribute rows: per location, the greatest values of each amount attribute.

    ``*_text`` columns hold the greatest value compared as text (code
    points); ``*_number`` columns the greatest converted value.  Flood uses
    populated values only.  Partial aggregation runs before the shuffle, so a
    location with many edits sends one row per task.
    """
    rows = src.location_properties.join(attribute_kinds(src, rules), "definition_id").select(
        F.col("instance_id").alias("location_id"), "kind", "value"
    )
    fail = rules.bad_number_fails
    aggs = []
    for key in ("contents", "eq", "ws"):
        picked = F.when(F.col("kind") == key, F.col("value"))
        aggs.append(F.max(picked).alias(f"{key}_text"))
        aggs.append(F.max(text_amount(picked, fail)).alias(f"{key}_number"))
    flood = F.when((F.col("kind") == "flood") & is_populated("value"), F.col("value"))
    aggs.append(F.max(text_amount(flood, fail)).alias("flood_number"))
    aggs.append(F.max(F.when(flood.isNotNull(), F.lit(True))).alias("has_flood_value"))
    return rows.groupBy("location_id").agg(*aggs)


def peril_columns(rules: Rules = DEFAULT_RULES) -> list:
    """Contents, EQ and WS limit expressions over the columns of ``attribute_maxima``."""
    def pick(key: str):
        if rules.numeric_max:
            return F.col(f"{key}_number")
        return text_amount(F.col(f"{key}_text"), rules.bad_number_fails)

    return [pick("contents").alias("contents"), pick("eq").alias("eq_limit"), pick("ws").alias("ws_limit")]


def peril_values(maxima: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Contents, EQ and WS limits of a location from its attribute maxima."""
    return maxima.select("location_id", *peril_columns(rules))


def location_peril_attributes(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per location whose policy exists: contents, EQ and WS limits from its attributes."""
    locations = located_locations(src).select("location_id")
    values = peril_values(attribute_maxima(src, rules), rules)
    return locations.join(values, "location_id", "left")


def flood_gate_policies(src: Sources) -> DataFrame:
    """Per policy: in the register, holding a defined limit, and both."""
    from exposure.operators.coverage import policies_with_defined_limit

    register = src.policy_register.select(norm("policy_number").alias("policy_key")).distinct()
    keyed = src.policies.select("policy_id", norm("policy_number").alias("policy_key"))
    listed = keyed.join(register.withColumn("in_register", F.lit(True)), "policy_key", "left")
    defined = policies_with_defined_limit(src).withColumn("has_defined_limit", F.lit(True))
    out = listed.join(defined, "policy_id", "left").select(
        "policy_id",
        F.coalesce("in_register", F.lit(False)).alias("in_register"),
        F.coalesce("has_defined_limit", F.lit(False)).alias("has_defined_limit"),
    )
    return out.withColumn("passes", F.col("in_register") & F.col("has_defined_limit"))


def location_flood_limits(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per gated location, the greatest populated flood-limit attribute."""
    gate = flood_gate_policies(src).filter("passes").select("policy_id")
    locations = src.risk_locations.join(gate, "policy_id", "left_semi").select("location_id")
    maxima = attribute_maxima(src, rules).filter("has_flood_value")
    return maxima.join(locations, "location_id", "left_semi").select(
        "location_id", F.col("flood_number").alias("flood_limit")
    )


def flood_limit_total(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per location, the rounded sum of its policy's flood limits.

    Limits are summed per policy first, so a policy with many locations
    joins one row per location instead of one per limit.
    """
    from exposure.operators.coverage import limit_facts

    from exposure.operators.skew import hot_keys, salted_join, sites_per_policy, skew_settings

    per_policy = (
        limit_facts(src)
        .filter(label_in("limit_kind", [rules.flood_limit_kind]))
        .groupBy("policy_id")
        .agg(F.sum("amount").alias("total"))
    )
    locations = located_locations(src).select("location_id", "policy_id")
    threshold, buckets = skew_settings(src.spark)
    if threshold > 0:
        hot = hot_keys(sites_per_policy(src.risk_locations), ["policy_id"], threshold)
        joined = salted_join(locations, per_policy, ["policy_id"], hot, "location_id", buckets)
    else:
        joined = locations.join(per_policy, "policy_id")
    return joined.select("location_id", whole_amount("total").alias("flood_limit_total"))


def attribute_text_conflicts(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per location and amount attribute, where the text maximum differs from the numeric one."""
    names = [rules.contents_attribute, rules.eq_limit_attribute, rules.ws_limit_attribute]
    wanted = [n.lower().rstrip(" ") for n in names]
    definitions = (
        src.lookup(PROPERTY_DEFINITION_SET, "description")
        .select(F.col("code").alias("definition_id"), norm("description").alias("attribute_name"))
        .filter(F.col("attribute_name").isin(wanted))
    )
    grouped = (
        src.location_properties.join(definitions, "definition_id")
        .groupBy(F.col("instance_id").alias("location_id"), "attribute_name")
        .agg(
            text_amount(F.max("value")).alias("text_max"),
            F.max(text_amount("value")).alias("numeric_max"),
        )
    )
    return grouped.filter(~F.col("text_max").eqNullSafe(F.col("numeric_max")))
