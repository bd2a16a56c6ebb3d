"""Data-quality audits of the source extracts.

Each audit explains a way the raw data can change the rate sheet: broken
references, undefined codes, amounts that are not numbers, repeated rows.
All of them pre-aggregate before joining, so a hot key (a policy number with
a tenth of the ledger, a code most rows share) costs one row per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from exposure.functions.columns import is_number_text, label_in, policy_key
from exposure.rules import (
    CONSTRUCTION_LABELS,
    CUSTOM_CLASS_CODE,
    DEFAULT_RULES,
    DIVISION_SET,
    LIMIT_DEFINITION_SET,
    OCCUPANCY_LABELS,
    PROPERTY_DEFINITION_SET,
    UNDERWRITER_SET,
    Rules,
)
from exposure.sources.schemas import ALL_TABLES, SCHEMAS
from exposure.sources.tables import Sources


def source_profile(src: Sources) -> DataFrame:
    """Rows, nulls and distinct non-null values of every column of every source table.

    Each table is unpivoted to (column, value) pairs and counted per value
    (partial aggregation collapses repeated values before the shuffle), then
    per column.
    """
    pairs = []
    for name in ALL_TABLES:
        df = src.table(name)
        cols = [f.name for f in SCHEMAS[name].fields]
        stacked = df.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                        for c in cols
                    ]
                )
            ).alias("p")
        ).select(F.lit(name).alias("table_name"), "p.column_name", "p.value")
        pairs.append(stacked)
    counted = (
        reduce(DataFrame.unionByName, pairs)
        .groupBy("table_name", "column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    stats = counted.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.count("value").alias("distinct_values"),
    )
    catalog = src.spark.createDataFrame(
        [(name, f.name) for name in ALL_TABLES for f in SCHEMAS[name].fields],
        StructType([StructField("table_name", StringType()), StructField("column_name", StringType())]),
    )
    return catalog.join(stats, ["table_name", "column_name"], "left").select(
        "table_name",
        "column_name",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "nulls", "distinct_values")],
    )


def _reference_check(name: str, child: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """One row for a reference: orphan rows and null rows of the child column ``ref``."""
    per_value = child.groupBy("ref").agg(F.count(F.lit(1)).alias("n"))
    parents = parent_keys.select(F.col("key").alias("ref")).distinct().withColumn("found", F.lit(True))
    joined = per_value.join(parents, "ref", "left")
    return joined.agg(
        F.lit(name).alias("reference"),
        F.coalesce(
            F.sum(F.when(F.col("ref").isNotNull() & F.col("found").isNull(), F.col("n"))), F.lit(0)
        ).cast("bigint").alias("orphan_rows"),
        F.coalesce(F.sum(F.when(F.col("ref").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_rows"),
    )


def orphan_references(src: Sources) -> DataFrame:
    """Per reference between source tables, child rows whose value finds no parent."""
    def ref(df: DataFrame, col) -> DataFrame:
        return df.select((F.col(col) if isinstance(col, str) else col).alias("ref"))

    def key(df: DataFrame, col) -> DataFrame:
        return df.select((F.col(col) if isinstance(col, str) else col).alias("key"))

    def codes(code_set: str) -> DataFrame:
        return src.lookup_codes.filter(F.col("code_set") == code_set).select(F.col("code").alias("key"))

    policies = key(src.policies, "policy_id")
    locations = key(src.risk_locations, "location_id")
    parts = key(src.coverage_parts, "coverage_part_id")
    numbers = key(src.policies, policy_key())
    checks = [
        ("risk_locations.policy_id", ref(src.risk_locations, "policy_id"), policies),
        ("coverage_parts.policy_id", ref(src.coverage_parts, "policy_id"), policies),
        ("insured_names.policy_id", ref(src.insured_names, "policy_id"), policies),
        ("addresses.parent_id", ref(src.addresses, "parent_id"), locations),
        ("buildings.location_id", ref(src.buildings, "location_id"), locations),
        ("location_properties.instance_id", ref(src.location_properties, "instance_id"), locations),
        ("policy_limits.coverage_part_id", ref(src.policy_limits, "coverage_part_id"), parts),
        ("deductibles.coverage_part_id", ref(src.deductibles, "coverage_part_id"), parts),
        ("policies.division_id", ref(src.policies, "division_id"), codes(DIVISION_SET)),
        ("policies.underwriter_id", ref(src.policies, "underwriter_id"), codes(UNDERWRITER_SET)),
        (
            "location_properties.definition_id",
            ref(src.location_properties, "definition_id"),
            codes(PROPERTY_DEFINITION_SET),
        ),
        (
            "policy_limits.limit_definition_id",
            ref(src.policy_limits, "limit_definition_id"),
            codes(LIMIT_DEFINITION_SET),
        ),
        ("premium_ledger.policy_number", ref(src.premium_ledger, policy_key()), numbers),
        ("policy_register.policy_number", ref(src.policy_register, policy_key()), numbers),
    ]
    return reduce(DataFrame.unionByName, [_reference_check(*c) for c in checks])


def unknown_building_codes(src: Sources) -> DataFrame:
    """Occupancy and construction codes outside the class tables, with row counts."""
    occupancy = sorted([*OCCUPANCY_LABELS, CUSTOM_CLASS_CODE])
    construction = sorted([*CONSTRUCTION_LABELS, CUSTOM_CLASS_CODE])
    pairs = src.buildings.select(
        F.explode(
            F.array(
                F.struct(F.lit("occupancy").alias("code_kind"), F.col("occupancy_code").alias("code")),
                F.struct(F.lit("construction").alias("code_kind"), F.col("construction_code").alias("code")),
            )
        ).alias("p")
    ).select("p.code_kind", "p.code")
    unknown = F.col("code").isNotNull() & (
        ((F.col("code_kind") == "occupancy") & ~F.col("code").isin(occupancy))
        | ((F.col("code_kind") == "construction") & ~F.col("code").isin(construction))
    )
    return pairs.filter(unknown).groupBy("code_kind", "code").agg(F.count(F.lit(1)).alias("rows"))


def amount_attribute_ids(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    names = [
        rules.contents_attribute,
        rules.eq_limit_attribute,
        rules.ws_limit_attribute,
        rules.flood_limit_attribute,
    ]
    return (
        src.lookup(PROPERTY_DEFINITION_SET, "description")
        .filter(label_in("description", names))
        .select(F.col("code").alias("definition_id"))
    )


def attribute_value_audit(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Amount attributes whose text is not a number."""
    return (
        src.location_properties.join(amount_attribute_ids(src, rules), "definition_id", "left_semi")
        .filter(F.col("value").isNotNull() & ~is_number_text("value"))
        .groupBy("instance_id", "definition_id", "value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def duplicate_buildings(src: Sources) -> DataFrame:
    """Locations with several building rows: all rows and distinct rows (description ignored)."""
    cols = [c for c in src.buildings.columns if c != "description"]
    per_row = src.buildings.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy("location_id")
        .agg(F.sum("n").cast(LongType()).alias("building_rows"), F.count(F.lit(1)).alias("distinct_buildings"))
        .filter(F.col("building_rows") > 1)
    )


def deductible_label_audit(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Deductible labels the sheet does not recognise, with their rows, parts and total amount.

    A label outside the policy, flood, earthquake and windstorm labels never
    reaches the sheet; a renamed label shows up here before its amounts
    silently drop out.  Labels are compared lower-cased without trailing
    spaces; null labels form their own row.
    """
    known = [
        *rules.policy_deductible_labels,
        *rules.flood_deductible_labels,
        *rules.eq_deductible_labels,
        *rules.ws_deductible_labels,
    ]
    unknown = src.deductibles.filter(F.col("description").isNull() | ~label_in("description", known))
    return unknown.groupBy(F.lower(F.rtrim("description")).alias("label")).agg(
        F.count(F.lit(1)).alias("deductibles"),
        F.countDistinct("coverage_part_id").alias("coverage_parts"),
        F.sum("amount").cast("decimal(29,4)").alias("total_amount"),
    )
