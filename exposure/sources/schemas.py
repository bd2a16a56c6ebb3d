"""Declared schemas of the policy-administration extracts and the premium ledger.

Every reader applies these schemas instead of trusting the file footer, so a
changed extract fails loudly at the scan rather than deep inside a join.
``REQUIRED`` lists the columns each table promises never to hold null.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(19, 4)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    "policies": _schema(
        ("policy_id", LongType()),
        ("policy_number", StringType()),
        ("effective_date", TimestampNTZType()),
        ("expiration_date", TimestampNTZType()),
        ("attachment_point", MONEY),
        ("division_id", LongType()),
        ("underwriter_id", LongType()),
    ),
    "risk_locations": _schema(
        ("location_id", LongType()),
        ("policy_id", LongType()),
        ("sequence", IntegerType()),
        ("removed_at", TimestampNTZType()),
    ),
    "addresses": _schema(
        ("parent_id", LongType()),
        ("street", StringType()),
        ("suite", StringType()),
        ("city", StringType()),
        ("state", StringType()),
        ("postal_code", StringType()),
        ("country_code", StringType()),
    ),
    "buildings": _schema(
        ("location_id", LongType()),
        ("year_built", IntegerType()),
        ("number_of_stories", IntegerType()),
        ("occupancy_code", IntegerType()),
        ("occupancy_custom", StringType()),
        ("construction_code", IntegerType()),
        ("construction_custom", StringType()),
        ("description", StringType()),
    ),
    "location_properties": _schema(
        ("instance_id", LongType()),
        ("definition_id", LongType()),
        ("value", StringType()),
    ),
    "coverage_parts": _schema(
        ("coverage_part_id", LongType()),
        ("policy_id", LongType()),
    ),
    "policy_limits": _schema(
        ("policy_limit_id", LongType()),
        ("coverage_part_id", LongType()),
        ("limit_definition_id", LongType()),
        ("amount", MONEY),
        ("full_quota_amount", MONEY),
        ("description", StringType()),
        ("is_not_covered", BooleanType()),
    ),
    "deductibles": _schema(
        ("deductible_id", LongType()),
        ("coverage_part_id", LongType()),
        ("description", StringType()),
        ("amount", MONEY),
    ),
    "insured_names": _schema(
        ("policy_insured_id", LongType()),
        ("policy_id", LongType()),
        ("name", StringType()),
    ),
    "premium_ledger": _schema(
        ("policy_number", StringType()),
        ("booked_at", TimestampNTZType()),
        ("loaded_at", TimestampNTZType()),
        ("data_source", StringType()),
        ("amount_type", StringType()),
        ("amount", MONEY),
    ),
    "policy_register": _schema(
        ("policy_number", StringType()),
    ),
    "lookup_codes": _schema(
        ("code_set", StringType()),
        ("code", LongType()),
        ("description", StringType()),
        ("first_name", StringType()),
        ("last_name", StringType()),
    ),
}

# Columns each table promises never to leave null.
REQUIRED: dict[str, tuple[str, ...]] = {
    "policies": ("policy_id", "policy_number"),
    "risk_locations": ("location_id", "policy_id"),
    "addresses": ("parent_id",),
    "buildings": ("location_id",),
    "location_properties": ("definition_id", "instance_id"),
    "coverage_parts": ("coverage_part_id", "policy_id"),
    "policy_limits": ("coverage_part_id", "limit_definition_id", "policy_limit_id"),
    "deductibles": ("coverage_part_id", "deductible_id"),
    "insured_names": ("policy_id", "policy_insured_id"),
    "premium_ledger": ("booked_at", "loaded_at", "policy_number"),
    "policy_register": ("policy_number",),
    "lookup_codes": ("code", "code_set"),
}

POLICY_ADMIN_TABLES = (
    "policies",
    "risk_locations",
    "addresses",
    "buildings",
    "location_properties",
    "lookup_codes",
    "coverage_parts",
    "policy_limits",
    "deductibles",
    "insured_names",
)
LEDGER_TABLES = ("premium_ledger", "policy_register")
ALL_TABLES = POLICY_ADMIN_TABLES + LEDGER_TABLES
