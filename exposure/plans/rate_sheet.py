"""The finance rate sheet.

For each policy in force at a month-start valuation date the sheet lists its
insured locations with building details, limits, deductibles, peril limits,
premium and terrorism cover.

The plan is built in two halves that can be run together (``rate_sheet``)
or through a written staging table (``plans.history.rate_sheet_staged``):

* ``sheet_rows`` joins the location spine to the location-level blocks
  (attributes) by location id and then to the policy-level blocks by policy
  key.  Narrow location rows are shuffled by policy id and location id; the
  wide rows are shuffled once, by policy key.
* ``finish_sheet`` keeps in-force rows of rated products, decodes and casts
  the output columns, removes duplicate rows and sorts.

When both halves run as one plan, Catalyst pushes the in-force and product
filters through the inner header join into the header block, so expired
policies never reach the wide join.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from exposure.functions.columns import (
    WHOLE,
    date_lit,
    flag_or_no,
    label_in,
    label_is,
    norm,
    personal_terror_flag,
    street_line,
)
from exposure.operators.coverage import (
    located_policy_ids,
    policies_with_defined_limit,
    policy_deductibles,
    policy_header,
    share_percent,
    terrorism_flags,
)
from exposure.operators.locations import (
    BUILDING_COLUMNS,
    SITE_COLUMNS,
    attribute_maxima,
    construction_type,
    is_active,
    occupancy_type,
    peril_columns,
    policies_without_locations,
    policy_sites,
)
from exposure.operators.premium import policy_premium
from exposure.operators.skew import HOT_FLAG, hot_keys, salted_join, sites_per_policy, skew_settings
from exposure.rules import DEFAULT_RULES, Rules
from exposure.sources.tables import Sources, read_stored


SORT_COLUMNS = ("policy_number", "location_number", "location_id")

# Output types of the sheet, in column order.
_TEXT, _DATE, _INT, _LONG = StringType(), DateType(), IntegerType(), LongType()
_WHOLE, _MONEY, _PREMIUM = DecimalType(18, 0), DecimalType(19, 4), DecimalType(29, 4)
SHEET_SCHEMA = StructType(
    [
        StructField(name, dtype)
        for name, dtype in (
            ("policy_number", _TEXT),
            ("insured_name", _TEXT),
            ("effective_date", _DATE),
            ("expiration_date", _DATE),
            ("product", _TEXT),
            ("underwriter", _TEXT),
            ("location_number", _INT),
            ("location_id", _LONG),
            ("street", _TEXT),
            ("city", _TEXT),
            ("state", _TEXT),
            ("postal_code", _TEXT),
            ("country_code", _TEXT),
            ("year_built", _INT),
            ("number_of_stories", _INT),
            ("occupancy_type", _TEXT),
            ("construction_type", _TEXT),
            ("construction_type_code", _INT),
            ("currency", _TEXT),
            ("policy_limit", _WHOLE),
            ("part_of_limit", DecimalType(19, 6)),
            ("excess", _MONEY),
            ("policy_deductible", _WHOLE),
            ("gross_policy_premium", _PREMIUM),
            ("net_policy_premium", _PREMIUM),
            ("contents", _WHOLE),
            ("eq_limit", _WHOLE),
            ("eq_deductible", _WHOLE),
            ("ws_limit", _WHOLE),
            ("ws_deductible", _WHOLE),
            ("flood_limit", _WHOLE),
            ("flood_deductible", _WHOLE),
            ("include_terror", _TEXT),
            ("include_tria", _TEXT),
            ("personal_terror", _TEXT),
        )
    ]
)
SHEET_COLUMNS = tuple(SHEET_SCHEMA.fieldNames())


def gated_policies(src: Sources) -> DataFrame:
    """Policies with their number and whether their locations may carry a flood limit.

    The flood gate needs the number in the business-unit register (compared
    as a key) and at least one limit of a defined kind on the policy.
    """
    register = (
        src.policy_register.select(norm("policy_number").alias("policy_key"))
        .distinct()
        .withColumn("listed", F.lit(True))
    )
    defined = src.shuffled_if_large(policies_with_defined_limit(src), "policy_limits").withColumn("defined", F.lit(True))
    return (
        src.policies.select("policy_id", "policy_number", norm("policy_number").alias("policy_key"))
        .join(register, "policy_key", "left")
        .join(defined, "policy_id", "left")
        .select(
            "policy_id",
            "policy_number",
            "policy_key",
            (F.coalesce("listed", F.lit(False)) & F.coalesce("defined", F.lit(False))).alias("flood_gate"),
        )
    )


@dataclass(frozen=True)
class SheetBlocks:
    """The blocks of the sheet that do not depend on the valuation date.

    Computing them once and reusing them across valuation dates (a monthly
    backfill, a month-to-month comparison) saves re-aggregating the limit,
    deductible and attribute tables for every date; ``written`` stores them
    in a shared folder so each later date starts from the stored tables.
    """

    policies: DataFrame  # policy_id, policy_number, policy_key, flood_gate
    perils: DataFrame  # location_id, contents, eq_limit, ws_limit, flood_number, has_flood_value
    header: DataFrame
    share: DataFrame
    tria: DataFrame
    terror: DataFrame
    deductibles: DataFrame

    def written(self, spark, folder: str) -> SheetBlocks:
        """Write every block under ``folder`` (replacing earlier copies) and read them back."""
        stored = {}
        for name in self.__dataclass_fields__:
            path = f"{folder.rstrip('/')}/{name}"
            getattr(self, name).write.mode("overwrite").parquet(path)
            stored[name] = read_stored(spark, path)
        return SheetBlocks(**stored)


def sheet_blocks(src: Sources, rules: Rules = DEFAULT_RULES) -> SheetBlocks:
    """The date-independent blocks, as lazy DataFrames."""
    maxima = attribute_maxima(src, rules)
    flags = terrorism_flags(src, rules)

    def of_limits(block: DataFrame) -> DataFrame:
        return src.shuffled_if_large(block, "policy_limits")

    return SheetBlocks(
        policies=src.shuffled_if_large(gated_policies(src), "policies"),
        perils=src.shuffled_if_large(
            maxima.select("location_id", *peril_columns(rules), "flood_number", "has_flood_value"), "location_properties"
        ),
        header=of_limits(policy_header(src, rules)),
        share=of_limits(share_percent(src, rules)),
        tria=of_limits(flags.filter(F.col("kind") == "tria").select("policy_key", F.col("flag").alias("include_tria"))),
        terror=of_limits(flags.filter(F.col("kind") == "terror").select("policy_key", F.col("flag").alias("include_terror"))),
        deductibles=of_limits(policy_deductibles(src, rules)),
    )


def located_spine(
    src: Sources, as_of: dt.date, rules: Rules = DEFAULT_RULES, blocks: SheetBlocks | None = None
) -> DataFrame:
    """Spine rows with the location-level blocks (attribute amounts) attached.

    Active locations are joined to their policy first, and only then to
    addresses, buildings and attribute maxima by location id, so removed
    sites never reach the wide joins.  Policies with no location at all
    keep one row with empty site columns; a policy whose locations are all
    removed has no row.
    """
    blocks = blocks or sheet_blocks(src, rules)
    locations = src.risk_locations.filter(is_active("removed_at", as_of)).select(
        "location_id", "policy_id", F.col("sequence").alias("location_number")
    )
    threshold, buckets = skew_settings(src.spark)
    if threshold > 0:
        hot = hot_policy_ids(src, as_of, threshold)
        policy_sites = salted_join(locations, blocks.policies, ["policy_id"], hot, "location_id", buckets)
    else:
        policy_sites = blocks.policies.join(locations, "policy_id")
    addresses = src.addresses.select(F.col("parent_id").alias("location_id"), *SITE_COLUMNS)
    buildings = src.buildings.select("location_id", *BUILDING_COLUMNS)
    located = (
        policy_sites.join(addresses, "location_id", "left")
        .join(buildings, "location_id", "left")
        .join(blocks.perils, "location_id", "left")
    )
    # Policies without any location row stay on the spine with empty site columns.
    bare = (
        blocks.policies.select("policy_id", "policy_number", "policy_key")
        .join(located_policy_ids(src), "policy_id", "left_anti")
    )
    spine = located.unionByName(bare, allowMissingColumns=True)
    flood = F.when(F.col("flood_gate") & F.col("has_flood_value"), F.col("flood_number"))
    return spine.withColumn("flood_limit", flood).drop(
        "flood_number", "has_flood_value", "flood_gate", "policy_id"
    )


def sheet_rows(
    src: Sources, as_of: dt.date, rules: Rules = DEFAULT_RULES, blocks: SheetBlocks | None = None
) -> DataFrame:
    """Stage one: every spine row joined to all of its policy-level blocks, unfiltered.

    The header is required (inner join); shares, flags, premium and
    deductibles are optional.  Header, share and flag blocks may hold several
    rows per key, and each combination is a row, as on the sheet.
    """
    blocks = blocks or sheet_blocks(src, rules)
    spine = located_spine(src, as_of, rules, blocks)
    policy = policy_block(src, as_of, rules, blocks)
    # Numbers of policies holding many active sites are spread over several tasks.
    threshold, buckets = skew_settings(src.spark)
    if threshold <= 0:
        return spine.join(policy, "policy_key")
    hot = hot_policy_keys(src, as_of, threshold)
    return salted_join(spine, policy, ["policy_key"], hot, "location_id", buckets)


def policy_block(
    src: Sources, as_of: dt.date, rules: Rules = DEFAULT_RULES, blocks: SheetBlocks | None = None
) -> DataFrame:
    """Everything the sheet knows about a policy number, one row per combination.

    Header lines (required) times shares, TRIA and terrorism answers (each
    optional), with premium and deductibles (at most one row each).  The
    blocks are small per key, so they are combined here and the wide spine
    joins the result once.
    """
    blocks = blocks or sheet_blocks(src, rules)
    premium = policy_premium(src, as_of, rules).select(
        "policy_key",
        F.col("gross_premium").alias("gross_policy_premium"),
        F.col("net_premium").alias("net_policy_premium"),
    )
    return (
        blocks.header.join(blocks.share, "policy_key", "left")
        .join(blocks.tria, "policy_key", "left")
        .join(blocks.terror, "policy_key", "left")
        .join(premium, "policy_key", "left")
        .join(blocks.deductibles, "policy_key", "left")
    )


def active_sites_per_policy(src: Sources, as_of: dt.date) -> DataFrame:
    """Active location rows per policy id (column ``rows``)."""
    return sites_per_policy(src.risk_locations.filter(is_active("removed_at", as_of)))


def hot_policy_ids(src: Sources, as_of: dt.date, threshold: int) -> DataFrame:
    """Policies holding more than ``threshold`` active sites (a bounded list)."""
    return hot_keys(active_sites_per_policy(src, as_of), ["policy_id"], threshold)


def hot_policy_keys(src: Sources, as_of: dt.date, threshold: int) -> DataFrame:
    """Policy numbers of the hot policies; as bounded as the list of hot policies."""
    ids = hot_policy_ids(src, as_of, threshold).select("policy_id")
    return (
        src.policies.join(F.broadcast(ids), "policy_id", "left_semi")
        .select(norm("policy_number").alias("policy_key"))
        .distinct()
        .withColumn(HOT_FLAG, F.lit(True))
    )


def in_force_and_rated(as_of: dt.date, rules: Rules = DEFAULT_RULES):
    """Header term contains ``as_of`` (both ends) and the product is known and not excluded."""
    in_force = date_lit(as_of).between(F.col("effective_date"), F.col("expiration_date"))
    rated = F.col("product").isNotNull() & ~label_in("product", rules.excluded_products)
    return in_force & rated


def in_force_blocks(blocks: SheetBlocks, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> SheetBlocks:
    """The blocks without policies that cannot reach the sheet at ``as_of``, so their sites join nothing."""
    header = blocks.header.filter(in_force_and_rated(as_of, rules))
    policies = blocks.policies.join(header.select("policy_key").distinct(), "policy_key", "left_semi")
    return replace(blocks, header=header, policies=policies)


def sheet_columns(rules: Rules = DEFAULT_RULES) -> list:
    """Output expressions of the sheet, in order, from stage-one columns."""
    fallback = label_is("product", rules.contents_fallback_product) & (
        F.col("contents").isNull() | (F.col("contents") == 0)
    )
    return [
        F.col("policy_number"),
        F.col("insured_name"),
        F.col("effective_date"),
        F.col("expiration_date"),
        F.col("product"),
        F.col("underwriter"),
        F.col("location_number"),
        F.col("location_id"),
        street_line("street", "suite").alias("street"),
        F.col("city"),
        F.col("state"),
        F.col("postal_code"),
        F.col("country_code"),
        F.col("year_built"),
        F.col("number_of_stories"),
        occupancy_type(rules).alias("occupancy_type"),
        construction_type(rules).alias("construction_type"),
        F.col("construction_code").alias("construction_type_code"),
        F.lit(rules.currency).alias("currency"),
        F.col("policy_limit"),
        F.col("share_percent").alias("part_of_limit"),
        F.col("excess"),
        F.col("policy_deductible"),
        F.col("gross_policy_premium"),
        F.col("net_policy_premium"),
        F.when(fallback, F.col("policy_limit")).otherwise(F.col("contents")).cast(WHOLE).alias("contents"),
        F.col("eq_limit"),
        F.col("eq_deductible"),
        F.col("ws_limit"),
        F.col("ws_deductible"),
        F.col("flood_limit"),
        F.col("flood_deductible"),
        flag_or_no("include_terror").alias("include_terror"),
        flag_or_no("include_tria").alias("include_tria"),
        personal_terror_flag("policy_number", rules.personal_terror_prefixes).alias("personal_terror"),
    ]


def order_sheet(df: DataFrame) -> DataFrame:
    """Sort by policy number, location number and location id, nulls first."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in SORT_COLUMNS])


def finish_sheet(rows: DataFrame, as_of: dt.date, rules: Rules = DEFAULT_RULES, ordered: bool = True) -> DataFrame:
    """Stage two: in-force rated rows, output columns, duplicates removed, sorted."""
    sheet = rows.filter(in_force_and_rated(as_of, rules)).select(*sheet_columns(rules)).distinct()
    return order_sheet(sheet) if ordered else sheet


def rate_sheet(
    src: Sources,
    as_of: dt.date,
    rules: Rules = DEFAULT_RULES,
    ordered: bool = True,
    blocks: SheetBlocks | None = None,
) -> DataFrame:
    """The finance rate sheet at ``as_of`` (one lazy plan, or reusing stored ``blocks``)."""
    blocks = in_force_blocks(blocks or sheet_blocks(src, rules), as_of, rules)
    return finish_sheet(sheet_rows(src, as_of, rules, blocks), as_of, rules, ordered)


def in_force_location_premium(src: Sources, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Insured locations at ``as_of`` with each policy's term and gross and net premium."""
    sites = policy_sites(src, as_of).unionByName(policies_without_locations(src), allowMissingColumns=True)
    spine = sites.drop("policy_id").withColumn("policy_key", norm("policy_number"))
    header = (
        policy_header(src, rules)
        .filter(in_force_and_rated(as_of, rules))
        .select("policy_key", "effective_date", "expiration_date", "product")
    )
    premium = policy_premium(src, as_of, rules).select(
        "policy_key",
        F.col("gross_premium").alias("gross_policy_premium"),
        F.col("net_premium").alias("net_policy_premium"),
    )
    threshold, buckets = skew_settings(src.spark)
    if threshold > 0:
        hot = hot_policy_keys(src, as_of, threshold)
        located = salted_join(spine, header.join(premium, "policy_key", "left"), ["policy_key"], hot,
                              "location_id", buckets)
    else:
        located = spine.join(header.join(premium, "policy_key", "left"), "policy_key")
    return (
        located
        .select(
            "policy_number",
            "location_number",
            "location_id",
            "effective_date",
            "expiration_date",
            "product",
            "gross_policy_premium",
            "net_policy_premium",
        )
        .distinct()
    )
