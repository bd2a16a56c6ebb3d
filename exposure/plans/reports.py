"""Portfolio reports built on the rate sheet and its blocks.

They answer the questions finance and underwriting ask of the sheet:
where exposure accumulates, which policies carry the most contents, how the
book splits by underwriter and product, and how the sheet changes month to
month.  Each is a distributed aggregation; no report gathers a group or the
sheet on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exposure.functions.columns import MONEY_SUM, TOTAL, policy_key
from exposure.operators.coverage import policy_header
from exposure.operators.locations import active_locations, policy_sites, with_address
from exposure.operators.policies import term_contains
from exposure.operators.premium import policy_premium
from exposure.operators.skew import salted_join, skew_settings
from exposure.plans.rate_sheet import SHEET_COLUMNS, hot_policy_keys, rate_sheet
from exposure.rules import DEFAULT_RULES, DIVISION_SET, Rules
from exposure.sources.tables import Sources

# Relative standard deviation of the distinct-count sketch (well inside 5%).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1/accuracy of the count.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)
TOP_POLICIES = 100


def _sheet(src: Sources, as_of: dt.date, rules: Rules) -> DataFrame:
    return rate_sheet(src, as_of, rules, ordered=False)


def _location_values(sheet: DataFrame, group: list[str], values: list[str]) -> DataFrame:
    """Per group and located row, each location once with its greatest values."""
    return (
        sheet.filter(F.col("location_id").isNotNull())
        .groupBy(*group, "location_id")
        .agg(*[F.max(v).alias(v) for v in values])
    )


def _total(c: str):
    return F.sum(c).cast(TOTAL)


def peril_accumulation_by_state(src: Sources, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Accumulated contents and EQ, WS and flood limits of in-force locations per country and state."""
    values = ["contents", "eq_limit", "ws_limit", "flood_limit"]
    per_location = _location_values(_sheet(src, as_of, rules), ["country_code", "state"], values)
    return per_location.groupBy("country_code", "state").agg(
        F.count(F.lit(1)).alias("locations"),
        *[_total(v).alias(f"total_{v}") for v in values],
    )


def peril_loss_scenario(
    src: Sources, as_of: dt.date, damage_ratio: float = 1.0, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """What the insurer pays if an earthquake, windstorm or flood damages every insured location of a state.

    Each location loses ``damage_ratio`` of its contents, up to its own limit for
    the peril.  Per policy number, the losses in the state are added, the peril's
    deductible (the policy's own where it has none) and the excess come off, and of
    what is left the insurer pays its share, up to the policy limit.  Terms that the
    sheet leaves empty don't bind, and a share of 0 (no full quota given) counts as
    the whole.  Where a number has several header lines, the widest cover holds.
    """
    if not 0 < damage_ratio <= 1:
        raise ValueError(f"damage_ratio must be above 0 and at most 1, not {damage_ratio}")

    def amount(column: str):
        return F.when(F.col(column) < 0, 0.0).otherwise(F.col(column).cast("double"))

    place = ["country_code", "state"]
    perils = ("eq", "ws", "flood")
    share = F.when(F.col("part_of_limit") > 0, F.least(F.col("part_of_limit").cast("double") / 100, F.lit(1.0))).otherwise(1.0)
    terms = {
        "policy_limit": F.max(F.coalesce(amount("policy_limit"), F.lit(float("inf")))),
        "excess": F.min(F.coalesce(amount("excess"), F.lit(0.0))),
        "share": F.max(share),
        **{f"{p}_deductible": F.min(F.coalesce(amount(f"{p}_deductible"), amount("policy_deductible"), F.lit(0.0))) for p in perils},
    }
    locations = (
        _sheet(src, as_of, rules)
        .filter(F.col("location_id").isNotNull())
        .groupBy(*place, "location_id")
        .agg(
            F.min(policy_key()).alias("policy_key"),
            (F.coalesce(F.max(amount("contents")), F.lit(0.0)) * damage_ratio).alias("loss"),
            *[F.max(amount(f"{p}_limit")).alias(f"{p}_limit") for p in perils],
            *[term.alias(name) for name, term in terms.items()],
        )
    )
    per_peril = F.explode(
        F.array(*[F.struct(F.lit(p).alias("peril"), F.col(f"{p}_limit").alias("limit"), F.col(f"{p}_deductible").alias("deductible")) for p in perils])
    )
    policies = (
        locations.withColumn("p", per_peril)
        .groupBy("p.peril", *place, "policy_key")
        .agg(
            F.count(F.lit(1)).alias("locations"),
            F.sum("loss").alias("loss"),
            # least() passes over a missing limit.
            F.sum(F.least("loss", "p.limit")).alias("covered"),
            F.min("p.deductible").alias("deductible"),
            F.min("excess").alias("excess"),
            F.max("share").alias("share"),
            F.max("policy_limit").alias("policy_limit"),
        )
    )
    above = F.greatest(F.col("covered") - F.col("deductible") - F.col("excess"), F.lit(0.0))
    paid = F.least(above * F.col("share"), F.col("policy_limit"))
    return policies.groupBy("peril", *place).agg(
        F.sum("locations").alias("locations"),
        F.sum("loss").alias("ground_up_loss"),
        F.least(F.sum(paid), F.sum("loss")).alias("insured_loss"),
    )


def exposure_by_construction_occupancy(src: Sources, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """In-force locations and contents per construction and occupancy class."""
    group = ["construction_type", "occupancy_type"]
    per_location = _location_values(_sheet(src, as_of, rules), group, ["contents"])
    return per_location.groupBy(*group).agg(
        F.count(F.lit(1)).alias("locations"), _total("contents").alias("total_contents")
    )


def top_policies_by_contents(
    src: Sources, as_of: dt.date, rules: Rules = DEFAULT_RULES, top: int = TOP_POLICIES
) -> DataFrame:
    """The policy numbers with the largest insured contents on the sheet, ranked.

    ``orderBy().limit()`` plans as a per-partition top-k merged at the end,
    so only ``top`` rows per task travel; the rank is numbered on those rows.
    """
    per_location = _location_values(_sheet(src, as_of, rules), ["policy_number"], ["contents"])
    totals = per_location.groupBy("policy_number").agg(
        _total("contents").alias("total_contents"), F.count(F.lit(1)).alias("locations")
    )
    order = [F.col("total_contents").desc_nulls_last(), F.col("policy_number").asc_nulls_first()]
    best = totals.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "policy_number",
        "total_contents",
        "locations",
    )


def contents_value_quantiles(src: Sources, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Approximate median, 90th and 99th percentile of contents per in-force location."""
    per_location = (
        _sheet(src, as_of, rules)
        .filter(F.col("location_id").isNotNull() & F.col("contents").isNotNull())
        .groupBy("location_id")
        .agg(F.max("contents").cast("double").alias("value"))
    )
    sketch = per_location.agg(
        F.percentile_approx("value", list(QUANTILES), QUANTILE_ACCURACY).alias("values")
    )
    return sketch.filter(F.col("values").isNotNull()).select(
        F.explode(
            F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("values").alias("value"))
        ).alias("z")
    ).select(F.col("z.q").alias("q"), F.col("z.value").alias("value"))


def approx_distinct_locations_by_state(src: Sources, as_of: dt.date) -> DataFrame:
    """Approximate count of distinct active insured locations per country and state."""
    return (
        with_address(src, policy_sites(src, as_of))
        .groupBy("country_code", "state")
        .agg(F.approx_count_distinct("location_id", DISTINCT_RSD).cast("double").alias("approx_locations"))
    )


def _in_force_header_keys(src: Sources, as_of: dt.date, rules: Rules) -> DataFrame:
    return policy_header(src, rules).filter(term_contains(as_of))


def underwriter_book(src: Sources, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each underwriter's in-force book: policy numbers, active locations and gross premium."""
    keys = _in_force_header_keys(src, as_of, rules).select("underwriter", "policy_key").distinct()
    gross = policy_premium(src, as_of, rules).select("policy_key", "gross_premium")
    money = keys.join(gross, "policy_key", "left").groupBy("underwriter").agg(
        F.count(F.lit(1)).alias("policies"), F.sum("gross_premium").cast(MONEY_SUM).alias("gross_premium")
    )
    located = active_locations(src, as_of).join(
        src.policies.select("policy_id", policy_key().alias("policy_key")), "policy_id"
    )
    threshold, buckets = skew_settings(src.spark)
    site_keys = located.select("policy_key", "location_id")
    if threshold > 0:
        hot = hot_policy_keys(src, as_of, threshold)
        book_sites = salted_join(site_keys, keys, ["policy_key"], hot, "location_id", buckets)
    else:
        book_sites = site_keys.join(keys, "policy_key")
    sites = (
        book_sites.select("underwriter", "location_id")
        .distinct()
        .groupBy("underwriter")
        .agg(F.count(F.lit(1)).alias("locations"))
    )
    return money.join(sites, "underwriter", "left").select(
        "underwriter",
        "policies",
        F.coalesce("locations", F.lit(0)).cast("bigint").alias("locations"),
        "gross_premium",
    )


def premium_by_product(src: Sources, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Gross and net premium of in-force business per product."""
    keys = (
        _in_force_header_keys(src, as_of, rules)
        .filter(F.col("product").isNotNull())
        .select("product", "policy_key")
        .distinct()
    )
    totals = policy_premium(src, as_of, rules).select("policy_key", "gross_premium", "net_premium")
    return keys.join(totals, "policy_key", "left").groupBy("product").agg(
        F.count(F.lit(1)).alias("policies"),
        F.sum("gross_premium").cast(MONEY_SUM).alias("gross_premium"),
        F.sum("net_premium").cast(MONEY_SUM).alias("net_premium"),
    )


def location_row_multiplicity(src: Sources, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Policy and location pairs that take several sheet rows, with the row count."""
    return (
        _sheet(src, as_of, rules)
        .groupBy("policy_number", "location_id")
        .agg(F.count(F.lit(1)).alias("sheet_rows"))
        .filter(F.col("sheet_rows") > 1)
    )


def rate_sheet_month_diff(
    src: Sources, before: dt.date, after: dt.date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Policy and location pairs added to, removed from or changed on the sheet between two dates.

    Rows of both sheets are matched on all columns (nulls equal) by one
    aggregation; a pair changed when some row of it is on one side only.
    No group is gathered: each step is a partial-then-final aggregation.
    """
    old = _sheet(src, before, rules).withColumn("side", F.lit(1))
    new = _sheet(src, after, rules).withColumn("side", F.lit(2))
    rows = (
        old.unionByName(new)
        .groupBy(*SHEET_COLUMNS)
        .agg(
            F.max(F.col("side") == 1).alias("in_before"),
            F.max(F.col("side") == 2).alias("in_after"),
        )
    )
    pairs = rows.groupBy("policy_number", "location_id").agg(
        F.max("in_before").alias("any_before"),
        F.max("in_after").alias("any_after"),
        F.max(F.col("in_before") != F.col("in_after")).alias("any_difference"),
    )
    change = (
        F.when(~F.col("any_before"), F.lit("added"))
        .when(~F.col("any_after"), F.lit("removed"))
        .when(F.col("any_difference"), F.lit("changed"))
    )
    return pairs.select("policy_number", "location_id", change.alias("change")).filter(
        F.col("change").isNotNull()
    )


def _first_month_on_or_after(d):
    return F.when(F.dayofmonth(d) == 1, d).otherwise(F.add_months(F.trunc(d, "MM"), 1))


def _last_month_start_before(ts):
    """The latest month start (midnight) strictly before a timestamp."""
    start = F.trunc(ts.cast("date"), "MM")
    return F.when(ts == start.cast("timestamp_ntz"), F.add_months(start, -1)).otherwise(start)


def product_mix_by_month(
    src: Sources, first_month: dt.date, last_month: dt.date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """In-force policies and active locations per product at every month start of a range.

    Each policy expands to the month starts its term contains (within the
    range).  Locations are first reduced per policy to counts by the last
    month start at which they are still on it, so the hot policy with many
    locations contributes a handful of rows, not one per location and month.
    """
    lo = F.lit(first_month).cast("date")
    hi = F.lit(last_month).cast("date")
    divisions = src.lookup(DIVISION_SET, "description").select(
        F.col("code").alias("division_id"), F.col("description").alias("product")
    )
    eff = F.col("effective_date").cast("date")
    exp = F.col("expiration_date").cast("date")
    start = F.greatest(_first_month_on_or_after(eff), _first_month_on_or_after(lo))
    end = F.least(F.trunc(exp, "MM"), F.trunc(hi, "MM"))
    policy_months = (
        src.policies.join(divisions, "division_id", "left")
        .filter(eff.isNotNull() & exp.isNotNull())
        .select("policy_id", "product", start.alias("m0"), end.alias("m1"))
        .filter(F.col("m0") <= F.col("m1"))
        .select(
            "policy_id",
            "product",
            F.explode(F.sequence("m0", "m1", F.expr("INTERVAL 1 MONTH"))).alias("as_of"),
        )
    )
    last_active = F.when(F.col("removed_at").isNotNull(), _last_month_start_before(F.col("removed_at")))
    location_counts = src.risk_locations.groupBy("policy_id", last_active.alias("last_active")).agg(
        F.count(F.lit(1)).alias("n")
    )
    per_policy_month = policy_months.join(location_counts, "policy_id", "left").groupBy(
        "policy_id", "product", "as_of"
    ).agg(
        F.coalesce(
            F.sum(
                F.when(
                    F.col("n").isNotNull()
                    & (F.col("last_active").isNull() | (F.col("last_active") >= F.col("as_of"))),
                    F.col("n"),
                )
            ),
            F.lit(0),
        ).alias("n")
    )
    return per_policy_month.groupBy("as_of", "product").agg(
        F.count(F.lit(1)).alias("policies"), F.sum("n").cast("bigint").alias("locations")
    )


CUBE_DIMENSIONS = ("country_code", "state", "product", "construction_type", "occupancy_type")


def exposure_cube(src: Sources, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Insured locations and contents for every subset of the dimensions; ``level`` names those of a row.

    A location counts once in each combination of values, with its greatest contents there.  Nearly
    all locations stand under one combination of all five dimensions.  These are added up first, and
    only the sums are repeated for each level; the few others are counted level by level.
    """
    dims = list(CUBE_DIMENSIONS)
    places = (
        _sheet(src, as_of, rules)
        .where(F.col("location_id").isNotNull())
        .groupBy("location_id", *dims)
        .agg(F.max("contents").alias("contents"))
        .withColumn("places", F.count(F.lit(1)).over(Window.partitionBy("location_id")))
    )
    plain = places.where("places = 1").groupBy(*dims).agg(F.count(F.lit(1)).alias("locations"), F.sum("contents").alias("total"))
    # Bit n of ``left_out`` is set where the n-th dimension from the right is left out, as grouping_id() numbers them.
    summed = plain.cube(*dims).agg(
        F.grouping_id().cast("int").alias("left_out"), F.sum("locations").alias("locations"), F.sum("total").alias("total")
    )
    bits = {name: 1 << n for n, name in enumerate(reversed(dims))}
    used = {name: F.col("left_out").bitwiseAND(F.lit(bit)) == 0 for name, bit in bits.items()}
    several = (
        places.where("places > 1")
        .withColumn("left_out", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(dims) - 1))))
        .withColumns({name: F.when(used[name], F.col(name)) for name in dims})
        .groupBy("left_out", *dims, "location_id")
        .agg(F.max("contents").alias("contents"))
        .groupBy("left_out", *dims)
        .agg(F.count(F.lit(1)).alias("locations"), F.sum("contents").alias("total"))
    )
    level = F.concat_ws(",", *[F.when(used[name], F.lit(name)) for name in dims])
    return (
        summed.unionByName(several)
        .groupBy("left_out", *dims)
        .agg(F.sum("locations").alias("locations"), F.sum("total").cast(TOTAL).alias("total_contents"))
        .select(level.alias("level"), *dims, "locations", "total_contents")
    )
