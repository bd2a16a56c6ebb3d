"""Premium-ledger operators.

The ledger is the largest input.  Every operator here filters on the raw
``booked_at`` / ``loaded_at`` columns (so a ledger partitioned by booking
month is pruned) and aggregates with partial aggregation before the shuffle,
which keeps a policy number holding a large share of the rows from
overloading one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exposure.functions.columns import MONEY_SUM, cutoff, label_in, month_start, norm, policy_key
from exposure.rules import DEFAULT_RULES, DIVISION_SET, Rules
from exposure.sources.tables import Sources


def booked_ledger_entries(src: Sources, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Policy-system entries booked at or before the valuation cutoff (midnight of ``as_of``)."""
    return src.premium_ledger.filter(
        (F.col("booked_at") <= cutoff(as_of)) & label_in("data_source", [rules.ledger_source])
    ).select(policy_key().alias("policy_key"), "booked_at", "amount_type", "amount")


def sum_of_type(type_col: str, amount_col: str, label: str):
    return F.sum(F.when(label_in(type_col, [label]), F.col(amount_col))).cast(MONEY_SUM)


def premium_totals(entries: DataFrame, keys: list[str], rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Gross premium and deductions of premium / add_ded entries, grouped by ``keys``."""
    relevant = entries.filter(label_in("amount_type", [rules.premium_type, rules.deduction_type]))
    return relevant.groupBy(*keys).agg(
        sum_of_type("amount_type", "amount", rules.premium_type).alias("gross_premium"),
        sum_of_type("amount_type", "amount", rules.deduction_type).alias("premium_deductions"),
    )


def net_of(gross: str, deductions: str, rules: Rules = DEFAULT_RULES):
    ded = F.coalesce(F.col(deductions), F.lit(0)) if rules.missing_deduction_as_zero else F.col(deductions)
    return (F.col(gross) - ded).cast(MONEY_SUM)


def policy_premium(src: Sources, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Gross premium, deductions and net premium per policy number booked up to the cutoff."""
    totals = premium_totals(booked_ledger_entries(src, as_of, rules), ["policy_key"], rules)
    return totals.withColumn("net_premium", net_of("gross_premium", "premium_deductions", rules))


def premium_by_booking_month(src: Sources) -> DataFrame:
    """Ledger totals per booking month, normalized source and amount type."""
    def clean(c: str):
        return F.lower(F.trim(F.col(c)))

    return src.premium_ledger.groupBy(
        month_start("booked_at").alias("booking_month"),
        clean("data_source").alias("source"),
        clean("amount_type").alias("amount_type"),
    ).agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum("amount").cast(MONEY_SUM).alias("total_amount"),
    )


def duplicate_ledger_entries(src: Sources) -> DataFrame:
    """Ledger rows identical in every column, with their number of copies."""
    cols = src.premium_ledger.columns
    return (
        src.premium_ledger.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def ledger_orphan_numbers(src: Sources) -> DataFrame:
    """Ledger policy numbers that match no policy, with entry counts and totals."""
    known = src.policies.select(policy_key().alias("policy_key"))
    per_key = src.premium_ledger.groupBy(policy_key().alias("policy_key")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum("amount").cast(MONEY_SUM).alias("total_amount"),
    )
    return per_key.join(known, "policy_key", "left_anti")


def late_booking_restatements(src: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Premium each month-start run missed: booked before the run but loaded after it.

    A row booked at ``b`` and loaded at ``l`` is missed by every month start
    ``M`` with ``b <= M < l``.  The month starts are generated per row with
    ``sequence`` (one row per missed month, no join), then aggregated.
    """
    ledger = src.premium_ledger.filter(
        label_in("data_source", [rules.ledger_source])
        & label_in("amount_type", [rules.premium_type, rules.deduction_type])
    )
    bounds = ledger.select(
        policy_key().alias("policy_key"),
        "amount_type",
        "amount",
        "booked_at",
        "loaded_at",
        # first month start at or after the booking time
        F.when(
            F.col("booked_at") == F.trunc(F.col("booked_at").cast("date"), "MM").cast("timestamp_ntz"),
            F.trunc(F.col("booked_at").cast("date"), "MM"),
        )
        .otherwise(F.add_months(F.trunc(F.col("booked_at").cast("date"), "MM"), 1))
        .alias("first_missed"),
        # last month start strictly before the load time
        F.when(
            F.col("loaded_at") == F.trunc(F.col("loaded_at").cast("date"), "MM").cast("timestamp_ntz"),
            F.add_months(F.trunc(F.col("loaded_at").cast("date"), "MM"), -1),
        )
        .otherwise(F.trunc(F.col("loaded_at").cast("date"), "MM"))
        .alias("last_missed"),
    )
    # Runs stop at the month start after the latest booking (a scalar subquery).
    final_run = src.premium_ledger.select(
        F.add_months(F.trunc(F.max("booked_at").cast("date"), "MM"), 1)
    ).scalar()
    bounds = bounds.withColumn("last_missed", F.least("last_missed", final_run)).filter(
        F.col("first_missed") <= F.col("last_missed")
    )
    months = bounds.select(
        "*",
        F.explode(F.sequence("first_missed", "last_missed", F.expr("INTERVAL 1 MONTH"))).alias("as_of"),
    )
    return months.groupBy("as_of", "policy_key").agg(
        sum_of_type("amount_type", "amount", rules.premium_type).alias("missed_gross"),
        sum_of_type("amount_type", "amount", rules.deduction_type).alias("missed_deductions"),
        F.count(F.lit(1)).alias("missed_entries"),
    )


def normalized_ledger(src: Sources) -> DataFrame:
    """Ledger rows with normalized keys and booking month, repeats kept."""
    return src.premium_ledger.select(
        "policy_number",
        policy_key().alias("policy_key"),
        "booked_at",
        "loaded_at",
        norm("data_source").alias("source"),
        norm("amount_type").alias("type"),
        "amount",
        month_start("booked_at").alias("booking_month"),
    )


def premium_by_term(src: Sources, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Booked premium per policy number and booking day, with the term that it belongs to.

    An entry belongs to the policy of its number that started last when it was
    booked, or to the first one if none had started.  Premium without a policy
    that has a valid term keeps a row without term.

    Entries and policies are first reduced to one row per number and day, so
    the join of a very busy number stays as small as the calendar.
    """
    booked = (
        booked_ledger_entries(src, as_of, rules)
        .filter(label_in("amount_type", [rules.premium_type]) & F.col("amount").isNotNull())
        .groupBy("policy_key", F.to_date("booked_at").alias("booked_on"))
        .agg(F.sum("amount").alias("amount"))
    )
    start, end = F.to_date("effective_date"), F.to_date("expiration_date")
    by_start = Window.partitionBy("policy_key").orderBy("starts_on")
    terms = (
        src.policies.filter(start <= end)
        .groupBy(policy_key().alias("policy_key"), start.alias("starts_on"))
        .agg(F.min(F.struct("policy_id", end.alias("ends_on"), "division_id")).alias("policy"))
        .select(
            "policy_key",
            "starts_on",
            "policy.ends_on",
            "policy.division_id",
            F.lag("starts_on").over(by_start).isNull().alias("is_first"),
            F.lead("starts_on").over(by_start).alias("next_start"),
        )
    )
    belongs = (F.col("is_first") | (F.col("booked_on") >= F.col("starts_on"))) & (
        F.col("next_start").isNull() | (F.col("booked_on") < F.col("next_start"))
    )
    same_number = F.col("policy_key") == F.col("term_key")
    return booked.join(terms.withColumnRenamed("policy_key", "term_key"), same_number & belongs, "left").select(
        "policy_key", "booked_on", "amount", "starts_on", "ends_on", "division_id"
    )


def earned_premium_by_month(src: Sources, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Booked premium by the month and product in which it is earned, past or still to come.

    Premium is earned evenly over the days of the policy it belongs to (see
    ``premium_by_term``).  Premium without one keeps a row without month and
    product, so the rows add up to the booked premium.
    """
    divisions = src.lookup(DIVISION_SET, "description").select(F.col("code").alias("division_id"), F.col("description").alias("product"))
    per_term = (
        premium_by_term(src, as_of, rules)
        .groupBy("division_id", "starts_on", "ends_on")
        .agg(F.sum("amount").cast("double").alias("amount"))
        .join(divisions, "division_id", "left")
    )
    months = F.expr("sequence(trunc(starts_on, 'MM'), ends_on, interval 1 month)")
    days = F.date_diff(F.least("ends_on", F.last_day("month")), F.greatest("starts_on", "month")) + 1
    part = F.coalesce(days / (F.date_diff("ends_on", "starts_on") + 1), F.lit(1.0))
    return (
        per_term.withColumn("month", F.explode_outer(months))
        .groupBy("month", "product")
        .agg(F.sum(F.col("amount") * part).alias("earned_premium"))
    )


def premium_development(src: Sources, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """How the premium of policies that start in one quarter, a cohort, builds up, and what it will come to.

    One row per cohort and age in quarters.  Up to the quarter before ``as_of`` the premium is
    what was booked at that age or earlier.  Later ages are projected: from one age to the next,
    premium grows as it did in all cohorts that have reached that age.
    """
    if as_of != as_of.replace(month=(as_of.month - 1) // 3 * 3 + 1, day=1):
        raise ValueError(f"premium develops by whole quarters, and {as_of} does not start one")

    def quarters(day):
        return F.year(day) * 4 + F.quarter(day)

    started = F.trunc("starts_on", "quarter")
    booked = (
        premium_by_term(src, as_of, rules)
        .where((F.col("booked_on") < F.lit(as_of)) & (started < F.lit(as_of)))
        .groupBy(started.alias("cohort"), F.greatest(quarters("booked_on") - quarters(started), F.lit(0)).alias("age"))
        .agg(F.sum("amount").alias("amount"))
    )
    # From here on there is one row per quarter and age, however large the ledger.
    latest = quarters(F.lit(as_of)) - 1 - quarters("cohort")
    cohorts = booked.select("cohort").distinct().withColumn("latest", latest)
    oldest = cohorts.agg(F.max("latest")).scalar()
    by_age, of_cohort = Window.partitionBy("cohort").orderBy("age"), Window.partitionBy("cohort")
    until = by_age.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = (
        cohorts.withColumn("age", F.explode(F.sequence(F.lit(0), oldest)))
        .join(booked, ["cohort", "age"], "left")
        .withColumns({
            "projected": F.col("age") > F.col("latest"),
            "premium": F.coalesce(F.sum("amount").over(until), F.lit(0)).cast("double"),
        })
        .withColumn("before", F.lag("premium").over(by_age))
    )

    def reached(amount: str):
        return F.sum(F.when(~F.col("projected"), F.col(amount))).over(Window.partitionBy("age"))

    growth = F.when(reached("before") != 0, reached("premium") / reached("before")).otherwise(1.0)
    return (
        known.withColumn("growth", F.when(F.col("projected"), growth).otherwise(1.0))
        .withColumn("booked", F.max(F.when(F.col("age") == F.col("latest"), F.col("premium"))).over(of_cohort))
        .withColumn("premium", F.when(F.col("projected"), F.col("booked") * F.product("growth").over(until)).otherwise(F.col("premium")))
        .select("cohort", "age", "premium", "projected")
    )


def ledger_reversals(src: Sources) -> DataFrame:
    """Every negative ledger entry with the earlier entry of the opposite amount that it cancels, if there is one.

    Entries of one number, source, type and amount (sign aside) are read in order of booking, positive
    ones first.  A negative entry cancels the latest positive one that is still open, as a closing bracket
    does, so both are neighbours at the same depth.  Numbers with very many entries are spread by amount.
    """
    alike = ["policy_key", "source", "type", "size"]
    entries = (
        normalized_ledger(src)
        .where("amount <> 0")
        .withColumns({"size": F.abs("amount"), "closes": F.col("amount") < 0})
    )
    in_order = ["booked_at", "closes", "loaded_at"]
    change = F.when(F.col("closes"), -1).otherwise(1)
    depth = F.sum(change).over(Window.partitionBy(*alike).orderBy(*in_order).rowsBetween(Window.unboundedPreceding, 0))
    entries = entries.withColumn("depth", depth + F.col("closes").cast("int"))
    before = F.lag(F.struct("closes", "booked_at", "loaded_at")).over(Window.partitionBy(*alike, "depth").orderBy(*in_order))
    cancelled = F.when(~F.col("before.closes"), F.col("before"))
    return (
        entries.withColumn("before", before)
        .where("closes")
        .select(
            "policy_key",
            "source",
            "type",
            "amount",
            "booked_at",
            "loaded_at",
            cancelled["booked_at"].alias("cancelled_booked_at"),
            cancelled["loaded_at"].alias("cancelled_loaded_at"),
        )
    )
