"""When insured contents were highest.

Contents change only on days when a term starts or ends or a location is removed.  So no
sheet is built per day: every location gives the spans of days on which it is insured for
one amount, spans are added up per state and day, and a running sum per state finds the peak.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exposure.functions.columns import TOTAL, WHOLE, cutoff, date_lit, label_is, policy_key
from exposure.operators.coverage import policy_header
from exposure.operators.locations import attribute_maxima, peril_columns
from exposure.operators.policies import is_rated
from exposure.operators.skew import hot_keys, salted_join, skew_settings
from exposure.rules import DEFAULT_RULES, Rules
from exposure.sources.tables import Sources

PLACE = ("country_code", "state")


def insured_terms(src: Sources, first_day: dt.date, last_day: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per state and location, the days within the period on which a header line insures it, and for what contents.

    Lines of a location may overlap; equal spans are one, with the greatest contents.
    """
    # A location removed at midnight is already out on that day.
    last_active = F.expr("CAST(removed_at - INTERVAL '0.000001' SECOND AS DATE)")
    removed_later = F.col("removed_at").isNull() | (F.col("removed_at") > cutoff(first_day))
    sites = src.risk_locations.where(removed_later).select("location_id", "policy_id", last_active.alias("last_active"))
    policies = src.policies.select("policy_id", policy_key().alias("policy_key"))
    fallback = F.coalesce(label_is("product", rules.contents_fallback_product), F.lit(False))
    lines = (
        policy_header(src, rules)
        .where(is_rated("product", rules))
        .where((F.col("effective_date") <= date_lit(last_day)) & (F.col("expiration_date") >= date_lit(first_day)))
        .groupBy("policy_key", "effective_date", "expiration_date", fallback.alias("falls_back"))
        .agg(F.max("policy_limit").alias("policy_limit"))
    )
    threshold, buckets = skew_settings(src.spark)
    if threshold > 0:
        counts = sites.groupBy("policy_id").agg(F.count(F.lit(1)).alias("rows"))
        hot = hot_keys(counts, ["policy_id"], threshold)
        insured = salted_join(sites, policies.join(lines, "policy_key"), ["policy_id"], hot, "location_id", buckets)
    else:
        insured = sites.join(policies.join(lines, "policy_key"), "policy_id")
    places = src.addresses.select(F.col("parent_id").alias("location_id"), *PLACE).distinct()
    amounts = attribute_maxima(src, rules).select("location_id", peril_columns(rules)[0])
    empty = F.col("contents").isNull() | (F.col("contents") == 0)
    contents = F.when(F.col("falls_back") & empty, F.col("policy_limit")).otherwise(F.col("contents")).cast(WHOLE)
    return (
        insured.join(amounts, "location_id", "left")
        .join(places, "location_id", "left")
        .groupBy(
            *PLACE,
            "location_id",
            F.greatest("effective_date", date_lit(first_day)).alias("from_day"),
            F.least("expiration_date", "last_active", date_lit(last_day)).alias("to_day"),
        )
        .agg(F.max(contents).alias("contents"))
        .where(F.col("from_day") <= F.col("to_day"))
    )


def _greatest_of_overlapping(terms: DataFrame) -> DataFrame:
    """Spans of days per location that don't overlap, each with the greatest contents of the terms that cover it."""
    located = terms.groupBy(*PLACE, "location_id").agg(F.collect_list(F.struct("from_day", "to_day", "contents")).alias("terms"))
    days = F.array_sort(F.array_distinct(F.flatten(F.transform("terms", lambda t: F.array(t.from_day, F.date_add(t.to_day, 1))))))

    def span(day, place):
        covering = F.filter("terms", lambda t: day.between(t.from_day, t.to_day))
        return F.struct(
            day.alias("starts"),
            F.get("days", place + 1).alias("ends"),
            (F.size(covering) > 0).alias("insured"),
            F.array_max(F.transform(covering, lambda t: t.contents)).alias("contents"),
        )

    return located.withColumn("days", days).select(*PLACE, F.inline(F.transform("days", span))).where("insured")


def peak_exposure_by_state(src: Sources, first_day: dt.date, last_day: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The greatest insured contents of every country and state on any day from ``first_day`` to ``last_day``.

    ``peak_day`` is the first day that reaches it and ``locations`` that day's insured locations.
    States whose contents are unknown throughout are left out.
    """
    if first_day > last_day:
        raise ValueError(f"the period ends on {last_day}, before it starts on {first_day}")
    spans = (
        _greatest_of_overlapping(insured_terms(src, first_day, last_day, rules))
        .groupBy(*PLACE, "starts", "ends")
        .agg(F.count(F.lit(1)).alias("locations"), F.count("contents").alias("known"), F.sum("contents").alias("contents"))
    )

    def change(day: str, sign: int):
        amounts = [(F.coalesce(c, F.lit(0)) * sign).alias(c) for c in ("locations", "known", "contents")]
        return F.struct(F.col(day).alias("day"), *amounts)

    changes = (
        spans.select(*PLACE, F.inline(F.array(change("starts", 1), change("ends", -1))))
        .groupBy(*PLACE, "day")
        .agg(*[F.sum(c).alias(c) for c in ("locations", "known", "contents")])
    )
    # At most one row a day is left of every state.
    so_far = Window.partitionBy(*PLACE).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    daily = changes.select(*PLACE, "day", *[F.sum(c).over(so_far).alias(c) for c in ("locations", "known", "contents")])
    earliest = F.datediff(date_lit(last_day), "day")
    return (
        daily.where("known > 0")
        .groupBy(*PLACE)
        .agg(F.max(F.struct("contents", earliest.alias("days_left"), "day", "locations")).alias("peak"))
        .select(
            *PLACE,
            F.col("peak.contents").cast(TOTAL).alias("peak_contents"),
            F.col("peak.day").alias("peak_day"),
            F.col("peak.locations").alias("locations"),
        )
    )
