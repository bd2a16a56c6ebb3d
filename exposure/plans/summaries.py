"""Small summaries of each month's sheet that answer questions about any range of months.

A month keeps two sketches: one of the insured locations, to count the different ones of
several months, and one of their contents, for quantiles.  Sketches of several months are
merged, so no range of months reads a sheet again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposure.plans.history import month_starts
from exposure.plans.rate_sheet import rate_sheet, sheet_blocks
from exposure.rules import DEFAULT_RULES, Rules
from exposure.sources.sinks import replace_month, restore_month
from exposure.sources.tables import Sources

QUANTILES = {"median": 0.5, "p90": 0.9, "p99": 0.99}
# 2**14 registers count within about 1%; 2,000 kept values give ranks within about 0.3%.
LOCATION_REGISTERS_LOG2 = 14
CONTENTS_KEPT = 2000


def sheet_summary(sheet: DataFrame) -> DataFrame:
    """One row with the sketches of a sheet's locations and of each location's greatest contents."""
    per_location = sheet.where("location_id IS NOT NULL").groupBy("location_id").agg(F.max("contents").cast("double").alias("contents"))
    return per_location.agg(
        F.hll_sketch_agg("location_id", LOCATION_REGISTERS_LOG2).alias("locations"),
        F.kll_sketch_agg_double("contents", CONTENTS_KEPT).alias("contents"),
    )


def store_summaries(src: Sources, first_month: dt.date, last_month: dt.date, root: str, rules: Rules = DEFAULT_RULES) -> None:
    """Summarise the sheet of every month start of a range; a month's earlier summary is replaced."""
    blocks = sheet_blocks(src, rules).written(src.spark, f"{root.rstrip('/')}/_blocks")
    for month in month_starts(first_month, last_month):
        replace_month(sheet_summary(rate_sheet(src, month, rules, ordered=False, blocks=blocks)), month, root)


def exposure_of_ranges(spark: SparkSession, first_month: dt.date, last_month: dt.date, root: str) -> DataFrame:
    """Different locations, and quantiles of their contents, for every range of months within the given one.

    A location counts once in ``locations``, and once a month in the quantiles.  Reads the
    stored summaries alone; a month without one is an error.
    """
    months = month_starts(first_month, last_month)
    for month in months:
        restore_month(spark, month, root)
    ranges = spark.createDataFrame([(a, b) for a in months for b in months if a <= b], "from_month date, to_month date")
    if not months:
        return ranges.selectExpr("*", "0L AS locations", *[f"CAST(NULL AS DOUBLE) AS {name}" for name in QUANTILES])
    stored = spark.read.option("basePath", root).parquet(*[f"{root.rstrip('/')}/as_of={month.isoformat()}" for month in months])
    of_range = ranges.withColumn("as_of", F.explode(F.expr("sequence(from_month, to_month, interval 1 month)")))
    merged = (
        of_range.join(stored.withColumn("as_of", F.col("as_of").cast("date")), "as_of")
        .groupBy("from_month", "to_month")
        .agg(F.hll_union_agg("locations").alias("locations"), F.kll_merge_agg_double("contents").alias("contents"))
    )
    known = F.kll_sketch_get_n_double("contents") > 0
    return merged.select(
        "from_month",
        "to_month",
        F.hll_sketch_estimate("locations").alias("locations"),
        *[F.when(known, F.kll_sketch_get_quantile_double("contents", F.lit(q))).alias(name) for name, q in QUANTILES.items()],
    )
