"""Properties of the sheet and plan checks.

* Input order and partitioning do not change the result.
* Repeating a deductible or attribute row changes nothing; repeating a
  ledger row is counted again.
* The plan runs no Python, forms no cartesian product and scans the
  ledger once.
"""

import datetime as dt
from collections import Counter
from decimal import Decimal

from builders import sources_from_rows
from exposure.plans.rate_sheet import SHEET_COLUMNS, rate_sheet
from exposure.sources.tables import read_sources
from test_golden import AS_OF, base_tables

VALUATION = dt.date(2026, 1, 1)


def sheet_rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_order_and_partitioning_do_not_matter(spark, data_root):
    src = read_sources(spark, f"{data_root}/sf0.001")
    reshuffled = src.with_tables(
        **{
            name: src.table(name).repartition(7).sortWithinPartitions(src.table(name).columns[-1])
            for name in ("risk_locations", "location_properties", "premium_ledger", "policy_limits")
        }
    )
    assert sheet_rows(rate_sheet(src, VALUATION)) == sheet_rows(rate_sheet(reshuffled, VALUATION))


def test_repeated_deductible_and_attribute_rows_change_nothing(spark):
    tables = base_tables()
    once = sheet_rows(rate_sheet(sources_from_rows(spark, tables), AS_OF))
    tables["deductibles"] = tables["deductibles"] + [(9000 + i, p, l, a) for i, p, l, a in tables["deductibles"]]
    tables["location_properties"] = tables["location_properties"] * 2
    assert sheet_rows(rate_sheet(sources_from_rows(spark, tables), AS_OF)) == once


def test_repeated_ledger_row_is_counted_again(spark):
    tables = base_tables()
    tables["premium_ledger"] = tables["premium_ledger"] + tables["premium_ledger"][:1]
    rows = rate_sheet(sources_from_rows(spark, tables), AS_OF).collect()
    assert rows[0]["gross_policy_premium"] == Decimal("2200.0000")


def test_sheet_is_sorted(spark, data_root):
    rows = rate_sheet(read_sources(spark, f"{data_root}/sf0.001"), VALUATION).collect()
    keys = [(r["policy_number"], r["location_number"], r["location_id"]) for r in rows]

    def order(k):
        return tuple((v is not None, v) for v in k)

    assert keys == sorted(keys, key=order)
    assert tuple(rows[0].__fields__) == SHEET_COLUMNS if rows else True


def test_plan_shape(spark, data_root):
    df = rate_sheet(read_sources(spark, f"{data_root}/sf0.001"), VALUATION)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for forbidden in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                      "BroadcastNestedLoopJoin"):
        assert forbidden not in plan
    assert plan.count("premium_ledger.parquet]") == 1


def test_salted_hot_keys_give_the_same_sheet(spark, data_root):
    from pyspark.sql import functions as F

    src = read_sources(spark, f"{data_root}/sf0.01")
    hot_policy = src.risk_locations.groupBy("policy_id").count().orderBy(F.col("count").desc()).first()[0]
    # A third of all sites moved onto the largest policy, to make it hot.
    sites = src.risk_locations.withColumn(
        "policy_id",
        F.when(F.pmod(F.xxhash64("location_id"), F.lit(3)) == 0, F.lit(hot_policy)).otherwise(F.col("policy_id")),
    )
    skewed = src.with_tables(risk_locations=sites)
    from exposure.operators.locations import flood_limit_total
    from exposure.plans.rate_sheet import in_force_location_premium
    from exposure.plans.reports import underwriter_book

    jobs = [
        lambda: rate_sheet(skewed, VALUATION, ordered=False),
        lambda: in_force_location_premium(skewed, VALUATION),
        lambda: flood_limit_total(skewed),
        lambda: underwriter_book(skewed, VALUATION),
    ]
    spark.conf.set("exposure.skew.hotKeyRows", "0")
    plain = [sheet_rows(job()) for job in jobs]
    spark.conf.set("exposure.skew.hotKeyRows", "100")
    spark.conf.set("exposure.skew.buckets", "7")
    try:
        assert [sheet_rows(job()) for job in jobs] == plain
    finally:
        spark.conf.unset("exposure.skew.hotKeyRows")
        spark.conf.unset("exposure.skew.buckets")
