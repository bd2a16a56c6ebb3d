"""Loads, deliveries and extracts that arrive late, empty, incomplete or with values that do not fit."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import d, money, sources_from_rows
from exposure.functions.columns import guarded_percent
from exposure.operators.coverage import deductibles_without_limits, limit_facts
from exposure.operators.locations import flood_gate_policies
from exposure.plans.history import merge_into_history, read_history
from exposure.sources import storage
from exposure.sources.ingest import ingest_table
from exposure.sources.schemas import SCHEMAS
from exposure.sources.sinks import deliver_sheet
from exposure.sources.tables import read_sources, read_table, table_path
from exposure.streaming.upsert import merge_pending_loads


def test_rows_loaded_later_on_a_merged_day_are_added_once(spark, tmp_path):
    # Made-up ledger rows of one policy number, loaded twice on one day.
    first = [("A-1", d("2020-01-01"), d("2020-01-02 08:00"), "BUS", "premium", money(100))]
    later = [("A-1", d("2020-01-01"), d("2020-01-02 15:00"), "BUS", "premium", money(50))]
    root = str(tmp_path / "totals")
    totals = []
    for rows in (first, first + later, first + later):
        ledger = sources_from_rows(spark, {"premium_ledger": rows}).premium_ledger
        totals.append(merge_pending_loads(spark, ledger, root).first()["gross_premium"])
    assert totals == [100, 150, 150]


def test_a_defined_limit_needs_no_description(spark):
    src = sources_from_rows(
        spark,
        {
            "policies": [(1, "A-1", d("2020-01-01"), d("2021-01-01"), None, None, None)],
            "coverage_parts": [(10, 1)],
            "policy_limits": [(100, 10, 7, money(5), money(5), "Policy Limit", None)],
            "deductibles": [(200, 10, "Flood", money(1))],
            "policy_register": [("A-1",)],
            "lookup_codes": [("limit_definition", 7, None, None, None)],
        },
    )
    assert limit_facts(src).count() == 1
    assert flood_gate_policies(src).first()["passes"]
    assert deductibles_without_limits(src).count() == 0


def test_share_is_rounded_once(spark):
    rows = [(money(2142857150), money(3000000007)), (money(1), money(3)), (money(-1), money(3)), (money(1), money(0)), (None, money(2))]
    shares = spark.createDataFrame(rows, "a decimal(19,4), q decimal(19,4)").select(guarded_percent("a", "q")).collect()
    assert [r[0] for r in shares] == [Decimal("71.428571"), Decimal("33.333333"), Decimal("-33.333333"), 0, None]


def test_an_empty_sheet_replaces_its_date_in_a_table(spark):
    sheet = spark.createDataFrame([("A-1", 1)], "policy_number string, location_id long")
    mode = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.sql("DROP TABLE IF EXISTS delivered_sheet")
    try:
        for month in (dt.date(2026, 1, 1), dt.date(2026, 2, 1)):
            deliver_sheet(sheet, month, "delivered_sheet")
        deliver_sheet(sheet.limit(0), dt.date(2026, 1, 1), "delivered_sheet")
        assert [r.as_of for r in spark.table("delivered_sheet").collect()] == [dt.date(2026, 2, 1)]
        assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == mode
    finally:
        spark.sql("DROP TABLE IF EXISTS delivered_sheet")


def test_a_missing_column_is_named(spark, data_root, tmp_path):
    table = read_sources(spark, f"{data_root}/sf0.001").risk_locations
    table.drop("removed_at").write.parquet(str(tmp_path / "risk_locations.parquet"))
    with pytest.raises(ValueError, match="removed_at"):
        read_sources(spark, str(tmp_path)).risk_locations


def test_a_fraction_does_not_fit_a_whole_number(spark, tmp_path):
    raw = spark.createDataFrame([(1.7, "A-1"), (2.0, "A-2")], "policy_id double, policy_number string")
    raw.write.parquet(str(tmp_path / "policies.parquet"))
    report = ingest_table(spark, str(tmp_path), "policies", str(tmp_path / "out")).first()
    assert (report.rows_written, report.rows_rejected) == (1, 1)


def test_an_unfinished_month_raises_an_error(spark, tmp_path):
    from exposure.plans.rate_sheet import SHEET_SCHEMA

    history = str(tmp_path / "history")
    merge_into_history(spark.createDataFrame([], SHEET_SCHEMA), dt.date(2026, 1, 1), history)
    assert read_history(spark, history).count() == 0
    storage.delete(spark, f"{history}/as_of=2026-01-01/_SUCCESS")
    with pytest.raises(RuntimeError, match="2026-01-01"):
        read_history(spark, history)


def test_a_table_with_millions_of_small_rows_is_not_broadcast(spark, tmp_path):
    # Made-up policies: files of a few megabytes, much larger in memory.
    number = F.concat(F.lit("ABCD-"), F.substring(F.sha2(F.col("id").cast("string"), 256), 1, 16))
    rows = spark.range(600_000).select(F.col("id").alias("policy_id"), number.alias("policy_number"))
    made = rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS["policies"]])
    made.write.parquet(table_path(str(tmp_path), "policies"))
    policies = read_table(spark, str(tmp_path), "policies")
    others = spark.range(10**9).withColumnRenamed("id", "policy_id")
    plan = others.join(policies.select("policy_id", "policy_number"), "policy_id")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
