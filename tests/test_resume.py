"""Written jobs: staging, backfill, history, ingest and the premium totals upsert.

Each is checked against the plain in-memory result and for its restart
behaviour: reusing finished work, redoing partial work, never counting a
load twice.
"""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import d, money, sources_from_rows
from exposure.plans.history import (
    merge_into_history,
    rate_sheet_monthly_backfill,
    rate_sheet_staged,
    read_history,
)
from exposure.plans.rate_sheet import rate_sheet
from exposure.sources import storage
from exposure.sources.ingest import ingest_policy_admin_sources, ingest_premium_ledger
from exposure.sources.tables import read_sources
from exposure.streaming.upsert import last_commit, merge_loads, merge_pending_loads, read_totals

VALUATION = dt.date(2026, 1, 1)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def small(spark, data_root):
    return read_sources(spark, f"{data_root}/sf0.001")


def test_staged_equals_direct_and_resumes_without_stage_one(spark, small, tmp_path):
    staging = str(tmp_path / "staging")
    direct = rate_sheet(small, VALUATION).collect()
    staged = rate_sheet_staged(small, VALUATION, staging).collect()
    assert staged == direct
    # With every source emptied, only a resumed stage two can still give the sheet.
    empty = small.with_tables(**{n: small.table(n).limit(0) for n in ("policies", "risk_locations")})
    assert rate_sheet_staged(empty, VALUATION, staging, resume=True).collect() == direct
    assert rate_sheet_staged(empty, VALUATION, staging, resume=False).collect() == []


def test_backfill_skips_finished_months_and_redoes_partial_ones(spark, small, tmp_path):
    out = str(tmp_path / "backfill")
    first, last = dt.date(2025, 11, 1), VALUATION
    result = rate_sheet_monthly_backfill(small, first, last, out)
    want = Counter()
    for month in (dt.date(2025, 11, 1), dt.date(2025, 12, 1), VALUATION):
        want += Counter((month, *r) for r in rate_sheet(small, month).collect())
    assert rows(result) == want
    # Finished months are not recomputed, even from other inputs.
    empty = small.with_tables(policies=small.policies.limit(0))
    assert rows(rate_sheet_monthly_backfill(empty, first, last, out)) == want
    # A month without its completion marker is redone and its partition replaced.
    storage.delete(spark, f"{out}/_completed/2025-12-01")
    redone = rows(rate_sheet_monthly_backfill(empty, first, last, out))
    assert redone == Counter({k: v for k, v in want.items() if k[0] != dt.date(2025, 12, 1)})


def test_history_merge_replaces_only_its_month(spark, small, tmp_path):
    history = str(tmp_path / "history")
    december, january = dt.date(2025, 12, 1), VALUATION
    merge_into_history(rate_sheet(small, december), december, history)
    merge_into_history(rate_sheet(small, january), january, history)
    merge_into_history(rate_sheet(small, january).limit(3), january, history)
    table = read_history(spark, history)
    per_month = {r[0]: r[1] for r in table.groupBy("as_of").count().collect()}
    assert per_month[january] == 3
    assert per_month[december] == rate_sheet(small, december).count()


def ledger_rows():
    # Made-up ledger loads over three days, with a repeated row and an unused source.
    return [
        ("A-1", d("2020-01-01"), d("2020-01-02 08:00"), "BUS", "premium", money(100)),
        ("A-1", d("2020-01-01"), d("2020-01-02 08:00"), "BUS", "premium", money(100)),
        ("a-1 ", d("2020-01-05"), d("2020-01-03 09:00"), "bus", "ADD_DED", money(30)),
        ("B-2", d("2020-01-05"), d("2020-01-03 10:00"), "BUS", "premium", None),
        ("B-2", d("2020-01-06"), d("2020-01-04 10:00"), "LEGACY", "premium", money(7)),
        ("C-3", d("2020-01-06"), d("2020-01-04 11:00"), "BUS ", "tax", money(9)),
    ]


def test_upsert_totals_and_idempotence(spark, tmp_path):
    ledger = sources_from_rows(spark, {"premium_ledger": ledger_rows()}).premium_ledger
    root = str(tmp_path / "totals")
    final = {r.policy_key: tuple(r)[1:] for r in merge_pending_loads(spark, ledger, root).collect()}
    assert final == {
        "a-1": (Decimal("200.0000"), Decimal("30.0000"), Decimal("170.0000"), d("2020-01-03 09:00")),
        "b-2": (None, None, None, d("2020-01-03 10:00")),
    }
    # Merging a load again changes nothing; nothing is pending.
    before = last_commit(spark, root)
    merge_loads(spark, ledger, root, [dt.date(2020, 1, 2), dt.date(2020, 1, 3)])
    assert last_commit(spark, root) == before
    assert {r.policy_key: tuple(r)[1:] for r in read_totals(spark, root).collect()} == final


def test_upsert_resumes_after_a_stop(spark, tmp_path):
    ledger = sources_from_rows(spark, {"premium_ledger": ledger_rows()}).premium_ledger
    root = str(tmp_path / "totals")
    merge_loads(spark, ledger, root, [dt.date(2020, 1, 2)])
    resumed = {r.policy_key: tuple(r)[1:] for r in merge_pending_loads(spark, ledger, root).collect()}
    fresh = {r.policy_key: tuple(r)[1:] for r in merge_pending_loads(spark, ledger, str(tmp_path / "b"), 10).collect()}
    assert resumed == fresh


def test_ingest_reports_and_quarantines(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    out = str(tmp_path / "ingest")
    report = {r.table_name: tuple(r)[1:] for r in ingest_policy_admin_sources(spark, folder, out).collect()}
    src = read_sources(spark, folder)
    for name, (read, written, rejected, repeated) in report.items():
        df = src.table(name)
        assert read == df.count() and read == written + rejected
        assert repeated == read - df.distinct().count()
        assert spark.read.parquet(f"{out}/tables/{name}").count() == written
    # Rerunning the load replaces the tables instead of appending.
    again = {r.table_name: tuple(r)[1:] for r in ingest_policy_admin_sources(spark, folder, out).collect()}
    assert again == report


def test_ingest_rejects_bad_values(spark, tmp_path):
    folder = tmp_path / "raw"
    # A made-up extract whose ids arrive as text, one of them not a number and one missing.
    spark.createDataFrame(
        [("1", "BFAJ-1"), ("x7", "BFAJ-2"), (None, "BFAJ-3"), ("4", None)], "policy_id string, policy_number string"
    ).write.parquet(str(folder / "policies.parquet"))
    from exposure.sources.ingest import ingest_table

    report = ingest_table(spark, str(folder), "policies", str(tmp_path / "out")).collect()[0]
    assert (report.rows_read, report.rows_written, report.rows_rejected) == (4, 1, 3)
    reasons = sorted(r.reject_reason for r in spark.read.parquet(str(tmp_path / "out/quarantine/policies")).collect())
    assert reasons == ["policy_id does not fit bigint", "policy_id is null", "policy_number is null"]


def test_ledger_ingest_round_trip(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    out = str(tmp_path / "ledger")
    loaded = ingest_premium_ledger(spark, folder, out)
    ledger = read_sources(spark, folder).premium_ledger
    assert loaded.count() == ledger.count()
    assert rows(loaded.select("policy_number", "booked_at", "loaded_at", "amount")) == rows(
        ledger.select("policy_number", "booked_at", "loaded_at", "amount")
    )
    again = ingest_premium_ledger(spark, folder, out)
    assert again.count() == ledger.count()
    months = spark.read.parquet(f"{out}/premium_ledger").select("booking_month").distinct()
    assert months.filter(F.col("booking_month").isNull()).count() == 0


def test_delivered_sheet_replaces_only_its_date(spark, data_root, tmp_path):
    from exposure import jobs

    folder = f"{data_root}/sf0.001"
    target = str(tmp_path / "sheets")
    where = jobs.write_rate_sheet(spark, folder, target, "2026-01-01")
    jobs.write_rate_sheet(spark, folder, target, "2025-12-01")
    again = jobs.write_rate_sheet(spark, folder, target, "2026-01-01")
    assert where == again
    written = spark.read.parquet(where)
    direct = jobs.rate_sheet(spark, folder, "2026-01-01")
    assert written.collect() == direct.collect()
    months = {r[0] for r in spark.read.parquet(target).select("as_of").distinct().collect()}
    assert months == {dt.date(2026, 1, 1), dt.date(2025, 12, 1)}
