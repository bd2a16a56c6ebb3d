"""Reports on accounts and premium, against the sheet they are drawn from."""

import datetime as dt
import math
import os

from builders import d, money, sources_from_rows
from compare import duck
from exposure import jobs
from exposure.operators.premium import earned_premium_by_month
from exposure.reference_sql import load_sql

AS_OF = dt.date(2026, 1, 1)


def test_one_number_has_the_rows_of_the_whole_sheet(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    whole = jobs.rate_sheet(spark, folder, AS_OF).collect()
    numbers = sorted({r.policy_number.rstrip(" ").lower() for r in whole})
    for number in (numbers[0], numbers[-1]):
        found = jobs.rate_sheet_by_policy_key(spark, folder, AS_OF, number.upper() + "  ").collect()
        want = [r for r in whole if r.policy_number.rstrip(" ").lower() == number]
        assert sorted(map(repr, found)) == sorted(map(repr, want))
    assert not jobs.rate_sheet_by_policy_key(spark, folder, AS_OF, " " + numbers[0]).count()


def test_allocated_premium_adds_up_to_the_policy(spark, data_root):
    for extract in ("odd", "sf0.001"):
        folder = os.path.join(data_root, extract)
        premium, weights = {}, {}
        for r in jobs.rate_sheet(spark, folder, AS_OF).collect():
            key = r.policy_number.rstrip(" ").lower()
            premium[key] = r.gross_policy_premium
            own = weights.setdefault(key, {})
            own[r.location_id] = max(own.get(r.location_id, 0), r.contents or 0)
        rows = jobs.location_premium_allocation(spark, folder, AS_OF).collect()
        assert len(rows) == sum(map(len, weights.values())) == len({(r.policy_key, r.location_id) for r in rows})
        for r in rows:
            own, whole = weights[r.policy_key], premium[r.policy_key]
            total = sum(own.values())
            part = float(own[r.location_id] / total) if total else 1 / len(own)
            assert r.gross_premium is None if whole is None else math.isclose(r.gross_premium, float(whole) * part, abs_tol=1e-6)


def test_premium_is_earned_over_the_days_of_its_policy(spark):
    src = sources_from_rows(spark, {
        "policies": [
            (1, "A", d("2025-01-31 09:00"), d("2025-02-03"), None, 10, None),
            (2, "a ", d("2025-03-01"), d("2025-03-10"), None, None, None),
            (3, "A", d("2025-03-01"), d("2025-12-31"), None, 10, None),  # starts with policy 2, which has the smaller id
            (4, "B", d("2025-01-01"), None, None, 10, None),
            (5, "B", d("2025-01-02"), d("2025-01-01"), None, 10, None),
        ],
        "lookup_codes": [("division", 10, "Fine Art", None, None)],
        "premium_ledger": [
            (number, d(booked), d(booked), source, kind, money(amount))
            for number, booked, source, kind, amount in [
                ("A", "2024-12-01", "BUS", "premium", 40),  # before any start: the first policy
                ("A ", "2025-02-28 23:00", "bus", "PREMIUM ", 4),
                ("a", "2025-03-01", "BUS", "premium", 100),
                ("B", "2025-03-01", "BUS", "premium", 7),
                ("B", "2025-03-01", "BUS", "premium", None),
                ("A", "2025-03-01", "BUS", "add_ded", 5),
                ("A", "2025-03-01", "LEGACY", "premium", 5),
                ("A", "2026-01-02", "BUS", "premium", 5),
            ]
        ],
    })
    found = {(r.month, r["product"]): r.earned_premium for r in earned_premium_by_month(src, AS_OF).collect()}
    assert found == {
        (dt.date(2025, 1, 1), "Fine Art"): 11.0,
        (dt.date(2025, 2, 1), "Fine Art"): 33.0,
        (dt.date(2025, 3, 1), None): 100.0,
        (None, None): 7.0,
    }


def test_earned_premium_matches_its_statement(spark, data_root):
    for extract in ("odd", "sf0.001"):
        folder = os.path.join(data_root, extract)
        found = {(r.month, r["product"]): r.earned_premium for r in jobs.earned_premium_by_month(spark, folder, AS_OF).collect()}
        want = {(month, product): value for month, product, value in duck(folder).execute(load_sql("earned_premium_by_month", as_of=AS_OF)).fetchall()}
        assert found.keys() == want.keys()
        assert all(math.isclose(found[key], want[key], rel_tol=1e-12, abs_tol=1e-6) for key in want)
