"""How premium builds up, and what premium exposure lets one expect."""

import datetime as dt
import math
import os
import random
from collections import defaultdict
from statistics import median

import pytest

from builders import d, money, sources_from_rows
from exposure.operators.premium import premium_by_term, premium_development
from exposure.plans.pricing import expected_premium
from exposure.sources.tables import read_sources

AS_OF = dt.date(2026, 1, 1)


def quarters(day):
    return day.year * 4 + (day.month - 1) // 3


def developed(entries, as_of):
    """Premium by cohort and age from (start, booking day, amount), one value at a time."""
    amounts = defaultdict(float)
    for start, booked, amount in entries:
        if start is not None and booked < as_of and quarters(start) < quarters(as_of):
            amounts[quarters(start), max(quarters(booked) - quarters(start), 0)] += float(amount)
    cohorts = {cohort for cohort, _ in amounts}
    latest = {cohort: quarters(as_of) - 1 - cohort for cohort in cohorts}

    def booked_by(cohort, age):
        return sum(amounts.get((cohort, a), 0) for a in range(age + 1))

    rows = {}
    for cohort in cohorts:
        for age in range(max(latest.values()) + 1):
            if age <= latest[cohort]:
                rows[cohort, age] = (booked_by(cohort, age), False)
                continue
            reached = [c for c in cohorts if latest[c] >= age]
            before = sum(booked_by(c, age - 1) for c in reached)
            growth = sum(booked_by(c, age) for c in reached) / before if before else 1
            rows[cohort, age] = (rows[cohort, age - 1][0] * growth, True)
    return rows


def check_development(src, as_of):
    entries = [(r.starts_on, r.booked_on, r.amount) for r in premium_by_term(src, as_of).collect()]
    want = developed(entries, as_of)
    rows = premium_development(src, as_of).collect()
    assert len(rows) == len(want)
    for r in rows:
        premium, projected = want[quarters(r.cohort), r.age]
        assert r.projected == projected and math.isclose(r.premium, premium, rel_tol=1e-9, abs_tol=1e-6)
    return rows


def test_premium_development_equals_a_plain_loop(spark, data_root):
    for extract in ("odd", "sf0.001"):
        assert check_development(read_sources(spark, os.path.join(data_root, extract)), AS_OF)


def test_later_ages_grow_as_older_cohorts_did(spark):
    src = sources_from_rows(spark, {
        "policies": [(n, number, d(start), d("2026-12-31"), None, 10, None) for n, (number, start) in enumerate(
            [("A", "2025-04-10"), ("B", "2025-07-01"), ("C", "2025-12-31"), ("D", "2026-01-01")])],
        "premium_ledger": [(number, d(day), d(day), "BUS", "premium", money(amount)) for number, day, amount in [
            ("A", "2025-01-01", 60), ("a ", "2025-06-30", 40), ("A", "2025-07-01", 100), ("A", "2025-12-31 23:59", 100),
            ("B", "2025-09-30", 50), ("B", "2025-10-01", 25), ("C", "2025-12-31", 10), ("C", "2026-01-01", 999), ("D", "2025-12-01", 999)]],
    })
    found = {(r.cohort.isoformat(), r.age): (round(r.premium, 6), r.projected) for r in check_development(src, AS_OF)}
    assert found == {
        ("2025-04-01", 0): (100, False), ("2025-04-01", 1): (200, False), ("2025-04-01", 2): (300, False),
        ("2025-07-01", 0): (50, False), ("2025-07-01", 1): (75, False), ("2025-07-01", 2): (112.5, True),
        ("2025-10-01", 0): (10, False), ("2025-10-01", 1): (round(10 * 275 / 150, 6), True), ("2025-10-01", 2): (27.5, True),
    }
    assert premium_development(sources_from_rows(spark, {}), AS_OF).count() == 0
    with pytest.raises(ValueError):
        premium_development(src, dt.date(2026, 2, 1))


def book(spark, premiums, sites):
    """Made-up policies in force, each with some sites and a premium (None: no ledger entry)."""
    numbers = range(len(premiums))
    return sources_from_rows(spark, {
        "policies": [(n, f"P{n}", d("2025-03-01"), d("2026-12-31"), None, 10, None) for n in numbers],
        "risk_locations": [(n * 1000 + k, n, k, None) for n in numbers for k in range(sites[n])],
        "coverage_parts": [(n, n) for n in numbers],
        "policy_limits": [(n, n, 60, money(1000), money(1000), "Policy Limit", None) for n in numbers],
        "lookup_codes": [("division", 10, "Fine Art", None, None), ("limit_definition", 60, "Policy Limit", None, None)],
        "premium_ledger": [(f"P{n}", d("2025-03-01"), d("2025-03-01"), "BUS", "premium", money(p)) for n, p in zip(numbers, premiums) if p is not None],
    })


def test_expected_premium_follows_exposure_and_not_the_account_itself(spark):
    rng = random.Random(3)
    sites = [rng.randint(1, 12) for _ in range(60)]
    premiums = [round(500 * n * rng.uniform(0.8, 1.25), 2) for n in sites]
    premiums[:3] = [None, 0, -20]

    def expected(premiums):
        return {r.policy_key: r.expected_premium for r in expected_premium(book(spark, premiums, sites), AS_OF).collect()}

    found = expected(premiums)
    assert len(found) == 60 and all(value > 0 for value in found.values())
    middle = median(premiums[3:])
    off = [abs(math.log(premiums[n] / found[f"p{n}"])) for n in range(3, 60)]
    assert sum(off) < 0.5 * sum(abs(math.log(p / middle)) for p in premiums[3:])
    changed = expected([*premiums[:10], premiums[10] * 1000, *premiums[11:]])
    assert math.isclose(changed["p10"], found["p10"], rel_tol=1e-6)
    assert not math.isclose(changed["p11"], found["p11"], rel_tol=1e-3)


def test_expected_premium_needs_two_accounts_to_learn_from(spark):
    assert expected_premium(book(spark, [100, None, 0], [1, 1, 2]), AS_OF).count() == 0
    found = {r.policy_key: r.expected_premium for r in expected_premium(book(spark, [100, 400, None], [1, 1, 1]), AS_OF).collect()}
    assert {key: round(value, 3) for key, value in found.items()} == {"p0": 400, "p1": 100, "p2": 200}
    assert expected_premium(sources_from_rows(spark, {}), AS_OF).count() == 0
