"""Peaks of insured contents against the accumulation of every single day."""

import datetime as dt
import os

from builders import d, money, sources_from_rows
from exposure.plans.peaks import peak_exposure_by_state
from exposure.plans.reports import peril_accumulation_by_state
from exposure.sources.tables import read_sources


def day_by_day(src, first, last):
    peaks = {}
    for n in range((last - first).days + 1):
        day = first + dt.timedelta(days=n)
        for r in peril_accumulation_by_state(src, day).collect():
            place = (r.country_code, r.state)
            if r.total_contents is not None and (place not in peaks or r.total_contents > peaks[place][0]):
                peaks[place] = (r.total_contents, day, r.locations)
    return peaks


def found(src, first, last):
    return {tuple(r)[:2]: tuple(r)[2:] for r in peak_exposure_by_state(src, first, last).collect()}


def test_peaks_equal_a_loop_over_the_days(spark, data_root):
    first, last = dt.date(2025, 12, 31), dt.date(2026, 1, 2)
    src = read_sources(spark, os.path.join(data_root, "odd"))
    want = day_by_day(src, first, last)
    assert found(src, first, last) == want and want


def test_terms_removals_and_fallbacks_within_a_period(spark):
    # Made-up jeweller (10) and fine-art (11) policies; number A has two terms that overlap.
    src = sources_from_rows(spark, {
        "policies": [
            (1, "A", d("2026-01-01"), d("2026-01-03"), None, 10, None),
            (2, "a ", d("2026-01-03"), d("2026-01-05 23:59"), None, 10, None),
            (3, "B", d("2026-01-02"), d("2026-01-04"), None, 11, None),
        ],
        "risk_locations": [
            (100, 1, 1, None),
            (101, 1, 2, d("2026-01-03")),
            (102, 3, 1, d("2026-01-03 00:01")),
            (103, 2, 1, None),
        ],
        "addresses": [(n, "1 Main St", None, "X", s, None, "US") for n, s in ((100, "NY"), (101, "NY"), (102, "NY"), (102, "CA"), (103, None))],
        "location_properties": [(100, 50, "0"), (101, 50, "40"), (102, 50, "25"), (102, 50, "25")],
        "coverage_parts": [(10, 1), (20, 2), (30, 3)],
        "policy_limits": [(n, n * 10, 60, money(a), money(a), "Policy Limit", None) for n, a in ((1, 70), (2, 90), (3, 500))],
        "lookup_codes": [
            ("division", 10, "Jewelers Block", None, None),
            ("division", 11, "Fine Art", None, None),
            ("property_definition", 50, "Value at Risk", None, None),
            ("limit_definition", 60, "Policy Limit", None, None),
        ],
    })
    last = dt.date(2026, 1, 6)
    assert found(src, dt.date(2025, 12, 31), last) == {
        ("US", "NY"): (135, dt.date(2026, 1, 2), 3),  # 70 + 40 + 25
        ("US", "CA"): (25, dt.date(2026, 1, 2), 1),
        ("US", None): (90, dt.date(2026, 1, 3), 1),
    }
    assert found(src, last, last) == {}
