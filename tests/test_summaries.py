"""Answers from stored monthly summaries against the sheets themselves."""

import datetime as dt
import os

import numpy as np

from builders import sources_from_rows
from exposure.plans.history import month_starts
from exposure.plans.rate_sheet import rate_sheet
from exposure.plans.summaries import QUANTILES, exposure_of_ranges, store_summaries
from exposure.sources.tables import read_sources

FIRST, LAST = dt.date(2025, 12, 1), dt.date(2026, 1, 1)


def test_ranges_are_answered_from_stored_summaries(spark, data_root, tmp_path):
    src, root = read_sources(spark, os.path.join(data_root, "sf0.01")), str(tmp_path / "summaries")
    store_summaries(src, FIRST, LAST, root)
    store_summaries(src, LAST, LAST, root)  # A month that runs again doesn't count twice.
    values = {}
    for month in month_starts(FIRST, LAST):
        sheet = rate_sheet(src, month, ordered=False).select("location_id", "contents").toPandas().dropna(subset="location_id")
        values[month] = sheet.assign(contents=sheet.contents.astype(float)).groupby("location_id").contents.max()
    found = exposure_of_ranges(spark, FIRST, LAST, root).collect()
    assert {(r.from_month, r.to_month) for r in found} == {(FIRST, FIRST), (FIRST, LAST), (LAST, LAST)} and len(found) == 3
    for r in found:
        own = [values[month] for month in month_starts(r.from_month, r.to_month)]
        locations = set().union(*[v.index for v in own])
        assert abs(r.locations - len(locations)) <= 0.05 * len(locations)
        contents = np.concatenate([v.dropna() for v in own])
        for name, q in QUANTILES.items():
            assert (contents < r[name]).mean() <= q + 0.01 and (contents <= r[name]).mean() >= q - 0.01


def test_months_without_insured_locations_have_rows(spark, tmp_path):
    store_summaries(sources_from_rows(spark, {}), FIRST, LAST, str(tmp_path / "none"))
    rows = exposure_of_ranges(spark, FIRST, LAST, str(tmp_path / "none")).collect()
    assert [tuple(r)[2:] for r in rows] == [(0, None, None, None)] * 3
    assert exposure_of_ranges(spark, LAST, FIRST, str(tmp_path / "none")).count() == 0
