"""Approximate reports against exact brute-force answers, and the column profile."""

import datetime as dt

import pandas as pd

from exposure.operators.quality import source_profile
from exposure.plans.reports import approx_distinct_locations_by_state, contents_value_quantiles
from exposure.plans.rate_sheet import rate_sheet
from exposure.operators.locations import location_spine
from exposure.sources.schemas import ALL_TABLES
from exposure.sources.tables import read_sources

VALUATION = dt.date(2026, 1, 1)


def test_quantiles_within_one_percent_rank(spark, data_root):
    src = read_sources(spark, f"{data_root}/sf0.01")
    sheet = rate_sheet(src, VALUATION, ordered=False).toPandas()
    values = (
        sheet[sheet.location_id.notna() & sheet.contents.notna()]
        .groupby("location_id")["contents"].max().astype(float).sort_values().to_numpy()
    )
    got = {r["q"]: r["value"] for r in contents_value_quantiles(src, VALUATION).collect()}
    n = len(values)
    assert n > 0 and set(got) == {0.5, 0.9, 0.99}
    for q, value in got.items():
        lo = values[max(0, int((q - 0.01) * n) - 1)]
        hi = values[min(n - 1, int((q + 0.01) * n))]
        assert lo <= value <= hi


def test_distinct_locations_within_five_percent(spark, data_root):
    src = read_sources(spark, f"{data_root}/sf0.01")
    spine = location_spine(src, VALUATION).toPandas()
    spine = spine[spine.location_id.notna()]
    exact = spine.groupby(["country_code", "state"], dropna=False)["location_id"].nunique()
    got = approx_distinct_locations_by_state(src, VALUATION).toPandas()
    assert len(got) == len(exact)
    for _, row in got.iterrows():
        key = (row.country_code, row.state)
        match = [v for k, v in exact.items() if all((a == b) or (pd.isna(a) and pd.isna(b)) for a, b in zip(k, key))]
        assert len(match) == 1
        assert abs(row.approx_locations - match[0]) <= 0.05 * match[0]


def test_source_profile_matches_pandas(spark, data_root):
    folder = f"{data_root}/odd"
    got = {(r.table_name, r.column_name): (r.rows, r.nulls, r.distinct_values)
           for r in source_profile(read_sources(spark, folder)).collect()}
    for name in ALL_TABLES:
        frame = pd.read_parquet(f"{folder}/{name}.parquet")
        for column in frame.columns:
            values = frame[column]
            want = (len(values), int(values.isna().sum()), int(values.dropna().astype(str).nunique()))
            assert got[(name, column)] == want, (name, column)
