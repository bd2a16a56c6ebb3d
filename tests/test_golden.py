"""A hand-worked rate sheet and one variation per rule of the sheet.

The policy, its two sites, limits, deductibles, attributes and ledger rows
below are made up for the test; the expected row was worked out by hand.
"""

import datetime as dt
import os
from decimal import Decimal

import pytest

from builders import d, money, sources_from_rows
from exposure.operators.locations import flood_limit_total
from exposure.plans.rate_sheet import SHEET_COLUMNS, rate_sheet
from exposure.plans.reports import peril_loss_scenario
from exposure.rules import Rules
from exposure.sources.tables import read_sources

AS_OF = dt.date(2016, 3, 1)

LOOKUPS = [
    ("division", 0, "Fine Art", None, None),
    ("division", 1, "Jewelers Block", None, None),
    ("division", 2, "Specie", None, None),
    ("division", 3, "Private Collection", None, None),
    ("division", 4, "Museum", None, None),
    ("division", 5, "Dealer", None, None),
    ("property_definition", 10, "Value at Risk", None, None),
    ("property_definition", 11, "Earthquake Limit (per location)", None, None),
    ("property_definition", 12, "Windstorm Limit (per location)", None, None),
    ("property_definition", 13, "Flood Limit (per location)", None, None),
    ("property_definition", 14, "Notes", None, None),
    ("limit_definition", 20, "Policy Limit", None, None),
    ("limit_definition", 21, "Flood", None, None),
    ("limit_definition", 22, "TRIA", None, None),
    ("limit_definition", 23, "Terrorism", None, None),
    ("underwriter", 30, None, "Ana", "Ruiz"),
]


def base_tables():
    return {
        "policies": [(1, "BFAJ-001", d("2016-01-01"), d("2017-01-01"), money(0), 0, 30)],
        "risk_locations": [(11, 1, 1, None), (12, 1, 2, d("2016-03-01 00:00"))],
        "addresses": [(11, "1 Main St", None, "Miami", "FL", "33101", "US")],
        "buildings": [(11, 1990, 3, 3, None, 6, None, None)],
        "location_properties": [
            (11, 10, "900000"),
            (11, 10, "1000000"),
            (11, 11, "250000"),
            (11, 13, "90000"),
            (11, 13, "100000"),
            (11, 13, "0"),
            (11, 14, "n/a"),
        ],
        "coverage_parts": [(100, 1)],
        "policy_limits": [
            (1000, 100, 20, money(1000000), money(4000000), "Policy Limit", False),
            (1001, 100, 22, None, None, None, None),
        ],
        "deductibles": [
            (2000, 100, "Policy Deductible", money("2500.50")),
            (2001, 100, "Earthquake", money(5000)),
            (2002, 100, "California Earthquake", money(10000)),
            (2003, 100, "Flood", money(7500)),
        ],
        "insured_names": [(7, 1, "acme trust"), (7, 1, "Zenith LLC")],
        "premium_ledger": [
            ("BFAJ-001", d("2016-01-15"), d("2016-01-15"), "BUS", "premium", money(1000)),
            ("BFAJ-001", d("2016-03-01 00:00"), d("2016-03-01 00:00"), "BUS", "premium", money(200)),
            ("BFAJ-001", d("2016-03-01 09:00"), d("2016-03-01 09:00"), "BUS", "premium", money(999)),
            ("BFAJ-001", d("2016-01-15"), d("2016-01-15"), "BUS", "add_ded", money(150)),
        ],
        "policy_register": [("BFAJ-001",)],
        "lookup_codes": list(LOOKUPS),
    }


EXPECTED = (
    "BFAJ-001", "Zenith LLC", dt.date(2016, 1, 1), dt.date(2017, 1, 1), "Fine Art", "Ana Ruiz",
    1, 11, "1 Main St ", "Miami", "FL", "33101", "US",
    1990, 3, "Museum", "Fire Resistive", 6,
    "USD", Decimal("1000000"), Decimal("25.000000"), Decimal("0.0000"), Decimal("2501"),
    Decimal("1200.0000"), Decimal("1050.0000"),
    Decimal("900000"), Decimal("250000"), Decimal("10000"), None, None, Decimal("100000"), Decimal("7500"),
    "N", "Y", "Y",
)


def sheet(spark, tables, as_of=AS_OF, rules=Rules()):
    return [tuple(r) for r in rate_sheet(sources_from_rows(spark, tables), as_of, rules).collect()]


def col(name):
    return SHEET_COLUMNS.index(name)


def test_golden_row(spark):
    assert sheet(spark, base_tables()) == [EXPECTED]


def test_column_names(spark):
    df = rate_sheet(sources_from_rows(spark, base_tables()), AS_OF)
    assert tuple(df.columns) == SHEET_COLUMNS


def test_earlier_date_keeps_removed_site_and_cuts_premium(spark):
    rows = sheet(spark, base_tables(), as_of=dt.date(2016, 2, 15))
    assert sorted(r[col("location_id")] for r in rows) == [11, 12]
    assert {r[col("gross_policy_premium")] for r in rows} == {Decimal("1000.0000")}
    assert {r[col("net_policy_premium")] for r in rows} == {Decimal("850.0000")}


def test_term_ends_inclusive(spark):
    tables = base_tables()
    tables["policies"] = [(1, "BFAJ-001", d("2016-01-01"), d("2016-03-01"), money(0), 0, 30)]
    assert len(sheet(spark, tables)) == 1
    tables["policies"] = [(1, "BFAJ-001", d("2016-01-01"), d("2016-02-29 23:59:59"), money(0), 0, 30)]
    assert sheet(spark, tables) == []


def test_numeric_max_switch(spark):
    rows = sheet(spark, base_tables(), rules=Rules(numeric_max=True))
    assert rows[0][col("contents")] == Decimal("1000000")


def test_missing_deductions(spark):
    tables = base_tables()
    tables["premium_ledger"] = [r for r in tables["premium_ledger"] if r[4] != "add_ded"]
    assert sheet(spark, tables)[0][col("net_policy_premium")] is None
    rows = sheet(spark, tables, rules=Rules(missing_deduction_as_zero=True))
    assert rows[0][col("net_policy_premium")] == Decimal("1200.0000")


def test_flood_limit_needs_register(spark):
    tables = base_tables()
    tables["policy_register"] = []
    row = sheet(spark, tables)[0]
    assert row[col("flood_limit")] is None
    assert row[col("flood_deductible")] == Decimal("7500")


def test_deductibles_need_a_limit_on_their_own_part(spark):
    tables = base_tables()
    tables["coverage_parts"] = [(100, 1), (101, 1)]
    tables["deductibles"] = [(i, 101, label, amount) for i, _, label, amount in tables["deductibles"]]
    row = sheet(spark, tables)[0]
    for name in ("policy_deductible", "eq_deductible", "ws_deductible", "flood_deductible"):
        assert row[col(name)] is None
    tables["policy_limits"] = tables["policy_limits"] + [(1002, 101, 99, money(1), None, None, None)]
    row = sheet(spark, tables)[0]
    assert row[col("eq_deductible")] == Decimal("10000")
    assert row[col("policy_deductible")] is None and row[col("flood_deductible")] is None


def test_flood_limit_total_stays_off_the_sheet(spark):
    tables = base_tables()
    tables["policy_limits"] = tables["policy_limits"] + [(1003, 100, 21, money(555), None, None, None)]
    assert sheet(spark, tables) == [EXPECTED]
    totals = flood_limit_total(sources_from_rows(spark, tables)).collect()
    assert sorted((r[0], r[1]) for r in totals) == [(11, Decimal("555")), (12, Decimal("555"))]


def test_second_address_multiplies_rows(spark):
    tables = base_tables()
    tables["addresses"] = tables["addresses"] + [(11, "2 Side St", None, "Miami", "FL", "33101", "US")]
    rows = sheet(spark, tables)
    assert len(rows) == 2
    assert {r[col("gross_policy_premium")] for r in rows} == {Decimal("1200.0000")}


def test_two_layers_give_four_rows(spark):
    tables = base_tables()
    tables["policy_limits"] = tables["policy_limits"] + [
        (1004, 100, 20, money(2000000), money(4000000), "Policy Limit", False)
    ]
    rows = sheet(spark, tables)
    pairs = sorted((r[col("policy_limit")], r[col("part_of_limit")]) for r in rows)
    assert pairs == [
        (Decimal("1000000"), Decimal("25.000000")),
        (Decimal("1000000"), Decimal("50.000000")),
        (Decimal("2000000"), Decimal("25.000000")),
        (Decimal("2000000"), Decimal("50.000000")),
    ]


def test_null_product_drops_policy(spark):
    tables = base_tables()
    tables["policies"] = [(1, "BFAJ-001", d("2016-01-01"), d("2017-01-01"), money(0), None, 30)]
    assert sheet(spark, tables) == []


def test_conflicting_tria_flags_double_rows(spark):
    tables = base_tables()
    tables["policy_limits"] = tables["policy_limits"] + [(1005, 100, 22, None, None, None, True)]
    rows = sheet(spark, tables)
    assert sorted(r[col("include_tria")] for r in rows) == ["N", "Y"]


def test_bad_attribute_number(spark):
    tables = base_tables()
    tables["location_properties"] = [
        (i, k, "n/a" if k == 11 else v) for i, k, v in tables["location_properties"]
    ]
    assert sheet(spark, tables)[0][col("eq_limit")] is None
    with pytest.raises(Exception):
        sheet(spark, tables, rules=Rules(bad_number_fails=True))


def test_custom_occupancy_is_clipped(spark):
    tables = base_tables()
    tables["buildings"] = [(11, 1990, 3, 100, "Climate-controlled private vault", 6, None, None)]
    assert sheet(spark, tables)[0][col("occupancy_type")] == "Climate-controlled private vau"


def test_null_street_and_missing_underwriter(spark):
    tables = base_tables()
    tables["addresses"] = [(11, None, None, "Miami", "FL", "33101", "US")]
    tables["policies"] = [(1, "BFAJ-001", d("2016-01-01"), d("2017-01-01"), money(0), 0, None)]
    row = sheet(spark, tables)[0]
    assert row[col("street")] is None
    assert row[col("underwriter")] == " "


def test_excluded_product_any_case(spark):
    tables = base_tables()
    tables["lookup_codes"] = [
        (s, c, "SPECIE " if (s, c) == ("division", 0) else t, f, l) for s, c, t, f, l in LOOKUPS
    ]
    assert sheet(spark, tables) == []


def test_address_of_another_entity_is_ignored(spark):
    tables = base_tables()
    tables["addresses"] = tables["addresses"] + [(1, "9 Policy Rd", None, "X", "NY", "10001", "US")]
    assert sheet(spark, tables) == [EXPECTED]


def test_duplicate_building_collapses(spark):
    tables = base_tables()
    tables["buildings"] = tables["buildings"] * 2
    assert sheet(spark, tables) == [EXPECTED]


def test_jewelers_block_contents_fall_back_to_limit(spark):
    tables = base_tables()
    tables["policies"] = [(1, "BFAJ-001", d("2016-01-01"), d("2017-01-01"), money(0), 1, 30)]
    tables["location_properties"] = [r for r in tables["location_properties"] if r[1] != 10]
    assert sheet(spark, tables)[0][col("contents")] == Decimal("1000000")


def test_shared_number_pools_premium_and_headers(spark):
    tables = base_tables()
    # A renewal carries the same number (other case, trailing space) and no location.
    tables["policies"] = tables["policies"] + [
        (2, "bfaj-001 ", d("2015-01-01"), d("2016-01-01"), money(0), 0, 30)
    ]
    rows = sheet(spark, tables)
    assert [r for r in rows if r[col("location_id")] == 11] == [EXPECTED]
    bare = [r for r in rows if r[col("location_id")] is None]
    assert len(rows) == 2 and len(bare) == 1
    assert bare[0][col("policy_number")] == "bfaj-001 "
    assert bare[0][col("gross_policy_premium")] == Decimal("1200.0000")
    assert bare[0][col("street")] is None


def test_empty_inputs(spark):
    assert sheet(spark, {"lookup_codes": list(LOOKUPS)}) == []


def test_policy_with_every_site_removed_is_reported(spark):
    from exposure.operators.policies import policies_without_active_sites

    tables = base_tables()
    tables["risk_locations"] = [(11, 1, 1, d("2016-02-01")), (12, 1, 2, d("2016-03-01 00:00"))]
    assert sheet(spark, tables) == []
    rows = policies_without_active_sites(sources_from_rows(spark, tables), AS_OF).collect()
    assert [(r.policy_id, r.locations, r.last_removed_at) for r in rows] == [(1, 2, d("2016-03-01 00:00"))]


def test_unknown_deductible_labels_are_reported(spark):
    from exposure.operators.quality import deductible_label_audit

    tables = base_tables()
    tables["deductibles"] = tables["deductibles"] + [
        (2004, 100, "Flood Deductible", money(10)),
        (2005, 100, "flood deductible ", money(5)),
        (2006, 100, None, money(1)),
        (2007, 100, "FLOOD ", money(3)),
    ]
    rows = {r.label: (r.deductibles, r.coverage_parts, r.total_amount)
            for r in deductible_label_audit(sources_from_rows(spark, tables)).collect()}
    assert rows == {"flood deductible": (2, 1, Decimal("15.0000")), None: (1, 1, Decimal("1.0000"))}


def test_loss_scenario_applies_the_terms_of_the_policy_once(spark):
    tables = base_tables()
    # A second site in the same state, without any limit of its own.
    tables["risk_locations"].append((13, 1, 3, None))
    tables["addresses"].append((13, "2 Main St", None, "Tampa", "FL", "33601", "US"))
    tables["location_properties"].append((13, 10, "400000"))
    src = sources_from_rows(spark, tables)

    def losses(ratio):
        return {r.peril: (r.country_code, r.state, r.locations, r.ground_up_loss, r.insured_loss) for r in peril_loss_scenario(src, AS_OF, ratio).collect()}

    # A quarter of: what the sites lose within their limits, less one deductible.  The first site holds 900,000, the greatest value by text.
    assert losses(1.0) == {
        "eq": ("US", "FL", 2, 1_300_000, (250_000 + 400_000 - 10_000) / 4),
        "ws": ("US", "FL", 2, 1_300_000, (1_300_000 - 2_501) / 4),
        "flood": ("US", "FL", 2, 1_300_000, (100_000 + 400_000 - 7_500) / 4),
    }
    assert losses(0.001)["eq"][3:] == (1_300, 0)


def test_loss_scenario_stays_within_the_loss_and_grows_with_damage(spark, data_root):
    src = read_sources(spark, os.path.join(data_root, "odd"))
    half, full = ({(r.peril, r.country_code, r.state): r for r in peril_loss_scenario(src, dt.date(2026, 1, 1), x).collect()} for x in (0.5, 1.0))
    assert half.keys() == full.keys() and full
    assert all(0 <= half[k].insured_loss <= full[k].insured_loss <= full[k].ground_up_loss for k in full)
