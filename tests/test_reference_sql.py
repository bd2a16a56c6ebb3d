"""Every job with a reference SQL statement returns the same rows as the statement.

The statements run in DuckDB over the same extracts, on the small odd-row
extract (nulls, repeated rows and keys, case and space variants) and on the
smallest scale.
"""

import datetime as dt
import os

import pytest

from compare import diff, duck, rows_of_spark, rows_of_sql
from exposure import jobs
from exposure.functions import columns
from exposure.plans.history import months_before
from exposure.reference_sql import available, load_sql

# The last digits of earned premium depend on the order in which doubles are added; test_accounts.py compares it.
NAMES = sorted(available().keys() - {"earned_premium_by_month"})


@pytest.fixture(scope="module")
def params():
    # A fixed month, in which the extracts have policies in force.
    as_of = dt.date(2026, 1, 1)
    return {
        "as_of": as_of,
        "before": months_before(as_of, 1),
        "after": as_of,
        "last_month": as_of,
    }


@pytest.fixture(autouse=True)
def month(monkeypatch, params):
    monkeypatch.setattr(columns, "current_month_start", lambda spark: params["as_of"])


def first_month(name, as_of):
    # The backfill job covers three month starts by default, the product mix twelve.
    return months_before(as_of, 2 if name == "rate_sheet_monthly_backfill" else 11)


def check(spark, folder, name, params):
    sql = load_sql(name, first_month=first_month(name, params["as_of"]), **params)
    got = rows_of_spark(getattr(jobs, name)(spark, folder))
    want = rows_of_sql(duck(folder), sql)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", NAMES)
def test_odd_rows(spark, data_root, params, name):
    check(spark, os.path.join(data_root, "odd"), name, params)


@pytest.mark.parametrize("name", ["rate_sheet", "location_spine", "policy_header", "policy_premium",
                                  "location_peril_attributes", "late_booking_restatements"])
def test_smallest_scale(spark, data_root, params, name):
    check(spark, os.path.join(data_root, "sf0.001"), name, params)
