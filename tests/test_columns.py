"""Column rules: rounding, text amounts, labels, street lines, names and flags."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from exposure.functions.columns import (
    decode_class,
    guarded_percent,
    label_in,
    personal_terror_flag,
    policy_key,
    street_line,
    text_amount,
    underwriter_name,
    whole_amount,
)
from exposure.rules import CONSTRUCTION_LABELS, OCCUPANCY_LABELS, PERSONAL_TERROR_PREFIXES


def one_column(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_whole_amount_rounds_halves_away_from_zero(spark):
    values = [Decimal("2500.5000"), Decimal("-2.5000"), Decimal("2.4999"), None]
    got = one_column(spark, values, whole_amount("v"), "v decimal(19,4)")
    assert got == [Decimal("2501"), Decimal("-3"), Decimal("2"), None]


def test_text_amount_accepts_only_plain_numbers(spark):
    values = ["250000", " 250000.00 ", "0", "0.00", "-12.5", "+7", "1,250,000", "TBD", "2.5M", "1e3", "", None, ".5", "5."]
    got = one_column(spark, values, text_amount("v"))
    assert got == [
        Decimal("250000"), Decimal("250000"), Decimal("0"), Decimal("0"), Decimal("-13"), Decimal("7"),
        None, None, None, None, None, None, None, None,
    ]


def test_text_amount_can_fail_on_bad_text(spark):
    df = spark.createDataFrame([("n/a",)], "v string")
    with pytest.raises(Exception):
        df.select(text_amount("v", fail_on_bad=True)).collect()


def test_text_amount_out_of_range_is_null(spark):
    assert one_column(spark, ["9" * 30], text_amount("v")) == [None]


def test_policy_key_keeps_leading_spaces(spark):
    got = one_column(spark, ["BFAJ-1  ", "bfaj-1", " BFAJ-1", None], policy_key("v"))
    assert got == ["bfaj-1", "bfaj-1", " bfaj-1", None]


def test_label_match_ignores_case_and_trailing_spaces(spark):
    got = one_column(spark, ["SPECIE ", "specie", " Specie", "Specie Plus", None], label_in("v", ["Specie"]))
    assert got == [True, True, False, False, None]


def test_street_line_keeps_trailing_space_and_null_street(spark):
    df = spark.createDataFrame([("1 Main St", None), ("1 Main St", "Ste 2"), (None, "Ste 2")], "s string, u string")
    got = [r[0] for r in df.select(street_line("s", "u")).collect()]
    assert got == ["1 Main St ", "1 Main St Ste 2", None]


def test_underwriter_name_with_missing_parts(spark):
    df = spark.createDataFrame([("Ana", "Ruiz"), (None, "Ruiz"), ("Ana", None), (None, None)], "f string, l string")
    got = [r[0] for r in df.select(underwriter_name("f", "l")).collect()]
    assert got == ["Ana Ruiz", " Ruiz", "Ana ", " "]


def test_personal_terror_prefixes(spark):
    values = ["BFAJ-001", "bfpc-1", "BJBP", "BAPSX", "BCOM-1", " BFAJ-1", "BFA", None]
    got = one_column(spark, values, personal_terror_flag("v", PERSONAL_TERROR_PREFIXES))
    assert got == ["Y", "Y", "Y", "Y", "N", "N", "N", "N"]


def test_guarded_percent(spark):
    rows = [
        (Decimal("1000000"), Decimal("4000000")),
        (Decimal("1"), Decimal("3")),
        (Decimal("2"), Decimal("3")),
        (Decimal("5"), None),
        (Decimal("5"), Decimal("0")),
        (None, Decimal("10")),
        (None, None),
        (Decimal("1"), Decimal("16000000")),
    ]
    df = spark.createDataFrame(rows, "a decimal(19,4), q decimal(19,4)")
    got = [r[0] for r in df.select(guarded_percent("a", "q")).collect()]
    assert got == [
        Decimal("25.000000"),
        Decimal("33.333333"),
        Decimal("66.666667"),
        Decimal("0.000000"),
        Decimal("0.000000"),
        None,
        Decimal("0.000000"),
        Decimal("0.000006"),
    ]


def test_decode_occupancy_and_construction(spark):
    rows = [(3, None), (100, "Climate-controlled private vault"), (11, "x"), (None, "y"), (0, None)]
    df = spark.createDataFrame(rows, "c int, t string")
    occ = [r[0] for r in df.select(F.substring(decode_class("c", "t", OCCUPANCY_LABELS), 1, 30)).collect()]
    assert occ == ["Museum", "Climate-controlled private vau", None, None, None]
    con = [r[0] for r in df.select(decode_class("c", "t", CONSTRUCTION_LABELS)).collect()]
    assert con == ["Noncombustible", "Climate-controlled private vault", None, None, None]
