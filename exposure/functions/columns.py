"""Column expressions shared by the rate-sheet operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never move a row into Python.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from collections.abc import Iterable, Mapping
from zoneinfo import ZoneInfo

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from exposure.rules import CUSTOM_CLASS_CODE

WHOLE = "decimal(18,0)"
MONEY = "decimal(19,4)"
MONEY_SUM = "decimal(29,4)"
SHARE = "decimal(19,6)"
TOTAL = "decimal(28,0)"

# An amount written as text: optional sign, digits, optional fraction (whole text).
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Expressions over named columns are written as one SQL expression each, so
# building a plan of a few hundred of them stays cheap on the driver.


def _name(c: str) -> str:
    return "`" + c.replace("`", "``") + "`"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def norm(c: Column | str) -> Column:
    """Text as the source system compares it: lower case, trailing spaces dropped."""
    if isinstance(c, str):
        return F.expr(f"lower(rtrim({_name(c)}))")
    return F.lower(F.rtrim(c))


def policy_key(c: Column | str = "policy_number") -> Column:
    """Join key of a policy number; leading spaces still count."""
    return norm(c)


def label_in(c: Column | str, labels: Iterable[str]) -> Column:
    """True when a label equals one of ``labels``, ignoring case and trailing spaces."""
    wanted = sorted({label.lower().rstrip(" ") for label in labels})
    if isinstance(c, str):
        return F.expr(f"lower(rtrim({_name(c)})) IN ({', '.join(_text(w) for w in wanted)})")
    return norm(c).isin(wanted)


def label_is(c: Column | str, label: str) -> Column:
    return label_in(c, [label])


def whole_amount(c: Column | str) -> Column:
    """Round a decimal to whole units, halves away from zero."""
    return _col(c).cast(WHOLE)


def text_amount(c: Column | str, fail_on_bad: bool = False) -> Column:
    """Convert amount text to whole units.

    After trimming spaces the text must be an optional sign, digits and an
    optional fraction; it is then rounded halves away from zero.  Other
    text gives null, or fails the query when ``fail_on_bad`` is set.
    """
    trimmed = F.trim(_col(c))
    if fail_on_bad:
        return trimmed.cast(WHOLE)
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast(WHOLE))


def is_number_text(c: Column | str) -> Column:
    return F.trim(_col(c)).rlike(NUMBER_PATTERN)


def blank_if_null(c: Column | str) -> Column:
    return F.coalesce(_col(c), F.lit(""))


def street_line(street: Column | str = "street", suite: Column | str = "suite") -> Column:
    """Street, one space, then the suite; a null street gives null, a null suite a trailing space."""
    if isinstance(street, str) and isinstance(suite, str):
        return F.expr(f"concat({_name(street)}, ' ', coalesce({_name(suite)}, ''))")
    return F.concat(_col(street), F.lit(" "), blank_if_null(suite))


def underwriter_name(first: Column | str = "first_name", last: Column | str = "last_name") -> Column:
    """First and last name joined by one space; a missing part is empty text."""
    if isinstance(first, str) and isinstance(last, str):
        return F.expr(f"concat(coalesce({_name(first)}, ''), ' ', coalesce({_name(last)}, ''))")
    return F.concat(blank_if_null(first), F.lit(" "), blank_if_null(last))


def decode_class(code: Column | str, custom: Column | str, labels: Mapping[int, str]) -> Column:
    """Map a class code to its label; the custom code takes the row's own text."""
    if isinstance(code, str) and isinstance(custom, str):
        branches = " ".join(f"WHEN {int(value)} THEN {_text(label)}" for value, label in sorted(labels.items()))
        return F.expr(
            f"CASE {_name(code)} WHEN {CUSTOM_CLASS_CODE} THEN {_name(custom)} {branches} END"
        )
    code = _col(code)
    expr = F.when(code == F.lit(CUSTOM_CLASS_CODE), _col(custom))
    for value, label in sorted(labels.items()):
        expr = expr.when(code == F.lit(value), F.lit(label))
    return expr


def clip_text(c: Column | str, width: int) -> Column:
    return F.substring(_col(c), 1, width)


def personal_terror_flag(number: Column | str, prefixes: Iterable[str]) -> Column:
    """'Y' when the raw number's first four characters are a personal-lines prefix."""
    wanted = ", ".join(_text(p.upper()) for p in prefixes)
    if isinstance(number, str):
        return F.expr(f"CASE WHEN upper(substring({_name(number)}, 1, 4)) IN ({wanted}) THEN 'Y' ELSE 'N' END")
    head = F.upper(F.substring(number, 1, 4))
    return F.when(head.isin([p.upper() for p in prefixes]), F.lit("Y")).otherwise(F.lit("N"))


def guarded_percent(amount: Column | str, quota: Column | str) -> Column:
    """Share of a layer: 0 without a quota, else amount / quota x 100 to six decimals."""
    amount, quota = _col(amount), _col(quota)
    # In millionths of a percent: the whole quotient is exact, and its remainder rounds it once.
    scaled, layer = F.abs(amount) * F.lit(100_000_000), F.abs(quota)
    rest = scaled % layer
    whole = ((scaled - rest) / layer).cast("decimal(30,0)") + F.when(rest * 2 >= layer, 1).otherwise(0)
    share = whole.cast("decimal(30,0)") * F.lit(Decimal("0.000001")) * F.signum(amount).cast("int") * F.signum(quota).cast("int")
    return F.when(quota.isNull() | (quota == 0), F.lit(0).cast(SHARE)).otherwise(share.cast(SHARE))


def flag_or_no(c: Column | str) -> Column:
    return F.coalesce(_col(c), F.lit("N"))


def month_start(c: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(_col(c).cast("date"), "MM")


def cutoff(as_of: dt.date) -> Column:
    """The valuation cutoff: midnight at the start of ``as_of``, as a local timestamp."""
    return F.lit(dt.datetime.combine(as_of, dt.time())).cast("timestamp_ntz")


def date_lit(as_of: dt.date) -> Column:
    return F.lit(as_of).cast("date")


def current_month_start(spark: SparkSession) -> dt.date:
    """First day of the current month in the session's time zone, resolved once."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    return dt.datetime.now(ZoneInfo(zone)).date().replace(day=1)


def resolve_as_of(spark: SparkSession, as_of: dt.date | str | None) -> dt.date:
    if as_of is None:
        return current_month_start(spark)
    if isinstance(as_of, str):
        return dt.date.fromisoformat(as_of)
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    return as_of
