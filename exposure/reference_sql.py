"""Reference SQL kept beside the operators it describes.

Several operators have a plain-SQL statement of what they return, written
in standard SQL over the source tables registered under their own names.
The statements are ``<query>.sql`` files in the operator's package; they
serve as an independent check of the DataFrame plans.  Parameters appear as
``${name}`` and are filled in by :func:`load_sql`.
"""

from __future__ import annotations

import datetime as dt
from importlib import resources
from string import Template

PACKAGES = ("exposure.operators", "exposure.plans", "exposure.sources", "exposure.streaming")


def sql_literal(value) -> str:
    if isinstance(value, dt.datetime):
        return f"TIMESTAMP '{value.isoformat(sep=' ')}'"
    if isinstance(value, dt.date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return str(value)


def available() -> dict[str, str]:
    """Query name -> package, for every reference statement shipped."""
    found = {}
    for package in PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                found[entry.name[:-4]] = package
    return found


def load_sql(name: str, **params) -> str:
    """The reference statement of query ``name`` with its parameters filled in."""
    package = available()[name]
    text = resources.files(package).joinpath(f"{name}.sql").read_text()
    values = {k: sql_literal(v) for k, v in params.items()}
    # Reports over the sheet embed the sheet's own statement as a subquery.
    for slot, date_param in (("sheet", "as_of"), ("sheet_before", "before"), ("sheet_after", "after")):
        if "${" + slot + "}" in text:
            values[slot] = "(" + load_sql("rate_sheet", as_of=params[date_param]) + ")"
    if "${policy_header}" in text:
        values["policy_header"] = load_sql("policy_header")
    if "${sheet_months}" in text:
        values["sheet_months"] = "\nUNION ALL\n".join(
            f"SELECT {sql_literal(m)} AS as_of, * FROM (" + load_sql("rate_sheet", as_of=m) + ")"
            for m in _month_starts(params["first_month"], params["last_month"])
        )
    return Template(text).substitute(values)


def _month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    start = first.year * 12 + first.month - 1 + (0 if first.day == 1 else 1)
    end = last.year * 12 + last.month - 1
    return [dt.date(i // 12, i % 12 + 1, 1) for i in range(start, end + 1)]
