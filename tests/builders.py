"""Builds small source tables from Python rows for tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from exposure.sources.schemas import ALL_TABLES, SCHEMAS
from exposure.sources.tables import Sources


def d(text: str) -> dt.datetime:
    """A local timestamp from 'YYYY-MM-DD' or 'YYYY-MM-DD HH:MM'."""
    return dt.datetime.fromisoformat(text)


def money(value) -> Decimal | None:
    return None if value is None else Decimal(str(value))


def sources_from_rows(spark, tables: dict[str, list[tuple]]) -> Sources:
    frames = {}
    for name in ALL_TABLES:
        rows = tables.get(name, [])
        frames[name] = spark.createDataFrame(rows, SCHEMAS[name])
    return Sources(spark, frames)
