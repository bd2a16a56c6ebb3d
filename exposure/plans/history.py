"""Written and resumable forms of the rate sheet.

* ``rate_sheet_staged`` writes stage one (every joined row, before the
  in-force and product filters) to a staging table and computes stage two
  from it, so a stopped run restarts at stage two.
* ``rate_sheet_monthly_backfill`` writes one sheet per month start as a
  partition of one table and records each finished month, so a restart skips
  finished months and redoes a partial one.
* ``merge_into_history`` replaces one month of a history table keyed by
  month and keeps the others.

Each month or stage is one distributed Spark job; the driver only loops over
the handful of month starts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from exposure.plans.rate_sheet import (
    SHEET_COLUMNS,
    SHEET_SCHEMA,
    finish_sheet,
    rate_sheet,
    sheet_blocks,
    sheet_rows,
)
from exposure.rules import DEFAULT_RULES, Rules
from exposure.sources import storage
from exposure.sources.sinks import replace_month, restore_month
from exposure.sources.tables import Sources


def month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    """Every first-of-month from ``first`` to ``last`` inclusive."""
    start = first.year * 12 + first.month - 1 + (0 if first.day == 1 else 1)
    end = last.year * 12 + last.month - 1
    return [dt.date(i // 12, i % 12 + 1, 1) for i in range(start, end + 1)]


def months_before(month: dt.date, n: int) -> dt.date:
    index = month.year * 12 + (month.month - 1) - n
    return dt.date(index // 12, index % 12 + 1, 1)


def _month_folder(root: str, as_of: dt.date) -> str:
    return f"{root.rstrip('/')}/as_of={as_of.isoformat()}"


# --- staged sheet -----------------------------------------------------------


def write_stage_one(src: Sources, as_of: dt.date, staging: str, rules: Rules = DEFAULT_RULES) -> str:
    """Write every joined row of the sheet at ``as_of`` to ``staging``, replacing it."""
    folder = _month_folder(staging, as_of)
    sheet_rows(src, as_of, rules).write.mode("overwrite").parquet(folder)
    return folder


def run_stage_two(spark: SparkSession, staging: str, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Stage two from a written staging table: filter, decode, collapse and sort."""
    return finish_sheet(spark.read.parquet(_month_folder(staging, as_of)), as_of, rules)


def rate_sheet_staged(
    src: Sources, as_of: dt.date, staging: str, rules: Rules = DEFAULT_RULES, resume: bool = False
) -> DataFrame:
    """The sheet through a staging table.

    With ``resume`` a committed staging table for ``as_of`` is reused and only
    stage two runs; otherwise stage one is recomputed and replaces it.
    """
    folder = _month_folder(staging, as_of)
    if not (resume and storage.completed(src.spark, folder)):
        write_stage_one(src, as_of, staging, rules)
    return run_stage_two(src.spark, staging, as_of, rules)


# --- monthly backfill -------------------------------------------------------


def _read_months(spark: SparkSession, root: str, months: list[dt.date]) -> DataFrame:
    """Rows of the written month partitions, with ``as_of`` first."""
    missing = [m.isoformat() for m in months if not storage.completed(spark, _month_folder(root, m))]
    if missing:
        raise RuntimeError(f"{root} has no finished sheet for {', '.join(missing)}; run these months again")
    if not months:
        return spark.createDataFrame([], StructType([StructField("as_of", DateType()), *SHEET_SCHEMA.fields]))
    frames = spark.read.option("basePath", root).parquet(*[_month_folder(root, m) for m in months])
    return frames.select(F.col("as_of").cast("date").alias("as_of"), *SHEET_COLUMNS)


def rate_sheet_monthly_backfill(
    src: Sources,
    first_month: dt.date,
    last_month: dt.date,
    out: str,
    rules: Rules = DEFAULT_RULES,
    redo: bool = False,
) -> DataFrame:
    """Sheets for every month start in a range, one written partition per month.

    A month is finished when its partition committed and its marker under
    ``_completed`` names the extracts as they are now; finished months are
    skipped unless ``redo`` is set, any other month is (re)computed and its
    partition replaced.
    """
    spark = src.spark
    months = month_starts(first_month, last_month)
    blocks, extracts = None, src.fingerprint()
    for month in months:
        folder = _month_folder(out, month)
        marker = f"{out.rstrip('/')}/_completed/{month.isoformat()}"
        restore_month(spark, month, out)
        finished = storage.read_text(spark, marker) == extracts and storage.completed(spark, folder)
        if finished and not redo:
            continue
        if blocks is None:
            # The date-independent blocks are computed once per run and stored.
            blocks = sheet_blocks(src, rules).written(spark, f"{out.rstrip('/')}/_blocks")
        replace_month(rate_sheet(src, month, rules, ordered=False, blocks=blocks), month, out)
        storage.write_text(spark, marker, extracts)
    return _read_months(spark, out, months)


# --- history table ----------------------------------------------------------


def merge_into_history(sheet: DataFrame, as_of: dt.date, history: str) -> None:
    """Replace month ``as_of`` of the history table with ``sheet``; other months stay."""
    replace_month(sheet.select(*SHEET_COLUMNS), as_of, history)


def read_history(spark: SparkSession, history: str) -> DataFrame:
    """The history table: every merged month, with ``as_of`` first."""
    months = sorted(
        dt.date.fromisoformat(name.split("=", 1)[1])
        for name in storage.list_names(spark, history)
        if name.startswith("as_of=")
    )
    return _read_months(spark, history, months)


def rate_sheet_history_merge(
    src: Sources, as_of: dt.date, history: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Merge the sheet at ``as_of`` into the history table and return the table."""
    merge_into_history(rate_sheet(src, as_of, rules, ordered=False), as_of, history)
    return read_history(src.spark, history)
