"""Delivering a finished sheet.

A sheet is written for one valuation date at a time and replaces any sheet
written earlier for the same date, leaving other dates alone: in a folder
as the partition ``as_of=<date>``, in a catalog table as that partition of
a table partitioned by ``as_of``.  In a folder, the new sheet takes the place
of the earlier one only when it is complete, and the earlier one is kept.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposure.sources import storage


def _month_folder(root: str, as_of: dt.date) -> str:
    return f"{root.rstrip('/')}/as_of={as_of.isoformat()}"


def restore_month(spark: SparkSession, as_of: dt.date, root: str) -> None:
    """Put the kept files of month ``as_of`` back if a run stopped while it replaced them."""
    folder, kept = _month_folder(root, as_of), f"{root.rstrip('/')}/_replaced"
    if not storage.exists(spark, folder):
        earlier = [name for name in storage.list_names(spark, kept) if name.startswith(as_of.isoformat())]
        if earlier:
            storage.rename(spark, f"{kept}/{earlier[-1]}", folder)


def replace_month(sheet: DataFrame, as_of: dt.date, root: str) -> str:
    """Write ``sheet`` as month ``as_of`` of ``root``; returns where.

    The new files are written beside the old ones and take their place only
    when complete, so a failed write leaves the month as it was.  The old ones
    are kept under ``_replaced``, and the next run puts them back if this one
    stops while it moves the files.
    """
    spark, folder = sheet.sparkSession, _month_folder(root, as_of)
    restore_month(spark, as_of, root)
    fresh = f"{root.rstrip('/')}/_new/{uuid.uuid4().hex}"
    sheet.write.parquet(fresh)
    if storage.exists(spark, folder):
        storage.rename(spark, folder, f"{root.rstrip('/')}/_replaced/{as_of.isoformat()}-{time.time_ns()}")
    storage.rename(spark, fresh, folder)
    return folder


def is_folder(target: str) -> bool:
    return "/" in target or ":" in target


def deliver_sheet(sheet: DataFrame, as_of: dt.date, target: str) -> str:
    """Write ``sheet`` as the ``as_of`` partition of ``target`` (folder or table); returns where."""
    if is_folder(target):
        return replace_month(sheet, as_of, target)
    spark = sheet.sparkSession
    dated = sheet.withColumn("as_of", F.lit(as_of).cast("date"))
    if not spark.catalog.tableExists(target):
        dated.limit(0).write.partitionBy("as_of").format("parquet").saveAsTable(target)
    # Naming the partition replaces it even when the sheet is empty.
    spark.sql(
        f"INSERT OVERWRITE TABLE {target} PARTITION (as_of = DATE '{as_of.isoformat()}') SELECT * FROM {{sheet}}",
        sheet=sheet,
    )
    return target
