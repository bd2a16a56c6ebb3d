"""The month end: one run that stores a month's sheet with the totals that finance signs off.

Every run writes to a folder of its own: the ledger by booking month, the sheet whose
premium comes from that copy, and the control totals taken from the stored sheet.  Only when
all three are complete is the run published, by a small file that names it.  Readers follow the
latest such file of a month, so a run that stops anywhere leaves the earlier sheet and totals in place.
Earlier runs are kept as a record of what was signed off.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposure.functions.columns import MONEY_SUM, TOTAL, policy_key
from exposure.plans.rate_sheet import rate_sheet
from exposure.rules import DEFAULT_RULES, Rules
from exposure.sources import storage
from exposure.sources.ingest import write_ledger
from exposure.sources.tables import Sources


def ledger_up_to(stored: DataFrame, as_of: dt.date) -> DataFrame:
    """The stored ledger as a source table, without the months after ``as_of``."""
    month = F.lit(as_of.replace(day=1)).cast("date")
    return stored.where(F.col("booking_month") <= month).select(
        "policy_number", "booked_at", "loaded_at", F.col("source").alias("data_source"), F.col("type").alias("amount_type"), "amount"
    )


def control_totals(sheet: DataFrame, as_of: dt.date) -> DataFrame:
    """Rows, policies, locations, contents and premium of a sheet per product.

    A location counts once for a product, with its greatest contents, and so does the premium of a number.
    """
    rows = sheet.groupBy("product").agg(F.count(F.lit(1)).alias("sheet_rows"))
    locations = (
        sheet.where(F.col("location_id").isNotNull())
        .groupBy("product", "location_id")
        .agg(F.max("contents").alias("contents"))
        .groupBy("product")
        .agg(F.count(F.lit(1)).alias("locations"), F.sum("contents").cast(TOTAL).alias("total_contents"))
    )
    numbers = (
        sheet.groupBy("product", policy_key().alias("policy_key"))
        .agg(F.max("gross_policy_premium").alias("gross"), F.max("net_policy_premium").alias("net"))
        .groupBy("product")
        .agg(
            F.count(F.lit(1)).alias("policies"),
            F.sum("gross").cast(MONEY_SUM).alias("gross_premium"),
            F.sum("net").cast(MONEY_SUM).alias("net_premium"),
        )
    )
    return (
        rows.join(numbers, "product")
        .join(locations, "product", "left")
        .select(
            F.lit(as_of).cast("date").alias("as_of"),
            "product",
            "sheet_rows",
            "policies",
            F.coalesce("locations", F.lit(0)).alias("locations"),
            "total_contents",
            "gross_premium",
            "net_premium",
        )
    )


def publish(spark: SparkSession, root: str, as_of: dt.date, run: str) -> None:
    """Make ``run`` the month's current one.  The file appears under its name only when it is complete."""
    folder = f"{root}/published/{as_of.isoformat()}"
    number = len(published(spark, root, as_of)) + 1
    storage.write_text(spark, f"{root}/new/{run}", run)
    storage.rename(spark, f"{root}/new/{run}", f"{folder}/{number:06d}")


def published(spark: SparkSession, root: str, as_of: dt.date) -> list[str]:
    """Runs published for a month, the current one last."""
    folder = f"{root}/published/{as_of.isoformat()}"
    return [storage.read_text(spark, f"{folder}/{name}") for name in storage.list_names(spark, folder) if name.isdigit()]


def read_closed(spark: SparkSession, root: str, as_of: dt.date, part: str) -> DataFrame:
    """The ``sheet``, ``totals`` or ``premium_ledger`` of a month as last closed."""
    runs = published(spark, root, as_of)
    if not runs:
        raise ValueError(f"{root} has no closed month {as_of.isoformat()}")
    return spark.read.parquet(f"{root}/runs/{runs[-1]}/{part}")


def close_month(src: Sources, as_of: dt.date, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Store ledger, sheet and control totals of ``as_of`` under ``root`` and return the totals."""
    spark, run = src.spark, uuid.uuid4().hex
    folder = f"{root}/runs/{run}"
    ledger = ledger_up_to(write_ledger(src, f"{folder}/premium_ledger"), as_of)
    rate_sheet(src.with_tables(premium_ledger=ledger), as_of, rules).write.parquet(f"{folder}/sheet")
    control_totals(spark.read.parquet(f"{folder}/sheet"), as_of).write.parquet(f"{folder}/totals")
    publish(spark, root, as_of, run)
    return read_closed(spark, root, as_of, "totals")
