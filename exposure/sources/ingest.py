"""Loading the raw extracts into typed tables.

``ingest_policy_admin_sources`` reads each policy-administration extract as
delivered, checks every value against the declared schema and the table's
never-null columns, writes the good rows as a typed table and quarantines
the rejected ones with their reason.  ``ingest_premium_ledger`` adds the
normalized join keys to the ledger and writes it partitioned by booking
month, so valuation cutoffs prune whole months.

Every write replaces the previous load of the same table, so rerunning a
load never appends it twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from exposure.functions.columns import norm
from exposure.operators.premium import normalized_ledger
from exposure.sources.schemas import POLICY_ADMIN_TABLES, REQUIRED, SCHEMAS
from exposure.sources.tables import Sources, read_sources, read_table, shuffled_if_large, table_path

REPORT_COLUMNS = ("table_name", "rows_read", "rows_written", "rows_rejected", "repeated_rows")


def checked_rows(raw: DataFrame, name: str) -> DataFrame:
    """Declared columns cast to their types, plus ``reject_reason`` (null for good rows).

    A row is rejected when a never-null column is null, or when a value is
    present but does not convert to the declared type.  Columns missing from
    the extract count as null.
    """
    present = set(raw.columns)
    numbers = {f.name for f in raw.schema.fields if isinstance(f.dataType, NumericType)}
    typed, reasons = [], []
    for field in SCHEMAS[name].fields:
        c = field.name
        original = F.col(c) if c in present else F.lit(None)
        value = original.try_cast(field.dataType) if c in present else F.lit(None).cast(field.dataType)
        typed.append(value.alias(c))
        lost = value.isNull()
        if c in numbers and isinstance(field.dataType, NumericType):
            # A number that changes on the way there and back (1.7 as a whole number) does not fit either.
            lost = lost | F.coalesce(value.try_cast(raw.schema[c].dataType) != original, F.lit(True))
        reasons.append(F.when(original.isNotNull() & lost, F.lit(f"{c} does not fit {field.dataType.simpleString()}")))
        if c in REQUIRED[name]:
            reasons.append(F.when(original.isNull(), F.lit(f"{c} is null")))
    reason = F.concat_ws("; ", *reasons)
    return raw.select(*typed, F.when(reason != "", reason).alias("reject_reason"))


def ingest_table(spark: SparkSession, folder: str, name: str, out: str) -> DataFrame:
    """Load one extract; returns its one-row load report (evaluated lazily)."""
    raw = spark.read.parquet(table_path(folder, name))
    rows = checked_rows(raw, name)
    base = out.rstrip("/")
    rows.filter(F.col("reject_reason").isNull()).drop("reject_reason").write.mode("overwrite").parquet(
        f"{base}/tables/{name}"
    )
    rows.filter(F.col("reject_reason").isNotNull()).select(
        *[F.col(c).cast("string").alias(c) for c in SCHEMAS[name].fieldNames()], "reject_reason"
    ).write.mode("overwrite").parquet(f"{base}/quarantine/{name}")
    written = spark.read.parquet(f"{base}/tables/{name}").agg(F.count(F.lit(1)).alias("rows_written"))
    rejected = spark.read.parquet(f"{base}/quarantine/{name}").agg(F.count(F.lit(1)).alias("rows_rejected"))
    read = raw.agg(F.count(F.lit(1)).alias("rows_read"))
    distinct = raw.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    label = F.lit(name).alias("table_name")
    return (
        read.select(label, "rows_read")
        .join(written.select(label, "rows_written"), "table_name")
        .join(rejected.select(label, "rows_rejected"), "table_name")
        .join(distinct.select(label, "distinct_rows"), "table_name")
        .select(*REPORT_COLUMNS[:-1], (F.col("rows_read") - F.col("distinct_rows")).alias("repeated_rows"))
    )


def ingest_policy_admin_sources(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Load every policy-administration extract under ``folder`` into ``out``; one report row per table."""
    reports = [ingest_table(spark, folder, name, out) for name in POLICY_ADMIN_TABLES]
    return reduce(DataFrame.unionByName, reports)


LEDGER_COLUMNS = ("policy_number", "policy_key", "booked_at", "loaded_at", "source", "type", "amount", "booking_month")


def write_ledger(src: Sources, path: str) -> DataFrame:
    """Write the ledger with normalized keys, partitioned by booking month, replacing what is there; returns the stored table."""
    ledger = normalized_ledger(src)
    (
        ledger.hint("rebalance", F.col("booking_month"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("booking_month")
        .parquet(path)
    )
    # An empty ledger leaves no file to take the columns from.
    return shuffled_if_large(src.spark.read.schema(ledger.schema).parquet(path), path)


def ingest_premium_ledger(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Load the ledger (partitioned by booking month) and the register keys into ``out``.

    Rows are dealt out by booking month before the write, so each month gets a
    few well-sized files, and a reload replaces all months.
    """
    base = out.rstrip("/")
    ledger = write_ledger(read_sources(spark, folder), f"{base}/premium_ledger")
    (
        read_table(spark, folder, "policy_register")
        .select(norm("policy_number").alias("policy_key"))
        .distinct()
        .write.mode("overwrite")
        .parquet(f"{base}/policy_register_keys")
    )
    return ledger.select(*LEDGER_COLUMNS)
