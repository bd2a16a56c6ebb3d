"""Merging daily ledger loads into a per-policy-number premium totals table.

A load is the set of ledger rows that arrived on one calendar day
(``loaded_at``).  The totals table is kept as numbered snapshots; a merge
reads the current snapshot, adds the pending loads' totals per policy key
(full outer join on the key) and writes the next snapshot, then records a
commit file naming the snapshot and the latest load time it contains.

* Loads merge in day order, and consecutive loads may merge in one pass:
  sums and latest load times do not depend on how the days are grouped.
* The commit names the latest ``loaded_at`` merged.  Rows up to it are never
  merged again, so merging the same load twice changes nothing, and rows that
  arrive later on a day already merged are added by the next merge.
* A stop between writing a snapshot and committing it leaves an
  uncommitted snapshot that the next run simply rewrites, so the job
  resumes from the last committed load.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType, TimestampNTZType

from exposure.functions.columns import MONEY_SUM, label_in, policy_key
from exposure.operators.premium import sum_of_type
from exposure.rules import DEFAULT_RULES, Rules
from exposure.sources import storage

TOTALS_SCHEMA = StructType(
    [
        StructField("policy_key", StringType()),
        StructField("gross_premium", DecimalType(29, 4)),
        StructField("premium_deductions", DecimalType(29, 4)),
        StructField("net_premium", DecimalType(29, 4)),
        StructField("last_loaded_at", TimestampNTZType()),
    ]
)


def load_day(loaded_at: str = "loaded_at"):
    return F.col(loaded_at).cast("date")


def _commits(root: str) -> str:
    return f"{root.rstrip('/')}/_commits"


def _snapshot(root: str, seq: int) -> str:
    return f"{root.rstrip('/')}/snapshots/{seq:08d}"


def last_commit(spark: SparkSession, root: str) -> dict | None:
    """The latest commit record: snapshot number and the latest load time merged."""
    names = [n for n in storage.list_names(spark, _commits(root)) if n.endswith(".json")]
    if not names:
        return None
    return json.loads(storage.read_text(spark, f"{_commits(root)}/{max(names)}"))


def read_totals(spark: SparkSession, root: str) -> DataFrame:
    """The committed totals table (empty before the first merge)."""
    commit = last_commit(spark, root)
    if commit is None:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    return spark.read.schema(TOTALS_SCHEMA).parquet(_snapshot(root, commit["snapshot"]))


def load_totals(ledger: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per policy key of the given ledger rows: premium, deductions and latest load time."""
    counted = ledger.filter(
        label_in("data_source", [rules.ledger_source])
        & label_in("amount_type", [rules.premium_type, rules.deduction_type])
    )
    return counted.groupBy(policy_key().alias("policy_key")).agg(
        sum_of_type("amount_type", "amount", rules.premium_type).alias("gross_premium"),
        sum_of_type("amount_type", "amount", rules.deduction_type).alias("premium_deductions"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def _add(a: str, b: str):
    """Sum of two nullable amounts; null only when both are null."""
    left, right = F.col(f"cur.{a}"), F.col(f"new.{b}")
    return F.when(left.isNull() & right.isNull(), F.lit(None)).otherwise(
        F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))
    ).cast(MONEY_SUM)


def upsert(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Current totals with the changed keys added in; other keys pass through unchanged."""
    joined = current.alias("cur").join(
        changes.alias("new"), F.col("cur.policy_key") == F.col("new.policy_key"), "full_outer"
    )
    gross = _add("gross_premium", "gross_premium")
    deductions = _add("premium_deductions", "premium_deductions")
    return joined.select(
        F.coalesce("cur.policy_key", "new.policy_key").alias("policy_key"),
        gross.alias("gross_premium"),
        deductions.alias("premium_deductions"),
        (gross - deductions).cast(MONEY_SUM).alias("net_premium"),
        F.greatest("cur.last_loaded_at", "new.last_loaded_at").alias("last_loaded_at"),
    )


def merge_loads(
    spark: SparkSession,
    ledger: DataFrame,
    root: str,
    days: list[dt.date],
    rules: Rules = DEFAULT_RULES,
) -> dict:
    """Merge every row loaded after the committed time and up to the last of ``days``, as one commit.

    Nothing is written when no such row exists, and no load between the
    committed time and the last requested day is left out.
    """
    commit = last_commit(spark, root)
    if not days:
        return commit
    end = F.lit(dt.datetime.combine(max(days) + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz")
    batch = ledger.filter(_after(commit) & (F.col("loaded_at") < end))
    latest = batch.agg(F.max("loaded_at")).first()[0]
    if latest is None:
        return commit
    seq = (commit["snapshot"] + 1) if commit else 0
    batch = batch.filter(F.col("loaded_at") <= F.lit(latest).cast("timestamp_ntz"))
    upsert(read_totals(spark, root), load_totals(batch, rules)).write.mode("overwrite").parquet(
        _snapshot(root, seq)
    )
    record = {"snapshot": seq, "through": latest.isoformat(), "loads": len(days)}
    storage.write_text(spark, f"{_commits(root)}/{seq:08d}.json", json.dumps(record))
    return record


def _after(commit: dict | None):
    """Rows not yet merged: loaded after the committed time.  The condition reaches the Parquet scan."""
    if commit is None:
        return F.col("loaded_at").isNotNull()
    return F.col("loaded_at") > F.lit(dt.datetime.fromisoformat(commit["through"])).cast("timestamp_ntz")


def pending_load_days(spark: SparkSession, ledger: DataFrame, root: str) -> list[dt.date]:
    """Calendar days with rows not yet merged, in order (one value per day)."""
    days = ledger.filter(_after(last_commit(spark, root))).select(load_day().alias("d"))
    return [row["d"] for row in days.distinct().orderBy("d").collect()]


def merge_pending_loads(
    spark: SparkSession,
    ledger: DataFrame,
    root: str,
    days_per_merge: int = 1,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Merge every pending daily load in day order, ``days_per_merge`` loads per commit.

    Returns the committed totals table.  The list of pending days is bounded
    by the calendar, not by the data, so it is gathered on the driver.
    """
    days = pending_load_days(spark, ledger, root)
    created = []
    for start in range(0, len(days), days_per_merge):
        record = merge_loads(spark, ledger, root, days[start:start + days_per_merge], rules)
        if record and record["snapshot"] not in created:
            created.append(record["snapshot"])
    # Snapshots this run wrote and then superseded are no longer read by anyone.
    for seq in created[:-1]:
        storage.delete(spark, _snapshot(root, seq))
    return read_totals(spark, root)
