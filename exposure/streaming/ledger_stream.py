"""Running premium totals per policy number and booking month, as ledger files arrive.

The ledger lands as Parquet files; a Structured Streaming query aggregates
policy-system rows per (policy key, booking month) with its state kept in
the checkpoint folder.  There is no watermark on purpose: a row loaded
months after its booking date still updates its booking month.

Each micro-batch emits the groups it changed (update mode) with their full
running totals.  ``foreachBatch`` writes them to ``changes/batch_id=<n>``,
overwriting that folder, so a micro-batch replayed after a failure writes
the same files again and nothing is counted twice.  The current totals are
the latest change row of every group.  ``compact_totals`` folds the changes
up to a batch into one table (``compacted/through=<n>``), so readers scan the
compacted table plus the few changes after it instead of every batch ever
written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from exposure.functions.columns import label_in, month_start, policy_key
from exposure.operators.premium import sum_of_type
from exposure.rules import DEFAULT_RULES, Rules
from exposure.sources import storage
from exposure.sources.schemas import SCHEMAS

GROUP_COLUMNS = ("policy_key", "booking_month")
TOTAL_COLUMNS = ("gross_premium", "premium_deductions", "entries")

# Large state (one entry per policy number and month) belongs in RocksDB
# rather than the JVM heap.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def ledger_totals(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Totals per policy key and booking month over policy-system rows (batch or stream)."""
    bus = rows.filter(label_in("data_source", [rules.ledger_source]))
    return bus.groupBy(
        policy_key().alias("policy_key"), month_start("booked_at").alias("booking_month")
    ).agg(
        sum_of_type("amount_type", "amount", rules.premium_type).alias("gross_premium"),
        sum_of_type("amount_type", "amount", rules.deduction_type).alias("premium_deductions"),
        F.count(F.lit(1)).alias("entries"),
    )


def _write_changes(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output.rstrip('/')}/changes/batch_id={batch_id}")

    return write


def start_ledger_totals(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    output: str,
    files_per_batch: int = 1,
    rules: Rules = DEFAULT_RULES,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming totals over ledger files in ``landing``.

    Files are taken oldest first, ``files_per_batch`` at a time.  With
    ``available_now`` the query processes what has landed and stops;
    otherwise it keeps running.  Progress and aggregation state live in
    ``checkpoint``; restarting with the same folders resumes where it stopped.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    rows = (
        spark.readStream.schema(SCHEMAS["premium_ledger"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )
    writer = (
        ledger_totals(rows, rules)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_write_changes(output))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _numbered(spark: SparkSession, folder: str, prefix: str, committed: bool) -> list[int]:
    names = storage.list_names(spark, folder)
    found = []
    for name in names:
        if name.startswith(prefix) and (not committed or storage.completed(spark, f"{folder}/{name}")):
            found.append(int(name[len(prefix):]))
    return sorted(found)


def current_totals(spark: SparkSession, output: str, up_to: int | None = None) -> DataFrame:
    """The latest totals of every (policy key, booking month) written by the stream.

    With ``up_to``, only changes of micro-batches up to that number count.
    """
    base = output.rstrip("/")
    compacted = _numbered(spark, f"{base}/compacted", "through=", committed=True)
    if up_to is not None:
        compacted = [n for n in compacted if n <= up_to]
    changes = spark.read.parquet(f"{base}/changes")
    if up_to is not None:
        changes = changes.filter(F.col("batch_id") <= up_to)
    if compacted:
        through = compacted[-1]
        folded = spark.read.parquet(f"{base}/compacted/through={through}").withColumn(
            "batch_id", F.lit(through).cast(changes.schema["batch_id"].dataType)
        )
        changes = folded.unionByName(changes.filter(F.col("batch_id") > through))
    latest = changes.groupBy(*GROUP_COLUMNS).agg(
        F.max_by(F.struct(*TOTAL_COLUMNS), F.col("batch_id")).alias("t")
    )
    return latest.select(
        "policy_key",
        F.col("booking_month").cast("date").alias("booking_month"),
        *[F.col(f"t.{c}").alias(c) for c in TOTAL_COLUMNS],
    )


def compact_totals(spark: SparkSession, output: str) -> int | None:
    """Fold every written change into ``compacted/through=<last batch>``; returns that batch."""
    base = output.rstrip("/")
    batches = _numbered(spark, f"{base}/changes", "batch_id=", committed=False)
    if not batches:
        return None
    through = batches[-1]
    current_totals(spark, output, through).write.mode("overwrite").parquet(f"{base}/compacted/through={through}")
    return through


def run_ledger_totals(
    spark: SparkSession, landing: str, checkpoint: str, output: str, files_per_batch: int = 1
) -> DataFrame:
    """Process every landed file (resuming from the checkpoint) and return the current totals."""
    query = start_ledger_totals(spark, landing, checkpoint, output, files_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return current_totals(spark, output)
