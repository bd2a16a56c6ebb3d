"""Reading the source tables.

``read_sources`` points a :class:`Sources` bundle at a folder of extracts
(``<folder>/<table>.parquet``).  Each table is opened with its declared
schema the first time an operator asks for it, so a job touching three
tables opens three.  Nothing is read until a report runs, and Catalyst
prunes columns and pushes filters into each Parquet scan.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposure.sources import storage
from exposure.sources.schemas import ALL_TABLES, LEDGER_TABLES, SCHEMAS

# Lookup code lists are small fixed reference data.  They are broadcast only
# when their stored size (or, without a file, their row count) is checked
# against these bounds.
LOOKUP_BROADCAST_MAX_BYTES = 4 * 1024 * 1024
LOOKUP_BROADCAST_MAX_ROWS = 100_000
# Spark judges a table by its compressed files and the columns that are read, so one with
# millions of rows can pass as small enough to send whole to every executor, through the
# driver's memory.  Tables with larger files than this are joined by shuffling instead.
SHUFFLED_FROM_BYTES = 4 * 1024 * 1024


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One extract, read with its declared schema; an error names columns that it lacks."""
    path = table_path(folder, name)
    present = {c.lower() for c in storage.parquet_columns(spark, path)}
    missing = [c for c in SCHEMAS[name].fieldNames() if c.lower() not in present]
    if missing:
        raise ValueError(f"{path} lacks the column(s) {', '.join(missing)}")
    return shuffled_if_large(spark.read.schema(SCHEMAS[name]).parquet(path), path)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """A table that a job stored earlier, for joins with others."""
    return shuffled_if_large(spark.read.parquet(path), path)


def shuffled_if_large(table: DataFrame, path: str) -> DataFrame:
    """The table read from ``path``; a large one is never broadcast unless a join asks for it."""
    return table.hint("merge") if stored_bytes(table.sparkSession, path) > SHUFFLED_FROM_BYTES else table


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path``, from the file system's metadata."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())


class Sources:
    """The twelve input tables of the rate sheet, as lazy DataFrames.

    Tables come either from ``folder`` (opened on first use) or from
    ``frames`` given directly; attribute access by table name returns the
    DataFrame (``src.policies``).  The premium tables may lie in a folder of
    their own, ``premium_folder``.
    """

    def __init__(
        self,
        spark: SparkSession,
        frames: dict[str, DataFrame] | None = None,
        folder: str | None = None,
        premium_folder: str | None = None,
    ):
        self.spark = spark
        self._frames = dict(frames or {})
        self._folder = folder
        self._premium_folder = premium_folder or folder
        self._lookup_small: bool | None = None
        self._large: dict[str, bool] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._folder is None or name not in SCHEMAS:
                raise KeyError(f"no source table {name!r}")
            self._frames[name] = read_table(self.spark, self._folder_of(name), name)
        return self._frames[name]

    def _folder_of(self, name: str) -> str:
        return self._premium_folder if name in LEDGER_TABLES else self._folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in ALL_TABLES:
            return self.table(name)
        raise AttributeError(name)

    def lookup_is_small(self) -> bool:
        """Whether the lookup table is within the broadcast bound (checked once)."""
        if self._lookup_small is None:
            if self._folder is not None and "lookup_codes" not in self._frames:
                size = stored_bytes(self.spark, table_path(self._folder, "lookup_codes"))
                self._lookup_small = size <= LOOKUP_BROADCAST_MAX_BYTES
            else:
                n = self.table("lookup_codes").limit(LOOKUP_BROADCAST_MAX_ROWS + 1).count()
                self._lookup_small = n <= LOOKUP_BROADCAST_MAX_ROWS
        return self._lookup_small

    def shuffled_if_large(self, rows: DataFrame, name: str) -> DataFrame:
        """Rows made from table ``name`` by joins, of which Spark knows no more than of the table's compressed files."""
        if name not in self._large:
            path = self._folder and table_path(self._folder_of(name), name)
            self._large[name] = bool(path) and stored_bytes(self.spark, path) > SHUFFLED_FROM_BYTES
        return rows.hint("merge") if self._large[name] else rows

    def lookup(self, code_set: str, *columns: str) -> DataFrame:
        """Codes of one set with the requested columns, broadcast when small.

        Copies of a code collapse; a code is never repeated with different
        values within a set.
        """
        cols = ["code", *columns]
        df = (
            self.lookup_codes.filter(F.col("code_set") == F.lit(code_set))
            .select(*cols)
            .dropDuplicates(["code"])
        )
        return F.broadcast(df) if self.lookup_is_small() else df

    def fingerprint(self) -> str:
        """A digest of the extracts' files that changes when they do; empty for tables given directly."""
        if self._folder is None:
            return ""
        files = [storage.fingerprint(self.spark, table_path(self._folder_of(name), name)) for name in ALL_TABLES]
        return hashlib.sha256("\n".join(files).encode("utf-8")).hexdigest()

    def with_tables(self, **replacements: DataFrame) -> Sources:
        """A copy with some tables replaced (used for what-if runs and tests)."""
        frames = dict(self._frames)
        frames.update(replacements)
        return Sources(self.spark, frames, self._folder, self._premium_folder)


def read_sources(spark: SparkSession, folder: str, premium_folder: str | None = None) -> Sources:
    """Open the source tables under ``folder`` (``<folder>/<table>.parquet``) as they are used.

    The ledger and the register are read from ``premium_folder`` if it is given.
    """
    return Sources(spark, folder=folder, premium_folder=premium_folder)


def sources_from_tables(spark: SparkSession, names: dict[str, str]) -> Sources:
    """Open the source tables from catalog table names, keyed by source name."""
    frames = {}
    for name in ALL_TABLES:
        df = spark.table(names[name])
        frames[name] = df.select([F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields])
    return Sources(spark, frames)
