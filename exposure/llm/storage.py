"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from exposure.session import work_folder


def new_folder(spark: SparkSession) -> str:
    """The path of a folder, not yet made, in the shared work folder."""
    return f"{work_folder(spark)}/exposure-llm/{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage: what follows reads files, so a lost executor costs
    the rereading of some files and not the work that led to them.
    """
    spark = df.sparkSession
    path = new_folder(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
