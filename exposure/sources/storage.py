"""Small helpers over the Hadoop file system of the session.

Jobs that must resume after a stop record their progress as marker files
next to their output.  These helpers go through Spark's Hadoop file system
API, so they work on whatever storage the cluster uses (HDFS, object
stores, local disk in tests).
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write (or replace) a small text file, such as a progress marker."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    if not exists(spark, path):
        return None
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    jvm = spark.sparkContext._jvm
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def rename(spark: SparkSession, old: str, new: str) -> None:
    """Move a file or folder within its file system; the new parent folder is made if needed."""
    fs, source = _fs(spark, old)
    _, target = _fs(spark, new)
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise RuntimeError(f"could not move {old} to {new}")


def qualified(spark: SparkSession, path: str) -> str:
    """The full path with its file system, as Hadoop resolves it."""
    fs, hpath = _fs(spark, path)
    return fs.makeQualified(hpath).toString()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Names, sizes and modification times of the files at ``path``; changes when they do."""
    fs, hpath = _fs(spark, path)
    found = []
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        file = files.next()
        found.append(f"{file.getPath().getName()}:{file.getLen()}:{file.getModificationTime()}")
    return ",".join(sorted(found))


def parquet_columns(spark: SparkSession, path: str) -> list[str]:
    """Top-level columns of the Parquet table at ``path``, from one file's footer and without a Spark job."""
    fs, hpath = _fs(spark, path)
    files = fs.listFiles(hpath, True)
    parquet = spark.sparkContext._jvm.org.apache.parquet.hadoop
    while files.hasNext():
        file = files.next().getPath()
        if not file.getName().startswith(("_", ".")):
            source = parquet.util.HadoopInputFile.fromPath(file, spark.sparkContext._jsc.hadoopConfiguration())
            reader = parquet.ParquetFileReader.open(source)
            try:
                return [field.getName() for field in reader.getFileMetaData().getSchema().getFields()]
            finally:
                reader.close()
    raise ValueError(f"{path} has no Parquet files")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    if not exists(spark, path):
        return []
    fs, hpath = _fs(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def delete(spark: SparkSession, path: str) -> None:
    """Remove a marker or output folder that this library wrote itself."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def completed(spark: SparkSession, folder: str) -> bool:
    """Whether a Spark write to ``folder`` committed (its ``_SUCCESS`` file exists)."""
    return exists(spark, folder.rstrip("/") + "/_SUCCESS")
