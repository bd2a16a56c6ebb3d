"""Spark session settings for the exposure jobs, and the shared work folder.

On a cluster the session comes from the platform and these settings are
applied on top; locally (tests, laptops) ``local_session`` builds one.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the plans rely on: adaptive execution coalesces small shuffle
# partitions, splits skewed join partitions (a policy holding a large share
# of all locations) and turns joins against small measured sides into
# broadcasts at run time.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # The plans are built from a few hundred DataFrame calls; recording the
    # Python call site of each one costs several JVM round trips per call.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "exposure") -> SparkSession:
    """A local session for tests and small runs, with the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_folder(spark: SparkSession) -> str:
    """The shared folder for staging tables and checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  A
    local session without one gets a fresh temporary folder; a cluster
    session without one is an error, since a machine-local folder would not
    survive the loss of an executor.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    # The context makes a new sub-folder for each session in the folder it was given.
    own = spark.sparkContext.getCheckpointDir()
    if own:
        return own.rstrip("/").rpartition("/")[0]
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    folder = tempfile.mkdtemp(prefix="exposure-work-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder
