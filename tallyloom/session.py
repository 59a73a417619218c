"""Session settings and the shared storage folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the library relies on: UTC timestamps and adaptive execution
# (runtime partition coalescing and skew-join splitting).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "tallyloom") -> SparkSession:
    """A session for local runs; clusters pass their own settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions)).config("spark.ui.enabled", "false")
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """The shared folder for written tables: the session's checkpoint folder.

    The cluster names it in `spark.checkpoint.dir`. A local session without
    one gets a fresh private folder; a cluster session without one is an
    error, because a machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="tallyloom-")
    spark.conf.set("spark.checkpoint.dir", folder)
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def table_path(spark: SparkSession, name: str) -> str:
    """Location of a library-written table under the storage root."""
    return f"{storage_root(spark)}/tallyloom/{name}"
