"""Writing and reading stored tables.

Every write of a table goes to a new folder, `snapshot_N` below the table's
root, and counts once it is complete (it then holds `_SUCCESS`). Readers take
the newest complete one. So a rebuild never changes a result that was handed
out before, and nothing of an earlier version shows in a later one. Older
snapshots stay until someone removes them.

The summary is partitioned by dimension and survey_year, so queries on one
dimension read only its folders.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, IntegerType

SUMMARY_SCHEMA = StructType(
    [
        StructField("item", StringType()),
        StructField("have_count", LongType()),
        StructField("want_count", LongType()),
        StructField("base_count", LongType()),
        StructField("dimension", StringType()),
        StructField("survey_year", IntegerType()),
    ]
)
SUMMARY_COLUMNS = ["dimension", "survey_year", "item", "have_count", "want_count", "base_count"]


def folder_key(folder: str) -> str:
    """A short stable name for an input folder, to keep stores of different inputs apart."""
    return hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def write_summary(summary: DataFrame, root: str, inputs: str = "") -> str:
    """Store the summary as the table's next snapshot, partitioned by dimension and year, and return its folder.

    The rebalance hint groups each (dimension, year) into few files, while
    adaptive execution still splits a year too large for one task. `inputs`
    tells which inputs it was built from.
    """
    rows = summary.select(*SUMMARY_COLUMNS).hint("rebalance", "dimension", "survey_year")
    path = new_snapshot(summary.sparkSession, root)
    rows.write.partitionBy("dimension", "survey_year").parquet(path)
    write_note(summary.sparkSession, f"{path}/_inputs", inputs)
    return path


def table_files(spark: SparkSession, tables: Sequence[str]) -> DataFrame:
    """Path, length and modification time of all files of the given tables.

    Spark lists the folders, many at a time where there are many, and reads
    none of the files.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(tables))
    return files.select("path", "length", "modificationTime")


def files_key(spark: SparkSession, tables: Sequence[str]) -> str:
    """A short text that changes when a file of the given tables is added, removed or replaced."""
    digest = F.xxhash64("path", "length", F.unix_micros("modificationTime"))
    parts = table_files(spark, tables).agg(F.count(F.lit(1)), F.bit_xor(digest), F.sum(digest % (1 << 31))).first()
    return "-".join(map(str, parts))


def write_note(spark: SparkSession, path: str, text: str) -> None:
    fs, note = _fs(spark, path)
    out = fs.create(note, True)
    out.write(text.encode())
    out.close()


def read_inputs(spark: SparkSession, path: str | None) -> str | None:
    """Which inputs the table in `path` was built from, as noted when it was written."""
    if path is None or not path_exists(spark, f"{path}/_inputs"):
        return None
    fs, note = _fs(spark, f"{path}/_inputs")
    stream = fs.open(note)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_summary(spark: SparkSession, root: str) -> DataFrame:
    """The newest stored summary with its declared column types."""
    path = latest_snapshot(spark, root)
    if path is None:
        raise ValueError(f"no summary stored under {root}")
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path).select(*SUMMARY_COLUMNS)


def stream_state(spark: SparkSession, root: str, inputs: str, source: str) -> str:
    """The folder where a stream over the files of `source` goes on: the newest, or a new one.

    A new one is due when `inputs` (all that the stream reads beside its
    source) has changed, or when files that the stream has read were replaced
    or removed. New files alone are what streams are for.
    """
    states = child_folders(spark, root, "state_")
    if states and read_inputs(spark, states[-1]) == inputs:
        seen = f"{states[-1]}/files"
        if not path_exists(spark, f"{seen}/_SUCCESS"):
            return states[-1]
        now = table_files(spark, [source])
        if spark.read.schema(now.schema).parquet(seen).join(now, now.columns, "left_anti").isEmpty():
            return states[-1]
    path = f"{root}/state_{len(states):08d}"
    write_note(spark, f"{path}/_inputs", inputs)
    return path


def note_stream_files(spark: SparkSession, state: str, source: str) -> None:
    """Note which files a stream has read, once it has read them all."""
    table_files(spark, [source]).coalesce(1).write.mode("overwrite").parquet(f"{state}/files")


def snapshot_versions(spark: SparkSession, root: str) -> list[int]:
    """Committed snapshot numbers under `root`, ascending (a snapshot commits with _SUCCESS)."""
    fs, jroot = _fs(spark, root)
    if not fs.exists(jroot):
        return []
    out = []
    for status in fs.listStatus(jroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("snapshot_"):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name.split("_", 1)[1]))
    return sorted(out)


def child_folders(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Sub-folders of `root` whose names start with `prefix`, sorted."""
    fs, jroot = _fs(spark, root)
    if not fs.exists(jroot):
        return []
    out = []
    for status in fs.listStatus(jroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            out.append(f"{root.rstrip('/')}/{name}")
    return sorted(out)


def snapshot_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/snapshot_{version:08d}"


def new_snapshot(spark: SparkSession, root: str) -> str:
    """The folder for the next snapshot: after all others, unfinished ones included."""
    numbers = [int(f.rsplit("_", 1)[1]) for f in child_folders(spark, root, "snapshot_")]
    return snapshot_path(root, max(numbers, default=0) + 1)


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    versions = snapshot_versions(spark, root)
    return snapshot_path(root, versions[-1]) if versions else None


def write_snapshot(df: DataFrame, root: str, version: int | None = None) -> str:
    """Write `df` as the next snapshot (or the given number, replacing an unfinished one)."""
    spark = df.sparkSession
    path = new_snapshot(spark, root) if version is None else snapshot_path(root, version)
    df.write.mode("overwrite").parquet(path)
    return path
