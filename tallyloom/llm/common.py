"""Steps that several text operators share: stored tables and numbering rows within hot keys."""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

import tallyloom
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.session import table_path
from tallyloom.sources.tables import read_table

# Rows that one task numbers at a time in `numbered`.
ROWS_PER_BLOCK = 50_000


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, and let the Python workers import this library from where the caller found it."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(tallyloom.__file__)))
    environment = spark.sparkContext.environment
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*paths, root]))
    return read_table(spark, folder, name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once to a new folder in the shared storage and read it back.

    Cuts lineage and saves a costly step from running twice. The files lie in
    the session's checkpoint folder, so a lost executor loses none of them.
    """
    path = f"{table_path(df.sparkSession, 'llm')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def block_count(rows: int, rows_per_block: int = ROWS_PER_BLOCK) -> int:
    return max(1, -(-rows // rows_per_block))


def numbered(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str, blocks: int) -> DataFrame:
    """Add `name`: gapless numbers from 0 within each combination of `keys`.

    A key may hold any share of the rows: its rows are dealt over `blocks` hash
    blocks, numbered within each, and shifted by the sizes of the blocks before.
    `df` must give the same rows each time it is read (a stored table does),
    and `order` should tell its rows apart.
    """
    block = "_block"
    dealt = df.withColumn(block, F.pmod(F.xxhash64(*order), F.lit(blocks)).cast("int"))
    sizes = dealt.groupBy(*keys, block).agg(F.count("*").alias("_rows"))
    before = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select(*keys, block, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_shift"))
    within = Window.partitionBy(*keys, block).orderBy(*order)
    rows = dealt.withColumn("_number", F.row_number().over(within))
    return (
        rows.join(shifts, [*keys, block])
        .withColumn(name, (F.col("_number") - 1 + F.col("_shift")).cast("long"))
        .drop(block, "_number", "_shift")
    )
