"""Readers for the survey tables and a size-checked broadcast helper."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Upper bounds for sides that the library broadcasts. Configuration tables
# (catalog, aliases, editions) stay far below them; beyond a bound the join
# falls back to a shuffle join that adaptive execution may still convert.
MAX_BROADCAST_ROWS = 200_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` stored as `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread_input(df: DataFrame) -> DataFrame:
    """Round-robin `df` over the session's parallelism when its scan yields fewer splits.

    A table stored as one large row group is read by a single task, which
    would then do all per-row parsing alone. Large inputs stored as many
    files or row groups already have more splits than cores and pass
    through unchanged, so this never adds a shuffle at scale.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark `df` for broadcast when it holds at most `max_rows` rows.

    Meant for configuration tables read straight from storage, where the
    count is cheap (Parquet footers). Larger inputs are returned unhinted so
    the planner picks a shuffle join instead.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
