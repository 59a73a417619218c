"""Trend queries over a stored summary.

The summary has one row per (dimension, survey_year, item). Latest years and
top items are computed per dimension, never globally, because dimensions end
in different years. Small per-dimension results reach later stages through
broadcast joins; nothing goes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.operators.summary import with_ratios

MIN_YEARS_FOR_TREND = 3
DEFAULT_TOP_N = 5
MAX_TOP_N = 50

SERIES_COLUMNS = ["have_ratio", "want_ratio", "have_count", "want_count", "base_count"]


def check_top_n(top_n: int) -> int:
    if not isinstance(top_n, int) or not 1 <= top_n <= MAX_TOP_N:
        raise ValueError(f"top_n must be an integer between 1 and {MAX_TOP_N}, got {top_n!r}")
    return top_n


def resolve_dimension(name: str, known: Iterable[str]) -> str:
    """Lower-case `name` (no trimming) and require it to be a known dimension."""
    known = sorted(set(known))
    dimension = name.lower()
    if dimension not in known:
        raise ValueError(f"unknown dimension {name!r}; valid dimensions: {', '.join(known)}")
    return dimension


def scan_dimension(summary: DataFrame, dimension: str) -> DataFrame:
    """One dimension's summary rows; the filter prunes partitions of a stored summary."""
    return summary.where(F.col("dimension") == F.lit(dimension))


def latest_years(summary: DataFrame) -> DataFrame:
    """Per dimension, the greatest survey_year that has summary rows."""
    return summary.groupBy("dimension").agg(F.max("survey_year").alias("latest_year"))


def latest_year_slice(summary: DataFrame) -> DataFrame:
    """Every item's counts and shares in its dimension's latest year.

    `latest_years` has one row per dimension, so it is broadcast.
    """
    latest = F.broadcast(latest_years(summary).withColumnRenamed("latest_year", "survey_year"))
    return with_ratios(summary.join(latest, ["dimension", "survey_year"], "left_semi"))


def top_items(summary: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """The top N items per dimension by have_count in its latest year; ties by item.

    The rank filter lets Spark insert a partial per-dimension group limit
    before the shuffle, so at most N rows per dimension and task move.
    """
    top_n = check_top_n(top_n)
    rows = latest_year_slice(summary).drop("have_ratio", "want_ratio")
    order = Window.partitionBy("dimension").orderBy(F.col("have_count").desc(), F.col("item").asc())
    ranked = rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_n)
    return ranked.select("dimension", "rank", "item", "survey_year", "have_count", "want_count", "base_count")


def gate_min_years(series: DataFrame, keys: list[str], min_years: int = MIN_YEARS_FOR_TREND) -> DataFrame:
    """Drop series with fewer than `min_years` yearly rows (gaps and want-only years count)."""
    points = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    return series.withColumn("_points", points).where(F.col("_points") >= min_years).drop("_points")


def trends(summary: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Yearly share series of each dimension's top N items, gated to 3+ points.

    The gate comes after the top-N cut, and dropped items are not replaced.
    The top items (at most 50 per dimension) are broadcast onto the summary.
    """
    top = F.broadcast(top_items(summary, top_n).select("dimension", "item", "rank"))
    series = with_ratios(summary).join(top, ["dimension", "item"])
    series = gate_min_years(series, ["dimension", "item"])
    return series.select("dimension", "item", "survey_year", "rank", *SERIES_COLUMNS)


def named_item_trends(summary: DataFrame, dimension: str, items: Iterable[str]) -> DataFrame:
    """Series of explicitly named items, matched exactly; gated to 3+ points.

    Repeats and unknown names have no effect. The item list is a user
    parameter, so it becomes an IN filter that reaches the Parquet scan.
    """
    names = sorted(set(items))
    rows = scan_dimension(summary, dimension).where(F.col("item").isin(names))
    series = gate_min_years(with_ratios(rows), ["dimension", "item"])
    return series.select("dimension", "item", "survey_year", *SERIES_COLUMNS)


def trend_documents(series: DataFrame) -> DataFrame:
    """One nested document per dimension: items by name, each with its points by year."""
    point = F.struct(
        F.col("survey_year").alias("year"),
        "have_ratio",
        "want_ratio",
        "have_count",
        "want_count",
        "base_count",
    )
    per_item = series.groupBy("dimension", "item").agg(F.sort_array(F.collect_list(point)).alias("points"))
    return per_item.groupBy("dimension").agg(
        F.sort_array(F.collect_list(F.struct("item", "points"))).alias("items")
    )
