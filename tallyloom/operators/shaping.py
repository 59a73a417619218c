"""Chart shaping: ranking, colour slots, the shared year axis, gaps and peaks.

Input `series` rows are trend rows (dimension, item, survey_year, shares and
counts) for at most 50 items per dimension, so every window here is over a
few hundred rows per dimension at most.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.labels import padded_peak

SLOT_COUNT = 24
DEFAULT_SELECTED = 3
EARLIEST_YEAR = 1970


def as_of_years(series: DataFrame, as_of: int) -> DataFrame:
    """Per dimension: the greatest series year in [1970, as_of], else the greatest year."""
    in_range = F.col("survey_year").between(EARLIEST_YEAR, as_of)
    return series.groupBy("dimension").agg(
        F.coalesce(F.max(F.when(in_range, F.col("survey_year"))), F.max("survey_year")).alias("as_of_year")
    )


def is_selected(selected: int | Collection[str]) -> F.Column:
    """Whether a ranked item is compared: it is among the first N, or among the named items."""
    return F.col("rank") <= selected if isinstance(selected, int) else F.col("item").isin(*selected)


def ranked_series(series: DataFrame, as_of: int, selected: int | Collection[str] = DEFAULT_SELECTED, slots: int = SLOT_COUNT) -> DataFrame:
    """Order series by have share in the as-of year (0 without a point), ties by item.

    Ranking always uses the have share, whatever metric is charted. `selected`
    is how many of the first series to compare, or the names of the items;
    names without a series are dropped.
    """
    target = F.broadcast(as_of_years(series, as_of))
    shares = (
        series.join(target, "dimension")
        .groupBy("dimension", "item", "as_of_year")
        .agg(
            F.coalesce(
                F.max(F.when(F.col("survey_year") == F.col("as_of_year"), F.col("have_ratio"))), F.lit(0.0)
            ).alias("latest_share")
        )
    )
    order = Window.partitionBy("dimension").orderBy(F.col("latest_share").desc(), F.col("item").asc())
    ranked = shares.withColumn("rank", F.row_number().over(order))
    return ranked.select(
        "dimension",
        "item",
        F.col("rank").cast("int").alias("rank"),
        F.pmod(F.col("rank") - 1, F.lit(slots)).cast("int").alias("slot"),
        is_selected(selected).alias("selected"),
        "as_of_year",
        "latest_share",
    )


def year_axis(series: DataFrame) -> DataFrame:
    """Distinct series years per dimension with their 0-based axis position."""
    years = series.select("dimension", "survey_year").distinct()
    order = Window.partitionBy("dimension").orderBy("survey_year")
    return years.withColumn("position", (F.row_number().over(order) - 1).cast("int"))


def isolated_points(series: DataFrame) -> DataFrame:
    """Points with no point of the same item at the neighbouring axis positions.

    Neighbours are axis positions, not year +/- 1, and positions past either
    end are empty. Comparing each point's position with its item's previous
    and next positions answers this without building the item x year grid.
    """
    axis = F.broadcast(year_axis(series))
    points = series.select("dimension", "item", "survey_year").distinct().join(axis, ["dimension", "survey_year"])
    order = Window.partitionBy("dimension", "item").orderBy("position")
    prev_pos = F.lag("position").over(order)
    next_pos = F.lead("position").over(order)
    flagged = points.withColumn(
        "isolated",
        (prev_pos.isNull() | (prev_pos < F.col("position") - 1)) & (next_pos.isNull() | (next_pos > F.col("position") + 1)),
    )
    return flagged.where("isolated").select("dimension", "item", "survey_year")


def axis_grid(series: DataFrame, ranked: DataFrame) -> DataFrame:
    """One row per (ranked item, axis year) of its dimension.

    Each dimension's axis is collected into one array (bounded by its
    distinct years) and joined onto its items, then exploded.
    """
    axes = year_axis(series).groupBy("dimension").agg(
        F.sort_array(F.collect_list(F.struct("position", "survey_year"))).alias("axis")
    )
    grid = ranked.join(F.broadcast(axes), "dimension")
    return grid.select(*ranked.columns, F.inline("axis"))


def dashboard_dataset(series: DataFrame, as_of: int, metric: str = "have", selected: int | Collection[str] = DEFAULT_SELECTED) -> DataFrame:
    """Chart rows per (dimension, item, axis year): value, rank, slot, selection, gaps, y_max.

    `value` is the metric's share, NULL (never zero) where the item has no
    point. A value is isolated when both neighbouring axis positions are
    empty. y_max pads the peak value of the selected rows.
    """
    if metric not in ("have", "want"):
        raise ValueError(f"metric must be 'have' or 'want', got {metric!r}")
    ranked = ranked_series(series, as_of, selected).select("dimension", "item", "rank", "slot", "selected")
    grid = axis_grid(series, ranked)
    values = series.select("dimension", "item", "survey_year", F.col(f"{metric}_ratio").alias("value"))
    rows = grid.join(values, ["dimension", "item", "survey_year"], "left")
    order = Window.partitionBy("dimension", "item").orderBy("position")
    isolated = (
        F.col("value").isNotNull()
        & F.lag("value").over(order).isNull()
        & F.lead("value").over(order).isNull()
    )
    peak = F.max(F.when(F.col("selected"), F.col("value"))).over(Window.partitionBy("dimension"))
    rows = rows.withColumn("is_isolated", isolated).withColumn("y_max", padded_peak(peak))
    return rows.select("dimension", "item", "survey_year", "value", "rank", "slot", "selected", "is_isolated", "y_max")


def chart_peaks(series: DataFrame, ranked: DataFrame) -> DataFrame:
    """Per dimension and metric: the peak share of the selected items and its padded ceiling."""
    chosen = F.broadcast(ranked.where("selected").select("dimension", "item"))
    points = series.join(chosen, ["dimension", "item"])
    long = points.select(
        "dimension",
        F.inline(
            F.array(
                F.struct(F.lit("have").alias("metric"), F.col("have_ratio").alias("value")),
                F.struct(F.lit("want").alias("metric"), F.col("want_ratio").alias("value")),
            )
        ),
    )
    peaks = long.groupBy("dimension", "metric").agg(F.max("value").alias("peak"))
    return peaks.select("dimension", "metric", "peak", padded_peak("peak").alias("y_max"))


def comparison_matrix(grid: DataFrame, dimension: str) -> DataFrame:
    """One row per axis year, one share column per selected item of `dimension`.

    Columns are named after the selected items in rank order (a handful,
    read from the ranked rows, so Spark needs no extra pass to find pivot
    values). Spark resolves column names without regard to case, so a name
    that differs from an earlier one only in case, or equals
    `survey_year`, gets its rank appended ('tallow #3'). Missing points
    stay NULL.
    """
    rows = grid.where((F.col("dimension") == dimension) & F.col("selected"))
    chosen = rows.select("item", "rank").distinct().orderBy("rank").collect()
    labels, seen = {}, {"survey_year"}
    for row in chosen:
        label = row.item if row.item.lower() not in seen else f"{row.item} #{row.rank}"
        seen.add(label.lower())
        labels[row.item] = label
    mapping = F.create_map(*[F.lit(x) for pair in labels.items() for x in pair]) if labels else None
    labelled = rows.withColumn("label", F.try_element_at(mapping, F.col("item")) if mapping is not None else F.col("item"))
    matrix = labelled.groupBy("survey_year").pivot("label", list(labels.values())).agg(F.first("value"))
    return matrix.orderBy("survey_year")
