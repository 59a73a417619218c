"""Batch answering of trend requests, as the trend endpoint would answer them.

A request names a dimension (any case), optional items, an optional top N
(default 5, valid 1-50), a metric and an as-of year. Retried requests repeat
the whole row and are answered once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.labels import padded_peak
from tallyloom.operators.shaping import DEFAULT_SELECTED, EARLIEST_YEAR
from tallyloom.operators.summary import with_ratios
from tallyloom.operators.trends import DEFAULT_TOP_N, MAX_TOP_N, MIN_YEARS_FOR_TREND, SERIES_COLUMNS, trends

ANSWER_COLUMNS = ["request_id", "dimension", "item", "survey_year", *SERIES_COLUMNS]


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id, with the normalised dimension and N."""
    return requests.dropDuplicates(["request_id"]).select(
        "request_id",
        F.lower("dimension").alias("dimension"),
        "items",
        F.coalesce("top_n", F.lit(DEFAULT_TOP_N)).alias("n"),
    )


def screen_requests(requests: DataFrame, dimensions: DataFrame) -> DataFrame:
    """Add `status`: 'bad_top_n', 'bad_dimension' or NULL (answerable so far).

    `dimensions` holds the known dimension names, one row each; it is
    broadcast (bounded by the catalog).
    """
    known = F.broadcast(dimensions.select("dimension", F.lit(True).alias("_known")).distinct())
    screened = distinct_requests(requests).join(known, "dimension", "left")
    status = F.when((F.col("n") < 1) | (F.col("n") > MAX_TOP_N), F.lit("bad_top_n")).when(
        F.col("_known").isNull(), F.lit("bad_dimension")
    )
    return screened.withColumn("status", status).drop("_known")


def answer_requests(screened: DataFrame, summary: DataFrame) -> DataFrame:
    """Answer rows of every request whose status is still NULL.

    Named requests join their distinct items to the summary on (dimension,
    item) and keep items with at least three yearly rows. Top-N requests
    join the gated top-50 series of their dimension, cut at their own N;
    those series are at most 50 items per dimension, so they are broadcast.
    """
    ok = screened.where(F.col("status").isNull())
    named = ok.where(F.size(F.coalesce("items", F.array())) > 0).select(
        "request_id", "dimension", F.explode(F.array_distinct("items")).alias("item")
    )
    named_rows = named.join(with_ratios(summary), ["dimension", "item"])
    points = F.count(F.lit(1)).over(Window.partitionBy("request_id", "item"))
    named_rows = named_rows.withColumn("_points", points).where(F.col("_points") >= MIN_YEARS_FOR_TREND)

    # Ranks do not depend on N and the gate is per item, so the top-n series
    # of any request are the gated top-50 series with rank <= n.
    candidates = trends(summary, MAX_TOP_N)
    top = ok.where(F.size(F.coalesce("items", F.array())) == 0).select("request_id", "dimension", "n")
    top_rows = top.join(F.broadcast(candidates), "dimension").where(F.col("rank") <= F.col("n"))

    return named_rows.select(*ANSWER_COLUMNS).unionByName(top_rows.select(*ANSWER_COLUMNS))


def charted_requests(requests: DataFrame, answers: DataFrame, as_of: int) -> DataFrame:
    """Each answered request as its own chart: ranked series on one year axis, selection, gaps and peak.

    `as_of` stands in for a missing as-of year. The charted share is the have
    share for the metric 'have' or none, else the want share; ranking always
    uses the have share. A window holds one request's series at most.
    """
    wanted = requests.dropDuplicates(["request_id"]).select(
        "request_id",
        (F.coalesce("metric", F.lit("have")) == "have").alias("_have"),
        F.coalesce("as_of_year", F.lit(as_of)).alias("_as_of"),
    )
    year, request = F.col("survey_year"), Window.partitionBy("request_id")
    in_range = F.when(year.between(F.lit(EARLIEST_YEAR), F.col("_as_of")), year)
    points = answers.join(wanted, "request_id").select(
        "request_id",
        "dimension",
        "item",
        "survey_year",
        "have_ratio",
        F.when(F.col("_have"), F.col("have_ratio")).otherwise(F.col("want_ratio")).alias("_value"),
        F.coalesce(F.max(in_range).over(request), F.max(year).over(request)).alias("_target"),
        F.sort_array(F.collect_set(year).over(request)).alias("_axis"),
    )
    series = points.groupBy("request_id", "dimension", "item", "_axis").agg(
        F.coalesce(F.max(F.when(year == F.col("_target"), F.col("have_ratio"))), F.lit(0.0)).alias("_latest"),
        F.map_from_entries(F.collect_list(F.struct("survey_year", "_value"))).alias("_points"),
    )
    rank = F.row_number().over(request.orderBy(F.col("_latest").desc(), "item"))
    ranked = series.withColumn("rank", rank).withColumn("selected", F.col("rank") <= DEFAULT_SELECTED)
    peak = F.max(F.when(F.col("selected"), F.array_max(F.map_values("_points")))).over(request)
    rows = ranked.withColumn("y_max", padded_peak(peak)).select("*", F.posexplode("_axis").alias("_at", "survey_year"))

    def value_at(step: int) -> F.Column:
        return F.try_element_at("_points", F.get("_axis", F.col("_at") + step))

    isolated = value_at(0).isNotNull() & value_at(-1).isNull() & value_at(1).isNull()
    return rows.select(
        "request_id", "dimension", "item", "survey_year", value_at(0).alias("value"), "rank", "selected", isolated.alias("is_isolated"), "y_max"
    )


def validate_requests(screened: DataFrame, answers: DataFrame) -> DataFrame:
    """Final status per request: screening result, else 'no_data' or 'ok', with the series count."""
    answered = answers.groupBy("request_id").agg(F.count_distinct("item").alias("series"))
    out = screened.join(answered, "request_id", "left")
    status = F.coalesce(
        F.col("status"), F.when(F.coalesce("series", F.lit(0)) == 0, F.lit("no_data")).otherwise(F.lit("ok"))
    )
    series = F.when(status == "ok", F.col("series")).otherwise(F.lit(0)).cast("bigint")
    return out.select("request_id", "dimension", status.alias("status"), series.alias("series"))
