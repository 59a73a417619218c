"""Finds survey questions that the catalog should list, by the answers given to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.text import null_if_marker
from tallyloom.operators.summary import item_arrays
from tallyloom.sources.tables import broadcast_if_small


def catalog_candidates(responses: DataFrame, catalog: DataFrame, aliases: DataFrame, summary: DataFrame) -> DataFrame:
    """Headers outside the catalog whose cells name items that a dimension knows.

    Takes current responses and the yearly summary, whose items are the known
    names. Every cell under a header that its year's catalog entries don't
    list is read once for each dimension, with that dimension's aliases.
    Returns, for each (survey_year, header, dimension) with a known name, how
    many names the cells give, how many of them are known, and their share.

    Equal cells are counted before they are split, and equal names before
    they meet the known ones, so a header that everyone fills in alike costs little.
    """
    sides = F.explode(F.array("have_header", "want_header")).alias("header")
    listed = broadcast_if_small(catalog.select("survey_year", sides).distinct())
    cells = responses.select("survey_year", F.inline("cells")).withColumn("value", null_if_marker("value"))
    cells = cells.where(F.col("header").isNotNull() & F.col("value").isNotNull()).join(listed, ["survey_year", "header"], "left_anti")
    answers = cells.groupBy("survey_year", "header", F.col("value").alias("have_raw")).agg(F.count(F.lit(1)).alias("copies"))
    # The catalog's dimensions are a handful of configuration values.
    dimensions = [F.lit(r.dimension) for r in catalog.select("dimension").distinct().collect()]
    answers = answers.select(
        F.explode(F.array(*dimensions).cast("array<string>")).alias("dimension"),
        "survey_year",
        F.lit(None).cast("bigint").alias("response_id"),
        "header",
        "copies",
        "have_raw",
        F.lit(None).cast("string").alias("want_raw"),
    )
    key = ["survey_year", "header", "dimension"]
    names = item_arrays(answers, aliases, carry=("header", "copies")).select(*key, "copies", F.explode("have_items").alias("item"))
    names = names.groupBy(*key, "item").agg(F.sum("copies").alias("copies"))
    known = summary.select("dimension", "item").distinct().withColumn("known", F.lit(True))
    found = names.join(known, ["dimension", "item"], "left").groupBy(*key).agg(
        F.sum("copies").alias("names_given"), F.sum(F.when(F.col("known"), F.col("copies"))).alias("names_known")
    )
    return found.where(F.col("names_known") > 0).select(
        *key, "names_given", "names_known", (F.col("names_known") / F.col("names_given")).alias("known_share")
    )
