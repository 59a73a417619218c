"""Respondent-level operators: release merging, header projection, profiling.

The raw `responses` frame has one row per exported questionnaire with
`survey_year`, `response_id`, `export_release`, `submitted_at` and `cells`,
an array of `(header, value)` structs in file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.text import has_content, is_null_marker, null_if_marker
from tallyloom.sources.tables import broadcast_if_small

RESPONDENT_KEY = ["survey_year", "response_id"]


def current_responses(responses: DataFrame) -> DataFrame:
    """Keep, per (survey_year, response_id), the rows of its greatest export_release.

    The greatest release per key is a partial (map-side) aggregate; the
    rows are then kept with a semi join on (key, release), whose skewed keys
    adaptive execution splits. Exact repeats within the kept release all stay.
    """
    latest = responses.groupBy(*RESPONDENT_KEY).agg(F.max("export_release").alias("export_release"))
    return responses.join(latest, RESPONDENT_KEY + ["export_release"], "left_semi").select(*responses.columns)


def merge_releases(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert `incoming` rows into `stored` by (survey_year, response_id).

    Per key the greatest release wins; when both sides hold that release the
    incoming rows replace the stored ones. Merging the same rows again, or a
    release that is already merged, therefore changes nothing.
    """
    cols = stored.columns
    tagged = stored.withColumn("_incoming", F.lit(0)).unionByName(incoming.select(*cols).withColumn("_incoming", F.lit(1)))
    best = tagged.groupBy(*RESPONDENT_KEY).agg(F.max(F.struct("export_release", "_incoming")).alias("_best"))
    best = best.select(*RESPONDENT_KEY, "_best.export_release", "_best._incoming")
    return tagged.join(best, RESPONDENT_KEY + ["export_release", "_incoming"], "left_semi").select(*cols)


def catalog_entries(catalog: DataFrame) -> DataFrame:
    """One row per (dimension, survey_year) with its have and want headers."""
    return catalog.select("dimension", "survey_year", "have_header", "want_header").dropDuplicates(["dimension", "survey_year"])


def cell_value(header_col: str) -> F.Column:
    """Value of the first cell whose header equals the row's `header_col`.

    `array_position` over the extracted header array finds the first match
    with generated code (no per-element lambda); 0 means absent, and `get`
    at index -1 is NULL.
    """
    position = F.array_position(F.col("cells.header"), F.col(header_col)).cast("int")
    return F.get(F.col("cells"), position - 1)["value"]


def harmonized_answers(responses: DataFrame, catalog: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Project each year's drifting header names onto one long schema.

    One row per response row and catalog entry of its year, with the raw
    have and want text (NULL for missing cells and null markers). The
    catalog is configuration and is broadcast after a size check, so
    responses are never shuffled here and skewed years cost nothing extra.
    Columns named in `carry` are passed through.
    """
    entries = broadcast_if_small(catalog_entries(catalog))
    joined = responses.select("survey_year", "response_id", *carry, "cells").join(entries, "survey_year")
    return joined.select(
        "dimension",
        "survey_year",
        "response_id",
        *carry,
        null_if_marker(cell_value("have_header")).alias("have_raw"),
        null_if_marker(cell_value("want_header")).alias("want_raw"),
    )


def cell_null_profile(responses: DataFrame) -> DataFrame:
    """Per (survey_year, header): cells, null or marker cells, blank cells, the rest."""
    cells = responses.select("survey_year", F.inline("cells"))
    is_null = F.col("value").isNull() | is_null_marker("value")
    is_blank = ~is_null & ~has_content("value")
    return cells.groupBy("survey_year", "header").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if(is_null).alias("null_cells"),
        F.count_if(is_blank).alias("blank_cells"),
        F.count_if(~is_null & ~is_blank).alias("answered_cells"),
    )


def headers_present(responses: DataFrame) -> DataFrame:
    """Distinct (survey_year, header) pairs that occur in any response row."""
    return responses.select("survey_year", F.explode(F.array_distinct(F.col("cells.header"))).alias("header")).distinct()


def validate_catalog_headers(responses: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog entry: whether its have and want headers occur in that year."""
    entries = catalog_entries(catalog)
    present = headers_present(responses)
    have = present.select("survey_year", F.col("header").alias("have_header"), F.lit(True).alias("have_found"))
    want = present.select("survey_year", F.col("header").alias("want_header"), F.lit(True).alias("want_found"))
    out = entries.join(have, ["survey_year", "have_header"], "left").join(want, ["survey_year", "want_header"], "left")
    have_found = F.coalesce("have_found", F.lit(False))
    want_found = F.coalesce("want_found", F.lit(False))
    return out.select(
        "dimension",
        "survey_year",
        have_found.alias("have_found"),
        want_found.alias("want_found"),
        (have_found & want_found).alias("ok"),
    )


def require_catalog_headers(responses: DataFrame, catalog: DataFrame) -> None:
    """Raise, naming dimension, year and header, when any catalogued header is missing.

    Only the failing entries (at most one per catalog entry) reach the driver.
    """
    failed = validate_catalog_headers(responses, catalog).where(~F.col("ok"))
    bad = failed.join(catalog_entries(catalog), ["dimension", "survey_year"]).orderBy("dimension", "survey_year").collect()
    if bad:
        parts = []
        for row in bad:
            sides = (("have", row.have_header, row.have_found), ("want", row.want_header, row.want_found))
            missing = [f"{side} header {header}" for side, header, found in sides if not found]
            parts.append(f"{row.dimension} {row.survey_year}: missing {' and '.join(missing)}")
        raise ValueError("catalogued headers are missing: " + "; ".join(parts))


def submission_window_check(responses: DataFrame, editions: DataFrame) -> DataFrame:
    """Per survey year: responses submitted before, during and after the collection window."""
    windows = broadcast_if_small(
        editions.select("survey_year", "opens_at", "closes_at", F.lit(True).alias("has_edition")).dropDuplicates(["survey_year"])
    )
    rows = responses.select("survey_year", "submitted_at").join(windows, "survey_year", "left")
    early = F.col("has_edition").isNotNull() & (F.col("submitted_at") < F.col("opens_at"))
    late = F.col("has_edition").isNotNull() & (F.col("submitted_at") > F.col("closes_at"))
    late_micros = F.unix_micros("submitted_at") - F.unix_micros("closes_at")
    return rows.groupBy("survey_year").agg(
        F.coalesce(F.max("has_edition"), F.lit(False)).alias("has_edition"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(early).alias("early_rows"),
        F.count_if(~early & ~late).alias("on_time_rows"),
        F.count_if(late).alias("late_rows"),
        F.max(F.when(late, F.floor(late_micros / F.lit(1_000_000)))).cast("bigint").alias("max_late_seconds"),
    )
