"""End-to-end jobs over a folder of survey tables.

Each job takes a session and the folder holding the Parquet tables
(`survey_responses`, `survey_export_lines`, `trend_requests`,
`question_catalog`, `item_aliases`, `survey_editions`) and returns a
DataFrame. Jobs that store tables write them under the session's shared
storage folder (`spark.checkpoint.dir`), in a sub-folder per input folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.labels import percent_label, percent_label_whole
from tallyloom.operators import insights, legacy_headers
from tallyloom.operators import requests as req
from tallyloom.operators import responses as resp
from tallyloom.operators import shaping, stacks, summary, trends
from tallyloom.plans import store
from tallyloom.session import table_path
from tallyloom.sources import exports
from tallyloom.sources.tables import read_table, spread_input
from tallyloom.streaming.trend_requests import run_request_stream
from tallyloom.streaming.year_counts import run_year_counts_stream

DEFAULT_DIMENSION = "language"
DEFAULT_NAMED_ITEMS = ("Tallow", "Opaline", "Wren", "tallow", "Tallow", "zzz")
DASHBOARD_TOP_N = 24
DASHBOARD_AS_OF = 2026
RANKING_AS_OF = 2023
REFRESH_YEARS = (2024, 2025)
MAX_CONCURRENT_WRITES = 8


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named tables; responses, the one large table, are spread over the cores."""
    tables = [read_table(spark, folder, name) for name in names]
    return [spread_input(t) if n == "survey_responses" else t for n, t in zip(names, tables)]


def _store(spark: SparkSession, folder: str, name: str) -> str:
    return table_path(spark, f"{name}/{store.folder_key(folder)}")


def known_dimensions(catalog: DataFrame) -> list[str]:
    """The catalog's dimension names (a handful of configuration values)."""
    return [r.dimension for r in catalog.select("dimension").distinct().collect()]


# Ingest and respondents


def current_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the responses into the stored current-responses table and return it."""
    (responses,) = _tables(spark, folder, "survey_responses")
    return upsert_current_responses(spark, responses, _store(spark, folder, "current_responses"))


def upsert_current_responses(spark: SparkSession, incoming: DataFrame, root: str) -> DataFrame:
    """Merge `incoming` response rows into the current-responses table at `root`.

    The table keeps numbered snapshots per survey year
    (`<root>/survey_year=Y/snapshot_N`). Only the years present in the
    incoming rows are read, merged by (survey_year, response_id) and written
    as their next snapshot; other years are untouched. A snapshot is
    complete before it becomes current, so a lost executor never leaves a
    half-merged year, and merging the same rows again changes nothing.
    """
    incoming = resp.current_responses(incoming)
    years = sorted(r.survey_year for r in incoming.select("survey_year").distinct().collect())

    def merge_year(year: int) -> None:
        year_root = f"{root}/survey_year={year}"
        rows = incoming.where(F.col("survey_year") == year)
        previous = store.latest_snapshot(spark, year_root)
        merged = rows if previous is None else resp.merge_releases(spark.read.parquet(previous), rows)
        store.write_snapshot(merged, year_root)

    with ThreadPoolExecutor(max_workers=max(1, min(len(years), MAX_CONCURRENT_WRITES))) as pool:
        list(pool.map(merge_year, years))
    return read_current_responses(spark, root)


def read_current_responses(spark: SparkSession, root: str) -> DataFrame:
    """The current-responses table: the latest snapshot of every stored year."""
    paths = [p for p in (store.latest_snapshot(spark, y) for y in store.child_folders(spark, root, "survey_year=")) if p]
    if not paths:
        raise ValueError(f"no current responses stored under {root}")
    return spark.read.parquet(*paths)


def harmonized_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Each current response projected onto every catalogued dimension of its year: raw have and want text."""
    responses, catalog = _tables(spark, folder, "survey_responses", "question_catalog")
    return resp.harmonized_answers(resp.current_responses(responses), catalog)


def cell_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per year and header: how many cells are missing, null markers, blank or answered."""
    (responses,) = _tables(spark, folder, "survey_responses")
    return resp.cell_null_profile(responses)


def validate_catalog_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalog entry: whether its have and want headers occur in that year's responses."""
    responses, catalog = _tables(spark, folder, "survey_responses", "question_catalog")
    return resp.validate_catalog_headers(responses, catalog)


def submission_window_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per year: responses submitted before, during and after the collection window."""
    responses, editions = _tables(spark, folder, "survey_responses", "survey_editions")
    return resp.submission_window_check(responses, editions)


# Counting


def base_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalog entry: respondents with any have or want answer, the denominator of every share."""
    (catalog,) = _tables(spark, folder, "question_catalog")
    return summary.base_counts(harmonized_answers(spark, folder), catalog)


def respondent_items(spark: SparkSession, folder: str) -> DataFrame:
    """Each respondent's distinct canonical items per dimension, year and side."""
    (aliases,) = _tables(spark, folder, "item_aliases")
    return summary.respondent_items(harmonized_answers(spark, folder), aliases)


def summary_plan(
    spark: SparkSession, folder: str, dimension: str | None = None, years: tuple[int, ...] | None = None
) -> DataFrame:
    """The summary computed from the current tables (not stored).

    `dimension` limits it to one dimension's catalog entries and aliases;
    `years` limits it to those survey years, with the filter pushed into the
    response scan so other years are never read.
    """
    responses, catalog, aliases = _tables(spark, folder, "survey_responses", "question_catalog", "item_aliases")
    if dimension is not None:
        catalog = catalog.where(F.col("dimension") == dimension)
        aliases = aliases.where(F.col("dimension") == dimension)
    if years is not None:
        responses = responses.where(F.col("survey_year").isin(list(years)))
        catalog = catalog.where(F.col("survey_year").isin(list(years)))
    return summary.build_summary(current_answers(responses, catalog), aliases)


def current_answers(responses: DataFrame, catalog: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """`harmonized_answers` rows of the current release of each respondent, with their export_release.

    Answers are projected first, so if the latest-release filter has to move
    rows, it never moves the responses' full cells.
    """
    keep = ("export_release", *[c for c in carry if c != "export_release"])
    return summary.keep_current_release(resp.harmonized_answers(responses, catalog, carry=keep), responses)


def current_item_arrays(
    responses: DataFrame, catalog: DataFrame, aliases: DataFrame, carry: tuple[str, ...] = ()
) -> DataFrame:
    """`item_arrays` rows of the current release of each respondent, with their export_release."""
    keep = ("export_release", *[c for c in carry if c != "export_release"])
    return summary.item_arrays(current_answers(responses, catalog, carry), aliases, carry=keep)


def build_stored_summary(spark: SparkSession, folder: str) -> None:
    """Validate catalogued headers, then write the summary by dimension and year.

    The header check and the (checkpointed) counts are independent reads,
    so they run side by side; the write waits for the check, so a missing
    header fails the build with the table untouched. The inputs are noted as
    they were before the first read, so a change in between is noticed later.
    """
    inputs = summary_inputs(spark, folder)
    responses, catalog = _tables(spark, folder, "survey_responses", "question_catalog")
    with ThreadPoolExecutor(max_workers=2) as pool:
        checked = pool.submit(lambda: resp.require_catalog_headers(responses, catalog))
        counted = pool.submit(summary_plan, spark, folder)
        checked.result()
        rows = counted.result()
    store.write_summary(rows, _store(spark, folder, "summary"), inputs)


def summary_inputs(spark: SparkSession, folder: str) -> str:
    """What identifies the current files of the tables that the summary is built from."""
    names = ("survey_responses", "question_catalog", "item_aliases")
    return store.files_key(spark, [f"{folder.rstrip('/')}/{name}.parquet" for name in names])


def stored_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The stored summary of `folder`, built first when absent or when its input files have changed."""
    path = _store(spark, folder, "summary")
    if store.read_inputs(spark, store.latest_snapshot(spark, path)) != summary_inputs(spark, folder):
        build_stored_summary(spark, folder)
    return store.read_summary(spark, path)


def all_dimension_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Build, store (by dimension and year) and return the seven-dimension summary."""
    build_stored_summary(spark, folder)
    return store.read_summary(spark, _store(spark, folder, "summary"))


def dimension_summary(spark: SparkSession, folder: str, dimension: str = DEFAULT_DIMENSION) -> DataFrame:
    """One dimension's summary from its own catalog entries and aliases only."""
    (catalog,) = _tables(spark, folder, "question_catalog")
    if dimension not in known_dimensions(catalog):
        raise ValueError(f"unknown dimension {dimension!r}")
    return summary_plan(spark, folder, dimension)


def summary_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """The stored summary with have and want shares of the year's respondents."""
    return summary.with_ratios(stored_summary(spark, folder))


def percent_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every share of the stored summary as a one-decimal and a whole-number percentage label."""
    rows = summary.with_ratios(stored_summary(spark, folder))
    return rows.select(
        "dimension",
        "survey_year",
        "item",
        percent_label("have_ratio").alias("have_label"),
        percent_label_whole("have_ratio").alias("have_label_whole"),
        percent_label("want_ratio").alias("want_label"),
        percent_label_whole("want_ratio").alias("want_label_whole"),
    )


def spelling_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw spelling per dimension, what it counts as, how often and in which years."""
    (aliases,) = _tables(spark, folder, "item_aliases")
    return summary.spelling_inventory(harmonized_answers(spark, folder), aliases)


def alias_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Item names of one dimension that differ only in case, spacing or punctuation."""
    return summary.alias_candidates(stored_summary(spark, folder))


def approx_distinct_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct raw spellings per dimension and year (HyperLogLog)."""
    return summary.approx_distinct_spellings(harmonized_answers(spark, folder))


def approx_item_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly have and want counts of all respondents in one pass, with the base."""
    (aliases,) = _tables(spark, folder, "item_aliases")
    return summary.approx_item_counts(harmonized_answers(spark, folder), aliases)


def refresh_summary_years(spark: SparkSession, folder: str, years: tuple[int, ...] = REFRESH_YEARS) -> DataFrame:
    """Rebuild the given years of the stored summary from the current tables.

    Validation runs first. The other years are taken over as they are stored,
    and count as current until the tables change again.
    """
    inputs = summary_inputs(spark, folder)
    responses, catalog = _tables(spark, folder, "survey_responses", "question_catalog")
    path = _store(spark, folder, "summary")
    if store.latest_snapshot(spark, path) is None:
        build_stored_summary(spark, folder)
    resp.require_catalog_headers(responses, catalog)
    years = tuple(sorted(set(int(y) for y in years)))
    kept = store.read_summary(spark, path).where(~F.col("survey_year").isin(list(years)))
    store.write_summary(kept.unionByName(summary_plan(spark, folder, years=years)), path, inputs)
    return store.read_summary(spark, path)


# Trend queries


def scan_dimension(spark: SparkSession, folder: str, name: str = "WebFrame") -> DataFrame:
    """One dimension's stored summary, named case-insensitively; unknown names are errors."""
    (catalog,) = _tables(spark, folder, "question_catalog")
    dimension = trends.resolve_dimension(name, known_dimensions(catalog))
    return trends.scan_dimension(stored_summary(spark, folder), dimension)


def latest_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per dimension, the latest year with summary rows."""
    return trends.latest_years(stored_summary(spark, folder))


def top_items(spark: SparkSession, folder: str, top_n: int = trends.DEFAULT_TOP_N) -> DataFrame:
    """Per dimension, the top N items by have count in its latest year."""
    return trends.top_items(stored_summary(spark, folder), top_n)


def latest_year_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Every item's counts and shares in its dimension's latest year."""
    return trends.latest_year_slice(stored_summary(spark, folder)).select(
        "dimension", "survey_year", "item", "have_count", "want_count", "base_count", "have_ratio", "want_ratio"
    )


def trend_series(spark: SparkSession, folder: str, top_n: int = trends.DEFAULT_TOP_N) -> DataFrame:
    """Top-N trend series of every dimension."""
    return trends.trends(stored_summary(spark, folder), top_n)


def named_item_trends(
    spark: SparkSession, folder: str, dimension: str = DEFAULT_DIMENSION, items=DEFAULT_NAMED_ITEMS
) -> DataFrame:
    """Series of named items; an empty list means the top-N trends of that dimension."""
    (catalog,) = _tables(spark, folder, "question_catalog")
    dimension = trends.resolve_dimension(dimension, known_dimensions(catalog))
    rows = stored_summary(spark, folder)
    if not list(items):
        return trends.trends(trends.scan_dimension(rows, dimension)).drop("rank")
    return trends.named_item_trends(rows, dimension, items)


def trend_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One nested document per dimension for its default top-five request, each written as its own JSON file.

    Documents are written to `document=<dimension>/` folders (one row each,
    so one small file per dimension), keeping the dimension inside the
    document as well.
    """
    docs = trends.trend_documents(trend_series(spark, folder, trends.DEFAULT_TOP_N))
    path = store.new_snapshot(spark, _store(spark, folder, "trend_documents"))
    keyed = docs.withColumn("document", F.col("dimension")).repartition("document")
    keyed.write.partitionBy("document").json(path)
    return spark.read.schema(docs.schema).json(path).select(*docs.columns)


def validate_trend_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct request's status (ok, bad_top_n, bad_dimension, no_data) and series count."""
    requests, catalog = _tables(spark, folder, "trend_requests", "question_catalog")
    screened = req.screen_requests(requests, catalog.select("dimension"))
    answers = req.answer_requests(screened, stored_summary(spark, folder))
    return req.validate_requests(screened, answers)


def answer_trend_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The share series answering every valid request: its named items, or its top N."""
    requests, catalog = _tables(spark, folder, "trend_requests", "question_catalog")
    screened = req.screen_requests(requests, catalog.select("dimension"))
    return req.answer_requests(screened, stored_summary(spark, folder))


def trend_requests_by_metric(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid request's chart, ranked, selected and scaled by its own metric and as-of year."""
    (requests,) = _tables(spark, folder, "trend_requests")
    return req.charted_requests(requests, answer_trend_requests(spark, folder), DASHBOARD_AS_OF)


# Chart shaping


def ranked_series(spark: SparkSession, folder: str, top_n: int = DASHBOARD_TOP_N, as_of: int = RANKING_AS_OF) -> DataFrame:
    """Top series per dimension ranked by have share in the as-of year, with colour slots and the default selection."""
    return shaping.ranked_series(trend_series(spark, folder, top_n), as_of)


def year_axis(spark: SparkSession, folder: str, top_n: int = DASHBOARD_TOP_N) -> DataFrame:
    """Per dimension, the years on the shared chart axis of its top series, with positions."""
    return shaping.year_axis(trend_series(spark, folder, top_n))


def isolated_points(spark: SparkSession, folder: str, top_n: int = trends.DEFAULT_TOP_N) -> DataFrame:
    """Points of the top-five series with no neighbour on the shared year axis."""
    return shaping.isolated_points(trend_series(spark, folder, top_n))


def dashboard_dataset(
    spark: SparkSession,
    folder: str,
    top_n: int = DASHBOARD_TOP_N,
    as_of: int = DASHBOARD_AS_OF,
    metric: str = "have",
    selected: int | Collection[str] = shaping.DEFAULT_SELECTED,
) -> DataFrame:
    """Chart rows of every dimension card: ranked series on the shared axis, gaps, isolated points, padded peak.

    `selected` names the items to compare, or tells how many of the first.
    """
    return shaping.dashboard_dataset(trend_series(spark, folder, top_n), as_of, metric, selected)


def chart_peaks(
    spark: SparkSession,
    folder: str,
    top_n: int = DASHBOARD_TOP_N,
    as_of: int = DASHBOARD_AS_OF,
    selected: int | Collection[str] = shaping.DEFAULT_SELECTED,
) -> DataFrame:
    """Per dimension card, the padded peak of its selection in have and in want mode."""
    series = trend_series(spark, folder, top_n)
    return shaping.chart_peaks(series, shaping.ranked_series(series, as_of, selected))


def comparison_matrix(
    spark: SparkSession, folder: str, dimension: str = DEFAULT_DIMENSION, selected: int | Collection[str] = shaping.DEFAULT_SELECTED
) -> DataFrame:
    """One row per axis year and one share column per selected item of a dimension."""
    grid = dashboard_dataset(spark, folder, selected=selected)
    return shaping.comparison_matrix(grid, dimension)


# Export files


def detect_file_encodings(spark: SparkSession, folder: str, overrides: dict[str, str] | None = None) -> DataFrame:
    """The encoding each export file is read with: UTF-8, GBK or Latin-1, first that decodes it all."""
    (lines,) = _tables(spark, folder, "survey_export_lines")
    return exports.detect_file_encodings(lines, overrides)


def export_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every CSV record of the loadable export files, with its file's headers and its unquoted cells."""
    (lines,) = _tables(spark, folder, "survey_export_lines")
    return exports.export_records(lines, exports.detect_file_encodings(lines))


def parse_export_records(spark: SparkSession, folder: str) -> DataFrame:
    """The export records in long form: one row per record and header, null markers as NULL."""
    return exports.record_cells(export_records(spark, folder))


def infer_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Per loaded year and header, the inferred BIGINT, DOUBLE or STRING type."""
    return exports.infer_column_types(parse_export_records(spark, folder))


def ingest_exports(spark: SparkSession, folder: str) -> tuple[str, DataFrame]:
    """Store the raw year tables of the export lines table; return their folder and a report."""
    (lines,) = _tables(spark, folder, "survey_export_lines")
    return ingest_lines(spark, lines, _store(spark, folder, "raw_exports"))


def load_export_folder(spark: SparkSession, folder: str, overrides: dict[str, str] | None = None) -> DataFrame:
    """Load the yearly CSV files below `folder` into stored year tables; return their cells as exact text.

    `overrides` maps file names, in any sub-folder, to the encoding to read
    them with, for files that detection misreads.
    """
    lines = exports.read_export_lines(spark, folder)
    if overrides:
        exports.require_decodable(lines, overrides)
    path, _ = ingest_lines(spark, lines, _store(spark, folder, "export_folder"), overrides)
    return exports.record_cells(exports.read_records(spark, f"{path}/records"))


def ingest_lines(
    spark: SparkSession, lines: DataFrame, root: str, overrides: dict[str, str] | None = None
) -> tuple[str, DataFrame]:
    """Classify, parse and store each loaded year's raw table; return the new snapshot of `root` and a report.

    Parsed records are written once (cutting the lineage of the parse), then
    each year's table is written from them with its own inferred schema. An
    earlier load stays as it was, and leaves no trace in this one. Header records are
    stored too, so a year whose files hold nothing else is loaded as empty.
    """
    path = store.new_snapshot(spark, root)
    records_path = f"{path}/records"
    exports.store_records(lines, exports.detect_file_encodings(lines, overrides), records_path)
    records = exports.read_records(spark, records_path, keep_header=True)
    tables = exports.year_table_columns(records)

    def write_year(year: int) -> None:
        exports.year_table(records, year, tables[year]).write.parquet(f"{path}/year={year}")

    # Each year is its own small write job; submitting them together lets
    # the scheduler run them side by side instead of one after another.
    with ThreadPoolExecutor(max_workers=max(1, min(len(tables), MAX_CONCURRENT_WRITES))) as pool:
        list(pool.map(write_year, sorted(tables)))
    store.write_note(spark, f"{path}/_SUCCESS", "")
    return path, records.groupBy("survey_year").agg(
        F.count_distinct("source_file").alias("files"),
        F.count_if(F.col("record_no") > 0).alias("records"),
        F.size(F.array_distinct(F.flatten(F.collect_set("headers")))).cast("bigint").alias("header_count"),
    )


def ingest_yearly_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the exports into one raw table per year and report files, records and headers per year."""
    _, report = ingest_exports(spark, folder)
    return report


def summary_from_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the exports, then summarise the stored records of every catalogued loaded year.

    Each year's records are scanned once for all of its dimensions. A loaded
    year lacking a catalogued header fails before the summary is written.
    """
    catalog, aliases = _tables(spark, folder, "question_catalog", "item_aliases")
    snapshot, report = ingest_exports(spark, folder)
    # Answers come from the records' own text; the typed year tables would change `007` or `1.10`.
    records = exports.read_records(spark, f"{snapshot}/records", keep_header=True)
    listed = records.groupBy("survey_year").agg(F.array_distinct(F.flatten(F.collect_set("headers"))).alias("headers"))
    headers = {r.survey_year: set(r.headers) for r in listed.collect()}
    loaded = {r.survey_year for r in report.select("survey_year").collect()}
    entries = sorted(
        (r.survey_year, r.dimension, r.have_header, r.want_header)
        for r in resp.catalog_entries(catalog).collect()
        if r.survey_year in loaded
    )
    by_year: dict[int, list[tuple[str, str, str]]] = {}
    for year, dimension, have, want in entries:
        by_year.setdefault(year, []).append((dimension, have, want))
    parts, missing = [], []
    for year, dims in sorted(by_year.items()):
        table = records.where((F.col("survey_year") == year) & (F.col("record_no") > 0))
        columns = headers[year]
        for dimension, have, want in dims:
            missing += [f"{dimension} {year}: {h}" for h in (have, want) if h not in columns]
        if missing:
            continue
        pairs = F.array(
            *[
                F.struct(
                    F.lit(dimension).alias("dimension"),
                    exports.cell_text(have).alias("have_raw"),
                    exports.cell_text(want).alias("want_raw"),
                )
                for dimension, have, want in dims
            ]
        )
        parts.append(
            table.select(F.inline(pairs)).select(
                "dimension", F.lit(year).alias("survey_year"), F.lit(None).cast("bigint").alias("response_id"), "have_raw", "want_raw"
            )
        )
    if missing:
        raise ValueError("catalogued headers are missing from loaded exports: " + "; ".join(missing))
    path = _store(spark, folder, "summary_from_exports")
    if not parts:
        empty = spark.createDataFrame([], store.SUMMARY_SCHEMA).select(*store.SUMMARY_COLUMNS)
        store.write_summary(empty, path)
        return store.read_summary(spark, path)
    answers = parts[0]
    for part in parts[1:]:
        answers = answers.unionByName(part)
    store.write_summary(summary.build_summary(answers, aliases), path)
    return store.read_summary(spark, path)


# Streams


def stream_year_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream survey_responses into the stored summary; return it once all rows are read.

    Later runs read new files only. When the catalog, the aliases or files that
    were read before have changed, the summary is streamed anew.
    """
    responses, catalog, aliases = _tables(spark, folder, "survey_responses", "question_catalog", "item_aliases")
    source = f"{folder.rstrip('/')}/survey_responses.parquet"
    inputs = store.files_key(spark, [f"{folder.rstrip('/')}/{name}.parquet" for name in ("question_catalog", "item_aliases")])
    state = store.stream_state(spark, _store(spark, folder, "stream_year_counts"), inputs, source)
    counted = run_year_counts_stream(spark, f"{source}*", "*.parquet", responses.schema, catalog, aliases, state)
    store.note_stream_files(spark, state, source)
    return counted


def stream_trend_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Stream trend_requests, answer each request_id once, set rejected ones aside; return the answers.

    Later runs answer new requests only. When the summary's tables or files that
    were read before have changed, all requests are answered anew.
    """
    requests, catalog = _tables(spark, folder, "trend_requests", "question_catalog")
    source, summarized = f"{folder.rstrip('/')}/trend_requests.parquet", stored_summary(spark, folder)
    state = store.stream_state(spark, _store(spark, folder, "stream_trend_requests"), summary_inputs(spark, folder), source)
    answers, _ = run_request_stream(spark, f"{source}*", "*.parquet", requests.schema, summarized, catalog.select("dimension"), state)
    store.note_stream_files(spark, state, source)
    return answers


# Pay and advice

# A sample visitor: the items this visitor already works with, and years of coding.
SAMPLE_PROFILE = {"language": ["Tallow", "Quillon"], "database": ["Ferrous DB"], "webframe": ["Spindle.js"]}
SAMPLE_YEARS_CODE = 8


def salary_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly pay quartiles per experience band, from current responses."""
    (responses,) = _tables(spark, folder, "survey_responses")
    return insights.salary_analysis(resp.current_responses(responses))


def technology_pay(spark: SparkSession, folder: str) -> DataFrame:
    """Which technologies go with higher pay: the exact median pay of each item's users, against everyone's."""
    responses, catalog, aliases = _tables(spark, folder, "survey_responses", "question_catalog", "item_aliases")
    arrays = current_item_arrays(responses, catalog, aliases, carry=("comp_yearly",))
    return stacks.technology_pay(arrays, resp.current_responses(responses.drop("cells")))


def next_technologies(spark: SparkSession, folder: str) -> DataFrame:
    """Where users of each technology want to go: the items that they want but don't use yet."""
    responses, catalog, aliases = _tables(spark, folder, "survey_responses", "question_catalog", "item_aliases")
    return stacks.next_technologies(current_item_arrays(responses, catalog, aliases))


def common_stacks(spark: SparkSession, folder: str) -> DataFrame:
    """The technology stacks of each year: all sets of items that many respondents use together."""
    responses, catalog, aliases = _tables(spark, folder, "survey_responses", "question_catalog", "item_aliases")
    path = f"{_store(spark, folder, 'technology_stacks')}/{uuid.uuid4().hex}"
    stacks.technology_stacks(responses, catalog, aliases).write.partitionBy("survey_year").parquet(path)
    return stacks.common_stacks(spark.read.schema("items ARRAY<STRING>, survey_year INT").parquet(path))


def personal_advice(
    spark: SparkSession, folder: str, profile: dict | None = None, years_code: int | None = SAMPLE_YEARS_CODE
) -> DataFrame:
    """Top items to learn next per dimension for a visitor's stack and experience (default: the sample visitor)."""
    responses, catalog, aliases = _tables(spark, folder, "survey_responses", "question_catalog", "item_aliases")
    arrays = current_item_arrays(responses, catalog, aliases, carry=("years_code", "comp_yearly"))
    chosen = SAMPLE_PROFILE if profile is None else profile
    return insights.personal_advice(arrays, stored_summary(spark, folder), chosen, years_code)


def item_momentum(spark: SparkSession, folder: str) -> DataFrame:
    """Year-over-year share changes of every item, labelled new, rising, falling or flat."""
    return insights.item_momentum(stored_summary(spark, folder))


def country_item_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Where technologies are used: each item's yearly shares among the respondents of each country."""
    responses, catalog, aliases = _tables(spark, folder, "survey_responses", "question_catalog", "item_aliases")
    return summary.country_item_shares(current_item_arrays(responses, catalog, aliases, carry=("country",)))


def balanced_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly shares as if every year had the same mix of respondents, so that changes in who answered don't look like trends."""
    responses, catalog, aliases = _tables(spark, folder, "survey_responses", "question_catalog", "item_aliases")
    return insights.balanced_shares(current_item_arrays(responses, catalog, aliases, carry=("country", "years_code")))


def catalog_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Questions missing from the catalog whose answers name known items, such as those of early surveys."""
    responses, catalog, aliases = _tables(spark, folder, "survey_responses", "question_catalog", "item_aliases")
    return legacy_headers.catalog_candidates(resp.current_responses(responses), catalog, aliases, stored_summary(spark, folder))


def admired_and_desired(spark: SparkSession, folder: str) -> DataFrame:
    """Per item and year: share of its users who want to keep it, and share of all who want it."""
    responses, catalog, aliases = _tables(spark, folder, "survey_responses", "question_catalog", "item_aliases")
    return insights.admired_and_desired(current_item_arrays(responses, catalog, aliases))
