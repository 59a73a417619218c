"""Stored tables: streaming summary with restarts, partition refresh, the current-responses upsert."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tallyloom.operators import responses as resp
from tallyloom.operators import summary
from tallyloom.plans import jobs
from tallyloom.streaming.year_counts import YearCountsUpdater, current_summary, run_year_counts_stream

TABLES = ("survey_responses", "question_catalog", "item_aliases", "survey_editions", "trend_requests", "survey_export_lines")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tallyloom-test-")


def copy_tables(source: str, target: str) -> None:
    for name in TABLES:
        shutil.copyfile(f"{source}/{name}.parquet", f"{target}/{name}.parquet")


def summary_set(df):
    return {tuple(r) for r in df.select(*summary.SUMMARY_COLUMNS).collect()}


def batch_summary(spark, folder):
    return summary_set(jobs.summary_plan(spark, folder))


def write_parts(table: pa.Table, folder: str, parts: list[pa.Table], start: int = 0) -> None:
    for i, part in enumerate(parts, start=start):
        path = f"{folder}/survey_responses_part_{i:04d}.parquet"
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def split_with_rereleases_first(table: pa.Table, pieces: int) -> list[pa.Table]:
    """Second releases first, then the rest in `pieces` slices: corrections arrive before originals."""
    second = table.filter(pc.equal(table["export_release"], 2))
    first = table.filter(pc.not_equal(table["export_release"], 2))
    size = -(-first.num_rows // pieces)
    return [second] + [first.slice(i * size, size) for i in range(pieces)]


def test_stream_matches_batch_summary_across_batches_and_restarts(spark, small_folder, scratch):
    table = pq.read_table(f"{small_folder}/survey_responses.parquet")
    parts = split_with_rereleases_first(table, 4)
    source = f"{scratch}/source"
    os.makedirs(source)
    catalog = spark.read.parquet(f"{small_folder}/question_catalog.parquet")
    aliases = spark.read.parquet(f"{small_folder}/item_aliases.parquet")
    schema = spark.read.parquet(f"{small_folder}/survey_responses.parquet").schema
    state = f"{scratch}/state"

    write_parts(table, source, parts[:2])
    run_year_counts_stream(spark, source, "survey_responses_part_*.parquet", schema, catalog, aliases, state, 1)
    write_parts(table, source, parts[2:], start=2)
    result = run_year_counts_stream(spark, source, "survey_responses_part_*.parquet", schema, catalog, aliases, state, 1)
    assert summary_set(result) == batch_summary(spark, small_folder)

    updater = YearCountsUpdater(state, catalog, aliases)
    updater(spark.read.parquet(f"{source}/survey_responses_part_0004.parquet"), 3)
    assert summary_set(current_summary(spark, state)) == batch_summary(spark, small_folder)


def test_a_stream_reads_old_answers_only_for_corrections(spark, small_folder, scratch, monkeypatch):
    """Answers of earlier batches are counted again (with weight -1) only where a new release replaces them."""
    responses = spark.read.parquet(f"{small_folder}/survey_responses.parquet")
    catalog = spark.read.parquet(f"{small_folder}/question_catalog.parquet")
    aliases = spark.read.parquet(f"{small_folder}/item_aliases.parquet")
    weights, counted = [], YearCountsUpdater._counts
    monkeypatch.setattr(YearCountsUpdater, "_counts", lambda self, rows, weight: weights.append(weight) or counted(self, rows, weight))
    updater = YearCountsUpdater(f"{scratch}/state", catalog, aliases)
    first = responses.where("export_release = 1")
    updater(first.where("response_id % 2 = 0"), 0)
    updater(first.where("response_id % 2 = 1"), 1)
    assert weights == [1, 1]
    updater(responses.where("export_release > 1"), 2)
    assert weights == [1, 1, 1, -1]
    assert summary_set(current_summary(spark, f"{scratch}/state")) == batch_summary(spark, small_folder)


def test_refresh_rewrites_only_chosen_years(spark, small_folder, scratch):
    copy_tables(small_folder, scratch)
    before = summary_set(jobs.all_dimension_summary(spark, scratch))
    assert summary_set(jobs.refresh_summary_years(spark, scratch)) == before

    aliases = pq.read_table(f"{scratch}/item_aliases.parquet")
    extra = pa.table(
        {"dimension": ["language"], "raw_name": ["Tallow"], "canonical_name": ["Tallow Lang"]}, schema=aliases.schema
    )
    pq.write_table(pa.concat_tables([aliases, extra]), f"{scratch}/item_aliases.parquet")
    after = summary_set(jobs.refresh_summary_years(spark, scratch, years=(2017,)))
    changed = {r for r in after ^ before}
    assert changed and all(r[0] == "language" and r[1] == 2017 for r in changed)
    assert any(r[2] == "Tallow Lang" for r in after)

    responses = pq.read_table(f"{scratch}/survey_responses.parquet").to_pylist()
    for row in responses:
        if row["survey_year"] == 2019:
            row["cells"] = [{"header": c["header"], "value": ";"} for c in row["cells"]]
    pq.write_table(pa.Table.from_pylist(responses, schema=pq.read_schema(f"{scratch}/survey_responses.parquet")), f"{scratch}/survey_responses.parquet")
    emptied = summary_set(jobs.refresh_summary_years(spark, scratch, years=(2019,)))
    assert not any(r[1] == 2019 for r in emptied)
    assert {r for r in emptied if r[1] != 2019} == {r for r in after if r[1] != 2019}


def test_refresh_fails_before_writing_when_a_header_is_missing(spark, small_folder, scratch):
    copy_tables(small_folder, scratch)
    before = summary_set(jobs.all_dimension_summary(spark, scratch))
    catalog = pq.read_table(f"{scratch}/question_catalog.parquet").to_pylist()
    catalog[0]["have_header"] = "NoSuchHeader"
    pq.write_table(pa.Table.from_pylist(catalog, schema=pq.read_schema(f"{scratch}/question_catalog.parquet")), f"{scratch}/question_catalog.parquet")
    with pytest.raises(ValueError, match="NoSuchHeader|missing have header"):
        jobs.refresh_summary_years(spark, scratch)
    path = jobs._store(spark, scratch, "summary")
    from tallyloom.plans.store import read_summary

    assert summary_set(read_summary(spark, path)) == before


def test_current_responses_upsert_is_idempotent(spark, small_folder, scratch):
    copy_tables(small_folder, scratch)
    first = {tuple(map(str, r)) for r in jobs.current_responses(spark, scratch).collect()}
    again = {tuple(map(str, r)) for r in jobs.current_responses(spark, scratch).collect()}
    assert first == again
    expected = {tuple(map(str, r)) for r in resp.current_responses(spark.read.parquet(f"{small_folder}/survey_responses.parquet")).collect()}
    assert first == expected


def test_request_stream_answers_each_request_once_across_restarts(spark, small_folder, scratch):
    from tallyloom.operators import requests as req
    from tallyloom.streaming.trend_requests import run_request_stream

    table = pq.read_table(f"{small_folder}/trend_requests.parquet")
    half = table.num_rows // 2
    source = f"{scratch}/requests"
    os.makedirs(source)
    pieces = [table.slice(0, half), table.slice(half), table.slice(0, half)]
    requests = spark.read.parquet(f"{small_folder}/trend_requests.parquet")
    catalog = spark.read.parquet(f"{small_folder}/question_catalog.parquet")
    stored = jobs.stored_summary(spark, small_folder)
    out = f"{scratch}/out"

    def write(i):
        path = f"{source}/trend_requests_part_{i:04d}.parquet"
        pq.write_table(pieces[i], path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))

    write(0)
    run_request_stream(spark, source, "trend_requests_part_*.parquet", requests.schema, stored, catalog.select("dimension"), out, 1)
    write(1)
    write(2)
    answers, rejected = run_request_stream(
        spark, source, "trend_requests_part_*.parquet", requests.schema, stored, catalog.select("dimension"), out, 1
    )
    screened = req.screen_requests(requests, catalog.select("dimension"))
    batch_answers = req.answer_requests(screened, stored)
    statuses = req.validate_requests(screened, batch_answers)
    key = lambda r: repr(tuple(r))
    assert sorted(answers.collect(), key=key) == sorted(batch_answers.collect(), key=key)
    assert sorted(rejected.collect(), key=key) == sorted(statuses.where("status != 'ok'").collect(), key=key)


def test_upsert_rewrites_only_the_years_it_touches(spark, small_folder, scratch):
    from pyspark.sql import functions as F

    from tallyloom.plans import store

    responses = spark.read.parquet(f"{small_folder}/survey_responses.parquet")
    root = f"{scratch}/current"
    first = responses.where(F.col("export_release") == 1)
    jobs.upsert_current_responses(spark, first, root)
    corrections = responses.where((F.col("export_release") == 2) & (F.col("survey_year") == 2021))
    merged = jobs.upsert_current_responses(spark, corrections, root)
    versions = {y.rsplit("=", 1)[1]: store.snapshot_versions(spark, y) for y in store.child_folders(spark, root, "survey_year=")}
    assert versions.pop("2021") == [1, 2]
    assert all(v == [1] for v in versions.values())
    expected = resp.current_responses(first.unionByName(corrections))
    assert {tuple(map(str, r)) for r in merged.collect()} == {tuple(map(str, r)) for r in expected.collect()}


def test_unknown_dimensions_are_errors(spark, small_folder):
    with pytest.raises(ValueError, match="valid dimensions"):
        jobs.scan_dimension(spark, small_folder, " language")
    with pytest.raises(ValueError, match="unknown dimension"):
        jobs.dimension_summary(spark, small_folder, "salary")
    assert jobs.scan_dimension(spark, small_folder, "LANGUAGE").select("dimension").distinct().collect()[0][0] == "language"


def test_command_line_runs_a_job(spark, small_folder, scratch, capsys):
    from tallyloom.__main__ import job_names, main

    assert "trend_series" in job_names() and "all_dimension_summary" in job_names()
    main(["latest_year", small_folder, "--out", f"{scratch}/latest"])
    assert spark.read.parquet(f"{scratch}/latest").count() == 7


@pytest.mark.parametrize("seed", [7, 11])
def test_stream_matches_batch_summary_for_random_arrival_orders(spark, small_folder, scratch, seed):
    import random

    table = pq.read_table(f"{small_folder}/survey_responses.parquet")
    order = list(range(table.num_rows))
    rng = random.Random(seed)
    rng.shuffle(order)
    cuts = sorted(rng.sample(range(1, table.num_rows), rng.randint(2, 5)))
    bounds = [0] + cuts + [table.num_rows]
    shuffled = table.take(order)
    parts = [shuffled.slice(a, b - a) for a, b in zip(bounds, bounds[1:])]
    source = f"{scratch}/random-{seed}"
    os.makedirs(source)
    write_parts(shuffled, source, parts)
    catalog = spark.read.parquet(f"{small_folder}/question_catalog.parquet")
    aliases = spark.read.parquet(f"{small_folder}/item_aliases.parquet")
    schema = spark.read.parquet(f"{small_folder}/survey_responses.parquet").schema
    result = run_year_counts_stream(
        spark, source, "survey_responses_part_*.parquet", schema, catalog, aliases, f"{scratch}/state-{seed}", 1
    )
    assert summary_set(result) == batch_summary(spark, small_folder)


def test_trend_documents_round_trip_to_the_trend_rows(spark, small_folder):
    from pyspark.sql import functions as F

    docs = jobs.trend_documents(spark, small_folder)
    flat = docs.select("dimension", F.inline("items")).select("dimension", "item", F.inline("points"))
    got = {tuple(r) for r in flat.collect()}
    rows = jobs.trend_series(spark, small_folder).select(
        "dimension", "item", F.col("survey_year").alias("year"), "have_ratio", "want_ratio", "have_count", "want_count", "base_count"
    )
    assert got == {tuple(r) for r in rows.collect()}
    assert docs.count() == docs.select("dimension").distinct().count()


def test_streams_read_tables_stored_as_folders(spark, small_folder, scratch):
    for name in TABLES:
        table = pq.read_table(f"{small_folder}/{name}.parquet")
        if name in ("survey_responses", "trend_requests"):
            os.makedirs(f"{scratch}/{name}.parquet")
            half = table.num_rows // 2
            pq.write_table(table.slice(0, half), f"{scratch}/{name}.parquet/part-0.parquet")
            pq.write_table(table.slice(half), f"{scratch}/{name}.parquet/part-1.parquet")
        else:
            pq.write_table(table, f"{scratch}/{name}.parquet")
    assert summary_set(jobs.stream_year_counts(spark, scratch)) == batch_summary(spark, small_folder)
    expected = {tuple(r) for r in jobs.answer_trend_requests(spark, small_folder).collect()}
    assert {tuple(r) for r in jobs.stream_trend_requests(spark, scratch).collect()} == expected


def test_changed_inputs_change_the_next_result(spark, small_folder, scratch):
    copy_tables(small_folder, scratch)
    before = jobs.summary_ratios(spark, scratch)
    assert before.select("survey_year").distinct().count() > 1
    stored = jobs.stored_summary(spark, scratch).inputFiles()
    assert jobs.stored_summary(spark, scratch).inputFiles() == stored
    table = pq.read_table(f"{scratch}/survey_responses.parquet")
    pq.write_table(table.filter(pc.equal(table["survey_year"], 2019)), f"{scratch}/survey_responses.parquet")
    catalog = pq.read_table(f"{scratch}/question_catalog.parquet")
    pq.write_table(catalog.filter(pc.equal(catalog["survey_year"], 2019)), f"{scratch}/question_catalog.parquet")
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        assert {r.survey_year for r in jobs.summary_ratios(spark, scratch).select("survey_year").collect()} == {2019}
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


@pytest.fixture(params=["static", "dynamic"])
def overwrite_mode(spark, request):
    name = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(name)
    spark.conf.set(name, request.param)
    yield request.param
    spark.conf.set(name, previous)


def keep_rows(folder: str, table: str, kept) -> None:
    """Rewrite a table with those of its rows that `kept` accepts."""
    path = f"{folder}/{table}.parquet"
    whole = pq.read_table(path)
    pq.write_table(whole.filter(pa.array([kept(r) for r in whole.to_pylist()], pa.bool_())), path)


def rows_of(df):
    return sorted(map(repr, df.collect()))


def test_earlier_results_stay_and_leave_no_trace(spark, small_folder, scratch, overwrite_mode):
    copy_tables(small_folder, scratch)
    earlier = [jobs.summary_ratios(spark, scratch), jobs.trend_documents(spark, scratch), jobs.summary_from_exports(spark, scratch), jobs.ingest_yearly_exports(spark, scratch)]
    before = [rows_of(df) for df in earlier]

    keep_rows(scratch, "question_catalog", lambda r: r["dimension"] != "database")
    keep_rows(scratch, "survey_export_lines", lambda r: "2019" in r["source_file"])
    assert {r.dimension for r in jobs.trend_documents(spark, scratch).collect()} == {r[0] for r in jobs.latest_year(spark, scratch).collect()}
    assert "database" not in {r.dimension for r in jobs.trend_documents(spark, scratch).collect()}
    assert [r.survey_year for r in jobs.ingest_yearly_exports(spark, scratch).collect()] == [2019]
    assert {r.survey_year for r in jobs.summary_from_exports(spark, scratch).collect()} == {2019}
    assert [rows_of(df) for df in earlier] == before


def test_a_refresh_lasts_until_the_tables_change(spark, small_folder, scratch):
    copy_tables(small_folder, scratch)
    before = summary_set(jobs.all_dimension_summary(spark, scratch))
    keep_rows(scratch, "survey_responses", lambda r: r["response_id"] % 2 == 0 or r["survey_year"] == 2018)
    refreshed = summary_set(jobs.refresh_summary_years(spark, scratch, years=(2019,)))
    assert {r for r in refreshed if r[1] != 2019} == {r for r in before if r[1] != 2019} and refreshed != before
    assert summary_set(jobs.stored_summary(spark, scratch)) == refreshed
    keep_rows(scratch, "item_aliases", lambda r: r["dimension"] != "language")
    assert summary_set(jobs.stored_summary(spark, scratch)) == batch_summary(spark, scratch)


def test_streams_follow_changed_tables(spark, small_folder, scratch):
    copy_tables(small_folder, scratch)

    def both_equal_the_batch():
        assert summary_set(jobs.stream_year_counts(spark, scratch)) == batch_summary(spark, scratch)
        assert rows_of(jobs.stream_trend_requests(spark, scratch)) == rows_of(jobs.answer_trend_requests(spark, scratch))

    def states():
        return len(os.listdir(jobs._store(spark, scratch, "stream_year_counts").removeprefix("file:")))

    both_equal_the_batch()
    assert states() == 1
    jobs.stream_year_counts(spark, scratch)
    assert states() == 1
    keep_rows(scratch, "survey_responses", lambda r: r["response_id"] % 2 == 0)
    both_equal_the_batch()
    keep_rows(scratch, "question_catalog", lambda r: r["dimension"] != "database")
    keep_rows(scratch, "item_aliases", lambda r: r["dimension"] != "language")
    both_equal_the_batch()


def test_many_aliases_give_the_same_rows(spark, small_folder, scratch):
    copy_tables(small_folder, scratch)
    names = ("respondent_items", "approx_item_counts", "admired_and_desired", "country_item_shares", "technology_pay", "next_technologies", "common_stacks", "personal_advice", "stream_year_counts")
    few = {name: rows_of(getattr(jobs, name)(spark, scratch)) for name in names}
    aliases = pq.read_table(f"{scratch}/item_aliases.parquet")
    unused = [f"unused spelling {i}" for i in range(50_000)]
    more = pa.table({"dimension": ["language"] * len(unused), "raw_name": unused, "canonical_name": unused[::-1]}, schema=aliases.schema)
    pq.write_table(pa.concat_tables([aliases, more]), f"{scratch}/item_aliases.parquet")
    for name in names:
        assert rows_of(getattr(jobs, name)(spark, scratch)) == few[name], name
