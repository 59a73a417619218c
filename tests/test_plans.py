"""Plan shapes the library relies on at scale, read from `explain` output."""

from __future__ import annotations

import re

from tallyloom.operators import responses as resp
from tallyloom.operators import summary, trends
from tallyloom.plans import jobs
from tallyloom.sources import exports


def _formatted(df) -> str:
    """The text `df.explain("formatted")` prints."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_summary_plan_has_no_python_and_partitioned_windows(spark, small_folder):
    responses = spark.read.parquet(f"{small_folder}/survey_responses.parquet")
    catalog = spark.read.parquet(f"{small_folder}/question_catalog.parquet")
    aliases = spark.read.parquet(f"{small_folder}/item_aliases.parquet")
    answers = resp.harmonized_answers(responses, catalog, carry=("export_release",))
    arrays = summary.keep_current_release(summary.item_arrays(answers, aliases, carry=("export_release",)), responses)
    plan = _formatted(summary.item_counts(arrays))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "partial_sum" in plan
    scans = re.findall(r"ReadSchema: (struct<.*>)", plan)
    response_scans = [s for s in scans if "response_id" in s]
    assert response_scans and all("country" not in s and "comp_yearly" not in s for s in response_scans)


def test_top_items_limits_before_the_shuffle(spark, small_folder):
    plan = _formatted(trends.top_items(jobs.stored_summary(spark, small_folder), 5))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def window_arguments(plan: str) -> list[str]:
    """The `Arguments:` line of every Window node in a formatted plan."""
    out, in_window = [], False
    for line in plan.splitlines():
        if re.match(r"\(\d+\) Window\s*$", line.strip()):
            in_window = True
        elif in_window and line.startswith("Arguments:"):
            out.append(line)
            in_window = False
    return out


def test_windows_always_have_a_partition_key(spark, small_folder):
    lines = spark.read.parquet(f"{small_folder}/survey_export_lines.parquet")
    frames = [
        jobs.dashboard_dataset(spark, small_folder),
        jobs.isolated_points(spark, small_folder),
        jobs.answer_trend_requests(spark, small_folder),
        exports.parsed_records(lines, exports.detect_file_encodings(lines)),
        jobs.item_momentum(spark, small_folder),
    ]
    seen = 0
    for df in frames:
        for args in window_arguments(_formatted(df)):
            for spec in re.findall(r"windowspecdefinition\(([^,]*)", args):
                seen += 1
                assert not is_unpartitioned(spec), args
    assert seen >= 5


def is_unpartitioned(first_spec_item: str) -> bool:
    """A window spec starts with its partition keys; an ordering or frame first means none."""
    return bool(re.search(r" (ASC|DESC)( |$)", first_spec_item)) or first_spec_item.startswith("specifiedwindowframe")


def test_the_window_check_catches_a_global_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(5).withColumn("n", F.row_number().over(Window.orderBy("id")))
    specs = [s for a in window_arguments(_formatted(df)) for s in re.findall(r"windowspecdefinition\(([^,]*)", a)]
    assert specs and all(is_unpartitioned(s) for s in specs)


def test_dimension_filter_prunes_stored_partitions(spark, small_folder):
    plan = _formatted(jobs.scan_dimension(spark, small_folder, "database"))
    assert re.search(r"PartitionFilters: \[.*\(dimension#\d+ = database\)", plan)


def test_export_lines_never_gather_by_file_alone(spark, small_folder):
    """Lines and records move by file and block, so that one huge file spreads over many tasks."""
    lines = spark.read.parquet(f"{small_folder}/survey_export_lines.parquet")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _formatted(exports.parsed_records(lines, exports.detect_file_encodings(lines)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    moved = re.findall(r"\) Exchange\s*\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\((.*), \d+\)", plan)
    wide = [keys for columns, keys in moved if re.search(r"\b(line|text|_parts)#", columns)]
    assert wide and all("block#" in keys for keys in wide), wide


def test_dropping_old_releases_leaves_the_answers_in_place(spark, small_folder):
    responses = spark.read.parquet(f"{small_folder}/survey_responses.parquet")
    catalog = spark.read.parquet(f"{small_folder}/question_catalog.parquet")
    answers = resp.harmonized_answers(responses, catalog, carry=("export_release",))
    plan = _formatted(summary.keep_current_release(answers, responses))
    moved = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert not [keys for keys in moved if "response_id" in keys or "_id#" in keys]
