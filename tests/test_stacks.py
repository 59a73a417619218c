"""Common stacks, next technologies and pay against plain-Python versions."""

from __future__ import annotations

import itertools
import math
import random
import statistics
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tallyloom.functions.text import NULL_MARKERS
from tallyloom.operators import stacks
from tallyloom.plans import jobs

import brute_force

ARRAYS = "dimension STRING, survey_year INT, response_id BIGINT, have_items ARRAY<STRING>, want_items ARRAY<STRING>, comp_yearly STRING"


def frequent_sets(rows: list[frozenset], needed: int) -> dict[frozenset, int]:
    """All sets of items that at least `needed` rows hold, grown one item at a time."""
    found = {}
    level = {frozenset([item]) for row in rows for item in row}
    while level:
        counts = {s: sum(s <= row for row in rows) for s in level}
        kept = {s: n for s, n in counts.items() if n >= needed}
        found |= kept
        singles = {item for s in kept for item in s}
        level = {s | {item} for s in kept for item in singles - s}
        level = {s for s in level if all(s - {item} in kept for item in s)}
    return found


def expected_stacks(by_year: dict[int, list[frozenset]]) -> dict[tuple, tuple]:
    out = {}
    for year, rows in by_year.items():
        found = frequent_sets(rows, max(5, math.ceil(len(rows) / 20)))
        for items, n in found.items():
            if len(items) > 1:
                lift = n / len(rows) / math.prod(found[frozenset([i])] / len(rows) for i in items)
                out[year, ";".join(sorted(items))] = (len(items), n, len(rows), n / len(rows), pytest.approx(lift))
    return out


def found_stacks(df) -> dict[tuple, tuple]:
    return {(r.survey_year, r.stack): tuple(r)[2:] for r in df.collect()}


def test_common_stacks_of_every_size(spark):
    chance = random.Random(8)
    by_year = {
        2020: [frozenset(f"x:{i}" for i in range(9) if chance.random() < 0.8) or frozenset(["x:0"]) for _ in range(60)],
        2021: [frozenset(["a:1", "b:1"])] * 5 + [frozenset(["a:1"])] * 95,
        2022: [frozenset(["a:1", "b:1"])] * 4,
    }
    rows = [(year, sorted(items)) for year, stack in by_year.items() for items in stack]
    got = found_stacks(stacks.common_stacks(spark.createDataFrame(rows, "survey_year INT, items ARRAY<STRING>")))
    assert got == expected_stacks(by_year)
    assert (2021, "a:1;b:1") in got and not [key for key in got if key[0] == 2022]
    for (year, stack), (size, respondents, *_) in got.items():
        for part in itertools.combinations(stack.split(";"), size - 1) if size > 2 else ():
            assert got[year, ";".join(part)][1] >= respondents


def test_no_stacks(spark):
    assert stacks.common_stacks(spark.createDataFrame([], "survey_year INT, items ARRAY<STRING>")).collect() == []


@pytest.mark.parametrize("name", ["small_folder", "odd_folder"])
def test_common_stacks_of_responses(spark, name, request):
    folder = request.getfixturevalue(name)

    def read(table: str) -> list[dict]:
        return pq.read_table(f"{folder}/{table}.parquet").to_pylist()

    responses, aliases = read("survey_responses"), defaultdict(dict)
    for a in read("item_aliases"):
        aliases[a["dimension"]][a["raw_name"]] = a["canonical_name"]
    headers = {(q["survey_year"], q["dimension"]): q["have_header"] for q in read("question_catalog")}
    latest = Counter()
    for r in responses:
        latest[r["survey_year"], r["response_id"]] = max(latest[r["survey_year"], r["response_id"]], r["export_release"])
    by_year = defaultdict(list)
    for r in responses:
        if r["export_release"] == latest[r["survey_year"], r["response_id"]]:
            items = set()
            for (year, dimension), header in headers.items():
                values = [c["value"] for c in r["cells"] if c["header"] == header] if year == r["survey_year"] else []
                if values and values[0] is not None and values[0] not in NULL_MARKERS:
                    tokens = filter(None, map(brute_force.strip, values[0].split(";")))
                    items |= {f"{dimension}:{aliases[dimension].get(t, t)}" for t in tokens}
            if items:
                by_year[r["survey_year"]].append(frozenset(items))
    assert found_stacks(jobs.common_stacks(spark, folder)) == expected_stacks(by_year)


def test_stacks_leave_out_superseded_releases_without_moving_cells(spark):
    rows = [(2020, 1, 1, [("H", "A;B")]), (2020, 1, 2, [("H", "B; C")]), (2020, 2, 1, [("H", "A")]), (2020, 3, 1, [("H", None)])]
    schema = "survey_year INT, response_id BIGINT, export_release INT, cells ARRAY<STRUCT<header: STRING, value: STRING>>"
    catalog = spark.createDataFrame([("x", 2020, "H", "W")], "dimension STRING, survey_year INT, have_header STRING, want_header STRING")
    aliases = spark.createDataFrame([("x", "C", "D")], "dimension STRING, raw_name STRING, canonical_name STRING")
    found = stacks.technology_stacks(spark.createDataFrame(rows, schema), catalog, aliases)
    assert sorted(r["items"] for r in found.collect()) == [["x:A"], ["x:B", "x:D"]]
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(found._jdf.queryExecution(), "formatted")
    moved = [part for part in plan.split("\n\n") if ") Exchange" in part]
    assert moved and not [part for part in moved if "cells" in part]


def test_next_technologies_count_each_copy_once(spark):
    row = ("language", 2020, 1, ["A", "B"], ["B", "C"], None)
    rows = [row, row, ("language", 2020, 2, ["A"], [], None), ("language", 2020, 3, [], ["A"], None)]
    got = {tuple(r) for r in stacks.next_technologies(spark.createDataFrame(rows, ARRAYS)).collect()}
    assert got == {("language", 2020, "A", "C", 2, 3, 2 / 3), ("language", 2020, "B", "C", 2, 2, 1.0)}


def test_medians_equal_python(spark):
    chance = random.Random(5)
    rows = [(key, chance.choice([None, 0, 7, 7, 12, 10**12, chance.randrange(50)])) for key in range(30) for _ in range(key + 1)]
    values = defaultdict(list)
    for key, value in rows:
        if value is not None:
            values[key].append(value)
    got = {r.key: (r.n, r.median) for r in stacks.exact_medians(spark.createDataFrame(rows, "key INT, value BIGINT"), ["key"], "value").collect()}
    assert got == {key: (len(v), statistics.median(v)) for key, v in values.items()}


def test_pay_of_a_year_without_pay_has_no_ratio(spark):
    arrays = spark.createDataFrame([("language", 2020, 1, ["A"], [], "0"), ("language", 2021, 1, ["A"], [], "NA")], ARRAYS)
    everyone = spark.createDataFrame([(2020, "0"), (2020, "NA"), (2021, "NA")], "survey_year INT, comp_yearly STRING")
    assert [tuple(r) for r in stacks.technology_pay(arrays, everyone).collect()] == [("language", 2020, "A", 1, 0.0, None)]
