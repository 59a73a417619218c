"""Pay analysis and advice against plain-Python computations on small inputs."""

from __future__ import annotations

import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tallyloom.operators import insights
from tallyloom.operators import responses as resp

ARRAYS_SCHEMA = (
    "dimension STRING, survey_year INT, response_id BIGINT, have_items ARRAY<STRING>, want_items ARRAY<STRING>, "
    "in_base BOOLEAN, years_code STRING, comp_yearly STRING"
)
SUMMARY_SCHEMA = "dimension STRING, survey_year INT, item STRING, have_count BIGINT, want_count BIGINT, base_count BIGINT"


def band(years):
    label = "unknown"
    for name, lowest in insights.EXPERIENCE_BANDS:
        if years is not None and years >= lowest:
            label = name
    return label


def years_of(text):
    if text == "Less than 1 year":
        return 0
    if text == "More than 50 years":
        return 51
    return int(text) if text is not None and text.isdigit() else None


def quantile(values, p):
    ordered = sorted(values)
    return ordered[max(0, math.ceil(p * len(ordered)) - 1)]


def test_salary_analysis_matches_python(spark, medium_folder):
    rows = pq.read_table(f"{medium_folder}/survey_responses.parquet").to_pylist()
    latest = defaultdict(int)
    for r in rows:
        latest[(r["survey_year"], r["response_id"])] = max(latest[(r["survey_year"], r["response_id"])], r["export_release"])
    groups = defaultdict(list)
    for r in rows:
        if r["export_release"] != latest[(r["survey_year"], r["response_id"])]:
            continue
        pay = int(r["comp_yearly"]) if r["comp_yearly"] is not None and r["comp_yearly"].isdigit() else None
        year, place = r["survey_year"], r["country"] if r["country"] is not None else "unknown"
        for key in ((year, "all", band(years_of(r["years_code"]))), (year, place, "all"), (year, "all", "all")):
            groups[key].append(pay)
    responses = spark.read.parquet(f"{medium_folder}/survey_responses.parquet")
    result = insights.salary_analysis(resp.current_responses(responses)).collect()
    got = {(r.survey_year, r.country, r.experience_band): r for r in result}
    assert len(got) == len(result)
    assert set(got) == set(groups)
    for key, pays in groups.items():
        known = [p for p in pays if p is not None]
        row = got[key]
        assert (row.respondents, row.reported) == (len(pays), len(known))
        if known:
            assert (row.min_pay, row.max_pay) == (min(known), max(known))
            assert row.mean_pay == pytest.approx(sum(known) / len(known))
            assert (row.p25_pay, row.median_pay, row.p75_pay) == tuple(quantile(known, p) for p in (0.25, 0.5, 0.75))


def test_advice_scores_peers_wants(spark):
    arrays = spark.createDataFrame(
        [
            ("lang", 2024, 1, ["A"], ["B", "C"], True, "6", "100"),
            ("lang", 2024, 2, ["A", "B"], ["C"], True, "7", "300"),
            ("lang", 2024, 3, ["D"], ["B"], True, "7", "500"),
            ("lang", 2024, 4, ["A"], ["B"], True, "30", "900"),
            ("lang", 2023, 5, ["A"], ["Z"], True, "6", "100"),
        ],
        ARRAYS_SCHEMA,
    )
    summary = spark.createDataFrame(
        [
            ("lang", 2023, "A", 1, 0, 1), ("lang", 2023, "B", 0, 0, 1),
            ("lang", 2024, "A", 3, 0, 4), ("lang", 2024, "B", 1, 3, 4), ("lang", 2024, "C", 0, 2, 4), ("lang", 2024, "D", 1, 0, 4),
        ],
        SUMMARY_SCHEMA,
    )
    rows = insights.personal_advice(arrays, summary, {"lang": ["A"]}, years_code=5).orderBy("rank").collect()
    assert [(r.item, r.peer_respondents, r.peer_want_share) for r in rows] == [("C", 2, 1.0), ("B", 2, 0.5)]
    b = rows[1]
    assert b.overall_want_share == 0.75 and b.lift == pytest.approx(0.5 / 0.75)
    assert b.user_median_pay == 300 and b.peer_median_pay == 100
