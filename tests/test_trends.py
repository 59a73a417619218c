"""Trend queries and chart shaping on a small hand-built summary.

Cells are have/want counts; 2022 is absent on purpose.

| year | base | A       | B     | C       | D    | E      |
| 2019 | 100  | 50/40   | 30/10 | -       | 10/5 | -      |
| 2020 | 200  | 120/100 | -     | -       | -    | -      |
| 2021 | 100  | 70/60   | 20/15 | -       | 8/4  | 0/5    |
| 2023 | 400  | 300/280 | -     | 100/200 | 4/0  | 40/80  |
| 2024 | 200  | 190/150 | 80/20 | 120/180 | -    | 80/100 |
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyloom.functions.labels import percent_label, percent_label_whole
from tallyloom.operators import shaping, trends
from tallyloom.operators.requests import answer_requests, screen_requests, validate_requests

SUMMARY_SCHEMA = "dimension STRING, survey_year INT, item STRING, have_count BIGINT, want_count BIGINT, base_count BIGINT"
BASES = {2019: 100, 2020: 200, 2021: 100, 2023: 400, 2024: 200}
CELLS = {
    "A": {2019: (50, 40), 2020: (120, 100), 2021: (70, 60), 2023: (300, 280), 2024: (190, 150)},
    "B": {2019: (30, 10), 2021: (20, 15), 2024: (80, 20)},
    "C": {2023: (100, 200), 2024: (120, 180)},
    "D": {2019: (10, 5), 2021: (8, 4), 2023: (4, 0)},
    "E": {2021: (0, 5), 2023: (40, 80), 2024: (80, 100)},
}


@pytest.fixture(scope="module")
def summary(spark):
    rows = [("lang", y, item, h, w, BASES[y]) for item, years in CELLS.items() for y, (h, w) in years.items()]
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def items_of(df):
    return sorted({r.item for r in df.select("item").collect()})


def test_top_items_break_ties_by_name(summary):
    rows = trends.top_items(summary, 3).orderBy("rank").collect()
    assert [(r.rank, r.item, r.survey_year) for r in rows] == [(1, "A", 2024), (2, "C", 2024), (3, "B", 2024)]


def test_gate_after_top_n_without_backfill(summary):
    assert items_of(trends.trends(summary, 2)) == ["A"]
    assert items_of(trends.trends(summary, 4)) == ["A", "B", "E"]


def test_named_items_exact_and_gated(summary):
    d = trends.named_item_trends(summary, "lang", ["D", "D", "zzz"])
    assert items_of(d) == ["D"] and d.count() == 3
    assert trends.named_item_trends(summary, "lang", ["C"]).count() == 0
    assert trends.named_item_trends(summary, "lang", ["a"]).count() == 0


def test_ratios(summary, spark):
    a = trends.trends(summary, 1).where("survey_year = 2024").first()
    assert (a.have_ratio, a.want_ratio) == (0.95, 0.75)
    zero = spark.createDataFrame([("lang", 2020, "Z", 0, 0, 0)], SUMMARY_SCHEMA)
    from tallyloom.operators.summary import with_ratios

    z = with_ratios(zero).first()
    assert (z.have_ratio, z.want_ratio) == (0.0, 0.0)


def test_invalid_requests_raise(summary):
    for n in (0, 51):
        with pytest.raises(ValueError):
            trends.trends(summary, n)
    with pytest.raises(ValueError, match="valid dimensions: lang"):
        trends.resolve_dimension(" lang", ["lang"])
    assert trends.resolve_dimension("LANG", ["lang"]) == "lang"


def series_abde(summary):
    return trends.named_item_trends(summary, "lang", ["A", "B", "D", "E"])


@pytest.mark.parametrize(
    "as_of,year,order",
    [(2027, 2024, "ABED"), (2023, 2023, "AEDB"), (2022, 2021, "ABDE"), (2000, 2024, "ABED")],
)
def test_ranking_by_as_of_year(summary, as_of, year, order):
    rows = shaping.ranked_series(series_abde(summary), as_of).orderBy("rank").collect()
    assert "".join(r.item for r in rows) == order
    assert {r.as_of_year for r in rows} == {year}
    assert [r.slot for r in rows] == [0, 1, 2, 3]
    assert [r.selected for r in rows] == [True, True, True, False]


def test_year_axis_and_matrix_gaps(summary):
    series = series_abde(summary)
    axis = shaping.year_axis(series).orderBy("survey_year").collect()
    assert [(r.survey_year, r.position) for r in axis] == [(2019, 0), (2020, 1), (2021, 2), (2023, 3), (2024, 4)]
    grid = shaping.dashboard_dataset(series, 2027)
    b = grid.where("item = 'B'").orderBy("survey_year").collect()
    assert [r.value for r in b] == [0.3, None, 0.2, None, 0.4]
    matrix = shaping.comparison_matrix(grid, "lang").collect()
    assert [r["B"] for r in matrix] == [0.3, None, 0.2, None, 0.4]


def test_isolated_points_use_axis_positions(summary):
    series = series_abde(summary)
    got = {(r.item, r.survey_year) for r in shaping.isolated_points(series).collect()}
    assert got == {("B", 2019), ("B", 2021), ("B", 2024), ("D", 2019)}
    grid = shaping.dashboard_dataset(series, 2027)
    assert {(r.item, r.survey_year) for r in grid.where("is_isolated").collect()} == got
    only_b = trends.named_item_trends(summary, "lang", ["B"])
    assert shaping.isolated_points(only_b).count() == 0


def test_padded_peak(summary):
    series = series_abde(summary)
    grid = shaping.dashboard_dataset(series, 2027)
    assert {r.y_max for r in grid.collect()} == {1.0}
    only_b = trends.named_item_trends(summary, "lang", ["B"])
    peak = {r.y_max for r in shaping.dashboard_dataset(only_b, 2027).collect()}
    assert len(peak) == 1 and abs(peak.pop() - 0.432) < 1e-12
    peaks = {(r.metric, r.peak) for r in shaping.chart_peaks(only_b, shaping.ranked_series(only_b, 2027)).collect()}
    assert peaks == {("have", 0.4), ("want", 0.15)}


def test_percent_labels(spark):
    df = spark.createDataFrame([(0.0015,), (0.0625,), (0.125,), (1.0,), (0.0,), (0.0035,)], "r DOUBLE")
    got = [(r[0], r[1]) for r in df.select(percent_label("r"), percent_label_whole("r")).collect()]
    assert got == [("0.1%", "0%"), ("6.3%", "6%"), ("12.5%", "13%"), ("100.0%", "100%"), ("0.0%", "0%"), ("0.4%", "0%")]


def test_documents_nest_items_and_points_in_order(summary):
    doc = trends.trend_documents(trends.trends(summary, 4)).first()
    assert [i.item for i in doc["items"]] == ["A", "B", "E"]
    assert [p.year for p in doc["items"][0].points] == [2019, 2020, 2021, 2023, 2024]


def test_requests_are_screened_then_answered_once(spark, summary):
    requests = spark.createDataFrame(
        [
            (1, "LANG", None, None),
            (1, "LANG", None, None),
            (2, "lang", ["D", "D", "zzz"], 3),
            (3, "lang", None, 0),
            (4, " lang", None, None),
            (5, "lang", ["C"], None),
            (6, "lang", [], 4),
        ],
        "request_id BIGINT, dimension STRING, items ARRAY<STRING>, top_n INT",
    )
    screened = screen_requests(requests, spark.createDataFrame([("lang",)], "dimension STRING"))
    answers = answer_requests(screened, summary)
    status = {r.request_id: (r.status, r.series) for r in validate_requests(screened, answers).collect()}
    assert status == {
        1: ("ok", 3),
        2: ("ok", 1),
        3: ("bad_top_n", 0),
        4: ("bad_dimension", 0),
        5: ("no_data", 0),
        6: ("ok", 3),
    }
    per_request = {r.request_id: r.n for r in answers.groupBy("request_id").agg(F.count_distinct("item").alias("n")).collect()}
    assert per_request == {1: 3, 2: 1, 6: 3}


def test_matrix_names_colliding_in_case_get_their_rank(spark):
    series = spark.createDataFrame(
        [("lang", y, item, 0.5, 0.1, 1, 1, 2) for item in ("Go", "go") for y in (2019, 2020, 2021)],
        "dimension STRING, survey_year INT, item STRING, have_ratio DOUBLE, want_ratio DOUBLE, have_count BIGINT, want_count BIGINT, base_count BIGINT",
    )
    grid = shaping.dashboard_dataset(series, 2027)
    matrix = shaping.comparison_matrix(grid, "lang")
    assert matrix.columns == ["survey_year", "Go", "go #2"]
    assert [tuple(r) for r in matrix.collect()] == [(2019, 0.5, 0.5), (2020, 0.5, 0.5), (2021, 0.5, 0.5)]


def test_compared_series_can_be_named(summary):
    series = trends.trends(summary, 5)
    names = sorted({r.item for r in series.collect()})
    chosen = [names[-1], "no such item"]
    grid = shaping.dashboard_dataset(series, 2026, selected=chosen)
    assert {r.item for r in grid.where("selected").collect()} == {names[-1]}
    first = shaping.ranked_series(series, 2026, selected=[])
    assert first.where("selected").count() == 0
