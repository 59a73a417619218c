"""Counting rules on small hand-built rows: blanks, splitting, aliasing, de-duplication, drift."""

from __future__ import annotations

import datetime as dt

import pytest

from tallyloom.operators import responses as resp
from tallyloom.operators import summary

RESPONSES_SCHEMA = (
    "response_id BIGINT, survey_year INT, export_release INT, submitted_at TIMESTAMP, country STRING, "
    "years_code STRING, comp_yearly STRING, cells ARRAY<STRUCT<header: STRING, value: STRING>>"
)
ANSWERS_SCHEMA = "dimension STRING, survey_year INT, response_id BIGINT, have_raw STRING, want_raw STRING"
ALIASES_SCHEMA = "dimension STRING, raw_name STRING, canonical_name STRING"
CATALOG_SCHEMA = "dimension STRING, survey_year INT, have_header STRING, want_header STRING"

LANGUAGE_ALIASES = [
    ("language", "HTML", "HTML/CSS"),
    ("language", "CSS", "HTML/CSS"),
    ("language", "VBA", "VB6"),
    ("language", "Visual Basic 6", "VB6"),
    ("language", "Other(s):", "Other"),
]


def response_rows(spark, rows):
    """Response rows from (response_id, year, release, {header: value}) tuples."""
    when = dt.datetime(2020, 5, 10)
    data = [(rid, year, release, when, None, None, None, [(h, v) for h, v in cells.items()]) for rid, year, release, cells in rows]
    return spark.createDataFrame(data, RESPONSES_SCHEMA)


def summary_set(df):
    return {tuple(r) for r in df.select(*summary.SUMMARY_COLUMNS).collect()}


def test_multiselect_counting_rules(spark):
    answers = spark.createDataFrame(
        [
            ("language", 2020, 1, "Python;HTML;CSS", "Rust; Python "),
            ("language", 2020, 2, "Python;Python;;", None),
            ("language", 2020, 3, None, "Go"),
            ("language", 2020, 4, None, None),
            ("language", 2020, 5, "   ", "\t"),
            ("language", 2020, 6, ";", None),
            ("language", 2020, 7, "python;VBA;Visual Basic 6", "Other(s):"),
            ("language", 2020, 8, "\xa0Go　", "Go"),
        ],
        ANSWERS_SCHEMA,
    )
    aliases = spark.createDataFrame(LANGUAGE_ALIASES, ALIASES_SCHEMA)
    got = summary_set(summary.build_summary(answers, aliases))
    expected = {
        ("language", 2020, item, have, want, 6)
        for item, have, want in [
            ("Go", 1, 2),
            ("HTML/CSS", 1, 0),
            ("Other", 0, 1),
            ("Python", 2, 1),
            ("Rust", 0, 1),
            ("VB6", 1, 0),
            ("python", 1, 0),
        ]
    }
    assert got == expected


def test_identical_rows_each_count_and_year_without_items_has_no_rows(spark):
    answers = spark.createDataFrame(
        [
            ("language", 2021, 1, "Go", None),
            ("language", 2021, 1, "Go", None),
            ("language", 2022, 2, ";", None),
        ],
        ANSWERS_SCHEMA,
    )
    aliases = spark.createDataFrame([], ALIASES_SCHEMA)
    assert summary_set(summary.build_summary(answers, aliases)) == {("language", 2021, "Go", 2, 0, 2)}


def test_separator_is_literal(spark):
    answers = spark.createDataFrame([("language", 2021, 1, "C.C++.Go", None)], ANSWERS_SCHEMA)
    aliases = spark.createDataFrame([], ALIASES_SCHEMA)
    got = summary_set(summary.build_summary(answers, aliases, separator="."))
    assert got == {("language", 2021, n, 1, 0, 1) for n in ("C", "C++", "Go")}


def test_schema_drift_and_aliases_stay_in_their_dimension(spark):
    responses = response_rows(
        spark,
        [
            (1, 2017, 1, {"HaveWorkedFramework": "React;Node.js", "WantWorkFramework": "React"}),
            (2, 2019, 1, {"WebFrameWorkedWith": "React.js", "WebFrameDesireNextYear": None}),
            (3, 2019, 1, {"WebFrameWorkedWith": "NA", "WebFrameDesireNextYear": "Angular/Angular.js"}),
            (4, 2021, 1, {"WebframeHaveWorkedWith": "React.js;React;HTML", "WebframeWantToWorkWith": "React.js"}),
        ],
    )
    catalog = spark.createDataFrame(
        [
            ("webframe", 2017, "HaveWorkedFramework", "WantWorkFramework"),
            ("webframe", 2019, "WebFrameWorkedWith", "WebFrameDesireNextYear"),
            ("webframe", 2021, "WebframeHaveWorkedWith", "WebframeWantToWorkWith"),
        ],
        CATALOG_SCHEMA,
    )
    aliases = spark.createDataFrame(
        LANGUAGE_ALIASES + [("webframe", "React.js", "React"), ("webframe", "Angular/Angular.js", "AngularJS")], ALIASES_SCHEMA
    )
    answers = resp.harmonized_answers(resp.current_responses(responses), catalog)
    got = summary_set(summary.build_summary(answers, aliases))
    assert got == {
        ("webframe", 2017, "Node.js", 1, 0, 1),
        ("webframe", 2017, "React", 1, 1, 1),
        ("webframe", 2019, "AngularJS", 0, 1, 2),
        ("webframe", 2019, "React", 1, 0, 2),
        ("webframe", 2021, "HTML", 1, 0, 1),
        ("webframe", 2021, "React", 1, 1, 1),
    }


def test_missing_catalogued_header_fails_naming_it(spark):
    responses = response_rows(spark, [(1, 2019, 1, {"WebFrameWorkedWith": "React"})])
    catalog = spark.createDataFrame([("webframe", 2019, "WebFrameWorkedWith", "WebFrameDesireNextYear")], CATALOG_SCHEMA)
    validation = resp.validate_catalog_headers(responses, catalog)
    assert [tuple(r) for r in validation.collect()] == [("webframe", 2019, True, False, False)]
    with pytest.raises(ValueError, match="webframe 2019: missing want header WebFrameDesireNextYear$"):
        resp.require_catalog_headers(responses, catalog)


def test_header_match_is_case_sensitive(spark):
    responses = response_rows(spark, [(1, 2020, 1, {"WebFrameWorkedWith": "x", "WebframeDesireNextYear": "y"})])
    catalog = spark.createDataFrame([("webframe", 2020, "WebframeWorkedWith", "WebframeDesireNextYear")], CATALOG_SCHEMA)
    assert [tuple(r) for r in resp.validate_catalog_headers(responses, catalog).collect()] == [
        ("webframe", 2020, False, True, False)
    ]


def test_latest_release_wins_and_merge_is_idempotent(spark):
    first = response_rows(
        spark,
        [
            (1, 2020, 1, {"h": "a"}),
            (1, 2020, 1, {"h": "a"}),
            (2, 2020, 1, {"h": "b"}),
            (1, 2021, 1, {"h": "c"}),
        ],
    )
    second = response_rows(spark, [(1, 2020, 2, {"h": "a2"}), (2, 2020, 1, {"h": "b"})])

    def cells(df):
        return sorted((r.survey_year, r.response_id, r.export_release, r.cells[0].value) for r in df.collect())

    current = resp.current_responses(first)
    assert cells(current) == [(2020, 1, 1, "a"), (2020, 1, 1, "a"), (2020, 2, 1, "b"), (2021, 1, 1, "c")]
    merged = resp.merge_releases(current, second)
    assert cells(merged) == [(2020, 1, 2, "a2"), (2020, 2, 1, "b"), (2021, 1, 1, "c")]
    assert cells(resp.merge_releases(merged, second)) == cells(merged)
    assert cells(resp.merge_releases(merged, first)) == cells(merged)


def test_null_profile_counts_markers_blanks_and_answers(spark):
    responses = response_rows(
        spark,
        [
            (1, 2020, 1, {"h": None}),
            (2, 2020, 1, {"h": "NA"}),
            (3, 2020, 1, {"h": "　 "}),
            (4, 2020, 1, {"h": "NA;Go"}),
            (5, 2020, 1, {"h": ""}),
        ],
    )
    assert [tuple(r) for r in resp.cell_null_profile(responses).collect()] == [(2020, "h", 5, 3, 1, 1)]


def test_spellings_before_aliasing(spark):
    answers = spark.createDataFrame(
        [("language", 2019, 1, "HTML;HTML; Go", None), ("language", 2021, 2, None, "CSS")], ANSWERS_SCHEMA
    )
    aliases = spark.createDataFrame(LANGUAGE_ALIASES, ALIASES_SCHEMA)
    got = {tuple(r) for r in summary.spelling_inventory(answers, aliases).collect()}
    assert got == {
        ("language", "HTML", "HTML/CSS", True, 2, 2019, 2019),
        ("language", "Go", "Go", False, 1, 2019, 2019),
        ("language", "CSS", "HTML/CSS", True, 1, 2021, 2021),
    }


def test_alias_candidates_pair_folded_names_both_ways(spark):
    rows = spark.createDataFrame(
        [
            ("language", 2020, "Node.js", 3, 1, 10),
            ("language", 2021, "node js", 1, 0, 10),
            ("language", 2021, "Go", 1, 0, 10),
            ("language", 2021, "...", 1, 0, 10),
            ("database", 2021, "NODE-JS", 1, 1, 10),
        ],
        "dimension STRING, survey_year INT, item STRING, have_count BIGINT, want_count BIGINT, base_count BIGINT",
    )
    got = {tuple(r) for r in summary.alias_candidates(rows).collect()}
    assert got == {
        ("language", "Node.js", "node js", "nodejs", 3, 1),
        ("language", "node js", "Node.js", "nodejs", 1, 0),
    }


@pytest.mark.parametrize("n", [60, 4000])
def test_estimated_counts_cover_every_respondent(spark, n):
    answers = spark.createDataFrame(
        [("language", 2020, i, "Go;Rust" if i % 2 else "Go", "Zig" if i % 3 == 0 else None) for i in range(n)], ANSWERS_SCHEMA
    )
    approx = summary.approx_item_counts(answers, spark.createDataFrame([], ALIASES_SCHEMA)).collect()
    expected = {"Go": (n, 0), "Rust": (n // 2, 0), "Zig": (0, -(-n // 3))}
    assert {r.item for r in approx} == set(expected)
    for r in approx:
        assert r.base_count == n
        assert abs(r.est_have_count - expected[r.item][0]) <= 0.01 * n and abs(r.est_want_count - expected[r.item][1]) <= 0.01 * n


def test_join_path_for_large_alias_tables_matches_map_path(spark, medium_folder):
    responses = spark.read.parquet(f"{medium_folder}/survey_responses.parquet")
    catalog = spark.read.parquet(f"{medium_folder}/question_catalog.parquet")
    aliases = spark.read.parquet(f"{medium_folder}/item_aliases.parquet")
    answers = resp.harmonized_answers(resp.current_responses(responses), catalog)
    by_map = summary_set(summary.build_summary(answers, aliases))
    by_join = summary_set(summary.build_summary(answers, aliases, max_broadcast_aliases=0))
    assert by_join == by_map


def test_release_filter_on_derived_rows_matches_filter_on_responses(spark, medium_folder):
    responses = spark.read.parquet(f"{medium_folder}/survey_responses.parquet")
    catalog = spark.read.parquet(f"{medium_folder}/question_catalog.parquet")
    aliases = spark.read.parquet(f"{medium_folder}/item_aliases.parquet")
    first = resp.harmonized_answers(resp.current_responses(responses), catalog)
    late = resp.harmonized_answers(responses, catalog, carry=("export_release",))
    arrays = summary.keep_current_release(summary.item_arrays(late, aliases, carry=("export_release",)), responses)
    assert summary_set(summary.summarize_items(arrays)) == summary_set(summary.build_summary(first, aliases))


def test_submission_window_bounds_are_inclusive(spark):
    opens, closes = dt.datetime(2020, 5, 1), dt.datetime(2020, 5, 28)
    editions = spark.createDataFrame(
        [(2020, opens, closes, "survey_results_2020.csv")],
        "survey_year INT, opens_at TIMESTAMP, closes_at TIMESTAMP, export_file STRING",
    )
    when = [
        opens,
        closes,
        closes + dt.timedelta(microseconds=1),
        closes + dt.timedelta(days=2, seconds=3, microseconds=900_000),
        opens - dt.timedelta(seconds=1),
    ]
    rows = [(i, 2020, 1, t, None, None, None, []) for i, t in enumerate(when)] + [(9, 2019, 1, opens, None, None, None, [])]
    responses = spark.createDataFrame(rows, RESPONSES_SCHEMA)
    got = {r.survey_year: tuple(r)[1:] for r in resp.submission_window_check(responses, editions).collect()}
    assert got == {2020: (True, 5, 1, 2, 2, 2 * 86400 + 3), 2019: (False, 1, 0, 1, 0, None)}


def test_summary_of_many_aliases_joins_them(spark, tmp_path):
    """50,000 aliases are joined to the tokens, not sought one by one for each."""
    from tallyloom.plans import jobs

    cells = "array(struct('Have' AS header, concat('raw', id, ';raw', id + 1) AS value), struct('Want' AS header, 'Plain' AS value))"
    responses = spark.range(20_000).selectExpr("2024 AS survey_year", "id AS response_id", "1 AS export_release", f"{cells} AS cells")
    responses.write.parquet(f"{tmp_path}/survey_responses.parquet")
    catalog = spark.sql("SELECT 'lang' AS dimension, 2024 AS survey_year, 'Have' AS have_header, 'Want' AS want_header")
    catalog.write.parquet(f"{tmp_path}/question_catalog.parquet")
    aliases = spark.range(50_000).selectExpr("'lang' AS dimension", "concat('raw', id) AS raw_name", "concat('name', id % 2) AS canonical_name")
    aliases.write.parquet(f"{tmp_path}/item_aliases.parquet")
    rows = {tuple(r) for r in jobs.summary_plan(spark, str(tmp_path)).collect()}
    everyone = 20_000
    assert rows == {("lang", 2024, "name0", everyone, 0, everyone), ("lang", 2024, "name1", everyone, 0, everyone), ("lang", 2024, "Plain", 0, everyone, everyone)}


def test_a_name_counts_once_however_many_of_its_spellings_an_answer_holds(spark):
    answers = spark.createDataFrame(
        [
            ("language", 2020, 1, "HTML;CSS;HTML/CSS", "CSS"),
            ("language", 2020, 2, "HTML/CSS; HTML/CSS", "HTML;HTML/CSS"),
            ("language", 2020, 3, "Old;New", "Newest;New"),
            ("database", 2020, 3, "HTML;CSS", None),
        ],
        ANSWERS_SCHEMA,
    )
    # Aliases apply once: Old counts as New, while New itself counts as Newest.
    chained = [("language", "Old", "New"), ("language", "New", "Newest")]
    aliases = spark.createDataFrame(LANGUAGE_ALIASES + chained, ALIASES_SCHEMA)
    expected = {
        ("language", 2020, "HTML/CSS", 2, 2, 3),
        ("language", 2020, "New", 1, 0, 3),
        ("language", 2020, "Newest", 1, 1, 3),
        ("database", 2020, "HTML", 1, 0, 1),
        ("database", 2020, "CSS", 1, 0, 1),
    }
    assert summary_set(summary.build_summary(answers, aliases)) == expected
    assert summary_set(summary.build_summary(answers, aliases, max_broadcast_aliases=0)) == expected
    assert summary_set(summary.summarize_items(summary.item_arrays(answers, aliases))) == expected
    plain = summary_set(summary.build_summary(answers, aliases.limit(0)))
    assert ("language", 2020, "CSS", 1, 1, 3) in plain and ("language", 2020, "HTML/CSS", 2, 1, 3) in plain


@pytest.mark.parametrize("max_lookup", [0, 1, 10])
def test_current_releases_are_kept_for_any_number_of_rereleased_respondents(spark, max_lookup):
    schema = "survey_year INT, response_id BIGINT, export_release INT"
    rows = [(2020, 1, 1), (2020, 1, 2), (2020, 1, 2), (2021, 1, 1), (2020, 2, 3), (2021, 3, 1), (2021, 3, 4), (2021, 3, 2), (2021, None, 1)]
    responses = spark.createDataFrame(rows, schema)
    kept = summary.keep_current_release(responses, responses, max_lookup)
    assert sorted(tuple(r) for r in kept.collect()) == [(2020, 1, 2), (2020, 1, 2), (2020, 2, 3), (2021, 1, 1), (2021, 3, 4)]
