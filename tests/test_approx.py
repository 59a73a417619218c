"""Approximate queries stay within their stated error bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyloom.operators import summary
from tallyloom.plans import jobs


@pytest.fixture(params=["medium", "odd"])
def folder(request, medium_folder, odd_folder):
    return medium_folder if request.param == "medium" else odd_folder


def test_distinct_spellings_within_five_percent(spark, folder):
    tokens = summary.answer_tokens(jobs.harmonized_answers(spark, folder))
    exact = {(r.dimension, r.survey_year): r.n for r in tokens.groupBy("dimension", "survey_year").agg(F.count_distinct("spelling").alias("n")).collect()}
    approx = {(r.dimension, r.survey_year): r.est_spellings for r in jobs.approx_distinct_spellings(spark, folder).collect()}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n


def test_item_counts_within_one_percent_of_base(spark, folder):
    exact = {(r.dimension, r.survey_year, r.item): r for r in jobs.all_dimension_summary(spark, folder).collect()}
    approx = {(r.dimension, r.survey_year, r.item): r for r in jobs.approx_item_counts(spark, folder).collect()}
    assert set(approx) <= set(exact)
    for key, row in exact.items():
        if max(row.have_count, row.want_count) >= 0.02 * row.base_count:
            assert key in approx
    for key, row in approx.items():
        truth = exact[key]
        assert row.base_count == truth.base_count
        assert abs(row.est_have_count - truth.have_count) <= 0.01 * truth.base_count
        assert abs(row.est_want_count - truth.want_count) <= 0.01 * truth.base_count
