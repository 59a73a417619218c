"""Every exact job equals its independently written DuckDB reference query."""

from __future__ import annotations

import pytest

from tallyloom.operators.reference_sql import REFERENCE_SQL
from tallyloom.plans import jobs

from compare import assert_same_rows

JOBS = {
    "current_responses": jobs.current_responses,
    "harmonized_answers": jobs.harmonized_answers,
    "respondent_items": jobs.respondent_items,
    "base_counts": jobs.base_counts,
    "all_dimension_summary": jobs.all_dimension_summary,
    "dimension_summary": jobs.dimension_summary,
    "refresh_summary_years": jobs.refresh_summary_years,
    "summary_ratios": jobs.summary_ratios,
    "scan_dimension": jobs.scan_dimension,
    "cell_null_profile": jobs.cell_null_profile,
    "validate_catalog_headers": jobs.validate_catalog_headers,
    "submission_window_check": jobs.submission_window_check,
    "latest_year": jobs.latest_year,
    "latest_year_slice": jobs.latest_year_slice,
    "top_items": jobs.top_items,
    "trends": jobs.trend_series,
    "named_item_trends": jobs.named_item_trends,
    "ranked_series": jobs.ranked_series,
    "year_axis": jobs.year_axis,
    "isolated_points": jobs.isolated_points,
    "dashboard_dataset": jobs.dashboard_dataset,
    "chart_peaks": jobs.chart_peaks,
    "percent_labels": jobs.percent_labels,
    "spelling_inventory": jobs.spelling_inventory,
    "alias_candidates": jobs.alias_candidates,
    "answer_trend_requests": jobs.answer_trend_requests,
    "validate_trend_requests": jobs.validate_trend_requests,
    "stream_year_counts": jobs.stream_year_counts,
    "stream_trend_requests": jobs.stream_trend_requests,
    "item_momentum": jobs.item_momentum,
    "admired_and_desired": jobs.admired_and_desired,
    "country_item_shares": jobs.country_item_shares,
    "trend_requests_by_metric": jobs.trend_requests_by_metric,
    "technology_pay": jobs.technology_pay,
    "next_technologies": jobs.next_technologies,
    "balanced_shares": jobs.balanced_shares,
    "catalog_candidates": jobs.catalog_candidates,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, medium_folder, name):
    assert_same_rows(JOBS[name](spark, medium_folder), medium_folder, REFERENCE_SQL[name])


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql_on_odd_rows(spark, odd_folder, name):
    assert_same_rows(JOBS[name](spark, odd_folder), odd_folder, REFERENCE_SQL[name])
