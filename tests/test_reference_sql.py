"""Every job with a reference statement in SQL returns the same rows as DuckDB."""

import pytest

from searchpulse.plans import jobs
from searchpulse.plans.reference_sql import REFERENCE_SQL

from .compare import assert_same_rows, duck, duck_rows, spark_rows
from .conftest import data_dir

JOBS = {
    "daily_search_counts": jobs.daily_search_counts_job,
    "interest_over_time": jobs.interest_over_time_job,
    "interest_over_time_weekly": jobs.interest_over_time_weekly_job,
    "interest_over_time_hourly": jobs.interest_over_time_hourly_job,
    "interest_over_time_local_day": jobs.interest_over_time_local_day_job,
    "comparable_interest_over_time": jobs.comparable_interest_over_time_job,
    "moving_average_interest": jobs.moving_average_interest_job,
    "interest_spikes": jobs.interest_spikes_job,
    "interest_by_region": jobs.interest_by_region_job,
    "top_regions_per_term": jobs.top_regions_per_term_job,
    "top_terms_per_region": jobs.top_terms_per_region_job,
    "interest_by_region_daily": jobs.interest_by_region_daily_job,
    "monthly_interest_by_region": jobs.monthly_interest_by_region_job,
    "rising_terms": jobs.rising_terms_job,
    "term_share_of_search": jobs.term_share_of_search_job,
    "distinct_sessions_per_term_day": jobs.distinct_sessions_per_term_day_job,
    "dedupe_search_log": jobs.dedupe_search_log_job,
    "late_events_by_day": jobs.late_events_by_day_job,
    "term_match_counts": jobs.term_match_counts_job,
    "untracked_query_discovery": jobs.untracked_query_discovery_job,
    "region_hierarchy_rollup": jobs.region_hierarchy_rollup_job,
    "related_queries": jobs.related_queries_job,
    "term_pairs_in_sessions": jobs.term_pairs_in_sessions_job,
    "history_duplicate_keys": jobs.history_duplicate_keys_job,
    "geo_code_conflicts": jobs.geo_code_conflicts_job,
    "score_revisions": jobs.score_revisions_job,
    "responses_without_peak": jobs.responses_without_peak_job,
    "missing_responses": jobs.missing_responses_job,
    "term_daily_latest": jobs.term_daily_latest_job,
    "region_term_latest": jobs.region_term_latest_job,
    "scan_term_responses": jobs.scan_term_responses_job,
    "response_window_check": jobs.response_window_check_job,
    "quarantine_bad_responses": jobs.quarantine_bad_responses_job,
    "daily_history_long": jobs.daily_history_long_job,
    "region_history_long": jobs.region_history_long_job,
    "compare_group_series": jobs.compare_group_series_job,
    "clustered_history_write": jobs.clustered_history_write_job,
    "daily_backfill_from_responses": jobs.daily_backfill_from_responses_job,
    "daily_history_as_of": jobs.daily_history_as_of_job,
    "region_backfill_from_responses": jobs.region_backfill_from_responses_job,
    "region_history_by_year": jobs.region_history_by_year_job,
    "daily_interest_job": jobs.daily_interest_job,
    "csv_handoff_daily": jobs.csv_handoff_daily_job,
    "csv_handoff_region": jobs.csv_handoff_region_job,
    "region_interest_job": jobs.region_interest_job,
    "term_interest_by_device": jobs.term_interest_by_device_job,
    "region_share_change": jobs.region_share_change_job,
    "session_funnel_to_term": jobs.session_funnel_to_term_job,
    "term_interest_correlation": jobs.term_interest_correlation_job,
    "term_weekday_profile": jobs.term_weekday_profile_job,
    "daily_history_gaps": jobs.daily_history_gaps_job,
    "late_arrival_score_drift": jobs.late_arrival_score_drift_job,
    "history_change_between_runs": jobs.history_change_between_runs_job,
    "tracking_coverage": jobs.tracking_coverage_job,
    "term_region_concentration": jobs.term_region_concentration_job,
    "region_interest_spikes": jobs.region_interest_spikes_job,
}


def test_every_statement_has_a_job():
    assert set(REFERENCE_SQL) == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, name, folder):
    base = data_dir(folder)
    df = JOBS[name](spark, base)
    got = spark_rows(df)
    want = duck_rows(duck(base), REFERENCE_SQL[name], df.columns)
    assert_same_rows(got, want, f"{name}@{folder}")
