"""Jobs on the wording of searches and on what the interest service returned.

Like those in :mod:`searchpulse.plans.jobs`, they take a session and a folder of tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchpulse.functions.dates import DateLike
from searchpulse.operators import rankings, responses, wordings
from searchpulse.operators.reshape import to_smallints
from searchpulse.plans.jobs import PERIOD_END, PERIOD_START
from searchpulse.session import new_run_folder
from searchpulse.sources.tables import FEATURED_COLUMNS, Tables


def _written(df: DataFrame, job: str) -> DataFrame:
    folder = new_run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def near_miss_queries_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return wordings.near_miss_queries(t.search_log, t.tracked_terms)


def query_variants_of_term_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return wordings.query_variants_of_term(t.search_log, t.tracked_terms)


def queries_containing_term_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return wordings.queries_containing_term(t.search_log, t.tracked_terms)


def query_topics_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return wordings.query_topics(t.search_log, t.tracked_terms)


def queries_moving_with_term_job(spark: SparkSession, base: str, min_searches: int = 50) -> DataFrame:
    t = Tables(spark, base)
    return wordings.queries_moving_with_term(t.search_log, t.tracked_terms, min_searches)


def distinctive_queries_by_region_job(spark: SparkSession, base: str, min_searches: int = 20) -> DataFrame:
    t = Tables(spark, base)
    return wordings.distinctive_queries_by_region(t.search_log, t.regions, min_searches)


def trending_searches_job(spark: SparkSession, base: str, start: DateLike = "2024-03-29", end: DateLike = PERIOD_END) -> DataFrame:
    """Rising queries per country and day, from the first day with four weeks of log before it."""
    return rankings.trending_searches(Tables(spark, base).search_log, start, end)


def publishable_search_counts_job(spark: SparkSession, base: str, min_sessions: int = 10) -> DataFrame:
    """Write the monthly counts that can be published; neither sessions nor rarer counts are written to that table."""
    return _written(wordings.publishable_search_counts(Tables(spark, base).search_log, min_sessions), "publishable_counts")


def service_score_agreement_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return responses.service_score_agreement(t.search_log, t.daily_responses)


def plan_missing_requests_job(spark: SparkSession, base: str, start: DateLike = PERIOD_START, end: DateLike = PERIOD_END) -> DataFrame:
    t = Tables(spark, base)
    return responses.plan_missing_requests(t.tracked_terms, t.daily_responses, start, end)


def daily_history_versions_job(spark: SparkSession, base: str) -> DataFrame:
    """Write every version of the daily history, from all landed runs that fit it."""
    t = Tables(spark, base)
    batches = responses.daily_batches(t.daily_responses, t.tracked_terms).where("problem IS NULL")
    return _written(responses.daily_history_versions(t.daily_history, to_smallints(batches, FEATURED_COLUMNS)), "daily_history_versions")
