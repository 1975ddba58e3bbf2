"""Ready-to-run jobs over a folder of tables.

Every job takes a ``SparkSession`` and the folder holding the input tables
(``search_log``, ``tracked_terms``, ``regions``, ``daily_responses``,
``region_responses``, ``daily_history``, ``region_history``) and returns a
DataFrame. Jobs that write (clean tables, hand-off files, history snapshots,
audit rows) write under a fresh folder below ``spark.checkpoint.dir`` and
return what they wrote, read back.

Parameters default to the whole period of the log, so a job covers all of its
input; pass other values to score a different window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from searchpulse.functions.dates import DateLike
from searchpulse.operators import catchup, interest, rankings, responses, searchlog, sessions
from searchpulse.operators.reshape import wide_to_long
from searchpulse.operators.searches import bounded_broadcast
from searchpulse.operators.terms import featured_terms, group_terms
from searchpulse.operators.upsert import backfill, latest_run_rows
from searchpulse.plans.loads import (
    DAILY_COLUMNS,
    REGION_COLUMNS,
    REGION_KEYS,
    REGION_LENGTHS,
    LoadResult,
    daily_batch,
    load_daily,
    load_region,
    region_batch,
)
from searchpulse.session import new_run_folder
from searchpulse.sources.handoff import round_trip
from searchpulse.sources.store import HistoryStore, clustered_write
from searchpulse.sources.tables import DAILY_HISTORY, FEATURED_COLUMNS, REGION_HISTORY, Tables

# Whole period covered by the search log; the default window of every job.
PERIOD_START = "2024-03-01"
PERIOD_END = "2025-02-28"
TRACKED_COUNTRY = "XA"
TRACKED_CATEGORY = 396


def _t(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base)


def _written(df: DataFrame, folder: str) -> DataFrame:
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.parquet(folder)


# --- search log ----------------------------------------------------------


def dedupe_search_log_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the log with one row per search (its earliest delivery)."""
    clean = searchlog.dedupe_search_log(_t(spark, base).search_log)
    return _written(clean, new_run_folder(spark, "clean_search_log"))


def daily_search_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return searchlog.daily_search_counts(_t(spark, base).search_log)


def late_events_by_day_job(spark: SparkSession, base: str) -> DataFrame:
    return searchlog.late_events_by_day(_t(spark, base).search_log)


def approx_delivery_delay_quantiles_job(spark: SparkSession, base: str) -> DataFrame:
    return searchlog.approx_delivery_delay_quantiles(_t(spark, base).search_log)


def term_match_counts_job(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return searchlog.term_match_counts(t.search_log, t.tracked_terms)


def tracking_coverage_job(spark: SparkSession, base: str) -> DataFrame:
    """Per tracked term, its searches inside and outside its tracking period."""
    t = _t(spark, base)
    return searchlog.tracking_coverage(t.search_log, t.tracked_terms)


def term_share_of_search_job(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return searchlog.term_share_of_search(t.search_log, t.tracked_terms)


def untracked_query_discovery_job(spark: SparkSession, base: str, min_searches: int = 50) -> DataFrame:
    t = _t(spark, base)
    return searchlog.untracked_query_discovery(t.search_log, t.tracked_terms, min_searches)


def region_hierarchy_rollup_job(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return searchlog.region_hierarchy_rollup(t.search_log, t.regions)


def approx_top_queries_job(spark: SparkSession, base: str) -> DataFrame:
    return rankings.approx_top_queries(_t(spark, base).search_log)


def related_queries_job(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return rankings.related_queries(t.search_log, t.tracked_terms)


def session_funnel_to_term_job(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Per headline term, sessions reaching it straight from an untracked query
    and the ``k`` queries that led there most."""
    t = _t(spark, base)
    return sessions.session_funnel_to_term(t.search_log, t.tracked_terms, k)


def term_pairs_in_sessions_job(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return rankings.term_pairs_in_sessions(t.search_log, t.tracked_terms)


# --- interest scores -----------------------------------------------------


def interest_over_time_job(
    spark: SparkSession, base: str, start: DateLike = PERIOD_START, end: DateLike = PERIOD_END
) -> DataFrame:
    t = _t(spark, base)
    return interest.interest_over_time(t.search_log, t.tracked_terms, start, end, TRACKED_COUNTRY, TRACKED_CATEGORY)


def interest_over_time_weekly_job(
    spark: SparkSession, base: str, start: DateLike = PERIOD_START, end: DateLike = PERIOD_END
) -> DataFrame:
    t = _t(spark, base)
    return interest.interest_over_time_weekly(t.search_log, t.tracked_terms, start, end)


def interest_over_time_hourly_job(
    spark: SparkSession,
    base: str,
    start_ts: str = PERIOD_START + " 00:00:00",
    end_ts: str = "2025-03-01 00:00:00",
) -> DataFrame:
    t = _t(spark, base)
    return interest.interest_over_time_hourly(t.search_log, t.tracked_terms, start_ts, end_ts)


def interest_over_time_local_day_job(
    spark: SparkSession,
    base: str,
    offset_minutes: int = 180,
    start: DateLike = PERIOD_START,
    end: DateLike = PERIOD_END,
) -> DataFrame:
    t = _t(spark, base)
    daily = interest.featured_daily_interest(
        t.search_log, t.tracked_terms, start, end, offset_minutes=offset_minutes
    )
    return daily.select("date", "term", "score")


def comparable_interest_over_time_job(
    spark: SparkSession,
    base: str,
    start: DateLike = PERIOD_START,
    end: DateLike = PERIOD_END,
    compare_group: str | None = None,
) -> DataFrame:
    t = _t(spark, base)
    terms = None if compare_group is None else group_terms(t.tracked_terms, compare_group).drop("compare_group")
    return rankings.comparable_interest_over_time(t.search_log, t.tracked_terms, start, end, terms)


def interest_by_region_job(
    spark: SparkSession,
    base: str,
    start: DateLike = PERIOD_START,
    end: DateLike = PERIOD_END,
    level: str = "region",
    geo: str = TRACKED_COUNTRY,
    category: int = TRACKED_CATEGORY,
    keep_low_volume: bool = True,
) -> DataFrame:
    t = _t(spark, base)
    out = interest.interest_by_region(
        t.search_log, t.tracked_terms, t.regions, start, end, level, geo, category, keep_low_volume=keep_low_volume
    )
    return out.select("geo_code", "geo_name", "term", "searches", "score")


def interest_by_active_region_job(
    spark: SparkSession,
    base: str,
    start: DateLike = PERIOD_START,
    end: DateLike = PERIOD_END,
    level: str = "region",
    geo: str = TRACKED_COUNTRY,
    category: int = TRACKED_CATEGORY,
) -> DataFrame:
    """Regional interest without the places where a term was never searched."""
    return interest_by_region_job(spark, base, start, end, level, geo, category, keep_low_volume=False)


def interest_by_busy_region_job(spark: SparkSession, base: str) -> DataFrame:
    """Regional interest without the regions where a term scores 0."""
    return interest_by_active_region_job(spark, base).where("score > 0")


def interest_by_region_daily_job(
    spark: SparkSession, base: str, start: DateLike = PERIOD_START, end: DateLike = PERIOD_END
) -> DataFrame:
    t = _t(spark, base)
    return interest.interest_by_region_daily(t.search_log, t.tracked_terms, t.regions, start, end)


def term_interest_by_device_job(
    spark: SparkSession, base: str, start: DateLike = PERIOD_START, end: DateLike = PERIOD_END
) -> DataFrame:
    """Daily headline-term scores per device class, each scaled per term and device."""
    t = _t(spark, base)
    return interest.interest_by_device(t.search_log, t.tracked_terms, start, end, TRACKED_COUNTRY, TRACKED_CATEGORY)


def region_share_change_job(
    spark: SparkSession, base: str, as_of: DateLike = PERIOD_END, days: int = 28
) -> DataFrame:
    """Per region and headline term, the share of search in the last ``days``
    days against the ``days`` days before."""
    t = _t(spark, base)
    return interest.region_share_change(
        t.search_log, t.tracked_terms, t.regions, as_of, days, TRACKED_COUNTRY, TRACKED_CATEGORY
    )


def term_interest_correlation_job(
    spark: SparkSession, base: str, start: DateLike = PERIOD_START, end: DateLike = PERIOD_END
) -> DataFrame:
    """Correlation of the daily scores of every two headline terms over a window."""
    t = _t(spark, base)
    daily = interest.featured_daily_interest(
        t.search_log, t.tracked_terms, start, end, TRACKED_COUNTRY, TRACKED_CATEGORY
    )
    return interest.term_correlations(daily, FEATURED_COLUMNS)


def term_weekday_profile_job(
    spark: SparkSession, base: str, start: DateLike = PERIOD_START, end: DateLike = PERIOD_END
) -> DataFrame:
    """Each headline term's mean share of search per weekday, and its weekday index."""
    t = _t(spark, base)
    return interest.weekday_profile(t.search_log, t.tracked_terms, start, end, TRACKED_COUNTRY, TRACKED_CATEGORY)


def term_region_concentration_job(
    spark: SparkSession, base: str, start: DateLike = PERIOD_START, end: DateLike = PERIOD_END
) -> DataFrame:
    """How concentrated each headline term's searches are across regions."""
    t = _t(spark, base)
    return interest.region_concentration(t.search_log, t.tracked_terms, start, end, TRACKED_COUNTRY, TRACKED_CATEGORY)


def region_interest_spikes_job(
    spark: SparkSession, base: str, start: DateLike = PERIOD_START, end: DateLike = PERIOD_END
) -> DataFrame:
    """Days when a headline term surges in one region against that region's
    four weeks before."""
    t = _t(spark, base)
    return rankings.region_interest_spikes(
        t.search_log, t.tracked_terms, t.regions, start, end, country=TRACKED_COUNTRY, category=TRACKED_CATEGORY
    )


def monthly_interest_by_region_job(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return interest.monthly_interest_by_region(t.search_log, t.tracked_terms, t.regions)


def top_regions_per_term_job(
    spark: SparkSession, base: str, start: DateLike = PERIOD_START, end: DateLike = PERIOD_END
) -> DataFrame:
    t = _t(spark, base)
    return rankings.top_regions_per_term(t.search_log, t.tracked_terms, t.regions, start, end)


def top_terms_per_region_job(
    spark: SparkSession, base: str, start: DateLike = PERIOD_START, end: DateLike = PERIOD_END
) -> DataFrame:
    t = _t(spark, base)
    return rankings.top_terms_per_region(t.search_log, t.tracked_terms, t.regions, start, end)


def rising_terms_job(spark: SparkSession, base: str, as_of: DateLike = PERIOD_END) -> DataFrame:
    t = _t(spark, base)
    return rankings.rising_terms(t.search_log, t.tracked_terms, as_of)


def moving_average_interest_job(
    spark: SparkSession, base: str, start: DateLike = PERIOD_START, end: DateLike = PERIOD_END
) -> DataFrame:
    t = _t(spark, base)
    return rankings.moving_average_interest(t.search_log, t.tracked_terms, start, end)


def interest_spikes_job(
    spark: SparkSession, base: str, start: DateLike = PERIOD_START, end: DateLike = PERIOD_END
) -> DataFrame:
    t = _t(spark, base)
    return rankings.interest_spikes(t.search_log, t.tracked_terms, start, end)


def distinct_sessions_per_term_day_job(
    spark: SparkSession, base: str, start: DateLike = PERIOD_START, end: DateLike = PERIOD_END
) -> DataFrame:
    t = _t(spark, base)
    return rankings.distinct_sessions_per_term_day(t.search_log, t.tracked_terms, start, end)


def approx_distinct_sessions_per_term_day_job(
    spark: SparkSession, base: str, start: DateLike = PERIOD_START, end: DateLike = PERIOD_END
) -> DataFrame:
    t = _t(spark, base)
    return rankings.distinct_sessions_per_term_day(t.search_log, t.tracked_terms, start, end, approximate=True)


def late_arrival_score_drift_job(
    spark: SparkSession, base: str, first: DateLike = PERIOD_START, last: DateLike = PERIOD_END
) -> DataFrame:
    t = _t(spark, base)
    return catchup.late_arrival_score_drift(t.search_log, t.tracked_terms, first, last)


# --- history tables ------------------------------------------------------


def daily_history_long_job(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return wide_to_long(t.daily_history, ["date"], FEATURED_COLUMNS, t.tracked_terms).select("date", "term", "score")


def region_history_long_job(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    long_df = wide_to_long(t.region_history, ["geo_name", "geo_code", "month_label"], FEATURED_COLUMNS, t.tracked_terms)
    return long_df.select("geo_name", "geo_code", "month_label", "term", "score")


def compare_group_series_job(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    groups = group_terms(t.tracked_terms).select("compare_group", "term", "column")
    long_df = t.daily_history.unpivot(["date"], FEATURED_COLUMNS, "column", "score")
    return long_df.join(bounded_broadcast(groups), "column").select("compare_group", "date", "term", "score")


def history_duplicate_keys_job(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return responses.history_duplicate_keys(t.daily_history, t.region_history)


def clustered_history_write_job(spark: SparkSession, base: str) -> DataFrame:
    """Rewrite daily history partitioned by month of date (NULL dates in a
    partition of their own), rows of a date together and sorted within files.
    The table takes its public name only when all its partitions are known."""
    t = _t(spark, base)
    folder = new_run_folder(spark, "daily_history_by_month")
    rows = t.daily_history.withColumn("month", F.date_format("date", "yyyy-MM"))
    clustered_write(rows, folder + "/data", ["month"], ["date"], ["month"])
    store = HistoryStore(spark, folder)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in DAILY_HISTORY.fields)
    spark.sql(
        f"CREATE TABLE {store.name('daily_history_unpublished')} ({cols}, month STRING) USING parquet "
        f"PARTITIONED BY (month) LOCATION '{folder}/data'"
    )
    spark.sql(f"MSCK REPAIR TABLE {store.name('daily_history_unpublished')}")
    spark.sql(f"ALTER TABLE {store.name('daily_history_unpublished')} RENAME TO {store.name('daily_history')}")
    return store.read("daily_history").select(*DAILY_COLUMNS)


# --- landed responses ----------------------------------------------------


def scan_term_responses_job(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return responses.scan_term_responses(t.daily_responses, featured_terms(t.tracked_terms))


def term_daily_latest_job(spark: SparkSession, base: str) -> DataFrame:
    out = responses.term_daily_latest(_t(spark, base).daily_responses)
    return _written(out, new_run_folder(spark, "term_daily_latest"))


def region_term_latest_job(spark: SparkSession, base: str) -> DataFrame:
    out = responses.region_term_latest(_t(spark, base).region_responses)
    return _written(out, new_run_folder(spark, "region_term_latest"))


def score_revisions_job(spark: SparkSession, base: str) -> DataFrame:
    return responses.score_revisions(_t(spark, base).daily_responses)


def latest_overlapping_runs(daily: DataFrame) -> tuple[int, int]:
    """Ids (old, new) of the latest pair of runs whose landed dates overlap,
    ordered by run date, then run id; the two latest runs when none overlap."""
    runs = daily.groupBy("run_id", "run_date").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    # Two runs overlap if they cover a common day, so each run needs to be set
    # against the run before it on each of its days only.
    days = runs.where("run_date IS NOT NULL AND run_id IS NOT NULL").select(
        F.struct("run_date", "run_id").alias("new"), F.explode(F.sequence("lo", "hi")).alias("day")
    )
    pairs = days.withColumn("old", F.lag("new").over(Window.partitionBy("day").orderBy("new"))).where("old IS NOT NULL")
    best = pairs.agg(F.max(F.struct("new", "old")).alias("pair")).first()["pair"]
    if best is not None:
        return best["old"]["run_id"], best["new"]["run_id"]
    top = runs.orderBy(F.desc("run_date"), F.desc("run_id")).limit(2).collect()
    return top[-1]["run_id"], top[0]["run_id"]


def history_change_between_runs_job(
    spark: SparkSession, base: str, old_run: int | None = None, new_run: int | None = None
) -> DataFrame:
    d = _t(spark, base).daily_responses
    if old_run is None or new_run is None:
        old_run, new_run = latest_overlapping_runs(d)
    return responses.history_change_between_runs(d, old_run, new_run)


def responses_without_peak_job(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return responses.responses_without_peak(t.daily_responses, t.region_responses)


def missing_responses_job(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return responses.missing_responses(t.daily_responses, t.region_responses, t.tracked_terms)


def daily_history_gaps_job(spark: SparkSession, base: str) -> DataFrame:
    """Dates between the first and last stored date with no row or a NULL score."""
    return responses.daily_history_gaps(_t(spark, base).daily_history, FEATURED_COLUMNS)


def geo_code_conflicts_job(spark: SparkSession, base: str) -> DataFrame:
    return responses.geo_code_conflicts(_t(spark, base).region_responses)


def response_window_check_job(spark: SparkSession, base: str) -> DataFrame:
    return responses.response_window_check(_t(spark, base).daily_responses)


def quarantine_bad_responses_job(spark: SparkSession, base: str) -> DataFrame:
    """Write accepted rows to clean tables and bad rows to a quarantine table;
    return the quarantine table."""
    t = _t(spark, base)
    folder = new_run_folder(spark, "response_quarantine")
    ok_daily, ok_region = responses.accepted_rows(t.daily_responses, t.region_responses)
    ok_daily.write.parquet(folder + "/clean_daily_responses")
    ok_region.write.parquet(folder + "/clean_region_responses")
    bad = responses.bad_response_rows(t.daily_responses, t.region_responses)
    return _written(bad, folder + "/quarantine")


def latest_run_id(df: DataFrame) -> int:
    """Id of the latest run by run date, then run id."""
    return df.agg(F.max_by("run_id", F.struct("run_date", "run_id")).alias("r")).first()["r"]


# --- loads, backfills and catch-ups -----------------------------------------


def _store(spark: SparkSession, job: str) -> HistoryStore:
    return HistoryStore(spark, new_run_folder(spark, job))


def daily_interest_job(
    spark: SparkSession, base: str, as_of: DateLike = PERIOD_END, months: int = 1
) -> DataFrame:
    """Score the headline terms over the trailing window and upsert by date."""
    t = _t(spark, base)
    store = _store(spark, "daily_interest")
    result = load_daily(store, t.daily_history, daily_batch(t.search_log, t.tracked_terms, as_of, months))
    if result.status != "success":
        raise RuntimeError(result.error)
    return store.read("daily_history")


def region_interest_job(spark: SparkSession, base: str, as_of: DateLike = PERIOD_END) -> DataFrame:
    """Score the headline terms per region over the last month and upsert by
    code and month label."""
    t = _t(spark, base)
    store = _store(spark, "region_interest")
    batch = region_batch(t.search_log, t.tracked_terms, t.regions, as_of)
    result = load_region(store, t.region_history, batch)
    if result.status != "success":
        raise RuntimeError(result.error)
    return store.read("region_history")


def _daily_run_batch(t: Tables, run_id: int) -> DataFrame:
    rows = t.daily_responses.where(F.col("run_id") == F.lit(run_id))
    return responses.daily_batches(rows, t.tracked_terms)


def _region_run_batch(t: Tables, run_id: int) -> DataFrame:
    rows = t.region_responses.where(F.col("run_id") == F.lit(run_id))
    return responses.region_batches(rows, t.tracked_terms)


def _raise_cause(result: LoadResult) -> None:
    if result.cause is not None:
        raise result.cause


def daily_load_from_responses_job(spark: SparkSession, base: str, run_id: int | None = None) -> DataFrame:
    """Load one run's landed daily series into daily history (latest run by
    default); a batch that does not fit is rejected and history kept. Any other
    failure is raised."""
    t = _t(spark, base)
    run_id = latest_run_id(t.daily_responses) if run_id is None else run_id
    store = _store(spark, "daily_load")
    _raise_cause(load_daily(store, t.daily_history, _daily_run_batch(t, run_id)))
    return store.read("daily_history")


def region_load_from_responses_job(spark: SparkSession, base: str, run_id: int | None = None) -> DataFrame:
    """Load one run's landed regional slices into regional history, as
    :func:`daily_load_from_responses_job` does for daily series."""
    t = _t(spark, base)
    run_id = latest_run_id(t.region_responses) if run_id is None else run_id
    store = _store(spark, "region_load")
    _raise_cause(load_region(store, t.region_history, _region_run_batch(t, run_id)))
    return store.read("region_history")


def _publish(spark: SparkSession, job: str, table: str, schema, initial: DataFrame, rows: DataFrame, keys) -> DataFrame:
    store = _store(spark, job)
    store.ensure(table, schema, initial)
    store.publish(table, rows, keys)
    return store.read(table)


def daily_backfill_from_responses_job(
    spark: SparkSession, base: str, cutoff: DateLike | None = None
) -> DataFrame:
    """Fold every landed run (or those up to ``cutoff``) into daily history in
    run order, in one pass; runs whose batch does not fit are skipped."""
    t = _t(spark, base)
    landed = t.daily_responses
    if cutoff is not None:
        landed = landed.where(F.col("run_date") <= F.to_date(F.lit(str(cutoff))))
    batches = responses.daily_batches(landed, t.tracked_terms).where(F.col("problem").isNull())
    batches = batches.select(*[F.col(c).cast("smallint") if c in FEATURED_COLUMNS else F.col(c) for c in batches.columns])
    result = backfill(t.daily_history, batches, ["date"], responses.RUN_ORDER)
    return _publish(spark, "daily_backfill", "daily_history", DAILY_HISTORY, t.daily_history, result, ["date"])


def daily_history_as_of_job(spark: SparkSession, base: str, cutoff: DateLike = "2024-11-30") -> DataFrame:
    """Daily history as it stood after every run up to ``cutoff``."""
    return daily_backfill_from_responses_job(spark, base, cutoff)


def _region_run_batches(t: Tables) -> DataFrame:
    b = responses.region_batches(t.region_responses, t.tracked_terms).where(F.col("problem").isNull())
    return b.select(*[F.col(c).cast("smallint") if c in FEATURED_COLUMNS else F.col(c) for c in b.columns])


def region_backfill_from_responses_job(spark: SparkSession, base: str) -> DataFrame:
    """Fold every landed regional run into regional history in run order."""
    t = _t(spark, base)
    result = backfill(t.region_history, _region_run_batches(t), REGION_KEYS, responses.RUN_ORDER)
    return _publish(spark, "region_backfill", "region_history", REGION_HISTORY, t.region_history, result, REGION_KEYS)


def region_history_by_year_job(spark: SparkSession, base: str) -> DataFrame:
    """Regional history keyed by code, year and month label: a month's run no
    longer overwrites the same month of another year."""
    t = _t(spark, base)
    b = _region_run_batches(t).withColumn("year", F.year("run_date")).where(F.col("geo_code").isNotNull())
    latest = latest_run_rows(b, ["geo_code", "year", "month_label"], responses.RUN_ORDER, keep_null_keys=False)
    return latest.select(*REGION_COLUMNS, "year")


def daily_catchup_from_events_job(
    spark: SparkSession, base: str, first: DateLike = PERIOD_START, last: DateLike = PERIOD_END
) -> DataFrame:
    """Replay the daily run for every day from ``first`` to ``last`` in one pass."""
    t = _t(spark, base)
    batch = catchup.daily_catchup_batch(t.search_log, t.tracked_terms, first, last)
    batch = batch.select(*[F.col(c).cast("smallint") if c in FEATURED_COLUMNS else F.col(c) for c in batch.columns])
    result = backfill(t.daily_history, batch.withColumn("_run", F.lit(0)), ["date"], ["_run"])
    return _publish(spark, "daily_catchup", "daily_history", DAILY_HISTORY, t.daily_history, result, ["date"])


def region_catchup_from_events_job(
    spark: SparkSession, base: str, first: DateLike = PERIOD_START, last: DateLike = PERIOD_END
) -> DataFrame:
    """Replay the regional run for every day from ``first`` to ``last``."""
    t = _t(spark, base)
    batch = catchup.region_catchup_batch(t.search_log, t.tracked_terms, t.regions, first, last)
    batch = batch.select(*[F.col(c).cast("smallint") if c in FEATURED_COLUMNS else F.col(c) for c in REGION_COLUMNS])
    result = backfill(t.region_history, batch.withColumn("_run", F.lit(0)), REGION_KEYS, ["_run"])
    return _publish(spark, "region_catchup", "region_history", REGION_HISTORY, t.region_history, result, REGION_KEYS)


# --- hand-offs -----------------------------------------------------------------


def csv_handoff_daily_job(spark: SparkSession, base: str, as_of: DateLike = PERIOD_END) -> DataFrame:
    t = _t(spark, base)
    batch = daily_batch(t.search_log, t.tracked_terms, as_of)
    batch = batch.select(*[F.col(c).cast("smallint") if c in FEATURED_COLUMNS else F.col(c) for c in DAILY_COLUMNS])
    return round_trip(batch, new_run_folder(spark, "daily_handoff"))


def csv_handoff_region_job(spark: SparkSession, base: str, as_of: DateLike = PERIOD_END) -> DataFrame:
    t = _t(spark, base)
    batch = region_batch(t.search_log, t.tracked_terms, t.regions, as_of)
    batch = batch.select(*[F.col(c).cast("smallint") if c in FEATURED_COLUMNS else F.col(c) for c in REGION_COLUMNS])
    return round_trip(batch, new_run_folder(spark, "region_handoff"))


def jdbc_staging_load_job(
    spark: SparkSession,
    base: str,
    run_id: int | None = None,
    url: str | None = None,
    table: str = "region_history_staging",
) -> DataFrame:
    """Append one run's regional batch to a staging table of a SQL database
    (by default an in-process Derby database private to this session)."""
    t = _t(spark, base)
    run_id = latest_run_id(t.region_responses) if run_id is None else run_id
    return _staged_in_database(spark, _region_run_batch(t, run_id), REGION_HISTORY, REGION_LENGTHS, url, table)


def jdbc_daily_staging_load_job(
    spark: SparkSession,
    base: str,
    run_id: int | None = None,
    url: str | None = None,
    table: str = "daily_history_staging",
) -> DataFrame:
    """Append one run's daily batch to a staging table of a SQL database, as
    :func:`jdbc_staging_load_job` does for regions."""
    t = _t(spark, base)
    run_id = latest_run_id(t.daily_responses) if run_id is None else run_id
    return _staged_in_database(spark, _daily_run_batch(t, run_id), DAILY_HISTORY, {}, url, table)


def _staged_in_database(
    spark: SparkSession, batch: DataFrame, schema: StructType, lengths: dict[str, int], url: str | None, table: str
) -> DataFrame:
    """Append a batch to ``table`` and read the table back; a batch that does not
    fit is not sent."""
    from searchpulse.sources.jdbc import DERBY_DRIVER, jdbc_append, jdbc_read

    cols = schema.fieldNames()
    folder = new_run_folder(spark, "jdbc_staging")
    if url is None:
        url = f"jdbc:derby:memory:{folder.rsplit('/', 1)[-1].replace('-', '_')};create=true"
    props = {"driver": DERBY_DRIVER} if url.startswith("jdbc:derby:") else {}
    if batch.where(F.col("problem").isNotNull()).limit(1).count():
        return spark.createDataFrame([], schema)
    batch = batch.select(*[F.col(c).cast(schema[c].dataType) for c in cols])
    jdbc_append(batch, url, table, lengths, props, folder + "/import")
    back = jdbc_read(spark, url, table, props, cols)
    return _written(back.select(*[F.col(c).cast(schema[c].dataType) for c in cols]), folder + "/read_back")


__all__ = [n for n in dir() if n.endswith("_job")]


# --- estimates -------------------------------------------------------------


def sampled_interest_over_time_job(
    spark: SparkSession,
    base: str,
    fraction: float = 0.1,
    seed: int = 42,
    start: DateLike = PERIOD_START,
    end: DateLike = PERIOD_END,
) -> DataFrame:
    """Daily scores of tracked texts from a repeatable sample of searches."""
    from searchpulse.operators.models import sampled_interest_over_time

    t = _t(spark, base)
    return sampled_interest_over_time(t.search_log, t.tracked_terms, start, end, fraction, seed)


def stitched_daily_series_job(spark: SparkSession, base: str) -> DataFrame:
    """Every term's landed windows chained into one series on one scale."""
    from searchpulse.operators.models import stitched_daily_series

    return stitched_daily_series(_t(spark, base).daily_responses)


def interest_forecast_job(
    spark: SparkSession, base: str, start: DateLike = PERIOD_START, end: DateLike = PERIOD_END, horizon: int = 14
) -> DataFrame:
    """Two-week forecast of each headline term's daily searches and score."""
    from searchpulse.operators.models import interest_forecast

    t = _t(spark, base)
    return interest_forecast(t.search_log, t.tracked_terms, start, end, horizon)


def query_category_classifier_job(spark: SparkSession, base: str) -> DataFrame:
    """Learn categories from searches that have one and assign a category to
    every search whose category is missing."""
    from searchpulse.operators.models import labelled_and_missing, predict_category, train_category_model

    labelled, missing = labelled_and_missing(_t(spark, base).search_log)
    return predict_category(missing, *train_category_model(labelled))
