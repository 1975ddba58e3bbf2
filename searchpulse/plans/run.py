"""The scheduled daily run, the load report, and putting stored histories right.

A run reads ``as_of`` once and uses it in every step: extract regions, extract
dates, hand each batch off through CSV, load regions, then load dates. A failed
load is reported with its error and leaves its history unchanged; it does not
stop the other load. Each load appends one report row to an audit table and
records one notice, success or failure.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from searchpulse.functions.dates import DateLike, as_date, month_label
from searchpulse.operators import catchup, interest, responses
from searchpulse.operators.reshape import to_smallints
from searchpulse.operators.upsert import backfill
from searchpulse.plans import jobs
from searchpulse.plans.loads import (
    DAILY_COLUMNS,
    DAILY_KEYS,
    REGION_COLUMNS,
    REGION_KEYS,
    REGION_LENGTHS,
    LoadResult,
    daily_batch,
    first_problem,
    load_daily,
    load_region,
    region_batch,
)
from searchpulse.session import materialize, new_run_folder
from searchpulse.sources.handoff import round_trip
from searchpulse.sources.store import LOAD_LOG, HistoryStore
from searchpulse.sources.tables import DAILY_HISTORY, FEATURED_COLUMNS, REGION_HISTORY, Tables
from searchpulse.sources.versions import RunHistory

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("process", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("staged", T.LongType()),
        T.StructField("deleted", T.LongType()),
        T.StructField("kept", T.LongType()),
        T.StructField("total", T.LongType()),
    ]
)


def report_rows(spark: SparkSession, results: list[LoadResult]) -> DataFrame:
    rows = [
        (r.process, r.status, r.error, r.counts.staged, r.counts.deleted, r.counts.kept, r.counts.total)
        for r in results
    ]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def load_report(spark: SparkSession, results: list[LoadResult]) -> DataFrame:
    """One row per load: process, status, error and counts of rows staged,
    deleted, kept and stored."""
    return report_rows(spark, results)


def record(store: HistoryStore, report: DataFrame, run_label: str) -> DataFrame:
    """Append report rows to the audit table and record one notice per load."""
    stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    audit = report.withColumn("run", F.lit(run_label)).withColumn("reported_at", F.lit(stamp))
    audit.write.mode("append").parquet(store.root + "/audit/load_report")
    message = F.when(
        F.col("status") == "success",
        F.format_string("Load %s of run %s succeeded: %d rows staged, %d stored", "process", "run", "staged", "total"),
    ).otherwise(F.format_string("Load %s of run %s failed: %s", "process", "run", "error"))
    audit.select("run", "process", "status", message.alias("message"), "reported_at").write.mode("append").json(
        store.root + "/notices"
    )
    return store.spark.read.parquet(store.root + "/audit/load_report").where(F.col("run") == run_label).select(
        *REPORT_SCHEMA.fieldNames()
    )


def load_report_job(spark: SparkSession, base: str, run_id: int | None = None) -> DataFrame:
    """Load one landed run into both histories and report each load."""
    t = Tables(spark, base)
    run_id = jobs.latest_run_id(t.daily_responses) if run_id is None else run_id
    store = HistoryStore(spark, new_run_folder(spark, "load_report"))
    daily = load_daily(store, t.daily_history, jobs._daily_run_batch(t, run_id))
    region = load_region(store, t.region_history, jobs._region_run_batch(t, run_id))
    return record(store, report_rows(spark, [daily, region]), f"run-{run_id}")


def scheduled_run_job(spark: SparkSession, base: str, as_of: DateLike = jobs.PERIOD_END, work: str | None = None) -> DataFrame:
    """The daily entry point: extract regions, extract dates, load regions,
    load dates, for one ``as_of``; returns one report row per load.

    Runs that name the same ``work`` folder build on each other's histories."""
    t = Tables(spark, base)
    folder = work or new_run_folder(spark, "scheduled_run")
    store = HistoryStore(spark, folder)

    def smallints(df: DataFrame, cols: list[str]) -> DataFrame:
        return df.select(*[F.col(c).cast("smallint") if c in FEATURED_COLUMNS else F.col(c) for c in cols])

    regional = smallints(region_batch(t.search_log, t.tracked_terms, t.regions, as_of), REGION_COLUMNS)
    region_handoff = round_trip(regional, folder + "/handoff/region")
    daily = smallints(daily_batch(t.search_log, t.tracked_terms, as_of), DAILY_COLUMNS)
    daily_handoff = round_trip(daily, folder + "/handoff/daily")
    region_result = load_region(store, t.region_history, region_handoff)
    daily_result = load_daily(store, t.daily_history, daily_handoff)
    return record(store, report_rows(spark, [region_result, daily_result]), f"as_of-{as_of}")


def log_loads(history: DataFrame, loads: DataFrame, keys: list[str], process: str, failed: bool) -> DataFrame:
    """The log rows of many loads made one after another, in one pass.

    ``loads`` has ``as_of``, the ``keys`` and ``staged`` (how many rows) of what each
    load brings; 0 rows stand for an empty batch. A load deletes what its keys held
    before it: the rows of the last load that had the key, or those of ``history``.
    """
    before = history.count()
    if failed:
        counts = loads.groupBy("as_of").agg(F.sum("staged").alias("staged"), F.lit(0).alias("deleted"))
        total = F.lit(before)
    else:
        held = history.groupBy(*keys).agg(F.count(F.lit(1)).alias("held"))
        per_key = loads.groupBy("as_of", *keys).agg(F.sum("staged").alias("staged")).join(held, keys, "left")
        last = F.lag("staged").over(Window.partitionBy(*keys).orderBy("as_of"))
        per_key = per_key.withColumn("deleted", F.coalesce(last, "held", F.lit(0)))
        counts = per_key.groupBy("as_of").agg(F.sum("staged").alias("staged"), F.sum("deleted").alias("deleted"))
        total = F.lit(before) + F.sum(F.col("staged") - F.col("deleted")).over(Window.partitionBy(F.lit(0)).orderBy("as_of"))
    rows = counts.withColumn("total", total).withColumn("process", F.lit(process)).withColumn("status", F.lit("failed" if failed else "success"))
    rows = rows.withColumn("kept", F.col("total") if failed else F.col("total") - F.col("staged"))
    return rows.select(*(F.col(f.name).cast(f.dataType) for f in LOAD_LOG))


def resume_scheduled_runs_job(
    spark: SparkSession, base: str, first: DateLike = jobs.PERIOD_START, last: DateLike = jobs.PERIOD_END, work: str | None = None
) -> DataFrame:
    """Continue the daily schedule on stored histories; returns the log of all loads.

    ``work`` is the folder that keeps both histories and the log between sessions; a
    new one starts from the given histories. Each process makes the loads of every day
    from ``first`` to ``last`` that come after its last logged one. All of them are
    worked out in one pass over the search log, with the same histories and the same
    log as one by one. A process's new history and its log rows are committed
    together, so a stop at any point neither loses nor repeats a load.
    """
    t = Tables(spark, base)
    store = HistoryStore(spark, work or new_run_folder(spark, "scheduled_runs"))
    store.ensure("region_history", REGION_HISTORY, t.region_history)
    store.ensure("daily_history", DAILY_HISTORY, t.daily_history)
    logged = {r["process"]: r["as_of"] for r in store.load_log().groupBy("process").agg(F.max("as_of").alias("as_of")).collect()}

    def due(process: str):
        """The first and last day still to load, if any."""
        start = as_date(first) if process not in logged else F.greatest(as_date(first), F.date_add(F.lit(logged[process]), 1))
        days = spark.range(1).select(start.alias("first"), as_date(last).alias("last")).first()
        return days if days["first"] <= days["last"] else None

    def load(table: str, process: str, batch: DataFrame, loads: DataFrame, keys: list[str], lengths: dict[str, int]) -> None:
        history, batch = store.read(table), materialize(batch)
        failed = first_problem(batch, lengths) is not None
        log = log_loads(history, loads, keys, process, failed)
        if failed:
            return store.commit({}, log)
        rows = backfill(history, to_smallints(batch, FEATURED_COLUMNS).withColumn("_run", F.lit(0)), keys, ["_run"])
        store.commit({table: store.write_snapshot(table, rows.select(*history.columns), keys)}, log)

    if days := due("region_load"):
        runs = spark.range(1).select(F.explode(F.sequence(F.lit(days["first"]), F.lit(days["last"]))).alias("as_of"))
        runs = runs.withColumn("month_label", month_label(F.col("as_of")))
        loads = interest.place_grid(runs, interest.places(t.regions, "region", jobs.TRACKED_COUNTRY).select("geo_code")).withColumn("staged", F.lit(1))
        loads = loads.unionByName(runs.select("*", F.lit(None).cast("string").alias("geo_code"), F.lit(0).alias("staged")))
        batch = catchup.region_catchup_batch(t.search_log, t.tracked_terms, t.regions, days["first"], days["last"])
        load("region_history", "region_load", batch.select(*REGION_COLUMNS), loads, REGION_KEYS, REGION_LENGTHS)
    if days := due("daily_load"):
        loads = catchup.run_windows(days["first"], days["last"]).withColumn("staged", F.lit(1))
        batch = catchup.daily_catchup_batch(t.search_log, t.tracked_terms, days["first"], days["last"])
        load("daily_history", "daily_load", batch.select(*DAILY_COLUMNS), loads, DAILY_KEYS, {})
    return store.load_log()


def withdraw_run_job(spark: SparkSession, base: str, *run_ids: int) -> DataFrame:
    """Apply every landed run to both histories, then take some back out; returns the
    daily history.

    Every date and region that a withdrawn run covered shows the latest other run
    again, or what was there before any run. By default the latest run that covers a
    date goes. Unknown runs change nothing. Both histories are written, and change
    together or, on a failure, not at all.
    """
    t = Tables(spark, base)
    store = HistoryStore(spark, new_run_folder(spark, "withdrawn_run"))
    daily = RunHistory(store, "daily_history", DAILY_HISTORY, DAILY_KEYS)
    region = RunHistory(store, "region_history", REGION_HISTORY, REGION_KEYS)
    daily.start(t.daily_history)
    region.start(t.region_history)
    by_day = responses.daily_batches(t.daily_responses, t.tracked_terms).where("problem IS NULL")
    by_region = responses.region_batches(t.region_responses, t.tracked_terms).where("problem IS NULL")
    store.commit(daily.replaced([], by_day) | region.replaced([], by_region))
    if not run_ids:
        latest = jobs.latest_run_id(daily.runs().where("run_id IS NOT NULL"))
        run_ids = () if latest is None else (latest,)
    store.commit(daily.replaced(run_ids) | region.replaced(run_ids))
    return daily.read()
