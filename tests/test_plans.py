"""Physical plans: filters reach the scan, only needed columns are read, the
log is scanned once whatever the number of terms, and no Python runs per row."""

import datetime as dt
import re
import tempfile

from pyspark.sql import functions as F

from searchpulse.operators.models import stitched_daily_series
from searchpulse.operators.rankings import distinct_sessions_per_term_day
from searchpulse.operators.responses import plan_missing_requests
from searchpulse.operators.searches import search_rows, tag_terms, tally_frame
from searchpulse.operators.terms import tracked_texts
from searchpulse.plans import jobs
from searchpulse.sources.tables import Tables

from .conftest import data_dir
from .test_operators import log_rows, responses, tracked_rows


def plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def counted(spark):
    t = Tables(spark, data_dir("sf0.001"))
    return t, search_rows(t.search_log, start="2024-06-01", end="2024-06-30", country="XA", category=396)


def test_filters_and_columns_reach_the_scan(spark):
    _, rows = counted(spark)
    p = plan(rows)
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", p).group(1)
    for part in ("EqualTo(country,XA)", "EqualTo(category,396)", "GreaterThanOrEqual(event_ts", "LessThan(event_ts"):
        assert part in pushed
    schema = re.search(r"ReadSchema: struct<([^>]*)>", p).group(1)
    assert "device" not in schema and "session_id" not in schema and "received_ts" not in schema


def test_log_scanned_once_whatever_the_term_count(spark):
    t, rows = counted(spark)
    few = tracked_texts(t.tracked_terms).limit(3)
    many = tracked_texts(t.tracked_terms).unionByName(
        t.tracked_terms.select(F.concat(F.col("term"), F.lit(" x")).alias("query"), F.col("term"))
    )
    for terms in (few, many):
        p = plan(tally_frame(tag_terms(rows, terms), ["date"]))
        assert len(re.findall(r"search_log\.parquet", p)) == 1
        assert p.count("Exchange hashpartitioning(event_id") == 1


def test_no_python_evaluation_in_jobs(spark):
    base = data_dir("sf0.001")
    for job in (jobs.interest_over_time_job, jobs.interest_by_region_job, jobs.related_queries_job,
                jobs.daily_backfill_from_responses_job, jobs.query_category_classifier_job):
        p = plan(job(spark, base))
        assert "EvalPython" not in p and "PythonUDF" not in p


def test_session_funnel_reads_the_log_once(spark, monkeypatch):
    import searchpulse.operators.sessions as sessions

    written = []
    keep = sessions.materialize

    def capture(df):
        written.append(df)
        return keep(df)

    monkeypatch.setattr(sessions, "materialize", capture)
    out = jobs.session_funnel_to_term_job(spark, data_dir("sf0.001"))
    assert len(written) == 1
    assert len(re.findall(r"search_log\.parquet", plan(written[0]))) == 1
    assert "search_log.parquet" not in plan(out)


def test_stitching_broadcasts_no_landed_scores(spark):
    landed = responses(spark, [(r, dt.date(2024, 1, 9 + r), "a", dt.date(2024, 1, d), 100) for r in (1, 2) for d in (1, 2)])
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/landed"
    landed.write.parquet(path)
    series = stitched_daily_series(spark.read.schema(landed.schema).parquet(path))
    assert "Broadcast" not in plan(series) and series.count() == 2


def test_session_sketches_grow_with_their_sessions(spark):
    # Fixed-size sketches would be kept in the buffers of a plain hash aggregate, one for every day and term.
    log = log_rows(spark, [(i, i % 2, "a", "XA-A", i % 20) for i in range(100)])
    out = distinct_sessions_per_term_day(log, tracked_rows(spark, ["a"]), "2024-01-01", "2024-01-31", approximate=True)
    assert "ObjectHashAggregate(keys=[date" in plan(out)
    assert [r.est_sessions for r in out.collect()] == [10.0, 10.0]


def test_missing_requests_keep_a_term_in_one_row(spark):
    # Made-up terms: "a" is tracked twice, in periods that overlap; one day of it has landed.
    day = lambda month, d: dt.date(2024, month, d)
    periods = [("a", day(1, 5), day(1, 20)), ("a", day(1, 15), day(2, 10)), ("b", day(2, 28), None), ("c", day(3, 5), None)]
    tracked = spark.createDataFrame(periods, "term string, added_on date, retired_on date")
    landed = responses(spark, [(1, day(3, 1), "a", day(1, 5), 50), (1, day(3, 1), "a", day(1, 7), None)])
    out = plan_missing_requests(tracked, landed, "2024-01-01", "2024-03-01")
    assert "explode(sequence" not in plan(out)
    assert {tuple(r) for r in out.collect()} == {
        ("a", "2024-01-06 2024-02-06", 32), ("a", "2024-02-07 2024-03-01", 4), ("b", "2024-02-28 2024-03-01", 3)}
