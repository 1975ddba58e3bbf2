"""Hand-offs, staging loads, the load report and the scheduled run."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from searchpulse.plans import jobs, run
from searchpulse.plans.loads import load_daily, load_region
from searchpulse.sources.handoff import csv_read, round_trip
from searchpulse.sources.store import HistoryStore
from searchpulse.sources.tables import DAILY_HISTORY, FEATURED_COLUMNS, REGION_HISTORY, Tables

from .conftest import data_dir

# Made-up regional rows: names with a comma, quotes, accents, the text NA,
# an empty name and NULLs.
ODD_NAMES = [
    ("Río, Norte", "XA-A", 1, "Aug"),
    ('Villa "Sol"', "XA-B", None, "Aug"),
    ("NA", None, 3, "Aug"),
    ("", "XA-D", 4, None),
]


def region_rows(spark):
    rows = [(n, c, *([s] * len(FEATURED_COLUMNS)), m) for n, c, s, m in ODD_NAMES]
    return spark.createDataFrame(rows, REGION_HISTORY)


def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_csv_round_trip_keeps_text_and_nulls(spark):
    df = region_rows(spark)
    back = round_trip(df, folder() + "/handoff")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_csv_read_drops_leading_row_number(spark):
    path = folder() + "/indexed"
    lines = [",date,brisa_olmedal", "0,2024-01-01,5", "1,2024-01-02,"]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(path)
    schema = DAILY_HISTORY.__class__(DAILY_HISTORY.fields[:2])
    got = sorted(tuple(r) for r in csv_read(spark, path, schema).collect())
    assert got == [(dt.date(2024, 1, 1), 5), (dt.date(2024, 1, 2), None)]


def test_rejected_batch_leaves_history_unchanged(spark):
    t = Tables(spark, data_dir("sf0.001"))
    store = HistoryStore(spark, folder())
    batch = t.daily_history.limit(3).withColumn("date", F.date_add("date", 400)).withColumn(
        "brisa_olmedal", F.lit(40000)
    )
    before = sorted(map(tuple, t.daily_history.collect()), key=str)
    result = load_daily(store, t.daily_history, batch)
    assert result.status == "failed" and "SMALLINT" in result.error
    assert (result.counts.deleted, result.counts.kept, result.counts.total) == (0, len(before), len(before))
    assert sorted(map(tuple, store.read("daily_history").collect()), key=str) == before
    assert store.read_staging("daily_history").count() == 0


def test_region_load_rejects_long_code(spark):
    t = Tables(spark, data_dir("sf0.001"))
    store = HistoryStore(spark, folder())
    batch = region_rows(spark).withColumn("geo_code", F.lit("AR-BX"))
    result = load_region(store, t.region_history, batch)
    assert result.status == "failed" and "geo_code" in result.error
    assert store.read("region_history").count() == t.region_history.count()


def test_load_counts_add_up(spark):
    t = Tables(spark, data_dir("sf0.01"))
    store = HistoryStore(spark, folder())
    batch = t.daily_history.where(F.col("date") >= "2024-02-01").withColumn("brisa_olmedal", F.lit(7))
    result = load_daily(store, t.daily_history, batch)
    c = result.counts
    assert result.status == "success"
    assert c.kept + c.deleted == t.daily_history.count()
    assert c.staged == batch.count()
    dates = batch.select("date").distinct()
    assert c.deleted == t.daily_history.join(dates, "date", "left_semi").count()
    assert c.total == c.kept + c.staged == store.read("daily_history").count()
    assert store.read_staging("daily_history").count() == 0


def test_scheduled_run_reports_both_loads(spark):
    report = run.scheduled_run_job(spark, data_dir("sf0.001"), as_of="2025-02-28").collect()
    assert [r.process for r in report] == ["region_load", "daily_load"]
    for r in report:
        assert r.status == "success" and r.error is None
        assert r.total == r.kept + r.staged


def test_daily_job_is_idempotent(spark):
    base = data_dir("sf0.001")
    first = jobs.daily_interest_job(spark, base)
    assert first.where(F.col("date").between("2025-01-28", "2025-02-28")).count() == 32
    again = jobs.daily_interest_job(spark, base)
    assert sorted(map(tuple, first.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)
