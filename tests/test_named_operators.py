"""The load and reshaping steps under their own names, on small rows made up
for each test."""

import datetime as dt

from searchpulse.functions.dates import offset_day, timestamp_to_date
from searchpulse.operators.reshape import align_by_date, align_by_region
from searchpulse.operators.upsert import delete_matching_dates, delete_matching_region_months
from searchpulse.plans.loads import daily_flow
from searchpulse.plans.run import load_report
from searchpulse.session import new_run_folder
from searchpulse.sources.store import HistoryStore, ensure_tables
from searchpulse.sources.tables import DAILY_HISTORY, FEATURED_COLUMNS, SEARCH_LOG, TRACKED_TERMS


def test_day_functions(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 2, 1, 0),)], "ts timestamp")
    r = df.select(timestamp_to_date("ts").alias("utc"), offset_day("ts", 180).alias("local")).first()
    assert (r.utc, r.local) == (dt.date(2024, 1, 2), dt.date(2024, 1, 1))


def test_align_by_date_keeps_dates_every_term_has(spark):
    rows = [(1, "a", 1), (2, "a", 2), (2, "b", None), (3, "b", 5)]
    df = spark.createDataFrame(rows, "date int, column string, score int")
    assert [tuple(r) for r in align_by_date(df, ["a", "b"]).collect()] == [(2, 2, None)]


def test_align_by_region_uses_first_terms_code(spark):
    rows = [
        ("Lugar", "XA-A", "Term A", "a", 10),
        ("Lugar", "XA-Z", "Term B", "b", 20),
        ("Solo", "XA-S", "Term B", "b", 30),
    ]
    df = spark.createDataFrame(rows, "geo_name string, geo_code string, term string, column string, score int")
    got = [tuple(r) for r in align_by_region(df, ["a", "b"], "Term A").collect()]
    assert got == [("Lugar", "XA-A", 10, 20)]


def test_named_deletes_never_match_null_keys(spark):
    daily = spark.createDataFrame([(1, 1), (2, 2), (None, 3)], "date int, v int")
    batch = spark.createDataFrame([(2, 9), (None, 9)], "date int, v int")
    got = sorted((str(r.date), r.v) for r in delete_matching_dates(daily, batch).collect())
    assert got == [("1", 1), ("None", 3)]
    region = spark.createDataFrame([("A", "Aug", 1), ("A", "Jul", 2)], "geo_code string, month_label string, v int")
    rb = spark.createDataFrame([("A", "Aug", 5)], "geo_code string, month_label string, v int")
    assert [tuple(r) for r in delete_matching_region_months(region, rb).collect()] == [("A", "Jul", 2)]


def test_daily_flow_loads_and_reports(spark):
    # Made-up searches for two headline terms on two days.
    t0 = dt.datetime(2024, 5, 30, 12)
    log_rows = []
    searches = [(0, "Brisa Olmedal"), (0, "teo  quintarra"), (1, "BRISA OLMEDAL"), (1, "otra")]
    for i, (day, text) in enumerate(searches):
        ts = t0 + dt.timedelta(days=day)
        log_rows.append((i, ts, ts, text, "XA", "XA-A", None, 396, i, "mobile"))
    log = spark.createDataFrame(log_rows, SEARCH_LOG)
    tracked = spark.createDataFrame(
        [(1, "Brisa Olmedal", 396, True, None, dt.date(2024, 1, 1), None),
         (2, "Teo Quintarra", 396, True, None, dt.date(2024, 1, 1), None)],
        TRACKED_TERMS,
    )
    store = HistoryStore(spark, new_run_folder(spark, "daily_flow_test"))
    history = spark.createDataFrame([], DAILY_HISTORY)
    ensure_tables(store, "daily_history", DAILY_HISTORY, history)
    result = daily_flow(store, log, tracked, history, "2024-05-31")
    assert result.status == "success", result.error
    stored = {r.date: r for r in store.read("daily_history").collect()}
    assert len(stored) == 32  # 2024-04-30 .. 2024-05-31
    assert stored[dt.date(2024, 5, 31)]["brisa_olmedal"] == 100
    assert stored[dt.date(2024, 5, 30)]["brisa_olmedal"] == 100
    assert stored[dt.date(2024, 5, 30)]["teo_quintarra"] == 100
    assert stored[dt.date(2024, 5, 31)]["teo_quintarra"] == 0
    assert stored[dt.date(2024, 5, 29)]["nilda_farru"] is None
    report = load_report(spark, [result]).first()
    assert (report.process, report.status, report.total) == ("daily_load", "success", 32)
    assert store.read("daily_history").columns == ["date", *FEATURED_COLUMNS]
