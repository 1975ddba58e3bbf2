"""Histories and streams that go on where an earlier run stopped, and exact text in hand-offs."""

from searchpulse.plans.run import scheduled_run_job
from searchpulse.session import configure, new_run_folder
from searchpulse.sources.handoff import round_trip
from searchpulse.sources.store import HistoryStore
from searchpulse.sources.tables import DAILY_HISTORY
from tests.conftest import data_dir


def test_scheduled_runs_build_on_each_other(spark):
    configure(spark)
    work, folder = new_run_folder(spark, "two_runs"), data_dir("sf0.001")
    first = {r["process"]: r for r in scheduled_run_job(spark, folder, "2024-06-30", work).collect()}
    second = {r["process"]: r for r in scheduled_run_job(spark.newSession(), folder, "2024-09-30", work).collect()}
    for load in first:
        assert second[load]["status"] == "success"
        assert second[load]["total"] == first[load]["total"] - second[load]["deleted"] + second[load]["staged"]
    store = HistoryStore(spark, work)
    store.ensure("daily_history", DAILY_HISTORY)
    assert store.read("daily_history").count() == second["daily_load"]["total"]


def test_text_survives_the_csv_hand_off(spark):
    rows = [(i, t) for i, t in enumerate([" Norte ", "\\N", "", None, "NA", 'a "b", c', "\ttab", "null"])]
    df = spark.createDataFrame(rows, "id int, name string")
    assert sorted(map(tuple, round_trip(df, new_run_folder(spark, "text")).collect())) == rows
