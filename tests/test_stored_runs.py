"""Stored histories: failed commits, resumed schedules and withdrawn runs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from searchpulse.operators import responses
from searchpulse.plans import jobs
from searchpulse.plans.loads import daily_batch, load_daily, load_region, region_batch
from searchpulse.plans.run import resume_scheduled_runs_job, withdraw_run_job
from searchpulse.session import new_run_folder
from searchpulse.sources.store import HistoryStore
from searchpulse.sources.tables import DAILY_HISTORY, REGION_HISTORY, Tables
from searchpulse.streaming.refresh import daily_refresh, region_refresh

from .compare import assert_same_rows, spark_rows
from .conftest import data_dir


@pytest.mark.parametrize("step", ["_switch", "the list"])
def test_a_failed_load_is_not_in_history_after_a_restart(spark, monkeypatch, step):
    root, t = new_run_folder(spark, "failed_load"), Tables(spark, data_dir("sf0.001"))
    store = HistoryStore(spark, root)
    store.ensure("daily_history", DAILY_HISTORY, t.daily_history)
    before = spark_rows(store.read("daily_history"))
    batch = t.daily_history.where("date IS NOT NULL").withColumn("brisa_olmedal", F.lit(1))

    def fail(*_):
        raise OSError("storage is away")

    with monkeypatch.context() as m:
        if step == "_switch":
            m.setattr(HistoryStore, "_switch", fail)
        else:
            write = type(spark.range(1).write)
            append = write.json
            m.setattr(write, "json", lambda self, path, **kw: fail() if path.endswith("_commits") else append(self, path, **kw))
        result = load_daily(store, t.daily_history, batch)
    assert (result.status, result.counts.deleted, result.counts.total) == ("failed", 0, len(before))
    assert_same_rows(spark_rows(store.read("daily_history")), before, "this session")
    again = HistoryStore(spark, root)
    again.ensure("daily_history", DAILY_HISTORY)
    assert_same_rows(spark_rows(again.read("daily_history")), before, "after a restart")
    assert load_daily(again, t.daily_history, batch).status == "success"


def stored(spark, work):
    store = HistoryStore(spark, work)
    store.ensure("daily_history", DAILY_HISTORY)
    store.ensure("region_history", REGION_HISTORY)
    return spark_rows(store.read("daily_history")), spark_rows(store.read("region_history"))


def test_resumed_schedule_equals_single_loads_however_it_is_split(spark):
    base = data_dir("sf0.001")
    t, days = Tables(spark, base), [dt.date(2024, 8, 30) + dt.timedelta(i) for i in range(4)]
    store, want = HistoryStore(spark, new_run_folder(spark, "one_by_one")), []
    for day in days:
        for result in (
            load_region(store, t.region_history, region_batch(t.search_log, t.tracked_terms, t.regions, day)),
            load_daily(store, t.daily_history, daily_batch(t.search_log, t.tracked_terms, day)),
        ):
            c = result.counts
            want.append((day, result.process, result.status, c.staged, c.deleted, c.kept, c.total))
    histories = spark_rows(store.read("daily_history")), spark_rows(store.read("region_history"))

    whole, split = new_run_folder(spark, "whole"), new_run_folder(spark, "split")
    calls = [(whole, days[0], days[-1]), (split, days[0], days[1]), (split, days[0], days[-1]), (split, days[0], days[-1])]
    for work, first, last in calls:
        log = resume_scheduled_runs_job(spark.newSession(), base, first, last, work)
    for work in (whole, split):
        log = resume_scheduled_runs_job(spark, base, days[0], days[-1], work)
        assert sorted(map(tuple, log.collect())) == sorted(want)
        for got, expected in zip(stored(spark, work), histories):
            assert_same_rows(got, expected, work)


def test_a_place_that_does_not_fit_fails_its_loads_only(spark, tmp_path):
    base = data_dir("sf0.001")
    folder = str(tmp_path)
    for name in ("search_log", "tracked_terms", "daily_history", "region_history"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{base}/{name}.parquet")
    bad = spark.createDataFrame([("XA-TOO-LONG", "Nowhere", "XA", "region", "XA")], Tables(spark, base).regions.schema)
    Tables(spark, base).regions.unionByName(bad).write.parquet(f"{folder}/regions.parquet")
    log = resume_scheduled_runs_job(spark, folder, "2024-06-01", "2024-06-02").collect()
    history = Tables(spark, base).region_history.count()
    regional = [r for r in log if r["process"] == "region_load"]
    assert [(r["status"], r["deleted"], r["kept"], r["total"]) for r in regional] == [("failed", 0, history, history)] * 2
    assert {r["status"] for r in log if r["process"] == "daily_load"} == {"success"}


def without_runs(spark, base, folder, run_ids):
    """The tables of a folder without some landed runs."""
    for name in ("tracked_terms", "daily_history", "region_history"):
        (folder / f"{name}.parquet").symlink_to(f"{base}/{name}.parquet")
    for name in ("daily_responses", "region_responses"):
        getattr(Tables(spark, base), name).where(~F.col("run_id").isin(run_ids)).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_withdrawn_runs_equal_a_backfill_of_the_others(spark, tmp_path, name):
    base = data_dir(name)
    t = Tables(spark, base)
    batches = responses.daily_batches(t.daily_responses, t.tracked_terms).where("problem IS NULL")
    latest = jobs.latest_run_id(batches)
    other = jobs.latest_run_id(batches.where(F.col("run_id") != latest))
    for i, runs in enumerate([[latest], [other, latest, -5]]):
        folder = tmp_path / str(i)
        folder.mkdir()
        want = jobs.daily_backfill_from_responses_job(spark, without_runs(spark, base, folder, runs))
        got = withdraw_run_job(spark, base, *(runs if i else ()))
        assert_same_rows(spark_rows(got), spark_rows(want), str(runs))


@pytest.mark.parametrize("kind", ["daily", "region"])
def test_a_late_row_can_spoil_a_run_that_was_applied(spark, kind):
    base = data_dir("sf0.01")
    t = Tables(spark, base)
    landed, given = getattr(t, f"{kind}_responses"), getattr(t, f"{kind}_history")
    make = {"daily": daily_refresh, "region": region_refresh}[kind]
    refresh = make(HistoryStore(spark, new_run_folder(spark, "late_row")), t.tracked_terms)
    refresh.start_table(given)
    # Made up: the last row of the latest applied run lands late, with a score that fits no SMALLINT.
    item = {"daily": "date", "region": "geo_name"}[kind]
    run = jobs.latest_run_id(refresh.batches(landed))
    name, last = landed.where(F.col("run_id") == run).agg(F.max(F.struct("term", item))).first()[0]
    is_late = (F.col("run_id") == run) & (F.col("term") == name) & (F.col(item) == last)
    late = landed.where(is_late).withColumn("score", F.lit(70_000))
    refresh.apply(landed.where(~is_late & (F.col("run_id") == run)), 0)
    with_run = spark_rows(refresh.read())
    refresh.apply(landed.where(F.col("run_id") != run), 1)
    refresh.apply(late, 2)
    refresh.apply(late, 2)
    want = make(HistoryStore(spark, new_run_folder(spark, "without_run")), t.tracked_terms)
    want.start_table(given)
    want.apply(landed.where(F.col("run_id") != run), 0)
    assert_same_rows(spark_rows(refresh.read()), spark_rows(want.read()), kind)
    assert with_run != spark_rows(refresh.read())
