"""Single-run loads, run comparison and publishing, against plain Python."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from searchpulse.operators.models import predict_category, train_category_model
from searchpulse.plans import jobs
from searchpulse.sources.store import HistoryStore
from searchpulse.sources.tables import Tables

from .conftest import data_dir

RUN = 1014  # landed complete batches for both histories


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_latest_overlapping_runs_match_every_pair(spark):
    daily = Tables(spark, data_dir("sf0.01")).daily_responses
    for last in (RUN, 10**9):
        some = daily.where(F.col("run_id") <= last)
        runs = some.groupBy("run_date", "run_id").agg(F.min("date"), F.max("date")).collect()
        pairs = [(b[:2], a[:2]) for a in runs for b in runs if a[:2] < b[:2] and a[3] >= b[2] and b[3] >= a[2]]
        new, old = max(pairs)
        assert jobs.latest_overlapping_runs(some) == (old[1], new[1])


def test_daily_load_replaces_the_dates_of_its_run(spark):
    t = Tables(spark, data_dir("sf0.01"))
    batch = jobs._daily_run_batch(t, RUN).select(*jobs.DAILY_COLUMNS).collect()
    assert batch
    dates = {r["date"] for r in batch}
    want = [tuple(r) for r in t.daily_history.collect() if r["date"] not in dates] + [tuple(r) for r in batch]
    assert rows(jobs.daily_load_from_responses_job(spark, data_dir("sf0.01"), RUN)) == sorted(want, key=str)


@pytest.mark.parametrize("job, batch, columns", [
    (jobs.jdbc_staging_load_job, jobs._region_run_batch, jobs.REGION_COLUMNS),
    (jobs.jdbc_daily_staging_load_job, jobs._daily_run_batch, jobs.DAILY_COLUMNS),
])
def test_database_staging_holds_the_batch(spark, job, batch, columns):
    want = rows(batch(Tables(spark, data_dir("sf0.01")), RUN).select(*columns))
    assert want and rows(job(spark, data_dir("sf0.01"), RUN)) == want


def test_storage_errors_are_raised(spark, monkeypatch):
    def fail(*_):
        raise OSError("disk full")

    monkeypatch.setattr(HistoryStore, "publish", fail)
    with pytest.raises(OSError, match="disk full"):
        jobs.daily_load_from_responses_job(spark, data_dir("sf0.01"), RUN)


def test_clustered_history_holds_all_rows(spark):
    got = jobs.clustered_history_write_job(spark, data_dir("sf0.01"))
    assert rows(got) == rows(Tables(spark, data_dir("sf0.01")).daily_history)


def test_categories_match_scoring_every_category(spark):
    # Made-up searches.
    known = [("red car", 1), ("red car", 2), ("red bus", 1), ("blue bus", 3), ("blue sky", 3), ("old car", 2), ("sky", 3)]
    new = ["red sky", "blue car car", "unseen", "old bus", "red car"]
    n, w = len(known), 2.0
    share = {c: k / n for c, k in Counter(c for _, c in known).items()}
    tokens = defaultdict(Counter)
    for text, c in known:
        for t in text.split():
            tokens[t][c] += 1
    mean = lambda text, c: sum(math.log((tokens[t][c] + w * share[c]) / (tokens[t].total() + w)) for t in text.split()) / len(text.split())
    texts = Counter(known)
    best = lambda score: max(share, key=lambda c: (round(score(c), 9), -c))
    want = {t: best(lambda c: texts[t, c] + w * share[c]) if any(t == k for k, _ in known) else best(lambda c: mean(t, c)) for t in new}
    model = train_category_model(spark.createDataFrame(known, "query string, category int"), w)
    found = predict_category(spark.createDataFrame(list(enumerate(new)), "event_id long, query string"), *model)
    assert {r["query"]: r["category"] for r in found.collect()} == want
    assert "NestedLoop" not in found._jdf.queryExecution().toString() and "Cartesian" not in found._jdf.queryExecution().toString()


def test_low_volume_regions_can_be_left_out(spark):
    everywhere = jobs.interest_by_region_job(spark, data_dir("sf0.01")).collect()
    busy = jobs.interest_by_busy_region_job(spark, data_dir("sf0.01")).collect()
    assert 0 < len(busy) < len(everywhere)
    assert sorted(busy) == sorted(r for r in everywhere if r["score"])
