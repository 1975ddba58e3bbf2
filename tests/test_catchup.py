"""A one-pass catch-up equals replaying the scheduled runs one by one."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from searchpulse.operators.upsert import upsert
from searchpulse.plans import jobs
from searchpulse.plans.loads import DAILY_COLUMNS, REGION_COLUMNS, REGION_KEYS, daily_batch, region_batch
from searchpulse.sources.tables import FEATURED_COLUMNS, Tables

from .compare import assert_same_rows, spark_rows
from .conftest import data_dir

# A short period that crosses a month end, so two month labels are replayed.
FIRST, LAST = dt.date(2024, 6, 27), dt.date(2024, 7, 2)


def _smallints(df, cols):
    return df.select(*[F.col(c).cast("smallint") if c in FEATURED_COLUMNS else F.col(c) for c in cols])


def _days():
    d = FIRST
    while d <= LAST:
        yield d
        d += dt.timedelta(days=1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_catchup_equals_runs_in_order(spark, folder):
    base = data_dir(folder)
    t = Tables(spark, base)
    history = t.daily_history
    for as_of in _days():
        batch = _smallints(daily_batch(t.search_log, t.tracked_terms, as_of.isoformat()), DAILY_COLUMNS)
        history = upsert(history, batch, ["date"])
    got = jobs.daily_catchup_from_events_job(spark, base, FIRST.isoformat(), LAST.isoformat())
    assert_same_rows(spark_rows(got), spark_rows(history.select(*got.columns)), f"daily@{folder}")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_region_catchup_equals_runs_in_order(spark, folder):
    base = data_dir(folder)
    t = Tables(spark, base)
    history = t.region_history
    for as_of in _days():
        batch = _smallints(region_batch(t.search_log, t.tracked_terms, t.regions, as_of.isoformat()), REGION_COLUMNS)
        history = upsert(history, batch, REGION_KEYS)
    got = jobs.region_catchup_from_events_job(spark, base, FIRST.isoformat(), LAST.isoformat())
    assert_same_rows(spark_rows(got), spark_rows(history.select(*got.columns)), f"region@{folder}")
