"""Streaming refreshes: files arriving in any order, restarts and replays."""

import glob
import os
import tempfile
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from searchpulse.operators.interest import featured_daily_interest
from searchpulse.plans import jobs
from searchpulse.sources.store import HistoryStore
from searchpulse.sources.tables import  Tables
from searchpulse.streaming.refresh import daily_refresh, refresh_stream

from .compare import assert_same_rows, spark_rows
from .conftest import data_dir


def land_runs(spark, base, landing, run_ids):
    """Write the given runs' landed rows as one file each, in that order."""
    d = Tables(spark, base).daily_responses
    for r in run_ids:
        d.where(F.col("run_id") == r).coalesce(1).write.mode("overwrite").parquet(f"{landing}/run={r}")


def drain(query):
    query.awaitTermination()
    assert query.exception() is None


def test_refresh_equals_backfill_across_restarts_and_late_runs(spark):
    base = data_dir("sf0.01")
    t = Tables(spark, base)
    runs = [r.run_id for r in t.daily_responses.select("run_id").distinct().orderBy(F.desc("run_id")).collect()]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, ckpt = root + "/landing", root + "/checkpoint"
    refresh = daily_refresh(HistoryStore(spark, root + "/store"), t.tracked_terms)
    refresh.start_table(t.daily_history)

    # Newest runs land first; the stream stops, older runs land, and it restarts.
    land_runs(spark, base, landing, runs[:2])
    drain(refresh_stream(spark, refresh, landing, ckpt, glob="*.parquet", max_files_per_trigger=1))
    land_runs(spark, base, landing, runs[2:])
    drain(refresh_stream(spark, refresh, landing, ckpt, glob="*.parquet", max_files_per_trigger=1))
    after = spark_rows(refresh.read())
    assert_same_rows(after, spark_rows(jobs.daily_backfill_from_responses_job(spark, base)), "refresh")

    # A restart with no new file changes nothing.
    drain(refresh_stream(spark, refresh, landing, ckpt, glob="*.parquet"))
    assert_same_rows(spark_rows(refresh.read()), after, "restart")


def test_replayed_micro_batch_adds_nothing(spark):
    base = data_dir("sf0.01")
    t = Tables(spark, base)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    refresh = daily_refresh(HistoryStore(spark, root + "/store"), t.tracked_terms)
    refresh.start_table(t.daily_history)
    batch = t.daily_responses
    refresh.apply(batch, 0)
    once = spark_rows(refresh.read())
    refresh.apply(batch, 0)
    assert_same_rows(spark_rows(refresh.read()), once, "replay")


def land_log_in_arrival_order(spark, base, landing, chunks=8):
    """Write the log as ``chunks`` files in received_ts order, each newer
    (by modification time) than the one before, so a stream reading one file
    per batch sees the log as it arrived and its watermark moves forward."""
    log = Tables(spark, base).search_log
    secs = log.select(F.unix_micros("received_ts").alias("us"))
    cuts = secs.approxQuantile("us", [i / chunks for i in range(1, chunks)], 0.0)
    bounds = [None, *cuts, None]
    for i in range(chunks):
        lo, hi = bounds[i], bounds[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.unix_micros("received_ts") > F.lit(int(lo)))
        if hi is not None:
            cond = cond & (F.unix_micros("received_ts") <= F.lit(int(hi)))
        log.where(cond).coalesce(1).write.parquet(f"{landing}/chunk={i:02d}")
        for f in glob.glob(f"{landing}/chunk={i:02d}/*.parquet"):
            os.utime(f, (1_700_000_000 + i * 100, 1_700_000_000 + i * 100))
