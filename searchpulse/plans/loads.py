"""Scheduled loads: score or read a batch, check it, and upsert it into history.

A load works on a :class:`~searchpulse.sources.store.HistoryStore`: the history
table (created from the given rows when missing) and its staging twin. A batch
that does not fit the declared column types is rejected before anything is
staged, so history stays as it was, and the load reports a failure instead of
raising.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchpulse.functions.dates import DateLike, as_date, month_label, months_back
from searchpulse.operators.interest import featured_daily_interest, interest_by_region
from searchpulse.operators.reshape import align_terms, batch_problems, check_term_columns, to_smallints
from searchpulse.operators.terms import featured_terms
from searchpulse.sources.store import HistoryStore, LoadCounts
from searchpulse.sources.tables import (
    DAILY_HISTORY,
    FEATURED_COLUMNS,
    REGION_HISTORY,
)

DAILY_KEYS = ["date"]
REGION_KEYS = ["geo_code", "month_label"]
REGION_LENGTHS = {"geo_code": 4, "geo_name": 50, "month_label": 20}
DAILY_COLUMNS = [f.name for f in DAILY_HISTORY.fields]
REGION_COLUMNS = [f.name for f in REGION_HISTORY.fields]


class BatchRejected(ValueError):
    """A batch holds a value that does not fit the history table's types."""


@dataclass
class LoadResult:
    process: str
    status: str
    error: str | None
    counts: LoadCounts
    #: What went wrong in storage or on an executor; None if the batch itself was rejected.
    cause: Exception | None = None


def daily_batch(
    log: DataFrame,
    tracked: DataFrame,
    as_of: DateLike,
    months: int = 1,
    country: str = "XA",
    category: int = 396,
) -> DataFrame:
    """Wide daily batch of one run: headline scores for every day of the
    trailing window (the partial ``as_of`` day included)."""
    check_term_columns(tracked)
    long_df = featured_daily_interest(
        log, tracked, months_back(as_of, months), as_of, country=country, category=category
    )
    return align_terms(long_df, ["date"], FEATURED_COLUMNS, require_all=False)


def region_batch(
    log: DataFrame,
    tracked: DataFrame,
    regions: DataFrame,
    as_of: DateLike,
    months: int = 1,
    country: str = "XA",
    category: int = 396,
) -> DataFrame:
    """Wide regional batch of one run: headline scores for every region of the
    country over the last month, tagged with the run month's label."""
    check_term_columns(tracked)
    terms = featured_terms(tracked)
    scored = interest_by_region(
        log, tracked, regions, months_back(as_of, months), as_of, "region", country, category, terms=terms
    )
    wide = align_terms(scored, ["geo_name", "geo_code"], FEATURED_COLUMNS, require_all=False)
    return wide.withColumn("month_label", month_label(as_date(as_of))).select(*REGION_COLUMNS)


def first_problem(batch: DataFrame, lengths: dict[str, int]) -> str | None:
    """The first reason a batch cannot be stored, or None when it fits."""
    reason = batch_problems(batch, FEATURED_COLUMNS, lengths)
    row = batch.select(reason.alias("r")).where(F.col("r").isNotNull()).limit(1).collect()
    return row[0]["r"] if row else None


def load_batch(
    store: HistoryStore,
    table: str,
    batch: DataFrame,
    keys: list[str],
    lengths: dict[str, int],
    process: str,
    sort_by: list[str] | None = None,
) -> LoadResult:
    """Check, stage and upsert one batch; a misfit batch is a reported failure."""
    problem = first_problem(batch, lengths)
    if problem is not None:
        # A rejected or failed load leaves history as it was, so its size is
        # counted only then.
        before = store.read(table).count()
        counts = LoadCounts(staged=batch.count(), deleted=0, kept=before, total=before)
        return LoadResult(process, "failed", f"batch rejected: {problem}", counts)
    try:
        counts = store.load(table, to_smallints(batch, FEATURED_COLUMNS), keys, sort_by or keys)
    except Exception as exc:  # reported per load; the other load still runs
        before = store.read(table).count()
        counts = LoadCounts(staged=0, deleted=0, kept=before, total=before)
        return LoadResult(process, "failed", f"{type(exc).__name__}: {exc}", counts, exc)
    return LoadResult(process, "success", None, counts)


def load_daily(store: HistoryStore, history: DataFrame, batch: DataFrame) -> LoadResult:
    """Create daily history and staging if missing, then load the batch by date."""
    store.ensure("daily_history", DAILY_HISTORY, history)
    return load_batch(store, "daily_history", batch.select(*DAILY_COLUMNS), DAILY_KEYS, {}, "daily_load", ["date"])


def load_region(store: HistoryStore, history: DataFrame, batch: DataFrame) -> LoadResult:
    """Create regional history and staging if missing, then load the batch by
    code and month label."""
    store.ensure("region_history", REGION_HISTORY, history)
    return load_batch(
        store,
        "region_history",
        batch.select(*REGION_COLUMNS),
        REGION_KEYS,
        REGION_LENGTHS,
        "region_load",
        ["geo_code", "month_label"],
    )


def daily_flow(
    store: HistoryStore, log: DataFrame, tracked: DataFrame, history: DataFrame, as_of: DateLike, months: int = 1
) -> LoadResult:
    """The daily flow for one run: score the trailing window from the log,
    align the headline terms by date and upsert the batch into daily history."""
    return load_daily(store, history, daily_batch(log, tracked, as_of, months))
