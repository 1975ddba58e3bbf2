"""Counting searches: the base of every interest figure.

A search is one ``event_id``. The log may hold several deliveries of one
search (exact copies and re-sends), so every count is a count of distinct
``event_id`` among the rows that pass the filters.

Plan shape, for a log of any size:

1. One scan with the time window, country and category pushed into Parquet.
2. Each row is tagged with the tracked term its normalised text equals (a
   broadcast join when the term list is small enough, checked by counting it).
3. One shuffle of raw rows, keyed by ``event_id`` and the counting keys, after
   a map-side partial aggregation that folds repeated deliveries of a search
   inside each task. Both the per-key totals and the per-term counts come out
   of that one exchange; only partial counts move afterwards. Keying on
   ``event_id`` spreads a hot term or a dominant region evenly, and the partial
   aggregation keeps a search delivered millions of times from landing whole
   in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from searchpulse.functions.dates import DateLike, day_start, local_day
from searchpulse.functions.text import normalize_query
from searchpulse.session import materialize

# Largest term list that is broadcast to every task. Above it the tag join is
# a shuffle join, and adaptive execution splits the partition of a hot term.
BROADCAST_TERMS_LIMIT = 2_000_000


def search_rows(
    log: DataFrame,
    *,
    start: DateLike | None = None,
    end: DateLike | None = None,
    country: str | None = None,
    category: int | None = None,
    offset_minutes: int = 0,
    start_ts: str | None = None,
    end_ts: str | None = None,
    place: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Rows of the log that count, projected to what counting needs.

    ``start``/``end`` are inclusive days of ``event_ts`` (UTC, or cut
    ``offset_minutes`` behind UTC); ``start_ts``/``end_ts`` are a half-open
    range of instants instead. ``place`` names a location column that must be
    set; it is returned as ``place``. Output columns: ``event_id``, ``date``,
    ``query`` (normalised text), then ``place`` and ``keep`` when asked.
    """
    cond: list[Column] = []
    ts = F.col("event_ts")
    if start is not None:
        lo = day_start(start)
        if offset_minutes:
            lo = lo + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(int(offset_minutes)))
        cond.append(ts >= lo)
    if end is not None:
        hi = day_start(end, 1)
        if offset_minutes:
            hi = hi + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(int(offset_minutes)))
        cond.append(ts < hi)
    if start_ts is not None:
        cond.append(ts >= F.to_timestamp(F.lit(start_ts)))
    if end_ts is not None:
        cond.append(ts < F.to_timestamp(F.lit(end_ts)))
    if country is not None:
        cond.append(F.col("country") == F.lit(country))
    if category is not None:
        cond.append(F.col("category") == F.lit(int(category)))
    if place is not None:
        cond.append(F.col(place).isNotNull())
    rows = log
    for c in cond:
        rows = rows.where(c)
    cols = [
        F.col("event_id"),
        local_day("event_ts", offset_minutes).alias("date"),
        normalize_query("query_text").alias("query"),
    ]
    if place is not None:
        cols.append(F.col(place).alias("place"))
    cols += [F.col(k) for k in keep]
    return rows.select(*cols)


# Largest payload, summed over the rows' values, that is broadcast. Text
# columns are counted by their UTF-8 length and other values as 8 bytes, so a
# list of long texts is not broadcast just because it has few rows.
BROADCAST_BYTES_LIMIT = 64 * 1024 * 1024


def _row_bytes(df: DataFrame) -> Column:
    widths = [
        F.coalesce(F.octet_length(F.col(f"`{f.name}`")), F.lit(0))
        if isinstance(f.dataType, (T.StringType, T.BinaryType))
        else F.lit(8)
        for f in df.schema.fields
    ]
    return sum(widths[1:], widths[0]) if widths else F.lit(0)


def small_enough(df: DataFrame, limit: int, max_bytes: int = BROADCAST_BYTES_LIMIT) -> bool:
    """True when ``df`` has at most ``limit`` rows whose values add up to at
    most ``max_bytes`` (counted, not estimated, in one job that reads at most
    ``limit + 1`` rows)."""
    r = df.limit(limit + 1).agg(
        F.count(F.lit(1)).alias("n"), F.sum(_row_bytes(df).cast("long")).alias("b")
    ).first()
    return r["n"] <= limit and (r["b"] or 0) <= max_bytes


# Dimension rows (places, months, term lists) broadcast into joins; each use
# checks the bound by counting before it hints a broadcast.
BROADCAST_DIM_LIMIT = 1_000_000


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_DIM_LIMIT) -> DataFrame:
    """Broadcast hint only when ``df`` is proven to hold at most ``limit`` rows
    and :data:`BROADCAST_BYTES_LIMIT` bytes of values."""
    return F.broadcast(df) if small_enough(df, limit) else df


def tag_terms(rows: DataFrame, terms: DataFrame, limit: int = BROADCAST_TERMS_LIMIT) -> DataFrame:
    """Add ``term``: the tracked term whose matching form equals ``query``.

    ``terms`` has ``query`` (matching form) and ``term`` (name to report).
    Untracked searches keep ``term`` NULL so they still count in totals. A
    matching form shared by several reported names tags the row once per name.
    """
    t = terms.select("query", "term").dropDuplicates()
    side = F.broadcast(t) if small_enough(t, limit) else t
    return rows.join(side, "query", "left")


def tally_frame(tagged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Counts per key and term (``term`` NULL for the key's total) as a plan.

    Each search is reduced to one row per key with the set of terms its
    deliveries matched (partially in each task, then once more after the
    shuffle); exploding that set with a NULL marker and counting gives every
    (key, term) count and every key's total from the one shuffle of raw rows.
    Columns: keys..., term, n.
    """
    keys = list(keys)
    per_search = tagged.groupBy("event_id", *keys).agg(
        F.collect_set("term").alias("terms")
    )
    with_total = F.array_union(F.array(F.lit(None).cast("string")), F.col("terms"))
    return (
        per_search.select(*keys, F.explode(with_total).alias("term"))
        .groupBy(*keys, "term")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def term_tallies(
    tagged: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Per-key totals and per-key-and-term counts from one ``event_id`` shuffle.

    The small result of :func:`tally_frame` is written once to the shared work
    folder, so the log is scanned once even though the totals, the counts and
    the list of matched terms are all read from it.

    Returns ``(totals[keys..., total], counts[keys..., term, searches])``.
    """
    keys = list(keys)
    tallies = materialize(tally_frame(tagged, keys))
    totals = tallies.where(F.col("term").isNull()).select(*keys, F.col("n").alias("total"))
    counts = tallies.where(F.col("term").isNotNull()).select(
        *keys, "term", F.col("n").alias("searches")
    )
    return totals, counts
