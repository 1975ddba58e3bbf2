"""Whole-log statistics: clean-up, volumes, delivery delays and matching.

Queries here read the search log without a country or category filter. The
log is the largest input, so every operator reduces it with one shuffle keyed
by ``event_id`` (which spreads hot terms and places evenly) and lets partial
aggregation shrink everything else before it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchpulse.functions.text import normalize_query
from searchpulse.operators.searches import bounded_broadcast, search_rows, tag_terms, term_tallies
from searchpulse.session import materialize
from searchpulse.operators.terms import tracked_texts
from searchpulse.sources.tables import SEARCH_LOG

LOG_COLUMNS = [f.name for f in SEARCH_LOG.fields]


def dedupe_search_log(log: DataFrame) -> DataFrame:
    """One row per ``event_id``: its delivery with the earliest ``received_ts``.

    Copies share ``event_id`` and ``received_ts`` and are equal, so the choice
    among them does not matter. ``min_by`` aggregates partially before the
    shuffle, so repeated deliveries within a file never cross the network.
    """
    others = [c for c in LOG_COLUMNS if c != "event_id"]
    first = F.min_by(F.struct(*others), F.col("received_ts")).alias("d")
    return log.groupBy("event_id").agg(first).select("event_id", *[F.col("d." + c).alias(c) for c in others])


def first_deliveries(log: DataFrame, columns: list[str]) -> DataFrame:
    """Earliest delivery per search, limited to ``columns`` (plus event_id)."""
    others = [c for c in columns if c not in ("event_id", "received_ts")]
    first = F.min_by(F.struct(*others), F.col("received_ts")).alias("d")
    return log.groupBy("event_id").agg(first, F.min("received_ts").alias("received_ts")).select(
        "event_id", "received_ts", *[F.col("d." + c).alias(c) for c in others]
    )


def daily_search_counts(log: DataFrame) -> DataFrame:
    """Searches per UTC day and normalised query, tracked or not.

    Each search counts once, by its earliest delivery, so the counts add up to
    the number of distinct searches. NULL text is a group of its own.
    """
    one = first_deliveries(log, ["event_ts", "query_text"])
    return (
        one.select(F.to_date("event_ts").alias("date"), normalize_query("query_text").alias("query"))
        .groupBy("date", "query")
        .agg(F.count(F.lit(1)).alias("searches"))
    )


def earliest_arrivals(log: DataFrame) -> DataFrame:
    """Per search: its earliest ``received_ts`` and the ``event_ts`` of that
    delivery. Both aggregates have fixed-width buffers, so they run as a hash
    aggregation that folds repeated deliveries before the shuffle."""
    return log.groupBy("event_id").agg(
        F.min_by("event_ts", "received_ts").alias("event_ts"), F.min("received_ts").alias("received_ts")
    )


def late_events_by_day(log: DataFrame) -> DataFrame:
    """Per event day: searches, those first received on a later day, those
    received before they were made (device clock ahead), and the largest delay
    in hours. A search is taken as first delivered (see :func:`earliest_arrivals`)."""
    one = earliest_arrivals(log)
    date = F.to_date("event_ts")
    delay_s = F.unix_micros("received_ts") - F.unix_micros("event_ts")
    return (
        one.select(
            date.alias("date"),
            (F.to_date("received_ts") > date).alias("late"),
            (F.col("received_ts") < F.col("event_ts")).alias("skewed"),
            (delay_s / F.lit(3_600_000_000.0)).alias("delay_h"),
        )
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("searches"),
            F.count(F.when(F.col("late"), 1)).alias("late"),
            F.count(F.when(F.col("skewed"), 1)).alias("skewed"),
            F.max("delay_h").alias("max_delay_hours"),
        )
    )


def delivery_delays(log: DataFrame) -> DataFrame:
    """Per search: event day and delay in seconds to its first delivery."""
    one = earliest_arrivals(log)
    delay = (F.unix_micros("received_ts") - F.unix_micros("event_ts")) / F.lit(1_000_000.0)
    return one.select(F.to_date("event_ts").alias("date"), delay.alias("delay_s"))


def approx_delivery_delay_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per event day, the median and 99th percentile of delivery delay.

    ``percentile_approx`` keeps a bounded summary per day and merges summaries
    across tasks; with accuracy 10,000 the rank error is at most 0.01 % of the
    day's count, and every returned value is an observed delay.
    """
    d = delivery_delays(log)
    q = F.percentile_approx("delay_s", [0.5, 0.99], accuracy)
    return d.groupBy("date").agg(q.alias("q")).select(
        "date", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p99_s")
    )


def term_match_counts(log: DataFrame, tracked: DataFrame) -> DataFrame:
    """Per tracked term row: searches matching it after normalisation, and how
    many of those were typed exactly in its stored form.

    Each search counts once, by its earliest delivery. The log is reduced to
    counts per exact text before it meets the term list, so a hot term never
    concentrates raw rows in one task.
    """
    one = first_deliveries(log, ["query_text"]).where(F.col("query_text").isNotNull())
    per_text = one.groupBy("query_text").agg(F.count(F.lit(1)).alias("n"))
    per_text = per_text.withColumn("query_n", normalize_query("query_text"))
    matched = per_text.groupBy("query_n").agg(F.sum("n").alias("searches"))
    terms = tracked.select("term_id", "term", normalize_query("term").alias("query_n"))
    exact = per_text.select(F.col("query_text").alias("term"), F.col("n").alias("exact_form"))
    return (
        terms.join(matched, "query_n", "left")
        .join(exact, "term", "left")
        .select(
            "term_id",
            "term",
            F.coalesce("searches", F.lit(0)).cast("long").alias("searches"),
            F.coalesce("exact_form", F.lit(0)).cast("long").alias("exact_form"),
        )
    )


def term_share_of_search(log: DataFrame, tracked: DataFrame) -> DataFrame:
    """Per UTC day: all searches, those matching any tracked term, and the share."""
    rows = search_rows(log)
    terms = tracked_texts(tracked).select("query", F.lit("tracked").alias("term"))
    totals, counts = term_tallies(tag_terms(rows, terms), ["date"])
    return (
        totals.join(counts, "date", "left")
        .select(
            "date",
            F.col("total").alias("searches"),
            F.coalesce("searches", F.lit(0)).alias("tracked"),
        )
        .withColumn("share", F.col("tracked") / F.col("searches"))
    )


def untracked_query_discovery(log: DataFrame, tracked: DataFrame, min_searches: int = 50) -> DataFrame:
    """Frequent normalised queries that match no tracked term: candidates.

    Each search counts once, by its earliest delivery. Columns: query,
    searches, days (distinct UTC event dates).
    """
    texts = tracked_texts(tracked).select("query")
    one = first_deliveries(log, ["event_ts", "query_text"]).select(
        F.to_date("event_ts").alias("date"), normalize_query("query_text").alias("query")
    )
    one = one.where(F.col("query").isNotNull() & (F.col("query") != ""))
    per_day = one.groupBy("query", "date").agg(F.count(F.lit(1)).alias("n"))
    per_query = per_day.groupBy("query").agg(
        F.sum("n").cast("long").alias("searches"), F.count(F.lit(1)).alias("days")
    )
    return per_query.where(F.col("searches") >= F.lit(min_searches)).join(
        bounded_broadcast(texts), "query", "left_anti"
    )


def region_hierarchy_rollup(log: DataFrame, regions: DataFrame) -> DataFrame:
    """Searches for every place, rolled up through ``parent_code`` to any depth.

    A search's own place is its city, else its region, else its country (each
    search counted once, by its earliest delivery). Counts are aggregated to
    one row per place first; each step up the hierarchy then joins that small
    table to the parent links, until no count has a parent left. The log is
    scanned once whatever the depth.
    """
    one = first_deliveries(log, ["country", "region_code", "city_code"])
    own = F.coalesce("city_code", "region_code", "country")
    direct = materialize(
        one.where(own.isNotNull()).groupBy(own.alias("geo_code")).agg(F.count(F.lit(1)).alias("direct"))
    )
    links = bounded_broadcast(
        regions.select("geo_code", "parent_code").where(F.col("parent_code").isNotNull())
    )
    total = direct.select("geo_code", F.col("direct").alias("n"))
    frontier = total
    steps = 0
    limit = regions.count()
    while True:
        frontier = materialize(
            frontier.join(links, "geo_code")
            .groupBy(F.col("parent_code").alias("geo_code"))
            .agg(F.sum("n").alias("n"))
        )
        if frontier.isEmpty():
            break
        steps += 1
        if steps > limit:
            raise ValueError("parent_code links form a cycle")
        total = total.unionByName(frontier)
    total = total.groupBy("geo_code").agg(F.sum("n").alias("searches"))
    return (
        regions.select("geo_code", "level")
        .join(total, "geo_code", "left")
        .join(direct, "geo_code", "left")
        .select(
            "geo_code",
            "level",
            F.coalesce("searches", F.lit(0)).cast("long").alias("searches"),
            F.coalesce("direct", F.lit(0)).cast("long").alias("direct"),
        )
    )


def tracking_coverage(log: DataFrame, tracked: DataFrame) -> DataFrame:
    """Per tracked term row: its matching searches inside its tracking period
    (``added_on`` to ``retired_on``, both inclusive, open while active) and
    those before it was added or after it was retired, with the first and
    last day it was searched.

    Each search counts once, by its earliest delivery, over the whole log. The
    log is reduced to searches per normalised text and day before it meets the
    term list, so the join and the period tests run on a days-by-texts table.
    Columns: term_id, term, added_on, retired_on, searches_tracked,
    searches_before, searches_after, first_search, last_search.
    """
    one = first_deliveries(log, ["event_ts", "query_text"]).where(F.col("query_text").isNotNull())
    per_day = one.groupBy(normalize_query("query_text").alias("query_n"), F.to_date("event_ts").alias("date")).agg(
        F.count(F.lit(1)).alias("n")
    )
    terms = tracked.select("term_id", "term", "added_on", "retired_on", normalize_query("term").alias("query_n"))
    texts = terms.select("query_n").distinct()
    matched = per_day.join(bounded_broadcast(texts), "query_n")
    j = terms.join(matched, "query_n", "left")
    d, added, retired = F.col("date"), F.col("added_on"), F.col("retired_on")
    before = d < added
    after = retired.isNotNull() & (d > retired)
    inside = d.isNotNull() & ~before & ~after

    def total(cond: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("long")

    return j.groupBy("term_id", "term", "added_on", "retired_on").agg(
        total(inside).alias("searches_tracked"),
        total(before).alias("searches_before"),
        total(after).alias("searches_after"),
        F.min("date").alias("first_search"),
        F.max("date").alias("last_search"),
    )
