"""Rankings, co-occurrence, trends and sketches over counted searches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchpulse.functions.dates import DateLike, as_date
from searchpulse.functions.text import normalize_query
from searchpulse.operators.interest import featured_daily_interest, interest_by_region, interest_by_region_daily
from searchpulse.operators.searches import (
    bounded_broadcast,
    search_rows,
    tag_terms,
    term_tallies,
)
from searchpulse.operators.searchlog import first_deliveries
from searchpulse.operators.terms import featured_terms, tracked_texts

# Buckets a group is split into before ranking, so a group with millions of
# candidates is ranked by many tasks; the exact top k of each bucket is kept
# and the final rank runs over at most k rows per bucket.
TOP_K_BUCKETS = 64


def top_k(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    salt: str | None = None,
    buckets: int = TOP_K_BUCKETS,
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered in ``rank``.

    With ``salt`` (a column that is unique within a group), each group is first
    cut to its top ``k`` per hash bucket of that column; the union of those
    holds the group's exact top ``k``.
    """
    group = list(group)
    if salt is not None:
        b = F.pmod(F.hash(F.col(salt)), F.lit(buckets))
        pre = df.withColumn("_bucket", b)
        w1 = Window.partitionBy(*group, "_bucket").orderBy(*order)
        df = pre.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_bucket")
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_regions_per_term(
    log: DataFrame,
    tracked: DataFrame,
    regions: DataFrame,
    start: DateLike,
    end: DateLike,
    k: int = 5,
    country: str = "XA",
    category: int = 396,
) -> DataFrame:
    """For each headline term, the ``k`` regions where it scores highest.

    Columns: term, rank, geo_code, geo_name, score.
    """
    terms = featured_terms(tracked).select("query", "term")
    scored = interest_by_region(
        log, tracked, regions, start, end, level="region", geo=country, category=category, terms=terms
    )
    order = [F.col("score").desc(), F.col("share").desc(), F.col("geo_code").asc()]
    out = top_k(scored, ["term"], order, k, salt="geo_code")
    return out.select("term", F.col("rank").cast("int"), "geo_code", "geo_name", "score")


def top_terms_per_region(
    log: DataFrame,
    tracked: DataFrame,
    regions: DataFrame,
    start: DateLike,
    end: DateLike,
    k: int = 10,
    country: str = "XA",
    category: int = 396,
) -> DataFrame:
    """For each region code, the ``k`` tracked texts searched most there.

    Columns: geo_code, geo_name, rank, term, searches.
    """
    rows = search_rows(
        log, start=start, end=end, country=country, category=category, place="region_code"
    ).withColumnRenamed("place", "geo_code")
    _, counts = term_tallies(tag_terms(rows, tracked_texts(tracked)), ["geo_code"])
    order = [F.col("searches").desc(), F.col("term").asc()]
    ranked = top_k(counts, ["geo_code"], order, k, salt="term")
    names = bounded_broadcast(regions.select("geo_code", "geo_name"))
    return ranked.join(names, "geo_code", "left").select(
        "geo_code", "geo_name", F.col("rank").cast("int"), "term", "searches"
    )


def rising_terms(
    log: DataFrame,
    tracked: DataFrame,
    as_of: DateLike,
    min_recent: int = 20,
    country: str = "XA",
    category: int = 396,
) -> DataFrame:
    """Tracked texts whose share of search grew most in the last week.

    recent = the 7 days ending at ``as_of``; base = the 28 days before them.
    Columns: term, recent_searches, base_searches, growth, breakout.
    """
    end = as_date(as_of)
    start = F.date_sub(end, 34)
    rows = search_rows(log, start=start, end=end, country=country, category=category)
    period = F.when(F.col("date") >= F.date_sub(end, 6), F.lit("recent")).otherwise(F.lit("base"))
    rows = rows.withColumn("period", period)
    totals, counts = term_tallies(tag_terms(rows, tracked_texts(tracked)), ["period"])
    tot = totals.groupBy().pivot("period", ["recent", "base"]).agg(F.first("total"))
    cnt = counts.groupBy("term").pivot("period", ["recent", "base"]).agg(F.first("searches"))
    cnt = cnt.select(
        "term",
        F.coalesce("recent", F.lit(0)).alias("recent_searches"),
        F.coalesce("base", F.lit(0)).alias("base_searches"),
    ).where(F.col("recent_searches") >= F.lit(min_recent))
    tot = tot.select(F.col("recent").alias("recent_total"), F.col("base").alias("base_total"))
    j = cnt.withColumn("_k", F.lit(0)).join(F.broadcast(tot.withColumn("_k", F.lit(0))), "_k", "left")
    recent_share = F.col("recent_searches") / F.col("recent_total")
    base_share = F.col("base_searches") / F.col("base_total")
    growth = F.when(F.col("base_searches") > 0, recent_share / base_share)
    return j.select(
        "term",
        F.col("recent_searches").cast("long"),
        F.col("base_searches").cast("long"),
        growth.cast("double").alias("growth"),
        (F.col("base_searches") == 0).alias("breakout"),
    )


def moving_average_interest(
    log: DataFrame, tracked: DataFrame, start: DateLike, end: DateLike, days: int = 7
) -> DataFrame:
    """Headline scores with a trailing mean over the day and the days before.

    Only window days count, so the first days average fewer values.
    Columns: date, term, score, avg7.
    """
    daily = featured_daily_interest(log, tracked, start, end)
    day_no = F.datediff(F.col("date"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("term").orderBy(day_no).rangeBetween(-(days - 1), 0)
    return daily.select("date", "term", "score", F.avg(F.col("score").cast("double")).over(w).alias("avg7"))


def interest_spikes(
    log: DataFrame,
    tracked: DataFrame,
    start: DateLike,
    end: DateLike,
    baseline_days: int = 28,
    min_searches: int = 10,
    sigmas: float = 3.0,
) -> DataFrame:
    """Days when a headline term's searches jump above their recent baseline.

    Flagged when all ``baseline_days`` before the day lie in the window,
    searches >= ``min_searches`` and searches > mean + ``sigmas`` * sd (the
    population sd of the baseline days). Columns: date, term, searches,
    baseline_mean, baseline_sd.
    """
    daily = featured_daily_interest(log, tracked, start, end)
    day_no = F.datediff(F.col("date"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("term").orderBy(day_no).rangeBetween(-baseline_days, -1)
    s = F.col("searches").cast("double")
    out = daily.select(
        "date",
        "term",
        "searches",
        F.avg(s).over(w).alias("baseline_mean"),
        F.stddev_pop(s).over(w).alias("baseline_sd"),
        F.count(F.lit(1)).over(w).alias("_n"),
    )
    full = F.col("date") >= F.date_add(as_date(start), baseline_days)
    hit = (F.col("searches") >= min_searches) & (
        F.col("searches") > F.col("baseline_mean") + F.lit(sigmas) * F.col("baseline_sd")
    )
    return out.where(full & hit).drop("_n")


def region_interest_spikes(
    log: DataFrame,
    tracked: DataFrame,
    regions: DataFrame,
    start: DateLike,
    end: DateLike,
    baseline_days: int = 28,
    min_searches: int = 5,
    sigmas: float = 3.0,
    country: str = "XA",
    category: int = 396,
) -> DataFrame:
    """Days when a headline term's searches in one region jump above that
    region's recent baseline: local surges that a national series hides.

    The rule is that of :func:`interest_spikes`, applied per region to the
    dense day-by-region table (regions of the country, days of the window).
    Columns: date, geo_code, term, searches, baseline_mean, baseline_sd.
    """
    daily = interest_by_region_daily(log, tracked, regions, start, end, country, category)
    day_no = F.datediff(F.col("date"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("term", "geo_code").orderBy(day_no).rangeBetween(-baseline_days, -1)
    s = F.col("searches").cast("double")
    out = daily.select(
        "date",
        "geo_code",
        "term",
        "searches",
        F.avg(s).over(w).alias("baseline_mean"),
        F.stddev_pop(s).over(w).alias("baseline_sd"),
    )
    full = F.col("date") >= F.date_add(as_date(start), baseline_days)
    hit = (F.col("searches") >= min_searches) & (
        F.col("searches") > F.col("baseline_mean") + F.lit(sigmas) * F.col("baseline_sd")
    )
    return out.where(full & hit)


def comparable_interest_over_time(
    log: DataFrame,
    tracked: DataFrame,
    start: DateLike,
    end: DateLike,
    terms: DataFrame | None = None,
) -> DataFrame:
    """Daily scores of several terms on one common scale (one shared peak).

    Columns: date, term, score.
    """
    daily = featured_daily_interest(log, tracked, start, end, terms=terms, peak_by=())
    return daily.select("date", "term", "score")


def distinct_sessions_per_term_day(
    log: DataFrame,
    tracked: DataFrame,
    start: DateLike,
    end: DateLike,
    country: str = "XA",
    category: int = 396,
    approximate: bool = False,
    rsd: float = 0.01,
) -> DataFrame:
    """Distinct sessions per day and term among matching counted searches.

    Exact for the headline terms; with ``approximate`` every tracked text is
    counted with a HyperLogLog sketch of relative error ``rsd``. A sketch grows
    with the sessions in it up to a fixed size, so the many days and terms with
    few sessions need little memory. Columns: date, term, sessions (or est_sessions).
    """
    terms = tracked_texts(tracked) if approximate else featured_terms(tracked).select("query", "term")
    rows = search_rows(log, start=start, end=end, country=country, category=category, keep=["session_id"])
    tagged = tag_terms(rows, terms).where(F.col("term").isNotNull())
    if approximate:
        buckets_log2 = math.ceil(2 * math.log2(1.04 / rsd))
        est = F.hll_sketch_estimate(F.hll_sketch_agg("session_id", buckets_log2))
        return tagged.groupBy("date", "term").agg(est.cast("double").alias("est_sessions"))
    return tagged.groupBy("date", "term").agg(F.count_distinct("session_id").alias("sessions"))


def session_queries(log: DataFrame) -> DataFrame:
    """Distinct (session_id, query) pairs over the whole log, one delivery per
    search, blank and NULL text left out."""
    one = first_deliveries(log, ["session_id", "query_text"])
    q = normalize_query("query_text")
    return (
        one.select("session_id", q.alias("query"))
        .where(F.col("query").isNotNull() & (F.col("query") != ""))
        .dropDuplicates(["session_id", "query"])
    )


def related_queries(log: DataFrame, tracked: DataFrame, k: int = 10) -> DataFrame:
    """For each headline term, the ``k`` other queries most often searched in
    the same sessions. Columns: term, rank, query, sessions.

    Sessions are joined to at most one row per headline term they contain, so
    the join emits at most (headline terms) rows per session query; a session
    that dominates the log is split by adaptive skew handling.
    """
    sq = session_queries(log)
    feat = featured_terms(tracked).select(F.col("query").alias("fquery"), "term")
    with_term = sq.join(bounded_broadcast(feat), sq["query"] == feat["fquery"]).select(
        "session_id", "term", "fquery"
    )
    pairs = sq.join(with_term, "session_id").where(F.col("query") != F.col("fquery"))
    counts = pairs.groupBy("term", "query").agg(F.count(F.lit(1)).alias("sessions"))
    order = [F.col("sessions").desc(), F.col("query").asc()]
    ranked = top_k(counts, ["term"], order, k, salt="query")
    return ranked.select("term", F.col("rank").cast("int"), "query", "sessions")


def term_pairs_in_sessions(log: DataFrame, tracked: DataFrame) -> DataFrame:
    """Sessions in which two headline terms were both searched.

    Each session is reduced to the sorted set of headline terms it searched;
    sessions are counted per distinct set, and pairs are expanded only from
    those few sets, never per session. Columns: term_a, term_b, sessions.
    """
    rows = search_rows(log, keep=["session_id"])
    feat = featured_terms(tracked).select("query", "term")
    tagged = tag_terms(rows, feat).where(F.col("term").isNotNull())
    sets = tagged.groupBy("session_id").agg(F.array_sort(F.collect_set("term")).alias("terms"))
    per_set = sets.where(F.size("terms") >= 2).groupBy("terms").agg(F.count(F.lit(1)).alias("n"))
    arr = F.col("terms")
    pairs = F.flatten(
        F.transform(
            arr,
            lambda a, i: F.transform(
                F.slice(arr, i + 2, F.size(arr)), lambda b: F.struct(a.alias("a"), b.alias("b"))
            ),
        )
    )
    return (
        per_set.select(F.explode(pairs).alias("p"), "n")
        .groupBy(F.col("p.a").alias("term_a"), F.col("p.b").alias("term_b"))
        .agg(F.sum("n").cast("long").alias("sessions"))
    )


#: Queries that a summary of frequent queries keeps at most. An estimate is off by
#: no more than about 3.5 searches for every so many searches in the log.
SUMMARY_QUERIES = 1_000_000


def approx_top_queries(log: DataFrame, k: int = 100, tracked_queries: int = SUMMARY_QUERIES) -> DataFrame:
    """About the ``k`` most searched queries of the whole log, in bounded memory.

    After searches are reduced to one delivery each, every task keeps a summary of its
    frequent queries, of bounded size. Only the summaries are shuffled and merged, never
    the distinct texts. Counts are exact while the log has fewer distinct queries than a
    summary keeps. Columns: query, est_searches.
    """
    one = first_deliveries(log, ["query_text"]).select(normalize_query("query_text").alias("query")).where("query <> ''")
    top = one.agg(F.expr(f"approx_top_k(query, {k}, {tracked_queries})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(F.col("t.item").alias("query"), F.col("t.count").cast("double").alias("est_searches"))


def trending_searches(log: DataFrame, start: DateLike, end: DateLike, days: int = 28, k: int = 10) -> DataFrame:
    """Per country and day, the ``k`` queries that rise most above their mean of the ``days`` days before.

    Only days on which a query was searched can rise, so its usual level comes from a
    window over its own days. Columns: country, date, rank, query, searches, rise.
    """
    one = first_deliveries(log, ["event_ts", "country", "query_text"])
    one = one.select("country", F.to_date("event_ts").alias("date"), normalize_query("query_text").alias("query"))
    one = one.where((F.col("query") != "") & F.col("country").isNotNull() & F.col("date").between(F.date_sub(as_date(start), days), as_date(end)))
    daily = one.groupBy("country", "query", "date").agg(F.count(F.lit(1)).alias("searches"))
    before = Window.partitionBy("country", "query").orderBy(F.unix_date("date")).rangeBetween(-days, -1)
    usual = F.coalesce(F.sum("searches").over(before), F.lit(0)) / days
    rising = daily.withColumn("rise", F.round(F.col("searches") - usual, 6)).where((F.col("date") >= as_date(start)) & (F.col("rise") > 0))
    ranked = top_k(rising, ["country", "date"], [F.desc("rise"), F.asc("query")], k, salt="query")
    return ranked.select("country", "date", "rank", "query", "searches", "rise")
