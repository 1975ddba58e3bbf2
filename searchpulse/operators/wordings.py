"""What people type around the tracked terms: spellings, slips, longer queries, and
queries whose interest moves alike.

The log is first reduced to its distinct queries with their numbers of searches.
Everything after that works on those, so a hot query is one row.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from searchpulse.functions.text import normalize_query
from searchpulse.operators.interest import week_start
from searchpulse.operators.rankings import top_k
from searchpulse.operators.searches import bounded_broadcast
from searchpulse.operators.searchlog import first_deliveries
from searchpulse.operators.terms import featured_terms, tracked_texts
from searchpulse.session import materialize


def query_counts(log: DataFrame) -> DataFrame:
    """``query`` (matching form) and ``searches`` of every query that isn't blank;
    each search counts once, as first delivered."""
    query = normalize_query("query_text").alias("query")
    return first_deliveries(log, ["query_text"]).select(query).where("query <> ''").groupBy("query").agg(F.count(F.lit(1)).alias("searches"))


def one_deleted(text: str) -> Column:
    """Hashes of a text and of every text that misses one of its characters."""
    length = F.length(text)
    rest = lambda i: F.xxhash64(F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, length)))
    return F.array_distinct(F.concat(F.array(F.xxhash64(text)), F.transform(F.sequence(F.lit(1), length), rest)))


def one_error_apart(a: str, b: str) -> Column:
    """Whether one character missing, extra or different, or two neighbours swapped, tells two texts apart."""
    swapped = lambda i: F.concat(F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, F.length(a))) == F.col(b)
    swap = (F.length(a) == F.length(b)) & (F.length(a) > 1) & F.exists(F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), swapped)
    return (F.levenshtein(a, b) == 1) | ((F.col(a) != F.col(b)) & swap)


def near_miss_queries(log: DataFrame, tracked: DataFrame) -> DataFrame:
    """Queries one typing error away from a tracked term.

    Two texts one error apart always have a form in common in which each misses at
    most one character. Queries and terms meet by those forms, then the error is
    checked, so no query is compared with all terms. Columns: query, term, searches,
    """
    return near_misses(materialize(query_counts(log)), tracked)


def near_misses(counts: DataFrame, tracked: DataFrame) -> DataFrame:
    """:func:`near_miss_queries` from written :func:`query_counts`."""
    terms = tracked_texts(tracked).where("term <> ''").select("term")
    terms = tracked_texts(tracked).where("term <> ''").select("term")
    span = terms.agg(F.min(F.length("term")).alias("low"), F.max(F.length("term")).alias("high")).first()
    if span["low"] is None:
        span = {"low": 0, "high": -2}
    near = counts.where(F.length("query").between(span["low"] - 1, span["high"] + 1))
    near = near.join(bounded_broadcast(terms), near["query"] == terms["term"], "left_anti")
    forms = bounded_broadcast(terms.select("term", F.explode(one_deleted("term")).alias("form")))
    pairs = near.select("query", "searches", F.explode(one_deleted("query")).alias("form")).join(forms, "form")
    found = pairs.where(one_error_apart("query", "term")).select("query", "term", "searches").distinct()
    of_terms = counts.select(F.col("query").alias("term"), F.col("searches").alias("term_searches"))
    return found.join(of_terms, "term", "left").select("query", "term", "searches", F.coalesce("term_searches", F.lit(0)).alias("term_searches"))


@F.pandas_udf(T.StringType())
def without_accents(texts: pd.Series) -> pd.Series:
    """Texts without the combining marks of their canonical decomposition."""
    plain = lambda t: "".join(c for c in unicodedata.normalize("NFD", t) if not unicodedata.category(c).startswith("M"))
    return texts.map(plain, na_action="ignore")


def query_variants_of_term(log: DataFrame, tracked: DataFrame) -> DataFrame:
    """The spellings typed for each headline term, equal to it but for case, spaces and accents.

    Spark has no canonical decomposition, so accents are taken off in Python, once for
    each distinct text. Columns: term, query_text, searches, share (of the term's
    searches), matched (also equal with accents, as interest counts).
    """
    typed = first_deliveries(log, ["query_text"]).where("query_text IS NOT NULL").groupBy("query_text").agg(F.count(F.lit(1)).alias("searches"))
    typed = typed.withColumn("plain", without_accents(normalize_query("query_text")))
    terms = featured_terms(tracked).select("term", F.col("query").alias("exact"), without_accents("query").alias("plain"))
    found = typed.join(bounded_broadcast(terms), "plain")
    share = F.col("searches") / F.sum("searches").over(Window.partitionBy("term"))
    return found.select("term", "query_text", "searches", share.alias("share"), (normalize_query("query_text") == F.col("exact")).alias("matched"))


def queries_containing_term(log: DataFrame, tracked: DataFrame) -> DataFrame:
    """All queries that hold every word of a tracked term, in any order.

    A query meets a term only by the term's rarest word, so a word like "de" in many
    terms and queries pairs nothing. Columns: term, query, searches, share (of the
    searches of all queries with the term).
    """
    found = holding_every_word(materialize(query_counts(log)), tracked)
    share = F.col("searches") / F.sum("searches").over(Window.partitionBy("term"))
    return found.select("term", "query", "searches", share.alias("share"))


def holding_every_word(counts: DataFrame, tracked: DataFrame) -> DataFrame:
    """``term``, ``query`` and ``searches`` of the queries in ``counts`` that hold every word of a tracked term."""
    words = lambda c: F.array_distinct(F.split(c, " "))
    by_word = counts.withColumn("words", words("query")).select("query", "searches", "words", F.explode("words").alias("word"))
    terms = tracked_texts(tracked).where("term <> ''").select("term", words("term").alias("needed"))
    use = by_word.groupBy("word").agg(F.count(F.lit(1)).alias("queries"))
    each = terms.select("term", "needed", F.explode("needed").alias("word")).join(use, "word", "left")
    rarest = F.min_by("word", F.struct(F.coalesce("queries", F.lit(0)), "word")).alias("word")
    keys = each.groupBy("term").agg(rarest, F.first("needed").alias("needed"))
    found = by_word.join(bounded_broadcast(keys), "word").where(F.size(F.array_except("needed", "words")) == 0)
    return found.select("term", "query", "searches")


def query_topics(log: DataFrame, tracked: DataFrame) -> DataFrame:
    """The topic of every query, so that interest can count a subject and not one wording of it.

    A tracked term is a topic. It takes the queries with the same words in any order
    and with or without accents ("same words"), those one typing error away ("typing
    error"), and longer ones that hold all its words ("longer query"). The first of
    these that applies decides, then the longest term, then the first by name. All
    other queries form topics by the same words alone ("untracked"), named after the
    wording searched most. Columns: query, topic, matched_by, searches, topic_searches.
    """
    plain_words = lambda c: F.array_join(F.array_sort(F.split(without_accents(c), " ")), " ")
    counts = materialize(query_counts(log).withColumn("words", plain_words(F.col("query"))))
    terms = tracked_texts(tracked).where("term <> ''").select("term", plain_words(F.col("term")).alias("words"))
    ways = [
        ("same words", counts.join(bounded_broadcast(terms), "words")),
        ("typing error", near_misses(counts, tracked)),
        ("longer query", holding_every_word(counts, tracked)),
    ]
    found = reduce(DataFrame.union, (df.select("query", "term", F.lit(i).alias("way"), F.lit(name).alias("matched_by")) for i, (name, df) in enumerate(ways)))
    best = found.groupBy("query").agg(F.min(F.struct("way", (-F.length("term")).alias("shorter"), "term", "matched_by")).alias("best"))
    names = counts.groupBy("words").agg(F.min_by("query", F.struct(-F.col("searches"), "query")).alias("wording"))
    topics = counts.join(best, "query", "left").join(names, "words").select(
        "query", F.coalesce("best.term", "wording").alias("topic"), F.coalesce("best.matched_by", F.lit("untracked")).alias("matched_by"), "searches"
    )
    topics = materialize(topics)
    return topics.join(topics.groupBy("topic").agg(F.sum("searches").alias("topic_searches")), "topic").select(*topics.columns, "topic_searches")


def queries_moving_with_term(log: DataFrame, tracked: DataFrame, min_searches: int = 50, k: int = 10) -> DataFrame:
    """For each headline term, the ``k`` other queries whose weekly share of search moves most like its own.

    A query has rows only for weeks with searches; its other weeks are 0 and add
    nothing to the sums that make up a correlation. So no series is put together, and
    each (query, week) meets only the few headline terms. Columns: term, rank, query,
    correlation, searches.
    """
    one = first_deliveries(log, ["event_ts", "query_text"]).select(F.to_date("event_ts").alias("day"), normalize_query("query_text").alias("query"))
    weekly = materialize(one.select(week_start("day").alias("week"), "query").groupBy("week", "query").agg(F.count(F.lit(1)).alias("n")))
    weeks = materialize(weekly.groupBy("week").agg(F.sum("n").alias("total")))
    n_weeks = weeks.count()
    shares = weekly.where("query <> ''").join(F.broadcast(weeks), "week").select("query", "week", "n", (F.col("n") / F.col("total")).alias("share"))

    terms = featured_terms(tracked).select("term", F.col("query").alias("own"))
    listed = terms.withColumn("_k", F.lit(0)).join(F.broadcast(weeks.select("week").withColumn("_k", F.lit(0))), "_k").drop("_k")
    of_terms = listed.join(shares, (listed["own"] == shares["query"]) & (listed["week"] == shares["week"]), "left")
    of_terms = materialize(of_terms.select("term", "own", listed["week"], F.coalesce("share", F.lit(0.0)).alias("y")))
    varies = lambda c: F.min(c) != F.max(c)
    term_sums = of_terms.groupBy("term").agg(F.sum("y").alias("sy"), F.sum(F.col("y") * F.col("y")).alias("syy"), varies("y").alias("varies")).where("varies").drop("varies")

    totals = shares.groupBy("query").agg(
        F.sum("n").alias("searches"), F.sum("share").alias("sx"), F.sum(F.col("share") * F.col("share")).alias("sxx"),
        (varies("share") | (F.count(F.lit(1)) < n_weeks)).alias("varies"),
    ).where((F.col("searches") >= min_searches) & F.col("varies"))
    together = shares.join(bounded_broadcast(of_terms), "week").where("query <> own").groupBy("term", "query").agg(F.sum(F.col("share") * F.col("y")).alias("sxy"))
    n = F.lit(n_weeks)
    spread = lambda s, ss: F.sqrt(n * F.col(ss) - F.col(s) * F.col(s))
    correlation = F.round((n * F.col("sxy") - F.col("sx") * F.col("sy")) / (spread("sx", "sxx") * spread("sy", "syy")), 6)
    found = together.join(totals, "query").join(F.broadcast(term_sums), "term").withColumn("correlation", correlation)
    ranked = top_k(found, ["term"], [F.desc("correlation"), F.asc("query")], k, salt="query")
    return ranked.select("term", "rank", "query", "correlation", "searches")


def publishable_search_counts(log: DataFrame, min_sessions: int = 10) -> DataFrame:
    """Monthly counts per region and query that show nothing searched in fewer than ``min_sessions`` sessions.

    Rarer queries of a month and region, and blank ones, are pooled in a row with a
    NULL query. Its sessions are counted anew, as one session can hold many of them;
    the row is left out if they are too few as well. Columns: month, region_code,
    query, searches, sessions.
    """
    one = first_deliveries(log, ["event_ts", "query_text", "region_code", "session_id"])
    query = normalize_query("query_text")
    rows = one.select(
        F.trunc(F.to_date("event_ts"), "month").alias("month"), "region_code", F.when(query != "", query).alias("query"), "session_id"
    )
    by_session = materialize(rows.groupBy("month", "region_code", "query", "session_id").agg(F.count(F.lit(1)).alias("n")))
    sizes = [F.sum("n").alias("searches"), F.count(F.lit(1)).alias("sessions")]
    shown = materialize(by_session.where("query IS NOT NULL").groupBy("month", "region_code", "query").agg(*sizes).where(F.col("sessions") >= min_sessions))
    listed = bounded_broadcast(shown.select(F.col("month").alias("m"), F.col("region_code").alias("r"), F.col("query").alias("q")))
    same = (F.col("month") == F.col("m")) & F.col("region_code").eqNullSafe(F.col("r")) & (F.col("query") == F.col("q"))
    pooled = by_session.join(listed, same, "left_anti").groupBy("month", "region_code", "session_id").agg(F.sum("n").alias("n"))
    pooled = pooled.groupBy("month", "region_code").agg(*sizes).where(F.col("sessions") >= min_sessions)
    return shown.unionByName(pooled.withColumn("query", F.lit(None).cast("string")))


def distinctive_queries_by_region(log: DataFrame, regions: DataFrame, min_searches: int = 20, k: int = 10) -> DataFrame:
    """For each region, the ``k`` queries searched there most above their share in the whole country.

    Columns: geo_code, geo_name, rank, query, searches, lift.
    """
    places = regions.where("level = 'region'").select("geo_code", "geo_name", "country_code")
    one = first_deliveries(log, ["query_text", "region_code"]).select(F.col("region_code").alias("geo_code"), normalize_query("query_text").alias("query"))
    counts = materialize(one.groupBy("geo_code", "query").agg(F.count(F.lit(1)).alias("n")).join(bounded_broadcast(places), "geo_code"))
    total = lambda name, *keys: counts.groupBy(*keys).agg(F.sum("n").alias(name))
    found = counts.where((F.col("query") != "") & (F.col("n") >= min_searches))
    found = found.join(total("in_region", "geo_code"), "geo_code").join(total("in_country", "country_code"), "country_code")
    found = found.join(total("of_query", "country_code", "query"), ["country_code", "query"])
    lift = F.round((F.col("n") / F.col("in_region")) / (F.col("of_query") / F.col("in_country")), 6)
    found = found.withColumn("lift", lift).where("lift > 1")
    ranked = top_k(found, ["geo_code"], [F.desc("lift"), F.asc("query")], k, salt="query")
    return ranked.select("geo_code", "geo_name", "rank", "query", F.col("n").alias("searches"), "lift")
