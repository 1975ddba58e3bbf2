"""Search paths inside sessions: what people searched just before a term.

Ordering a session's searches with a window partitioned by ``session_id``
alone would send a whole session to one task, and a session id shared by a
bot or a default client can hold a large part of the log. The previous search
is therefore found in two steps:

1. Within each (session, minute) slice, by a window over that slice only.
2. For the first search of a slice, the last search of the session's previous
   non-empty slice, by a window over one summary row per slice.

Both windows are bounded by how many searches fit in one minute, or by how
many minutes a session spans, never by the size of a session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchpulse.functions.text import normalize_query
from searchpulse.operators.rankings import top_k
from searchpulse.operators.searches import BROADCAST_TERMS_LIMIT, bounded_broadcast, tag_terms
from searchpulse.operators.searchlog import first_deliveries
from searchpulse.operators.terms import featured_terms, tracked_texts
from searchpulse.session import materialize


def previous_search(
    searches: DataFrame, carry: list[str], target: str, keep: list[str], slice_unit: str = "minute"
) -> DataFrame:
    """For each search whose boolean column ``target`` is true, the ``carry``
    columns of the session's previous search, as the struct ``prev``.

    ``searches`` holds one row per search with ``session_id``, ``event_ts``,
    ``event_id``, the ``carry`` and ``keep`` columns and ``target``. ``prev``
    is NULL for a session's first search. Searches with no session or time are
    left out. Columns: session_id, event_ts, event_id, keep..., prev.

    The ordered log is reduced to the target searches plus the first and last
    search of every slice, and that reduced set is written once to the shared
    work folder; both steps below read it, so the log is ordered only once.
    """
    payload = F.struct(*[F.col(c) for c in carry])
    rows = searches.withColumn("_slice", F.date_trunc(slice_unit, "event_ts")).where(
        F.col("session_id").isNotNull() & F.col("_slice").isNotNull()
    )
    inside = Window.partitionBy("session_id", "_slice").orderBy("event_ts", "event_id")
    marked = rows.select(
        "session_id",
        "_slice",
        "event_ts",
        "event_id",
        *keep,
        F.col(target).alias("_target"),
        payload.alias("_self"),
        F.lag(payload).over(inside).alias("prev"),
        F.lag(F.lit(1)).over(inside).isNull().alias("_first"),
        F.lead(F.lit(1)).over(inside).isNull().alias("_last"),
    )
    # Each value is written only on the rows that need it (NULL costs almost
    # nothing in Parquet): targets keep their own columns and predecessor,
    # slice ends their payload.
    is_target = F.col("_target")
    slim = marked.where(is_target | F.col("_first") | F.col("_last")).select(
        "session_id",
        "_slice",
        "event_ts",
        "event_id",
        *[F.when(is_target, F.col(c)).alias(c) for c in keep],
        "_target",
        F.when(F.col("_last"), F.col("_self")).alias("_self"),
        F.when(is_target, F.col("prev")).alias("prev"),
        "_first",
        "_last",
    )
    kept = materialize(slim)
    between = Window.partitionBy("session_id").orderBy("_slice")
    carried = kept.where(F.col("_last")).select(
        "session_id", "_slice", F.lag("_self").over(between).alias("_carried")
    )
    out = ["session_id", "event_ts", "event_id", *keep, "prev"]
    inner = kept.where(F.col("_target") & ~F.col("_first")).select(*out)
    firsts = (
        kept.where(F.col("_target") & F.col("_first"))
        .drop("prev")
        .join(carried, ["session_id", "_slice"], "left")
        .withColumnRenamed("_carried", "prev")
        .select(*out)
    )
    return inner.unionByName(firsts)


def session_funnel_to_term(log: DataFrame, tracked: DataFrame, k: int = 10) -> DataFrame:
    """For each headline term, the sessions that reached it straight from an
    untracked query, and the ``k`` untracked queries that led there most.

    Searches count once (earliest delivery) over the whole log. A search of a
    headline term is reached from an untracked query when the session's
    previous search has non-blank text matching no tracked term. ``sessions``
    counts sessions per leading query; ``reached`` counts sessions per term
    over all leading queries. Columns: term, reached, rank, query, sessions.
    """
    one = first_deliveries(log, ["session_id", "event_ts", "query_text"])
    rows = one.select("event_id", "session_id", "event_ts", normalize_query("query_text").alias("query"))
    featured = featured_terms(tracked).select("query", "term")
    heads = featured.select("query", F.lit(True).alias("headline")).dropDuplicates(["query"])
    searches = (
        tag_terms(rows, tracked_texts(tracked))
        .join(bounded_broadcast(heads, BROADCAST_TERMS_LIMIT), "query", "left")
        .select(
            "event_id",
            "session_id",
            "event_ts",
            "query",
            F.col("term").isNotNull().alias("tracked"),
            F.coalesce(F.col("headline"), F.lit(False)).alias("headline"),
        )
    )
    reached_from = previous_search(searches, ["query", "tracked"], "headline", ["query"])
    from_untracked = reached_from.where(
        F.col("prev").isNotNull()
        & ~F.col("prev.tracked")
        & F.col("prev.query").isNotNull()
        & (F.col("prev.query") != F.lit(""))
    ).select("session_id", "query", F.col("prev.query").alias("lead"))
    led = tag_terms(from_untracked, featured).where(F.col("term").isNotNull())
    pairs = led.select("term", F.col("lead").alias("query"), "session_id").dropDuplicates()
    counts = pairs.groupBy("term", "query").agg(F.count(F.lit(1)).alias("sessions"))
    reached = (
        pairs.select("term", "session_id").dropDuplicates().groupBy("term").agg(F.count(F.lit(1)).alias("reached"))
    )
    order = [F.col("sessions").desc(), F.col("query").asc()]
    ranked = top_k(counts, ["term"], order, k, salt="query")
    return ranked.join(reached, "term").select(
        "term", "reached", F.col("rank").cast("int"), "query", "sessions"
    )

