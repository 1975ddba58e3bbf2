"""Interest scores by day, week, hour, place and month.

Each function takes the search log and the tracked terms as DataFrames and
returns a long table ``(keys..., term, searches, score)``. Scores follow
:mod:`searchpulse.functions.scoring`; the peak is the largest share of a term
over the rows it is compared with (its window days, or its places).

Counting reduces the log to one row per key and term before any join or
window, so the grids, joins and windows below run over small aggregates whose
size depends on days, places and terms, not on the number of searches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchpulse.functions.dates import DateLike, as_date
from searchpulse.functions.scoring import scaled_score, share_of
from searchpulse.operators.searches import bounded_broadcast, search_rows, tag_terms, term_tallies
from searchpulse.operators.terms import featured_terms, tracked_texts

def day_grid(terms: DataFrame, start: DateLike, end: DateLike, name: str = "date") -> DataFrame:
    """Each term row repeated for every day from ``start`` to ``end``."""
    days = F.explode(F.sequence(as_date(start), as_date(end)))
    return terms.select("*", days.alias(name))


def week_start(d: str) -> F.Column:
    """Sunday that starts the Sunday-to-Saturday week of a date."""
    return F.date_sub(F.col(d), F.dayofweek(F.col(d)) - 1)


def score_rows(
    grid: DataFrame,
    totals: DataFrame,
    counts: DataFrame,
    keys: Sequence[str],
    peak_by: Sequence[str] = ("term",),
) -> DataFrame:
    """Attach ``searches``, ``share``, ``peak`` and ``score`` to every grid row.

    ``grid`` holds every output row (``keys`` and ``term``); a row with no
    search gets 0. ``peak_by`` names the columns a peak is taken within; an
    empty list means one peak over the whole grid.
    """
    keys = list(keys)
    g = (
        grid.join(counts, [*keys, "term"], "left")
        .join(totals, keys, "left")
        .withColumn("searches", F.coalesce(F.col("searches"), F.lit(0)).cast("long"))
        .withColumn("share", share_of("searches", "total"))
    )
    if peak_by:
        w = Window.partitionBy(*peak_by)
        out = g.withColumn("peak", F.max("share").over(w))
    else:
        # One peak over everything: a one-row aggregate joined back by a
        # constant key (a broadcast of exactly one row).
        peak = g.agg(F.max("share").alias("peak")).withColumn("_k", F.lit(0))
        out = g.withColumn("_k", F.lit(0)).join(F.broadcast(peak), "_k").drop("_k")
    return out.withColumn("score", scaled_score("share", "peak"))


def _tallies(log, terms, keys, **filters):
    rows = search_rows(log, **filters)
    tagged = tag_terms(rows, terms)
    return term_tallies(tagged, keys)


def interest_over_time(
    log: DataFrame,
    tracked: DataFrame,
    start: DateLike,
    end: DateLike,
    geo: str = "XA",
    category: int = 396,
) -> DataFrame:
    """Daily score of every tracked text searched in the window, every day.

    Columns: date, term (matching form), searches, score.
    """
    totals, counts = _tallies(
        log, tracked_texts(tracked), ["date"], start=start, end=end, country=geo, category=category
    )
    listed = counts.select("term").distinct()
    out = score_rows(day_grid(listed, start, end), totals, counts, ["date"])
    return out.select("date", "term", "searches", "score")


def featured_daily_interest(
    log: DataFrame,
    tracked: DataFrame,
    start: DateLike,
    end: DateLike,
    country: str = "XA",
    category: int = 396,
    offset_minutes: int = 0,
    terms: DataFrame | None = None,
    peak_by: Sequence[str] = ("term",),
) -> DataFrame:
    """Daily score of the headline terms (display form) for every window day.

    Columns: date, term, column, searches, score. ``terms`` replaces the
    headline list (columns query, term, column); ``peak_by=()`` scales all
    listed terms to one common peak.
    """
    terms = featured_terms(tracked) if terms is None else terms
    totals, counts = _tallies(
        log,
        terms,
        ["date"],
        start=start,
        end=end,
        country=country,
        category=category,
        offset_minutes=offset_minutes,
    )
    listed = terms.select("term", "column").distinct()
    out = score_rows(day_grid(listed, start, end), totals, counts, ["date"], peak_by)
    return out.select("date", "term", "column", "searches", "score")


def interest_over_time_weekly(
    log: DataFrame,
    tracked: DataFrame,
    start: DateLike,
    end: DateLike,
    country: str = "XA",
    category: int = 396,
) -> DataFrame:
    """Weekly (Sunday to Saturday) score of tracked texts; edge weeks partial.

    Columns: week_start, term, searches, score.
    """
    rows = search_rows(log, start=start, end=end, country=country, category=category)
    rows = rows.withColumn("week_start", week_start("date"))
    totals, counts = term_tallies(tag_terms(rows, tracked_texts(tracked)), ["week_start"])
    listed = counts.select("term").distinct()
    first = F.date_sub(as_date(start), F.dayofweek(as_date(start)) - 1)
    last = F.date_sub(as_date(end), F.dayofweek(as_date(end)) - 1)
    weeks = F.explode(F.sequence(first, last, F.expr("interval 7 days")))
    grid = listed.select("term", weeks.alias("week_start"))
    out = score_rows(grid, totals, counts, ["week_start"])
    return out.select("week_start", "term", "searches", "score")


def interest_over_time_hourly(
    log: DataFrame,
    tracked: DataFrame,
    start_ts: str,
    end_ts: str,
    country: str = "XA",
    category: int = 396,
) -> DataFrame:
    """Hourly score of the headline terms over ``[start_ts, end_ts)``.

    Columns: hour, term, searches, score.
    """
    rows = search_rows(log, start_ts=start_ts, end_ts=end_ts, country=country, category=category, keep=["event_ts"])
    rows = rows.withColumn("hour", F.date_trunc("hour", "event_ts")).drop("event_ts")
    terms = featured_terms(tracked)
    totals, counts = term_tallies(tag_terms(rows, terms), ["hour"])
    lo = F.to_timestamp(F.lit(start_ts))
    hi = F.to_timestamp(F.lit(end_ts)) - F.expr("interval 1 hour")
    hours = F.explode(F.sequence(lo, hi, F.expr("interval 1 hour")))
    grid = terms.select("term").distinct().select("term", hours.alias("hour"))
    out = score_rows(grid, totals, counts, ["hour"])
    return out.select("hour", "term", "searches", "score")


def place_column(level: str) -> str:
    """Log column that holds a search's place at a level."""
    return {"country": "country", "region": "region_code", "city": "city_code"}[level]


def places(regions: DataFrame, level: str, geo: str | None) -> DataFrame:
    """Places of one level, within country ``geo`` below country level."""
    p = regions.where(F.col("level") == F.lit(level))
    if level != "country" and geo is not None:
        p = p.where(F.col("country_code") == F.lit(geo))
    return p.select("geo_code", "geo_name")


def place_grid(terms: DataFrame, place_rows: DataFrame) -> DataFrame:
    """Every place for each term: the dense output of a regional table.

    The place list is a bounded dimension; it is broadcast under a checked size
    and matched to each term through a shared constant key.
    """
    p = place_rows.withColumn("_k", F.lit(0))
    t = terms.withColumn("_k", F.lit(0))
    return t.join(bounded_broadcast(p), "_k").drop("_k")


def interest_by_region(
    log: DataFrame,
    tracked: DataFrame,
    regions: DataFrame,
    start: DateLike,
    end: DateLike,
    level: str = "region",
    geo: str = "XA",
    category: int = 396,
    terms: DataFrame | None = None,
    keep_low_volume: bool = True,
) -> DataFrame:
    """Score per place and term over a window.

    Places without a search for the term score 0, or are left out unless
    ``keep_low_volume``.

    Default terms are every tracked text with a counted match (reported in
    matching form). Columns: geo_code, geo_name, term, searches, share, score.
    """
    country = None if level == "country" else geo
    t = tracked_texts(tracked) if terms is None else terms
    rows = search_rows(
        log, start=start, end=end, country=country, category=category, place=place_column(level)
    ).withColumnRenamed("place", "geo_code")
    totals, counts = term_tallies(tag_terms(rows, t), ["geo_code"])
    if terms is None:
        listed = counts.select("term").distinct()
    else:
        listed = terms.drop("query").distinct()
    grid = place_grid(listed, places(regions, level, geo))
    scored = score_rows(grid, totals, counts, ["geo_code"])
    return scored if keep_low_volume else scored.where("searches > 0")


def interest_by_region_daily(
    log: DataFrame,
    tracked: DataFrame,
    regions: DataFrame,
    start: DateLike,
    end: DateLike,
    country: str = "XA",
    category: int = 396,
) -> DataFrame:
    """Score per day, region and headline term; one peak per term overall.

    Columns: date, geo_code, term, searches, score.
    """
    rows = search_rows(
        log, start=start, end=end, country=country, category=category, place="region_code"
    ).withColumnRenamed("place", "geo_code")
    terms = featured_terms(tracked)
    totals, counts = term_tallies(tag_terms(rows, terms), ["date", "geo_code"])
    grid = day_grid(place_grid(terms.select("term").distinct(), places(regions, "region", country)), start, end)
    out = score_rows(grid, totals, counts, ["date", "geo_code"])
    return out.select("date", "geo_code", "term", "searches", "score")


def monthly_interest_by_region(
    log: DataFrame,
    tracked: DataFrame,
    regions: DataFrame,
    country: str = "XA",
    category: int = 396,
) -> DataFrame:
    """Score per calendar month, region and headline term over the whole log.

    The peak is a term's largest share among one month's regions. Months are
    those with at least one counted search. Columns: month, geo_code, term,
    searches, score.
    """
    rows = search_rows(log, country=country, category=category, place="region_code")
    rows = rows.withColumnRenamed("place", "geo_code").withColumn("month", F.trunc("date", "month"))
    terms = featured_terms(tracked)
    totals, counts = term_tallies(tag_terms(rows, terms), ["month", "geo_code"])
    months = totals.select("month").distinct()
    base = place_grid(terms.select("term").distinct(), places(regions, "region", country))
    grid = base.withColumn("_k", F.lit(0)).join(bounded_broadcast(months.withColumn("_k", F.lit(0))), "_k").drop("_k")
    out = score_rows(grid, totals, counts, ["month", "geo_code"], ("month", "term"))
    return out.select("month", "geo_code", "term", "searches", "score")


def interest_by_device(
    log: DataFrame,
    tracked: DataFrame,
    start: DateLike,
    end: DateLike,
    country: str = "XA",
    category: int = 396,
) -> DataFrame:
    """Daily score of the headline terms per device class.

    A day's share is taken among the counted searches made from that device;
    each term is scaled to its own peak per device, so the mobile and desktop
    series of one term can be laid over each other. Searches with no device
    are left out. Devices are those seen among counted searches.
    Columns: date, device, term, searches, score.
    """
    rows = search_rows(
        log, start=start, end=end, country=country, category=category, place="device"
    ).withColumnRenamed("place", "device")
    terms = featured_terms(tracked)
    totals, counts = term_tallies(tag_terms(rows, terms), ["date", "device"])
    devices = totals.select("device").distinct()
    base = terms.select("term").distinct().withColumn("_k", F.lit(0))
    pairs = base.join(bounded_broadcast(devices.withColumn("_k", F.lit(0))), "_k").drop("_k")
    grid = day_grid(pairs, start, end)
    out = score_rows(grid, totals, counts, ["date", "device"], ("term", "device"))
    return out.select("date", "device", "term", "searches", "score")


def region_share_change(
    log: DataFrame,
    tracked: DataFrame,
    regions: DataFrame,
    as_of: DateLike,
    days: int = 28,
    country: str = "XA",
    category: int = 396,
) -> DataFrame:
    """Change of each headline term's share of search per region between two
    back-to-back windows: ``recent`` (the ``days`` days ending at ``as_of``)
    and ``base`` (the ``days`` days before those).

    A share is the term's searches over all counted searches of the region in
    that window, 0 when the region had none. Every region of the country is
    listed for every term. Columns: geo_code, geo_name, term, base_searches,
    recent_searches, base_share, recent_share, change.
    """
    end = as_date(as_of)
    split = F.date_sub(end, days - 1)
    rows = search_rows(
        log,
        start=F.date_sub(end, 2 * days - 1),
        end=end,
        country=country,
        category=category,
        place="region_code",
    ).withColumnRenamed("place", "geo_code")
    rows = rows.withColumn("recent", F.col("date") >= split)
    terms = featured_terms(tracked)
    totals, counts = term_tallies(tag_terms(rows, terms), ["geo_code", "recent"])

    def split_sum(c: str, recent: bool) -> F.Column:
        return F.sum(F.when(F.col("recent") == F.lit(recent), F.col(c)).otherwise(F.lit(0)))

    cnt = counts.groupBy("geo_code", "term").agg(
        split_sum("searches", False).alias("base_searches"),
        split_sum("searches", True).alias("recent_searches"),
    )
    tot = totals.groupBy("geo_code").agg(
        split_sum("total", False).alias("base_total"),
        split_sum("total", True).alias("recent_total"),
    )
    grid = place_grid(terms.select("term").distinct(), places(regions, "region", country))
    g = grid.join(cnt, ["geo_code", "term"], "left").join(tot, "geo_code", "left")
    base_share = share_of("base_searches", "base_total")
    recent_share = share_of("recent_searches", "recent_total")
    return g.select(
        "geo_code",
        "geo_name",
        "term",
        F.coalesce(F.col("base_searches"), F.lit(0)).cast("long").alias("base_searches"),
        F.coalesce(F.col("recent_searches"), F.lit(0)).cast("long").alias("recent_searches"),
        base_share.alias("base_share"),
        recent_share.alias("recent_share"),
        (recent_share - base_share).alias("change"),
    )


def term_correlations(daily: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of the daily scores of every two headline terms.

    ``daily`` is long, ``(date, term, column, score)``, one row per day and
    term; ``columns`` are the term columns of the history tables, in order.
    The days are pivoted into one row per day, which is then spread into one
    row per pair of columns (a fixed list set by the history schema, never by
    the data), and each pair is aggregated over the days both terms have.
    A pair whose series is constant on either side has no correlation (NULL).
    Columns: term_a, term_b, days, correlation; term_a's column comes first
    in ``columns``.
    """
    columns = list(columns)
    wide = daily.groupBy("date").pivot("column", columns).agg(F.first("score").cast("double"))
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1 :]]
    spread = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(a).alias("column_a"),
                    F.lit(b).alias("column_b"),
                    F.col(a).alias("x"),
                    F.col(b).alias("y"),
                )
                for a, b in pairs
            ]
        )
    )
    both = wide.select(spread.alias("p")).select("p.*").where(F.col("x").isNotNull() & F.col("y").isNotNull())
    stats = both.groupBy("column_a", "column_b").agg(
        F.count(F.lit(1)).alias("days"),
        F.covar_pop("x", "y").alias("cov"),
        F.stddev_pop("x").alias("sx"),
        F.stddev_pop("y").alias("sy"),
    )
    # Divided out only when both deviations are positive, so a constant series
    # gives NULL instead of a division by zero.
    correlation = F.when((F.col("sx") > 0) & (F.col("sy") > 0), F.col("cov") / (F.col("sx") * F.col("sy")))
    long_pairs = stats.select("column_a", "column_b", "days", correlation.alias("correlation"))
    names = daily.select("column", "term").distinct()
    a_names = names.select(F.col("column").alias("column_a"), F.col("term").alias("term_a"))
    b_names = names.select(F.col("column").alias("column_b"), F.col("term").alias("term_b"))
    return (
        long_pairs.join(bounded_broadcast(a_names), "column_a")
        .join(bounded_broadcast(b_names), "column_b")
        .select("term_a", "term_b", "days", "correlation")
    )


# ISO weekday numbers (1 = Monday) and their English three-letter names.
WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def weekday_profile(
    log: DataFrame,
    tracked: DataFrame,
    start: DateLike,
    end: DateLike,
    country: str = "XA",
    category: int = 396,
) -> DataFrame:
    """How each headline term's share of search varies over the week.

    Per term and ISO weekday: the window days falling on it, the matching
    searches, the mean daily share (days with no search count as 0) and an
    index: that mean over the term's mean daily share across all window days,
    times 100 (NULL when the term has no share at all).
    Columns: term, weekday, day_name, days, searches, mean_share, index.
    """
    terms = featured_terms(tracked)
    totals, counts = _tallies(log, terms, ["date"], start=start, end=end, country=country, category=category)
    listed = terms.select("term", "column").distinct()
    daily = score_rows(day_grid(listed, start, end), totals, counts, ["date"])
    iso = (F.dayofweek("date") + F.lit(5)) % F.lit(7) + F.lit(1)
    per_day = daily.select("term", iso.alias("weekday"), "searches", "share")
    by_weekday = per_day.groupBy("term", "weekday").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("searches").cast("long").alias("searches"),
        F.avg("share").alias("mean_share"),
    )
    overall = per_day.groupBy("term").agg(F.avg("share").alias("_overall"))
    names = F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), F.col("weekday"))
    return by_weekday.join(overall, "term").select(
        "term",
        F.col("weekday").cast("int"),
        names.alias("day_name"),
        "days",
        "searches",
        "mean_share",
        F.when(F.col("_overall") > 0, F.col("mean_share") / F.col("_overall") * F.lit(100.0)).alias("index"),
    )


def region_concentration(
    log: DataFrame,
    tracked: DataFrame,
    start: DateLike,
    end: DateLike,
    country: str = "XA",
    category: int = 396,
) -> DataFrame:
    """How concentrated each headline term's searches are across regions.

    Per term over the window: the regions where it was searched, its
    searches, the region with the most of them (ties to the smaller code), that
    region's share, and the Herfindahl index (the sum of squared regional
    shares: 1 when one region has all searches, near 1/n when n share them
    evenly). A term with no search has no top region, share or index.
    Columns: term, regions, searches, top_region, top_share, hhi.
    """
    rows = search_rows(
        log, start=start, end=end, country=country, category=category, place="region_code"
    ).withColumnRenamed("place", "geo_code")
    terms = featured_terms(tracked)
    _, counts = term_tallies(tag_terms(rows, terms), ["geo_code"])
    first = Window.partitionBy("term").orderBy(F.col("searches").desc(), F.col("geo_code").asc())
    top = (
        counts.withColumn("_r", F.row_number().over(first))
        .where(F.col("_r") == 1)
        .select("term", F.col("geo_code").alias("top_region"), F.col("searches").alias("_top"))
    )
    per_term = counts.groupBy("term").agg(
        F.count(F.lit(1)).alias("regions"),
        F.sum("searches").alias("_total"),
        F.sum(F.col("searches").cast("double") * F.col("searches")).alias("_squares"),
    )
    total = F.col("_total").cast("double")
    return (
        terms.select("term")
        .distinct()
        .join(per_term, "term", "left")
        .join(top, "term", "left")
        .select(
            "term",
            F.coalesce("regions", F.lit(0)).cast("long").alias("regions"),
            F.coalesce("_total", F.lit(0)).cast("long").alias("searches"),
            "top_region",
            F.when(total > 0, F.col("_top") / total).alias("top_share"),
            F.when(total > 0, F.col("_squares") / (total * total)).alias("hhi"),
        )
    )
