"""Estimates built on the counted searches and landed series: sampled scores,
a stitched long series, a short-term forecast and a category classifier.

All of them aggregate first (per day, per run, per token and category) and fit
or combine those small aggregates with grouped sums and windows, so their cost
is one pass over the input plus work proportional to days, runs or vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchpulse.functions.dates import DateLike, as_date
from searchpulse.functions.scoring import scaled_score, share_of
from searchpulse.functions.text import normalize_query
from searchpulse.operators.interest import day_grid, score_rows
from searchpulse.operators.searches import search_rows, tag_terms, term_tallies
from searchpulse.operators.searchlog import first_deliveries
from searchpulse.operators.terms import featured_terms, tracked_texts
from searchpulse.session import materialize


def sample_searches(rows: DataFrame, fraction: float, seed: int = 42) -> DataFrame:
    """Keep a repeatable pseudo-random ``fraction`` of searches.

    The choice hashes ``event_id`` with ``seed``, so every delivery of one
    search is kept or dropped together and reruns pick the same sample.
    """
    buckets = 1_000_000
    h = F.pmod(F.xxhash64(F.col("event_id"), F.lit(seed)), F.lit(buckets))
    return rows.where(h < F.lit(int(fraction * buckets)))


def sampled_interest_over_time(
    log: DataFrame,
    tracked: DataFrame,
    start: DateLike,
    end: DateLike,
    fraction: float = 0.1,
    seed: int = 42,
    country: str = "XA",
    category: int = 396,
) -> DataFrame:
    """Daily score of every tracked text computed from a sample of searches.

    Columns: date, term, sampled_searches, score.
    """
    rows = sample_searches(search_rows(log, start=start, end=end, country=country, category=category), fraction, seed)
    totals, counts = term_tallies(tag_terms(rows, tracked_texts(tracked)), ["date"])
    listed = counts.select("term").distinct()
    out = score_rows(day_grid(listed, start, end), totals, counts, ["date"])
    return out.select("date", "term", F.col("searches").alias("sampled_searches"), "score")


def stitched_daily_series(responses: DataFrame) -> DataFrame:
    """One long daily series per term on a single scale across runs.

    Each run is scaled to its own peak, so consecutive runs of a term are tied
    together through the dates they share: the ratio of the later run's scores
    to the earlier run's on those dates rescales the earlier run. Factors are
    chained back from the latest run (factor 1) as a running sum of logs. Each
    date takes the latest run that covers it, and the result is scaled so the
    term's largest value is 100. Runs sharing no positive score with the next
    run are kept at the next run's scale. Only scores in 0-100 are used.

    All joins are merge joins: landed scores take little room in files, so they
    would be broadcast, and need far more in memory.

    Columns: term, date, value, run_id.
    """
    d = responses.where(F.col("score").between(0, 100)).select("term", "run_id", "run_date", "date", "score").distinct()
    runs = d.select("term", "run_id", "run_date").distinct()
    order = Window.partitionBy("term").orderBy("run_date", "run_id")
    runs = runs.withColumn("next_run", F.lead("run_id").over(order))
    a = d.alias("a")
    b = d.select("term", F.col("run_id").alias("next_run"), "date", F.col("score").alias("next_score"))
    overlap = a.join(runs.select("term", "run_id", "next_run").hint("merge"), ["term", "run_id"]).join(b.hint("merge"), ["term", "next_run", "date"])
    ratios = overlap.groupBy("term", "run_id").agg(
        F.sum("score").alias("s_run"), F.sum("next_score").alias("s_next")
    )
    ratio = F.when((F.col("s_run") > 0) & (F.col("s_next") > 0), F.col("s_next") / F.col("s_run")).otherwise(1.0)
    runs = runs.join(ratios.select("term", "run_id", ratio.alias("ratio")).hint("merge"), ["term", "run_id"], "left")
    runs = runs.withColumn("ratio", F.coalesce("ratio", F.lit(1.0)))
    later_first = Window.partitionBy("term").orderBy(F.desc("run_date"), F.desc("run_id")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    runs = runs.withColumn("factor", F.exp(F.sum(F.log("ratio")).over(later_first)))
    latest = d.groupBy("term", "date").agg(
        F.max_by(F.struct("score", "run_id"), F.struct("run_date", "run_id")).alias("l")
    )
    series = latest.select("term", "date", F.col("l.score").alias("score"), F.col("l.run_id").alias("run_id"))
    series = series.join(runs.select("term", "run_id", "factor").hint("merge"), ["term", "run_id"])
    series = series.withColumn("raw", F.col("score") * F.col("factor"))
    top = Window.partitionBy("term")
    value = F.when(F.max("raw").over(top) > 0, F.lit(100.0) * F.col("raw") / F.max("raw").over(top)).otherwise(0.0)
    return series.select("term", "date", value.alias("value"), "run_id")


def daily_term_series(
    log: DataFrame, tracked: DataFrame, start: DateLike, end: DateLike, country: str = "XA", category: int = 396
) -> DataFrame:
    """Per headline term and every day: searches, all counted searches, share."""
    terms = featured_terms(tracked).select("query", "term")
    rows = search_rows(log, start=start, end=end, country=country, category=category)
    totals, counts = term_tallies(tag_terms(rows, terms), ["date"])
    grid = day_grid(terms.select("term").distinct(), start, end)
    g = grid.join(counts, ["date", "term"], "left").join(totals, "date", "left")
    return g.select(
        "date",
        "term",
        F.coalesce("searches", F.lit(0)).cast("double").alias("searches"),
        F.coalesce("total", F.lit(0)).cast("double").alias("total"),
        share_of("searches", "total").alias("share"),
    )


def fit_trend_weekday(series: DataFrame, value: str, half_life: int, origin: DateLike) -> DataFrame:
    """Least-squares line over all days up to ``origin`` plus a multiplicative
    day-of-week factor, per term. A day counts half as much as one ``half_life``
    days later.

    Columns: term, intercept, slope, n, dow, dow_factor (x is days since
    ``origin``; the line is evaluated at x, then multiplied by the factor).
    """
    o = as_date(origin)
    s = series.withColumn("x", F.datediff("date", o).cast("double")).where("x <= 0")
    s = s.withColumn("w", F.pow(F.lit(2.0), F.col("x") / half_life))
    sums = s.groupBy("term").agg(
        F.sum("w").alias("n"),
        F.sum(F.col("w") * F.col("x")).alias("sx"),
        F.sum(F.col("w") * F.col(value)).alias("sy"),
        F.sum(F.col("w") * F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("w") * F.col("x") * F.col(value)).alias("sxy"),
    )
    den = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(den != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / den).otherwise(0.0)
    line = sums.select(
        "term", "n", slope.alias("slope"), ((F.col("sy") - slope * F.col("sx")) / F.col("n")).alias("intercept")
    )
    fitted = s.join(line, "term").withColumn("fit", F.col("intercept") + F.col("slope") * F.col("x"))
    dow = fitted.groupBy("term", F.dayofweek("date").alias("dow")).agg(
        F.sum(F.col("w") * F.col(value)).alias("y"), F.sum(F.col("w") * F.col("fit")).alias("f")
    )
    factor = F.when(F.col("f") > 0, F.col("y") / F.col("f")).otherwise(1.0)
    return line.join(dow.select("term", "dow", factor.alias("dow_factor")), "term")


def interest_forecast(
    log: DataFrame,
    tracked: DataFrame,
    start: DateLike,
    end: DateLike,
    horizon: int = 14,
    half_life: int = 28,
) -> DataFrame:
    """Forecast each headline term's daily searches and score for ``horizon``
    days after ``end``.

    Searches and share are each modelled as a linear trend over all
    days, recent ones weighted more, times a day-of-week factor (negative values are cut to
    0); the score scales the forecast share to the term's peak share over the
    history window. Columns: date, term, searches, score.
    """
    series = daily_term_series(log, tracked, start, end)
    peaks = series.groupBy("term").agg(F.max("share").alias("peak"))
    future = day_grid(series.select("term").distinct(), F.date_add(as_date(end), 1), F.date_add(as_date(end), horizon))
    future = future.withColumn("x", F.datediff("date", as_date(end)).cast("double")).withColumn(
        "dow", F.dayofweek("date")
    )

    def predict(value: str, name: str) -> DataFrame:
        m = fit_trend_weekday(series, value, half_life, end)
        y = (F.col("intercept") + F.col("slope") * F.col("x")) * F.col("dow_factor")
        return future.join(m, ["term", "dow"], "left").select(
            "date", "term", F.greatest(F.coalesce(y, F.lit(0.0)), F.lit(0.0)).alias(name)
        )

    out = predict("searches", "searches").join(predict("share", "share"), ["date", "term"]).join(peaks, "term")
    return out.select("date", "term", "searches", scaled_score("share", "peak").alias("score"))


def _tokens(c: str) -> F.Column:
    return F.split(F.col(c), " ")


def _with_commonest(texts: DataFrame, categories: DataFrame) -> DataFrame:
    """Each text with the category of the largest share ``p`` (ties to the smaller
    one). No category unseen with a text can beat it, so texts need scores for it
    and for the categories seen with them only."""
    top = categories.orderBy(F.desc("p"), "category").first()
    if top is None:  # nothing to learn from
        return texts.where(F.lit(False)).select("query", F.lit(0).alias("category"), F.lit(1.0).alias("p"))
    return texts.select("query", F.lit(top["category"]).alias("category"), F.lit(top["p"]).alias("p"))


def train_category_model(
    labelled: DataFrame, prior_weight: float = 10.0
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fit the classifier on searches (``query``, ``category``) with a known category.

    Both the exact text and each token get a category distribution smoothed
    toward the overall category shares: ``(n_c + w * p_c) / (n + w)`` with
    ``w = prior_weight`` pseudo-searches, so a text or token seen a few times
    barely moves away from the prior.

    Returns ``(by_text, token_gain, categories)``: the most likely category of
    each exact normalised text (ties to the smaller category); for each token and
    each category seen with it, how much log P(category | token) gains over a
    category of the same share that was not seen; and per category its share ``p``.
    """
    counts = materialize(labelled.groupBy("category").agg(F.count(F.lit(1)).alias("docs")))
    total = counts.agg(F.sum("docs")).first()[0]
    categories = counts.select("category", (F.col("docs") / F.lit(total)).alias("p"))
    w = F.lit(prior_weight)

    text_counts = labelled.groupBy("query", "category").agg(F.count(F.lit(1)).alias("n"))
    seen = text_counts.join(categories, "category").select("query", "category", (F.col("n") + w * F.col("p")).alias("score"))
    unseen = _with_commonest(text_counts.select("query").distinct(), categories)
    by_text = seen.unionByName(unseen.select("query", "category", (w * F.col("p")).alias("score"))).groupBy("query").agg(
        F.max_by("category", F.struct("score", F.negative("category"))).alias("category")
    )

    toks = labelled.select("category", F.explode(_tokens("query")).alias("token"))
    tc = toks.groupBy("token", "category").agg(F.count(F.lit(1)).alias("n"))
    token_gain = tc.join(categories, "category").select(
        "token", "category", F.log1p(F.col("n") / (w * F.col("p"))).alias("gain")
    )
    return by_text, token_gain, categories


def predict_category(
    searches: DataFrame, by_text: DataFrame, token_gain: DataFrame, categories: DataFrame
) -> DataFrame:
    """Assign a category to each search (``event_id``, ``query``).

    A text seen in training takes its most likely category. Other texts take
    the category with the highest mean log P(category | token) over their
    tokens; a token never seen in training counts as the prior. Each distinct text
    is scored once. Columns: event_id, query, category, method.
    """
    known = searches.join(by_text, "query", "inner").select(
        "event_id", "query", "category", F.lit("text").alias("method")
    )
    rest = searches.join(by_text.select("query"), "query", "left_anti")
    texts = rest.select("query").distinct()
    toks = texts.select("query", F.size(_tokens("query")).alias("tokens"), F.explode(_tokens("query")).alias("token"))
    gains = toks.join(token_gain, "token").groupBy("query", "category").agg((F.sum("gain") / F.first("tokens")).alias("gain"))
    seen = gains.join(categories, "category").select("query", "category", (F.log("p") + F.col("gain")).alias("score"))
    unseen = _with_commonest(texts, categories).select("query", "category", F.log("p").alias("score"))
    best = seen.unionByName(unseen).groupBy("query").agg(
        F.max_by("category", F.struct("score", F.negative("category"))).alias("category")
    )
    scored = rest.join(best, "query").select("event_id", "query", "category", F.lit("tokens").alias("method"))
    return known.unionByName(scored)


def labelled_and_missing(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Searches (earliest delivery, non-blank text) with and without category."""
    one = first_deliveries(log, ["query_text", "category"]).select(
        "event_id", normalize_query("query_text").alias("query"), "category"
    )
    one = one.where(F.col("query").isNotNull() & (F.col("query") != ""))
    return one.where(F.col("category").isNotNull()), one.where(F.col("category").isNull()).drop("category")
