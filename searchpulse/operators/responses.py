"""Per-term results landed from the interest service: batches and audits.

``daily_responses`` holds one row per run, term and date; ``region_responses``
one row per run, term and region name. Both may repeat whole responses, miss
terms, carry NULL or out-of-range scores and, for regions, stray codes. The
batch builders turn many runs at once into wide per-run batches, exactly as a
single-run load would, so a backfill is one pass instead of one job per run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchpulse.functions.dates import DateLike, as_date, month_label, timeframe_label
from searchpulse.functions.text import normalize_query
from searchpulse.operators.reshape import align_terms, batch_problems, check_term_columns, term_columns
from searchpulse.operators.searches import bounded_broadcast
from searchpulse.operators.searchlog import first_deliveries
from searchpulse.session import materialize
from searchpulse.sources.tables import DAILY_RESPONSES, FEATURED_COLUMNS, REGION_RESPONSES

DAILY_COLS = [f.name for f in DAILY_RESPONSES.fields]
REGION_COLS = [f.name for f in REGION_RESPONSES.fields]
RUN_ORDER = ["run_date", "run_id"]


def distinct_rows(responses: DataFrame) -> DataFrame:
    """Landed rows with exact repeats counted once."""
    return responses.dropDuplicates()


def featured_rows(responses: DataFrame, tracked: DataFrame) -> DataFrame:
    """Distinct landed rows of headline terms, with their wide column name.

    A landed row belongs to a term when its text equals the stored form.
    """
    check_term_columns(tracked)
    names = bounded_broadcast(term_columns(tracked))
    return distinct_rows(responses).join(names, "term")


def daily_batches(
    responses: DataFrame, tracked: DataFrame, columns: Sequence[str] = FEATURED_COLUMNS
) -> DataFrame:
    """Wide daily batch of every run: (run_id, run_date, date, term columns...,
    problem).

    A date is kept only when every headline term has a row for it in the run;
    NULL scores stay; ``is_partial`` is dropped and partial days are kept.
    ``problem`` is set on every row of a run with a value that does not fit
    SMALLINT, so callers can reject or skip the run as a whole.
    """
    rows = featured_rows(responses, tracked)
    wide = align_terms(rows, ["run_id", "run_date", "date"], columns)
    return _flag_runs(wide, batch_problems(wide, columns, {}))


def region_batches(
    responses: DataFrame,
    tracked: DataFrame,
    columns: Sequence[str] = FEATURED_COLUMNS,
) -> DataFrame:
    """Wide regional batch of every run: (run_id, run_date, geo_name, geo_code,
    term columns..., month_label, problem).

    A name is kept only when every headline term has a row with it (an inner
    join on the name, not the code). The code is the one on the first term's
    row, even when NULL or unlike the others'. ``month_label`` is the run
    date's English month. ``problem`` marks every row of a run holding a code
    over 4 characters, a name over 50 or a score outside SMALLINT.
    """
    columns = list(columns)
    rows = featured_rows(responses, tracked)
    keys = ["run_id", "run_date", "geo_name"]
    wide = rows.groupBy(*keys).pivot("column", columns).agg(
        F.first("score").alias("v"), F.first("geo_code").alias("g"), F.count(F.lit(1)).alias("n")
    )
    for c in columns:
        wide = wide.where(F.col(f"{c}_n") > 0)
    batch = wide.select(
        *keys,
        F.col(f"{columns[0]}_g").alias("geo_code"),
        *[F.col(f"{c}_v").alias(c) for c in columns],
        month_label(F.col("run_date")).alias("month_label"),
    )
    problems = batch_problems(batch, columns, {"geo_code": 4, "geo_name": 50, "month_label": 20})
    return _flag_runs(batch, problems)


def _flag_runs(batch: DataFrame, problem) -> DataFrame:
    w = Window.partitionBy("run_id")
    return batch.withColumn("_p", problem).withColumn("problem", F.max("_p").over(w)).drop("_p")


def scan_term_responses(responses: DataFrame, terms: DataFrame) -> DataFrame:
    """Landed daily rows of the listed terms (exact text), one per run, term
    and date. Columns: run_id, run_date, term, date, score, is_partial."""
    wanted = bounded_broadcast(terms.select("term").distinct())
    return (
        distinct_rows(responses)
        .join(wanted, "term", "left_semi")
        .dropDuplicates(["run_id", "term", "date"])
        .select("run_id", "run_date", "term", "date", "score", "is_partial")
    )


def term_daily_latest(responses: DataFrame) -> DataFrame:
    """Per term and date, the value of the latest run (run_date, then run_id)
    that landed a row for it. Columns: term, date, score, run_id, run_date."""
    d = distinct_rows(responses.select("run_id", "run_date", "term", "date", "score"))
    latest = F.max_by(F.struct("score", "run_id", "run_date"), F.struct(*RUN_ORDER)).alias("l")
    return d.groupBy("term", "date").agg(latest).select(
        "term", "date", "l.score", "l.run_id", "l.run_date"
    )


def region_term_latest(responses: DataFrame) -> DataFrame:
    """Per term, region name and month label, the latest run's landed row.

    Columns: term, geo_name, month_label, geo_code, score, run_id.
    """
    d = distinct_rows(responses.select("run_id", "run_date", "term", "geo_name", "geo_code", "score"))
    d = d.withColumn("month_label", month_label(F.col("run_date")))
    order = F.struct("run_date", "run_id")
    w = Window.partitionBy("term", "geo_name", "month_label")
    latest = d.withColumn("_o", order).withColumn("_m", F.max("_o").over(w)).where(F.col("_o") == F.col("_m"))
    # A run can list one name twice with different codes; keep one row per key.
    latest = latest.dropDuplicates(["term", "geo_name", "month_label"])
    return latest.select("term", "geo_name", "month_label", "geo_code", "score", "run_id")


def score_revisions(responses: DataFrame) -> DataFrame:
    """How far one term-date score moves between runs that both landed it.

    Only scores in 0-100 count. Columns: term, date, runs, min_score,
    max_score, spread, latest_score.
    """
    d = distinct_rows(responses.select("run_id", "run_date", "term", "date", "score"))
    d = d.where(F.col("score").between(0, 100))
    g = d.groupBy("term", "date").agg(
        F.count_distinct("run_id").alias("runs"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.max_by("score", F.struct(*RUN_ORDER)).alias("latest_score"),
    )
    return g.where(F.col("runs") >= 2).select(
        "term",
        "date",
        "runs",
        "min_score",
        "max_score",
        (F.col("max_score") - F.col("min_score")).alias("spread"),
        "latest_score",
    )


def history_change_between_runs(responses: DataFrame, old_run, new_run) -> DataFrame:
    """Scores of two runs side by side for each term and date both landed.

    ``old_run`` and ``new_run`` are run ids (or one-row columns). Columns:
    term, date, old_score, new_score, changed.
    """
    d = distinct_rows(responses.select("run_id", "term", "date", "score"))
    old = d.where(F.col("run_id") == F.lit(old_run)).select("term", "date", F.col("score").alias("old_score"))
    new = d.where(F.col("run_id") == F.lit(new_run)).select("term", "date", F.col("score").alias("new_score"))
    j = old.join(new, ["term", "date"])
    return j.withColumn("changed", ~F.col("old_score").eqNullSafe(F.col("new_score")))


def responses_without_peak(daily: DataFrame, region: DataFrame) -> DataFrame:
    """Responses (run and term, per source) whose largest valid score is not
    100. Columns: source, run_id, term, max_score, rows, bad."""

    def audit(df: DataFrame, source: str) -> DataFrame:
        valid = F.col("score").between(0, 100)
        g = distinct_rows(df).groupBy("run_id", "term").agg(
            F.max(F.when(valid, F.col("score"))).alias("max_score"),
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("score").isNull() | ~valid, 1)).alias("bad"),
        )
        g = g.where(F.col("max_score").isNull() | (F.col("max_score") != 100))
        return g.select(F.lit(source).alias("source"), "run_id", "term", "max_score", "rows", "bad")

    return audit(daily, "daily").unionByName(audit(region, "region"))


def missing_responses(daily: DataFrame, region: DataFrame, tracked: DataFrame) -> DataFrame:
    """Headline terms with no landed row in a run that landed others.

    Columns: source, run_id, run_date, term.
    """
    names = term_columns(tracked).select("term")

    def audit(df: DataFrame, source: str) -> DataFrame:
        present = df.join(bounded_broadcast(names), "term", "left_semi").select("run_id", "run_date", "term").distinct()
        runs = present.groupBy("run_id").agg(F.min("run_date").alias("run_date"))
        expected = runs.withColumn("_k", F.lit(0)).join(
            bounded_broadcast(names.withColumn("_k", F.lit(0))), "_k"
        ).drop("_k")
        missing = expected.join(present.select("run_id", "term"), ["run_id", "term"], "left_anti")
        return missing.select(F.lit(source).alias("source"), "run_id", "run_date", "term")

    return audit(daily, "daily").unionByName(audit(region, "region"))


def geo_code_conflicts(region: DataFrame, first_term: str = "Brisa Olmedal") -> DataFrame:
    """Region names carrying more than one code among one run's terms.

    Columns: run_id, geo_name, first_code, codes, has_null, terms.
    """
    d = distinct_rows(region.select("run_id", "term", "geo_name", "geo_code"))
    g = d.groupBy("run_id", "geo_name").agg(
        F.array_sort(F.collect_set("geo_code")).alias("codes"),
        F.max(F.col("geo_code").isNull()).alias("has_null"),
        F.count_distinct("term").alias("terms"),
        F.max(F.when(F.col("term") == F.lit(first_term), F.coalesce("geo_code", F.lit("\u0000")))).alias("_first"),
    )
    distinct_values = F.size("codes") + F.col("has_null").cast("int")
    first_code = F.when(F.col("_first") != F.lit("\u0000"), F.col("_first"))
    return g.where(distinct_values > 1).select(
        "run_id", "geo_name", first_code.alias("first_code"), "codes", "has_null", "terms"
    )


def bad_response_rows(daily: DataFrame, region: DataFrame) -> DataFrame:
    """One row per bad landed row and reason: out-of-range scores, and for
    regions codes that are NULL or not exactly 4 characters.

    Columns: source, run_id, term, item, score, reason.
    """
    out_of_range = F.col("score").isNotNull() & ~F.col("score").between(0, 100)
    d = distinct_rows(daily).where(out_of_range).select(
        F.lit("daily").alias("source"),
        "run_id",
        "term",
        F.date_format("date", "yyyy-MM-dd").alias("item"),
        "score",
        F.lit("out_of_range").alias("reason"),
    )
    r = distinct_rows(region)
    reasons = F.filter(
        F.array(
            F.when(out_of_range, F.lit("out_of_range")),
            F.when(F.col("geo_code").isNull() | (F.length("geo_code") != 4), F.lit("bad_code")),
        ),
        lambda x: x.isNotNull(),
    )
    r = r.select(
        F.lit("region").alias("source"),
        "run_id",
        "term",
        F.col("geo_name").alias("item"),
        "score",
        F.explode(reasons).alias("reason"),
    )
    return d.unionByName(r)


def accepted_rows(daily: DataFrame, region: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct landed rows with no problem found by :func:`bad_response_rows`."""
    ok_score = F.col("score").isNull() | F.col("score").between(0, 100)
    ok_code = F.col("geo_code").isNotNull() & (F.length("geo_code") == 4)
    return distinct_rows(daily).where(ok_score), distinct_rows(region).where(ok_score & ok_code)


def response_window_check(daily: DataFrame) -> DataFrame:
    """Problems of each daily response (run and term) against its request.

    'outside_window': dates outside the timeframe; 'missing_days': days of the
    timeframe with no row; 'partial_flag': is_partial true on a date other than
    the run date, or false on it. Columns: run_id, term, problem, rows.
    """
    d = distinct_rows(daily)
    parts = F.split(F.col("timeframe"), " ")
    d = d.withColumn("_lo", F.to_date(parts[0])).withColumn("_hi", F.to_date(parts[1]))
    outside = ~F.col("date").between(F.col("_lo"), F.col("_hi"))
    wrong_flag = F.col("is_partial") != (F.col("date") == F.col("run_date"))
    per = d.groupBy("run_id", "term").agg(
        F.count(F.when(outside, 1)).alias("outside_window"),
        F.count(F.when(wrong_flag, 1)).alias("partial_flag"),
        F.count_distinct(F.when(~outside, F.col("date"))).alias("_in"),
        F.first("_lo").alias("_lo"),
        F.first("_hi").alias("_hi"),
    )
    per = per.withColumn("missing_days", F.datediff("_hi", "_lo") + 1 - F.col("_in"))
    stacked = per.select(
        "run_id",
        "term",
        F.explode(
            F.array(
                F.struct(F.lit("outside_window").alias("problem"), F.col("outside_window").cast("long").alias("rows")),
                F.struct(F.lit("missing_days").alias("problem"), F.col("missing_days").cast("long").alias("rows")),
                F.struct(F.lit("partial_flag").alias("problem"), F.col("partial_flag").cast("long").alias("rows")),
            )
        ).alias("p"),
    )
    return stacked.select("run_id", "term", "p.problem", "p.rows").where(F.col("rows") > 0)


def history_duplicate_keys(daily_history: DataFrame, region_history: DataFrame) -> DataFrame:
    """Keys stored more than once or with a NULL part, in both histories.

    Columns: source, date, geo_code, month_label, rows.
    """
    d = daily_history.groupBy("date").agg(F.count(F.lit(1)).alias("rows"))
    d = d.where((F.col("rows") > 1) | F.col("date").isNull()).select(
        F.lit("daily").alias("source"),
        "date",
        F.lit(None).cast("string").alias("geo_code"),
        F.lit(None).cast("string").alias("month_label"),
        "rows",
    )
    r = region_history.groupBy("geo_code", "month_label").agg(F.count(F.lit(1)).alias("rows"))
    r = r.where((F.col("rows") > 1) | F.col("geo_code").isNull() | F.col("month_label").isNull()).select(
        F.lit("region").alias("source"), F.lit(None).cast("date").alias("date"), "geo_code", "month_label", "rows"
    )
    return d.unionByName(r)


def daily_history_gaps(daily_history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Dates of the daily history that need a backfill.

    Every date from the earliest to the latest stored date is checked: a date
    with no stored row, or whose rows hold a NULL score in any term column, is
    listed. Rows with a NULL date are left out (see the duplicate-key audit).
    Columns: date, rows, null_scores (NULL term cells over the date's rows).
    """
    columns = list(columns)
    dated = daily_history.where(F.col("date").isNotNull())
    nulls = sum((F.col(c).isNull().cast("int") for c in columns), F.lit(0))
    per_date = dated.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(nulls).cast("long").alias("null_scores")
    )
    span = dated.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    calendar = span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("date"))
    return (
        calendar.join(per_date, "date", "left")
        .select(
            "date",
            F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
            F.coalesce(F.col("null_scores"), F.lit(0)).cast("long").alias("null_scores"),
        )
        .where((F.col("rows") == 0) | (F.col("null_scores") > 0))
    )


def service_score_agreement(log: DataFrame, responses: DataFrame) -> DataFrame:
    """How well each landed daily response agrees with the interest in the log on the same dates.

    The log is counted once per country, category, day and landed term. Each day's
    counts then go to all responses whose window holds the day, and every response
    gets its own peak. Columns: run_id, term, days, mean_abs_diff, correlation.
    """
    rows = distinct_rows(responses).where(F.col("score").between(0, 100))
    rows = rows.select("run_id", "term", F.col("geo").alias("country"), "category", "date", "score", normalize_query("term").alias("query")).distinct()
    terms = bounded_broadcast(rows.select("query").distinct().withColumn("landed", F.lit(True)))
    one = first_deliveries(log, ["event_ts", "country", "category", "query_text"])
    one = one.select("country", "category", F.to_date("event_ts").alias("date"), normalize_query("query_text").alias("query"))
    # Searches for other queries only count in a day's total, so they are one row per day.
    one = one.join(terms, "query", "left").withColumn("query", F.when(F.col("landed"), F.col("query")))
    day = ["country", "category", "date"]
    counts = materialize(one.groupBy(*day, "query").agg(F.count(F.lit(1)).alias("n")))
    totals = counts.groupBy(*day).agg(F.sum("n").alias("total"))
    shares = rows.join(totals, day).join(counts, [*day, "query"], "left").withColumn("share", F.coalesce(F.col("n") / F.col("total"), F.lit(0.0)))
    peak = F.max("share").over(Window.partitionBy("run_id", "term"))
    scored = shares.withColumn("log_score", F.when(peak > 0, 100 * F.col("share") / peak).otherwise(0.0))
    varies = (F.min("score") != F.max("score")) & (F.min("log_score") != F.max("log_score"))
    # corr() divides by zero where a response doesn't vary, even behind a condition: aggregates are worked out first.
    correlation = F.try_divide(F.covar_pop("score", "log_score"), F.stddev_pop("score") * F.stddev_pop("log_score"))
    return scored.groupBy("run_id", "term").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(F.abs(F.col("score") - F.col("log_score"))).alias("mean_abs_diff"),
        F.when(varies, correlation).alias("correlation"),
    )


def plan_missing_requests(
    tracked: DataFrame, responses: DataFrame, start: DateLike, end: DateLike, geo: str = "XA", category: int = 396
) -> DataFrame:
    """The fewest requests that fetch every missing day of the tracked terms' daily series.

    A term is due on the days on which it is tracked. A request covers a calendar
    month; it starts on the first missing day that no earlier one covers. A term's
    missing days are at most those of the period, and are walked through once.
    Columns: term, timeframe, missing (days it fills).
    """
    open_terms = tracked.where((F.col("added_on") <= as_date(end)) & F.coalesce(F.col("retired_on") >= F.greatest("added_on", as_date(start)), F.lit(True)))
    tracked_from = open_terms.select("term", F.struct("added_on", F.coalesce("retired_on", as_date(end)).alias("until")).alias("period"))
    good = F.col("score").between(0, 100) & ~F.col("is_partial") & (F.col("geo") == geo) & (F.col("category") == category)
    landed = responses.where(good & F.col("term").isNotNull() & F.col("date").between(as_date(start), as_date(end))).select("term", "date").distinct()
    # One row per term: its days stay in arrays, which hold at most the days of the period.
    known = tracked_from.unionByName(landed, allowMissingColumns=True).groupBy("term").agg(F.collect_set("period").alias("periods"), F.collect_set("date").alias("landed"))
    due = F.filter(F.sequence(as_date(start), as_date(end)), lambda day: F.exists("periods", lambda p: day.between(p["added_on"], p["until"])))
    days = known.where(F.size("periods") > 0).select("term", F.array_except(due, "landed").alias("days"))
    request = lambda first, last, n: F.struct(first.alias("first"), last.alias("last"), n.alias("missing"))

    def take(requests, day):
        last = F.element_at(requests, -1)
        more = F.concat(F.slice(requests, 1, F.size(requests) - 1), F.array(request(last["first"], last["last"], last["missing"] + 1)))
        new = F.array(request(day, F.least(F.add_months(day, 1), as_date(end)), F.lit(1).cast("long")))
        return F.when((F.size(requests) > 0) & (day <= F.coalesce(F.try_element_at(requests, F.lit(-1))["last"], as_date("0001-01-01"))), more).otherwise(F.concat(requests, new))

    none = F.expr("CAST(array() AS array<struct<first: date, last: date, missing: long>>)")
    requests = days.select("term", F.explode(F.aggregate("days", none, take)).alias("r"))
    return requests.select("term", timeframe_label(F.col("r.first"), F.col("r.last")).alias("timeframe"), "r.missing")


def daily_history_versions(history: DataFrame, batches: DataFrame) -> DataFrame:
    """Every row that the daily history ever held, with the days on which it was in force.

    ``batches`` are the accepted runs' rows. A date's rows are replaced by the next run
    that has the date. Adds ``run_id``, ``valid_from`` and ``valid_to``; the first two
    are NULL for given rows, the last for rows still in force.
    """
    runs = batches.select("date", *RUN_ORDER).distinct()
    following = F.lead("run_date").over(Window.partitionBy("date").orderBy(*RUN_ORDER))
    by_run = batches.join(runs.withColumn("valid_to", following), ["date", *RUN_ORDER])
    first = runs.groupBy("date").agg(F.min("run_date").alias("valid_to"))
    given = history.join(first, "date", "left").withColumn("run_id", F.lit(None).cast("long")).withColumn("valid_from", F.lit(None).cast("date"))
    columns = [*history.columns, "run_id", "valid_from", "valid_to"]
    return by_run.withColumn("valid_from", F.col("run_date")).select(*columns).unionByName(given.select(*columns))
