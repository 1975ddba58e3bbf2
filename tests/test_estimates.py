"""Estimates and reshaping helpers, checked against exact or brute-force
results and held-out accuracy."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from searchpulse.operators.interest import interest_over_time
from searchpulse.operators.models import (
    daily_term_series,
    fit_trend_weekday,
    labelled_and_missing,
    predict_category,
    sampled_interest_over_time,
    stitched_daily_series,
    train_category_model,
)
from searchpulse.operators.reshape import align_by_join, carry_geo_code, conform_types, map_columns
from searchpulse.sources.tables import Tables

from .compare import assert_same_rows, spark_rows
from .conftest import data_dir
from .test_operators import log_rows, responses, tracked_rows


def test_full_sample_equals_exact_scores(spark):
    t = Tables(spark, data_dir("sf0.01"))
    sampled = sampled_interest_over_time(t.search_log, t.tracked_terms, "2024-06-01", "2024-06-30", fraction=1.0)
    exact = interest_over_time(t.search_log, t.tracked_terms, "2024-06-01", "2024-06-30")
    assert_same_rows(spark_rows(sampled), spark_rows(exact), "full sample")


def test_sample_keeps_or_drops_all_deliveries_of_a_search(spark):
    t = Tables(spark, data_dir("odd"))
    from searchpulse.operators.models import sample_searches

    kept = sample_searches(t.search_log, 0.3).select("event_id").distinct()
    partial = t.search_log.join(kept, "event_id", "left_semi").groupBy("event_id").count()
    full = t.search_log.groupBy("event_id").count()
    assert partial.join(full, ["event_id", "count"], "left_anti").count() == 0
    share = kept.count() / full.count()
    assert 0.25 < share < 0.35


def test_stitched_series_recovers_one_scale(spark):
    # made-up truth v(d) = d for days 1..20; run 1 sees days 1-10, run 2 days 6-20
    base = dt.date(2024, 1, 1)
    rows = []
    for run, (lo, hi, rd) in enumerate([(1, 10, dt.date(2024, 1, 10)), (6, 20, dt.date(2024, 1, 20))], start=1):
        for d in range(lo, hi + 1):
            rows.append((run, rd, "t", base + dt.timedelta(days=d - 1), int(round(100 * d / hi))))
    out = {r.date: r.value for r in stitched_daily_series(responses(spark, rows)).collect()}
    for d in range(1, 21):
        assert out[base + dt.timedelta(days=d - 1)] == pytest.approx(100 * d / 20, abs=3)


def test_trend_fit_matches_least_squares(spark):
    # made-up daily searches growing by one a day, all on one term
    rows, eid = [], 0
    for day in range(56):
        for _ in range(day % 7 + day // 2 + 1):
            eid += 1
            rows.append((eid, day, "a"))
    log = log_rows(spark, rows)
    end = dt.date(2024, 1, 1) + dt.timedelta(days=55)
    series = daily_term_series(log, tracked_rows(spark, ["a"]), "2024-01-01", end.isoformat())
    model = fit_trend_weekday(series, "searches", 28, end.isoformat()).first()
    ys = np.array([day % 7 + day // 2 + 1 for day in range(56)], dtype=float)
    xs = np.arange(56, dtype=float) - 55
    slope, intercept = np.polyfit(xs, ys, 1, w=np.sqrt(2 ** (xs / 28)))
    assert model.slope == pytest.approx(slope)
    assert model.intercept == pytest.approx(intercept)


def held_out_accuracy(labelled):
    fold = F.pmod(F.xxhash64("event_id"), F.lit(5))
    train, test = labelled.where(fold != 0), labelled.where(fold == 0)
    by_text, token_logp, cats = train_category_model(train)
    pred = predict_category(test.drop("category"), by_text, token_logp, cats)
    scored = pred.join(test.select("event_id", F.col("category").alias("truth")), "event_id")
    n = scored.count()
    assert n == test.count()
    acc = scored.where(F.col("category") == F.col("truth")).count() / n
    majority = train.groupBy("category").count().orderBy(F.desc("count"), "category").first()["category"]
    return acc, test.where(F.col("category") == majority).count() / n


def test_category_classifier_learns_word_topics(spark):
    # made-up searches: the topic word decides the category, the other word is noise
    topics = {"futbol": 1, "receta": 2, "clima": 3, "dolar": 4}
    rows = []
    for i in range(4000):
        word = list(topics)[i % 7 % 4]
        other = f"w{(i * 7919) % 300}"
        text = f"{word} {other}" if i % 3 else f"{other} {word} {other}"
        cat = topics[word] if i % 10 else 5
        rows.append((i, text, cat))
    labelled = spark.createDataFrame(rows, "event_id bigint, query string, category int")
    acc, base = held_out_accuracy(labelled)
    assert acc > 0.85 and acc > base + 0.3


def test_category_classifier_no_worse_than_majority_on_log(spark):
    labelled, missing = labelled_and_missing(Tables(spark, data_dir("sf0.01")).search_log)
    acc, base = held_out_accuracy(labelled)
    assert acc >= base - 0.005
    assert missing.count() > 0


def test_chained_join_multiplies_repeats_and_matches_nulls(spark):
    a = spark.createDataFrame([("x", 1), ("x", 2), (None, 3)], "k string, a int")
    b = spark.createDataFrame([("x", 10), ("x", 20), (None, 30), ("y", 40)], "k string, b int")
    got = sorted((tuple(r) for r in align_by_join([a, b], "k").collect()), key=str)
    assert len(got) == 5 and (None, 3, 30) in got


def test_first_terms_code_and_column_binding(spark):
    long_df = spark.createDataFrame(
        [("P", "XA-A", "one"), ("P", "XA-Z", "two"), ("Q", None, "one"), ("Q", "XA-Q", "two")],
        "geo_name string, geo_code string, term string",
    )
    got = {r.geo_name: r.geo_code for r in carry_geo_code(long_df, "one").collect()}
    assert got == {"P": "XA-A", "Q": None}
    df = spark.createDataFrame([(1, 2, 3)], "`Term B` int, extra int, c int")
    assert map_columns(df, {"Term B": "term_b", "c": "c"}).columns == ["term_b", "c"]
    with pytest.raises(ValueError):
        map_columns(df, {"missing": "m"})


def test_conform_types_fails_on_overflow(spark):
    ok = spark.createDataFrame([(1, "XA-A")], "s int, geo_code string")
    assert conform_types(ok, ["s"], {"geo_code": 4}).first().s == 1
    bad = spark.createDataFrame([(40000, "XA-A")], "s int, geo_code string")
    with pytest.raises(Exception, match="SMALLINT"):
        conform_types(bad, ["s"], {"geo_code": 4}).collect()
