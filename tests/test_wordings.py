"""Jobs on the wording of searches, against reference SQL and made-up searches."""

import datetime as dt

import pytest

from searchpulse.operators import rankings, responses, wordings
from searchpulse.plans import jobs, wording_jobs
from searchpulse.plans.wording_sql import WORDING_SQL

from .compare import assert_same_rows, duck, duck_rows, spark_rows
from .conftest import data_dir
from .test_operators import log_rows, responses as landed_rows

NOON = dt.datetime(2024, 6, 3, 12)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(WORDING_SQL))
def test_job_matches_sql(spark, name, folder):
    df = getattr(wording_jobs, f"{name}_job")(spark, data_dir(folder))
    want = duck_rows(duck(data_dir(folder)), WORDING_SQL[name], df.columns)
    assert want
    assert_same_rows(spark_rows(df), want, f"{name}@{folder}")


def searches(spark, texts, **columns):
    """A made-up log with one search per text."""
    rows = [(i, NOON, NOON, t, i, "XA-K") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "event_id long, event_ts timestamp, received_ts timestamp, query_text string, session_id long, region_code string")


def terms(spark, *names):
    return spark.createDataFrame([(n, True) for n in names], "term string, featured boolean")


def test_near_misses_are_one_error_away(spark):
    typed = ["Nilda Farrú", "nilda farru", "nilda farú", "nilda  farrúu", "nidla farrú", "nilda farúr", "nilad frarú", "nilda fa", "😀b", "b", "", None, "ab", "ba", "x" * 3000]
    got = wordings.near_miss_queries(searches(spark, typed), terms(spark, "Nilda Farrú", "ab", "😀")).collect()
    near = {(r["query"], r["term"]) for r in got}
    assert near == {(q, "nilda farrú") for q in ("nilda farru", "nilda farú", "nilda farrúu", "nidla farrú", "nilda farúr")} | {
        ("b", "ab"), ("ba", "ab"), ("😀b", "ab"), ("😀b", "😀"), ("b", "😀")}
    assert {r["term_searches"] for r in got if r["term"] == "😀"} == {0}


def test_composed_and_decomposed_accents_are_one_spelling(spark):
    typed = ["Farrú", "Farrú", "FARRU", " farrü", "farro", None]
    got = {r["query_text"]: r for r in wordings.query_variants_of_term(searches(spark, typed), terms(spark, "Farrú")).collect()}
    assert set(got) == set(typed[:4]) and sum(r["share"] for r in got.values()) == pytest.approx(1)
    assert [got[t]["matched"] for t in typed[:4]] == [True, False, False, False]


def test_every_query_has_one_topic(spark):
    typed = ["Nilda Farrú", "farru nilda", "nilda farr", "canciones de nilda farrú", "nilda farrú hijo", "el tiempo", "tiempo el", "tiempo el", "", None]
    got = wordings.query_topics(searches(spark, typed), terms(spark, "Nilda Farrú", "nilda farrú hijo", "")).collect()
    assert {r["query"]: (r["topic"], r["matched_by"]) for r in got} == {
        "nilda farrú": ("nilda farrú", "same words"), "farru nilda": ("nilda farrú", "same words"), "nilda farr": ("nilda farrú", "typing error"),
        "canciones de nilda farrú": ("nilda farrú", "longer query"), "nilda farrú hijo": ("nilda farrú hijo", "same words"),
        "el tiempo": ("tiempo el", "untracked"), "tiempo el": ("tiempo el", "untracked")}
    assert {r["topic"]: r["topic_searches"] for r in got} == {"nilda farrú": 4, "nilda farrú hijo": 1, "tiempo el": 3}
    assert len(got) == 7 and wordings.query_topics(searches(spark, ["a"]).where("false"), terms(spark, "b")).count() == 0


def test_summary_keeps_frequent_queries_within_its_error(spark):
    texts = [f"often {i % 20}" for i in range(40_000)] + [f"once {i}" for i in range(60_000)]
    got = rankings.approx_top_queries(searches(spark, texts), 20, 16_384).collect()
    assert {r["query"] for r in got} == {f"often {i}" for i in range(20)}
    assert all(abs(r["est_searches"] - 2000) <= 3.5 * len(texts) / 16_384 for r in got)


def test_active_regions_are_those_with_a_search(spark):
    everywhere = jobs.interest_by_region_job(spark, data_dir("sf0.01")).collect()
    active = jobs.interest_by_active_region_job(spark, data_dir("sf0.01")).collect()
    assert 0 < len(active) < len(everywhere)
    assert sorted(active) == sorted(r for r in everywhere if r["searches"])


def test_agreement_of_responses_that_do_not_vary(spark):
    # Made-up searches and scores of three days: "a" is searched on the first two, "b" every day, "c" never.
    days = [dt.date(2024, 1, d) for d in (1, 2, 3)]
    log = log_rows(spark, [(1, 0, "a"), (2, 0, "b"), (3, 1, "a"), (4, 1, "b"), (5, 2, "b"), (6, 2, "z")])
    scores = {"a": (100, 100, 0), "b": (50, 50, 50), "c": (10, 20, 100)}
    landed = landed_rows(spark, [(1, days[2], t, d, s) for t, values in scores.items() for d, s in zip(days, values)])
    got = {r.term: r for r in responses.service_score_agreement(log, landed).collect()}
    assert got["a"].correlation == pytest.approx(1.0)
    assert got["b"].correlation is None and got["b"].mean_abs_diff == pytest.approx(50)
    assert got["c"].correlation is None and got["c"].days == 3
