"""Correlation of term series and the history gap audit, on small rows made
up for each test, checked against plain Python."""

import datetime as dt
import math
import random

from searchpulse.operators.interest import term_correlations
from searchpulse.operators.responses import daily_history_gaps


def _pearson(x, y):
    mx, my = sum(x) / len(x), sum(y) / len(y)
    cov = sum((a - mx) * (b - my) for a, b in zip(x, y))
    vx = sum((a - mx) ** 2 for a in x)
    vy = sum((b - my) ** 2 for b in y)
    return None if vx == 0 or vy == 0 else cov / math.sqrt(vx * vy)


def test_term_correlations_match_python(spark):
    rng = random.Random(3)
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(40)]
    series = {
        "a": [rng.randint(0, 100) for _ in days],
        "b": [rng.randint(0, 100) for _ in days],
        "c": [7 for _ in days],  # constant: no correlation with anything
    }
    names = {"a": "Term A", "b": "Term B", "c": "Term C"}
    rows = [(d, names[c], c, v[i]) for c, v in series.items() for i, d in enumerate(days)]
    daily = spark.createDataFrame(rows, "date date, term string, column string, score smallint")
    got = {(r.term_a, r.term_b): (r.days, r.correlation) for r in term_correlations(daily, ["a", "b", "c"]).collect()}
    assert set(got) == {("Term A", "Term B"), ("Term A", "Term C"), ("Term B", "Term C")}
    for (ta, tb), (n, r) in got.items():
        ca, cb = ta[-1].lower(), tb[-1].lower()
        want = _pearson(series[ca], series[cb])
        assert n == len(days)
        assert (r is None and want is None) or abs(r - want) < 1e-9


def test_history_gaps_list_missing_and_null_dates(spark):
    d = [dt.date(2024, 1, i) for i in (1, 2, 4, 5)]
    rows = [(d[0], 1, 2), (d[1], None, 2), (d[2], 1, 2), (d[2], 3, None), (d[3], 1, 1), (None, None, None)]
    hist = spark.createDataFrame(rows, "date date, a smallint, b smallint")
    got = sorted(tuple(r) for r in daily_history_gaps(hist, ["a", "b"]).collect())
    assert got == [(d[1], 1, 1), (dt.date(2024, 1, 3), 0, 0), (d[2], 2, 1)]


def test_region_concentration_ties_and_unsearched_terms(spark):
    from searchpulse.operators.interest import region_concentration
    from searchpulse.sources.tables import SEARCH_LOG, TRACKED_TERMS

    # Made-up searches: Term A twice in XA-B and XA-C (a tie) and once in
    # XA-D, plus a re-send; Term B never searched.
    t0 = dt.datetime(2024, 5, 1, 12)
    rows = [
        (1, "XA-C", "term a"), (2, "XA-C", "Term A"), (3, "XA-B", "term a"),
        (4, "XA-B", "TERM A"), (5, "XA-D", "term a"), (5, "XA-D", "term a"), (6, "XA-B", "otra"),
    ]
    log = spark.createDataFrame(
        [(e, t0, t0, q, "XA", r, None, 396, e, "mobile") for e, r, q in rows], SEARCH_LOG
    )
    tracked = spark.createDataFrame(
        [(1, "Term A", 396, True, None, dt.date(2024, 1, 1), None),
         (2, "Term B", 396, True, None, dt.date(2024, 1, 1), None)],
        TRACKED_TERMS,
    )
    got = {r.term: r for r in region_concentration(log, tracked, "2024-05-01", "2024-05-01").collect()}
    a, b = got["Term A"], got["Term B"]
    assert (a.regions, a.searches, a.top_region) == (3, 5, "XA-B")
    assert abs(a.top_share - 0.4) < 1e-12 and abs(a.hhi - (0.16 + 0.16 + 0.04)) < 1e-12
    assert (b.regions, b.searches, b.top_region, b.top_share, b.hhi) == (0, 0, None, None, None)


def test_interest_by_device_scales_per_device_and_skips_missing_device(spark):
    from searchpulse.operators.interest import interest_by_device
    from searchpulse.sources.tables import SEARCH_LOG, TRACKED_TERMS

    # Made-up searches over two days: on mobile Term A is half of day 1 and
    # all of day 2; on desktop it is a third of day 1 and absent on day 2; one
    # search has no device and must not count anywhere.
    d1, d2 = dt.datetime(2024, 5, 1, 12), dt.datetime(2024, 5, 2, 12)
    rows = [
        (1, d1, "term a", "mobile"), (2, d1, "otra", "mobile"), (3, d2, "Term A", "mobile"),
        (4, d1, "term a", "desktop"), (5, d1, "otra", "desktop"), (6, d1, "otra", "desktop"),
        (7, d2, "otra", "desktop"), (8, d1, "term a", None),
    ]
    log = spark.createDataFrame(
        [(e, ts, ts, q, "XA", "XA-A", None, 396, e, dev) for e, ts, q, dev in rows], SEARCH_LOG
    )
    tracked = spark.createDataFrame([(1, "Term A", 396, True, None, dt.date(2024, 1, 1), None)], TRACKED_TERMS)
    got = {
        (r.date.day, r.device): (r.searches, r.score)
        for r in interest_by_device(log, tracked, "2024-05-01", "2024-05-02").collect()
    }
    assert got == {
        (1, "mobile"): (1, 50), (2, "mobile"): (1, 100),
        (1, "desktop"): (1, 100), (2, "desktop"): (0, 0),
    }


def test_tracking_coverage_bounds_are_inclusive(spark):
    from searchpulse.operators.searchlog import tracking_coverage
    from searchpulse.sources.tables import SEARCH_LOG, TRACKED_TERMS

    # Made-up searches on the day before tracking began, on its first and last
    # days, and on the day after it ended; the last one is delivered twice.
    days = {1: dt.datetime(2024, 4, 30, 9), 2: dt.datetime(2024, 5, 1, 9),
            3: dt.datetime(2024, 5, 10, 23), 4: dt.datetime(2024, 5, 11, 0), 5: dt.datetime(2024, 5, 11, 0)}
    rows = [(e, ts, ts, "Term  A", "XA", None, None, 396, e, None) for e, ts in days.items() if e != 5]
    rows.append((4, days[4], days[4] + dt.timedelta(hours=1), "term a", "XA", None, None, 396, 4, None))
    log = spark.createDataFrame(rows, SEARCH_LOG)
    tracked = spark.createDataFrame(
        [(1, "Term A", 396, False, None, dt.date(2024, 5, 1), dt.date(2024, 5, 10)),
         (2, "Unseen", 396, False, None, dt.date(2024, 5, 1), None)],
        TRACKED_TERMS,
    )
    got = {r.term_id: r for r in tracking_coverage(log, tracked).collect()}
    a, b = got[1], got[2]
    assert (a.searches_before, a.searches_tracked, a.searches_after) == (1, 2, 1)
    assert (a.first_search, a.last_search) == (dt.date(2024, 4, 30), dt.date(2024, 5, 11))
    assert (b.searches_before, b.searches_tracked, b.searches_after, b.first_search) == (0, 0, 0, None)


def test_region_share_change_lists_every_region(spark):
    from searchpulse.operators.interest import region_share_change
    from searchpulse.sources.tables import REGIONS, SEARCH_LOG, TRACKED_TERMS

    # Made-up searches: XA-A has Term A once in two searches in the base
    # window and once in four in the recent one; XA-B is searched only in the
    # base window; XA-C is never searched.
    base_day, recent_day = dt.datetime(2024, 5, 1, 12), dt.datetime(2024, 5, 20, 12)
    rows = [
        (1, base_day, "term a", "XA-A"), (2, base_day, "otra", "XA-A"),
        (3, recent_day, "term a", "XA-A"), (4, recent_day, "otra", "XA-A"),
        (5, recent_day, "otra", "XA-A"), (6, recent_day, "otra", "XA-A"),
        (7, base_day, "term a", "XA-B"),
    ]
    log = spark.createDataFrame(
        [(e, ts, ts, q, "XA", r, None, 396, e, "mobile") for e, ts, q, r in rows], SEARCH_LOG
    )
    tracked = spark.createDataFrame([(1, "Term A", 396, True, None, dt.date(2024, 1, 1), None)], TRACKED_TERMS)
    regions = spark.createDataFrame(
        [("XA", "Pais", "XA", "country", None)]
        + [(c, f"Lugar {c}", "XA", "region", "XA") for c in ("XA-A", "XA-B", "XA-C")],
        REGIONS,
    )
    got = {r.geo_code: r for r in region_share_change(log, tracked, regions, "2024-05-28", days=14).collect()}
    assert set(got) == {"XA-A", "XA-B", "XA-C"}
    a, b, c = got["XA-A"], got["XA-B"], got["XA-C"]
    assert (a.base_searches, a.recent_searches, a.base_share, a.recent_share) == (1, 1, 0.5, 0.25)
    assert abs(a.change + 0.25) < 1e-12
    assert (b.base_share, b.recent_share, b.change) == (1.0, 0.0, -1.0)
    assert (c.base_searches, c.recent_searches, c.base_share, c.recent_share, c.change) == (0, 0, 0.0, 0.0, 0.0)
