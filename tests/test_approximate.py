"""Approximate queries hold their stated error against exact answers that
DuckDB computes from the same tables."""

import bisect
import math

import pytest

from searchpulse.plans import jobs

from .compare import duck
from .conftest import data_dir

NORM = "lower(trim(regexp_replace({c}, '\\s+', ' ', 'g')))"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_sessions_estimate_within_error(spark, folder):
    base = data_dir(folder)
    got = {(r.date, r.term): r.est_sessions for r in jobs.approx_distinct_sessions_per_term_day_job(spark, base).collect()}
    exact = duck(base).sql(f"""
        WITH s AS (
          SELECT event_id, CAST(timezone('UTC', event_ts) AS DATE) AS date,
                 {NORM.format(c='query_text')} AS query, session_id
          FROM search_log
          WHERE country = 'XA' AND category = 396
            AND timezone('UTC', event_ts) >= TIMESTAMP '2024-03-01'
            AND timezone('UTC', event_ts) < TIMESTAMP '2025-03-01'),
        t AS (SELECT DISTINCT {NORM.format(c='term')} AS term FROM tracked_terms WHERE term IS NOT NULL)
        SELECT s.date, t.term, count(DISTINCT s.session_id) AS n
        FROM s JOIN t ON s.query = t.term GROUP BY ALL""").fetchall()
    want = {(d, t): n for d, t, n in exact}
    assert set(got) == set(want)
    errors = sorted(abs(got[k] - n) / n for k, n in want.items())
    assert errors[-1] <= 0.15
    assert errors[math.ceil(0.95 * len(errors)) - 1] <= 0.05


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_queries_within_error(spark, folder):
    base = data_dir(folder)
    got = {r.query: r.est_searches for r in jobs.approx_top_queries_job(spark, base).collect()}
    exact = duck(base).sql(f"""
        WITH first AS (SELECT event_id, arg_min(query_text, received_ts) AS q FROM search_log GROUP BY 1)
        SELECT {NORM.format(c='q')} AS query, count(*) AS n FROM first
        WHERE q IS NOT NULL AND {NORM.format(c='q')} <> '' GROUP BY 1""").fetchall()
    counts = dict(exact)
    ranked = sorted(counts.values(), reverse=True)
    c100 = ranked[99] if len(ranked) >= 100 else 0
    assert 0 < len(got) <= 110
    for q, est in got.items():
        assert abs(est - counts[q]) <= 0.01 * counts[q]
        assert counts[q] >= 0.98 * c100
    for q, n in counts.items():
        if n >= 1.02 * c100:
            assert q in got


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delay_quantiles_are_observed_delays_near_their_rank(spark, folder):
    base = data_dir(folder)
    got = jobs.approx_delivery_delay_quantiles_job(spark, base).collect()
    rows = duck(base).sql("""
        WITH e AS (SELECT event_id, arg_min(event_ts, received_ts) AS t, min(received_ts) AS r
                   FROM search_log GROUP BY 1)
        SELECT CAST(timezone('UTC', t) AS DATE) AS date, (epoch_us(r) - epoch_us(t)) / 1e6 AS delay FROM e""").fetchall()
    by_day = {}
    for d, delay in rows:
        by_day.setdefault(d, []).append(delay)
    assert {r.date for r in got} == set(by_day)
    for r in got:
        delays = sorted(by_day[r.date])
        n = len(delays)
        for q, value in ((0.5, r.p50_s), (0.99, r.p99_s)):
            lo = bisect.bisect_left(delays, value - 1e-6)
            hi = bisect.bisect_right(delays, value + 1e-6)
            assert hi > lo, f"{r.date}: {value} is not an observed delay"
            # Ranks lo+1..hi hold this value; one must lie within 1 % of n of q*n.
            # Conventions for a quantile's target rank (q*n, ceil(q*n),
            # q*(n-1)+1) differ by up to one, so at least one rank is allowed.
            target = q * n
            nearest = min(max(target, lo + 1), hi)
            assert abs(nearest - target) <= max(0.01 * n, 1), (r.date, q, value)
