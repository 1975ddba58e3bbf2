"""Reference SQL for the jobs in :mod:`searchpulse.plans.wording_jobs`.

As in :mod:`searchpulse.plans.reference_sql`, each constant states in plain DuckDB
SQL what a job returns with its default parameters, without regard to speed.
"""

from __future__ import annotations

from searchpulse.plans.reference_sql import COLS, FEATURED, PERIOD_END, PERIOD_START, TRACKED_TEXTS, _daily_batches, _day, _norm

SEARCHES = f"""
    SELECT {_day('event_ts')} AS date, query_text, {_norm('query_text')} AS query, country, region_code, category, session_id
    FROM search_log QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_ts) = 1"""

COUNTS = "SELECT query, count(*) AS searches FROM searches WHERE query <> '' GROUP BY query"

#: Pairs of texts one typing error apart, found by comparing all of them.
NEAR_MISS_QUERIES = f"""
WITH searches AS ({SEARCHES}), counts AS ({COUNTS}), terms AS ({TRACKED_TEXTS}),
     -- one byte for each character of the terms, and "!" for all others, as distances are counted in bytes
     letters AS (SELECT c, chr(CAST(33 + row_number() OVER (ORDER BY c) AS INT)) AS code
                 FROM (SELECT DISTINCT unnest(string_split(term, '')) AS c FROM terms)),
     codes AS (SELECT t, string_agg(coalesce(code, '!'), '' ORDER BY i) AS code
               FROM (SELECT t, unnest(string_split(t, '')) AS c, generate_subscripts(string_split(t, ''), 1) AS i
                     FROM (SELECT query AS t FROM counts UNION SELECT term FROM terms)) LEFT JOIN letters USING (c) GROUP BY t)
SELECT query, term, searches, coalesce((SELECT searches FROM counts c WHERE c.query = term), 0) AS term_searches
FROM counts, terms
WHERE query NOT IN (FROM terms) AND term <> '' AND abs(length(query) - length(term)) <= 1
  AND damerau_levenshtein((SELECT code FROM codes WHERE t = query), (SELECT code FROM codes WHERE t = term)) = 1"""

QUERY_VARIANTS_OF_TERM = f"""
WITH searches AS ({SEARCHES}), featured AS ({FEATURED}),
     found AS (SELECT term, query_text, any_value(s.query = f.query) AS matched, count(*) AS searches
               FROM searches s JOIN featured f ON strip_accents(s.query) = strip_accents(f.query) GROUP BY term, query_text)
SELECT term, query_text, searches, searches / sum(searches) OVER (PARTITION BY term) AS share, matched FROM found"""

QUERIES_CONTAINING_TERM = f"""
WITH searches AS ({SEARCHES}), counts AS ({COUNTS}), terms AS ({TRACKED_TEXTS})
SELECT term, query, searches, searches / sum(searches) OVER (PARTITION BY term) AS share
FROM counts JOIN terms ON list_has_all(string_split(query, ' '), string_split(term, ' ')) WHERE term <> ''"""

QUERY_TOPICS = f"""
WITH searches AS ({SEARCHES}), terms AS ({TRACKED_TEXTS}),
     counts AS (SELECT *, list_sort(string_split(strip_accents(query), ' ')) AS words FROM ({COUNTS})),
     found AS (SELECT query, term, 1 AS way FROM counts JOIN terms ON words = list_sort(string_split(strip_accents(term), ' ')) WHERE term <> ''
               UNION ALL SELECT query, term, 2 FROM ({NEAR_MISS_QUERIES})
               UNION ALL SELECT query, term, 3 FROM ({QUERIES_CONTAINING_TERM})),
     best AS (FROM found QUALIFY row_number() OVER (PARTITION BY query ORDER BY way, length(term) DESC, term) = 1),
     topics AS (SELECT query, searches, coalesce(term, first_value(query) OVER (PARTITION BY words ORDER BY searches DESC, query)) AS topic,
                       coalesce(['same words', 'typing error', 'longer query'][way], 'untracked') AS matched_by
                FROM counts LEFT JOIN best USING (query))
SELECT *, sum(searches) OVER (PARTITION BY topic) AS topic_searches FROM topics"""

QUERIES_MOVING_WITH_TERM = f"""
WITH searches AS (SELECT date - CAST(dayofweek(date) AS INT) AS week, query FROM ({SEARCHES})),
     weeks AS (SELECT week, count(*) AS total FROM searches GROUP BY week),
     queries AS (SELECT query, count(*) AS searches FROM searches WHERE query <> '' GROUP BY query),
     weekly AS (SELECT week, query, count(*) AS n FROM searches GROUP BY ALL),
     featured AS ({FEATURED}),
     dense AS (SELECT q.query, q.searches, w.week, coalesce(n, 0) / total AS share
               FROM queries q CROSS JOIN weeks w LEFT JOIN weekly USING (week, query)
               WHERE q.searches >= 50 OR q.query IN (SELECT query FROM featured)),
     pairs AS (SELECT term, b.query, any_value(b.searches) AS searches, round(corr(a.share, b.share), 6) AS correlation
               FROM featured f JOIN dense a ON a.query = f.query JOIN dense b ON a.week = b.week AND b.query <> f.query
               WHERE b.searches >= 50 GROUP BY term, b.query
               HAVING min(a.share) <> max(a.share) AND min(b.share) <> max(b.share))
SELECT term, row_number() OVER (PARTITION BY term ORDER BY correlation DESC, query) AS rank, query, correlation, searches
FROM pairs QUALIFY rank <= 10"""

DISTINCTIVE_QUERIES_BY_REGION = f"""
WITH found AS (SELECT geo_code, geo_name, country_code, query FROM ({SEARCHES}) JOIN regions ON region_code = geo_code AND level = 'region'),
     lifts AS (SELECT geo_code, geo_name, query, count(*) AS searches,
                      round((count(*) / (SELECT count(*) FROM found r WHERE r.geo_code = f.geo_code))
                            / ((SELECT count(*) FROM found c WHERE c.country_code = f.country_code AND c.query = f.query)
                               / (SELECT count(*) FROM found c WHERE c.country_code = f.country_code)), 6) AS lift
               FROM found f WHERE query <> '' GROUP BY geo_code, geo_name, country_code, query HAVING count(*) >= 20)
SELECT geo_code, geo_name, row_number() OVER (PARTITION BY geo_code ORDER BY lift DESC, query) AS rank, query, searches, lift
FROM lifts WHERE lift > 1 QUALIFY rank <= 10"""

TRENDING_SEARCHES = f"""
WITH daily AS (SELECT country, query, date, count(*) AS searches FROM ({SEARCHES})
               WHERE query <> '' AND country IS NOT NULL GROUP BY ALL),
     rises AS (SELECT d.country, d.date, d.query, any_value(d.searches) AS searches,
                      round(any_value(d.searches) - coalesce(sum(b.searches), 0) / 28, 6) AS rise
               FROM daily d LEFT JOIN daily b ON b.country = d.country AND b.query = d.query AND b.date BETWEEN d.date - 28 AND d.date - 1
               WHERE d.date BETWEEN DATE '2024-03-29' AND DATE '{PERIOD_END}' GROUP BY d.country, d.date, d.query)
SELECT country, date, row_number() OVER (PARTITION BY country, date ORDER BY rise DESC, query) AS rank, query, searches, rise
FROM rises WHERE rise > 0 QUALIFY rank <= 10"""

PUBLISHABLE_SEARCH_COUNTS = f"""
WITH rows AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, region_code, nullif(query, '') AS query, session_id FROM ({SEARCHES})),
     sized AS (SELECT *, (SELECT count(DISTINCT session_id) FROM rows b WHERE b.month = a.month
                          AND b.region_code IS NOT DISTINCT FROM a.region_code AND b.query = a.query) AS sessions FROM rows a)
SELECT month, region_code, CASE WHEN query IS NOT NULL AND sessions >= 10 THEN query END AS query,
       count(*) AS searches, count(DISTINCT session_id) AS sessions
FROM sized GROUP BY ALL HAVING count(DISTINCT session_id) >= 10"""

SERVICE_SCORE_AGREEMENT = f"""
WITH searches AS ({SEARCHES}),
     landed AS (SELECT DISTINCT run_id, term, geo, category, date, score FROM daily_responses WHERE score BETWEEN 0 AND 100),
     shares AS (SELECT run_id, term, l.date, score, count(*) FILTER (s.query = {_norm('term')}) / count(*) AS share
                FROM landed l JOIN searches s ON s.country = l.geo AND s.category = l.category AND s.date = l.date GROUP BY ALL),
     scored AS (SELECT *, max(share) OVER (PARTITION BY run_id, term) AS peak FROM shares),
     compared AS (SELECT run_id, term, score, CASE WHEN peak > 0 THEN 100 * share / peak ELSE 0 END AS log_score FROM scored)
SELECT run_id, term, count(*) AS days, avg(abs(score - log_score)) AS mean_abs_diff,
       CASE WHEN min(score) <> max(score) AND min(log_score) <> max(log_score) THEN corr(score, log_score) END AS correlation
FROM compared GROUP BY run_id, term"""

PLAN_MISSING_REQUESTS = f"""
WITH RECURSIVE
     days AS (SELECT CAST(d AS DATE) AS date FROM range(TIMESTAMP '{PERIOD_START}', TIMESTAMP '{PERIOD_END}' + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)),
     due AS (SELECT DISTINCT term, date FROM tracked_terms, days WHERE date >= added_on AND (retired_on IS NULL OR date <= retired_on)),
     missing AS (FROM due EXCEPT SELECT term, date FROM daily_responses
                 WHERE geo = 'XA' AND category = 396 AND score BETWEEN 0 AND 100 AND NOT is_partial),
     requests AS (SELECT term, min(date) AS first FROM missing GROUP BY term
                  UNION ALL
                  SELECT r.term, (SELECT min(date) FROM missing m WHERE m.term = r.term AND m.date > r.first + INTERVAL 1 MONTH)
                  FROM requests r WHERE r.first IS NOT NULL),
     windows AS (SELECT term, first, least(CAST(first + INTERVAL 1 MONTH AS DATE), DATE '{PERIOD_END}') AS last FROM requests WHERE first IS NOT NULL)
SELECT term, first || ' ' || last AS timeframe,
       (SELECT count(*) FROM missing m WHERE m.term = w.term AND m.date BETWEEN first AND last) AS missing
FROM windows w"""

DAILY_HISTORY_VERSIONS = f"""
WITH {_daily_batches()},
     runs AS (SELECT DISTINCT date, run_date, run_id FROM batches),
     ends AS (SELECT *, lead(run_date) OVER (PARTITION BY date ORDER BY run_date, run_id) AS valid_to FROM runs)
SELECT date, {', '.join(COLS)}, run_id, run_date AS valid_from, valid_to FROM batches JOIN ends USING (date, run_date, run_id)
UNION ALL
SELECT date, {', '.join(COLS)}, NULL, NULL, (SELECT min(run_date) FROM runs r WHERE r.date = h.date) FROM daily_history h"""

WORDING_SQL = {
    "near_miss_queries": NEAR_MISS_QUERIES,
    "query_variants_of_term": QUERY_VARIANTS_OF_TERM,
    "queries_containing_term": QUERIES_CONTAINING_TERM,
    "query_topics": QUERY_TOPICS,
    "queries_moving_with_term": QUERIES_MOVING_WITH_TERM,
    "distinctive_queries_by_region": DISTINCTIVE_QUERIES_BY_REGION,
    "trending_searches": TRENDING_SEARCHES,
    "publishable_search_counts": PUBLISHABLE_SEARCH_COUNTS,
    "service_score_agreement": SERVICE_SCORE_AGREEMENT,
    "plan_missing_requests": PLAN_MISSING_REQUESTS,
    "daily_history_versions": DAILY_HISTORY_VERSIONS,
}
