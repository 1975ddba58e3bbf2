"""Reference SQL for the jobs in :mod:`searchpulse.plans.jobs`.

Each constant states, in plain DuckDB SQL over the input tables (registered as
views under their names), what one job returns with its default parameters.
The tests run both and compare the rows. The SQL is written for clarity, not
speed: it uses correlated subqueries, cross joins and whole-table windows that
the Spark jobs avoid.
"""

from __future__ import annotations

PERIOD_START = "2024-03-01"
PERIOD_END = "2025-02-28"
PERIOD_END_NEXT = "2025-03-01"


def _norm(c: str) -> str:
    return f"lower(trim(regexp_replace({c}, '\\s+', ' ', 'g')))"


def _day(c: str) -> str:
    return f"CAST(timezone('UTC', {c}) AS DATE)"


def _folded(c: str) -> str:
    return (
        f"replace(lower(translate(trim({c}), "
        "'áàâäãåéèêëíìîïóòôöõúùûüýÿñçÁÀÂÄÃÅÉÈÊËÍÌÎÏÓÒÔÖÕÚÙÛÜÝÑÇ', "
        "'aaaaaaeeeeiiiiooooouuuuyyncAAAAAAEEEEIIIIOOOOOUUUUYNC')), ' ', '_')"
    )


def _score(share: str, peak: str) -> str:
    return f"CAST(CASE WHEN {peak} > 0 THEN floor(100.0 * {share} / {peak} + 0.5) ELSE 0 END AS SMALLINT)"


def _counted(start: str = PERIOD_START, end_next: str = PERIOD_END_NEXT, extra: str = "") -> str:
    """Counted searches of XA and category 396 in a window, one row per delivery."""
    return f"""
    SELECT event_id, {_day('event_ts')} AS date, {_norm('query_text')} AS query,
           region_code, session_id, event_ts, received_ts
    FROM search_log
    WHERE country = 'XA' AND category = 396
      AND timezone('UTC', event_ts) >= TIMESTAMP '{start}'
      AND timezone('UTC', event_ts) < TIMESTAMP '{end_next}' {extra}"""


FEATURED = f"""
    SELECT DISTINCT term, {_norm('term')} AS query, {_folded('term')} AS col
    FROM tracked_terms WHERE featured AND term IS NOT NULL"""

TRACKED_TEXTS = f"SELECT DISTINCT {_norm('term')} AS term FROM tracked_terms WHERE term IS NOT NULL"

COLS = [
    "brisa_olmedal",
    "teo_quintarra",
    "ruperto_vascal",
    "nilda_farru",
    "gael_marquino",
    "oriana_del_vesco",
    "fermin_tollarde",
    "ciro_baldenquer",
    "vera_sotomilla",
    "ulises_prandoval",
]


def _days(start: str, end_next: str) -> str:
    return f"SELECT CAST(d AS DATE) AS date FROM range(DATE '{start}', DATE '{end_next}', INTERVAL 1 DAY) t(d)"


def _wide(source: str, keys: str) -> str:
    """Pivot (keys, col, score) rows of ``source`` into the ten term columns."""
    picks = ",\n           ".join(f"max(score) FILTER (WHERE col = '{c}') AS {c}" for c in COLS)
    return f"SELECT {keys},\n           {picks}\n    FROM {source} GROUP BY {keys}"


DAILY_SEARCH_COUNTS = f"""
WITH first AS (
  SELECT event_id, arg_min(struct_pack(event_ts := event_ts, q := query_text), received_ts) AS d
  FROM search_log GROUP BY event_id
)
SELECT {_day('d.event_ts')} AS date, {_norm('d.q')} AS query, count(*) AS searches
FROM first GROUP BY ALL
"""


def _featured_daily(start: str, end_next: str, peak_by: str = "term", day_expr: str | None = None,
                    bounds: str | None = None) -> str:
    counted = _counted(start, end_next) if bounds is None else bounds
    day = "date" if day_expr is None else day_expr
    return f"""
WITH s AS ({counted}),
s2 AS (SELECT event_id, {day} AS date, query FROM s),
f AS ({FEATURED}),
tot AS (SELECT date, count(DISTINCT event_id) AS total FROM s2 GROUP BY date),
cnt AS (SELECT s2.date, f.term, count(DISTINCT s2.event_id) AS searches
        FROM s2 JOIN f ON s2.query = f.query GROUP BY ALL),
grid AS (SELECT d.date, f.term, f.col FROM ({_days(start, end_next)}) d, (SELECT DISTINCT term, col FROM f) f),
sh AS (SELECT g.date, g.term, g.col, coalesce(c.searches, 0) AS searches,
              CASE WHEN t.total > 0 THEN coalesce(c.searches, 0)::DOUBLE / t.total ELSE 0.0 END AS share
       FROM grid g LEFT JOIN cnt c USING (date, term) LEFT JOIN tot t USING (date)),
pk AS (SELECT *, max(share) OVER ({'PARTITION BY ' + peak_by if peak_by else ''}) AS peak FROM sh)
SELECT date, term, col, searches, {_score('share', 'peak')} AS score FROM pk
"""


INTEREST_OVER_TIME = f"""
WITH s AS ({_counted()}),
tt AS ({TRACKED_TEXTS}),
tot AS (SELECT date, count(DISTINCT event_id) AS total FROM s GROUP BY date),
cnt AS (SELECT s.date, tt.term, count(DISTINCT s.event_id) AS searches FROM s JOIN tt ON s.query = tt.term GROUP BY ALL),
grid AS (SELECT d.date, l.term FROM ({_days(PERIOD_START, PERIOD_END_NEXT)}) d, (SELECT DISTINCT term FROM cnt) l),
sh AS (SELECT g.date, g.term, coalesce(c.searches, 0) AS searches,
              CASE WHEN t.total > 0 THEN coalesce(c.searches, 0)::DOUBLE / t.total ELSE 0.0 END AS share
       FROM grid g LEFT JOIN cnt c USING (date, term) LEFT JOIN tot t USING (date)),
pk AS (SELECT *, max(share) OVER (PARTITION BY term) AS peak FROM sh)
SELECT date, term, searches, {_score('share', 'peak')} AS score FROM pk
"""

INTEREST_OVER_TIME_WEEKLY = f"""
WITH s AS ({_counted()}),
s2 AS (SELECT event_id, query, date - CAST(dayofweek(date) AS INTEGER) AS week_start FROM s),
tt AS ({TRACKED_TEXTS}),
tot AS (SELECT week_start, count(DISTINCT event_id) AS total FROM s2 GROUP BY 1),
cnt AS (SELECT s2.week_start, tt.term, count(DISTINCT s2.event_id) AS searches
        FROM s2 JOIN tt ON s2.query = tt.term GROUP BY ALL),
weeks AS (SELECT DISTINCT date - CAST(dayofweek(date) AS INTEGER) AS week_start FROM ({_days(PERIOD_START, PERIOD_END_NEXT)})),
grid AS (SELECT w.week_start, l.term FROM weeks w, (SELECT DISTINCT term FROM cnt) l),
sh AS (SELECT g.week_start, g.term, coalesce(c.searches, 0) AS searches,
              CASE WHEN t.total > 0 THEN coalesce(c.searches, 0)::DOUBLE / t.total ELSE 0.0 END AS share
       FROM grid g LEFT JOIN cnt c USING (week_start, term) LEFT JOIN tot t USING (week_start)),
pk AS (SELECT *, max(share) OVER (PARTITION BY term) AS peak FROM sh)
SELECT week_start, term, searches, {_score('share', 'peak')} AS score FROM pk
"""

INTEREST_OVER_TIME_HOURLY = f"""
WITH s AS ({_counted()}),
s2 AS (SELECT event_id, query, date_trunc('hour', timezone('UTC', event_ts)) AS hour FROM s),
f AS ({FEATURED}),
tot AS (SELECT hour, count(DISTINCT event_id) AS total FROM s2 GROUP BY 1),
cnt AS (SELECT s2.hour, f.term, count(DISTINCT s2.event_id) AS searches FROM s2 JOIN f ON s2.query = f.query GROUP BY ALL),
hours AS (SELECT h AS hour FROM range(TIMESTAMP '{PERIOD_START}', TIMESTAMP '{PERIOD_END_NEXT}', INTERVAL 1 HOUR) t(h)),
grid AS (SELECT h.hour, f.term FROM hours h, (SELECT DISTINCT term FROM f) f),
sh AS (SELECT g.hour, g.term, coalesce(c.searches, 0) AS searches,
              CASE WHEN t.total > 0 THEN coalesce(c.searches, 0)::DOUBLE / t.total ELSE 0.0 END AS share
       FROM grid g LEFT JOIN cnt c USING (hour, term) LEFT JOIN tot t USING (hour)),
pk AS (SELECT *, max(share) OVER (PARTITION BY term) AS peak FROM sh)
SELECT hour, term, searches, {_score('share', 'peak')} AS score FROM pk
"""

_LOCAL_BOUNDS = f"""
    SELECT event_id, {_norm('query_text')} AS query, event_ts
    FROM search_log
    WHERE country = 'XA' AND category = 396
      AND CAST(timezone('UTC', event_ts) - INTERVAL 180 MINUTE AS DATE) BETWEEN DATE '{PERIOD_START}' AND DATE '{PERIOD_END}'"""

INTEREST_OVER_TIME_LOCAL_DAY = (
    "SELECT date, term, score FROM ("
    + _featured_daily(
        PERIOD_START,
        PERIOD_END_NEXT,
        day_expr="CAST(timezone('UTC', event_ts) - INTERVAL 180 MINUTE AS DATE)",
        bounds=_LOCAL_BOUNDS,
    )
    + ")"
)

COMPARABLE_INTEREST_OVER_TIME = (
    "SELECT date, term, score FROM (" + _featured_daily(PERIOD_START, PERIOD_END_NEXT, peak_by="") + ")"
)

MOVING_AVERAGE_INTEREST = f"""
WITH d AS ({_featured_daily(PERIOD_START, PERIOD_END_NEXT)})
SELECT date, term, score,
       avg(score::DOUBLE) OVER (PARTITION BY term ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS avg7
FROM d
"""

INTEREST_SPIKES = f"""
WITH d AS ({_featured_daily(PERIOD_START, PERIOD_END_NEXT)}),
b AS (
  SELECT date, term, searches,
         avg(searches::DOUBLE) OVER w AS baseline_mean,
         stddev_pop(searches::DOUBLE) OVER w AS baseline_sd
  FROM d
  WINDOW w AS (PARTITION BY term ORDER BY date RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT date, term, searches, baseline_mean, baseline_sd FROM b
WHERE date >= DATE '{PERIOD_START}' + INTERVAL 28 DAY AND searches >= 10
  AND searches > baseline_mean + 3 * baseline_sd
"""


def _regional(start: str, end_next: str, terms: str, listed_from_counts: bool) -> str:
    listed = "(SELECT DISTINCT term FROM cnt)" if listed_from_counts else "(SELECT DISTINCT term FROM tt)"
    return f"""
WITH s AS ({_counted(start, end_next, "AND region_code IS NOT NULL")}),
tt AS ({terms}),
tot AS (SELECT region_code AS geo_code, count(DISTINCT event_id) AS total FROM s GROUP BY 1),
cnt AS (SELECT s.region_code AS geo_code, tt.term, count(DISTINCT s.event_id) AS searches
        FROM s JOIN tt ON s.query = tt.query GROUP BY ALL),
places AS (SELECT geo_code, geo_name FROM regions WHERE level = 'region' AND country_code = 'XA'),
grid AS (SELECT p.geo_code, p.geo_name, l.term FROM places p, {listed} l),
sh AS (SELECT g.geo_code, g.geo_name, g.term, coalesce(c.searches, 0) AS searches,
              CASE WHEN t.total > 0 THEN coalesce(c.searches, 0)::DOUBLE / t.total ELSE 0.0 END AS share
       FROM grid g LEFT JOIN cnt c USING (geo_code, term) LEFT JOIN tot t USING (geo_code)),
pk AS (SELECT *, max(share) OVER (PARTITION BY term) AS peak FROM sh)
SELECT geo_code, geo_name, term, searches, share, {_score('share', 'peak')} AS score FROM pk
"""


INTEREST_BY_REGION = (
    "SELECT geo_code, geo_name, term, searches, score FROM ("
    + _regional(PERIOD_START, PERIOD_END_NEXT, f"SELECT term, term AS query FROM ({TRACKED_TEXTS})", True)
    + ")"
)

TOP_REGIONS_PER_TERM = f"""
WITH r AS ({_regional(PERIOD_START, PERIOD_END_NEXT, f"SELECT term, query FROM ({FEATURED})", False)}),
k AS (SELECT *, row_number() OVER (PARTITION BY term ORDER BY score DESC, share DESC, geo_code) AS rank FROM r)
SELECT term, CAST(rank AS INTEGER) AS rank, geo_code, geo_name, score FROM k WHERE rank <= 5
"""

TOP_TERMS_PER_REGION = f"""
WITH s AS ({_counted(extra="AND region_code IS NOT NULL")}),
tt AS ({TRACKED_TEXTS}),
cnt AS (SELECT s.region_code AS geo_code, tt.term, count(DISTINCT s.event_id) AS searches
        FROM s JOIN tt ON s.query = tt.term GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY geo_code ORDER BY searches DESC, term) AS rank FROM cnt)
SELECT k.geo_code, r.geo_name, CAST(k.rank AS INTEGER) AS rank, k.term, k.searches
FROM k LEFT JOIN regions r USING (geo_code) WHERE k.rank <= 10
"""

INTEREST_BY_REGION_DAILY = f"""
WITH s AS ({_counted(extra="AND region_code IS NOT NULL")}),
f AS ({FEATURED}),
tot AS (SELECT date, region_code AS geo_code, count(DISTINCT event_id) AS total FROM s GROUP BY ALL),
cnt AS (SELECT s.date, s.region_code AS geo_code, f.term, count(DISTINCT s.event_id) AS searches
        FROM s JOIN f ON s.query = f.query GROUP BY ALL),
places AS (SELECT geo_code FROM regions WHERE level = 'region' AND country_code = 'XA'),
grid AS (SELECT d.date, p.geo_code, f.term FROM ({_days(PERIOD_START, PERIOD_END_NEXT)}) d, places p, (SELECT DISTINCT term FROM f) f),
sh AS (SELECT g.date, g.geo_code, g.term, coalesce(c.searches, 0) AS searches,
              CASE WHEN t.total > 0 THEN coalesce(c.searches, 0)::DOUBLE / t.total ELSE 0.0 END AS share
       FROM grid g LEFT JOIN cnt c USING (date, geo_code, term) LEFT JOIN tot t USING (date, geo_code)),
pk AS (SELECT *, max(share) OVER (PARTITION BY term) AS peak FROM sh)
SELECT date, geo_code, term, searches, {_score('share', 'peak')} AS score FROM pk
"""

MONTHLY_INTEREST_BY_REGION = f"""
WITH s AS (
  SELECT event_id, date_trunc('month', {_day('event_ts')})::DATE AS month, {_norm('query_text')} AS query, region_code
  FROM search_log WHERE country = 'XA' AND category = 396 AND region_code IS NOT NULL),
f AS ({FEATURED}),
tot AS (SELECT month, region_code AS geo_code, count(DISTINCT event_id) AS total FROM s GROUP BY ALL),
cnt AS (SELECT s.month, s.region_code AS geo_code, f.term, count(DISTINCT s.event_id) AS searches
        FROM s JOIN f ON s.query = f.query GROUP BY ALL),
places AS (SELECT geo_code FROM regions WHERE level = 'region' AND country_code = 'XA'),
grid AS (SELECT m.month, p.geo_code, f.term FROM (SELECT DISTINCT month FROM tot) m, places p, (SELECT DISTINCT term FROM f) f),
sh AS (SELECT g.month, g.geo_code, g.term, coalesce(c.searches, 0) AS searches,
              CASE WHEN t.total > 0 THEN coalesce(c.searches, 0)::DOUBLE / t.total ELSE 0.0 END AS share
       FROM grid g LEFT JOIN cnt c USING (month, geo_code, term) LEFT JOIN tot t USING (month, geo_code)),
pk AS (SELECT *, max(share) OVER (PARTITION BY month, term) AS peak FROM sh)
SELECT month, geo_code, term, searches, {_score('share', 'peak')} AS score FROM pk
"""

RISING_TERMS = f"""
WITH s AS ({_counted('2025-01-25', PERIOD_END_NEXT)}),
s2 AS (SELECT *, CASE WHEN date >= DATE '2025-02-22' THEN 'recent' ELSE 'base' END AS period FROM s),
tt AS ({TRACKED_TEXTS}),
tot AS (SELECT count(DISTINCT event_id) FILTER (WHERE period = 'recent') AS rt,
               count(DISTINCT event_id) FILTER (WHERE period = 'base') AS bt FROM s2),
cnt AS (SELECT tt.term,
               count(DISTINCT s2.event_id) FILTER (WHERE period = 'recent') AS recent_searches,
               count(DISTINCT s2.event_id) FILTER (WHERE period = 'base') AS base_searches
        FROM s2 JOIN tt ON s2.query = tt.term GROUP BY 1)
SELECT term, recent_searches, base_searches,
       CASE WHEN base_searches > 0 THEN (recent_searches::DOUBLE / rt) / (base_searches::DOUBLE / bt) END AS growth,
       base_searches = 0 AS breakout
FROM cnt, tot WHERE recent_searches >= 20
"""

TERM_SHARE_OF_SEARCH = f"""
WITH s AS (SELECT event_id, {_day('event_ts')} AS date, {_norm('query_text')} AS query FROM search_log),
tt AS ({TRACKED_TEXTS})
SELECT date, count(DISTINCT event_id) AS searches,
       count(DISTINCT event_id) FILTER (WHERE query IN (SELECT term FROM tt)) AS tracked,
       (count(DISTINCT event_id) FILTER (WHERE query IN (SELECT term FROM tt)))::DOUBLE / count(DISTINCT event_id) AS share
FROM s GROUP BY date
"""

DISTINCT_SESSIONS_PER_TERM_DAY = f"""
WITH s AS ({_counted()}), f AS ({FEATURED})
SELECT s.date, f.term, count(DISTINCT s.session_id) AS sessions FROM s JOIN f ON s.query = f.query GROUP BY ALL
"""

DEDUPE_SEARCH_LOG = """
SELECT event_id, event_ts, received_ts, query_text, country, region_code, city_code, category, session_id, device
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_ts) AS rn FROM search_log) WHERE rn = 1
"""

LATE_EVENTS_BY_DAY = f"""
WITH e AS (SELECT event_id, arg_min(event_ts, received_ts) AS event_ts, min(received_ts) AS received_ts
           FROM search_log GROUP BY 1)
SELECT {_day('event_ts')} AS date, count(*) AS searches,
       count(*) FILTER (WHERE {_day('received_ts')} > {_day('event_ts')}) AS late,
       count(*) FILTER (WHERE received_ts < event_ts) AS skewed,
       max((epoch_us(received_ts) - epoch_us(event_ts)) / 3600000000.0) AS max_delay_hours
FROM e GROUP BY 1
"""

TERM_MATCH_COUNTS = f"""
WITH first AS (SELECT event_id, arg_min(struct_pack(q := query_text), received_ts).q AS q FROM search_log GROUP BY 1)
SELECT t.term_id, t.term,
       (SELECT count(*) FROM first WHERE q IS NOT NULL AND {_norm('q')} = {_norm('t.term')}) AS searches,
       (SELECT count(*) FROM first WHERE q = t.term) AS exact_form
FROM tracked_terms t
"""

UNTRACKED_QUERY_DISCOVERY = f"""
WITH first AS (SELECT event_id, arg_min(struct_pack(ts := event_ts, q := query_text), received_ts) AS d FROM search_log GROUP BY 1),
q AS (SELECT {_norm('d.q')} AS query, {_day('d.ts')} AS date FROM first)
SELECT query, count(*) AS searches, count(DISTINCT date) AS days FROM q
WHERE query IS NOT NULL AND query <> '' AND query NOT IN ({TRACKED_TEXTS})
GROUP BY query HAVING count(*) >= 50
"""

REGION_HIERARCHY_ROLLUP = """
WITH RECURSIVE first AS (
  SELECT event_id, arg_min(struct_pack(p := coalesce(city_code, region_code, country)), received_ts).p AS place
  FROM search_log GROUP BY 1),
direct AS (SELECT place AS geo_code, count(*) AS n FROM first WHERE place IS NOT NULL GROUP BY 1),
up(geo_code, n) AS (
  SELECT geo_code, n FROM direct
  UNION ALL
  SELECT r.parent_code, up.n FROM up JOIN regions r ON r.geo_code = up.geo_code WHERE r.parent_code IS NOT NULL),
tot AS (SELECT geo_code, sum(n) AS searches FROM up GROUP BY 1)
SELECT r.geo_code, r.level, CAST(coalesce(t.searches, 0) AS BIGINT) AS searches, CAST(coalesce(d.n, 0) AS BIGINT) AS direct
FROM regions r LEFT JOIN tot t USING (geo_code) LEFT JOIN direct d USING (geo_code)
"""

RELATED_QUERIES = f"""
WITH first AS (SELECT event_id, arg_min(struct_pack(s := session_id, q := query_text), received_ts) AS d FROM search_log GROUP BY 1),
sq AS (SELECT DISTINCT d.s AS session_id, {_norm('d.q')} AS query FROM first WHERE {_norm('d.q')} <> ''),
f AS ({FEATURED}),
c AS (SELECT f.term, o.query, count(*) AS sessions
      FROM sq a JOIN f ON a.query = f.query JOIN sq o ON o.session_id = a.session_id AND o.query <> f.query
      GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY term ORDER BY sessions DESC, query) AS rank FROM c)
SELECT term, CAST(rank AS INTEGER) AS rank, query, sessions FROM k WHERE rank <= 10
"""

TERM_PAIRS_IN_SESSIONS = f"""
WITH s AS (SELECT session_id, {_norm('query_text')} AS query FROM search_log),
f AS ({FEATURED}),
st AS (SELECT DISTINCT s.session_id, f.term FROM s JOIN f ON s.query = f.query)
SELECT a.term AS term_a, b.term AS term_b, count(*) AS sessions
FROM st a JOIN st b ON a.session_id = b.session_id AND a.term < b.term GROUP BY ALL
"""

HISTORY_DUPLICATE_KEYS = """
SELECT 'daily' AS source, date, NULL::VARCHAR AS geo_code, NULL::VARCHAR AS month_label, count(*) AS rows
FROM daily_history GROUP BY date HAVING count(*) > 1 OR date IS NULL
UNION ALL
SELECT 'region', NULL::DATE, geo_code, month_label, count(*)
FROM region_history GROUP BY geo_code, month_label
HAVING count(*) > 1 OR geo_code IS NULL OR month_label IS NULL
"""

GEO_CODE_CONFLICTS = """
WITH d AS (SELECT DISTINCT run_id, term, geo_name, geo_code FROM region_responses)
SELECT run_id, geo_name,
       max(geo_code) FILTER (WHERE term = 'Brisa Olmedal') AS first_code,
       list_sort(list_distinct(list(geo_code) FILTER (WHERE geo_code IS NOT NULL))) AS codes,
       bool_or(geo_code IS NULL) AS has_null,
       count(DISTINCT term) AS terms
FROM d GROUP BY run_id, geo_name
HAVING count(DISTINCT geo_code) + (CASE WHEN bool_or(geo_code IS NULL) THEN 1 ELSE 0 END) > 1
"""

SCORE_REVISIONS = """
WITH d AS (SELECT DISTINCT run_id, run_date, term, date, score FROM daily_responses WHERE score BETWEEN 0 AND 100)
SELECT term, date, count(DISTINCT run_id) AS runs, min(score) AS min_score, max(score) AS max_score,
       max(score) - min(score) AS spread, arg_max(score, struct_pack(a := run_date, b := run_id)) AS latest_score
FROM d GROUP BY term, date HAVING count(DISTINCT run_id) >= 2
"""

RESPONSES_WITHOUT_PEAK = """
WITH d AS (SELECT DISTINCT * FROM daily_responses), r AS (SELECT DISTINCT * FROM region_responses),
a AS (
  SELECT 'daily' AS source, run_id, term, max(score) FILTER (WHERE score BETWEEN 0 AND 100) AS max_score,
         count(*) AS rows, count(*) FILTER (WHERE score IS NULL OR score NOT BETWEEN 0 AND 100) AS bad
  FROM d GROUP BY run_id, term
  UNION ALL
  SELECT 'region', run_id, term, max(score) FILTER (WHERE score BETWEEN 0 AND 100),
         count(*), count(*) FILTER (WHERE score IS NULL OR score NOT BETWEEN 0 AND 100)
  FROM r GROUP BY run_id, term)
SELECT * FROM a WHERE max_score IS NULL OR max_score <> 100
"""

MISSING_RESPONSES = f"""
WITH f AS (SELECT DISTINCT term FROM ({FEATURED})),
p AS (SELECT DISTINCT 'daily' AS source, run_id, run_date, term FROM daily_responses WHERE term IN (SELECT term FROM f)
      UNION ALL
      SELECT DISTINCT 'region', run_id, run_date, term FROM region_responses WHERE term IN (SELECT term FROM f)),
runs AS (SELECT source, run_id, min(run_date) AS run_date FROM p GROUP BY ALL)
SELECT runs.source, runs.run_id, runs.run_date, f.term FROM runs, f
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.source = runs.source AND p.run_id = runs.run_id AND p.term = f.term)
"""

TERM_DAILY_LATEST = """
WITH d AS (SELECT DISTINCT run_id, run_date, term, date, score FROM daily_responses),
k AS (SELECT *, row_number() OVER (PARTITION BY term, date ORDER BY run_date DESC, run_id DESC) AS rn FROM d)
SELECT term, date, score, run_id, run_date FROM k WHERE rn = 1
"""

REGION_TERM_LATEST = """
WITH d AS (SELECT DISTINCT run_id, run_date, term, geo_name, geo_code, score, strftime(run_date, '%b') AS month_label
           FROM region_responses),
k AS (SELECT *, row_number() OVER (PARTITION BY term, geo_name, month_label ORDER BY run_date DESC, run_id DESC) AS rn FROM d)
SELECT term, geo_name, month_label, geo_code, score, run_id FROM k WHERE rn = 1
"""

SCAN_TERM_RESPONSES = f"""
SELECT DISTINCT run_id, run_date, term, date, score, is_partial FROM daily_responses
WHERE term IN (SELECT term FROM ({FEATURED}))
"""

RESPONSE_WINDOW_CHECK = """
WITH d AS (SELECT DISTINCT * FROM daily_responses),
w AS (SELECT *, CAST(split_part(timeframe, ' ', 1) AS DATE) AS lo, CAST(split_part(timeframe, ' ', 2) AS DATE) AS hi FROM d),
p AS (
  SELECT run_id, term,
         count(*) FILTER (WHERE date NOT BETWEEN lo AND hi) AS outside_window,
         CAST(date_diff('day', min(lo), min(hi)) + 1 - count(DISTINCT date) FILTER (WHERE date BETWEEN lo AND hi) AS BIGINT) AS missing_days,
         count(*) FILTER (WHERE is_partial <> (date = run_date)) AS partial_flag
  FROM w GROUP BY run_id, term)
SELECT run_id, term, 'outside_window' AS problem, outside_window AS rows FROM p WHERE outside_window > 0
UNION ALL SELECT run_id, term, 'missing_days', missing_days FROM p WHERE missing_days > 0
UNION ALL SELECT run_id, term, 'partial_flag', partial_flag FROM p WHERE partial_flag > 0
"""

QUARANTINE_BAD_RESPONSES = """
WITH d AS (SELECT DISTINCT * FROM daily_responses), r AS (SELECT DISTINCT * FROM region_responses)
SELECT 'daily' AS source, run_id, term, strftime(date, '%Y-%m-%d') AS item, score, 'out_of_range' AS reason
FROM d WHERE score IS NOT NULL AND score NOT BETWEEN 0 AND 100
UNION ALL
SELECT 'region', run_id, term, geo_name, score, 'out_of_range' FROM r WHERE score IS NOT NULL AND score NOT BETWEEN 0 AND 100
UNION ALL
SELECT 'region', run_id, term, geo_name, score, 'bad_code' FROM r WHERE geo_code IS NULL OR length(geo_code) <> 4
"""

DAILY_HISTORY_LONG = f"""
WITH f AS ({FEATURED}),
u AS (SELECT * FROM daily_history UNPIVOT INCLUDE NULLS (score FOR col IN ({', '.join(COLS)})))
SELECT u.date, f.term, u.score FROM u LEFT JOIN f USING (col)
"""

REGION_HISTORY_LONG = f"""
WITH f AS ({FEATURED}),
u AS (SELECT * FROM region_history UNPIVOT INCLUDE NULLS (score FOR col IN ({', '.join(COLS)})))
SELECT u.geo_name, u.geo_code, u.month_label, f.term, u.score FROM u LEFT JOIN f USING (col)
"""

COMPARE_GROUP_SERIES = f"""
WITH g AS (SELECT DISTINCT compare_group, term, {_folded('term')} AS col FROM tracked_terms
           WHERE featured AND compare_group IS NOT NULL),
u AS (SELECT * FROM daily_history UNPIVOT INCLUDE NULLS (score FOR col IN ({', '.join(COLS)})))
SELECT g.compare_group, u.date, g.term, u.score FROM u JOIN g USING (col)
"""

CLUSTERED_HISTORY_WRITE = "SELECT * FROM daily_history"


def _daily_batches(where: str = "") -> str:
    """Per-run wide daily batches, runs with a misfit value marked bad."""
    return f"""
    f AS ({FEATURED}),
    d AS (SELECT DISTINCT r.* FROM daily_responses r {where}),
    l AS (SELECT d.run_id, d.run_date, d.date, f.col, d.score FROM d JOIN f USING (term)),
    present AS (SELECT run_id, run_date, date FROM l GROUP BY ALL HAVING count(DISTINCT col) = 10),
    wide AS ({_wide('(SELECT l.* FROM l JOIN present USING (run_id, run_date, date))', 'run_id, run_date, date')}),
    bad AS (SELECT DISTINCT run_id FROM l JOIN present USING (run_id, run_date, date)
            WHERE score NOT BETWEEN -32768 AND 32767),
    batches AS (SELECT * FROM wide WHERE run_id NOT IN (SELECT run_id FROM bad))"""


def _daily_fold(where: str = "") -> str:
    casts = ", ".join(f"CAST({c} AS SMALLINT) AS {c}" for c in COLS)
    return f"""
WITH {_daily_batches(where)},
    newest AS (SELECT * FROM batches b WHERE NOT EXISTS (
        SELECT 1 FROM batches o WHERE o.date = b.date AND (o.run_date > b.run_date OR (o.run_date = b.run_date AND o.run_id > b.run_id))))
SELECT * FROM daily_history WHERE date IS NULL OR date NOT IN (SELECT date FROM batches)
UNION ALL
SELECT date, {casts} FROM newest
"""


DAILY_BACKFILL_FROM_RESPONSES = _daily_fold()
DAILY_HISTORY_AS_OF = _daily_fold("WHERE r.run_date <= DATE '2024-11-30'")


def _region_batches() -> str:
    picks = ",\n           ".join(f"max(score) FILTER (WHERE col = '{c}') AS {c}" for c in COLS)
    return f"""
    f AS ({FEATURED}),
    d AS (SELECT DISTINCT * FROM region_responses),
    l AS (SELECT d.run_id, d.run_date, d.geo_name, d.geo_code, f.col, d.score FROM d JOIN f USING (term)),
    present AS (SELECT run_id, geo_name FROM l GROUP BY ALL HAVING count(DISTINCT col) = 10),
    wide AS (SELECT run_id, run_date, geo_name, max(geo_code) FILTER (WHERE col = '{COLS[0]}') AS geo_code,
           {picks},
           strftime(run_date, '%b') AS month_label
      FROM (SELECT l.* FROM l JOIN present USING (run_id, geo_name)) GROUP BY run_id, run_date, geo_name),
    bad AS (SELECT DISTINCT run_id FROM wide WHERE length(geo_code) > 4 OR length(geo_name) > 50 OR
            {' OR '.join(f'{c} NOT BETWEEN -32768 AND 32767' for c in COLS)}),
    batches AS (SELECT * FROM wide WHERE run_id NOT IN (SELECT run_id FROM bad))"""


_REGION_OUT = "geo_name, geo_code, " + ", ".join(f"CAST({c} AS SMALLINT) AS {c}" for c in COLS) + ", month_label"

REGION_BACKFILL_FROM_RESPONSES = f"""
WITH {_region_batches()},
    newest AS (SELECT * FROM batches b WHERE b.geo_code IS NULL OR NOT EXISTS (
        SELECT 1 FROM batches o WHERE o.geo_code = b.geo_code AND o.month_label = b.month_label
          AND (o.run_date > b.run_date OR (o.run_date = b.run_date AND o.run_id > b.run_id))))
SELECT * FROM region_history h WHERE NOT EXISTS (
    SELECT 1 FROM batches b WHERE b.geo_code = h.geo_code AND b.month_label = h.month_label)
UNION ALL
SELECT {_REGION_OUT} FROM newest
"""

REGION_HISTORY_BY_YEAR = f"""
WITH {_region_batches()},
    yb AS (SELECT *, CAST(year(run_date) AS INTEGER) AS year FROM batches WHERE geo_code IS NOT NULL),
    newest AS (SELECT * FROM yb b WHERE NOT EXISTS (
        SELECT 1 FROM yb o WHERE o.geo_code = b.geo_code AND o.month_label = b.month_label AND o.year = b.year
          AND (o.run_date > b.run_date OR (o.run_date = b.run_date AND o.run_id > b.run_id))))
SELECT {_REGION_OUT}, year FROM newest
"""


DAILY_INTEREST_JOB = f"""
WITH b AS ({_featured_daily('2025-01-28', PERIOD_END_NEXT)}),
w AS ({_wide('b', 'date')})
SELECT * FROM daily_history WHERE date IS NULL OR date NOT IN (SELECT date FROM w)
UNION ALL
SELECT date, {', '.join(f'CAST({c} AS SMALLINT)' for c in COLS)} FROM w
"""

CSV_HANDOFF_DAILY = f"""
WITH b AS ({_featured_daily('2025-01-28', PERIOD_END_NEXT)})
{_wide('b', 'date')}
"""

_REGION_JOB_BATCH = f"""
WITH r AS ({_regional('2025-01-28', PERIOD_END_NEXT, f"SELECT term, query, col FROM ({FEATURED})", False)}),
rc AS (SELECT r.*, f.col FROM r JOIN (SELECT DISTINCT term, col FROM ({FEATURED})) f USING (term)),
w AS ({_wide('rc', 'geo_name, geo_code')})
SELECT geo_name, geo_code, {', '.join(COLS)}, 'Feb' AS month_label FROM w
"""

CSV_HANDOFF_REGION = _REGION_JOB_BATCH

REGION_INTEREST_JOB = f"""
WITH batch AS ({_REGION_JOB_BATCH})
SELECT * FROM region_history h WHERE NOT EXISTS (
    SELECT 1 FROM batch b WHERE b.geo_code = h.geo_code AND b.month_label = h.month_label)
UNION ALL
SELECT geo_name, geo_code, {', '.join(f'CAST({c} AS SMALLINT)' for c in COLS)}, month_label FROM batch
"""

# Queries with an exact statement in SQL, by registered name.
TERM_INTEREST_BY_DEVICE = f"""
WITH s AS (
  SELECT event_id, {_day('event_ts')} AS date, {_norm('query_text')} AS query, device
  FROM search_log
  WHERE country = 'XA' AND category = 396 AND device IS NOT NULL
    AND timezone('UTC', event_ts) >= TIMESTAMP '{PERIOD_START}'
    AND timezone('UTC', event_ts) < TIMESTAMP '{PERIOD_END_NEXT}'),
f AS ({FEATURED}),
tot AS (SELECT date, device, count(DISTINCT event_id) AS total FROM s GROUP BY ALL),
cnt AS (SELECT s.date, s.device, f.term, count(DISTINCT s.event_id) AS searches
        FROM s JOIN f ON s.query = f.query GROUP BY ALL),
grid AS (SELECT d.date, v.device, t.term FROM ({_days(PERIOD_START, PERIOD_END_NEXT)}) d,
         (SELECT DISTINCT device FROM s) v, (SELECT DISTINCT term FROM f) t),
sh AS (SELECT g.date, g.device, g.term, coalesce(c.searches, 0) AS searches,
              CASE WHEN t.total > 0 THEN coalesce(c.searches, 0)::DOUBLE / t.total ELSE 0.0 END AS share
       FROM grid g LEFT JOIN cnt c USING (date, device, term) LEFT JOIN tot t USING (date, device)),
pk AS (SELECT *, max(share) OVER (PARTITION BY term, device) AS peak FROM sh)
SELECT date, device, term, searches, {_score('share', 'peak')} AS score FROM pk
"""

# Recent window: the 28 days ending 2025-02-28; base window: the 28 days before.
REGION_SHARE_CHANGE = f"""
WITH s AS ({_counted('2025-01-04', PERIOD_END_NEXT, "AND region_code IS NOT NULL")}),
f AS ({FEATURED}),
p AS (SELECT event_id, region_code AS geo_code, query, date >= DATE '2025-02-01' AS recent FROM s),
tot AS (SELECT geo_code,
               count(DISTINCT event_id) FILTER (WHERE NOT recent) AS base_total,
               count(DISTINCT event_id) FILTER (WHERE recent) AS recent_total
        FROM p GROUP BY ALL),
cnt AS (SELECT p.geo_code, f.term,
               count(DISTINCT p.event_id) FILTER (WHERE NOT recent) AS base_searches,
               count(DISTINCT p.event_id) FILTER (WHERE recent) AS recent_searches
        FROM p JOIN f ON p.query = f.query GROUP BY ALL),
grid AS (SELECT r.geo_code, r.geo_name, t.term FROM regions r, (SELECT DISTINCT term FROM f) t
         WHERE r.level = 'region' AND r.country_code = 'XA'),
j AS (SELECT g.geo_code, g.geo_name, g.term,
             coalesce(c.base_searches, 0) AS base_searches,
             coalesce(c.recent_searches, 0) AS recent_searches,
             CASE WHEN t.base_total > 0 THEN coalesce(c.base_searches, 0)::DOUBLE / t.base_total ELSE 0.0 END AS base_share,
             CASE WHEN t.recent_total > 0 THEN coalesce(c.recent_searches, 0)::DOUBLE / t.recent_total ELSE 0.0 END
               AS recent_share
      FROM grid g LEFT JOIN cnt c USING (geo_code, term) LEFT JOIN tot t USING (geo_code))
SELECT *, recent_share - base_share AS change FROM j
"""

SESSION_FUNNEL_TO_TERM = f"""
WITH first AS (
  SELECT event_id, arg_min(struct_pack(s := session_id, t := event_ts, q := query_text), received_ts) AS d
  FROM search_log GROUP BY 1),
o AS (SELECT event_id, d.s AS session_id, d.t AS event_ts, {_norm('d.q')} AS query FROM first),
tr AS ({TRACKED_TEXTS}),
m AS (SELECT o.*, tr.term IS NOT NULL AS tracked FROM o LEFT JOIN tr ON o.query = tr.term),
w AS (SELECT *,
             lag(query) OVER (PARTITION BY session_id ORDER BY event_ts, event_id) AS prev_query,
             lag(tracked) OVER (PARTITION BY session_id ORDER BY event_ts, event_id) AS prev_tracked
      FROM m),
f AS ({FEATURED}),
led AS (SELECT f.term, w.session_id, w.prev_query AS lead FROM w JOIN f ON w.query = f.query
        WHERE NOT w.prev_tracked AND w.prev_query IS NOT NULL AND w.prev_query <> ''),
c AS (SELECT term, lead AS query, count(DISTINCT session_id) AS sessions FROM led GROUP BY ALL),
r AS (SELECT term, count(DISTINCT session_id) AS reached FROM led GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY term ORDER BY sessions DESC, query) AS rank FROM c)
SELECT k.term, r.reached, CAST(k.rank AS INTEGER) AS rank, k.query, k.sessions
FROM k JOIN r USING (term) WHERE k.rank <= 10
"""


# The ten term columns as a DuckDB list, in history-table order.
COLS_LIST = "[" + ", ".join(f"'{c}'" for c in COLS) + "]"

TERM_INTEREST_CORRELATION = f"""
WITH d AS ({_featured_daily(PERIOD_START, PERIOD_END_NEXT)}),
o AS (SELECT unnest({COLS_LIST}) AS col, generate_subscripts({COLS_LIST}, 1) AS pos),
p AS (SELECT a.term AS term_a, b.term AS term_b, a.score::DOUBLE AS x, b.score::DOUBLE AS y
      FROM d a JOIN d b ON a.date = b.date
      JOIN o oa ON oa.col = a.col JOIN o ob ON ob.col = b.col
      WHERE oa.pos < ob.pos),
s AS (SELECT term_a, term_b, count(*) AS days, corr(x, y) AS r, stddev_pop(x) AS sx, stddev_pop(y) AS sy
      FROM p GROUP BY ALL)
SELECT term_a, term_b, days, CASE WHEN sx > 0 AND sy > 0 THEN r END AS correlation FROM s
"""

TERM_WEEKDAY_PROFILE = f"""
WITH s AS ({_counted()}),
f AS ({FEATURED}),
tot AS (SELECT date, count(DISTINCT event_id) AS total FROM s GROUP BY date),
cnt AS (SELECT s.date, f.term, count(DISTINCT s.event_id) AS searches
        FROM s JOIN f ON s.query = f.query GROUP BY ALL),
grid AS (SELECT d.date, f.term FROM ({_days(PERIOD_START, PERIOD_END_NEXT)}) d, (SELECT DISTINCT term FROM f) f),
w AS (SELECT g.term, isodow(g.date) AS weekday, coalesce(c.searches, 0) AS searches,
             CASE WHEN t.total > 0 THEN coalesce(c.searches, 0)::DOUBLE / t.total ELSE 0.0 END AS share
      FROM grid g LEFT JOIN cnt c USING (date, term) LEFT JOIN tot t USING (date)),
o AS (SELECT term, avg(share) AS overall FROM w GROUP BY term),
b AS (SELECT term, weekday, count(*) AS days, sum(searches) AS searches, avg(share) AS mean_share
      FROM w GROUP BY ALL)
SELECT b.term, CAST(b.weekday AS INTEGER) AS weekday,
       ['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'][b.weekday] AS day_name,
       b.days, b.searches, b.mean_share,
       CASE WHEN o.overall > 0 THEN b.mean_share / o.overall * 100.0 END AS index
FROM b JOIN o USING (term)
"""

DAILY_HISTORY_GAPS = f"""
WITH h AS (SELECT * FROM daily_history WHERE date IS NOT NULL),
per AS (SELECT date, count(*) AS rows,
               sum({" + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in COLS)}) AS null_scores
        FROM h GROUP BY date),
cal AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM h),
j AS (SELECT c.date, coalesce(p.rows, 0) AS rows, coalesce(p.null_scores, 0) AS null_scores
      FROM cal c LEFT JOIN per p USING (date))
SELECT * FROM j WHERE rows = 0 OR null_scores > 0
"""


LATE_ARRIVAL_SCORE_DRIFT = f"""
WITH e AS (
  SELECT event_id, {_day('event_ts')} AS date, {_norm('query_text')} AS query, received_ts
  FROM search_log
  WHERE country = 'XA' AND category = 396
    AND timezone('UTC', event_ts) >= TIMESTAMP '2024-02-01'
    AND timezone('UTC', event_ts) < TIMESTAMP '{PERIOD_END_NEXT}'),
f AS ({FEATURED}),
s AS (SELECT event_id, date, {_day('min(received_ts)')} AS recv_day FROM e GROUP BY ALL),
m AS (SELECT DISTINCT e.event_id, e.date, f.term FROM e JOIN f ON e.query = f.query),
runs AS (SELECT CAST(d AS DATE) AS as_of FROM range(DATE '{PERIOD_START}', DATE '{PERIOD_END_NEXT}', INTERVAL 1 DAY) t(d)),
w AS (SELECT as_of, CAST(unnest(generate_series(as_of - INTERVAL 1 MONTH, as_of, INTERVAL 1 DAY)) AS DATE) AS date
      FROM runs),
tot AS (SELECT w.as_of, w.date, count(*) FILTER (WHERE s.recv_day <= w.as_of) AS t_run, count(*) AS t_final
        FROM w JOIN s USING (date) GROUP BY ALL),
cnt AS (SELECT w.as_of, w.date, m.term,
               count(*) FILTER (WHERE s.recv_day <= w.as_of) AS c_run, count(*) AS c_final
        FROM w JOIN s USING (date) JOIN m USING (event_id, date) GROUP BY ALL),
j AS (SELECT c.as_of, c.date, c.term,
             CASE WHEN t.t_run > 0 THEN c.c_run::DOUBLE / t.t_run ELSE 0.0 END AS s_run,
             CASE WHEN t.t_final > 0 THEN c.c_final::DOUBLE / t.t_final ELSE 0.0 END AS s_final
      FROM cnt c JOIN tot t USING (as_of, date)),
pk AS (SELECT *, max(s_run) OVER (PARTITION BY as_of, term) AS p_run,
                 max(s_final) OVER (PARTITION BY as_of, term) AS p_final
       FROM j),
sc AS (SELECT as_of, date, term, {_score('s_run', 'p_run')} AS score_at_run,
              {_score('s_final', 'p_final')} AS score_final
       FROM pk)
SELECT * FROM sc WHERE score_at_run <> score_final
"""


# Default runs: the latest pair whose landed dates overlap, ordered by the
# later run's date and id, then the earlier run's; else the two latest runs.
HISTORY_CHANGE_BETWEEN_RUNS = """
WITH d AS (SELECT DISTINCT run_id, run_date, term, date, score FROM daily_responses),
runs AS (SELECT run_id, run_date, min(date) AS lo, max(date) AS hi FROM d GROUP BY ALL),
pairs AS (SELECT a.run_id AS old_run, b.run_id AS new_run, b.run_date AS bd, a.run_date AS ad
          FROM runs a JOIN runs b
            ON (b.run_date > a.run_date OR (b.run_date = a.run_date AND b.run_id > a.run_id))
           AND a.hi >= b.lo AND b.hi >= a.lo),
latest AS (SELECT run_id, row_number() OVER (ORDER BY run_date DESC, run_id DESC) AS k FROM runs),
pick AS (
  SELECT * FROM (SELECT old_run, new_run FROM pairs ORDER BY bd DESC, new_run DESC, ad DESC, old_run DESC LIMIT 1)
  UNION ALL
  SELECT (SELECT run_id FROM latest WHERE k = 2), (SELECT run_id FROM latest WHERE k = 1)
  WHERE NOT EXISTS (SELECT 1 FROM pairs)),
o AS (SELECT DISTINCT term, date, score AS old_score FROM d WHERE run_id = (SELECT old_run FROM pick)),
n AS (SELECT DISTINCT term, date, score AS new_score FROM d WHERE run_id = (SELECT new_run FROM pick))
SELECT term, date, old_score, new_score, old_score IS DISTINCT FROM new_score AS changed
FROM o JOIN n USING (term, date)
"""


TRACKING_COVERAGE = f"""
WITH first AS (
  SELECT event_id, arg_min(struct_pack(t := event_ts, q := query_text), received_ts) AS d
  FROM search_log GROUP BY 1),
s AS (SELECT {_norm('d.q')} AS query, {_day('d.t')} AS date FROM first WHERE d.q IS NOT NULL),
t AS (SELECT term_id, term, added_on, retired_on, {_norm('term')} AS query FROM tracked_terms),
j AS (SELECT t.*, s.date FROM t LEFT JOIN s USING (query))
SELECT term_id, term, added_on, retired_on,
       count(date) FILTER (WHERE date >= added_on AND (retired_on IS NULL OR date <= retired_on)) AS searches_tracked,
       count(date) FILTER (WHERE date < added_on) AS searches_before,
       count(date) FILTER (WHERE retired_on IS NOT NULL AND date > retired_on) AS searches_after,
       min(date) AS first_search, max(date) AS last_search
FROM j GROUP BY ALL
"""


TERM_REGION_CONCENTRATION = f"""
WITH s AS ({_counted(extra="AND region_code IS NOT NULL")}),
f AS ({FEATURED}),
c AS (SELECT f.term, s.region_code AS geo_code, count(DISTINCT s.event_id) AS searches
      FROM s JOIN f ON s.query = f.query GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY term ORDER BY searches DESC, geo_code) AS r FROM c),
a AS (SELECT term, count(*) AS regions, sum(searches) AS total,
             sum(searches::DOUBLE * searches) AS squares FROM c GROUP BY term)
SELECT t.term, coalesce(a.regions, 0) AS regions, coalesce(a.total, 0) AS searches,
       k.geo_code AS top_region,
       CASE WHEN a.total > 0 THEN k.searches::DOUBLE / a.total END AS top_share,
       CASE WHEN a.total > 0 THEN a.squares / (a.total::DOUBLE * a.total) END AS hhi
FROM (SELECT DISTINCT term FROM f) t LEFT JOIN a USING (term) LEFT JOIN k ON k.term = t.term AND k.r = 1
"""


REGION_INTEREST_SPIKES = f"""
WITH d AS ({INTEREST_BY_REGION_DAILY}),
b AS (
  SELECT date, geo_code, term, searches,
         avg(searches::DOUBLE) OVER w AS baseline_mean,
         stddev_pop(searches::DOUBLE) OVER w AS baseline_sd
  FROM d
  WINDOW w AS (PARTITION BY term, geo_code ORDER BY date
               RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT date, geo_code, term, searches, baseline_mean, baseline_sd FROM b
WHERE date >= DATE '{PERIOD_START}' + INTERVAL 28 DAY AND searches >= 5
  AND searches > baseline_mean + 3 * baseline_sd
"""


REFERENCE_SQL = {
    "daily_search_counts": DAILY_SEARCH_COUNTS,
    "interest_over_time": INTEREST_OVER_TIME,
    "interest_over_time_weekly": INTEREST_OVER_TIME_WEEKLY,
    "interest_over_time_hourly": INTEREST_OVER_TIME_HOURLY,
    "interest_over_time_local_day": INTEREST_OVER_TIME_LOCAL_DAY,
    "comparable_interest_over_time": COMPARABLE_INTEREST_OVER_TIME,
    "moving_average_interest": MOVING_AVERAGE_INTEREST,
    "interest_spikes": INTEREST_SPIKES,
    "interest_by_region": INTEREST_BY_REGION,
    "top_regions_per_term": TOP_REGIONS_PER_TERM,
    "top_terms_per_region": TOP_TERMS_PER_REGION,
    "interest_by_region_daily": INTEREST_BY_REGION_DAILY,
    "monthly_interest_by_region": MONTHLY_INTEREST_BY_REGION,
    "rising_terms": RISING_TERMS,
    "term_share_of_search": TERM_SHARE_OF_SEARCH,
    "distinct_sessions_per_term_day": DISTINCT_SESSIONS_PER_TERM_DAY,
    "dedupe_search_log": DEDUPE_SEARCH_LOG,
    "late_events_by_day": LATE_EVENTS_BY_DAY,
    "term_match_counts": TERM_MATCH_COUNTS,
    "untracked_query_discovery": UNTRACKED_QUERY_DISCOVERY,
    "region_hierarchy_rollup": REGION_HIERARCHY_ROLLUP,
    "related_queries": RELATED_QUERIES,
    "term_pairs_in_sessions": TERM_PAIRS_IN_SESSIONS,
    "history_duplicate_keys": HISTORY_DUPLICATE_KEYS,
    "geo_code_conflicts": GEO_CODE_CONFLICTS,
    "score_revisions": SCORE_REVISIONS,
    "responses_without_peak": RESPONSES_WITHOUT_PEAK,
    "missing_responses": MISSING_RESPONSES,
    "term_daily_latest": TERM_DAILY_LATEST,
    "region_term_latest": REGION_TERM_LATEST,
    "scan_term_responses": SCAN_TERM_RESPONSES,
    "response_window_check": RESPONSE_WINDOW_CHECK,
    "quarantine_bad_responses": QUARANTINE_BAD_RESPONSES,
    "daily_history_long": DAILY_HISTORY_LONG,
    "region_history_long": REGION_HISTORY_LONG,
    "compare_group_series": COMPARE_GROUP_SERIES,
    "clustered_history_write": CLUSTERED_HISTORY_WRITE,
    "daily_backfill_from_responses": DAILY_BACKFILL_FROM_RESPONSES,
    "daily_history_as_of": DAILY_HISTORY_AS_OF,
    "region_backfill_from_responses": REGION_BACKFILL_FROM_RESPONSES,
    "region_history_by_year": REGION_HISTORY_BY_YEAR,
    "daily_interest_job": DAILY_INTEREST_JOB,
    "csv_handoff_daily": CSV_HANDOFF_DAILY,
    "csv_handoff_region": CSV_HANDOFF_REGION,
    "region_interest_job": REGION_INTEREST_JOB,
    "term_interest_by_device": TERM_INTEREST_BY_DEVICE,
    "region_share_change": REGION_SHARE_CHANGE,
    "session_funnel_to_term": SESSION_FUNNEL_TO_TERM,
    "term_interest_correlation": TERM_INTEREST_CORRELATION,
    "term_weekday_profile": TERM_WEEKDAY_PROFILE,
    "daily_history_gaps": DAILY_HISTORY_GAPS,
    "late_arrival_score_drift": LATE_ARRIVAL_SCORE_DRIFT,
    "history_change_between_runs": HISTORY_CHANGE_BETWEEN_RUNS,
    "tracking_coverage": TRACKING_COVERAGE,
    "term_region_concentration": TERM_REGION_CONCENTRATION,
    "region_interest_spikes": REGION_INTEREST_SPIKES,
}
