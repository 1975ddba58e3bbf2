"""Previous search within a session, and the session funnel to a term, on
small search logs made up for each test, checked against brute force."""

import datetime as dt
import random

from searchpulse.operators.sessions import previous_search, session_funnel_to_term
from searchpulse.sources.tables import SEARCH_LOG, TRACKED_TERMS

T0 = dt.datetime(2024, 6, 1, 10, 0, 0)


def test_previous_search_matches_brute_force(spark):
    # Made-up searches: a few sessions spread over minutes with empty minutes
    # between them, several searches in one minute, equal times (ordered by
    # event id), one-search sessions and one busy session.
    rng = random.Random(7)
    rows = []
    eid = 0
    for session in range(12):
        n = 1 if session % 5 == 0 else rng.randint(2, 40)
        if session == 3:
            n = 300
        for _ in range(n):
            eid += 1
            minute = rng.choice([0, 0, 1, 2, 7, 8, 30, 31, 240]) if session != 3 else rng.randint(0, 5)
            second = rng.choice([0, 0, 15, 59])
            ts = T0 + dt.timedelta(minutes=minute, seconds=second)
            rows.append((eid, session, ts, f"q{rng.randint(0, 9)}", eid % 3 == 0))
    df = spark.createDataFrame(rows, "event_id long, session_id long, event_ts timestamp, query string, target boolean")
    got = {
        r["event_id"]: (r["prev"]["query"] if r["prev"] is not None else None)
        for r in previous_search(df, ["query"], "target", []).collect()
    }
    want = {}
    by_session = {}
    for r in rows:
        by_session.setdefault(r[1], []).append(r)
    for searches in by_session.values():
        searches.sort(key=lambda r: (r[2], r[0]))
        for i, r in enumerate(searches):
            if r[4]:
                want[r[0]] = searches[i - 1][3] if i > 0 else None
    assert got == want


def test_previous_search_carries_across_empty_minutes(spark):
    rows = [
        (1, 1, T0, "a", False),
        (2, 1, T0 + dt.timedelta(minutes=1, seconds=59), "b", False),
        (3, 1, T0 + dt.timedelta(minutes=9), "c", True),
        (4, 1, T0 + dt.timedelta(minutes=9), "d", True),
        (5, 2, T0 + dt.timedelta(minutes=9), "e", True),
    ]
    df = spark.createDataFrame(rows, "event_id long, session_id long, event_ts timestamp, query string, target boolean")
    got = {r["event_id"]: r["prev"] for r in previous_search(df, ["query"], "target", []).collect()}
    assert got[3]["query"] == "b"
    assert got[4]["query"] == "c"
    assert got[5] is None


def _log(spark, rows):
    """Made-up deliveries (event_id, session, minute, text[, received minute])."""
    out = []
    for r in rows:
        eid, session, minute, text = r[:4]
        received = r[4] if len(r) > 4 else minute + 1
        ts = T0 + dt.timedelta(minutes=minute)
        out.append(
            (eid, ts, T0 + dt.timedelta(minutes=received), text, "XA", "XA-A", None, 396, session, "mobile")
        )
    return spark.createDataFrame(out, SEARCH_LOG)


def test_session_funnel_counts_sessions_once(spark):
    tracked = spark.createDataFrame(
        [
            (1, "Brisa Olmedal", 396, True, None, dt.date(2024, 1, 1), None),
            (2, "Teo Quintarra", 396, True, None, dt.date(2024, 1, 1), None),
            (3, "otro termino", 396, False, None, dt.date(2024, 1, 1), None),
        ],
        TRACKED_TERMS,
    )
    log = _log(
        spark,
        [
            # session 1: untracked -> term twice, and a re-send of the lead query
            (1, 1, 0, "clima hoy"),
            (1, 1, 0, "clima hoy", 5),
            (2, 1, 1, "brisa  olmedal"),
            (3, 1, 2, "Clima Hoy"),
            (4, 1, 3, "BRISA OLMEDAL"),
            # session 2: a tracked text before the term does not count
            (5, 2, 0, "otro termino"),
            (6, 2, 1, "brisa olmedal"),
            # session 3: blank text before the term does not count; then an
            # untracked query leads to another headline term
            (7, 3, 0, "   "),
            (8, 3, 1, "Brisa Olmedal"),
            (9, 3, 2, "partido"),
            (10, 3, 70, "teo quintarra"),
            # session 4: the term is the first search
            (11, 4, 0, "teo quintarra"),
            # session 5: NULL text before the term does not count
            (12, 5, 0, None),
            (13, 5, 1, "teo quintarra"),
        ],
    )
    got = sorted(tuple(r) for r in session_funnel_to_term(log, tracked).collect())
    assert got == [
        ("Brisa Olmedal", 1, 1, "clima hoy", 1),
        ("Teo Quintarra", 1, 1, "partido", 1),
    ]
