"""Edge cases of the building blocks, on small rows made up for each test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from searchpulse.functions.dates import local_day, month_label, months_back, timeframe_label
from searchpulse.functions.text import normalize_query, python_column_name, term_column_name
from searchpulse.operators.interest import featured_daily_interest, interest_by_region
from searchpulse.operators.rankings import term_pairs_in_sessions, top_k
from searchpulse.operators.reshape import align_terms, check_term_columns
from searchpulse.operators.responses import daily_batches, region_batches
from searchpulse.operators.upsert import backfill, upsert
from searchpulse.sources.tables import SEARCH_LOG, TRACKED_TERMS

DAY = dt.date(2024, 1, 1)


def log_rows(spark, rows):
    """Search log rows (event_id, day offset, text[, region, session, received
    offset hours]) made up for a test: country XA, category 396."""
    out = []
    for r in rows:
        eid, day, text = r[0], r[1], r[2]
        region = r[3] if len(r) > 3 else "XA-A"
        session = r[4] if len(r) > 4 else eid
        late = r[5] if len(r) > 5 else 1
        ts = dt.datetime(2024, 1, 1, 12) + dt.timedelta(days=day)
        out.append((eid, ts, ts + dt.timedelta(hours=late), text, "XA", region, None, 396, session, "mobile"))
    return spark.createDataFrame(out, SEARCH_LOG)


def tracked_rows(spark, terms, featured=True):
    rows = [(i, t, 396, featured, None, DAY, None) for i, t in enumerate(terms)]
    return spark.createDataFrame(rows, TRACKED_TERMS)


def test_normalize_and_column_names(spark):
    df = spark.createDataFrame([("  Brisa   Olmedal ",), ("NILDA FARRÚ",), ("",), (None,)], "t string")
    got = [r[0] for r in df.select(normalize_query("t")).collect()]
    assert got == ["brisa olmedal", "nilda farrú", "", None]
    cols = [r[0] for r in spark.createDataFrame([("Oriana del Vesco",), ("Fermín Tollarde",)], "t string")
            .select(term_column_name("t")).collect()]
    assert cols == ["oriana_del_vesco", "fermin_tollarde"]
    assert python_column_name("Nilda Farrú") == "nilda_farru"


def test_dates(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 31),), (dt.date(2023, 3, 31),), (dt.date(2024, 4, 30),)], "d date")
    assert [r[0] for r in df.select(months_back(F.col("d"), 1)).collect()] == [
        dt.date(2024, 2, 29), dt.date(2023, 2, 28), dt.date(2024, 3, 30)]
    row = spark.range(1).select(
        timeframe_label("2023-08-01", "2023-07-01").alias("tf"),
        month_label("2023-08-15").alias("m1"),
        month_label("2024-08-15").alias("m2"),
        local_day(F.lit(dt.datetime(2024, 1, 2, 1, 0)), 180).alias("d"),
    ).first()
    assert row.tf == "2023-07-01 2023-08-01"
    assert row.m1 == row.m2 == "Aug"
    assert row.d == dt.date(2024, 1, 1)


def test_scores_round_half_up_and_zero_fill(spark):
    # day 0: a=1, b=7; day 1: a=4; day 2: a=1, b=1, z=2 (z is not tracked)
    rows = [(1, 0, "a")] + [(10 + i, 0, "b") for i in range(7)]
    rows += [(20 + i, 1, "a") for i in range(4)]
    rows += [(30, 2, "a"), (31, 2, "b"), (32, 2, "z"), (33, 2, "z")]
    log = log_rows(spark, rows)
    out = featured_daily_interest(log, tracked_rows(spark, ["a", "b"]), "2024-01-01", "2024-01-03")
    got = {(r.date.day, r.term): r.score for r in out.collect()}
    assert got == {(1, "a"): 13, (1, "b"): 100, (2, "a"): 100, (2, "b"): 0, (3, "a"): 25, (3, "b"): 29}


def test_repeated_deliveries_count_once(spark):
    # the same search delivered three times (a copy and a late re-send)
    log = log_rows(spark, [(1, 0, "a", "XA-A", 1, 1), (1, 0, "a", "XA-A", 1, 1), (1, 0, "a", "XA-A", 1, 30), (2, 0, "b")])
    out = featured_daily_interest(log, tracked_rows(spark, ["a", "b"]), "2024-01-01", "2024-01-01")
    assert {r.term: r.searches for r in out.collect()} == {"a": 1, "b": 1}


def test_region_scores_keep_low_volume_places(spark):
    log = log_rows(spark, [(1, 0, "a", "XA-A"), (2, 0, "b", "XA-A"), (3, 0, "a", "XA-B")])
    regions = spark.createDataFrame(
        [("XA-A", "Uno", "XA", "region", "XA"), ("XA-B", "Dos", "XA", "region", "XA"),
         ("XA-C", "NA", "XA", "region", "XA")],
        "geo_code string, geo_name string, country_code string, level string, parent_code string",
    )
    out = interest_by_region(log, tracked_rows(spark, ["a", "b"]), regions, "2024-01-01", "2024-01-01")
    got = {(r.geo_code, r.term): r.score for r in out.collect()}
    assert got == {("XA-A", "a"): 50, ("XA-B", "a"): 100, ("XA-C", "a"): 0,
                   ("XA-A", "b"): 100, ("XA-B", "b"): 0, ("XA-C", "b"): 0}


def test_alignment_keeps_dates_every_term_has(spark):
    rows = [(d, "a", 1) for d in (1, 2, 3)] + [(d, "b", None if d == 3 else 2) for d in (2, 3, 4)]
    long_df = spark.createDataFrame(rows, "date int, column string, score int")
    got = sorted(tuple(r) for r in align_terms(long_df, ["date"], ["a", "b"]).collect())
    assert got == [(2, 1, 2), (3, 1, None)]


def responses(spark, rows):
    """Landed daily rows (run_id, run_date, term, date, score) made up for a test."""
    full = [(r, rd, t, "XA", 396, "2024-01-01 2024-01-31", d, s, d == rd, dt.datetime(2024, 2, 1)) for r, rd, t, d, s in rows]
    return spark.createDataFrame(
        full,
        "run_id bigint, run_date date, term string, geo string, category int, timeframe string, date date, "
        "score int, is_partial boolean, fetched_at timestamp",
    )


def test_daily_batch_alignment_and_overflow(spark):
    tracked = tracked_rows(spark, ["Term A", "Term B"])
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    rows = [(1, d2, "Term A", d1, 10), (1, d2, "Term A", d1, 10), (1, d2, "Term B", d1, None),
            (1, d2, "Term A", d2, 20), (2, d2, "Term A", d1, 40000), (2, d2, "Term B", d1, 1)]
    b = daily_batches(responses(spark, rows), tracked, ["term_a", "term_b"])
    got = sorted((r.run_id, r.date, r.term_a, r.term_b, r.problem is None) for r in b.collect())
    assert got == [(1, d1, 10, None, True), (2, d1, 40000, 1, False)]


def test_colliding_column_names_fail(spark):
    with pytest.raises(ValueError):
        check_term_columns(tracked_rows(spark, ["Term B", "term_b"]))


def test_region_batch_keeps_first_terms_code(spark):
    tracked = tracked_rows(spark, ["Term A", "Term B"])
    rows = [(1, dt.date(2024, 8, 15), t, "XA", 396, "region", "x", "Lugar", code, 5, dt.datetime(2024, 8, 16))
            for t, code in (("Term A", "XA-A"), ("Term B", "XA-Z"))]
    df = spark.createDataFrame(rows, "run_id bigint, run_date date, term string, geo string, category int, "
                               "resolution string, timeframe string, geo_name string, geo_code string, score int, "
                               "fetched_at timestamp")
    r = region_batches(df, tracked, ["term_a", "term_b"]).first()
    assert (r.geo_code, r.month_label, r.problem) == ("XA-A", "Aug", None)


HIST = "geo_code string, month_label string, v int"


def test_upsert_replaces_whole_keys_and_never_matches_null(spark):
    history = spark.createDataFrame(
        [("A", "Aug", 1), ("A", "Jul", 3), ("B", "Aug", 2), ("D", "Aug", 5), ("D", "Aug", 6), (None, "Aug", 4)], HIST)
    batch = spark.createDataFrame(
        [("A", "Aug", 10), ("C", "Aug", 11), ("C", "Aug", 12), ("D", "Aug", 14), (None, "Aug", 13)], HIST)
    got = sorted(upsert(history, batch, ["geo_code", "month_label"]).collect(), key=lambda r: (str(r[0]), r[1], r[2]))
    assert [tuple(r) for r in got] == [
        ("A", "Aug", 10), ("A", "Jul", 3), ("B", "Aug", 2), ("C", "Aug", 11), ("C", "Aug", 12),
        ("D", "Aug", 14), (None, "Aug", 4), (None, "Aug", 13)]


def test_upsert_empty_batch_and_idempotence(spark):
    history = spark.createDataFrame([("A", "Aug", 1), ("B", "Aug", 2)], HIST)
    empty = spark.createDataFrame([], HIST)
    assert sorted(upsert(history, empty, ["geo_code", "month_label"]).collect()) == sorted(history.collect())
    batch = spark.createDataFrame([("A", "Aug", 7)], HIST)
    once = upsert(history, batch, ["geo_code", "month_label"])
    twice = upsert(once, batch, ["geo_code", "month_label"])
    assert sorted(once.collect()) == sorted(twice.collect())


def test_backfill_equals_sequential_upserts(spark):
    history = spark.createDataFrame([("A", "Aug", 1), ("B", "Aug", 2), (None, "Aug", 3)], HIST)
    runs = [
        [("A", "Aug", 10), ("C", "Aug", 11)],
        [("A", "Aug", 20), (None, "Aug", 21)],
        [("C", "Aug", 30), ("C", "Aug", 31), ("B", "Jul", 32)],
    ]
    seq = history
    tagged = []
    for i, rows in enumerate(runs):
        b = spark.createDataFrame(rows, HIST)
        seq = upsert(seq, b, ["geo_code", "month_label"])
        tagged.append(b.withColumn("run", F.lit(i)))
    allb = tagged[0].unionByName(tagged[1]).unionByName(tagged[2])
    folded = backfill(history, allb, ["geo_code", "month_label"], ["run"])
    def key(r):
        return (str(r[0]), r[1], r[2])

    assert sorted(map(tuple, folded.collect()), key=key) == sorted(map(tuple, seq.collect()), key=key)


def test_top_k_matches_full_sort(spark):
    rows = [(g, f"q{i:03d}", (i * 37 + g) % 11) for g in range(3) for i in range(200)]
    df = spark.createDataFrame(rows, "g int, q string, n int")
    got = top_k(df, ["g"], [F.col("n").desc(), F.col("q").asc()], 5, salt="q", buckets=7)
    for g in range(3):
        want = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:5]
        have = sorted([r for r in got.collect() if r.g == g], key=lambda r: r["rank"])
        assert [(r.q, r.n) for r in have] == [(w[1], w[2]) for w in want]


def test_term_pairs_match_brute_force(spark):
    # sessions 1 and 2 search a and b; session 2 also c; session 3 only c
    rows = [(1, 0, "a", "XA-A", 1), (2, 0, "B ", "XA-A", 1), (3, 0, "a", "XA-A", 2), (4, 0, "b", "XA-A", 2),
            (5, 0, "c", "XA-A", 2), (6, 0, "c", "XA-A", 3), (6, 0, "c", "XA-A", 3)]
    got = {(r.term_a, r.term_b): r.sessions for r in
           term_pairs_in_sessions(log_rows(spark, rows), tracked_rows(spark, ["a", "b", "c"])).collect()}
    assert got == {("a", "b"): 2, ("a", "c"): 1, ("b", "c"): 1}


def test_broadcast_bound_counts_rows_and_bytes(spark):
    from searchpulse.operators.searches import small_enough

    # Texts count by UTF-8 length ("ñ" is 2 bytes), other values as 8 bytes.
    df = spark.createDataFrame([("abc", 1), (None, 2), ("ñ", None)], "a string, b int")
    assert small_enough(df, 3, max_bytes=29)
    assert not small_enough(df, 3, max_bytes=28)
    assert not small_enough(df, 2)
    assert small_enough(spark.createDataFrame([], "a string"), 0)
