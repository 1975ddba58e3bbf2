"""Texts with very many matches, and sources with a few very long texts."""

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from searchpulse.llm import mixing, secrets
from searchpulse.llm.personal_data import find_personal_data, masked


def test_every_match_of_a_long_text_is_found_and_masked(spark):
    # Made-up addresses.
    text = "".join(f"ñ😀 write to user{i}@example.com or +49 30 {1000000 + i};\n" for i in range(700))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = find_personal_data(docs).select("personal_data", masked(F.col("text"), F.col("personal_data")).alias("masked")).first()
    assert [(s["start"], s["end"]) for s in row["personal_data"]] == [m.span() for m in re.finditer(r"user[0-9]+@example\.com|\+49 30 [0-9]+", text)]
    assert all(text[s["start"] : s["end"]] == s["value"] and s["score"] > 0.7 for s in row["personal_data"] if s["kind"] == "email")
    assert row["masked"] == re.sub(r"\+49 30 [0-9]+", "[PHONE]", re.sub(r"user[0-9]+@example\.com", "[EMAIL]", text))


@pytest.mark.parametrize("kind, text", [("url_login", "a" * 400_000 + " ://"), ("web_token", "eyJ" * 130_000)])
def test_runs_without_a_secret_are_read_once(kind, text):
    spans = secrets.rule_spans(next(r for r in secrets.RULES if r.kind == kind))
    began = time.process_time()
    assert spans(text) == []
    assert time.process_time() - began < 2


def test_tokens_are_found_inside_runs():
    # Made-up tokens.
    token = "eyJ" + "a" * 20 + ".eyJ" + "b" * 20 + ".c-_"
    spans = secrets.rule_spans(next(r for r in secrets.RULES if r.kind == "web_token"))
    text = f"x{token} eyJa.eyJb.c eyJonly {token}"
    assert [text[a:b] for a, b in spans(text)] == [token, token]


def test_long_texts_do_not_keep_a_source_from_its_target(spark):
    draw = random.Random(3)
    sizes = [(i, "a", draw.randint(10, 20)) for i in range(400)] + [(i, "a", 3000) for i in (500, 501, 502)] + [(600 + i, "b", 15) for i in range(2000)]
    docs = spark.createDataFrame([(i, "w " * n, s) for i, s, n in sizes], "doc_id long, text string, source string")
    source = {i: s for i, s, _ in sizes}
    for seed in range(1, 5):
        taken, target = {"a": 0, "b": 0}, {}
        for r in mixing.mix_sources(docs, weights=(1, 2), seed=seed).collect():
            taken[source[r["doc_id"]]] += r["taken"]
            target[source[r["doc_id"]]] = r["target"]
        assert all(abs(taken[s] - target[s]) <= 20 for s in target)


def test_mixing_an_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b c", "x", 5), (1, "a b c", "x", 5), (2, None, None, 5), (3, "d " * 9, "y", 5)], "doc_id long, text string, source string, size long")
    assert mixing.mix_sources(docs.where("false")).collect() == []
    assert len(mixing.mix_sources(docs).collect()) == 4
