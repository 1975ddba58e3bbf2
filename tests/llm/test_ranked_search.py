"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from searchpulse.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def brute_ranking(docs, items, k):
    held = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    in_docs = Counter(t for _, c in held for t in c)
    ranked = []
    for item, text in set(items):
        scores = []
        for i, c in held:
            damping = 8 * (25 + (75 * c.total() * n_docs) // n_terms) if c else 1
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * in_docs[t] + 1)))
            scores.append((-sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + damping)) for t in terms(text)), i))
        ranked += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], 1)]
    return sorted(ranked)


def made_up(seed, n_docs):
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(60)] + ["É", "é", "naïve", "İ", "x_y", "a-b"]
    pick = lambda n: " ".join(words[min(int(draw.paretovariate(0.6)) - 1, len(words) - 1)] for _ in range(n))
    docs = [(i, pick(draw.choice([1, 5, 30, 200]))) for i in range(n_docs)]
    docs += [(n_docs + i, docs[0][1].upper()) for i in range(40)]  # copies: their scores tie
    docs += [(9000, None), (9001, ""), (9002, " ,.;"), (9003, pick(60_000))]
    items = [(i, pick(draw.randint(1, 40))) for i in range(25)] + [(90, None), (91, ""), (92, "nowhere"), (93, "W0 w0 W0"), (0, "w5 w6"), (93, "W0 w0 W0")]
    return docs, items


@pytest.mark.parametrize("limits", [{}, {"FIRST_STEP": 16, "WIDER": 2, "BLOCK_POSTINGS": 4}, {"SHARD_DOCUMENTS": 160, "SHARD_POSTINGS": 1500}, {"QUERY_BYTES": 900}])
def test_ranking_equals_scoring_everything(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(ranked_search, name, value)
    docs, items = made_up(5, 700)
    frame = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, n int, score int").repartition(3)
    got = ranked_search.rank_documents(frame, spark.createDataFrame(items, "item_id long, text string"), 7)
    assert sorted(map(tuple, got.collect())) == brute_ranking(docs, items, 7)


def test_blocks_out_of_reach_are_not_unpacked(monkeypatch):
    import numpy as np

    n = 60_000  # a common term in every document, a rare one in the first 20 and at the end
    rare = np.append(np.arange(20), n - 1)
    doc, term = np.concatenate([np.arange(n), rare]), np.repeat([0, 1], [n, len(rare)])
    scoring = ranked_search.Scoring(n + 10, 2 * n, np.array([n, len(rare)]))
    shard = ranked_search.Shard(scoring, np.full(n, 2), doc, term, np.ones(len(doc), np.int64))
    read = Counter()
    unpack = ranked_search.Shard.unpack
    monkeypatch.setattr(ranked_search.Shard, "unpack", lambda self, t, blocks: (read.update({t: len(blocks)}), unpack(self, t, blocks))[1])
    found, _ = shard.search({0: 1, 1: 1}, 10, np.zeros(0, np.int64))
    assert found.tolist() == list(range(10))
    assert read[0] < 0.1 * n / ranked_search.BLOCK_POSTINGS


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    docs, items = spark.createDataFrame([(1, "a b")], none.schema), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.rank_documents(none, items).collect() == []
    assert ranked_search.rank_documents(docs, items.limit(0)).collect() == []
    assert [tuple(r)[:3] for r in ranked_search.rank_documents(docs, items).collect()] == [(1, 1, 1)]
