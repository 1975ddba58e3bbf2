"""Operations over a whole corpus: duplicates, benchmark items, classifiers and mixing."""

import math
import random
import re
from collections import Counter

import pytest

import corpus_pipeline
from searchpulse.llm import decontamination, jaccard, mixing, passages, repeated_passages, toxicity
from tests.conftest import data_dir


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 7))) for _ in range(n))


def brute_groups(texts, like):
    sets = {}
    for i, t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets[i] = {tuple(w[k : k + like.words]) for k in range(max(1, len(w) - like.words + 1))} if w else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if group[b] > group[a] and sets[a] and 100 * len(sets[a] & sets[b]) >= like.percent * len(sets[a] | sets[b]):
                    group[b], changed = group[a], True
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("like", [jaccard.Similarity(3, 90), jaccard.Similarity(5, 80)])
def test_groups_equal_a_comparison_of_all_pairs(spark, like):
    draw, rows = random.Random(4), [(900, None), (901, ""), (902, "one two"), (903, "ONE  two"), (904, "one"), (905, " \n")]
    for i in range(140):
        words = prose(i % 9, 20 + 13 * (i % 9)).split()
        for _ in range(draw.randint(0, 5)):
            words[draw.randrange(len(words))] = draw.choice(["the", "of", prose(i, 1)])
        rows.append((i, " ".join(words)))
    got = jaccard.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), like).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == brute_groups(rows, like)


def test_a_shared_passage_is_found_wherever_it_stands(spark):
    shared = prose("shared", 80)
    rows = [(1, f"{prose(1, 90)} {shared} {prose(2, 30)}"), (2, f"{prose(3, 7)} {shared}"), (3, prose(4, 200)), (4, None), (5, ""), (6, "of the " * 300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeated_passages.repeated_passages(docs)
    (r,) = found.collect()
    assert (r["doc_id"], r["first_doc_id"]) == (2, 1) and r["words"] >= 50
    assert rows[1][1][r["start"] : r["end"]].strip() in rows[0][1]
    clean = {x["doc_id"]: x["text"] for x in repeated_passages.without_passages(docs, found).collect()}
    assert len(clean[2]) == len(rows[1][1]) - r["end"] + r["start"] and clean[3] == rows[2][1] and clean[4] is None


def brute_passages(texts, least):
    first, found = {}, set()
    for i, t in sorted(texts):
        words = list(re.finditer(r"[^\x20\x09-\x0D]+", t or ""))
        own = [tuple(w[0] for w in words[k : k + least]) for k in range(len(words) - least + 1)]
        spans = []
        for k, stretch in enumerate(own):
            if stretch in first and spans and k < spans[-1][1]:
                spans[-1] = (spans[-1][0], k + least, min(spans[-1][2], first[stretch]))
            elif stretch in first:
                spans.append((k, k + least, first[stretch]))
        found |= {(i, f, words[a].start(), words[b - 1].end(), b - a) for a, b, f in spans}
        for stretch in own:
            first.setdefault(stretch, i)
    return found


def test_repeated_passages_equal_a_comparison_of_all_stretches(spark):
    draw, rows = random.Random(8), [(900, None), (901, ""), (902, "é " * 40), (903, "é\n" * 30)]
    pool = [prose(f"pool{i}", 60).split() for i in range(12)]
    for i in range(250):
        words = []
        for _ in range(draw.randint(1, 6)):
            if draw.random() < 0.5:
                words += prose(draw.random(), draw.randint(0, 20)).split() + ["é😀"]
            else:
                a = draw.randint(0, 40)
                words += draw.choice(pool)[a : a + draw.randint(3, 51)]
        rows.append((i, draw.choice([" ", "  "]).join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for least in (16, 5):
        got = repeated_passages.repeated_passages(docs, least).select("doc_id", "first_doc_id", "start", "end", "words").collect()
        assert len(got) == len(set(got)) and set(map(tuple, got)) == brute_passages(rows, least)


def test_short_repeats_from_unrelated_texts_make_no_passage(spark):
    words = prose("whole", 300).split()
    rows = [(i, f"{prose(i, 20)} {' '.join(words[i : i + 15])} {prose(i + 500, 20)}") for i in range(0, 286, 2)] + [(999, " ".join(words))]
    assert repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).count() == 0


def test_benchmark_items_are_found_and_others_left(spark):
    items = [(i, prose(f"item{i}", 15 + i)) for i in range(30)] + [(98, None), (99, "")]
    rows = [(i, f"{prose(i, 150)} {items[i][1].upper() if i < 10 else prose(i + 500, 40)} {prose(i + 1000, 300)}") for i in range(20)] + [(50, None), (51, "")]
    found = decontamination.find_test_items(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(i, i) for i in range(10)}


def brute_items(texts, items, rule):
    """Score every item against every passage by BM25, without an index."""
    split = lambda t: re.findall("[a-z0-9]+", (t or "").lower())
    items = [(i, split(t)) for i, t in items if split(t)]
    mean, longest = sum(len(w) for _, w in items) / len(items), max(len(w) for _, w in items)
    held = Counter(w for _, words in items for w in set(words))
    triples = lambda w: set(zip(w, w[1:], w[2:]))
    found = {}
    for d, t in texts:
        words = split(t)
        for at in range(0, len(words), longest):
            passage = words[at : at + 2 * longest]
            for i, own in items:
                k = {w: math.log1p((len(items) - held[w] + 0.5) / (held[w] + 0.5)) * c * 2.2 / (c + 1.2 * (0.25 + 0.75 * len(own) / mean)) for w, c in Counter(own).items()}
                score = sum(k[w] for w in k if w in set(passage)) / sum(k.values())
                cut = len(own) - len(own) // 4
                question = len(triples(own[:cut]) & triples(passage)) / len(triples(own[:cut]))
                answer = sum(w in passage for w in own[cut:]) / len(own[cut:])
                if score >= rule.score and question >= rule.question and answer >= rule.answer:
                    found[d, i] = max(found.get((d, i), (0,)), (score, question, answer))
    return found


def test_partly_copied_items_equal_a_search_without_an_index_in_parts_of_any_size(spark):
    draw = random.Random(3)
    common = prose("common", 25).split()
    items = [(i, " ".join(draw.choice(common) if draw.random() < 0.5 else prose(draw.random(), 1) for _ in range(draw.randint(8, 40)))) for i in range(60)]
    items += [(60, items[0][1]), (61, None), (62, "?!")]
    rows = []
    for d in range(80):
        words = items[d % 60][1].split()
        for _ in range(draw.randint(0, len(words) // 3)):
            words[draw.randrange(len(words))] = draw.choice(common)
        rows.append((d, f"{prose(d, draw.randint(0, 90))} {' '.join(words)}, {' '.join(draw.choices(common, k=50))}"))
    rows += [(90, None), (91, ""), (92, "long " * 50_000 + items[5][1])]
    docs, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    want = brute_items(rows, items, decontamination.Rule())
    assert 40 < len(want) < 90 and (92, 5) in want
    for part_items in (1000, 25):
        got = decontamination.find_test_items(docs, benchmark, part_items=part_items).collect()
        assert {(r["doc_id"], r["item_id"]): pytest.approx(tuple(r)[2:]) for r in got} == want and len(got) == len(want)
    assert decontamination.find_test_items(docs, benchmark.where("false")).count() == decontamination.find_test_items(docs.where("false"), benchmark).count() == 0


@pytest.mark.parametrize("query, label, least", [(toxicity.toxicity_query, "toxic", 0.85), (passages.quality_query, "quality", 0.95)])
def test_classifiers_on_held_out_labels(spark, query, label, least):
    folder = data_dir("sf0.01")
    scores = query(spark, folder).where("held_out")
    rows = scores.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where(f"{label} is not null").collect()
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert sum(r["predicted"] == r[label] for r in rows) / len(rows) >= least


def test_mix_meets_its_targets(spark):
    draw = random.Random(2)
    rows = [(i, "w " * draw.randint(0, 60), draw.choice(["a", "a", "a", "b", "c", None])) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(docs, shards=5).collect()
    assert sorted((r["doc_id"], r["size"]) for r in got) == sorted((i, t.count("w")) for i, t, _ in rows)
    source = {i: s for i, _, s in rows}
    for s in ("a", "b", "c", None):
        own = [r for r in got if source[r["doc_id"]] == s]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 60
        assert all(r["taken"] == r["size"] * len(r["shards"]) and len(r["shards"]) <= 3 for r in own)
    assert abs(sum({source[r["doc_id"]]: r["target"] for r in got}.values()) - sum(r["size"] for r in got)) < 1e-6
    assert sorted(map(tuple, mixing.mix_sources(docs, shards=5).drop("shards").collect())) == sorted(tuple(r)[:5] for r in got)


def test_pipeline_stages_on_odd_and_empty_tables(spark):
    folder = data_dir("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        assert stage(spark, docs.where("false"), folder).count() == 0
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] == sizes[4] > 0.7 * sizes[0]
    assert corpus_pipeline.mix(spark, docs, folder).where("shard is null").count() == 0
