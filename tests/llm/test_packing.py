"""Packing documents into training sequences."""

import os
import random
from array import array

import pytest
import tokenizers
from pyspark.sql import functions as F

from searchpulse.llm.packing import best_fit, pack, packed_sequences, token_pieces

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [
    None, "", " ", "word", " lead", "trail ", "two  spaces", "a \n b\t c", "tab\there", "no break   and wide 　x", "it's 12 o'clock, isn't it?",
    "<|endoftext|> inside <|endoftext|>text", "Ünïcode 😀😀 ñandú", "word", "x" * 5000, "long text " * 900, "\r\n\x1c \x1f",
]


def test_pieces_are_the_ids_of_the_whole_text_and_an_end_mark(spark):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, length int")
    encoder = tokenizers.Tokenizer.from_file(TOKENIZER)
    got = {}
    for r in token_pieces(docs, TOKENIZER, 100).orderBy("doc_id", "piece").collect():
        ids = got.setdefault(r["doc_id"], [])
        assert r["start"] == len(ids) and 4 * r["length"] == len(r["ids"])
        assert r["length"] == 100 or r["piece"] == 0
        ids += array("I", r["ids"])
    assert got == {i: encoder.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(TEXTS)}


def test_sequences_hold_every_piece_once_without_gaps(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS * 3)], "doc_id long, text string")
    pieces = token_pieces(docs, TOKENIZER, 64)
    placed = pack(pieces, 64)
    rows = placed.orderBy("sequence_id", "offset").collect()
    assert sorted((r["doc_id"], r["piece"], bytes(r["ids"])) for r in rows) == sorted((r["doc_id"], r["piece"], bytes(r["ids"])) for r in pieces.collect())
    filled = {}
    for r in rows:
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 64 and len(filled) <= -(-sum(filled.values()) // 64) + 1
    assert {r["sequence_id"]: len(r["ids"]) // 4 for r in packed_sequences(placed).collect()} == filled
    assert sorted(rows) == sorted(pack(pieces, 64).collect())


@pytest.mark.parametrize("documents, attention", [(64, 64 * 64), (3, 64 * 64), (64, 900)])
def test_no_capacity_is_exceeded(spark, documents, attention):
    draw = random.Random(documents + attention)
    rows = [(i, 0, draw.choice([1, 1, 2, 5, 9, draw.randint(1, 30)])) for i in range(2000)]
    placed = pack(spark.createDataFrame(rows, "doc_id long, piece int, length long"), 64, documents, attention)
    held = placed.groupBy("sequence_id").agg(F.count("*").alias("n"), F.sum("length").alias("t"), F.sum(F.col("length") ** 2).alias("a"))
    top = held.agg(F.max("n"), F.max("t"), F.max("a"), F.sum("n")).first()
    assert top[0] <= documents and top[1] <= 64 and top[2] <= attention and top[3] == 2000


def test_best_fit_finds_the_fewest_sequences_where_they_are_known():
    assert best_fit({10: 3}, (10, 10, 100)).tolist() == [[10, 0, 1, 0, 0]]
    exact = best_fit({6: 50, 4: 50, 3: 100, 7: 100}, (10, 10, 100))
    assert max(r[3] + 1 for r in exact.tolist()) <= 150
    with pytest.raises(ValueError):
        best_fit({11: 1}, (10, 10, 1000))


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert pack(token_pieces(none, TOKENIZER)).collect() == []
