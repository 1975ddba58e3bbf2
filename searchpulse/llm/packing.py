"""Pack documents into training sequences by vector best-fit.

Texts become token ids, and documents longer than a sequence are cut. A piece
takes up three things of a sequence: tokens, one place for a document, and
attention cost (the square of its length, as tokens attend within their piece).
Pieces go longest first, each into the sequence where the weighted norm of what
stays free is smallest, among those with room in every respect.

All three follow from a piece's length. So the packing is worked out once for
the whole corpus, on the number of pieces of each length: a table that never has
more rows than a sequence has tokens. Sequences with the same content are kept
as one entry with a count. The result says where the n-th piece of each length
goes, and Spark numbers the pieces of a length over many tasks.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from searchpulse.llm.texts import documents, map_texts
from searchpulse.llm.token_counts import byte_letters
from searchpulse.session import materialize

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
#: Importance of free tokens, free places for documents and free attention cost when a sequence is chosen.
WEIGHTS = (1.0, 0.01, 0.01)
#: The pieces of one length are numbered in at least so many groups, and in groups of about so many pieces.
GROUPS, GROUP_PIECES = 64, 1_000_000

#: How byte-level BPE splits a text before merging: contractions, words, numbers, signs, white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A space between two words. No token spans one, so texts can be cut there.
GAP = regex.compile(r"(?<=\S) (?=\S)")
#: A space beside other white space, where a plain split at spaces would be wrong.
WIDE_GAP = r" [\s\v\x1c-\x1f\x{85}\p{Z}]|[\s\v\x1c-\x1f\x{85}\p{Z}] "


class WordIds(dict):
    """Token ids (little-endian, 32 bits each) of words with a space before them.

    Words seen are kept until the table is full, then it starts anew. Sent as a
    broadcast, one object serves all tasks of a worker process.
    """

    HELD, LONGEST = 1_000_000, 40

    def __init__(self, tokenizer: str):
        with open(tokenizer, encoding="utf-8") as f:
            vocabulary = json.load(f)
        letters = byte_letters()
        special = {t["content"]: t["id"] for t in vocabulary["added_tokens"]}
        ranks = {bytes(letters[c] for c in w): i for w, i in vocabulary["model"]["vocab"].items() if w not in special}
        self.encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> bytes:
        return array("I", self.encoding.encode(text, allowed_special="all")).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(" " + word)
        if len(word) <= self.LONGEST:
            if len(self) >= self.HELD:
                self.clear()
            self[word] = ids
        return ids

    def __reduce__(self):
        return _word_ids, (self.encoding,)

    def of_text(self, text: str, wide_gaps: bool) -> bytes:
        first, *words = GAP.split(text) if wide_gaps else text.split(" ")
        return self.encode(first) + b"".join(map(self.__getitem__, words))


def _word_ids(encoding: tiktoken.Encoding) -> WordIds:
    table = WordIds.__new__(WordIds)
    table.encoding = encoding
    return table


def token_pieces(docs: DataFrame, tokenizer: str, most_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """The token ids of every whole text and an end mark, cut into pieces of ``most_tokens``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids before it), ``length``
    and ``ids`` (little-endian, 32 bits each). The first piece takes what is over.
    ``tokenizer`` is a byte-level BPE file in JSON form, read once where this is
    called. Special strings in a text become their own id. A NULL or empty text is
    one piece with the end mark alone; repeated rows give pieces each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(WordIds(tokenizer))
    end = array("I", [END_OF_DOCUMENT]).tobytes()

    def each(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        words = shared.value
        wide = pc.match_substring_regex(texts, WIDE_GAP).to_pylist()
        of, piece, start, length, held = [], [], [], [], []
        for i, text in enumerate(texts):
            tokens = words.of_text(text.as_py(), wide[i]) + end
            n = len(tokens) // 4
            cuts = [0, *range(n % most_tokens or most_tokens, n, most_tokens), n]
            for j, (a, b) in enumerate(zip(cuts, cuts[1:])):
                of.append(i), piece.append(j), start.append(a), length.append(b - a), held.append(tokens[4 * a : 4 * b])
        columns = [ids.take(pa.array(of)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(held, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    return map_texts(docs, "piece int, start long, length long, ids binary", lambda: each)


def best_fit(counts: dict[int, int], capacity: tuple[int, int, int], weights: tuple[float, float, float] = WEIGHTS) -> np.ndarray:
    """Where the pieces of each length go; ``counts`` says how many there are.

    Rows are (length, number of the first piece, pieces of this length in one
    sequence, first sequence, offset there), sorted. Sequences from the first one
    on each take that many pieces until the row's pieces are placed.
    """
    free = np.zeros((0, 3), np.int64)  # what stays free in each kind of sequence
    number: list[int] = []  # how many sequences are of that kind
    content: list[tuple] = []  # and what they hold, as (length, pieces) newest first
    scale = np.sqrt(np.array(weights)) / np.array(capacity)
    for length in sorted(counts, reverse=True):
        left, piece = counts[length], np.array([length, 1, length * length])
        if (piece > capacity).any():
            raise ValueError(f"a piece of {length} tokens fits no sequence")
        while left:
            fits = np.flatnonzero((free >= piece).all(axis=1) & (np.array(number, np.int64) > 0))
            if len(fits):
                kind = int(fits[np.argmin((((free[fits] - piece) * scale) ** 2).sum(axis=1))])
                room, there, held = free[kind], number[kind], content[kind]
            else:
                kind, room, there, held = None, np.array(capacity), left, ()
            each = min(int((room // piece).min()), left)
            take = min(there, left // each)
            left -= take * each
            if kind is not None:
                number[kind] -= take
            free = np.vstack([free, room - each * piece])
            number.append(take)
            content.append(((length, each), held))
        used = np.array(number) > 0
        free, number, content = free[used], [n for n in number if n], [c for c, u in zip(content, used) if u]
    rows, placed, sequence = [], dict.fromkeys(counts, 0), 0
    for there, held in zip(number, content):
        offset = 0
        while held:
            (length, each), held = held
            rows.append((length, placed[length], each, sequence, offset))
            placed[length] += there * each
            offset += each * length
        sequence += there
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, tokens: int = SEQUENCE_TOKENS, most_documents: int | None = None, most_attention: int | None = None) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in the packed sequences.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``tokens``); other
    columns pass through. No sequence exceeds ``tokens``, ``most_documents`` or
    ``most_attention`` (by default the most that a full sequence can have).
    Sequences fill from offset 0 without gaps. Reruns agree. Give it pieces that
    are written somewhere, as they are read twice.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `tokens` rows
    plan = best_fit(counts, (tokens, most_documents or tokens, most_attention or tokens * tokens))
    groups = max(GROUPS, sum(counts.values()) // GROUP_PIECES)
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).alias("_group")
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = pieces.groupBy("length", group).count().select("length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    order = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    numbered = pieces.select("*", group).withColumn("_number", F.row_number().over(order)).join(sizes, ["length", "_group"])
    numbered = numbered.select(*pieces.columns, (F.col("_number") + F.col("_before") - 1).alias("_number"))
    shared = pieces.sparkSession.sparkContext.broadcast(plan)
    kept = pieces.columns
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = shared.value
        keys = (rows[:, 0] << 48) + rows[:, 1]
        for batch in batches:
            length, number = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("length", "_number"))
            row = rows[np.searchsorted(keys, (length << 48) + number, "right") - 1]
            sequence, nth = np.divmod(number - row[:, 1], row[:, 2])
            columns = [batch.column(c) for c in kept] + [pa.array(row[:, 3] + sequence), pa.array(row[:, 4] + nth * length)]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return numbered.mapInArrow(place, schema)


def packed_sequences(placed: DataFrame) -> DataFrame:
    """The sequences themselves: ``sequence_id``, ``doc_ids`` in their order, and ``ids`` end to end."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    held = placed.groupBy("sequence_id").agg(parts.alias("parts"))
    joined = F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return held.select("sequence_id", F.col("parts.doc_id").alias("doc_ids"), joined.alias("ids"))


def packing_query(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document stands in sequences of 2048 tokens."""
    pieces = token_pieces(documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pack(materialize(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))))
