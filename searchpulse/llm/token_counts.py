"""Token counts of texts under a byte-level BPE vocabulary.

A text is split into pieces (contractions, words, numbers, other signs, white
space) and each piece into bytes. The merges that the vocabulary allows are
then made in rank order, using a heap of adjacent pairs and a linked list of
symbols. Each merge removes one symbol, so a piece has as many tokens as bytes
less merges, and no token ids are needed.
"""

from __future__ import annotations

import json
import os
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchpulse.llm.texts import documents, map_texts

#: The split pattern of byte-level BPE vocabularies: contractions, then words, numbers and signs with the space before them, then white space.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?=\p{White_Space}|\Z)|\p{White_Space}+"

Pair = tuple[bytes, bytes]


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in such a vocabulary file: printable
    Latin-1 characters stand for themselves, the other bytes take the
    characters from 256 on, in order."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_merges(path: str) -> tuple[dict[Pair, int], list[str]]:
    """Merge ranks by pair of symbols, and the special strings that are one token each."""
    with open(path, encoding="utf-8") as f:
        vocabulary = json.load(f)
    letters = byte_letters()
    symbol = lambda s: bytes(letters[c] for c in s)
    pairs = (m.split(" ") if isinstance(m, str) else m for m in vocabulary["model"]["merges"])
    return {(symbol(a), symbol(b)): i for i, (a, b) in enumerate(pairs)}, [t["content"] for t in vocabulary["added_tokens"]]


def merged_length(piece: bytes, ranks: dict[Pair, int]) -> int:
    """Symbols left of a piece once no adjacent pair can be merged."""
    n = len(piece)
    symbols: list[bytes | None] = [piece[i : i + 1] for i in range(n)]
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(ranks[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapify(heap)
    left = n
    while heap:
        rank, i = heappop(heap)
        j = after[i]
        if symbols[i] is None or j >= n or ranks.get((symbols[i], symbols[j])) != rank:
            continue  # one of the two has been merged since
        symbols[i], symbols[j] = symbols[i] + symbols[j], None
        left -= 1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (r := ranks.get((symbols[i], symbols[k]))) is not None:
                heappush(heap, (r, i))
        if (h := before[i]) >= 0 and (r := ranks.get((symbols[h], symbols[i]))) is not None:
            heappush(heap, (r, h))
    return left


class PieceLengths(dict):
    """Token counts of pieces seen so far; emptied when full, so memory stays
    bounded. Sent as a broadcast, one object serves all tasks of a worker process."""

    HELD, LONGEST = 800_000, 40

    def __init__(self, ranks: dict[Pair, int]):
        self.ranks = ranks

    def __missing__(self, piece: str) -> int:
        n = merged_length(piece.encode(), self.ranks)
        if len(piece) <= self.LONGEST:
            if len(self) >= self.HELD:
                self.clear()
            self[piece] = n
        return n


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than
    ``limit`` tokens) of every whole text.

    ``tokenizer`` is a byte-level BPE file in JSON form, read once where this is
    called. A special string inside a text counts as one token. A NULL or empty
    text has 0 bytes and 0 tokens; repeated rows are counted each.
    """
    ranks, special = read_merges(tokenizer)
    shared = docs.sparkSession.sparkContext.broadcast(PieceLengths(ranks))

    def start():
        lengths = shared.value
        pieces = regex.compile(PIECES)
        special_strings = regex.compile("|".join(regex.escape(s) for s in sorted(special, key=len, reverse=True)) or r"(?!)")

        def tokens(text: str) -> int:
            parts = special_strings.split(text)
            return len(parts) - 1 + sum(sum(map(lengths.__getitem__, (m[0] for m in pieces.finditer(p)) if len(p) > 1 << 22 else pieces.findall(p))) for p in parts)

        def each(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
            found = [(len(t.encode()), tokens(t)) for t in (x.as_py() for x in texts)]
            return pa.RecordBatch.from_arrays([ids, pa.array([n for n, _ in found], pa.int64()), pa.array([n for _, n in found], pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

        return each

    return map_texts(docs, "n_bytes long, n_tokens long", start).withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the 50k byte-level vocabulary in ``TOKENIZER_DIR``."""
    return count_tokens(documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
