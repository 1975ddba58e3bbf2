"""Shared helpers: running a function over texts, and hashing their words.

Texts reach Python as Arrow batches of bounded size. Word hashing works on the
UTF-8 buffer of a batch as a whole, so its cost per byte is a few array
operations and no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_BYTES = 8 << 20
PIECE_BYTES = 1 << 20

Batch = Callable[[pa.Array, pa.Array], pa.RecordBatch]


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def arrow_schema(fields: str, id_type: T.DataType) -> T.StructType:
    """``doc_id`` in the type of the input, then the fields of a DDL string."""
    return T.StructType([T.StructField("doc_id", id_type), *T.StructType.fromDDL(fields)])


def map_texts(docs: DataFrame, fields: str, start: Callable[[], Batch]) -> DataFrame:
    """Apply a function to every text, a bounded Arrow batch at a time.

    ``start`` runs once per task and returns the function, which gets the ids
    and the texts of a batch and returns the columns of ``fields`` (a DDL
    string) after ``doc_id``. A NULL text arrives as an empty one. Only
    ``doc_id`` and ``text`` leave the JVM, so other columns can't clash.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = start()
        for batch in batches:
            if batch.num_rows:
                yield each(batch.column(0), batch.column(1))

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        run, arrow_schema(fields, docs.schema["doc_id"].dataType)
    )


def bytes_and_bounds(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the n + 1 bounds between them."""
    wide = pa.types.is_large_string(texts.type)
    _, bounds, data = texts.buffers()
    at = np.frombuffer(bounds, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    held = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return held[at[0] : at[-1]], at - at[0]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHasher:
    """Hash the words of texts: runs of bytes that are not separators.

    A-Z count as a-z unless ``fold`` is off. A word's hash is a polynomial in its bytes modulo 2**64,
    read off running sums over the buffer, then mixed. With ``heads``, the first
    so many bytes of longer words are hashed too, in further rows of the hashes.
    """

    BASE = 0x9E3779B97F4A7C15 | 3

    def __init__(self, separators: bytes, heads: tuple[int, ...] = (), fold: bool = True):
        codes = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(self.BASE)) | np.uint64(1)
        if fold:
            codes[65:91] = codes[97:123]
        self.word = np.ones(256, bool)
        self.word[list(separators)] = False
        codes[~self.word] = 0
        self.codes, self.heads = codes, heads
        self._grow(PIECE_BYTES)

    def _grow(self, n: int) -> None:
        with np.errstate(over="ignore"):
            self.up = np.cumprod(np.full(n, self.BASE, np.uint64), dtype=np.uint64)
            self.down = np.cumprod(np.full(n, pow(self.BASE, -1, 1 << 64), np.uint64), dtype=np.uint64)

    def __call__(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hashes, first bytes and ends of all words, and the n + 1 bounds between texts' words."""
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        at = 0
        while at < len(data):
            to = self._cut(data, bounds, at)
            found.append(self._piece(data[at:to], bounds[np.searchsorted(bounds, at) : np.searchsorted(bounds, to)] - at, at))
            at = to
        found = found or [(np.zeros((1 + len(self.heads), 0), np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        hashes, first, end = (np.concatenate(x, axis=-1) for x in zip(*found))
        return hashes if self.heads else hashes[0], first, end, np.searchsorted(first, bounds)

    def _cut(self, data: np.ndarray, bounds: np.ndarray, at: int) -> int:
        """Where to end a piece so that it splits no word: at a separator or between texts."""
        size = PIECE_BYTES
        while at + size < len(data):
            text = int(bounds[np.searchsorted(bounds, at + size, "right") - 1])
            gap = np.flatnonzero(~self.word[data[max(at, text) : at + size]])
            if len(gap):
                return max(at, text) + int(gap[-1]) + 1
            if text > at:
                return text
            size *= 2
        return len(data)

    def _piece(self, data: np.ndarray, texts: np.ndarray, offset: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n = len(data)
        if n > len(self.up):
            self._grow(n)
        word = self.word[data]
        first, end = word.copy(), word.copy()
        first[1:] &= ~word[:-1]
        end[:-1] &= ~word[1:]
        texts = texts[texts < n]
        first[texts] = word[texts]
        texts = texts[texts > 0]
        end[texts - 1] = word[texts - 1]
        a, b = np.flatnonzero(first), np.flatnonzero(end)
        with np.errstate(over="ignore"):
            terms = self.codes[data] * self.up[:n]
            sums = np.cumsum(terms, dtype=np.uint64)
            start = sums[a] - terms[a]
            hashes = [mixed((sums[b] - start) * self.down[a])]
            for n in self.heads:  # 0 for words that are no longer than that
                hashes.append(np.where(b - a >= n, mixed((sums[np.minimum(a + n - 1, b)] - start) * self.down[a] + np.uint64(n)), np.uint64(0)))
        return np.stack(hashes), a + offset, b + 1 + offset


#: What splits words: space, tab, line feed, vertical tab, form feed and carriage return.
WHITE = b" \t\n\v\f\r"
