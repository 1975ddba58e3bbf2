"""Quality rules on how well a text compresses.

Natural prose compresses to a share of its size that depends mostly on its
length. A text that compresses far better repeats itself; one that hardly
compresses is noise, keys or encoded data. The share is measured over the whole
text and over fixed chunks of it, so a bad stretch inside a long text shows too.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchpulse.llm.texts import documents, map_texts


@dataclass(frozen=True)
class Band:
    """Texts up to ``longest`` bytes must compress to a share from ``least`` to ``most``."""

    longest: float
    least: float
    most: float


#: Limits on compressed size over size, by length in bytes. Short texts carry the
#: compressor's fixed cost, so their shares are higher.
BANDS = (
    Band(256, 0.50, 1.20),
    Band(512, 0.45, 0.95),
    Band(1024, 0.40, 0.85),
    Band(4096, 0.33, 0.78),
    Band(16384, 0.30, 0.74),
    Band(float("inf"), 0.26, 0.72),
)
CHUNK_BYTES = 4096
BAD_CHUNKS = 0.30
LEVEL = 3

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOL = re.compile(r"[#*$%&|<>]")


def within(size: int, packed: int, bands: tuple[Band, ...] = BANDS) -> bool:
    band = next(b for b in bands if size <= b.longest)
    return band.least * size <= packed <= band.most * size


def fixed_chunks(data: bytes, size: int) -> list[bytes]:
    """Chunks of ``size`` bytes; a rest of less than half a chunk joins the last one."""
    n = max(1, round(len(data) / size))
    return [data[i * size : (i + 1) * size if i < n - 1 else None] for i in range(n)]


def repeated_words(words: list[str]) -> int:
    """Words inside three-word windows that occur at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    often, covered, end = Counter(windows), 0, 0
    for i, w in enumerate(windows):
        if often[w] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def repeated_lines(text: str) -> int:
    """Lines holding a word that equal an earlier line."""
    lines = text.split("\n")
    if len(lines) < 2:
        return 0
    lines = [x for x in lines if WORD.search(x)]
    return len(lines) - len(set(lines))


def compression_bands(docs: DataFrame, bands: tuple[Band, ...] = BANDS, chunk_bytes: int = CHUNK_BYTES, bad_chunks: float = BAD_CHUNKS) -> DataFrame:
    """Word and repetition counts of every whole text, and whether its
    compression lies within the limits.

    ``ratio`` is compressed size over size (NULL without text), ``bad_share`` the
    share of chunks outside the limits for their length, and ``in_band`` is true
    if the whole text is within them and at most ``bad_chunks`` of its chunks are
    not. A text without characters is not in band. A NULL text counts as empty.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def start():
        packer = zstandard.ZstdCompressor(level=LEVEL)
        packed = lambda data: len(packer.compress(data))

        def measure(text: str) -> tuple:
            words, data = WORD.findall(text), text.encode()
            counts = len(words), sum(map(len, words)), len(SYMBOL.findall(text)), repeated_lines(text), repeated_words(words)
            if not data:
                return *counts, None, 0.0, False
            whole = packed(data)
            chunks = fixed_chunks(data, chunk_bytes)
            bad = sum(not within(len(c), packed(c), bands) for c in chunks) / len(chunks)
            return *counts, whole / len(data), bad, within(len(data), whole, bands) and bad <= bad_chunks

        def each(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
            columns = list(zip(*(measure(t.as_py()) for t in texts)))
            kinds = [pa.int64()] * 5 + [pa.float64(), pa.float64(), pa.bool_()]
            return pa.RecordBatch.from_arrays([ids, *map(pa.array, columns, kinds)], ["doc_id", *names, "ratio", "bad_share", "in_band"])

        return each

    return map_texts(docs, ", ".join(f"{n} long" for n in names) + ", ratio double, bad_share double, in_band boolean", start)


def quality_rules_query(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document, whether it is too short or repeats itself, and
    whether it is kept: it is neither, and its compression is within the limits."""
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return compression_bands(documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("in_band")).alias("kept"), "ratio", "bad_share",
    )
