"""Find texts that hold items of a benchmark.

Test items are indexed for BM25, and every passage of every text is a query. An
item's scores are scaled by its own, so 1 means that a passage holds all of it.
Postings are cut into blocks of items that carry the highest score in them
(block-max WAND). A passage whose words can't reach the threshold even at their
highest scores is skipped, block by block. All items
above the threshold are then verified word by word: the passage must hold most
of the item's question and most of its answer.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from searchpulse.llm.texts import WordHasher, arrow_schema, bytes_and_bounds, documents, map_texts
from searchpulse.session import materialize

SEPARATORS = bytes(b for b in range(128) if chr(b) not in string.ascii_letters + string.digits)
#: Items and words per index. A larger benchmark is cut into parts, which are sent to executors one after another.
PART_ITEMS, PART_WORDS = 20_000, 4 << 20
BLOCK_ITEMS = 4
#: A word in more than this share of the items is common; and how many passages times blocks are scored at once.
COMMON, CELLS = 0.01, 1 << 20
K1, B = 1.2, 0.75


@dataclass(frozen=True)
class Rule:
    """When a text holds an item.

    ``score`` is the share of an item's own BM25 score that retrieves it,
    ``question`` the share of its question's three-word runs and ``answer`` the
    share of its answer's words that the passage must hold.
    """

    score: float = 0.5
    question: float = 0.6
    answer: float = 0.5


def split_item(words: np.ndarray, answer_words: int) -> tuple[np.ndarray, np.ndarray]:
    return (words[:-answer_words], words[-answer_words:]) if 0 < answer_words < len(words) else (words, words)


@dataclass(frozen=True)
class Totals:
    """What scores need to know of the whole benchmark: items, words in all of them, and words in the longest."""

    items: int
    words: int
    longest: int


class ItemIndex:
    """BM25 postings of test items by word, in blocks of items with the highest score in each.

    Words weigh by the number of items that hold them in the whole benchmark
    (``held``, by word in order), so a score is the same in whichever part an item is. Items are in order of length, so those in a block weigh words alike. Words in
    many items have a row of block scores; the others a short list.
    """

    def __init__(self, ids: list, items: list[np.ndarray], answers: list[int], held: np.ndarray, totals: Totals):
        order = sorted(range(len(items)), key=lambda i: len(items[i]))
        self.ids, self.items, self.answers = ([x[i] for i in order] for x in (ids, items, answers))
        n, lengths = len(items), np.array([len(x) for x in self.items])
        self.words, number = np.unique(np.concatenate(self.items), return_inverse=True)
        pairs, times = np.unique(np.repeat(np.arange(n), lengths) * len(self.words) + number, return_counts=True)
        item, word = np.divmod(pairs, len(self.words))
        weight = np.log1p((totals.items - held + 0.5) / (held + 0.5))
        score = weight[word] * times * (K1 + 1) / (times + K1 * (1 - B + B * lengths[item] * totals.items / totals.words))
        score = score / np.bincount(item, score)[item]
        cuts = np.searchsorted(item, np.arange(n + 1))
        self.own = [(word[a:b], score[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
        self.longest, self.blocks = totals.longest, -(-n // BLOCK_ITEMS)

        order = np.lexsort((item, word))
        word, block, score = word[order], item[order] // BLOCK_ITEMS, score[order]
        starts = np.flatnonzero(np.diff(word * self.blocks + block, prepend=-1))
        word, block, score = word[starts], block[starts], np.maximum.reduceat(score, starts)
        common = np.flatnonzero(np.bincount(word) > max(COMMON * n, 2))
        self.common = np.full(len(self.words), -1)
        self.common[common] = np.arange(len(common))
        self.rows = np.zeros((len(common), self.blocks), np.float32)
        dense = self.common[word] >= 0
        self.rows[self.common[word[dense]], block[dense]] = score[dense]
        self.block, self.score = block[~dense], score[~dense]
        self.lists = np.searchsorted(word[~dense], np.arange(len(self.words) + 1))

    def reachable(self, passage: np.ndarray, word: np.ndarray, n: int) -> np.ndarray:
        """The most that any item of each block can score for each of ``n`` passages,
        from distinct pairs of a passage and a word."""
        common = self.common[word]
        dense = common >= 0
        held = np.zeros((n, len(self.rows)), np.float32)
        held[passage[dense], common[dense]] = 1
        most = held @ self.rows
        passage, word = passage[~dense], word[~dense]
        sizes = self.lists[word + 1] - self.lists[word]
        at = np.repeat(self.lists[word] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return most + np.bincount(np.repeat(passage, sizes) * self.blocks + self.block[at], self.score[at], n * self.blocks).reshape(n, -1)

    def scores(self, block: int, query: np.ndarray) -> list[tuple[int, float]]:
        """The items of a block and their scores for the distinct words of a passage."""
        items = range(block * BLOCK_ITEMS, min((block + 1) * BLOCK_ITEMS, len(self.items)))
        return [(i, float(self.own[i][1][np.isin(self.own[i][0], query)].sum())) for i in items]


def runs(words: np.ndarray) -> set[tuple]:
    """Runs of three words, or the whole if it is shorter."""
    w = words.tolist()
    return set(zip(w, w[1:], w[2:])) if len(w) > 2 else {tuple(w)}


def overlap(index: ItemIndex, i: int, passage: np.ndarray) -> tuple[float, float]:
    """The shares of an item's question and answer that a passage holds."""
    question, answer = split_item(index.items[i], index.answers[i])
    own, held = runs(question), runs(passage) if len(question) > 2 else {tuple(question.tolist())} & {tuple(passage[k : k + len(question)].tolist()) for k in range(len(passage))}
    return len(own & held) / max(len(own), 1), float(np.isin(answer, passage).mean()) if len(answer) else 1.0


def search(index: ItemIndex, words: np.ndarray, bounds: np.ndarray, rule: Rule) -> Iterator[tuple[int, int, float, float, float]]:
    """Text, item, score and shares of question and answer, for every item that a text holds.

    Passages are twice as long as the longest item and overlap by half, so each
    item lies whole in one of them.
    """
    number = np.searchsorted(index.words, words).clip(max=len(index.words) - 1)
    known = np.flatnonzero(index.words[number] == words)
    step, sizes = index.longest, np.diff(bounds)
    parts = -(-sizes // step)
    cuts = np.concatenate([[0], np.cumsum(parts)])
    text = np.repeat(np.arange(len(sizes)), parts)
    start = bounds[text] + step * (np.arange(len(text)) - cuts[text])
    of = np.searchsorted(start, known, "right") - 1
    follows = np.append(text[1:] == text[:-1], False) if len(text) else np.zeros(0, bool)
    best: dict[tuple[int, int], tuple[float, float, float]] = {}
    at_once = max(1, CELLS // max(index.blocks, len(index.rows)))
    for low in range(0, len(text), at_once):  # passage p holds the words of parts p and p + 1 of its text
        n = min(at_once, len(text) - low)
        a, b = np.searchsorted(of, [low, low + n + 1])
        part, word = of[a:b] - low, number[known[a:b]]
        second = (part > 0) & follows[np.maximum(of[a:b] - 1, 0)]
        pairs = np.concatenate([(part * len(index.words) + word)[part < n], ((part - 1) * len(index.words) + word)[second]])
        passage, word = np.divmod(np.unique(pairs), len(index.words))
        edges = np.searchsorted(passage, np.arange(n + 1))
        for p, block in np.argwhere(index.reachable(passage, word, n) >= rule.score - 1e-5).tolist():
            t = int(text[low + p])
            held = words[start[low + p] : min(start[low + p] + 2 * step, bounds[t + 1])]
            for i, score in index.scores(block, word[edges[p] : edges[p + 1]]):
                if score < rule.score - 1e-9:
                    continue
                question, answer = overlap(index, i, held)
                if question >= rule.question and answer >= rule.answer:
                    best[t, i] = max(best.get((t, i), (0.0, 0.0, 0.0)), (score, question, answer))
    yield from ((t, i, *found) for (t, i), found in sorted(best.items()))


def item_words(benchmark: DataFrame, answer: str | None) -> DataFrame:
    """``item_id``, ``words`` (hashes, the answer's last) and ``answer`` (how many are the answer's) of items with words.

    With ``answer``, the name of a column, items are question and answer.
    Otherwise the last quarter of an item counts as its answer.
    """
    text = lambda c: F.lower(F.coalesce(c, F.lit("")))
    kind = benchmark.schema["item_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(SEPARATORS)
        for batch in batches:
            (asked, _, _, a), (replied, _, _, b) = (hasher(*bytes_and_bounds(batch.column(i))) for i in (1, 2))
            parts = [(asked[a[i] : a[i + 1]], replied[b[i] : b[i + 1]]) for i in range(batch.num_rows)]
            words = pa.array([np.concatenate(x).view(np.int64) for x in parts], pa.list_(pa.int64()))
            replies = pa.array([len(y) if answer else len(x) // 4 for x, y in parts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), words, replies], ["item_id", "words", "answer"])

    columns = benchmark.select("item_id", text(F.col("text")).alias("text"), text(F.col(answer) if answer else F.lit("")).alias("answer"))
    return columns.mapInArrow(run, f"item_id {kind}, words array<long>, answer long").where(F.size("words") > 0)


def item_indexes(benchmark: DataFrame, answer: str | None, part_items: int) -> Iterator[ItemIndex]:
    """Indexes over all items, each of bounded size, made one at a time."""
    items = materialize(item_words(benchmark, answer).withColumn("place", F.rand(5)))  # written, so that an item stays in its part
    n, words, longest = items.agg(F.count(F.lit(1)), F.sum(F.size("words")), F.max(F.size("words"))).first()
    if not n:
        return
    held = materialize(items.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("held")))
    parts = max(-(-n // part_items), -(-words // PART_WORDS))
    for k in range(parts):
        own = items.where(F.floor(F.col("place") * parts) == k)
        found = own.select("item_id", "words", "answer").toArrow()
        if found.num_rows:
            counts = held.join(own.select(F.explode("words").alias("word")).distinct(), "word").toArrow()
            order = np.argsort(counts["word"].to_numpy().view(np.uint64))
            each = [x.values.to_numpy().view(np.uint64) for x in found["words"]]
            yield ItemIndex(found["item_id"].to_pylist(), each, found["answer"].to_pylist(), counts["held"].to_numpy()[order], Totals(n, words, longest))


def find_test_items(docs: DataFrame, benchmark: DataFrame, rule: Rule = Rule(), answer: str | None = None, part_items: int = PART_ITEMS) -> DataFrame:
    """A row for each item that a text holds: ``doc_id``, ``item_id``, ``score``, and
    the shares of ``question`` and ``answer`` that it holds.

    Case and punctuation don't count. Texts and items without words match nothing,
    NULL ones neither. Repeated items are each reported, and repeated rows each
    searched. A benchmark of more than ``part_items`` items is searched in parts,
    with the same result: each part is sent to the executors, and its matches are
    written, before the next.
    """
    fields = f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, score double, question double, answer double"
    item_type = to_arrow_type(benchmark.schema["item_id"].dataType)

    def matches(index: ItemIndex) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def start():
            hasher = WordHasher(SEPARATORS)

            def each(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
                words, _, _, bounds = hasher(*bytes_and_bounds(texts))
                found = list(search(shared.value, words, bounds, rule))
                text, item, *shares = zip(*found) if found else [()] * 5
                columns = [ids.take(pa.array(text, pa.int64())), pa.array([shared.value.ids[i] for i in item], item_type), *(pa.array(x, pa.float64()) for x in shares)]
                return pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "score", "question", "answer"])

            return each

        found = materialize(map_texts(docs.select("doc_id", F.lower("text").alias("text")), fields, start))
        shared.unpersist()
        return found

    none = docs.sparkSession.createDataFrame([], arrow_schema(fields, docs.schema["doc_id"].dataType))
    return reduce(DataFrame.union, (matches(index) for index in item_indexes(benchmark, answer, part_items)), none)


def contaminated_documents_query(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold benchmark items, with each item and how much of it they hold."""
    return find_test_items(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
