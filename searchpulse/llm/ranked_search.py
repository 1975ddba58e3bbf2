"""Ranked lexical search: the best documents for each query, by Block-Max MaxScore.

Documents are reduced to the counts of the terms that queries hold, written once.
Corpus counts give each term its weight. Every task then indexes its documents in
shards and searches each shard for all queries. A posting list is packed in blocks
with the highest score in each:

- Lists are sorted by the most that they can add to a score. Those whose sum stays
  below the score to beat can't make a result alone. Only the other, essential
  lists are read whole to find candidates.
- A candidate is looked up in the remaining lists only while their highest scores,
  then those of the blocks it would be in, let it reach the score to beat. Blocks
  without such a candidate are never unpacked.

The best of all shards are merged by query.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from searchpulse.llm.texts import WordHasher, bytes_and_bounds, documents, map_texts
from searchpulse.session import materialize

#: Terms are runs of ASCII letters and digits and of any other characters beyond ASCII.
SEPARATORS = bytes(b for b in range(128) if chr(b) not in string.ascii_letters + string.digits)
#: Text of the queries that are searched at once (they are broadcast); more queries are searched in parts.
QUERY_BYTES = 8 << 20
#: Limits of a shard. Places in a block take 16 bits, so a shard has no more documents than that.
SHARD_DOCUMENTS, SHARD_POSTINGS = 1 << 16, 4 << 20
BLOCK_POSTINGS = 64
#: Documents searched first, to get a score to beat; each further step is so many times as wide.
FIRST_STEP, WIDER = 2048, 8


def term_counts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id``, ``n`` (all terms of the text, with repeats), and the ``terms`` of the
    vocabulary (sorted hashes) that it holds, by number, with the ``times`` of each."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def start():
        hasher, known = WordHasher(SEPARATORS), shared.value
        heads = np.zeros(1 << 20, bool)  # few words get past this table, and only they are looked up
        heads[known >> np.uint64(44)] = True

        def each(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
            words, _, _, bounds = hasher(*bytes_and_bounds(texts))
            at = np.flatnonzero(heads[words >> np.uint64(44)])
            number = np.searchsorted(known, words[at]).clip(max=len(known) - 1)
            same = known[number] == words[at]
            text = np.searchsorted(bounds, at[same], "right") - 1
            pairs, times = np.unique(text * len(known) + number[same], return_counts=True)
            cuts = pa.array(np.searchsorted(pairs, np.arange(len(texts) + 1) * len(known)).astype(np.int32))
            lists = (pa.ListArray.from_arrays(cuts, pa.array(x.astype(np.int32))) for x in (pairs % len(known), times))
            return pa.RecordBatch.from_arrays([ids, pa.array(np.diff(bounds)), *lists], ["doc_id", "n", "terms", "times"])

        return each

    return map_texts(docs, "n long, terms array<int>, times array<int>", start)


class Scoring:
    """BM25 in whole numbers: term weights, and how a document's length dampens repeats."""

    def __init__(self, documents: int, terms: int, held: np.ndarray):
        self.documents, self.terms = documents, max(terms, 1)
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)

    def damping(self, n: np.ndarray) -> np.ndarray:
        return 8 * (25 + 75 * n * self.documents // self.terms)

    def score(self, term: np.ndarray | int, times: np.ndarray, damping: np.ndarray) -> np.ndarray:
        return self.weights[term] * (1_000_000_000 * times // (1000 * times + damping))


class Shard:
    """Packed posting lists over some documents, which are numbered in order of their ids."""

    def __init__(self, scoring: Scoring, n: np.ndarray, doc: np.ndarray, term: np.ndarray, times: np.ndarray):
        self.scoring, self.size, self.damping = scoring, len(n), scoring.damping(n)
        order = np.lexsort((doc, term))
        doc, term, times = doc[order], term[order], times[order].astype(np.int64)
        self.lists = np.searchsorted(term, np.arange(len(scoring.weights) + 1))
        place = np.arange(len(term)) - self.lists[term]
        self.starts = np.flatnonzero(place % BLOCK_POSTINGS == 0)
        self.blocks = np.searchsorted(self.starts, self.lists)
        self.first = doc[self.starts]
        score = scoring.score(term, times, self.damping[doc])
        self.most = np.maximum.reduceat(score, self.starts) if len(score) else score
        self.sizes = np.diff(self.starts, append=len(term))
        self.offsets = (doc - np.repeat(self.first, self.sizes)).astype(np.uint16)
        self.times = times.astype(np.min_scalar_type(int(times.max(initial=1))))

    def unpack(self, term: int, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of some blocks of a term's list, in order."""
        sizes = self.sizes[blocks]
        at = np.repeat(self.starts[blocks] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        doc = np.repeat(self.first[blocks], sizes) + self.offsets[at]
        return doc, self.scoring.score(term, self.times[at].astype(np.int64), self.damping[doc])

    def search(self, query: dict[int, int], k: int, top: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents for a query (term: times in it), and their scores.

        ``top`` holds the best scores found elsewhere; documents below its ``k``-th are left out."""
        bound = {t: times * int(self.most[self.blocks[t] : self.blocks[t + 1]].max()) for t, times in query.items() if self.lists[t] < self.lists[t + 1]}
        terms = sorted(bound, key=bound.get)
        below = np.cumsum([0] + [bound[t] for t in terms])  # the most that all lists before a term can add
        docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        low, step = 0, FIRST_STEP
        while low < self.size and terms:
            high = min(low + step, self.size)
            known = np.concatenate([top, scores])
            beat = max(1, int(np.partition(known, -k)[-k])) if len(known) >= k else 1
            essential = int(np.searchsorted(below[1:], beat))
            total = np.zeros(high - low, np.int64)
            for t in terms[essential:]:
                first = self.first[self.blocks[t] : self.blocks[t + 1]]
                a, b = max(np.searchsorted(first, low, "right") - 1, 0), np.searchsorted(first, high)
                doc, score = self.unpack(t, self.blocks[t] + np.arange(a, b))
                inside = slice(*np.searchsorted(doc, [low, high]))
                total[doc[inside] - low] += query[t] * score[inside]
            found = np.flatnonzero(total)
            total, found = total[found], found + low
            for i in range(essential - 1, -1, -1):
                t = terms[i]
                able = total + below[i + 1] >= beat
                total, found = total[able], found[able]
                block = np.searchsorted(self.first[self.blocks[t] : self.blocks[t + 1]], found, "right") - 1
                most = np.where(block < 0, 0, query[t] * self.most[self.blocks[t] + np.maximum(block, 0)])
                able = total + most + below[i] >= beat
                total, found, block = total[able], found[able], block[able]
                needed = np.unique(block[block >= 0])
                if len(needed):
                    doc, score = self.unpack(t, self.blocks[t] + needed)
                    at = np.searchsorted(doc, found).clip(max=len(doc) - 1)
                    total = total + np.where(doc[at] == found, query[t] * score[at], 0)
            docs, scores = np.concatenate([docs, found[total >= beat]]), np.concatenate([scores, total[total >= beat]])
            best = np.lexsort((docs, -scores))[:k]
            docs, scores = docs[best], scores[best]
            low, step = high, step * WIDER
        return docs, scores


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of :func:`term_counts` in tables of bounded size."""
    held, rows, postings = [], 0, 0
    for batch in batches:
        for low in range(0, batch.num_rows, SHARD_DOCUMENTS // 8):
            part = batch.slice(low, SHARD_DOCUMENTS // 8)
            size = len(part.column("terms").flatten())
            if held and (rows + part.num_rows > SHARD_DOCUMENTS or postings + size > SHARD_POSTINGS):
                yield pa.Table.from_batches(held)
                held, rows, postings = [], 0, 0
            held.append(part)
            rows, postings = rows + part.num_rows, postings + size
    if held:
        yield pa.Table.from_batches(held)


def _search_part(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The ranking for queries that are few enough to send to every task."""
    sc, hasher = docs.sparkSession.sparkContext, WordHasher(SEPARATORS)
    held = items.collect()
    hashes, _, _, bounds = hasher(*bytes_and_bounds(pa.array([r["text"] for r in held], pa.string())))
    vocabulary, number = np.unique(hashes, return_inverse=True)
    if not len(vocabulary):
        vocabulary = np.zeros(1, np.uint64)
    queries = [dict(Counter(number[a:b].tolist())) for a, b in zip(bounds, bounds[1:])]
    counts = materialize(term_counts(docs, vocabulary))
    total = counts.agg(F.count(F.when(F.col("n") > 0, 1)).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    in_docs = np.zeros(len(vocabulary), np.int64)
    for row in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row per term of the queries
        in_docs[row["term"]] = row["count"]
    shared = sc.broadcast((Scoring(total["docs"], total["terms"], in_docs), queries))
    schema = T.StructType([T.StructField("query", T.IntegerType()), docs.schema["doc_id"], T.StructField("score", T.LongType())])
    out = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scoring, queries = shared.value
        top = [np.zeros(0, np.int64) for _ in queries]
        for table in shards(batches):
            table = table.take(pc.sort_indices(table, [("doc_id", "ascending")], null_placement="at_start")).combine_chunks()
            terms = table.column("terms").combine_chunks()
            times = table.column("times").combine_chunks().flatten()
            doc = np.repeat(np.arange(len(terms)), pc.list_value_length(terms).to_numpy(zero_copy_only=False))
            shard = Shard(scoring, table.column("n").to_numpy(), doc, terms.flatten().to_numpy(), times.to_numpy())
            for i, query in enumerate(queries):
                found, scores = shard.search(query, k, top[i])
                top[i] = np.sort(np.concatenate([top[i], scores]))[-k:]
                if len(found):
                    ids = table.column("doc_id").take(pa.array(found)).combine_chunks()
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), i, np.int32)), ids, pa.array(scores)], schema=out)

    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc("doc_id"))
    ranked = counts.mapInArrow(run, schema).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    ids = docs.sparkSession.createDataFrame([(i, r["item_id"]) for i, r in enumerate(held)], T.StructType([schema["query"], items.schema["item_id"]]))
    return ranked.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring documents for each of the ``items`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``. Only A-Z are
    lower-cased. Equal scores go by ``doc_id``. Documents that score 0 are left out, so
    an item without terms, or a NULL one, has no rows, and an empty or NULL document is
    never found. Repeated rows of ``docs`` are documents each; equal rows of ``items``
    count once, and different texts under one ``item_id`` are ranked each.
    """
    items = items.select("item_id", F.coalesce("text", F.lit("")).alias("text")).distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text") + 16), F.lit(0))).first()[0]
    parts = size // QUERY_BYTES + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    return reduce(DataFrame.unionAll, (_search_part(docs, items.where(part == i), k) for i in range(parts)))


def ranked_search_query(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return rank_documents(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
