"""Find passages that texts repeat from one another, whatever stands around them.

A gear hash rolls over the words of each text. Where it is smallest among its
neighbours, the text has a mark. Marks follow from the words near them alone, and
every stretch of the least length holds one, so texts that share a passage share
marks. Marks that follow one another in an earlier text too are the inside of a
passage. At its ends, stretches of the least length are compared word by word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchpulse.llm.texts import WHITE, WordHasher, bytes_and_bounds, documents, map_texts, mixed
from searchpulse.session import materialize

#: Words that a repeated passage must have.
LEAST_WORDS = 16

GEARS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def mark_words(least_words: int) -> int:
    """Words that a mark covers: so many that neighbouring marks of a text leave no word out between them."""
    return least_words // 2 + 1


def gear_hashes(words: np.ndarray, at: np.ndarray, size: int, gear: int = GEARS[0]) -> np.ndarray:
    """The rolling hash ``h = gear h + word`` over the ``size`` words from each place in ``at``."""
    h = np.zeros(len(at), np.uint64)
    for k in range(size):
        h = h * np.uint64(gear) + words[at + k]
    return mixed(h)


def mark_places(words: np.ndarray, cuts: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the marks of texts whose words lie between ``cuts``:
    the first smallest hash in each stretch of ``least_words``."""
    size = mark_words(least_words)
    hashes = gear_hashes(words, np.arange(max(0, len(words) - size + 1)), size)
    stretch = np.flatnonzero(np.arange(len(words)) + least_words <= np.repeat(cuts[1:], np.diff(cuts)))
    least, place = hashes[stretch], stretch
    for k in range(1, least_words - size + 1):
        other = hashes[stretch + k]
        place = np.where(other < least, stretch + k, place)
        least = np.minimum(other, least)
    new = np.diff(place, prepend=-1) != 0
    return place[new], least[new]


def places_in_texts(data: np.ndarray, bounds: np.ndarray, cuts: np.ndarray, at: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The n + 1 bounds between texts of the words ``at``, and within each text
    their places and the code points of the bytes ``start`` and ``end``."""
    letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    held = np.searchsorted(at, cuts)
    of = np.repeat(np.arange(len(cuts) - 1), np.diff(held))
    before = letters[bounds[of]]
    return held, [at - cuts[of], letters[start] - before, letters[end] - before]


def lists(held: np.ndarray, **columns: np.ndarray) -> pa.Array:
    """Structs of ``columns``, in one list per text."""
    kinds = {name: pa.int64() if name in ("mark", "high", "low") else pa.int32() for name in columns}
    arrays = [pa.array(x.view(np.int64) if x.dtype == np.uint64 else x, kinds[name]) for name, x in columns.items()]
    return pa.ListArray.from_arrays(pa.array(held, pa.int32()), pa.StructArray.from_arrays(arrays, list(kinds)))


def marks(docs: DataFrame, least_words: int) -> DataFrame:
    """One row per mark: ``doc_id``, its hash (``mark``), the place of its first word
    (``at``), and its ``start`` and ``end`` (code points)."""
    size = mark_words(least_words)

    def start():
        hasher = WordHasher(WHITE, fold=False)

        def each(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
            data, bounds = bytes_and_bounds(texts)
            words, first, end, cuts = hasher(data, bounds)
            at, mark = mark_places(words, cuts, least_words)
            held, (place, a, b) = places_in_texts(data, bounds, cuts, at, first[at], end[at + size - 1])
            return pa.RecordBatch.from_arrays([ids, lists(held, mark=mark, at=place, start=a, end=b)], ["doc_id", "marks"])

        return each

    made = map_texts(docs, "marks array<struct<mark:long,at:int,start:int,end:int>>", start)
    return made.select("doc_id", F.explode("marks").alias("mark")).select("doc_id", "mark.*")


def stretches(docs: DataFrame, asked: DataFrame, least_words: int) -> DataFrame:
    """Every stretch of ``least_words`` around the marks at ``places`` of the documents in
    ``asked``: ``doc_id``, digest (``high``, ``low``), ``at``, ``start`` and ``end``."""
    reach = np.arange(mark_words(least_words) - least_words, 1)

    def start():
        hasher = WordHasher(WHITE, fold=False)

        def each(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
            data, bounds = bytes_and_bounds(texts)
            words, first, end, cuts = hasher(data, bounds)
            places = ids.field("places")
            of = np.repeat(np.arange(len(ids)), places.value_lengths().to_numpy(zero_copy_only=False))
            at = (places.flatten().to_numpy(zero_copy_only=False) + cuts[of])[:, None] + reach
            at = np.unique(at[(at >= cuts[of][:, None]) & (at + least_words <= cuts[of + 1][:, None])])
            high, low = (gear_hashes(words, at, least_words, gear) for gear in GEARS)
            held, (place, a, b) = places_in_texts(data, bounds, cuts, at, first[at], end[at + least_words - 1])
            return pa.RecordBatch.from_arrays([ids, lists(held, high=high, low=low, at=place, start=a, end=b)], ["doc_id", "found"])

        return each

    # The places travel with the id, which comes back as it was.
    held = docs.select("doc_id", "text").join(asked, "doc_id").select(F.struct("doc_id", "places").alias("doc_id"), "text")
    made = map_texts(held, "found array<struct<high:long,low:long,at:int,start:int,end:int>>", start)
    return made.select("doc_id.doc_id", F.explode("found").alias("found")).select("doc_id", "found.*")


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Passages that stand in a text with a smaller ``doc_id`` too.

    A word is repeated if it is in a stretch of ``least_words`` or more that one
    earlier text holds as well. Stretches that overlap make up one passage. White
    space between words may differ, upper and lower case may not. Returns
    ``doc_id``, ``first_doc_id`` (the smallest that holds such a stretch of the
    passage), ``start`` and ``end`` (code points, end exclusive) and ``words``.
    Repeats inside one text, and rows with the same id, don't count. Empty and
    NULL texts have none.
    """
    size, spare = mark_words(least_words), least_words - mark_words(least_words)
    found = marks(docs, least_words)
    first = found.groupBy("mark").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.max("doc_id").alias("last")).where("first.doc_id < last")
    shared = materialize(found.join(first, "mark").select(found.columns + [F.col("first.doc_id").alias("first_doc_id"), (F.col("first.at") - F.col("at")).alias("shift")]))

    in_order = Window.partitionBy("doc_id").orderBy("at")
    follows = lambda c: F.lag(c).over(in_order) == F.col(c)
    joined = follows("first_doc_id") & follows("shift") & (F.col("at") - F.lag("at").over(in_order) <= size)
    again = shared.where("doc_id > first_doc_id").dropDuplicates(["doc_id", "at"])
    again = again.withColumn("new", F.when(joined, 0).otherwise(1)).withColumn("run", F.sum("new").over(in_order))
    inside = again.groupBy("doc_id", "run").agg(
        F.min("at").alias("at"), (F.max("at") + size).alias("to"), F.min("start").alias("start"), F.max("end").alias("end"), F.min("first_doc_id").alias("first_doc_id")
    ).where(F.col("to") - F.col("at") >= least_words).drop("run")

    run = Window.partitionBy("doc_id", "run")
    at_ends = again.withColumn("low", F.min("at").over(run)).withColumn("high", F.max("at").over(run)).where((F.col("at") - F.col("low") <= spare) | (F.col("high") - F.col("at") <= spare))
    asked = materialize(shared.join(at_ends.select("mark").distinct(), "mark", "left_semi").groupBy("doc_id").agg(F.collect_set("at").alias("places")))
    near = stretches(docs, asked, least_words)
    held = near.groupBy("high", "low").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last")).where("first_doc_id < last").drop("last")
    ends = near.join(held, ["high", "low"]).where("doc_id > first_doc_id").withColumn("to", F.col("at") + least_words)

    before = F.max("to").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    every = ends.select(inside.columns).unionByName(inside).withColumn("new", F.when(F.col("at") < before, 0).otherwise(1))
    passages = every.withColumn("passage", F.sum("new").over(in_order.rowsBetween(Window.unboundedPreceding, 0))).groupBy("doc_id", "passage")
    return passages.agg(
        F.min("first_doc_id").alias("first_doc_id"), F.min("start").alias("start"), F.max("end").alias("end"), (F.max("to") - F.min("at")).cast("long").alias("words")
    ).drop("passage")


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the ``passages`` cut out of ``text``."""
    spans = passages.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("_spans"))
    state = F.struct(F.lit(0).alias("at"), F.lit("").alias("kept"))
    step = lambda s, x: F.struct(x["end"].alias("at"), F.concat(s["kept"], F.substr("text", s["at"] + 1, x["start"] - s["at"])).alias("kept"))
    kept = F.aggregate("_spans", state, step, lambda s: F.concat(s["kept"], F.substr("text", s["at"] + 1)))
    return docs.join(spans, "doc_id", "left").withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(kept)).drop("_spans")


def repeated_passages_query(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of documents that an earlier document has too."""
    return repeated_passages(documents(spark, folder))
