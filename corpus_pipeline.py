"""A training corpus from raw documents, in five stages.

Toxic documents go, one of each group of near copies stays, documents that hold
benchmark items go, personal data is masked, and sources are mixed by weight.
Each stage takes ``(spark, docs, folder)`` and its result is written as Parquet
before the next one reads it. ``folder`` holds the tables that stages look up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchpulse.llm.decontamination import find_test_items
from searchpulse.llm.jaccard import similar_groups
from searchpulse.llm.mixing import mix_sources, written_mix
from searchpulse.llm.personal_data import find_personal_data, masked
from searchpulse.llm.texts import documents
from searchpulse.llm.toxicity import score_toxicity, train
from searchpulse.session import materialize


#: Up to this many ids (8 bytes each) are broadcast to drop documents; beyond it, documents are shuffled.
MOST_BROADCAST = 1_000_000


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` except those with one of the ``ids``."""
    gone = materialize(ids.select("doc_id"))
    return docs.join(F.broadcast(gone) if gone.count() <= MOST_BROADCAST else gone, "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below 0.5; the classifiers learn from ``labels``."""
    scores = score_toxicity(docs, train(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return without(docs, scores.where("score >= 0.5"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group whose five-word shingles
    are four fifths alike. Of rows with one id, one stays."""
    copies = similar_groups(docs).where("doc_id <> component_id")
    return without(docs, copies).dropDuplicates(["doc_id"])


def drop_test_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``."""
    return without(docs, find_test_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` set anew."""
    clean = find_personal_data(docs).withColumn("text", masked(F.col("text"), F.col("personal_data")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: each document as often as its source's weight asks for, by output shard."""
    return written_mix(docs, mix_sources(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_test_items),
    ("personal_data", mask_personal_data),
    ("mixing", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = documents(spark, folder)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
