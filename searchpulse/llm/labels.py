"""Labelled rows for training, and the fold held out of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, fixed by their id; their labels are never learnt from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def training_labels(labels: DataFrame, label: str) -> DataFrame:
    """``doc_id`` and ``label`` (0 or 1) of the rows to learn from: not held out,
    not NULL; an id with several rows counts once, with its largest label."""
    rows = labels.where(~held_out(F.col("doc_id")) & F.col(label).isin(0, 1))
    return rows.groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("label"))


def sampled(docs: DataFrame, ids: DataFrame, n: int) -> DataFrame:
    """The texts of at most ``n`` of the ``ids``, drawn by a hash so that reruns
    agree, with the other columns of ``ids``.

    Only ids are compared; texts are read for the few that are drawn. Of rows with
    one id, the text that sorts first is taken.
    """
    drawn = ids.distinct().orderBy(F.xxhash64("doc_id", F.lit(17)), "doc_id").limit(n)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").groupBy(*ids.columns).agg(F.min("text").alias("text"))
