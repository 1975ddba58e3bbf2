"""Keyed delete-then-insert loads and their many-run fold.

The load replaces whole rows: every stored row whose key equals a key of the
batch goes, then every batch row is added, repeats included. Keys are compared
with plain equality, so a NULL part never matches and such rows pile up.
An empty batch changes nothing. This is not a MERGE: batch duplicates survive
and old values are never kept column by column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def delete_matching(history: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """History rows whose key matches no batch row (NULL parts never match)."""
    keys = list(keys)
    return history.join(batch.select(*keys).distinct(), keys, "left_anti").select(*history.columns)


def delete_matching_dates(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Daily history without the dates the batch brings."""
    return delete_matching(history, batch, ["date"])


def delete_matching_region_months(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Regional history without the (code, month label) keys the batch brings."""
    return delete_matching(history, batch, ["geo_code", "month_label"])


def insert_all(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Every history row and every batch row, duplicates kept, history's columns."""
    return history.unionByName(batch.select(*history.columns))


def upsert(history: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Delete history rows matching the batch on ``keys``, then add the batch."""
    return insert_all(delete_matching(history, batch, keys), batch)


def any_null(keys: Sequence[str]) -> Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def latest_run_rows(
    batches: DataFrame, keys: Sequence[str], order: Sequence[str], keep_null_keys: bool = True
) -> DataFrame:
    """Fold many runs' batches as if applied one by one in ``order``.

    A row survives when no later run has a row with the same key, so each key
    keeps all rows of its latest run. Rows with a NULL key part never match a
    later run and all survive (or are dropped when ``keep_null_keys`` is off).
    The window holds one key's rows from the runs that carry it, so its size is
    bounded by the number of runs, not by the data.
    """
    keys = list(keys)
    run = F.struct(*[F.col(c) for c in order])
    w = Window.partitionBy(*keys)
    marked = batches.withColumn("_run", run).withColumn("_last", F.max("_run").over(w))
    nulls = any_null(keys)
    keep = (F.col("_run") == F.col("_last")) & ~nulls
    if keep_null_keys:
        keep = keep | nulls
    return marked.where(keep).drop("_run", "_last")


def backfill(
    history: DataFrame, batches: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """History after applying every batch in ``order`` with :func:`upsert`."""
    newest = latest_run_rows(batches, keys, order)
    return insert_all(delete_matching(history, batches, keys), newest)
