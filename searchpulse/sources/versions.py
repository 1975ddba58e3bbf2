"""Histories that can take a run back.

A history table shows one run's rows for each key: those of the latest run that
has the key. Next to it lies a table with the rows of every applied run, and the
rows that were there before any. When a run is replaced or withdrawn, history is
built anew from that table, so the next latest run shows again. Both tables hold
one row per run and day, or per run and region, and don't grow with searches.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from searchpulse.operators.upsert import backfill
from searchpulse.sources.store import HistoryStore

RUN = ["run_date", "run_id"]


class RunHistory:
    """One history table of a store, with the rows of all its runs."""

    def __init__(self, store: HistoryStore, table: str, schema: T.StructType, keys: Sequence[str]):
        self.store, self.table, self.keys = store, table, list(keys)
        self.runs_table, self.schema, self.columns = f"{table}_runs", schema, schema.fieldNames()

    def start(self, initial: DataFrame) -> None:
        """Create both tables from ``initial`` unless they exist."""
        self.store.ensure(self.table, self.schema, initial)
        runs = T.StructType([*self.schema.fields, T.StructField("run_date", T.DateType()), T.StructField("run_id", T.LongType())])
        given = initial.select(*self.columns, F.lit(None).cast("date").alias("run_date"), F.lit(None).cast("long").alias("run_id"))
        self.store.ensure(self.runs_table, runs, given)

    def read(self) -> DataFrame:
        return self.store.read(self.table).select(*self.columns)

    def runs(self) -> DataFrame:
        """Rows of every applied run; ``run_id`` is NULL for those given at the start."""
        return self.store.read(self.runs_table)

    def replaced(self, run_ids: Iterable[int], batches: DataFrame | None = None) -> dict[str, str]:
        """Write both tables as if the runs had brought ``batches`` instead of what
        they brought, or nothing. Returns the snapshots for the store to commit."""
        kept = self.runs().where(F.col("run_id").isNull() | ~F.col("run_id").isin(list(run_ids)))
        if batches is not None:
            kept = kept.unionByName(batches.select(*(F.col(f.name).cast(f.dataType) for f in kept.schema)))
        path = self.store.write_snapshot(self.runs_table, kept.select(*self.runs().columns))
        rows = self.store.spark.read.schema(kept.schema).parquet(path)
        given, applied = rows.where("run_id IS NULL"), rows.where("run_id IS NOT NULL")
        history = backfill(given.select(*self.columns), applied, self.keys, RUN)
        return {self.runs_table: path, self.table: self.store.write_snapshot(self.table, history.select(*self.columns), self.keys)}
