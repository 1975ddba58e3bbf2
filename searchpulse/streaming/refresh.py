"""Keep the history tables current as landed responses arrive as files.

Landed files are read with a file stream source (any arrival order) and each
micro-batch is applied in ``foreachBatch``:

1. The micro-batch rows are added to a landing folder, laid out by run and epoch.
   A replayed epoch overwrites its own rows instead of adding them twice.
2. The runs it touched, and only those, are rebuilt from all their landed rows (a
   run can arrive over several files), with the same batch rules as a single-run
   load. A run with a value that does not fit the table brings nothing.
3. These batches replace what the same runs brought before, and history is built
   from the rows of all runs: each key shows its latest run. So an old run that
   arrives late overwrites nothing newer, and a run that a late row spoils gives
   way to the one before it.
4. Both tables are committed together; a failed micro-batch changes nothing, and
   the stream's checkpoint makes a restart resume after the last applied epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from searchpulse.operators.responses import daily_batches, region_batches
from searchpulse.sources.store import HistoryStore
from searchpulse.sources.tables import DAILY_HISTORY, DAILY_RESPONSES, REGION_HISTORY, REGION_RESPONSES
from searchpulse.sources.versions import RunHistory


class ResponseRefresh:
    """One history table kept current from a stream of landed response files."""

    def __init__(self, history: RunHistory, landed_schema: T.StructType, tracked: DataFrame, kind: str):
        self.history = history
        self.landed_schema = landed_schema
        self.tracked = tracked
        self.kind = kind
        self.landing = f"{history.store.root}/{history.table}_landed"

    def start_table(self, history: DataFrame) -> None:
        """Create the stored tables from ``history`` unless they exist."""
        self.history.start(history)

    def batches(self, landed: DataFrame) -> DataFrame:
        """What the runs among landed rows bring to history."""
        if self.kind == "daily":
            b = daily_batches(landed, self.tracked)
        else:
            b = region_batches(landed, self.tracked).where(F.col("geo_code").isNotNull())
        return b.where(F.col("problem").isNull())

    def apply(self, micro_batch: DataFrame, epoch_id: int) -> None:
        spark = micro_batch.sparkSession
        landed = micro_batch.withColumn("run", F.col("run_id")).withColumn("epoch", F.lit(epoch_id))
        landed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run", "epoch").parquet(self.landing)
        runs = [r["run_id"] for r in micro_batch.select("run_id").distinct().collect()]
        if runs:
            rows = spark.read.schema(self.landed_schema).option("basePath", self.landing).parquet(*(f"{self.landing}/run={r}" for r in runs))
            changed = self.history.replaced(runs, self.batches(rows.select(*self.landed_schema.names)))
            self.history.store.commit(changed)

    def read(self) -> DataFrame:
        return self.history.read()


def refresh_stream(
    spark: SparkSession,
    refresh: ResponseRefresh,
    source_dir: str,
    checkpoint: str,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over ``source_dir``; returns the running query."""
    reader = spark.readStream.schema(refresh.landed_schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(source_dir).writeStream.foreachBatch(refresh.apply).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_refresh(store: HistoryStore, tracked: DataFrame) -> ResponseRefresh:
    return ResponseRefresh(RunHistory(store, "daily_history", DAILY_HISTORY, ["date"]), DAILY_RESPONSES, tracked, "daily")


def region_refresh(store: HistoryStore, tracked: DataFrame) -> ResponseRefresh:
    history = RunHistory(store, "region_history", REGION_HISTORY, ["geo_code", "month_label"])
    return ResponseRefresh(history, REGION_RESPONSES, tracked, "region")
