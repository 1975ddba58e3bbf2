"""History tables with staging twins, kept as catalog tables over Parquet.

Each history table points at an immutable snapshot folder. A load never
rewrites the folder it reads: it computes the new table into a fresh folder
and then repoints the catalog table at it (``ALTER TABLE ... SET LOCATION``),
which is the single visible change. Until then readers see the old snapshot,
so a load that fails at any step leaves history as it was. Staging is emptied
at the start of a load (leftovers of a failed load are discarded) and again
once the new snapshot is published.

History tables here are narrow and keyed by day or by region and month, so
their size grows with calendar time, not with search volume; rewriting a full
snapshot per load stays cheap at any log size.

The root also holds a list of commits. A commit names the new snapshot of one or
more tables, and the loads that made them, in one file, so all of it lasts or none.
A store opened later on the same root, in any session, goes on from the last commit.
"""

from __future__ import annotations

import time
import uuid
import warnings
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from searchpulse.operators.upsert import delete_matching, insert_all


#: What is logged of a load, and the list of commits: snapshots of tables, and loads.
LOAD_LOG = T.StructType([
    T.StructField("as_of", T.DateType()), T.StructField("process", T.StringType()), T.StructField("status", T.StringType()),
    *(T.StructField(c, T.LongType()) for c in ("staged", "deleted", "kept", "total")),
])
SNAPSHOTS = T.StructType([T.StructField("at", T.LongType()), T.StructField("table", T.StringType()), T.StructField("path", T.StringType())])
COMMITS = T.StructType([*SNAPSHOTS, *LOAD_LOG])


@dataclass
class LoadCounts:
    """Row counts of one keyed load."""

    staged: int
    deleted: int
    kept: int
    total: int


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class HistoryStore:
    """History and staging tables of one catalog database under ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or f"history_{uuid.uuid4().hex[:10]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/_db/{uuid.uuid4().hex[:12]}'")

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def staging_name(self, table: str) -> str:
        return self.name(f"{table}_staging")

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def _commits(self) -> DataFrame | None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/_commits")
        if not path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path):
            return None
        return self.spark.read.schema(COMMITS).json(f"{self.root}/_commits")

    def latest_snapshot(self, table: str) -> str | None:
        """The folder committed last for a table under this root, if any."""
        commits = self._commits()
        newest = commits and commits.where(F.col("table") == table).orderBy(F.desc("at")).first()
        return newest["path"] if newest else None

    def load_log(self) -> DataFrame:
        """Every logged load: as_of, process, status and its row counts."""
        commits = self._commits()
        rows = self.spark.createDataFrame([], COMMITS) if commits is None else commits
        return rows.where("process IS NOT NULL").select(*LOAD_LOG.names)

    def write_snapshot(self, table: str, rows: DataFrame, sort_by: Sequence[str] = ()) -> str:
        """Write rows for a table into a fresh folder, which :meth:`commit` can make its content."""
        path = f"{self.root}/{table}/snapshot-{uuid.uuid4().hex[:12]}"
        (rows.sortWithinPartitions(*sort_by) if sort_by else rows).write.parquet(path)
        return path

    def _switch(self, table: str, path: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{path}'")
        self.spark.catalog.refreshTable(f"{self.database}.{table}")

    def commit(self, snapshots: dict[str, str], loads: DataFrame | None = None) -> None:
        """Make written snapshots the content of their tables, and log ``loads``, all together.

        Tables are switched first. The commit lasts once its file is in the list; if
        that fails, the tables are switched back, and a store opened later sees neither.
        """
        now, before = time.time_ns(), {}
        rows = self.spark.createDataFrame([(now, t, p) for t, p in snapshots.items()], SNAPSHOTS)
        if loads is not None:
            rows = rows.unionByName(loads.select(F.lit(now).alias("at"), *LOAD_LOG.names), allowMissingColumns=True)
        try:
            for table, path in snapshots.items():
                place = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}").where("col_name = 'Location'").first()
                before[table] = place["data_type"]
                self._switch(table, path)
            rows.coalesce(1).write.mode("append").json(f"{self.root}/_commits")
        except Exception:
            for table, path in before.items():
                self._switch(table, path)
            raise

    def ensure(self, table: str, schema: T.StructType, initial: DataFrame | None = None) -> None:
        """Create the history table and its staging twin if missing.

        A history table that was committed under this root before is opened as it
        was left. A new one starts from ``initial`` (rows kept as they are).
        """
        if not self.exists(table):
            stored = path = self.latest_snapshot(table)
            if stored is None:
                rows = initial if initial is not None else self.spark.createDataFrame([], schema)
                path = self.write_snapshot(table, rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]))
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({_ddl(schema)}) USING parquet LOCATION '{path}'"
            )
            if stored is None:
                self.commit({table: path})
        # Staging is a managed table of the database (under ``root``), so it
        # can be truncated.
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.staging_name(table)} ({_ddl(schema)}) USING parquet")

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def read_staging(self, table: str) -> DataFrame:
        return self.spark.table(self.staging_name(table))

    def stage_append(self, table: str, batch: DataFrame) -> None:
        """Append the batch to staging, binding columns by the table's order."""
        cols = self.read_staging(table).columns
        batch.select(*cols).write.insertInto(self.staging_name(table))

    def clear_staging(self, table: str) -> None:
        """Remove every staging row and keep the table."""
        self.spark.sql(f"TRUNCATE TABLE {self.staging_name(table)}")

    def publish(self, table: str, rows: DataFrame, sort_by: Sequence[str] = ()) -> None:
        """Write ``rows`` as a new snapshot and repoint the table at it."""
        self.commit({table: self.write_snapshot(table, rows.select(*self.read(table).columns), sort_by)})

    def load(self, table: str, batch: DataFrame, keys: Sequence[str], sort_by: Sequence[str] = ()) -> LoadCounts:
        """Stage ``batch``, replace history rows matching it on ``keys`` with it,
        publish, and empty staging. Returns the row counts of the load."""
        self.clear_staging(table)
        self.stage_append(table, batch)
        staged = self.read_staging(table)
        # The counts are observed while the new snapshot is written, so the
        # load reads history and staging once instead of once per count.
        seen = {name: Observation(name) for name in ("before", "kept", "staged")}

        def counted(df: DataFrame, name: str) -> DataFrame:
            return df.observe(seen[name], F.count(F.lit(1)).alias("n"))

        history = counted(self.read(table), "before")
        kept_rows = counted(delete_matching(history, staged, keys), "kept")
        self.publish(table, insert_all(kept_rows, counted(staged, "staged")), sort_by)
        try:
            self.clear_staging(table)
        except Exception as e:  # history has changed by now; the next load empties staging first
            warnings.warn(f"staging of {table} was not emptied: {e}")
        before, kept, n_staged = (seen[k].get["n"] for k in ("before", "kept", "staged"))
        return LoadCounts(staged=n_staged, deleted=before - kept, kept=kept, total=kept + n_staged)


def clustered_write(
    df: DataFrame,
    path: str,
    distribute_by: Sequence[str],
    sort_by: Sequence[str],
    partition_by: Sequence[str] = (),
) -> None:
    """Write ``df`` with rows of one key together and sorted within files.

    Rows are hash-distributed by ``distribute_by`` (one writer per key group),
    sorted by ``sort_by`` inside each file, and optionally laid out in
    ``partition_by`` folders so readers prune whole partitions.
    """
    out = df.repartition(*[F.col(c) for c in distribute_by]).sortWithinPartitions(*sort_by)
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def ensure_tables(store: HistoryStore, table: str, schema: T.StructType, initial: DataFrame | None = None) -> None:
    """Create a history table and its staging twin when missing; existing rows
    are left as they are."""
    store.ensure(table, schema, initial)
