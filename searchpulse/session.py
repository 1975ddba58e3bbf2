"""Session settings and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC days and adaptive execution (partition
# coalescing and skew-join splitting at run time).
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


#: Deletes a job's shuffle files when it ends, instead of when the driver next collects garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings in :data:`REQUIRED_CONF` to a running session."""
    for k, v in REQUIRED_CONF.items():
        spark.conf.set(k, v)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    All intermediate tables, staging tables and stream checkpoints go under it,
    so they survive the loss of any executor. It must be set on the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under :func:`work_root`."""
    return f"{work_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the shared work folder and read it back.

    Used for small aggregates that several branches of a plan read: the large
    input below them is scanned once (a single write job, unlike an RDD
    checkpoint, which computes its input a second time), and lineage is cut so
    a lost executor does not replay the whole plan. Nothing reads the shuffle files
    of that job once the table is written, so they are deleted with it.
    """
    path = f"{work_root(df.sparkSession)}/materialized/{uuid.uuid4().hex}"
    conf, before = df.sparkSession.conf, df.sparkSession.conf.get(FREE_SHUFFLES, "false")
    conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(FREE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
