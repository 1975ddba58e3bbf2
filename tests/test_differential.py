"""Loads and alignment against other engines' semantics, and the laws of the
interest score, on the tables and on small rows made up for each test."""

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from searchpulse.operators.reshape import align_by_join
from searchpulse.operators.upsert import upsert
from searchpulse.plans import jobs
from searchpulse.sources.tables import DAILY_HISTORY, FEATURED_COLUMNS, REGION_HISTORY, Tables

from .compare import assert_same_rows, duck_rows, spark_rows
from .conftest import data_dir


def _batch(spark, history, keys, schema):
    """A batch taken from history rows (scores changed), with one row
    repeated and one row whose key has a NULL part, made up for the test."""
    rows = history.where(F.col(keys[0]).isNotNull()).orderBy(*keys).limit(5)
    rows = rows.select(*[F.lit(42).cast("smallint").alias(c) if c in FEATURED_COLUMNS else F.col(c) for c in history.columns])
    repeated = rows.limit(1)
    null_key = rows.limit(1).withColumn(keys[-1], F.lit(None).cast(schema[keys[-1]].dataType))
    return rows.unionByName(repeated).unionByName(null_key)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("table,keys,schema", [
    ("daily_history", ["date"], DAILY_HISTORY),
    ("region_history", ["geo_code", "month_label"], REGION_HISTORY),
])
def test_upsert_equals_delete_using_then_insert(spark, folder, table, keys, schema):
    t = Tables(spark, data_dir(folder))
    history = getattr(t, table)
    batch = _batch(spark, history, keys, schema)
    got = upsert(history, batch, keys)
    con = duckdb.connect()
    h_df, b_df = history.toPandas(), batch.toPandas()
    con.register("h_src", h_df)
    con.register("b_src", b_df)
    con.execute("CREATE TABLE h AS SELECT * FROM h_src")
    con.execute("CREATE TABLE b AS SELECT * FROM b_src")
    match = " AND ".join(f"h.{k} = b.{k}" for k in keys)
    con.execute(f"DELETE FROM h USING b WHERE {match}")
    con.execute("INSERT INTO h SELECT * FROM b")
    want = duck_rows(con, "SELECT * FROM h", got.columns)
    assert_same_rows(spark_rows(got), want, f"{table}@{folder}")


def test_chained_alignment_equals_pandas_merge(spark):
    # Made-up per-term series with a repeated key and NULL keys on both sides.
    a = [(1, 10), (2, 20), (2, 21), (None, 30), (4, 40)]
    b = [(2, 200), (None, 300), (None, 301), (3, 310), (4, 400)]
    sa = spark.createDataFrame(a, "k int, x int")
    sb = spark.createDataFrame(b, "k int, y int")
    def order(t):
        return tuple((v is not None, v if v is not None else 0) for v in t)

    got = sorted(((r.k, r.x, r.y) for r in align_by_join([sa, sb], "k").collect()), key=order)
    pa = pd.DataFrame(a, columns=["k", "x"]).astype({"k": "Int64"})
    pb = pd.DataFrame(b, columns=["k", "y"]).astype({"k": "Int64"})
    merged = pa.merge(pb, on="k")
    want = sorted(
        ((None if pd.isna(k) else int(k), int(x), int(y)) for k, x, y in merged.itertuples(index=False)), key=order
    )
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scores_lie_in_range_and_each_term_peaks_at_100(spark, folder):
    df = jobs.interest_over_time_job(spark, data_dir(folder))
    stats = df.groupBy("term").agg(F.min("score").alias("lo"), F.max("score").alias("hi")).collect()
    assert stats
    assert all(r.lo >= 0 and r.hi == 100 for r in stats)
