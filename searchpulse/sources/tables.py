"""Readers for the input tables, always with an explicit schema.

A folder holds one Parquet dataset per table (``<base>/<name>.parquet``).
Reading with a declared schema avoids a schema-inference pass over the files
and makes a drifted file fail loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The ten headline terms' column names in the wide history tables, in order.
FEATURED_COLUMNS = [
    "brisa_olmedal",
    "teo_quintarra",
    "ruperto_vascal",
    "nilda_farru",
    "gael_marquino",
    "oriana_del_vesco",
    "fermin_tollarde",
    "ciro_baldenquer",
    "vera_sotomilla",
    "ulises_prandoval",
]


def _fields(*pairs: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


SEARCH_LOG = _fields(
    ("event_id", T.LongType()),
    ("event_ts", T.TimestampType()),
    ("received_ts", T.TimestampType()),
    ("query_text", T.StringType()),
    ("country", T.StringType()),
    ("region_code", T.StringType()),
    ("city_code", T.StringType()),
    ("category", T.IntegerType()),
    ("session_id", T.LongType()),
    ("device", T.StringType()),
)

TRACKED_TERMS = _fields(
    ("term_id", T.LongType()),
    ("term", T.StringType()),
    ("category", T.IntegerType()),
    ("featured", T.BooleanType()),
    ("compare_group", T.StringType()),
    ("added_on", T.DateType()),
    ("retired_on", T.DateType()),
)

REGIONS = _fields(
    ("geo_code", T.StringType()),
    ("geo_name", T.StringType()),
    ("country_code", T.StringType()),
    ("level", T.StringType()),
    ("parent_code", T.StringType()),
)

DAILY_RESPONSES = _fields(
    ("run_id", T.LongType()),
    ("run_date", T.DateType()),
    ("term", T.StringType()),
    ("geo", T.StringType()),
    ("category", T.IntegerType()),
    ("timeframe", T.StringType()),
    ("date", T.DateType()),
    ("score", T.IntegerType()),
    ("is_partial", T.BooleanType()),
    ("fetched_at", T.TimestampType()),
)

REGION_RESPONSES = _fields(
    ("run_id", T.LongType()),
    ("run_date", T.DateType()),
    ("term", T.StringType()),
    ("geo", T.StringType()),
    ("category", T.IntegerType()),
    ("resolution", T.StringType()),
    ("timeframe", T.StringType()),
    ("geo_name", T.StringType()),
    ("geo_code", T.StringType()),
    ("score", T.IntegerType()),
    ("fetched_at", T.TimestampType()),
)


def daily_history_schema(columns: list[str] | None = None) -> T.StructType:
    """``date`` then one SMALLINT per term column."""
    cols = FEATURED_COLUMNS if columns is None else columns
    return _fields(("date", T.DateType()), *[(c, T.ShortType()) for c in cols])


def region_history_schema(columns: list[str] | None = None) -> T.StructType:
    """``geo_name``, ``geo_code``, one SMALLINT per term, ``month_label``."""
    cols = FEATURED_COLUMNS if columns is None else columns
    return _fields(
        ("geo_name", T.StringType()),
        ("geo_code", T.StringType()),
        *[(c, T.ShortType()) for c in cols],
        ("month_label", T.StringType()),
    )


DAILY_HISTORY = daily_history_schema()
REGION_HISTORY = region_history_schema()

SCHEMAS: dict[str, T.StructType] = {
    "search_log": SEARCH_LOG,
    "tracked_terms": TRACKED_TERMS,
    "regions": REGIONS,
    "daily_responses": DAILY_RESPONSES,
    "region_responses": REGION_RESPONSES,
    "daily_history": DAILY_HISTORY,
    "region_history": REGION_HISTORY,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table of ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
