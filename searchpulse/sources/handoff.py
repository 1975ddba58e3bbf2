"""CSV hand-off between the extract and load steps.

The batch is written as a folder of CSV part files with a header line,
replacing whatever was at that place, and read back with an explicit schema.
Text is always quoted when it needs to be, so names with commas, quotes or
accents survive; the literal text ``NA`` stays text, an empty string stays
empty, spaces at either end stay, and NULL is written as a control character. No row-number column is written; a leading
unnamed column found on read (as written by some tools) is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# NULL is written as the control character U+0001, which typed text doesn't
# hold, so that it stays apart from the empty string and from any marker in words.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "nullValue": "\u0001",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "multiLine": "true",
}


def csv_write(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as CSV with a header."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def csv_read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a hand-off folder with ``schema``, dropping a leading unnamed column.

    The header decides whether an unnamed first column is present: the file is
    read with one extra leading string column when it is, and that column is
    dropped, so fields still bind to the schema by position.
    """
    header = spark.read.options(**CSV_OPTIONS).csv(path).columns
    if header and header[0] not in schema.fieldNames() and len(header) == len(schema.fields) + 1:
        wide = T.StructType([T.StructField("_c0", T.StringType(), True), *schema.fields])
        df = spark.read.schema(wide).options(**CSV_OPTIONS).csv(path)
        return df.drop("_c0")
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def round_trip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return what a loader reads back."""
    csv_write(df, path)
    return csv_read(df.sparkSession, path, df.schema).select(*[F.col(c) for c in df.columns])
