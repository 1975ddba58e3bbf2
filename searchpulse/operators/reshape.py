"""Long and wide forms of per-term scores, and value checks before storage.

Scores are kept long ``(key, term, score)`` while they are computed and turned
wide (one SMALLINT column per headline term) only at the storage edge. The
term-to-column mapping is joined in Spark from ``tracked_terms``; the list of
wide columns comes from the history schema, so pivots need no discovery job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchpulse.operators.searches import bounded_broadcast
from searchpulse.operators.terms import featured_terms

SMALLINT_MIN, SMALLINT_MAX = -32768, 32767


def align_terms(
    long_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    value: str = "score",
    require_all: bool = True,
) -> DataFrame:
    """Pivot ``(keys..., column, value)`` rows into one column per term.

    With ``require_all`` a key is kept only when every listed column has a row
    for it, which is the inner join of per-term series on the key; a NULL value
    in a present row stays NULL. Keys must be unique per column (repeated
    deliveries removed first), as a pivot cannot multiply rows the way a
    chained join would.
    """
    keys, columns = list(keys), list(columns)
    wide = long_df.groupBy(*keys).pivot("column", columns).agg(
        F.first(value).alias("v"), F.count(F.lit(1)).alias("n")
    )
    out = wide
    if require_all:
        for c in columns:
            out = out.where(F.col(f"{c}_n") > 0)
    return out.select(*keys, *[F.col(f"{c}_v").alias(c) for c in columns])


def term_columns(tracked: DataFrame) -> DataFrame:
    """Headline terms with their wide column name: (term, column)."""
    return featured_terms(tracked).select("term", "column").distinct()


def check_term_columns(tracked: DataFrame) -> None:
    """Fail when two headline terms would share a column name (ignoring case),
    as their scores would silently land in one column."""
    names = term_columns(tracked)
    clash = (
        names.groupBy(F.lower("column").alias("c"))
        .agg(F.array_sort(F.collect_set("term")).alias("terms"))
        .where(F.size("terms") > 1)
        .limit(1)
        .collect()
    )
    if clash:
        raise ValueError(f"terms {clash[0]['terms']} share the column name {clash[0]['c']!r}")


def wide_to_long(
    wide: DataFrame,
    ids: Sequence[str],
    columns: Sequence[str],
    tracked: DataFrame,
) -> DataFrame:
    """One row per stored row and term column, term in display form.

    Every stored row is kept as it is (repeated keys repeat, NULLs stay), so
    the result has ``len(columns)`` times as many rows as ``wide``.
    """
    long_df = wide.unpivot(list(ids), list(columns), "column", "score")
    names = bounded_broadcast(term_columns(tracked))
    return long_df.join(names, "column", "left").drop("column")


def fits_smallint(c: str) -> F.Column:
    """True when a value is NULL or fits a SMALLINT column."""
    v = F.col(c)
    return v.isNull() | v.between(SMALLINT_MIN, SMALLINT_MAX)


def fits_length(c: str, n: int) -> F.Column:
    """True when text is NULL or at most ``n`` characters long."""
    return F.col(c).isNull() | (F.length(c) <= n)


def batch_problems(batch: DataFrame, smallint_cols: Sequence[str], lengths: dict[str, int]) -> F.Column:
    """A column holding the first reason a row cannot be stored, else NULL."""
    reason = F.lit(None).cast("string")
    for c, n in reversed(list(lengths.items())):
        reason = F.when(~fits_length(c, n), F.lit(f"{c} longer than {n} characters")).otherwise(reason)
    for c in reversed(list(smallint_cols)):
        reason = F.when(~fits_smallint(c), F.lit(f"{c} does not fit SMALLINT")).otherwise(reason)
    return reason


def to_smallints(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Cast term columns to SMALLINT (after :func:`batch_problems` found none)."""
    return df.select(*[F.col(c).cast("smallint").alias(c) if c in cols else F.col(c) for c in df.columns])


def carry_geo_code(long_df: DataFrame, first_term: str) -> DataFrame:
    """One code per region name: the one on ``first_term``'s row, kept even
    when NULL or unlike other terms' codes. Columns: geo_name, geo_code."""
    code = F.first(F.when(F.col("term") == F.lit(first_term), F.struct("geo_code")), ignorenulls=True)
    return long_df.groupBy("geo_name").agg(code.alias("c")).select("geo_name", F.col("c.geo_code").alias("geo_code"))


def map_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select source fields under target column names, in mapping order.

    Extra fields are ignored and a missing field fails, so a batch always
    binds to the table by name before a positional insert.
    """
    missing = [src for src in mapping if src not in df.columns]
    if missing:
        raise ValueError(f"batch lacks fields {missing}")
    return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()])


def conform_types(df: DataFrame, smallint_cols: Sequence[str], lengths: dict[str, int]) -> DataFrame:
    """Cast to the stored types, failing the batch when a value does not fit.

    Scores must fit SMALLINT and texts their declared length (in characters);
    the check runs inside the plan with ``raise_error``, so a misfit value
    fails the job writing the batch before anything is committed.
    """
    problem = batch_problems(df, smallint_cols, lengths)
    checked = df.withColumn("_problem", problem)
    checked = checked.withColumn(
        "_ok", F.when(F.col("_problem").isNull(), F.lit(True)).otherwise(F.raise_error(F.col("_problem")))
    )
    return to_smallints(checked.where(F.col("_ok")).drop("_problem", "_ok"), smallint_cols)


def align_by_join(series: Sequence[DataFrame], key: str, null_safe: bool = True) -> DataFrame:
    """Inner-join per-term frames (``key`` plus one value column each) one
    after another. Repeated keys multiply and, with ``null_safe``, NULL keys
    match each other, as a chained merge of indexed frames does."""
    out = series[0]
    for s in series[1:]:
        if null_safe:
            right = s.withColumnRenamed(key, "_k")
            out = out.join(right, out[key].eqNullSafe(right["_k"])).drop("_k")
        else:
            out = out.join(s, key)
    return out


def align_by_date(long_df: DataFrame, columns: Sequence[str], value: str = "score") -> DataFrame:
    """Per-term daily series ``(date, column, value)`` side by side, keeping
    only dates that every listed term has (an inner join on date)."""
    return align_terms(long_df, ["date"], columns, value, require_all=True)


def align_by_region(
    long_df: DataFrame, columns: Sequence[str], first_term: str, value: str = "score"
) -> DataFrame:
    """Per-term regional slices ``(geo_name, geo_code, term, column, value)``
    side by side by region name, keeping names every listed term has; the code
    is the one on ``first_term``'s row. Columns: geo_name, geo_code, columns..."""
    wide = align_terms(long_df, ["geo_name"], columns, value, require_all=True)
    codes = carry_geo_code(long_df, first_term)
    return wide.join(codes, "geo_name", "left").select("geo_name", "geo_code", *columns)
