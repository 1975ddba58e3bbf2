"""Term lists drawn from ``tracked_terms``.

Every list has two columns: ``query``, the matching form that search texts are
compared with, and ``term``, the name reported in results. Some lists report
the display form ("Brisa Olmedal"), others the matching form itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchpulse.functions.text import normalize_query, term_column_name


def tracked_texts(tracked: DataFrame) -> DataFrame:
    """Every distinct matching form of a tracked term, reported as itself."""
    q = normalize_query("term")
    return tracked.where(F.col("term").isNotNull()).select(q.alias("query"), q.alias("term")).distinct()


def featured_terms(tracked: DataFrame) -> DataFrame:
    """The headline terms in display form, with matching form and column name."""
    return (
        tracked.where(F.col("featured") & F.col("term").isNotNull())
        .select(
            normalize_query("term").alias("query"),
            F.col("term"),
            term_column_name("term").alias("column"),
        )
        .distinct()
    )


def group_terms(tracked: DataFrame, group: str | None = None) -> DataFrame:
    """Featured terms with a compare group, or those of one given group."""
    t = tracked.where(F.col("featured") & F.col("compare_group").isNotNull())
    if group is not None:
        t = t.where(F.col("compare_group") == F.lit(group))
    return t.select(
        "compare_group",
        normalize_query("term").alias("query"),
        F.col("term"),
        term_column_name("term").alias("column"),
    ).distinct()
