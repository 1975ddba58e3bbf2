"""The interest index: a share of searches scaled to a peak of 100.

share = part / whole (0 when the whole is 0 or missing)
score = floor(100 * share / peak + 0.5), or 0 when the peak is 0

Everything is computed in doubles in this exact order, then rounded half up
before the cast, so that other engines computing the same formula agree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def share_of(part: str | Column, whole: str | Column) -> Column:
    """part / whole as a double, 0 when whole is 0 or NULL."""
    p = F.coalesce(_col(part), F.lit(0)).cast("double")
    w = _col(whole).cast("double")
    return F.when(w > 0, p / w).otherwise(F.lit(0.0))


def scaled_score(share: str | Column, peak: str | Column) -> Column:
    """0-100 score of a share against the largest share, as SMALLINT."""
    s, p = _col(share), _col(peak)
    raw = F.floor(F.lit(100.0) * s / p + F.lit(0.5))
    return F.when(p > 0, raw).otherwise(F.lit(0)).cast("smallint")
