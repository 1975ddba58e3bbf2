"""Column expressions shared by every job."""

from searchpulse.functions.dates import (
    day_start,
    local_day,
    month_label,
    months_back,
    run_date,
    timeframe_label,
    utc_day,
)
from searchpulse.functions.scoring import scaled_score, share_of
from searchpulse.functions.text import normalize_query, term_column_name

__all__ = [
    "day_start",
    "local_day",
    "month_label",
    "months_back",
    "run_date",
    "timeframe_label",
    "utc_day",
    "scaled_score",
    "share_of",
    "normalize_query",
    "term_column_name",
]
