"""Column expressions: each function returns a ``Column`` built only from Spark's own functions."""

from ticketlens.functions.clock import (
    clock_hour,
    clock_hour_compat,
    time_of_day_bin,
    time_of_day_bin_compat,
)
from ticketlens.functions.columns import as_col, bucketize
from ticketlens.functions.dates import (
    day_start_micros,
    in_year,
    issue_day,
    season,
    season_compat,
    utc_date,
    weekday,
    year_text_range,
)

__all__ = [
    "as_col", "bucketize", "clock_hour", "clock_hour_compat", "time_of_day_bin",
    "time_of_day_bin_compat", "issue_day", "in_year", "year_text_range", "season",
    "season_compat", "utc_date", "day_start_micros", "weekday",
]
