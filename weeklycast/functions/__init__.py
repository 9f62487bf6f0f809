"""Column expressions shared by the jobs; all run inside Spark's generated code, none in Python."""

from weeklycast.functions.dates import (
    calendar_parts,
    day_of_week,
    parse_iso_date,
    parse_us_date,
    week_start,
)
from weeklycast.functions.noise import gap_noise, uniform_noise
from weeklycast.functions.sums import exact_sum, from_units, money_units

__all__ = [
    "calendar_parts",
    "day_of_week",
    "exact_sum",
    "from_units",
    "gap_noise",
    "money_units",
    "parse_iso_date",
    "parse_us_date",
    "week_start",
]
