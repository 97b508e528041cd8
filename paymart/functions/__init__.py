"""Column expressions shared by the jobs: dates, money and text rules."""

from paymart.functions.dates import (
    as_date,
    business_day,
    business_day_col,
    date_range,
    day_of,
    day_of_year,
    format_day,
    midnight,
    parse_day,
    partition_day,
    round_to_second,
    within_days,
)
from paymart.functions.money import (
    convert_amount,
    default_rate,
    ratio_half_up,
    to_cents,
    to_rate,
)
from paymart.functions.text import char_length, too_long

__all__ = [
    "as_date",
    "business_day",
    "business_day_col",
    "char_length",
    "convert_amount",
    "date_range",
    "day_of",
    "day_of_year",
    "default_rate",
    "format_day",
    "midnight",
    "parse_day",
    "partition_day",
    "ratio_half_up",
    "round_to_second",
    "to_cents",
    "to_rate",
    "too_long",
    "within_days",
]
