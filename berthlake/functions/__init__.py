"""Column helpers: parsing published text into typed values."""

from berthlake.functions.parsing import (
    MONTHS,
    TIMESTAMP_PATTERN,
    decimal_comma,
    hours_between,
    month_number,
    occupancy_day,
    parse_duration,
    parse_number,
    parse_timestamp,
    parse_weight,
    timestamp_month,
    timestamp_year,
    to_int,
)

__all__ = [
    "MONTHS", "TIMESTAMP_PATTERN", "decimal_comma", "hours_between", "month_number",
    "occupancy_day", "parse_duration", "parse_number", "parse_timestamp", "parse_weight",
    "timestamp_month", "timestamp_year", "to_int",
]
