"""Column expressions shared by the operators: dates, look-back windows, labels, counts."""

from repopulse.functions.columns import (
    LABEL_COLORS,
    MICROS_PER_DAY,
    label_color,
    label_names,
    packed_sha,
    parse_count,
    utc_date,
    within_lookback,
)

__all__ = [
    "LABEL_COLORS",
    "MICROS_PER_DAY",
    "label_color",
    "label_names",
    "packed_sha",
    "parse_count",
    "utc_date",
    "within_lookback",
]
