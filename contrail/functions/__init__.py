"""Column-level functions: cleansing rules, metric expressions and time conversions."""

from contrail.functions.cleanse import (
    bool_to_flag,
    clean_airline_name,
    clean_airport_name,
    clock_minutes,
    distance_digits,
    distance_group,
    extract_notes,
    is_missing_text,
    is_real_yyyymmdd,
    is_valid_hhmm,
    join_label,
    next_day_flag,
    normalise_code,
    operated_flights,
    parse_hhmm,
    parse_measure,
    parse_yyyymmdd,
    require_keys,
    threshold_flag,
    widen_decimal,
)

__all__ = [
    "bool_to_flag",
    "clean_airline_name",
    "clean_airport_name",
    "clock_minutes",
    "distance_digits",
    "distance_group",
    "extract_notes",
    "is_missing_text",
    "is_real_yyyymmdd",
    "is_valid_hhmm",
    "join_label",
    "next_day_flag",
    "normalise_code",
    "operated_flights",
    "parse_hhmm",
    "parse_measure",
    "parse_yyyymmdd",
    "require_keys",
    "threshold_flag",
    "widen_decimal",
]
