"""Column expressions shared by all operators. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from transitlake.functions.columns import (
    EARTH_RADIUS_KM,
    SHIFTS,
    day_key,
    decimal_text_to_double,
    haversine_km,
    instant_of_local,
    integer_text_to_long,
    is_json,
    iso_instant,
    local_stamp,
    parsed_json,
    parse_stamp,
    shift_of_day,
    ntz_epoch_seconds,
)

__all__ = [
    "EARTH_RADIUS_KM", "SHIFTS", "day_key", "decimal_text_to_double", "haversine_km",
    "instant_of_local", "integer_text_to_long", "is_json", "iso_instant", "local_stamp",
    "parse_stamp", "parsed_json", "shift_of_day", "ntz_epoch_seconds",
]
