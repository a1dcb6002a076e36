"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from paddock.functions.columns import (
    UNKNOWN,
    clock_to_ms,
    full_name,
    parse_id,
    position_points,
    race_bucket,
    race_start_utc,
    scored_decimal,
)

__all__ = [
    "UNKNOWN",
    "clock_to_ms",
    "full_name",
    "parse_id",
    "position_points",
    "race_bucket",
    "race_start_utc",
    "scored_decimal",
]
