"""Column-level helpers: text parsers, text renderers, lap flags and report rounding."""

from pitwall.functions.flags import green_flag, is_clean_lap, is_outlap, is_pit_lap, is_stint_lap
from pitwall.functions.parsing import (
    null_sentinels,
    parse_double_keep_nan,
    parse_flag,
    parse_instant,
    parse_nullable_double,
    parse_nullable_int,
    parse_utc_wall_time,
)
from pitwall.functions.reporting import round_reported, stable_round

__all__ = [
    "green_flag",
    "is_clean_lap",
    "is_outlap",
    "is_pit_lap",
    "is_stint_lap",
    "null_sentinels",
    "parse_double_keep_nan",
    "parse_flag",
    "parse_instant",
    "parse_nullable_double",
    "parse_nullable_int",
    "parse_utc_wall_time",
    "round_reported",
    "stable_round",
]
