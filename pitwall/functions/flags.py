"""Lap flags derived from timing columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Track-status digits that neutralise a lap: 2 yellow, 3 and 4 safety car,
# 5 red flag, 6 virtual safety car, 7 virtual safety car ending.
NEUTRALISING_STATUS_DIGITS = "234567"


def green_flag(track_status: Column | str) -> Column:
    """True when the status text holds none of the neutralising digits.

    Unknown text such as ``''`` or ``nan`` is green; a NULL status gives NULL.
    """
    c = F.col(track_status) if isinstance(track_status, str) else track_status
    return ~c.rlike(f"[{NEUTRALISING_STATUS_DIGITS}]")


def is_pit_lap(pit_in_time: Column | str = "pit_in_time_sec") -> Column:
    """The lap ends in the pit lane: a pit-in time exists. Never NULL."""
    c = F.col(pit_in_time) if isinstance(pit_in_time, str) else pit_in_time
    return c.isNotNull()


def is_outlap(pit_out_time: Column | str = "pit_out_time_sec") -> Column:
    """The lap starts in the pit lane: a pit-out time exists. Never NULL."""
    c = F.col(pit_out_time) if isinstance(pit_out_time, str) else pit_out_time
    return c.isNotNull()


def is_clean_lap() -> Column:
    """Timed, accurate, green-flag lap that is neither an in-lap nor an out-lap.

    A NULL flag makes the condition NULL, which a filter treats as false.
    """
    return (
        F.col("is_green_flag_lap")
        & F.col("is_accurate")
        & F.col("lap_time_sec").isNotNull()
        & ~F.col("is_pit_lap")
        & ~F.col("is_outlap")
    )


def is_stint_lap() -> Column:
    """Timed lap with a known compound that is neither an in-lap nor an out-lap."""
    return (
        F.col("lap_time_sec").isNotNull()
        & F.col("tyre_compound").isNotNull()
        & ~F.col("is_pit_lap")
        & ~F.col("is_outlap")
    )
