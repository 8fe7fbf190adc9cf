"""Keys, declared schemas and column orders of every lap table.

A race is ``(series, year, round_number)``. Every window, join and grouping
in the library contains the race key, so work partitions by race and never
pulls one championship, team or driver into a single task.
"""

from __future__ import annotations

from pyspark.sql import types as T

RACE = ("series", "year", "round_number")
CAR = RACE + ("driver",)
LAP = CAR + ("lap_number",)
STINT = CAR + ("stint",)

# Raw (landed) text keys, in the feed's spelling.
RAW_RACE = ("series", "year", "round_number")
RAW_LAP = RAW_RACE + ("Driver", "LapNumber")

# Columns of the landed text table, in landing order.
RAW_COLUMNS = (
    "Time", "Driver", "DriverNumber", "LapTime", "LapNumber", "Stint",
    "PitOutTime", "PitInTime", "Sector1Time", "Sector2Time", "Sector3Time",
    "Sector1SessionTime", "Sector2SessionTime", "Sector3SessionTime",
    "SpeedI1", "SpeedI2", "SpeedFL", "SpeedST", "IsPersonalBest", "Compound",
    "TyreLife", "FreshTyre", "Team", "LapStartTime", "LapStartDate",
    "TrackStatus", "Position", "Deleted", "DeletedReason", "FastF1Generated",
    "IsAccurate", "series", "year", "round_number", "event_name",
    "session_type", "loaded_at",
)
RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS])

# Feed durations are microsecond counts; the landing job renders them as seconds.
FEED_DURATIONS = (
    "Time", "LapTime", "PitOutTime", "PitInTime", "Sector1Time", "Sector2Time",
    "Sector3Time", "Sector1SessionTime", "Sector2SessionTime",
    "Sector3SessionTime", "LapStartTime",
)
FEED_DOUBLES = ("LapNumber", "Stint", "Position", "TyreLife", "SpeedI1", "SpeedI2", "SpeedFL", "SpeedST")
FEED_BOOLEANS = ("IsPersonalBest", "FreshTyre", "Deleted", "FastF1Generated", "IsAccurate")

_FEED_TYPES = {
    **{c: T.LongType() for c in FEED_DURATIONS},
    **{c: T.DoubleType() for c in FEED_DOUBLES},
    **{c: T.BooleanType() for c in FEED_BOOLEANS},
    "LapStartDate": T.TimestampType(),
    "year": T.IntegerType(),
    "round_number": T.IntegerType(),
}
FEED_COLUMNS = (
    "Time", "Driver", "DriverNumber", "LapTime", "LapNumber", "Stint",
    "PitOutTime", "PitInTime", "Sector1Time", "Sector2Time", "Sector3Time",
    "Sector1SessionTime", "Sector2SessionTime", "Sector3SessionTime",
    "SpeedI1", "SpeedI2", "SpeedFL", "SpeedST", "IsPersonalBest", "Compound",
    "TyreLife", "FreshTyre", "Team", "LapStartTime", "LapStartDate",
    "TrackStatus", "Position", "Deleted", "DeletedReason", "FastF1Generated",
    "IsAccurate", "series", "year", "round_number", "session_type",
)
FEED_SCHEMA = T.StructType(
    [T.StructField(c, _FEED_TYPES.get(c, T.StringType())) for c in FEED_COLUMNS]
)

SESSIONS_SCHEMA = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("series", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("round_number", T.IntegerType()),
    T.StructField("session_type", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("circuit", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("scheduled_start", T.TimestampType()),
    T.StructField("scheduled_laps", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("revision", T.IntegerType()),
    T.StructField("updated_at", T.TimestampType()),
])

# Staged (typed) columns in table order.
STAGED_COLUMNS = (
    "session_time_sec", "lap_time_sec", "pit_out_time_sec", "pit_in_time_sec",
    "sector_1_time_sec", "sector_2_time_sec", "sector_3_time_sec",
    "sector_1_session_time_sec", "sector_2_session_time_sec",
    "sector_3_session_time_sec", "lap_start_time_sec", "lap_start_date",
    "driver", "driver_number", "team", "lap_number", "stint", "position",
    "speed_trap_i1", "speed_trap_i2", "speed_trap_fl", "speed_trap_st",
    "tyre_compound", "tyre_life_laps", "is_fresh_tyre", "track_status",
    "is_personal_best", "is_deleted", "deleted_reason", "is_fastf1_generated",
    "is_accurate", "series", "year", "round_number", "event_name",
    "session_type", "loaded_at",
)

SECTOR_SESSION_TIMES = (
    "sector_1_session_time_sec", "sector_2_session_time_sec", "sector_3_session_time_sec",
)

DERIVED_COLUMNS = (
    "is_green_flag_lap", "is_pit_lap", "is_outlap", "stint_lap_number", "gap_to_fastest_lap_sec",
)

# Enriched columns: staged minus sector session times, derived columns before loaded_at.
ENRICHED_COLUMNS = (
    tuple(c for c in STAGED_COLUMNS if c not in SECTOR_SESSION_TIMES and c != "loaded_at")
    + DERIVED_COLUMNS
    + ("loaded_at",)
)

# Grouping of every mart: the car in its race plus the titles carried along.
MART_GROUP = RACE + ("event_name", "driver", "team")

# Tyre compounds the project accepts as valid.
ACCEPTED_COMPOUNDS = ("SOFT", "MEDIUM", "HARD", "INTERMEDIATE", "WET")
# Seasons and session types the staged table accepts.
ACCEPTED_YEARS = (2025, 2026)
ACCEPTED_SESSION_TYPES = ("R",)
