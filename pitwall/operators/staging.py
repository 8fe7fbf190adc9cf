"""Staging: type the landed text laps.

``staged_laps`` is a single projection over the raw table: no shuffle, no
row dropped. ``raw_parse_quarantine`` finds rows whose text a strict parse
would reject, so a pipeline can set them aside instead of failing a whole run.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.parsing import (
    is_decimal_text,
    is_integer_text,
    null_sentinels,
    parse_double_keep_nan,
    parse_flag,
    parse_instant,
    parse_nullable_double,
    parse_nullable_int,
    parse_utc_wall_time,
)
from pitwall.functions.reporting import reported_sql
from pitwall.schemas import RAW_COLUMNS

# Raw duration and speed columns and the staged names they parse into.
NULLABLE_DOUBLES = {
    "LapTime": "lap_time_sec",
    "PitOutTime": "pit_out_time_sec",
    "PitInTime": "pit_in_time_sec",
    "Sector1Time": "sector_1_time_sec",
    "Sector2Time": "sector_2_time_sec",
    "Sector3Time": "sector_3_time_sec",
    "Sector1SessionTime": "sector_1_session_time_sec",
    "Sector2SessionTime": "sector_2_session_time_sec",
    "Sector3SessionTime": "sector_3_session_time_sec",
    "LapStartTime": "lap_start_time_sec",
    "SpeedI1": "speed_trap_i1",
    "SpeedI2": "speed_trap_i2",
    "SpeedFL": "speed_trap_fl",
    "SpeedST": "speed_trap_st",
}
NULLABLE_INTS = {
    "LapNumber": "lap_number",
    "Stint": "stint",
    "Position": "position",
    "TyreLife": "tyre_life_laps",
}
FLAGS = {
    "FreshTyre": "is_fresh_tyre",
    "IsPersonalBest": "is_personal_best",
    "Deleted": "is_deleted",
    "FastF1Generated": "is_fastf1_generated",
    "IsAccurate": "is_accurate",
}
# Missing-value tokens per text column: compound drops nan/None, deleted reason nan/''.
COMPOUND_MISSING = ("nan", "None")
DELETED_REASON_MISSING = ("nan", "")


def staged_laps(raw: DataFrame) -> DataFrame:
    """Type every landed text lap; one output row per input row, in staged column order."""
    d = {v: parse_nullable_double(k) for k, v in NULLABLE_DOUBLES.items()}
    i = {v: parse_nullable_int(k) for k, v in NULLABLE_INTS.items()}
    b = {v: parse_flag(k) for k, v in FLAGS.items()}
    return raw.select(
        parse_double_keep_nan("Time").alias("session_time_sec"),
        d["lap_time_sec"].alias("lap_time_sec"),
        d["pit_out_time_sec"].alias("pit_out_time_sec"),
        d["pit_in_time_sec"].alias("pit_in_time_sec"),
        d["sector_1_time_sec"].alias("sector_1_time_sec"),
        d["sector_2_time_sec"].alias("sector_2_time_sec"),
        d["sector_3_time_sec"].alias("sector_3_time_sec"),
        d["sector_1_session_time_sec"].alias("sector_1_session_time_sec"),
        d["sector_2_session_time_sec"].alias("sector_2_session_time_sec"),
        d["sector_3_session_time_sec"].alias("sector_3_session_time_sec"),
        d["lap_start_time_sec"].alias("lap_start_time_sec"),
        parse_utc_wall_time("LapStartDate").alias("lap_start_date"),
        F.col("Driver").alias("driver"),
        F.col("DriverNumber").alias("driver_number"),
        F.col("Team").alias("team"),
        i["lap_number"].alias("lap_number"),
        i["stint"].alias("stint"),
        i["position"].alias("position"),
        d["speed_trap_i1"].alias("speed_trap_i1"),
        d["speed_trap_i2"].alias("speed_trap_i2"),
        d["speed_trap_fl"].alias("speed_trap_fl"),
        d["speed_trap_st"].alias("speed_trap_st"),
        null_sentinels("Compound", COMPOUND_MISSING).alias("tyre_compound"),
        i["tyre_life_laps"].alias("tyre_life_laps"),
        b["is_fresh_tyre"].alias("is_fresh_tyre"),
        F.col("TrackStatus").alias("track_status"),
        b["is_personal_best"].alias("is_personal_best"),
        b["is_deleted"].alias("is_deleted"),
        null_sentinels("DeletedReason", DELETED_REASON_MISSING).alias("deleted_reason"),
        b["is_fastf1_generated"].alias("is_fastf1_generated"),
        b["is_accurate"].alias("is_accurate"),
        F.col("series"),
        F.col("year").cast("int").alias("year"),
        F.col("round_number").cast("int").alias("round_number"),
        F.col("event_name"),
        F.col("session_type"),
        parse_instant("loaded_at").alias("loaded_at"),
    )


# Raw columns a strict parse reads as numbers that may be NaN.
_NAN_ALLOWED = ("Time",) + tuple(NULLABLE_DOUBLES)
# Raw columns read as truncated integers; only lowercase 'nan' means missing.
_NAN_LOWER_ONLY = tuple(NULLABLE_INTS)
_INTEGER_TEXT = ("year", "round_number")


def parse_problems(raw: DataFrame):
    """One Column per raw column that a strict parse reads, true when its text would be rejected."""
    problems = {}
    for c in _NAN_ALLOWED:
        problems[c] = ~(F.col(c).isin("nan", "NaN") | is_decimal_text(c))
    for c in _NAN_LOWER_ONLY:
        problems[c] = ~((F.col(c) == "nan") | is_decimal_text(c))
    for c in _INTEGER_TEXT:
        problems[c] = ~is_integer_text(c)
    problems["loaded_at"] = F.col("loaded_at").try_cast("timestamp").isNull()
    # NULL text is as unparseable as bad text.
    return {c: F.coalesce(p, F.lit(True)) for c, p in problems.items()}


def fits_integer(c: str):
    """The text is no number or one that an integer column can hold."""
    number = F.col(c).try_cast("double")
    return number.isNull() | F.isnan(number) | (F.abs(number) < 2**31)


def bad_columns(raw: DataFrame, sized: bool = False):
    """Comma-joined names of the failing raw columns, in raw column order ('' when none fail).

    With sized, numbers too large for their integer column fail too.
    """
    problems = parse_problems(raw)
    if sized:
        problems |= {c: problems[c] | ~fits_integer(c) for c in _NAN_LOWER_ONLY + _INTEGER_TEXT}
    ordered = [c for c in RAW_COLUMNS if c in problems]
    return F.concat_ws(",", *[F.when(problems[c], F.lit(c)) for c in ordered])


def raw_parse_quarantine(raw: DataFrame) -> DataFrame:
    """Raw rows a strict parse would reject, with the failing column names."""
    return (
        raw.withColumn("bad_columns", bad_columns(raw))
        .where(F.col("bad_columns") != "")
        .select("series", "year", "round_number", "Driver", "LapNumber", "loaded_at", "bad_columns")
    )


_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _all_match(columns, token: str):
    """True when every listed column's text matches ``token``, tested with one regex."""
    joined = F.concat_ws("\u0001", *[F.coalesce(F.col(c), F.lit("\u0002")) for c in columns])
    return joined.rlike(f"^({token})(\u0001({token})){{{len(columns) - 1}}}$")


def parseable():
    """True when a strict parse accepts every column of the row and its integers are not too large.

    The columns are checked in four grouped tests rather than one test per
    column, which keeps the staging stage's generated code small.
    """
    return (
        _all_match(_NAN_ALLOWED, f"nan|NaN|{_DECIMAL}")
        & _all_match(_NAN_LOWER_ONLY, f"nan|{_DECIMAL}")
        & _all_match(_INTEGER_TEXT, r"[+-]?[0-9]+")
        & F.col("loaded_at").try_cast("timestamp").isNotNull()
        & reduce(and_, map(fits_integer, _NAN_LOWER_ONLY + _INTEGER_TEXT))
    )


def split_parseable(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into (good, bad): good rows go on to staging, bad rows to quarantine.

    Bad rows carry ``bad_columns``, the names of the columns that failed.
    """
    ok = parseable()
    good = raw.where(ok)
    bad = raw.where(~ok).withColumn("bad_columns", bad_columns(raw, sized=True))
    return good, bad


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB, over a view named raw_laps) stating what staging returns.


def _sql_nullable_double(c: str) -> str:
    return f"CASE WHEN isnan(CAST(\"{c}\" AS DOUBLE)) THEN NULL ELSE CAST(\"{c}\" AS DOUBLE) END"


def _sql_nullable_int(c: str) -> str:
    return f"CAST(trunc(CAST(NULLIF(\"{c}\", 'nan') AS DOUBLE)) AS INTEGER)"


def _sql_flag(c: str) -> str:
    return f"CASE \"{c}\" WHEN 'True' THEN true WHEN 'False' THEN false END"


STAGED_CTE = f"""staged AS (
  SELECT
    CAST("Time" AS DOUBLE) AS session_time_sec,
    {_sql_nullable_double("LapTime")} AS lap_time_sec,
    {_sql_nullable_double("PitOutTime")} AS pit_out_time_sec,
    {_sql_nullable_double("PitInTime")} AS pit_in_time_sec,
    {_sql_nullable_double("Sector1Time")} AS sector_1_time_sec,
    {_sql_nullable_double("Sector2Time")} AS sector_2_time_sec,
    {_sql_nullable_double("Sector3Time")} AS sector_3_time_sec,
    {_sql_nullable_double("Sector1SessionTime")} AS sector_1_session_time_sec,
    {_sql_nullable_double("Sector2SessionTime")} AS sector_2_session_time_sec,
    {_sql_nullable_double("Sector3SessionTime")} AS sector_3_session_time_sec,
    {_sql_nullable_double("LapStartTime")} AS lap_start_time_sec,
    CASE WHEN "LapStartDate" <> 'NaT' THEN TRY_CAST("LapStartDate" AS TIMESTAMP) END AS lap_start_date,
    "Driver" AS driver,
    "DriverNumber" AS driver_number,
    "Team" AS team,
    {_sql_nullable_int("LapNumber")} AS lap_number,
    {_sql_nullable_int("Stint")} AS stint,
    {_sql_nullable_int("Position")} AS position,
    {_sql_nullable_double("SpeedI1")} AS speed_trap_i1,
    {_sql_nullable_double("SpeedI2")} AS speed_trap_i2,
    {_sql_nullable_double("SpeedFL")} AS speed_trap_fl,
    {_sql_nullable_double("SpeedST")} AS speed_trap_st,
    CASE WHEN "Compound" NOT IN ('nan', 'None') THEN "Compound" END AS tyre_compound,
    {_sql_nullable_int("TyreLife")} AS tyre_life_laps,
    {_sql_flag("FreshTyre")} AS is_fresh_tyre,
    "TrackStatus" AS track_status,
    {_sql_flag("IsPersonalBest")} AS is_personal_best,
    {_sql_flag("Deleted")} AS is_deleted,
    CASE WHEN "DeletedReason" NOT IN ('nan', '') THEN "DeletedReason" END AS deleted_reason,
    {_sql_flag("FastF1Generated")} AS is_fastf1_generated,
    {_sql_flag("IsAccurate")} AS is_accurate,
    series,
    CAST(year AS INTEGER) AS year,
    CAST(round_number AS INTEGER) AS round_number,
    event_name,
    session_type,
    timezone('UTC', CAST(loaded_at AS TIMESTAMPTZ)) AS loaded_at
  FROM raw_laps
)"""

STAGED_DOUBLES = ["session_time_sec"] + list(NULLABLE_DOUBLES.values())

STAGED_LAPS_SQL = reported_sql(f"WITH {STAGED_CTE} SELECT * FROM staged", STAGED_DOUBLES)

_DECIMAL_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _sql_problem(c: str) -> str:
    if c in _NAN_ALLOWED:
        ok = f"(\"{c}\" IN ('nan', 'NaN') OR regexp_full_match(\"{c}\", '{_DECIMAL_RE}'))"
    elif c in _NAN_LOWER_ONLY:
        ok = f"(\"{c}\" = 'nan' OR regexp_full_match(\"{c}\", '{_DECIMAL_RE}'))"
    elif c in _INTEGER_TEXT:
        ok = f"regexp_full_match(\"{c}\", '^[+-]?[0-9]+$')"
    else:
        ok = f"TRY_CAST(\"{c}\" AS TIMESTAMPTZ) IS NOT NULL"
    return f"CASE WHEN coalesce({ok}, false) THEN NULL ELSE '{c}' END"


_PROBLEM_COLUMNS = [c for c in RAW_COLUMNS if c in _NAN_ALLOWED + _NAN_LOWER_ONLY + _INTEGER_TEXT + ("loaded_at",)]

RAW_PARSE_QUARANTINE_SQL = f"""
SELECT series, year, round_number, "Driver", "LapNumber", loaded_at, bad_columns
FROM (
  SELECT *, concat_ws(',', {", ".join(_sql_problem(c) for c in _PROBLEM_COLUMNS)}) AS bad_columns
  FROM raw_laps
) WHERE bad_columns <> ''
"""
