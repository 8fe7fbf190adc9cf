"""Reading the lap tables with their declared schemas.

A warehouse folder holds one Parquet dataset per table, named
``<folder>/<table>.parquet``. Every read passes a declared schema, so text
stays text (no inference) and partition columns keep their declared types.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.schemas import FEED_SCHEMA, RAW_RACE, RAW_SCHEMA, SESSIONS_SCHEMA
from pitwall.sources.landed import LandedLaps, is_landing_store

RAW_LAPS = "raw_laps"
LAP_FEED = "lap_feed"
RACE_SESSIONS = "race_sessions"


def table_path(folder: str, name: str) -> str:
    """Location of a table inside a warehouse folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def _is_missing_path(error: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in (error.getCondition() or "") or "Path does not exist" in str(error)


def read_table(spark: SparkSession, path: str, schema: T.StructType, missing_ok: bool = False) -> DataFrame:
    """Read a Parquet table with a declared schema, in the schema's column order.

    With ``missing_ok`` a table that does not exist yet reads as empty; any
    other error is raised, so a failing listing is never mistaken for "no data".
    """
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if missing_ok and _is_missing_path(error):
            return spark.createDataFrame([], schema)
        raise
    return df.select(*schema.fieldNames())


def union_frames(frames: list[DataFrame]) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates and filling missing columns with NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def read_raw_laps(spark: SparkSession, path: str, missing_ok: bool = True) -> DataFrame:
    """The landed text laps of a landing store or a plain Parquet table; empty when neither exists yet."""
    if is_landing_store(spark, path):
        return LandedLaps(spark, path).laps()
    return read_table(spark, path, RAW_SCHEMA, missing_ok)


def read_landed_races(spark: SparkSession, path: str) -> DataFrame:
    """Distinct race key texts of the landed laps; a landing store lists them without reading laps."""
    landed = LandedLaps(spark, path).races() if is_landing_store(spark, path) else read_raw_laps(spark, path)
    return landed.select(*RAW_RACE).distinct()


def read_lap_feed(
    spark: SparkSession,
    path: str,
    year: int | None = None,
    first_round: int | None = None,
    last_round: int | None = None,
    session_type: str | None = "R",
) -> DataFrame:
    """Typed feed laps, optionally one season, a round range and one session type.

    The filters are plain column predicates, so they reach the Parquet scan.
    A requested round that the feed lacks simply yields no rows.
    """
    df = read_table(spark, path, FEED_SCHEMA)
    if year is not None:
        df = df.where(F.col("year") == year)
    if first_round is not None:
        df = df.where(F.col("round_number") >= first_round)
    if last_round is not None:
        df = df.where(F.col("round_number") <= last_round)
    if session_type is not None:
        df = df.where(F.col("session_type") == session_type)
    return df


def read_race_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Every published revision of the session calendar."""
    return read_table(spark, path, SESSIONS_SCHEMA)
