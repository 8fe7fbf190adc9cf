"""Enrichment: flags, lap number within the stint and gap to the race's fastest lap.

Both windows hold the race key: the gap window partitions by race and the
stint window by race, driver and stint. Applying the race window first lets
Spark satisfy the stint window from the same hash partitioning, so enrichment
costs one exchange on the race key. A race is bounded (cars x laps x loads),
which keeps every window partition small however many races there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.flags import green_flag, is_clean_lap, is_outlap, is_pit_lap, is_stint_lap
from pitwall.functions.reporting import reported_sql
from pitwall.operators.staging import STAGED_CTE
from pitwall.schemas import ENRICHED_COLUMNS, RACE, STINT

LAP_LOAD = (*STINT, "lap_number", "loaded_at")


def gap_to_fastest(lap_time: str = "lap_time_sec", dealt_by: tuple[str, ...] = ()):
    """Lap time minus the lowest lap time of any row in the race (deleted and inaccurate laps count)."""
    return F.col(lap_time) - F.min(lap_time).over(Window.partitionBy(*dealt_by, *RACE))


def stint_lap_number(dealt_by: tuple[str, ...] = ()):
    """1, 2, ... within a stint by lap number (NULL first) then load time; pit laps count."""
    order = Window.partitionBy(*dealt_by, *STINT).orderBy(
        F.col("lap_number").asc_nulls_first(), F.col("loaded_at").asc_nulls_first()
    )
    return F.row_number().over(order)


def lap_key():
    """A lap as one load landed it. Copies share it, so a race landed thousands of times has as many keys as before."""
    return F.struct(*LAP_LOAD)


def under_lap_key(laps: DataFrame) -> DataFrame:
    """Laps with the columns of their key inside ``lap_key`` alone, so that a shuffle by it carries them once."""
    return laps.select(lap_key().alias("lap_key"), *(c for c in laps.columns if c not in LAP_LOAD))


def enriched_laps(
    staged: DataFrame, carry: tuple[str, ...] = (), balanced: bool = False, among: DataFrame | None = None,
    dealt_by: tuple[str, ...] = (),
) -> DataFrame:
    """Add the derived lap flags and window columns to staged laps, in enriched column order.

    ``carry`` names extra input columns to keep after the enriched columns. With ``balanced`` no race is
    ever gathered in one task (see ``numbered_laps``); the result is the same. Without it, one exchange
    on the race key serves the windows and what follows them, and reports that do not read the window
    columns do without the windows. ``among`` (see ``numbered_laps``) goes with ``balanced``. ``dealt_by``
    names columns that follow from the race; laps that are partitioned by them already are not shuffled again,
    and one sort serves both windows.
    """
    if balanced:
        numbered = numbered_laps(staged, among)
    else:
        if dealt_by:
            staged = staged.sortWithinPartitions(*dealt_by, *LAP_LOAD)
        numbered = staged.withColumn("gap_to_fastest_lap_sec", gap_to_fastest(dealt_by=dealt_by))
        numbered = numbered.withColumn("stint_lap_number", stint_lap_number(dealt_by))
    return numbered.withColumns(
        {"is_green_flag_lap": green_flag("track_status"), "is_pit_lap": is_pit_lap(), "is_outlap": is_outlap()}
    ).select(*ENRICHED_COLUMNS, *carry)


def numbered_laps(staged: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Gap to the fastest lap and stint lap number, also for races that hold a batch copied many times.

    Laps are first counted by lap and load, which merges copies before the shuffle. The windows run over
    these counts: the race's fastest lap, and how many rows of the stint come before. Both are joined
    back, and only the copies of one lap and load are numbered together.

    ``among`` holds all laps of the races when ``staged`` is only a part of them, with all copies of its laps.
    """
    counts = (staged if among is None else among).groupBy(lap_key().alias("lap_key")).agg(F.count(F.lit(1)).alias("copies"), F.min("lap_time_sec").alias("fastest"))
    race = Window.partitionBy(*(F.col("lap_key")[c] for c in RACE))
    earlier = (
        Window.partitionBy(*(F.col("lap_key")[c] for c in STINT))
        .orderBy(*(F.col("lap_key")[c].asc_nulls_first() for c in ("lap_number", "loaded_at")))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    known = counts.select(
        "lap_key", F.min("fastest").over(race).alias("race_fastest"), F.coalesce(F.sum("copies").over(earlier), F.lit(0)).alias("before")
    )
    among_copies = F.row_number().over(Window.partitionBy("lap_key").orderBy(F.lit(0)))
    return under_lap_key(staged).join(known, "lap_key").withColumns({
        "gap_to_fastest_lap_sec": F.col("lap_time_sec") - F.col("race_fastest"),
        "stint_lap_number": (F.col("before") + among_copies).cast("int"),
    }).select("lap_key.*", "*")


def clean_laps(enriched: DataFrame) -> DataFrame:
    """Laps used for pace: timed, accurate, green flag, neither in-lap nor out-lap."""
    return enriched.where(is_clean_lap())


def stint_laps(enriched: DataFrame) -> DataFrame:
    """Laps used for stint analysis: timed, known compound, neither in-lap nor out-lap."""
    return enriched.where(is_stint_lap())


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB, over a view named raw_laps).

_ENRICHED_SELECT = ",\n    ".join(
    c for c in ENRICHED_COLUMNS if c not in (
        "is_green_flag_lap", "is_pit_lap", "is_outlap", "stint_lap_number",
        "gap_to_fastest_lap_sec", "loaded_at",
    )
)

ENRICHED_CTE = STAGED_CTE + f""",
enriched AS (
  SELECT
    {_ENRICHED_SELECT},
    NOT regexp_matches(track_status, '[234567]') AS is_green_flag_lap,
    pit_in_time_sec IS NOT NULL AS is_pit_lap,
    pit_out_time_sec IS NOT NULL AS is_outlap,
    CAST(row_number() OVER (
      PARTITION BY series, year, round_number, driver, stint
      ORDER BY lap_number ASC NULLS FIRST, loaded_at ASC NULLS FIRST) AS INTEGER) AS stint_lap_number,
    lap_time_sec - min(lap_time_sec) OVER (PARTITION BY series, year, round_number) AS gap_to_fastest_lap_sec,
    loaded_at
  FROM staged
)"""

CLEAN_CONDITION_SQL = (
    "is_green_flag_lap AND is_accurate AND lap_time_sec IS NOT NULL "
    "AND NOT is_pit_lap AND NOT is_outlap"
)
STINT_CONDITION_SQL = (
    "lap_time_sec IS NOT NULL AND tyre_compound IS NOT NULL AND NOT is_pit_lap AND NOT is_outlap"
)

CLEAN_LAPS_CTE = ENRICHED_CTE + f""",
clean AS (SELECT * FROM enriched WHERE {CLEAN_CONDITION_SQL})"""

ENRICHED_DOUBLES = [
    "session_time_sec", "lap_time_sec", "pit_out_time_sec", "pit_in_time_sec",
    "sector_1_time_sec", "sector_2_time_sec", "sector_3_time_sec", "lap_start_time_sec",
    "speed_trap_i1", "speed_trap_i2", "speed_trap_fl", "speed_trap_st", "gap_to_fastest_lap_sec",
]

ENRICHED_LAPS_SQL = reported_sql(f"WITH {ENRICHED_CTE} SELECT * FROM enriched", ENRICHED_DOUBLES)
CLEAN_LAPS_SQL = reported_sql(
    f"WITH {ENRICHED_CTE} SELECT * FROM enriched WHERE {CLEAN_CONDITION_SQL}", ENRICHED_DOUBLES
)
STINT_LAPS_SQL = reported_sql(
    f"WITH {ENRICHED_CTE} SELECT * FROM enriched WHERE {STINT_CONDITION_SQL}", ENRICHED_DOUBLES
)
