"""Tyre stints, compounds and pit stops.

The stint table counts the laps of each stint first and then aggregates by stint, titles and
compound. Both steps merge rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.flags import is_pit_lap
from pitwall.functions.reporting import reported_sql
from pitwall.operators.enrichment import ENRICHED_CTE, STINT_CONDITION_SQL, stint_laps
from pitwall.schemas import CAR, MART_GROUP, RACE, STINT

STINT_GROUP = MART_GROUP + ("stint", "tyre_compound")
# Laps at each end of a stint used for the early and late means.
END_LAPS = 3
# Laps of a stint that are joined with its lap count together; a stint of one load has fewer.
BLOCK_LAPS = 1000


def stint_lap_count(laps: DataFrame) -> DataFrame:
    """Attach the number of stint laps in the whole stint; NULL when the stint is unknown.

    Laps are counted by stint and block of lap numbers within it, and the few counts added up over the stint.
    A stint that holds a batch copied many times has many blocks, so it is never gathered in one task.
    """
    block = F.floor(F.col("stint_lap_number") / BLOCK_LAPS).alias("block")
    keyed = laps.select(F.struct(*STINT, block).alias("stint_block"), *(c for c in laps.columns if c not in STINT))
    counts = keyed.groupBy("stint_block").agg(F.count(F.lit(1)).alias("laps"))
    whole = F.sum("laps").over(Window.partitionBy(*(F.col("stint_block")[c] for c in STINT)))
    known = counts.select("stint_block", F.when(F.col("stint_block.stint").isNotNull(), whole).alias("stint_lap_count"))
    return keyed.join(known, "stint_block").select("stint_block.*", "*").drop("stint_block", "block")


def early_mean():
    """Mean over stint lap numbers 1 to 3, numbered before in-laps and out-laps were removed."""
    return F.avg(F.when(F.col("stint_lap_number") <= END_LAPS, F.col("lap_time_sec")))


def late_mean():
    """Mean over stint lap numbers above the stint lap count minus 3."""
    late = F.col("stint_lap_number") > F.col("stint_lap_count") - END_LAPS
    return F.avg(F.when(late, F.col("lap_time_sec")))


def tyre_stints(enriched: DataFrame) -> DataFrame:
    """Per driver, race, stint and compound: lap range, count, tyre age, pace and degradation."""
    laps = stint_lap_count(stint_laps(enriched))
    return (
        laps.groupBy(*STINT_GROUP)
        .agg(
            F.min("lap_number").alias("stint_start_lap"),
            F.max("lap_number").alias("stint_end_lap"),
            F.max("stint_lap_count").alias("stint_lap_count"),
            F.max("tyre_life_laps").alias("max_tyre_age"),
            F.min("lap_time_sec").alias("fastest_lap_sec"),
            F.avg("lap_time_sec").alias("avg_lap_time_sec"),
            early_mean().alias("avg_first_3_laps_sec"),
            late_mean().alias("avg_last_3_laps_sec"),
            F.avg(F.when(F.col("is_green_flag_lap"), F.col("lap_time_sec"))).alias("avg_green_flag_lap_sec"),
            F.max("loaded_at").alias("loaded_at"),
        )
        .withColumn("deg_first_to_last_sec", F.col("avg_last_3_laps_sec") - F.col("avg_first_3_laps_sec"))
        .select(
            *STINT_GROUP, "stint_start_lap", "stint_end_lap", "stint_lap_count", "max_tyre_age",
            "fastest_lap_sec", "avg_lap_time_sec", "avg_first_3_laps_sec", "avg_last_3_laps_sec",
            "deg_first_to_last_sec", "avg_green_flag_lap_sec", "loaded_at",
        )
    )


def compound_race_pace(enriched: DataFrame) -> DataFrame:
    """Per race and compound text: drivers, stint laps, fastest and mean lap."""
    return stint_laps(enriched).groupBy(*RACE, "tyre_compound").agg(
        F.countDistinct("driver").alias("drivers"),
        F.count(F.lit(1)).alias("laps"),
        F.min("lap_time_sec").alias("fastest_lap_sec"),
        F.avg("lap_time_sec").alias("avg_lap_time_sec"),
    )


def compound_degradation_by_season(stints: DataFrame) -> DataFrame:
    """Per championship season and compound: stints, measured stints, mean degradation and length."""
    return stints.groupBy("series", "year", "tyre_compound").agg(
        F.count(F.lit(1)).alias("stints"),
        F.count("deg_first_to_last_sec").alias("measured_stints"),
        F.avg("deg_first_to_last_sec").alias("mean_deg_sec"),
        F.avg("stint_lap_count").alias("mean_stint_laps"),
    )


def pit_stop_list(laps: DataFrame) -> DataFrame:
    """One row per in-lap with the compound before and after the stop.

    ``laps`` holds one version per lap key (see ``versions.current_laps``).
    The compound after is the same driver's compound on the next lap number.
    """
    w = Window.partitionBy(*CAR).orderBy("lap_number")
    next_lap = F.lead("lap_number").over(w)
    next_compound = F.lead("tyre_compound").over(w)
    return (
        laps.select(
            *CAR, "lap_number", "stint", "tyre_compound", "tyre_life_laps",
            is_pit_lap().alias("is_pit_lap"),
            F.when(next_lap == F.col("lap_number") + 1, next_compound).alias("compound_out"),
        )
        .where("is_pit_lap")
        .select(
            *CAR, "lap_number", "stint",
            F.col("tyre_compound").alias("compound_in"),
            "compound_out",
            F.col("tyre_life_laps").alias("tyre_life_in"),
        )
    )


def pit_strategy_sequences(laps: DataFrame) -> DataFrame:
    """Per driver and race: compounds by stint joined with '-', and the number of in-laps.

    A stint's compound is the known compound of its lowest lap number. Stints
    are first reduced to one row each, so the per-car list holds a handful of
    entries however many laps there are.
    """
    known = F.when(F.col("tyre_compound").isNotNull(), F.col("lap_number"))
    per_stint = laps.groupBy(*STINT).agg(
        F.min_by("tyre_compound", known).alias("compound"),
        F.count_if(is_pit_lap()).alias("stops"),
    )
    entry = F.when(
        F.col("stint").isNotNull() & F.col("compound").isNotNull(),
        F.struct("stint", "compound"),
    )
    per_car = per_stint.groupBy(*CAR).agg(
        F.sort_array(F.collect_list(entry)).alias("entries"),
        F.sum("stops").alias("stops"),
    )
    return per_car.select(
        *CAR,
        F.array_join(F.transform("entries", lambda e: e["compound"]), "-").alias("strategy"),
        F.col("stops").cast("bigint").alias("stops"),
    )


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB, over a view named raw_laps).

STINTS_CTE = ENRICHED_CTE + f""",
slaps AS (
  SELECT *, CASE WHEN stint IS NOT NULL THEN
      count(*) OVER (PARTITION BY series, year, round_number, driver, stint) END AS stint_lap_count
  FROM enriched WHERE {STINT_CONDITION_SQL}
),
stints AS (
  SELECT series, year, round_number, event_name, driver, team, stint, tyre_compound,
    min(lap_number) AS stint_start_lap,
    max(lap_number) AS stint_end_lap,
    max(stint_lap_count) AS stint_lap_count,
    max(tyre_life_laps) AS max_tyre_age,
    min(lap_time_sec) AS fastest_lap_sec,
    avg(lap_time_sec) AS avg_lap_time_sec,
    avg(CASE WHEN stint_lap_number <= 3 THEN lap_time_sec END) AS avg_first_3_laps_sec,
    avg(CASE WHEN stint_lap_number > stint_lap_count - 3 THEN lap_time_sec END) AS avg_last_3_laps_sec,
    avg(CASE WHEN stint_lap_number > stint_lap_count - 3 THEN lap_time_sec END)
      - avg(CASE WHEN stint_lap_number <= 3 THEN lap_time_sec END) AS deg_first_to_last_sec,
    avg(CASE WHEN is_green_flag_lap THEN lap_time_sec END) AS avg_green_flag_lap_sec,
    max(loaded_at) AS loaded_at
  FROM slaps
  GROUP BY series, year, round_number, event_name, driver, team, stint, tyre_compound
)"""

STINT_DOUBLES = [
    "fastest_lap_sec", "avg_lap_time_sec", "avg_first_3_laps_sec", "avg_last_3_laps_sec",
    "deg_first_to_last_sec", "avg_green_flag_lap_sec",
]

TYRE_STINTS_SQL = reported_sql(f"WITH {STINTS_CTE} SELECT * FROM stints", STINT_DOUBLES)

COMPOUND_RACE_PACE_SQL = reported_sql(
    f"""WITH {ENRICHED_CTE}
SELECT series, year, round_number, tyre_compound,
  count(DISTINCT driver) AS drivers,
  count(*) AS laps,
  min(lap_time_sec) AS fastest_lap_sec,
  avg(lap_time_sec) AS avg_lap_time_sec
FROM enriched WHERE {STINT_CONDITION_SQL}
GROUP BY series, year, round_number, tyre_compound""",
    ["fastest_lap_sec", "avg_lap_time_sec"],
)

COMPOUND_DEGRADATION_BY_SEASON_SQL = reported_sql(
    f"""WITH {STINTS_CTE}
SELECT series, year, tyre_compound,
  count(*) AS stints,
  count(deg_first_to_last_sec) AS measured_stints,
  avg(deg_first_to_last_sec) AS mean_deg_sec,
  avg(stint_lap_count) AS mean_stint_laps
FROM stints GROUP BY series, year, tyre_compound""",
    ["mean_deg_sec", "mean_stint_laps"],
)
