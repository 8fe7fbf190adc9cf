"""Pace reports over clean laps: per driver and race, season, team, tyre age.

Every metric is defined once as a named Column so the single-metric reports
and the full driver-pace table share it. All groupings are plain aggregations:
Spark computes partial aggregates before the shuffle, so a championship or
team holding a large share of the rows never lands whole in one task. The
exact median groups by one driver in one race, which is bounded by the laps
of a race.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.reporting import reported_sql
from pitwall.operators.enrichment import CLEAN_LAPS_CTE, clean_laps
from pitwall.schemas import CAR, MART_GROUP, RACE

SECTORS = (1, 2, 3)
TRAPS = ("i1", "i2", "fl", "st")
# Rank error of the approximate quantile sketch: 1/10000 of the group's count.
QUANTILE_ACCURACY = 10_000


def lap_count():
    return F.count(F.lit(1))


def fastest_lap():
    return F.min("lap_time_sec")


def mean_lap():
    return F.avg("lap_time_sec")


def median_lap():
    """Exact median, interpolated between the two middle values."""
    return F.percentile("lap_time_sec", F.lit(0.5))


def lap_spread():
    """Sample standard deviation; NULL for a single lap."""
    return F.stddev_samp("lap_time_sec")


def mean_gap():
    return F.avg("gap_to_fastest_lap_sec")


def latest_load():
    return F.max("loaded_at")


def pace_metrics():
    """The driver-pace columns after the grouping keys, in table order."""
    return (
        [
            lap_count().alias("total_green_flag_laps"),
            fastest_lap().alias("fastest_lap_sec"),
            mean_lap().alias("avg_lap_time_sec"),
            median_lap().alias("median_lap_time_sec"),
            lap_spread().alias("lap_time_stddev"),
        ]
        + [F.avg(f"sector_{k}_time_sec").alias(f"avg_sector_{k}_sec") for k in SECTORS]
        + [F.min(f"sector_{k}_time_sec").alias(f"best_sector_{k}_sec") for k in SECTORS]
        + [F.avg(f"speed_trap_{t}").alias(f"avg_speed_trap_{t}") for t in TRAPS]
        + [mean_gap().alias("avg_gap_to_fastest_lap_sec"), latest_load().alias("loaded_at")]
    )


def driver_race_pace(enriched: DataFrame) -> DataFrame:
    """Per driver and race, pace and consistency over clean laps; drivers without one have no row."""
    return clean_laps(enriched).groupBy(*MART_GROUP).agg(*pace_metrics())


def season_driver_pace(enriched: DataFrame) -> DataFrame:
    """Per driver and championship season: races, clean laps, mean and best gap to race fastest."""
    return clean_laps(enriched).groupBy("series", "year", "driver").agg(
        F.countDistinct("round_number").alias("races"),
        lap_count().alias("clean_laps"),
        mean_gap().alias("mean_gap_sec"),
        F.min("gap_to_fastest_lap_sec").alias("best_gap_sec"),
    )


def team_race_pace(enriched: DataFrame) -> DataFrame:
    """Per team and race: cars, clean laps, fastest and mean clean lap."""
    return clean_laps(enriched).groupBy(*RACE, "team").agg(
        F.countDistinct("driver").alias("cars"),
        lap_count().alias("clean_laps"),
        fastest_lap().alias("fastest_lap_sec"),
        mean_lap().alias("avg_lap_time_sec"),
    )


def ideal_lap(enriched: DataFrame) -> DataFrame:
    """Per driver and race: best clean sectors, their sum, and the gap from the fastest clean lap."""
    best = clean_laps(enriched).groupBy(*CAR).agg(
        *[F.min(f"sector_{k}_time_sec").alias(f"best_sector_{k}_sec") for k in SECTORS],
        fastest_lap().alias("fastest_lap_sec"),
    )
    ideal = F.col("best_sector_1_sec") + F.col("best_sector_2_sec") + F.col("best_sector_3_sec")
    return best.select(
        *CAR,
        *[f"best_sector_{k}_sec" for k in SECTORS],
        ideal.alias("ideal_lap_sec"),
        "fastest_lap_sec",
        (F.col("fastest_lap_sec") - ideal).alias("ideal_gap_sec"),
    )


def race_pace_ranking(pace: DataFrame) -> DataFrame:
    """Rank driver-pace rows within each race by median clean lap; equal medians share a rank.

    The window runs over driver-pace rows (one per car and race), so it is small.
    """
    w = Window.partitionBy(*RACE).orderBy("median_lap_time_sec")
    return pace.select(
        *RACE, "driver", "team", "median_lap_time_sec", F.rank().over(w).cast("int").alias("pace_rank")
    )


def teammate_pace_gap(pace: DataFrame) -> DataFrame:
    """For teams with at least two driver-pace rows in a race: median gap to the team's quickest."""
    w = Window.partitionBy(*RACE, "team")
    return (
        pace.select(
            *RACE, "team", "driver",
            (F.col("median_lap_time_sec") - F.min("median_lap_time_sec").over(w)).alias("gap_sec"),
            F.count(F.lit(1)).over(w).alias("team_rows"),
        )
        .where(F.col("team_rows") >= 2)
        .drop("team_rows")
    )


def tyre_age_pace_curve(enriched: DataFrame) -> DataFrame:
    """Per championship, compound and tyre age: clean laps and mean gap to race fastest."""
    return (
        clean_laps(enriched)
        .where(F.col("tyre_compound").isNotNull() & F.col("tyre_life_laps").isNotNull())
        .groupBy("series", "tyre_compound", "tyre_life_laps")
        .agg(lap_count().alias("laps"), mean_gap().alias("mean_gap_sec"))
    )


def approx_lap_time_quantiles(enriched: DataFrame) -> DataFrame:
    """Per championship season: exact clean-lap count and approximate gap quantiles (10/50/90%).

    ``percentile_approx`` merges mergeable sketches from every partition, so a
    season of any size is summarised without gathering its values in one place.
    """
    q = F.percentile_approx("gap_to_fastest_lap_sec", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (
        clean_laps(enriched)
        .groupBy("series", "year")
        .agg(lap_count().alias("clean_laps"), q.alias("q"))
        .select(
            "series", "year", "clean_laps",
            F.col("q")[0].alias("p10_gap_sec"),
            F.col("q")[1].alias("p50_gap_sec"),
            F.col("q")[2].alias("p90_gap_sec"),
        )
    )


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB, over a view named raw_laps).

PACE_DOUBLES = (
    ["fastest_lap_sec", "avg_lap_time_sec", "median_lap_time_sec", "lap_time_stddev"]
    + [f"avg_sector_{k}_sec" for k in SECTORS]
    + [f"best_sector_{k}_sec" for k in SECTORS]
    + [f"avg_speed_trap_{t}" for t in TRAPS]
    + ["avg_gap_to_fastest_lap_sec"]
)

DRIVER_PACE_CTE = CLEAN_LAPS_CTE + """,
pace AS (
  SELECT series, year, round_number, event_name, driver, team,
    count(*) AS total_green_flag_laps,
    min(lap_time_sec) AS fastest_lap_sec,
    avg(lap_time_sec) AS avg_lap_time_sec,
    quantile_cont(lap_time_sec, 0.5) AS median_lap_time_sec,
    stddev_samp(lap_time_sec) AS lap_time_stddev,
    avg(sector_1_time_sec) AS avg_sector_1_sec,
    avg(sector_2_time_sec) AS avg_sector_2_sec,
    avg(sector_3_time_sec) AS avg_sector_3_sec,
    min(sector_1_time_sec) AS best_sector_1_sec,
    min(sector_2_time_sec) AS best_sector_2_sec,
    min(sector_3_time_sec) AS best_sector_3_sec,
    avg(speed_trap_i1) AS avg_speed_trap_i1,
    avg(speed_trap_i2) AS avg_speed_trap_i2,
    avg(speed_trap_fl) AS avg_speed_trap_fl,
    avg(speed_trap_st) AS avg_speed_trap_st,
    avg(gap_to_fastest_lap_sec) AS avg_gap_to_fastest_lap_sec,
    max(loaded_at) AS loaded_at
  FROM clean
  GROUP BY series, year, round_number, event_name, driver, team
)"""

DRIVER_RACE_PACE_SQL = reported_sql(f"WITH {DRIVER_PACE_CTE} SELECT * FROM pace", PACE_DOUBLES)

SEASON_DRIVER_PACE_SQL = reported_sql(
    f"""WITH {CLEAN_LAPS_CTE}
SELECT series, year, driver,
  count(DISTINCT round_number) AS races,
  count(*) AS clean_laps,
  avg(gap_to_fastest_lap_sec) AS mean_gap_sec,
  min(gap_to_fastest_lap_sec) AS best_gap_sec
FROM clean GROUP BY series, year, driver""",
    ["mean_gap_sec", "best_gap_sec"],
)

TEAM_RACE_PACE_SQL = reported_sql(
    f"""WITH {CLEAN_LAPS_CTE}
SELECT series, year, round_number, team,
  count(DISTINCT driver) AS cars,
  count(*) AS clean_laps,
  min(lap_time_sec) AS fastest_lap_sec,
  avg(lap_time_sec) AS avg_lap_time_sec
FROM clean GROUP BY series, year, round_number, team""",
    ["fastest_lap_sec", "avg_lap_time_sec"],
)

IDEAL_LAP_SQL = reported_sql(
    f"""WITH {CLEAN_LAPS_CTE},
best AS (
  SELECT series, year, round_number, driver,
    min(sector_1_time_sec) AS best_sector_1_sec,
    min(sector_2_time_sec) AS best_sector_2_sec,
    min(sector_3_time_sec) AS best_sector_3_sec,
    min(lap_time_sec) AS fastest_lap_sec
  FROM clean GROUP BY series, year, round_number, driver
)
SELECT series, year, round_number, driver,
  best_sector_1_sec, best_sector_2_sec, best_sector_3_sec,
  best_sector_1_sec + best_sector_2_sec + best_sector_3_sec AS ideal_lap_sec,
  fastest_lap_sec,
  fastest_lap_sec - (best_sector_1_sec + best_sector_2_sec + best_sector_3_sec) AS ideal_gap_sec
FROM best""",
    ["best_sector_1_sec", "best_sector_2_sec", "best_sector_3_sec", "ideal_lap_sec",
     "fastest_lap_sec", "ideal_gap_sec"],
)

RACE_PACE_RANKING_SQL = reported_sql(
    f"""WITH {DRIVER_PACE_CTE}
SELECT series, year, round_number, driver, team, median_lap_time_sec,
  CAST(rank() OVER (PARTITION BY series, year, round_number ORDER BY median_lap_time_sec) AS INTEGER)
    AS pace_rank
FROM pace""",
    ["median_lap_time_sec"],
)

TEAMMATE_PACE_GAP_SQL = reported_sql(
    f"""WITH {DRIVER_PACE_CTE}
SELECT series, year, round_number, team, driver, gap_sec FROM (
  SELECT series, year, round_number, team, driver,
    median_lap_time_sec - min(median_lap_time_sec) OVER w AS gap_sec,
    count(*) OVER w AS team_rows
  FROM pace
  WINDOW w AS (PARTITION BY series, year, round_number, team)
) WHERE team_rows >= 2""",
    ["gap_sec"],
)

TYRE_AGE_PACE_CURVE_SQL = reported_sql(
    f"""WITH {CLEAN_LAPS_CTE}
SELECT series, tyre_compound, tyre_life_laps,
  count(*) AS laps,
  avg(gap_to_fastest_lap_sec) AS mean_gap_sec
FROM clean
WHERE tyre_compound IS NOT NULL AND tyre_life_laps IS NOT NULL
GROUP BY series, tyre_compound, tyre_life_laps""",
    ["mean_gap_sec"],
)
