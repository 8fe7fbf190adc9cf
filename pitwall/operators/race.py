"""Race-level analysis: overview, fastest lap, track status, deletions, speed traps,
race trace, overtakes, neutralised periods and undercuts.

Lap-level inputs are reduced with aggregations before any window runs, so
windows see at most one row per car and lap (or per race and lap), and the
only pairing of cars (undercuts) joins each stop to the single car directly
ahead, never all pairs of a race.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.flags import green_flag, is_pit_lap
from pitwall.functions.reporting import reported_sql
from pitwall.operators.enrichment import ENRICHED_CTE
from pitwall.operators.staging import STAGED_CTE
from pitwall.operators.versions import CURRENT_CTE
from pitwall.schemas import CAR, RACE

TRAP_COLUMNS = {"i1": "speed_trap_i1", "i2": "speed_trap_i2", "fl": "speed_trap_fl", "st": "speed_trap_st"}
# A deletion reason ends with the lap and clock time it refers to, e.g. ' LAP 19 13:31:06'.
DELETION_DETAIL = r" LAP [0-9]+ [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def race_overview(enriched: DataFrame) -> DataFrame:
    """Per race: cars, laps, untimed, non-green and pit laps, and the fastest lap of any kind."""
    return enriched.groupBy(*RACE).agg(
        F.countDistinct("driver").alias("cars"),
        F.count(F.lit(1)).alias("laps"),
        F.count_if(F.col("lap_time_sec").isNull()).alias("untimed_laps"),
        F.count_if(~F.col("is_green_flag_lap")).alias("not_green_laps"),
        F.count_if(F.col("is_pit_lap")).alias("pit_laps"),
        F.min("lap_time_sec").alias("fastest_lap_sec"),
    )


def race_fastest_lap(enriched: DataFrame) -> DataFrame:
    """The car and lap (or tied cars and laps) with the race's fastest accurate, non-deleted lap."""
    eligible = enriched.where(
        F.col("lap_time_sec").isNotNull()
        & F.col("is_accurate")
        & ~F.coalesce(F.col("is_deleted"), F.lit(False))
    )
    per_lap = eligible.groupBy(*CAR, "lap_number").agg(F.min("lap_time_sec").alias("lap_time_sec"))
    race_best = F.min("lap_time_sec").over(Window.partitionBy(*RACE))
    return (
        per_lap.withColumn("race_best", race_best)
        .where(F.col("lap_time_sec") == F.col("race_best"))
        .select(*CAR, "lap_number", "lap_time_sec")
    )


def track_status_breakdown(enriched: DataFrame) -> DataFrame:
    """Laps per race and exact track-status text, with the green-flag reading of that text."""
    return (
        enriched.groupBy(*RACE, "track_status")
        .agg(F.count(F.lit(1)).alias("laps"))
        .withColumn("is_green", green_flag("track_status"))
    )


def deletion_reason(c: str = "deleted_reason"):
    """The reason type of a deletion, without its trailing lap and clock time."""
    return F.regexp_replace(F.col(c), DELETION_DETAIL, "")


def deleted_laps_by_reason(enriched: DataFrame) -> DataFrame:
    """Deleted laps per driver, race and reason type."""
    return (
        enriched.where(F.col("is_deleted"))
        .withColumn("reason", deletion_reason())
        .groupBy(*CAR, "reason")
        .agg(F.count(F.lit(1)).alias("deleted_laps"))
    )


def speed_trap_leaders(staged: DataFrame) -> DataFrame:
    """Per race and trap: the top speed and every driver who reached it.

    Speeds are first reduced to each driver's best per trap, so the race
    window compares a few rows per car.
    """
    stacked = staged.select(
        *CAR,
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("trap"), F.col(c).alias("speed")) for k, c in TRAP_COLUMNS.items()])
        ).alias("t"),
    ).select(*CAR, "t.trap", "t.speed")
    best = (
        stacked.where(F.col("speed").isNotNull())
        .groupBy(*RACE, "trap", "driver")
        .agg(F.max("speed").alias("top_speed"))
    )
    race_top = F.max("top_speed").over(Window.partitionBy(*RACE, "trap"))
    return (
        best.withColumn("race_top", race_top)
        .where(F.col("top_speed") == F.col("race_top"))
        .select(*RACE, "trap", "driver", "top_speed")
    )


def race_trace_gaps(laps: DataFrame) -> DataFrame:
    """Gap to the leader at the end of every lap: session time minus the lap's lowest session time.

    ``laps`` holds one version per lap key (see ``versions.current_laps``).
    """
    timed = laps.where(
        F.col("lap_number").isNotNull()
        & F.col("session_time_sec").isNotNull()
        & ~F.isnan("session_time_sec")
    )
    leader = F.min("session_time_sec").over(Window.partitionBy(*RACE, "lap_number"))
    return timed.select(
        *CAR, "lap_number", (F.col("session_time_sec") - leader).alias("gap_to_leader_sec")
    )


def overtake_counts(laps: DataFrame) -> DataFrame:
    """Per driver and race: places won and lost against the previous lap, and laps compared.

    ``laps`` holds one version per lap key, so the previous row is the previous
    lap only when its number is one lower.
    """
    w = Window.partitionBy(*CAR).orderBy("lap_number")
    prev_lap = F.lag("lap_number").over(w)
    prev_pos = F.lag("position").over(w)
    compared = (prev_lap == F.col("lap_number") - 1) & prev_pos.isNotNull() & F.col("position").isNotNull()
    pairs = laps.select(
        *CAR,
        F.when(compared, prev_pos - F.col("position")).alias("change"),
    )
    return pairs.groupBy(*CAR).agg(
        F.coalesce(F.sum(F.when(F.col("change") > 0, F.col("change"))), F.lit(0)).cast("bigint").alias("places_won"),
        F.coalesce(F.sum(F.when(F.col("change") < 0, -F.col("change"))), F.lit(0)).cast("bigint").alias("places_lost"),
        F.count("change").alias("compared_laps"),
    )


def neutralised_periods(enriched: DataFrame) -> DataFrame:
    """Per race, maximal runs of consecutive lap numbers on which any car ran under a neutralising flag."""
    flagged = (
        enriched.where(F.col("lap_number").isNotNull())
        .groupBy(*RACE, "lap_number")
        .agg(F.max(F.when(~F.col("is_green_flag_lap"), F.lit(1))).alias("neutral"))
        .where(F.col("neutral") == 1)
    )
    island = F.col("lap_number") - F.row_number().over(Window.partitionBy(*RACE).orderBy("lap_number"))
    return (
        flagged.withColumn("island", island)
        .groupBy(*RACE, "island")
        .agg(F.min("lap_number").alias("first_lap"), F.max("lap_number").alias("last_lap"))
        .select(
            *RACE, "first_lap", "last_lap",
            (F.col("last_lap") - F.col("first_lap") + 1).cast("int").alias("laps"),
        )
    )


def undercut_analysis(laps: DataFrame, window_laps: int = 5) -> DataFrame:
    """Judge undercut attempts: a car pits while directly behind a rival who pits later.

    For every in-lap of a car, the rival is the car one place ahead at the end
    of the previous lap. When the rival's next in-lap follows within
    ``window_laps`` laps, the two cars are compared at the end of the rival's
    out-lap: ``undercut_gained`` is true when the car that stopped first is
    now ahead. Gaps are session-time differences (positive: behind the rival).

    ``laps`` holds one version per lap key (see ``versions.current_laps``).
    Every join is an equality join on race, car and lap keys.
    """
    at_lap = laps.select(
        *CAR, "lap_number", "position",
        F.nanvl(F.col("session_time_sec"), F.lit(None).cast("double")).alias("session_time_sec"),
    )
    stops = laps.where(is_pit_lap()).select(*CAR, F.col("lap_number").alias("pit_lap"))

    before = at_lap.select(
        *CAR,
        (F.col("lap_number") + 1).alias("pit_lap"),
        F.col("position").alias("position_before"),
        F.col("session_time_sec").alias("time_before"),
    )
    attempts = stops.join(before, [*CAR, "pit_lap"]).where(F.col("position_before") > 1)

    rival_before = at_lap.select(
        *RACE,
        F.col("driver").alias("rival"),
        (F.col("lap_number") + 1).alias("pit_lap"),
        (F.col("position") + 1).alias("position_before"),
        F.col("position").alias("rival_position_before"),
        F.col("session_time_sec").alias("rival_time_before"),
    )
    paired = attempts.join(rival_before, [*RACE, "pit_lap", "position_before"])

    rival_stops = stops.select(*RACE, F.col("driver").alias("rival"), F.col("pit_lap").alias("rival_pit_lap"))
    answered = (
        paired.join(rival_stops, [*RACE, "rival"])
        .where(
            (F.col("rival_pit_lap") > F.col("pit_lap"))
            & (F.col("rival_pit_lap") <= F.col("pit_lap") + window_laps)
        )
        .groupBy(*CAR, "pit_lap", "rival", "position_before", "rival_position_before",
                 "time_before", "rival_time_before")
        .agg(F.min("rival_pit_lap").alias("rival_pit_lap"))
        .withColumn("compare_lap", F.col("rival_pit_lap") + 1)
    )

    after = at_lap.select(
        *CAR,
        F.col("lap_number").alias("compare_lap"),
        F.col("position").alias("position_after"),
        F.col("session_time_sec").alias("time_after"),
    )
    rival_after = at_lap.select(
        *RACE,
        F.col("driver").alias("rival"),
        F.col("lap_number").alias("compare_lap"),
        F.col("position").alias("rival_position_after"),
        F.col("session_time_sec").alias("rival_time_after"),
    )
    judged = (
        answered.join(after, [*CAR, "compare_lap"], "left")
        .join(rival_after, [*RACE, "rival", "compare_lap"], "left")
    )
    return judged.select(
        *CAR, "rival", "pit_lap", "rival_pit_lap", "compare_lap",
        "position_before", "rival_position_before", "position_after", "rival_position_after",
        (F.col("time_before") - F.col("rival_time_before")).alias("gap_before_sec"),
        (F.col("time_after") - F.col("rival_time_after")).alias("gap_after_sec"),
        (F.col("position_after") < F.col("rival_position_after")).alias("undercut_gained"),
    )


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB, over a view named raw_laps).

RACE_OVERVIEW_SQL = reported_sql(
    f"""WITH {ENRICHED_CTE}
SELECT series, year, round_number,
  count(DISTINCT driver) AS cars,
  count(*) AS laps,
  count(*) FILTER (WHERE lap_time_sec IS NULL) AS untimed_laps,
  count(*) FILTER (WHERE NOT is_green_flag_lap) AS not_green_laps,
  count(*) FILTER (WHERE is_pit_lap) AS pit_laps,
  min(lap_time_sec) AS fastest_lap_sec
FROM enriched GROUP BY series, year, round_number""",
    ["fastest_lap_sec"],
)

RACE_FASTEST_LAP_SQL = reported_sql(
    f"""WITH {ENRICHED_CTE},
eligible AS (
  SELECT * FROM enriched
  WHERE lap_time_sec IS NOT NULL AND is_accurate AND NOT coalesce(is_deleted, false)
)
SELECT DISTINCT series, year, round_number, driver, lap_number, lap_time_sec FROM eligible
QUALIFY lap_time_sec = min(lap_time_sec) OVER (PARTITION BY series, year, round_number)""",
    ["lap_time_sec"],
)

TRACK_STATUS_BREAKDOWN_SQL = f"""WITH {ENRICHED_CTE}
SELECT series, year, round_number, track_status,
  count(*) AS laps,
  NOT regexp_matches(track_status, '[234567]') AS is_green
FROM enriched GROUP BY series, year, round_number, track_status"""

DELETED_LAPS_BY_REASON_SQL = f"""WITH {ENRICHED_CTE}
SELECT series, year, round_number, driver,
  regexp_replace(deleted_reason, ' LAP [0-9]+ [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$', '') AS reason,
  count(*) AS deleted_laps
FROM enriched WHERE is_deleted
GROUP BY ALL"""

SPEED_TRAP_LEADERS_SQL = reported_sql(
    f"""WITH {STAGED_CTE},
stacked AS (
  SELECT series, year, round_number, driver, 'i1' AS trap, speed_trap_i1 AS speed FROM staged
  UNION ALL SELECT series, year, round_number, driver, 'i2', speed_trap_i2 FROM staged
  UNION ALL SELECT series, year, round_number, driver, 'fl', speed_trap_fl FROM staged
  UNION ALL SELECT series, year, round_number, driver, 'st', speed_trap_st FROM staged
),
best AS (
  SELECT series, year, round_number, trap, driver, max(speed) AS top_speed
  FROM stacked WHERE speed IS NOT NULL GROUP BY ALL
)
SELECT series, year, round_number, trap, driver, top_speed FROM best
QUALIFY top_speed = max(top_speed) OVER (PARTITION BY series, year, round_number, trap)""",
    ["top_speed"],
)

RACE_TRACE_GAPS_SQL = reported_sql(
    f"""WITH {CURRENT_CTE}
SELECT series, year, round_number, driver, lap_number,
  session_time_sec - min(session_time_sec) OVER (PARTITION BY series, year, round_number, lap_number)
    AS gap_to_leader_sec
FROM current
WHERE lap_number IS NOT NULL AND session_time_sec IS NOT NULL AND NOT isnan(session_time_sec)""",
    ["gap_to_leader_sec"],
)

OVERTAKE_COUNTS_SQL = f"""WITH {CURRENT_CTE},
pairs AS (
  SELECT series, year, round_number, driver,
    CASE WHEN lag(lap_number) OVER w = lap_number - 1 AND lag(position) OVER w IS NOT NULL
              AND position IS NOT NULL
         THEN lag(position) OVER w - position END AS change
  FROM current
  WINDOW w AS (PARTITION BY series, year, round_number, driver ORDER BY lap_number)
)
SELECT series, year, round_number, driver,
  CAST(coalesce(sum(CASE WHEN change > 0 THEN change END), 0) AS BIGINT) AS places_won,
  CAST(coalesce(sum(CASE WHEN change < 0 THEN -change END), 0) AS BIGINT) AS places_lost,
  count(change) AS compared_laps
FROM pairs GROUP BY series, year, round_number, driver"""

NEUTRALISED_PERIODS_SQL = f"""WITH {ENRICHED_CTE},
flagged AS (
  SELECT series, year, round_number, lap_number FROM enriched
  WHERE lap_number IS NOT NULL
  GROUP BY series, year, round_number, lap_number
  HAVING bool_or(NOT is_green_flag_lap)
),
islands AS (
  SELECT *, lap_number - row_number() OVER (PARTITION BY series, year, round_number ORDER BY lap_number)
    AS island
  FROM flagged
)
SELECT series, year, round_number, min(lap_number) AS first_lap, max(lap_number) AS last_lap,
  CAST(max(lap_number) - min(lap_number) + 1 AS INTEGER) AS laps
FROM islands GROUP BY series, year, round_number, island"""
