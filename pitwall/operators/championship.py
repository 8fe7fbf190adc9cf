"""Who passed whom in a race, and the championship table after each round.

Both take one version of each lap (see ``versions.current_laps``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.flags import is_outlap, is_pit_lap
from pitwall.operators.versions import CURRENT_CTE
from pitwall.schemas import CAR, RACE

#: Points of the first ten places.
POINTS = (25, 18, 15, 12, 10, 8, 6, 4, 2, 1)
SEASON = ("series", "year")


def race_results(laps: DataFrame) -> DataFrame:
    """Rank of each driver in each race: most laps first, then the earliest end of the last one.

    Retired cars are ranked too. A last lap without a session time counts as the latest; equals share a rank.
    """
    last = laps.groupBy(*CAR).agg(F.max_by("session_time_sec", "lap_number").alias("at"), F.max("lap_number").alias("laps"))
    order = Window.partitionBy(*RACE).orderBy(F.col("laps").desc(), F.coalesce("at", F.lit(float("nan"))))
    return last.select(*CAR, F.rank().over(order).alias("rank"))


def championship_standings(laps: DataFrame) -> DataFrame:
    """Points, wins and standing of each driver after each round of a championship season.

    A driver is in the table from the first race driven, also after rounds missed. More wins decide
    between equal points; drivers equal in both share a standing.
    """
    places = F.array(*map(F.lit, POINTS))
    results = race_results(laps).select(
        *CAR, F.coalesce(F.get(places, F.col("rank") - 1), F.lit(0)).alias("scored"), (F.col("rank") == 1).cast("int").alias("won")
    )
    rounds = results.select(*RACE).distinct()
    entries = results.groupBy(*SEASON, "driver").agg(F.min("round_number").alias("first_round"))
    table = entries.join(rounds, list(SEASON)).where("round_number >= first_round").join(results, list(CAR), "left")
    so_far = Window.partitionBy(*SEASON, "driver").orderBy("round_number")
    total = lambda c: F.sum(F.coalesce(c, F.lit(0))).over(so_far)
    table = table.select(*CAR, total("scored").alias("points"), total("won").alias("wins"))
    order = Window.partitionBy(*RACE).orderBy(F.col("points").desc(), F.col("wins").desc())
    return table.withColumn("standing", F.rank().over(order))


def race_passes(laps: DataFrame) -> DataFrame:
    """Each driver who was behind another after one lap and ahead after the next, and how it came about.

    Both need a position on both laps, so places gained from a retired car are no passes. The cause is
    'pit' if either driver came in or out on that lap, else 'track'. Cars are compared within a lap of a
    race, of which there are a few dozen at most.
    """
    following = Window.partitionBy(*CAR).orderBy("lap_number")
    before = F.when(F.lag("lap_number").over(following) == F.col("lap_number") - 1, F.lag("position").over(following))
    moves = laps.select(*CAR, "lap_number", "position", before.alias("before"), (is_pit_lap() | is_outlap()).alias("stopped"))
    moves = moves.where("position is not null and before is not null")
    lap = [*RACE, "lap_number"]
    others = moves.select(*lap, *(F.col(c).alias(f"passed_{c}") for c in ("driver", "position", "before", "stopped")))
    passes = moves.join(others, lap).where("before > passed_before and position < passed_position")
    cause = F.when(F.col("stopped") | F.col("passed_stopped"), "pit").otherwise("track")
    return passes.select(*lap, "driver", "passed_driver", cause.alias("cause"))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB, over a view named raw_laps).

CHAMPIONSHIP_STANDINGS_SQL = f"""WITH {CURRENT_CTE},
finals AS (
  SELECT series, year, round_number, driver, max(lap_number) AS laps,
    coalesce(arg_max(CASE WHEN session_time_sec IS NULL THEN 'nan'::DOUBLE ELSE session_time_sec END, lap_number), 'nan') AS ended
  FROM current GROUP BY ALL
),
ranked AS (SELECT *, rank() OVER (PARTITION BY series, year, round_number ORDER BY laps DESC, ended) AS place FROM finals),
rounds AS (SELECT DISTINCT series, year, round_number FROM current),
entries AS (SELECT series, year, driver, min(round_number) AS entered FROM current GROUP BY ALL),
totals AS (
  SELECT r.series, r.year, r.round_number, e.driver,
    CAST(coalesce(sum(list_extract({list(POINTS)}, CAST(x.place AS INTEGER))), 0) AS BIGINT) AS points,
    count(*) FILTER (WHERE x.place = 1) AS wins
  FROM rounds r JOIN entries e ON r.series = e.series AND r.year = e.year AND r.round_number >= e.entered
  LEFT JOIN ranked x ON x.series = r.series AND x.year = r.year AND x.driver = e.driver AND x.round_number <= r.round_number
  GROUP BY ALL
)
SELECT *, CAST(rank() OVER (PARTITION BY series, year, round_number ORDER BY points DESC, wins DESC) AS INTEGER) AS standing
FROM totals"""

RACE_PASSES_SQL = f"""WITH {CURRENT_CTE},
pairs AS (
  SELECT a.series, a.year, a.round_number, a.lap_number, a.driver, a.position, b.position AS earlier,
    a.pit_in_time_sec IS NOT NULL OR a.pit_out_time_sec IS NOT NULL AS stopped
  FROM current a JOIN current b ON a.series = b.series AND a.year = b.year AND a.round_number = b.round_number
    AND a.driver = b.driver AND b.lap_number = a.lap_number - 1
)
SELECT a.series, a.year, a.round_number, a.lap_number, a.driver, b.driver AS passed_driver,
  CASE WHEN a.stopped OR b.stopped THEN 'pit' ELSE 'track' END AS cause
FROM pairs a JOIN pairs b USING (series, year, round_number, lap_number)
WHERE a.earlier > b.earlier AND a.position < b.position"""
