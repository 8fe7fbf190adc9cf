"""What pit stops and tyre wear cost.

The reports take one version of each lap (see ``versions.current_laps``), so a driver has one row
for each lap number and the windows over a car or stint stay as small as a race.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.flags import green_flag, is_clean_lap, is_outlap, is_pit_lap
from pitwall.operators.versions import CURRENT_CTE
from pitwall.schemas import ACCEPTED_COMPOUNDS, CAR, RACE, STINT


def pit_stop_time_loss(laps: DataFrame) -> DataFrame:
    """Per race, the time that a stop costs against cars that stay out, by whether the track was green.

    A stop is an in-lap followed by an out-lap, both timed. It is compared with the median time of
    cars that ran the same two laps without stopping; stops on laps that no such car ran are left out.
    """
    following = Window.partitionBy(*CAR).orderBy("lap_number")
    flags = F.struct(
        "lap_number", "lap_time_sec", is_pit_lap().alias("pit"), is_outlap().alias("out"),
        F.coalesce(green_flag("track_status"), F.lit(False)).alias("green"),
    )
    pairs = laps.select(*CAR, "lap_number", flags.alias("a")).withColumn("b", F.lead("a").over(following))
    pairs = pairs.where("b.lap_number = a.lap_number + 1").select(
        *RACE, "lap_number",
        F.expr("a.lap_time_sec + b.lap_time_sec").alias("seconds"),
        F.expr("a.pit and b.out").alias("stopped"),
        F.expr("not (a.pit or a.out or b.pit or b.out)").alias("running"),
        F.expr("a.green and b.green").alias("under_green"),
    ).where("seconds is not null")
    # Stops and running cars of one lap are at most the cars of a race.
    by_lap = pairs.groupBy(*RACE, "lap_number").agg(
        F.median(F.when(F.col("running"), F.col("seconds"))).alias("usual"),
        F.collect_list(F.when(F.col("stopped"), F.struct("under_green", "seconds"))).alias("stops"),
    )
    losses = by_lap.where("usual is not null").select(*RACE, "usual", F.explode("stops").alias("stop")).select(
        *RACE, "stop.under_green", (F.col("stop.seconds") - F.col("usual")).alias("loss")
    )
    return losses.groupBy(*RACE, "under_green").agg(
        F.count("loss").alias("stops"), F.median("loss").alias("median_loss_sec"), F.min("loss").alias("min_loss_sec")
    )


def stint_pace_by_tyre_age(laps: DataFrame) -> DataFrame:
    """Per stint and tyre age: green laps, their mean time, and the stint's wear in seconds a lap.

    Laps under any other flag, in-laps and out-laps don't count. The wear is the slope of the
    least-squares line of lap time against tyre age, NULL where a stint has a single age.
    """
    used = laps.where(
        F.col("lap_time_sec").isNotNull() & F.col("tyre_compound").isNotNull() & F.col("stint").isNotNull()
        & F.col("tyre_life_laps").isNotNull() & ~is_pit_lap() & ~is_outlap() & green_flag("track_status")
    )
    stint = [*STINT, "tyre_compound"]
    whole = Window.partitionBy(*stint)
    slope = F.when(
        F.min("tyre_life_laps").over(whole) < F.max("tyre_life_laps").over(whole),
        F.regr_slope("lap_time_sec", "tyre_life_laps").over(whole),
    )
    return used.withColumn("slope", slope).groupBy(*stint, "tyre_life_laps").agg(
        F.count(F.lit(1)).alias("laps"), F.avg("lap_time_sec").alias("avg_lap_time_sec"), F.first("slope").alias("deg_sec_per_lap")
    )


def _quickest(stints: np.ndarray, laps: int, stops: int) -> Iterator[tuple[int, float, list[int]]]:
    """For each number of stops, the least total of stint times over a race, and the stint lengths.

    stints has the time of a stint by its length; a length that no tyre lasts is infinite.
    """
    totals, lengths = stints.copy(), [np.arange(laps + 1)]
    for stop in range(stops + 1):
        if stop:
            options = np.full((laps + 1, laps + 1), np.inf)
            for last in range(1, laps + 1):
                options[last:, last] = totals[: laps + 1 - last] + stints[last]
            lengths.append(options.argmin(axis=1))
            totals = options.min(axis=1)
        if np.isfinite(totals[laps]):
            plan, left = [], laps
            for chosen in reversed(lengths):
                plan.append(int(chosen[left]))
                left -= plan[-1]
            yield stop, float(totals[laps]), plan[::-1]


def _plan_race(race: pd.DataFrame) -> pd.DataFrame:
    """The quickest plan of one race for each number of stops; a row for each compound comes in."""
    about = race.iloc[0]
    laps = int(about["laps"])
    length = np.arange(laps + 1)
    # Time of a stint on each compound by its length: tyres age by one lap each lap.
    times = np.array([
        np.where(length <= oldest, length * start + wear * length * (length + 1) / 2, np.inf)
        for start, wear, oldest in zip(race["start"], race["wear"], race["oldest"])
    ])
    times[:, 0] = np.inf
    best = times.argmin(axis=0)
    rows = [
        (*about[list(RACE)], stops, seconds + stops * about["stop_cost"], [race["tyre_compound"].iloc[best[n]] for n in plan], plan)
        for stops, seconds, plan in _quickest(times.min(axis=0), laps, int(about["most_stops"]))
    ]
    return pd.DataFrame(rows, columns=[*RACE, "stops", "race_time_sec", "compounds", "stint_laps"])


def fastest_stop_plans(laps: DataFrame) -> DataFrame:
    """Per race and number of stops, the quickest tyres and stint lengths.

    A compound's lap time is the line of clean lap time against tyre age in that race, up to the greatest
    age seen; each stop costs what it cost under green. Races without such a stop, or without a compound
    seen at two ages, have no plans. Stops go up to the most that a driver of the race made. A race reaches
    its task as one row for each compound.
    """
    clean = laps.withColumns(
        {"is_green_flag_lap": green_flag("track_status"), "is_pit_lap": is_pit_lap(), "is_outlap": is_outlap()}
    ).where(is_clean_lap() & F.col("tyre_life_laps").isNotNull() & F.col("tyre_compound").isin(*ACCEPTED_COMPOUNDS))
    tyres = clean.groupBy(*RACE, "tyre_compound").agg(
        F.regr_slope("lap_time_sec", "tyre_life_laps").alias("wear"), F.regr_intercept("lap_time_sec", "tyre_life_laps").alias("start"),
        F.max("tyre_life_laps").alias("oldest"), F.min("tyre_life_laps").alias("youngest"),
    ).where("oldest > youngest")
    cars = laps.groupBy(*CAR).agg(F.max("lap_number").alias("laps"), F.count_if(is_pit_lap()).alias("stops"))
    races = cars.groupBy(*RACE).agg(F.max("laps").alias("laps"), F.max("stops").alias("most_stops"))
    costs = pit_stop_time_loss(laps).where("under_green and median_loss_sec is not null")
    costs = costs.select(*RACE, F.col("median_loss_sec").alias("stop_cost"))
    known = tyres.join(races, list(RACE)).join(costs, list(RACE))
    return known.groupBy(*RACE).applyInPandas(
        _plan_race,
        "series string, year int, round_number int, stops int, race_time_sec double, compounds array<string>, stint_laps array<int>",
    )


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB, over a view named raw_laps).

_FLAGGED_CTE = CURRENT_CTE + """,
flagged AS (
  SELECT *, pit_in_time_sec IS NOT NULL AS is_pit, pit_out_time_sec IS NOT NULL AS is_out,
    coalesce(NOT regexp_matches(track_status, '[234567]'), false) AS is_green
  FROM current
)"""

PIT_STOP_TIME_LOSS_SQL = f"""WITH {_FLAGGED_CTE},
pairs AS (
  SELECT a.series, a.year, a.round_number, a.lap_number, a.lap_time_sec + b.lap_time_sec AS seconds,
    a.is_pit AND b.is_out AS stopped, NOT (a.is_pit OR a.is_out OR b.is_pit OR b.is_out) AS running,
    a.is_green AND b.is_green AS under_green
  FROM flagged a JOIN flagged b ON a.series = b.series AND a.year = b.year AND a.round_number = b.round_number
    AND a.driver = b.driver AND b.lap_number = a.lap_number + 1
  WHERE a.lap_time_sec IS NOT NULL AND b.lap_time_sec IS NOT NULL
),
usual AS (
  SELECT series, year, round_number, lap_number, median(seconds) AS seconds FROM pairs WHERE running
  GROUP BY series, year, round_number, lap_number
)
SELECT p.series, p.year, p.round_number, p.under_green, count(*) AS stops,
  median(p.seconds - u.seconds) AS median_loss_sec, min(p.seconds - u.seconds) AS min_loss_sec
FROM pairs p JOIN usual u USING (series, year, round_number, lap_number)
WHERE p.stopped GROUP BY p.series, p.year, p.round_number, p.under_green"""

STINT_PACE_BY_TYRE_AGE_SQL = f"""WITH {_FLAGGED_CTE},
used AS (
  SELECT *, regr_slope(lap_time_sec, tyre_life_laps) OVER w AS slope,
    min(tyre_life_laps) OVER w < max(tyre_life_laps) OVER w AS several
  FROM flagged
  WHERE lap_time_sec IS NOT NULL AND tyre_compound IS NOT NULL AND stint IS NOT NULL AND tyre_life_laps IS NOT NULL
    AND NOT is_pit AND NOT is_out AND is_green
  WINDOW w AS (PARTITION BY series, year, round_number, driver, stint, tyre_compound)
)
SELECT series, year, round_number, driver, stint, tyre_compound, tyre_life_laps, count(*) AS laps,
  avg(lap_time_sec) AS avg_lap_time_sec, any_value(CASE WHEN several THEN slope END) AS deg_sec_per_lap
FROM used GROUP BY series, year, round_number, driver, stint, tyre_compound, tyre_life_laps"""
