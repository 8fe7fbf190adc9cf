"""Forecast lap times of the second half of a race from its first half.

Every car starts from its own mean in the first half. What changes from there is learned over the
first halves of all races at once: seconds a lap as fuel burns off, and seconds for each lap of tyre
age on each compound. The line is fitted from sums that Spark adds up, so only one small matrix
reaches the driver, however many laps there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.flags import green_flag, is_clean_lap, is_outlap, is_pit_lap
from pitwall.schemas import ACCEPTED_COMPOUNDS, CAR, RACE

#: Laps further from the car's mean than this many seconds are incidents and teach nothing.
USUAL_SPREAD_SEC = 5.0
#: Keeps the fit stable where a compound was hardly used.
RIDGE = 1.0


def _inputs() -> dict[str, Column]:
    """What a forecast may depend on, by name."""
    age = F.coalesce(F.col("tyre_life_laps"), F.lit(0)).cast("double")
    known = F.coalesce(F.col("tyre_compound").isin(*ACCEPTED_COMPOUNDS), F.lit(False))
    ages = {f"age_{c.lower()}": F.when(F.col("tyre_compound") == c, age).otherwise(0.0) for c in ACCEPTED_COMPOUNDS}
    return {"lap": F.col("lap_number").cast("double"), **ages, "age_other": F.when(known, 0.0).otherwise(age)}


def fit_changes(known: DataFrame, names: list[str]) -> np.ndarray:
    """Seconds for each unit of each input; known has inputs and seconds as differences from the car's mean."""
    columns = [*names, "seconds"]
    products = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    sums = known.where(F.abs("seconds") < USUAL_SPREAD_SEC).agg(*(F.sum(F.col(a) * F.col(b)).alias(f"{a}_{b}") for a, b in products))
    matrix = np.zeros((len(columns), len(columns)))
    for (a, b), value in zip(products, sums.first()):
        i, j = columns.index(a), columns.index(b)
        matrix[i, j] = matrix[j, i] = value or 0.0
    return np.linalg.solve(matrix[:-1, :-1] + RIDGE * np.eye(len(names)), matrix[:-1, -1])


def forecast_lap_times(laps: DataFrame) -> DataFrame:
    """Forecast the clean laps of each race's second half, next to the times actually driven.

    laps holds one version of each lap (see ``versions.current_laps``). Laps up to half of the race's
    highest lap number are known. Cars without a clean lap among them have no forecast.
    """
    inputs = _inputs()
    known = F.col("lap_number") <= F.col("last_lap") / 2
    clean = (
        laps.withColumn("last_lap", F.max("lap_number").over(Window.partitionBy(*RACE)))
        .withColumns({"is_green_flag_lap": green_flag("track_status"), "is_pit_lap": is_pit_lap(), "is_outlap": is_outlap()})
        .where(is_clean_lap() & ~F.isnan("lap_time_sec"))
        .select(*CAR, "lap_number", "lap_time_sec", known.alias("known"), *(c.alias(name) for name, c in inputs.items()))
    )
    car = Window.partitionBy(*CAR)
    own_mean = lambda c: F.avg(F.when(F.col("known"), F.col(c))).over(car)
    compared = clean.withColumn("usual", own_mean("lap_time_sec")).where("usual is not null").withColumns(
        {name: F.col(name) - own_mean(name) for name in inputs}
    )
    changes = fit_changes(compared.where("known").withColumn("seconds", F.col("lap_time_sec") - F.col("usual")), list(inputs))
    forecast = sum((F.col(name) * float(x) for name, x in zip(inputs, changes)), F.col("usual"))
    return compared.where(~F.col("known")).select(
        *CAR, "lap_number", "lap_time_sec", forecast.alias("predicted_lap_time_sec")
    )
