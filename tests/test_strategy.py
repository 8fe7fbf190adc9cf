"""Forecasts and reconciliation against what the laps say afterwards."""

from __future__ import annotations

from itertools import combinations, product

import pandas as pd
from pyspark.sql import functions as F

from pitwall.operators.championship import championship_standings, race_passes
from pitwall.operators.forecast import forecast_lap_times
from pitwall.operators.strategy import _plan_race
from pitwall.operators.versions import current_laps
from pitwall.plans import jobs
from pitwall.plans.ingest import render_raw
from pitwall.plans.reconciliation import landed_feed_reconciliation


def test_forecast_halves_the_error_of_each_cars_mean(spark, sf001):
    got = jobs.forecast_lap_times(spark, sf001).toPandas()
    laps = jobs.clean_laps(spark, sf001).dropDuplicates(["series", "year", "round_number", "driver", "lap_number"]).toPandas()
    car = ["series", "year", "round_number", "driver"]
    last = jobs.staged(spark, sf001).groupBy(*car[:3]).agg(F.max("lap_number").alias("last")).toPandas()
    known = laps.merge(last, on=car[:3]).query("lap_number <= last / 2")
    compared = got.merge(known.groupby(car).lap_time_sec.mean().rename("mean").reset_index(), on=car)
    assert len(compared) == len(got) > 1000 and not got.predicted_lap_time_sec.isna().any()
    error = (got.predicted_lap_time_sec - got.lap_time_sec).abs().mean()
    assert error <= 0.5 * (compared["mean"] - compared.lap_time_sec).abs().mean()


def test_a_later_lap_time_changes_no_forecast(spark, sf001):
    laps = current_laps(jobs.staged(spark, sf001).where("round_number = 1"))
    last = laps.groupBy("series", "year", "round_number").agg(F.max("lap_number").alias("last"))
    late = F.col("lap_number") > F.col("last") / 2
    slower = laps.join(last, ["series", "year", "round_number"]).withColumn(
        "lap_time_sec", F.when(late, F.col("lap_time_sec") + 9).otherwise(F.col("lap_time_sec"))
    )
    keys = ["series", "year", "round_number", "driver", "lap_number"]
    a, b = (forecast_lap_times(x).toPandas().sort_values(keys).reset_index(drop=True) for x in (laps, slower))
    pd.testing.assert_series_equal(a.predicted_lap_time_sec, b.predicted_lap_time_sec)
    assert (b.lap_time_sec - a.lap_time_sec).round(6).eq(9).all()


def test_reconciliation_names_each_difference(spark, sf001):
    """One lap each is made up to be missing, surplus or changed in an otherwise exact copy of the feed."""
    feed = jobs.feed(spark, sf001).where("session_type = 'R'")
    race = feed.select("series", "year", "round_number").orderBy("series", "year", "round_number").first()
    feed = feed.where((F.col("series") == race.series) & (F.col("year") == race.year) & (F.col("round_number") == race.round_number))
    drivers = [r.Driver for r in feed.select("Driver").distinct().orderBy("Driver").collect()]
    landed = render_raw(feed.withColumn("event_name", F.lit("A race")), F.lit("2025-08-01").cast("timestamp"))
    lap = lambda driver, number: (F.col("Driver") == driver) & (F.col("LapNumber") == number)
    landed = landed.where(~lap(drivers[0], "2.0")).withColumns({
        "LapNumber": F.when(lap(drivers[1], "1.0"), "999.0").otherwise(F.col("LapNumber")),
        "Position": F.when(lap(drivers[2], "2.0"), "77.0").otherwise(F.col("Position")),
        "Team": F.when(lap(drivers[2], "2.0"), "Other").otherwise(F.col("Team")),
    })
    found = landed_feed_reconciliation(landed.union(landed), feed).collect()
    assert {(r.driver, r.lap_number, r.finding, r.changed_columns, r.landed_at is None) for r in found} == {
        (drivers[0], 2, "missing", None, True), (drivers[1], 1, "missing", None, True), (drivers[1], 999, "extra", None, False),
        (drivers[2], 2, "changed", "team,position", False),
    }
    assert len(found) == 4


def test_stop_plans_match_every_possible_plan():
    """One made-up race of nine laps: all tyres and all ways to split it, tried one by one."""
    tyres = {"SOFT": (90.0, 0.9, 4), "HARD": (91.5, 0.2, 7)}
    race = pd.DataFrame([
        {"series": "A", "year": 2025, "round_number": 1, "tyre_compound": c, "start": start, "wear": wear, "oldest": oldest,
         "laps": 9, "most_stops": 3, "stop_cost": 2.5}
        for c, (start, wear, oldest) in tyres.items()
    ])
    seconds = lambda c, n: sum(tyres[c][0] + tyres[c][1] * age for age in range(1, n + 1))
    want = {}
    for stops in range(4):
        for cuts in combinations(range(1, 9), stops):
            lengths = [b - a for a, b in zip((0, *cuts), (*cuts, 9))]
            for chosen in product(tyres, repeat=stops + 1):
                if all(n <= tyres[c][2] for c, n in zip(chosen, lengths)):
                    total = sum(map(seconds, chosen, lengths)) + 2.5 * stops
                    want[stops] = min(want.get(stops, total), total)
    got = _plan_race(race)
    assert dict(zip(got.stops, got.race_time_sec.round(6))) == {k: round(v, 6) for k, v in want.items()} and 0 not in want
    for row in got.itertuples():
        assert sum(row.stint_laps) == 9 and len(row.compounds) == row.stops + 1
        assert round(sum(map(seconds, row.compounds, row.stint_laps)) + 2.5 * row.stops, 6) == round(row.race_time_sec, 6)


def test_standings_and_passes_of_a_made_up_season(spark):
    """Two drivers tie on time, one misses a round, one retires; positions swap once on track and once in the pits."""
    lap = "series string, year int, round_number int, driver string, lap_number int, session_time_sec double"
    nan = float("nan")
    rows = [("A", 2025, 1, "X", 2, 200.0), ("A", 2025, 1, "Y", 2, 200.0), ("A", 2025, 1, "Z", 1, 90.0), ("A", 2025, 1, "W", 2, None)]
    rows += [("A", 2025, 3, "X", 2, 210.0), ("A", 2025, 3, "Z", 2, 205.0), ("A", 2025, 3, "W", 2, nan), ("A", 2025, 3, "V", 2, None)]
    table = {(r.round_number, r.driver): (r.points, r.wins, r.standing) for r in championship_standings(spark.createDataFrame(rows, lap)).collect()}
    assert table == {
        (1, "X"): (25, 1, 1), (1, "Y"): (25, 1, 1), (1, "W"): (15, 0, 3), (1, "Z"): (12, 0, 4),
        (3, "X"): (43, 1, 1), (3, "Z"): (37, 1, 2), (3, "W"): (30, 0, 3), (3, "Y"): (25, 1, 4), (3, "V"): (15, 0, 5),
    }
    positions = {"X": (1, 1, 2, 2), "Y": (2, 2, 1, 3), "Z": (3, None, 3, 1)}
    rows = [("A", 2025, 1, d, n + 1, p, None, 5.0 if (d, n) == ("Y", 3) else None) for d, x in positions.items() for n, p in enumerate(x)]
    laps = spark.createDataFrame(rows, "series string, year int, round_number int, driver string, lap_number int, position int, pit_in_time_sec double, pit_out_time_sec double")
    got = {(r.lap_number, r.driver, r.passed_driver, r.cause) for r in race_passes(laps).collect()}
    assert got == {(3, "Y", "X", "track"), (4, "X", "Y", "pit"), (4, "Z", "Y", "pit"), (4, "Z", "X", "track")}


def test_rejoin_places_match_plain_loops(spark, odd):
    """The feed is taken race by race; each car is compared with all others of its lap."""
    from pitwall.streaming.rejoin import stop_costs

    columns = ("lap_time_sec", "pit_in_time_sec", "pit_out_time_sec", "track_status")
    costs = dict(stop_costs(jobs.current(spark, odd, *columns)).collect())
    feed = jobs.feed(spark, odd).where("session_type = 'R' and Time is not null").toPandas()
    want = set()
    for (series, year, number, lap), cars in feed.groupby(["series", "year", "round_number", "LapNumber"]):
        times = dict(zip(cars.Driver, cars.Time))
        for driver, time in times.items() if series in costs else ():
            others = [t for d, t in times.items() if d != driver]
            ahead = [t for t in others if t < time + costs[series]]
            gap = round((time + costs[series] - max(ahead)) / 1e6, 6) if ahead else None
            want.add((series, year, number, driver, int(lap), 1 + sum(t < time for t in others), 1 + len(ahead), gap))
    got = {(*r[:7], None if r[7] is None else round(r[7], 6)) for r in jobs.stream_rejoin_positions(spark, odd).collect()}
    assert got == want and want
