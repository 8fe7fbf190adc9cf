"""A race computed by hand: two drivers, twelve and two laps.

The values are made up for the test. They are chosen so that the mart
quirks show: the gap baseline is a deleted lap of another driver, the stint
early and late means cover other than three laps (numbers are taken before
in-laps and out-laps are removed), and a start position comes from the first
recorded lap, not a grid slot.
"""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from pitwall.operators.enrichment import enriched_laps
from pitwall.operators.pace import driver_race_pace
from pitwall.operators.staging import staged_laps
from pitwall.operators.stints import tyre_stints
from pitwall.schemas import RAW_SCHEMA


ROWS = (
    [("AAA", 1, 1, "SOFT", 96.0, 2, False, "1", False, False, False),
     ("AAA", 2, 1, "SOFT", 110.0, 1, False, "1", True, False, False),
     ("AAA", 3, 2, "HARD", 112.0, 1, False, "1", False, True, False)]
    + [("AAA", lap, 2, "HARD", t, 1, True, "1", False, False, False)
       for lap, t in zip(range(4, 9), (90.0, 91.0, 92.0, 93.0, 94.0))]
    + [("AAA", 9, 2, "HARD", 98.0, 1, True, "12", False, False, False),
       ("AAA", 10, 2, "HARD", 111.0, 1, False, "1", True, False, False),
       ("AAA", 11, 3, "SOFT", 113.0, 1, False, "1", False, True, False),
       ("AAA", 12, 3, "SOFT", 95.0, 1, True, "1", False, False, False),
       ("BBB", 1, 1, None, 89.0, 1, False, "1", False, False, True),
       ("BBB", 2, 1, None, None, None, False, "1", False, False, False)]
)


@pytest.fixture(scope="module")
def enriched(spark):
    template = staged_laps(spark.createDataFrame([], RAW_SCHEMA))
    rows = []
    for (driver, lap, stint, compound, time, pos, acc, status, pit_in, pit_out, deleted) in ROWS:
        rows.append({
            **{f.name: None for f in template.schema.fields},
            "driver": driver, "team": "Team " + driver, "lap_number": lap, "stint": stint,
            "tyre_compound": compound, "lap_time_sec": time, "position": pos, "is_accurate": acc,
            "track_status": status, "pit_in_time_sec": 1.0 if pit_in else None,
            "pit_out_time_sec": 1.0 if pit_out else None, "is_deleted": deleted,
            "tyre_life_laps": lap, "series": "TEST", "year": 2025, "round_number": 1,
            "event_name": "Test Grand Prix", "session_type": "R",
            "loaded_at": datetime(2025, 6, 2, 6, 0, 0),
        })
    staged = spark.createDataFrame(rows, template.schema)
    return enriched_laps(staged).cache()


def test_driver_pace(enriched):
    rows = driver_race_pace(enriched).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.driver == "AAA" and r.total_green_flag_laps == 6
    assert r.fastest_lap_sec == 90.0
    assert r.avg_lap_time_sec == pytest.approx(92.5)
    assert r.median_lap_time_sec == pytest.approx(92.5)
    assert r.lap_time_stddev == pytest.approx(1.870829, abs=1e-6)
    assert r.avg_gap_to_fastest_lap_sec == pytest.approx(3.5)


def test_tyre_stints(enriched):
    rows = {r.stint: r for r in tyre_stints(enriched).collect()}
    assert set(rows) == {1, 2, 3}
    assert all(r.driver == "AAA" for r in rows.values())
    s1, s2, s3 = rows[1], rows[2], rows[3]
    assert (s1.stint_start_lap, s1.stint_end_lap, s1.stint_lap_count) == (1, 1, 1)
    assert (s1.avg_first_3_laps_sec, s1.avg_last_3_laps_sec, s1.deg_first_to_last_sec) == (96.0, 96.0, 0.0)
    assert (s2.stint_start_lap, s2.stint_end_lap, s2.stint_lap_count) == (4, 9, 6)
    assert s2.fastest_lap_sec == 90.0 and s2.avg_lap_time_sec == pytest.approx(93.0)
    assert s2.avg_first_3_laps_sec == pytest.approx(90.5)
    assert s2.avg_last_3_laps_sec == pytest.approx(94.25)
    assert s2.deg_first_to_last_sec == pytest.approx(3.75)
    assert s2.avg_green_flag_lap_sec == pytest.approx(92.0)
    assert (s3.stint_start_lap, s3.stint_end_lap, s3.stint_lap_count) == (12, 12, 1)
    assert s3.deg_first_to_last_sec == 0.0


def test_stint_lap_numbers_count_pit_laps(enriched):
    numbers = {
        r.lap_number: r.stint_lap_number
        for r in enriched.where(F.col("driver") == "AAA").select("lap_number", "stint_lap_number").collect()
    }
    assert [numbers[lap] for lap in range(1, 13)] == [1, 2, 1, 2, 3, 4, 5, 6, 7, 8, 1, 2]
