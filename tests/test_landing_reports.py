"""Landing reports over a small season whose expected rows are written out by hand.

All races and laps are made up for the test. Race 1 is landed whole, race 2 twice, race 3 only in
part, race 4 not at all, race 5 was cancelled, and race 6 is landed but not in the calendar.
"""

from __future__ import annotations

from datetime import datetime

import pytest

from pitwall.operators import landing, staging, versions
from pitwall.operators.enrichment import enriched_laps
from pitwall.operators.pace import driver_race_pace
from pitwall.operators.stints import tyre_stints
from pitwall.schemas import FEED_SCHEMA, RAW_SCHEMA, SESSIONS_SCHEMA

FIRST, SECOND = "2025-07-07 06:00:00.000000+00:00", "2025-07-14 06:00:00.000000+00:00"
TEXTS = {"Stint": "1.0", "TrackStatus": "1", "Compound": "SOFT", "session_type": "R", "TyreLife": "1.0", "LapTime": "90.5"}


def raw_lap(race: int, driver: str, lap: int, loaded_at: str = FIRST, **changes: str) -> dict:
    row = {f.name: "nan" for f in RAW_SCHEMA.fields}
    row |= {name: "False" for name in ("IsPersonalBest", "FreshTyre", "Deleted", "FastF1Generated", "IsAccurate")}
    row |= TEXTS | {
        "Driver": driver, "DriverNumber": "7", "Team": "Team", "LapNumber": f"{lap}.0", "LapStartDate": "2025-07-01 12:00:00.000000",
        "series": "TEST", "year": "2025", "round_number": str(race), "event_name": f"Race {race}", "loaded_at": loaded_at,
    }
    return row | changes


@pytest.fixture(scope="module")
def raw(spark):
    rows = [raw_lap(1, d, lap) for d in ("AAA", "BBB") for lap in (1, 2)]
    rows += [raw_lap(2, "AAA", lap) for lap in (1, 2)]
    rows += [raw_lap(2, "AAA", 1, SECOND), raw_lap(2, "AAA", 2, SECOND, Deleted="True")]
    rows += [raw_lap(3, "AAA", 1), raw_lap(3, "AAA", 1)]
    rows += [raw_lap(6, "AAA", 1, LapTime="fast"), raw_lap(6, "AAA", 2)]
    return spark.createDataFrame(rows, RAW_SCHEMA)


@pytest.fixture(scope="module")
def feed(spark):
    laps = [(1, d, lap) for d in ("AAA", "BBB") for lap in (1, 2)] + [(2, "AAA", 1), (2, "AAA", 2)]
    laps += [(3, "AAA", lap) for lap in (1, 2, 3)] + [(4, "AAA", lap) for lap in (1, 2)]
    empty = {f.name: None for f in FEED_SCHEMA.fields}
    rows = [
        empty | {"Driver": d, "LapNumber": float(lap), "series": "TEST", "year": 2025, "round_number": race, "session_type": "R"}
        for race, d, lap in laps
    ]
    sprint = rows[-1] | {"round_number": 5, "session_type": "S"}
    return spark.createDataFrame([*rows, sprint], FEED_SCHEMA)


@pytest.fixture(scope="module")
def sessions(spark):
    empty = {f.name: None for f in SESSIONS_SCHEMA.fields}
    rows = []
    for race, revision, status in [(1, 1, "completed"), (4, 1, "completed"), (5, 1, "scheduled"), (5, 2, "cancelled"), (9, 1, "scheduled")]:
        rows.append(empty | {
            "session_id": 10 * race + revision, "series": "TEST", "year": 2025, "round_number": race, "session_type": "R",
            "event_name": f"Race {race}", "status": status, "revision": revision, "updated_at": datetime(2025, 1, revision),
        })
    return spark.createDataFrame(rows, SESSIONS_SCHEMA)


def rows_of(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


def test_pending_rounds_are_fed_but_not_landed(feed, raw):
    assert rows_of(landing.pending_rounds(feed, raw, 2025, 1, 6)) == [("TEST", 2025, 4, 2)]
    assert rows_of(landing.pending_rounds(feed, raw, 2025, 1, 3)) == []


def test_incomplete_rounds_count_distinct_laps(feed, raw):
    assert rows_of(landing.incomplete_rounds(raw, feed)) == [("TEST", 2025, 3, 1, 3)]


def test_reloaded_rounds_name_first_and_last_load(raw):
    got = landing.reloaded_rounds(raw).collect()
    assert [(r.series, r.year, r.round_number, r.loads, r["rows"]) for r in got] == [("TEST", "2025", "2", 2, 4)]
    assert got[0].last_loaded_at - got[0].first_loaded_at == datetime(2025, 7, 14) - datetime(2025, 7, 7)


def test_unavailable_rounds_have_their_current_status(sessions, feed):
    assert rows_of(landing.unavailable_rounds(sessions, feed, 2025, 1, 6)) == [("TEST", 2025, 5, "cancelled")]


def test_requested_feed_races_leave_sprints_and_other_rounds_out(feed):
    got = landing.requested_feed_races(feed, 2025, 4, 5)
    assert rows_of(got.select("round_number", "LapNumber")) == [(4, 1.0), (4, 2.0)]


def test_repeated_rows_are_counted_once_with_their_copies(raw):
    got = landing.raw_duplicate_rows(raw).select("round_number", "Driver", "LapNumber", "copies")
    assert rows_of(got) == [("3", "AAA", "1.0", 2)]


def test_quarantine_holds_the_unparseable_lap_only(raw):
    got = staging.raw_parse_quarantine(raw).collect()
    assert [(r.round_number, r.Driver, r.LapNumber, r.bad_columns) for r in got] == [("6", "AAA", "1.0", "LapTime")]


def test_current_laps_take_the_later_load(raw):
    laps = versions.current_laps(staging.staged_laps(raw.where("round_number = '2'")))
    got = {r.lap_number: (r.is_deleted, r.loaded_at.day) for r in laps.collect()}
    assert got == {1: (False, 14), 2: (True, 14)}
