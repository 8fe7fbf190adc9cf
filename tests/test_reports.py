"""Reports without an equivalent SQL statement: quantile accuracy, undercuts, quality rules, plan shape."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pitwall.operators import quality
from pitwall.operators.enrichment import clean_laps, enriched_laps
from pitwall.operators.pace import approx_lap_time_quantiles, driver_race_pace
from pitwall.operators.race import undercut_analysis
from pitwall.operators.staging import staged_laps
from pitwall.operators.stints import tyre_stints
from pitwall.operators.versions import current_laps
from pitwall.plans import jobs


def test_approx_quantiles_within_one_percent_of_rank(spark, sf001):
    enriched = enriched_laps(staged_laps(jobs.raw(spark, sf001)))
    got = approx_lap_time_quantiles(enriched).toPandas()
    gaps = clean_laps(enriched).select("series", "year", "gap_to_fastest_lap_sec").toPandas()
    assert len(got) == gaps.groupby(["series", "year"]).ngroups
    for row in got.itertuples():
        values = np.sort(gaps[(gaps.series == row.series) & (gaps.year == row.year)].gap_to_fastest_lap_sec.values)
        n = len(values)
        assert row.clean_laps == n
        for q, v in ((0.1, row.p10_gap_sec), (0.5, row.p50_gap_sec), (0.9, row.p90_gap_sec)):
            lo = np.searchsorted(values, v, side="left") + 1
            hi = np.searchsorted(values, v, side="right")
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def _brute_force_undercuts(laps: pd.DataFrame, window: int = 5) -> set:
    """Every undercut attempt found by scanning each stop against every car of its race."""
    at = {(r.series, r.year, r.round_number, r.driver, r.lap_number): r for r in laps.itertuples()}
    stops = laps[laps.pit_in_time_sec.notna()]
    found = set()
    for s in stops.itertuples():
        race = (s.series, s.year, s.round_number)
        before = at.get(race + (s.driver, s.lap_number - 1))
        if before is None or pd.isna(before.position) or before.position <= 1:
            continue
        for other in laps[(laps.series == s.series) & (laps.year == s.year)
                          & (laps.round_number == s.round_number)].driver.unique():
            ob = at.get(race + (other, s.lap_number - 1))
            if ob is None or pd.isna(ob.position) or ob.position != before.position - 1:
                continue
            later = stops[(stops.series == s.series) & (stops.year == s.year)
                          & (stops.round_number == s.round_number) & (stops.driver == other)
                          & (stops.lap_number > s.lap_number) & (stops.lap_number <= s.lap_number + window)]
            if later.empty:
                continue
            rival_pit = int(later.lap_number.min())
            mine = at.get(race + (s.driver, rival_pit + 1))
            theirs = at.get(race + (other, rival_pit + 1))
            gained = None
            if mine is not None and theirs is not None and not pd.isna(mine.position) and not pd.isna(theirs.position):
                gained = bool(mine.position < theirs.position)
            found.add(race + (s.driver, other, int(s.lap_number), rival_pit, gained))
    return found


def test_undercuts_match_brute_force(spark, sf001):
    laps = current_laps(staged_laps(jobs.raw(spark, sf001)))
    got = undercut_analysis(laps).toPandas()
    assert len(got) > 0
    got_set = {
        (r.series, r.year, r.round_number, r.driver, r.rival, int(r.pit_lap), int(r.rival_pit_lap),
         None if pd.isna(r.undercut_gained) else bool(r.undercut_gained))
        for r in got.itertuples()
    }
    want = _brute_force_undercuts(
        laps.select("series", "year", "round_number", "driver", "lap_number", "position", "pit_in_time_sec").toPandas()
    )
    assert got_set == want


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_shuffles_once_on_the_race_key(spark, sf001):
    """Over a table read in many splits (no spreading), enrichment needs one exchange only."""
    from pitwall.sources.tables import read_raw_laps, table_path

    plan = _plan(enriched_laps(staged_laps(read_raw_laps(spark, table_path(sf001, "raw_laps")))))
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert len(exchanges) == 1, plan
    assert "hashpartitioning(series" in exchanges[0] and "round_number" in exchanges[0]


@pytest.mark.parametrize("name", [
    "driver_race_pace", "tyre_stints", "race_summary", "current_laps_plan", "pending_rounds",
    "pit_strategy_sequences", "undercut_analysis", "speed_trap_leaders",
])
def test_plans_stay_in_the_jvm_without_nested_loops(spark, sf001, name):
    if name == "current_laps_plan":
        df = current_laps(staged_laps(jobs.raw(spark, sf001)))
    else:
        df = getattr(jobs, name)(spark, sf001)
    plan = _plan(df)
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, sf001):
    plan = _plan(jobs.read_lap_feed(spark, sf001))
    assert "PushedFilters" in plan and "EqualTo(year,2025)" in plan
    scan = _plan(jobs.race_overview(spark, sf001))
    read_schema = [line for line in scan.splitlines() if "ReadSchema" in line]
    assert read_schema and "Sector1SessionTime" not in read_schema[0]


def test_balanced_enrichment_gives_the_same_rows(spark, odd):
    staged = staged_laps(jobs.raw(spark, odd))
    # A batch copied many times into one race, made up for this test.
    first = staged.select(F.min("round_number").alias("r")).first()["r"]
    one_race = staged.where((F.col("round_number") == first) & (F.col("lap_number") <= 2))
    copied = staged.unionByName(one_race.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(25)))).drop("k"))
    plain = enriched_laps(copied).toPandas()
    collapsed = enriched_laps(copied, balanced=True).toPandas()
    from tests.conftest import canonical

    assert len(plain) == len(collapsed) == copied.count()
    assert canonical(plain) == canonical(collapsed)


def test_command_line_writes_a_report(spark, sf001, tmp_path):
    from pitwall.__main__ import main

    out = str(tmp_path / "race_overview")
    main(["report", "race_overview", "--tables", sf001, "--out", out])
    written = spark.read.parquet(out)
    assert written.count() == jobs.race_overview(spark, sf001).count() > 0


def test_stored_layers_are_read_for_touched_seasons_only(spark, odd, tmp_path):
    from pitwall.plans import refresh

    store = str(tmp_path / "store")
    refresh.refresh_all(spark, jobs.raw(spark, odd), store)
    layer = refresh.read_layer(spark, store, refresh.ENRICHED).where("year = 2025")
    plan = _plan(layer)
    scan = [line for line in plan.splitlines() if "PartitionFilters" in line]
    assert scan and "year" in scan[0].split("PartitionFilters")[1].split("]")[0]
    assert layer.select("year").distinct().collect() == [(2025,)]
