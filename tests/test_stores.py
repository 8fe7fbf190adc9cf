"""Stores that change as a whole, landed loads, merged files, and refreshes that read new loads alone."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from pitwall.functions.reporting import round_reported
from pitwall.operators.enrichment import enriched_laps
from pitwall.operators.landing import raw_duplicate_rows
from pitwall.operators.pace import driver_race_pace
from pitwall.operators.staging import staged_laps
from pitwall.operators.stints import tyre_stints
from pitwall.operators.versions import current_laps
from pitwall.plans import jobs, refresh
from pitwall.plans.ingest import ingest_laps
from pitwall.plans.reconciliation import landed_feed_reconciliation, repair_landed_races
from pitwall.plans.upsert import merge_calendar
from pitwall.schemas import LAP
from pitwall.sources.landed import LandedLaps
from pitwall.sources.sinks import unseen_rows
from pitwall.sources.store import Store
from pitwall.sources.tables import read_raw_laps, table_path
from tests.conftest import canonical


def files_read(df) -> set[str]:
    return {re.sub(r".*/change=", "", path) for path in df.inputFiles()}


@pytest.fixture(scope="module")
def raw(spark, odd):
    return jobs.raw(spark, odd).where("year in ('2024', '2025')").cache()


def test_a_change_that_fails_leaves_the_tables_as_they_were(spark, tmp_path):
    store, rows = Store(spark, str(tmp_path)), spark.range(5)
    with store.change() as version:
        version.append("numbers", rows)
    with pytest.raises(ZeroDivisionError), store.change() as version:
        version.replace("numbers", spark.range(9))
        version.notes["seen"] = 1 // 0
    assert store.newest().read("numbers", rows.schema).count() == 5 and store.newest().notes == {}
    left = [folder for folder in os.listdir(tmp_path / "numbers")]
    assert len(left) == 2 and store.drop_replaced() == [] and len(os.listdir(tmp_path / "numbers")) == 1


def test_a_second_writer_does_not_overwrite_the_first(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="another job"), store.change() as version:
        version.append("numbers", spark.range(5))
        with Store(spark, str(tmp_path)).change() as other:
            other.append("numbers", spark.range(7))
    assert store.newest().read("numbers", spark.range(1).schema).count() == 7


def test_a_failed_calendar_merge_keeps_the_old_calendar(spark, sf001, tmp_path):
    sessions, store = jobs.sessions(spark, sf001), str(tmp_path)
    before = merge_calendar(spark, sessions.where("revision = 1"), store).count()
    broken = sessions.withColumn("revision", F.raise_error(F.lit("made up to fail")).cast("int"))
    with pytest.raises(Exception):
        merge_calendar(spark, broken, store)
    assert merge_calendar(spark, sessions.limit(0), store).count() == before > 0


def test_landing_a_race_reads_no_landed_laps(spark, sf001, tmp_path):
    path, tables = str(tmp_path / "raw"), [table_path(sf001, t) for t in ("lap_feed", "race_sessions")]
    landed = LandedLaps(spark, path)
    assert ingest_laps(spark, tables[0], path, tables[1], 2026, 1, 5).count() > 0
    first = {r["round_number"] for r in landed.races().collect()}
    # Without the files of the laps, races are still known.
    for folder in landed.store.newest().folders["laps"]:
        for name in os.listdir(f"{path}/{folder}"):
            os.truncate(f"{path}/{folder}/{name}", 0)
    again = ingest_laps(spark, tables[0], path, tables[1], 2026, 1, 13)
    assert first.isdisjoint({r["round_number"] for r in again.select("round_number").distinct().collect()})
    assert again.count() > 0


def test_one_season_reads_its_own_partition(spark, raw, tmp_path):
    landed = LandedLaps(spark, str(tmp_path))
    landed.land(raw)
    season = landed.laps().where("year = '2025'")
    plan = season._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*year", plan)
    assert canonical(season.toPandas()) == canonical(raw.where("year = '2025'").toPandas())


def test_merged_files_hold_the_same_rows_and_refreshes_still_read_new_loads_alone(spark, raw, tmp_path):
    landed, store = LandedLaps(spark, str(tmp_path / "raw")), str(tmp_path / "tables")
    part = F.pmod(F.xxhash64("Driver", "LapNumber", "round_number"), F.lit(4))
    for i in range(3):
        landed.land(raw.where(part == i), f"load {i}")
    refresh.refresh_new_loads(spark, landed, store)
    landed.land(raw.where(part == 3), "load 3")
    new = landed.laps(["load 3"])
    assert files_read(new) < files_read(landed.laps()) and len({x.split("/")[0] for x in files_read(new)}) == 1
    assert landed.merge_small_files() == []
    assert set(landed.season_files().values()) == {1}
    kept = [name for _, _, names in os.walk(tmp_path / "raw" / "laps") for name in names if name.endswith(".parquet")]
    assert len(kept) == 2
    assert canonical(landed.laps().toPandas()) == canonical(raw.toPandas())
    assert canonical(landed.laps(["load 3"]).toPandas()) == canonical(raw.where(part == 3).toPandas())
    state = landed.store.newest().number
    landed.merge_small_files()
    assert landed.store.newest().number == state
    refresh.refresh_new_loads(spark, landed, store)
    assert refresh.read_layer(spark, store, refresh.STAGED).count() == raw.count()


def test_repair_lands_what_differs_once(spark, odd, tmp_path):
    path = str(tmp_path)
    landed, feed = LandedLaps(spark, path), jobs.feed(spark, odd)
    landed.land(jobs.raw(spark, odd))
    tables = table_path(odd, "lap_feed"), path, table_path(odd, "race_sessions")
    findings = lambda: landed_feed_reconciliation(read_raw_laps(spark, path), feed).groupBy("finding").count()
    before = dict(findings().collect())
    assert repair_landed_races(spark, *tables).count() == before.get("missing", 0) + before.get("changed", 0) > 0
    assert set(dict(findings().collect())) <= {"extra"}
    assert repair_landed_races(spark, *tables).count() == 0


def test_a_batch_landed_thousands_of_times_is_dealt_over_many_tasks(spark, raw):
    """250 laps of one race, copied 400 times for this test, among a shuffle of 64 parts."""
    race = raw.select("series", "year", "round_number").distinct().orderBy("series", "year", "round_number").first()
    batch = raw.where((F.col("series") == race.series) & (F.col("year") == race.year) & (F.col("round_number") == race.round_number))
    copies = spark.createDataFrame(batch.limit(250).collect(), raw.schema).crossJoin(spark.range(400)).drop("id")
    staged = staged_laps(copies.unionByName(raw))
    settings = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        enriched = enriched_laps(staged, balanced=True)
        sizes = [r["count"] for r in enriched.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 100_000 + raw.count() and max(sizes) < sum(sizes) / 8
    finally:
        for key, value in before.items():
            spark.conf.set(key, value) if value is not None else spark.conf.unset(key)
    numbers = enriched.groupBy(*refresh.STINT).agg(F.max("stint_lap_number").alias("last"), F.countDistinct("stint_lap_number").alias("n"), F.count("*").alias("rows"))
    assert numbers.where("last != n or n != rows").count() == 0


def test_command_line_adopts_repairs_compacts_and_refreshes(spark, odd, tmp_path, capsys):
    from pitwall.__main__ import main

    landed, store = str(tmp_path / "landed"), str(tmp_path / "tables")
    main(["adopt", "--table", table_path(odd, "raw_laps"), "--raw", landed])
    main(["repair", "--feed", table_path(odd, "lap_feed"), "--raw", landed, "--sessions", table_path(odd, "race_sessions")])
    main(["compact", "--raw", landed])
    main(["refresh", "--raw", landed, "--store", store, "--correct"])
    assert "enriched_laps" in capsys.readouterr().out
    laps = current_laps(staged_laps(read_raw_laps(spark, landed)))
    assert refresh.read_layer(spark, store, refresh.STAGED).count() == laps.count() > 0


def plan_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_the_first_rows_of_a_table_are_not_compared_with_stored_ones(spark, raw, tmp_path):
    laps = staged_laps(raw)
    stored = Store(spark, str(tmp_path)).newest().read(refresh.STAGED, laps.schema)
    assert "Join" not in plan_of(unseen_rows(laps, stored, LAP))


def test_part_of_a_race_is_enriched_as_within_the_whole_race(raw):
    laps = staged_laps(raw)
    late = "lap_number > 10"
    part = round_reported(enriched_laps(laps.where(late), balanced=True, among=laps))
    whole = round_reported(enriched_laps(laps, balanced=True).where(late))
    assert part.columns == whole.columns
    assert canonical(part.toPandas()) == canonical(whole.toPandas()) != []


def test_duplicates_are_found_without_holding_whole_rows(spark, raw):
    grouping = raw_duplicate_rows(raw)._jdf.queryExecution().executedPlan().toString()
    shuffled = re.search(r"hashpartitioning\((.*?)\)", grouping).group(1)
    assert "Driver" in shuffled and "TrackStatus" not in shuffled
    # Made up: a row, its copy, and one whose texts stand in other columns.
    row = raw.limit(1).withColumns({"Team": F.lit("a"), "DeletedReason": F.lit(None).cast("string")}).localCheckpoint()
    moved = row.withColumns({"Team": F.lit(None).cast("string"), "DeletedReason": F.lit("a")})
    assert [x["copies"] for x in raw_duplicate_rows(row.union(row).union(moved)).collect()] == [2]
