"""Laps are moved between tasks as seldom as the tables allow."""

from __future__ import annotations

import re

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from pitwall.functions.reporting import round_reported
from pitwall.operators.enrichment import enriched_laps
from pitwall.operators.staging import split_parseable, staged_laps
from pitwall.operators.stints import tyre_stints
from pitwall.plans import jobs, refresh
from pitwall.sources.landed import LandedLaps
from pitwall.sources.store import SCAN_BYTES, Store
from tests.conftest import canonical


def exchanges(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"Exchange (\w+)", plan)


def test_laps_dealt_by_race_are_enriched_without_another_shuffle(spark, odd):
    laps = staged_laps(jobs.raw(spark, odd))
    dealt = laps.withColumn("part", F.pmod(F.xxhash64("series", "year", "round_number"), F.lit(5))).repartition(7, "year", "part")
    enriched = enriched_laps(dealt, dealt_by=("part",))
    assert exchanges(enriched) == ["hashpartitioning"]
    assert enriched._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1
    assert canonical(round_reported(enriched).toPandas()) == canonical(round_reported(enriched_laps(laps)).toPandas())


def test_first_laps_are_shuffled_once_for_both_tables(spark, odd, tmp_path, monkeypatch):
    shuffles, write = {}, DataFrameWriter.parquet

    def noted(writer, path, *args, **options):
        shuffles[path.split("/")[-2]] = exchanges(writer._df)
        write(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    refresh.refresh_all(spark, jobs.raw(spark, odd), str(tmp_path))
    assert (shuffles[refresh.STAGED], shuffles[refresh.ENRICHED]) == (["hashpartitioning"], [])
    staged = staged_laps(split_parseable(jobs.raw(spark, odd))[0])
    for name, want in ((refresh.STAGED, staged), (refresh.ENRICHED, enriched_laps(staged))):
        stored = refresh.read_layer(spark, str(tmp_path), name)
        assert canonical(round_reported(stored).toPandas()) == canonical(round_reported(want).toPandas()) != []


def test_a_race_too_large_for_a_task_is_stored_the_same(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr(refresh, "TASK_LAPS", 1)
    refresh.refresh_all(spark, jobs.raw(spark, odd), str(tmp_path))
    want = enriched_laps(staged_laps(split_parseable(jobs.raw(spark, odd))[0]))
    stored = refresh.read_layer(spark, str(tmp_path), refresh.ENRICHED)
    assert canonical(round_reported(stored).toPandas()) == canonical(round_reported(want).toPandas()) != []


def test_laps_are_not_sorted_by_part_before_they_are_written(spark, odd, tmp_path, monkeypatch):
    jobs.raw(spark, odd).createOrReplaceTempView("odd_laps")
    spark.sql(f"CREATE TABLE laps_by_season (lap STRING, year STRING) USING parquet PARTITIONED BY (year) LOCATION '{tmp_path}/table'")
    plan = lambda: spark.sql("EXPLAIN INSERT INTO laps_by_season SELECT LapNumber, year FROM odd_laps").first()[0]
    plans, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda *args, **options: (plans.append(plan()), write(*args, **options))[1])
    try:
        LandedLaps(spark, f"{tmp_path}/landed").land(jobs.raw(spark, odd), deal=False)
        assert plans and not any("Sort [" in x for x in plans)
        assert "Sort [" in plan()  # The session's own writes stay as they were.
    finally:
        spark.sql("DROP TABLE laps_by_season")


def test_stint_counts_are_joined_by_blocks_of_a_stint(spark, odd):
    plan = tyre_stints(enriched_laps(staged_laps(jobs.raw(spark, odd))))._jdf.queryExecution().optimizedPlan().toString()
    assert "stint_block" in plan and "lap_key" not in plan


def test_seasons_are_merged_in_one_write(spark, odd, tmp_path):
    landed, raw = LandedLaps(spark, str(tmp_path)), jobs.raw(spark, odd).where("year in ('2024', '2025')")
    for i in range(2):
        landed.land(raw.where(F.pmod(F.xxhash64("Driver", "LapNumber"), F.lit(2)) == i), deal=False)
    landed.merge_small_files()
    folders = Store(spark, str(tmp_path)).newest().folders["laps"]
    assert len(folders) > 1 and len({folder.split("/")[1] for folder in folders}) == 1
    assert set(landed.season_files().values()) == {1}
    assert canonical(landed.laps().toPandas()) == canonical(raw.toPandas())


def test_tasks_of_a_refresh_read_few_files_each(spark, odd, tmp_path, monkeypatch):
    name, scans, write = "spark.sql.files.maxPartitionBytes", set(), DataFrameWriter.parquet
    before = spark.conf.get(name)
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda *args, **options: (scans.add(int(spark.conf.get(name))), write(*args, **options))[1])
    refresh.refresh_all(spark, jobs.raw(spark, odd), str(tmp_path))
    assert scans == {SCAN_BYTES}
    assert spark.conf.get(name) == before  # The session's own scans stay as they were.
