"""Landing, incremental refresh, upserts and streams, run against fresh folders."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timezone

import duckdb
import pytest
from pyspark.sql import functions as F

from pitwall.functions.reporting import round_reported
from pitwall.operators.enrichment import enriched_laps
from pitwall.operators.staging import split_parseable, staged_laps
from pitwall.plans import jobs, refresh
from pitwall.plans.ingest import ingest_laps, ingest_laps_sql, load_report, load_time_label
from pitwall.schemas import RAW_COLUMNS
from pitwall.sources.landed import LandedLaps
from pitwall.sources.tables import read_raw_laps, table_path
from pitwall.streaming.jobs import enrich_raw_stream, read_streamed, stage_raw_stream
from tests.conftest import canonical, duck


def fresh(name: str) -> str:
    return tempfile.mkdtemp(prefix=f"pitwall-{name}-", dir="/tmp")


def test_ingest_lands_pending_races_once(spark, sf001):
    target = fresh("ingest") + "/raw_laps"
    at = datetime(2026, 12, 1, 6, 0, 0, 123456, tzinfo=timezone.utc)
    args = (table_path(sf001, "lap_feed"), target, table_path(sf001, "race_sessions"), 2026, 1, 13)
    landed = ingest_laps(spark, *args, loaded_at=at).toPandas()
    assert len(landed) > 0 and list(landed.columns) == list(RAW_COLUMNS)

    con = duck(sf001)
    con.execute("CREATE OR REPLACE VIEW raw_laps AS SELECT * FROM read_parquet('{}/raw_laps.parquet') WHERE false".format(sf001))
    want = con.execute(ingest_laps_sql(2026, 1, 13, load_time_label(at))).df()
    assert canonical(landed) == canonical(want)

    again = ingest_laps(spark, *args, loaded_at=datetime(2026, 12, 2, tzinfo=timezone.utc))
    assert again.count() == 0
    report = load_report(read_raw_laps(spark, target)).collect()
    totals = [r for r in report if r.series is None]
    assert len(totals) == 1 and totals[0].laps == len(landed)


def test_landed_text_round_trips_to_feed_values(spark, sf001):
    target = fresh("roundtrip") + "/raw_laps"
    ingest_laps(spark, table_path(sf001, "lap_feed"), target, table_path(sf001, "race_sessions"), 2026, 1, 13)
    staged = staged_laps(read_raw_laps(spark, target))
    feed = jobs.feed(spark, sf001).where("session_type = 'R' AND year = 2026")
    joined = staged.join(
        feed, (staged.series == feed.series) & (staged.driver == feed.Driver)
        & (staged.round_number == feed.round_number) & (staged.lap_number == feed.LapNumber.cast("int"))
    )
    bad = joined.where(
        ~F.coalesce(staged.lap_time_sec == feed.LapTime / 1e6, staged.lap_time_sec.isNull() & feed.LapTime.isNull())
        | ~F.coalesce(staged.is_accurate == feed.IsAccurate, F.lit(False))
        | ~F.coalesce(staged.lap_start_date == feed.LapStartDate,
                      staged.lap_start_date.isNull() & feed.LapStartDate.isNull())
    )
    assert joined.count() == staged.count() > 0
    assert bad.count() == 0


def test_refresh_twice_adds_nothing(spark, odd):
    store = fresh("refresh")
    raw = jobs.raw(spark, odd)
    first = {r.table_name: r.rows for r in refresh.refresh_all(spark, raw, store).collect()}
    second = {r.table_name: r.rows for r in refresh.refresh_all(spark, raw, store).collect()}
    assert first == second
    assert first["staged_laps"] == raw.count()


def test_refresh_in_two_steps_matches_one_step_for_new_races(spark, odd):
    """Races landed in a later run reach every layer; earlier races are not recomputed."""
    raw = jobs.raw(spark, odd)
    cutoff = F.col("loaded_at") < "2025-01-01"
    early_races = raw.where(cutoff).select("series", "year", "round_number").distinct()
    late_only = raw.join(early_races, ["series", "year", "round_number"], "left_anti")
    store = fresh("twostep")
    refresh.refresh_all(spark, raw.join(late_only.select("series", "year", "round_number").distinct(),
                                        ["series", "year", "round_number"], "left_anti"), store)
    refresh.refresh_all(spark, raw, store)
    one = fresh("onestep")
    refresh.refresh_all(spark, raw, one)
    # Means summed in a different order differ in the last bits; compare at report precision.
    for layer in (refresh.ENRICHED, refresh.STINTS, refresh.SUMMARY, refresh.PACE):
        a = round_reported(refresh.read_layer(spark, store, layer)).toPandas()
        b = round_reported(refresh.read_layer(spark, one, layer)).toPandas()
        assert canonical(a) == canonical(b), layer


def _split_raw_by_race(spark, folder, parts):
    """Write the raw table as several files, each holding whole races (all their loads)."""
    out = fresh("raw-split")
    raw = jobs.raw(spark, folder).withColumn("part", F.abs(F.hash("series", "year", "round_number")) % parts)
    for p in range(parts):
        raw.where(F.col("part") == p).drop("part").coalesce(1).write.parquet(f"{out}/tmp{p}")
        files = [f for f in os.listdir(f"{out}/tmp{p}") if f.endswith(".parquet")]
        if files:
            os.replace(f"{out}/tmp{p}/{files[0]}", f"{out}/raw_laps_part{p}.parquet")
    return out


def test_staging_stream_matches_batch_and_restarts_cleanly(spark, odd):
    source = _split_raw_by_race(spark, odd, 3)
    run = fresh("stream-stage")
    q = stage_raw_stream(spark, source, "raw_laps_part*.parquet", f"{run}/staged", f"{run}/ck", max_files_per_batch=1)
    q.awaitTermination()
    q = stage_raw_stream(spark, source, "raw_laps_part*.parquet", f"{run}/staged", f"{run}/ck", max_files_per_batch=1)
    q.awaitTermination()
    got = read_streamed(spark, f"{run}/staged", staged_laps).toPandas()
    want = staged_laps(jobs.raw(spark, odd)).toPandas()
    assert canonical(got) == canonical(want)


def test_enrichment_stream_matches_batch_when_races_arrive_whole(spark, odd):
    source = _split_raw_by_race(spark, odd, 3)
    run = fresh("stream-enrich")
    q = enrich_raw_stream(spark, source, "raw_laps_part*.parquet", f"{run}/received", f"{run}/enriched",
                          f"{run}/ck", max_files_per_batch=1)
    q.awaitTermination()
    got = read_streamed(spark, f"{run}/enriched", lambda laps: enriched_laps(staged_laps(laps))).toPandas()
    want = enriched_laps(staged_laps(jobs.raw(spark, odd))).toPandas()
    assert canonical(got) == canonical(want)


def test_refresh_sees_loads_that_arrive_out_of_order(spark, odd):
    """Loads processed newest first still all reach the staged layer exactly once."""
    raw = jobs.raw(spark, odd)
    key = ["series", "year", "round_number", "Driver", "LapNumber"]
    old, new = raw.where(F.col("loaded_at") < "2025-01-01"), raw.where(F.col("loaded_at") >= "2025-01-01")
    landed, store = LandedLaps(spark, fresh("out-of-order")), fresh("out-of-order-tables")
    for load in (new, old):
        landed.land(load)
        refresh.refresh_new_loads(spark, landed, store)
    got = refresh.read_layer(spark, store, refresh.STAGED)
    assert got.count() == raw.count() - old.join(new.select(*key), key, "left_semi").count()
    assert got.select("loaded_at").distinct().count() >= old.select("loaded_at").distinct().count()


def test_incomplete_race_is_landed_again_whole(spark, sf001):
    from pitwall.operators.landing import incomplete_rounds
    from pitwall.plans.ingest import reland_races

    feed_path, sessions_path = table_path(sf001, "lap_feed"), table_path(sf001, "race_sessions")
    target = fresh("reland") + "/raw_laps"
    ingest_laps(spark, feed_path, target, sessions_path, 2026, 1, 13)
    full = read_raw_laps(spark, target)
    # A stopped load, made up for this test: keep only the first 250 rows of one race.
    race = full.select("series", "year", "round_number").distinct().orderBy("series", "year", "round_number").first()
    partial = full.where((F.col("series") == race.series) & (F.col("year") == race.year)
                         & (F.col("round_number") == race.round_number)).orderBy("Driver", "LapNumber").limit(250)
    broken = fresh("broken") + "/raw_laps"
    LandedLaps(spark, broken).land(partial)
    feed = spark.read.parquet(feed_path)
    stuck = incomplete_rounds(read_raw_laps(spark, broken), feed)
    assert stuck.count() == 1
    reland_races(spark, feed_path, broken, sessions_path, stuck)
    assert incomplete_rounds(read_raw_laps(spark, broken), feed).count() == 0


def test_merges_applied_load_by_load_equal_one_pass(spark, odd):
    from pitwall.plans.upsert import merge_current_laps, read_merged, replace_reloaded_races

    staged = staged_laps(jobs.raw(spark, odd))
    cuts = ["2023-01-01", "2024-06-01", "2025-06-01"]
    bounds = [None, *cuts, None]
    latest, whole = fresh("merge") + "/current", fresh("replace") + "/latest"
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        part = staged
        if lo:
            part = part.where(F.col("loaded_at") >= lo)
        if hi:
            part = part.where(F.col("loaded_at") < hi)
        merge_current_laps(spark, part, latest)
        replace_reloaded_races(spark, part, whole)
    merge_current_laps(spark, staged.where(F.col("loaded_at") >= cuts[-1]), latest)
    once_latest, once_whole = fresh("merge1") + "/current", fresh("replace1") + "/latest"
    merge_current_laps(spark, staged, once_latest)
    replace_reloaded_races(spark, staged, once_whole)
    for a, b in ((latest, once_latest), (whole, once_whole)):
        got = read_merged(spark, a, staged.schema).toPandas()
        want = read_merged(spark, b, staged.schema).toPandas()
        assert canonical(got) == canonical(want)


def test_a_merge_keeps_the_buckets_of_the_stored_table(spark, odd):
    """Merging stored races again, with another number of buckets, leaves one row for each lap."""
    from pitwall.plans.upsert import merge_current_laps, read_merged

    staged, target = staged_laps(jobs.raw(spark, odd)), fresh("buckets")
    merge_current_laps(spark, staged, target, buckets=16)
    rows = read_merged(spark, target, staged.schema).count()
    merge_current_laps(spark, staged.where("year = 2025"), target, buckets=8)
    merged = read_merged(spark, target, staged.schema)
    assert merged.count() == merged.select(*refresh.LAP).distinct().count() == rows


def test_calendar_merge_is_idempotent(spark, sf001):
    from pitwall.operators.landing import current_sessions
    from pitwall.plans.upsert import merge_calendar

    sessions = jobs.sessions(spark, sf001)
    store = fresh("calendar")
    merge_calendar(spark, sessions.where(F.col("revision") == 1), store)
    merge_calendar(spark, sessions, store)
    got = merge_calendar(spark, sessions, store).toPandas()
    want = current_sessions(sessions).toPandas()
    assert canonical(got[list(want.columns)]) == canonical(want)


def test_landing_stream_equals_one_load_of_every_pending_race(spark, sf001):
    from pitwall.streaming.jobs import land_feed_stream

    run = fresh("stream-land")
    target = f"{run}/raw_laps"
    q = land_feed_stream(spark, sf001, "lap_feed.parquet", target, jobs.sessions(spark, sf001), f"{run}/ck",
                         also_landed=(table_path(sf001, "raw_laps"),))
    q.awaitTermination()
    q = land_feed_stream(spark, sf001, "lap_feed.parquet", target, jobs.sessions(spark, sf001), f"{run}/ck",
                         also_landed=(table_path(sf001, "raw_laps"),))
    q.awaitTermination()
    got = read_raw_laps(spark, target).drop("loaded_at").toPandas()
    want = duck(sf001).execute(ingest_laps_sql(None, None, None, "x")).df().drop(columns=["loaded_at"])
    assert len(got) > 0
    assert canonical(got) == canonical(want)


def test_refresh_picks_up_laps_that_arrive_later_in_a_known_load(spark, odd, tmp_path):
    """Half of every load first, then all of it: the same laps as one run over everything."""
    from pyspark.sql import functions as F

    from pitwall.plans import jobs, refresh

    everything = jobs.raw(spark, odd).where("year = '2025'")
    half = everything.where(F.pmod(F.xxhash64("Driver", "LapNumber"), F.lit(2)) == 0)
    twice, once = str(tmp_path / "twice"), str(tmp_path / "once")
    for store, loads in ((twice, (half, everything)), (once, (everything,))):
        for raw in loads:
            refresh.refresh_all(spark, raw, store)
    for layer in (refresh.STAGED, refresh.ENRICHED):
        keys = [
            sorted(map(str, refresh.read_layer(spark, s, layer).select(*refresh.LAP).distinct().collect())) for s in (twice, once)
        ]
        assert keys[0] and keys[0] == keys[1]


STREAMS = (jobs.stream_land_laps, jobs.stream_staged_laps, jobs.stream_live_classification, jobs.stream_enrich_completed_races,
           jobs.stream_rejoin_positions)


def test_streams_read_tables_of_part_files_and_land_split_races(spark, sf001, tmp_path):
    """A table that is a folder of part files, one file a batch, gives the rows of a single file."""
    split = tmp_path / "split"
    split.mkdir()
    for table in ("raw_laps", "lap_feed", "race_sessions"):
        rows = spark.read.parquet(f"{sf001}/{table}.parquet")
        rows.repartition(3).write.parquet(str(split / f"{table}.parquet"))
    for stream in STREAMS:
        assert stream(spark, str(split)).count() == stream(spark, sf001).count() > 0


def test_streams_over_empty_tables_give_no_rows(spark, sf001, tmp_path):
    for table in ("raw_laps", "lap_feed", "race_sessions"):
        spark.read.parquet(f"{sf001}/{table}.parquet").limit(0).write.parquet(str(tmp_path / f"{table}.parquet"))
    for stream in STREAMS:
        assert stream(spark, str(tmp_path)).count() == 0


def test_wall_time_in_a_session_zone_that_skips_the_hour(spark):
    from pyspark.sql import functions as F

    from pitwall.functions.rendering import utc_wall_time

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        at = F.timestamp_micros(F.lit(1741487400000001))
        assert spark.range(1).select(utc_wall_time(at)).first()[0] == "2025-03-09 02:30:00.000001"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_rebuild_replaces_rows_that_refreshes_keep(spark, odd):
    raw = jobs.raw(spark, odd)
    store, whole = fresh("rebuild"), fresh("whole")
    for part in (raw.where("try_cast(LapNumber as double) <= 10"), raw):
        refresh.refresh_all(spark, part, store)
    counts = lambda s: sorted(map(str, refresh.race_counts(spark, s).collect()))
    stale = counts(store)
    refresh.refresh_all(spark, raw, whole)
    assert counts(store) == stale != counts(whole)
    with pytest.raises(Exception):
        refresh.rebuild_all(spark, raw.drop("Driver"), store)
    assert counts(store) == stale
    refresh.rebuild_all(spark, raw, store)
    assert counts(store) == counts(whole)
    refresh.refresh_all(spark, raw, store)
    assert counts(store) == counts(whole)


def test_numbers_too_large_for_an_integer_are_set_aside(spark, odd):
    """The tyre age of one lap is made up to be out of range."""
    raw = jobs.raw(spark, odd).limit(20).withColumn("TyreLife", F.when(F.monotonically_increasing_id() == 0, "99999999999.0").otherwise("3.0"))
    good, bad = split_parseable(spark.createDataFrame(raw.collect(), raw.schema))
    assert [r.bad_columns for r in bad.collect()] == ["TyreLife"]
    assert staged_laps(good).count() == 19
