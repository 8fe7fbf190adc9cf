"""Runnable jobs: each takes a session and a warehouse folder and returns a DataFrame.

The folder holds ``raw_laps``, ``lap_feed`` and ``race_sessions`` as
``<folder>/<table>.parquet``. Jobs that store tables between steps write a
fresh run folder below the shared checkpoint folder and return what they
stored. Reported doubles are rounded to the microsecond (see
``functions.reporting``) so results do not depend on how partitions combine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.functions.reporting import round_reported
from pitwall.operators import championship, enrichment, forecast, landing, pace, quality, race, staging, stints, strategy, summary, versions
from pitwall.plans import ingest as ingest_plan
from pitwall.plans import reconciliation, refresh, upsert
from pitwall.schemas import LAP
from pitwall.session import new_run_folder
from pitwall.sources import tables
from pitwall.streaming import jobs as streams
from pitwall.streaming import rejoin, standings

# The season and rounds a landing run asks for when none are given.
DEFAULT_YEAR = 2025
DEFAULT_FIRST_ROUND = 12
DEFAULT_LAST_ROUND = 14


def raw(spark: SparkSession, folder: str) -> DataFrame:
    path = tables.table_path(folder, tables.RAW_LAPS)
    return tables.read_raw_laps(spark, path, missing_ok=False)


def feed(spark: SparkSession, folder: str, **filters) -> DataFrame:
    return tables.read_lap_feed(spark, tables.table_path(folder, tables.LAP_FEED), session_type=None, **filters)


def sessions(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_race_sessions(spark, tables.table_path(folder, tables.RACE_SESSIONS))


def staged(spark: SparkSession, folder: str) -> DataFrame:
    return staging.staged_laps(raw(spark, folder))


def enriched(spark: SparkSession, folder: str) -> DataFrame:
    return enrichment.enriched_laps(staged(spark, folder))


def current(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The latest version of each lap, with its key and the named columns."""
    return versions.current_laps(staged(spark, folder), (*LAP, *columns))


# --- typed layers and marts -------------------------------------------------

def staged_laps(spark: SparkSession, folder: str) -> DataFrame:
    return round_reported(staged(spark, folder))


def enriched_laps(spark: SparkSession, folder: str) -> DataFrame:
    return round_reported(enrichment.enriched_laps(staged(spark, folder), balanced=True))


def clean_laps(spark: SparkSession, folder: str) -> DataFrame:
    return round_reported(enrichment.clean_laps(enriched(spark, folder)))


def stint_laps(spark: SparkSession, folder: str) -> DataFrame:
    return round_reported(enrichment.stint_laps(enriched(spark, folder)))


def driver_race_pace(spark: SparkSession, folder: str) -> DataFrame:
    return round_reported(pace.driver_race_pace(enriched(spark, folder)))


def tyre_stints(spark: SparkSession, folder: str) -> DataFrame:
    return round_reported(stints.tyre_stints(enrichment.enriched_laps(staged(spark, folder), balanced=True)))


def race_summary(spark: SparkSession, folder: str) -> DataFrame:
    return round_reported(summary.race_summary(enriched(spark, folder)))


# --- per-race and per-driver reports ---------------------------------------

def start_finish_positions(spark: SparkSession, folder: str) -> DataFrame:
    return summary.start_finish_positions(enriched(spark, folder))


def tyre_usage(spark: SparkSession, folder: str) -> DataFrame:
    return summary.tyre_usage(enriched(spark, folder))


def race_overview(spark: SparkSession, folder: str) -> DataFrame:
    return round_reported(race.race_overview(enriched(spark, folder)))


def race_fastest_lap(spark: SparkSession, folder: str) -> DataFrame:
    return round_reported(race.race_fastest_lap(enriched(spark, folder)))


def track_status_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return race.track_status_breakdown(enriched(spark, folder))


def deleted_laps_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    return race.deleted_laps_by_reason(enriched(spark, folder))


def speed_trap_leaders(spark: SparkSession, folder: str) -> DataFrame:
    return round_reported(race.speed_trap_leaders(staged(spark, folder)))


def neutralised_periods(spark: SparkSession, folder: str) -> DataFrame:
    return race.neutralised_periods(enriched(spark, folder))


def race_trace_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return round_reported(race.race_trace_gaps(current(spark, folder, "session_time_sec")))


def overtake_counts(spark: SparkSession, folder: str) -> DataFrame:
    return race.overtake_counts(current(spark, folder, "position"))


def pit_stop_list(spark: SparkSession, folder: str) -> DataFrame:
    columns = ("stint", "tyre_compound", "tyre_life_laps", "pit_in_time_sec")
    return stints.pit_stop_list(current(spark, folder, *columns))


def pit_strategy_sequences(spark: SparkSession, folder: str) -> DataFrame:
    return stints.pit_strategy_sequences(current(spark, folder, "stint", "tyre_compound", "pit_in_time_sec"))


def undercut_analysis(spark: SparkSession, folder: str) -> DataFrame:
    columns = ("position", "session_time_sec", "pit_in_time_sec", "pit_out_time_sec")
    return round_reported(race.undercut_analysis(current(spark, folder, *columns)))


def pit_stop_time_loss(spark: SparkSession, folder: str) -> DataFrame:
    columns = ("lap_time_sec", "pit_in_time_sec", "pit_out_time_sec", "track_status")
    return strategy.pit_stop_time_loss(current(spark, folder, *columns))


def stint_pace_by_tyre_age(spark: SparkSession, folder: str) -> DataFrame:
    columns = ("lap_time_sec", "stint", "tyre_compound", "tyre_life_laps", "pit_in_time_sec", "pit_out_time_sec", "track_status")
    return strategy.stint_pace_by_tyre_age(current(spark, folder, *columns))


def forecast_lap_times(spark: SparkSession, folder: str) -> DataFrame:
    columns = (
        "lap_time_sec", "tyre_compound", "tyre_life_laps", "pit_in_time_sec", "pit_out_time_sec", "track_status", "is_accurate",
    )
    return forecast.forecast_lap_times(current(spark, folder, *columns))


def fastest_stop_plans(spark: SparkSession, folder: str) -> DataFrame:
    columns = (
        "lap_time_sec", "tyre_compound", "tyre_life_laps", "pit_in_time_sec", "pit_out_time_sec", "track_status", "is_accurate",
    )
    return strategy.fastest_stop_plans(current(spark, folder, *columns))


def championship_standings(spark: SparkSession, folder: str) -> DataFrame:
    return championship.championship_standings(current(spark, folder, "session_time_sec"))


def race_passes(spark: SparkSession, folder: str) -> DataFrame:
    return championship.race_passes(current(spark, folder, "position", "pit_in_time_sec", "pit_out_time_sec"))


# --- pace reports -----------------------------------------------------------

def season_driver_pace(spark: SparkSession, folder: str) -> DataFrame:
    return round_reported(pace.season_driver_pace(enriched(spark, folder)))


def team_race_pace(spark: SparkSession, folder: str) -> DataFrame:
    return round_reported(pace.team_race_pace(enriched(spark, folder)))


def ideal_lap(spark: SparkSession, folder: str) -> DataFrame:
    return round_reported(pace.ideal_lap(enriched(spark, folder)))


def race_pace_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return round_reported(pace.race_pace_ranking(pace.driver_race_pace(enriched(spark, folder))))


def teammate_pace_gap(spark: SparkSession, folder: str) -> DataFrame:
    return round_reported(pace.teammate_pace_gap(pace.driver_race_pace(enriched(spark, folder))))


def tyre_age_pace_curve(spark: SparkSession, folder: str) -> DataFrame:
    return round_reported(pace.tyre_age_pace_curve(enriched(spark, folder)))


def approx_lap_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return pace.approx_lap_time_quantiles(enriched(spark, folder))


def compound_race_pace(spark: SparkSession, folder: str) -> DataFrame:
    return round_reported(stints.compound_race_pace(enriched(spark, folder)))


def compound_degradation_by_season(spark: SparkSession, folder: str) -> DataFrame:
    return round_reported(stints.compound_degradation_by_season(stints.tyre_stints(enriched(spark, folder))))


# --- data quality -----------------------------------------------------------

def unique_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unique_key_violations(staged(spark, folder))


def not_null_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.not_null_violations(staged(spark, folder))


def accepted_value_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.accepted_value_violations(staged(spark, folder))


def raw_parse_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return staging.raw_parse_quarantine(raw(spark, folder))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the five tables in a fresh run folder, then check them."""
    store = new_run_folder(spark, "quality_report")
    refresh.refresh_all(spark, raw(spark, folder), store)
    return quality.quality_report(refresh.built_tables(spark, store))


def refresh_all(spark: SparkSession, folder: str) -> DataFrame:
    """Build every layer from the landed laps in a fresh run folder; row counts per layer."""
    store = new_run_folder(spark, "refresh_all")
    return refresh.refresh_all(spark, raw(spark, folder), store)


# --- landing bookkeeping ----------------------------------------------------

def read_lap_feed(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_lap_feed(
        spark, tables.table_path(folder, tables.LAP_FEED),
        DEFAULT_YEAR, DEFAULT_FIRST_ROUND, DEFAULT_LAST_ROUND, "R",
    )


def loaded_rounds(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_landed_races(spark, tables.table_path(folder, tables.RAW_LAPS))


def pending_rounds(spark: SparkSession, folder: str) -> DataFrame:
    return landing.pending_rounds(
        feed(spark, folder), raw(spark, folder), DEFAULT_YEAR, DEFAULT_FIRST_ROUND, DEFAULT_LAST_ROUND
    )


def load_counts(spark: SparkSession, folder: str) -> DataFrame:
    return landing.load_counts(raw(spark, folder))


def tag_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return landing.tag_sessions(feed(spark, folder), sessions(spark, folder))


def incomplete_rounds(spark: SparkSession, folder: str) -> DataFrame:
    return landing.incomplete_rounds(raw(spark, folder), feed(spark, folder))


def landed_feed_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return reconciliation.landed_feed_reconciliation(raw(spark, folder), feed(spark, folder))


def reloaded_rounds(spark: SparkSession, folder: str) -> DataFrame:
    return landing.reloaded_rounds(raw(spark, folder))


def late_laps(spark: SparkSession, folder: str) -> DataFrame:
    return landing.late_laps(staged(spark, folder))


def raw_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return landing.raw_duplicate_rows(raw(spark, folder))


def unavailable_rounds(spark: SparkSession, folder: str) -> DataFrame:
    return landing.unavailable_rounds(
        sessions(spark, folder), feed(spark, folder), DEFAULT_YEAR, DEFAULT_FIRST_ROUND, DEFAULT_LAST_ROUND
    )


def session_calendar_current(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every published revision into a fresh stored calendar and return its current rows."""
    store = new_run_folder(spark, "session_calendar")
    return upsert.merge_calendar(spark, sessions(spark, folder), store)


def repair_landed_races(spark: SparkSession, folder: str) -> DataFrame:
    """Land missing and outdated laps into a fresh landing store; laps in the given raw table count as landed."""
    target = new_run_folder(spark, "repair_landed_races") + "/raw_laps"
    return reconciliation.repair_landed_races(
        spark, tables.table_path(folder, tables.LAP_FEED), target, tables.table_path(folder, tables.RACE_SESSIONS),
        also_landed=(tables.table_path(folder, tables.RAW_LAPS),),
    )


def ingest_laps(spark: SparkSession, folder: str) -> DataFrame:
    """Land the default season and rounds into a fresh raw table; races in the given raw table count as landed."""
    target = new_run_folder(spark, "ingest_laps") + "/raw_laps"
    return ingest_plan.ingest_laps(
        spark,
        tables.table_path(folder, tables.LAP_FEED),
        target,
        tables.table_path(folder, tables.RACE_SESSIONS),
        DEFAULT_YEAR, DEFAULT_FIRST_ROUND, DEFAULT_LAST_ROUND,
        also_landed=(tables.table_path(folder, tables.RAW_LAPS),),
    )


# --- stored versions --------------------------------------------------------

def current_laps(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every staged lap into a fresh lap-key table and return the stored table."""
    target = new_run_folder(spark, "current_laps") + "/current_laps"
    upsert.merge_current_laps(spark, staged(spark, folder), target)
    return round_reported(upsert.read_merged(spark, target, staged(spark, folder).schema))


def overwrite_reloaded_races(spark: SparkSession, folder: str) -> DataFrame:
    """Write every staged lap into a fresh race-partitioned table keeping each race's latest load."""
    target = new_run_folder(spark, "overwrite_reloaded_races") + "/latest_loads"
    upsert.replace_reloaded_races(spark, staged(spark, folder), target)
    return round_reported(upsert.read_merged(spark, target, staged(spark, folder).schema))


# --- streams ----------------------------------------------------------------

def stream_land_laps(spark: SparkSession, folder: str) -> DataFrame:
    """Land every feed race as a stream into a fresh raw table; returns the landed rows."""
    run = new_run_folder(spark, "stream_land_laps")
    target = f"{run}/raw_laps"
    query = streams.land_feed_stream(
        spark, folder, f"{tables.LAP_FEED}.parquet", target, sessions(spark, folder),
        f"{run}/checkpoint", also_landed=(tables.table_path(folder, tables.RAW_LAPS),),
    )
    query.awaitTermination()
    return tables.read_raw_laps(spark, target)


def stream_live_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Follow the feed as a stream; returns the classification after all of it."""
    run = new_run_folder(spark, "stream_live_classification")
    query = standings.follow_sessions(spark, folder, f"{tables.LAP_FEED}.parquet", f"{run}/standings", f"{run}/checkpoint")
    query.awaitTermination()
    return standings.live_classification(spark, f"{run}/standings")


def stream_rejoin_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Follow the feed as a stream; returns where each car would have rejoined after each lap."""
    run = new_run_folder(spark, "stream_rejoin_positions")
    laps = current(spark, folder, "lap_time_sec", "pit_in_time_sec", "pit_out_time_sec", "track_status")
    query = rejoin.follow_races(spark, folder, f"{tables.LAP_FEED}.parquet", laps, run, f"{run}/checkpoint")
    query.awaitTermination()
    return rejoin.rejoin_positions(spark, run)


def stream_staged_laps(spark: SparkSession, folder: str) -> DataFrame:
    """Type the raw table as a stream into a fresh staged table."""
    run = new_run_folder(spark, "stream_staged_laps")
    query = streams.stage_raw_stream(
        spark, folder, f"{tables.RAW_LAPS}.parquet", f"{run}/staged_laps", f"{run}/checkpoint"
    )
    query.awaitTermination()
    return round_reported(streams.read_streamed(spark, f"{run}/staged_laps", staging.staged_laps))


def stream_enrich_completed_races(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich the raw table as a stream into a fresh enriched table."""
    run = new_run_folder(spark, "stream_enrich_completed_races")
    query = streams.enrich_raw_stream(
        spark, folder, f"{tables.RAW_LAPS}.parquet", f"{run}/received", f"{run}/enriched_laps",
        f"{run}/checkpoint",
    )
    query.awaitTermination()
    build = lambda laps: enrichment.enriched_laps(staging.staged_laps(laps))
    return round_reported(streams.read_streamed(spark, f"{run}/enriched_laps", build))
