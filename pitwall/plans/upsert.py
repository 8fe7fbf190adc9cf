"""Keeping one version of each lap or race in a stored table.

A merge reads the race buckets that the new rows fall into, combines both and writes these buckets
anew. The table is a store (see ``sources.store``), so readers see it before or after a merge, never
between, and a failed merge changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pitwall.operators.landing import current_sessions
from pitwall.operators.versions import current_laps, latest_load_rows
from pitwall.plans.race_parts import BUCKET, parts_of, set_buckets, with_bucket
from pitwall.schemas import SESSIONS_SCHEMA
from pitwall.sources.sinks import unseen_rows
from pitwall.sources.store import Store

_LAPS, _REVISIONS, _CALENDAR = "laps", "session_revisions", "session_calendar"


def _merge(
    spark: SparkSession, updates: DataFrame, target: str, keep: Callable[[DataFrame], DataFrame], buckets: int | None
) -> None:
    """Replace the parts of ``target`` that ``updates`` touch by what ``keep`` leaves of stored and new rows."""
    with Store(spark, target).change() as version:
        set_buckets(version, updates, buckets)
        parts = parts_of(version, updates)
        stored = version.read(_LAPS, updates.schema, version.folders_of(_LAPS, parts).__contains__)
        version.replace(_LAPS, with_bucket(version, keep(stored.unionByName(updates))), BUCKET, parts)


def merge_current_laps(spark: SparkSession, updates: DataFrame, target: str, buckets: int | None = None) -> None:
    """Upsert staged laps by lap key: new keys are inserted, older versions replaced.

    Merging the same rows again changes nothing, and merging loads one by one in load order gives the
    same table as one merge of all of them. ``buckets`` splits the seasons of a new table; a stored
    table keeps the number it has.
    """
    _merge(spark, updates, target, current_laps, buckets)


def replace_reloaded_races(spark: SparkSession, updates: DataFrame, target: str, buckets: int | None = None) -> None:
    """Keep only each race's latest load: a race landed again replaces all of its rows."""
    _merge(spark, updates, target, latest_load_rows, buckets)


def read_merged(spark: SparkSession, target: str, schema) -> DataFrame:
    """The rows that merges left in a table."""
    return Store(spark, target).newest().read(_LAPS, schema)


def merge_calendar(spark: SparkSession, revisions: DataFrame, store: str) -> DataFrame:
    """Merge published calendar revisions into the stored calendar; returns the current calendar.

    Revision rows are kept once each (by ``session_id``) and the current calendar is built from them,
    so merging the same revisions again changes nothing. The calendar is small (a few rows per
    session), so building it is cheap. If a merge fails, the old calendar stays readable.
    """
    tables = Store(spark, store)
    with tables.change() as version:
        kept = version.read(_REVISIONS, SESSIONS_SCHEMA)
        version.append(_REVISIONS, unseen_rows(revisions.select(*SESSIONS_SCHEMA.fieldNames()), kept, ("session_id",)))
        calendar = current_sessions(version.read(_REVISIONS, SESSIONS_SCHEMA))
        version.replace(_CALENDAR, calendar)
    return tables.newest().read(_CALENDAR, calendar.schema)
