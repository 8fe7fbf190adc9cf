"""Bring the built tables up to date from newly landed laps.

Built tables, in order: staged laps, enriched laps, driver pace, tyre stints and race summary. They lie
in one store (see ``sources.store``), so a refresh shows in all of them at once or, if it fails, in
none. The store notes which loads it covers; a refresh reads the files of the other loads alone.

There are two ways to take in new laps:

* ``refresh_all`` appends rows whose key is new and never changes a stored row; the pace table alone is
  rebuilt. It keeps what was once reported.
* ``refresh_races`` computes each race that new laps touch again, in all tables, from the latest version
  of its laps. It keeps the tables equal to a build from all laps.

Tables are split by season and, within it, into race buckets. All windows and groupings hold the race
key, so a refresh reads and writes only the buckets of the races it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.operators.enrichment import enriched_laps
from pitwall.operators.pace import driver_race_pace
from pitwall.operators.staging import split_parseable, staged_laps
from pitwall.operators.stints import tyre_stints
from pitwall.operators.summary import race_summary
from pitwall.operators.versions import current_laps
from pitwall.plans.race_parts import BUCKET, BUCKET_LAPS, parts_of, race_part, set_buckets, with_bucket
from pitwall.schemas import CAR, ENRICHED_COLUMNS, LAP, RACE, RAW_LAP, RAW_SCHEMA, STINT
from pitwall.sources.landed import LandedLaps
from pitwall.sources.sinks import checkpointed, null_safe_match, unseen_rows
from pitwall.sources.store import Store, Version, part_of, small_scans
from pitwall.sources.tables import union_frames

STAGED = "staged_laps"
ENRICHED = "enriched_laps"
PACE = "driver_race_pace"
STINTS = "tyre_stints"
SUMMARY = "race_summary"
QUARANTINE = "raw_quarantine"
LAYERS = (STAGED, ENRICHED, PACE, STINTS, SUMMARY)

#: Laps of a race that one task can enrich.
TASK_LAPS = 2_000_000
#: Spark deals rows to up to so many tasks without holding them in memory; for more it sorts them first, and may spill.
UNSORTED_TASKS = 200

_SCHEMAS: dict[str, T.StructType] = {}


def layer_schema(spark: SparkSession, name: str) -> T.StructType:
    """The schema of a built layer, derived once from its operator over an empty input."""
    if name not in _SCHEMAS:
        _SCHEMAS[name] = _derive_schema(spark, name)
    return _SCHEMAS[name]


def _derive_schema(spark: SparkSession, name: str) -> T.StructType:
    raw = spark.createDataFrame([], RAW_SCHEMA)
    if name == QUARANTINE:
        return split_parseable(raw)[1].schema
    staged = staged_laps(raw)
    if name == STAGED:
        return staged.schema
    enriched = enriched_laps(staged)
    builders = {
        ENRICHED: lambda: enriched,
        PACE: lambda: driver_race_pace(enriched),
        STINTS: lambda: tyre_stints(enriched),
        SUMMARY: lambda: race_summary(enriched),
    }
    return builders[name]().schema


def read_layer(spark: SparkSession, store: str, name: str) -> DataFrame:
    return Store(spark, store).newest().read(name, layer_schema(spark, name))


class _Layers:
    """The built tables within one change of their store."""

    def __init__(self, spark: SparkSession, version: Version):
        self.spark, self.version = spark, version

    def read(self, name: str, parts: set[str] | None = None) -> DataFrame:
        """A table, or some parts of it."""
        only = None if parts is None else self.version.folders_of(name, parts).__contains__
        return self.version.read(name, layer_schema(self.spark, name), only)

    def append(self, name: str, rows: DataFrame) -> list[str]:
        """Append rows; returns the folders written."""
        return self.version.append(name, with_bucket(self.version, rows.select(*layer_schema(self.spark, name).fieldNames())), BUCKET)

    def append_new_keys(self, name: str, rows: DataFrame, keys, parts: set[str]) -> list[str]:
        """Append rows whose key these parts of the table lack; returns the folders written."""
        return self.append(name, unseen_rows(rows, self.read(name, parts), keys))

    def append_first_laps(self, staged: DataFrame, counted: DataFrame) -> list[str]:
        """Fill the empty tables of staged and enriched laps; returns the folders of staged laps.

        Whole laps are shuffled once for both. The files of staged laps also hold the columns that enriching adds,
        which readers of that table leave out, so the enriched laps are copied from them where they lie.
        ``counted`` has at least the races and laps of ``staged`` and is quicker to count.
        """
        dealt = self.dealt_by_race(staged, counted)
        if dealt is None:
            added = self.append(STAGED, staged)
            self.append_enriched(self.version.read(STAGED, staged.schema, added.__contains__), staged.limit(0))
            return added
        both = enriched_laps(dealt, carry=tuple(c for c in staged.columns if c not in ENRICHED_COLUMNS), dealt_by=("part",))
        added = self.version.append(STAGED, with_bucket(self.version, both), BUCKET, deal=False)
        enriched = self.version.read(STAGED, layer_schema(self.spark, ENRICHED), added.__contains__)
        self.version.append(ENRICHED, with_bucket(self.version, enriched), BUCKET, deal=False)
        return added

    def append_new_laps(self, staged: DataFrame) -> list[str]:
        """Append staged laps whose key the table lacks; returns the folders written.

        The keys that both sides hold are found first. As a rule they are few, and whole laps then need no shuffle
        to be compared with them.
        """
        stored = self.read(STAGED, parts_of(self.version, staged))
        shared = stored.select(*LAP).join(staged.select(*LAP), null_safe_match(stored, staged, LAP), "left_semi").distinct()
        with checkpointed(self.spark, shared, "stored_keys") as seen:
            return self.append(STAGED, unseen_rows(staged, seen, LAP))

    def append_enriched(self, new: DataFrame, earlier: DataFrame) -> None:
        """Append new staged laps enriched among the earlier laps of their races.

        Laps are shuffled once, which serves the windows and the files. Of earlier laps only the columns that the
        windows read are moved. If a race is too large for one task, such as after it was landed thousands of
        times, no race is gathered and laps are shuffled twice.
        """
        windowed = {*STINT, "lap_number", "loaded_at", "lap_time_sec"}
        context = earlier.select(*(F.col(f.name) if f.name in windowed else F.lit(None).cast(f.dataType).alias(f.name) for f in earlier.schema))
        laps = new.withColumn("is_new", F.lit(True)).unionByName(context.withColumn("is_new", F.lit(False)))
        dealt = self.dealt_by_race(laps, laps)
        if dealt is None:
            self.append(ENRICHED, enriched_laps(new, balanced=True, among=new.unionByName(earlier)))
            return
        enriched = enriched_laps(dealt, carry=("is_new",), dealt_by=("part",)).where("is_new").drop("is_new")
        self.version.append(ENRICHED, with_bucket(self.version, enriched), BUCKET, deal=False)

    def dealt_by_race(self, laps: DataFrame, counted: DataFrame) -> DataFrame | None:
        """Laps with their ``part``, each part in one task; None if a race of ``counted`` is too large for a task.

        A part lies in one bucket. A bucket that has outgrown ``BUCKET_LAPS``, such as after a small first load,
        is dealt to several tasks.
        """
        races = with_bucket(self.version, counted.groupBy(*RACE).agg(F.count(F.lit(1)).alias("laps")))
        buckets = races.groupBy(*BUCKET).agg(F.sum("laps").alias("laps"), F.max("laps").alias("longest_race")).collect()
        if max((row["longest_race"] for row in buckets), default=0) > TASK_LAPS:
            return None
        splits = 1 + max((row["laps"] for row in buckets), default=0) // BUCKET_LAPS
        tasks = max(1, 2 * splits * len(buckets))
        if sum(row["laps"] for row in buckets) <= UNSORTED_TASKS * 2 * BUCKET_LAPS:
            tasks = min(tasks, UNSORTED_TASKS)
        return laps.withColumn("part", race_part(splits * self.version.notes["buckets"])).repartition(tasks, "year", "part")

    def replace_races(self, name: str, rows: DataFrame, races: DataFrame, parts: set[str]) -> None:
        """Put rows in the place of all stored rows of the races; other races in these parts stay."""
        stored = self.read(name, parts)
        others = stored.join(races, null_safe_match(stored, races, RACE), "left_anti")
        self.version.replace(name, with_bucket(self.version, others.unionByName(rows)), BUCKET, parts)


def of_races(df: DataFrame, races: DataFrame) -> DataFrame:
    """Rows of the given races (one row for each race)."""
    return df.join(races, null_safe_match(df, races, RACE), "left_semi")


def _append(spark: SparkSession, version: Version, raw: DataFrame) -> None:
    set_buckets(version, raw)
    layers = _Layers(spark, version)
    first = not version.folders.get(STAGED)
    good, bad = split_parseable(raw)
    staged = staged_laps(good)
    added = layers.append_first_laps(staged, staged_laps(raw)) if first else layers.append_new_laps(staged)
    set_aside = version.read(QUARANTINE, layer_schema(spark, QUARANTINE))
    version.append(QUARANTINE, unseen_rows(bad, set_aside, (*RAW_LAP, "loaded_at")))
    if added or first:
        parts = {part_of(folder) for folder in added}
        if first:
            _append_reports(layers, layers.read(ENRICHED, parts), parts)
        else:
            schema = layer_schema(spark, STAGED)
            new = version.read(STAGED, schema, added.__contains__)
            earlier = version.read(STAGED, schema, lambda folder: part_of(folder) in parts and folder not in added)
            # The races are stored because Spark then knows how few they are and does not shuffle laps to find theirs.
            with checkpointed(spark, new.select(*RACE).distinct(), "new_races") as races:
                # Both tables change together, so the enriched one lacks the laps just added and no others.
                layers.append_enriched(new, of_races(earlier, races))
                _append_reports(layers, of_races(layers.read(ENRICHED, parts), races), parts)
    version.replace(PACE, with_bucket(version, driver_race_pace(layers.read(ENRICHED))), BUCKET)


def _append_reports(layers: _Layers, enriched: DataFrame, parts: set[str]) -> None:
    layers.append_new_keys(STINTS, tyre_stints(enriched), STINT, parts)
    layers.append_new_keys(SUMMARY, race_summary(enriched), CAR, parts)


def refresh_all(spark: SparkSession, raw: DataFrame, store: str) -> DataFrame:
    """Append what the given landed laps add to each table and rebuild pace; returns each table's row count.

    ``raw`` may hold laps that earlier refreshes have seen; their keys are stored, so they add nothing.
    """
    with small_scans(spark), Store(spark, store).change() as version:
        _append(spark, version, raw)
    return layer_counts(spark, store)


def refresh_new_loads(spark: SparkSession, landed: LandedLaps, store: str) -> DataFrame:
    """As ``refresh_all``, reading only the loads that the tables do not cover yet."""
    with small_scans(spark), Store(spark, store).change() as version:
        unread = unread_loads(landed, version)
        _append(spark, version, landed.laps(unread))
        version.notes["read"] = [*version.notes.get("read", []), *unread]
    return layer_counts(spark, store)


def unread_loads(landed: LandedLaps, version: Version) -> list[str]:
    """Loads that the built tables do not cover."""
    read = set(version.notes.get("read", []))
    return [load for load in landed.loads() if load not in read]


def refresh_races(spark: SparkSession, landed: LandedLaps, store: str) -> None:
    """Build every race anew that loads not covered yet touch, from the latest version of each of its laps.

    The tables then equal those built at once from ``current_laps`` over all loads. Laps that cannot
    be parsed are set aside. Without new loads nothing is read or written.
    """
    tables = Store(spark, store)
    unread = unread_loads(landed, tables.newest())
    if not unread:
        return
    with tables.change() as version:
        new = landed.laps(unread)
        set_buckets(version, new)
        layers = _Layers(spark, version)
        good, bad = split_parseable(new)
        version.append(QUARANTINE, bad)
        # The new laps are few; stored once, they are read and parsed once.
        with checkpointed(spark, current_laps(staged_laps(good)), "new_laps") as laps:
            races, parts = laps.select(*RACE).distinct(), parts_of(version, laps)
            latest = laps
            if version.folders_of(STAGED, parts):
                latest = current_laps(of_races(layers.read(STAGED, parts), races).unionByName(laps))
            layers.replace_races(STAGED, latest, races, parts)
            layers.replace_races(ENRICHED, enriched_laps(of_races(layers.read(STAGED, parts), races)), races, parts)
            enriched = of_races(layers.read(ENRICHED, parts), races)
            for name, build in ((PACE, driver_race_pace), (STINTS, tyre_stints), (SUMMARY, race_summary)):
                layers.replace_races(name, build(enriched), races, parts)
        version.notes["read"] = [*version.notes.get("read", []), *unread]


def rebuild_all(spark: SparkSession, raw: DataFrame, store: str, covers: list[str] | None = None) -> DataFrame:
    """Build all tables anew from every landed lap; returns the row count of each.

    ``refresh_all`` keeps stored rows as they are, so stints and summaries that lack late laps stay. A
    rebuild replaces them. Readers see the old tables until all new ones are complete. ``covers`` names
    the loads that ``raw`` holds, so that later refreshes leave them out.
    """
    with small_scans(spark), Store(spark, store).change(anew=True) as version:
        _append(spark, version, raw)
        version.notes["read"] = covers or []
    return layer_counts(spark, store)


def race_counts(spark: SparkSession, store: str) -> DataFrame:
    """Rows of each built table and race, and the laps that they stand for."""
    laps = {"pace": "total_green_flag_laps", "stints": "stint_lap_count", "summary": "total_laps"}
    counts = [
        table.groupBy(F.lit(name).alias("table_name"), *RACE).agg(
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum(laps[name]) if name in laps else F.count(F.lit(1)), F.lit(0)).cast("long").alias("laps"),
        )
        for name, table in built_tables(spark, store).items()
    ]
    return union_frames(counts)


def stored_races(spark: SparkSession, store: str) -> DataFrame:
    """One row for each race with stored laps: its rows in each table, clean laps and deleted laps."""
    tables = built_tables(spark, store)
    races = tables["staged"].groupBy(*RACE).agg(
        F.count(F.lit(1)).alias("staged_rows"), F.count_if("is_deleted").alias("deleted_laps")
    )
    clean = F.sum("total_green_flag_laps").alias("clean_laps")
    for name in ("enriched", "pace", "stints", "summary"):
        rows = [F.count(F.lit(1)).alias(f"{name}_rows"), *([clean] if name == "pace" else [])]
        counts = tables[name].groupBy(*RACE).agg(*rows)
        races = races.join(counts, null_safe_match(races, counts, RACE), "left").drop(*(counts[c] for c in RACE))
    counted = [f"{name}_rows" for name in tables] + ["clean_laps", "deleted_laps"]
    return races.select(*RACE, *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counted))


def layer_counts(spark: SparkSession, store: str) -> DataFrame:
    """Row count of each built layer, one row per layer."""
    counts = [
        read_layer(spark, store, name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name in LAYERS
    ]
    return union_frames(counts)


def built_tables(spark: SparkSession, store: str) -> dict[str, DataFrame]:
    """The five built layers under the names the quality rules use."""
    names = {"staged": STAGED, "enriched": ENRICHED, "pace": PACE, "stints": STINTS, "summary": SUMMARY}
    version = Store(spark, store).newest()
    return {short: version.read(name, layer_schema(spark, name)) for short, name in names.items()}
