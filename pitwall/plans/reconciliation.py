"""Compare landed laps with the timing feed, which may have been corrected since, and land what differs."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.parsing import parse_instant
from pitwall.operators.landing import RACE_SESSION
from pitwall.operators.staging import staged_laps
from pitwall.operators.versions import current_laps
from pitwall.plans.ingest import land_feed_laps, render_raw
from pitwall.schemas import LAP, RACE, STAGED_COLUMNS
from pitwall.sources.tables import read_lap_feed, read_raw_laps, union_frames

#: Titles and load times are the landing job's own and say nothing about the lap.
COMPARED = tuple(c for c in STAGED_COLUMNS if c not in (*LAP, "event_name", "session_type", "loaded_at"))


def landed_feed_reconciliation(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """Laps that differ between the landed table and the feed, in races that both hold.

    finding is 'missing' (only the feed has the lap), 'extra' (only the landed table has it) or
    'changed'; changed_columns then names the columns that differ. Feed laps are rendered and typed
    like landed ones, so that values compare alike. Of a lap landed more than once, the latest counts.
    """
    races = feed.where(F.col("session_type") == RACE_SESSION)
    rendered = render_raw(races.withColumn("event_name", F.lit(None).cast("string")), F.lit("1970-01-01").cast("timestamp"))
    staged = staged_laps(raw)
    both = staged.select(*RACE).distinct().join(races.select(*RACE).distinct(), list(RACE))
    side = lambda laps: F.struct(*(laps[c] for c in COMPARED))
    landed = current_laps(staged.join(both, list(RACE), "left_semi"), (*LAP, *COMPARED, "loaded_at"))
    landed = landed.select(*LAP, side(landed).alias("landed"), F.col("loaded_at").alias("landed_at"))
    offered = staged_laps(rendered).join(both, list(RACE), "left_semi")
    offered = offered.select(*LAP, side(offered).alias("offered"))
    changed = F.concat_ws(",", *(F.when(~F.col(f"landed.{c}").eqNullSafe(F.col(f"offered.{c}")), F.lit(c)) for c in COMPARED))
    finding = F.when(F.col("landed").isNull(), "missing").when(F.col("offered").isNull(), "extra").when(changed != "", "changed")
    return (
        landed.join(offered, list(LAP), "full")
        .select(*LAP, finding.alias("finding"), changed.alias("changed"), "landed_at")
        .where("finding is not null")
        .select(*LAP, "finding", F.when(F.col("finding") == "changed", F.col("changed")).alias("changed_columns"), "landed_at")
    )


def repair_landed_races(
    spark: SparkSession,
    feed_path: str,
    raw_path: str,
    sessions_path: str,
    also_landed: tuple[str, ...] = (),
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Land again each feed lap that a landed race lacks or holds with other values; returns the rows appended.

    Races without any landed lap are left to ``ingest_laps``. Landed rows stay as they are; the new
    load is later than all of them, so its laps count as the latest versions. When landed laps and
    feed agree, nothing is appended. ``also_landed`` names further raw tables whose laps count as landed.
    """
    landed = union_frames([read_raw_laps(spark, p) for p in (raw_path, *also_landed)])
    feed = read_lap_feed(spark, feed_path, session_type=None)
    outdated = landed_feed_reconciliation(landed, feed).where("finding in ('missing', 'changed')")
    keys = outdated.select(*RACE, F.col("driver").alias("Driver"), F.col("lap_number").alias("lap"))
    races = feed.where(F.col("session_type") == RACE_SESSION).withColumn("lap", F.col("LapNumber").cast("int"))
    laps = races.join(keys, [*RACE, "Driver", "lap"], "left_semi").drop("lap")
    at = loaded_at or datetime.now(timezone.utc)
    newest = landed.agg(F.max(parse_instant("loaded_at"))).first()[0]
    if newest is not None:
        # A clock may lag behind the one that stamped earlier loads.
        at = max(at, newest.astimezone(timezone.utc) + timedelta(microseconds=1))
    return land_feed_laps(spark, laps, raw_path, sessions_path, at)
