"""Land race laps from the typed feed as text rows.

One load: find the requested races that are not landed yet (an anti join on
race keys), tag their laps with the current calendar's event name, render
every value as pandas-spelled text and append the rows in one Spark job.
A failed job commits nothing, so a stopped load never leaves a partial race,
and a rerun finds the races landed and adds nothing.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions import rendering as R
from pitwall.operators.landing import RACE_SESSION, current_sessions, load_counts
from pitwall.schemas import FEED_BOOLEANS, FEED_DURATIONS, RACE, RAW_COLUMNS
from pitwall.sources.landed import LandedLaps
from pitwall.sources.tables import read_landed_races, read_lap_feed, read_race_sessions, read_raw_laps, union_frames

_FEED_NUMBERS = ("LapNumber", "Stint", "TyreLife", "Position", "SpeedI1", "SpeedI2", "SpeedFL", "SpeedST")


def load_time_label(at: datetime) -> str:
    """The text a load time is stored as: UTC with microseconds and a +00:00 offset."""
    return at.astimezone(timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f+00:00")


def race_event_names(sessions: DataFrame) -> DataFrame:
    """Event name of each race's race session at its current revision."""
    return (
        current_sessions(sessions)
        .where(F.col("session_type") == RACE_SESSION)
        .select(*RACE, "event_name")
    )


def render_raw(tagged: DataFrame, loaded_at: Column) -> DataFrame:
    """Feed laps tagged with event names, rendered as raw text columns in landing order.

    The feed's plain doubles are rendered through one array transform, so the
    double-to-text expression is generated once rather than once per column.
    """
    numbers = F.transform(F.array(*[F.col(c).cast("double") for c in _FEED_NUMBERS]), R.double_text)
    rendered = {}
    for c in RAW_COLUMNS:
        if c in FEED_DURATIONS:
            rendered[c] = R.micros_to_seconds_text(c)
        elif c in _FEED_NUMBERS:
            rendered[c] = F.col("_numbers")[_FEED_NUMBERS.index(c)]
        elif c in FEED_BOOLEANS:
            rendered[c] = R.flag_text(c)
        elif c == "LapStartDate":
            rendered[c] = R.timestamp_text(c)
        elif c == "loaded_at":
            rendered[c] = R.load_time_text(loaded_at)
        else:
            rendered[c] = R.object_text(c)
    return tagged.withColumn("_numbers", numbers).select(*[rendered[c].alias(c) for c in RAW_COLUMNS])


def unlanded(feed: DataFrame, landed: DataFrame) -> DataFrame:
    """Feed rows of races that have no landed row (race key compared as text)."""
    keys = landed.select(
        "series", F.col("year").alias("year_text"), F.col("round_number").alias("round_text")
    ).distinct()
    as_text = feed.withColumns(
        {"year_text": F.col("year").cast("string"), "round_text": F.col("round_number").cast("string")}
    )
    return as_text.join(keys, ["series", "year_text", "round_text"], "left_anti").drop(
        "year_text", "round_text"
    )


def new_raw_rows(
    feed: DataFrame, landed: DataFrame, sessions: DataFrame, loaded_at: datetime
) -> DataFrame:
    """The text rows one load would append: feed race laps of races not landed yet."""
    pending = unlanded(feed.where(F.col("session_type") == RACE_SESSION), landed)
    tagged = pending.join(race_event_names(sessions), list(RACE), "left")
    return render_raw(tagged, F.lit(loaded_at).cast("timestamp"))


def ingest_laps(
    spark: SparkSession,
    feed_path: str,
    raw_path: str,
    sessions_path: str,
    year: int,
    first_round: int,
    last_round: int,
    loaded_at: datetime | None = None,
    also_landed: tuple[str, ...] = (),
) -> DataFrame:
    """Land the requested races that are not landed yet; returns the rows this load appended.

    ``raw_path`` is the landing store appended to (created on first use); its own record of loads
    tells which races it has. ``also_landed`` names further raw tables whose races count as landed.
    The load time is fixed once on the driver, so every row of the load shares it.
    """
    feed = read_lap_feed(spark, feed_path, year, first_round, last_round, RACE_SESSION)
    landed = union_frames([read_landed_races(spark, p) for p in (raw_path, *also_landed)]).where(F.col("year") == str(year))
    rows = new_raw_rows(feed, landed, read_race_sessions(spark, sessions_path), loaded_at or datetime.now(timezone.utc))
    return LandedLaps(spark, raw_path).land(rows)


def reland_races(
    spark: SparkSession,
    feed_path: str,
    raw_path: str,
    sessions_path: str,
    races: DataFrame,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Land the given races again, whole, as a new load; returns the rows appended.

    Meant for races whose landing stopped part way (see
    ``landing.incomplete_rounds``): the new load carries every feed race lap of
    each race, so readers that keep a race's latest load see it complete.
    """
    keys = races.select(*RACE).distinct()
    feed = read_lap_feed(spark, feed_path, session_type=RACE_SESSION).join(keys, list(RACE), "left_semi")
    return land_feed_laps(spark, feed, raw_path, sessions_path, loaded_at or datetime.now(timezone.utc))


def land_feed_laps(spark: SparkSession, laps: DataFrame, raw_path: str, sessions_path: str, at: datetime) -> DataFrame:
    """Land typed feed laps as one load; returns the rows appended."""
    tagged = laps.join(race_event_names(read_race_sessions(spark, sessions_path)), list(RACE), "left")
    return LandedLaps(spark, raw_path).land(render_raw(tagged, F.lit(at).cast("timestamp")))


def load_report(appended: DataFrame) -> DataFrame:
    """Laps per race and in total for a load."""
    return load_counts(appended)



# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB, over views named raw_laps, lap_feed and race_sessions).


def _sql_seconds(c: str) -> str:
    return f"coalesce(CAST(CAST(\"{c}\" AS DOUBLE) / 1e6 AS VARCHAR), 'nan')"


def _sql_number(c: str) -> str:
    return f"coalesce(CASE WHEN isnan(\"{c}\") THEN 'nan' ELSE CAST(\"{c}\" AS VARCHAR) END, 'nan')"


def _sql_flag(c: str) -> str:
    return f"CASE WHEN \"{c}\" THEN 'True' WHEN NOT \"{c}\" THEN 'False' ELSE 'None' END"


def _sql_text(c: str) -> str:
    return f"coalesce(CAST(\"{c}\" AS VARCHAR), 'None')"


def ingest_laps_sql(year: int | None, first_round: int | None, last_round: int | None, loaded_at_label: str) -> str:
    """The rows one load appends, for a fixed load-time label (None: every season or round)."""
    rendered = []
    for c in RAW_COLUMNS:
        if c in FEED_DURATIONS:
            expr = _sql_seconds(c)
        elif c in _FEED_NUMBERS:
            expr = _sql_number(c)
        elif c in FEED_BOOLEANS:
            expr = _sql_flag(c)
        elif c == "LapStartDate":
            expr = "coalesce(strftime(timezone('UTC', \"LapStartDate\"), '%Y-%m-%d %H:%M:%S.%f'), 'NaT')"
        elif c == "loaded_at":
            expr = f"'{loaded_at_label}'"
        elif c == "event_name":
            expr = "coalesce(s.event_name, 'None')"
        else:
            expr = _sql_text(c)
        rendered.append(f"{expr} AS \"{c}\"")
    return f"""
WITH names AS (
  SELECT series, year, round_number, event_name FROM race_sessions WHERE session_type = 'R'
  QUALIFY row_number() OVER (PARTITION BY series, year, round_number
                             ORDER BY revision DESC, updated_at DESC, session_id DESC) = 1
),
pending AS (
  SELECT * FROM lap_feed f
  WHERE {"true" if year is None else f"f.year = {year}"}
    AND {"true" if first_round is None else f"f.round_number >= {first_round}"}
    AND {"true" if last_round is None else f"f.round_number <= {last_round}"}
    AND f.session_type = 'R'
    AND NOT EXISTS (
      SELECT 1 FROM raw_laps r
      WHERE r.series = f.series AND r.year = CAST(f.year AS VARCHAR)
        AND r.round_number = CAST(f.round_number AS VARCHAR))
)
SELECT {", ".join(rendered)}
FROM pending f LEFT JOIN names s USING (series, year, round_number)"""
