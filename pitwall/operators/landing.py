"""Landing bookkeeping: which races are landed, pending, incomplete, reloaded or late,
and the current session calendar.

All of these work on race keys. Per-race counts are aggregated before any
join, so the joins pair one row per race on each side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.parsing import parse_instant
from pitwall.operators.staging import STAGED_CTE
from pitwall.schemas import RACE, RAW_COLUMNS, RAW_RACE, SESSIONS_SCHEMA

RACE_SESSION = "R"
# Laps landed more than this many days after they were driven count as late.
LATE_AFTER_DAYS = 14
MICROS_PER_DAY = 86_400 * 1_000_000


def loaded_rounds(raw: DataFrame) -> DataFrame:
    """Distinct race key texts present in the landed table, partial races included."""
    return raw.select(*RAW_RACE).distinct()


def requested_feed_races(feed: DataFrame, year: int, first_round: int, last_round: int) -> DataFrame:
    """Feed race-session rows of one season and round range."""
    return feed.where(
        (F.col("year") == year)
        & F.col("round_number").between(first_round, last_round)
        & (F.col("session_type") == RACE_SESSION)
    )


def landed_race_keys(raw: DataFrame, year: int | None = None) -> DataFrame:
    """Landed race keys as text, optionally for one season (the filter reaches the scan)."""
    if year is not None:
        raw = raw.where(F.col("year") == str(year))
    return loaded_rounds(raw)


def _as_text_key(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"year_text": F.col("year").cast("string"), "round_text": F.col("round_number").cast("string")}
    )


def pending_rounds(feed: DataFrame, raw: DataFrame, year: int, first_round: int, last_round: int) -> DataFrame:
    """Requested races with feed race laps and no landed row, with their feed lap counts."""
    wanted = (
        requested_feed_races(feed, year, first_round, last_round)
        .groupBy(*RACE)
        .agg(F.count(F.lit(1)).alias("laps"))
    )
    landed = landed_race_keys(raw, year).select(
        "series", F.col("year").alias("year_text"), F.col("round_number").alias("round_text")
    )
    return (
        _as_text_key(wanted)
        .join(landed, ["series", "year_text", "round_text"], "left_anti")
        .select(*RACE, "laps")
    )


def load_counts(raw: DataFrame) -> DataFrame:
    """Rows per load and race, plus one total row per load with NULL race columns."""
    return (
        raw.groupingSets([["loaded_at", *RAW_RACE], ["loaded_at"]], "loaded_at", *RAW_RACE)
        .agg(F.count(F.lit(1)).alias("laps"))
        .select("loaded_at", *RAW_RACE, "laps")
    )


def current_sessions(sessions: DataFrame) -> DataFrame:
    """One row per session from its highest revision (then latest update, then highest id),
    with the number of revisions."""
    fields = [f.name for f in SESSIONS_SCHEMA.fields]
    key = ("series", "year", "round_number", "session_type")
    ordered = ["revision", "updated_at", "session_id"] + [c for c in fields if c not in ("revision", "updated_at", "session_id")]
    latest = sessions.groupBy(*key).agg(
        F.max(F.struct(*ordered)).alias("current"),
        F.count(F.lit(1)).alias("revisions"),
    )
    return latest.select(
        *[F.col(c) if c in key else F.col("current")[c].alias(c) for c in fields], "revisions"
    )


def tag_sessions(feed: DataFrame, sessions: DataFrame) -> DataFrame:
    """Feed laps with the event name of their session's current calendar entry (NULL if none)."""
    key = ["series", "year", "round_number", "session_type"]
    names = current_sessions(sessions).select(*key, "event_name")
    return feed.select(*key, "Driver", "LapNumber").join(names, key, "left").select(
        *key, "Driver", "LapNumber", "event_name"
    )


def incomplete_rounds(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """Races landed with fewer distinct laps than the feed holds for them."""
    landed = (
        raw.select(
            "series",
            F.col("year").cast("int").alias("year"),
            F.col("round_number").cast("int").alias("round_number"),
            "Driver",
            F.col("LapNumber").try_cast("double").alias("lap"),
        )
        .groupBy(*RACE)
        .agg(F.countDistinct("Driver", "lap").alias("landed_laps"))
    )
    fed = (
        feed.where(F.col("session_type") == RACE_SESSION)
        .groupBy(*RACE)
        .agg(F.count(F.lit(1)).alias("feed_laps"))
    )
    return landed.join(fed, list(RACE)).where(F.col("landed_laps") < F.col("feed_laps")).select(
        *RACE, "landed_laps", "feed_laps"
    )


def reloaded_rounds(raw: DataFrame) -> DataFrame:
    """Races landed by more than one load, with the number of loads, first and last load and rows."""
    at = parse_instant("loaded_at")
    return (
        raw.groupBy(*RAW_RACE)
        .agg(
            F.countDistinct("loaded_at").alias("loads"),
            F.min(at).alias("first_loaded_at"),
            F.max(at).alias("last_loaded_at"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("loads") > 1)
    )


def late_laps(staged: DataFrame) -> DataFrame:
    """Laps loaded more than 14 days after they started, with the lag in whole days."""
    lag_micros = F.unix_micros("loaded_at") - F.unix_micros("lap_start_date")
    return (
        staged.where(F.col("lap_start_date").isNotNull())
        .withColumn("lag_micros", lag_micros)
        .where(F.col("lag_micros") > LATE_AFTER_DAYS * MICROS_PER_DAY)
        .select(
            *RACE, "driver", "lap_number", "lap_start_date", "loaded_at",
            F.floor(F.col("lag_micros") / MICROS_PER_DAY).cast("int").alias("lag_days"),
        )
    )


def digest_of_texts(columns) -> Column:
    """SHA-256 over text columns, with their lengths, so that it is equal only where each text is; NULL equals NULL alone."""
    texts = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in columns]
    return F.unhex(F.sha2(F.concat(*texts), 256))


def raw_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Landed rows repeated with every column equal, and how many copies exist.

    Copies collapse in the partial aggregation before the shuffle, so a batch
    landed many times costs one row per task, not one per copy. The columns
    that are not returned are compared by digest, which keeps the rows held
    and shuffled short.
    """
    returned = (*RAW_RACE, "Driver", "LapNumber", "loaded_at")
    others = digest_of_texts([c for c in RAW_COLUMNS if c not in returned])
    return (
        raw.groupBy(*returned, others.alias("others"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(*returned, "copies")
    )


def unavailable_rounds(sessions: DataFrame, feed: DataFrame, year: int, first_round: int, last_round: int) -> DataFrame:
    """Requested races in the calendar whose race session has no feed laps, with its current status."""
    races = current_sessions(sessions).where(
        (F.col("year") == year)
        & F.col("round_number").between(first_round, last_round)
        & (F.col("session_type") == RACE_SESSION)
    )
    fed = feed.where(F.col("session_type") == RACE_SESSION).select(*RACE).distinct()
    return races.join(fed, list(RACE), "left_anti").select(*RACE, "status")


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB, over views named raw_laps, lap_feed and race_sessions).

LOADED_ROUNDS_SQL = "SELECT DISTINCT series, year, round_number FROM raw_laps"


def pending_rounds_sql(year: int, first_round: int, last_round: int) -> str:
    return f"""
SELECT f.series, f.year, f.round_number, count(*) AS laps
FROM lap_feed f
WHERE f.year = {year} AND f.round_number BETWEEN {first_round} AND {last_round} AND f.session_type = 'R'
  AND NOT EXISTS (
    SELECT 1 FROM raw_laps r
    WHERE r.series = f.series AND r.year = CAST(f.year AS VARCHAR)
      AND r.round_number = CAST(f.round_number AS VARCHAR))
GROUP BY f.series, f.year, f.round_number"""


LOAD_COUNTS_SQL = """
SELECT loaded_at, series, year, round_number, count(*) AS laps
FROM raw_laps
GROUP BY GROUPING SETS ((loaded_at, series, year, round_number), (loaded_at))"""

CURRENT_SESSIONS_CTE = """current_sessions AS (
  SELECT session_id, series, year, round_number, session_type, event_name, circuit, country,
    scheduled_start, scheduled_laps, status, revision, updated_at,
    count(*) OVER (PARTITION BY series, year, round_number, session_type) AS revisions
  FROM race_sessions
  QUALIFY row_number() OVER (
    PARTITION BY series, year, round_number, session_type
    ORDER BY revision DESC, updated_at DESC, session_id DESC) = 1
)"""

SESSION_CALENDAR_CURRENT_SQL = f"""WITH {CURRENT_SESSIONS_CTE}
SELECT session_id, series, year, round_number, session_type, event_name, circuit, country,
  timezone('UTC', scheduled_start) AS scheduled_start, scheduled_laps, status, revision,
  timezone('UTC', updated_at) AS updated_at, revisions
FROM current_sessions"""

TAG_SESSIONS_SQL = f"""WITH {CURRENT_SESSIONS_CTE}
SELECT f.series, f.year, f.round_number, f.session_type, f."Driver", f."LapNumber", s.event_name
FROM lap_feed f LEFT JOIN current_sessions s
  ON f.series = s.series AND f.year = s.year AND f.round_number = s.round_number
  AND f.session_type = s.session_type"""

INCOMPLETE_ROUNDS_SQL = """
WITH landed AS (
  SELECT series, CAST(year AS INTEGER) AS year, CAST(round_number AS INTEGER) AS round_number,
    count(DISTINCT ("Driver", TRY_CAST("LapNumber" AS DOUBLE))) AS landed_laps
  FROM raw_laps GROUP BY 1, 2, 3
),
fed AS (
  SELECT series, year, round_number, count(*) AS feed_laps
  FROM lap_feed WHERE session_type = 'R' GROUP BY 1, 2, 3
)
SELECT l.series, l.year, l.round_number, l.landed_laps, f.feed_laps
FROM landed l JOIN fed f USING (series, year, round_number)
WHERE l.landed_laps < f.feed_laps"""

RELOADED_ROUNDS_SQL = """
SELECT series, year, round_number,
  count(DISTINCT loaded_at) AS loads,
  min(timezone('UTC', CAST(loaded_at AS TIMESTAMPTZ))) AS first_loaded_at,
  max(timezone('UTC', CAST(loaded_at AS TIMESTAMPTZ))) AS last_loaded_at,
  count(*) AS rows
FROM raw_laps GROUP BY series, year, round_number
HAVING count(DISTINCT loaded_at) > 1"""

LATE_LAPS_SQL = f"""WITH {STAGED_CTE}
SELECT series, year, round_number, driver, lap_number, lap_start_date, loaded_at,
  CAST(floor((epoch_us(loaded_at) - epoch_us(lap_start_date)) / {MICROS_PER_DAY}) AS INTEGER) AS lag_days
FROM staged
WHERE lap_start_date IS NOT NULL
  AND epoch_us(loaded_at) - epoch_us(lap_start_date) > {LATE_AFTER_DAYS} * {MICROS_PER_DAY}"""

RAW_DUPLICATE_ROWS_SQL = f"""
SELECT series, year, round_number, "Driver", "LapNumber", loaded_at, count(*) AS copies
FROM raw_laps
GROUP BY {", ".join(f'"{c}"' for c in RAW_COLUMNS)}
HAVING count(*) > 1"""


def unavailable_rounds_sql(year: int, first_round: int, last_round: int) -> str:
    return f"""WITH {CURRENT_SESSIONS_CTE}
SELECT s.series, s.year, s.round_number, s.status
FROM current_sessions s
WHERE s.year = {year} AND s.round_number BETWEEN {first_round} AND {last_round} AND s.session_type = 'R'
  AND NOT EXISTS (
    SELECT 1 FROM lap_feed f
    WHERE f.session_type = 'R' AND f.series = s.series AND f.year = s.year
      AND f.round_number = s.round_number)"""


def read_lap_feed_sql(year: int, first_round: int, last_round: int) -> str:
    return f"""
SELECT * REPLACE (timezone('UTC', "LapStartDate") AS "LapStartDate") FROM lap_feed
WHERE year = {year} AND round_number BETWEEN {first_round} AND {last_round} AND session_type = 'R'"""

