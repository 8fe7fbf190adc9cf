"""Versions of landed laps: the latest version of each lap and the latest load of each race.

A race landed again replaces earlier versions of its laps. ``current_laps``
keeps the newest version per lap key with an aggregation (``max_by`` the load
time), so repeated copies of a row collapse before the shuffle instead of
piling into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.reporting import reported_sql
from pitwall.operators.staging import STAGED_CTE, STAGED_DOUBLES
from pitwall.schemas import LAP, RACE, STAGED_COLUMNS
from pitwall.sources.sinks import null_safe_match


def current_laps(staged: DataFrame, columns: tuple[str, ...] = STAGED_COLUMNS) -> DataFrame:
    """One row per lap key holding its latest landed version; rows with a NULL key part are dropped.

    Copies that share the latest load time are identical and give one row. Only the named columns
    are read, shuffled and returned; name at least one beside the lap key.
    """
    others = [c for c in columns if c not in LAP]
    keyed = staged.dropna(subset=list(LAP))
    latest = keyed.groupBy(*LAP).agg(F.max_by(F.struct(*others), "loaded_at").alias("latest"))
    return latest.select(*[F.col(c) if c in LAP else F.col("latest")[c].alias(c) for c in columns])


def latest_load_rows(staged: DataFrame) -> DataFrame:
    """Rows whose load time equals the latest load of their race; copies within it stay.

    The latest load per race is a partial aggregation (one row per race),
    joined back on race and load time; a race landed many times is split by
    the join's skew handling instead of sitting whole in one window.
    """
    latest = staged.groupBy(*RACE).agg(F.max("loaded_at").alias("loaded_at"))
    keys = [*RACE, "loaded_at"]
    return staged.join(latest, null_safe_match(staged, latest, keys), "left_semi")


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB, over a view named raw_laps).

CURRENT_CTE = STAGED_CTE + """,
current AS (
  SELECT * FROM staged
  WHERE series IS NOT NULL AND year IS NOT NULL AND round_number IS NOT NULL
    AND driver IS NOT NULL AND lap_number IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY series, year, round_number, driver, lap_number ORDER BY loaded_at DESC) = 1
)"""


CURRENT_LAPS_SQL = reported_sql(f"WITH {CURRENT_CTE} SELECT * FROM current", STAGED_DOUBLES)

OVERWRITE_RELOADED_RACES_SQL = reported_sql(
    f"""WITH {STAGED_CTE}
SELECT * FROM staged
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY series, year, round_number)""",
    STAGED_DOUBLES,
)

PIT_STOP_LIST_SQL = f"""WITH {CURRENT_CTE}
SELECT series, year, round_number, driver, lap_number, stint,
  tyre_compound AS compound_in,
  CASE WHEN lead(lap_number) OVER w = lap_number + 1 THEN lead(tyre_compound) OVER w END AS compound_out,
  tyre_life_laps AS tyre_life_in
FROM current
WINDOW w AS (PARTITION BY series, year, round_number, driver ORDER BY lap_number)
QUALIFY pit_in_time_sec IS NOT NULL"""

PIT_STRATEGY_SEQUENCES_SQL = f"""WITH {CURRENT_CTE},
per_stint AS (
  SELECT series, year, round_number, driver, stint,
    arg_min(tyre_compound, lap_number) FILTER (WHERE tyre_compound IS NOT NULL) AS compound,
    count(*) FILTER (WHERE pit_in_time_sec IS NOT NULL) AS stops
  FROM current GROUP BY series, year, round_number, driver, stint
)
SELECT series, year, round_number, driver,
  coalesce(string_agg(compound, '-' ORDER BY stint) FILTER (WHERE stint IS NOT NULL AND compound IS NOT NULL), '')
    AS strategy,
  CAST(sum(stops) AS BIGINT) AS stops
FROM per_stint GROUP BY series, year, round_number, driver"""
