"""Live classification of running sessions.

Each batch of feed laps is reduced to one row for each car it touches and stored under its batch
number. The classification is computed from these rows when it is read, so it is as recent as the
last batch, needs no state that grows with past sessions, and comes out alike however laps are
split into batches. A batch replayed after a restart replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.schemas import FEED_SCHEMA, RACE
from pitwall.sources.sinks import replace_partitions
from pitwall.sources.tables import read_table
from pitwall.streaming.jobs import BATCH, file_stream

SESSION = (*RACE, "session_type")


def car_standings(laps: DataFrame) -> DataFrame:
    """Per session and driver: the furthest lap with its session time, and the best lap that counts.

    Laps without a session time are ignored; deleted laps are never the best.
    """
    counts = F.col("LapTime").isNotNull() & ~F.coalesce(F.col("Deleted"), F.lit(False))
    return laps.where("Time is not null").groupBy(*SESSION, F.col("Driver").alias("driver")).agg(
        F.max(F.struct(F.col("LapNumber").cast("int").alias("laps"), F.col("Time").alias("time"))).alias("furthest"),
        F.min(F.when(counts, F.col("LapTime"))).alias("best"),
    )


def classify(standings: DataFrame) -> DataFrame:
    """Rank the cars of each session: most laps first, then the earliest end of the last lap.

    standings may hold several rows for a car, from different batches. Equal cars share a rank.
    The gap is given only for cars on the leader's lap.
    """
    cars = standings.groupBy(*SESSION, "driver").agg(F.max("furthest").alias("furthest"), F.min("best").alias("best"))
    cars = cars.select(*SESSION, "driver", "furthest.laps", (F.col("furthest.time") / 1e6).alias("session_time_sec"), "best")
    ranked = Window.partitionBy(*SESSION).orderBy(F.col("laps").desc(), "session_time_sec")
    behind = F.first("laps").over(ranked) - F.col("laps")
    gap = F.col("session_time_sec") - F.first("session_time_sec").over(ranked)
    return cars.select(
        *SESSION, "driver", F.rank().over(ranked).alias("rank"), "laps", "session_time_sec", behind.alias("laps_behind"),
        F.when(behind == 0, gap).alias("gap_to_leader_sec"), (F.col("best") / 1e6).alias("best_lap_sec"),
    )


def follow_sessions(
    spark: SparkSession, feed_folder: str, feed_pattern: str, standings_path: str, checkpoint: str,
    max_files_per_batch: int | None = None,
):
    """Start the stream that keeps standings_path up to date; read it with ``live_classification``."""

    def store(batch: DataFrame, batch_id: int) -> None:
        replace_partitions(car_standings(batch).withColumn(BATCH, F.lit(batch_id)), standings_path, (BATCH,))

    return (
        file_stream(spark, feed_folder, feed_pattern, FEED_SCHEMA, max_files_per_batch)
        .writeStream.foreachBatch(store)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def live_classification(spark: SparkSession, standings_path: str) -> DataFrame:
    """The classification of every session after the batches stored so far."""
    rows = car_standings(spark.createDataFrame([], FEED_SCHEMA))
    return classify(read_table(spark, standings_path, rows.schema, missing_ok=True))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB, over a view named lap_feed).

LIVE_CLASSIFICATION_SQL = """WITH cars AS (
  SELECT series, year, round_number, session_type, "Driver" AS driver, CAST(max("LapNumber") AS INTEGER) AS laps,
    arg_max("Time", "LapNumber") / 1e6 AS session_time_sec,
    min("LapTime") FILTER (WHERE "Deleted" IS NOT true) / 1e6 AS best_lap_sec
  FROM lap_feed WHERE "Time" IS NOT NULL GROUP BY ALL
)
SELECT series, year, round_number, session_type, driver, CAST(rank() OVER w AS INTEGER) AS rank, laps, session_time_sec,
  first(laps) OVER w - laps AS laps_behind,
  CASE WHEN first(laps) OVER w = laps THEN session_time_sec - first(session_time_sec) OVER w END AS gap_to_leader_sec,
  best_lap_sec
FROM cars
WINDOW w AS (PARTITION BY series, year, round_number, session_type ORDER BY laps DESC, session_time_sec)"""
