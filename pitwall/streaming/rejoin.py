"""Where each car would rejoin a running race if it stopped now.

A batch of feed laps is stored as the times at which cars ended their laps. Places are computed from
these when they are read, so they are as recent as the last batch and come out alike however laps are
split into batches. What a stop costs is taken once, when the stream first starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.landing import RACE_SESSION
from pitwall.operators.strategy import pit_stop_time_loss
from pitwall.schemas import FEED_SCHEMA, RACE
from pitwall.sources.sinks import replace_partitions
from pitwall.sources.tables import read_table
from pitwall.streaming.jobs import BATCH, file_stream


def stop_costs(laps: DataFrame) -> DataFrame:
    """Per championship, what a stop under green costs in microseconds: the median over its races."""
    losses = pit_stop_time_loss(laps).where("under_green and median_loss_sec is not null")
    cost = F.round(F.median("median_loss_sec") * 1_000_000).cast("long")
    return losses.groupBy("series").agg(cost.alias("stop_cost"))


def lap_ends(feed: DataFrame) -> DataFrame:
    """When each car of a race ended each lap, in microseconds of session time."""
    return feed.where((F.col("session_type") == RACE_SESSION) & F.col("Time").isNotNull()).select(
        *RACE, F.col("Driver").alias("driver"), F.col("LapNumber").cast("int").alias("lap_number"), F.col("Time").alias("time")
    )


def rejoin_places(ends: DataFrame, costs: DataFrame) -> DataFrame:
    """Each car's rank at the end of each lap, its rank after a stop, and the gap to the car then ahead.

    Championships without a known stop cost have no rows. The gap is NULL where no car would be ahead.
    A lap of a race, a few dozen cars, is compared within one row.
    """
    cars = ends.groupBy(*RACE, "lap_number").agg(F.collect_set(F.struct("driver", "time")).alias("cars")).join(costs, "series")

    def places(car):
        before = lambda time: F.filter("cars", lambda other: (other["driver"] != car["driver"]) & (other["time"] < time))
        after_stop = car["time"] + F.col("stop_cost")
        ahead = before(after_stop)
        gap = after_stop - F.array_max(F.transform(ahead, lambda other: other["time"]))
        return F.struct(
            car["driver"].alias("driver"), (1 + F.size(before(car["time"]))).alias("rank"),
            (1 + F.size(ahead)).alias("rejoin_rank"), (gap / 1e6).alias("gap_ahead_sec"),
        )

    found = cars.select(*RACE, "lap_number", F.explode(F.transform("cars", places)).alias("car"))
    return found.select(*RACE, "car.driver", "lap_number", "car.rank", "car.rejoin_rank", "car.gap_ahead_sec")


def follow_races(
    spark: SparkSession, feed_folder: str, feed_pattern: str, laps: DataFrame, path: str, checkpoint: str,
    max_files_per_batch: int | None = None,
):
    """Start the stream that stores lap ends below path; ``laps`` (current laps landed so far) give the stop costs."""
    stop_costs(laps).write.mode("ignore").parquet(f"{path}/costs")

    def store(batch: DataFrame, batch_id: int) -> None:
        replace_partitions(lap_ends(batch).withColumn(BATCH, F.lit(batch_id)), f"{path}/ends", (BATCH,))

    return (
        file_stream(spark, feed_folder, feed_pattern, FEED_SCHEMA, max_files_per_batch)
        .writeStream.foreachBatch(store)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def rejoin_positions(spark: SparkSession, path: str) -> DataFrame:
    """The places after the batches stored so far."""
    ends = read_table(spark, f"{path}/ends", lap_ends(spark.createDataFrame([], FEED_SCHEMA)).schema, missing_ok=True)
    return rejoin_places(ends, spark.read.schema("series string, stop_cost long").parquet(f"{path}/costs"))
