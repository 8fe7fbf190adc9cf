"""Continuous landing, staging and enrichment with Structured Streaming.

* ``land_feed_stream``: feed files arriving in a landing folder are landed as
  raw text, a race at a time, skipping races already landed.
* ``stage_raw_stream``: raw text appended to the raw table is typed as it
  arrives (a stateless projection into an exactly-once file sink).
* ``enrich_raw_stream``: raw text is enriched per micro-batch of whole loads,
  with the windows running over each race's rows received so far.

Every stream keeps its progress in a checkpoint folder. Batch functions write
idempotently (appends guarded by race keys, or overwrites of the batch's own
partition), so a batch replayed after a restart adds nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.enrichment import enriched_laps
from pitwall.operators.staging import staged_laps
from pitwall.plans.ingest import new_raw_rows
from pitwall.schemas import FEED_SCHEMA, RACE, RAW_LAP, RAW_RACE, RAW_SCHEMA
from pitwall.sources.landed import LandedLaps
from pitwall.sources.sinks import null_safe_match, replace_partitions, unseen_rows
from pitwall.sources.tables import read_landed_races, read_table, union_frames

BATCH = "batch_id"


def file_stream(spark: SparkSession, folder: str, pattern: str, schema, max_files: int | None) -> DataFrame:
    """Files of ``folder`` whose name fits; a table that is itself a folder of part files is streamed whole."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    table = f"{folder.rstrip('/')}/{pattern}"
    path = spark._jvm.org.apache.hadoop.fs.Path(table)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(path) and files.getFileStatus(path).isDirectory():
        return reader.parquet(table)
    return reader.option("pathGlobFilter", pattern).parquet(folder)


def land_feed_stream(
    spark: SparkSession,
    feed_folder: str,
    feed_pattern: str,
    raw_path: str,
    sessions: DataFrame,
    checkpoint: str,
    also_landed: tuple[str, ...] = (),
    max_files_per_batch: int | None = None,
):
    """Land feed race laps as text as feed files arrive; each race lands whole.

    Races that had a landed row before the stream first started are skipped;
    that list is written beside the checkpoint and holds for restarts. All
    other races land, also when their laps arrive in several batches. Each lap
    lands once. A batch is a load named for it, so a replayed one appends nothing.
    """
    before = f"{checkpoint.rstrip('/')}_landed_before"
    landed = union_frames([read_landed_races(spark, path) for path in (raw_path, *also_landed)])
    landed.distinct().write.mode("ignore").parquet(before)
    feed = file_stream(spark, feed_folder, feed_pattern, FEED_SCHEMA, max_files_per_batch)

    def land(batch: DataFrame, batch_id: int) -> None:
        rows = new_raw_rows(batch, spark.read.parquet(before), sessions, datetime.now(timezone.utc))
        store = LandedLaps(spark, raw_path)
        # Laps of a race may have come in an earlier batch; only the loads that hold such a race are read.
        races = rows.select(*RAW_RACE).distinct()
        earlier = store.races().join(races, list(RAW_RACE), "left_semi").select("load").distinct().collect()
        landed = store.laps([row["load"] for row in earlier])
        store.land(unseen_rows(rows, landed, RAW_LAP), f"{checkpoint} batch {batch_id}")

    return (
        feed.writeStream.foreachBatch(land)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stage_raw_stream(
    spark: SparkSession,
    raw_folder: str,
    raw_pattern: str,
    staged_path: str,
    checkpoint: str,
    max_files_per_batch: int | None = None,
):
    """Type raw text laps as they are appended; the file sink records each batch exactly once."""
    raw = file_stream(spark, raw_folder, raw_pattern, RAW_SCHEMA, max_files_per_batch)
    return (
        staged_laps(raw)
        .writeStream.format("parquet")
        .option("path", staged_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def enrich_raw_stream(
    spark: SparkSession,
    raw_folder: str,
    raw_pattern: str,
    received_path: str,
    enriched_path: str,
    checkpoint: str,
    max_files_per_batch: int | None = None,
):
    """Enrich raw laps per micro-batch of whole loads, over each race's rows received so far.

    Each batch first stores its staged rows under its season and batch id,
    then enriches the races it touches from everything received for them (only
    the seasons it touches are read), and keeps the rows of this batch. Both
    writes replace only the batch's own partitions, so a replayed batch
    rewrites the same rows.
    """
    raw = file_stream(spark, raw_folder, raw_pattern, RAW_SCHEMA, max_files_per_batch)
    received_schema = staged_laps(spark.createDataFrame([], RAW_SCHEMA)).withColumn(BATCH, F.lit(0).cast("long")).schema

    def enrich(batch: DataFrame, batch_id: int) -> None:
        staged = staged_laps(batch).withColumn(BATCH, F.lit(batch_id).cast("long"))
        # A load brings whole races, so its files hold few seasons, and all enriched rows go to one partition.
        replace_partitions(staged, received_path, ("year", BATCH), deal=False)
        seasons = [r["year"] for r in staged.select("year").distinct().collect()]
        in_seasons = F.col("year").isin([y for y in seasons if y is not None])
        if None in seasons:
            in_seasons = in_seasons | F.col("year").isNull()
        received = read_table(spark, received_path, received_schema, missing_ok=True)
        received = received.where(in_seasons & (F.col(BATCH) <= batch_id))
        races = received.where(F.col(BATCH) == batch_id).select(*RACE).distinct()
        race_rows = received.join(races, null_safe_match(received, races, RACE), "left_semi")
        enriched = enriched_laps(race_rows, carry=(BATCH,), balanced=True).where(F.col(BATCH) == batch_id)
        replace_partitions(enriched, enriched_path, (BATCH,), deal=False)

    return (
        raw.writeStream.foreachBatch(enrich)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_streamed(spark: SparkSession, path: str, build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows that a stream wrote, with the columns that ``build`` gives for raw laps; none if it wrote none."""
    return read_table(spark, path, build(spark.createDataFrame([], RAW_SCHEMA)).schema, missing_ok=True)
