"""Helpers for writing lap tables: rows with unseen keys, partitions written again, results kept between steps.

Tables that several jobs change lie in a store (see ``sources.store``).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession

from pitwall.session import new_run_folder


def null_safe_match(left: DataFrame, right: DataFrame, keys) -> Column:
    """Join condition equal on every key, with NULL equal to NULL."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def unseen_rows(df: DataFrame, existing: DataFrame, keys) -> DataFrame:
    """Rows whose key matches no existing row, comparing NULLs as equal.

    Rows of ``df`` that share a new key all stay, so running twice with the
    same input adds nothing the second time. The existing keys are reduced
    to distinct values first; the anti join plans as a hash or sort-merge
    join, never a nested loop.
    """
    seen = existing.select(*keys).distinct()
    return df.join(seen, null_safe_match(df, seen, keys), "left_anti")


def replace_partitions(df: DataFrame, target: str, partition_by: tuple[str, ...], deal: bool = True) -> None:
    """Overwrite only the partitions present in ``df``; all other partitions stay.

    Rows are dealt by partition first, so a partition gets as few files as its size asks for, unless
    ``deal`` says that they lie well already. Streams write their batches this way, so that a batch
    replayed after a restart replaces its own rows.
    """
    (
        (df.hint("rebalance", *partition_by) if deal else df)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(target)
    )


@contextmanager
def checkpointed(spark: SparkSession, df: DataFrame, job: str = "staging") -> Iterator[DataFrame]:
    """Write ``df`` as a Parquet table in the shared checkpoint folder; the copy goes when the block ends.

    The lineage is cut: a write within the block may replace the tables ``df`` was
    computed from, and a lost executor recomputes nothing before this point.
    """
    folder = new_run_folder(spark, f"materialized/{job}")
    try:
        df.write.parquet(folder)
        yield spark.read.schema(df.schema).parquet(folder)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
