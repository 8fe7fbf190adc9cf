"""Tables that a job writes between its steps, in the shared folder the session names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.session import new_run_folder


class Scratch:
    """A new folder for one run of a job.

    A stored table cuts the lineage: a lost executor recomputes nothing before it. Tables
    that no later step reads are dropped; only tables stored by this object can be.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = new_run_folder(spark, job)
        self._stored: set[str] = set()

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write df as Parquet and read it back."""
        path = f"{self.folder}/{name}"
        df.write.option("compression", "zstd").parquet(path)
        self._stored.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        jvm, conf = self.spark._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        for name in names:
            if name in self._stored:
                path = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
                path.getFileSystem(conf).delete(path, True)
                self._stored.discard(name)

    def drop_all_but(self, *names: str) -> None:
        self.drop(*(self._stored - set(names)))
