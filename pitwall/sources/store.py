"""Stored tables that change together and as a whole.

A store is a folder of tables. A change writes new files beside the old ones, in folders of its own,
and then one small list of all folders that count from now on. Readers take the newest list. So a
change shows completely or not at all: if it fails, the tables read as before, and what it wrote is
in no list. The list also keeps notes, such as the loads that the tables cover, which therefore
change at the same moment as the rows.

One job at a time changes a store; any number may read it. Files that a change replaces stay for
readers that began before it, until ``drop_replaced``.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_LISTS = "_lists"
#: Parts whose files a task fills side by side. Only rows of further parts are sorted before they are written.
OPEN_PARTS = 20
#: Bytes of files that a task reads at most within ``small_scans``; some half a million laps.
SCAN_BYTES = 32 << 20


class Store:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._written: set[str] = set()

    def newest(self) -> Version:
        """The tables as the last completed change left them."""
        place, files = self._place(self.path)
        # A plain Parquet table may be a single file, which some file systems refuse to look into.
        folder = files.exists(place) and files.getFileStatus(place).isDirectory()
        lists = self._matches(f"{_LISTS}/*.json") if folder else []
        if not lists:
            return Version(self, 0, {}, {})
        place, files = self._place(max(lists)[0])
        stream = files.open(place)
        try:
            content = json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        return Version(self, content["number"], content["folders"], content["notes"])

    @contextmanager
    def change(self, anew: bool = False) -> Iterator[Version]:
        """Change tables within the block; the changes count when it ends without an error.

        With ``anew`` the block starts from an empty store, so it replaces all tables and notes.
        """
        before = self.newest()
        version = Version(self, before.number + 1, {}, {}) if anew else Version(self, before.number + 1, before.folders, before.notes)
        yield version
        target, files = self._place(f"{self.path}/{_LISTS}/{version.number:09d}.json")
        draft, _ = self._place(f"{self.path}/{_LISTS}/{uuid.uuid4().hex}.draft")
        stream = files.create(draft, False)
        stream.write(json.dumps({"number": version.number, "folders": version.folders, "notes": version.notes}).encode())
        stream.close()
        if files.exists(target) or not files.rename(draft, target):
            raise RuntimeError(f"another job has changed {self.path}; nothing of this change counts")

    def drop_replaced(self) -> list[str]:
        """Delete folders that this object wrote and the newest list no longer has.

        Returns the other folders that the list does not have, which earlier runs left. They are not touched.
        """
        used = {folder for folders in self.newest().folders.values() for folder in folders}
        for folder in self._written - used:
            place, files = self._place(f"{self.path}/{folder}")
            files.delete(place, True)
        self._written &= used
        tables = {(folder.split("/")[0], folder.count("/") - 1) for folder in used}
        return sorted({x for table, depth in tables for x in self.parts_below(f"{table}/change=*", depth)} - used)

    def parts_below(self, pattern: str, partitions: int) -> list[str]:
        """Folders of parts below the change folders that fit the pattern, from the store's root."""
        return ["/".join(x.split("/")[-2 - partitions :]) for x, _ in self._matches(pattern + "/*=*" * partitions)]

    def _place(self, path: str):
        place = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return place, place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _matches(self, pattern: str) -> list[tuple[str, int]]:
        """Path and length of every file or folder that fits."""
        place, files = self._place(f"{self.path}/{pattern}")
        return [(found.getPath().toString(), found.getLen()) for found in files.globStatus(place) or []]


class Version:
    """The folders of each table at one time, and the notes kept with them."""

    def __init__(self, store: Store, number: int, folders: dict[str, list[str]], notes: dict):
        self.store, self.number, self.folders, self.notes = store, number, folders, notes

    def read(self, table: str, schema: T.StructType, only: Callable[[str], bool] | None = None) -> DataFrame:
        """A table's rows, or those of the folders that ``only`` accepts. A table without rows reads as empty."""
        folders = [folder for folder in self.folders.get(table, []) if only is None or only(folder)]
        if not folders:
            # With the limit Spark plans with an empty table, so that joins with it move no rows.
            return self.store.spark.createDataFrame([], schema).limit(0)
        reader = self.store.spark.read.schema(schema).option("basePath", f"{self.store.path}/{table}")
        return reader.parquet(*(f"{self.store.path}/{folder}" for folder in folders)).select(*schema.fieldNames())

    def folders_of(self, table: str, parts: set[str]) -> list[str]:
        """Folders of some parts, such as ``year=2025``; an unpartitioned table has one part, without a name."""
        return [folder for folder in self.folders.get(table, []) if part_of(folder) in parts]

    def file_sizes(self, table: str) -> dict[str, list[int]]:
        """Sizes of the data files of each part."""
        sizes: dict[str, list[int]] = {}
        for folder in self.folders.get(table, []):
            sizes.setdefault(part_of(folder), []).extend(size for _, size in self.store._matches(f"{folder}/*.parquet"))
        return sizes

    def append(self, table: str, rows: DataFrame, partition_by: tuple[str, ...] = (), deal: bool = True) -> list[str]:
        """Add rows; returns their folders.

        Rows are dealt by part first, so that a part gets as few files as its size asks for, unless
        ``deal`` says that they lie well already.
        """
        folder = f"{table}/change={uuid.uuid4().hex}x"
        if partition_by and deal:
            rows = rows.hint("rebalance", *partition_by)
        with side_by_side(rows.sparkSession):
            rows.write.partitionBy(*partition_by).parquet(f"{self.store.path}/{folder}")
        new = self.store.parts_below(folder, len(partition_by))
        self.store._written.update(new)
        self.folders[table] = self.folders.get(table, []) + new
        return new

    def replace(
        self, table: str, rows: DataFrame, partition_by: tuple[str, ...] = (), parts: set[str] | None = None, deal: bool = True
    ) -> list[str]:
        """Put rows, which may be computed from the table, in the place of the given parts or of all."""
        old = [folder for folder in self.folders.get(table, []) if parts is None or part_of(folder) in parts]
        new = self.append(table, rows, partition_by, deal)
        self.folders[table] = [folder for folder in self.folders[table] if folder not in old]
        return new


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[None]:
    """Writes within the block fill the files of several parts at once.

    Otherwise Spark sorts all rows of a task by part first, and large tasks then spill whole rows to disk.
    """
    with _setting(spark, "spark.sql.maxConcurrentOutputFileWriters", OPEN_PARTS):
        yield


@contextmanager
def small_scans(spark: SparkSession) -> Iterator[None]:
    """Tasks within the block read few files each, so that what they sort or group of them fits in memory."""
    name = "spark.sql.files.maxPartitionBytes"
    usual = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(name))
    with _setting(spark, name, min(usual, SCAN_BYTES)):
        yield


@contextmanager
def _setting(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    """A setting of the session that holds within the block alone."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def part_of(folder: str) -> str:
    """``year=2025/race_bucket=3`` of ``laps/change=.../year=2025/race_bucket=3``."""
    return "/".join(folder.split("/")[2:])
