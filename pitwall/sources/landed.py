"""The landed laps of all loads: text rows stored by season, with a record of what each load brought.

Each load is one change of a store (see ``sources.store``), so a stopped load leaves nothing. Beside the
laps lies one small row for each load and race. It tells which races are landed without reading a lap.
The store also knows which folders hold which loads, so a reader that has seen some loads reads the
files of the others alone.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.schemas import RAW_COLUMNS, RAW_RACE, RAW_SCHEMA
from pitwall.sources.store import Store, Version, part_of

#: Size that merged files come near.
FILE_BYTES = 64 << 20

_LAPS, _RACES = "laps", "races"
_LAP_ROWS = T.StructType([*RAW_SCHEMA.fields, T.StructField("load", T.StringType())])
_RACE_ROWS = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("load", "loaded_at", *RAW_RACE)] + [T.StructField("laps", T.LongType())]
)


class LandedLaps:
    def __init__(self, spark: SparkSession, path: str):
        self.store = Store(spark, path)

    def loads(self) -> list[str]:
        """Names of all loads, in the order in which they landed."""
        return self.store.newest().notes.get("loads", [])

    def races(self) -> DataFrame:
        """Per load and race: load, loaded_at, series, year, round_number (texts) and laps. Reads no laps."""
        return self.store.newest().read(_RACES, _RACE_ROWS)

    def laps(self, loads: list[str] | None = None) -> DataFrame:
        """The landed rows of all loads, or of those named, whose files alone are then read."""
        version = self.store.newest()
        if loads is None:
            return version.read(_LAPS, _LAP_ROWS).select(*RAW_COLUMNS)
        holds, wanted = version.notes.get("holds", {}), set(loads)
        rows = version.read(_LAPS, _LAP_ROWS, lambda folder: not wanted.isdisjoint(holds[folder]))
        # Merged files may hold other loads as well.
        return rows.where(F.col("load").isin(loads)).select(*RAW_COLUMNS)

    def land(self, rows: DataFrame, load: str | None = None, deal: bool = True) -> DataFrame:
        """Add the rows of one load and return them. A load whose name has landed already is left out.

        Rows are dealt by season first, so that a season gets few files. A load of many millions of laps fills its
        files anyway; without ``deal`` it is not shuffled.
        """
        load = load or uuid.uuid4().hex
        if load not in self.loads():
            with self.store.change() as version:
                new = version.append(_LAPS, rows.select(*RAW_COLUMNS, F.lit(load).alias("load")), ("year",), deal)
                landed = version.read(_LAPS, _LAP_ROWS, new.__contains__)
                counts = landed.groupBy("load", "loaded_at", *RAW_RACE).agg(F.count(F.lit(1)).alias("laps"))
                version.append(_RACES, counts)
                version.notes["loads"] = [*version.notes.get("loads", []), load]
                version.notes["holds"] = version.notes.get("holds", {}) | {folder: [load] for folder in new}
        return self.laps([load])

    def merge_small_files(self, file_bytes: int = FILE_BYTES) -> list[str]:
        """Merge each season's files into as few as its size asks for; readers switch to them at once.

        A season with at most one file for each file_bytes, and one more, stays as it is. Replaced
        files that this object wrote are deleted. Returns folders that earlier runs left and that no
        reader needs any more.
        """
        while crowded := self._crowded(file_bytes):
            with self.store.change() as version:
                for table in {table for table, _, _ in crowded}:
                    merge_files(version, table, {part: files for x, part, files in crowded if x == table})
        return self.store.drop_replaced()

    def season_files(self) -> dict[str, int]:
        """Data files that readers of each season open."""
        sizes = self.store.newest().file_sizes(_LAPS)
        return {part.removeprefix("year="): len(x) for part, x in sizes.items()}

    def _crowded(self, file_bytes: int) -> list[tuple[str, str, int]]:
        """Parts with too many files, and how many files their size asks for."""
        sizes = {(table, part): x for table in (_LAPS, _RACES) for part, x in self.store.newest().file_sizes(table).items()}
        return [(*key, max(1, sum(x) // file_bytes)) for key, x in sizes.items() if len(x) > 1 + sum(x) // file_bytes]


def merge_files(version: Version, table: str, parts: dict[str, int]) -> None:
    """Write the rows of each part as at most so many files, all parts at once and without moving rows between machines."""
    schema = _LAP_ROWS if table == _LAPS else _RACE_ROWS
    old = {part: version.folders_of(table, {part}) for part in parts}
    merged = reduce(DataFrame.union, [version.read(table, schema, old[part].__contains__).coalesce(files) for part, files in parts.items()])
    columns = tuple(x.split("=")[0] for x in next(iter(parts)).split("/") if x)
    new = version.replace(table, merged, columns, set(parts), deal=False)
    holds = version.notes["holds"]
    loads = {part: sorted({load for folder in folders for load in holds.pop(folder, [])}) for part, folders in old.items()}
    holds |= {folder: loads[part_of(folder)] for folder in new if loads[part_of(folder)]}


def is_landing_store(spark: SparkSession, path: str) -> bool:
    """Whether loads have landed at this place."""
    return Store(spark, path).newest().number > 0
