"""Clusters of vectors around centroids, exact in whole numbers.

The nearest centroid is found without measuring every distance. Centroids are sorted by the mean of
their components, and a vector looks outward from its own mean. Two inequalities reject a centroid
unmeasured: the squared distance is at least d times the squared difference of the means, and at
least that plus the squared difference of the deviations (the lengths of the vectors less their
means). The first also holds for every centroid further out, so it ends the search.

Vectors are read once and kept as packed blocks in the shared folder. Each round reads the blocks
and brings back one sum for each centroid.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.packing import pack, unpack
from pitwall.llm.scratch import Scratch

#: Largest whole component; squared distances of such vectors fit 64 bits at up to 2,048 components.
MOST = 1 << 24


class Centroids:
    """Centroids in the order of their means, for finding the nearest one to each of many vectors."""

    def __init__(self, points: np.ndarray):
        sums = points.sum(axis=1)
        self.numbers = np.argsort(sums, kind="stable")
        self.points, self.sums = points[self.numbers], sums[self.numbers]
        self.deviations = _deviations(self.points, self.sums)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid of each vector, the smaller of equals, and the squared distance."""
        count, size = vectors.shape
        sums = vectors.sum(axis=1)
        deviations = _deviations(vectors, sums)
        best = np.full(count, np.iinfo(np.int64).max)
        number = np.full(count, len(self.numbers))
        right = np.searchsorted(self.sums, sums)
        left = right - 1
        looking = np.arange(count)
        for _ in self.numbers:
            # The next centroid outward is the one whose mean is closer, on either side.
            below, above = left[looking], right[looking]
            gap_below = np.where(below >= 0, sums[looking] - self.sums[below], np.iinfo(np.int64).max)
            gap_above = np.where(
                above < len(self.sums), self.sums[np.minimum(above, len(self.sums) - 1)] - sums[looking], np.iinfo(np.int64).max
            )
            down = gap_below <= gap_above
            at, gap = np.where(down, below, above), np.minimum(gap_below, gap_above).astype(float)
            left[looking], right[looking] = below - down, above + ~down
            # Bounds are compared times size. They are rounded, so a centroid that seems just as far is measured.
            limit = best[looking].astype(float) * size * (1 + 1e-9)
            open_ = gap * gap <= limit
            looking, at, gap, limit = looking[open_], at[open_], gap[open_], limit[open_]
            if not len(looking):
                break
            apart = np.abs(deviations[looking] - self.deviations[at])
            near = gap * gap + apart * apart <= limit + 1e-6 * (deviations[looking] + self.deviations[at])
            rows, at = looking[near], at[near]
            steps = vectors[rows] - self.points[at]
            distance = np.einsum("ij,ij->i", steps, steps)
            better = (distance < best[rows]) | ((distance == best[rows]) & (self.numbers[at] < number[rows]))
            rows = rows[better]
            best[rows], number[rows] = distance[better], self.numbers[at[better]]
        return number, best


def _deviations(vectors: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Length of each vector less its mean, times the root of its size."""
    squares = np.einsum("ij,ij->i", vectors, vectors).astype(float)
    return np.sqrt(np.maximum(squares * vectors.shape[1] - sums.astype(float) ** 2, 0))


def whole_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """Blocks of the vectors with exactly size components, all finite numbers, as floor(scale * x)."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = pc.fill_null(pc.equal(pc.list_value_length(batch.column("embedding")), size), False)
            batch = batch.filter(fits)
            numbers = batch.column("embedding").flatten().cast(pa.float64())
            values = numbers.fill_null(np.nan).to_numpy(zero_copy_only=False).reshape(-1, size)
            finite = np.isfinite(values).all(axis=1)
            values = np.floor(values[finite] * scale)
            if (np.abs(values) > MOST).any():
                raise ValueError(f"components beyond {MOST} have squared distances that 64 bits cannot hold")
            ids = batch.column("vec_id").filter(pa.array(finite))
            missing = ids.is_null().to_numpy(zero_copy_only=False)
            block = pack(ids.fill_null(0).to_numpy(), missing.astype(np.uint8), values.astype(np.int32).ravel())
            if len(values):
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.binary())], ["block"])

    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    return rows.mapInArrow(convert, "block binary")


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """vec_id, whether it is missing, and the vectors of each block."""
    for batch in batches:
        for value in batch.column("block"):
            ids, missing, values = unpack(value.as_py())
            yield ids, missing.astype(bool), values.reshape(-1, size).astype(np.int64)


def first_centroids(blocks: DataFrame, size: int, count: int, seed: int) -> np.ndarray:
    """The count vectors with the smallest SHA-256 of ``seed:vec_id``, in that order."""

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, missing, vectors in _blocks(batches, size):
            names = ["" if gone else str(i) for i, gone in zip(ids.tolist(), missing)]
            drawn = [hashlib.sha256(f"{seed}:{name}".encode()).hexdigest() for name in names]
            first = sorted(range(len(drawn)), key=lambda i: (drawn[i], vectors[i].tolist()))[:count]
            yield pa.RecordBatch.from_pydict({"drawn": [drawn[i] for i in first], "point": [vectors[i].tolist() for i in first]})

    drawn = blocks.mapInArrow(candidates, "drawn string, point array<long>").orderBy("drawn", "point").limit(count)
    return np.array([row["point"] for row in drawn.collect()], np.int64).reshape(-1, size)


def _moved(blocks: DataFrame, points: np.ndarray) -> np.ndarray:
    """Centroids after one round: the floored mean of the vectors nearest to each, if there are any."""
    size = points.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = Centroids(points)
        sums, counts = np.zeros_like(points), np.zeros(len(points), np.int64)
        for _, _, vectors in _blocks(batches, size):
            number, _ = centroids.nearest(vectors)
            order = np.argsort(number, kind="stable")
            present, first = np.unique(number[order], return_index=True)
            sums[present] += np.add.reduceat(vectors[order], first, axis=0)
            counts += np.bincount(number, minlength=len(points))
        yield pa.RecordBatch.from_pydict({"cluster": np.arange(len(points), dtype=np.int32), "n": counts, "sums": sums.tolist()})

    parts = blocks.mapInArrow(add_up, "cluster int, n long, sums array<long>")
    totals = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[i]) for i in range(size))).alias("sums"))
    moved = points.copy()
    for row in totals.where("n > 0").collect():
        moved[row["cluster"]] = [total // row["n"] for total in row["sums"]]
    return moved


def cluster_vectors(
    vectors: DataFrame, clusters: int, rounds: int, size: int = 64, scale: int = 64, seed: int = 1
) -> DataFrame:
    """Assign each vector (vec_id, embedding) to one of so many centroids, moved in so many rounds.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia (distances added up over
    the cluster and over all) and centroid, in whole numbers of 1/scale. Vectors of another size, or
    with a missing or infinite component, are left out; components beyond MOST stop the job. Rows
    with the same vec_id each count. With fewer vectors than centroids each vector starts one; an
    empty table gives no rows. Only the centroids pass through the driver.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "centroid_clusters")
    blocks = scratch.store(whole_vectors(vectors, size, scale), "blocks")
    points = first_centroids(blocks, size, clusters, seed)
    for _ in range(rounds if len(points) else 0):
        points = _moved(blocks, points)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = Centroids(points)
        for ids, missing, rows in _blocks(batches, size):
            number, distance = centroids.nearest(rows)
            ids = pa.array(ids, mask=missing)
            yield pa.RecordBatch.from_arrays([ids, pa.array(number.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = scratch.store(blocks.mapInArrow(assign, "vec_id long, cluster int, distance long"), "assigned")
    scratch.drop("blocks")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    found = [(i, total, sum(inertia.values()), points[i].tolist()) for i, total in sorted(inertia.items())]
    # One row for each centroid.
    centroids = spark.createDataFrame(found, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(centroids), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The vectors of the embeddings table in 16 clusters after three rounds, with a checksum of each centroid."""
    clustered = cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), clusters=16, rounds=3)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return clustered.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
