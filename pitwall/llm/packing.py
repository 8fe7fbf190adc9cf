"""Arrays packed into binary columns, to shuffle many small numbers as few rows.

Each array is split into byte planes and compressed, so sorted numbers stored as differences take
a fraction of their plain size. rows_of and table_of turn Arrow tables with such columns into
numpy arrays and back.
"""

from __future__ import annotations

import struct

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HEAD = struct.Struct("<2sqq")


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays of numbers in one value, in order."""
    compressor, out = zstandard.ZstdCompressor(level=1), []
    for array in arrays:
        planes = np.ascontiguousarray(array).view(np.uint8).reshape(len(array), -1).T if len(array) else array
        packed = compressor.compress(planes.tobytes())
        out += [_HEAD.pack(array.dtype.str[1:].encode(), len(array), len(packed)), packed]
    return b"".join(out)


def unpack(value: bytes) -> list[np.ndarray]:
    """The arrays of a packed value."""
    reader, out, at = zstandard.ZstdDecompressor(), [], 0
    while at < len(value):
        kind, count, size = _HEAD.unpack_from(value, at)
        at += _HEAD.size
        kind = np.dtype(kind.decode())
        planes = np.frombuffer(reader.decompress(value[at : at + size]), np.uint8)
        out.append(np.ascontiguousarray(planes.reshape(kind.itemsize, count).T).view(kind).ravel() if count else np.empty(0, kind))
        at += size
    return out


def steps(ordered: np.ndarray) -> np.ndarray:
    """Differences of sorted unsigned numbers; np.cumsum restores them."""
    return np.diff(ordered, prepend=ordered.dtype.type(0))


def restore(differences: np.ndarray) -> np.ndarray:
    return np.cumsum(differences, dtype=differences.dtype)


def joined(arrays: list[np.ndarray], kind) -> np.ndarray:
    return np.concatenate([np.empty(0, kind), *arrays])


def count_parts(documents: DataFrame, bytes_per_part: int) -> int:
    """Parts to deal the contents of all texts to, so that a part stays small however long they are."""
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // bytes_per_part))


def part_edges(ordered: np.ndarray, parts: int, bits: int) -> np.ndarray:
    """Where each of parts equal ranges of bits-bit numbers begins in sorted numbers, and the end."""
    limits = np.array([(i << bits) // parts for i in range(parts)], np.uint64)
    return np.append(np.searchsorted(ordered, limits), len(ordered))
