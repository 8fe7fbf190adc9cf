"""Whole texts as byte arrays: words, hashes and windows for many documents at once.

Tasks receive Arrow batches of texts. These helpers cut a batch into slices of a few
megabytes (or one longer document) and find and hash words with numpy, so no Python
object is made for each word. A word is a run of bytes other than ASCII white space
(space and tab to carriage return). A NULL text counts as empty.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 22

_WORD_BYTE = np.ones(256, bool)
_WORD_BYTE[[9, 10, 11, 12, 13, 32]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
_MULTIPLY = np.uint64(0xFF51AFD7ED558CCD)
_FINISH = np.uint64(0xC4CEB9FE1A85EC53)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


class Texts(NamedTuple):
    """Documents first to last - 1 of a batch: their bytes, and where each begins."""

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray

    def text(self, i: int) -> bytes:
        return self.data[self.bounds[i] : self.bounds[i + 1]].tobytes()


class Words(NamedTuple):
    """Start and end byte of each word, and the first word of each document (and the end)."""

    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)

    def documents(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.firsts) - 1), self.counts())


def release_memory() -> None:
    """Give freed memory back to the machine.

    A Python worker lives on for the tasks of later stages, and would keep the most that any of them used.
    """
    pa.default_memory_pool().release_unused()
    library = ctypes.CDLL(None)
    if hasattr(library, "malloc_trim"):
        library.malloc_trim(0)


def releasing(work: Callable[[pa.Table], pa.Table]) -> Callable[[pa.Table], pa.Table]:
    """The function of a group's rows, giving freed memory back after each group. For large groups."""

    def run(table: pa.Table) -> pa.Table:
        result = work(table)
        release_memory()
        return result

    return run


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Consecutive documents of a text column, at most limit bytes together or one document."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        yield Texts(first, last, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        release_memory()
        first = last


def lower(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case; every other byte as it is."""
    return _LOWER[data]


def find_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Words of each document; none crosses from one document to the next."""
    inside = _WORD_BYTE[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(opens)
    return Words(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, bounds))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, read eight bytes at a time."""
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[: len(data)] = data
    eights = np.ndarray((len(data) + 1,), "<u8", buffer=padded, strides=(1,))
    sizes = ends - starts
    hashes = sizes.astype(np.uint64) * _GOLDEN
    hashes = (hashes ^ (eights[starts] & _LOW_BYTES[np.minimum(sizes, 8)])) * _MULTIPLY
    hashes ^= hashes >> np.uint64(32)
    longer, read = np.flatnonzero(sizes > 8), 8
    while len(longer):
        part = eights[starts[longer] + read] & _LOW_BYTES[np.minimum(sizes[longer] - read, 8)]
        mixed = (hashes[longer] ^ part) * _MULTIPLY
        hashes[longer] = mixed ^ (mixed >> np.uint64(32))
        read += 8
        longer = longer[sizes[longer] > read]
    hashes *= _FINISH
    return hashes ^ (hashes >> np.uint64(33))


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of size consecutive hashes, whatever document they are from."""
    count = max(0, len(hashes) - size + 1)
    out = np.full(count, size, np.uint64)
    for i in range(size):
        out = (out ^ hashes[i : i + count]) * _MULTIPLY
        out ^= out >> np.uint64(31)
    return out


def shingles(hashes: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each document's windows of size words, and the document of each.

    A document with fewer words has one shingle, its whole sequence; one without words has none.
    """
    counts = np.diff(firsts)
    whole = hash_windows(hashes, size)
    documents = np.repeat(np.arange(len(counts)), counts)
    starts = np.arange(len(hashes))
    fits = starts + size <= firsts[1:][documents] if len(hashes) else np.empty(0, bool)
    short = np.flatnonzero((counts > 0) & (counts < size))
    ends = [hash_windows(hashes[firsts[i] : firsts[i + 1]], int(counts[i])) for i in short]
    return (
        np.concatenate([whole[fits[: len(whole)]], *ends]),
        np.concatenate([documents[fits], short]),
    )


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct values in order, a place where each occurs, and which of them each value is."""
    order = np.argsort(values)
    ordered = values[order]
    new = np.ones(len(values), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    which = np.empty(len(values), np.int64)
    which[order] = np.cumsum(new) - 1
    return ordered[new], order[new], which


def sum_by_document(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Sum of each document's values; firsts as in Words."""
    totals = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)])
    return totals[firsts[1:]] - totals[firsts[:-1]]
