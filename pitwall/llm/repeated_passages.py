"""Remove passages that already occurred earlier in the corpus, byte by byte and exactly.

A byte goes if it lies in a string of SIZE bytes that also starts earlier: in a document with a
smaller doc_id, or further ahead in the same one.

1. Anchors are places that only nearby bytes decide: where the hash of the next GRAM bytes is the
   smallest within a string of SIZE bytes. Equal strings have equal anchors, about one in 30 bytes.
   The surroundings of an anchor hold all strings around it.
2. Anchors meet by hash. Where the whole surroundings occurred before, all of them is repeated.
   Where only the anchor did, a passage begins or ends, and the bytes have to be compared.
3. For those places, the surroundings of equal anchors are put into one text in corpus order, and
   its strings of SIZE bytes are grouped by hash; of each group, all but the first are repeated.
4. What was found goes back to the documents, which are cut and hashed.

Work is dealt by hashes and by blocks of consecutive documents, so a passage that very many documents
share adds a few bytes for each of them in steps 1 and 2 and none in step 3.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.packing import count_parts, joined, pack, part_edges, restore, steps, unpack
from pitwall.llm.scratch import Scratch
from pitwall.llm.text_arrays import distinct, hash_spans, releasing, slices

SIZE, GRAM = 100, 36
#: Starts of grams in a string, and bytes before an anchor that a string with it may hold.
REACH = SIZE - GRAM
BITS = 48
PART_BYTES = 16_000_000
#: Bytes of surroundings compared at once; those of one anchor stay together.
MOST_BYTES = 1_000_000
#: Consecutive documents in a block, as a power of two.
BLOCK = 8
LAST = np.iinfo(np.int64).max

_MULTIPLY = np.uint64(0x9E3779B97F4A7C15)


def _paired(values: np.ndarray, later: np.ndarray, distance: int) -> np.ndarray:
    """A hash of each value and the one distance places on; shorter by distance."""
    out = values[: len(later) - distance] * _MULTIPLY ^ later[distance:]
    out ^= out >> np.uint64(29)
    return out * np.uint64(0xFF51AFD7ED558CCD)


def hash_strings(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the size bytes from each place, put together from hashes of 1, 2, 4, ... bytes."""
    by_span, span = {1: (data.astype(np.uint64) + np.uint64(1)) * _MULTIPLY}, 1
    rest, out = size, None
    while rest:
        if rest & span:
            out = by_span[span] if out is None else _paired(out, by_span[span], size & (span - 1))
            rest -= span
        if rest:
            by_span = {span * 2: _paired(by_span[span], by_span[span], span)}
        span *= 2
    return out[: len(data) - size + 1]


def _sliding(values: np.ndarray, size: int, extreme) -> np.ndarray:
    """Smallest or largest of each size consecutive values."""
    span = 1
    out = values
    while span * 2 <= size:
        out = extreme(out[:-span], out[span:])
        span *= 2
    return extreme(out[: len(values) - size + 1], out[size - span :]) if span < size else out


def find_anchors(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of anchors in texts, and the hashes of their grams."""
    if len(data) < SIZE:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    grams = hash_strings(data, GRAM)
    # The smallest hash of each string; strings that run into the next text don't count.
    smallest = _sliding(grams, REACH + 1, np.minimum)
    ends = np.repeat(bounds[1:], np.diff(bounds))[: len(smallest)]
    smallest[np.arange(len(smallest)) + SIZE > ends] = 0
    padded = np.concatenate([np.zeros(REACH, np.uint64), smallest, np.zeros(REACH, np.uint64)])
    places = np.flatnonzero((_sliding(padded, REACH + 1, np.maximum) == grams) & (grams > 0))
    return places, grams[places]


def _ask(parts: int):
    """Anchors of each slice with a hash of their surroundings, by part."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text"), 1 << 21):
                places, grams = find_anchors(texts.data, texts.bounds)
                owners = np.searchsorted(texts.bounds, places, "right") - 1
                begins, ends = texts.bounds[owners], texts.bounds[owners + 1]
                left = np.maximum(places - REACH, begins)
                around = hash_spans(texts.data, left, np.minimum(places + SIZE, ends)) + (places - left).astype(np.uint64) * _MULTIPLY
                order = np.argsort(grams)
                grams, around = grams[order] >> np.uint64(64 - BITS), around[order] >> np.uint64(64 - BITS)
                owners, offsets = owners[order].astype(np.uint32), (places - begins)[order].astype(np.uint64)
                rows = batch.slice(texts.first, texts.last - texts.first)
                about = pack(rows.column("key").to_numpy(), rows.column("doc_id").fill_null(LAST).to_numpy())
                edges = part_edges(grams, parts, BITS)
                packed = [pack(steps(grams[a:b]), around[a:b], owners[a:b], offsets[a:b]) for a, b in zip(edges[:-1], edges[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(parts), pa.int32()), pa.array(packed, pa.binary()), pa.array([about] * parts, pa.binary())],
                    names=["part", "anchors", "about"],
                )

    return ask


def _by_block(keys: np.ndarray, *columns: np.ndarray) -> tuple[list[int], list[bytes]]:
    """Rows packed by the block of their key."""
    order = np.argsort(keys, kind="stable")
    blocks = keys[order] >> BLOCK
    firsts = np.flatnonzero(np.diff(blocks, prepend=-1))
    ends = np.append(firsts[1:], len(blocks))
    columns = [c[order] for c in (keys, *columns)]
    return blocks[firsts].tolist(), [pack(*(c[a:b] for c in columns)) for a, b in zip(firsts, ends)]


def _answer(table: pa.Table) -> pa.Table:
    """Per block: anchors whose surroundings occurred before, and those whose bytes must be compared."""
    asked = [unpack(x.as_py()) for x in table["anchors"]]
    about = [unpack(x.as_py()) for x in table["about"]]
    grams = joined([restore(x[0]) for x in asked], np.uint64)
    _, firsts, which = distinct(grams)
    again = np.flatnonzero(np.bincount(which, minlength=len(firsts))[which] > 1)
    around, offsets = (joined([x[i] for x in asked], np.uint64)[again] for i in (1, 3))
    keys, ids = (joined([y[i][x[2]] for x, y in zip(asked, about)], np.int64)[again] for i in (0, 1))
    grams, offsets = grams[again], offsets.astype(np.int64)
    order = np.lexsort((offsets, keys, ids, around, grams))
    grams, around, offsets, keys = grams[order], around[order], offsets[order], keys[order]
    new_gram = np.ones(len(grams), bool)
    new_gram[1:] = grams[1:] != grams[:-1]
    new = new_gram.copy()
    new[1:] |= around[1:] != around[:-1]
    # Anchors with two kinds of surroundings or more: compare the first of each kind.
    gram = np.cumsum(new_gram) - 1
    compare = new & (np.bincount(gram, new, minlength=1)[gram] > 1) if len(gram) else new
    starts = np.maximum(offsets - REACH, 0)
    blocks, repeated = _by_block(keys[~new], starts[~new], (offsets + SIZE - starts)[~new])
    others, wanted = _by_block(keys[compare], offsets[compare], grams[compare].astype(np.int64))
    return pa.table({
        "block": pa.array(blocks + others, pa.int64()),
        "repeated": pa.array(repeated + [None] * len(wanted), pa.binary()),
        "wanted": pa.array([None] * len(repeated) + wanted, pa.binary()),
    })


def _surroundings(parts: int):
    """The bytes around anchors that must be compared, by part."""

    def cut(texts: pa.Table, found: pa.Table) -> pa.Table:
        rows = [unpack(x.as_py()) for x in found["wanted"]]
        keys, offsets, grams = (joined([x[i] for x in rows], np.int64) for i in range(3))
        at = {key: i for i, key in enumerate(texts["key"].to_pylist())}
        contents = [x.as_buffer() for x in texts["text"].cast(pa.large_binary()).fill_null(b"")] if len(keys) else []
        ids = texts["doc_id"].fill_null(LAST).to_pylist()
        out = []
        for key, offset, gram in zip(keys.tolist(), offsets.tolist(), grams.tolist()):
            i, start = at[key], max(offset - REACH, 0)
            out.append(((gram * parts) >> BITS, gram, ids[i], key, start, bytes(memoryview(contents[i])[start : offset + SIZE])))
        columns = list(zip(*out)) or [()] * 6
        kinds = (pa.int32(), *[pa.int64()] * 4, pa.binary())
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=["part", "gram", "doc_id", "key", "start", "around"])

    return cut


def _repeats(around: list[bytes], keys: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document and place of each string that occurred before; the surroundings are in corpus order."""
    sizes = np.array([len(x) for x in around])
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(around), np.uint8)
    if len(data) < SIZE:
        return keys[:0], starts[:0]
    # Only strings within one anchor's surroundings count.
    places = np.flatnonzero(np.repeat(ends, sizes)[: len(data) - SIZE + 1] >= np.arange(SIZE, len(data) + 1))
    which = distinct(hash_strings(data, SIZE)[places])[2]
    first = np.empty(which.max(initial=-1) + 1, np.int64)
    first[which[::-1]] = places[::-1]
    first = first[which]
    places, first = places[first < places], first[first < places]
    # Surroundings of close anchors overlap, so the same place of a document may come twice.
    mine, other = (np.searchsorted(ends, x, "right") for x in (places, first))
    moved = starts - ends + sizes
    found = places + moved[mine]
    again = (keys[mine] != keys[other]) | (found != first + moved[other])
    return keys[mine][again], found[again]


def _compare(table: pa.Table) -> pa.Table:
    """Strings of one part that occurred before, by block."""
    table = table.sort_by([(name, "ascending") for name in ("gram", "doc_id", "key", "start")])
    grams, keys, starts = (table[name].to_numpy() for name in ("gram", "key", "start"))
    sizes = np.cumsum([len(x.as_buffer()) for x in table["around"]])
    found, at = [], 0
    while at < len(grams):
        # As many anchors as fit, but one at least.
        enough = min(np.searchsorted(sizes, sizes[at] + MOST_BYTES), len(grams) - 1)
        end = np.searchsorted(grams, grams[enough]) if enough < len(grams) - 1 else len(grams)
        end = int(end if end > at else np.searchsorted(grams, grams[at], "right"))
        found.append(_repeats(table["around"][at:end].to_pylist(), keys[at:end], starts[at:end]))
        at = end
    keys, starts = (joined([x[i] for x in found], np.int64) for i in (0, 1))
    # Strings that follow each other closely are one stretch.
    order = np.lexsort((starts, keys))
    keys, starts = keys[order], starts[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (starts[1:] > starts[:-1] + 1)
    last = np.append(np.flatnonzero(new)[1:], len(keys)) - 1 if len(keys) else np.empty(0, np.int64)
    blocks, repeated = _by_block(keys[new], starts[new], starts[last] - starts[new] + SIZE)
    return pa.table({"block": pa.array(blocks, pa.int64()), "repeated": pa.array(repeated, pa.binary())})


def _cut(texts: pa.Table, found: pa.Table) -> pa.Table:
    """Each document without its repeated bytes: what was removed, and a digest of the rest."""
    rows = [unpack(x.as_py()) for x in found["repeated"]]
    keys, starts, sizes = (joined([x[i] for x in rows], np.int64) for i in range(3))
    order = np.argsort(keys, kind="stable")
    keys, starts, sizes = keys[order], starts[order], sizes[order]
    out = []
    for key, text in zip(texts["key"].to_pylist(), texts["text"]):
        data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid and len(text.as_buffer()) else np.empty(0, np.uint8)
        a, b = np.searchsorted(keys, [key, key + 1])
        edges = np.zeros(len(data) + 1, np.int64)
        np.add.at(edges, starts[a:b], 1)
        np.add.at(edges, np.minimum(starts[a:b] + sizes[a:b], len(data)), -1)
        gone = np.cumsum(edges)[:-1] > 0
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        kept = data[~gone].tobytes() if spans else data
        out.append((len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    columns = list(zip(*out)) or [()] * 4
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
    return pa.table(
        [texts["doc_id"].cast(pa.int64()), *(pa.array(c, k) for c, k in zip(columns, kinds))],
        names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
    )


def remove_repeated(documents: DataFrame) -> DataFrame:
    """What removing repeated strings of SIZE bytes leaves of every text.

    Returns one row for each row of documents: doc_id, n_bytes, n_removed, n_spans (runs of removed
    bytes) and kept_sha256 (of the remaining bytes). Texts are UTF-8 bytes, and no string crosses
    texts. A NULL text is empty. Rows with the same doc_id come in the order they are read; those
    without a doc_id come last.
    """
    scratch = Scratch(documents.sparkSession, "repeated_passages")
    parts = count_parts(documents, PART_BYTES)
    keyed = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.monotonically_increasing_id().alias("key"))
    texts = scratch.store(keyed, "texts")
    asked = texts.mapInArrow(_ask(parts), "part int, anchors binary, about binary")
    found = scratch.store(asked.groupBy("part").applyInArrow(releasing(_answer), "block long, repeated binary, wanted binary"), "found")
    blocks = texts.withColumn("block", F.shiftright("key", BLOCK)).groupBy("block")
    around = blocks.cogroup(found.where("wanted is not null").groupBy("block")).applyInArrow(
        _surroundings(parts), "part int, gram long, doc_id long, key long, start long, around binary"
    )
    compared = scratch.store(around.groupBy("part").applyInArrow(releasing(_compare), "block long, repeated binary"), "compared")
    marks = found.where("repeated is not null").select("block", "repeated").union(compared)
    return blocks.cogroup(marks.groupBy("block")).applyInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every text of the documents table without repeated passages."""
    return remove_repeated(spark.read.parquet(f"{folder}/documents.parquet"))
