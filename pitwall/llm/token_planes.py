"""Token ids of a corpus in a compact binary format, stored as a table of segments.

A segment holds whole documents in order, about a million ids. Its ids are cut into blocks of
a fixed size, and each block is transposed into byte planes: plane b holds byte b of every id.
Planes compress better than the ids themselves, since the high bytes of ids are mostly
alike. Each plane is compressed with zstandard alone. The chunk index of a segment lists, for
each block, the number of ids and the compressed size of each plane, so a reader finds any
block, or any plane of it, without reading the rest.

The table is Parquet written by Spark, so a failed task leaves no half-written segment, and the
format can be read from any store that Spark reads. Its columns: shard and segment (the order of
segments), first (ids before the segment in its shard), n_ids, doc_ids and lengths (of the
documents it holds), index (the chunk index) and planes (the compressed planes, one after another).
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.scratch import Scratch
from pitwall.llm.text_arrays import slices
from pitwall.llm.tokenizing import TextEncoder

BLOCK_IDS = 1 << 16
SEGMENT_IDS = 1 << 20

SEGMENTS = (
    "shard int, segment long, first long, n_ids long, doc_ids array<long>, lengths array<long>, "
    "index array<struct<ids:int,planes:array<int>>>, planes binary"
)
_SEGMENTS = pa.schema([
    ("shard", pa.int32()), ("segment", pa.int64()), ("first", pa.int64()), ("n_ids", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ("index", pa.list_(pa.struct([("ids", pa.int32()), ("planes", pa.list_(pa.int32()))]))),
    ("planes", pa.binary()),
])


def pack_block(ids: np.ndarray, compressor: zstandard.ZstdCompressor) -> list[bytes]:
    """Compressed byte planes of a block, lowest byte first; as many as its largest id needs."""
    width = (int(ids.max()).bit_length() + 7) // 8 if len(ids) else 0
    columns = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    return [compressor.compress(columns[:, b].tobytes()) for b in range(width)]


def unpack_block(planes: list[bytes], count: int) -> np.ndarray:
    """The ids of a block from its compressed planes."""
    columns = np.zeros((count, 4), np.uint8)
    reader = zstandard.ZstdDecompressor()
    for b, plane in enumerate(planes):
        columns[:, b] = np.frombuffer(reader.decompress(plane), np.uint8)
    return columns.view("<u4").ravel()


#: Encoders that a worker keeps for its next tasks, by tokenizer.
_encoders: dict[str, TextEncoder] = {}


def _segments(definition: str, end_id: int | None):
    """Encoder of a partition's documents: segments in the order of its rows."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if definition not in _encoders:
            _encoders[definition] = TextEncoder(definition)
        encoder = _encoders[definition]
        compressor = zstandard.ZstdCompressor(level=1)
        shard, segment, first = TaskContext.get().partitionId(), 0, 0
        doc_ids, lengths, parts, waiting = [], [], [], 0

        def close() -> pa.RecordBatch:
            ids = np.concatenate([np.empty(0, np.uint32), *parts])
            index, planes = [], []
            for at in range(0, len(ids), BLOCK_IDS):
                block = pack_block(ids[at : at + BLOCK_IDS], compressor)
                index.append({"ids": min(BLOCK_IDS, len(ids) - at), "planes": [len(x) for x in block]})
                planes += block
            row = [shard, segment, first, len(ids), [x for y in doc_ids for x in y], np.concatenate(lengths), index, b"".join(planes)]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, _SEGMENTS.types)], schema=_SEGMENTS)

        for batch in batches:
            for texts in slices(batch.column("text")):
                ids, counts = encoder.encode(texts)
                if end_id is not None:
                    ids = np.insert(ids, np.cumsum(counts), end_id)
                    counts = counts + 1
                parts.append(ids.astype(np.uint32))
                lengths.append(counts)
                doc_ids.append(batch.column("doc_id")[texts.first : texts.last].to_pylist())
                waiting += len(ids)
                if waiting >= SEGMENT_IDS:
                    yield close()
                    first, segment = first + waiting, segment + 1
                    doc_ids, lengths, parts, waiting = [], [], [], 0
        if doc_ids:
            yield close()

    return write


def encode_corpus(documents: DataFrame, tokenizer: str, end_id: int | None = None) -> DataFrame:
    """Segments of all documents, in ascending doc_id order.

    tokenizer is the path of a tokenizers JSON file on the driver; its text (a few megabytes)
    goes to the tasks. end_id, if given, follows each document. Documents are dealt to tasks by
    ranges of doc_id, so a shard is a range and shards are in order. A NULL text has no ids of
    its own, a NULL doc_id comes first, and rows with the same doc_id are separate documents in
    the order of a hash of their texts. An empty table gives no segments. Other columns are not read.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("tie"))
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    return ordered.select("doc_id", "text").mapInArrow(_segments(definition, end_id), SEGMENTS)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's place in its shard, number of ids and checksum, from the stored planes."""
    for batch in batches:
        for row in batch.to_pylist():
            blocks, at = [np.empty(0, np.uint32)], 0
            for chunk in row["index"]:
                planes = []
                for size in chunk["planes"]:
                    planes.append(row["planes"][at : at + size])
                    at += size
                blocks.append(unpack_block(planes, chunk["ids"]))
            ids = np.concatenate(blocks).astype("<u4")
            ends = np.cumsum(row["lengths"], dtype=np.int64)
            starts = ends - row["lengths"]
            yield pa.RecordBatch.from_arrays([
                pa.array(row["doc_ids"], pa.int64()),
                pa.array([row["shard"]] * len(ends), pa.int32()),
                pa.array(starts + row["first"], pa.int64()),
                pa.array(row["lengths"], pa.int64()),
                pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)], pa.int64()),
            ], names=["doc_id", "shard", "start", "n_tokens", "ids_crc32"])


def read_documents(segments: DataFrame) -> DataFrame:
    """Per document: doc_id, start (ids of all documents before it), n_tokens, ids_crc32.

    The ids are decoded from the planes. ids_crc32 is the unsigned CRC-32 of the ids as
    little-endian 32-bit integers.
    """
    totals = segments.groupBy("shard").agg(F.sum("n_ids").alias("ids"))
    # One row for each shard, so a single task adds them up.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("offset"))
    read = segments.mapInArrow(_documents, "doc_id long, shard int, start long, n_tokens long, ids_crc32 long")
    return read.join(offsets, "shard").select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )


def write_and_read(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Encode documents, store the segments in the shared folder, and read the documents back."""
    scratch = Scratch(documents.sparkSession, "token_planes")
    return read_documents(scratch.store(encode_corpus(documents, tokenizer, end_id), "segments"))


def documents_as_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every text of the documents table, with id 2 after each document."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return write_and_read(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer, end_id=2)
