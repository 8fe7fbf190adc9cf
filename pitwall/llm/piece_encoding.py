"""Piece ids of whole texts, as the sentencepiece library gives them, and the texts of ids.

No piece of a common vocabulary reaches past a space that follows a visible character. Such
places, and any others between two bytes that stand side by side in no piece, cut a text into
chunks that the model segments alone. A worker segments each distinct chunk once, keeps its ids in
a table for later texts, and joins the ids back by position. Decoding joins the pieces' bytes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.text_arrays import SLICE_BYTES, Texts, distinct, hash_spans, slices

#: Chunks remembered by a worker; at about 50 bytes each.
MOST_CHUNKS = 1_000_000

#: How a vocabulary spells a space.
MARKER = "▁"
_MARKER_BYTES = MARKER.encode()
#: A character that stands before a chunk while it is segmented; it must be part of no longer piece.
_LEAD = "\n"
#: Letters, signs and spaces that every text normalisation of the library rewrites.
_REWRITTEN = "Ａ① ﬁ  a"


def join_rows(flat: np.ndarray, at: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of flat that begin at each place and have the given sizes, one after another."""
    ends = np.cumsum(sizes)
    count = int(ends[-1]) if len(ends) else 0
    kind = np.int32 if max(count, len(flat)) < 1 << 31 else np.int64
    return flat[np.repeat((at - ends + sizes).astype(kind), sizes) + np.arange(count, dtype=kind)]


class Spelling:
    """The bytes that each id of a vocabulary stands for."""

    def __init__(self, spelled: list[bytes]):
        self.sizes = np.array([len(x) for x in spelled], np.int64)
        self.at = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(spelled), np.uint8)

    def join(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all ids, one after another."""
        return join_rows(self.data, self.at[ids], self.sizes[ids])


def with_leading_space(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts with a space before each that is not empty, and where each begins."""
    filled = np.diff(texts.bounds) > 0
    data = np.insert(texts.data, texts.bounds[:-1][filled], 32)
    return data, texts.bounds + np.concatenate([[0], np.cumsum(filled)])


class PieceCodec:
    """Encodes and decodes the texts of a slice with one sentencepiece model, given as its bytes."""

    def __init__(self, model: bytes, most: int = MOST_CHUNKS):
        self.most = most
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        count = self.model.get_piece_size()
        self.spelling = Spelling([self._bytes_of(i) for i in range(count)])
        self.unknown = self.model.unk_id()
        # Whether a piece has the second byte right after the first, by 256 * first + second.
        self.joins = np.zeros(1 << 16, bool)
        data, at = self.spelling.data, self.spelling.at
        pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        inside = np.ones(len(pairs), bool)
        inside[at[(at > 0) & (at < len(data))] - 1] = False
        self.joins[pairs[inside]] = True
        # The later bytes of a character belong to it, whether or not a piece has it.
        self.joins.reshape(256, 256)[:, 0x80:0xC0] = True
        lead = ord(_LEAD)
        self.by_chunk = (
            any(self.model.is_byte(i) for i in range(count))
            and self.model.normalize(_REWRITTEN) == MARKER + _REWRITTEN.replace(" ", MARKER)
            and not self.joins[lead << 8 : (lead << 8) + 0x80].any()
            and not self.joins[lead::256].any()
        )
        self.lead = len(self.model.encode(_LEAD))
        self.hashes = np.empty(0, np.uint64)
        self.at = np.empty(0, np.int64)
        self.sizes = np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def _bytes_of(self, i: int) -> bytes:
        if self.model.is_byte(i):
            return bytes([int(self.model.id_to_piece(i)[1:-1], 16)])
        if self.model.is_control(i) or self.model.is_unknown(i):
            return b""
        return self.model.id_to_piece(i).replace(MARKER, " ").encode()

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, without begin and end, and the number of ids of each text."""
        if not self.by_chunk:
            whole = [self.model.encode(texts.text(i).decode("utf-8", "replace")) for i in range(texts.last - texts.first)]
            return np.array([i for x in whole for i in x], np.uint32), np.array([len(x) for x in whole], np.int64)
        return self.encode_spaced(*with_leading_space(texts))

    def encode_spaced(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode``, of texts that have their leading space already. Needs a model that works by chunk."""
        data, bounds = self._plain_spaces(data, bounds)
        begins = np.ones(len(data), bool)
        if len(data):
            begins[1:] = ~self.joins[data[:-1].astype(np.uint16) << 8 | data[1:]]
            begins[bounds[:-1][bounds[:-1] < len(data)]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        out, counts, first = [np.empty(0, np.uint32)], np.zeros(len(starts), np.int64), 0
        # A text may be far longer than a slice; its chunks are then segmented part by part.
        while first < len(starts):
            last = max(first + 1, int(np.searchsorted(starts, starts[first] + SLICE_BYTES)))
            ids, counts[first:last] = self._encode_chunks(data, starts[first:last], ends[first:last])
            out.append(ids)
            first = last
        before = np.concatenate([[0], np.cumsum(counts)])
        return np.concatenate(out), np.diff(before[np.searchsorted(starts, bounds)])

    @staticmethod
    def _plain_spaces(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Markers written in a text mean spaces to the model; they become spaces here."""
        if _MARKER_BYTES not in data.tobytes():
            return data, bounds
        first, second, third = _MARKER_BYTES
        at = np.flatnonzero((data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third))
        data = data.copy()
        data[at] = 32
        return np.delete(data, np.concatenate([at + 1, at + 2])), bounds - 2 * np.searchsorted(at, bounds)

    def _encode_chunks(self, data, starts, ends) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the chunks in order, and the number of ids of each."""
        base = starts[0]
        data, starts, ends = data[base : ends[-1]], starts - base, ends - base
        hashes, first, chunk = distinct(hash_spans(data, starts, ends))
        place = np.searchsorted(self.hashes, hashes)
        known = np.zeros(len(hashes), bool)
        inside = place < len(self.hashes)
        known[inside] = self.hashes[place[inside]] == hashes[inside]
        new = np.flatnonzero(~known)
        chunks = [_LEAD + data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(starts[first[new]], ends[first[new]])]
        segmented = [x[self.lead :] for x in self.model.encode(chunks, num_threads=1)] if chunks else []
        new_sizes = np.fromiter(map(len, segmented), np.int64, len(segmented))
        new_at = len(self.ids) + np.cumsum(new_sizes) - new_sizes
        ids = np.concatenate([self.ids, np.fromiter((i for x in segmented for i in x), np.uint32, int(new_sizes.sum()))])
        at, sizes = np.empty(len(hashes), np.int64), np.empty(len(hashes), np.int64)
        at[known], sizes[known] = self.at[place[known]], self.sizes[place[known]]
        at[new], sizes[new] = new_at, new_sizes
        if len(self.hashes) + len(new) <= self.most:
            where = place[new]
            self.hashes = np.insert(self.hashes, where, hashes[new])
            self.at, self.sizes = np.insert(self.at, where, new_at), np.insert(self.sizes, where, new_sizes)
            self.ids = ids
        return join_rows(ids, at[chunk], sizes[chunk]), sizes[chunk]

    def decode(self, ids: np.ndarray) -> str:
        """The text of one document's ids."""
        if not self.by_chunk or (ids == self.unknown).any():
            return self.model.decode(ids.tolist())
        spelled = (self.spelling.join(ids[at : at + SLICE_BYTES]).tobytes() for at in range(0, len(ids), SLICE_BYTES))
        try:
            return b"".join(spelled).decode().removeprefix(" ")
        except UnicodeDecodeError:
            return self.model.decode(ids.tolist())


#: Codecs that a worker keeps for its next tasks, by model and size of their tables.
_codecs: dict[tuple[bytes, int], PieceCodec] = {}


def codec_of(model: bytes, most: int = MOST_CHUNKS) -> PieceCodec:
    if (model, most) not in _codecs:
        _codecs[model, most] = PieceCodec(model, most)
    return _codecs[model, most]


def encode_texts(documents: DataFrame, model: str) -> DataFrame:
    """doc_id and ids of every document, begin and end ids included.

    model is the path of a sentencepiece model on the driver; its bytes (under a megabyte) go to
    the tasks. ids is binary: unsigned 32-bit integers, lowest byte first. A NULL or empty text has
    the begin and end ids alone. Rows with the same or no doc_id are encoded each; an empty table
    gives none. Other columns are not read, and no row moves.
    """
    with open(model, "rb") as file:
        definition = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(definition)
        begin, end = codec.model.bos_id(), codec.model.eos_id()
        for batch in batches:
            for texts in slices(batch.column("text")):
                ids, counts = codec.encode(texts)
                ends = np.cumsum(counts)
                ids = np.insert(ids, np.column_stack([ends - counts, ends]).ravel(), np.tile([begin, end], len(counts)))
                offsets = np.concatenate([[0], np.cumsum(4 * (counts + 2))])
                column = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))]
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[texts.first : texts.last], column.cast(pa.binary())], ["doc_id", "ids"]
                )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(encode, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, model: str) -> DataFrame:
    """The rows of ``encode_texts`` with the text that their ids stand for; NULL ids give a NULL text."""
    with open(model, "rb") as file:
        definition = file.read()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(definition)
        for batch in batches:
            ids = (x.as_buffer() for x in batch.column("ids"))
            texts = [None if x is None else codec.decode(np.frombuffer(x, "<u4")) for x in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("ids"), pa.array(texts, pa.string())], ["doc_id", "ids", "text"]
            )

    return encoded.mapInArrow(decode, "doc_id long, ids binary, text string")


def documents_as_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: n_tokens, and checksums of its piece ids and of the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    read = decode_ids(encode_texts(spark.read.parquet(f"{folder}/documents.parquet"), model), model)
    return read.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
