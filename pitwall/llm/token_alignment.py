"""How the tokens of two tokenizers lie over each other in the same texts.

Both tokenizers cut a text into intervals of bytes. All intervals of both are sorted by start, and a
group ends where the next start reaches the furthest end so far: there, both tokenizers end a token.
Within a group, each pair of tokens that overlap is a link. How often two ids are linked in the
whole corpus says how likely they stand for the same text, for example to carry embeddings from
one vocabulary to another.

Texts are aligned once, slice by slice. Each slice is stored with its distinct id pairs and, for
each link, the number of its pair. Spark adds up the pairs of all slices and hands each slice the
totals of its own pairs, so no task and not the driver ever holds the counts of all pairs.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.packing import pack, unpack
from pitwall.llm.piece_encoding import PieceCodec, Spelling, codec_of, join_rows, with_leading_space
from pitwall.llm.scratch import Scratch
from pitwall.llm.text_arrays import Texts, distinct, release_memory, slices, sum_by_document
from pitwall.llm.tokenizing import TextEncoder

#: Bytes of the texts stored as one row, or one longer text, and bytes of them aligned at a time.
SLICE_BYTES = 1 << 21
SECTION_BYTES = 1 << 19
#: Pieces of text remembered for each of the two tokenizers, which share a worker's memory.
MOST_PIECES = 300_000
#: Between a letter and a space with a letter after it, both kinds of tokenizers end a token.
_SAFE_CUT = re.compile(rb"[A-Za-z](?= [A-Za-z])")

ALIGNED = (
    "slice long, doc_ids array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
    "groups array<string>, pairs array<long>, counts array<long>, links binary"
)


class ByteTokens:
    """A byte-level tokenizer that takes its special tokens' strings in texts as plain text."""

    def __init__(self, definition: str):
        plain = json.loads(definition) | {"added_tokens": []}
        self.encoder = TextEncoder(json.dumps(plain), MOST_PIECES)
        letters = {letter: byte for byte, letter in self.encoder.letters.items()}
        vocabulary = plain["model"]["vocab"]
        spelled = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            spelled[i] = bytes(letters[x] for x in token) if all(x in letters for x in token) else b""
        self.spelling = Spelling(spelled)


class Overlaps(NamedTuple):
    """Group of each A and B token, and the A and B token of each link, in order."""

    a_groups: np.ndarray
    b_groups: np.ndarray
    a_linked: np.ndarray
    b_linked: np.ndarray


def overlap(a_sizes: np.ndarray, b_sizes: np.ndarray) -> Overlaps:
    """Groups and links of two rows of intervals without gaps that cover the same bytes."""
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    a_starts, b_starts = a_ends - a_sizes, b_ends - b_sizes
    starts, ends = np.concatenate([a_starts, b_starts]), np.concatenate([a_ends, b_ends])
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    breaks = np.ones(len(order), bool)
    breaks[1:] = starts[order[1:]] >= reach[:-1]
    groups = np.empty(len(order), np.int64)
    groups[order] = np.cumsum(breaks) - 1
    first = np.searchsorted(b_ends, a_starts, "right")
    over = np.searchsorted(b_starts, a_ends, "left") - first
    a_linked = np.repeat(np.arange(len(a_sizes)), over)
    b_linked = np.repeat(first - np.cumsum(over) + over, over) + np.arange(len(a_linked))
    return Overlaps(groups[: len(a_sizes)], groups[len(a_sizes) :], a_linked, b_linked)


#: Decimal text of each id below the largest known vocabulary, with room for a separator.
_NUMBERS = Spelling([b"%d," % i for i in range(1 << 16)])


def group_texts(a_ids: np.ndarray, b_ids: np.ndarray, found: Overlaps) -> tuple[np.ndarray, np.ndarray]:
    """``a1,a2|b1;a3|b2;`` for all groups, and the byte where each group begins, and the end."""
    count = int(found.a_groups[-1]) + 1 if len(a_ids) else 0
    a_upto = np.cumsum(np.bincount(found.a_groups, minlength=count))
    b_upto = np.cumsum(np.bincount(found.b_groups, minlength=count))
    # The A tokens of a group stand before its B tokens.
    a_at = np.arange(len(a_ids)) + np.concatenate([[0], b_upto])[found.a_groups]
    b_at = np.arange(len(b_ids)) + a_upto[found.b_groups]
    ids = np.empty(len(a_ids) + len(b_ids), np.int64)
    ids[a_at], ids[b_at] = a_ids, b_ids
    if len(ids) and ids.max() >= len(_NUMBERS.sizes):
        numbers = Spelling([b"%d," % i for i in range(int(ids.max()) + 1)])
    else:
        numbers = _NUMBERS
    text, ends = numbers.join(ids), np.cumsum(numbers.sizes[ids])
    text[ends[a_at[a_upto - 1]] - 1] = ord("|")
    lasts = ends[b_at[b_upto - 1]]
    text[lasts - 1] = ord(";")
    return text, np.concatenate([[0], lasts])


def _sections(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of bytes of about SECTION_BYTES, cut where both tokenizers end a token."""
    at = 0
    while at < len(data):
        cut = _SAFE_CUT.search(data, at + SECTION_BYTES) if at + SECTION_BYTES < len(data) else None
        end = cut.end() if cut else len(data)
        yield at, end
        release_memory()
        at = end


def _same(left: np.ndarray, right: np.ndarray, bounds: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether each document's bytes in left (of the given sizes) are those in right (at bounds)."""
    ends = np.cumsum(sizes)
    return np.array([
        np.array_equal(left[end - size : end], right[a:b]) for end, size, a, b in zip(ends, sizes, bounds[:-1], bounds[1:])
    ], bool)


def align_slice(texts: Texts, a: ByteTokens, b: PieceCodec, digest: bool) -> dict:
    """Everything that is known about the texts of a slice before pairs are counted over the corpus."""
    data, bounds = with_leading_space(texts)
    documents = len(bounds) - 1
    numbers = np.zeros((4, documents), np.int64)
    written = [hashlib.sha256() if digest else [] for _ in range(documents)]
    valid, codes, owners = np.ones(documents, bool), [], []
    for begin, end in _sections(data):
        part, edges = data[begin:end], np.clip(bounds, begin, end) - begin
        a_ids, a_counts = a.encoder.encode(Texts(0, documents, part, edges))
        b_ids, b_counts = b.encode_spaced(part, edges)
        a_firsts, b_firsts = np.concatenate([[0], np.cumsum(a_counts)]), np.concatenate([[0], np.cumsum(b_counts)])
        a_sizes, b_sizes = a.spelling.sizes[a_ids], b.spelling.sizes[b_ids]
        fits = _same(a.spelling.join(a_ids), part, edges, sum_by_document(a_sizes, a_firsts))
        fits &= _same(b.spelling.join(b_ids), part, edges, sum_by_document(b_sizes, b_firsts))
        valid &= fits
        if not fits.all():
            keep_a, keep_b = np.repeat(fits, a_counts), np.repeat(fits, b_counts)
            a_ids, a_sizes, b_ids, b_sizes = a_ids[keep_a], a_sizes[keep_a], b_ids[keep_b], b_sizes[keep_b]
            a_counts, b_counts = a_counts * fits, b_counts * fits
        if not len(a_ids):
            continue
        found = overlap(a_sizes, b_sizes)
        owner = np.repeat(np.arange(documents), a_counts)
        group_owner = owner[np.flatnonzero(np.diff(found.a_groups, prepend=-1))]
        link_owner = owner[found.a_linked]
        groups = np.bincount(group_owner, minlength=documents)
        numbers += [a_counts, b_counts, groups, np.bincount(link_owner, minlength=documents)]
        text, starts = group_texts(a_ids, b_ids, found)
        edges = starts[np.concatenate([[0], np.cumsum(groups)])]
        for i in np.flatnonzero(groups):
            # Each document's groups are joined by semicolons, also where a section ends within it.
            piece = text[edges[i] : edges[i + 1] - 1].tobytes()
            if numbers[2, i] > groups[i]:
                piece = b";" + piece
            written[i].update(piece) if digest else written[i].append(piece)
        codes.append(a_ids[found.a_linked].astype(np.uint64) << np.uint64(32) | b_ids[found.b_linked])
        owners.append(link_owner)
    codes = np.concatenate([np.empty(0, np.uint64), *codes])
    if not valid.all():
        codes = codes[valid[np.concatenate([np.empty(0, np.int64), *owners])]]
        numbers *= valid
    pairs, _, links = distinct(codes)
    texts_of = [("" if not n else w.hexdigest() if digest else b"".join(w).decode()) for w, n in zip(written, numbers[2])]
    return {
        "n_a": numbers[0], "n_b": numbers[1], "n_groups": numbers[2], "n_links": numbers[3], "groups": texts_of,
        "pairs": pairs.astype(np.int64), "counts": np.bincount(links, minlength=len(pairs)), "links": pack(links.astype(np.uint32)),
    }


#: Tokenizers that a worker keeps for its next tasks, by definition.
_byte_tokens: dict[str, ByteTokens] = {}


def _aligner(a_definition: str, b_definition: bytes, digest: bool):
    schema = pa.schema([
        ("slice", pa.int64()), *((x, pa.list_(pa.int64())) for x in ("doc_ids", "n_a", "n_b", "n_groups", "n_links")),
        ("groups", pa.list_(pa.string())), ("pairs", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())), ("links", pa.binary()),
    ])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if a_definition not in _byte_tokens:
            _byte_tokens[a_definition] = ByteTokens(a_definition)
        a, b = _byte_tokens[a_definition], codec_of(b_definition, MOST_PIECES)
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for texts in slices(batch.column("text"), SLICE_BYTES):
                row = align_slice(texts, a, b, digest)
                row |= {"slice": number, "doc_ids": batch.column("doc_id")[texts.first : texts.last].to_pylist()}
                yield pa.RecordBatch.from_arrays([pa.array([row[f.name]], f.type) for f in schema], schema=schema)
                number += 1

    return align


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each document of a slice, with the corpus counts of its links."""
    names = ["doc_ids", "n_a", "n_b", "n_groups", "n_links"]
    for batch in batches:
        for i in range(batch.num_rows):
            columns = {name: batch.column(name)[i].values for name in [*names, "groups", "totals"]}
            (links,) = unpack(batch.column("links")[i].as_py())
            # Totals come in the order of pairs, as the links count them.
            totals, best = (columns["totals"].field(x).to_numpy(zero_copy_only=False) for x in ("total", "best"))
            firsts = np.concatenate([[0], np.cumsum(columns["n_links"].to_numpy())])
            n_best = sum_by_document(best[links].astype(np.int64), firsts)
            count_sum = sum_by_document(totals[links], firsts)
            yield pa.RecordBatch.from_arrays(
                [*(columns[x] for x in names), pa.array(n_best), pa.array(count_sum), columns["groups"]],
                ["doc_id", *names[1:], "n_best", "count_sum", "groups"],
            )


def align_tokens(documents: DataFrame, byte_tokenizer: str, piece_model: str, digest: bool = False) -> DataFrame:
    """Align the tokens of two tokenizers in every document.

    byte_tokenizer (A, a byte-level tokenizers JSON file) encodes a space and the text; piece_model (B,
    a sentencepiece model with byte fallback) adds that space itself. Both are paths on the driver.
    Returns per document doc_id, n_a, n_b (tokens), n_groups, n_links, n_best (links whose id pair is the
    most frequent of its B id, ties included), count_sum (over links, how often their pair is linked in
    the corpus) and groups: ids as ``a1,a2|b1;a3|b2,b3``, or with digest their SHA-256.

    NULL and empty texts, and those whose tokens do not spell them out (they hold a written space
    marker), have zeros and empty groups. Rows with the same or no doc_id are aligned each; an empty
    table gives no rows; other columns are not read.
    """
    with open(byte_tokenizer, encoding="utf-8") as file:
        a = file.read()
    with open(piece_model, "rb") as file:
        b = file.read()
    if not PieceCodec(b).by_chunk:
        raise ValueError(f"{piece_model} has no byte fallback or rewrites texts, so its tokens have no byte offsets")
    scratch = Scratch(documents.sparkSession, "token_alignment")
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    aligned = scratch.store(rows.mapInArrow(_aligner(a, b, digest), ALIGNED), "aligned")
    found = aligned.select("slice", F.explode(F.arrays_zip("pairs", "counts")).alias("found")).select(
        "slice", F.col("found.pairs").alias("pair"), F.col("found.counts").alias("n")
    )
    totals = found.groupBy("pair").agg(F.sum("n").alias("total"))
    # Each B id has at most as many pairs as A has ids.
    most = F.max("total").over(Window.partitionBy(F.col("pair").bitwiseAND((1 << 32) - 1)))
    totals = scratch.store(totals.select("pair", "total", (F.col("total") == most).alias("best")), "totals")
    known = found.join(totals, "pair").groupBy("slice").agg(
        F.array_sort(F.collect_list(F.struct("pair", "total", "best"))).alias("totals")
    )
    none = F.array().cast("array<struct<pair:long,total:long,best:boolean>>")
    whole = aligned.drop("pairs", "counts").join(known, "slice", "left").withColumn("totals", F.coalesce("totals", none))
    return whole.mapInArrow(
        _documents,
        "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string",
    )


def documents_aligned(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table aligned between a byte-level and a piece vocabulary, with a checksum of the groups."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(
        spark.read.parquet(f"{folder}/documents.parquet"),
        os.path.join(tokenizers, "byte_bpe_50k.json"), os.path.join(tokenizers, "piece_bpe_32k.model"), digest=True,
    )
    return aligned.withColumnRenamed("groups", "groups_sha256")
