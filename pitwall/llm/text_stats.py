"""Statistics of whole documents that tell prose from junk, for many documents at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.text_arrays import Texts, distinct, find_words, hash_spans, hash_windows, slices, sum_by_document

#: Words in a window of the repetition count.
WINDOW = 8

#: Counts per document. n_symbols counts the characters #*$%&|<>. n_dup_lines counts lines with a
#: word that equal an earlier line. n_repeat_words counts words inside a window of eight words that
#: occurs twice or more in the text, its first occurrence included. n_echoes counts words equal to
#: the word before.
COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_chars", "n_lines", "n_distinct_words", "n_echoes", "n_upper", "n_digits", "n_stops", "n_marks",
)


def _bytes_of(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_CHARACTER = np.ones(256, bool)
_CHARACTER[0x80:0xC0] = False
_BY_BYTE = {
    "n_symbols": _bytes_of(b"#*$%&|<>"),
    "n_chars": _CHARACTER,
    "n_upper": _bytes_of(bytes(range(65, 91))),
    "n_digits": _bytes_of(b"0123456789"),
    "n_stops": _bytes_of(b".,;:"),
    "n_marks": _bytes_of(b"!?"),
}


def repeated_words(hashes: np.ndarray, firsts: np.ndarray, size: int = WINDOW) -> np.ndarray:
    """Per document, the words that lie in a window of size words found twice or more in it."""
    documents = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    windows = hash_windows(hashes, size)
    fits = np.arange(len(windows)) + size <= firsts[1:][documents[: len(windows)]]
    starts = np.flatnonzero(fits)
    # Equal windows of different documents get different keys.
    keys = windows[starts] + documents[starts].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    which = distinct(keys)[2]
    again = np.bincount(which, minlength=1)[which] > 1 if len(which) else np.empty(0, bool)
    edges = np.zeros(len(hashes) + size + 1, np.int64)
    edges[starts[again]] += 1
    edges[starts[again] + size] -= 1
    return sum_by_document((np.cumsum(edges)[: len(hashes)] > 0).astype(np.int64), firsts)


def _duplicate_lines(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\n\v\f\r")]
    return len(lines), len(lines) - len(set(lines))


def count_texts(texts: Texts) -> dict[str, np.ndarray]:
    """The counts of COUNTS for each document."""
    words = find_words(texts.data, texts.bounds)
    hashes = hash_spans(texts.data, words.starts, words.ends)
    documents = words.documents()
    characters = np.concatenate([[0], np.cumsum(_CHARACTER[texts.data])])
    out = {"n_words": words.counts()}
    out["word_chars"] = sum_by_document(characters[words.ends] - characters[words.starts], words.firsts)
    for name, table in _BY_BYTE.items():
        out[name] = sum_by_document(table[texts.data].astype(np.int32), texts.bounds)
    lines = np.array([_duplicate_lines(texts.text(i)) for i in range(texts.last - texts.first)], np.int64)
    out["n_lines"], out["n_dup_lines"] = lines[:, 0], lines[:, 1]
    out["n_repeat_words"] = repeated_words(hashes, words.firsts)
    own = distinct(hashes + documents.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))[1]
    out["n_distinct_words"] = np.bincount(documents[own], minlength=len(lines))
    echo = np.zeros(len(hashes), np.int64)
    echo[1:] = (hashes[1:] == hashes[:-1]) & (documents[1:] == documents[:-1])
    out["n_echoes"] = sum_by_document(echo, words.firsts)
    return out


def document_counts(documents: DataFrame) -> DataFrame:
    """doc_id and the counts of COUNTS, one row for each row of documents, in one pass.

    A NULL text counts as empty and has zero counts. Other columns are not read.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                counts = count_texts(texts)
                ids = batch.column("doc_id")[texts.first : texts.last]
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array(counts[c], pa.int64()) for c in COUNTS)], names=["doc_id", *COUNTS]
                )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(count, ", ".join(["doc_id long", *(f"{c} long" for c in COUNTS)]))


#: Ratios that do not depend on a document's length, and its length: a count, and what it is divided by.
RATIOS = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "n_chars"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "line_words": ("n_words", "n_lines"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "echo_share": ("n_echoes", "n_words"),
    "upper_share": ("n_upper", "n_chars"),
    "digit_share": ("n_digits", "n_chars"),
    "stop_share": ("n_stops", "n_words"),
    "mark_share": ("n_marks", "n_words"),
}


def ratios_of(counts: dict[str, np.ndarray]) -> np.ndarray:
    """The columns of RATIOS for each document, as one array."""
    return np.stack([counts[a] / (np.maximum(counts[b], 1) if b else 1) for a, b in RATIOS.values()], 1).astype(float)


def with_ratios(counts: DataFrame) -> DataFrame:
    """counts with the columns of RATIOS, as doubles."""
    return counts.withColumns({
        name: F.col(a) / (F.greatest(F.col(b), F.lit(1)) if b else F.lit(1)) for name, (a, b) in RATIOS.items()
    })
