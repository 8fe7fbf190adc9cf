"""Find benchmark items that leaked into documents, also with small changes.

Each text place that shares words with an item gives a window as long as the item. Windows and
items get a SimHash fingerprint of their word shingles. Fingerprints are cut into blocks; two
that differ in at most RADIUS bits differ in at most NEAR bits in some block, so an item is listed
under every value that near to each of its blocks, and a join on (length, block, value) finds all
pairs within the radius. These are then compared exactly: shared shingles against all, each
counted as often as it occurs.

Only DataFrame functions run on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.mixing import WORD
from pitwall.llm.scratch import Scratch
from pitwall.llm.selecting import join_ids

#: Fingerprint blocks as (lowest bit, bits).
BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
NEAR = 3
RADIUS = len(BLOCKS) * (NEAR + 1) - 1
#: Most item shingles in one broadcast, some 50 MB. More items take several passes over the documents.
MOST_BROADCAST = 1_000_000


def lower_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def run_hashes(words: str, size: int) -> Column:
    """Sorted hashes of all runs of size words."""
    run = ", ".join(f"{words}[i + {n}]" for n in range(size))
    return F.expr(f"array_sort(transform(sequence(0, size({words}) - {size}), i -> xxhash64({run})))")


def number_repeats(hashes: str) -> Column:
    """Sorted hashes with a new hash for the second and later occurrences of each, so that sets count them."""
    return F.expr(f"transform({hashes}, (h, i) -> xxhash64(h, i - array_position({hashes}, h)))")


def simhash(shingles: str) -> Column:
    """64 bits; each says whether most shingles have it in their hash."""
    ones = f"aggregate({shingles}, 0, (n, h) -> n + int(shiftright(h, b) & 1))"
    bits = f"transform(sequence(0, 63), b -> if(2 * {ones} > size({shingles}), 1L, 0L))"
    return F.expr(f"aggregate({bits}, 0L, (f, bit) -> shiftleft(f, 1) | bit)")


def with_fingerprints(texts: DataFrame, size: int) -> DataFrame:
    """texts (with an array column words of at least size words) with shingles and fingerprint."""
    listed = texts.withColumn("hashes", run_hashes("words", size)).withColumn("shingles", number_repeats("hashes"))
    return listed.withColumn("fingerprint", simhash("shingles")).drop("hashes")


def by_block(rows: DataFrame, near: int) -> DataFrame:
    """rows once for each block and each value that differs from the row's in at most near bits."""
    listed = F.array(*(F.struct(
        F.lit(n).alias("block"),
        F.expr(f"int(shiftrightunsigned(fingerprint, {low}) & {(1 << bits) - 1})").alias("value"),
        F.lit(bits).alias("bits"),
    ) for n, (low, bits) in enumerate(BLOCKS)))
    rows = rows.withColumn("at", F.explode(listed))
    changes = f"filter(sequence(0, shiftleft(1, at.bits) - 1), m -> bit_count(m) <= {near})"
    flip = F.explode(F.expr(changes)) if near else F.lit(0)
    return rows.withColumn("flip", flip).select(
        *(c for c in rows.columns if c != "at"), F.col("at.block").alias("block"), F.expr("at.value ^ flip").alias("value")
    )


def _windows(documents: DataFrame, anchors: DataFrame, size: int, stride: int) -> DataFrame:
    """Item-sized windows of documents that hold a shingle of an item, placed as in the item."""
    run = [F.get("text_words", F.col("position") + n) for n in range(size)]
    places = documents.where(F.size("text_words") >= size).withColumn(
        "position", F.explode(F.expr(f"sequence(0, size(text_words) - {size}, {stride})"))
    )
    hits = places.withColumn("anchor", F.xxhash64(*run)).join(F.broadcast(anchors), "anchor")
    start = F.greatest(F.lit(0), F.least(F.col("position") - F.col("offset"), F.size("text_words") - F.col("length")))
    hits = hits.withColumn("start", start)
    return hits.select("doc_id", "start", "length", F.expr("slice(text_words, start + 1, length)").alias("words")).distinct()


def find_leaks(documents: DataFrame, benchmark: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Benchmark items that documents hold, whole or nearly so.

    Returns one row for each doc_id and item_id that match: start (first word of the best window, from
    0), n_words (words of the item) and similarity (of word shingles, percent / 100 or more). Texts are
    lower-cased. Items and documents with fewer than words words, NULL and empty texts match nothing.
    Rows with the same doc_id or item_id count as one document or item.

    Of a window that is similar enough, at most a ninth of the shingles differ from the item's, so
    looking at every fourth place of a document (or closer, for very short items) meets one that is equal.
    """
    scratch = Scratch(documents.sparkSession, "decontamination")
    items = benchmark.select("item_id", lower_words(F.col("text")).alias("words")).where(F.size("words") >= words)
    items = scratch.store(with_fingerprints(items, words).withColumn("length", F.size("words")), "items")
    run = [F.get("words", F.col("offset") + n) for n in range(words)]
    anchors = items.withColumn("offset", F.explode(F.expr(f"sequence(0, length - {words})"))).select(
        F.xxhash64(*run).alias("anchor"), "offset", "length"
    )
    anchors = scratch.store(anchors.distinct(), "anchors")
    count, shortest = anchors.agg(F.count("*"), F.min("length")).first()
    stride = min(4, (shortest or words) - words + 1)
    texts = documents.select("doc_id", lower_words(F.col("text")).alias("text_words"))
    passes = max(1, -(-count // MOST_BROADCAST))
    found = [_windows(texts, anchors.where(F.pmod("anchor", F.lit(passes)) == n), words, stride) for n in range(passes)]
    windows = scratch.store(with_fingerprints(reduce(DataFrame.union, found).distinct(), words), "windows")
    pairs = by_block(windows, 0).alias("w").join(by_block(items, NEAR).alias("i"), ["length", "block", "value"])
    shared = F.size(F.array_intersect("w.shingles", "i.shingles"))
    pairs = pairs.where(F.bit_count(F.col("w.fingerprint").bitwiseXOR(F.col("i.fingerprint"))) <= RADIUS).select(
        "doc_id", "item_id", "start", "length", shared.alias("shared"),
        (F.size("w.shingles") + F.size("i.shingles") - shared).alias("all"),
    )
    best = F.max(F.struct((F.col("shared") / F.col("all")).alias("similarity"), (-F.col("start")).alias("start"), "length"))
    return pairs.where(100 * F.col("shared") >= percent * F.col("all")).groupBy("doc_id", "item_id").agg(best.alias("best")).select(
        "doc_id", "item_id", (-F.col("best.start")).alias("start"), F.col("best.length").alias("n_words"), "best.similarity"
    )


def drop_leaked(documents: DataFrame, benchmark: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Rows of documents that hold no benchmark item; all rows of a doc_id that holds one go."""
    scratch = Scratch(documents.sparkSession, "leaked")
    leaks = find_leaks(documents, benchmark, words, percent).select("doc_id").distinct()
    return join_ids(documents, scratch.store(leaks, "ids"), "left_anti")


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Items of the benchmark table in all rows of the documents table."""
    read = spark.read.parquet
    return find_leaks(read(f"{folder}/documents.parquet"), read(f"{folder}/benchmark.parquet"))
