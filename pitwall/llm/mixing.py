"""Mix sources to target weights, repeating or leaving out whole documents.

Every source gets a budget of words. As many whole rounds of all its documents are taken as fit;
the rest of the budget is filled by a subset of its documents. Which subset is a subset-sum
problem over document lengths: documents are counted by exact length, most of the rest is filled
with the same share of each length, and a bounded knapsack closes the small gap that remains. The
documents of each length are then picked by a seeded hash, so reruns agree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.scratch import Scratch
from pitwall.llm.selecting import join_ids

WORD = r"[^\x20\x09-\x0D]+"

#: Words that the knapsack fills at most; the rest is filled before it.
KNAPSACK_WORDS = 20_000


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, most_repeats: int) -> DataFrame:
    """source, source_size and target for each source; sizes has source and size.

    Sources in code point order, NULL last, weigh 1, 2, 3, 1, ... Targets share the total size by
    weight, but stop at most_repeats times the source's size; what is over goes to the others by
    weight. One row for each source passes through a single task.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    cap = F.col("source_size") * most_repeats
    weighted = sources.withColumn("weight", (place - 1) % 3 + 1).withColumn("full_at", cap / F.col("weight"))
    # Sources fill up in the order of full_at. The water level, words for each unit of weight, is
    # highest when exactly the sources below it count as full.
    everything = Window.partitionBy()
    fuller = Window.orderBy("full_at", "source").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda x: F.coalesce(F.sum(x).over(fuller), F.lit(0))
    level = (F.sum("source_size").over(everything) - before(cap)) / (F.sum("weight").over(everything) - before(F.col("weight")))
    return weighted.withColumn("level", level).select(
        "source", "source_size", F.least(cap.cast("double"), F.max("level").over(everything) * F.col("weight")).alias("target")
    )


def knapsack(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many items of each size (at most counts) sum up as near to budget as possible, not above."""
    taken = np.zeros(len(sizes), np.int64)
    steps, reached, within = [], 1, (1 << (budget + 1)) - 1
    for i in np.flatnonzero((sizes > 0) & (sizes <= budget) & (counts > 0)):
        if reached >> budget & 1:
            break
        left, many = min(int(counts[i]), budget // int(sizes[i])), 1
        while left > 0:
            many = min(many, left)
            steps.append((i, many, reached))
            reached |= (reached << (many * int(sizes[i]))) & within
            left, many = left - many, many * 2
    at = reached.bit_length() - 1
    for i, many, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += many
            at -= many * int(sizes[i])
    return taken


def fill_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take once, for a total near budget."""
    total = int((sizes * counts).sum())
    if budget <= 0 or not total:
        return np.zeros(len(sizes), np.int64)
    taken = np.array([int(c) * budget // total for c in counts], np.int64)
    rest = budget - int((sizes * taken).sum())
    for i in np.argsort(-sizes, kind="stable"):
        if sizes[i] and rest - KNAPSACK_WORDS >= sizes[i]:
            more = min(int(counts[i] - taken[i]), int((rest - KNAPSACK_WORDS) // sizes[i]))
            taken[i] += more
            rest -= more * int(sizes[i])
    taken += knapsack(sizes, counts - taken, min(rest, KNAPSACK_WORDS + int(sizes.max())))
    if budget <= KNAPSACK_WORDS:
        # A small source may come nearer when no share of each length is set beforehand.
        taken = max(taken, knapsack(sizes, counts, budget), key=lambda x: int((sizes * x).sum()))
    return taken


def _plan_source(lengths: pd.DataFrame) -> pd.DataFrame:
    """Whole rounds of a source, and documents of each length that are taken once more."""
    lengths = lengths.sort_values("size")
    size, target = int(lengths["source_size"].iloc[0]), float(lengths["target"].iloc[0])
    rounds = int(target // size) if size else 0
    extra = fill_budget(lengths["size"].to_numpy(), lengths["documents"].to_numpy(), round(target) - rounds * size)
    return lengths.assign(rounds=rounds, extra=extra)


def mix_sources(documents: DataFrame, most_repeats: int = 3, seed: int = 7, splits: int = 4096) -> DataFrame:
    """Words taken of each document so that each source comes near its target.

    Returns one row for each row of documents: doc_id, source, size (words in the text), source_size,
    target (of its source; see source_targets) and taken (size times the number of repeats, 0 to
    most_repeats). A NULL or empty text has size 0 and nothing is taken; a NULL source is a source.
    Documents of one source and length are ranked within splits parts of their hash range, so that
    many equally long documents never meet in one task.
    """
    hashed = F.xxhash64("doc_id", F.lit(seed))
    sizes = documents.select("doc_id", "source", count_words(F.col("text")).alias("size"))
    # Stored, so that the texts are read once.
    rows = Scratch(documents.sparkSession, "mixing").store(sizes, "sizes").withColumns(
        {"order": hashed, "part": F.pmod(F.shiftright(hashed, 20), F.lit(splits))}
    )
    targets = source_targets(rows, most_repeats)
    parts = rows.groupBy("source", "size", "part").agg(F.count("*").alias("in_part"))
    lengths = parts.groupBy("source", "size").agg(F.sum("in_part").alias("documents"))
    same_source = lambda other: F.col("l.source").eqNullSafe(F.col(f"{other}.source"))
    plan = (
        lengths.alias("l").join(targets.alias("t"), same_source("t"))
        .select("l.*", "source_size", "target")
        .groupBy("source").applyInPandas(
            _plan_source, "source string, size long, documents long, source_size long, target double, rounds long, extra long"
        )
    )
    earlier = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("in_part").over(earlier), F.lit(0)))
    picks = parts.alias("l").join(plan.alias("p"), same_source("p") & (F.col("l.size") == F.col("p.size"))).select(
        "l.*", "source_size", "target", "rounds", (F.col("extra") - F.col("before")).alias("left")
    )
    ranked = rows.withColumn(
        "rank", F.row_number().over(Window.partitionBy("source", "size", "part").orderBy("order", "doc_id"))
    )
    repeats = F.col("rounds") + (F.col("rank") <= F.col("left")).cast("long")
    return (
        ranked.alias("l")
        .join(picks.alias("k"), same_source("k") & (F.col("l.size") == F.col("k.size")) & (F.col("l.part") == F.col("k.part")))
        .select("doc_id", "l.source", "l.size", "source_size", "target", (F.col("l.size") * repeats).alias("taken"))
    )


def take_mix(documents: DataFrame, most_repeats: int = 3, seed: int = 7) -> DataFrame:
    """Rows of documents as often as the mix takes them, with all their columns.

    Rows with the same doc_id are taken equally often. Documents without words are left out.
    """
    mix = mix_sources(documents, most_repeats, seed).where("taken > 0")
    repeats = mix.groupBy("doc_id").agg(F.max(F.expr("int(taken div size)")).alias("repeats"))
    repeats = Scratch(documents.sparkSession, "mix").store(repeats, "repeats")
    own = [documents[c] for c in documents.columns]
    taken = join_ids(documents, repeats, "inner").select(*own, F.explode(F.sequence(F.lit(1), repeats["repeats"])))
    return taken.select(*own)


def documents_mixed(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all rows of the documents table."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
