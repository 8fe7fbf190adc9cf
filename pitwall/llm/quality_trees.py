"""A quality score for every document, from boosted trees over statistics of its text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.boosted_trees import Trees, train
from pitwall.llm.scratch import Scratch
from pitwall.llm.text_arrays import slices
from pitwall.llm.text_stats import COUNTS, RATIOS, count_texts, document_counts, ratios_of

#: Most labelled documents that a model learns from.
MOST_LABELLED = 30_000


def remainder(modulus: int):
    """The checksum of doc_id, as text, divided by modulus: the remainder. It splits documents into folds."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def labelled_sample(rows: DataFrame, most: int) -> DataFrame:
    """At most most rows, the same in each run: those with the smallest hashes of their doc_id."""
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def fit_quality(counts: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> Trees:
    """Trees that learn label (0 or 1) from document counts; labels has doc_id and label."""
    known = labels.where("doc_id is not null and label is not null").join(counts, "doc_id")
    sample = labelled_sample(known, most).select("label", *COUNTS).toPandas()
    return train(ratios_of({name: sample[name].to_numpy() for name in COUNTS}), sample["label"].to_numpy(float))


def score_quality(counts: DataFrame, model: Trees) -> DataFrame:
    """counts with score, the probability of label 1."""
    names = [f.name for f in counts.schema]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = ratios_of({name: batch.column(name).to_numpy() for name in COUNTS})
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.predict(rows))], names=[*names, "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in counts.schema)
    return counts.mapInArrow(score, f"{schema}, score double")


def quality_scores(documents: DataFrame, labels: DataFrame, folds: int = 5, threshold: float = 0.3) -> DataFrame:
    """Score every document; learn from labelled ones outside the held-out fold.

    labels has doc_id and quality (1 good, 0 bad). A document is held out where the checksum of
    its doc_id is divisible by folds. Returns one row for each row of documents: doc_id, held_out,
    score (0 to 1) and predicted (1 from the threshold on). The model sees only the text. A NULL or
    empty text is scored by its zero counts, a NULL doc_id is never held out or learned from, and
    without labels every score is 0.5.
    """
    scratch = Scratch(documents.sparkSession, "quality_trees")
    counts = scratch.store(document_counts(documents), "counts")
    known = labels.select("doc_id", F.col("quality").alias("label")).where(remainder(folds) != 0)
    scored = score_quality(counts.select("doc_id", *COUNTS), fit_quality(counts, known))
    return scored.select(
        "doc_id",
        F.coalesce(remainder(folds) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def drop_low_quality(documents: DataFrame, labels: DataFrame, threshold: float = 0.3, most: int = MOST_LABELLED) -> DataFrame:
    """Rows of documents, with all their columns, whose quality score reaches the threshold.

    The model learns from at most most labelled documents. Each text is read where it lies.
    """
    known = labels.where("doc_id is not null and quality is not null").select("doc_id", F.col("quality").alias("label"))
    chosen = labelled_sample(known, most)
    texts = documents.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")
    model = fit_quality(document_counts(texts), chosen, most)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                counts = count_texts(texts)
                good = model.predict(ratios_of(counts)) >= threshold
                yield batch.slice(texts.first, texts.last - texts.first).filter(pa.array(good))

    return documents.mapInArrow(keep, documents.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every row of the documents table, learned from the labels table."""
    read = spark.read.parquet
    return quality_scores(read(f"{folder}/documents.parquet"), read(f"{folder}/labels.parquet"))
