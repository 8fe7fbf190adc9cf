"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the one before it kept and writes its result, so a failed run
can go on from the last stage that finished. Run it with run(spark, folder), where folder holds
documents, labels and benchmark as <table>.parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pitwall.llm.decontamination import drop_leaked
from pitwall.llm.jaccard_join import keep_one_of_each
from pitwall.llm.mixing import take_mix
from pitwall.llm.quality_trees import drop_low_quality
from pitwall.llm.scratch import Scratch
from pitwall.llm.token_planes import write_and_read


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return drop_low_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return drop_leaked(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    return take_mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents, stored as byte planes; returns where each document lies."""
    return write_and_read(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)


STAGES = [
    ("quality classifier", classify_quality),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", decontaminate),
    ("source mix", mix),
    ("token output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    scratch = Scratch(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.store(stage(spark, docs, sf_dir), f"stage{number}")
        scratch.drop(f"stage{number - 1}")
    return docs
