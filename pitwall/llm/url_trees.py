"""Filter URLs by path rules, and by boosted trees over how a URL is written where no rule fits."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.boosted_trees import Trees, train
from pitwall.llm.text_arrays import Texts, slices, sum_by_document

#: Most labelled URLs that a model learns from.
MOST_LABELLED = 30_000

#: Labelled URLs are dealt to so many folds; each takes its rates from the other folds.
FOLDS = 5
RATES = ("suffix_count", "suffix_rate", "extension_count", "extension_rate")


class UrlRule(NamedTuple):
    """site is a host and the beginning of a path, such as example.org/de/; it also fits subdomains."""

    verdict: str
    site: str


RULES = (
    UrlRule("allow", "org/"),
    UrlRule("block", "example.org/es/"),
    UrlRule("block", "example.org/en/1"),
    UrlRule("allow", "com/fr/"),
    UrlRule("block", "com/de/"),
)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (in lower case) and path of a URL; both empty where it is NULL or has no ://."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def fits(rule: UrlRule, host: Column, path: Column) -> Column:
    name, _, rest = rule.site.partition("/")
    return ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}")


def longest_rule(rules: tuple[UrlRule, ...], host: Column, path: Column) -> tuple[Column, Column]:
    """Site and verdict of the longest rule that fits, else NULL."""
    ordered = sorted(rules, key=lambda rule: len(rule.site), reverse=True)
    none = F.lit(None).cast("string")
    return (
        F.coalesce(none, *(F.when(fits(rule, host, path), F.lit(rule.site)) for rule in ordered)),
        F.coalesce(none, *(F.when(fits(rule, host, path), F.lit(rule.verdict)) for rule in ordered)),
    )


def url_features(texts: Texts) -> np.ndarray:
    """How each URL is written, one row each.

    Length; slashes (depth); dots; hyphens; share of digits; parameters; fragment; entropy of its
    bytes; length of its last path part and of the part after that part's last dot (the suffix).
    """
    data, bounds = texts.data, texts.bounds
    sizes = np.diff(bounds)
    count = lambda characters: sum_by_document(np.isin(data, list(characters)).astype(np.int32), bounds)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    share = np.bincount(owner * 256 + data, minlength=len(sizes) * 256).reshape(-1, 256) / np.maximum(sizes, 1)[:, None]
    entropy = -(share * np.log2(np.maximum(share, 1e-12))).sum(1)
    paths = [texts.text(i).split(b"?")[0].split(b"#")[0].rpartition(b"/")[2] for i in range(len(sizes))]
    suffixes = [len(p.rpartition(b".")[2]) if b"." in p else 0 for p in paths]
    return np.stack([
        sizes, count(b"/"), count(b"."), count(b"-"), count(b"0123456789") / np.maximum(sizes, 1),
        count(b"=&"), count(b"#"), entropy, np.array([len(p) for p in paths]), np.array(suffixes),
    ], 1).astype(float)


def with_rates(rows: DataFrame) -> DataFrame:
    """Add how many labelled URLs have the same host suffix and file extension, and the share allowed.

    A labelled URL is not counted in its own rates, nor is any other of its fold, so that they do not
    tell its label. Where none is counted the share is 0.5.
    """
    rows = rows.select(
        "*", F.regexp_extract("host", r"([^.:]*)(:\d*)?$", 1).alias("suffix"),
        F.lower(F.regexp_extract("path", r"\.([^./]+)$", 1)).alias("extension"),
        F.when(F.col("verdict").isNotNull(), F.pmod(F.xxhash64("url"), F.lit(FOLDS))).alias("fold"),
    )
    labelled = rows.where("verdict is not null")
    for name in ("suffix", "extension"):
        folds = labelled.groupBy(name, "fold").agg(F.count("*").alias("n"), F.count_if(F.col("verdict") == "allow").alias("allowed"))
        totals = folds.groupBy(name).agg(
            F.sum("n").alias("n"), F.sum("allowed").alias("allowed"),
            F.map_from_entries(F.collect_list(F.struct("fold", F.struct("n", "allowed")))).alias("folds"),
        )
        own = F.element_at("folds", F.col("fold"))
        n, allowed = (F.coalesce(F.col(x) - F.coalesce(own[x], F.lit(0)), F.lit(0)) for x in ("n", "allowed"))
        rows = rows.join(totals, name, "left").select(
            *rows.columns, n.cast("double").alias(f"{name}_count"), F.coalesce(F.try_divide(allowed, n), F.lit(0.5)).alias(f"{name}_rate")
        )
    return rows.drop("suffix", "extension", "fold")


def _all_features(urls: pa.Array, rates: list[np.ndarray]) -> np.ndarray:
    written = np.concatenate([np.empty((0, 10)), *(url_features(x) for x in slices(urls, 1 << 20))])
    return np.column_stack([written, *rates])


def fit_urls(labelled: DataFrame, most: int = MOST_LABELLED) -> Trees:
    """Trees that learn to tell allowed from blocked URLs; labelled has url, verdict and RATES."""
    sample = labelled.orderBy(F.xxhash64("url"), "url").limit(most).toPandas()
    rows = _all_features(pa.array(sample["url"], pa.string()), [sample[x].to_numpy(float) for x in RATES])
    return train(rows, (sample["verdict"] == "allow").to_numpy(float), trees=60, depth=3)


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES, threshold: float = 0.5) -> DataFrame:
    """page_id, host, path, rule, verdict and score for every row of pages.

    The longest rule that fits a URL decides. URLs that rules decide are the labelled ones: trees
    learn from them and decide the others, which are allowed from the threshold on. score is the
    trees' probability of allow, whoever decided. Without labelled URLs, URLs get 0.5 and pass. A
    NULL URL has no host or path and is judged as an empty text.
    """
    host, path = split_url(F.col("url"))
    site, verdict = longest_rule(rules, F.col("host"), F.col("path"))
    rows = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rows = rows.select("*", site.alias("rule"), verdict.alias("verdict"))
    rows = with_rates(rows)
    model = fit_urls(rows.where("verdict is not null").select("url", "verdict", *RATES))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rates = [batch.column(x).to_numpy() for x in RATES]
            allow = pa.array(model.predict(_all_features(batch.column("url"), rates)))
            yield pa.RecordBatch.from_arrays([*batch.columns, allow], names=[*batch.schema.names, "score"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    decided = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return rows.mapInArrow(score, f"{schema}, score double").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", decided).alias("verdict"), "score"
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every URL of the pages table, judged."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))
