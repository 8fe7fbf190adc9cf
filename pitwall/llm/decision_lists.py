"""Quality rules learned as an ordered list of readable conditions.

Sequential covering: a rule is a conjunction of thresholds on document statistics. It grows on
two thirds of the labelled documents, one condition at a time, by the gain in information about
bad documents, and is then pruned from its end on the other third. Documents that it covers are
set aside and the next rule is grown, until a rule is wrong too often. The list becomes one Spark
conditional expression, so it is applied, and can be read, like any other column.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.quality_trees import labelled_sample
from pitwall.llm.scratch import Scratch
from pitwall.llm.text_stats import RATIOS, document_counts, with_ratios

#: Most labelled documents that rules are learned from.
MOST_LABELLED = 30_000


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def holds(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        values = rows[self.statistic]
        return values > self.threshold if self.above else values <= self.threshold

    def column(self) -> Column:
        value = F.col(self.statistic)
        return value > F.lit(self.threshold) if self.above else value <= F.lit(self.threshold)

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def covers(rule: Rule, rows: dict[str, np.ndarray]) -> np.ndarray:
    out = np.ones(len(next(iter(rows.values()))), bool)
    for condition in rule:
        out &= condition.holds(rows)
    return out


def _best_condition(rows, bad: np.ndarray, inside: np.ndarray, cuts) -> tuple[float, Condition | None]:
    """The condition that gains most information about the bad documents inside."""
    positives, total = bad[inside].sum(), inside.sum()
    best: tuple[float, Condition | None] = (0.0, None)
    for name, thresholds in cuts.items():
        place = np.searchsorted(thresholds, rows[name][inside], "left")
        p_low = np.bincount(place, bad[inside], len(thresholds) + 1).cumsum()[:-1]
        n_low = np.bincount(place, minlength=len(thresholds) + 1).cumsum()[:-1]
        for above, p, n in ((False, p_low, n_low), (True, positives - p_low, total - n_low)):
            gain = np.where(p > 0, p * (np.log2(np.maximum(p, 1) / np.maximum(n, 1)) - np.log2(positives / total)), 0)
            i = int(gain.argmax()) if len(gain) else 0
            if len(gain) and gain[i] > best[0] + 1e-9:
                best = (float(gain[i]), Condition(name, above, float(thresholds[i])))
    return best


def _prune(rule: Rule, rows, bad: np.ndarray) -> Rule:
    """The beginning of the rule that is right most clearly on documents it was not grown on."""

    def worth(part: Rule) -> float:
        inside = covers(part, rows)
        right = bad[inside].sum()
        return (2 * right - inside.sum()) / (inside.sum() + 1)

    return max((rule[:n] for n in range(len(rule), 0, -1)), key=worth)


def learn_rules(
    rows: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.9, least: int = 5, most_conditions: int = 4,
    most_rules: int = 20,
) -> list[Rule]:
    """Rules for bad documents, in order. rows: values by statistic.

    Each rule covers least bad documents or more, and of all documents it covers at least
    precision are bad. Without bad documents the list is empty.
    """
    rules: list[Rule] = []
    left = np.ones(len(bad), bool)
    grow = np.arange(len(bad)) % 3 != 0
    cuts = {name: np.unique(np.quantile(v, np.linspace(0, 1, 101))) if len(v) else v for name, v in rows.items()}
    while len(rules) < most_rules and bad[left].sum() >= least:
        rule: Rule = ()
        inside = left & grow
        while len(rule) < most_conditions and 0 < bad[inside].sum() < inside.sum():
            condition = _best_condition(rows, bad, inside, cuts)[1]
            if condition is None:
                break
            rule += (condition,)
            inside &= condition.holds(rows)
        if not rule:
            break
        held = left & ~grow
        rule = _prune(rule, {name: v[held] for name, v in rows.items()}, bad[held])
        covered = left & covers(rule, rows)
        if bad[covered].sum() < max(least, precision * covered.sum()):
            break
        rules.append(rule)
        left &= ~covered
    return rules


def first_rule(rules: list[Rule]) -> Column:
    """The text of the first rule that a row meets, else NULL."""
    out = F.lit(None).cast("string")
    for rule in reversed(rules):
        met = F.lit(True)
        for condition in rule:
            met &= condition.column()
        out = F.when(met, F.lit(" and ".join(map(str, rule)))).otherwise(out)
    return out


def apply_quality_rules(documents: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> DataFrame:
    """Judge every document by fixed limits and by rules learned from labels.

    labels has doc_id and quality (1 good, 0 bad). Returns one row for each row of documents:
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed (fewer than 20
    words, or more than 30 % of them in repeated windows), kept (neither base_failed nor met by a
    rule) and rule (the rule that a document met). A NULL text has no words and so fails. Without
    labels only the fixed limits apply.
    """
    scratch = Scratch(documents.sparkSession, "decision_lists")
    counts = with_ratios(scratch.store(document_counts(documents), "counts"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    known = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
    sample = labelled_sample(known.join(counts.where(~failed), "doc_id"), most).select("quality", *RATIOS).toPandas()
    rules = learn_rules({name: sample[name].to_numpy(float) for name in RATIOS}, sample["quality"].to_numpy() == 0)
    return counts.withColumns({"base_failed": failed, "rule": first_rule(rules)}).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule",
    )


def documents_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality rules applied to every row of the documents table, learned from the labels table."""
    read = spark.read.parquet
    return apply_quality_rules(read(f"{folder}/documents.parquet"), read(f"{folder}/labels.parquet"))
