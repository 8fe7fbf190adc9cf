"""Find licence notices in texts, with a classifier of paragraphs trained on licence templates.

A paragraph ends at a blank line, so a notice may be wrapped. Words count without the punctuation
around them. Where a run of words holds most word pairs of a template, it may be a notice. Its features are hashed words and pairs of words; a sparse
logistic regression gives each licence family a probability, and "unknown" stands for text that
is no licence. The classifier learns from templates, shortened and set among other words, and from
paragraphs of the corpus as examples of "unknown"; only words and pairs of the templates have weights. How sure it must be is calibrated on corpus
paragraphs it has not learned from. A prediction counts only if the run also holds most word pairs
of one of that family's templates.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.text_arrays import Texts, Words, find_words, hash_spans, hash_windows, lower, slices

#: Common notices of well-known licence families.
TEMPLATES = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT license.",
        "Distributed under the MIT license.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
        "you may not use this file except in compliance with the License",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU GPL v3.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "it under the terms of the GNU General Public License as published by the Free Software Foundation",
    ),
    "LGPL": ("it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",),
    "AGPL": ("it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Use of this source code is governed by a BSD-style license",
        "BSD 3-Clause License",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "public domain": ("This work is dedicated to the public domain.", "CC0 1.0 Universal Public Domain Dedication"),
    "all rights reserved": ("All rights reserved.",),
}

UNKNOWN = "unknown"
FAMILIES = (UNKNOWN, *TEMPLATES)
FEATURES = 1 << 20
#: Most paragraphs of the corpus that the classifier learns from or is calibrated on.
MOST_PARAGRAPHS = 8_000


class Paragraphs(NamedTuple):
    """Features of paragraphs: the paragraph and hashed feature of each word and pair, and words of each."""

    owners: np.ndarray
    features: np.ndarray
    words: np.ndarray


_BARE = np.ones(256, bool)
_BARE[:128] = [chr(i).isalnum() for i in range(128)]


def bare_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Words without the ASCII punctuation around them; those of nothing else are left out."""
    words, kept = find_words(data, bounds), np.flatnonzero(_BARE[data])
    first, end = np.searchsorted(kept, words.starts), np.searchsorted(kept, words.ends)
    some = end > first
    starts = kept[first[some]]
    return Words(starts, kept[end[some] - 1] + 1, np.searchsorted(starts, bounds))


def paragraph_features(data: np.ndarray, bounds: np.ndarray) -> tuple[Paragraphs, np.ndarray, np.ndarray]:
    """Features of the paragraphs between bounds; also the pairs of words, and the paragraph of each pair."""
    data = lower(data)
    words = bare_words(data, bounds)
    hashes = hash_spans(data, words.starts, words.ends)
    owners = words.documents()
    pairs, same = hash_windows(hashes, 2), owners[1:] == owners[:-1]
    pairs, pair_owners = pairs[same], owners[:-1][same]
    features = np.concatenate([hashes, pairs]) % np.uint64(FEATURES)
    return Paragraphs(np.concatenate([owners, pair_owners]), features.astype(np.int64), words.counts()), pairs, pair_owners


class LicenceModel(NamedTuple):
    """weights has a row for each feature that a template has; rows says where, or -1 for all others."""

    rows: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    least: float

    def predict(self, paragraphs: Paragraphs) -> np.ndarray:
        """Probability of each family for each paragraph."""
        at = self.rows[paragraphs.features]
        seen = np.flatnonzero(at >= 0)
        owners, count = paragraphs.owners[seen], len(paragraphs.words)
        weights = self.weights[at[seen]]
        scores = np.stack([np.bincount(owners, w, count) for w in weights.T], 1)
        scores = scores / np.sqrt(np.maximum(2 * paragraphs.words, 1))[:, None] + self.bias
        scores = np.exp(scores - scores.max(1, keepdims=True, initial=-np.inf))
        return scores / scores.sum(1, keepdims=True)


def _joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    encoded = [t.encode() for t in texts]
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in encoded], dtype=np.int64)])
    return np.frombuffer(b"".join(encoded), np.uint8), bounds


def _examples(others: list[str], rng: np.random.Generator) -> tuple[list[str], np.ndarray]:
    """Templates whole, shortened and among other words; and other paragraphs, as unknown."""
    texts, labels = list(others), [0] * len(others)
    fillers = [w for t in others[:200] for w in t.split()[:20]] or ["text"]
    for family, templates in enumerate(TEMPLATES.values(), 1):
        for template in templates:
            words = template.split()
            for i in range(60):
                kept = words if i % 3 else words[: max(3, len(words) - int(rng.integers(0, 3)))]
                around = list(rng.choice(fillers, int(rng.integers(0, 12)) if i % 2 else 0))
                cut = len(around) // 2
                texts.append(" ".join([*around[:cut], *kept, *around[cut:]]))
                labels.append(family)
    return texts, np.array(labels)


def fit_licences(paragraphs: list[str], rounds: int = 150, rate: float = 2.0) -> LicenceModel:
    """Train on templates and half of the given corpus paragraphs, and calibrate on the other half.

    Paragraphs that hold a template are left out, as they are no examples of "unknown".
    """
    templates = [t.lower() for family in TEMPLATES.values() for t in family]
    others = [p for p in paragraphs if not any(t in p.lower() for t in templates)]
    texts, labels = _examples(others[::2], np.random.default_rng(5))
    every = paragraph_features(*_joined(texts))[0]
    used = np.unique(paragraph_features(*_joined(templates))[0].features)
    columns = np.searchsorted(used, every.features)
    known = np.append(used, -1)[columns] == every.features
    seen, columns = Paragraphs(every.owners[known], every.features[known], every.words), columns[known]
    rows = np.full(FEATURES, -1, np.int64)
    rows[used] = np.arange(len(used))
    weights, bias = np.zeros((len(used), len(FAMILIES))), np.zeros(len(FAMILIES))
    wanted = np.eye(len(FAMILIES))[labels]
    share = 1 / np.maximum(np.bincount(labels, minlength=len(FAMILIES)), 1)[labels]
    scale = (1 / np.sqrt(np.maximum(2 * seen.words, 1)))[seen.owners]
    for _ in range(rounds):
        p = LicenceModel(rows, weights, bias, 0).predict(seen)
        error = (wanted - p) * share[:, None]
        spread = error[seen.owners] * scale[:, None]
        weights += rate * np.stack([np.bincount(columns, g, len(used)) for g in spread.T], 1)
        bias += rate * 0.1 * error.sum(0)
    model = LicenceModel(rows, weights, bias, 0.5)
    held, _, _ = paragraph_features(*_joined(others[1::2]))
    if not len(held.words):
        return model
    # At most one in a thousand of the other paragraphs may look like a licence.
    return model._replace(least=float(np.clip(np.quantile(1 - model.predict(held)[:, 0], 0.999), 0.5, 0.9)))


def _template_pairs() -> list[list[np.ndarray]]:
    return [[np.unique(paragraph_features(*_joined([t]))[1]) for t in family] for family in TEMPLATES.values()]


def _spans(places: np.ndarray, values: np.ndarray, parts: np.ndarray, template: np.ndarray, least_shared: float):
    """First and last place of each run of pairs that holds enough of a template's pairs.

    A run stays in one part and may have as many other pairs as the template has, and four more.
    """
    own = np.isin(values, template)
    places, values, parts = places[own], values[own], parts[own]
    ends = np.minimum(np.searchsorted(places, places + 2 * len(template) + 4), np.searchsorted(parts, parts, "right"))
    best: list[tuple[float, int, int]] = []
    for i in np.flatnonzero(ends - np.arange(len(ends)) >= least_shared * len(template)):
        shared = len(np.unique(values[i : ends[i]])) / len(template)
        if shared < least_shared:
            continue
        run = (shared, int(places[i]), int(places[ends[i] - 1]))
        if best and run[1] <= best[-1][2]:
            # Of runs that overlap, the one with most of the template counts, and the last of equal ones.
            best[-1] = run if shared >= best[-1][0] else best[-1]
        else:
            best.append(run)
    return [run[1:] for run in best]


def find_licences(texts: Texts, model: LicenceModel, templates: list[list[np.ndarray]], least_shared: float = 0.8):
    """Document, line number, family, probability and template similarity of each notice."""
    data = lower(texts.data)
    words = bare_words(data, texts.bounds)
    if len(words.starts) < 2:
        return []
    documents, lines = words.documents(), np.searchsorted(np.flatnonzero(data == 10), words.starts)
    parts = np.concatenate([[0], np.cumsum((np.diff(documents) > 0) | (np.diff(lines) > 1))])
    pairs = hash_windows(hash_spans(data, words.starts, words.ends), 2)
    every = np.unique(np.concatenate([t for family in templates for t in family]))
    likely = np.zeros(1 << 16, bool)
    likely[every & np.uint64(0xFFFF)] = True
    places = np.flatnonzero(likely[pairs & np.uint64(0xFFFF)] & (parts[1:] == parts[:-1]))
    values, inside = pairs[places], parts[places]
    spans = sorted({s for family in templates for t in family for s in _spans(places, values, inside, t, least_shared)})
    if not spans:
        return []
    notices = [texts.data[words.starts[a] : words.ends[b + 1]].tobytes().decode(errors="replace") for a, b in spans]
    paragraphs, own, owners = paragraph_features(*_joined(notices))
    probabilities, found = model.predict(paragraphs), {}
    first_lines = np.searchsorted(np.flatnonzero(data == 10), texts.bounds)
    for i in np.flatnonzero(1 - probabilities[:, 0] >= model.least):
        family = int(probabilities[i, 1:].argmax())
        shared = max(float(np.isin(t, own[owners == i]).mean()) for t in templates[family])
        word = spans[i][0]
        key = int(documents[word]), int(lines[word] - first_lines[documents[word]]), FAMILIES[family + 1]
        if shared >= max(least_shared, found.get(key, (0, 0))[1]):
            found[key] = float(probabilities[i, family + 1]), shared
    return [(*key, *value) for key, value in found.items()]


def scan_licences(documents: DataFrame, most: int = MOST_PARAGRAPHS) -> DataFrame:
    """Every licence notice in every text.

    Returns doc_id, paragraph (the number of the line where it begins, from 0), family, probability and
    similarity (the share of a template's word pairs that it holds). Texts without a
    notice, empty and NULL texts give no row; rows with the same doc_id are scanned separately.
    The classifier learns "unknown" from at most most different lines of the corpus.
    """
    paragraphs = documents.select(F.explode(F.split("text", "\n")).alias("paragraph")).where("trim(paragraph) != ''")
    # Each line counts once, however common; those with small hashes are enough, so few lines move.
    share = min(1.0, 4 * most / max(1, paragraphs.agg(F.approx_count_distinct("paragraph")).first()[0]))
    few = paragraphs.where(F.pmod(F.xxhash64("paragraph"), F.lit(1 << 52)) <= int(share * (1 << 52))).distinct()
    chosen = few.orderBy(F.xxhash64("paragraph"), "paragraph").limit(most).toPandas()
    model = fit_licences(chosen["paragraph"].tolist())
    templates = _template_pairs()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                if found := find_licences(texts, model, templates):
                    rows, *columns = map(list, zip(*found))
                    ids = batch.column("doc_id").take(pa.array([texts.first + r for r in rows]))
                    yield pa.RecordBatch.from_arrays(
                        [ids, *map(pa.array, columns)], names=["doc_id", "paragraph", "family", "probability", "similarity"]
                    )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(scan, "doc_id long, paragraph long, family string, probability double, similarity double")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of the documents table."""
    return scan_licences(spark.read.parquet(f"{folder}/documents.parquet"))
