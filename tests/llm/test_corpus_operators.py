"""Corpus operators against brute force, round trips and held-out labels, on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from pitwall.llm.decision_lists import apply_quality_rules
from pitwall.llm.decontamination import drop_leaked, find_leaks
from pitwall.llm.jaccard_join import jaccard_components, keep_one_of_each
from pitwall.llm.katz_model import katz_scores
from pitwall.llm.licences import scan_licences
from pitwall.llm.mixing import knapsack, mix_sources, take_mix
from pitwall.llm.quality_trees import drop_low_quality, quality_scores
from pitwall.llm.repeated_passages import remove_repeated
from pitwall.llm.token_planes import write_and_read
from pitwall.llm.url_trees import UrlRule, judge_urls

DOCUMENTS = "doc_id long, text string, source string, key string, score double, repeat int"
LABELS = "doc_id long, quality int"
ITEMS = "item_id long, text string"


def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdeéßy") for _ in range(rng.randint(1, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts: near copies, shared passages, periodic, empty and NULL texts, repeated and NULL ids."""
    rng = random.Random(3)
    base, shared = sentence(rng, 300), sentence(rng, 40)
    texts = [sentence(rng, rng.randint(1, 120)) for _ in range(40)]
    texts += [base, base.upper(), f"{base} and more", f"x {shared} y", f"{sentence(rng, 30)}\n{shared}"]
    texts += ["ab " * 200, "=" * 500, "", None, " \t\n ", "one two", "One  Two", "a  b  c  d<|endoftext|>e", "#*$% " * 50]
    out = [(i, text, rng.choice(["a", "b", None])) for i, text in enumerate(texts)]
    out += [out[3], (7, "another text with the same id", "b"), (None, base, "a"), (None, None, None)]
    return [(*row, "k", 0.5, 1) for row in out]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


def test_token_planes_return_the_ids_of_direct_encoding(documents, rows):
    encoder = Tokenizer.from_file(tokenizer())
    want = []
    for doc_id, text, *_ in rows:
        ids = np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((str(doc_id), len(ids), zlib.crc32(ids)))
    got = write_and_read(documents, tokenizer(), end_id=2).orderBy("start").collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.ids_crc32) for r in got) == sorted(want)
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1]]


def test_repeated_passages_match_a_scan_of_every_string(documents, rows):
    known = [r for r in rows if r[0] is not None and r[0] not in (3, 7)]
    seen, want = set(), []
    for doc_id, text, *_ in sorted(known, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        want.append((doc_id, sum(gone), hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest()))
    got = remove_repeated(documents.where("doc_id not in (3, 7)")).collect()
    assert sorted((r.doc_id, r.n_removed, r.kept_sha256) for r in got) == want
    assert sum(r.n_removed for r in got) > 1000


def test_jaccard_components_match_comparing_all_pairs(documents, rows):
    def shingles(text):
        words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(r[1]) for r in rows]
    component, links = list(range(len(rows))), [0] * len(rows)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                component = [component[j] if c == component[i] else c for c in component]
                links[i], links[j] = links[i] + 1, links[j] + 1
    ids = {c: min((r[0] for r, d in zip(rows, component) if d == c and r[0] is not None), default=None) for c in component}
    want = sorted(str((r[0], len(s), ids[c], n)) for r, s, c, n in zip(rows, sets, component, links))
    assert sorted(str(tuple(r)) for r in jaccard_components(documents).collect()) == want
    kept = keep_one_of_each(documents)
    assert kept.columns == documents.columns and kept.where("doc_id = 42").isEmpty()


def test_every_link_of_a_group_counts_once_however_it_is_cut(spark, monkeypatch):
    rng = random.Random(4)
    base = sentence(rng, 120).split()
    changed = [[*base[:i], "new", *base[i + 1 :]] for i in rng.choices(range(120), k=40)]
    texts = [" ".join([*words, *sentence(rng, rng.randint(0, 20)).split()]) for words in changed]
    texts += texts[:5]
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    want = [sum(100 * len(a & b) >= 80 * len(a | b) for b in sets) - 1 for a in sets]
    assert len(set(want)) > 3
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    for size in (1_000_000, 700):
        monkeypatch.setattr("pitwall.llm.jaccard_join.BLOCK_SHINGLES", size)
        assert [r.n_links for r in jaccard_components(documents).orderBy("doc_id").collect()] == want


def test_katz_scores_are_probabilities_and_beat_single_words(spark):
    rng = random.Random(5)
    phrases = [sentence(rng, 6) for _ in range(20)]
    texts = [(i, " ".join(rng.choice(phrases) for _ in range(8))) for i in range(150)]
    scores = katz_scores(spark.createDataFrame([*texts, (150, None)], "doc_id long, text string")).collect()
    held_out = [r for r in scores if r.held_out]
    assert len(scores) == 151 and held_out and all(r.score < 0 for r in scores)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 7 == 2) for r in scores)
    assert sum(r.score for r in held_out) > 0.8 * sum(r.base_score for r in held_out)


def test_pairs_seen_once_count(spark):
    words = [f"w{i}" for i in range(60)]
    held_out = [i for i in range(1, 100) if zlib.crc32(str(i).encode()) % 7 == 2]
    texts = [(None, " ".join(words)), (held_out[0], " ".join(words)), (held_out[1], " ".join(words[::-1]))]
    scores = {r.doc_id: r.score for r in katz_scores(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert scores[held_out[0]] > scores[held_out[1]] + 10


def test_leaks_are_found_with_small_changes_and_clean_texts_stay(spark):
    rng = random.Random(8)
    item = sentence(rng, 60).split()
    changed = [*item[:5], "other", *item[6:]]
    texts = [(1, f"{sentence(rng, 50)} {' '.join(item)} end"), (2, " ".join(["So", *changed, "it"])), (3, sentence(rng, 90)), (4, None), (5, "")]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    items = spark.createDataFrame([(9, " ".join(item)), (10, "too short"), (11, None)], ITEMS)
    assert {(r.doc_id, r.item_id) for r in find_leaks(documents, items).collect()} == {(1, 9), (2, 9)}
    assert {r.doc_id for r in drop_leaked(documents, items).collect()} == {3, 4, 5}


def test_mix_comes_as_near_to_targets_as_whole_documents_can(documents):
    rows = mix_sources(documents).collect()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        rounds = int(own[0].target // own[0].source_size)
        sums = {0}
        for r in own:
            sums |= {x + r.size for x in sums}
        best = max(x for x in sums if x <= round(own[0].target) - rounds * own[0].source_size)
        assert sum(r.taken for r in own) == rounds * own[0].source_size + best
    assert all(r.taken <= 3 * r.size for r in rows)
    taken = knapsack(np.array([7, 11, 13]), np.array([3, 2, 5]), 50)
    assert (taken * [7, 11, 13]).sum() == 50


def test_learned_quality_and_licences(spark):
    rng = random.Random(9)
    good = [(i, sentence(rng, 60)) for i in range(120)]
    bad = [(i, " ".join(f"{w}$$" for w in sentence(rng, 60).split())) for i in range(120, 200)]
    documents = spark.createDataFrame([*good, *bad, (200, "Prose.\nReleased under the MIT License."), (201, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(200)], LABELS)
    held_out = [r for r in quality_scores(documents, labels).collect() if r.held_out and r.doc_id < 200]
    assert held_out and all(r.predicted == int(r.doc_id < 120) for r in held_out)
    judged = {r.doc_id: r for r in apply_quality_rules(documents, labels).collect()}
    assert all(judged[i].kept == (i < 120) for i in range(200)) and judged[201].base_failed
    assert [(r.doc_id, r.paragraph, r.family) for r in scan_licences(documents).collect()] == [(200, 1, "MIT")]


def test_short_notices_are_found_and_common_lines_are_learned_once(spark):
    notices = {
        "Distributed under the MIT license": "MIT", "SPDX-License-Identifier: MIT": "MIT",
        "Licensed under the Apache License 2.0": "Apache-2.0", "licensed under the GNU GPL v3": "GPL", "BSD 3-Clause License": "BSD",
    }
    rng = random.Random(2)
    texts = [(i, f"{sentence(rng, 40)}\n{notice}\n{sentence(rng, 30)}") for i, notice in enumerate(notices)]
    texts += [(i, f"the very same line in all texts\n{sentence(rng, 50)}") for i in range(10, 200)]
    found = scan_licences(spark.createDataFrame(texts, "doc_id long, text string"), most=100).collect()
    assert sorted((r.doc_id, r.family) for r in found) == list(enumerate(notices.values()))


def test_wrapped_and_reworded_licence_notices_are_found(spark):
    # Notices made up for the test.
    texts = {
        "GPL": "Tool.\n\n# You can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation; either version 3",
        "BSD": "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that",
        "all rights reserved": "Copyright 2020 Some One. All rights reserved",
        "MIT": "Some prose\nReleased under the MIT License, see LICENSE",
        "none": "All rights\n\nreserved seats are under the roof",
    }
    rng = random.Random(2)
    rows = [*texts.items(), *((None, sentence(rng, 40)) for _ in range(50))]
    documents = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    found = sorted((r.doc_id, r.paragraph, r.family) for r in scan_licences(documents).collect())
    assert found == [(0, 3, "GPL"), (1, 0, "BSD"), (2, 0, "all rights reserved"), (3, 1, "MIT")]


def test_longest_url_rule_decides(spark):
    urls = ["http://A.example.org/es/1", "https://example.org/en/12?x", "http://b.org/x#y", "http://c.com/de/1", "no host", None, "http://d.net"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = [r for r in judge_urls(pages).orderBy("page_id").collect()]
    assert [r.rule for r in rows] == ["example.org/es/", "example.org/en/1", "org/", "com/de/", None, None, None]
    assert [r.verdict for r in rows[:4]] == ["block", "block", "allow", "block"]
    assert (rows[0].host, rows[1].path, rows[5].host) == ("a.example.org", "/en/12", "")


def test_extensions_of_equal_length_are_told_apart(spark):
    rules = (UrlRule("allow", "net/abcd/"), UrlRule("block", "net/dcba/"))
    urls = [f"http://h.net/{part}/{i}.{end}" for i in range(100, 200) for part, end in (("abcd", "xyz"), ("dcba", "zyx"))]
    urls += ["http://h.net/bdac/150.xyz", "http://h.net/bdac/150.zyx"]
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).where("rule is null")
    assert [r.verdict for r in rows.orderBy("page_id").collect()] == ["allow", "block"]


def test_empty_tables_give_empty_results(spark):
    documents, labels = spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([], LABELS)
    items = spark.createDataFrame([], ITEMS)
    results = [
        write_and_read(documents, tokenizer(), 2), remove_repeated(documents), jaccard_components(documents), katz_scores(documents),
        find_leaks(documents, items), take_mix(documents), quality_scores(documents, labels), drop_low_quality(documents, labels),
        apply_quality_rules(documents, labels), scan_licences(documents), judge_urls(spark.createDataFrame([], "page_id long, url string")),
    ]
    assert [r.count() for r in results] == [0] * len(results)
