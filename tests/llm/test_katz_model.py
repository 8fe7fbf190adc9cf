"""The language model against the same model with plain dictionaries, on made-up texts."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from pitwall.llm import katz_model
from pitwall.llm.katz_model import Contexts, Words, contexts_of, good_turing, katz_scores


def tokens_of(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), "</s>"]


def scores_by_hand(rows: list[tuple]) -> list[tuple]:
    held = [doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in rows]
    training = [tokens_of(text) for (_, text), out in zip(rows, held) if not out]
    words = Counter(w for tokens in training for w in tokens)
    pairs = Counter(p for tokens in training for p in zip(["<s>", *tokens], tokens))
    total = sum(words.values())
    keep = [good_turing(Counter(x.values())) for x in (words, pairs)]
    kept = lambda n, discounts: n * discounts[n] if n < len(discounts) else n
    single = {w: kept(n, keep[0]) / total for w, n in words.items()}
    unknown = max(1 - sum(single.values()), 1e-12) if total else 1.0
    after = defaultdict(dict)
    for (first, second), n in pairs.items():
        after[first][second] = kept(n, keep[1])
    seen = {h: len(training) if h == "<s>" else words[h] for h in after}
    seen = {h: n + (sum(after[h].values()) > n - 1e-6) for h, n in seen.items()}
    alpha = {h: (1 - sum(x.values()) / seen[h]) / max(1 - sum(single[w] for w in x), 1e-12) for h, x in after.items()}
    for h, x in after.items():
        rest = unknown + sum(p for w, p in single.items() if w not in x)
        assert abs(sum(x.values()) / seen[h] + alpha[h] * rest - 1) < 1e-9
    out = []
    for (doc_id, text), is_out in zip(rows, held):
        score, tokens = 0.0, tokens_of(text)
        for h, w in zip(["<s>", *tokens], tokens):
            score += math.log10(after[h][w] / seen[h] if w in after.get(h, {}) else alpha.get(h, 1.0) * single.get(w, unknown))
        base = sum(math.log10((words[w] + 1) / (total + len(words) + 1)) for w in tokens)
        out.append((str(doc_id), is_out, len(tokens), sum(w in words for w in tokens), total, round(base, 4), round(score, 4)))
    return sorted(out)


def test_scores_match_a_model_of_plain_dictionaries(spark):
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(80)]
    rows = [(i, " ".join(rng.choice(vocabulary[: rng.randint(1, 80)]) for _ in range(rng.randint(1, 60)))) for i in range(200)]
    rows += [(200, None), (201, ""), (202, "Mixed CASE\twords\x0bÉ é never seen"), (203, "same"), (203, "same"), (None, "no id"), (204, "w1 " * 500)]
    for given in (rows, rows[:1], [(2, "a b")], [(i, None) for i in range(9)]):
        table = spark.createDataFrame([(*row, "x", 1) for row in given], "doc_id long, text string, word string, n int").repartition(3)
        got = [(str(r[0]), *r[1:5], round(r[5], 4), round(r[6], 4)) for r in katz_scores(table).collect()]
        assert [x[:5] for x in sorted(got)] == [x[:5] for x in scores_by_hand(given)]
        assert np.allclose([x[5:] for x in sorted(got)], [x[5:] for x in scores_by_hand(given)], atol=2e-4)


def test_an_empty_table_has_no_scores(spark):
    assert katz_scores(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("together", [1_000_000, 5])
def test_a_common_word_spread_over_parts_gives_the_same_answers(together, monkeypatch):
    """Pairs of three words, one of them common, asked in one part or dealt over eight."""
    monkeypatch.setattr(katz_model, "MOST_TOGETHER", together)
    words = Words(np.array([1, 2]), np.array([60, 3]), good_turing({}), 66, 3, 4, 0.05)
    first, second = np.repeat([1, 2, 3], 3), np.tile([1, 2, 3], 3)
    counts, discounts = np.array([30, 2, 1, 1, 1, 1, 1, 1, 1]), good_turing({})
    places = words.place(first, second, 8)
    assert len(set(places[first == 1])) > (together == 5)
    whole = contexts_of(first, second, counts, words, discounts)
    common = whole.words[words.count(whole.words) >= together]
    shared = Contexts(*(x[np.isin(whole.words, common)] for x in whole))
    asked = np.repeat([1, 2, 3], 4), np.tile([1, 2, 3, katz_model.UNKNOWN], 3)
    total = 0
    for part in range(8):
        own, mine = places == part, words.place(*asked, 8) == part
        stored = pa.table({"pairs": [katz_model.pack(katz_model.steps(first[own].astype(np.uint64)), second[own], counts[own])]})
        question = katz_model.pack(katz_model.steps(asked[0][mine].astype(np.uint64)), asked[1][mine], np.zeros(mine.sum(), np.uint32))
        row = pa.table({"slice": [0], "asked": pa.array([question], pa.binary()), "about": pa.array([None], pa.binary())})
        reply = katz_model._answer(words, discounts, shared)(row, stored)["sums"][0].as_py()
        total += int(katz_model.unpack(reply)[1].sum())
    seen, left = whole.weights(words)
    known = {(a, b): x / seen[a - 1] for a, b, x in zip(first, second, katz_model.discounted(counts, discounts))}
    chance = [known.get((a, b), left[a - 1] * words.unknown) for a, b in zip(*asked)]
    assert abs(total * katz_model.UNIT - np.log10(chance).sum()) < 1e-7
