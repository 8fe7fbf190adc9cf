"""Piece ids, token alignment and centroid clusters against the libraries and brute force, on made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pitwall.llm import token_alignment
from pitwall.llm.centroid_clusters import Centroids, cluster_vectors
from pitwall.llm.piece_encoding import PieceCodec, decode_ids, encode_texts
from pitwall.llm.text_arrays import slices
from pitwall.llm.token_alignment import align_tokens

SCHEMA = "doc_id long, text string, ids string, groups string, slice int"


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up texts of odd characters, spaces, markers and special tokens, with repeated and NULL ids."""
    rng = random.Random(5)
    parts = [*"ab .,\n\t 09<>|-'", "▁", "é", "日", "🙂", "　", "​", "th", "ing", " the", " and", "\x00", "<s>", "<|endoftext|>"]
    made = ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(300)]
    made += [None, "", " ", "\n", "▁", "plain words only", "plain words only", "=" * 3000, "one two three four " * 2000]
    rows = [(i, text) for i, text in enumerate(made)]
    return [*rows, (1, "the same id twice"), (None, "no id"), (None, None)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(*row, "x", "y", 1) for row in texts], SCHEMA).repartition(3)


def test_piece_ids_and_decoded_texts_are_the_librarys(documents, texts):
    model = SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    want = []
    for doc_id, text in texts:
        ids = model.encode(text or "", add_bos=True, add_eos=True)
        want.append((str(doc_id), ids, model.decode(ids)))
    encoded = encode_texts(documents, path("piece_bpe_32k.model"))
    got = decode_ids(encoded, path("piece_bpe_32k.model")).collect()
    assert sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist(), r.text) for r in got) == sorted(want)


def aligned_by_hand(texts: list[tuple]) -> list[tuple]:
    """The alignment of each text with plain loops over offsets."""
    first = Tokenizer.from_file(path("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}
    spell_a = lambda i: bytes(letters[x] for x in first.id_to_token(i))
    spell_b = lambda i: bytes([int(second.id_to_piece(i)[1:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    documents, counts = [], Counter()
    for doc_id, text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        spelled = f" {text}".encode() if text else b""
        if b"".join(map(spell_a, a)) != spelled or b"".join(map(spell_b, b)) != spelled:
            a, b = [], []
        a_ends, b_ends = np.cumsum([len(spell_a(i)) for i in a]), np.cumsum([len(spell_b(i)) for i in b])
        links, groups, at_a, at_b = [], [], 0, 0
        for end in sorted({*a_ends.tolist()} & {*b_ends.tolist()}):
            to_a, to_b = int(np.searchsorted(a_ends, end)) + 1, int(np.searchsorted(b_ends, end)) + 1
            groups.append(",".join(map(str, a[at_a:to_a])) + "|" + ",".join(map(str, b[at_b:to_b])))
            for i in range(at_a, to_a):
                for j in range(at_b, to_b):
                    if a_ends[i] - len(spell_a(a[i])) < b_ends[j] and b_ends[j] - len(spell_b(b[j])) < a_ends[i]:
                        links.append((a[i], b[j]))
            at_a, at_b = to_a, to_b
        counts.update(links)
        documents.append((str(doc_id), len(a), len(b), groups, links))
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return sorted(
        (doc_id, a, b, len(groups), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), ";".join(groups))
        for doc_id, a, b, groups, links in documents
    )


def test_alignment_matches_plain_loops(documents, texts):
    want = aligned_by_hand(texts)
    got = align_tokens(documents, path("byte_bpe_50k.json"), path("piece_bpe_32k.model")).collect()
    assert sorted((str(r[0]), *r[1:]) for r in got) == want
    digests = align_tokens(documents, path("byte_bpe_50k.json"), path("piece_bpe_32k.model"), digest=True).collect()
    hashed = lambda text: hashlib.sha256(text.encode()).hexdigest() if text else ""
    assert sorted((str(r[0]), r.groups) for r in digests) == sorted((r[0], hashed(r[7])) for r in want)


def test_texts_longer_than_a_section_align_alike(texts, monkeypatch):
    monkeypatch.setattr(token_alignment, "SECTION_BYTES", 1000)
    with open(path("byte_bpe_50k.json"), encoding="utf-8") as file:
        a = token_alignment.ByteTokens(file.read())
    with open(path("piece_bpe_32k.model"), "rb") as file:
        b = PieceCodec(file.read())
    (whole,) = slices(pa.array([text for _, text in texts], pa.string()))
    row = token_alignment.align_slice(whole, a, b, digest=False)
    got = zip((str(i) for i, _ in texts), *(row[x].tolist() for x in ("n_a", "n_b", "n_groups", "n_links")), row["groups"])
    assert sorted(got) == sorted((*r[:5], r[7]) for r in aligned_by_hand(texts))


def test_nearest_centroid_is_that_of_full_distances():
    rng = np.random.default_rng(2)
    for spread in (3, 200, 1 << 23):
        points, vectors = rng.integers(-spread, spread, (16, 8)), rng.integers(-spread, spread, (3000, 8))
        points[3], vectors[:16] = points[7], points
        distances = ((vectors[:, None] - points[None]) ** 2).sum(axis=2)
        number, distance = Centroids(points).nearest(vectors)
        assert (number == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def clusters_by_hand(rows: list[tuple], clusters: int, rounds: int, size: int) -> list[tuple]:
    kept = [(i, np.floor(np.array(v, float) * 64).astype(int)) for i, v in rows if v and len(v) == size and None not in v and np.isfinite(v).all()]
    drawn = sorted(kept, key=lambda r: hashlib.sha256(f"1:{'' if r[0] is None else r[0]}".encode()).hexdigest())
    points = [v for _, v in drawn[:clusters]]
    near = lambda v: min(((int(((v - p) ** 2).sum()), k) for k, p in enumerate(points)))
    for _ in range(rounds):
        found = [near(v)[1] for _, v in kept]
        points = [
            np.array([v for (_, v), k in zip(kept, found) if k == c]).sum(axis=0) // found.count(c) if c in found else p
            for c, p in enumerate(points)
        ]
    found = [(i, *near(v)[::-1]) for i, v in kept]
    inertia = Counter()
    for _, k, distance in found:
        inertia[k] += distance
    return sorted((str(i), k, d, inertia[k], sum(inertia.values()), str(points[k].tolist())) for i, k, d in found)


def test_clusters_match_plain_rounds(spark):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(i % 5, 0.4) for _ in range(6)]) for i in range(400)]
    rows += [(400, None), (401, []), (402, [1.0] * 5), (403, [1.0] * 5 + [None]), (404, [1.0] * 5 + [float("nan")])]
    rows += [(405, [float("inf")] * 6), (406, rows[0][1]), (407, rows[0][1]), (None, [0.5] * 6)]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, embedding array<double>, cluster int, block string")
    for clusters, given in ((7, rows), (16, rows[:3]), (3, rows[400:403])):
        ids = [r[0] for r in given]
        part = table.where(table.vec_id.isin([i for i in ids if i is not None]) | (table.vec_id.isNull() if None in ids else table.vec_id.isin([])))
        got = cluster_vectors(part.repartition(3), clusters=clusters, rounds=3, size=6).collect()
        assert sorted((str(r[0]), *r[1:5], str(r[5])) for r in got) == clusters_by_hand(given, clusters, 3, 6)
