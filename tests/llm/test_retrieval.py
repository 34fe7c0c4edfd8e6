"""Ranked search, hard negatives and fingerprints against brute force, on small tables made up for these tests."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from duesrecon.llm import fingerprints, hard_negatives, ranking

WORDS = "river stone green walk paper light under seven cloud music table north glass bread voice silent".split()
DOCUMENTS = "doc_id bigint, text string, source string"


def prose(seed: int, words: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"{WORDS[a]}{WORDS[b]}" if c else WORDS[a] for a, b, c in rng.integers(0, [16, 16, 2], (words, 3)))


@pytest.fixture(scope="module")
def rows():
    some = [(i, prose(i, 5 + 7 * (i % 9)), "a") for i in range(80)] + [(100 + i, prose(3, 26), "a") for i in range(12)]
    odd = [(200, None, "b"), (201, "", None), (202, " \t", "b"), (203, "--- !!", "b"), (204, "River, RIVER: Ünï-çode\x00stone 12.5", "b"), (205, prose(1, 4000), "b")]
    return some + odd + [(None, "river green", "b"), (None, "north of the river", "b"), (7, "a second text under one id: river", "b"), some[5]]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, DOCUMENTS).repartition(5).persist()


def brute_ranks(documents: list[tuple], text: str | None, k: int) -> list[tuple]:
    """``(doc_id, score)`` of the best documents, from the definition of the score."""
    words = lambda t: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    counted = [(i, words(t)) for i, t, *_ in documents]
    total, length = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    held = Counter(w for _, c in counted for w in c)
    out = []
    for i, c in counted:
        m = 75 + 25 * c.total() * total // max(length, 1)
        gain = lambda w: math.floor(1000 * math.log((2 * total + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * m))
        score = sum(n * gain(w) for w, n in words(text).items() if w in c)
        if score > 0:
            out.append((i, score))
    return sorted(out, key=lambda r: (-r[1], r[0] is None, r[0]))[:k]


@pytest.mark.parametrize("slots,block_bytes", [(1024, 1 << 20), (3, 200)])
def test_ranks_equal_brute_force(spark, documents, rows, slots, block_bytes):
    items = [(i, prose(1000 + i, 12)) for i in range(12)] + [(20, rows[3][1]), (21, None), (22, "!"), (23, "River river stone"), (23, "River river stone"), (None, "glass")]
    queries = spark.createDataFrame(items, "item_id bigint, text string")
    found = ranking.rank(documents, queries, k=6, slots=slots, block_bytes=block_bytes).collect()
    for i, text in set(items):
        got = sorted((r["rank"], r.doc_id, r.score) for r in found if r.item_id == i)
        assert got == [(n + 1, *r) for n, r in enumerate(brute_ranks(rows, text, 6))]


def test_ranking_of_empty_tables(spark, documents):
    queries = spark.createDataFrame([(1, "river")], "item_id bigint, text string")
    assert ranking.rank(documents.where("false"), queries).count() == 0
    assert ranking.rank(documents, queries.where("false")).count() == 0


def brute_negatives(rows: list[tuple], anchors: list[tuple]) -> list[tuple]:
    out = []
    for a, label, v in anchors:
        scored = sorted(((int(np.dot(v, w)), i, other) for i, other, w in rows), key=lambda r: (-r[0], r[1]))
        for score, positive, _ in [r for r in scored if r[2] == label and r[1] != a][:5]:
            near = [r for r in scored if r[2] != label and 30 * score <= 100 * r[0] <= 90 * score][:10]
            out += [(a, positive, n + 1, r[1], score, r[0]) for n, r in enumerate(near)]
    return sorted(out)


@pytest.mark.parametrize("size,block", [(6, 4096), (24, 7)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, size, block):
    monkeypatch.setattr(hard_negatives, "CLUSTER_ANCHORS", 4)
    monkeypatch.setattr(hard_negatives, "_STEP", 16)
    rng = np.random.default_rng(size)
    centres = rng.normal(0, 60, (5, size))
    rows = [(i, int(rng.integers(0, 4)), [int(x) for x in centres[i % 5] * rng.uniform(0.2, 2) + rng.normal(0, 30, size)]) for i in range(400)]
    rows += [(400, 1, [0] * size), (401, 1, rows[3][2]), (402, 2, rows[3][2]), (403, 9, rows[0][2]), (404, 0, [2**28] * size)]
    table = spark.createDataFrame(rows, "id bigint, label int, vector array<bigint>").repartition(4)
    found = hard_negatives.mine(table, table.where("id % 10 = 0 or id > 400"), block_anchors=block)
    assert sorted(map(tuple, found.collect())) == brute_negatives(rows, [r for r in rows if r[0] % 10 == 0 or r[0] > 400])
    assert hard_negatives.mine(table.where("false"), table.where("false")).count() == 0


def test_rows_with_unusable_vectors_take_no_part(spark):
    rows = [(1, 1, [0.5, -0.1]), (2, None, [1.0]), (3, 1, None), (4, 1, [None]), (5, 1, [float("nan")]), (6, 1, [float("-inf")]), (None, 1, [1.0]), (7, 1, [])]
    table = spark.createDataFrame(rows, "id bigint, label int, vector array<double>")
    kept = table.where(hard_negatives.usable(table)).select("id", hard_negatives.whole_numbers("vector").alias("v")).collect()
    assert sorted((r.id, r.v) for r in kept) == [(1, [128, -26]), (7, [])]


def generalised_jaccard(a: str, b: str) -> float:
    a, b = (Counter(t.lower().split()) for t in (a, b))
    return sum((a & b).values()) / max(sum((a | b).values()), 1)


def test_fingerprints_estimate_the_generalised_jaccard_similarity(spark, documents, rows):
    found = fingerprints.compare_with_edits(documents, samples=400).collect()
    order = sorted({(i is not None, i or 0, t or "") for i, t, _ in rows})
    assert len(found) == len(rows)
    by_text = {}
    for r in found:
        same = [t or "" for i, t, _ in rows if i == r.doc_id]
        # What follows is fixed only where ids are unique.
        if r.doc_id is None or len(set(same)) > 1:
            continue
        at = order.index((True, r.doc_id, same[0]))
        text, after = same[0], order[(at + 1) % len(order)][2]
        if sum(o[1] == order[(at + 1) % len(order)][1] for o in order) > 1:
            continue
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert r.n_chars == len(text) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        if text.split():
            assert abs(r.near_edited - generalised_jaccard(text, edited)) < 0.13
            assert abs(r.near_next - generalised_jaccard(text, after)) < 0.13
        assert by_text.setdefault(" ".join(text.lower().split()), r.fingerprint) == r.fingerprint
    assert len(by_text) == len(set(by_text.values())) > 70


def test_following_rows_over_several_ranges(spark):
    table = spark.range(0, 500, 3).select(F.col("id").alias("doc_id"), F.xxhash64("id").alias("key"))
    found = {r.doc_id: r.next_id for r in fingerprints.following(table, range_rows=20).collect()}
    ids = list(range(0, 500, 3))
    assert found == dict(zip(ids, ids[1:] + ids[:1], strict=True))
    assert fingerprints.following(table.where("false")).count() == 0
