"""Groups of similar documents equal those found by comparing all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from basketpairs.llm import jaccard_join
from tests.llm import brute


@pytest.fixture(scope="module")
def edited():
    """Made-up texts: chains of copies, each changed a little more, so that groups hang together by single links; and short texts."""
    rng = random.Random(12)
    vocabulary = [f"w{k}" for k in range(300)]
    rows = [(5000 + k, t) for k, t in enumerate(["a b", "A  b", "a b c", "a b c d e", None, "", " \n"])]
    for _ in range(12):
        w = rng.choices(vocabulary, k=rng.randint(30, 120))
        for _ in range(rng.randint(1, 14)):
            w = list(w)
            for _ in range(rng.randint(0, 3)):
                w[rng.randrange(len(w))] = rng.choice(vocabulary)
            rows.append((rng.randrange(100, 5000) * 100 + len(rows), " ".join(w + rng.choices(vocabulary, k=rng.randint(0, 3)))))
    return rows


@pytest.mark.parametrize("buckets", [1, 1 << 20])
def test_similar_documents(spark, edited, monkeypatch, buckets):
    """With one bucket, shingles are ordered by their hashes alone."""
    monkeypatch.setattr(jaccard_join, "FREQUENCY_BUCKETS", buckets)
    got = {r["doc_id"]: tuple(r)[1:] for r in jaccard_join.similar_documents(spark.createDataFrame(edited, "doc_id long, text string")).collect()}
    assert got == brute.alike(edited)


def test_odd_documents(docs, rows):
    got = {r["doc_id"]: tuple(r)[1:] for r in jaccard_join.similar_documents(docs).collect()}
    assert got == brute.alike([r[:2] for r in rows])


def test_similar_sets_share_enough_of_their_prefixes():
    rng = np.random.default_rng(4)
    for _ in range(2000):
        n = int(rng.integers(1, 200))
        a = set(rng.choice(400, n, replace=False).tolist())
        b = {x for x in a if rng.random() > 0.1} | set(rng.integers(0, 400, rng.integers(0, n // 9 + 1)).tolist())
        if a and b and 100 * len(a & b) >= 80 * len(a | b):
            first = lambda s: set(sorted(s)[: jaccard_join.prefix_length(len(s))])
            assert len(first(a) & first(b)) >= 1 + min(len(a), len(b)) // jaccard_join.SHINGLES_PER_SHARED


def test_no_documents(no_docs):
    assert jaccard_join.similar_documents(no_docs).count() == 0
