"""Differences between sources equal a brute force, also when many terms share a digest."""

from __future__ import annotations

import random

import pytest

from basketpairs.llm import divergence
from tests.llm import brute


@pytest.mark.parametrize("digest_bits", [3, 64])
def test_differences_between_sources(spark, docs, rows, digest_bits):
    got = divergence.source_divergence(docs, min_documents=3, top_terms=4, digest_bits=digest_bits)
    assert {tuple(r) for r in got.collect()} == brute.source_divergence([(t, lang, s) for _, t, lang, s, _ in rows], 3, 4)


def test_ties_empty_sources_and_flushed_counts(spark, monkeypatch):
    """Made-up texts over few words, so that many terms tie; one source has no words, one language keeps no terms."""
    monkeypatch.setattr(divergence, "WAITING_TERMS", 5)
    rng = random.Random(2)
    rows = [(" ".join(rng.choices(["Ä", "ä", "b", "B-c", "d1e", "zz"], k=6)), rng.choice(["x", None]), rng.choice("stu")) for _ in range(80)]
    rows += [(None, "x", "quiet"), ("1 2 3", "x", "digits"), ("one", "y", "s"), ("two", "y", "t")]
    got = divergence.source_divergence(spark.createDataFrame(rows, "text string, lang string, source string"), top_terms=3)
    assert {tuple(r) for r in got.collect()} == brute.source_divergence(rows, 10, 3)


def test_no_documents(no_docs):
    assert divergence.source_divergence(no_docs).count() == 0
