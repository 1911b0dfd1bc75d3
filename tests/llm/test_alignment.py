"""Links between two tokenizers equal those found token by token, however the records are split."""

from __future__ import annotations

import os
import random
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from basketpairs.llm import alignment
from tests.llm import brute


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest() if text else ""


@pytest.mark.parametrize("small", [False, True])
def test_links_and_counts(spark, docs, rows, monkeypatch, small):
    """The second case closes a run every few links and merges few runs at a time."""
    if small:
        for name, value in {"RUN_LINKS": 300, "SLICE_RUNS": 3, "TOGETHER": 500, "RADIX": 5, "MERGED_IDS": 7}.items():
            monkeypatch.setattr(alignment, name, value)
    odd = ["x ▁ y", "<|endoftext|> and <s>", "tab\tend\r\n  ", "é̂ ﬁ \U0001f600", " "]
    short = [(i, t) for i, t, *_ in rows if len(t or "") < 6000] + [(10_000 + k, t) for k, t in enumerate(odd)]
    encoders = alignment.byte_and_piece_encoders()
    got = {r["doc_id"]: tuple(r)[1:] for r in alignment.align_tokens(spark.createDataFrame(short, "doc_id long, text string"), encoders).collect()}
    want = brute.aligned([t for _, t in short], *encoders())
    assert got == {i: (*w[:2], *w[2:6], digest(w[6])) for (i, _), w in zip(short, want)}


def test_fast_encoder_gives_the_tokens_of_the_file():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, (encode, _) = Tokenizer.from_file(path), alignment.byte_level_encoder(path)
    rng = random.Random(3)
    texts = ["".join(rng.choices(rng.choice(["ab ", "aeh'", "-=_. ", "0123\n", "éè中 ", "abcdefghijklmnopqrstuvwxyz "]), k=rng.randint(1, 60))) for _ in range(5000)]
    texts += [" " * 2_000_000 + "x", "a" * 200_000]
    assert all(np.array_equal(ids, plain.encode(" " + t, add_special_tokens=False).ids) for t, ids in zip(texts, encode(texts)))


def test_packing_is_reversible():
    columns = [np.array([0, 1, -5, 1 << 60]), np.arange(4)]
    assert [c.tolist() for c in alignment.unpacked(alignment.packed(*columns))] == [c.tolist() for c in columns]


def test_no_documents(no_docs):
    assert alignment.align_tokens(no_docs, alignment.byte_and_piece_encoders()).count() == 0
