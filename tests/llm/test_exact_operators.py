"""Operators with exact results equal brute force over made-up documents, odd ones included."""

from __future__ import annotations

import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketpairs.llm import brown_lm, decontaminate, quality, simhash, suffix_array, suffix_tree
from tests.llm import brute


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def test_near_duplicates(docs, rows):
    got = by_id(simhash.near_duplicates(docs))
    fps = [brute.fingerprint(t) for _, t, *_ in rows]
    roots = brute.components(fps, 3)
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in got.items()} == {row[0]: (f"{f:016x}", rows[k][0]) for row, f, k in zip(rows, fps, roots)}


@pytest.mark.parametrize("max_group", [10, 2000])
def test_links_connect_all_near_fingerprints(spark, max_group):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(40)]
    fps = sorted({c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for c in centres for _ in range(12)})
    signed = [simhash._signed(f) for f in fps]
    links = simhash.fingerprint_links(spark.createDataFrame([(f,) for f in signed], "fp long"), max_group=max_group).collect()
    root, old = {f: f for f in signed}, None
    while root != old:
        old = dict(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    places = brute.components(fps, 3)
    same = lambda groups: {frozenset(k for k, g in enumerate(groups) if g == x) for x in set(groups)}
    assert same([root[f] for f in signed]) == same(places)


def test_masks_catch_every_pair_within_the_distance():
    rng = np.random.default_rng(1)
    sample = rng.integers(0, 1 << 63, 500).astype(np.uint64)
    for total in (10**3, 10**9):
        masks = simhash.search_masks(sample, total)
        for _ in range(300):
            differ = sum(1 << int(b) for b in rng.choice(64, 3, replace=False))
            assert any(m & differ == 0 for m in masks)


def test_quality_counts(docs, rows):
    got = by_id(quality.rate_quality(docs))
    for doc_id, text, *_ in rows:
        w, lines = brute.words(text), [x for x in (text or "").split("\n") if brute.words(x)]
        r = got[doc_id]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), brute.repeated_words(text))
        assert r["n_symbols"] == sum(c in "#*$%&|<>" for c in text or "")
        assert not (r["kept"] and r["base_failed"])


def test_contamination(spark, docs, rows, benchmark_rows):
    benchmark = spark.createDataFrame(benchmark_rows, "item_id long, text string")
    got = by_id(decontaminate.contamination(docs, benchmark))
    for doc_id, text, *_ in rows:
        r = got[doc_id]
        assert (r["n_words"], r["n_hit"], r["item_ids"]) == brute.benchmark_hits(text, benchmark_rows, 10)


def test_proximity_finds_scattered_words(spark):
    docs = spark.createDataFrame([(1, "red x blue y z green"), (2, "red " + "x " * 30 + "blue green"), (3, "green blue red")], "doc_id long, text string")
    windows = decontaminate.benchmark_windows(spark.createDataFrame([(1, "red blue green")], "item_id long, text string"))
    index = decontaminate.positional_index(docs, spark.createDataFrame([("red",), ("blue",), ("green",)], "term string"))
    assert {r["doc_id"] for r in decontaminate.proximity_matches(windows, index, slop=4).collect()} == {1, 3}


def test_repeated_byte_strings_are_removed(docs, rows):
    got = by_id(suffix_array.remove_repeated_passages(docs))
    texts = [(t or "").encode() for _, t, *_ in rows]
    for (doc_id, *_), text, gone in zip(rows, texts, brute.repeated_bytes(texts, 200)):
        r = got[doc_id]
        assert bytes(r["kept"]) == bytes(b for k, b in enumerate(text) if k not in gone)
        assert (r["n_units"], r["n_removed"], r["n_spans"]) == (len(text), len(gone), brute.runs(gone))


@pytest.mark.parametrize("shard_bytes", [40, 10**6])
def test_shards_merge_to_the_same_strings(shard_bytes):
    rng = random.Random(9)
    pieces = ["".join(rng.choices("ab\0", k=rng.randint(5, 60))).encode() for _ in range(30)]
    got = suffix_array.repeated_strings(pieces, np.ones(30, np.int64), length=8, shard_bytes=shard_bytes)
    every = [p[k : k + 8] for p in pieces for k in range(len(p) - 7)]
    assert [list(x) for x in got] == [[every.count(p[k : k + 8]) > 1 for k in range(len(p) - 7)] for p in pieces]


def test_passages_of_earlier_documents_are_removed(docs, rows):
    got = by_id(suffix_tree.remove_earlier_passages(docs))
    gone = brute.earlier_words({r[0]: r[1] for r in rows}, 13)
    for doc_id, text, *_ in rows:
        kept = " ".join(w for k, w in enumerate(brute.words(text)) if k not in gone[doc_id])
        assert (bytes(got[doc_id]["kept"]).decode(), got[doc_id]["n_removed"]) == (kept, len(gone[doc_id]))


def test_prefix_groups_hold_all_suffixes():
    suffixes = np.random.default_rng(2).integers(0, 3, (500, 6))
    groups = list(suffix_tree.prefix_groups(suffixes, most=20))
    assert sorted(k for rows, _ in groups for k in rows) == list(range(500))
    assert all((suffixes[rows][:, :d] == suffixes[rows[0], :d]).all() and (len(rows) <= 20 or d == 6) for rows, d in groups)


@pytest.mark.parametrize("most", [7, 10**6])
def test_maximal_repeats_equal_a_search_of_every_passage(most):
    rng = random.Random(12)
    pieces = sorted({" ".join(rng.choices("ab", [3, 1], k=rng.randint(1, 9))) for _ in range(60)})
    copies, ids = [rng.randint(1, 2) for _ in pieces], rng.sample(range(1000), len(pieces))
    expected = brute.maximal_repeats([p.split() for p in pieces], copies, ids, 3)
    places = [(p, k) for p, text in enumerate(pieces) for k in range(len(text.split()) - 2)]
    got = {}
    for r in suffix_tree.maximal_repeats([p.encode() for p in pieces], np.array(copies), np.array(ids), size=3, most=most):
        for suffix, n, first in zip(r.suffix.tolist(), r.occurrences.tolist(), r.first_id.tolist()):
            p, k = places[suffix]
            got.setdefault((tuple(pieces[p].split()[k : k + r.length]), n, first), []).append((p, k))
    assert {key: sorted(where) for key, where in got.items()} == expected


def test_base_scores_and_class_model(docs, rows):
    got = by_id(brown_lm.score_texts(docs, docs))
    for (doc_id, *_), score in zip(rows, brute.base_scores([t for _, t, *_ in rows])):
        assert got[doc_id]["base_score"] == pytest.approx(score)
        assert got[doc_id]["score"] < 0


def test_classes_follow_the_words_before():
    pairs = np.zeros((40, 40))
    pairs[:20, 20:] = pairs[20:, :20] = np.random.default_rng(0).integers(5, 50, (20, 20))
    own = brown_lm.exchange_classes(pairs, classes=2)
    assert len(set(own[:20])) == len(set(own[20:])) == 1 and own[0] != own[20]


@pytest.mark.parametrize("frequent", [6000, 3])
def test_words_get_the_class_of_their_neighbours(spark, frequent):
    """Made-up texts: nouns follow articles and verbs follow nouns, and no ending tells which is which."""
    rng = random.Random(6)
    nouns, verbs = ([f"{kind}{k}" for k in range(3000)] for kind in "nv")
    texts = [" ".join(f"the {rng.choice(nouns)} {rng.choice(verbs)} now" for _ in range(40)) for _ in range(500)]
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    tokens = [["\n", *t.split(), "\n"] for t in texts]
    often = Counter(w for t in tokens for w in t[1:])
    listed = [b"\n", b"the", b"now", *(w.encode() for w, _ in often.most_common() if w[1:].isdigit())]
    listed = listed[:frequent]
    first = np.concatenate([[3, 1, 2], 8 + np.array([crc32(w) % 2 for w in listed[3:]], int), 8 + np.arange(brown_lm.ENDING_GROUPS) % 2]).astype(int)
    number = {w.decode(): k for k, w in enumerate(listed)}
    code = lambda w: number.get(w, len(listed) + crc32(w.encode()[-3:]) % brown_lm.ENDING_GROUPS)
    start, head = np.zeros((brown_lm.CLASSES,) * 2), np.zeros((3, 3))
    for t in tokens:
        for a, b in zip(t, t[1:]):
            start[first[code(a)], first[code(b)]] += 1
            if max(code(a), code(b)) < 3:
                head[code(a), code(b)] += 1
    neighbours = brown_lm.word_neighbours(docs, listed, 3).cache()
    classes, known, table = brown_lm.exchange_all(neighbours, first, start, head)
    own = {r["id"]: r["own"] for r in classes.collect()}
    ids = dict(zip(often, brown_lm.word_ids([w.encode() for w in often]).tolist()))
    of = lambda group: {own[ids[w]] for w in group if w in ids}
    assert len(own) == len(often) - 3
    assert table.sum() == pytest.approx(500 * 161)
    if frequent > 3:
        assert not of(nouns) & of(verbs)
        own |= {ids[w.decode()]: int(c) for w, c in zip(listed[:3], known)}
        plain = Counter((own[ids[a]], own[ids[b]]) for t in tokens for a, b in zip(t, t[1:]))
        assert {(a, b): table[a, b] for a, b in np.argwhere(table).tolist()} == plain


@pytest.mark.parametrize("share", [500_000, 50])
def test_class_scores_equal_a_plain_sum_over_tokens(docs, rows, share, monkeypatch):
    """With a share of 50 nearly all words meet their classes in the join."""
    monkeypatch.setattr(brown_lm, "FREQUENT_SHARE", share)
    monkeypatch.setattr(brown_lm, "HEAD_SHARE", 20)
    model = brown_lm.learn_classes(docs.where("doc_id % 2 = 0"))
    words = {bytes(r["word"]): (r["n"], r["own"]) for r in model.words.collect()}
    got = by_id(brown_lm.score_with(docs, model))
    for doc_id, text, *_ in rows:
        assert got[doc_id]["score"] == pytest.approx(brute.class_score(text, words, brown_lm.transition_logs(model.table), brown_lm.DISCOUNT, brown_lm.ENDING_GROUPS))


def test_empty_tables(spark, no_docs):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (
        simhash.near_duplicates(no_docs),
        quality.rate_quality(no_docs),
        decontaminate.contamination(no_docs, benchmark),
        suffix_array.remove_repeated_passages(no_docs),
        suffix_tree.remove_earlier_passages(no_docs),
        brown_lm.score_texts(no_docs, no_docs),
    ):
        assert result.count() == 0


def test_proximity_equals_a_search_of_every_span(spark):
    """Made-up texts over few words, so that terms repeat and windows hold a term several times."""
    rng = random.Random(21)
    texts = [rng.choices("abcdefgh", k=rng.randint(0, 60)) for _ in range(40)]
    items = [rng.choices("abcdefgh", k=5) for _ in range(12)]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    windows = decontaminate.benchmark_windows(spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)], "item_id long, text string"))
    index = decontaminate.positional_index(docs, spark.createDataFrame([(c,) for c in "abcdefgh"], "term string"))
    found = decontaminate.proximity_matches(windows, index, slop=2).join(windows, "window").select("doc_id", F.concat_ws("", "terms").alias("w")).distinct()
    holds = lambda t, w: any(all(t[s : s + 7].count(c) >= w.count(c) for c in w) for s in range(len(t)))
    assert {tuple(r) for r in found.collect()} == {(k, "".join(w)) for k, t in enumerate(texts) for w in items if holds(t, w)}
