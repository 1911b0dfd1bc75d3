"""Graph algorithms and frequent sets against brute-force versions on small made-up graphs and baskets."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from basketpairs.operators.itemsets import association_rules, frequent_itemsets, frequent_triples


def _edges(spark, pairs):
    rows = [(a, b, w) for a, b, w in pairs] + [(b, a, w) for a, b, w in pairs]
    return spark.createDataFrame(rows, "src LONG, dst LONG, weight LONG")


def _random_graph(seed: int, nodes: int = 40, edges: int = 70):
    rng = random.Random(seed)
    seen = {}
    while len(seen) < edges:
        a, b = rng.sample(range(nodes), 2)
        seen[(min(a, b), max(a, b))] = rng.randint(1, 5)
    # a hub joined to many nodes, and a separate path component
    for v in range(1, nodes, 3):
        seen[(0, v)] = 2
    for v in range(100, 110):
        seen[(v, v + 1)] = 1
    return [(a, b, w) for (a, b), w in seen.items()]


def _baskets(seed: int):
    rng = random.Random(seed)
    rows = []
    for o in range(400):
        items = {rng.randrange(30) for _ in range(rng.choice([1, 2, 3, 4, 6]))}
        if rng.random() < 0.2:
            items |= {1, 2, 3}  # a group often bought together
        rows += [(o, p) for p in items] + [(o, next(iter(items)))]  # one repeated row per order
    rows += [(9999, p) for p in range(30)]  # one wide order
    return rows


def _brute_sets(rows, min_count):
    baskets: dict[int, set[int]] = {}
    for o, p in rows:
        baskets.setdefault(o, set()).add(p)
    counts = Counter()
    for items in baskets.values():
        for size in range(1, 4):
            for s in itertools.combinations(sorted(items), size):
                counts[s] += 1
    return {s: c for s, c in counts.items() if c >= min_count}, len(baskets)


def test_frequent_triples_match_brute_force(spark):
    rows = _baskets(1)
    df = spark.createDataFrame(rows, "order_id LONG, product_id LONG")
    got = {(r[0], r[1], r[2]): r[3] for r in frequent_triples(df, 3).collect()}
    want, _ = _brute_sets(rows, 3)
    assert got == {s: c for s, c in want.items() if len(s) == 3}


def test_frequent_itemsets_and_rules_match_brute_force(spark):
    rows = _baskets(2)
    df = spark.createDataFrame(rows, "order_id LONG, product_id LONG")
    sets, total = frequent_itemsets(df, 0.05)
    m = -(-total * 5 // 100)
    got = {tuple(r["items"]): r["orders"] for r in sets.collect()}
    want_all, n = _brute_sets(rows, m)
    assert total == n
    assert {s: c for s, c in got.items() if len(s) <= 3} == want_all
    rules = association_rules(sets, total, 0.1).collect()
    for r in rules:
        s = tuple(sorted(list(r.antecedent) + [r.consequent]))
        assert r.orders == got[s]
        assert r.confidence == pytest.approx(got[s] / got[tuple(r.antecedent)])
        assert r.lift == pytest.approx(r.confidence * total / got[(r.consequent,)])
        assert r.confidence >= 0.1
