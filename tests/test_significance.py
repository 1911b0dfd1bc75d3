"""Pairs above chance equal exact fractions and a plain ranking over made-up orders."""

from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from basketpairs.operators.significance import log10_overlap_chance, significant_pairs


def exact_chance(c: int, a: int, b: int, n: int) -> Fraction:
    return Fraction(sum(math.comb(a, x) * math.comb(n - a, b - x) for x in range(c, min(a, b) + 1)), math.comb(n, b))


def log10(p: Fraction) -> float:
    return math.log10(p.numerator) - math.log10(p.denominator)


def test_chances_equal_exact_fractions():
    rng, cases = random.Random(1), [(1, 1, 1, 2), (40, 40, 40, 900), (300, 300, 700, 1000), (2, 2, 999, 1000), (900, 2000, 2000, 5000)]
    while len(cases) < 300:
        n = rng.choice([5, 30, 400, 3000])
        a, b = rng.randint(1, n - 1), rng.randint(1, n - 1)
        if a * b // n < min(a, b):
            cases.append((rng.randint(a * b // n + 1, min(a, b)), a, b, n))
    found = log10_overlap_chance(*np.array(cases).T)
    assert found == pytest.approx([log10(exact_chance(*case)) for case in cases], rel=1e-10, abs=1e-11)


@pytest.mark.parametrize("planted", [0, 12])
def test_kept_pairs_equal_a_plain_ranking(spark, planted):
    """Made-up orders: random baskets, with two products that are always bought together in some."""
    rng = random.Random(8)
    baskets = [set(rng.sample(range(30), rng.randint(1, 5))) | ({90, 91} if k < planted else set()) | ({1, 2} if k < 2 * planted else set()) for k in range(250)]
    rows = [(k, p) for k, basket in enumerate(baskets) for p in basket for _ in range(1 + p % 2)]
    n = Counter(p for basket in baskets for p in basket)
    shared = Counter(pair for basket in baskets for pair in combinations(sorted(basket), 2))
    chances = {pair: exact_chance(shared[pair], n[pair[0]], n[pair[1]], len(baskets)) for pair in combinations(sorted(n), 2)}
    ranked = sorted(chances.values())
    last = max((k for k, p in enumerate(ranked, 1) if p <= Fraction(k, 20 * len(ranked))), default=0)
    expected = {pair: (shared[pair], log10(p)) for pair, p in chances.items() if p <= Fraction(last, 20 * len(ranked))}
    got = significant_pairs(spark.createDataFrame(rows, "order_id long, product_id long")).collect()
    assert len(expected) >= bool(planted)
    assert {(r[0], r[1]): r["co_purchase_count"] for r in got} == {pair: c for pair, (c, _) in expected.items()}
    for r in got:
        assert r["log10_p"] == pytest.approx(expected[r[0], r[1]][1])
        assert r["expected_orders"] == pytest.approx(n[r[0]] * n[r[1]] / len(baskets))


def test_no_purchases_give_no_pairs(spark):
    assert significant_pairs(spark.createDataFrame([], "order_id long, product_id long")).count() == 0
