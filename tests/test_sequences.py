"""Add sequences and similar past orders equal plain searches over made-up orders."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest
from basketpairs.operators.sequences import frequent_add_sequences

START = dt.datetime(2026, 10, 1, 9)
SCHEMA = "order_id long, product_id long, added_at timestamp"


def made_up_orders(seed: int, products: int, widest: int) -> dict[int, dict[int, dt.datetime]]:
    """When each order first added each product; many times are equal, and some orders repeat others."""
    rng, orders = random.Random(seed), {}
    for order in rng.sample(range(1000), 90):
        old = rng.choice(list(orders.values())) if orders and rng.random() < 0.5 else {}
        basket = {*old, *rng.sample(range(products), rng.randint(0, 2))} if old else set(rng.sample(range(products), rng.randint(1, widest)))
        day = rng.randint(0, 4)
        orders[order] = {p: START + dt.timedelta(days=day, minutes=rng.randint(0, 5)) for p in basket}
    return orders


def purchase_rows(orders) -> list[tuple]:
    """Each product at its first time, some of them again later."""
    return [(o, p, t + dt.timedelta(hours=k)) for o, basket in orders.items() for p, t in basket.items() for k in range(1 + p % 2)]


def test_sequences_equal_a_search_of_every_list(spark):
    orders = made_up_orders(4, products=12, widest=6)
    held = Counter()
    for basket in orders.values():
        sequence = sorted(basket, key=lambda p: (basket[p], p))
        held.update(c for k in range(1, len(sequence) + 1) for c in combinations(sequence, k))
    expected = {c: (len(c), n, n / held[c[:-1]]) for c, n in held.items() if len(c) > 1 and n >= 3}
    assert max(map(len, expected)) > 3
    got = frequent_add_sequences(spark.createDataFrame(purchase_rows(orders), SCHEMA)).collect()
    assert {tuple(r["items"]): (r["size"], r["orders"], r["confidence"]) for r in got} == expected
    assert len(got) == len(expected)
