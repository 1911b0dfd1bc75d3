"""Laws of the pair count on made-up baskets, against a brute-force count in Python."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from basketpairs.operators.pairs import co_purchase_counts, product_pairs


def _random_purchases(seed: int, orders: int = 300, products: int = 40):
    rng = random.Random(seed)
    rows = []
    for o in range(orders):
        k = rng.choice([1, 1, 2, 3, 5, 8, 13])
        for _ in range(k):
            p = 0 if rng.random() < 0.3 else rng.randrange(products)  # product 0 is the hot one
            rows.append((o, p))
            if rng.random() < 0.1:
                rows.append((o, p))  # a repeated row
    wide = 10_000
    rows += [(wide, p) for p in range(products)]  # one order holding every product
    rows += [(wide + 1, -p) for p in range(5)]  # zero and negative ids
    return rows


def _brute_force(rows):
    baskets: dict[int, set[int]] = {}
    for o, p in rows:
        baskets.setdefault(o, set()).add(p)
    counts = Counter()
    for items in baskets.values():
        for a, b in itertools.combinations(sorted(items), 2):
            counts[(a, b)] += 1
    return counts, baskets


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("wide", [1000, 4])
def test_counts_equal_brute_force(spark, seed, wide):
    rows = _random_purchases(seed)
    df = spark.createDataFrame(rows, "order_id LONG, product_id LONG")
    got = {(r[0], r[1]): r[2] for r in co_purchase_counts(df, wide_basket=wide, block_size=3).collect()}
    want, baskets = _brute_force(rows)
    assert got == dict(want)
    assert sum(got.values()) == sum(len(b) * (len(b) - 1) // 2 for b in baskets.values())


def test_duplicating_and_shuffling_changes_nothing(spark):
    rows = _random_purchases(7)
    base = co_purchase_counts(spark.createDataFrame(rows, "order_id LONG, product_id LONG"))
    shuffled = rows * 2
    random.Random(0).shuffle(shuffled)
    other = co_purchase_counts(spark.createDataFrame(shuffled, "order_id LONG, product_id LONG").repartition(5))
    assert sorted(base.collect()) == sorted(other.collect())


def test_counts_add_over_disjoint_orders(spark):
    rows = _random_purchases(9)
    df = spark.createDataFrame(rows, "order_id LONG, product_id LONG")
    whole = co_purchase_counts(df)
    halves = co_purchase_counts(df.where("order_id % 2 = 0")).unionByName(co_purchase_counts(df.where("order_id % 2 = 1")))
    summed = halves.groupBy("product1_id", "product2_id").agg(F.sum("co_purchase_count").alias("co_purchase_count"))
    assert sorted(whole.collect()) == sorted(summed.select(whole.columns).collect())


def test_pairs_are_oriented_and_unique_per_order(spark):
    rows = _random_purchases(4)
    pairs = product_pairs(spark.createDataFrame(rows, "order_id LONG, product_id LONG"), wide_basket=4, block_size=2)
    assert pairs.where("product1_id >= product2_id").count() == 0
    assert pairs.count() == pairs.distinct().count()


def test_small_baskets_are_expanded_in_many_tasks(spark):
    purchases = spark.createDataFrame([(o, p) for o in range(200) for p in range(5)], "order_id long, product_id long")
    tasks = product_pairs(purchases).select(F.spark_partition_id().alias("task")).distinct().count()
    assert tasks == int(spark.conf.get("spark.sql.shuffle.partitions"))
