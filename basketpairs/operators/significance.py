"""Pairs of products bought together more often than chance explains.

If two products were bought independently, the orders holding both would follow
a hypergeometric distribution.  A pair's p-value is the chance of at least as many
shared orders as were seen.  The Benjamini-Hochberg procedure then keeps the pairs
whose expected share of false discoveries stays below a given rate, counted over all
pairs of bought products, also those never bought together.

The procedure needs the rank of a p-value among all others.  No global sort is
made: starting from the rate itself, the limit is lowered to `rate * kept / pairs`
until the number of kept pairs no longer changes, which is its largest solution.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketpairs.operators.baskets import distinct_items
from basketpairs.operators.measures import orders_per_product
from basketpairs.operators.pairs import co_purchase_counts
from basketpairs.workspace import new_work_folder

#: What Stirling's formula lacks of log(n!) for n below 16; a series gives the rest.
_SMALL_ERRORS = np.array([0.0] + [math.lgamma(n + 1) - (n + 0.5) * math.log(n) + n - 0.5 * math.log(2 * math.pi) for n in range(1, 16)])


def _stirling_error(n: np.ndarray) -> np.ndarray:
    m = np.maximum(n, 16.0)
    series = (1 / 12 - (1 / 360 - (1 / 1260 - 1 / (1680 * m * m)) / (m * m)) / (m * m)) / m
    return np.where(n < 16, _SMALL_ERRORS[np.minimum(n, 15).astype(int)], series)


def _log_binomial(x: np.ndarray, n: np.ndarray, q: np.ndarray) -> np.ndarray:
    """log of the chance of `x` successes in `n` trials, from the distance to the mean, so that large counts lose no digits."""

    def distance(seen: np.ndarray, mean: np.ndarray) -> np.ndarray:
        t = (seen - mean) / mean
        return mean * ((1 + t) * np.log1p(t) - t)

    inner = (x > 0) & (x < n)
    y, m = np.where(inner, x, 1.0), np.where(inner, n, 2.0)
    logs = _stirling_error(m) - _stirling_error(y) - _stirling_error(m - y) - distance(y, m * q) - distance(m - y, m * (1 - q))
    return np.where(inner, logs + 0.5 * np.log(m / (2 * np.pi * y * (m - y))), np.where(x > 0, n * np.log(q), n * np.log1p(-q)))


def log10_overlap_chance(shared: np.ndarray, orders1: np.ndarray, orders2: np.ndarray, total: np.ndarray) -> np.ndarray:
    """log10 of the chance that random sets of `orders1` and `orders2` out of `total` orders share at least `shared`.

    `shared` must exceed the expected number; the terms of the sum then fall from the first one on.
    """
    c, a, b, n = (np.asarray(x, np.float64) for x in (shared, np.minimum(orders1, orders2), np.maximum(orders1, orders2), total))
    q = b / n
    first = _log_binomial(c, a, q) + _log_binomial(b - c, n - a, q) - _log_binomial(b, n, q)
    sums, terms, step, open_rows = np.ones(len(c)), np.ones(len(c)), 0, np.arange(len(c))
    while len(open_rows):
        x, i = c[open_rows] + step, open_rows
        terms[i] *= (a[i] - x) * (b[i] - x) / ((x + 1) * (n[i] - a[i] - b[i] + x + 1))
        sums[i] += terms[i]
        open_rows, step = i[terms[i] > 1e-17 * sums[i]], step + 1
    return (first + np.log(sums)) / math.log(10)


def significant_pairs(purchases: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """`(product1_id, product2_id, co_purchase_count, expected_orders, log10_p)`: the pairs that chance does not explain.

    `false_discovery_rate` must be below 0.5.  Repeated rows change nothing; without purchases there is no row.
    """
    spark, items = purchases.sparkSession, distinct_items(purchases)
    total = items.agg(F.count_distinct("order_id")).first()[0]
    n = orders_per_product(items)
    products = n.count()
    all_pairs = products * (products - 1) // 2

    @F.pandas_udf("double")
    def chance(shared: pd.Series, orders1: pd.Series, orders2: pd.Series) -> pd.Series:
        return pd.Series(log10_overlap_chance(shared.to_numpy(), orders1.to_numpy(), orders2.to_numpy(), np.full(len(shared), total)))

    side = lambda k: n.select(F.col("product_id").alias(f"product{k}_id"), F.col("orders").alias(f"orders{k}"))
    expected = F.col("orders1").cast("double") * F.col("orders2") / F.lit(float(max(total, 1)))
    # A pair in no more orders than expected has a p-value of at least one half.
    above = co_purchase_counts(purchases).join(side(1), "product1_id").join(side(2), "product2_id").withColumn("expected_orders", expected).where("co_purchase_count > expected_orders")
    rated = above.select("product1_id", "product2_id", "co_purchase_count", "expected_orders", chance("co_purchase_count", "orders1", "orders2").alias("log10_p"))
    path = new_work_folder(spark, "pair-chances")
    rated.where(F.col("log10_p") <= math.log10(false_discovery_rate)).write.parquet(path)
    rated = spark.read.schema(rated.schema).parquet(path)

    kept, last = rated, all_pairs
    while last:
        kept = rated.where(F.col("log10_p") <= math.log10(false_discovery_rate * last / all_pairs))
        now = kept.count()
        if now == last:
            break
        last = now
    return kept if last else rated.limit(0)
