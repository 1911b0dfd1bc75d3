"""Baskets: the products of each order.

A purchase table may repeat a product within an order (redelivered rows,
re-added products).  The canonical basket of an order is its set of
distinct products in ascending numeric order; it fixes the orientation of
every pair (`product1_id < product2_id`).

Distinct `(order, product)` items are always formed first, with a shuffle
keyed on both ids.  Repeats are therefore removed map-side and spread
evenly, even when one order or one product carries a large share of the
rows; only distinct items ever reach a per-order step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default partition count: 4 executors x 4 cores x 3 tasks per core.
DEFAULT_ORDER_PARTITIONS = 48


def distinct_items(purchases: DataFrame, keys: Sequence[str] = ("order_id",)) -> DataFrame:
    """One row per distinct `(keys..., product_id)`: each order's distinct products."""
    return purchases.select(*keys, "product_id").distinct()


def partition_by_order(purchases: DataFrame, partitions: int | None = DEFAULT_ORDER_PARTITIONS) -> DataFrame:
    """Hash-partition purchases by order so that every order sits in one partition.

    Rows are unchanged, repeats included.  With `partitions=None` the count
    comes from `spark.sql.shuffle.partitions` and adaptive execution may
    coalesce it.
    """
    if partitions is None:
        return purchases.repartition("order_id")
    return purchases.repartition(partitions, "order_id")


def spread_groups(items: DataFrame, keys: Sequence[str] = ("order_id",)) -> DataFrame:
    """Items dealt by `keys` into `spark.sql.shuffle.partitions` partitions, however small these are.

    Items are small, but the pairs they expand to are not.  Adaptive execution
    would join partitions by the size of the items, and one task would then hold
    the pairs of many groups; it leaves a given number of partitions as it is.
    """
    return items.repartition(int(items.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def order_baskets(purchases: DataFrame) -> DataFrame:
    """Each order's products with repeats kept, sorted ascending: `(order_id, products)`."""
    return purchases.groupBy("order_id").agg(F.sort_array(F.collect_list("product_id")).alias("products"))


def canonical_baskets(items: DataFrame, keys: Sequence[str] = ("order_id",)) -> DataFrame:
    """Canonical baskets from distinct items: `(keys..., products)`, products ascending.

    The collect is partial per map task; an order's array holds its distinct
    products only, so its size is bounded by the product catalogue, not by
    the number of rows the order has.
    """
    return items.groupBy(*keys).agg(F.sort_array(F.collect_list("product_id")).alias("products"))


def basket_distinct(purchases: DataFrame) -> DataFrame:
    """Each order's distinct products, one row per `(order_id, product_id)`."""
    return distinct_items(purchases)


def basket_sorted(purchases: DataFrame) -> DataFrame:
    """Each order's distinct products with their 0-based place in ascending order.

    Returns `(order_id, pos INT, product_id)`; positions run 0..k-1.
    """
    baskets = canonical_baskets(distinct_items(purchases))
    return baskets.select("order_id", F.posexplode("products").alias("pos", "product_id"))


def basket_sizes(items: DataFrame, keys: Sequence[str] = ("order_id",)) -> DataFrame:
    """`(keys..., basket_size)`: the number of distinct products of each order."""
    return items.groupBy(*keys).agg(F.count("*").alias("basket_size"))
