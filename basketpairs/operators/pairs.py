"""Pair expansion and co-purchase counts.

For an order with k distinct products, its k(k-1)/2 unordered pairs are
emitted with `product1_id < product2_id`; the count of a pair is the number
of orders whose basket holds both.

Two expansion paths share the work:

* Narrow baskets (k <= `wide_basket`) are expanded in place with two chained
  generators, `posexplode` then `explode(slice(...))`, which stream the pairs
  without building a k(k-1)/2 array.
* Wide baskets are split into hash blocks of about `block_size` products.
  Each product is copied once per block pair it belongs to, and a join on
  `(order, block_a, block_b)` emits the pairs.  The quadratic work of one
  wide order is then spread over many tasks instead of one.

The count is a plain `groupBy().count()`, which Spark aggregates partially
on the map side, so a pair seen in millions of orders still moves only one
partial count per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketpairs.functions.hashing import bucket_hash
from basketpairs.operators.baskets import canonical_baskets, distinct_items, spread_groups

# Baskets with more distinct products than this are expanded by blocks.
WIDE_BASKET = 1000
# Target number of products per block of a wide basket.
BLOCK_SIZE = 500

PAIR_COLUMNS = ("product1_id", "product2_id")


def _narrow_pairs(baskets: DataFrame, keys: Sequence[str]) -> DataFrame:
    with_pos = baskets.select(*keys, "products", F.posexplode("products").alias("pos", "product1_id"))
    return with_pos.select(
        *keys,
        "product1_id",
        F.explode(F.slice("products", F.col("pos") + 2, F.size("products"))).alias("product2_id"),
    )


def _wide_pairs(baskets: DataFrame, keys: Sequence[str], block_size: int) -> DataFrame:
    items = baskets.select(
        *keys,
        F.explode("products").alias("product_id"),
        F.ceil(F.size("products") / F.lit(block_size)).cast("long").alias("blocks"),
    ).withColumn("block", bucket_hash("product_id", buckets=F.col("blocks"), seed=17))
    # A product of block b joins the block pairs (b, b..blocks-1) on the left
    # and (0..b, b) on the right, so each unordered pair meets exactly once.
    left = items.select(
        *keys,
        F.col("product_id").alias("left_id"),
        F.col("block").alias("block_a"),
        F.explode(F.sequence(F.col("block"), F.col("blocks") - 1)).alias("block_b"),
    )
    right = items.select(
        *keys,
        F.col("product_id").alias("right_id"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("block"))).alias("block_a"),
        F.col("block").alias("block_b"),
    )
    # A sort-merge join shuffles both sides on the block pair, which is what
    # spreads one wide order over many tasks; a broadcast join would leave
    # all of its pairs in the task that holds the basket.
    met = [*keys, "block_a", "block_b"]
    joined = spread_groups(left, met).join(spread_groups(right, met).hint("merge"), met).where(
        (F.col("block_a") < F.col("block_b")) | (F.col("left_id") < F.col("right_id"))
    )
    return joined.select(
        *keys,
        F.least("left_id", "right_id").alias("product1_id"),
        F.greatest("left_id", "right_id").alias("product2_id"),
    )


def pairs_from_baskets(
    baskets: DataFrame,
    keys: Sequence[str] = ("order_id",),
    wide_basket: int = WIDE_BASKET,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Pairs `(keys..., product1_id, product2_id)` from canonical baskets `(keys..., products)`."""
    size = F.size("products")
    narrow = _narrow_pairs(baskets.where(size <= wide_basket), keys)
    wide = _wide_pairs(baskets.where(size > wide_basket), keys, block_size)
    return narrow.unionByName(wide)


def pairs_from_items(
    items: DataFrame,
    keys: Sequence[str] = ("order_id",),
    wide_basket: int = WIDE_BASKET,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Pairs `(keys..., product1_id, product2_id)` from distinct items `(keys..., product_id)`."""
    return pairs_from_baskets(canonical_baskets(spread_groups(items, keys), keys), keys, wide_basket, block_size)


def pairs_with_new_items(items: DataFrame, keys: Sequence[str] = ("order_id",), block_size: int = BLOCK_SIZE) -> DataFrame:
    """Pairs `(keys..., product1_id, product2_id)` that new products form with each other and with earlier ones.

    `items` holds whole baskets as `(keys..., product_id, is_new, n_products)`, `n_products` being the
    basket's size.  Blocks of products meet as in a wide basket, so one large order is spread over tasks.
    """
    blocks = F.greatest(F.lit(1), F.ceil(F.col("n_products") / F.lit(block_size))).cast("long")
    placed = items.select(*keys, "product_id", "is_new", blocks.alias("blocks")).withColumn(
        "block", bucket_hash("product_id", buckets=F.col("blocks"), seed=17)
    )
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    new = placed.where("is_new").select(*keys, F.col("product_id").alias("new_id"), F.col("block").alias("block_a"), every_block.alias("block_b"))
    other = placed.select(*keys, F.col("product_id").alias("other_id"), F.col("is_new").alias("both_new"), F.col("block").alias("block_b"), every_block.alias("block_a"))
    met = [*keys, "block_a", "block_b"]
    joined = spread_groups(new, met).join(spread_groups(other, met).hint("merge"), met).where(~F.col("both_new") | (F.col("new_id") < F.col("other_id")))
    return joined.select(*keys, F.least("new_id", "other_id").alias("product1_id"), F.greatest("new_id", "other_id").alias("product2_id"))


def product_pairs(
    purchases: DataFrame,
    keys: Sequence[str] = ("order_id",),
    wide_basket: int = WIDE_BASKET,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """One row per order and unordered pair of its distinct products, `product1_id < product2_id`.

    Orders with one distinct product give no rows; repeats add none.  Extra
    `keys` must be functions of the order (for example its day).
    """
    return pairs_from_items(distinct_items(purchases, keys), keys, wide_basket, block_size)


def count_pairs(pairs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """`(keys..., product1_id, product2_id, co_purchase_count)` from pair occurrences."""
    return pairs.groupBy(*keys, *PAIR_COLUMNS).agg(F.count("*").alias("co_purchase_count"))


def co_purchase_counts(
    purchases: DataFrame, wide_basket: int = WIDE_BASKET, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """For every pair of products bought together, the number of orders holding both.

    Input: purchases `(order_id, product_id)` without null ids.  Output:
    `(product1_id, product2_id, co_purchase_count)`, one row per pair seen.
    """
    return count_pairs(product_pairs(purchases, wide_basket=wide_basket, block_size=block_size))


def symmetric_counts(counts: DataFrame) -> DataFrame:
    """Both orientations of each pair: `(product_id, partner_id, co_purchase_count)`."""
    forward = counts.select(
        F.col("product1_id").alias("product_id"), F.col("product2_id").alias("partner_id"), "co_purchase_count"
    )
    backward = counts.select(
        F.col("product2_id").alias("product_id"), F.col("product1_id").alias("partner_id"), "co_purchase_count"
    )
    return forward.unionByName(backward)
