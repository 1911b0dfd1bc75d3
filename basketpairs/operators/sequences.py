"""Sequences in which many customers add products to their carts.

A cart's sequence holds each of its products once, at the time it was first added.
Since no product repeats, a cart that holds the lists `x, m...` and `m..., y` also
holds `x, m..., y`.  Longer lists therefore grow from a cart's shorter ones by a join
on the part they share, and only lists that enough carts hold go on to the next length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketpairs.operators.itemsets import min_order_count
from basketpairs.operators.pairs import pairs_from_items
from basketpairs.workspace import ensure_checkpoint_dir


def frequent_add_sequences(purchases: DataFrame, min_support: float = 0.001, min_orders: int = 3) -> DataFrame:
    """`(items, size, orders, confidence)`: lists of two or more products that many orders add in this order.

    Other products may be added in between.  A list is kept when at least
    `min_orders` orders and a share of `min_support` of all orders hold it.
    `confidence` is the share of orders with all but the last product in
    which the last one follows.  Products added at the same time go by id;
    repeated rows and later re-adds change nothing.
    """
    ensure_checkpoint_dir(purchases.sparkSession)
    added = purchases.groupBy("order_id", "product_id").agg(F.min("added_at").alias("first_added")).checkpoint()
    least = max(min_orders, min_order_count(added.select("order_id").distinct().count(), min_support))
    enough = F.col("orders") >= least
    singles = added.groupBy("product_id").agg(F.count("*").alias("orders")).where(enough).checkpoint()
    # Pairs are formed in ascending order, and here that is the order of adding.
    steps = added.join(singles, "product_id", "left_semi").select("order_id", F.struct("first_added", "product_id").alias("product_id"))
    held = pairs_from_items(steps).select("order_id", F.array("product1_id.product_id", "product2_id.product_id").alias("items"))
    levels = [singles.select(F.array("product_id").alias("items"), "orders")]
    while True:
        counts = held.groupBy("items").agg(F.count("*").alias("orders")).where(enough).checkpoint()
        if counts.isEmpty():
            break
        levels.append(counts)
        held = held.join(counts, "items", "left_semi").checkpoint()
        size = len(levels)
        starts = held.select("order_id", F.col("items")[0].alias("x"), F.slice("items", 2, size - 1).alias("shared"))
        ends = held.select("order_id", F.slice("items", 1, size - 1).alias("shared"), F.element_at("items", -1).alias("y"))
        held = starts.join(ends, ["order_id", "shared"]).select("order_id", F.concat(F.array("x"), "shared", F.array("y")).alias("items"))
        # Without its second product a list must be frequent as well.
        held = held.join(counts.select(F.col("items").alias("without")), F.concat(F.slice("items", 1, 1), F.slice("items", 3, size)) == F.col("without"), "left_semi")
    every = reduce(DataFrame.unionByName, levels)
    heads = every.select(F.col("items").alias("head"), F.col("orders").alias("head_orders"))
    lists = every.where(F.size("items") > 1).join(heads, F.slice("items", 1, F.size("items") - 1) == F.col("head"))
    return lists.select("items", F.size("items").alias("size"), "orders", (F.col("orders") / F.col("head_orders")).alias("confidence"))
