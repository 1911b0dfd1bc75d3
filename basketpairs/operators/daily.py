"""Pair counts and product counts by calendar day.

An order's day is the UTC date of its earliest `added_at`.  It is computed
in the same aggregation that gathers the basket, so the day needs no extra
join: distinct items carry their first time, and the basket keeps the
earliest of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketpairs.functions.time import utc_date
from basketpairs.operators.baskets import spread_groups
from basketpairs.operators.pairs import count_pairs, pairs_from_baskets


def dated_baskets(purchases: DataFrame) -> DataFrame:
    """`(order_id, order_date, products)`: canonical baskets with the order's UTC day."""
    items = purchases.groupBy("order_id", "product_id").agg(F.min("added_at").alias("first_at"))
    return spread_groups(items).groupBy("order_id").agg(
        utc_date(F.min("first_at")).alias("order_date"),
        F.sort_array(F.collect_list("product_id")).alias("products"),
    )


def daily_pair_counts(purchases: DataFrame) -> DataFrame:
    """`(order_date, product1_id, product2_id, co_purchase_count)`: pair counts per order day.

    Input: purchases with `added_at` and no null ids.
    """
    pairs = pairs_from_baskets(dated_baskets(purchases), keys=("order_id", "order_date"))
    return count_pairs(pairs, keys=("order_date",))


def product_daily_orders(purchases: DataFrame) -> DataFrame:
    """`(product_id, added_date, orders)`: distinct orders adding each product on each UTC day."""
    dated = purchases.select("order_id", "product_id", utc_date("added_at").alias("added_date"))
    per_order = dated.distinct()
    return per_order.groupBy("product_id", "added_date").agg(F.count("*").alias("orders"))
