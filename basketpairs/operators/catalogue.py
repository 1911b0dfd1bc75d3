"""Purchases seen through the product catalogue: categories, prices and recommendations.

The catalogue is a table `(product_id, category, price_cents)` with one row per
listed product.  It is joined to distinct items, not to raw purchase rows, and
the planner broadcasts it where its size allows.  A null category is no category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketpairs.operators.baskets import distinct_items
from basketpairs.operators.measures import order_total, orders_per_product
from basketpairs.operators.pairs import co_purchase_counts, symmetric_counts
from basketpairs.operators.ranking import top_k_by
from basketpairs.operators.scalars import with_scalars


def category_rules(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Support, confidence and lift of every ordered pair of categories that an order holds together.

    Support and lift refer to all orders, also those without a known category.
    """
    items = distinct_items(purchases)
    categories = products.where("category IS NOT NULL").select("product_id", "category")
    held = items.join(categories, "product_id").select("order_id", F.col("category").alias("product_id")).distinct()
    n = orders_per_product(held)
    rules = symmetric_counts(co_purchase_counts(held)).select(
        F.col("product_id").alias("antecedent"), F.col("partner_id").alias("consequent"), F.col("co_purchase_count").alias("orders")
    )
    rules = rules.join(n.select(F.col("product_id").alias("antecedent"), F.col("orders").alias("n_x")), "antecedent")
    rules = rules.join(n.select(F.col("product_id").alias("consequent"), F.col("orders").alias("n_y")), "consequent")
    both, total = F.col("orders").cast("double"), F.col("total_orders")
    return with_scalars(rules, order_total(items)).select(
        "antecedent",
        "consequent",
        "orders",
        (both / total).alias("support"),
        (both / F.col("n_x")).alias("confidence"),
        (both * total / (F.col("n_x").cast("double") * F.col("n_y"))).alias("lift"),
    )


def attached_value(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """`(product_id, orders, attached_cents, mean_attached_cents)`: the value of the other products in each product's orders.

    Every order is summed once; a product's own price is then taken off, so no
    pairs are formed.  Unknown prices count 0.
    """
    prices = products.select("product_id", "price_cents")
    priced = distinct_items(purchases).join(prices, "product_id", "left").withColumn("price_cents", F.coalesce("price_cents", F.lit(0)))
    baskets = priced.groupBy("order_id").agg(F.sum("price_cents").alias("basket_cents"))
    others = priced.join(baskets, "order_id").select("product_id", (F.col("basket_cents") - F.col("price_cents")).alias("other_cents"))
    sums = others.groupBy("product_id").agg(F.count("*").alias("orders"), F.sum("other_cents").cast("long").alias("attached_cents"))
    return sums.withColumn("mean_attached_cents", F.col("attached_cents").cast("double") / F.col("orders"))


#: Baskets that two products must share to be recommended together; fewer may be chance.
MIN_SHARED_BASKETS = 3


def recommendations(purchases: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """`(product_id, rank, recommended_id, source, orders)`: up to `k` other products for every listed one.

    Products that share at least `MIN_SHARED_BASKETS` orders come first, by shared
    orders; then best sellers of the same category.  Ties go to the smaller id.  Only listed products take part.
    """
    listed = products.select("product_id", "category")
    items = distinct_items(purchases).join(listed.select("product_id"), "product_id", "left_semi")
    partners = symmetric_counts(co_purchase_counts(items)).select("product_id", F.col("partner_id").alias("recommended_id"), F.col("co_purchase_count").alias("orders")).where(F.col("orders") >= MIN_SHARED_BASKETS)
    best_first = [F.desc("orders"), F.asc("recommended_id")]
    together = top_k_by(partners, "product_id", best_first, k).drop("rank").withColumn("source", F.lit("together"))

    sellers = orders_per_product(items).join(listed.where("category IS NOT NULL"), "product_id").select("category", F.col("product_id").alias("recommended_id"), "orders")
    # A list that needs filling holds fewer than k partners; with the product itself, at most k of these drop out.
    best_sellers = top_k_by(sellers, "category", best_first, 2 * k).drop("rank")
    same_category = listed.join(best_sellers, "category").where("product_id <> recommended_id").select("product_id", "recommended_id", "orders")
    fill = same_category.join(together, ["product_id", "recommended_id"], "left_anti").withColumn("source", F.lit("category"))

    ranked = top_k_by(together.unionByName(fill), "product_id", [F.desc("source"), *best_first], k)
    return ranked.select("product_id", "rank", "recommended_id", "source", "orders")


def categories_of_groups(groups: DataFrame, products: DataFrame) -> DataFrame:
    """`(community_id, category, products, share)`: how many of each group's products each category has.

    `groups` holds `(product_id, community_id)`.  Products without a known
    category are counted under a null category.
    """
    counts = groups.join(products.select("product_id", "category"), "product_id", "left").groupBy("community_id", "category").agg(F.count("*").alias("products"))
    sizes = groups.groupBy("community_id").agg(F.count("*").alias("size"))
    return counts.join(sizes, "community_id").select("community_id", "category", "products", (F.col("products").cast("double") / F.col("size")).alias("share"))
