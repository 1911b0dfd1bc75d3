"""Per-product and per-pair measures built on the pair counts.

`n(p)`, the number of orders holding product p, is the denominator of every
pair measure.  It is an aggregate over distinct items, so a hot product is
counted with map-side partial counts like any other.  Joining it to the pair
counts is an equi-join on the product id; adaptive execution broadcasts the
per-product table when its measured size allows and splits skewed
partitions otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketpairs.operators.baskets import basket_sizes, canonical_baskets, distinct_items
from basketpairs.operators.pairs import co_purchase_counts, symmetric_counts
from basketpairs.operators.scalars import one_row, with_scalars


def product_order_counts(purchases: DataFrame) -> DataFrame:
    """`(product_id, order_count, row_count)`: distinct orders and rows naming each product."""
    per_item = purchases.groupBy("order_id", "product_id").agg(F.count("*").alias("rows"))
    return per_item.groupBy("product_id").agg(
        F.count("*").alias("order_count"), F.sum("rows").cast("long").alias("row_count")
    )


def orders_per_product(items: DataFrame) -> DataFrame:
    """`(product_id, orders)`: n(p) from distinct items."""
    return items.groupBy("product_id").agg(F.count("*").alias("orders"))


def order_total(items: DataFrame) -> DataFrame:
    """One row `(total_orders)`: the number of orders, one-product orders included."""
    return items.agg(F.count_distinct("order_id").alias("total_orders"))


def _with_product_orders(counts: DataFrame, n: DataFrame) -> DataFrame:
    n1 = n.select(F.col("product_id").alias("product1_id"), F.col("orders").alias("orders1"))
    n2 = n.select(F.col("product_id").alias("product2_id"), F.col("orders").alias("orders2"))
    return counts.join(n1, "product1_id").join(n2, "product2_id")


def pair_association_measures(purchases: DataFrame) -> DataFrame:
    """Support, confidence both ways and lift for every pair bought together."""
    items = distinct_items(purchases)
    counts = co_purchase_counts(purchases)
    joined = with_scalars(_with_product_orders(counts, orders_per_product(items)), order_total(items))
    c = F.col("co_purchase_count").cast("double")
    n_total = F.col("total_orders").cast("double")
    return joined.select(
        "product1_id",
        "product2_id",
        "co_purchase_count",
        (c / n_total).alias("support"),
        (c / F.col("orders1")).alias("confidence_1_to_2"),
        (c / F.col("orders2")).alias("confidence_2_to_1"),
        (c * n_total / (F.col("orders1").cast("double") * F.col("orders2"))).alias("lift"),
    )


def jaccard_similarity(purchases: DataFrame) -> DataFrame:
    """Jaccard similarity of the order sets of every two products bought together."""
    items = distinct_items(purchases)
    joined = _with_product_orders(co_purchase_counts(purchases), orders_per_product(items))
    c = F.col("co_purchase_count")
    return joined.select(
        "product1_id",
        "product2_id",
        "co_purchase_count",
        (c.cast("double") / (F.col("orders1") + F.col("orders2") - c)).alias("jaccard"),
    )


def cosine_similarity(purchases: DataFrame) -> DataFrame:
    """Cosine similarity of the 0/1 order vectors of every two products bought together."""
    items = distinct_items(purchases)
    joined = _with_product_orders(co_purchase_counts(purchases), orders_per_product(items))
    c = F.col("co_purchase_count")
    return joined.select(
        "product1_id",
        "product2_id",
        "co_purchase_count",
        (c.cast("double") / F.sqrt(F.col("orders1").cast("double") * F.col("orders2"))).alias("cosine"),
    )


def frequent_pairs(counts: DataFrame, min_count: int = 3) -> DataFrame:
    """Pairs bought together in at least `min_count` orders."""
    return counts.where(F.col("co_purchase_count") >= min_count)


def pair_count_histogram(counts: DataFrame) -> DataFrame:
    """`(co_purchase_count, pairs)`: how many pairs have each count."""
    return counts.groupBy("co_purchase_count").agg(F.count("*").alias("pairs"))


def product_degree(counts: DataFrame) -> DataFrame:
    """`(product_id, partners, weighted_degree)`: degree and weighted degree in the pair graph."""
    return (
        symmetric_counts(counts)
        .groupBy("product_id")
        .agg(F.count("*").alias("partners"), F.sum("co_purchase_count").cast("long").alias("weighted_degree"))
    )


def cooccurrence_matrix(purchases: DataFrame) -> DataFrame:
    """The nonzero entries of AᵀA for the order-by-product 0/1 matrix A, diagonal included."""
    items = distinct_items(purchases)
    off_diagonal = symmetric_counts(co_purchase_counts(purchases)).select(
        F.col("product_id").alias("row_product"),
        F.col("partner_id").alias("col_product"),
        F.col("co_purchase_count").alias("orders"),
    )
    diagonal = orders_per_product(items).select(
        F.col("product_id").alias("row_product"), F.col("product_id").alias("col_product"), "orders"
    )
    return off_diagonal.unionByName(diagonal)


def co_purchase_summary(raw: DataFrame) -> DataFrame:
    """One row of run totals: rows used and dropped, orders, products, baskets, pairs."""
    kept = raw.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
    items = distinct_items(kept.select("order_id", "product_id"))
    sizes = basket_sizes(items)
    counts = co_purchase_counts(kept.select("order_id", "product_id"))
    k = F.col("basket_size")
    row_totals = raw.agg(
        F.count_if(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).alias("purchase_rows"),
        F.count_if(F.col("order_id").isNull() | F.col("product_id").isNull()).alias("dropped_rows"),
    )
    basket_totals = sizes.agg(
        F.count("*").alias("orders"),
        F.coalesce(F.sum(k), F.lit(0)).cast("long").alias("items"),
        F.count_if(k == 1).alias("single_product_orders"),
        F.coalesce(F.max(k), F.lit(0)).cast("long").alias("widest_basket"),
        F.coalesce(F.sum(k * (k - 1) / 2), F.lit(0)).cast("long").alias("pair_occurrences"),
    )
    product_totals = items.agg(F.count_distinct("product_id").alias("products"))
    pair_totals = counts.agg(
        F.count("*").alias("distinct_pairs"),
        F.coalesce(F.max("co_purchase_count"), F.lit(0)).cast("long").alias("max_pair_count"),
    )
    return one_row(row_totals, basket_totals, product_totals, pair_totals).select(
        "purchase_rows",
        "dropped_rows",
        "orders",
        "products",
        "items",
        "single_product_orders",
        "widest_basket",
        "pair_occurrences",
        "distinct_pairs",
        "max_pair_count",
    )


def basket_size_histogram(purchases: DataFrame) -> DataFrame:
    """`(basket_size, orders, pair_occurrences)`: orders per basket size and the pairs they yield."""
    sizes = basket_sizes(distinct_items(purchases))
    k = F.col("basket_size")
    return (
        sizes.groupBy(k)
        .agg(F.count("*").alias("orders"))
        .select(k, "orders", (F.col("orders") * (k * (k - 1) / 2)).cast("long").alias("pair_occurrences"))
    )


def basket_width_outliers(purchases: DataFrame, min_width: int = 100) -> DataFrame:
    """Orders with at least `min_width` distinct products, with the pairs each one yields."""
    sizes = basket_sizes(distinct_items(purchases))
    k = F.col("basket_size")
    return sizes.where(k >= min_width).select(
        "order_id", k.alias("distinct_products"), (k * (k - 1) / 2).cast("long").alias("pair_count")
    )


def basket_frequency(purchases: DataFrame) -> DataFrame:
    """How many orders share exactly the same set of distinct products.

    The basket key is its ids ascending, joined by commas; the count is a
    plain aggregate on that key, so a very common basket is counted with
    map-side partial counts.
    """
    baskets = canonical_baskets(distinct_items(purchases))
    keyed = baskets.select(
        F.array_join(F.transform("products", lambda p: p.cast("string")), ",").alias("basket"),
        F.size("products").alias("basket_size"),
    )
    return keyed.groupBy("basket", "basket_size").agg(F.count("*").alias("orders"))
