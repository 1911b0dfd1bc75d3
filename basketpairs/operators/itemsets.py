"""Frequent product sets beyond pairs, and association rules.

Triples use the downward-closure rule: a triple held by at least m orders
has all three of its pairs held by at least m orders.  Each order's pair
occurrences are first cut to frequent pairs, and triples are formed only by
joining an order's frequent pairs that share their smallest product, then
checking the third pair.  Wide baskets count in full, but only their
frequent pairs take part, so the work follows the frequent pairs rather than
k^3.

Sets of any size are found level by level (Apriori) as joins of each
order's frequent sets, so a very wide basket is handled by joins and
aggregates spread over tasks rather than by one deep in-memory tree.  Rules
are derived from the frequent sets with joins, so each rule carries the
exact order counts of its set, its antecedent and its consequent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketpairs.operators.baskets import distinct_items
from basketpairs.operators.pairs import count_pairs, pairs_from_items, product_pairs
from basketpairs.workspace import ensure_checkpoint_dir


def frequent_triples(purchases: DataFrame, min_count: int = 3) -> DataFrame:
    """`(product1_id, product2_id, product3_id, co_purchase_count)` for triples in at least `min_count` orders."""
    occurrences = product_pairs(purchases)
    frequent = count_pairs(occurrences).where(F.col("co_purchase_count") >= min_count).select(
        "product1_id", "product2_id"
    )
    kept = occurrences.join(frequent, ["product1_id", "product2_id"], "left_semi")
    ab = kept.select("order_id", F.col("product1_id").alias("a"), F.col("product2_id").alias("b"))
    ac = kept.select("order_id", F.col("product1_id").alias("a"), F.col("product2_id").alias("c"))
    bc = frequent.select(F.col("product1_id").alias("b"), F.col("product2_id").alias("c"))
    triples = ab.join(ac, ["order_id", "a"]).where(F.col("b") < F.col("c")).join(bc, ["b", "c"], "left_semi")
    counted = triples.groupBy("a", "b", "c").agg(F.count("*").alias("co_purchase_count"))
    return counted.where(F.col("co_purchase_count") >= min_count).select(
        F.col("a").alias("product1_id"),
        F.col("b").alias("product2_id"),
        F.col("c").alias("product3_id"),
        "co_purchase_count",
    )


def min_order_count(total_orders: int, min_support: float) -> int:
    """ceil(min_support x orders), at least 1, computed without float rounding surprises."""
    scaled = round(min_support * 1_000_000)
    return max(1, -(-total_orders * scaled // 1_000_000))


def frequent_itemsets(purchases: DataFrame, min_support: float = 0.001, max_size: int | None = None) -> tuple[DataFrame, int]:
    """Every product set held by at least ceil(min_support x orders) baskets, and the order total.

    Level-wise (Apriori) over each order's frequent sets.  Level 1 counts
    products; level 2 expands each order's frequent products into pairs with
    the skew-aware pair expansion; level k joins an order's frequent
    (k-1)-sets that share their first k-2 products.  Only occurrences of
    frequent sets go on to the next level, so the work follows the output.
    Each level is checkpointed, which keeps the plan short and the levels
    recoverable.

    Returns `((items ARRAY<BIGINT> ascending, size INT, orders BIGINT), total_orders)`.
    """
    spark = purchases.sparkSession
    ensure_checkpoint_dir(spark)
    items = distinct_items(purchases)
    total = items.select("order_id").distinct().count()
    threshold = min_order_count(total, min_support)
    singles = items.groupBy("product_id").agg(F.count("*").alias("orders")).where(F.col("orders") >= threshold)
    singles = singles.checkpoint(eager=True)
    levels = [singles.select(F.array("product_id").alias("items"), F.lit(1).alias("size"), "orders")]
    kept = items.join(singles.select("product_id"), "product_id", "left_semi")
    occurrences = pairs_from_items(kept).select("order_id", F.array("product1_id", "product2_id").alias("items"))
    size = 2
    while max_size is None or size <= max_size:
        counts = occurrences.groupBy("items").agg(F.count("*").alias("orders")).where(F.col("orders") >= threshold)
        counts = counts.checkpoint(eager=True)
        if counts.isEmpty():
            break
        levels.append(counts.select("items", F.lit(size).alias("size"), "orders"))
        frequent = occurrences.join(counts.select("items"), "items", "left_semi").checkpoint(eager=True)
        size += 1
        head = F.slice("items", 1, size - 2)
        a = frequent.select("order_id", head.alias("prefix"), F.element_at("items", -1).alias("x"))
        b = frequent.select("order_id", head.alias("prefix"), F.element_at("items", -1).alias("y"))
        occurrences = (
            a.join(b, ["order_id", "prefix"])
            .where(F.col("x") < F.col("y"))
            .select("order_id", F.concat("prefix", F.array("x", "y")).alias("items"))
        )
    result = levels[0]
    for level in levels[1:]:
        result = result.unionByName(level)
    return result.select("items", F.col("size").cast("int"), F.col("orders").cast("long")), total


def association_rules(itemsets: DataFrame, total_orders: int, min_confidence: float = 0.1) -> DataFrame:
    """Rules X -> y from frequent sets S = X + {y}: orders, support, confidence and lift.

    `itemsets` is the output of `frequent_itemsets`; every subset of a
    frequent set is in it, so each antecedent and consequent is found.
    """
    multi = itemsets.where(F.col("size") >= 2)
    split = multi.select(F.col("items").alias("s_items"), F.col("orders").alias("n_s"), F.explode("items").alias("consequent"))
    split = split.withColumn("antecedent", F.array_remove("s_items", F.col("consequent")))
    by_set = itemsets.select(F.col("items").alias("antecedent"), F.col("orders").alias("n_x"))
    singles = itemsets.where(F.col("size") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("orders").alias("n_y")
    )
    joined = split.join(by_set, "antecedent").join(singles, "consequent")
    n = F.lit(float(total_orders))
    confidence = F.col("n_s") / F.col("n_x").cast("double")
    rules = joined.select(
        "antecedent",
        "consequent",
        F.col("n_s").alias("orders"),
        (F.col("n_s") / n).alias("support"),
        confidence.alias("confidence"),
        (confidence * n / F.col("n_y")).alias("lift"),
    )
    return rules.where(F.col("confidence") >= min_confidence)
