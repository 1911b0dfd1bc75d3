"""Bounded-memory estimates: distinct counts, quantiles, a count-min sketch, heavy pairs, MinHash.

* Distinct counts use Spark's HyperLogLog++ (`approx_count_distinct`), whose
  per-group state is a fixed array of registers.
* Quantiles use `percentile_approx`, a mergeable quantile summary.
* The count-min sketch is a `depth x width` table of counters built as an
  aggregate keyed on `(row, column)`: every map task pre-aggregates into at
  most `depth x width` cells, so the shuffle and the result are bounded by
  the sketch size whatever the number of pairs.  Its size is fixed by its
  parameters, so broadcasting it is always safe.
* Heavy pairs use the sketch as a filter: only pair occurrences whose sketch
  estimate reaches the threshold are counted exactly.  The sketch never
  undercounts, so no heavy pair is lost, and the exact count removes every
  false positive.
* MinHash signatures are per-product minimums of hashed order ids, an
  aggregate with map-side partial minimums; locality-sensitive banding then
  proposes candidate pairs without comparing all pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketpairs.functions.time import utc_date
from basketpairs.operators.baskets import basket_sizes, distinct_items
from basketpairs.operators.pairs import PAIR_COLUMNS, count_pairs, product_pairs
from basketpairs.operators.scalars import with_scalars
from basketpairs.workspace import ensure_checkpoint_dir

# Relative standard deviation for HyperLogLog++ estimates.
ORDERS_PER_PRODUCT_RSD = 0.015
DAILY_DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 100_000
BASKET_QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_orders_per_product(purchases: DataFrame, rsd: float = ORDERS_PER_PRODUCT_RSD) -> DataFrame:
    """`(product_id, estimated_orders)`: HyperLogLog++ estimate of distinct orders per product."""
    return purchases.groupBy("product_id").agg(
        F.approx_count_distinct("order_id", rsd).cast("double").alias("estimated_orders")
    )


def approx_daily_distinct(purchases: DataFrame, rsd: float = DAILY_DISTINCT_RSD) -> DataFrame:
    """`(added_date, estimated_orders, estimated_products)` per UTC day of `added_at`."""
    return (
        purchases.withColumn("added_date", utc_date("added_at"))
        .groupBy("added_date")
        .agg(
            F.approx_count_distinct("order_id", rsd).cast("double").alias("estimated_orders"),
            F.approx_count_distinct("product_id", rsd).cast("double").alias("estimated_products"),
        )
    )


def approx_basket_size_quantiles(
    purchases: DataFrame, quantiles: tuple[float, ...] = BASKET_QUANTILES, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """`(quantile, basket_size)`: approximate quantiles of the distinct products per order.

    Each size returned is one that some order has; its rank error is at most
    1/accuracy of the number of orders.
    """
    sizes = basket_sizes(distinct_items(purchases))
    values = sizes.agg(
        F.percentile_approx("basket_size", list(quantiles), accuracy).alias("v")
    )
    q = F.array(*[F.lit(float(x)) for x in quantiles])
    return values.select(F.inline(F.arrays_zip(q.alias("quantile"), F.col("v").alias("basket_size")))).select(
        F.col("quantile").cast("double"), F.col("basket_size").cast("long")
    )


class CountMinSketch:
    """A count-min sketch over product pairs with `depth` rows of `width` counters.

    With width = ceil(e / epsilon) and depth = ceil(ln(1 / delta)), an
    estimate exceeds the true count by more than epsilon x (total count) with
    probability at most delta, and never falls below it.

    The built sketch is a table `(sketch_row, sketch_col, counter)` of at
    most depth x width rows, set by the parameters alone.  It is materialized
    once with a reliable checkpoint; a lookup is one broadcast hash join per
    sketch row, so estimating needs no shuffle of the rows being estimated.
    """

    def __init__(self, epsilon: float, delta: float, seed: int = 7):
        self.width = int(math.ceil(math.e / epsilon))
        self.depth = int(math.ceil(math.log(1.0 / delta)))
        self.seed = seed

    def _cell(self, row: int) -> F.Column:
        h = F.xxhash64(F.lit(self.seed), F.lit(row), *[F.col(c) for c in PAIR_COLUMNS])
        return F.pmod(h, F.lit(self.width)).cast("int")

    def build(self, pair_occurrences: DataFrame) -> DataFrame:
        """The sketch table from pair occurrences, materialized in the checkpoint folder."""
        cells = pair_occurrences.select(
            F.explode(
                F.array(*[F.struct(F.lit(r).alias("r"), self._cell(r).alias("c")) for r in range(self.depth)])
            ).alias("cell")
        )
        # Each map task pre-aggregates into at most depth x width counters.
        table = cells.groupBy(F.col("cell.r").alias("sketch_row"), F.col("cell.c").alias("sketch_col")).agg(
            F.count("*").alias("counter")
        )
        ensure_checkpoint_dir(pair_occurrences.sparkSession)
        return table.checkpoint(eager=True)

    def estimate(self, sketch: DataFrame, rows: DataFrame, name: str = "estimated_count") -> DataFrame:
        """`rows` (holding the pair columns) with `name`, the smallest counter of the pair's cells."""
        out = rows
        counters = []
        for r in range(self.depth):
            cell, counter = f"__cell{r}", f"__count{r}"
            part = sketch.where(F.col("sketch_row") == r).select(
                F.col("sketch_col").alias(cell), F.col("counter").alias(counter)
            )
            # One sketch row: at most `width` rows.
            out = out.withColumn(cell, self._cell(r)).join(F.broadcast(part), cell, "left").drop(cell)
            counters.append(F.coalesce(F.col(counter), F.lit(0)))
        return out.withColumn(name, F.least(*counters).cast("long")).drop(*[f"__count{r}" for r in range(self.depth)])


def approx_pair_counts_sketch(
    purchases: DataFrame, pairs: DataFrame, epsilon: float = 0.0001, delta: float = 0.001
) -> DataFrame:
    """Sketch estimates of this period's counts for the given pairs; never below the true count."""
    cms = CountMinSketch(epsilon, delta)
    sketch = cms.build(product_pairs(purchases))
    return cms.estimate(sketch, pairs.select(*PAIR_COLUMNS))


def approx_heavy_pairs(purchases: DataFrame, fraction: float = 0.0005) -> DataFrame:
    """Pairs held by at least `fraction` of orders, with their order counts.

    Both products of such a pair are in at least as many orders themselves, so
    only those products' pairs are expanded, once.  At most (products per
    order) / `fraction` products remain, which bounds the counts kept.
    """
    items = distinct_items(purchases)
    total = items.agg(F.count_distinct("order_id").alias("total_orders"))
    enough = lambda count: F.col(count) >= F.lit(fraction) * F.col("total_orders")
    orders = items.groupBy("product_id").agg(F.count("*").alias("orders"))
    frequent = with_scalars(orders, total).where(enough("orders")).select("product_id")
    counts = count_pairs(product_pairs(items.join(frequent, "product_id", "left_semi")))
    return with_scalars(counts, total).where(enough("co_purchase_count")).select(
        *PAIR_COLUMNS, F.col("co_purchase_count").alias("estimated_count")
    )


def minhash_signatures(items: DataFrame, num_hashes: int, seed: int = 11) -> DataFrame:
    """`(product_id, orders, signature)`: per product, the minimum of each hash over its orders."""
    hashes = [
        F.min(F.xxhash64(F.lit(seed + i), F.col("order_id"))).alias(f"h{i}") for i in range(num_hashes)
    ]
    agg = items.groupBy("product_id").agg(F.count("*").alias("orders"), *hashes)
    return agg.select("product_id", "orders", F.array(*[F.col(f"h{i}") for i in range(num_hashes)]).alias("signature"))


def minhash_similar_products(
    purchases: DataFrame,
    min_orders: int = 20,
    threshold: float = 0.5,
    bands: int = 64,
    rows_per_band: int = 4,
) -> DataFrame:
    """Pairs of products with similar order sets, by MinHash with LSH banding.

    Products with at least `min_orders` orders take part.  Two products
    become candidates when all hashes of one band agree; the estimate is the
    share of agreeing hashes over the whole signature, and pairs below
    `threshold` are dropped.
    """
    num_hashes = bands * rows_per_band
    sigs = minhash_signatures(distinct_items(purchases), num_hashes).where(F.col("orders") >= min_orders)
    banded = sigs.select(
        "product_id",
        "signature",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.lit(bands - 1)),
                lambda b: F.xxhash64(F.slice("signature", b * rows_per_band + 1, rows_per_band)),
            )
        ).alias("band", "band_hash"),
    )
    a = banded.select(F.col("product_id").alias("product1_id"), "band", "band_hash")
    b = banded.select(F.col("product_id").alias("product2_id"), "band", "band_hash")
    candidates = (
        a.join(b, ["band", "band_hash"]).where(F.col("product1_id") < F.col("product2_id")).select(*PAIR_COLUMNS).distinct()
    )
    s1 = sigs.select(F.col("product_id").alias("product1_id"), F.col("signature").alias("s1"))
    s2 = sigs.select(F.col("product_id").alias("product2_id"), F.col("signature").alias("s2"))
    scored = candidates.join(s1, "product1_id").join(s2, "product2_id")
    agree = F.aggregate(
        F.zip_with("s1", "s2", lambda x, y: F.when(x == y, 1).otherwise(0)), F.lit(0), lambda acc, v: acc + v
    )
    estimated = scored.select(*PAIR_COLUMNS, (agree / F.lit(float(num_hashes))).alias("estimated_jaccard"))
    return estimated.where(F.col("estimated_jaccard") >= threshold)
