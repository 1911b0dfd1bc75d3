"""Whole-order samples for cheap trial runs.

An order is chosen when a seeded hash of its id falls below the fraction.
The choice needs no shuffle and no coordination: every row decides for
itself, all rows of an order decide alike, and the same seed gives the same
orders on any cluster and in any run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketpairs.functions.hashing import unit_hash
from basketpairs.operators.pairs import co_purchase_counts

SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 20261001


def sample_orders(raw: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """Every row of each chosen order, unchanged; rows with a null order are dropped."""
    return raw.where(F.col("order_id").isNotNull() & (unit_hash("order_id", seed=seed) < fraction))


def sampled_pair_counts_estimate(
    purchases: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Pair counts over a sample of whole orders, scaled up by 1 / fraction."""
    counts = co_purchase_counts(sample_orders(purchases, fraction, seed))
    return counts.select(
        "product1_id", "product2_id", (F.col("co_purchase_count") / F.lit(fraction)).alias("estimated_count")
    )
