"""Typed purchase inputs from tables.

Every pair computation starts from a DataFrame of purchases: one row per
product put into an order, `order_id` and `product_id`.  These helpers read a
Parquet table and select the two id columns, so Catalyst prunes the scan to
them and pushes the null filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def purchases_from(df: DataFrame, order_col: str = "order_id", product_col: str = "product_id") -> DataFrame:
    """Purchases `(order_id, product_id)` from any table, dropping rows with a null id.

    A null order would otherwise gather unrelated rows into one false basket.
    The ids keep their type, so a BIGINT table gives BIGINT ids.
    """
    return df.select(F.col(order_col).alias("order_id"), F.col(product_col).alias("product_id")).where(
        F.col("order_id").isNotNull() & F.col("product_id").isNotNull()
    )


def lineitem_purchases(lineitem: DataFrame) -> DataFrame:
    """Line items read as purchases: the order key is the order, the part key the product."""
    return purchases_from(lineitem, "l_orderkey", "l_partkey")
