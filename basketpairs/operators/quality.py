"""Data-quality checks of the purchase log: nulls, redeliveries, re-adds, late rows.

Every check is an aggregate keyed on the whole row or on the order, with
map-side partial aggregation, so a row delivered millions of times or an
order with millions of rows costs one partial count per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketpairs.functions.time import MICROS_PER_HOUR, micros_between
from basketpairs.operators.scalars import one_row

ROW_COLUMNS = ("order_id", "product_id", "added_at", "received_at")
LATE_HOURS = 48


def purchases_quality_report(raw: DataFrame, late_hours: int = LATE_HOURS) -> DataFrame:
    """One row of counts: rows, null ids, exact repeats, re-added products, late and early rows."""
    delay = micros_between("added_at", "received_at")
    totals = raw.agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("order_id").isNull()).alias("null_order_rows"),
        F.count_if(F.col("product_id").isNull()).alias("null_product_rows"),
        F.count_if(delay > late_hours * MICROS_PER_HOUR).alias("late_rows"),
        F.count_if(delay < 0).alias("early_rows"),
    )
    distinct_rows = raw.select(*ROW_COLUMNS).distinct().agg(F.count("*").alias("distinct_rows"))
    kept = raw.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
    kept_totals = kept.agg(F.count("*").alias("kept_rows"))
    kept_items = kept.select("order_id", "product_id").distinct().agg(F.count("*").alias("kept_items"))
    merged = one_row(totals, distinct_rows, kept_totals, kept_items)
    return merged.select(
        "rows",
        "null_order_rows",
        "null_product_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        (F.col("kept_rows") - F.col("kept_items")).alias("readded_rows"),
        "late_rows",
        "early_rows",
    )


def repeated_purchase_rows(raw: DataFrame) -> DataFrame:
    """Rows delivered more than once, with the number of copies; nulls compare equal."""
    return (
        raw.groupBy(*ROW_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )


def late_purchase_rows(raw: DataFrame, late_hours: int = LATE_HOURS) -> DataFrame:
    """Rows that reached the log more than `late_hours` after they happened, one per copy."""
    delay = micros_between("added_at", "received_at")
    return raw.where(delay > late_hours * MICROS_PER_HOUR).select(
        *ROW_COLUMNS, (delay / F.lit(float(MICROS_PER_HOUR))).alias("delay_hours")
    )


def order_time_spans(raw: DataFrame) -> DataFrame:
    """Per order: rows, distinct products, first and last added_at, last received_at.

    Rows with a null product still count as rows of their order.
    """
    per_item = raw.where(F.col("order_id").isNotNull()).groupBy("order_id", "product_id").agg(
        F.count("*").alias("n"),
        F.min("added_at").alias("first_added_at"),
        F.max("added_at").alias("last_added_at"),
        F.max("received_at").alias("last_received_at"),
    )
    return per_item.groupBy("order_id").agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.count("product_id").alias("distinct_products"),
        F.min("first_added_at").alias("first_added_at"),
        F.max("last_added_at").alias("last_added_at"),
        F.max("last_received_at").alias("last_received_at"),
    )
