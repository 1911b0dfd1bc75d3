"""Plan shape of the flagship count: pruned scan, no Python, partial aggregation, shuffled block join."""

from __future__ import annotations

import pytest

from basketpairs.operators.pairs import co_purchase_counts
from basketpairs.sources.tables import purchases_from


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/purchases.parquet")
    plan = _plan(co_purchase_counts(purchases_from(raw)))
    assert "ReadSchema: struct<order_id:bigint,product_id:bigint>" in plan
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(product_id)]" in plan
    assert "partial_count" in plan and "partial_collect_list" in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # The wide-basket block join is shuffled, never broadcast.
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_categories_of_groups_cover_every_product(spark):
    from basketpairs.operators.catalogue import categories_of_groups

    groups = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (4, 4)], "product_id long, community_id long")
    products = spark.createDataFrame([(1, "a"), (2, "a"), (4, None)], "product_id long, category string")
    rows = {(r["community_id"], r["category"]): (r["products"], round(r["share"], 6)) for r in categories_of_groups(groups, products).collect()}
    assert rows == {(1, "a"): (2, 0.666667), (1, None): (1, 0.333333), (4, None): (1, 1.0)}
