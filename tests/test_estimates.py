"""Estimates and samples against exact answers computed from the same table."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

import basketpairs.queries as Q
from basketpairs.operators.sampling import sample_orders


def test_orders_per_product_within_bounds(spark, duck, sf001):
    est = {r.product_id: r.estimated_orders for r in Q.approx_orders_per_product(spark, sf001).collect()}
    exact = dict(duck.execute(
        "SELECT product_id, count(DISTINCT order_id) FROM purchases WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1"
    ).fetchall())
    assert est.keys() == exact.keys()
    errors = np.array([abs(est[p] - n) / n for p, n in exact.items()])
    assert np.mean(errors <= 0.06) >= 0.99 and errors.max() <= 0.15


def test_daily_distinct_within_five_percent(spark, duck, sf001):
    est = {r.added_date: (r.estimated_orders, r.estimated_products) for r in Q.approx_daily_distinct(spark, sf001).collect()}
    exact = duck.execute(
        "SELECT CAST(timezone('UTC', added_at) AS DATE), count(DISTINCT order_id), count(DISTINCT product_id) "
        "FROM purchases WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert len(est) == len(exact)
    for day, orders, products in exact:
        eo, ep = est[day]
        assert abs(eo - orders) <= 0.05 * orders and abs(ep - products) <= 0.05 * products


def test_basket_size_quantiles_rank_error(spark, duck, sf001):
    sizes = np.array([k for (k,) in duck.execute(
        "SELECT count(DISTINCT product_id) FROM purchases WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY order_id"
    ).fetchall()])
    n = len(sizes)
    for r in Q.approx_basket_size_quantiles(spark, sf001).collect():
        v, q = r.basket_size, r.quantile
        assert v in set(sizes.tolist())
        assert (sizes < v).sum() <= (q + 0.001) * n and (sizes <= v).sum() >= (q - 0.001) * n


def test_sketch_never_undercounts(spark, duck, sf001):
    est = Q.approx_pair_counts_sketch(spark, sf001).toPandas()
    exact = duck.execute(Q.PAIR_COUNTS_CTE + """
        SELECT p.product1_id, p.product2_id, coalesce(c.co_purchase_count, 0) AS c FROM pair_counts_prior p
        LEFT JOIN counts c USING (product1_id, product2_id)""").df()
    total = duck.execute(Q.PAIR_COUNTS_CTE + "SELECT sum(co_purchase_count) FROM counts").fetchone()[0]
    joined = exact.merge(est, on=["product1_id", "product2_id"])
    assert len(joined) == len(exact) == len(est)
    assert (joined.estimated_count >= joined.c).all()
    assert ((joined.estimated_count <= joined.c + 0.0001 * total).mean()) >= 0.99


def test_minhash_pairs(spark, duck, sf001):
    got = Q.minhash_similar_products(spark, sf001).toPandas()
    exact = duck.execute(Q.PAIR_COUNTS_CTE + """
        , big AS (SELECT * FROM n WHERE orders >= 20)
        SELECT c.product1_id, c.product2_id,
               c.co_purchase_count::DOUBLE / (a.orders + b.orders - c.co_purchase_count) AS j
        FROM counts c JOIN big a ON a.product_id = c.product1_id JOIN big b ON b.product_id = c.product2_id""").df()
    merged = got.merge(exact, on=["product1_id", "product2_id"], how="left").fillna({"j": 0.0})
    assert (merged.j >= 0.3).all()
    assert (abs(merged.estimated_jaccard - merged.j) <= 0.2 * merged.j).all()
    wanted = exact[exact.j >= 0.6]
    if len(wanted):
        found = wanted.merge(got, on=["product1_id", "product2_id"])
        assert len(found) >= 0.95 * len(wanted)


def test_sample_keeps_whole_orders_repeatably(spark, sf001):
    raw = Q.raw_purchases(spark, sf001)
    a, b = sample_orders(raw), sample_orders(raw)
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))
    n = raw.where("order_id IS NOT NULL").select("order_id").distinct().count()
    chosen = a.select("order_id").distinct()
    k = chosen.count()
    assert abs(k - 0.1 * n) <= 4 * math.sqrt(0.09 * n)
    whole = raw.join(chosen, "order_id", "left_semi")
    assert whole.count() == a.count()


def test_sampled_estimate_near_truth_for_common_pairs(spark, sf001):
    est = Q.sampled_pair_counts_estimate(spark, sf001)
    exact = Q.co_purchase_counts_query(spark, sf001)
    common = exact.where("co_purchase_count >= 300").join(est, ["product1_id", "product2_id"], "left")
    rows = common.collect()
    if rows:
        good = [r for r in rows if r.estimated_count is not None and abs(r.estimated_count - r.co_purchase_count) <= 0.25 * r.co_purchase_count]
        assert len(good) >= 0.9 * len(rows)
    assert est.where(F.col("estimated_count") % 10 != 0).count() == 0
