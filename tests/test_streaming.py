"""Streaming jobs on made-up purchase files: late rows, repeats, and a restart in the middle."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from basketpairs.operators.pairs import pairs_with_new_items
from basketpairs.plans.pair_table import PairCountTable, PairTableError

BASE = dt.datetime(2026, 10, 1, 12, 0, 0)


def _ts(minutes: float) -> dt.datetime:
    return BASE + dt.timedelta(minutes=minutes)


# Made-up purchases: (order, product, added minutes, received minutes).
BATCHES = [
    [(1, 5, 0, 1), (1, 6, 1, 2), (2, 5, 3, 4), (None, 7, 4, 5)],
    [(2, 6, 5, 6), (1, 6, 1, 2), (3, 9, 6, 7), (3, 9, 6, 7)],  # a redelivered row and a re-add
    [(1, 7, -30, 3000), (2, 7, 100, 101), (3, 8, 200, 201)],  # order 1 gets a row two days late
]


def _write_batch(spark, folder: str, i: int, rows) -> None:
    df = spark.createDataFrame(
        [(o, p, _ts(a), _ts(r)) for o, p, a, r in rows],
        "order_id LONG, product_id LONG, added_at TIMESTAMP, received_at TIMESTAMP",
    )
    target = f"{folder}/batch{i}"
    df.coalesce(1).write.parquet(target)
    for name in os.listdir(target):
        os.utime(os.path.join(target, name), (1_000_000 + i, 1_000_000 + i))


def _all_rows(spark):
    rows = [r for b in BATCHES for r in b]
    return spark.createDataFrame(
        [(o, p, _ts(a), _ts(r)) for o, p, a, r in rows],
        "order_id LONG, product_id LONG, added_at TIMESTAMP, received_at TIMESTAMP",
    )


def _run_in_two_parts(spark, workdir, start):
    inbox = f"{workdir}/inbox"
    os.makedirs(inbox)
    _write_batch(spark, inbox, 0, BATCHES[0])
    start(f"{inbox}/*")
    for i in (1, 2):
        _write_batch(spark, inbox, i, BATCHES[i])
    start(f"{inbox}/*")


def test_replayed_batch_is_not_added_twice(spark, workdir):
    table = PairCountTable(spark, f"{workdir}/table")
    table.create(spark.createDataFrame([(1, 2, 3)], "product1_id LONG, product2_id LONG, co_purchase_count LONG"))
    batch = spark.createDataFrame([(1, 2, 1), (2, 3, 1)], "product1_id LONG, product2_id LONG, co_purchase_count LONG")
    assert table.merge(batch, "b1") is True
    assert table.merge(batch, "b1") is False
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, 2, 4), (2, 3, 1)]


def test_deltas_and_compaction_keep_the_sum(spark, workdir):
    table = PairCountTable(spark, f"{workdir}/table", compact_every=3)
    table.create(spark.createDataFrame([(1, 2, 3)], "product1_id LONG, product2_id LONG, co_purchase_count LONG"))
    for i in range(7):
        batch = spark.createDataFrame([(1, 2, 1), (i + 2, i + 3, 1)], "product1_id LONG, product2_id LONG, co_purchase_count LONG")
        assert table.merge(batch, f"b{i}")
    got = sorted(tuple(r) for r in table.read().collect())
    assert got == sorted([(1, 2, 10)] + [(i + 2, i + 3, 1) for i in range(7) if i != 0] + [(2, 3, 1)])
    kinds = [r.kind for r in table._commits()]
    assert kinds.count("full") >= 3


PAIR_COUNTS = "product1_id LONG, product2_id LONG, co_purchase_count LONG"


@pytest.mark.parametrize("stop", ["before the record", "inside the record"])
def test_stored_table_survives_a_stop(spark, workdir, monkeypatch, stop):
    """A stop after the version is written, or while its record is, leaves a table that the next run completes."""
    path = f"{workdir}/table"

    def stopped(self, counts, batch_id, kind):
        counts.write.parquet(f"{self.path}/versions/v-{batch_id}-unfinished")
        if stop == "inside the record":
            os.makedirs(f"{self.path}/_commits/v-{batch_id}-unfinished/_temporary/0")
        raise InterruptedError

    first, batch = spark.createDataFrame([(1, 2, 3)], PAIR_COUNTS), spark.createDataFrame([(1, 2, 1), (2, 3, 1)], PAIR_COUNTS)
    for act in (lambda t: t.create(first), lambda t: t.merge(batch, "b1")):
        with monkeypatch.context() as patched:
            patched.setattr(PairCountTable, "_commit", stopped)
            with pytest.raises(InterruptedError):
                act(PairCountTable(spark, path))
        act(PairCountTable(spark, path))
    assert sorted(tuple(r) for r in PairCountTable(spark, path).read().collect()) == [(1, 2, 4), (2, 3, 1)]
    with pytest.raises(FileExistsError):
        PairCountTable(spark, path).create(first)


def test_stored_table_rules_are_checked(spark, workdir):
    bad = spark.createDataFrame([(2, 1, 3)], "product1_id LONG, product2_id LONG, co_purchase_count LONG")
    try:
        PairCountTable(spark, f"{workdir}/bad").create(bad)
    except ValueError as err:
        assert "rule broken" in str(err)
    else:
        raise AssertionError("a mirrored pair was accepted")


@pytest.mark.parametrize("rows, message", [([(1, 2, 1), (1, 2, 3)], "stored twice"), ([(1, 2, None)], "rule broken"), ([(None, 2, 1)], "rule broken"), ([(1, 2, 0)], "rule broken")])
def test_counts_are_checked_while_written(spark, workdir, monkeypatch, rows, message):
    table = PairCountTable(spark, f"{workdir}/table")
    table.create(spark.createDataFrame([], PAIR_COUNTS))
    with monkeypatch.context() as patched:
        patched.setattr(PairCountTable, "_read_version", None)  # a merge that read its batch again would fail
        with pytest.raises(PairTableError, match=message):
            table.merge(spark.createDataFrame(rows, PAIR_COUNTS), "bad")
        assert table.merge(spark.createDataFrame([(1, 2, 1)], PAIR_COUNTS), "good")
    assert [tuple(r) for r in table.read().collect()] == [(1, 2, 1)]


def _arrive_and_run(spark, workdir, batches, start):
    """Deliver each batch of rows in turn and run the job after each; yields after every run."""
    inbox = f"{workdir}/inbox"
    os.makedirs(inbox)
    for i, rows in enumerate(batches):
        _write_batch(spark, inbox, i, rows)
        start(f"{inbox}/*")
        yield i


def test_new_items_of_a_large_basket_pair_in_blocks(spark):
    rows = [(1, p, p % 3 == 0, 40) for p in range(40)]
    items = spark.createDataFrame(rows, "order_id LONG, product_id LONG, is_new BOOLEAN, n_products INT")
    want = sorted((a, b) for a in range(40) for b in range(a + 1, 40) if a % 3 == 0 or b % 3 == 0)
    for block_size in (7, 100):
        got = pairs_with_new_items(items, block_size=block_size).select("product1_id", "product2_id").collect()
        assert sorted(map(tuple, got)) == want


def test_pairs_of_few_items_are_spread_over_tasks(spark):
    items = spark.createDataFrame([(order, p, True, 5) for order in range(100) for p in range(5)], "order_id LONG, product_id LONG, is_new BOOLEAN, n_products INT")
    pairs = pairs_with_new_items(items)
    assert pairs.count() == 1000
    assert pairs.select(F.spark_partition_id().alias("task")).distinct().count() > 4
