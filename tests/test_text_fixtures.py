"""The text job on small files: accepted and rejected inputs, folders, output rules.

Every input here is made up for the test.
"""

from __future__ import annotations

import glob
import gzip
import os

import pytest
from pyspark.sql import functions as F

from basketpairs.operators.pairs import co_purchase_counts
from basketpairs.plans.cli import main
from basketpairs.sources.tables import purchases_from

ACCEPTED = {
    "three_orders": ("7,40\n7,41\n8,41\n8,42\n8,40\n9,42\n9,41", "40,41,2 40,42,1 41,42,2"),
    "repeats": ("1,5\n1,5\n1,6\n1,6\n", "5,6,1"),
    "mirrored": ("1,5\n1,6\n2,6\n2,5\n", "5,6,2"),
    "numeric_order": ("1,100\n1,9\n1,10\n", "9,10,1 9,100,1 10,100,1"),
    "singletons": ("1,5\n2,6\n2,6\n", ""),
    "interleaved": ("1,5\n2,5\n1,6\n2,7\n", "5,6,1 5,7,1"),
    "normalised": ("1,007\n01,+7\n+1,8\n", "7,8,1"),
    "bounds": (
        "0,2147483647\n0,-2147483648\n0,0\n",
        "-2147483648,0,1 -2147483648,2147483647,1 0,2147483647,1",
    ),
    "line_endings": ("﻿1,5\r\n1,6\r1,7\n", "5,6,1 5,7,1 6,7,1"),
    "empty": ("", ""),
}

REJECTED = {
    "header": "order_id,product_id\n1,2\n",
    "blank_line": "1,2\n\n1,3\n",
    "one_field": "1\n",
    "empty_field": "1,\n",
    "three_fields": "1,2,3\n",
    "space": "1, 2\n",
    "quoted": '"1","2"\n',
    "decimal": "1,2.0\n",
    "overflow": "1,2147483648\n",
    "arabic_digits": "1,٢\n",
    "tab": "\t1,2\n",
    "semicolon": "1;2\n",
}


def _write(folder: str, name: str, text: str) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "wb") as out:
        out.write(text.encode("utf-8"))
    return path


def _lines_of(folder: str) -> list[str]:
    parts = glob.glob(os.path.join(folder, "part-*"))
    text = "".join(open(p, encoding="utf-8").read() for p in parts)
    return sorted(text.split())


def test_null_ids_are_dropped(spark):
    df = spark.createDataFrame([(None, 5), (None, 6), (1, None), (1, 7), (1, 8)], "order_id LONG, product_id LONG")
    got = [tuple(r) for r in co_purchase_counts(purchases_from(df)).collect()]
    assert got == [(7, 8, 1)]


def test_wide_basket_is_expanded_in_full(spark):
    df = spark.range(2000).select(F.lit(1).cast("long").alias("order_id"), F.col("id").alias("product_id"))
    counts = co_purchase_counts(df)
    stats = counts.agg(F.count("*"), F.min("co_purchase_count"), F.max("co_purchase_count")).first()
    assert tuple(stats) == (1_999_000, 1, 1)


def test_cli_usage_and_run(spark, workdir, capsys):
    assert main(["only-one"], spark=spark) == 1
    assert "Usage" in capsys.readouterr().out
    _write(f"{workdir}/in", "a.csv", "1,5\n1,6\n")
    assert main([f"{workdir}/in", f"{workdir}/out"], spark=spark) == 0
    printed = capsys.readouterr().out
    assert "seconds" in printed and f"{workdir}/out" in printed
