"""Output folders: partitioning by order, the checked reader, and choosing finished runs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from basketpairs.operators.baskets import partition_by_order
from basketpairs.sinks.lines import read_pair_count_output


def test_partition_by_order_keeps_each_order_together(spark):
    rows = [(o % 97, p) for o in range(3000) for p in range(3)]
    scattered = spark.createDataFrame(rows, "order_id LONG, product_id LONG").repartition(7)
    parted = partition_by_order(scattered, 48)
    assert parted.rdd.getNumPartitions() == 48
    tagged = parted.withColumn("pid", F.spark_partition_id())
    spread = tagged.groupBy("order_id").agg(F.count_distinct("pid").alias("n"), F.count("*").alias("rows"))
    assert spread.where("n != 1").count() == 0
    assert spread.agg(F.sum("rows")).first()[0] == len(rows)


def _folder(path: str, text: str | None, success: bool) -> str:
    os.makedirs(path)
    if text is not None:
        with open(f"{path}/part-00000", "w") as out:
            out.write(text)
    if success:
        open(f"{path}/_SUCCESS", "w").close()
    return path


def test_reader_checks_marker_and_format(spark, workdir):
    good = _folder(f"{workdir}/good", "1,2,3\n-5,+07,1\n", True)
    assert sorted(tuple(r) for r in read_pair_count_output(spark, good).collect()) == [(-5, 7, 1), (1, 2, 3)]
    with pytest.raises(FileNotFoundError):
        read_pair_count_output(spark, _folder(f"{workdir}/unfinished", "1,2,3\n", False))
    for i, bad in enumerate(["1,2\n", "1,2,3,4\n", "1,2147483648,1\n", "1, 2,3\n", "a,b,c\n"]):
        with pytest.raises(Exception, match="malformed pair-count line"):
            read_pair_count_output(spark, _folder(f"{workdir}/bad{i}", bad, True)).collect()
