"""The pair-count output: `product1_id,product2_id,count` lines in a new folder.

The output is headerless, unquoted text.  A folder that already exists, even
an empty one, is refused, so a run never mixes its files with another's.
Spark's file commit protocol writes `_SUCCESS` after the last part file, and
readers here accept only folders that carry it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketpairs.functions.lines import FIELD_PATTERN

PAIR_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("product1_id", T.IntegerType(), False),
        T.StructField("product2_id", T.IntegerType(), False),
        T.StructField("co_purchase_count", T.LongType(), False),
    ]
)

SUCCESS_MARKER = "_SUCCESS"


def format_pair_lines(counts: DataFrame) -> DataFrame:
    """Render counts as `line = "p1,p2,count"` in base 10."""
    return counts.select(
        F.concat_ws(
            ",",
            F.col("product1_id").cast("string"),
            F.col("product2_id").cast("string"),
            F.col("co_purchase_count").cast("string"),
        ).alias("line")
    )


def gather_single_partition(lines: DataFrame) -> DataFrame:
    """Move finished rows into one partition, so that one file can be written.

    A round-robin shuffle to one partition: the work before it keeps its
    parallelism, unlike `coalesce(1)`, which would pull the upstream stage
    into a single task.  This is a serial step; use the parallel writer for
    results too large for one task to write.
    """
    return lines.repartition(1)


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a one-column string DataFrame as newline-ended text; refuse an existing folder."""
    lines.write.mode("errorifexists").text(path)


def write_pair_counts(counts: DataFrame, path: str) -> None:
    """The single-file output: format, gather to one partition, write to a new folder."""
    write_lines(gather_single_partition(format_pair_lines(counts)), path)


def write_pair_counts_parallel(counts: DataFrame, path: str) -> None:
    """Write the counts as many part files in parallel, one per partition, to a new folder."""
    write_lines(format_pair_lines(counts), path)


def write_table(df: DataFrame, path: str) -> None:
    """Store a result as a Parquet table in a new folder; refuse to replace one."""
    df.write.mode("errorifexists").parquet(path)


def has_success_marker(spark: SparkSession, path: str) -> bool:
    """True when `path` holds a `_SUCCESS` file, checked through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(hpath, SUCCESS_MARKER)))


def read_pair_count_output(spark: SparkSession, path: str) -> DataFrame:
    """Read a finished pair-count folder back as `(product1_id INT, product2_id INT, co_purchase_count BIGINT)`.

    The folder must carry a success marker.  The format is checked on every
    line, not inferred: exactly three comma-separated base-10 integers, ids
    within 32 bits.  Any other line fails the query with that line.
    """
    if not has_success_marker(spark, path):
        raise FileNotFoundError(f"no {SUCCESS_MARKER} marker in {path}: the run did not finish")
    lines = spark.read.schema("value STRING").text(path)
    line = F.col("value")
    parts = F.split(line, ",", -1)
    f1, f2, f3 = (F.get(parts, i) for i in range(3))
    ok = (
        (F.size(parts) == 3)
        & f1.rlike(FIELD_PATTERN)
        & f2.rlike(FIELD_PATTERN)
        & f3.rlike(FIELD_PATTERN)
        & f1.try_cast("int").isNotNull()
        & f2.try_cast("int").isNotNull()
        & f3.try_cast("long").isNotNull()
    )
    ok = F.coalesce(ok, F.lit(False))
    error = F.raise_error(F.concat(F.lit("malformed pair-count line: '"), line, F.lit("'")))
    return lines.select(
        F.when(ok, f1.try_cast("int")).otherwise(error).alias("product1_id"),
        F.when(ok, f2.try_cast("int")).otherwise(error).alias("product2_id"),
        F.when(ok, f3.try_cast("long")).otherwise(error).alias("co_purchase_count"),
    )
