"""Command line: `python -m basketpairs.plans.cli <input_path> <output_path>`.

Runs the strict text job on the active or a new Spark session, then prints
the elapsed time of the job and the output path.
"""

from __future__ import annotations

import sys
import time

from pyspark.sql import SparkSession

from basketpairs.plans.jobs import co_purchase_job

USAGE = "Usage: basketpairs <input_path> <output_path>"


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = sys.argv[1:] if argv is None else argv
    if len(args) != 2:
        print(USAGE)
        return 1
    input_path, output_path = args
    session = spark or SparkSession.builder.appName("basket pair counts").getOrCreate()
    start = time.perf_counter()
    co_purchase_job(session, input_path, output_path)
    elapsed = time.perf_counter() - start
    print(f"Counted all pairs in {elapsed:.1f} seconds")
    print(f"Pair counts are in {output_path}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
