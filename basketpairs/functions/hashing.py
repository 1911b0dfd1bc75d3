"""Deterministic hashing of ids, for sampling, sketches and block splitting.

All functions are built on Spark's `xxhash64`, so the same id gives the same
value on every executor and in every run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(1 << 53)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unit_hash(*cols: Column | str, seed: int = 0) -> Column:
    """A uniform pseudo-random DOUBLE in [0, 1) determined by the columns and the seed."""
    h = F.xxhash64(F.lit(seed), *[_col(c) for c in cols])
    # Keep 53 bits so the quotient is exact in a double.
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def bucket_hash(*cols: Column | str, buckets: Column | int, seed: int = 0) -> Column:
    """A bucket number in [0, buckets) determined by the columns and the seed."""
    b = F.lit(buckets) if isinstance(buckets, int) else buckets
    return F.pmod(F.xxhash64(F.lit(seed), *[_col(c) for c in cols]), b.cast("long"))
