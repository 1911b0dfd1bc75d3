"""A stored pair-count table that batches of new counts are merged into.

Layout below the table folder:

* `versions/<name>/`: Parquet versions.  A `full` version holds the whole
  table; a `delta` version holds only one batch's counts.
* `_commits/<name>/`: one small Parquet record per committed version: its
  number, the batch id it merged, its kind and its name.  The record is one
  file, written after the version itself has been written and checked.

Every attempt writes to folders with new names and nothing is ever replaced.
A stop at any point therefore leaves at most a version without a record, or a
record folder without its file; readers see neither, and the next attempt
merges the batch as if it were the first.

The current table is the newest full version plus the deltas after it,
summed per pair (counts of disjoint sets of orders add).  A merge therefore
writes only its batch; every `compact_every` deltas the sum is written as a
new full version, which keeps reads short.  Merging a batch whose id is
already recorded changes nothing, so a batch replayed after a restart is
never added twice.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from basketpairs.workspace import list_folder

PAIR_KEY = ["product1_id", "product2_id"]
_COUNTS = "product1_id LONG, product2_id LONG, co_purchase_count LONG"
_RECORD = "version INT, batch_id STRING, kind STRING, name STRING"


class PairTableError(ValueError):
    """The stored table breaks one of its rules."""


def _write_checked(counts: DataFrame, path: str) -> None:
    """Write counts to `path`; fail unless `product1_id < product2_id`, counts are at least 1 and each pair appears once.

    The rules are checked on the rows while they are written.  Counts that come from
    a grouping by pair are already dealt by it, so this shuffles nothing again.
    """
    pairs = counts.groupBy(*PAIR_KEY).agg(F.min("co_purchase_count").cast("long").alias("co_purchase_count"), F.count("*").alias("rows"), F.count("co_purchase_count").alias("filled"))
    kept = (F.col("product1_id") < F.col("product2_id")) & (F.col("co_purchase_count") >= 1) & (F.col("filled") == F.col("rows"))
    example = lambda wrong: F.max(F.when(wrong, F.to_json(F.struct(*PAIR_KEY, "co_purchase_count"))))
    seen = Observation()
    checked = pairs.observe(seen, example(~F.coalesce(kept, F.lit(False))).alias("broken"), example(F.col("rows") > 1).alias("repeated"))
    checked.select(*PAIR_KEY, "co_purchase_count").write.parquet(path)
    if seen.get.get("broken"):
        raise PairTableError(f"pair-count rule broken by {seen.get['broken']}")
    if seen.get.get("repeated"):
        raise PairTableError(f"pair stored twice: {seen.get['repeated']}")


class PairCountTable:
    """A versioned pair-count table at `path` with a record of merged batches."""

    def __init__(self, spark: SparkSession, path: str, compact_every: int = 8):
        self.spark = spark
        self.path = path.rstrip("/")
        self.compact_every = compact_every

    def _commits(self) -> list[Row]:
        """The record of every committed version, oldest first."""
        records = f"{self.path}/_commits"
        if not list_folder(self.spark, records):
            return []
        return sorted(self.spark.read.schema(_RECORD).parquet(f"{records}/*").collect(), key=lambda r: r.version)

    def version(self) -> int:
        """The newest committed version, 0 when the table is empty."""
        commits = self._commits()
        return commits[-1].version if commits else 0

    def merged_batches(self) -> set[str]:
        """Ids of the batches merged so far."""
        return {r.batch_id for r in self._commits()}

    def _read_version(self, name: str) -> DataFrame:
        return self.spark.read.schema(_COUNTS).parquet(f"{self.path}/versions/{name}")

    def _live_versions(self, commits: list[Row]) -> list[str]:
        last_full = max(r.version for r in commits if r.kind == "full")
        return [r.name for r in commits if r.version >= last_full]

    def read(self) -> DataFrame:
        """The current table: the newest full version plus the deltas after it."""
        commits = self._commits()
        if not commits:
            raise FileNotFoundError(f"no committed version in {self.path}")
        parts = [self._read_version(name) for name in self._live_versions(commits)]
        if len(parts) == 1:
            return parts[0]
        return reduce(DataFrame.unionByName, parts).groupBy(*PAIR_KEY).agg(F.sum("co_purchase_count").alias("co_purchase_count"))

    def _commit(self, counts: DataFrame, batch_id: str, kind: str) -> None:
        """Write the counts, checking them on the way, then record the version."""
        version = self.version() + 1
        name = f"v{version:06d}-{uuid.uuid4().hex}"
        _write_checked(counts, f"{self.path}/versions/{name}")
        record = self.spark.createDataFrame([(version, batch_id, kind, name)], _RECORD)
        record.coalesce(1).write.parquet(f"{self.path}/_commits/{name}")

    def create(self, counts: DataFrame, batch_id: str = "initial") -> None:
        """Store the first version after checking its rules; refuse an existing table."""
        if self.version() > 0:
            raise FileExistsError(f"table already exists: {self.path}")
        self._commit(counts, batch_id, "full")

    def merge(self, batch_counts: DataFrame, batch_id: str) -> bool:
        """Add a batch of counts for orders not yet counted; False when the batch was merged before.

        The batch is checked against the table's rules; since it only adds
        positive counts to ordered pairs, the table keeps them.  The whole
        table is checked again at each compaction.
        """
        commits = self._commits()
        if batch_id in {r.batch_id for r in commits}:
            return False
        self._commit(batch_counts, batch_id, "delta")
        if len(self._live_versions(commits)) >= self.compact_every:
            self.compact()
        return True

    def compact(self) -> None:
        """Write the current table as a new full version, after checking its rules."""
        self._commit(self.read(), f"compaction-{self.version() + 1}", "full")


def pair_count_changes(prior: DataFrame, current: DataFrame) -> DataFrame:
    """Pair by pair: prior and current counts, their change, and new/gone/up/down/same."""
    joined = prior.alias("p").join(current.alias("c"), PAIR_KEY, "full_outer")
    p = F.coalesce(F.col("p.co_purchase_count"), F.lit(0)).cast("long")
    c = F.coalesce(F.col("c.co_purchase_count"), F.lit(0)).cast("long")
    out = joined.select(*PAIR_KEY, p.alias("prior_count"), c.alias("current_count"), (c - p).alias("change"))
    status = (
        F.when(F.col("prior_count") == 0, "new")
        .when(F.col("current_count") == 0, "gone")
        .when(F.col("change") > 0, "up")
        .when(F.col("change") < 0, "down")
        .otherwise("same")
    )
    return out.withColumn("status", status)
