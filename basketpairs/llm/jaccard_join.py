"""Documents whose sets of word shingles are at least 80% alike, by a grouped prefix join.

Shingles are ordered from rare to frequent, by a table of fixed size that counts all
of them in hashed buckets.  Two sets that are alike share several of their first
shingles, so only these prefixes are compared.  Documents with equal sets are one
node, and nodes of equal size and prefix are one group.

Copies of one text could form a square number of pairs.  What is asked for is only
which documents are connected, so each group first meets the most central group
with which it shares prefix shingles, and its own nodes meet its first one.  After that only pairs
of groups that are not yet connected are left.  They are filtered by size and by the
number of shared prefix shingles, expanded to their nodes, and each pair of nodes is
verified on the whole sets.

Shingles are compared by 64-bit hashes.  A text with fewer words than a shingle is
one shingle; null texts and texts without words are linked with nothing.  Texts are
read whole, repeated rows are linked, other columns are ignored, and an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketpairs.llm.components import connected_components
from basketpairs.llm.text import if_small, stored, whole

SHINGLE_WORDS = 5
#: Per cent of the union of two sets that both must hold.
MIN_PERCENT = 80
#: Buckets in which shingles are counted to order them; any order gives right results.
FREQUENCY_BUCKETS = 1 << 20
_PACKED_BUCKETS = 1 << 14
#: Sets alike share one prefix shingle, and one more for each so many that the smaller set has.
SHINGLES_PER_SHARED = 40
#: Words whose hashes a task keeps.
WAITING_WORDS = 500_000

_WEIGHTS = np.random.default_rng(5).integers(1 << 62, 1 << 63, 64).astype(np.uint64) | np.uint64(1)


class WordHashes(dict):
    """A 64-bit hash of each word, kept for the words seen first."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(self) < WAITING_WORDS:
            self[word] = value
        return value


def shingle_set(text: bytes, hashes: WordHashes, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct hashes of a text's word shingles, in order."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(words) < size:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), seed=1)], np.uint64)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    mixed = sum(h[k : len(h) - size + 1 + k] * _WEIGHTS[k] for k in range(size))
    mixed = (mixed ^ mixed >> np.uint64(32)) * _WEIGHTS[-1]
    return np.unique(mixed ^ mixed >> np.uint64(29))


def _bucket(shingles: np.ndarray, table: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(20)).astype(np.int64) % len(table)


def shingle_frequencies(texts: DataFrame) -> np.ndarray:
    """For each bucket the power of two below the number of shingles that all texts have in it."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, total = WordHashes(), np.zeros(FREQUENCY_BUCKETS, np.int64)
        for rows in batches:
            for text in rows["text"]:
                np.add.at(total, _bucket(shingle_set(text, hashes), total), 1)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": seen, "n": total[seen]})

    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        powers = np.zeros(_PACKED_BUCKETS, np.uint8)
        powers[rows["bucket"] % _PACKED_BUCKETS] = np.log2(rows["n"])
        return pd.DataFrame({"part": rows["part"].iloc[:1], "powers": [powers.tobytes()]})

    counts = texts.select("text").mapInPandas(counted, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    parts = counts.withColumn("part", F.expr(f"bucket div {_PACKED_BUCKETS}").cast("int")).groupBy("part").applyInPandas(packed, "part int, powers binary")
    powers = np.zeros((-(-FREQUENCY_BUCKETS // _PACKED_BUCKETS), _PACKED_BUCKETS), np.uint8)
    for part, content in parts.collect():
        powers[part] = np.frombuffer(content, np.uint8)
    return powers.reshape(-1)[:FREQUENCY_BUCKETS]


def prefix_length(n: int) -> int:
    """How many of the first shingles of a set of `n` are compared."""
    return n - -(-MIN_PERCENT * n // 100) + 1 + n // SHINGLES_PER_SHARED


def _signatures(texts: DataFrame) -> DataFrame:
    """`(doc_id, row, n, same_set, same_prefix, prefix)`: the size, digests and first shingles of every text's set."""
    powers = texts.sparkSession.sparkContext.broadcast(shingle_frequencies(texts))

    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for rows in batches:
            out = []
            for text in rows["text"]:
                s = shingle_set(text, hashes)
                first = s[np.argsort(powers.value[_bucket(s, powers.value)], kind="stable")[: prefix_length(len(s))]].view(np.int64) if len(s) else s.view(np.int64)
                out.append((len(s), xxhash.xxh3_128_digest(s.tobytes()), xxhash.xxh3_128_digest(first.tobytes(), seed=len(s)), first))
            yield rows.drop(columns="text").join(pd.DataFrame(out, columns=["n", "same_set", "same_prefix", "prefix"], index=rows.index))

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInPandas(signed, f"doc_id {kind}, row long, n int, same_set binary, same_prefix binary, prefix array<long>")


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs `(a, b)` of rows whose whole sets are alike."""
    pairs = stored(pairs.distinct(), "set-pairs")
    needed = stored(pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct(), "compared-rows")

    @F.pandas_udf("array<long>")
    def shingles(column: pd.Series) -> pd.Series:
        hashes = WordHashes()
        return pd.Series([shingle_set(t, hashes).view(np.int64) for t in column])

    sets = stored(texts.join(if_small(needed), "row", "left_semi").select("row", shingles("text").alias("s")), "compared-sets")
    side = lambda name: sets.select(F.col("row").alias(name), F.col("s").alias(f"s_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", F.size("s_a").alias("x"), F.size("s_b").alias("y"), F.size(F.array_intersect("s_a", "s_b")).alias("common"))
    return stored(both.where(100 * F.col("common") >= MIN_PERCENT * (F.col("x") + F.col("y") - F.col("common"))).select("a", "b"), "set-links")


def _may_be_alike(n: str, m: str, shared: str) -> Column:
    """Whether sets of sizes `n` and `m` with so many shared prefix shingles can be alike."""
    least, most = F.least(n, m), F.greatest(n, m)
    return (100 * least >= MIN_PERCENT * most) & (F.col(shared) >= 1 + F.floor(least / SHINGLES_PER_SHARED))


def _roots(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """`nodes` with the smallest node that the links reach from each."""
    found = connected_components(links).withColumnRenamed("node", "linked")
    return nodes.join(found, F.col("node") == F.col("linked"), "left").withColumn("root", F.coalesce("root", "node")).drop("linked")


def similar_documents(docs: DataFrame) -> DataFrame:
    """`doc_id, n_shingles, component_id` for every row of `docs` (`doc_id, text`).

    `component_id` is the smallest doc_id that links between documents reach.
    """
    texts = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), whole("text").cast("binary").alias("text"))
    signed = stored(_signatures(texts), "set-signatures")
    filled = signed.where("n > 0")
    nodes = filled.groupBy("same_set").agg(F.min("row").alias("node"), F.min("same_prefix").alias("same_prefix"), F.min("n").alias("n"))
    groups = nodes.groupBy("same_prefix").agg(F.min("node").alias("g"))
    nodes = stored(nodes.join(groups, "same_prefix").select("same_set", "node", "n", "g"), "set-nodes")

    prefixes = filled.select("row", "n", "prefix").join(if_small(stored(nodes.select(F.col("g").alias("row")).distinct(), "groups")), "row", "left_semi")
    shingles = stored(prefixes.select(F.col("row").alias("g"), "n", F.explode("prefix").alias("shingle")), "prefix-shingles")
    often = shingles.groupBy("shingle").agg(F.count("*").alias("k")).where("k > 1").select("shingle")
    index = stored(shingles.join(often, "shingle", "left_semi"), "shared-prefix-shingles")

    # The text that others are copied from has the fewest shingles of its own: of the groups with a shingle, all others meet that one.
    central = index.groupBy("g").agg(F.count("*").alias("held"))
    rated = index.join(central, "g")
    first = rated.groupBy("shingle").agg(F.max(F.struct("held", F.xxhash64("g").alias("h"), "g", "n")).alias("f")).select("shingle", F.col("f.g").alias("first"), F.col("f.n").alias("m"))
    met = index.join(first, "shingle").where("g <> first").groupBy("g", "n", "first", "m").agg(F.count("*").alias("shared")).where(_may_be_alike("n", "m", "shared"))
    partner = met.groupBy("g").agg(F.max_by("first", F.struct("shared", "first")).alias("b"))
    links = _verified(partner.select(F.col("g").alias("a"), "b").unionByName(nodes.where("node <> g").select(F.col("node").alias("a"), F.col("g").alias("b"))), texts)

    # Groups that are still apart: each part of a group that is connected stands for its nodes.
    rooted = stored(_roots(nodes.select("node", "n", "g"), links), "first-components")
    parts = rooted.select("g", "root").distinct()
    placed = stored(index.select("shingle", "g", "n").join(parts, "g"), "placed-shingles")
    split = placed.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("shingle")
    apart = stored(placed.join(split, "shingle", "left_semi"), "parts-to-compare")
    other = apart.select("shingle", F.col("g").alias("h"), F.col("n").alias("m"), F.col("root").alias("other"))
    near = apart.join(other, "shingle").where("root < other AND 100 * least(n, m) >= 80 * greatest(n, m)")
    near = near.groupBy("g", "root", "n", "h", "other", "m").agg(F.count("*").alias("shared")).where(_may_be_alike("n", "m", "shared")).select("g", "root", "h", "other")
    inside = parts.join(parts.select("g", F.col("root").alias("other")), "g").where("root < other").select("g", "root", F.col("g").alias("h"), "other")
    of_part = lambda node, g, root: rooted.select(F.col("node").alias(node), F.col("g").alias(g), F.col("root").alias(root))
    rest = near.unionByName(inside).distinct().join(of_part("a", "g", "root"), ["g", "root"]).join(of_part("b", "h", "other"), ["h", "other"]).select("a", "b")
    final = _roots(nodes.select("same_set", "node"), links.unionByName(_verified(rest, texts)))

    ids = stored(filled.select("doc_id", "same_set").join(final.select("same_set", "root"), "same_set"), "rooted-documents")
    smallest = ids.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    of_set = final.select("same_set", "root").join(smallest, "root").select("same_set", "component_id")
    return signed.select("doc_id", "n", "same_set").join(of_set, "same_set", "left").select("doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
