"""Near-duplicate documents by SimHash, searched with the generalised pigeonhole principle.

Two 64-bit fingerprints within `max_bits` bits must agree closely on at least
one part of the bits.  Correlated bits go into the same part, so that the other
parts stay selective; a dynamic program gives each part the number of bits in
which it may differ, so that the expected candidates are fewest.  "May differ in
t bits" is stated as masks: the part without any t of its bits must be equal.
Fingerprints that agree under a mask are compared, and the links found are
joined into components.

Equal fingerprints are searched once.  A group under one mask that is too large
to compare in one task is split by further bits: of `max_bits + 1` parts of the
bits outside the mask one must be equal too, so no link is lost.

Null and empty texts have fingerprint zero and link like any other.  Texts with
fewer words than a shingle are one shingle.  Repeated rows share a component; an
empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketpairs.llm.components import connected_components
from basketpairs.llm.text import stored, whole

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Fingerprints that the choice of parts and thresholds looks at.
PLAN_SAMPLE = 20_000
#: Fingerprints under one mask that are compared with each other in one task.
MAX_GROUP = 2_000


def text_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of the XXH64 values (seed 42) of all word shingles; zero without words."""
    w = text.lower().split()
    shingles = list(map(b" ".join, zip(*(w[i:] for i in range(shingle_words))))) or ([b" ".join(w)] if w else [])
    if not shingles:
        return 0
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8", len(shingles))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 8192):
        ones += np.unpackbits(hashes[i : i + 8192].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a signed 64-bit number."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return simhash(whole(text).cast("binary"))


def _bit_parts(bits: np.ndarray, m: int) -> list[list[int]]:
    """The 64 bits in `m` parts of nearly equal size, each grown from a bit by the strongest correlation."""
    rho = np.abs(np.nan_to_num(np.corrcoef(bits.T))) if len(bits) > 1 else np.zeros((64, 64))
    free, parts = list(range(64)), []
    for k in range(m):
        part = [free.pop(0)]
        while len(part) < 64 * (k + 1) // m - 64 * k // m:
            part.append(free.pop(int(np.argmax(rho[np.ix_(free, part)].sum(axis=1)))))
        parts.append(part)
    return parts


def search_masks(sample: np.ndarray, total: int, max_bits: int = MAX_BITS) -> list[int]:
    """Masks under one of which any two fingerprints within `max_bits` bits agree.

    The thresholds t_i of m parts add up to max_bits - m + 1 (-1: not searched).
    The cost of a part is its masks times `total` plus the expected candidates,
    from the sample's pairs that agree, or from random bits where those are more.
    """
    bits = np.unpackbits(sample.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    best: tuple[float, list[int]] = (np.inf, [])
    for m in range(1 + max_bits // 2, max_bits + 2):
        costs: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for part in _bit_parts(bits, m):
            mask = sum(1 << b for b in part)
            _, n = np.unique(sample & np.uint64(mask), return_counts=True)
            agree = float((n * (n - 1.0)).sum()) / max(1.0, len(sample) * (len(sample) - 1.0))
            new: dict[int, tuple[float, list[int]]] = {}
            for t in range(-1, max_bits - m + 2):
                masks = [mask & ~sum(1 << b for b in out) for out in combinations(part, t)] if t >= 0 else []
                ways = sum(comb(len(part), i) for i in range(t + 1))
                cost = len(masks) * total + total * total / 2 * ways * max(agree, 0.5 ** len(part)) * (t >= 0)
                for used, (c, chosen) in costs.items():
                    if c + cost < new.get(used + t + 1, (np.inf,))[0]:
                        new[used + t + 1] = (c + cost, chosen + masks)
            costs = new
        best = min(best, costs[max_bits + 1], key=lambda x: x[0])
    return best[1]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _split_masks(mask: int, parts: int) -> list[int]:
    """`mask` widened by each of `parts` parts of the bits outside it."""
    free = [b for b in range(64) if not mask >> b & 1]
    return [mask | sum(1 << b for b in free[i::parts]) for i in range(parts)]


def _spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each node to the smallest node of its component, for positions `a`, `b` that are linked."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while (root[x] != root[y]).any():
        low = np.minimum(root[x], root[y])
        np.minimum.at(root, root[x], low)
        np.minimum.at(root, root[y], low)
        while (root[root] != root).any():
            root = root[root]
    out = root != np.arange(len(nodes))
    return nodes[out], nodes[root[out]]


def _links_in_groups(max_bits: int):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        fp = rows["fp"].to_numpy(np.int64).view(np.uint64)
        new = np.ones(len(rows), bool)
        new[1:] = (rows["mask"].to_numpy()[1:] != rows["mask"].to_numpy()[:-1]) | (rows["value"].to_numpy()[1:] != rows["value"].to_numpy()[:-1])
        group = np.cumsum(new)
        left, right, at, gap = [], [], np.arange(len(rows)), 1
        while len(at := at[at + gap < len(rows)]) and len(at := at[group[at] == group[at + gap]]):
            near = at[np.bitwise_count(fp[at] ^ fp[at + gap]) <= max_bits]
            left.append(near)
            right.append(near + gap)
            gap += 1
        a, b = _spanning_links(np.concatenate(left), np.concatenate(right)) if left else ([], [])
        return pd.DataFrame({"a": fp[a].view(np.int64), "b": fp[b].view(np.int64)}) if len(a) else pd.DataFrame({"a": [], "b": []}, dtype="int64")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for rows in batches:
            rows = rows if rest is None else pd.concat([rest, rows], ignore_index=True)
            last = (rows["mask"] == rows["mask"].iloc[-1]) & (rows["value"] == rows["value"].iloc[-1]) if len(rows) else []
            rest = rows[last].reset_index(drop=True) if len(rows) else None
            if len(rows) and not last.all():
                yield compare(rows[~last].reset_index(drop=True))
        if rest is not None and len(rest):
            yield compare(rest)

    return run


def fingerprint_links(fps: DataFrame, max_bits: int = MAX_BITS, max_group: int = MAX_GROUP) -> DataFrame:
    """Links `(a, b)` that connect all distinct fingerprints `fp` within `max_bits` bits of each other."""
    total = fps.count()
    sample = fps.orderBy(F.xxhash64("fp"), "fp").limit(PLAN_SAMPLE).toPandas()["fp"].to_numpy(np.int64).view(np.uint64)
    masks = search_masks(sample, total, max_bits)
    under = lambda column, rows: rows.select("fp", F.explode(column).alias("mask")).select("mask", F.col("fp").bitwiseAND(F.col("mask")).alias("value"), "fp")
    pairs, todo = None, under(F.array(*(F.lit(_signed(m)) for m in masks)), fps)
    while True:
        crowded = stored(todo.groupBy("mask", "value").count().where(F.col("count") > max_group).drop("count"), "crowded")
        small = todo.join(crowded, ["mask", "value"], "left_anti")
        pairs = small if pairs is None else pairs.unionByName(small)
        wide = [r["mask"] for r in crowded.select("mask").distinct().collect()]
        if not wide:
            break
        finer = F.create_map(*(x for m in wide for x in (F.lit(m), F.array(*(F.lit(_signed(s)) for s in _split_masks(m % (1 << 64), max_bits + 1))))))
        todo = stored(under(finer[F.col("mask")], todo.join(crowded, ["mask", "value"])), "split-groups")
    together = pairs.repartition("mask", "value").sortWithinPartitions("mask", "value", "fp")
    return together.mapInPandas(_links_in_groups(max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """`doc_id, fingerprint, component_id` for every row of `docs`, which has `doc_id, text`.

    `component_id` is the smallest doc_id that links of at most `max_bits` bits reach.
    """
    prints = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")), "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(distinct.select("fp"), max_bits))
    rooted = distinct.join(roots, F.col("fp") == F.col("node"), "left").select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = rooted.join(smallest, "root").select("fp", "component_id")
    return prints.join(components, "fp").select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
