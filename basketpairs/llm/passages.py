"""Candidate passages for exact substring search: where long strings may repeat.

Comparing every suffix of a corpus means moving every suffix.  Instead each window
(the string length searched for) belongs to the smallest hash among the short
grams it holds.  Equal windows hold equal grams, so they belong to equal grams at
equal distances.  Neighbouring windows with the same gram travel together as one
piece, and pieces whose gram occurs once in the corpus don't travel at all.

Which grams repeat is told to the tasks by a bitmap.  A wrongly set bit only lets
a piece travel in vain.  Where the bitmap would exceed `MAX_FILTER_BITS`, all
pieces travel.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketpairs.llm.text import stored, whole

MAX_FILTER_BITS = 1 << 30
_BUCKET_BITS = 32768  # bits in one bitmap that Spark builds


@dataclass(frozen=True)
class Cut:
    """How texts are cut: into units, with `window` units searched for and grams of `gram` (a power of two) units."""

    window: int
    gram: int
    #: Numbers for the units of a text, and a function that gives the bytes of units a to b.
    units: Callable[[bytes], tuple[np.ndarray, Callable[[int, int], bytes]]]


def _joined_bounds(texts: list[np.ndarray], cut: Cut) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    lengths = np.array([len(t) for t in texts])
    units = np.concatenate(texts)
    if len(units) < cut.window:
        return (np.zeros(0, np.int64),) * 4
    h = (units.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    size = 1
    while size < cut.gram:
        h = (h[:-size] ^ (h[:-size] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + h[size:]
        size *= 2
    h ^= h >> np.uint64(32)
    # The smallest hash of each window, the leftmost where hashes are equal.
    low = (h << np.uint64(32)) | np.arange(len(h), dtype=np.uint64)
    grams, size = cut.window - cut.gram + 1, 1
    while 2 * size <= grams:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    rest = grams - size
    at = (np.minimum(low[: len(low) - rest], low[rest:]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    # Windows that reach into the next text belong to none.
    begins, windows = np.cumsum(lengths) - lengths, np.maximum(lengths - cut.window + 1, 0)
    owner = np.repeat(np.tile(np.array([1, 0]), len(texts)) * np.repeat(np.arange(1, len(texts) + 1), 2), np.stack([windows, lengths - windows], axis=1).reshape(-1))[: len(at)] - 1
    first = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (owner[1:] != owner[:-1])]))
    last = np.concatenate([first[1:], [len(at)]]) - 1
    inside = owner[first] >= 0
    first, last = first[inside], last[inside]
    own = owner[first]
    return own, h[at[first]].view(np.int64), first - begins[own], last - begins[own]


def piece_bounds(texts: list[np.ndarray], cut: Cut, together: int = 1 << 16) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, key, first window and last window of every piece of some texts, given as units; short texts are worked on together."""
    groups = np.cumsum([len(t) for t in texts]) // together
    cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(texts)]
    parts = [(a, _joined_bounds(texts[a:b], cut)) for a, b in zip(cuts, cuts[1:]) if a < b]
    if not parts:
        return (np.zeros(0, np.int64),) * 4
    return np.concatenate([a + p[0] for a, p in parts]), *(np.concatenate([p[k] for _, p in parts]) for k in (1, 2, 3))


def _portions(batches: Iterator[pd.DataFrame], column: str = "text", most: int = 1 << 20) -> Iterator[pd.DataFrame]:
    """The rows of all batches with about `most` bytes in `column` at a time, since cut texts take many times their size."""
    for rows in batches:
        portion = np.cumsum(rows[column].str.len().to_numpy(np.int64)) // most
        bounds = [0, *(np.flatnonzero(np.diff(portion)) + 1).tolist(), len(rows)]
        for a, b in zip(bounds, bounds[1:]):
            if a < b:
                yield rows.iloc[a:b]


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce(F.col("doc_id"), F.lit((1 << 63) - 1)).cast("long").alias("doc_id"), whole("text").cast("binary").alias("text"))


def repeated_keys(docs: DataFrame, cut: Cut) -> np.ndarray | None:
    """A bitmap of the keys that occur at least twice, or None if it would be too large."""

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _portions(batches):
            yield pd.DataFrame({"key": piece_bounds([cut.units(t)[0] for t in rows["text"]], cut)[1]})

    repeated = stored(_texts(docs).select("text").mapInPandas(keys, "key long").groupBy("key").count().where("count > 1").select("key"), "repeated-keys")
    bits = max(_BUCKET_BITS, 1 << int(16 * repeated.count()).bit_length())
    if bits > MAX_FILTER_BITS:
        return None
    place = F.col("key").bitwiseAND(F.lit(bits - 1)) + 1
    parts = repeated.groupBy(F.bitmap_bucket_number(place).alias("b")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("m")).collect()
    bitmap = np.zeros((bits // _BUCKET_BITS, _BUCKET_BITS // 8), np.uint8)
    for row in parts:
        bitmap[row["b"] - 1] = np.frombuffer(row["m"], np.uint8)
    return bitmap.reshape(-1)


def candidate_pieces(docs: DataFrame, cut: Cut) -> DataFrame:
    """`(doc_id, start, key, windows, piece)`: the pieces of all texts whose key may repeat."""
    bitmap = repeated_keys(docs, cut)
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for rows in _portions(batches):
            cuts = [cut.units(t) for t in rows["text"]]
            own, keys, first, last = piece_bounds([units for units, _ in cuts], cut)
            if known is not None:
                place = keys & (len(known) * 8 - 1)
                may = (known[place >> 3] >> (place & 7).astype(np.uint8) & 1) > 0
                own, keys, first, last = own[may], keys[may], first[may], last[may]
            content = [cuts[k][1](a, b) for k, a, b in zip(own.tolist(), first.tolist(), (last + cut.window).tolist())]
            yield pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()[own], "start": first, "key": keys, "windows": last - first + 1, "piece": content})

    return _texts(docs).mapInPandas(pieces, "doc_id long, start long, key long, windows int, piece binary")


#: Takes pieces, their numbers of copies and smallest doc_ids; returns, for all windows of all
#: pieces in order, whether the window occurs twice or more, and the smallest doc_id that holds it.
Matcher = Callable[[list[bytes], np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def repeated_windows(docs: DataFrame, cut: Cut, match: Matcher, batch_bytes: int) -> DataFrame:
    """`(doc_id, start, end, first_id)`: units from `start` to `end` are covered by windows that occur twice or more, first in `first_id`.

    Equal pieces are counted before they travel.  Pieces of one key meet in one
    task, which compares about `batch_bytes` at a time.
    """
    pieces = candidate_pieces(docs, cut).withColumn("hash", F.xxhash64("piece"))
    distinct = pieces.groupBy("key", "hash", "windows", "piece").agg(F.count("*").alias("n"), F.min("doc_id").alias("first_id"))

    def matched(rows: pd.DataFrame) -> pd.DataFrame:
        # A piece without others of its key only repeats as a whole.
        alone = ~rows["key"].duplicated(keep=False).to_numpy()
        sure = rows[alone & (rows["n"].to_numpy() > 1)]
        out = [pd.DataFrame({"key": sure["key"], "hash": sure["hash"], "a": 0, "b": sure["windows"] - 1, "first_id": sure["first_id"]})]
        rows = rows[~alone]
        if len(rows):
            often, first_id = match(list(rows["piece"]), rows["n"].to_numpy(np.int64), rows["first_id"].to_numpy(np.int64))
            windows = rows["windows"].to_numpy(np.int64)
            piece = np.repeat(np.arange(len(rows)), windows)
            offset = np.arange(len(piece)) - np.repeat(np.cumsum(windows) - windows, windows)
            new = np.concatenate([[True], (piece[1:] != piece[:-1]) | (often[1:] != often[:-1]) | (first_id[1:] != first_id[:-1])])
            a = np.flatnonzero(new)
            b = np.concatenate([a[1:], [len(piece)]]) - 1
            a, b = a[often[a]], b[often[a]]
            own = rows.iloc[piece[a]]
            out.append(pd.DataFrame({"key": own["key"].to_numpy(), "hash": own["hash"].to_numpy(), "a": offset[a], "b": offset[b], "first_id": first_id[a]}))
        return pd.concat(out, ignore_index=True)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []
        size, portion = 0, batch_bytes // 8
        for rows in _portions(batches, "piece", portion):
            waiting.append(rows)
            size += int(rows["piece"].str.len().sum())
            # Rows come sorted by key; the last key may go on in the next portion.
            if size >= batch_bytes - portion and waiting[0]["key"].iloc[0] != rows["key"].iloc[-1]:
                every = pd.concat(waiting, ignore_index=True)
                open_key = every["key"] == every["key"].iloc[-1]
                yield matched(every[~open_key].reset_index(drop=True))
                waiting = [every[open_key]]
                size = int(waiting[0]["piece"].str.len().sum())
        if waiting:
            yield matched(pd.concat(waiting, ignore_index=True))

    together = distinct.repartition("key").sortWithinPartitions("key")
    found = stored(together.mapInPandas(run, "key long, hash long, a long, b long, first_id long"), "repeated-windows")
    places = pieces.select("doc_id", "start", "key", "hash").join(found, ["key", "hash"])
    return places.select("doc_id", (F.col("start") + F.col("a")).alias("start"), (F.col("start") + F.col("b") + cut.window).alias("end"), "first_id")


def remove_spans(docs: DataFrame, spans: DataFrame, cut: Cut, joiner: bytes) -> DataFrame:
    """`doc_id, n_units, n_removed, n_spans, kept`: each text without the units in `spans`; the rest is joined by `joiner`."""

    @F.pandas_udf("n_units long, n_removed long, n_spans long, kept binary")
    def cut_out(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        out = []
        for text, a, b in zip(texts, starts, ends):
            units, content = cut.units(text)
            n = len(units)
            if a is None or not len(a):
                out.append((n, 0, 0, content(0, n)))
                continue
            order = np.argsort(a, kind="stable")
            a, b = np.minimum(np.asarray(a)[order], n), np.minimum(np.maximum.accumulate(np.asarray(b)[order]), n)
            new = np.concatenate([[True], a[1:] > b[:-1]])
            a, b = a[new], b[np.concatenate([new[1:], [True]])]
            kept = [content(x, y) for x, y in zip([0, *b.tolist()], [*a.tolist(), n]) if x < y]
            out.append((n, int((b - a).sum()), len(a), joiner.join(kept)))
        return pd.DataFrame(out, columns=["n_units", "n_removed", "n_spans", "kept"])

    by_doc = spans.groupBy(F.col("doc_id").alias("owner")).agg(F.collect_list(F.struct("start", "end")).alias("s"))
    texts = docs.select("doc_id", whole("text").cast("binary").alias("text"))
    joined = texts.join(by_doc, F.coalesce(F.col("doc_id"), F.lit((1 << 63) - 1)) == F.col("owner"), "left")
    return joined.select("doc_id", cut_out("text", F.col("s.start"), F.col("s.end")).alias("r")).select("doc_id", "r.*")
