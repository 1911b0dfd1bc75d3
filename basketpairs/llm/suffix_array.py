"""Removes byte strings that occur elsewhere in the corpus, found with suffix arrays.

Candidate passages are split into shards.  Each shard gets a suffix array by
Larsson-Sadakane refinement: suffixes are ordered by their first bytes, then the
groups that are still equal are refined with the order of the suffixes further
on, which doubles the compared length each time.  Kasai's rule (a suffix shares
at most one byte less with its neighbour than the suffix before it did) gives the
common prefixes.  Shards that hold pieces of one passage are merged by binary
search: the strings of one shard are looked up in the order of the next.

Null texts are empty.  Repeated rows are copies of each other.  Strings never
cross documents.  An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from basketpairs.llm.passages import Cut, remove_spans, repeated_windows

MIN_BYTES = 200
#: Bytes of candidate passages in one suffix array.
SHARD_BYTES = 2 << 20


def suffix_order(x: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of `x` in order; symbols are below 2**20."""
    n = len(x)
    padded = np.concatenate([x + 1, [0, 0]]).astype(np.int64)
    key = padded[:n] << 42 | padded[1 : n + 1] << 21 | padded[2:]
    order = np.argsort(key, kind="stable")
    new = np.concatenate([[True], key[order[1:]] != key[order[:-1]]])
    rank = np.zeros(2 * n + 3, np.int64)
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1] + 1
    slots, done = np.arange(n), 3
    while True:
        ranks = rank[order[slots]]
        same = ranks[1:] == ranks[:-1]
        slots = slots[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
        if not len(slots):
            return order
        members = order[slots]
        group, ahead = rank[members], rank[np.minimum(members + done, 2 * n)]
        inner = np.argsort(group * (n + 1) + ahead, kind="stable")
        members, group, ahead = members[inner], group[inner], ahead[inner]
        order[slots] = members
        new = np.concatenate([[True], (group[1:] != group[:-1]) | (ahead[1:] != ahead[:-1])])
        rank[members] = slots[np.flatnonzero(new)[np.cumsum(new) - 1]] + 1
        done *= 2


def _eight(text: bytes, kind: str) -> np.ndarray:
    """The eight bytes from each place of `text` on as one number, without copying; zeros follow the end."""
    return np.ndarray((len(text),), kind, text + bytes(8), strides=(1,))


def common_prefixes(text: bytes, room: np.ndarray, order: np.ndarray, most: int, stride: int = 32) -> np.ndarray:
    """How many bytes, up to `most`, each suffix shares with the one before it in `order`; `room` is how far each may reach.

    By Kasai's rule a suffix shares at least as much as an earlier one, less the
    distance between them; so every `stride`-th suffix is compared from its
    start, and the others from what the rule guarantees.
    """
    n = len(room)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    eight, shared = _eight(text, "<u8"), np.zeros(n, np.int64)

    def extend(at: np.ndarray) -> None:
        at = at[before[at] >= 0]
        limit, other, s = np.minimum(most, np.minimum(room[at], room[before[at]])), before[at], shared[at]
        while len(at):
            differ = eight[np.minimum(at + s, n - 1)] ^ eight[np.minimum(other + s, n - 1)]
            equal = np.bitwise_count((differ & -differ) - np.uint64(1)) // 8
            s = np.minimum(s + equal, limit)
            shared[at] = s
            more = (equal == 8) & (s < limit)
            at, limit, other, s = at[more], limit[more], other[more], s[more]

    extend(np.arange(0, n, stride))
    rest = np.arange(n)
    rest = rest[rest % stride > 0]
    shared[rest] = np.where(before[rest] >= 0, np.maximum(0, shared[rest - rest % stride] - rest % stride), 0)
    extend(rest)
    return shared[order]


class Shard:
    """The suffix array of some pieces, and the distinct strings of `length` bytes that start in them."""

    def __init__(self, pieces: list[bytes], length: int = MIN_BYTES):
        sizes = np.array([len(p) for p in pieces])
        begins = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
        # Each piece ends with a symbol of its own, so no common prefix reaches beyond a piece.
        text = b"\0".join([*pieces, b""])
        x = np.frombuffer(text, np.uint8).astype(np.int64)
        x[begins + sizes] = 256 + np.arange(len(pieces))
        order = suffix_order(x)
        group = np.empty(len(x), np.int64)
        group[order] = np.cumsum(common_prefixes(text, np.repeat(begins + sizes, sizes + 1) - np.arange(len(x)), order, length) < length) - 1
        strings = np.maximum(sizes - length + 1, 0)
        self.piece = np.repeat(np.arange(len(pieces)), strings)
        self.offset = np.arange(len(self.piece)) - np.repeat(np.cumsum(strings) - strings, strings)
        start = begins[self.piece] + self.offset
        _, first, self.string = np.unique(group[start], return_index=True, return_inverse=True)
        self.starts, self.length = start[first], length
        self.eight = _eight(text, ">u8")

    def find(self, other: Shard, wanted: np.ndarray) -> np.ndarray:
        """Where the `wanted` strings of another shard are among this one's, or -1, by binary search."""
        steps = [*range(0, self.length - 8, 8), self.length - 8]
        queries = other.starts[wanted]

        def below(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            less, equal = np.zeros(len(at), bool), np.ones(len(at), bool)
            for k in steps:
                own, asked = self.eight[self.starts[at] + k], other.eight[queries + k]
                less |= equal & (own < asked)
                equal &= own == asked
            return less, equal

        low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(self.starts))
        while (low < high).any():
            middle = np.minimum((low + high) // 2, len(self.starts) - 1)
            less, open_ = below(middle)[0], low < high
            low, high = np.where(open_ & less, middle + 1, low), np.where(open_ & ~less, middle, high)
        at = np.minimum(low, len(self.starts) - 1)
        return np.where(below(at)[1], at, -1) if len(self.starts) else np.full(len(wanted), -1)


def repeated_strings(pieces: list[bytes], copies: np.ndarray, length: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES) -> list[np.ndarray]:
    """For each piece, whether the string of `length` bytes at each offset starts at least twice in all copies of all pieces."""
    ends = np.cumsum([len(p) for p in pieces])
    cuts = [0, *(np.flatnonzero(np.diff(ends // shard_bytes)) + 1).tolist(), len(pieces)]
    shards, totals, owners = [], [], []
    for a, b in zip(cuts, cuts[1:]):
        shard = Shard(pieces[a:b], length)
        total = np.bincount(shard.string, copies[a:b][shard.piece], len(shard.starts))
        owner, place = np.full(len(total), len(shards)), np.arange(len(total))
        for k, earlier in enumerate(shards):
            new = np.flatnonzero(owner == len(shards))
            found = earlier.find(shard, new)
            new, found = new[found >= 0], found[found >= 0]
            mine = owners[k][0][found] == k
            new, found = new[mine], found[mine]
            owner[new], place[new] = k, found
            totals[k][found] += total[new]
        shards.append(shard)
        totals.append(total)
        owners.append((owner, place))
    out = []
    for shard, (owner, place) in zip(shards, owners):
        often = np.zeros(len(owner), bool)
        for k in np.unique(owner):
            often[owner == k] = totals[k][place[owner == k]] >= 2
        out += np.split(often[shard.string], np.searchsorted(shard.piece, np.arange(1, shard.piece[-1] + 1 if len(shard.piece) else 1)))
    return out


def _match(pieces: list[bytes], copies: np.ndarray, first_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    often = repeated_strings(pieces, copies)
    return np.concatenate(often), np.zeros(sum(map(len, often)), np.int64)


def _bytes(text: bytes):
    return np.frombuffer(text, np.uint8), lambda a, b: text[a:b]


BYTES = Cut(window=MIN_BYTES, gram=32, units=_bytes)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """`doc_id, n_units, n_removed, n_spans, kept` (in bytes): every text without the strings of 200 bytes that also start elsewhere."""
    return remove_spans(docs, repeated_windows(docs, BYTES, _match, SHARD_BYTES), BYTES, b"")
