"""Removes passages that an earlier document holds, found with prefix-partitioned suffix trees.

The suffixes of candidate passages are split by their first words: a group that is
too large is split by one more word, until each fits in memory.  The subtree of a
group is its suffixes in order with the number of words that neighbours share.  Its
inner nodes at least `WINDOW_WORDS` deep that can't be extended are the maximal
repeats, and the smallest doc_id below such a node is the document that keeps the
passage.  Candidate passages are at most 22 words long; a longer repeat shows up as
several that overlap, which cover the same words.

Null texts have no words.  Repeats inside one document, and repeated rows of one
doc_id, are kept.  Passages never cross documents.  Texts may be of any length.  An
empty table gives an empty result.  Columns besides `doc_id` and `text` are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketpairs.llm.passages import Cut, remove_spans, repeated_windows

WINDOW_WORDS = 13
#: Suffixes in one subtree.
SUBTREE_SUFFIXES = 100_000
BATCH_BYTES = 4 << 20


def prefix_groups(suffixes: np.ndarray, most: int = SUBTREE_SUFFIXES) -> Iterator[tuple[np.ndarray, int]]:
    """Rows of `suffixes` (one word number per column) that share a prefix, with its length; at most `most` rows unless all words are equal."""
    waiting = [(np.arange(len(suffixes)), 0)]
    while waiting:
        rows, depth = waiting.pop()
        if len(rows) <= most or depth == suffixes.shape[1]:
            yield rows, depth
            continue
        word = suffixes[rows, depth]
        order = np.argsort(word, kind="stable")
        waiting += [(part, depth + 1) for part in np.split(rows[order], np.flatnonzero(np.diff(word[order])) + 1)]


def _sorted_suffixes(suffixes: np.ndarray, words: int) -> np.ndarray:
    """The order of suffixes, compared several word numbers (below `words`) at a time."""
    bits = int(words + 1).bit_length()
    keys = []
    for first in range(0, suffixes.shape[1], 62 // bits):
        key = np.zeros(len(suffixes), np.int64)
        for column in suffixes[:, first : first + 62 // bits].T:
            key = key << bits | (column + 1)
        keys.append(key)
    return np.lexsort(keys[::-1])


@dataclass(frozen=True)
class Repeats:
    """Maximal repeats of one length: each row is a place where one starts."""

    length: int
    #: The suffix that starts there, numbered through all pieces; only suffixes of at least the searched length count.
    suffix: np.ndarray
    #: How often the repeat occurs in all copies of all pieces, and the smallest doc_id that holds it.
    occurrences: np.ndarray
    first_id: np.ndarray


def maximal_repeats(pieces: list[bytes], copies: np.ndarray, first_ids: np.ndarray, size: int = WINDOW_WORDS, most: int = SUBTREE_SUFFIXES) -> Iterator[Repeats]:
    """The passages of at least `size` words that occur twice or more in the pieces, and less often with any word added on either side.

    They are the subtrees' inner nodes whose suffixes follow on different words.
    The start and the end of a piece count as words of their own.
    """
    number: dict[bytes, int] = {}
    split = [p.split() for p in pieces]
    flat = np.array([number.setdefault(w, len(number)) for words in split for w in words], np.int32)
    lengths = np.array([len(words) for words in split])
    starts = np.maximum(lengths - size + 1, 0)
    piece = np.repeat(np.arange(len(pieces)), starts)
    offset = np.arange(len(piece)) - np.repeat(np.cumsum(starts) - starts, starts)
    if not len(piece):
        return
    at, room = (np.cumsum(lengths) - lengths)[piece] + offset, lengths[piece] - offset
    column = np.arange(room.max())
    suffixes = np.where(column < room[:, None], flat[np.minimum(at[:, None] + column, len(flat) - 1)], np.int32(-1))
    # Suffixes follow on one word where the lowest and the highest word before them are equal.
    low, high = (np.where(offset > 0, flat[at - 1], edge) for edge in (-1, len(number)))
    copies, first_ids = copies[piece], first_ids[piece]
    for rows, _ in prefix_groups(suffixes[:, :size], most):
        rows = rows[_sorted_suffixes(suffixes[rows], len(number))]
        ordered = suffixes[rows]
        shared = np.cumprod(ordered[1:] == ordered[:-1], axis=1, dtype=np.int8).sum(axis=1)
        shared = np.concatenate([[0], np.minimum(shared, np.minimum(room[rows[1:]], room[rows[:-1]]))])
        for depth in range(size, len(column) + 1):
            begin = np.flatnonzero(shared < depth)
            members = np.diff(begin, append=len(rows))
            total = np.add.reduceat(copies[rows], begin)
            repeats = (total > 1) & (room[rows[begin]] >= depth)
            ends = np.logical_or.reduceat((room[rows] == depth) | (shared == depth), begin)
            node = repeats & ends & (np.minimum.reduceat(low[rows], begin) != np.maximum.reduceat(high[rows], begin))
            if node.any():
                inside = np.repeat(node, members)
                yield Repeats(depth, rows[inside], np.repeat(total[node], members[node]), np.repeat(np.minimum.reduceat(first_ids[rows], begin)[node], members[node]))
            # Only passages that repeat at this length can repeat at a greater one.
            deeper = np.repeat(repeats, members)
            rows, shared = rows[deeper], shared[deeper]
            if not len(rows):
                break


def earliest_owners(pieces: list[bytes], copies: np.ndarray, first_ids: np.ndarray, size: int = WINDOW_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """For every window of every piece: whether it repeats, and the smallest doc_id that holds it.

    A window lies in a maximal repeat that occurs just as often as the window itself.
    """
    owner = np.full(sum(max(p.count(b" ") + 2 - size, 0) for p in pieces), np.iinfo(np.int64).max)
    for found in maximal_repeats(pieces, copies, first_ids, size):
        for later in range(found.length - size + 1):
            owner[found.suffix + later] = np.minimum(owner[found.suffix + later], found.first_id)
    return owner < np.iinfo(np.int64).max, owner


def _words(text: bytes):
    w = text.split()
    return np.fromiter(map(crc32, w), np.uint64, len(w)), lambda a, b: b" ".join(w[a:b])


WORDS = Cut(window=WINDOW_WORDS, gram=4, units=_words)


def remove_earlier_passages(docs: DataFrame) -> DataFrame:
    """`doc_id, n_units, n_removed, n_spans, kept` (in words): every text without the 13-word windows that start in a document with a smaller doc_id."""
    spans = repeated_windows(docs, WORDS, earliest_owners, BATCH_BYTES).where(F.col("first_id") < F.col("doc_id"))
    return remove_spans(docs, spans, WORDS, b" ")
