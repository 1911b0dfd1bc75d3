"""How the tokens of two tokenizers correspond, counted over a whole corpus.

Both tokenizers cut the same bytes.  Tokens whose byte ranges overlap are linked;
where both have a boundary, a group of tokens ends.  For each pair of token ids the
corpus tells how many documents hold it linked, and so which id of the second
tokenizer goes best with an id of the first.

There are far more records of a pair in a document than memory holds, so they are
counted outside it.  Tasks put the documents in runs; the records of a run are
sorted by pair, split by the first id into `RADIX` parts, and compressed.  The parts
of up to about `SLICE_RUNS` runs are merged with a heap, which counts each pair.
These counts add up to one table, bounded by the two vocabularies, ordered by
the first id so that each id's highest count is known at the end of its pairs.  The
table then meets the runs again, part by part, and what its counts add to each
document is summed up.

Texts that are null, empty or not restored exactly by both tokenizers have no
tokens: all their numbers are 0.  Documents are read whole, repeated rows count
each time, equal highest counts are all best, other columns are ignored, and an
empty table gives an empty result.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketpairs.llm.text import stored, whole

RADIX = 32
#: Links that a task gathers before it closes a run; a run ends with a document.
RUN_LINKS = 4_000_000
#: Runs that are merged together, on average.
SLICE_RUNS = 64
#: First ids that the heap hands on at a time.
MERGED_IDS = 1024
#: Bytes of text that are aligned together.
TOGETHER = 4 << 20

#: How a byte-level vocabulary splits text into words before it merges bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The fast encoder fails on very long runs of white space.
_LONG_SPACE = re.compile(r"\s{1000}")

#: A tokenizer: the token ids of each text, and the bytes of each id.
Encoder = tuple[Callable[[list[str]], list[np.ndarray]], list[bytes]]


@lru_cache(maxsize=4)
def byte_level_encoder(path: str) -> Encoder:
    """The byte-level tokenizer of a JSON file, for texts with a space put before them."""
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    # Vocabularies of this kind write a byte as its own character where that is visible, else as the next free one from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = dict(zip(map(chr, shown), shown)) | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(shown)))}
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["id"] for t in content["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): k for token, k in content["model"]["vocab"].items() if k not in special}
    fast = tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
    of_id = [b""] * (1 + max(chain(ranks.values(), special)))
    for token, k in ranks.items():
        of_id[k] = token

    def encode(texts: list[str]) -> list[np.ndarray]:
        return [np.array(plain.encode(" " + t, add_special_tokens=False).ids) if _LONG_SPACE.search(t) else fast.encode_to_numpy(" " + t, disallowed_special=()) for t in texts]

    return encode, of_id


@lru_cache(maxsize=4)
def piece_encoder(path: str) -> Encoder:
    """The tokenizer of a SentencePiece file, which itself puts a space before a text."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    piece = lambda k: bytes([int(model.id_to_piece(k)[3:5], 16)]) if model.is_byte(k) else model.id_to_piece(k).replace("▁", " ").encode()
    return lambda texts: [np.array(ids, np.int64) for ids in model.encode(texts, num_threads=1)], [piece(k) for k in range(model.get_piece_size())]


def _written_ids(count: int, between: str, last: str) -> tuple[np.ndarray, np.ndarray]:
    """Each id in decimal digits and what follows it, as rows of bytes with their lengths: first those inside a group, then those at its end."""
    written = [f"{k}{end}".encode() for end in (between, last) for k in range(count)]
    return np.array(written, "S8").view(np.uint8).reshape(-1, 8), np.array([len(w) for w in written])


class Aligner:
    """Links the tokens of two encoders in some texts at a time."""

    def __init__(self, first: Encoder, second: Encoder):
        self.sides = first, second
        self.lengths = [np.array([len(b) for b in of_id]) for _, of_id in self.sides]
        text, sizes = zip(_written_ids(len(first[1]), ",", "|"), _written_ids(len(second[1]), ",", ";"))
        self.text, self.sizes = np.concatenate(text), np.concatenate(sizes)

    def _tokens(self, texts: list[str]) -> tuple[np.ndarray, list[list[np.ndarray]]]:
        """The places of the texts that both encoders restore, and their tokens by either one."""
        sides = [encode(texts) for encode, _ in self.sides]
        right = [all(b"".join(map(of_id.__getitem__, ids[k].tolist())) == (" " + t).encode() for ids, (_, of_id) in zip(sides, self.sides)) and bool(t) for k, t in enumerate(texts)]
        at = np.flatnonzero(right)
        return at, [[ids[k] for k in at] for ids in sides]

    def align(self, texts: list[str]) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
        """A row of numbers for each text; the pair `a * (size of the second vocabulary) + b` of every link, and its text."""
        at, sides = self._tokens(texts)
        out = pd.DataFrame({"n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "groups_sha256": np.full(len(texts), "", object)}, index=range(len(texts)))
        if not len(at):
            return out, np.zeros(0, np.int64), np.zeros(0, np.int64)
        n_a, n_b = (np.array([len(x) for x in ids]) for ids in sides)
        a, b = (np.concatenate(ids).astype(np.int64) for ids in sides)
        end_a, end_b = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        mark = np.zeros(end_a[-1] + 1, np.uint8)
        mark[end_a] = 1
        mark[end_b] += 2
        # Between two neighbouring boundaries of either side lies exactly one link.
        ends = np.flatnonzero(mark)
        in_a, in_b = mark[ends] & 1, mark[ends] >> 1
        of_a, of_b = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
        text = np.repeat(np.arange(len(at)), n_a)[of_a]
        last_a, last_b = mark[end_a] == 3, mark[end_b] == 3
        groups = np.bincount(text, in_a & in_b, len(at)).astype(np.int64)
        # Each group is written as its first tokens, then its second ones.
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        until_a, until_b = np.flatnonzero(last_a) + 1, np.concatenate([[0], np.flatnonzero(last_b) + 1])
        written = np.empty(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + until_b[group_a]] = a + last_a * len(self.lengths[0])
        written[np.arange(len(b)) + until_a[group_b]] = 2 * len(self.lengths[0]) + b + last_b * len(self.lengths[1])
        size = self.sizes[written]
        content = self.text[written][np.arange(8) < size[:, None]].tobytes()
        cuts = np.concatenate([[0], np.cumsum(size)[np.cumsum(n_a + n_b) - 1]]).tolist()
        digests = [sha256(content[x : y - 1]).hexdigest() for x, y in zip(cuts, cuts[1:])]
        for name, values in {"n_a": n_a, "n_b": n_b, "n_groups": groups, "n_links": np.bincount(text, minlength=len(at)), "groups_sha256": digests}.items():
            out.loc[at, name] = values
        return out, a[of_a] * len(self.lengths[1]) + b[of_b], at[text]


def packed(*columns: np.ndarray) -> bytes:
    """Whole numbers of equal types in compressed form; bytes of equal weight lie together, since most are 0."""
    planes = [np.ascontiguousarray(c, np.int64).view(np.uint8).reshape(-1, 8).T.tobytes() for c in columns]
    return zstandard.ZstdCompressor(level=1).compress(len(columns).to_bytes(8, "little") + b"".join(planes))


def unpacked(data: bytes) -> list[np.ndarray]:
    """The columns that `packed` was given."""
    content = zstandard.ZstdDecompressor().decompress(data)
    planes = np.frombuffer(content, np.uint8, offset=8).reshape(int.from_bytes(content[:8], "little"), 8, -1)
    return [np.ascontiguousarray(p.T).view(np.int64).reshape(-1) for p in planes]


def _steps(values: np.ndarray) -> np.ndarray:
    return np.diff(values, prepend=0)


def _run_parts(run: int, pairs: list[np.ndarray], places: list[np.ndarray], second: int) -> Iterator[dict]:
    """The sorted records of one run, split by the first id: pairs with their numbers of documents, and these documents with their numbers of links."""
    documents = 1 + max((int(p.max()) for p in places if len(p)), default=0)
    records, links = np.unique(np.concatenate(pairs) * documents + np.concatenate(places), return_counts=True)
    pair, place = np.divmod(records, documents)
    part = pair // second % RADIX
    for k in range(RADIX):
        own = np.flatnonzero(part == k)
        if len(own):
            found, held = np.unique(pair[own], return_counts=True)
            yield {"run": run, "part": k, "pairs": packed(_steps(found), held), "members": packed(place[own], links[own])}


def aligned_runs(docs: DataFrame, encoders: Callable[[], tuple[Encoder, Encoder]]) -> DataFrame:
    """For each document its own numbers, and for each run its parts, as rows of one table; `place` is a document's place in its run."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    columns = {"run": "long", "place": "long", "doc_id": id_type, "n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups_sha256": "string", "part": "int", "pairs": "binary", "members": "binary"}

    def aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(*encoders())
        second = len(aligner.lengths[1])
        run, held, count, pairs, places = None, 0, 0, [], []
        for rows in batches:
            if not len(rows):
                continue
            group = np.cumsum(rows["text"].str.len().to_numpy()) // TOGETHER
            for part in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(group)) + 1):
                own = rows.iloc[part]
                run = int(own["row"].iloc[0]) if run is None else run
                numbers, pair, place = aligner.align(list(own["text"]))
                yield numbers.assign(run=run, place=np.arange(count, count + len(own)), doc_id=own["doc_id"].to_numpy(), part=None, pairs=None, members=None)[list(columns)]
                pairs.append(pair)
                places.append(place + count)
                count, held = count + len(own), held + len(pair)
                if held >= RUN_LINKS:
                    yield pd.DataFrame([dict.fromkeys(columns) | part for part in _run_parts(run, pairs, places, second)])
                    run, held, count, pairs, places = None, 0, 0, [], []
        if held:
            yield pd.DataFrame([dict.fromkeys(columns) | part for part in _run_parts(run, pairs, places, second)])

    texts = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), whole("text").alias("text"))
    return texts.mapInPandas(aligned, ", ".join(f"{k} {t}" for k, t in columns.items()))


def merged_counts(runs: list[bytes], second: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of some sorted runs in order, with their numbers of documents; a heap brings equal first ids together."""

    def blocks(k: int, run: bytes) -> Iterator[tuple]:
        steps, held = unpacked(run)
        pairs = np.cumsum(steps)
        block = pairs // (second * MERGED_IDS)
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(pairs)]
        for x, y in zip(cuts, cuts[1:]):
            yield int(block[x]), k, pairs[x:y], held[x:y]

    for _, same in groupby(heapq.merge(*(blocks(k, r) for k, r in enumerate(runs)), key=itemgetter(0, 1)), key=itemgetter(0)):
        _, _, pairs, held = zip(*same)
        found, place = np.unique(np.concatenate(pairs), return_inverse=True)
        total = np.zeros(len(found), np.int64)
        np.add.at(total, place, np.concatenate(held))
        yield found, total


def align_tokens(docs: DataFrame, encoders: Callable[[], tuple[Encoder, Encoder]]) -> DataFrame:
    """`doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256` for every row of `docs` (`doc_id, text`).

    `encoders` gives the two tokenizers and is called inside the tasks.  `n_best`
    counts the links whose pair is in more documents than any other pair of its
    first id, `count_sum` adds up the documents of all links' pairs.
    """
    rows = stored(aligned_runs(docs, encoders), "aligned-runs")
    runs = rows.where("part IS NOT NULL")
    slices = 1 + runs.select("run").distinct().count() // SLICE_RUNS
    runs = runs.withColumn("slice", F.pmod(F.xxhash64("run"), F.lit(slices)).cast("int"))

    def count_pairs(group: pd.DataFrame) -> pd.DataFrame:
        second = len(encoders()[1][1])
        found = [pd.DataFrame({"part": group["part"].iloc[0], "pair": p, "n": n}) for p, n in merged_counts(list(group["pairs"]), second)]
        return pd.concat(found, ignore_index=True)

    counts = runs.select("part", "slice", "pairs").groupBy("part", "slice").applyInPandas(count_pairs, "part int, pair long, n long")

    def with_best(group: pd.DataFrame) -> pd.DataFrame:
        """The pairs of one part in order, their counts, and whether these are the highest of the first id."""
        group = group.sort_values("pair")
        pair, n = group["pair"].to_numpy(), group["n"].to_numpy()
        first = pair // len(encoders()[1][1])
        new = np.flatnonzero(np.diff(first, prepend=-1))
        best = np.repeat(np.maximum.reduceat(n, new), np.diff(new, append=len(n)))
        return pd.DataFrame({"part": group["part"].iloc[:1], "counts": [packed(_steps(pair), n, n == best)]})

    table = stored(counts.groupBy("part", "pair").agg(F.sum("n").alias("n")).groupBy("part").applyInPandas(with_best, "part int, counts binary"), "pair-counts")
    everywhere = table.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))

    def contributions(table: pd.DataFrame, group: pd.DataFrame) -> pd.DataFrame:
        steps, n, best = unpacked(table["counts"].iloc[0])
        known, out = np.cumsum(steps), []
        for run, pairs, members in zip(group["run"], group["pairs"], group["members"]):
            steps, held = unpacked(pairs)
            at = np.repeat(np.searchsorted(known, np.cumsum(steps)), held)
            place, links = unpacked(members)
            sums = np.zeros((2, place.max() + 1), np.int64)
            np.add.at(sums[0], place, n[at] * links)
            np.add.at(sums[1], place, best[at] * links)
            out.append((run, packed(*sums)))
        return pd.DataFrame(out, columns=["run", "sums"])

    parts = everywhere.groupBy("part", "slice").cogroup(runs.groupBy("part", "slice")).applyInPandas(contributions, "run long, sums binary")

    def added(group: pd.DataFrame) -> pd.DataFrame:
        parts = [np.stack(unpacked(s)) for s in group["sums"]]
        total = np.zeros((2, max(p.shape[1] for p in parts)), np.int64)
        for p in parts:
            total[:, : p.shape[1]] += p
        return pd.DataFrame({"run": group["run"].iloc[0], "place": np.arange(total.shape[1]), "count_sum": total[0], "n_best": total[1]})

    sums = parts.groupBy("run").applyInPandas(added, "run long, place long, count_sum long, n_best long")
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    each = rows.where("part IS NULL").drop("part", "pairs", "members").join(sums, ["run", "place"], "left")
    return each.select("doc_id", "n_a", "n_b", "n_groups", "n_links", zero("n_best"), zero("count_sum"), "groups_sha256")


def byte_and_piece_encoders(folder: str | None = None) -> Callable[[], tuple[Encoder, Encoder]]:
    """The byte-level tokenizer with 50,000 ids and the piece tokenizer with 32,000 ids of a folder, which defaults to `TOKENIZER_DIR`."""

    def load() -> tuple[Encoder, Encoder]:
        where = folder or os.environ["TOKENIZER_DIR"]
        return byte_level_encoder(f"{where}/byte_bpe_50k.json"), piece_encoder(f"{where}/piece_bpe_32k.model")

    return load
