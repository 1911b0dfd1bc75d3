"""Language-model scores from Brown word classes.

The probability of a word is that of its class after the class before, times that
of the word within its class.  Exchange clustering assigns a class to every word
of the training texts, in two steps.  The leading words (those with at least
1/`HEAD_SHARE` of all tokens, so at most `HEAD_SHARE` words) and groups of all
others by their last letters are exchanged one by one in memory, which gives the
classes to start from.  Then all other words move at once, in rounds: each goes to
the class that fits the classes of its neighbours best, until a round no longer
raises what neighbouring classes tell about each other.

The neighbours of every word are gathered once, into one row.  A frequent neighbour
(with at least 1/`FREQUENT_SHARE` of all tokens) stands there by its number, any other
by the group of its last letters.  Rounds only read these rows and exchange classes of
frequent words and groups, whose number is bounded, so they move no word pairs.

Counts cover every training text.  Unseen words and class pairs get the mass that
absolute discounting takes from the seen ones; an unseen word has the class of
most words with its ending.  Counts and classes of frequent words travel to the
tasks; all other words meet theirs in a join.

Null texts count as empty: one end token.  Very long texts are read whole.  Repeated
rows are scored alike and count each time.  A word that fits two classes equally
well takes the first.  Without training texts every base score is 0; an empty table
gives an empty result.  Columns besides `doc_id` and `text` are not read.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketpairs.llm.text import stored, whole

#: The token at the end of each text; no word holds a line end.
END = b"\n"
HEAD_SHARE = 2_000
#: Words with 1/FREQUENT_SHARE of all tokens are known to every task.
FREQUENT_SHARE = 500_000
ENDING_GROUPS = 256
#: Words whose counts or numbers a task keeps in memory at a time.
WAITING_WORDS = 300_000
CLASSES = 48
DISCOUNT = 0.6
MAX_SWEEPS = 20
#: Rounds over all words end when the fit of the classes rises by no more than this share.
LEAST_GAIN = 0.001
#: Tokens whose neighbours a task gathers at a time.
WAITING_TOKENS = 1_000_000


def word_ids(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, by which pairs of words are kept."""
    listed = np.empty(len(words), object)
    listed[:] = words
    return pd.util.hash_array(listed, categorize=False).view(np.int64)


def token_counts(docs: DataFrame) -> DataFrame:
    """`(word, id, n)` over all tokens of `docs`, which has `text`; every text ends with the end token.

    Tasks add up their own texts first and pass on what they have whenever they hold `WAITING_WORDS` words.
    """

    def table(seen: Counter[bytes]) -> pd.DataFrame:
        return pd.DataFrame({"word": list(seen), "id": word_ids(list(seen)), "n": list(seen.values())})

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[bytes] = Counter()
        for rows in batches:
            for text in rows["text"]:
                seen.update(text.lower().split())
                seen[END] += 1
                if len(seen) >= WAITING_WORDS:
                    yield table(seen)
                    seen.clear()
        yield table(seen)

    parts = docs.select(whole("text").cast("binary").alias("text")).mapInPandas(counted, "word binary, id long, n long")
    return parts.groupBy("word", "id").agg(F.sum("n").alias("n"))


def _ending_group_column(word: str) -> Column:
    return (F.crc32(F.substring(word, -3, 3)) % ENDING_GROUPS).cast("int")


class Numbered(dict):
    """Numbers of listed words; any other word gets `first` plus its ending group."""

    def __init__(self, listed: list[bytes], first: int):
        super().__init__((w, i) for i, w in enumerate(listed))
        self.first = first

    def __missing__(self, word: bytes) -> int:
        number = self.first + crc32(word[-3:]) % ENDING_GROUPS
        if len(self) < WAITING_WORDS:
            self[word] = number
        return number

    def of(self, tokens: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, tokens), np.int64, len(tokens))


def unit_pairs(docs: DataFrame, head: list[bytes]) -> np.ndarray:
    """How often each unit follows each other one in all texts; the matrix has a fixed size."""
    count = len(head) + ENDING_GROUPS

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        units, pairs = Numbered(head, len(head)), np.zeros(count**2, np.int64)
        for rows in batches:
            for text in rows["text"]:
                u = units.of([END, *text.lower().split(), END])
                np.add.at(pairs, u[:-1] * count + u[1:], 1)
        seen = np.flatnonzero(pairs)
        yield pd.DataFrame({"pair": seen, "n": pairs[seen]})

    parts = docs.select(whole("text").cast("binary").alias("text")).mapInPandas(counted, "pair long, n long")
    total = parts.groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    matrix = np.zeros(count**2)
    matrix[total["pair"].to_numpy(np.int64)] = total["n"]
    return matrix.reshape(count, count)


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES) -> np.ndarray:
    """The class of each unit, by exchange clustering on the pair counts."""
    size = len(pairs)
    order = np.argsort(-(pairs.sum(axis=0) + pairs.sum(axis=1)), kind="stable")
    own = np.empty(size, int)
    own[order] = np.arange(size) % classes
    member = np.eye(classes)[own]
    table = member.T @ pairs @ member
    f = lambda x: x * np.log(np.maximum(x, 1))
    for _ in range(MAX_SWEEPS):
        moved = 0
        for u in order:
            after, before, self_pairs = np.bincount(own, pairs[u], classes), np.bincount(own, pairs[:, u], classes), pairs[u, u]
            if not after.any() and not before.any():
                continue
            old = own[u]
            after[old] -= self_pairs
            before[old] -= self_pairs
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= self_pairs
            rows, cols, diagonal = f(table + after) - f(table), f(table + before[:, None]) - f(table), np.diagonal(table)
            gain = rows.sum(axis=1) - np.diagonal(rows) + cols.sum(axis=0) - np.diagonal(cols)
            gain += f(diagonal + after + before + self_pairs) - f(diagonal)
            for totals, more in ((table.sum(axis=1) + before, after.sum() + self_pairs), (table.sum(axis=0) + after, before.sum() + self_pairs)):
                gain -= f(totals + more) - f(totals)
            new = int(gain.argmax())
            table[new] += after
            table[:, new] += before
            table[new, new] += self_pairs
            own[u] = new
            moved += new != old
        if moved <= size // 200:
            break
    return own


class Places(dict):
    """The place of each word in the order of first use."""

    def __missing__(self, word: bytes) -> int:
        self[word] = place = len(self)
        return place


#: Bits that hold a neighbour's code, which is below twice the number of frequent words and ending groups; its count stands above them.
_CODE_BITS = (2 * (FREQUENT_SHARE + 1 + ENDING_GROUPS)).bit_length()


def _neighbour_rows(ids: np.ndarray, codes: np.ndarray, row: np.ndarray, near: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """One row per word; `row` names the word of each neighbour, in ascending order."""
    ends = pa.array(np.searchsorted(row, np.arange(len(ids) + 1)).astype(np.int32))
    packed = pa.array(n.astype(np.int64) << _CODE_BITS | near)
    return pa.record_batch([pa.array(ids), pa.array(codes.astype(np.int32)), pa.ListArray.from_arrays(ends, packed)], ["id", "code", "near"])


def _neighbour_arrays(rows: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """The ids and codes of the words in some rows, and the row, code and count of each neighbour."""
    ends = rows["near"].offsets.to_numpy()
    packed = rows["near"].flatten().to_numpy()
    return rows["id"].to_numpy(), rows["code"].to_numpy(), np.repeat(np.arange(len(rows)), np.diff(ends)), packed & ((1 << _CODE_BITS) - 1), packed >> _CODE_BITS


def word_neighbours(docs: DataFrame, frequent: list[bytes], head: int) -> DataFrame:
    """`(id, code, near)`: each word with the words before and after it, and how often; the first `head` frequent words have no row.

    A word's code is its place in `frequent`, or that list's length plus its ending group.
    Neighbours after the word have the number of all codes added to theirs.
    A word holds less than 1/`HEAD_SHARE` of all tokens, and its row at most each code twice.
    """
    width = len(frequent) + ENDING_GROUPS

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = Numbered(frequent, len(frequent))
        places, parts, held = Places(), [], 0

        def table() -> pa.RecordBatch:
            words, flat = list(places), np.concatenate([*parts, np.zeros(0, np.int64)])
            codes = numbers.of(words)
            own = np.flatnonzero(codes[flat] >= head)
            pairs = np.concatenate([flat[own] << 32 | codes[flat[own - 1]], flat[own] << 32 | codes[flat[own + 1]] + width]) if len(own) else own
            pairs, n = np.unique(pairs, return_counts=True)
            listed, row = np.unique(pairs >> 32, return_inverse=True)
            return _neighbour_rows(word_ids(words)[listed], codes[listed], row, pairs & 0xFFFFFFFF, n)

        for rows in batches:
            for text in rows["text"].to_pylist():
                tokens = [END, *text.lower().split(), END]
                parts.append(np.fromiter(map(places.__getitem__, tokens), np.int64, len(tokens)))
                held += len(tokens)
                if held >= WAITING_TOKENS or len(places) >= WAITING_WORDS:
                    yield table()
                    places, parts, held = Places(), [], 0
        if parts:
            yield table()

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of one word follow each other; the last word of a batch stays open."""
        waiting = None
        for rows in batches:
            if not len(rows):
                continue
            ids, codes, row, near, n = _neighbour_arrays(pa.concat_batches([waiting, rows.select(waiting.schema.names)]) if waiting else rows)
            first = np.concatenate([[True], ids[1:] != ids[:-1]])
            pairs, at = np.unique((np.cumsum(first) - 1)[row] << 32 | near, return_inverse=True)
            every = _neighbour_rows(ids[first], codes[first], pairs >> 32, pairs & 0xFFFFFFFF, np.bincount(at, n))
            yield every.slice(0, len(every) - 1)
            waiting = pa.record_batch([pa.concat_arrays([c]) for c in every.slice(len(every) - 1).columns], every.schema.names)
        if waiting:
            yield waiting

    schema = "id long, code int, near array<long>"
    parts = docs.select(whole("text").cast("binary").alias("text")).mapInArrow(gathered, schema)
    return parts.repartition("id").sortWithinPartitions("id").mapInArrow(merged, schema)


def best_classes(rows: pa.RecordBatch, known: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each word the class that its neighbours' classes make likeliest; `known` has the class of each code."""
    _, _, row, near, n = _neighbour_arrays(rows)
    side, code = np.divmod(near, len(known))
    seen = np.bincount(row * 2 * CLASSES + side * CLASSES + known[code], n, len(rows) * 2 * CLASSES)
    return (seen.reshape(-1, 2 * CLASSES) @ weights).argmax(axis=1)


def _round(neighbours: DataFrame, known: np.ndarray, weights: np.ndarray, head: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What a pass over all words finds under the present classes.

    Returns the counts of class pairs whose classes are both certain, those of a neighbour's
    ending group before a class, the tokens of each ending group by class, and the next
    classes of frequent words (-1: no row).  Rare words always have their best class.
    """
    frequent = len(known) - ENDING_GROUPS
    groups, sizes = CLASSES**2, CLASSES**2 + ENDING_GROUPS * CLASSES
    moves = sizes + ENDING_GROUPS * CLASSES

    def passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(moves, np.int64)
        for rows in batches:
            _, codes, row, near, n = _neighbour_arrays(rows)
            best, listed = best_classes(rows, known, weights), codes < frequent
            own = np.where(listed, known[codes], best)
            side, code = np.divmod(near, len(known))
            to, other = own[row], known[code]
            # Each pair of neighbours counts once: in the row of its second word, or of its first if the second has none.
            sure, group, after = (side == 0) & (code < frequent), (side == 0) & (code >= frequent), (side == 1) & (code < head)
            cell = np.concatenate([(other * CLASSES + to)[sure], (to * CLASSES + other)[after], (groups + (code - frequent) * CLASSES + to)[group]])
            cells += np.bincount(cell, np.concatenate([n[sure], n[after], n[group]]), moves).astype(np.int64)
            tokens = np.bincount(row[side == 0], n[side == 0], len(rows))
            cells += np.bincount(sizes + (codes - frequent)[~listed] * CLASSES + own[~listed], tokens[~listed], moves).astype(np.int64)
            yield pa.record_batch([pa.array(moves + codes[listed].astype(np.int64)), pa.array(best[listed])], ["cell", "n"])
        seen = np.flatnonzero(cells)
        yield pa.record_batch([pa.array(seen), pa.array(cells[seen])], ["cell", "n"])

    found = neighbours.mapInArrow(passed, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    cells = np.full(moves + frequent, -1)
    cells[:moves] = 0
    cells[found["cell"].to_numpy(np.int64)] = found["n"]
    return cells[:groups].reshape(CLASSES, CLASSES), cells[groups:sizes].reshape(-1, CLASSES), cells[sizes:moves].reshape(-1, CLASSES), cells[moves:]


def class_fit(table: np.ndarray) -> float:
    """What a class tells about the next one, summed over all tokens: the part of the likelihood that classes decide."""
    f = lambda x: float((x * np.log(np.maximum(x, 1))).sum())
    return f(table) - f(table.sum(axis=0)) - f(table.sum(axis=1)) + f(table.sum())


def class_weights(table: np.ndarray) -> np.ndarray:
    """What a neighbour of each class, before or after a word, says for each class of the word."""
    moves = transition_logs(table)
    return np.vstack([moves - np.log10(table.sum(axis=0) + 1), moves.T])


def exchange_all(neighbours: DataFrame, known: np.ndarray, table: np.ndarray, head_pairs: np.ndarray) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Classes after rounds of exchange: `(id, own)` for all words in `neighbours`, those of all codes, and the class pairs.

    `known` has the classes to start from by code and `table` their class pairs;
    `head_pairs` counts how often the leading words follow each other.
    """
    head, frequent = len(head_pairs), len(known) - ENDING_GROUPS
    member = np.eye(CLASSES)[known[:head]]
    fixed, fit, best = member.T @ head_pairs @ member, -np.inf, None
    while True:
        weights = class_weights(table)
        sure, before, sizes, moved = _round(neighbours, known, weights, head)
        # A rare neighbour counts for each class by the share that the class has in its ending group.
        table = fixed + sure + (sizes / np.maximum(sizes.sum(axis=1, keepdims=True), 1)).T @ before
        last, now = fit, class_fit(table)
        if best is None or now > fit:
            best, fit = (known, weights, table), now
        if now <= last + LEAST_GAIN * abs(last):
            break
        groups = np.where(sizes.any(axis=1), sizes.argmax(axis=1), known[frequent:])
        known = np.concatenate([np.where(moved >= 0, moved, known[:frequent]), groups])
    known, weights, table = best

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            codes = rows["code"].to_numpy()
            own = np.where(codes < frequent, known[codes], best_classes(rows, known, weights))
            yield pa.record_batch([rows["id"], pa.array(own.astype(np.int32))], ["id", "own"])

    return neighbours.mapInArrow(chosen, "id long, own int"), known, table


def transition_logs(table: np.ndarray) -> np.ndarray:
    """log10 of the probability of each class after each other one, discounted towards the classes' shares."""
    share = (table.sum(axis=0) + 1) / (table.sum() + len(table))
    total = np.maximum(table.sum(axis=1, keepdims=True), 1)
    free = np.where(table.sum(axis=1, keepdims=True) > 0, DISCOUNT * (table > 0).sum(axis=1, keepdims=True) / total, 1)
    return np.log10(np.maximum(table - DISCOUNT, 0) / total + free * share)


def _emission_log(n, class_tokens, class_words):
    """log10 of a word's probability within its class, for columns; unseen words share what the discount frees."""
    seen = F.log10((n - DISCOUNT) / class_tokens)
    return F.when(n > 0, seen).otherwise(F.log10(F.greatest(DISCOUNT * class_words, F.lit(0.5)) / F.greatest(class_tokens, F.lit(1.0))))


@dataclass(frozen=True)
class ClassModel:
    """Counts and classes of all training words."""

    #: `(word, n, own)`: each word's count and class.
    words: DataFrame
    #: Frequent words, their counts and their classes.
    frequent: list[bytes]
    counts: np.ndarray
    classes: np.ndarray
    #: How often each class follows each other one.
    table: np.ndarray
    #: All training tokens, and distinct ones.
    total: int
    distinct: int


def learn_classes(training: DataFrame) -> ClassModel:
    """The class model of all texts in `training` (`text`)."""
    counts = stored(token_counts(training), "token-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    is_end = F.col("word") == F.lit(END)
    # The end token always leads, so that each other token has a neighbour on both sides.
    often = counts.where((F.col("n") * FREQUENT_SHARE >= total) | is_end).orderBy(F.desc(is_end), F.desc("n"), "word").toPandas()
    frequent, n = [bytes(w) for w in often["word"]], often["n"].to_numpy(np.int64)
    head = int(((n * HEAD_SHARE >= total) | (np.arange(len(n)) == 0)).sum())

    pairs = unit_pairs(training, frequent[:head])
    first = exchange_classes(pairs)
    member, by_ending = np.eye(CLASSES)[first], first[head:]
    known = np.concatenate([first[:head], by_ending[[crc32(w[-3:]) % ENDING_GROUPS for w in frequent[head:]]], by_ending])
    neighbours = stored(word_neighbours(training, frequent, head), "word-neighbours")
    others, known, table = exchange_all(neighbours, known, member.T @ pairs @ member, pairs[:head, :head])
    leading = pd.DataFrame({"id": word_ids(frequent[:head]), "own": known[:head]})
    classes = others.unionByName(training.sparkSession.createDataFrame(leading, "id long, own int"))
    # Words with equal ids share a row and a class.
    words = stored(counts.join(classes.groupBy("id").agg(F.min("own").alias("own")), "id").select("word", "n", "own"), "classed-words")
    return ClassModel(words, frequent, n, known[: len(frequent)], table, total, distinct)


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """`doc_id, n_tokens, n_known, train_tokens, base_score, score` for every row of `docs` (`doc_id, text`).

    `base_score` is the log10 probability under word counts with one added,
    `score` that under the class model learned from `training` (`text`).
    """
    return score_with(docs, learn_classes(training))


def score_with(docs: DataFrame, model: ClassModel) -> DataFrame:
    """The result of `score_texts` for a model that was learned before."""
    words, listed, total, distinct = model.words, model.frequent, model.total, model.distinct
    moves = transition_logs(model.table)
    sizes = words.groupBy(_ending_group_column("word").alias("ending"), "own").agg(F.sum("n").alias("t"), F.count("*").alias("w")).toPandas()
    tokens_in, words_in = (np.bincount(sizes["own"], sizes[k], CLASSES) for k in ("t", "w"))
    endings = np.full(ENDING_GROUPS, int(words_in.argmax()))
    common = sizes.sort_values(["w", "own"])
    endings[common["ending"]] = common["own"]

    scale = float(np.log10(total + distinct + 1))
    # Classes, base scores and class scores of the frequent words; the last row stands for all others, which need the join.
    known = len(listed)
    own, n = np.append(model.classes, -1).astype(np.int64), model.counts
    ready = np.zeros((known + 1, 2))
    ready[:known] = np.stack([np.log10(n + 1) - scale, np.log10((n - DISCOUNT) / tokens_in[own[:known]])], axis=1)
    # One more row and column of zeros for neighbours without a class yet.
    steps = np.pad(moves, (0, 1))
    start_class = int(own[0]) if listed else int(endings[crc32(END) % ENDING_GROUPS])

    @F.pandas_udf("n_tokens long, n_ready long, base double, score double, rare array<binary>, near array<long>")
    def local(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        numbers = {w: i for i, w in enumerate(listed)}
        for texts in batches:
            out = []
            for text in texts:
                tokens = [*text.lower().split(), END]
                ids = np.fromiter((numbers.get(w, known) for w in tokens), np.int64, len(tokens))
                c = np.concatenate([[start_class], own[ids], [CLASSES]])
                at = np.flatnonzero(ids == known)
                base, score = ready[ids].sum(axis=0)
                near = np.arange(len(at)) << 16 | (c[at] + 1) << 8 | (c[at + 2] + 1)
                out.append((len(tokens), len(tokens) - len(at), base, score + steps[c[:-2], c[1:-1]].sum(), [tokens[i] for i in at.tolist()], near))
            yield pd.DataFrame(out, columns=["n_tokens", "n_ready", "base", "score", "rare", "near"])

    parts = stored(docs.select("doc_id", F.monotonically_increasing_id().alias("row"), local(whole("text").cast("binary")).alias("s")).select("doc_id", "row", "s.*"), "text-parts")
    rare = parts.select("row", F.explode(F.arrays_zip("rare", "near")).alias("x")).select("row", F.col("x.rare").alias("word"), "x.near").join(words, "word", "left")
    n, of_class = F.coalesce("n", F.lit(0)), lambda values: F.get(F.lit(values.tolist()), F.col("own"))
    classed = rare.withColumn("own", F.coalesce("own", F.get(F.lit(endings.tolist()), _ending_group_column("word"))).cast("int"))
    sums = classed.select(
        "row", (F.col("n") > 0).cast("long").alias("known"), (F.log10(n + 1) - scale).alias("base"), _emission_log(n, of_class(tokens_in), of_class(words_in)).alias("score"), F.shiftleft("near", 8).bitwiseOR(F.col("own")).alias("x")
    )
    joined = sums.groupBy("row").agg(F.sum("known").alias("k"), F.sum("base").alias("b"), F.sum("score").alias("s"), F.collect_list("x").alias("x"))

    @F.pandas_udf("double")
    def steps_of(rare: pd.Series) -> pd.Series:
        """The class steps into and out of the words that met their classes in the join.

        Each number holds a word's place, the classes before and after it plus one (0: another such word), and its own.
        """
        out = []
        for x in rare:
            x = np.sort(x)
            b, a, c = (x >> 16 & 255) - 1, (x >> 8 & 255) - 1, x & 255
            out.append(steps[np.where(b < 0, np.roll(c, 1), b), c].sum() + steps[c, a].sum())
        return pd.Series(out, dtype=float)

    joined = joined.select("row", "k", "b", (F.col("s") + steps_of("x")).alias("s"))
    more = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    return parts.drop("rare", "near").join(joined, "row", "left").select(
        "doc_id", "n_tokens", more("n_ready", "k").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"), more("base", "b").alias("base_score"), more("score", "s").alias("score")
    )
