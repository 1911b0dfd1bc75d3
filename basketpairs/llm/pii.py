"""Personal data in text: fixed patterns, and a linear-chain conditional random field for what they miss.

The field labels words by their shape (case, digits, separators, length, checks
on the digits) and the shapes beside them.  It is trained from a small labelled
table by gradient ascent on the exact likelihood and decoded by Viterbi for many
stretches of words at once.  Only words that hold a digit or `@`, with two words
on each side, can be part of an entity, so only those stretches are decoded; all
texts are searched whole for them.

Pattern spans always stay; a span of the field is added where it touches none of
them.  Null text counts as empty.  Repeated rows get equal results.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketpairs.llm.text import whole

KINDS = ("email", "ip", "card", "phone")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

Range = tuple[int, int]
Span = tuple[int, int, int]  # position in KINDS, start, end

#: Sentences made up for training; `[kind text]` marks an entity.  Unmarked numbers teach what is none.
TRAINING_SENTENCES = (
    "please write to [email jane.doe@example.org] before noon",
    "her address is [email k_lee@mail.example.com] and nothing else",
    "contact: [email info@example.net] or come by",
    "mail me at [email bob@localhost] when it is done",
    "the test account [email root@buildhost] was closed",
    "the server at [ip 192.0.2.14] did not answer",
    "requests from [ip 198.51.100.7] were blocked today",
    "we moved it to [ip 203.0.113.250] last week",
    "call [phone +1 (202) 555-0143] after six",
    "his number is [phone +44 20 7946 0958] at work",
    "call [phone (202) 555-0143] after six",
    "ring us on [phone (212) 555-0187] any time",
    "her phone [phone 202-555-0178] is off",
    "my number is [phone 415-555-0132] in the evening",
    "paid with [card 4111 1111 1111 1111] on friday",
    "the card [card 5555555555554444] has expired",
    "order 7536784127813050 was shipped on monday",
    "ticket 4417744280351547 is still open",
    "version 2.0. was released in 2019 with 14 fixes",
    "on 2024-05-17 we counted 1200 items and 35 boxes",
    "it costs 19.99 or 1,250.00 for 100 pieces",
    "section 3.2.1 has 12 pages, see 555-013 there",
    "the key token = \"9f86d081884c7d65\" is in the file",
    "the years 1990-1995 and rooms 101-115-120 were quiet",
    "prices @ 5 each, meet @ noon",
    "the sum of 12 and 30 is 42 as always",
    "this line has no numbers in it at all",
)


def luhn(digits: str) -> bool:
    """True when the digits pass the Luhn check."""
    doubled = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
    return sum(doubled[int(d)] if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # From each @ outwards: a search from the left would be quadratic in long words.
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
        free = found.end() if found else at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> list[Span]:
    """The spans of all four patterns, by kind and start."""
    spans = [(0, a, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            spans.append((1, m.start(), m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = re.sub("[^0-9]", "", m[0])
            if 16 <= len(digits) <= 19 and luhn(digits):
                spans.append((2, m.start(), m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
                spans.append((3, m.start(), m.end()))
    return spans


# The field: labels are O, then B- and I- of each kind.
N_LABELS = 1 + 2 * len(KINDS)
N_FEATURES = 1 << 11
_CANDIDATE = re.compile(r"[^\x20\x09-\x0D]*[0-9@][^\x20\x09-\x0D]*")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_EDGES = "\"'.,;:!?#*$%&|<>[]{}"
_SHAPE = str.maketrans("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", "a" * 26 + "A" * 26 + "0" * 10)


def _shape(word: str) -> list[str]:
    core = word.strip(_EDGES)
    shape = core[:64].translate(_SHAPE)
    digits = shape.count("0")
    if not digits and "@" not in core:
        return ["plain"]
    brief = re.sub(r"a+", "a", re.sub(r"A+", "A", shape))
    facts = [f"shape={brief}", f"short={re.sub('0+', '0', brief)}", f"digits={min(digits, 20)}", f"length={min(len(core), 20)}"]
    if "@" in core:
        facts.append("at=" + str(bool(core.partition("@")[0]) and bool(core.partition("@")[2])))
    if digits >= 16 and len(core) == digits:
        facts.append(f"luhn={luhn(core) if core.isascii() else False}")
    return facts


def _feature_ids(shapes: list[list[str]]) -> list[list[int]]:
    """Hashed features of each word: its own shape and those of its neighbours."""
    out = []
    for i, own in enumerate(shapes):
        before = shapes[i - 1][:2] if i else ["start"]
        after = shapes[i + 1][:2] if i + 1 < len(shapes) else ["end"]
        out.append([crc32(f.encode()) % N_FEATURES for f in (*own, *("-" + f for f in before), *("+" + f for f in after))])
    return out


class ShapeField:
    """A linear-chain conditional random field with hashed word-shape features."""

    def __init__(self, emit: np.ndarray, move: np.ndarray):
        self.emit, self.move = emit, move

    @classmethod
    def train(cls, rows: list[tuple[list[list[int]], list[int]]], epochs: int = 150, rate: float = 0.3, decay: float = 1e-3) -> ShapeField:
        """Gradient ascent on the likelihood of `rows`: features of each word, and its labels."""
        emit, move = np.zeros((N_FEATURES, N_LABELS)), np.zeros((N_LABELS, N_LABELS))
        for _ in range(epochs):
            for ids, labels in rows:
                n = len(ids)
                score = np.stack([emit[f].sum(axis=0) for f in ids])
                ahead, back = score.copy(), np.zeros_like(score)
                for t in range(1, n):
                    ahead[t] += np.logaddexp.reduce(ahead[t - 1][:, None] + move, axis=0)
                for t in range(n - 2, -1, -1):
                    back[t] = np.logaddexp.reduce(move + (score[t + 1] + back[t + 1])[None], axis=1)
                total = np.logaddexp.reduce(ahead[-1])
                expected = np.exp(ahead + back - total)
                for t in range(n):
                    gain = -expected[t]
                    gain[labels[t]] += 1
                    np.add.at(emit, ids[t], rate * gain)
                    if t:
                        pair = np.exp(ahead[t - 1][:, None] + move + (score[t] + back[t])[None] - total)
                        pair[labels[t - 1], labels[t]] -= 1
                        move -= rate * pair / n
            emit *= 1 - decay
            move *= 1 - decay
        return cls(emit.astype(np.float32), move.astype(np.float32))

    def decode(self, stretches: list[list[list[int]]]) -> list[np.ndarray]:
        """The best labels of each stretch of words, by Viterbi over all stretches of equal length at once."""
        out: list[np.ndarray] = [np.zeros(0, int)] * len(stretches)
        lengths = np.array([len(s) for s in stretches])
        for n in np.unique(lengths):
            which = np.flatnonzero(lengths == n)
            flat = [f for k in which for f in stretches[k]]
            cuts = np.concatenate([[0], np.cumsum([len(f) for f in flat])[:-1]])
            score = np.add.reduceat(self.emit[np.concatenate(flat)], cuts, axis=0).reshape(len(which), n, N_LABELS)
            best, steps = score[:, 0], []
            for t in range(1, n):
                paths = best[:, :, None] + self.move
                steps.append(paths.argmax(axis=1))
                best = paths.max(axis=1) + score[:, t]
            labels = [best.argmax(axis=1)]
            for step in reversed(steps):
                labels.append(step[np.arange(len(which)), labels[-1]])
            for k, row in zip(which, np.stack(labels[::-1], axis=1)):
                out[k] = row
        return out


def labelled_words(sentence: str) -> tuple[list[str], list[int]]:
    """Words and labels of a sentence whose entities are marked as `[kind text]`."""
    tokens, labels = [], []
    for kind, entity, other in re.findall(r"\[(email|ip|card|phone) ([^\]]+)\]|([^\[]+)", sentence):
        for i, w in enumerate((entity or other).split()):
            tokens.append(w)
            labels.append(1 + 2 * KINDS.index(kind) + (i > 0) if kind else 0)
    return tokens, labels


def train_field(sentences: tuple[str, ...] = TRAINING_SENTENCES) -> ShapeField:
    rows = []
    for tokens, labels in map(labelled_words, sentences):
        rows.append((_feature_ids([_shape(w) for w in tokens]), labels))
    return ShapeField.train(rows)


def _stretches(text: str, beside: int = 2) -> list[list[Range]]:
    """Runs of words that hold a digit or `@`, with `beside` words on each side, as places of the words."""
    hits = [m.start() for m in _CANDIDATE.finditer(text)]
    if not hits:
        return []
    places = [m.span() for m in _WORD.finditer(text)]
    near = np.zeros(len(places) + 1, np.int32)
    at = np.searchsorted([a for a, _ in places], hits)
    np.add.at(near, np.maximum(at - beside, 0), 1)
    np.add.at(near, np.minimum(at + beside + 1, len(places)), -1)
    used = np.flatnonzero(np.cumsum(near[:-1]))
    return [[places[i] for i in run] for run in np.split(used, np.flatnonzero(np.diff(used) > 1) + 1)]


def _entities(text: str, run: list[Range], labels: np.ndarray) -> Iterator[Span]:
    """The spans that a stretch's labels mark, without punctuation around them."""
    i = 0
    while i < len(run):
        label = int(labels[i])
        end = i + 1
        if label:
            kind = (label - 1) // 2
            while end < len(run) and labels[end] == 2 + 2 * kind:
                end += 1
            a, b = run[i][0], run[end - 1][1]
            core = text[a:b].strip(_EDGES)
            if core:
                a = text.index(core, a)
                yield kind, a, a + len(core)
        i = end


def find_spans(texts: list[str], field: ShapeField) -> list[tuple[list[Span], list[Span]]]:
    """For each text its pattern spans, and the spans that only the field finds."""
    base = [pattern_spans(t) for t in texts]
    owners, runs = [], []
    for k, t in enumerate(texts):
        for run in _stretches(t):
            owners.append(k)
            runs.append(run)
    known: dict[str, list[str]] = {}
    features = []
    for k, run in zip(owners, runs):
        tokens = [texts[k][a:b] for a, b in run]
        features.append(_feature_ids([known.get(w) or known.setdefault(w, _shape(w)) for w in tokens]))
    added: list[list[Span]] = [[] for _ in texts]
    for k, run, labels in zip(owners, runs, field.decode(features)):
        if labels.any():
            added[k] += [s for s in _entities(texts[k], run, labels) if not any(a < s[2] and s[1] < b for _, a, b in base[k])]
    return list(zip(base, added))


SPANS = "array<struct<kind:string,start:int,end:int>>"


def _named(spans: list[Span]) -> list[dict]:
    return [{"kind": KINDS[k], "start": a, "end": b} for k, a, b in spans]


def personal_data(docs: DataFrame, field: ShapeField | None = None) -> DataFrame:
    """`doc_id`, `pattern_spans` and `field_spans` of every text; places count code points, ends are exclusive."""
    field = field or train_field()

    @F.pandas_udf(f"pattern_spans {SPANS}, field_spans {SPANS}")
    def spans(texts: pd.Series) -> pd.DataFrame:
        found = find_spans(list(texts), field)
        return pd.DataFrame({"pattern_spans": [_named(b) for b, _ in found], "field_spans": [_named(a) for _, a in found]})

    return docs.select("doc_id", spans(whole("text")).alias("s")).select("doc_id", "s.*")


def masked(text: str, spans: list[Span]) -> str:
    """`text` with every span replaced by its kind in angle brackets; overlapping spans become one, named for the first."""
    out, free = [], 0
    for a, b, k in sorted((a, b, k) for k, a, b in spans):
        if a >= free:
            out += [text[free:a], f"<{KINDS[k]}>"]
        free = max(free, b)
    return "".join([*out, text[free:]])


def mask_personal_data(docs: DataFrame, field: ShapeField | None = None) -> DataFrame:
    """`docs` with personal data in `text` replaced by its kind; null texts stay null."""
    field = field or train_field()

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return pd.Series([masked(t, b + a) for t, (b, a) in zip(texts, find_spans(list(texts), field))], dtype="object")

    return docs.withColumn("text", F.when(F.col("text").isNotNull(), mask(whole("text"))))
