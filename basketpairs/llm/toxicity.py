"""Toxic text by a small convolutional network over hashed words.

Words are hashed into buckets with an embedding each; filters one to three words
wide slide over the text, and the strongest response of each filter decides.  The
network is trained in numpy on a bounded sample of labelled documents.  One
dimension of the embeddings starts from how much likelier toxic documents hold
the bucket's words; the rest start at random.

The threshold differs by language: it is set per language on all labelled documents
outside that sample, from counts of their scores, and drawn towards the common
threshold where few of them are toxic.  Scores are shifted so that 0.5 is the
threshold.  Each text is read once for this: labels only meet the small table of scores.
The language is told from the text itself, never from a column.

Null and empty texts are scored like a text without known words.  Null labels are
not learned from; with labels of one kind only, all scores are that kind's share.
Texts are read whole, repeated rows are scored alike, ties in the choice of the
sample go to the smaller doc_id, other columns are ignored, and an empty table gives
an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketpairs.llm.langid import TextVectors, closest_language, language_profiles
from basketpairs.llm.text import stored, whole

#: Labelled documents that the network is trained on.
TRAINING_DOCUMENTS = 8_000
BUCKETS = 1 << 20
EMBEDDING = 8
FILTERS = 8
WIDTHS = (1, 2, 3)
#: Documents of the sample that must hold a bucket before it gets an embedding.
MIN_DOCUMENTS = 3
#: The common threshold weighs as much as so many toxic documents of a language.
COMMON_WEIGHT = 20
#: Steps per unit in which scores are counted to set the thresholds.
STEPS = 50

# ASCII letters and digits in lower case, other bytes above 127 kept, the rest spaces.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def _buckets(text: str) -> np.ndarray:
    w = text.encode("utf-8", "replace").translate(_PLAIN).split()
    return np.fromiter(map(crc32, w), np.int64, len(w)) % BUCKETS


@dataclass
class TextNetwork:
    """Embeddings of known buckets (row 0: unknown), filters by width, and the output weights."""

    known: np.ndarray
    embed: np.ndarray
    filters: dict[int, np.ndarray]
    bias: dict[int, np.ndarray]
    out: np.ndarray
    offset: float

    def rows(self, text: str) -> np.ndarray:
        ids = _buckets(text)
        at = np.minimum(np.searchsorted(self.known, ids), len(self.known) - 1)
        found = np.where(self.known[at] == ids, at + 1, 0) if len(self.known) else np.zeros(len(ids), int)
        return np.concatenate([[0], found, [0, 0]])

    def pooled(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response, and where it is."""
        e, best, where = self.embed[rows], [], []
        for w in WIDTHS:
            n = len(rows) - w + 1
            response = sum(e[k : n + k] @ self.filters[w][k] for k in range(w)) + self.bias[w]
            at = response.argmax(axis=0)
            where.append(at)
            best.append(response[at, np.arange(FILTERS)])
        return np.maximum(np.concatenate(best), 0), np.concatenate(where)

    def logit(self, text: str) -> float:
        return float(self.pooled(self.rows(text))[0] @ self.out + self.offset)

    @classmethod
    def train(cls, texts: list[str], labels: np.ndarray, epochs: int = 6, rate: float = 0.02) -> TextNetwork:
        rng = np.random.default_rng(11)
        held = [np.unique(_buckets(t)) for t in texts]
        known, place = np.unique(np.concatenate([*held, np.zeros(0, np.int64)]), return_inverse=True)
        toxic = np.bincount(place, np.repeat(labels, [len(h) for h in held]), len(known))
        every = np.bincount(place, minlength=len(known))
        share, enough = labels.mean(), every >= MIN_DOCUMENTS
        odds = np.log((toxic + 5 * share) / (every - toxic + 5 * (1 - share)) * (1 - share) / share)
        embed = np.vstack([np.zeros(EMBEDDING), rng.normal(0, 0.1, (enough.sum(), EMBEDDING))])
        embed[1:, 0] = odds[enough] / 2
        filters = {w: rng.normal(0, 0.3, (w, EMBEDDING, FILTERS)) for w in WIDTHS}
        for f in filters.values():
            f[:, 0] = np.abs(f[:, 0])
        net = cls(known[enough], embed, filters, {w: np.zeros(FILTERS) for w in WIDTHS}, np.full(FILTERS * len(WIDTHS), 0.1), float(np.log(share / (1 - share))))
        rows = [net.rows(t) for t in texts]
        squares = {id(a): np.full_like(a, 1e-2) for a in (embed, net.out, *filters.values(), *net.bias.values())}

        def step(a: np.ndarray, at, grad: np.ndarray) -> None:
            squares[id(a)][at] += grad**2
            a[at] -= rate * grad / np.sqrt(squares[id(a)][at])

        for _ in range(epochs):
            for i in rng.permutation(len(rows)):
                best, where = net.pooled(rows[i])
                miss = 1 / (1 + np.exp(-np.clip(best @ net.out + net.offset, -30, 30))) - labels[i]
                back = miss * net.out * (best > 0)
                step(net.out, slice(None), miss * best)
                net.offset -= 0.1 * rate * miss
                for j, w in enumerate(WIDTHS):
                    part = slice(j * FILTERS, (j + 1) * FILTERS)
                    for k in range(w):
                        words = rows[i][where[part] + k]
                        pull = back[part, None] * filters[w][k].T
                        step(filters[w], k, embed[words].T * back[part])
                        for word, g in zip(words, pull):
                            if word and g.any():
                                step(embed, word, g)
                    step(net.bias[w], slice(None), back[part])
        net.embed = embed.astype(np.float32)
        net.filters = {w: f.astype(np.float32) for w, f in filters.items()}
        return net


def best_threshold(counts: pd.DataFrame) -> float:
    """The logit that separates the labels with the largest F1, in the middle of the gap it lies in; `counts` has `step, toxic, n`."""
    by_step = counts.groupby("step")[["toxic", "n"]].sum().sort_index(ascending=False)
    hits, steps = by_step["toxic"].cumsum().to_numpy(), by_step.index.to_numpy()
    if not len(hits) or not hits[-1]:
        return 0.0
    k = int((2 * hits / (by_step["n"].cumsum().to_numpy() + hits[-1])).argmax())
    below = steps[k + 1] + 1 if k + 1 < len(steps) else steps[k]
    return float((steps[k] + below) / 2 / STEPS)


def thresholds(labelled: DataFrame) -> tuple[float, dict[str, float]]:
    """The common threshold, and that of each language with toxic texts, from all of `labelled` (`lang, logit, toxic`)."""
    steps = labelled.groupBy("lang", F.floor(F.col("logit") * STEPS).cast("int").alias("step"))
    counts = steps.agg(F.sum(F.col("toxic").cast("long")).alias("toxic"), F.count("*").alias("n")).toPandas()
    common, limits = best_threshold(counts), {}
    for lang, own in counts.groupby("lang"):
        toxic = int(own["toxic"].sum())
        if toxic:
            limits[lang] = (toxic * best_threshold(own) + COMMON_WEIGHT * common) / (toxic + COMMON_WEIGHT)
    return common, limits


def toxicity_scores(docs: DataFrame, labels: DataFrame, languages: DataFrame) -> DataFrame:
    """`doc_id, score` for every row of `docs` (`doc_id, text`); a score of 0.5 or more means toxic.

    `labels` has `doc_id, toxic` for the documents to learn from; `languages` has
    `text, lang` to learn the languages from.
    """
    labels = labels.where("toxic IS NOT NULL").select("doc_id", "toxic")
    # A quarter of the documents is never trained on, so that small tables have some left for the thresholds.
    chosen = stored(labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(4)) > 0).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS), "training-labels")
    texts = docs.select("doc_id", whole("text").alias("text"))
    sample = texts.join(F.broadcast(chosen), "doc_id").orderBy("doc_id").toPandas()
    toxic, own = sample["toxic"].to_numpy(np.float64), list(sample["text"])
    id_type = docs.schema["doc_id"].dataType.simpleString()
    if len(set(toxic)) < 2:
        return docs.select("doc_id", F.lit(float(toxic.mean()) if len(toxic) else 0.0).alias("score"))
    profiles, net = language_profiles(languages), TextNetwork.train(own, toxic)

    def rated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vectors = TextVectors()
        for rows in batches:
            own = list(rows["text"])
            logits = np.clip(np.array([net.logit(t) for t in own], float), -30, 30)
            yield pd.DataFrame({"doc_id": rows["doc_id"], "lang": list(closest_language(own, vectors, profiles)[0]), "logit": logits})

    logits = stored(texts.mapInPandas(rated, f"doc_id {id_type}, lang string, logit double"), "text-logits")
    rest = labels.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_anti")
    common, limits = thresholds(logits.join(rest, "doc_id"))
    limit = F.coalesce(F.create_map(*(F.lit(x) for pair in limits.items() for x in pair))[F.col("lang")], F.lit(common)) if limits else F.lit(common)
    return logits.select("doc_id", (1 / (1 + F.exp(limit - F.col("logit")))).alias("score"))
