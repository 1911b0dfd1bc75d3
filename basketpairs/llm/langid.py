"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A letter triple is bound into one
vector by multiplying its letters' vectors, each shifted by the letter's place;
a text is the sum of its triples' vectors, and a language the sum of its texts'.
A text gets the language whose vector has the largest cosine with its own.

Profiles are sums over all learning documents, made by Spark; the driver only gets
one vector per language.  Null texts and texts without a letter are `und` with
score 0.  Repeated rows get equal results.  Without any labelled text every
document is `und`.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketpairs.llm.text import whole

DIMENSIONS = 512
UNKNOWN = "und"
#: Characters of the texts whose triples are counted together.
BATCH_CHARS = 1 << 20

# a-z have symbols of their own, other letters share the rest; 0 is everything else.
_SYMBOLS = 64


@lru_cache(maxsize=1)
def _symbol_table() -> np.ndarray:
    table = np.zeros(sys.maxunicode + 1, np.int32)
    for point in range(sys.maxunicode + 1):
        letter = chr(point).lower()[0]
        if letter.isalpha():
            table[point] = ord(letter) - 96 if "a" <= letter <= "z" else 27 + ord(letter) % (_SYMBOLS - 27)
    return table


def _letter_vectors(dimensions: int = DIMENSIONS) -> np.ndarray:
    """Random signs for each symbol, and their shifts for the three places of a triple."""
    signs = np.random.default_rng(7).choice(np.array([-1, 1], np.float32), (_SYMBOLS, dimensions))
    return np.stack([np.roll(signs, 2, axis=1), np.roll(signs, 1, axis=1), signs])


class TextVectors:
    """Turns texts into their bundled vectors."""

    def __init__(self, dimensions: int = DIMENSIONS):
        self.symbols, self.letters = _symbol_table(), _letter_vectors(dimensions)

    def _triples(self, text: str) -> np.ndarray:
        points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
        s = self.symbols[points]
        s = np.concatenate([[0], s[np.concatenate([[True], (s[1:] | s[:-1]) != 0])] if len(s) else s, [0]])
        triples = (s[:-2] * _SYMBOLS + s[1:-1]) * _SYMBOLS + s[2:]
        return triples[s[1:-1] != 0]

    def batches(self, texts: list[str]) -> Iterator[tuple[slice, np.ndarray]]:
        """The vectors of runs of texts, with the places of the run."""
        start = 0
        while start < len(texts):
            end, size = start, 0
            while end < len(texts) and (end == start or size + len(texts[end]) <= BATCH_CHARS):
                size += len(texts[end])
                end += 1
            triples = [self._triples(t) for t in texts[start:end]]
            place = np.zeros(_SYMBOLS**3, np.int32)
            every = np.concatenate(triples)
            place[every] = 1
            used = np.flatnonzero(place)
            place[used] = np.arange(len(used))
            counts = np.stack([np.bincount(place[t], minlength=len(used)) for t in triples]).astype(np.float32)
            a, b, c = used // _SYMBOLS**2, used // _SYMBOLS % _SYMBOLS, used % _SYMBOLS
            yield slice(start, end), counts @ (self.letters[0][a] * self.letters[1][b] * self.letters[2][c])
            start = end


def language_profiles(docs: DataFrame) -> dict[str, np.ndarray]:
    """The vector of each language in `docs`, which has `text, lang`; texts count equally, whatever their length."""

    def bundled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vectors, sums = TextVectors(), {}
        for rows in batches:
            langs = rows["lang"].to_numpy()
            for run, v in vectors.batches(list(rows["text"])):
                v = v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-9)
                for lang in set(langs[run]):
                    sums[lang] = sums.get(lang, 0) + v[langs[run] == lang].sum(axis=0, dtype=np.float64)
        if sums:
            yield pd.DataFrame({"lang": list(sums), "v": [list(v) for v in sums.values()]})

    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    parts = known.mapInPandas(bundled, "lang string, v array<double>").select("lang", F.posexplode("v").alias("i", "x"))
    total = parts.groupBy("lang", "i").agg(F.sum("x").alias("x")).groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("i", "x"))).alias("v"))
    profiles = {r["lang"]: np.array([x["x"] for x in r["v"]], np.float32) for r in total.orderBy("lang").collect()}
    return {k: v / max(np.linalg.norm(v), 1e-9) for k, v in profiles.items() if v.any()}


def closest_language(texts: list[str], vectors: TextVectors, profiles: dict[str, np.ndarray]) -> tuple[list[str], np.ndarray]:
    """The language of each text and its cosine, from 0 to 1."""
    names, sides = [*profiles, UNKNOWN], np.stack([*profiles.values(), np.zeros(vectors.letters.shape[2], np.float32)]).T
    langs, scores = [], [np.zeros(0)]
    for _, v in vectors.batches(texts):
        cosines = v @ sides / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-9)
        cosines[:, -1] = -2
        best = np.where(v.any(axis=1) & (len(names) > 1), cosines.argmax(axis=1), len(names) - 1)
        langs += [names[k] for k in best]
        scores.append(np.clip(cosines[np.arange(len(v)), best], 0, 1))
    return langs, np.concatenate(scores)


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """`doc_id, lang_pred, score` for every row of `docs`, which has `doc_id, text`."""

    def predicted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vectors = TextVectors()
        for rows in batches:
            langs, scores = closest_language(list(rows["text"]), vectors, profiles)
            yield pd.DataFrame({"doc_id": rows["doc_id"], "lang_pred": langs, "score": scores.astype(np.float64)})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", whole("text").alias("text")).mapInPandas(predicted, f"doc_id {id_type}, lang_pred string, score double")
