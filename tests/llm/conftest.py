from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _rows() -> list[tuple]:
    """Made-up documents: random prose, copies, edits, shared passages, and odd texts."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéABß", k=rng.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage, texts = prose(70), [None, "", " \n\t ", "one", "two words", " ", "x" * 5000, "a " * 3000]
    for k in range(24):
        texts.append(prose(90) if k % 3 else f"{prose(12)}\n{passage} {prose(9)}")
    texts += [texts[12], texts[12], texts[13] + " end", "same line\nsame line\nother # line $$\n" + prose(60), passage, prose(3000)]
    rows = [(3 * i + 1, t, ("en", "de", None)[i % 3], ("s1", "s2", None)[i % 3], len(t or "")) for i, t in enumerate(texts)]
    return rows


@pytest.fixture(scope="session")
def rows():
    return _rows()


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The documents, with further columns whose names the operators use themselves."""
    df = spark.createDataFrame(rows, SCHEMA)
    for name in ("fp", "key", "n", "count", "word", "row", "term", "pos", "start", "rate", "tokens", "kept", "node", "mix_rate"):
        df = df.withColumn(name, F.lit("x"))
    return df


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def benchmark_rows(rows):
    text = next(t for _, t, *_ in rows if t and len(t.split()) == 70)
    return [(1, text), (2, text), (3, None), (4, ""), (5, "two words"), (6, "unseen text of the benchmark"), (7, " ".join(text.split()[5:16]))]
