"""Mixing sources to target weights with soft membership.

A document belongs to every source a little: a logistic regression over hashed
words tells how well the text fits each source, and this is weighed by how likely
each source is before reading: the recorded one, where there is one, is right with
a known chance, and the rest goes by the sources' numbers of documents.  The
regression learns from a bounded sample that every source has its part in, and all
sources weigh the same there, however many documents they have.  Projected gradient descent then finds a rate for every
document (how often to take it, 0 or more) so that the expected tokens of each
source match the targets with the least change of rates from one.  Targets that
are not met are reported as a warning.

Every step is one aggregate over the documents, of one number per source; only
those numbers reach the driver.

Null texts have no tokens and rate zero is never forced on them: they keep rate
one.  Null or unknown sources get their membership from the text alone.
Repeated rows get equal rates; an empty table gives an empty result.
"""

from __future__ import annotations

import warnings

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketpairs.llm.text import stored, whole, words

#: Labelled documents that the classifier is fitted on.
TRAINING_DOCUMENTS = 10_000
FEATURES = 1 << 12
#: Chance that a recorded source is right.
RELIABILITY = 0.95
TOLERANCE = 1e-4
MAX_STEPS = 500


def fair_part(counts: list[int], most: int) -> int:
    """How many documents each source may give, so that all together give at most `most` and small sources give all."""
    left = most
    for i, count in enumerate(sorted(counts)):
        if count * (len(counts) - i) > left:
            return max(1, left // (len(counts) - i))
        left -= count
    return max(counts, default=0)


def memberships(docs: DataFrame, sources: list[str]) -> DataFrame:
    """`doc_id, source, tokens, membership`: whole texts' word counts and the chance of each of `sources`."""
    label = F.array_position(F.array(*(F.lit(s) for s in sources)), F.col("source")) - 1
    hashed = HashingTF(inputCol="words", outputCol="counts", numFeatures=FEATURES)
    scaled = Normalizer(inputCol="counts", outputCol="features")
    features = lambda rows: scaled.transform(hashed.transform(rows.select("doc_id", "source", words(whole("text")).alias("words"))))
    recorded = docs.where(F.col("source").isin(sources)).select("doc_id", "source")
    number = lambda rows: {r["source"]: r["count"] for r in rows.groupBy("source").count().collect()}
    counts = number(recorded)
    by_hash = Window.partitionBy("source").orderBy(F.xxhash64("doc_id"), "doc_id")
    part = fair_part(list(counts.values()), TRAINING_DOCUMENTS)
    chosen = recorded.withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= part).select("doc_id", "source").distinct()
    known = stored(docs.select("doc_id", "source", "text").join(F.broadcast(chosen), ["doc_id", "source"]), "source-sample")
    sampled = number(known)
    weight = F.get(F.lit([1.0 / sampled.get(s, 1) for s in sources]), label.cast("int"))
    model = LogisticRegression(maxIter=15, regParam=0.01, family="multinomial", probabilityCol="chance", weightCol="weight").fit(
        features(known).select(label.cast("double").alias("label"), weight.alias("weight"), "features")
    )
    n, total = len(sources), sum(counts.values())
    shares = [counts.get(s, 0) / total for s in sources]
    # The model has a class up to the largest label of its sample; a text tells nothing about sources without a sample.
    chance = F.concat(vector_to_array("chance"), F.array_repeat(F.lit(0.0), n - model.numClasses))
    fits = lambda p, i: F.when(F.get(F.lit([s in sampled for s in sources]), i), p + 1e-6).otherwise(1 / n)
    others = F.get(F.lit([(1 - RELIABILITY) / max(1 - x, 1e-9) for x in shares]), label.cast("int"))
    before = lambda i: F.when(label == i, RELIABILITY).otherwise(F.get(F.lit(shares), i) * F.when(label >= 0, others).otherwise(1.0))
    evidence = F.transform(chance, lambda p, i: fits(p, i) * before(i))
    rated = model.transform(features(docs)).select("doc_id", "source", F.size("words").cast("double").alias("tokens"), evidence.alias("e"))
    total = F.aggregate("e", F.lit(0.0), lambda a, x: a + x)
    return rated.select("doc_id", "source", "tokens", total.alias("t"), "e").select("doc_id", "source", "tokens", F.transform("e", lambda x: x / F.col("t")).alias("membership"))


def tempered_targets(docs: DataFrame, power: float = 0.5) -> dict[str, float]:
    """Target weights in proportion to each source's number of documents to the given power: small sources gain, large ones lose."""
    counts = docs.where(F.col("source").isNotNull()).groupBy("source").count().orderBy("source").collect()
    total = sum(r["count"] ** power for r in counts)
    return {r["source"]: r["count"] ** power / total for r in counts}


def fit_rates(members: DataFrame, targets: list[float]) -> DataFrame:
    """`members` with `rate`: nonnegative rates whose expected tokens per source come closest to the target weights.

    The rates are max(0, 1 - membership x pull): the gradient of the squared
    distance is the same few numbers for all documents, so their scaled sum
    (`pull`) describes every document's steps, and the projection onto rates
    of 0 or more is applied to that sum.
    """
    n = len(targets)
    pull = [0.0] * n

    def rated(rows: DataFrame) -> DataFrame:
        moved = F.lit(1.0)
        for d in range(n):
            moved = moved - F.col("membership")[d] * F.lit(pull[d])
        return rows.withColumn("rate", F.greatest(F.lit(0.0), moved))

    best, waited, scale, worst = float("inf"), 0, None, 0.0
    for _ in range(MAX_STEPS):
        mass = F.col("tokens") * F.col("rate")
        *sums, total = rated(members).agg(*(F.sum(mass * F.col("membership")[d]) for d in range(n)), F.sum("tokens")).first()
        if not total:
            break
        scale = scale or [max(s / total, 1e-6) for s in sums]
        miss = [s / total - t for s, t in zip(sums, targets)]
        worst = max(map(abs, miss))
        # Targets that no rates can reach end the search once the distance stops falling.
        waited = 0 if worst < best * 0.999 else waited + 1
        best = min(best, worst)
        if worst < TOLERANCE or waited == 5:
            break
        pull = [p + m / s for p, m, s in zip(pull, miss, scale)]
    if worst >= TOLERANCE:
        reached = ", ".join(f"{t + m:.4%} for {t:.4%}" for t, m in zip(targets, miss))
        warnings.warn(f"The sources don't meet their target weights; shares of tokens reached: {reached}", stacklevel=2)
    return rated(members)


def mix_sources(docs: DataFrame, targets: dict[str, float] | None = None) -> DataFrame:
    """`doc_id, source, tokens, membership, rate` for every row of `docs`, which has `doc_id, text, source`.

    `targets` maps sources to weights that add up to one; by default the tempered ones.
    """
    targets = targets or tempered_targets(docs)
    if not targets:
        tokens = F.size(words(whole("text"))).cast("double")
        return docs.select("doc_id", "source", tokens.alias("tokens"), F.array().cast("array<double>").alias("membership"), F.lit(1.0).alias("rate"))
    return fit_rates(stored(memberships(docs, list(targets)), "memberships"), list(targets.values()))
