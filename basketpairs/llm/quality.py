"""Quality rules whose thresholds follow each language and source.

Every document gets a few shares (symbols, repeated words, repeated lines, word
length).  Quantile sketches per language and source say what is usual among the
documents that pass the base rules; one is rejected when a share lies far outside.
A sketch counts documents in steps of about 2% of a share's value, so sketches add up
across tasks, and the same documents always give the same limits.  Each source's
sketch is blended with that of its language, which counts as much as
`LANGUAGE_WEIGHT` documents, so it decides little in a large source.

Null text counts as no words.  Documents without words fail the base rules.
Null languages and sources form groups of their own.  Repeated rows are judged
one by one, texts are read whole, other columns are ignored, and an empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketpairs.llm.text import let, stored, whole, words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Documents that the language's sketch counts as, beside the source's own.
LANGUAGE_WEIGHT = 200
#: How many times the distance between the median and the outer tenth a share may lie beyond the median.
SPREAD = 3.0
#: Distance from the median that is always allowed, by share.
ALWAYS_ALLOWED = {"symbol_share": 0.1, "repeat_share": 0.2, "dup_line_share": 0.35, "word_length": 1.5}


def _repeat_words(w: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text."""
    windows = F.slice(F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))), F.lit(1), F.size(w) - 2)

    def covered(keys: Column) -> Column:
        placed = F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("k"), i.alias("i"))))
        return let(
            placed,
            lambda s: F.size(
                F.array_distinct(
                    F.flatten(
                        F.transform(
                            F.filter(s, lambda x, i: (x["k"] == F.get(s, i - 1)["k"]) | (x["k"] == F.get(s, i + 1)["k"])),
                            lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2),
                        )
                    )
                )
            ),
        )

    counted = let(windows, lambda k: F.when(F.size(F.array_distinct(k)) == F.size(k), F.lit(0)).otherwise(covered(k)))
    return F.when(F.size(w) < 4, F.lit(0)).otherwise(counted)


def text_features(docs: DataFrame) -> DataFrame:
    """`doc_id, lang, source` and the counts and shares of each document's whole text."""
    text = whole("text")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counts = docs.select(
        "doc_id",
        "lang",
        "source",
        let(
            words(text),
            lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                _repeat_words(w).cast("long").alias("n_repeat_words"),
            ),
        ).alias("w"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup"))).alias("l"),
    )
    per_word = lambda c: F.when(F.col("w.n_words") > 0, c / F.col("w.n_words"))
    return counts.select(
        "doc_id",
        "lang",
        "source",
        "w.n_words",
        "w.word_chars",
        "n_symbols",
        F.col("l.dup").alias("n_dup_lines"),
        "w.n_repeat_words",
        per_word(F.col("n_symbols")).alias("symbol_share"),
        per_word(F.col("w.n_repeat_words")).alias("repeat_share"),
        F.when(F.col("l.n") > 0, F.col("l.dup") / F.col("l.n")).alias("dup_line_share"),
        per_word(F.col("w.word_chars")).alias("word_length"),
    )


def _base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def _step(share: Column) -> Column:
    """The step of a share in a sketch; about 1,000 steps hold every value that occurs."""
    return F.floor(50 * F.log1p(100 * share)).cast("int")


def _value(step: Column) -> Column:
    return F.expm1(step / 50) / 100


def source_thresholds(features: DataFrame) -> DataFrame:
    """For each `lang, source`: the lowest and highest allowed value of every share."""
    steps = F.explode(F.array(*(F.struct(F.lit(s).alias("share"), _step(F.col(s)).alias("step")) for s in ALWAYS_ALLOWED)))
    each = features.where(~_base_failed()).select("lang", "source", steps.alias("x")).select("lang", "source", "x.*").where("step IS NOT NULL")
    by_source = stored(each.groupBy("lang", "source", "share", "step").agg(F.count("*").alias("n")), "quality-sketches")
    by_lang = by_source.groupBy(F.col("lang").alias("l"), "share", "step").agg(F.sum("n").alias("n"))
    by_lang = by_lang.select("l", "share", "step", (LANGUAGE_WEIGHT * F.col("n") / F.sum("n").over(Window.partitionBy("l", "share"))).alias("n"))
    sources = by_source.select("lang", "source").distinct()
    shared = sources.join(by_lang, F.col("lang").eqNullSafe(F.col("l"))).drop("l").select("lang", "source", "share", "step", "n")
    blended = by_source.withColumn("n", F.col("n").cast("double")).unionByName(shared).groupBy("lang", "source", "share", "step").agg(F.sum("n").alias("n"))
    sketch = Window.partitionBy("lang", "source", "share")
    until = blended.withColumn("until", F.sum("n").over(sketch.orderBy("step"))).withColumn("total", F.max("until").over(sketch))
    at = lambda q: _value(F.min(F.when(F.col("until") >= q * F.col("total"), F.col("step"))))
    quantiles = until.groupBy("lang", "source", "share").agg(at(0.1).alias("low"), at(0.5).alias("mid"), at(0.9).alias("high"))
    of = lambda s, side: F.max(F.when(F.col("share") == s, F.col("mid") + SPREAD * (F.col(side) - F.col("mid"))))
    bounds = (b for s, free in ALWAYS_ALLOWED.items() for b in ((of(s, "low") - free).alias(f"low_{s}"), (of(s, "high") + free).alias(f"high_{s}")))
    return quantiles.groupBy(F.col("lang").alias("t_lang"), F.col("source").alias("t_source")).agg(*bounds)


def quality_verdicts(features: DataFrame, thresholds: DataFrame) -> DataFrame:
    """`features` with `base_failed` (too short or repetitive) and `kept` (usual for its language and source)."""
    same = F.col("lang").eqNullSafe(F.col("t_lang")) & F.col("source").eqNullSafe(F.col("t_source"))
    usual = F.lit(True)
    for s in ALWAYS_ALLOWED:
        usual = usual & F.coalesce(F.col(s).between(F.col(f"low_{s}"), F.col(f"high_{s}")), F.lit(True))
    return (
        features.join(thresholds, same, "left")
        .withColumn("base_failed", _base_failed())
        .withColumn("kept", ~_base_failed() & usual)
        .select(*features.columns, "base_failed", "kept")
    )


def rate_quality(docs: DataFrame) -> DataFrame:
    """Counts, shares and verdict of every document; `docs` has `doc_id, text, lang, source`."""
    features = stored(text_features(docs), "quality-features")
    return quality_verdicts(features, source_thresholds(features))
