"""Text-preparation queries: each applies one operator to the whole tables of a folder.

Every function takes the session and the folder that holds the tables, and
returns one row per document with the operator's result in digest form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketpairs.llm import alignment, brown_lm, decontaminate, divergence, jaccard_join, langid, mixing, pii, quality, simhash, suffix_array, suffix_tree, toxicity


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and its group of near duplicates."""
    return simhash.near_duplicates(_documents(spark, tables_dir))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's counts and whether it passes the quality rules."""
    rated = quality.rate_quality(_documents(spark, tables_dir))
    return rated.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def source_mixing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to take each document so that the sources meet their target weights."""
    return mixing.mix_sources(_documents(spark, tables_dir))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's personal data: counts per kind, and the places of all spans."""
    found = pii.personal_data(_documents(spark, tables_dir))
    order = F.create_map(*(F.lit(x) for i, k in enumerate(pii.KINDS) for x in (k, i)))

    def listed(spans: Column) -> Column:
        placed = F.array_sort(F.transform(spans, lambda s: F.struct(order[s["kind"]].alias("o"), s["start"].alias("a"), s["end"].alias("b"), s["kind"].alias("k"))))
        return F.array_join(F.transform(placed, lambda s: F.concat_ws(":", s["k"], s["a"], s["b"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(number, pii.KINDS), F.sha2(listed(F.col("pattern_spans")), 256).alias("base_sha256"), listed(F.concat("pattern_spans", "field_spans")).alias("spans")
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    found = decontaminate.contamination(_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    digest = F.sha2(F.array_join("item_ids", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "near_item_ids", "near_places")


def _held_out(every: int, remainder: int) -> Column:
    """True for the documents that models don't learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % every == remainder


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from the labels of four fifths of the documents."""
    docs = _documents(spark, tables_dir).select("doc_id", "text", "lang")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic")
    scores = toxicity.toxicity_scores(docs, labels.where(~_held_out(5, 0)), docs.where(~_held_out(5, 0)))
    return scores.select("doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from four fifths of them."""
    docs = _documents(spark, tables_dir).select("doc_id", "text", "lang")
    found = langid.identify_language(docs, langid.language_profiles(docs.where(~_held_out(5, 0))))
    return found.select("doc_id", _held_out(5, 0).alias("held_out"), "lang_pred", "score")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's probability under a class model learned from six sevenths of the documents."""
    docs = _documents(spark, tables_dir).select("doc_id", "text")
    scores = brown_lm.score_texts(docs, docs.where(~_held_out(7, 2)))
    return scores.withColumn("held_out", _held_out(7, 2)).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without byte strings that occur elsewhere."""
    left = suffix_array.remove_repeated_passages(_documents(spark, tables_dir))
    return left.select("doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_word_windows_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of earlier documents."""
    left = suffix_tree.remove_earlier_passages(_documents(spark, tables_dir))
    return left.select("doc_id", F.col("n_units").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def source_term_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each source's terms differ from those of the other sources of its language, and which stand out."""
    return divergence.source_divergence(_documents(spark, tables_dir))


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of each document correspond between a byte-level and a piece tokenizer."""
    return alignment.align_tokens(_documents(spark, tables_dir), alignment.byte_and_piece_encoders())


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of distinct five-word shingles and its group of documents that are at least 80% alike."""
    return jaccard_join.similar_documents(_documents(spark, tables_dir))
