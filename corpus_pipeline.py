"""The corpus pipeline: from raw documents to a clean, weighted training set.

Each stage takes the documents that the one before it left and returns a
DataFrame, which is written as Parquet and read back for the next stage.  All
but the last return the columns of `documents`; the last adds `mix_rate`, how
often to take each document in training.

Rows are addressed by `doc_id`: rows that repeat an id stay or go together, and
rows without an id stay, since no verdict can be attached to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketpairs.llm.decontaminate import contamination
from basketpairs.llm.mixing import mix_sources
from basketpairs.llm.pii import mask_personal_data
from basketpairs.llm.quality import rate_quality
from basketpairs.llm.simhash import near_duplicates
from basketpairs.llm.text import stored


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """`docs` without the rejected ids; written first, so that a short list is broadcast by its known size."""
    return docs.join(stored(rejected.select("doc_id").where("doc_id IS NOT NULL").distinct(), "rejected"), "doc_id", "left_anti").select(*docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return _without(docs, rate_quality(docs).where(~F.col("kept")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return _without(docs, near_duplicates(docs).where("doc_id <> component_id"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item, also with a few words added or exchanged."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return _without(docs, contamination(docs, benchmark).where("n_hit > 0 OR size(near_places) > 0"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind, and bring `n_chars` up to date."""
    masked = mask_personal_data(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(*docs.columns)


def weigh_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add `mix_rate`, with which the sources meet their target weights; documents of rate zero go."""
    docs = docs.drop("mix_rate")
    rates = mix_sources(docs).groupBy("doc_id").agg(F.max("rate").alias("mix_rate"))
    weighed = docs.join(rates, "doc_id", "left").withColumn("mix_rate", F.coalesce("mix_rate", F.lit(1.0)))
    return weighed.where("mix_rate > 0").select(*docs.columns, "mix_rate")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark_text),
    ("personal data", hide_personal_data),
    ("source weights", weigh_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in order over the `documents` table of the folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
