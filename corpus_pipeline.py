"""Prepares a corpus for language-model training, stage by stage.

Each stage takes (spark, docs, tables) and returns a DataFrame; it is stored and read again as the
next stage's documents. ``tables`` is the folder that also holds the benchmark passages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmhouse.llm import decontamination, jobs, near_duplicates, packing, quality_rules, surrogates
from crmhouse.session import materialize


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.judge_quality(docs).filter("kept").select("row.*")


def with_keys(docs: DataFrame) -> DataFrame:
    """The documents as ``row``, each with a ``key`` of its own, as doc_id may be null or repeated."""
    return materialize(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("key")), "keyed")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates (80 % of their five-word shingles shared).

    Of each group the row with the smallest doc_id stays, one without doc_id only if no row has any.
    Texts without words have no duplicates and all stay.
    """
    keyed = with_keys(docs)
    groups = near_duplicates.near_duplicates(keyed.select(F.col("key").alias("doc_id"), "row.text"))
    ids = keyed.select("key", F.col("row.doc_id").alias("id"))
    order = F.struct(F.col("id").isNull(), "id", "key")
    kept = groups.select(F.col("doc_id").alias("key"), "component_id").join(ids, "key").groupBy("component_id").agg(F.min(order).alias("least"))
    return keyed.join(kept.select("least.key"), "key", "left_semi").select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    keyed = with_keys(docs)
    leaks = decontamination.find_leaks(keyed.select(F.col("key").alias("doc_id"), "row.text"), jobs.read(spark, tables, "benchmark"))
    return keyed.join(leaks.select(F.col("doc_id").alias("key")).distinct(), "key", "left_anti").select("row.*")


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents with surrogates for personal data, and their new lengths."""
    hidden = surrogates.replace_personal_data(docs, jobs.SURROGATE_KEY).select("row.*")
    return hidden.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else hidden


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents packed into training sequences of 4096 tokens."""
    return packing.pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the stored documents; returns the packed pieces."""
    docs = jobs.read(spark, tables, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
