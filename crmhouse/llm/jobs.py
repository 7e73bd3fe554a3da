"""The corpus operators applied to whole stored tables; each job takes the folder of the tables.

A folder holds ``documents``, ``labels``, ``pages``, ``benchmark`` and ``embeddings`` as Parquet. Tokenizer
definitions lie in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmhouse.llm import (
    decontamination,
    near_duplicates,
    nearest_vectors,
    packing,
    quality_classifier,
    quality_rules,
    repeated_passages,
    surrogates,
    tokens,
    toxicity,
    url_filter,
    vector_codes,
    whitening,
)
from crmhouse.session import materialize

#: Set CORPUS_SURROGATE_KEY to a secret of your own to get the same surrogates in every run; without it each process draws a key.
SURROGATE_KEY = os.environ.get("CORPUS_SURROGATE_KEY") or secrets.token_hex(16)


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold its key's text hashes to."""
    return F.crc32(F.col(key).cast("string")) % folds == fold


def text_quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Length, symbol, line and repetition measures of every document, and whether it is kept."""
    return quality_rules.judge_quality(read(spark, tables, "documents")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules"
    )


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """A learned quality score of every document; a quarter of the labels is held out."""
    docs, labels = read(spark, tables, "documents"), read(spark, tables, "labels")
    held_out = in_fold("doc_id", 4, 2)
    weights = quality_classifier.learn_quality(docs, labels.filter(~held_out).select("doc_id", F.col("quality").alias("label")))
    return quality_classifier.score_quality(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles, and the one kept of each."""
    return near_duplicates.near_duplicates(read(spark, tables, "documents"), shingle=3, percent=85)


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    counted = tokens.count_tokens(read(spark, tables, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """A learned toxicity score of every document; a fifth of the labels is held out."""
    docs, labels = read(spark, tables, "documents"), read(spark, tables, "labels")
    held_out = in_fold("doc_id", 5, 0)
    model = toxicity.learn_toxicity(docs, labels.filter(~held_out).select("doc_id", F.col("toxic").alias("label")))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packing.pack_documents(read(spark, tables, "documents"), tokenizer_file("word_bpe_49k.json"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Host, path, rule and verdict of every page's url."""
    return url_filter.filter_urls(read(spark, tables, "pages"))


def repeated_document_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Every passage that occurs in several documents, by document and place."""
    return repeated_passages.repeated_passages(read(spark, tables, "documents"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark passage found in a document."""
    return decontamination.find_leaks(read(spark, tables, "documents"), read(spark, tables, "benchmark"))


def texts_without_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's text with surrogates for personal data, and how many it holds."""
    return surrogates.replace_personal_data(read(spark, tables, "documents"), SURROGATE_KEY).select("row.doc_id", "row.text", "n_replaced")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest other vectors of every 50th vector, by cosine."""
    vectors = read(spark, tables, "embeddings")
    return nearest_vectors.nearest_vectors(vectors.filter("vec_id % 50 = 0"), vectors)


def embedding_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Every vector as eight codebook indexes, with its error and that of its label, and the codebooks' digest."""
    vectors = read(spark, tables, "embeddings")
    books = vector_codes.learn_codebooks(vectors)
    digest = hashlib.sha256(",".join(str(x) for x in books.entries.ravel().tolist()).encode()).hexdigest()
    coded = materialize(vector_codes.encode_vectors(vectors, books, "label"), "vector_codes")
    errors = materialize(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label_errors")
    return coded.join(errors, coded["label"].eqNullSafe(errors["label"])).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every vector on the sixteen strongest components, whitened."""
    return whitening.whiten(read(spark, tables, "embeddings"))
