"""The operators over a folder of tables, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (
    decontamination,
    langid,
    licenses,
    masked_lm,
    mixing,
    packing,
    pii,
    resampling,
    simhash,
    vector_search,
    whitening,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License wording in every document."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts per kind, and where it stands."""
    found = pii.scan_personal_data(_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        *(pii.kind_count(kind).alias(f"n_{kind}") for kind in pii.FIXED_KINDS),
        F.sha2(pii.span_list(only_base=True), 256).alias("base_sha256"),
        pii.span_list(only_base=False).alias("spans"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), capacity=1024)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well a bidirectional word model predicts every document."""
    return masked_lm.score_documents(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    ``held_out`` marks the rest, on which the accuracy can be measured.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    profiles = langid.learn_profiles(docs.where(~held_out))
    found = langid.identify_language(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and group of near-duplicates."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle=4, radius=4)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """What every document shares with benchmark items, by windows of ten words."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_contamination(docs, _table(spark, folder, "benchmark"), window=10)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches among all vectors for every hundredth one."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", vector_search.quantized("embedding").alias("vector"))
    return vector_search.top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words to take of every document so that sources stand 5 to 2 to 1, in turn by name, none more than three times.

    Documents labelled good are twice as likely to be drawn as others, those labelled bad half as likely.
    """
    docs = _table(spark, folder, "documents")
    quality = _table(spark, folder, "labels").select("doc_id", F.when(F.col("quality") > 0, 2.0).otherwise(0.5).alias("quality"))
    return mixing.mix_sources(docs, mixing.cycled_weights(docs, (5, 2, 1)), quality, epochs=3)


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of all documents drawn to resemble the benchmark's wording, and every document's weight."""
    return resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), percent=10)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first sixteen whitened components of every embedding."""
    return whitening.whiten(_table(spark, folder, "embeddings"), components=16)
