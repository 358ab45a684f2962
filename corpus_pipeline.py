"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before has kept and returns them
with the same columns; the last returns the pieces of the training
sequences. ``run`` writes every stage's result as Parquet below the session's
checkpoint folder and reads it back, so a lost executor costs one stage's
work at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import decontamination, langid, packing, pii, simhash
from shoplens.session import checkpoint_root


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents written in a language of the corpus; a missing ``lang`` is filled in.

    Texts that are null or without letters go, and those that share nothing
    with any language's profile.
    """
    found = langid.identify_language(docs, langid.learn_profiles(docs))
    kept = found.where((F.col("lang_pred") != langid.UNKNOWN) & (F.col("score") > 0))
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near-duplicates.

    Rows are told apart by id and text together, so different texts under one id both stay, and documents
    without an id are treated like any other.
    """
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = simhash.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), shingle=4, radius=4)
    heads = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_row"))
    return rows.join(heads, "_row", "left_semi").dropDuplicates(["_row", "doc_id"]).select(*docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no ten consecutive words of a benchmark item."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return decontamination.find_contamination(docs, benchmark, window=10).where("n_hit = 0").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data in the text replaced by its kind."""
    clean = pii.redact_personal_data(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The tokens of all documents, placed in sequences of 1024."""
    return packing.pack_documents(docs, capacity=1024, with_ids=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the packed pieces."""
    out = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
