"""A training corpus from raw documents: filter, deduplicate and pack.

Each stage reads what the one before it stored as Parquet, so a stage can be
repeated alone. All but the last return documents in their own columns.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendforge.llm import language_id, near_dedup, packing, quality
from trendforge.plans.workspace import job_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts.

    It learns from two thirds of the labelled documents.
    """
    learnt = F.crc32(F.col("doc_id").cast("string")) % 3 != 1
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet").where(learnt)
    weights = quality.train_quality_model(quality.labelled_sample(docs, labels))
    score = quality.quality_score(spark, weights)
    return docs.where(score(F.col("text")) >= 0.5)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language the classifier can tell; those without any letter have none."""
    language = language_id.language_of(spark, language_id.train_language_model(docs))
    return docs.where(~language(F.col("text"))["ambiguous"])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    repeated = near_dedup.near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where every document's tokens go in training sequences."""
    return packing.pack_documents(docs, packing.default_tokenizer_path())


STAGES = [
    ("quality", keep_good_text),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; stored below the session's shared folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = job_dir(spark, "corpus", uuid4().hex)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
