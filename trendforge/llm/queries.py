"""The corpus operators applied to a folder of tables.

Each function takes a session and a folder that holds ``documents``, ``pages``,
``labels`` and ``embeddings`` as ``<name>.parquet``, reads the whole table and
returns one result row per row (or piece) of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendforge.llm import (
    fingerprints,
    hamming_search,
    html_text,
    language_id,
    near_dedup,
    packing,
    piece_codec,
    pieces,
    quality,
    sharding,
    token_alignment,
    token_counts,
    toxicity,
)
from trendforge.llm.tables import keep, store


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, by its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_main_text(_table(spark, data_dir, "pages"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, with the one that stays marked."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    docs = _table(spark, data_dir, "documents")
    return packing.pack_documents(docs, packing.default_tokenizer_path())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the tagged ones."""
    docs = _table(spark, data_dir, "documents")
    held_out = _fold(4) == 2
    model = language_id.train_language_model(docs.where(~held_out))
    found = language_id.predict_language(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, of its edited form, and how near they are."""
    return fingerprints.fingerprint_edits(_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard of every document, none over 64 MiB of text."""
    return sharding.shard_documents(_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 4096."""
    docs = _table(spark, data_dir, "documents")
    return token_counts.count_tokens(docs, pieces.default_model_path())


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from two thirds of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    held_out = _fold(3) == 1
    labels = _table(spark, data_dir, "labels").where(~held_out)
    weights = quality.train_quality_model(quality.labelled_sample(docs, labels))
    scored = quality.score_quality(docs, weights)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest binary codes for every embedding whose id is divisible by 20."""
    vectors = _table(spark, data_dir, "embeddings")
    codes = keep(hamming_search.sign_codes(vectors, "vec_id", "embedding"))
    return hamming_search.nearest_codes(codes, codes.where("id % 20 = 0"), k=10)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = _table(spark, data_dir, "documents")
    return piece_codec.encoding_digests(docs, pieces.default_model_path())


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers cut every document, and how usual its links are in the corpus."""
    docs = _table(spark, data_dir, "documents")
    aligned = token_alignment.align_documents(
        docs, packing.default_tokenizer_path(), pieces.default_model_path()
    )
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = store(aligned.withColumn("groups_sha256", digest).drop("groups"))
    strength = token_alignment.link_strength(aligned)
    return aligned.join(strength, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
        "groups_sha256",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    held_out = _fold(4) == 2
    labels = _table(spark, data_dir, "labels").where(~held_out)
    model = toxicity.train_toxicity_model(toxicity.labelled_sample(docs, labels))
    tagged = toxicity.tag_toxic(docs, model)
    return tagged.select("doc_id", held_out.alias("held_out"), "score", "predicted", "spans")
