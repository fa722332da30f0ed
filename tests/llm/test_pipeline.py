"""Each stage of the corpus pipeline on small tables."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from tests.conftest import data_root

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="module")
def folder() -> str:
    return os.path.join(data_root(), "sf0.01")


def test_quality_rejects_what_the_labels_do(spark, folder):
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    labels = {r.doc_id: r.quality for r in spark.read.parquet(os.path.join(folder, "labels.parquet")).collect()}
    kept = corpus_pipeline.keep_good_text(spark, docs, folder)
    assert kept.columns == docs.columns
    ids = {row.doc_id for row in kept.select("doc_id").collect()}
    wrong = sum((doc_id in ids) != bool(quality) for doc_id, quality in labels.items())
    assert len(ids) < docs.count() and wrong <= 0.05 * len(labels)


def test_language_drops_texts_without_letters(spark, folder):
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    odd = spark.createDataFrame([(-1, None, None, None, 0), (-2, "12 !", "en", "x", 4)], COLUMNS)
    kept = corpus_pipeline.keep_known_languages(spark, docs.unionByName(odd), folder)
    ids = {row.doc_id for row in kept.select("doc_id").collect()}
    assert not ids & {-1, -2} and len(ids) >= 0.99 * docs.count()


def test_one_of_each_group_stays_and_is_packed(spark, folder):
    words = " ".join(map(str, range(60)))
    rows = [(3, words, None, "a", 9), (1, f"{words} end", "en", None, 9), (2, "another text", "en", "b", 9), (4, None, None, None, None)]
    docs = spark.createDataFrame(rows, COLUMNS)
    kept = corpus_pipeline.keep_one_of_each(spark, docs, folder)
    assert kept.columns == docs.columns and {row.doc_id for row in kept.collect()} == {1, 2, 4}
    packed = corpus_pipeline.pack(spark, kept, folder).collect()
    assert {row.doc_id for row in packed} == {1, 2, 4} and len({row.sequence_id for row in packed}) == 1
