"""The random field against sums over all taggings, and held-out documents."""

from __future__ import annotations

import os
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import data_root
from trendforge.llm import queries, toxicity
from trendforge.llm.text import Memo


@given(
    st.lists(st.floats(0.01, 50), min_size=1, max_size=7),
    st.tuples(*[st.floats(0.05, 20)] * 3),
)
def test_marginals_equal_the_sum_over_all_taggings(odds, moves):
    chain = toxicity.Chain(*moves)
    move = {(0, 0): 1.0, (0, 1): chain.start, (1, 0): chain.end, (1, 1): chain.stay}
    total, toxic = 0.0, np.zeros(len(odds))
    for tags in product((0, 1), repeat=len(odds)):
        weight = np.prod([own for own, tag in zip(odds, tags) if tag])
        weight *= np.prod([move[pair] for pair in zip((0, *tags), (*tags, 0))])
        total += weight
        toxic += weight * np.array(tags)
    found = chain.marginals(np.array([0.0, *odds, 0.0, *odds, 0.0]))
    assert found == pytest.approx([0, *toxic / total, 0, *toxic / total, 0])


# Made-up texts: harmless words, and an invented insult in every third of them.
TEXTS = [f"the quiet river runs past house {i}" + " you gronkish person" * (i % 3 == 0) for i in range(60)]


def test_spans_cover_the_insult():
    model = toxicity.train(TEXTS, [int(i % 3 == 0) for i in range(60)])
    text = "Well, such a Gronkish thing!"
    scores, marginals = model.tag([text, "A quiet house", None], Memo(model.odds))
    assert [text[s["start"] : s["stop"]] for s in toxicity.toxic_spans(text, marginals[0])] == ["Gronkish"]
    assert scores[0] > 0.5 > max(scores[1:]) and list(map(len, marginals)) == [5, 3, 0]


def test_few_toxic_documents_rank_the_others():
    # Made-up texts, four of them with the invented insult.
    texts = [f"the quiet river runs past house {i}" + " you gronkish person" * (i % 10 == 0) for i in range(40)]
    model = toxicity.train(texts, [int(i % 10 == 0) for i in range(40)])
    others = ["what gronkish weather", "what lovely weather", "the river runs", "past a quiet person", "house 7", "", None]
    scores, _ = model.tag(others, Memo(model.odds))
    assert scores[0] > max(scores[1:])


def test_odd_and_unlabelled_rows(spark, odd_docs, no_docs):
    labels = odd_docs.selectExpr("doc_id", "CAST(NULL AS INT) AS toxic")
    untrained = toxicity.train_toxicity_model(toxicity.labelled_sample(odd_docs, labels))
    assert {(r.predicted, len(r.spans)) for r in toxicity.tag_toxic(odd_docs, untrained).collect()} == {(0, 0)}
    trained = toxicity.train(TEXTS, [int(i % 3 == 0) for i in range(60)])
    rows = toxicity.tag_toxic(odd_docs, trained).collect()
    assert len(rows) == odd_docs.count() and all(0 <= row.score <= 1 for row in rows)
    assert toxicity.tag_toxic(no_docs, trained).count() == 0


def test_toxicity_of_held_out_documents(spark):
    folder = os.path.join(data_root(), "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    found = queries.document_toxicity(spark, folder).join(labels, "doc_id").where("held_out")
    caught, toxic, raised, clean = found.agg(
        *(F.count_if(F.expr(rows)) for rows in (
            "toxic = 1 AND predicted = 1", "toxic = 1", "toxic = 0 AND predicted = 1", "toxic = 0"
        ))
    ).first()
    assert caught >= 0.9 * toxic > 0 and raised <= 0.02 * clean
