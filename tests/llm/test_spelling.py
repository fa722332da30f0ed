"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random

import pytest

from trendforge.llm import spelling


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def _words() -> dict[str, int]:
    """Made-up words of few letters, many of them one edit apart, with skewed counts."""
    draw = random.Random(11)
    words = {"".join(draw.choice("abeé") for _ in range(draw.randint(7, 9))) for _ in range(500)}
    words |= {"a" * 300, "a" * 301, "zebraße", "zebrase", "ÿÿÿÿÿÿÿ"}
    return {word: draw.choice([2, 3, 25, 30, 400, 4000]) for word in sorted(words)}


@pytest.mark.parametrize("subtree", [50_000, 40])
def test_variants_equal_a_full_comparison(spark, monkeypatch, subtree):
    monkeypatch.setattr(spelling, "_SUBTREE", subtree)
    words = _words()
    near = {a: [b for b in words if _distance(a, b) == 1] for a in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-words[other], other), default=None)
        form[word] = best if best and words[best] >= 10 * words[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    table = spark.createDataFrame(list(words.items()), "word string, n long")
    found = {row.word: row for row in spelling.spelling_variants(table).collect()}
    assert len(found) == len(words)
    assert any(form[form[word]] for word in words if form[word])
    for word, row in found.items():
        expected = (form[word], root(word), words[word], len(near[word]), words.get(form[word]))
        assert (row.form, row.root, row.n, row.n_near, row.form_n) == expected


def test_counts_of_odd_texts(spark, odd_docs, no_docs):
    found = {row.word: row.n for row in spelling.word_counts(odd_docs, shortest=4).collect()}
    assert found == {"same": 2, "text": 2, "twice": 2, "door": 40}
    texts = [("ÀBCDEFGH Àbcdefgh àbcdefgh",), ("Straßen-straßen",), (None,)]
    table = spark.createDataFrame(texts, "text string")
    assert {r.word: r.n for r in spelling.word_counts(table).collect()} == {"Àbcdefgh": 2, "straßen": 2}
    assert spelling.spelling_variants(spelling.word_counts(no_docs)).count() == 0
