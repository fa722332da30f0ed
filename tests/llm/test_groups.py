"""Near duplicates, fingerprints, shards and code search against brute force."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest

from trendforge.llm import fingerprints, hamming_search, near_dedup, sharding
from trendforge.llm.components import connected_components
from trendforge.llm.text import shingles


def _copies(seed: int) -> list[str]:
    """Made-up texts with edited copies of very different closeness."""
    draw = random.Random(seed)
    texts = []
    for _ in range(12):
        words = [f"w{draw.randrange(5000)}" for _ in range(draw.choice([3, 40, 120]))]
        for _ in range(draw.choice([1, 2, 25])):
            edited = list(words)
            for _ in range(draw.randrange(0, 5)):
                edited[draw.randrange(len(edited))] = f"e{draw.randrange(5000)}"
            texts.append(" ".join(edited))
    return texts


def _groups(texts: list[str | None]) -> list[int]:
    sets = [set(shingles(text).tolist()) for text in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_groups_equal_brute_force(spark, odd_docs, no_docs):
    texts = _copies(3) + [r.text for r in odd_docs.orderBy("doc_id").collect()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_dedup.near_duplicates(docs).orderBy("doc_id").collect()
    assert [r.component_id for r in found] == _groups(texts)
    assert [r.n_shingles for r in found] == [len(shingles(text)) for text in texts]
    assert all(r.kept == (r.component_id == r.doc_id) for r in found)
    assert near_dedup.near_duplicates(no_docs).count() == 0


def _crowded_links(seed: int, families: int, copies: int) -> list[str]:
    """Made-up texts: pairs of families, each pair alike enough only between its two first texts."""
    draw = random.Random(seed)

    def edited(words: list[str], edits: int) -> list[str]:
        places = set(draw.sample(range(2, len(words), 5), edits))
        return [f"e{draw.randrange(10**9)}" if i in places else word for i, word in enumerate(words)]

    texts = []
    for _ in range(families):
        first = edited([f"w{i}" for i in range(1000)], 18)
        for head in (first, edited(first, 27)):
            texts += [head] + [edited(head, 4) for _ in range(copies)]
    return [" ".join(words) for words in texts]


def test_groups_that_one_pair_in_a_crowd_links(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "CELL", 50_000)
    texts = _crowded_links(5, families=4, copies=40)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_dedup.near_duplicates(docs, reach=2).orderBy("doc_id").collect()
    assert [r.component_id for r in found] == _groups(texts)


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 160)]
    links = spark.createDataFrame(chain + star + [(7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}


@pytest.mark.parametrize("rows_per_range", [2, 1000])
def test_next_row_wraps_around(spark, rows_per_range):
    ids = [5, 6, 9, 40, 41, 1000]
    docs = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string")
    found = fingerprints.with_next(docs, "doc_id", ["text"], rows_per_range)
    assert {r.doc_id: r.next_text for r in found.collect()} == {
        a: f"t{b}" for a, b in zip(ids, ids[1:] + ids[:1])
    }


def test_fingerprints_of_odd_texts(odd_docs, no_docs):
    texts = [r.text or "" for r in odd_docs.orderBy("doc_id").collect()]
    found = fingerprints.fingerprint_edits(odd_docs).orderBy("doc_id").collect()
    for text, after, row in zip(texts, texts[1:] + texts[:1], found):
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == sha256(edited.encode()).hexdigest()
        for estimate, other in ((row.near_edited, edited), (row.near_next, after)):
            a, b = set(shingles(text).tolist()), set(shingles(other).tolist())
            assert estimate == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)
    assert found[10].fingerprint == found[11].fingerprint != found[12].fingerprint
    assert fingerprints.fingerprint_edits(no_docs).count() == 0


def test_shards_fit_and_cover_all(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(i, "x" * (i % 90)) for i in range(4000)], "doc_id long, text string")
    found = sharding.shard_documents(docs, shard_bytes=5000).toPandas()
    sizes = found.groupby("shard")["n_bytes"].sum()
    assert len(found) == 4000 and sizes.max() <= 5000
    assert (sizes == found.groupby("shard")["shard_bytes"].first()).all()
    # Two shards that share all but the last bit were one shard over the limit.
    pairs = sizes.groupby(sizes.index.str[:-1]).agg(["sum", "size"])
    assert (pairs["sum"][pairs["size"] == 2] > 5000).all()
    # One text alone exceeds this limit, and equal ids can't be parted.
    odd = sharding.shard_documents(odd_docs.union(odd_docs), shard_bytes=100).toPandas()
    over = odd[odd.shard_bytes > 100]
    assert len(odd) == 26 and over.groupby("shard")["doc_id"].nunique().max() == 1
    assert sharding.shard_documents(no_docs).count() == 0


def test_code_search_equals_a_full_scan(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(600, 64))
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(600, None), (601, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    codes = hamming_search.sign_codes(table, "vec_id", "embedding")
    found = hamming_search.nearest_codes(codes, codes.where("id % 20 = 0"), k=5).toPandas()
    bits = vectors > 0
    for query, near in found.sort_values("rank").groupby("query_id"):
        distance = (bits != bits[query]).sum(axis=1)
        best = np.lexsort((np.arange(600), distance))[:5]
        assert near["id"].tolist() == best.tolist()
        assert near["distance"].tolist() == distance[best].tolist()
    assert len(found) == 30 * 5
    assert hamming_search.nearest_codes(codes.limit(0), codes.limit(0)).count() == 0
