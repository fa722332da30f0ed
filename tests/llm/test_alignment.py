"""Alignment of two tokenizers against a plain computation over byte offsets."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from trendforge.llm import packing, pieces, token_alignment
from trendforge.llm.byte_bpe import ByteTokenizer
from trendforge.llm.tables import store


@given(st.sets(st.integers(0, 3000), max_size=800), st.sets(st.integers(0, 900)))
def test_common_ends_are_the_intersection(first, second):
    one, two = np.array(sorted(first), np.int64), np.array(sorted(second), np.int64)
    here, there = token_alignment.common_ends(one, two)
    assert [one[i] for i in here] == [two[i] for i in there] == sorted(first & second)


def test_byte_tokenizer_agrees_with_the_library():
    with open(packing.default_tokenizer_path(), encoding="utf-8") as file:
        definition = file.read()
    library = Tokenizer.from_str(definition)
    own, plain = ByteTokenizer(definition), ByteTokenizer(definition, special=False)
    draw = random.Random(5)
    letters = "   ▁abtheinr'sdm\n\t　\x1c\x85日𝕏é́<>|1²"
    texts = ["".join(draw.choice(letters) for _ in range(draw.randint(0, 30))) for _ in range(5000)]
    texts += ["<|endoftext|> a<|endoftext|>", " \n" * 20_000 + "a  b", "\t" * 30_000]
    for text in texts:
        assert own.ids(text).tolist() == library.encode(text, add_special_tokens=False).ids
    library.encode_special_tokens = True
    for text in texts[-3:]:
        assert plain.ids(text).tolist() == library.encode(text, add_special_tokens=False).ids


def _plain_alignment(text, library, model):
    """Groups by comparing all byte offsets, without the operator's code."""
    if not text or "▁" in text:
        return []
    tokens = library.encode(f" {text}", add_special_tokens=False).ids
    sizes = [len(library.id_to_token(i)) for i in tokens]
    names = [model.id_to_piece(i) for i in model.encode(text)]
    lengths = [1 if name.startswith("<0x") else len(name.replace("▁", " ").encode()) for name in names]
    ends_a = {sum(sizes[: i + 1]) for i in range(len(sizes))}
    ends_b = {sum(lengths[: i + 1]) for i in range(len(lengths))}
    groups, at_a, at_b = [], 0, 0
    a, b = list(zip(tokens, sizes)), list(zip(model.encode(text), lengths))
    for end in sorted(ends_a & ends_b):
        group = ([], [])
        while a and at_a < end:
            at_a += a[0][1]
            group[0].append(a.pop(0)[0])
        while b and at_b < end:
            at_b += b[0][1]
            group[1].append(b.pop(0)[0])
        groups.append(group)
    return groups


@pytest.mark.parametrize("shared", [1 << 20, 10])
def test_links_and_their_counts(odd_docs, no_docs, monkeypatch, shared):
    # With few shared pairs, the rarer ones take the join.
    monkeypatch.setattr(token_alignment, "_SHARED_PAIRS", shared)
    tokenizer, model_path = packing.default_tokenizer_path(), pieces.default_model_path()
    library = Tokenizer.from_file(tokenizer)
    library.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    expected = {row.doc_id: _plain_alignment(row.text, library, model) for row in odd_docs.collect()}
    links = {i: Counter((a, b) for x, y in groups for a in x for b in y) for i, groups in expected.items()}
    texts = Counter(pair for found in links.values() for pair in found)
    most = defaultdict(int)
    for (a, _), n in texts.items():
        most[a] = max(most[a], n)

    aligned = store(token_alignment.align_documents(odd_docs, tokenizer, model_path))
    strength = {row.row: row for row in token_alignment.link_strength(aligned).collect()}
    for row in aligned.collect():
        groups, found = expected[row.doc_id], links[row.doc_id]
        assert row.groups == ";".join(
            f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups
        )
        assert (row.n_a, row.n_b) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups))
        assert (row.n_groups, row.n_links) == (len(groups), sum(found.values()))
        assert dict(zip(row.pairs, row.times)) == {a << 32 | b: n for (a, b), n in found.items()}
        if found:
            assert strength[row.row].count_sum == sum(n * texts[pair] for pair, n in found.items())
            assert strength[row.row].n_best == sum(n for p, n in found.items() if texts[p] == most[p[0]])
        else:
            assert row.row not in strength
    assert token_alignment.align_documents(no_docs, tokenizer, model_path).count() == 0
