"""Token operators against the tokenizers' own libraries."""

from __future__ import annotations

import os
import random
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from trendforge.llm import packing, packing_plan, piece_codec, pieces, token_counts


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=pieces.default_model_path())


def _random_texts(n: int) -> list[str]:
    draw = random.Random(7)
    letters = "  ▁abtheinr\n\t日𝕏é́<>s/0x"
    return ["".join(draw.choice(letters) for _ in range(draw.randint(0, 25))) for _ in range(n)]


def test_codec_agrees_with_the_library(library):
    codec = piece_codec.PieceCodec(pieces.read_model(pieces.default_model_path()))
    for text in _random_texts(3000):
        ids = codec.encode(text)
        assert ids == library.encode(text)
        assert codec.decode(ids) == library.decode(ids)


def test_counts_and_digests_of_odd_texts(odd_docs, no_docs, library):
    path = pieces.default_model_path()
    counts = {r.doc_id: r for r in token_counts.count_tokens(odd_docs, path, limit=100).collect()}
    digests = {r.doc_id: r for r in piece_codec.encoding_digests(odd_docs, path).collect()}
    for row in odd_docs.collect():
        ids = library.encode(row.text or "")
        found, digest = counts[row.doc_id], digests[row.doc_id]
        assert (found.n_bytes, found.n_tokens) == (len((row.text or "").encode()), len(ids))
        assert found.over_limit == (len(ids) > 100)
        assert digest.ids_sha256 == sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert digest.decoded_sha256 == sha256(library.decode(ids).encode()).hexdigest()
    assert token_counts.count_tokens(no_docs, path).count() == 0
    assert piece_codec.encode_documents(no_docs, path).count() == 0


def test_packing_places_every_token_once(odd_docs, no_docs):
    path = packing.default_tokenizer_path()
    capacity = 64
    packed = packing.pack_documents(odd_docs, path, capacity).toPandas()
    tokenizer = Tokenizer.from_file(path)
    for row in odd_docs.collect():
        own = packed[packed.doc_id == row.doc_id].sort_values("piece")
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [0]
        assert own["start"].tolist() == np.cumsum([0, *own["length"][:-1]]).tolist()
        assert own["length"].sum() == len(ids) and (own["length"][1:] == capacity).all()
        for piece in own.itertuples():
            part = np.array(ids[piece.start : piece.start + piece.length], "<u4")
            assert piece.ids_crc32 == packing.crc32(part.tobytes())
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == np.cumsum([0, *sequence["length"][:-1]]).tolist()
        assert sequence["length"].sum() <= capacity
    assert packing.pack_documents(no_docs, path).count() == 0


def test_plan_holds_every_piece_in_few_sequences():
    lengths = np.random.default_rng(1).integers(1, 400, 20_000)
    counts = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True))))
    plan = packing_plan.plan_sequences(counts, capacity=512)
    held = dict.fromkeys(counts, 0)
    for composition, times in plan:
        assert sum(length * n for length, n in composition.items()) <= 512
        for length, n in composition.items():
            held[length] += n * times
    assert held == counts
    assert sum(times for _, times in plan) <= 1.01 * lengths.sum() / 512


def test_plan_of_triples_that_fill_sequences():
    # Three pieces of a quarter to a half each, which few other combinations fill.
    two = np.random.default_rng(2).integers(513, 1024, (60_000, 2))
    third = 2048 - two.sum(axis=1)
    triples = np.column_stack([two, third])[(third > 512) & (third < 1024)][:7000]
    counts = dict(zip(*(x.tolist() for x in np.unique(triples, return_counts=True))))
    assert sum(times for _, times in packing_plan.plan_sequences(counts, 2048)) <= 1.01 * len(triples)


def test_tokenizer_folder_is_set():
    assert os.path.isfile(packing.default_tokenizer_path())
