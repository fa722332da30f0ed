"""SentencePiece encoding by a table of prefixes, and decoding.

In a merge-type encoding every prefix of a string has exactly one last token.
An automaton finds the pieces that end at a position; the right one is the
piece whose predecessor's last token stays apart from it when the two are
merged alone. The table of last tokens is filled from left to right and the
encoding is read from it backwards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame

from trendforge.llm.pieces import SPACE, PieceVocabulary, read_model, stretches
from trendforge.llm.text import Memo


class PieceCodec:
    """Encodes texts to ids and ids to texts as the model's own library does."""

    def __init__(self, model: bytes):
        self.vocabulary = PieceVocabulary(model)
        self._surfaces = [piece.replace(SPACE, " ").encode() for piece in self.vocabulary.surface]
        for byte, i in enumerate(self.vocabulary.byte_ids):
            self._surfaces[i] = bytes([byte])
        self._letters = {piece for piece in self.vocabulary.ids if len(piece) == 1}
        self._automaton = ahocorasick.Automaton()
        for piece in self.vocabulary.ids:
            self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        self._apart = Memo(self._stay_apart, limit=500_000)
        self._encoded = Memo(self._encode_stretch, limit=600_000)

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Whether merging the letters of both tokens ends with just these two.

        With an empty first token: whether the second one is its own encoding.
        """
        rank, never = self.vocabulary.rank, float("inf")
        symbols = list("".join(pair))
        ranks = [rank.get(a + b, never) for a, b in zip(symbols, symbols[1:])]
        while ranks and (best := min(ranks)) < never:
            at = ranks.index(best)
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank.get(symbols[at - 1] + symbols[at], never)
            if at < len(ranks):
                ranks[at] = rank.get(symbols[at] + symbols[at + 1], never)
        return symbols == [token for token in pair if token]

    def _encode_stretch(self, stretch: str) -> tuple[int, ...]:
        if self._letters.issuperset(stretch):
            return tuple(self._encode_known(stretch))
        ids: list[int] = []
        for known, run in groupby(stretch, self._letters.__contains__):
            letters = "".join(run)
            if known:
                ids.extend(self._encode_known(letters))
            else:
                ids.extend(self.vocabulary.byte_ids[b] for b in letters.encode("utf-8", "replace"))
        return tuple(ids)

    def _encode_known(self, letters: str) -> list[int]:
        """Ids of a run of characters that all have a piece of their own."""
        apart = self._apart
        last = [""] * (len(letters) + 1)
        for end, piece in self._automaton.iter(letters):
            end += 1
            if not last[end] and apart[last[end - len(piece)], piece]:
                last[end] = piece
        ids, end = [], len(letters)
        while end:
            ids.append(self.vocabulary.ids[last[end]])
            end -= len(last[end])
        return ids[::-1]

    def encode(self, text: str | None) -> list[int]:
        """Ids of a text without begin or end ids; none for null or empty."""
        ids: list[int] = []
        for part in map(self._encoded.__getitem__, stretches(text)):
            ids.extend(part)
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of ids; byte ids join to UTF-8 and the added leading space goes."""
        text = b"".join(map(self._surfaces.__getitem__, ids)).decode("utf-8", "replace")
        return text.removeprefix(" ")

    def trim(self) -> None:
        self._apart.trim()
        self._encoded.trim()


@lru_cache(maxsize=1)
def codec_for(model: bytes) -> PieceCodec:
    """The codec of a model, kept by a Python worker for all its tasks."""
    return PieceCodec(model)


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Every row's text as ids, and those ids turned back into text.

    Reads ``doc_id`` and ``text`` and ignores other columns. Returns one row per
    row: ``doc_id, ids array<int>, decoded string``. A null or empty text has no
    ids and decodes to an empty text.
    """
    return _per_text(docs, model_path, "ids array<int>, decoded string", lambda ids, text: (ids, text))


def encoding_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Token count and SHA-256 digests of the ids and of the decoded text.

    The same encoding as ``encode_documents`` where only digests are wanted:
    ``doc_id, n_tokens, ids_sha256, decoded_sha256``, the ids written as
    decimals with commas. Ids and texts never leave the task.
    """

    def digests(ids: list[int], text: str) -> tuple[int, str, str]:
        listed = ",".join(map(str, ids)).encode()
        return len(ids), sha256(listed).hexdigest(), sha256(text.encode()).hexdigest()

    columns = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return _per_text(docs, model_path, columns, digests)


def _per_text(
    docs: DataFrame, model_path: str, columns: str, result: Callable[[list[int], str], tuple]
) -> DataFrame:
    model = docs.sparkSession.sparkContext.broadcast(read_model(model_path))
    names = [column.split()[0] for column in columns.split(", ")]

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = codec_for(model.value)
        for batch in batches:
            encoded = map(codec.encode, batch["text"])
            rows = [result(ids, codec.decode(ids)) for ids in encoded]
            codec.trim()
            out = pd.DataFrame(rows, columns=names)
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    return docs.select("doc_id", "text").mapInPandas(per_batch, f"doc_id long, {columns}")
