"""Vocabulary of a merge-type SentencePiece model, as the two piece operators use it.

A text is encoded as one string: a leading space is added and every space
becomes ``▁``. Merges join two neighbouring symbols whose concatenation is a
piece, best rank first and leftmost on ties. No piece continues across the
start of a run of ``▁``, so the stretches between those starts are encoded
independently; their results are the same wherever they occur.
"""

from __future__ import annotations

import os
import re

import sentencepiece

SPACE = "▁"
_STRETCH = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def default_model_path() -> str:
    """``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


class PieceVocabulary:
    """Pieces with their ids and merge ranks, and the ids of single bytes."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        if library.normalize("ﬁ  a ") != "▁ﬁ▁▁a▁":
            raise ValueError("only models that keep the text as it is are supported")
        size = library.get_piece_size()
        self.surface = [library.id_to_piece(i) for i in range(size)]
        self.byte_ids = [library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        special = {i for i in range(size) if library.is_control(i) or library.is_unknown(i)}
        special.update(self.byte_ids)
        self.ids = {piece: i for i, piece in enumerate(self.surface) if i not in special}
        self.rank = {piece: -library.get_score(i) for piece, i in self.ids.items()}
        letters = {piece for piece in self.ids if len(piece) == 1}
        for piece in self.ids:
            if re.search(f"[^{SPACE}]{SPACE}", piece):
                raise ValueError(f"piece {piece!r} continues across a space")
            if not letters.issuperset(piece):
                raise ValueError(f"piece {piece!r} holds a character that is no piece")


def stretches(text: str | None) -> list[str]:
    """The independently encoded parts of a text; none for null or empty."""
    return _STRETCH.findall(SPACE + text.replace(" ", SPACE)) if text else []
