"""Byte-level BPE tokenizers, read from their JSON definition.

The definition is run by ``tiktoken``, which gives the ids that ``tokenizers``
gives in about a seventh of its time.
"""

from __future__ import annotations

import json
import re

import numpy as np
import tiktoken

#: Where a byte-level tokenizer cuts a text before it merges. Possessive repeats keep long runs linear.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: White space before the last of a long run. The pattern above would need a deep stack for it.
_LONG_GAP = re.compile(r"[^\S\x1c-\x1f]{10000,}(?=[^\S\x1c-\x1f]\S)")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary: itself if printable, else one from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokenizer:
    """The tokenizer that a ``tokenizers`` JSON definition describes.

    ``special`` says whether it knows the special tokens of the definition;
    otherwise their strings are plain text. Definitions whose merges do not
    follow the order of their ids, or that change or split texts in another
    way, are refused.
    """

    def __init__(self, definition: str, special: bool = True):
        parts = json.loads(definition)
        model, splitter = parts["model"], parts["pre_tokenizer"] or {}
        plain = not parts["normalizer"] and splitter.get("type") == "ByteLevel"
        if not plain or splitter.get("add_prefix_space") or not splitter.get("use_regex", True):
            raise ValueError("only byte-level tokenizers that keep the text as it is are supported")
        special_ids = {token["content"]: token["id"] for token in parts["added_tokens"]}
        letters, vocabulary = _byte_letters(), model["vocab"]
        pairs = (merge.split(" ") if isinstance(merge, str) else merge for merge in model["merges"])
        merged = [vocabulary["".join(pair)] for pair in pairs]
        if merged != sorted(merged):
            raise ValueError("the ids of merged tokens must ascend in the order of the merges")
        ranks = {
            bytes(letters[letter] for letter in token): number
            for token, number in vocabulary.items()
            if token not in special_ids
        }
        self._special = set(special_ids) if special else set()
        self._encoding = tiktoken.Encoding(
            "bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special_ids
        )
        #: Number of bytes of every id.
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = list(map(len, ranks))

    def ids(self, text: str) -> np.ndarray:
        """The ids of ``text`` as unsigned 32-bit numbers."""
        if len(text) < 10_000:
            return self._part(text)
        cuts = [0, *(gap.end() for gap in _LONG_GAP.finditer(text)), len(text)]
        return np.concatenate([self._part(text[start:end]) for start, end in zip(cuts, cuts[1:])])

    def _part(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(text, allowed_special=self._special, disallowed_special=())
