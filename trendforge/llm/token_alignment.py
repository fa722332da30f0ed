"""Alignment of two tokenizers over the same texts.

Both tokenizers cut the bytes of a text. The offsets where tokens of both end
are found by a galloping intersection: every end of the shorter list is looked
up in the longer one by doubling steps and a binary search. These offsets cut
the tokens into groups, and every token of one tokenizer is linked with every
token of the other in its group. Over a corpus, the number of texts that hold a
pair of linked tokens tells which tokens correspond.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendforge.llm.byte_bpe import ByteTokenizer
from trendforge.llm.pieces import SPACE
from trendforge.llm.tables import keep

#: The most pairs that every task gets a copy of; rarer ones are joined by a shuffle.
_SHARED_PAIRS = 1 << 20
#: Ends that are looked up together.
_BLOCK = 256
#: Texts whose results are passed on together.
_SLICE = 500
_ALIGNED = (
    "doc_id long, row long, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "pairs array<long>, times array<int>"
)


def common_ends(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places, in each of two ascending arrays, of the values that both hold.

    Blocks of the shorter array gallop through the longer one: doubling steps find
    how far a block reaches, a binary search inside that range places its values.
    """
    if len(first) > len(second):
        return common_ends(second, first)[::-1]
    low, size, places = 0, len(second), [np.zeros(0, np.int64)]
    for start in range(0, len(first), _BLOCK):
        block = first[start : start + _BLOCK]
        stop, step = low, len(block)
        while stop < size and second[stop] < block[-1]:
            stop += step
            step *= 2
        places.append(low + np.searchsorted(second[low : stop + 1], block))
        low = int(places[-1][-1])
    found = np.concatenate(places)
    here = np.flatnonzero(np.append(second, -1)[found] == first)
    return here, found[here]


class Aligner:
    """Tokens of a byte-level BPE and of a piece model, and how they group.

    The piece model puts a space before a text, so the other tokenizer reads the
    text with a space before it too. Strings of special tokens are plain text.
    """

    def __init__(self, definition: str, model: bytes):
        self._bytewise = ByteTokenizer(definition, special=False)
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        if self._pieces.normalize("ﬁ  a ") != "▁ﬁ▁▁a▁":
            raise ValueError("only piece models that keep the text as it is are supported")
        count = self._pieces.get_piece_size()
        surface = (self._pieces.id_to_piece(i).replace(SPACE, " ").encode() for i in range(count))
        self._piece_sizes = np.array(
            [1 if self._pieces.is_byte(i) else len(piece) for i, piece in enumerate(surface)]
        )
        numbers = range(max(len(self._bytewise.sizes), count))
        # Every number as written inside a list, at the end of the first list, and of the second.
        self._written = np.array([f"{i}{mark}" for mark in ",|;" for i in numbers], object)
        self._numbers = len(numbers)

    def tokens(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of every text by both tokenizers; none if it is empty or they don't spell the same bytes."""
        # The piece model reads its sign for a space as a space, and changes nothing else.
        texts = [text if text and SPACE not in text else "" for text in texts]
        tokens = [self._bytewise.ids(f" {text}" if text else "").astype(np.int64) for text in texts]
        return tokens, [np.array(ids, np.int64) for ids in self._pieces.encode(texts, num_threads=1)]

    def groups(self, tokens: np.ndarray, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many tokens, and how many pieces, each group has."""
        token_ends = self._bytewise.sizes[tokens].cumsum()
        piece_ends = self._piece_sizes[pieces].cumsum()
        return tuple(np.diff(places, prepend=-1) for places in common_ends(token_ends, piece_ends))

    def written(self, tokens: np.ndarray, pieces: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> str:
        """The groups as text: ``a1,a2|b1;a3|b2,b3``."""
        if not len(n_a):
            return ""
        ids = np.empty(len(tokens) + len(pieces), np.int64)
        ends = (n_a + n_b).cumsum()
        first = np.repeat(np.tile([True, False], len(n_a)), np.column_stack([n_a, n_b]).ravel())
        ids[first], ids[~first] = tokens, pieces
        ids[ends - n_b - 1] += self._numbers
        ids[ends - 1] += 2 * self._numbers
        return "".join(self._written[ids])[:-1]


def linked_pairs(
    tokens: np.ndarray, pieces: np.ndarray, n_a: np.ndarray, n_b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Distinct linked pairs, as ``token << 32 | piece``, and how often each is linked."""
    links = n_a * n_b
    within = np.arange(links.sum()) - np.repeat(links.cumsum() - links, links)
    token, piece = np.divmod(within, np.repeat(n_b, links))
    token += np.repeat(n_a.cumsum() - n_a, links)
    piece += np.repeat(n_b.cumsum() - n_b, links)
    return np.unique(tokens[token] << 32 | pieces[piece], return_counts=True)


@lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> Aligner:
    """Kept by a Python worker for all its tasks."""
    return Aligner(definition, model)


def align_documents(docs: DataFrame, tokenizer_path: str, model_path: str) -> DataFrame:
    """The groups and linked pairs of every text.

    Reads ``doc_id`` and ``text`` and ignores other columns. ``tokenizer_path`` is
    the JSON definition of a byte-level tokenizer (A), ``model_path`` a
    SentencePiece model (B). Returns one row per row: ``doc_id``, ``row`` (a number
    of its own), ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``, ``groups``
    as ``a1,a2|b1;a3|b2,b3``, the distinct linked ``pairs`` as ``a << 32 | b``, and
    how many ``times`` each is linked. A text that is null, empty or holds the
    sign that B writes for a space has no tokens.
    """
    with open(tokenizer_path, encoding="utf-8") as definition, open(model_path, "rb") as model:
        shared = docs.sparkSession.sparkContext.broadcast((definition.read(), model.read()))

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        for whole in batches:
            for start in range(0, whole.num_rows, _SLICE):
                batch = whole.slice(start, _SLICE)
                # One step for all texts after the other, so that each finds its tables in the cache.
                cut = list(zip(*aligner.tokens(batch["text"].to_pylist())))
                sizes = [aligner.groups(*text) for text in cut]
                groups = [aligner.written(*text, *size) for text, size in zip(cut, sizes)]
                pairs, times = zip(*(linked_pairs(*text, *size) for text, size in zip(cut, sizes)))
                counts = zip(*((len(a), len(b), len(n_a), n_a @ n_b) for (a, b), (n_a, n_b) in zip(cut, sizes)))
                cuts = np.cumsum([0, *map(len, pairs)]).astype(np.int32)
                columns = [
                    batch["doc_id"],
                    batch["row"],
                    *(pa.array(column, pa.int64()) for column in counts),
                    pa.array(groups, pa.string()),
                    pa.ListArray.from_arrays(cuts, pa.array(np.concatenate(pairs), pa.int64())),
                    pa.ListArray.from_arrays(cuts, pa.array(np.concatenate(times), pa.int32())),
                ]
                names = [part.split()[0] for part in _ALIGNED.split(", ")]
                yield pa.RecordBatch.from_arrays(columns, names)

    numbered = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    return numbered.mapInArrow(per_batch, _ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair, texts, best``: in how many texts a pair is linked, and whether no pair of its A token is in more."""
    counts = keep(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("texts")))
    token = F.shiftright("pair", 32)
    # One row per entry of the vocabulary.
    most = counts.groupBy(token.alias("token")).agg(F.max("texts").alias("most"))
    rated = counts.withColumn("token", token).join(F.broadcast(most), "token")
    return rated.select("pair", "texts", (F.col("texts") == F.col("most")).alias("best"))


def link_strength(aligned: DataFrame) -> DataFrame:
    """How well the links of each text agree with the whole corpus.

    Takes stored rows of ``align_documents`` and returns ``row, n_best,
    count_sum`` for those with links: the links whose pair is the commonest of
    its A token, ties included, and the number of texts with the linked pair,
    summed over all links.
    """
    counts = keep(pair_counts(aligned))
    total = counts.agg(F.sum("texts")).first()[0] or 0
    # No more than _SHARED_PAIRS pairs can each have this part of the total.
    common = F.col("texts") * _SHARED_PAIRS >= total
    shared = F.broadcast(counts.where(common))
    links = aligned.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    rare = links.join(shared, "pair", "left_anti").join(counts.where(~common), "pair")
    rated = links.join(shared, "pair").unionByName(rare)
    return rated.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("texts")).alias("count_sum"),
    )
