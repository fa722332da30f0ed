"""Token counts by byte-pair merging, without producing identifiers.

The symbols of a text form a linked list and every adjacent pair that makes a
piece waits in a heap. The pair of lowest rank is merged until none is left;
each merge makes one symbol less, so the count is the number of initial
symbols minus the number of merges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendforge.llm.pieces import PieceVocabulary, read_model, stretches
from trendforge.llm.text import Memo


def merge_count(symbols: str, rank: dict[str, float]) -> int:
    """How many merges the best-ranked-pair-first rule makes in ``symbols``."""
    size = len(symbols)
    heap = [
        (rank[pair], left, pair)
        for left in range(size - 1)
        if (pair := symbols[left : left + 2]) in rank
    ]
    heapify(heap)
    # ``end[i]`` is where the symbol that starts at i ends; 0 once it was merged away.
    end = list(range(1, size + 1))
    before = list(range(-1, size))
    merges = 0
    while heap:
        _, left, pair = heappop(heap)
        middle = end[left]
        if not middle or middle >= size or end[middle] != left + len(pair):
            continue
        stop = end[left] = end[middle]
        end[middle] = 0
        before[stop] = left
        merges += 1
        if stop < size and (wider := symbols[left : end[stop]]) in rank:
            heappush(heap, (rank[wider], left, wider))
        if left and (wider := symbols[before[left] : stop]) in rank:
            heappush(heap, (rank[wider], before[left], wider))
    return merges


@lru_cache(maxsize=1)
def _counts(model: bytes) -> Memo:
    """Token count of a stretch, remembered by the Python worker across batches."""
    vocabulary = PieceVocabulary(model)

    def count(stretch: str) -> int:
        unknown = [letter for letter in stretch if letter not in vocabulary.ids]
        extra_bytes = len("".join(unknown).encode("utf-8", "replace")) - len(unknown)
        return len(stretch) + extra_bytes - merge_count(stretch, vocabulary.rank)

    return Memo(count)


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    Reads ``doc_id`` and ``text`` and ignores other columns. Returns one row per
    row: ``doc_id, n_bytes, n_tokens, over_limit``. A null text counts as empty:
    no bytes, no tokens. A character that the vocabulary lacks counts its bytes.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_model(model_path))

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = _counts(model.value)
        for batch in batches:
            tokens = [sum(map(counts.__getitem__, stretches(text))) for text in batch["text"]]
            counts.trim()
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"], "n_tokens": tokens}
            )

    sized = docs.select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    )
    counted = sized.mapInPandas(per_batch, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
