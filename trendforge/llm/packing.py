"""Packing tokenised documents into as few fixed-size sequences as possible.

Documents become pieces of at most one sequence; the plan made from the
histogram of piece lengths says which compositions of lengths to use, and every
piece finds its place from its rank among the pieces of the same length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from math import isqrt
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendforge.llm.byte_bpe import ByteTokenizer
from trendforge.llm.packing_plan import plan_sequences
from trendforge.llm.tables import keep

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"

@lru_cache(maxsize=1)
def tokenizer_for(definition: str) -> ByteTokenizer:
    """The tokenizer of a definition, kept by a Python worker for all its tasks."""
    return ByteTokenizer(definition)


def default_tokenizer_path() -> str:
    """``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """Every document's ids, closed by ``end_id``, cut into pieces of at most ``capacity``.

    Only the first piece of a longer document may be shorter than ``capacity``.
    The ids themselves stay in the task; a piece carries their CRC-32.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = tokenizer_for(definition.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(tokenizer.ids(text or ""), end_id).astype("<u4")
                size = len(ids)
                cuts = [0, *range(size % capacity or capacity, size + 1, capacity)]
                rows += [
                    (doc_id, piece, start, stop - start, crc32(ids[start:stop]))
                    for piece, (start, stop) in enumerate(zip(cuts, cuts[1:]))
                ]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInPandas(per_batch, PIECES)


def _ranked(pieces: DataFrame, total: int) -> DataFrame:
    """``pieces`` with each one's rank, from 0, among those of its length.

    Pieces of one length are spread over buckets, ranked inside them and moved
    up by the sizes of the buckets before, so no task ranks a common length alone.
    """
    buckets = isqrt(total) + 1
    spread = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    earlier = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = spread.groupBy("length", "bucket").agg(F.count("*").alias("size"))
    moved = sizes.select(
        "length", "bucket", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before")
    )
    inside = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")
    numbered = spread.withColumn("inside", F.row_number().over(inside) - 1)
    return numbered.join(moved, ["length", "bucket"]).select(
        *pieces.columns, (F.col("before") + F.col("inside")).alias("rank")
    )


def _places(plan: list) -> np.ndarray:
    """One row per (composition, length), sorted by length and first rank.

    Columns: length, first rank, first sequence, number of sequences, offset.
    """
    rows, used, sequence = [], {}, 0
    for composition, times in plan:
        offset = 0
        for length, copies in composition.items():
            first = used.get(length, 0)
            rows.append((length, first, sequence, times, offset))
            used[length] = first + times * copies
            offset += length * copies
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    Reads ``doc_id`` and ``text`` and ignores other columns. A null or empty
    text is a document of only ``end_id``. Rows that repeat a document are
    packed each. Returns one row per piece: ``doc_id, piece, start, length,
    ids_crc32, sequence_id, offset``; a sequence's pieces follow one another
    from offset 0 without gaps.
    """
    pieces = keep(token_pieces(docs, tokenizer_path, capacity, end_id))
    # At most one row per possible length.
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    places = docs.sparkSession.sparkContext.broadcast(_places(plan_sequences(counts, capacity)))

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        length, first, sequence, times, offset = places.value.T
        high = 1 << 40
        starts = length * high + first
        for batch in batches:
            at = np.searchsorted(starts, batch["length"] * high + batch["rank"], side="right") - 1
            copy, turn = np.divmod(batch.pop("rank") - first[at], times[at])
            yield batch.assign(
                sequence_id=sequence[at] + turn, offset=offset[at] + copy * batch["length"]
            )

    ranked = _ranked(pieces, sum(counts.values()))
    return ranked.mapInPandas(per_batch, f"{PIECES}, sequence_id long, offset long")
