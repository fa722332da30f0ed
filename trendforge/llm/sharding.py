"""Shards of bounded size by extendible hashing, with DataFrame functions only.

A directory maps the leading bits of a document's hash to shards. All documents
begin in one shard; a shard over the byte limit, and only such a shard, is split
on the next bit, until every one fits.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendforge.llm.tables import keep

HASH_BITS = 64


def _cells(rows: DataFrame, bits: int) -> DataFrame:
    """Bytes per group of rows whose hashes share their first ``bits`` bits."""
    return rows.groupBy(F.substring("hash", 1, bits).alias("cell")).agg(
        F.sum("n_bytes").alias("n_bytes"), F.min("hash").alias("low"), F.max("hash").alias("high")
    )


def shard_documents(docs: DataFrame, shard_bytes: int = 64 << 20) -> DataFrame:
    """Deal every document to a shard of at most ``shard_bytes`` bytes of text.

    Reads ``doc_id`` and ``text`` and ignores other columns; a null text has no
    bytes. Returns one row per row: ``doc_id, n_bytes, shard, shard_bytes``, where
    ``shard`` is the hash prefix that the shard's documents share (empty if one
    shard holds all). Rows that repeat an id stay together, so a shard exceeds
    the limit only if a single document, or the rows of a single id, does.
    """
    bits_of_id = F.lpad(F.bin(F.xxhash64("doc_id")), HASH_BITS, "0")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    rows = keep(docs.select("doc_id", n_bytes.alias("n_bytes"), bits_of_id.alias("hash")))
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0

    # Cells are the finest level of the directory. They get more bits until each fits a shard.
    bits = min(HASH_BITS, ceil(log2(total / shard_bytes + 1)) + 4)
    cells = keep(_cells(rows, bits))
    too_large = (F.col("n_bytes") > shard_bytes) & (F.col("low") != F.col("high"))
    while not cells.where(too_large).isEmpty():
        bits = min(HASH_BITS, bits + 4)
        cells = keep(_cells(rows, bits))

    levels = cells.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(bits)))).withColumn(
        "shard", F.substring("cell", F.lit(1), F.col("depth"))
    )
    sizes = levels.groupBy("depth", "shard").agg(
        F.sum("n_bytes").alias("shard_bytes"), F.min("low").alias("first"), F.max("high").alias("last")
    )
    fitting = sizes.where((F.col("shard_bytes") <= shard_bytes) | (F.col("first") == F.col("last")))
    # A cell belongs to the shortest prefix that fits: the longer ones were never split off.
    placed = (
        levels.join(fitting, ["depth", "shard"])
        .groupBy("cell")
        .agg(F.min(F.struct("depth", "shard", "shard_bytes")).alias("place"))
    )
    return (
        rows.withColumn("cell", F.substring("hash", 1, bits))
        .join(placed, "cell")
        .select("doc_id", "n_bytes", "place.shard", "place.shard_bytes")
    )
