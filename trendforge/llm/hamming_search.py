"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

Codes are cut into segments and indexed by each segment's value. A query first
looks up its own segment values, then those that differ in one bit, in two bits
and so on. After radius r in every one of m segments, every code within
m * (r + 1) - 1 bits has been seen, so a query is finished as soon as its k-th
best distance is within that.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from math import log2

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendforge.llm.tables import keep

CODE_BITS = 64
#: Queries whose lookups are made together; bounds a task's memory.
_QUERIES_AT_ONCE = 64


def sign_codes(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id, code``: one bit per sign of a vector's first 64 numbers.

    Null vectors and vectors with fewer numbers have no row; a null or NaN number
    counts as not positive.
    """

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            numbers = np.array([np.asarray(v[:CODE_BITS], float) for v in batch["vector"]])
            bits = np.packbits(numbers.reshape(-1, CODE_BITS) > 0, axis=1)
            yield pd.DataFrame({"id": batch["id"], "code": bits.view(">i8").astype(np.int64).ravel()})

    chosen = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    return chosen.where(F.size("vector") >= CODE_BITS).mapInPandas(per_batch, "id long, code long")


def _best(rows: DataFrame, by: str, order: list[str], k: int) -> DataFrame:
    """The first ``k`` rows of every ``by``; each task passes on ``k`` rows at most."""
    rank = F.row_number().over(Window.partitionBy(by).orderBy(*order))
    return rows.withColumn("rank", rank).where(F.col("rank") <= k)


def _segments(segments: int) -> list[tuple[int, int]]:
    """(shift, width) of every segment of a code."""
    bounds = [CODE_BITS * i // segments for i in range(segments + 1)]
    return [(low, high - low) for low, high in zip(bounds, bounds[1:])]


def _part(code: Column, shift: int, width: int) -> Column:
    return F.shiftrightunsigned(code, shift).bitwiseAND(F.lit((1 << width) - 1))


def _probes(radius: int, parts: list[tuple[int, int]]):
    """Turns queries into the segment values that differ from theirs in ``radius`` bits."""

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        flips = {
            width: np.array([sum(1 << b for b in bits) for bits in combinations(range(width), radius)])
            for _, width in parts
        }
        for batch in batches:
            for at in range(0, len(batch), _QUERIES_AT_ONCE):
                queries = batch["query"].to_numpy()[at : at + _QUERIES_AT_ONCE]
                bounds = batch["bound"].to_numpy()[at : at + _QUERIES_AT_ONCE]
                for segment, (shift, width) in enumerate(parts):
                    values = ((queries >> shift) & ((1 << width) - 1))[:, None] ^ flips[width]
                    times = len(flips[width])
                    yield pd.DataFrame(
                        {
                            "query": queries.repeat(times),
                            "bound": bounds.repeat(times),
                            "segment": segment,
                            "value": values.ravel(),
                        }
                    )

    return per_batch


def _first_seen(difference: Column, radius: int, parts: list[tuple[int, int]]) -> Column:
    """The segment by which a lookup of this radius finds a code first; null if an earlier one did."""
    apart = [F.bit_count(_part(difference, *part)) for part in parts]
    return F.when(
        F.least(*apart) == radius, F.coalesce(*(F.when(n == radius, i) for i, n in enumerate(apart)))
    )


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` codes nearest to every query code, ties by smaller id.

    Both inputs have ``id`` and ``code``. Returns ``query_id, rank, id, distance``
    with ranks from 1; a query that is itself among ``codes`` finds itself too.
    Fewer than ``k`` codes are all returned.
    """
    # Equal codes are searched once, and only a code's k smallest ids can matter.
    members = keep(_best(codes, "code", ["id"], k).select("code", "id", "rank"))
    distinct = members.where("rank = 1").select(F.col("code").alias("found"), F.col("id").alias("first"))
    n_codes = distinct.count()
    wanted = min(k, n_codes)
    # Segments so wide that few codes share a value.
    parts = _segments(round(CODE_BITS / max(8.0, log2(n_codes + 1) - 2)))
    values = F.array(*(_part(F.col("found"), *part) for part in parts))
    index = keep(distinct.select("found", "first", F.posexplode(values).alias("segment", "value")))

    active = queries.select(F.col("code").alias("query"), F.lit(CODE_BITS).alias("bound")).distinct()
    best, finished = None, []
    cores = codes.sparkSession.sparkContext.defaultParallelism
    for radius in range(max(width for _, width in parts) + 1):
        # Few bytes of queries make many lookups, so they are spread over all cores first.
        probes = active.repartition(cores, "query").mapInPandas(
            _probes(radius, parts), "query long, bound int, segment int, value long"
        )
        difference = F.col("query").bitwiseXOR(F.col("found"))
        seen = (
            # Spark takes the lookups for as small as their queries and would broadcast them.
            probes.hint("merge")
            .join(index, ["segment", "value"])
            .where(F.bit_count(difference) <= F.col("bound"))
            .where(_first_seen(difference, radius, parts) == F.col("segment"))
            .select("query", "found", "first", F.bit_count(difference).alias("distance"))
        )
        seen = seen if best is None else best.unionByName(seen)
        ranked = keep(_best(seen, "query", ["distance", "first"], k).drop("rank"))
        # Every code within this distance has been seen.
        covered = len(parts) * (radius + 1) - 1
        state = ranked.groupBy("query").agg(F.count("*").alias("n"), F.max("distance").alias("worst"))
        done = (F.col("n") == wanted) & (F.col("worst") <= covered)
        finished.append(ranked.join(state.where(done), "query", "left_semi"))
        bound = F.when(F.col("n") == wanted, F.col("worst")).otherwise(CODE_BITS)
        active = keep(
            active.select("query")
            .join(state, "query", "left")
            .where(~F.coalesce(done, F.lit(False)))
            .select("query", F.coalesce(bound, F.lit(CODE_BITS)).alias("bound"))
        )
        best = ranked.join(active, "query", "left_semi")
        if active.isEmpty():
            break
    found = reduce(DataFrame.unionByName, finished)

    results = found.join(members.select(F.col("code").alias("found"), "id"), "found")
    results = _best(results.select("query", "id", "distance"), "query", ["distance", "id"], k)
    asked = queries.select(F.col("id").alias("query_id"), F.col("code").alias("query"))
    return asked.join(results, "query").select("query_id", "rank", "id", "distance")
