"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendforge.llm.tables import keep

#: Links that one task joins by itself. It holds about 100 bytes for each.
_PART_LINKS = 500_000


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component``: the smallest node that each node of ``links`` reaches.

    ``links`` has columns ``a`` and ``b``; a component's smallest node has no row.
    Every task joins a bounded number of links by itself, which leaves each of
    its nodes one link, to the smallest that it reaches there. A graph that fits
    one task is finished then. In a larger one every node passes its smallest
    neighbour on to its larger neighbours, then to its smaller ones, until
    nothing is left to join. These steps are joins and minimums and make no more
    links; adaptive execution splits the links of a node that has very many.
    """
    now = keep(links.where("a != b").select("a", "b"))
    while (parts := 1 + now.count() // _PART_LINKS) > 1 and not _settled(now):
        now = keep(_passed_on(_joined(now, parts)).coalesce(parts))
    return keep(_joined(now, parts).select(F.col("a").alias("node"), F.col("b").alias("component")))


def _joined(links: DataFrame, parts: int) -> DataFrame:
    """Links from every node to the smallest that it reaches within its part of ``links``."""

    def per_part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        above: dict[int, int] = {}

        def smallest(node: int) -> int:
            while (up := above.get(node, node)) != node:
                above[node] = above.get(up, up)
                node = up
            return node

        for batch in batches:
            for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
                low, high = sorted((smallest(a), smallest(b)))
                above[high] = low
        rows = [(node, smallest(node)) for node in list(above)]
        yield pd.DataFrame([row for row in rows if row[0] != row[1]], columns=["a", "b"], dtype="int64")

    return links.coalesce(parts).mapInPandas(per_part, "a long, b long")


def _passed_on(links: DataFrame) -> DataFrame:
    both = links.selectExpr("inline(array(struct(a, b), struct(b AS a, a AS b)))")
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("to"))
    links = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("to").alias("b"))

    smallest = links.groupBy("a").agg(F.min("b").alias("to"))
    # The smallest neighbour's own link stays; the others are passed on.
    passed = F.when(F.col("b") == F.col("to"), F.col("a")).otherwise(F.col("b"))
    return links.join(smallest, "a").select(passed.alias("a"), F.col("to").alias("b")).distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every node has one link, to a node that has none."""
    ends = links.selectExpr(
        "inline(array(struct(a AS node, 1L AS out, 0 AS into), struct(b AS node, 0L AS out, 1 AS into)))"
    )
    nodes = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
    return nodes.where("out > 0 AND out + into > 1").isEmpty()
