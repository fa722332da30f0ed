"""Groups of near-duplicate documents by an LSH forest over MinHash signatures.

Every document's set of word shingles gets a MinHash signature. A tree of the
forest is the documents in the order of their signatures, read from another
position; documents that agree on a long prefix stand next to each other. Those
neighbours are candidates, and how deep their common prefix must be adapts to
how many documents crowd that region of the order. Candidates are linked when
their full shingle sets are alike enough. Where a region holds more documents
than were compared as neighbours, all its groups are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendforge.llm.components import connected_components
from trendforge.llm.tables import keep
from trendforge.llm.text import mix, shingles

#: Positions of a signature, trees of the forest, and the common prefix that makes
#: documents comparable. Two documents with a likeness of 0.75 have no such prefix
#: in any tree in one of 500,000 cases.
SIGNATURE, TREES, PREFIX = 256, 24, 3
#: Trees of the first walk. A large group is found in any of them, so few spare many pairs.
FIRST_TREES = 3
#: A signature may agree on this much less than the sets do: over five standard errors.
#: Less will do in a crowded region, as its groups are compared in full later.
MARGIN, CROWDED_MARGIN = 0.15, 0.1
#: Shingles that a cell of a crowded region holds, and the least that a document counts for.
CELL, LEAST = 400_000, 400
_SEEDS = mix(np.arange(1, SIGNATURE + 1, dtype=np.uint64))
_STARTS = np.arange(TREES) * (SIGNATURE // TREES)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of every seeded rehash of a set's members, as 32-bit numbers."""
    smallest = np.full(SIGNATURE, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(hashes), 4096):
        block = (hashes[at : at + 4096, None] ^ _SEEDS) * (_SEEDS | np.uint64(1))
        smallest = np.minimum(smallest, block.min(axis=0))
    return smallest >> np.uint64(32)


def _regions(values: np.ndarray) -> np.ndarray:
    """Per tree a hash of the first positions of the signature in that tree's order."""
    region = _STARTS.astype(np.uint64)
    for step in range(PREFIX):
        region = mix(region ^ values[(_STARTS + step) % SIGNATURE])
    return region.astype(np.int64)


def _signed(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_shingles, set_id, regions, signature`` of every document.

    Equal sets have equal ids; an empty set has an id of its own and no regions.
    The stored signature keeps the low byte of every position.
    """

    def row(doc_id: int, text: str | None) -> tuple:
        found = shingles(text, size)
        if not len(found):
            return doc_id, 0, b"%d" % doc_id, [], b""
        values = signature(found)
        set_id = sha256(found.tobytes()).digest()[:16]
        return doc_id, len(found), set_id, _regions(values), values.astype(np.uint8).tobytes()

    columns = "doc_id long, n_shingles long, set_id binary, regions array<long>, signature binary"
    names = [column.split()[0] for column in columns.split(", ")]

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(map(row, batch["doc_id"], batch["text"]), columns=names)

    return docs.select("doc_id", "text").mapInPandas(per_batch, columns)


def _contested(entries: DataFrame) -> DataFrame:
    """Entries of the forest in regions where more than one group meets, with the region's ``crowd``.

    No other region can join groups, so a large group that has been found
    leaves the forest, whatever its size.
    """
    bounds = entries.groupBy("region").agg(
        F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("crowd")
    )
    return entries.join(bounds.where("low < high").select("region", "crowd"), "region")


def _positioned(entries: DataFrame, signed: DataFrame) -> DataFrame:
    """The entries with ``n_shingles`` and their ``position`` in the order of their tree.

    It is the signature as that tree reads it, so sorting by it puts the longest
    common prefixes side by side.
    """
    start = F.col("tree") * (SIGNATURE // TREES) + 1
    rotated = F.concat(
        F.substring("signature", start, F.lit(SIGNATURE)), F.substring("signature", F.lit(1), start - 1)
    )
    return entries.join(signed.select("doc_id", "n_shingles", "signature"), "doc_id").select(
        "region", "crowd", rotated.alias("position"), "doc_id", "group", "n_shingles"
    )


def _candidates(entries: DataFrame, reach: int, percent: int) -> DataFrame:
    """Pairs ``a < b`` of different groups within ``reach`` places in some tree's order.

    Entries are sorted across all tasks by region and position, so a crowded
    region spreads over many tasks and its documents meet those that share the
    deepest prefixes with them. Any other region stays in one task, where all
    its documents meet. Pairs whose signatures or sizes rule out the
    wanted likeness are left out.
    """

    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            batch = pd.concat([last, batch], ignore_index=True)
            last = batch.tail(reach)
            region, doc, group, size, crowd = (
                batch[name].to_numpy() for name in ("region", "doc_id", "group", "n_shingles", "crowd")
            )
            least = percent / 100 - np.where(crowd > reach + 1, CROWDED_MARGIN, MARGIN)
            signs = np.frombuffer(b"".join(batch["position"]), np.uint8).reshape(-1, SIGNATURE)
            for step in range(1, min(reach, len(batch) - 1) + 1):
                same = region[step:] == region[:-step]
                if not same.any():
                    break
                small = np.minimum(size[step:], size[:-step])
                large = np.maximum(size[step:], size[:-step])
                open_pair = same & (group[step:] != group[:-step]) & (100 * small >= percent * large)
                at = np.flatnonzero(open_pair)
                alike = (signs[at] == signs[at + step]).mean(axis=1)
                at = at[alike >= least[at]]
                a, b = doc[at], doc[at + step]
                yield pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    cut = F.when(F.col("crowd") > reach + 1, F.col("position"))
    sorted_entries = entries.repartitionByRange("region", cut).sortWithinPartitions("region", "position", "doc_id")
    return sorted_entries.mapInPandas(per_task, "a long, b long").distinct()


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets have ``percent`` of their union in common."""
    first = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    second = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    compared = (
        pairs.join(first, "a")
        .join(second, "b")
        .select(
            "a",
            "b",
            F.size(F.array_intersect("of_a", "of_b")).cast("long").alias("common"),
            (F.size("of_a") + F.size("of_b")).alias("sizes"),
        )
    )
    return compared.where(100 * F.col("common") >= percent * (F.col("sizes") - F.col("common")))


def _full_sets(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """``doc_id, shingles`` of the documents in ``ids``."""

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(text, size).astype(np.int64) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "shingles": sets})

    chosen = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi")
    return chosen.mapInPandas(per_batch, "doc_id long, shingles array<long>")


def _linked_groups(members: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links ``a, b`` that join the groups of which any two ``members`` are alike."""
    group, sets = members["group"].to_numpy(), members["shingles"]
    sizes = sets.map(len).to_numpy()
    _, shingle, holders = np.unique(np.concatenate(sets.to_list()), return_inverse=True, return_counts=True)
    # Only shingles of several members count; they are numbered anew, in ascending order.
    number = np.cumsum(holders > 1) - 1
    member = np.repeat(np.arange(len(group)), sizes)[holders[shingle] > 1]
    shingle = number[shingle[holders[shingle] > 1]]
    order = np.argsort(shingle, kind="stable")
    member, shingle = member[order], shingle[order]
    common = np.zeros((len(group), len(group)))
    for start in range(0, number[-1] + 1, 4096):
        first, end = np.searchsorted(shingle, (start, start + 4096))
        has = np.zeros((len(group), min(4096, number[-1] + 1 - start)), np.float32)
        has[member[first:end], shingle[first:end] - start] = 1
        common += has @ has.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
    linked |= group[:, None] == group
    # Every member takes the smallest group it reaches, so there are fewer links than members.
    smallest, before = group, None
    while before is None or (smallest != before).any():
        before = smallest
        smallest = np.where(linked, before, before[:, None]).min(axis=1)
    return pd.DataFrame({"a": group, "b": smallest})[group != smallest].drop_duplicates()


def _crowded_links(entries: DataFrame, signed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between groups with documents alike enough, from all pairs within each region.

    A region is dealt into cells of bounded size, a large group into several of
    its own, and every two cells that hold different groups meet in one task.
    """
    sized = entries.join(signed.select("doc_id", "n_shingles"), "doc_id")
    load = F.ceil(F.sum(F.greatest("n_shingles", F.lit(LEAST))) / CELL)
    groups = sized.groupBy("region", "group").agg(load.alias("parts"))
    rows = sized.groupBy("region").agg(load.alias("rows"))
    cell = F.struct(
        F.pmod(F.xxhash64("group"), "rows").alias("row"), F.pmod(F.xxhash64("doc_id"), "parts").alias("part")
    )
    dealt = keep(
        entries.join(groups.join(rows, "region"), ["region", "group"]).select(
            "region", cell.alias("cell"), "doc_id", "group"
        )
    )
    cells = dealt.groupBy("region", "cell").agg(F.min("group").alias("low"), F.max("group").alias("high"))
    others = cells.select("region", *(F.col(name).alias(f"other_{name}") for name in ("cell", "low", "high")))
    meetings = (
        cells.join(others, "region")
        .where("cell <= other_cell AND least(low, other_low) < greatest(high, other_high)")
        .select(
            "region",
            F.struct("cell", "other_cell").alias("meeting"),
            F.explode(F.array_distinct(F.array("cell", "other_cell"))).alias("cell"),
        )
    )
    members = dealt.join(meetings, ["region", "cell"]).join(sets, "doc_id")
    return (
        members.select("region", "meeting", "group", "shingles")
        .groupBy("region", "meeting")
        .applyInPandas(lambda members: _linked_groups(members, percent), "a long, b long")
    )


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 75, reach: int = 64) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles are alike, directly or over others.

    Two documents are linked when at least ``percent`` of their sets' union is
    common to both. Words are runs without ASCII white space, with A-Z in lower
    case; a document with fewer words than ``size`` has its whole sequence as
    only shingle, one without words (or null) is linked with nothing.

    Reads ``doc_id``, which identifies a document, and ``text``, and ignores
    other columns. Returns one row per row: ``doc_id, n_shingles, component_id,
    kept``. A group's id is its smallest ``doc_id``, and that document is kept.

    The forest is walked three times. Next neighbours in the first few trees
    join most of a large group, those in all trees nearly all of it. Then up to
    ``reach`` neighbours are compared wherever that can still join two groups.
    Regions with more documents than that are then compared in full, as far as
    different groups still meet there.
    """
    signed = keep(_signed(docs, size))
    classes = keep(signed.groupBy("set_id").agg(F.min("doc_id").alias("first")))
    firsts = signed.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    forest = firsts.select("doc_id", F.col("doc_id").alias("group"), F.posexplode("regions").alias("tree", "region"))
    entries = keep(_contested(forest))
    sets = keep(_full_sets(docs, entries.select("doc_id").distinct(), size))

    def regrouped(walked: DataFrame, groups: DataFrame) -> DataFrame:
        grouped = walked.join(groups, F.col("doc_id") == F.col("node"), "left").select(
            "doc_id", F.coalesce("component", "group").alias("group"), "tree", "region"
        )
        return _contested(keep(grouped))

    groups = None
    for trees, neighbours in ((FIRST_TREES, 1), (TREES, 1), (TREES, reach)):
        walked = entries.where(F.col("tree") < trees)
        if groups is not None:
            walked = regrouped(walked, groups)
        pairs = _candidates(_positioned(walked, signed), neighbours, percent)
        found = _confirmed(pairs, sets, percent).select("a", "b")
        if groups is not None:
            found = found.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b")))
        groups = connected_components(found)

    crowded = keep(regrouped(walked.where(F.col("crowd") > reach + 1), groups))
    if not crowded.isEmpty():
        found = _crowded_links(crowded, signed, sets, percent)
        groups = connected_components(
            found.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b")))
        )

    named = classes.join(groups, F.col("first") == F.col("node"), "left").select(
        "set_id", F.coalesce("component", "first").alias("component_id")
    )
    return signed.join(named, "set_id").select(
        "doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")
    )
