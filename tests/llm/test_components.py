"""Connected components against a plain union of sets."""

from __future__ import annotations

import random

import pytest

from trendforge.llm import components
from trendforge.llm.components import connected_components

_DRAW = random.Random(3)
GRAPHS = {
    "chain": [(i, i + 1) for i in range(40)],
    "star around a large node": [(500, i) for i in range(60)],
    "random": [(_DRAW.randrange(120), _DRAW.randrange(120)) for _ in range(80)],
    "loops and repeats": [(1, 1), (2, 3), (3, 2), (2, 3)],
    "empty": [],
}


def _smallest_reachable(links):
    groups = {node: {node} for link in links for node in link}
    for a, b in links:
        joined = groups[a] | groups[b]
        for node in joined:
            groups[node] = joined
    return sorted((node, min(group)) for node, group in groups.items() if node != min(group))


@pytest.mark.parametrize("part_links", [500_000, 15])
@pytest.mark.parametrize("name", GRAPHS)
def test_components_are_the_smallest_reachable_nodes(spark, monkeypatch, name, part_links):
    monkeypatch.setattr(components, "_PART_LINKS", part_links)
    found = connected_components(spark.createDataFrame(GRAPHS[name], "a long, b long")).collect()
    assert sorted(map(tuple, found)) == _smallest_reachable(GRAPHS[name])
