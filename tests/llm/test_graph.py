"""Connected components against a plain union-find."""

import random

import pytest

from orderlens.llm.graph import connected_components


def _roots(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        if a != b:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {x: root(x) for x in parent}


_draw = random.Random(7)
RANDOM = [(_draw.randrange(200), _draw.randrange(200)) for _ in range(110)]
CHAIN = [(i, i + 1) for i in range(80)]
STAR = [(9, i) for i in range(20)] * 2


@pytest.mark.parametrize("links", [RANDOM, CHAIN, STAR, [(3, 3)], []], ids=["random", "chain", "star", "loop", "empty"])
def test_components_equal_union_find(spark, links):
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len({r["node"] for r in found})
    assert {r["node"]: r["component"] for r in found} == _roots(links)
