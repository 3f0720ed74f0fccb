"""Connected components against union-find."""

import random

import pytest

from clickpulse.llm.components import connected_components


def union_find(links):
    parent = {}

    def root(node):
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for a, b in links:
        if a is not None and b is not None and a != b:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {(node, root(node)) for node in list(parent)}


CHANCE = random.Random(3)
SPARSE = [(CHANCE.randrange(300), CHANCE.randrange(300)) for _ in range(220)]
CHAIN = [(i, i + 1) for i in range(1000, 1040)]
HUB = [(5000, 9000 - i) for i in range(50)]


@pytest.mark.parametrize("links", [[], [(3, 3), (None, 3), (4, None)], SPARSE + SPARSE[:9] + CHAIN + HUB])
def test_components_equal_union_find(spark, links):
    got = [tuple(r) for r in connected_components(spark.createDataFrame(links, "a int, b int")).collect()]
    assert len(got) == len(set(got))
    assert set(got) == union_find(links)
