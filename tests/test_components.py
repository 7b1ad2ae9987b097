"""Connected components against a plain union of links."""

import random

import pytest

from pomill.operators import components
from pomill.operators.components import component_roots


def expected(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {x: find(x) for x in root}


def roots(spark, links):
    df = component_roots(spark.createDataFrame(links, "x bigint, y bigint"), "x", "y")
    rows = df.collect()
    assert len({r["node"] for r in rows}) == len(rows)
    return {r["node"]: r["root"] for r in rows}


@pytest.mark.parametrize("seed", range(3))
def test_random_links(spark, seed):
    rng = random.Random(seed)
    links = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)] + [(None, 3), (5, 5), (1, 2), (2, 1)]
    assert roots(spark, links) == expected(links)


def test_a_long_chain_settles_in_few_rounds(spark, monkeypatch):
    nodes = list(range(600))
    random.Random(1).shuffle(nodes)
    links = list(zip(nodes, nodes[1:]))
    rounds = []
    stored = components._stored
    monkeypatch.setattr(components, "_stored", lambda df: rounds.append(1) or stored(df))
    assert set(roots(spark, links).values()) == {0}
    assert len(rounds) <= 12


def test_a_star_and_no_links(spark):
    assert set(roots(spark, [(k, 7) for k in range(8, 500)]).values()) == {7}
    assert roots(spark, []) == {}
