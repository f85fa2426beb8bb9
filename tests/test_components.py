"""Component labels on chains, stars, lone nodes and separate groups."""

import random

from fleetlake.operators.components import connected_components


def test_long_chain_gets_one_label(spark):
    order = list(range(1000))
    random.Random(3).shuffle(order)
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    labels = {r.node: r.label for r in connected_components(spark, edges, []).collect()}
    assert labels == dict.fromkeys(range(1000), 0)


def test_random_graphs_in_groups(spark):
    rng = random.Random(5)
    edges = [(g, rng.randrange(300), rng.randrange(300)) for g in ("a", "b") for _ in range(170)] + [("c", 7, 7)]
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for g, a, b in edges:
        low, high = sorted((root((g, a)), root((g, b))))
        parent[high] = low
    rows = connected_components(spark, spark.createDataFrame(edges, "org string, src long, dst long")).collect()
    assert {(r.org, r.node): r.label for r in rows} == {x: root(x)[1] for x in parent}
