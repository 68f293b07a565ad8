import random

from repopulse.operators.components import connected_components
from repopulse.operators.identity import connected_groups


def found(spark, edges):
    rows = spark.createDataFrame(edges, "a long, b long")
    return {r.node: r.component for r in connected_components(rows, "a", "b").collect()}


def by_hand(edges):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    return {x: root(x) for x in parent}


def test_components_match_union_find(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(120), rng.randrange(120)) for _ in range(90)] + [(7, 7), (500, 500), (None, 3), (3, None)]
    assert found(spark, edges) == by_hand(edges)


def test_no_edges(spark):
    assert found(spark, []) == {}


def test_long_rename_chain_is_one_group(spark):
    rows = [(i, f"owner/name{i + d}") for i in range(150) for d in (0, 1)]
    groups = connected_groups(spark.createDataFrame(rows, "repo_id long, full_name string"))
    assert {r.group_id for r in groups.collect()} == {0}
