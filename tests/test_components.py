"""Components against a plain union-find on small built graphs."""

import random

from feedloom.operators.components import components, connected_groups


def brute(edges):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(root)}


def test_long_chain_takes_few_rounds(spark, monkeypatch):
    from feedloom.operators import components as module

    rounds = []
    real = module._state
    monkeypatch.setattr(module, "_state", lambda e: rounds.append(1) or real(e))
    order = list(range(1000))
    random.Random(3).shuffle(order)
    got = components(spark, spark.createDataFrame(list(zip(order, order[1:])), "a long, b long"), "a", "b").collect()
    assert {r.node for r in got} == set(range(1000)) and {r.root for r in got} == {0}
    assert len(rounds) < 20


def test_random_graph_with_hub_loops_and_nulls(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(130)] + [(7, x) for x in range(300, 360)]
    rows = edges + edges[:20] + [(9, 9), (None, 4), (4, None)]
    got = components(spark, spark.createDataFrame(rows, "a long, b long"), "a", "b").collect()
    want = brute([e for e in edges if e[0] != e[1]])
    assert {r.node: r.root for r in got} == want and len(got) == len(want)


def test_no_edges(spark):
    assert components(spark, spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_groups_compute_their_edges_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = [(5, "a"), (3, "a"), (3, "b"), (8, "b"), (9, "c"), (7, None), (5, "a")]
    edges = spark.createDataFrame(rows, "n long, hub string").mapInArrow(count, "n long, hub string")
    got = connected_groups(spark, edges, ["n"], "n", "hub").collect()
    assert sorted(tuple(r) for r in got) == [(3, 3, 3), (5, 3, 3), (7, 7, 1), (8, 3, 3), (9, 9, 1)]
    assert seen.value == len(rows)
