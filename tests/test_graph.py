"""Test connected components against an in-memory breadth-first search."""

import random
from collections import defaultdict

import pytest

from channelbook.operators.graph import connected_components
from tests.support import table


def reference_components(edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        if a != b:
            neighbours[a].add(b)
            neighbours[b].add(a)
    components = set()
    while neighbours:
        component, frontier = set(), {next(iter(neighbours))}
        while frontier:
            component |= frontier
            frontier = (
                set().union(*(neighbours.pop(node) for node in frontier)) - component
            )
        components.add(frozenset(component))
    return components


@pytest.mark.parametrize("batch_rows", [1, 50, 10_000])
def test_components_match_reference_on_path_star_and_random_graphs(spark, batch_rows):
    rng = random.Random(6)
    edges = [(f"chain{n:04d}", f"chain{n + 1:04d}") for n in range(600)]
    edges += [("hub", f"spoke{n}") for n in range(400)]
    edges += [(f"n{rng.randrange(500)}", f"n{rng.randrange(500)}") for _ in range(280)]
    edges += [("loop", "loop"), ("a", "b"), ("b", "a"), ("a", "b")]
    rng.shuffle(edges)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)

    components_df = connected_components(table(session, "a string, b string", edges))
    actual = defaultdict(list)
    for node, component in components_df.collect():
        actual[component].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, reference_components(edges))
    )
