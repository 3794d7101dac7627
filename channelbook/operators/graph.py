"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

In each iteration, every node picks as its leader the lowest-ranked node among itself and its
neighbours, and nodes with the same leader are merged. The graph shrinks by a constant factor each
time, so paths of any length take a logarithmic number of iterations. The pseudo-random rank is a
hash of the node and the iteration number, so task retries are deterministic.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from channelbook.operators.frames import aggregate
from channelbook.operators.lookups import broadcast_if_small
from channelbook.sources.sinks import materialize

# Arrow batches that a task processes at a time: a million edges at Spark's default batch size.
_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in the ``(a, b)`` edges, ignoring self-loops.

    A component is identified by one of its nodes. Each iteration is materialized to shared storage,
    which truncates the lineage and lets Spark split joins skewed by high-degree nodes.
    """
    leader_maps: list[DataFrame] = []
    while True:
        edges = materialize(
            _compress_paths(edges.filter("a != b"), len(leader_maps)), "edges"
        )
        if edges.isEmpty():
            break
        leaders = materialize(_pick_leaders(edges, len(leader_maps)), "leaders")
        leader_maps.append(leaders)
        edges = _contract_edges(edges, broadcast_if_small(leaders))

    components = leader_maps.pop() if leader_maps else edges.toDF("node", "component")
    for leaders in reversed(leader_maps):
        components = leaders.join(
            components.toDF("component", "root"), "component", "left"
        )
        components = components.selectExpr(
            "node", "coalesce(root, component) AS component"
        )
    return components


def _node_hash(node: str, seed: int) -> str:
    return f"xxhash64({node}, {seed})"


def _pick_leaders(edges: DataFrame, seed: int) -> DataFrame:
    leader = f"IF({_node_hash('a', seed)} < {_node_hash('b', seed)}, a, b)"
    candidates = edges.selectExpr(f"{leader} AS leader", "explode(array(a, b)) AS node")
    return aggregate(
        candidates, ["node"], component=f"min_by(leader, {_node_hash('leader', seed)})"
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    joined = edges.join(leaders.toDF("a", "new_a"), "a").join(
        leaders.toDF("b", "new_b"), "b"
    )
    return joined.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    ).distinct()


def _compress_paths(edges: DataFrame, seed: int) -> DataFrame:
    """Compress paths within each chunk of edges, as a map-side combine before the shuffle."""
    ranked = edges.selectExpr(
        "a", "b", f"{_node_hash('a', seed)} AS x", f"{_node_hash('b', seed)} AS y"
    )
    return ranked.mapInArrow(_link_to_chunk_roots, edges.schema)


def _link_to_chunk_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        batch = pa.concat_batches(chunk)
        encoded = pa.concat_arrays([batch["a"], batch["b"]]).dictionary_encode()
        endpoints = encoded.indices.to_numpy()
        ranks = np.empty(len(encoded.dictionary), dtype=np.int64)
        ranks[endpoints] = np.concatenate([batch["x"], batch["y"]])
        sort_indices = np.argsort(ranks)
        nodes = encoded.dictionary.take(sort_indices)
        roots = find_component_roots(
            np.argsort(sort_indices)[endpoints].reshape(2, -1), len(nodes)
        )
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            [nodes.take(non_roots), nodes.take(roots[non_roots])], names=["a", "b"]
        )


def find_component_roots(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node index in each node's component, given one edge per array column."""
    roots = np.arange(num_nodes)
    while (roots[edges[0]] != roots[edges[1]]).any():
        np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
