"""Connected components by iterative graph contraction.

In each iteration, every task contracts each locally connected set of nodes into the node with the
lowest random priority, then the edges are rewritten between the contracted nodes. The graph shrinks
by a constant factor per iteration even if tasks see only disjoint edges (Bögeholz, Brand and Todor,
2020, "In-database connected component analysis"). Edges are never grouped by node, so high-degree
nodes do not cause data skew.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.batches import Batches, map_task
from scenelake.kernels.labels import label_connected_components
from scenelake.scaling import checkpointed

EDGES_PER_MERGE = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_merge: int = EDGES_PER_MERGE
) -> DataFrame:
    """Return each ``node`` and its ``component``, given edges with string columns ``first`` and ``second``.

    A component is identified by one of its nodes. Each task buffers at most roughly
    ``edges_per_merge`` edges at a time.
    """
    contractions = []
    while True:
        star_edges = checkpointed(
            _build_local_stars(edges, len(contractions), edges_per_merge)
        )
        nodes = star_edges.groupBy("node").agg(
            F.expr("min(struct(priority, root)).root AS component"),
            F.expr("min(root) != max(root) AS in_several_stars"),
        )
        contractions.append(nodes.select("node", "component"))
        if nodes.where("in_several_stars").isEmpty():
            break
        edges = _contract_edges(star_edges, contractions[-1])

    labels = contractions.pop()
    for parents in reversed(contractions):
        labels = parents.join(
            labels.toDF("component", "merged"), "component", "left"
        ).selectExpr("node", "coalesce(merged, component) AS component")
    return labels


def _contract_edges(star_edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Replace each edge endpoint with its parent and drop self-loops."""
    return (
        star_edges.join(parents.toDF("node", "first"), "node")
        .select("first", "root")
        .distinct()
        .join(parents.toDF("root", "second"), "root")
        .where("first != second")
        .select("first", "second")
    )


def _build_local_stars(edges: DataFrame, seed: int, edges_per_merge: int) -> DataFrame:
    """Replace each partition's edges with one edge from every ``node`` to its local component's ``root``."""

    def contract_partition(batches: Batches) -> Batches:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_merge:
                yield _build_star_edges(pa.concat_batches(buffer))
                buffer = []
        if buffer:
            yield _build_star_edges(pa.concat_batches(buffer))

    prioritized_edges = edges.selectExpr(
        "first",
        "second",
        f"xxhash64(first, {seed}) AS first_priority",
        f"xxhash64(second, {seed}) AS second_priority",
    )
    return map_task(
        prioritized_edges,
        contract_partition,
        "node string, root string, priority bigint",
    )


def _build_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    endpoints = pa.concat_arrays([edges["first"], edges["second"]]).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    priorities = np.empty(len(endpoints.dictionary), np.int64)
    priorities[codes] = np.concatenate(
        [edges["first_priority"], edges["second_priority"]]
    )
    order = np.argsort(priorities)
    nodes = endpoints.dictionary.take(order)
    priorities = priorities[order]
    roots = label_connected_components(
        len(nodes), *np.argsort(order)[codes].reshape(2, -1)
    )
    return pa.record_batch(
        {"node": nodes, "root": nodes.take(roots), "priority": priorities[roots]}
    )
