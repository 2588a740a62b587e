"""Connected components of a large sparse graph, by repeated local contraction."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import mix64
from tripmart.runtime import materialize


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given edges with integer endpoints ``a`` and ``b``.

    Each iteration repartitions the edges evenly, regardless of node degree. Each task proposes one root per
    local component, and each node merges into its proposed root with the lowest priority value. Priorities
    are pseudo-random and reseeded every iteration, so even long paths converge in a few iterations.
    """
    edges = materialize(edges)
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    iteration = 0
    while edge_count := edges.count():
        partitioned = edges.repartition(math.ceil(edge_count / links_per_task))
        proposals = partitioned.mapInArrow(
            partial(_propose_roots, iteration),
            "node bigint, root bigint, priority bigint",
        )
        node_mapping = materialize(
            proposals.groupBy("node").agg(F.min_by("root", "priority").alias("root"))
        )
        roots = (
            materialize(_relabel_nodes(roots, "root", node_mapping))
            if iteration
            else node_mapping
        )
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", node_mapping), "b", node_mapping
        ).filter("a != b")
        edges = materialize(
            contracted.select(
                F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            ).distinct()
        )
        iteration += 1
    return roots.select("node", "root")


def _relabel_nodes(df: DataFrame, column: str, node_mapping: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their roots from ``node_mapping``, keeping unmapped nodes."""
    return (
        df.join(node_mapping.toDF(column, "into"), column, "left")
        .withColumn(column, F.coalesce("into", column))
        .drop("into")
    )


def _propose_roots(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.column_stack([batch["a"].to_numpy(), batch["b"].to_numpy()])
        for batch in batches
    ]
    endpoints = np.concatenate([np.empty((0, 2), np.int64), *endpoints]).ravel()
    priorities, first_indices, inverse = np.unique(
        mix64(mix64(endpoints) + seed).view(np.int64),
        return_index=True,
        return_inverse=True,
    )
    a, b = inverse[0::2], inverse[1::2]

    parents = np.arange(len(priorities))
    while (parents[a] != parents[b]).any():
        np.minimum.at(
            parents,
            np.maximum(parents[a], parents[b]),
            np.minimum(parents[a], parents[b]),
        )
        while (parents != parents[parents]).any():
            parents = parents[parents]
    nodes = endpoints[first_indices]
    yield pa.record_batch(
        {"node": nodes, "root": nodes[parents], "priority": priorities[parents]}
    )
