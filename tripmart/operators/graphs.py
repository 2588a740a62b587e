"""Graph algorithms implemented as joins over an edge list with integer ``source`` and ``target`` columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.columns import ColumnOrName, as_column, explode_rows
from tripmart.operators.iteration import iterate_until_converged
from tripmart.runtime import checkpoint, materialize

# Virtual node that routes all PageRank teleports. Its id is outside the int range to avoid collisions.
_HUB_NODE_ID = 2**32


def distinct_nodes(edges: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct edge endpoints as ``node``, per ``keys``."""
    return edges.select(
        *keys, F.explode(F.array("source", "target")).alias("node")
    ).distinct()


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``, weighting edges by ``weight``.

    The random walk teleports with probability 1 - ``damping``, and always from a dangling node.
    Teleports go through a virtual hub node, which makes each step a single join with no global sum.
    Iteration stops when no score has a relative change greater than ``tolerance``.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    nodes = materialize(
        distinct_nodes(edges).toDF("source").join(out_weights, "source", "left")
    )
    node_count = nodes.count()
    if not node_count:
        return nodes.select(F.col("source").alias("node"), F.lit(0.0).alias("score"))

    # The hub retains half of its mass to prevent oscillation. Every node has a zero-probability
    # self-loop that carries its previous mass into the next step for the convergence check.
    hub = F.lit(_HUB_NODE_ID)
    hub_probability = F.lit(0.5 / node_count)
    virtual_transitions = explode_rows(
        _build_transition(
            "source", hub, F.when(F.isnull("outflow"), 1.0).otherwise(1 - damping)
        ),
        _build_transition(hub, "source", hub_probability),
        _build_transition(hub, hub, hub_probability),
        _build_transition("source", "source", F.lit(0.0), remembers=True),
    )
    edge_transitions = explode_rows(
        _build_transition(
            "source", "target", damping * F.col("weight") / F.col("outflow")
        )
    )
    transitions = materialize(
        nodes.select(virtual_transitions).unionByName(
            edges.join(nodes, "source").select(edge_transitions)
        )
    )

    mass = F.col("mass")
    target_node = F.col("target").alias("node")
    incoming_mass = F.sum(mass * F.col("chance")).alias("mass")
    previous_mass = F.max(F.when(F.col("remembers"), mass)).alias("previous")
    ranks = iterate_until_converged(
        transitions.filter("remembers").select("node", F.lit(1.0).alias("mass")),
        lambda state: transitions.join(state, "node")
        .groupBy(target_node)
        .agg(incoming_mass, previous_mass),
        unsettled=F.abs(mass - F.col("previous")) > tolerance * mass,
        steps_per_check=6,
    ).filter(F.col("node") != _HUB_NODE_ID)
    return ranks.select(
        F.col("node").cast("int"),
        (mass / ranks.agg(F.sum("mass")).scalar()).alias("score"),
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the shortest path ``length`` from each node to every other reachable node. Lengths must be positive.

    Each iteration extends only the paths that improved in the previous one.
    """
    edges = edges.select("source", "target", "length")
    next_hops = edges.toDF("target", "further", "added")
    old_length = F.min("known")
    new_length = F.min("found")
    aggregates = [
        F.least(old_length, new_length).alias("length"),
        (old_length.isNull() | (new_length < old_length)).alias("improved"),
    ]
    candidate_cols = [
        F.col("further").alias("target"),
        (F.col("length") + F.col("added")).alias("found"),
    ]

    def relax_edges(paths: DataFrame) -> DataFrame:
        # The join fans out each path into many, so it needs more partitions than the input size suggests.
        frontier = paths.filter("improved").repartition(
            paths.sparkSession.sparkContext.defaultParallelism, "source"
        )
        candidates = (
            frontier.join(next_hops, "target")
            .filter("further != source")
            .select("source", *candidate_cols)
        )
        all_paths = paths.withColumnRenamed("length", "known").unionByName(
            candidates, allowMissingColumns=True
        )
        return all_paths.groupBy("source", "target").agg(*aggregates)

    return iterate_until_converged(
        edges.withColumn("improved", F.lit(True)), relax_edges, F.col("improved")
    ).drop("improved")


def pointer_components(pointers: DataFrame, key: str) -> DataFrame:
    """Find the connected components of one graph per ``key``, where each ``node`` has at most one ``target``.

    Adds ``component`` (its lowest node id) and ``component_size``. All walks in a component end in the
    same cycle, and pointer jumping finds that cycle's lowest node in a logarithmic number of joins.
    """

    def jump_pointers(walks: DataFrame) -> DataFrame:
        successors = walks.select(key, "node", "reached", "lowest").toDF(
            key, "reached", "further", "lowest_ahead"
        )
        return (
            walks.drop("lowest_ahead")
            .join(successors, [key, "reached"])
            .withColumns(
                {
                    "reached": F.col("further"),
                    "lowest": F.least("lowest", "lowest_ahead"),
                }
            )
            .drop("further")
        )

    max_node_count = pointers.groupBy(key).count().agg(F.max("count")).first()[0] or 0
    walks = pointers.withColumns(
        {"reached": F.coalesce("target", "node"), "lowest": F.col("node")}
    )
    for _ in range(0, max_node_count.bit_length(), 2):
        walks = checkpoint(jump_pointers(jump_pointers(walks)))

    component_window = Window.partitionBy(key, "lowest_ahead")
    return jump_pointers(walks).select(
        key,
        "node",
        "target",
        F.min("node").over(component_window).alias("component"),
        F.count("*").over(component_window).alias("component_size"),
    )


def _build_transition(
    node: ColumnOrName,
    target: ColumnOrName,
    probability: Column,
    remembers: bool = False,
) -> dict[str, Column]:
    endpoints = {
        "node": as_column(node).cast("bigint"),
        "target": as_column(target).cast("bigint"),
    }
    return endpoints | {"chance": probability, "remembers": F.lit(remembers)}
