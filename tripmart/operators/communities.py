"""Modularity-based community detection on a weighted, undirected graph.

An *assignment* lists each ``node`` with its ``degree``, its ``community`` and that community's ``volume``
(the sum of its members' degrees). ``total_degree`` is the sum of all degrees in the graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.columns import explode_rows
from tripmart.operators.ranking import first_per_group
from tripmart.runtime import materialize

_SWEEPS, _SWEEPS_PER_WRITE = 12, 4


def find_communities(
    edges: DataFrame, fallback: DataFrame, min_gain: float = 0.001
) -> DataFrame:
    """Return each ``node`` with its ``degree`` and ``community``, identified by the community's lowest node id.

    ``edges`` has ``source``, ``target`` and ``weight``; direction and self-loops are ignored. A local-moving
    phase starts from singleton communities. The better of its result and ``fallback`` (a ``label`` per ``node``)
    is then refined until no node move or community merge increases modularity by more than ``min_gain``.
    """
    adjacency = materialize(_build_undirected_edges(edges))
    degrees = adjacency.filter("node = neighbour").select("node", "degree")
    singletons = degrees.withColumn("community", F.col("node"))
    total_degree = degrees.agg(F.sum("degree")).first()[0]
    if not total_degree:
        return singletons

    clustered = singletons.withColumn("volume", F.col("degree"))
    for sweep in range(1, _SWEEPS + 1):
        clustered = _move_to_best_communities(adjacency, clustered, total_degree, sweep)
        if sweep % _SWEEPS_PER_WRITE == 0:
            clustered = materialize(clustered)
    labelled = degrees.join(fallback, "node").withColumn(
        "community", F.min("node").over(Window.partitionBy("label"))
    )

    assignment = max(
        clustered,
        _with_volumes(labelled),
        key=lambda candidate: _modularity(adjacency, candidate, total_degree),
    )
    while not (
        moves := materialize(
            _find_non_conflicting_moves(adjacency, assignment, total_degree, min_gain)
        )
    ).isEmpty():
        assignment = materialize(_apply_moves(moves, assignment))
    return assignment.select(
        "node",
        "degree",
        F.min("node").over(Window.partitionBy("community")).alias("community"),
    )


def _build_undirected_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions, plus zero-weight self-loops so each node is adjacent to its own community."""
    adjacency_rows = explode_rows(
        {"node": "source", "neighbour": "target", "weight": "weight"},
        {"node": "target", "neighbour": "source", "weight": "weight"},
        {"node": "source", "neighbour": "source", "weight": F.lit(0)},
        {"node": "target", "neighbour": "target", "weight": F.lit(0)},
    )
    return (
        edges.filter("source != target")
        .select(adjacency_rows)
        .groupBy("node", "neighbour")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("degree", F.sum("weight").over(Window.partitionBy("node")))
    )


def _with_volumes(members: DataFrame) -> DataFrame:
    volume = F.sum("degree").over(Window.partitionBy("community"))
    return members.select("node", "degree", "community").withColumn("volume", volume)


def _node_community_weights(
    adjacency: DataFrame, assignment: DataFrame, total_degree: int
) -> DataFrame:
    """Compute the edge ``weight`` per node and adjacent community, and its ``excess`` over the expected weight."""
    degree = F.col("degree")
    volume_excluding_node = F.col("volume") - F.when(F.col("own"), degree).otherwise(0)
    return (
        adjacency.join(
            assignment.drop("degree").withColumnRenamed("node", "neighbour"),
            "neighbour",
        )
        .groupBy("node", "degree", "community", "volume")
        .agg(
            F.sum("weight").alias("weight"),
            F.bool_or(F.equal_null("node", "neighbour")).alias("own"),
        )
        .withColumn(
            "excess", F.col("weight") - degree / total_degree * volume_excluding_node
        )
    )


def _modularity(
    adjacency: DataFrame, assignment: DataFrame, total_degree: int
) -> float:
    excess_weight = F.col("weight") - F.col("degree") / total_degree * F.col("volume")
    return (
        _node_community_weights(adjacency, assignment, total_degree)
        .filter("own")
        .agg(F.sum(excess_weight))
        .first()[0]
        / total_degree
    )


def _move_to_best_communities(
    adjacency: DataFrame, assignment: DataFrame, total_degree: int, sweep: int
) -> DataFrame:
    """Move about two thirds of the nodes to their best community. Moving all at once would make pairs oscillate."""
    can_move = F.pmod(F.hash("node", F.lit(sweep)), F.lit(3)) > 0
    best_community = F.max_by("community", F.struct("excess", "own", "community"))
    candidates = _node_community_weights(adjacency, assignment, total_degree).filter(
        F.col("own") | can_move
    )
    return _with_volumes(
        candidates.groupBy("node", "degree").agg(best_community.alias("community"))
    )


def _find_non_conflicting_moves(
    adjacency: DataFrame, assignment: DataFrame, total_degree: int, min_gain: float
) -> DataFrame:
    """Find moves from community ``home`` to ``destination`` whose modularity gain exceeds ``min_gain``.

    ``mover`` is the node to move, or null to merge the whole community. A move is kept only if it ranks
    first for both of its communities. No two moves then share a community, so their gains are additive
    and modularity is guaranteed to increase.
    """
    own_community_stats = F.when(
        F.col("own"), F.struct("community", "volume", "excess")
    )
    external_weights = (
        _node_community_weights(adjacency, assignment, total_degree)
        .withColumn(
            "at_home", F.max(own_community_stats).over(Window.partitionBy("node"))
        )
        .filter("NOT own")
        .withColumns(
            {"home": F.col("at_home.community"), "destination": F.col("community")}
        )
    )
    move_gain = 2 * (F.col("excess") - F.col("at_home.excess")) / total_degree
    merge_gain = (
        2
        * (F.sum("weight") - F.max("volume") / total_degree * F.max("at_home.volume"))
        / total_degree
    )
    moves = external_weights.select(
        "home", "destination", F.col("node").alias("mover"), move_gain.alias("gain")
    )
    merges = external_weights.groupBy("home", "destination").agg(
        merge_gain.alias("gain")
    )

    candidates = (
        moves.unionByName(merges, allowMissingColumns=True)
        .filter(F.col("gain") > min_gain)
        .withColumn("party", F.explode(F.array("home", "destination")))
    )
    best_per_community = first_per_group(
        candidates, ["party"], [F.desc("gain"), "home", "destination", "mover"]
    )
    return (
        best_per_community.groupBy("home", "destination", "mover")
        .count()
        .filter("count = 2")
        .drop("count")
    )


def _apply_moves(moves: DataFrame, assignment: DataFrame) -> DataFrame:
    join_condition = [
        F.col("community") == F.col("home"),
        F.col("node") == F.coalesce("mover", "node"),
    ]
    joined_df = assignment.join(moves, join_condition, "left")
    return _with_volumes(
        joined_df.withColumn("community", F.coalesce("destination", "community"))
    )
