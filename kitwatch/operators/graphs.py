"""Components and distances in graphs that may have both very long chains and high-degree nodes."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from kitwatch.operators.frames import join_with_hash_key
from kitwatch.runtime import StagingScope, stage

# BFS levels are staged in batches of this size, so the query plan doesn't grow with search depth.
_LEVELS_PER_TABLE = 32


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node of its ``component``.

    ``edges`` has two columns of any orderable type. The smallest node of each component gets no
    row, so callers should left-join the result and coalesce to the node itself.

    This is the alternating star algorithm of Kiveris et al. (2014). A chain takes a logarithmic
    number of iterations, the edge list never grows, and adjacency lists are never collected.
    """
    edges = edges.toDF("a", "b").filter("a != b")
    edges = edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS component")
    with StagingScope(edges.sparkSession) as scope:
        edges = scope.stage(edges.distinct())
        while True:
            next_edges = scope.stage(_small_star(_large_star(edges)))
            scope.release(edges)
            if (edges := next_edges).filter("moved").isEmpty():
                return scope.keep(edges).drop("moved")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(expr("min(component) AS smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every node's larger neighbours to its smallest neighbour."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "component")
    return join_with_hash_key(edges, min_neighbours, ["component"], "left").selectExpr(
        "node",
        "coalesce(smallest, component) AS component",
        "smallest IS NOT NULL AS moved",
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node's other smaller neighbours to its smallest neighbour."""
    return (
        join_with_hash_key(edges, _find_min_neighbours(edges), ["node"])
        .selectExpr(
            "if(component = smallest, node, component) AS node",
            "smallest AS component",
            "moved OR component != smallest AS moved",
        )
        .groupBy("node", "component")
        .agg(expr("bool_or(moved) AS moved"))
    )


def clique_components(memberships: DataFrame) -> DataFrame:
    """Return ``node, component, nodes, hops`` for a graph given as ``node, clique`` memberships.

    All members of a clique are neighbours, but the pairwise edges are never generated. ``hops`` is
    the distance to the component's smallest node.
    """
    with StagingScope(memberships.sparkSession) as scope:
        memberships = scope.stage(memberships.select("node", "clique"))
        leaders = memberships.groupBy("clique").agg(F.min("node").alias("leader"))
        leader_edges = join_with_hash_key(memberships, leaders, ["clique"]).select(
            "node", "leader"
        )
        seeded = memberships.join(
            connected_components(leader_edges), "node", "left"
        ).withColumn("component", when(col("component").isNull(), col("node")))
        distances = stage(_breadth_first_search(seeded, scope))
    sizes = distances.groupBy("component").agg(expr("count(*) AS nodes"))
    with_sizes = join_with_hash_key(distances, sizes, ["component"])
    return with_sizes.select("node", "component", "nodes", "hops")


def _breadth_first_search(memberships: DataFrame, scope: StagingScope) -> DataFrame:
    """Run a multi-source BFS over all components, starting from nodes whose ``component`` is set.

    Each level stages only its frontier and the unvisited memberships.
    """
    staged_levels, levels = [], []
    for hops in count():
        memberships = scope.stage(memberships)
        frontier = memberships.filter("component IS NOT NULL")
        unvisited = memberships.filter("component IS NULL").drop("component")
        levels.append(frontier.select("node", "component", lit(hops).alias("hops")))
        if unvisited.isEmpty():
            return reduce(DataFrame.union, staged_levels + levels).distinct()
        if len(levels) == _LEVELS_PER_TABLE:
            staged_levels = [
                *staged_levels,
                scope.stage(reduce(DataFrame.union, levels)),
            ]
            levels = []
        cliques = frontier.select("clique", "component").distinct()
        reached = (
            join_with_hash_key(unvisited, cliques, ["clique"])
            .select("node", "component")
            .distinct()
        )
        memberships = join_with_hash_key(unvisited, reached, ["node"], "left")
