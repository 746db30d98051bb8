"""Graph algorithms over an edge list with columns ``node, other``.

Every step is either a min aggregation with a map-side combine or a join that Spark can split, so neither large
components nor high-degree nodes end up in a single task. Each iteration is checkpointed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from feedmill.operators import keyed
from feedmill.sources.scratch import eager_checkpoint

_MAX_SHORTCUT_LENGTH = 1 << 30


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every connected node except each component's smallest, which is its label.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The edge count never grows, and a chain of n nodes takes about log n iterations.
    """
    directed_edges = eager_checkpoint(
        edges.filter("node != other").selectExpr(
            "greatest(node, other) AS node", "least(node, other) AS other"
        )
    )
    while not _is_star_forest(directed_edges):
        directed_edges = eager_checkpoint(_small_star(_large_star(directed_edges)))
    return directed_edges.withColumnRenamed("other", "component")


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with the ``distance`` to its nearest ``source``. Ties go to the smallest source.

    Relaxes the edges of nodes whose best path just improved, until convergence. Each iteration also adds shortcut
    edges twice as long as the previous ones, at most one per node. Shortcuts represent real walks, so distances stay
    exact, and a chain of n nodes takes about log n iterations where a plain breadth-first search takes n.
    """
    current_edges = eager_checkpoint(_symmetrize_edges(edges))
    edge_length = 1
    weighted_edges = current_edges.selectExpr("*", "1L AS length")
    distances = eager_checkpoint(
        sources.selectExpr(
            "node", "0L AS distance", "node AS source", "true AS fresh"
        ).distinct()
    )

    while not distances.filter("fresh").isEmpty():
        if edge_length < _MAX_SHORTCUT_LENGTH and not current_edges.isEmpty():
            current_edges = eager_checkpoint(_build_shortcut_edges(current_edges))
            edge_length *= 2
            weighted_edges = weighted_edges.unionByName(
                current_edges.selectExpr("*", f"{edge_length}L AS length")
            )
        candidates = keyed.lookup(
            weighted_edges, distances.filter("fresh"), ["node"], "inner"
        ).selectExpr(
            "other AS node", "distance + length AS distance", "source", "fresh"
        )
        distances = eager_checkpoint(
            distances.withColumn("fresh", lit(False))
            .unionByName(candidates)
            .groupBy("node")
            .agg(expr("min(struct(distance, source, fresh)) AS best"))
            .select("node", "best.*")
        )
    return distances.drop("fresh")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "inline(array(struct(node, other), struct(other AS node, node AS other)))"
    )


def _with_min_neighbour(edges: DataFrame, neighbours: DataFrame) -> DataFrame:
    min_neighbours = neighbours.groupBy("node").agg(
        expr("least(node, min(other)) AS lowest")
    )
    return keyed.lookup(edges, min_neighbours, ["node"], "inner")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    reversed_edges = edges.selectExpr("other AS node", "node AS other")
    return _with_min_neighbour(reversed_edges, _symmetrize_edges(edges)).selectExpr(
        "other AS node", "lowest AS other"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = _with_min_neighbour(edges, edges)
    return joined.selectExpr(
        "IF(other = lowest, node, other) AS node", "lowest AS other"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(expr("count(*) > 1 AND bool_or(other < node) AS unsettled"))
    )
    return degrees.filter("unsettled").isEmpty()


def _build_shortcut_edges(edges: DataFrame) -> DataFrame:
    """Connect each node's smallest and largest neighbours directly, bypassing the node itself."""
    endpoints = edges.groupBy(expr("node AS via")).agg(
        expr("min(other) AS node"), expr("max(other) AS other")
    )
    return _symmetrize_edges(endpoints.filter("node != other"))
