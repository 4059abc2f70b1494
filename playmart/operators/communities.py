"""Community detection on weighted bipartite graphs by modularity label propagation (Barber, 2007).

The two sides are updated alternately: each node joins the community where its edge weight most
exceeds the expected weight. Modularity never decreases, and same-side nodes are never paired.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from playmart.operators.joins import (
    lookup_join,
    chain_lookup_joins,
    prepare_lookup_join,
)
from playmart.sources.scratch import materialize


def _make_propagation_step(
    edges: DataFrame, node_col: str, neighbour_col: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that assigns communities to ``node_col`` nodes from their neighbours'."""
    join_edges = prepare_lookup_join(edges, [neighbour_col])

    def propagate_labels(neighbours: DataFrame) -> DataFrame:
        volumes = neighbours.groupBy("community").agg(F.sum("degree").alias("volume"))
        community_weights = (
            join_edges(neighbours.select(neighbour_col, "community"))
            .groupBy(
                node_col,
                col(f"{node_col}_degree").alias("degree"),
                "total",
                "community",
            )
            .agg(F.sum("weight").alias("inside"))
        )
        excess_weight = col("inside") - col("degree") / col("total") * col("volume")
        candidate = struct(
            (-excess_weight / col("total")).alias("loss"), "community", "inside"
        )
        by_node = lookup_join(community_weights, volumes, ["community"]).groupBy(
            node_col, "degree"
        )
        assignments = by_node.agg(F.min(candidate).alias("choice")).select(
            node_col, "degree", "choice.*"
        )
        return materialize(assignments, "communities")

    return propagate_labels


def find_bipartite_communities(
    edges: DataFrame, node_col: str, neighbour_col: str, min_gain: float = 0.002
) -> DataFrame:
    """Return each ``node_col`` node's community, degree and intra-community weight (``inside``).

    ``edges`` has one row per pair of nodes, with an integer ``weight``. Iteration stops when
    modularity improves by at most ``min_gain``, which is guaranteed as modularity cannot exceed 1.
    """
    edges = materialize(edges, "edges")
    enriched_edges = edges.withColumn("total", edges.agg(F.sum("weight")).scalar())
    degrees = {
        n: edges.groupBy(n).agg(F.sum("weight").alias("degree"))
        for n in (node_col, neighbour_col)
    }
    lookups = {
        (name,): degree.toDF(name, f"{name}_degree") for name, degree in degrees.items()
    }
    enriched_edges = materialize(chain_lookup_joins(enriched_edges, lookups), "edges")
    update_neighbours = _make_propagation_step(enriched_edges, neighbour_col, node_col)
    update_nodes = _make_propagation_step(enriched_edges, node_col, neighbour_col)

    nodes = degrees[node_col].withColumn("community", col(node_col))
    modularity = 0.0
    while True:
        nodes = update_nodes(update_neighbours(nodes))
        previous_modularity = modularity
        modularity = -(nodes.agg(F.sum("loss")).first()[0] or 0.0)
        if modularity - previous_modularity <= min_gain:
            return nodes.select(node_col, "community", "degree", "inside")
