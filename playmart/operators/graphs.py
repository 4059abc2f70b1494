"""Graph algorithms over a table of ``src`` and ``dst`` edges.

Each iteration is a join and an aggregation. Intermediate results are materialized in the shared
scratch directory to truncate lineage, so losing an executor only recomputes the current step.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from playmart.operators.joins import lookup_join, prepare_lookup_join
from playmart.sources.scratch import materialize

STEPS_PER_WRITE = 6
_MAX_UNMERGED_LEVELS = 16


def _smallest_neighbours(edges: DataFrame, key_alias: str) -> DataFrame:
    return edges.groupBy(col("high").alias(key_alias)).agg(
        F.min("low").alias("smallest")
    )


def _contract_stars(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step on edges directed from ``high`` to ``low``."""
    joined_on_low = lookup_join(
        edges, _smallest_neighbours(edges, "low"), ["low"], "left"
    )
    large_star = joined_on_low.select(
        "high", coalesce("smallest", "low").alias("low")
    ).distinct()
    large_star = materialize(large_star, "components")
    joined_on_high = lookup_join(
        large_star, _smallest_neighbours(large_star, "high"), ["high"]
    )
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    small_star = joined_on_high.select(
        new_high.alias("high"), col("smallest").alias("low")
    ).distinct()
    return materialize(small_star, "components")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("points", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees.filter((col("points") == 1) & (col("edges") > 1)).isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component``, the smallest ``id`` reachable from each node over undirected edges.

    Alternating star contraction (Kiveris et al., 2014) converges quickly even on long chains.
    """
    oriented_edges = edges.filter(col("src") != col("dst")).select(
        greatest("src", "dst").alias("high"), least("src", "dst").alias("low")
    )
    oriented_edges = materialize(oriented_edges.distinct(), "components")
    while not _is_star_forest(oriented_edges):
        oriented_edges = _contract_stars(oriented_edges)
    with_roots = nodes.join(
        oriented_edges.withColumnRenamed("high", "id"), "id", "left"
    )
    return with_roots.select(*nodes.columns, coalesce("low", "id").alias("component"))


def normalise_edge_weights(edges: DataFrame) -> DataFrame:
    """Return each edge with its ``share`` of the source node's total outgoing ``weight``."""
    totals = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    share = (col("weight") / col("total")).alias("share")
    return lookup_join(edges, totals, ["src"]).select("src", "dst", share)


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``id`` to within the relative ``tolerance``.

    Edges must have a ``weight``. Dangling nodes teleport uniformly, which only rescales the
    solution of ``x = (1 - damping) + damping * inflow(x)``. The convergence check uses this bound:
    if an iteration changes no score by more than ``e * (1 - damping)``, the relative error of every
    score is at most ``e``.
    """
    node_ids = materialize(nodes.select("id"), "nodes")
    join_edges = prepare_lookup_join(
        materialize(normalise_edge_weights(edges), "edges"), ["src"]
    )
    reset_prob = 1 - damping

    def update_scores(scores: DataFrame) -> DataFrame:
        contributions = join_edges(scores.withColumnRenamed("id", "src")).select(
            col("dst").alias("id"),
            (damping * col("share") * col("score")).alias("score"),
        )
        with_reset = contributions.unionByName(
            node_ids.withColumn("score", lit(reset_prob))
        )
        return with_reset.groupBy("id").agg(F.sum("score").alias("score"))

    scores = node_ids.withColumn("score", lit(1.0))
    while True:
        for _ in range(STEPS_PER_WRITE - 1):
            scores = update_scores(scores)
        with_previous = update_scores(scores).join(
            scores.withColumnRenamed("score", "before"), "id"
        )
        with_previous = materialize(with_previous, "scores")
        num_nodes, total, previous_total, max_delta = with_previous.agg(
            F.count("*"),
            F.sum("score"),
            F.sum("before"),
            F.max(F.abs(col("score") - col("before"))),
        ).first()
        # Normalising by the total can double a node's relative error, hence the safety margin.
        if not num_nodes or max_delta <= reset_prob * tolerance / 2.1:
            return with_previous.select(
                "id", (col("score") / (total or 1)).alias("score")
            )
        # The total converges slowest, so extrapolate its limit from the last iteration.
        propagation_rate = (total - reset_prob * num_nodes) / previous_total
        scale = reset_prob * num_nodes / (1 - propagation_rate) / total
        scores = with_previous.select("id", (col("score") * scale).alias("score"))


def breadth_first_search(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each reachable ``id`` with its minimum number of ``hops`` from a source.

    ``via`` is the node's predecessor on a shortest path, with ties broken by the smallest id.
    """
    join_edges = prepare_lookup_join(edges.select("src", "dst"), ["src"])
    null_id = lit(None).cast(sources.schema["id"].dataType)
    frontier = sources.select("id", null_id.alias("via"), lit(0).alias("hops"))
    levels = [materialize(frontier, "level")]
    for hops in count(1):
        visited = reduce(DataFrame.unionByName, levels)
        out_edges = join_edges(levels[-1].select(col("id").alias("src")))
        neighbours = out_edges.groupBy(col("dst").alias("id")).agg(
            F.min("src").alias("via")
        )
        unvisited = neighbours.join(visited, "id", "left_anti").withColumn(
            "hops", lit(hops)
        )
        frontier = materialize(unvisited, "level")
        if frontier.isEmpty():
            return visited
        if len(levels) >= _MAX_UNMERGED_LEVELS:
            levels = [materialize(visited, "levels")]
        levels.append(frontier)
