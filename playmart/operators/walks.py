"""Hitting probability: the probability that a random walk reaches a target before terminating."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, try_divide, when

from playmart.operators.graphs import (
    STEPS_PER_WRITE,
    breadth_first_search,
    normalise_edge_weights,
)
from playmart.operators.joins import lookup_join, prepare_lookup_join
from playmart.sources.scratch import materialize

TOLERANCE = 1e-10

# Per start state, the probability that a walk has reached the target so far, is still active,
# reached the target in the latest step, and terminated for any reason in that step.
_PROBABILITY_COLUMNS = ("chance", "walking", "arriving", "ending")


def _get_viable_transitions(transitions: DataFrame, target: str) -> DataFrame:
    """Return the transitions out of states that can reach the target.

    ``ends`` flags transitions that leave this set of states. Other states are excluded because a
    walk could cycle among them forever.
    """
    predecessors = transitions.filter(col("dst") == target).select(
        col("src").alias("id")
    )
    viable = breadth_first_search(
        predecessors, transitions.select("dst", "src").toDF("src", "dst")
    )
    outgoing = lookup_join(
        transitions, viable.select(col("id").alias("src")), ["src"], "left_semi"
    )
    with_hops = lookup_join(
        outgoing, viable.select(col("id").alias("dst"), "hops"), ["dst"], "left"
    )
    return materialize(with_hops.withColumn("ends", isnull("hops")), "moves")


def _initialize_probabilities(transitions: DataFrame, target: str) -> DataFrame:
    is_hit = col("dst") == target
    ends = col("ends")
    prob = col("share")
    sums = (
        F.sum(when(cond, prob).otherwise(0.0)) for cond in (is_hit, ~ends, is_hit, ends)
    )
    return materialize(
        transitions.groupBy("src").agg(*sums).toDF("src", *_PROBABILITY_COLUMNS),
        "chances",
    )


def compute_hitting_probability(edges: DataFrame, target: str) -> DataFrame:
    """Compute the probability (``chance``) that a walk from each ``src`` reaches ``target``.

    ``edges`` holds the observed transition count from ``src`` to ``dst`` as ``weight``; a null
    ``dst`` terminates the walk. Results are accurate to ``TOLERANCE`` and exclude the target itself
    and states that cannot reach it.

    Each iteration extends the walks by one step. Among walks that terminate in a step, the hit
    ratio varies by state, and later steps only average these ratios. The minimum and maximum
    therefore bound the outcome of the active walks, so iteration can stop long before they end.
    """
    # Drop self-loops, which only delay the next transition.
    outgoing = edges.filter((col("src") != target) & ~col("dst").eqNullSafe(col("src")))
    transitions = _get_viable_transitions(
        materialize(normalise_edge_weights(outgoing), "moves"), target
    )
    # Uniform self-loops (a lazy walk) prevent oscillation without changing hitting probabilities.
    self_loops = transitions.select(
        "src", col("src").alias("dst"), lit(False).alias("ends")
    ).distinct()
    transitions = transitions.withColumn("share", col("share") * 2 / 3).unionByName(
        self_loops.withColumn("share", lit(1 / 3)), allowMissingColumns=True
    )
    transitions = materialize(transitions, "moves")
    join_transitions = prepare_lookup_join(transitions, ["dst"])
    state = _initialize_probabilities(transitions, target)
    direct_hits = state.select("src", "chance")
    while True:
        hit_ratio = try_divide("arriving", "ending")
        bounds = state.agg(F.max("walking"), F.min(hit_ratio), F.max(hit_ratio))
        max_active, low, high = bounds.fillna(0).first()
        if max_active * (high - low) <= TOLERANCE:
            probability = col("chance") + col("walking") * (low + high) / 2
            return state.select("src", probability.alias("chance"))
        for _ in range(STEPS_PER_WRITE):
            propagated = join_transitions(state.withColumnRenamed("src", "dst")).select(
                "src",
                *(
                    (col("share") * col(name)).alias(name)
                    for name in _PROBABILITY_COLUMNS
                ),
            )
            grouped = propagated.unionByName(
                direct_hits, allowMissingColumns=True
            ).groupBy("src")
            state = grouped.agg(
                *(F.sum(name).alias(name) for name in _PROBABILITY_COLUMNS)
            )
        state = materialize(state, "chances")
