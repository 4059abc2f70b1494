"""Exact Jaccard set-similarity self-join using prefix filtering (Bayardo et al., 2007).

Two sets can only be similar if they share one of their rarer elements. Common elements, which would
produce nearly a cross join, are therefore excluded from candidate generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, least, log2, when

from playmart.operators.baskets import generate_tiled_pairs, with_basket_size
from playmart.operators.joins import lookup_join
from playmart.sources.scratch import materialize

# Elements are bucketed into frequency tiers to avoid sorting each set element by element.
TIERS_PER_DOUBLING = 8
_EPSILON = 1e-9


def _build_prefixes(tiered: DataFrame, threshold: float, min_size: int) -> DataFrame:
    """Return each set's ``size``, the ``last_tier`` of its prefix and its suffix size, ``rest``."""
    tier_counts = tiered.groupBy("id", "tier").count()
    set_window = Window.partitionBy("id")
    set_size = F.sum("count").over(set_window)
    suffix_size = set_size - F.sum("count").over(set_window.orderBy("tier"))
    cutoffs = tier_counts.select(
        "id", "tier", set_size.alias("size"), suffix_size.alias("rest")
    )
    is_valid = (col("size") >= min_size) & (
        col("rest") < threshold * col("size") - _EPSILON
    )
    grouped = cutoffs.filter(is_valid).groupBy("id", "size")
    return grouped.agg(F.min("tier").alias("last_tier"), F.max("rest").alias("rest"))


def _jaccard(overlap: Column) -> Column:
    return overlap / (col("size_a") + col("size_b") - overlap)


def find_similar_sets(
    members: DataFrame, element_cols: Sequence[str], threshold: float, min_size: int = 1
) -> DataFrame:
    """Find all pairs of sets with a Jaccard similarity of at least ``threshold``.

    ``members`` must have one row per set ``id`` and element. The result has ``id_a``, ``id_b``,
    ``shared`` (the intersection size) and ``jaccard``.
    """
    members = materialize(members, "members")
    tier = floor(log2(count("*")) * TIERS_PER_DOUBLING).alias("tier")
    element_tiers = members.groupBy(*element_cols).agg(tier)
    tiered = materialize(lookup_join(members, element_tiers, element_cols), "tiers")
    prefixes = lookup_join(
        tiered, _build_prefixes(tiered, threshold, min_size), ["id"]
    ).filter(col("tier").between(1, col("last_tier")))

    set_cols = ["id", "size", "last_tier", "rest"]
    smaller_size = least("size_a", "size_b")
    prefix_overlaps = (
        generate_tiled_pairs(
            with_basket_size(materialize(prefixes, "prefixes"), element_cols),
            element_cols,
            set_cols,
        )
        .filter(_jaccard(smaller_size) >= threshold)
        .groupBy(*(f"{name}_{side}" for side in "ab" for name in set_cols))
        .count()
    )
    # The count is exact up to the lower last tier; adding that set's suffix gives an upper bound.
    a_ends_first = col("last_tier_a") <= col("last_tier_b")
    max_overlap = col("count") + when(a_ends_first, col("rest_a")).otherwise(
        col("rest_b")
    )
    pair_cols = ["id_a", "id_b", "size_a", "size_b"]
    candidates = prefix_overlaps.filter(
        _jaccard(least(max_overlap, smaller_size)) >= threshold
    ).select(*pair_cols)

    members_a, members_b = (
        members.withColumnRenamed("id", f"id_{side}") for side in "ab"
    )
    probes = lookup_join(members_a, materialize(candidates, "candidates"), ["id_a"])
    shared_elements = probes.join(members_b, ["id_b", *element_cols], "left_semi")
    overlaps = shared_elements.groupBy(*pair_cols).agg(count("*").alias("shared"))
    scored = overlaps.select(
        "id_a", "id_b", "shared", _jaccard(col("shared")).alias("jaccard")
    )
    return scored.filter(col("jaccard") >= threshold)
