"""Exact co-occurrence counts of items in baskets of any size.

Pairs are generated only within tiles of bounded size and are partially aggregated in the task
that generates them. The largest baskets are excluded from pair generation: they are only probed
for candidate pairs generated from smaller baskets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from playmart.operators.joins import lookup_join
from playmart.operators.ranking import top_per_group
from playmart.session import shuffle_width
from playmart.sources.scratch import materialize

# Baskets with more items than this are large, and are split into slices of about this size.
TILE_ITEMS = 256
# Limits the large-basket lookups per candidate pair. Counts are exact for any value.
MAX_SPARED_BASKETS = 16


def with_basket_size(members: DataFrame, basket_cols: Sequence[str]) -> DataFrame:
    """Add ``basket_size`` to already distinct memberships and drop single-item baskets."""
    sizes = members.groupBy(*basket_cols).agg(count("*").alias("basket_size"))
    return materialize(
        lookup_join(members, sizes.filter("basket_size > 1"), basket_cols), "baskets"
    )


def _add_column_suffix(
    rows: DataFrame, columns: Sequence[str], suffix: str
) -> DataFrame:
    return rows.withColumnsRenamed({name: f"{name}_{suffix}" for name in columns})


def generate_tiled_pairs(
    sized_members: DataFrame, basket_cols: Sequence[str], item_cols: Sequence[str]
) -> DataFrame:
    """Generate the item pairs in each basket, with ``item_cols`` suffixed ``_a`` and ``_b``.

    The first item column is the item ID, and side ``a`` has the smaller ID. Large baskets are
    split into slices, and each pair of slices (a tile) has its own join key.
    """
    num_slices = ceil(col("basket_size") / TILE_ITEMS)
    item_slice = pmod(xxhash64(item_cols[0]), num_slices)
    all_slices = explode(sequence(lit(0), num_slices - 1))
    tile_keys = [*basket_cols, "_slice_a", "_slice_b"]
    left = sized_members.select(
        *basket_cols,
        *item_cols,
        item_slice.alias("_slice_a"),
        all_slices.alias("_slice_b"),
    )
    right = sized_members.select(
        *basket_cols,
        *item_cols,
        all_slices.alias("_slice_a"),
        item_slice.alias("_slice_b"),
    )
    # The join fans out, so input size is a poor estimate of the parallelism it needs.
    repartitioned_left = _add_column_suffix(left, item_cols, "a").repartition(
        shuffle_width(sized_members.sparkSession), *tile_keys
    )
    pairs = repartitioned_left.join(
        _add_column_suffix(right, item_cols, "b"), tile_keys
    )
    return pairs.filter(col(f"{item_cols[0]}_a") < col(f"{item_cols[0]}_b")).drop(
        "_slice_a", "_slice_b"
    )


def _lookup_pair_baskets(
    pairs: DataFrame,
    probe_members: DataFrame,
    members: DataFrame,
    basket_cols: Sequence[str],
    sides: str,
) -> DataFrame:
    """Find baskets with a pair's ``sides[0]`` in ``probe_members`` and the other in ``members``."""
    first_side, second_side = (
        _add_column_suffix(df.select(*basket_cols, "item"), ["item"], side)
        for df, side in zip((probe_members, members), sides)
    )
    probes = lookup_join(
        pairs,
        first_side,
        [name for name in first_side.columns if name in pairs.columns],
    )
    matches = lookup_join(probes, second_side, second_side.columns, "left_semi")
    return matches.select(*basket_cols, "item_a", "item_b")


def find_frequent_pairs(
    sized_members: DataFrame,
    basket_cols: Sequence[str],
    min_baskets: int,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return ``item`` pairs sharing at least ``min_baskets`` baskets, with a ``baskets`` count.

    ``sized_members`` comes from ``with_basket_size``; ``within`` lists basket columns to group by.
    A pair that shares ``n`` baskets still shares one after excluding each item's ``n - 1``
    largest, so those baskets skip pair generation and are only probed to complete the counts.
    """
    pair_keys = [*within, "item_a", "item_b"]
    max_excluded = min(min_baskets - 1, MAX_SPARED_BASKETS)
    large_members = sized_members.filter(col("basket_size") > TILE_ITEMS)

    def count_pairs(members: DataFrame, min_count: int) -> DataFrame:
        grouped = generate_tiled_pairs(members, basket_cols, ["item"]).groupBy(
            *pair_keys
        )
        return grouped.agg(count("*").alias("baskets")).filter(
            col("baskets") >= min_count
        )

    if not max_excluded or large_members.isEmpty():
        return count_pairs(sized_members, min_baskets)
    excluded = top_per_group(
        large_members,
        [*within, "item"],
        [desc("basket_size"), *basket_cols],
        max_excluded,
    )
    excluded = materialize(excluded.select(*basket_cols, "item"), "spared")
    remaining = sized_members.join(excluded, [*basket_cols, "item"], "left_anti")
    candidates = materialize(
        count_pairs(remaining, min_baskets - max_excluded), "proposed"
    )
    matches_a, matches_b = (
        _lookup_pair_baskets(candidates, excluded, large_members, basket_cols, sides)
        for sides in ("ab", "ba")
    )
    additional_counts = (
        matches_a.unionByName(matches_b)
        .distinct()
        .select(*pair_keys, lit(1).alias("baskets"))
    )
    totals = (
        candidates.unionByName(additional_counts)
        .groupBy(*pair_keys)
        .agg(F.sum("baskets").alias("baskets"))
    )
    return totals.filter(col("baskets") >= min_baskets)


def find_baskets_with_pairs(
    sized_members: DataFrame, basket_cols: Sequence[str], pairs: DataFrame
) -> DataFrame:
    """Return one row for each given ``item_a``, ``item_b`` pair and basket that contains it."""
    target_pairs = pairs.select("item_a", "item_b")
    is_large = col("basket_size") > TILE_ITEMS
    small_basket_pairs = generate_tiled_pairs(
        sized_members.filter(~is_large), basket_cols, ["item"]
    )
    small_basket_matches = lookup_join(
        small_basket_pairs, target_pairs, target_pairs.columns, "left_semi"
    )
    large_members = sized_members.filter(is_large)
    return small_basket_matches.unionByName(
        _lookup_pair_baskets(
            target_pairs, large_members, large_members, basket_cols, "ab"
        )
    )
