"""Skew-aware joins between a large DataFrame and a lookup table.

A lookup small enough for Spark to broadcast needs no skew handling. For larger lookups, each hot
key is salted in proportion to its row count, and only the lookup rows for those keys are
replicated.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from playmart.operators.sieves import sieve_of, sift
from playmart.sources.scratch import materialize

ROWS_PER_SALT = 50_000
MAX_SALTS = 8192
# Caps the broadcast list of hot keys. Any key beyond the cap has under 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000
# Target fraction of the broadcast threshold, since a subset compresses worse than the full table.
POPULAR_FILL = 0.8
# Number of rows, at a few hundred bytes each, that one task can group and sort without spilling.
ROWS_PER_TASK = 500_000

SALT = "_salt"


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which tends to be high, especially for joins."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _broadcast_limit(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the rows pass Spark's size check, ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(rows) <= _broadcast_limit(rows)


def _select_hot_keys(counts: DataFrame) -> DataFrame:
    hot_counts = counts.filter(col("count") > ROWS_PER_SALT).orderBy(
        desc("count"), "_key_hash"
    )
    num_salts = least(ceil(col("count") / ROWS_PER_SALT), lit(MAX_SALTS))
    return hot_counts.limit(MAX_HOT_KEYS).select("_key_hash", num_salts.alias("_salts"))


def hot_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the hash and salt count of each key with too many rows for one task.

    Counts are exact, so the result is deterministic if Spark recomputes it.
    """
    return _select_hot_keys(rows.groupBy(xxhash64(*key).alias("_key_hash")).count())


def hot_keys_from_counts(counts: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compute ``hot_keys`` from a pre-aggregated table with one ``count`` per key."""
    return _select_hot_keys(counts.select(xxhash64(*key).alias("_key_hash"), "count"))


def is_hot_key(key: Sequence[str], hot: DataFrame) -> Column | None:
    """Return a predicate matching the keys in a ``hot_keys`` result, or None if it is empty."""
    hashes = [row["_key_hash"] for row in hot.take(MAX_HOT_KEYS)]
    return xxhash64(*key).isin(hashes) if hashes else None


def _with_salt_count(rows: DataFrame, key: Sequence[str], hot: DataFrame) -> DataFrame:
    hashed = rows.withColumn("_key_hash", xxhash64(*key))
    return hashed.join(broadcast(hot), "_key_hash", "left").fillna({"_salts": 1})


def with_salt(
    rows: DataFrame, key: Sequence[str], hot: DataFrame | None = None
) -> DataFrame:
    """Add a ``SALT`` column that splits each hot key evenly and is 0 for all other keys.

    The salt is a hash of the row and its partition id, so duplicates in different partitions are
    also spread out, and a retried task assigns the same salts.
    """
    with_counts = _with_salt_count(
        rows, key, hot_keys(rows, key) if hot is None else hot
    )
    hashable_cols = (
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    salt = pmod(xxhash64(spark_partition_id(), *hashable_cols), "_salts")
    return with_counts.select(
        *rows.columns, when(col("_salts") > 1, salt).otherwise(0).alias(SALT)
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Equi-join ``rows`` to ``lookup``, salting hot keys if the lookup is too large to broadcast.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Pass ``hot`` to reuse a
    precomputed ``hot_keys`` result for ``rows``.
    """
    if fits_broadcast(lookup):
        return rows.join(lookup, list(key), how)
    hot = hot_keys(rows, key) if hot is None else hot
    # Align the join key types, since equal int and bigint values hash differently.
    schema = rows.schema.toNullable()
    cast_lookup = lookup.withColumns(
        {name: col(name).cast(schema[name].dataType) for name in key}
    )
    all_salts = explode(sequence(lit(0), col("_salts") - 1)).alias(SALT)
    salted_lookup = _with_salt_count(cast_lookup, key, hot).select(
        *lookup.columns, all_salts
    )
    return with_salt(rows, key, hot).join(salted_lookup, [*key, SALT], how).drop(SALT)


def _get_broadcastable_subset(
    lookup: DataFrame, key: Sequence[str], counts: DataFrame
) -> DataFrame | None:
    """Return all lookup rows for the most frequent keys that fit in a broadcast, or None."""
    num_keys = lookup.agg(approx_count_distinct(xxhash64(*key))).first()[0]
    max_keys = (
        POPULAR_FILL * num_keys * _broadcast_limit(lookup) / estimated_bytes(lookup)
    )
    # Safe to collect: N rows have at most sqrt(2N) distinct key frequencies.
    histogram = sorted(counts.groupBy("count").agg(count("*")).collect(), reverse=True)
    cumulative_keys = list(accumulate(bin_size for _, bin_size in histogram))
    while num_bins := bisect_right(cumulative_keys, max_keys):
        frequent_keys = counts.filter(
            col("count") >= histogram[num_bins - 1][0]
        ).select("_key_hash")
        is_frequent = xxhash64(*key) == col("_key_hash")
        subset = materialize(
            lookup.join(broadcast(frequent_keys), is_frequent, "left_semi"), "popular"
        )
        if fits_broadcast(subset):
            return subset
        max_keys = (
            cumulative_keys[num_bins - 1]
            * POPULAR_FILL
            * _broadcast_limit(subset)
            / estimated_bytes(subset)
        )
    return None


def partial_broadcast_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Run an ``inner`` or ``left`` ``lookup_join`` of wide rows to a materialized lookup.

    If the lookup is too large to broadcast in full, its most frequent keys are still broadcast and
    only rows with other keys are shuffled. ``rows`` is scanned twice. Pass ``counted`` to count
    keys on a cheaper DataFrame with roughly the same key distribution.
    """
    if fits_broadcast(lookup):
        return rows.join(lookup, list(key), how)
    counted = rows if counted is None else counted
    if _broadcast_limit(lookup) <= 0:
        return lookup_join(rows, lookup, key, how, hot_keys(counted, key))
    counts = materialize(
        counted.groupBy(xxhash64(*key).alias("_key_hash")).count(), "counts"
    )
    shuffle_join = partial(
        lookup_join, lookup=lookup, key=key, how=how, hot=_select_hot_keys(counts)
    )
    if (broadcast_subset := _get_broadcastable_subset(lookup, key, counts)) is None:
        return shuffle_join(rows)
    remaining = rows.join(broadcast_subset, list(key), "left_anti")
    return rows.join(broadcast_subset, list(key)).unionByName(shuffle_join(remaining))


def _prefilter_by_lookup(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str]
) -> DataFrame:
    return sift(rows, key, sieve_of(lookup, key))[0]


def distinct_join(rows: DataFrame, lookup: DataFrame, key: Sequence[str]) -> DataFrame:
    """Inner join to a materialized lookup of distinct rows, drop the join key and deduplicate.

    One shuffle by key serves both the deduplication and the join. That would send a hot key to a
    single task and miss duplicates where two keys map to the same values, so those few keys are
    joined first and deduplicated afterwards. Join key types must match on both sides.
    """
    if fits_broadcast(lookup):
        return rows.join(lookup, list(key)).drop(*key).distinct()
    if (is_hot := is_hot_key(key, hot_keys(rows, key))) is None:
        is_hot = lit(False)
    value_cols = [name for name in lookup.columns if name not in key]
    duplicate_values = (
        lookup.groupBy(*value_cols).agg(count("*").alias("_keys")).filter("_keys > 1")
    )
    shared, unshared = sift(lookup, value_cols, sieve_of(duplicate_values, value_cols))

    hot_or_shared = materialize(
        shared.unionByName(unshared.filter(is_hot)), "hot-or-shared"
    )
    prejoined = (
        partial_broadcast_join(
            _prefilter_by_lookup(rows, hot_or_shared, key), hot_or_shared, key
        )
        .drop(*key)
        .distinct()
    )

    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, (rows.count() + lookup.count()) // ROWS_PER_TASK + 1
    )
    remaining = _prefilter_by_lookup(rows.filter(~is_hot), unshared, key).repartition(
        num_partitions, *key
    )
    return (
        remaining.distinct().join(unshared, list(key)).drop(*key).unionByName(prejoined)
    )


def chain_lookup_joins(
    rows: DataFrame, lookups: Mapping[tuple[str, ...], DataFrame], how: str = "inner"
) -> DataFrame:
    """Apply ``lookup_join`` for each entry in ``lookups``, which maps join keys to lookup tables.

    Hot keys are always counted on the original input, so counting never recomputes a join.
    """
    joined = rows
    for key, lookup in lookups.items():
        hot = None if fits_broadcast(lookup) else hot_keys(rows, key)
        joined = lookup_join(joined, lookup, key, how, hot)
    return joined


def prepare_lookup_join(
    rows: DataFrame, key: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable inner ``lookup_join`` bound to ``rows``, with its hot keys precomputed."""
    hot = hot_keys(rows, key)
    if hot.isEmpty():
        return lambda lookup: rows.join(lookup, list(key))
    return partial(lookup_join, rows, key=key, hot=materialize(hot, "hot-keys"))
