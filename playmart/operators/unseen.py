"""Filters that make loads idempotent by dropping incoming rows already in the target table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct

from playmart.operators.dedup import first_per_key
from playmart.operators.joins import fits_broadcast
from playmart.operators.sieves import sieve_of, with_marks


def filter_new_keys(
    incoming: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return rows whose key is not in ``existing``. Keys must be unique and non-null on each side."""
    return incoming.join(existing.select(*key), list(key), "left_anti").select(
        *incoming.columns
    )


def filter_new_arrivals(
    incoming: DataFrame, existing: DataFrame, sequence_col: str = "arrival_no"
) -> DataFrame:
    """Return rows whose arrival sequence number is not in ``existing``.

    Sequence numbers increase between batches, so a large table's statistics usually show that it
    has none in the batch's range, in which case the join is skipped.
    """
    if not fits_broadcast(existing):
        min_seq, max_seq = incoming.agg(
            F.min(sequence_col), F.max(sequence_col)
        ).first()
        existing = existing.filter(col(sequence_col).between(min_seq, max_seq))
        if existing.isEmpty():
            return incoming
    return filter_new_keys(incoming, existing, [sequence_col])


def filter_new_rows(
    incoming: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return all rows whose key is not in ``existing``, using a null-safe anti join.

    Keys may repeat on both sides but are nearly unique, so hot key detection is skipped. The
    existing keys are deduplicated, which lets Spark handle skew on the incoming side itself.
    """
    key_struct = struct(*key).alias("_key")
    existing_keys = existing.select(*key).distinct().select(key_struct)
    return (
        incoming.select("*", key_struct)
        .join(existing_keys, "_key", "left_anti")
        .drop("_key")
    )


def _union_stored_keys(
    incoming: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    existing_keys = existing.select(*key).withColumn("_is_new", lit(False))
    return incoming.withColumn("_is_new", lit(True)).unionByName(
        existing_keys, allowMissingColumns=True
    )


def deduplicate_new_rows(
    incoming: DataFrame,
    existing: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str] = ("arrival_no",),
) -> DataFrame:
    """Return the first row by ``order`` for each key not in ``existing``. Nulls compare equal.

    Existing keys are unioned with the incoming rows and always sort first, so a single shuffle
    removes both duplicates and previously loaded keys.
    """
    combined = _union_stored_keys(incoming, existing, key)
    return (
        first_per_key(combined, key, ["_is_new", *order])
        .filter("_is_new")
        .drop("_is_new")
    )


def deduplicate_new_wide_rows(
    incoming: DataFrame,
    existing: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str] = ("arrival_no",),
) -> DataFrame:
    """Deduplicate like ``deduplicate_new_rows``, optimised for rows much wider than their key.

    Keys are counted first. Rows with a new, unique key are kept and rows with an existing key are
    dropped map-side, so only potential duplicates are shuffled.
    """
    if fits_broadcast(incoming):
        return deduplicate_new_rows(incoming, existing, key, order)
    combined = _union_stored_keys(incoming, existing, key)
    new_count = col("_new")
    existing_count = col("_known")
    counts = combined.groupBy(*key).agg(
        count_if("_is_new").alias("_new"), count_if(~col("_is_new")).alias("_known")
    )
    key_filter = sieve_of(
        counts.filter(new_count > 0),
        key,
        _unstored=existing_count == 0,
        _contested=new_count + existing_count > 1,
    )
    flagged = with_marks(combined, key, key_filter).filter("_unstored")
    deduplicated = first_per_key(flagged.filter("_contested"), key, ["_is_new", *order])
    unique_rows = flagged.filter("NOT _contested").unionByName(deduplicated)
    return unique_rows.filter("_is_new").select(*incoming.columns)
