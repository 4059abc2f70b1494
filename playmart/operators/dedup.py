"""Deduplication by key.

Spark applies a filter on ``row_number`` within each task before the shuffle, so even a heavily
duplicated key shuffles only one row per task. This is as robust to skew as ``min_by``, and faster
on wide rows because they are not copied in and out of an aggregation buffer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str] = ("arrival_no",)
) -> DataFrame:
    """Return the first row by ``order`` for each key. Null keys are treated as equal."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn("_turn", row_number).filter(col("_turn") == 1).drop("_turn")


def last_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str] = ("arrival_no",)
) -> DataFrame:
    """Return the last row by ``order`` for each key. Null keys are treated as equal."""
    return first_per_key(df, key, [desc(column) for column in order])
