"""Top-N queries and row numbering without sorting a whole table or group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
)

from playmart.operators.joins import lookup_join
from playmart.sources.scratch import materialize


def top_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with their 1-based ``position``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark applies the
    limit in each task before the shuffle, so a large group is never sent to one task in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("position", row_number).filter(col("position") <= n)


def top_overall(df: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows in ascending ``order`` with their 1-based ``position``."""
    keyed = df.select(struct(*order).alias("order"), struct(*df.columns).alias("row"))
    top_rows = keyed.orderBy("order").limit(n)
    collected = top_rows.agg(
        sort_array(collect_list(struct("order", "row"))).alias("entries")
    )
    ranked = collected.select(posexplode("entries").alias("index", "entry"))
    return ranked.select("entry.row.*", (col("index") + 1).alias("position"))


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    output_col: str,
    start: int = 0,
    group: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive row numbers from ``start``, following ``order``, which must be unique.

    If ``group`` is given, numbering restarts for each group. Group columns must not be null.

    Each range partition is sorted and numbered by its own task, then materialized so that a retry
    cannot change the boundaries. Only a group's per-partition counts are combined in a single task.
    """
    partitioned = df.repartitionByRange(*group, *order).sortWithinPartitions(
        *group, *order
    )
    id_cols = {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
    numbered = materialize(partitioned.withColumns(id_cols), "numbered")

    range_key = [*group, "_range"]
    range_stats = numbered.groupBy(*range_key).agg(
        count("*").alias("size"), F.min("_serial").alias("low")
    )
    rows_before = F.sum("size").over(
        Window.partitionBy(*group).orderBy("_range")
    ) - col("size")
    offsets = range_stats.select(
        *range_key, (rows_before + start - col("low")).alias("_offset")
    )
    joined = lookup_join(numbered, materialize(offsets, "offsets"), range_key)
    return joined.select(
        *df.columns, (col("_serial") + col("_offset")).alias(output_col)
    )
