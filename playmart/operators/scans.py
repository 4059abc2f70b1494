"""Skew-aware window calculations over groups of any size.

A window partitioned by user or session sorts each group in one task, which is a bottleneck for hot
keys. ``scan_groups`` splits those groups into blocks and produces the same results: it applies the
window within each block, applies it again over one summary row per block, and combines the two.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from playmart.functions.times import as_column
from playmart.operators.joins import is_hot_key, hot_keys
from playmart.sources.scratch import materialize

BLOCK = "_block"


@dataclass(frozen=True)
class Measure:
    """A window calculation, split into three steps so that it works across block boundaries."""

    summarise: Callable[[Column], Column]
    """Aggregates one block, given the sort key of its rows."""
    carry: Callable[[Column, WindowSpec], Column]
    """Computes a block's carry-in value from the summaries of the group's other blocks."""
    finish: Callable[[Column, WindowSpec], Column]
    """Computes a row's result from the carry-in value and the window over its own block."""


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _offset_measure(
    value: Column | str, boundary_agg: Callable, offset_fn: Callable
) -> Measure:
    # The struct distinguishes an adjacent row with a null value from no adjacent row in the block.
    wrapped = struct(as_column(value).alias("value"))
    return Measure(
        summarise=lambda order: boundary_agg(wrapped, order),
        carry=lambda summary, window: offset_fn(summary).over(window),
        finish=lambda carry_in, rows: coalesce(offset_fn(wrapped).over(rows), carry_in)[
            "value"
        ],
    )


def lag(value: Column | str) -> Measure:
    """Return a measure for the previous row's value, or null for the group's first row."""
    return _offset_measure(value, max_by, F.lag)


def lead(value: Column | str) -> Measure:
    """Return a measure for the next row's value, or null for the group's last row."""
    return _offset_measure(value, min_by, F.lead)


def exclusive_running_sum(value: Column | str) -> Measure:
    """Return a measure for the sum over all preceding rows, or 0 for the group's first row."""
    return Measure(
        summarise=lambda order: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        finish=lambda carry_in, rows: (
            zeroifnull(carry_in) + zeroifnull(F.sum(value).over(_preceding_frame(rows)))
        ),
    )


def position() -> Measure:
    """Return a measure for the 1-based row number within the group."""
    return Measure(
        summarise=lambda order: count("*"),
        carry=lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        finish=lambda carry_in, rows: coalesce(carry_in, lit(0))
        + row_number().over(rows),
    )


def forward_fill(value: Column | str) -> Measure:
    """Return a measure for the group's last non-null value, up to and including the current row."""
    column = as_column(value)
    return Measure(
        summarise=lambda order: max_by(column, when(column.isNotNull(), order)),
        carry=lambda summary, window: last(summary, True).over(
            _preceding_frame(window)
        ),
        finish=lambda carry_in, rows: coalesce(
            last(column, True).over(_cumulative_frame(rows)), carry_in
        ),
    )


def with_range_blocks(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows by ``order`` into similarly sized blocks and add a ``BLOCK`` id.

    Spark picks range boundaries by sampling, so the result is materialized to keep the blocks
    stable across later reads and retries.
    """
    partitioned = rows.repartitionByRange(*order).withColumn(
        BLOCK, spark_partition_id()
    )
    return materialize(partitioned, "blocks")


def scan_in_blocks(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], **measures: Measure
) -> DataFrame:
    """Compute measures like ``scan_groups``, but split every group into blocks.

    An empty ``group`` treats the whole table as one group.
    """
    blocked = with_range_blocks(rows, [*group, *order])
    summaries = blocked.groupBy(*group, BLOCK).agg(
        *(
            measure.summarise(struct(*order)).alias(name)
            for name, measure in measures.items()
        )
    )
    summary_window = Window.partitionBy(*group).orderBy(BLOCK)
    carry_in = summaries.select(
        *group,
        BLOCK,
        *(
            m.carry(col(name), summary_window).alias(f"_carried_{name}")
            for name, m in measures.items()
        ),
    )
    block_window = Window.partitionBy(*group, BLOCK).orderBy(*order)
    return blocked.join(carry_in, [*group, BLOCK]).select(
        *rows.columns,
        *(
            m.finish(col(f"_carried_{name}"), block_window).alias(name)
            for name, m in measures.items()
        ),
    )


def scan_groups(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    hot: DataFrame | None = None,
    **measures: Measure,
) -> DataFrame:
    """Add one column per measure, computed over each group in ascending ``order``.

    ``group`` columns must not be null and ``order`` must be unique within a group. Pass the groups'
    ``hot_keys`` as ``hot`` if they can be found more cheaply than by counting all the rows.
    """
    group_window = Window.partitionBy(*group).orderBy(*order)
    window_exprs = {
        name: measure.finish(lit(None), group_window)
        for name, measure in measures.items()
    }
    is_hot = is_hot_key(group, hot_keys(rows, group) if hot is None else hot)
    if is_hot is None:
        return rows.withColumns(window_exprs)
    hot_results = scan_in_blocks(rows.filter(is_hot), group, order, **measures)
    return rows.filter(~is_hot).withColumns(window_exprs).unionByName(hot_results)
