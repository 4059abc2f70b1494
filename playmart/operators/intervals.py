"""Overlap detection for time spans, using a sweep line instead of a self-join."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, greatest, least, struct, when

from playmart.operators.ranking import top_per_group
from playmart.operators.scans import BLOCK, with_range_blocks


def _with_running_max_ends(df: DataFrame, label: str, window: WindowSpec) -> DataFrame:
    """Add ``_standings``: the top two ``_reach`` values with distinct labels among preceding rows.

    ``leader`` holds the running maximum and its label. When a row's label differs from the
    leader's, the smaller of their two values is a runner-up candidate. The largest candidate,
    ``next``, is the maximum over all labels other than the leader's.
    """
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    entry = struct(col("_reach").alias("reach"), col(label).alias("label"))
    candidate = when(
        col("_leader.label") != col(label), least("_leader.reach", "_reach")
    )
    with_max = df.withColumn("_leader", F.max(entry).over(preceding))
    runner_up = F.max(candidate).over(preceding)
    max_ends = struct(col("_leader").alias("leader"), runner_up.alias("next"))
    return with_max.withColumn("_standings", max_ends).drop("_leader")


def _other_label_max_end(max_ends_col: str, label: str) -> Column:
    max_entry = col(max_ends_col)["leader"]
    return when(max_entry["label"] != col(label), max_entry["reach"]).otherwise(
        col(max_ends_col)["next"]
    )


def with_first_conflict(
    spans: DataFrame, group: str, span_id: str, label: str
) -> DataFrame:
    """Add ``clash_at``: when a span first overlaps one in the same group with a different label.

    Spans run from ``started`` to ``ended``, both inclusive. In start order, a span conflicts at its
    own start if an earlier span with a different label is still open, or else when the next such
    span starts, if they overlap. Both cases are computed per block to support groups of any size.
    """
    blocked = with_range_blocks(spans, [group, "started", span_id])

    def sweep(
        df: DataFrame, endpoint: Column, direction: Callable, output_col: str
    ) -> DataFrame:
        max_by_label = blocked.groupBy(group, BLOCK, label).agg(
            F.max(endpoint).alias("_reach")
        )
        top_two = top_per_group(
            max_by_label, [group, BLOCK], [desc("_reach"), label], 2
        )
        summary_window = Window.partitionBy(group).orderBy(direction(BLOCK), "position")
        carry_in = (
            _with_running_max_ends(top_two, label, summary_window)
            .filter((col("position") == 1) & col("_standings.leader").isNotNull())
            .select(group, BLOCK, col("_standings").alias("_carried"))
        )
        block_window = Window.partitionBy(group, BLOCK).orderBy(
            direction("started"), direction(span_id)
        )
        joined = df.withColumn("_reach", endpoint).join(
            carry_in, [group, BLOCK], "left"
        )
        other_max = greatest(
            _other_label_max_end("_standings", label),
            _other_label_max_end("_carried", label),
        )
        return _with_running_max_ends(joined, label, block_window).select(
            *df.columns, other_max.alias(output_col)
        )

    with_bounds = sweep(blocked, col("ended"), asc, "_earlier_end")
    with_bounds = sweep(with_bounds, -col("started"), desc, "_minus_later_start")
    next_start = -col("_minus_later_start")
    conflict_at = when(col("_earlier_end") >= col("started"), col("started")).when(
        next_start <= col("ended"), next_start
    )
    return with_bounds.select(*spans.columns, conflict_at.alias("clash_at"))


def with_chain_start(spans: DataFrame, group: Sequence[str], max_gap: int) -> DataFrame:
    """Add ``chain_start``, shared by consecutive spans at most ``max_gap`` apart (gaps and islands).

    Each group is sorted in one task, so pre-aggregate it to a few spans per ``max_gap`` interval.
    """
    window = Window.partitionBy(*group).orderBy("started", "ended")
    previous_max_end = F.max("ended").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_chain_start = previous_max_end.isNull() | (
        col("started") - previous_max_end > max_gap
    )
    with_starts = spans.withColumn("chain_start", when(is_chain_start, col("started")))
    return with_starts.withColumn("chain_start", F.max("chain_start").over(window))
