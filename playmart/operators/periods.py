"""Filters that restrict a month-partitioned table to the period affected by a batch.

The period is collected to the driver and applied as a few literal predicates. Spark prunes other
months' partitions before opening any file and skips other days' row groups using their statistics,
so the cost of a load does not grow with the table's history.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    lit,
    sequence,
    transform,
    unix_date,
)

from playmart.functions.conditions import any_of, present
from playmart.functions.times import DAY_MS, floor_div, ms_to_timestamp, month_parts

# Keeps the predicate small. Above this limit, the ranges with the smallest gaps are merged.
MAX_RANGES = 16


def _month_no(year: Column, month: Column) -> Column:
    return year * 12 + month


@dataclass(frozen=True)
class Period:
    """The UTC months and epoch-millisecond ranges that cover a set of rows."""

    month_nos: tuple[int, ...]
    ranges: tuple[tuple[int, int], ...]

    @property
    def first_ms(self) -> int:
        """The start of the first range, in epoch milliseconds."""
        return self.ranges[0][0]

    @property
    def last_ms(self) -> int:
        """The end of the last range, in epoch milliseconds."""
        return self.ranges[-1][1]

    def in_months(self) -> Column:
        """Return a partition filter on ``year`` and ``month`` for this period."""
        return _month_no(col("year"), col("month")).isin(*self.month_nos)

    def covers(self, ms_col: str) -> Column:
        """Return ``in_months`` combined with a check that ``ms_col`` is in one of the ranges."""
        return self.in_months() & any_of(
            col(ms_col).between(*bounds) for bounds in self.ranges
        )

    def covers_instant(self, ts_col: str, step_ms: int = 1) -> Column:
        """Return the ``covers`` predicate for a timestamp column floored to ``step_ms``."""
        ts_ranges = (
            [ms_to_timestamp(lit(ms - ms % step_ms)) for ms in bounds]
            for bounds in self.ranges
        )
        return self.in_months() & any_of(
            col(ts_col).between(*bounds) for bounds in ts_ranges
        )


def get_affected_period(df: DataFrame, margin_ms: int = 0) -> Period:
    """Return the period covering each day's ``ts`` range, padded by ``margin_ms``.

    The margin must be shorter than a month.
    """
    start_ms = F.min("ts") - margin_ms
    end_ms = F.max("ts") + margin_ms
    by_day = df.filter(present("ts")).groupBy(floor_div("ts", DAY_MS))
    bounds_df = by_day.agg(
        *(_month_no(**month_parts(ms)) for ms in (start_ms, end_ms)), start_ms, end_ms
    )
    if not (daily_bounds := sorted(bounds_df.collect())):
        return Period((), ((0, 0),))
    _, *month_nos, starts, ends = zip(*daily_bounds)
    indices_by_gap = sorted(
        range(1, len(daily_bounds)), key=lambda i: ends[i - 1] - starts[i]
    )
    split_indices = [0, *sorted(indices_by_gap[: MAX_RANGES - 1]), len(daily_bounds)]
    ranges = tuple(
        (starts[start], ends[stop - 1]) for start, stop in pairwise(split_indices)
    )
    return Period(tuple(sorted(set().union(*month_nos))), ranges)


def build_date_spine(df: DataFrame, date_col: str, step_days: int = 1) -> DataFrame:
    """Generate a date every ``step_days`` from the minimum to the maximum of ``date_col``."""
    epoch_day = unix_date(date_col)
    epoch_days = sequence(F.min(epoch_day), F.max(epoch_day), lit(step_days))
    dates = df.agg(
        transform(epoch_days, lambda day: date_from_unix_date(day)).alias("dates")
    )
    return dates.select(explode("dates").alias(date_col))
