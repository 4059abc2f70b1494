"""The time dimension and sequential songplay ids, both derived from play timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_millis

from playmart.functions.times import WeekdayNumbering, ms_to_timestamp, weekday
from playmart.operators.dimensions import build_time_dimension
from playmart.operators.events import EVENT_KEY, timed_plays, user_plays
from playmart.operators.ranking import number_rows
from playmart.schemas import BY_MONTH
from playmart.sources.scratch import scratch_path
from playmart.sources.sinks import save
from playmart.sources.tables import read_log


def play_instants(log: DataFrame) -> DataFrame:
    """Return one row per play timestamp, with the weekday numberings of all three star schemas."""
    epoch_ms = unix_millis("start_time")
    return (
        build_time_dimension(timed_plays(log), WeekdayNumbering.MONDAY_0)
        .withColumn("weekday_sun0", weekday(epoch_ms, WeekdayNumbering.SUNDAY_0))
        .withColumn("weekday_sun1", weekday(epoch_ms, WeekdayNumbering.SUNDAY_1))
    )


def assign_songplay_ids(log: DataFrame) -> DataFrame:
    """Assign each play a deterministic, zero-based ``songplay_id`` in event-time order."""
    sort_cols = ["ts", "user_id", *EVENT_KEY, "arrival_no"]
    numbered = number_rows(user_plays(log).select(*sort_cols), sort_cols, "songplay_id")
    start_time = ms_to_timestamp("ts").alias("start_time")
    return numbered.select(
        "arrival_no", "songplay_id", start_time, "user_id", *EVENT_KEY
    )


def time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the time dimension of all play timestamps, partitioned by month."""
    return save(
        play_instants(read_log(spark, data_dir)), scratch_path(spark, "time"), BY_MONTH
    )


def songplay_dense_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all plays with deterministic, gapless, zero-based surrogate keys in time order."""
    return assign_songplay_ids(read_log(spark, data_dir))
