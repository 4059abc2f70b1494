"""Usage reports: activity by hour of week, peak concurrency and device platforms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
)

from playmart.functions.conditions import FREE, PAID, at_level, is_play, present
from playmart.functions.text import empty_as_null, platform
from playmart.functions.times import (
    HOUR_MS,
    SECOND_MS,
    floor_div,
    floor_to,
    ms_to_timestamp,
    utc_hour,
    week_start,
    weekday,
)
from playmart.operators.events import EVENT_KEY, timed_plays
from playmart.sources.tables import read_log

MAX_PLAY_SECONDS = 86_400
MIN_ERROR_STATUS = 400


def count_by_hour_of_week(log: DataFrame) -> DataFrame:
    """Count plays by level and distinct listeners for all 168 UTC hours of the week. Monday is 0."""
    counts = (
        timed_plays(log)
        .groupBy(weekday("ts").alias("weekday"), utc_hour("ts").alias("hour"))
        .agg(
            count_if(at_level(FREE)).alias("free_plays"),
            count_if(at_level(PAID)).alias("paid_plays"),
            count_if(~at_level(FREE, PAID)).alias("other_plays"),
            count_distinct(empty_as_null("user_id")).alias("listeners"),
        )
    )
    hour_spine = log.sparkSession.range(0, 7 * 24, numPartitions=1).select(
        floor_div("id", 24).cast("int").alias("weekday"),
        pmod("id", lit(24)).cast("int").alias("hour"),
    )
    return hour_spine.join(counts, ["weekday", "hour"], "left").fillna(0)


def find_hourly_peaks(log: DataFrame) -> DataFrame:
    """Compute plays started and peak concurrency per hour, measured at play start times.

    Plays that cross an hour boundary are split there, so the sweep line can process each hour
    independently, over at most one row per millisecond.
    """
    plays = (
        timed_plays(log)
        .filter(col("length").between(1, MAX_PLAY_SECONDS))
        .groupBy(*EVENT_KEY, "ts")
        .agg((col("ts") + floor(F.max("length")) * SECOND_MS).alias("end"))
    )
    hours = sequence(floor_to("ts", HOUR_MS), floor_to("end", HOUR_MS), lit(HOUR_MS))
    deltas = plays.select("ts", "end", explode(hours).alias("hour")).selectExpr(
        "hour",
        "stack(2, greatest(ts, hour), 1, int(ts >= hour), end, -1, 0) AS (at, change, starts)",
    )
    net_deltas = (
        deltas.filter(col("at") < col("hour") + HOUR_MS)
        .groupBy("hour", "at")
        .agg(F.sum("change").alias("change"), F.sum("starts").alias("starts"))
    )
    concurrency = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    peaks = (
        net_deltas.withColumn("load", concurrency)
        .filter(col("starts") > 0)
        .groupBy("hour")
        .agg(
            F.sum("starts").alias("plays_started"),
            F.max("load").alias("peak"),
            min_by("at", struct(-col("load"), "at")).alias("at"),
        )
    )
    return peaks.select(
        ms_to_timestamp("hour").alias("hour_start"),
        "plays_started",
        "peak",
        ms_to_timestamp("at").alias("peak_at"),
    )


def count_by_platform(log: DataFrame) -> DataFrame:
    """Compute weekly events, plays, distinct users and request error rate per device platform."""
    return (
        log.filter(present("ts"))
        .groupBy(
            week_start("ts").alias("week_start"),
            platform("user_agent").alias("platform"),
        )
        .agg(
            count("*").alias("events"),
            count_if(is_play()).alias("plays"),
            count_distinct(empty_as_null("user_id")).alias("users"),
            (count_if(col("status") >= MIN_ERROR_STATUS) / count("*")).alias(
                "error_rate"
            ),
        )
    )


def listening_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report free plays, paid plays and listeners for each hour of the week."""
    return count_by_hour_of_week(read_log(spark, data_dir))


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report peak concurrent plays per hour, for capacity planning."""
    return find_hourly_peaks(read_log(spark, data_dir))


def platform_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly usage and error rate per device platform."""
    return count_by_platform(read_log(spark, data_dir))
