"""Audience growth and retention reports.

Plays are first deduplicated to one row per user and day or week. Window partition sizes are
therefore bounded by the date range, regardless of how many plays a single account has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    least,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from playmart.functions.conditions import present
from playmart.functions.times import utc_date, week_start
from playmart.operators.events import user_plays
from playmart.sources.tables import read_log

ACTIVE_SPANS = (1, 7, 28)


def get_listening_days(log: DataFrame) -> DataFrame:
    """Return one row per user and UTC ``day`` with at least one play."""
    return user_plays(log).select("user_id", utc_date("ts").alias("day")).distinct()


def count_active_listeners(log: DataFrame) -> DataFrame:
    """Count exact rolling 1-, 7- and 28-day active listeners for every day with a play.

    On any date a user is counted once, by their latest listening day. User-days are aggregated by
    how long they remain the latest, so only that small aggregate is exploded across dates.
    """
    next_day = lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    days_as_latest = least(datediff(next_day, "day"), lit(max(ACTIVE_SPANS)))
    intervals = get_listening_days(log).select("day", days_as_latest.alias("lasts"))
    counts_by_age = (
        intervals.groupBy("day", "lasts")
        .count()
        .withColumn("age", explode(sequence(lit(0), col("lasts") - 1)))
    )
    rolling_counts = counts_by_age.groupBy(
        date_add("day", "age").alias("play_date")
    ).agg(
        *(
            F.sum(when(col("age") < span, col("count"))).alias(f"listeners_{span}d")
            for span in ACTIVE_SPANS
        )
    )
    stickiness = col("listeners_1d") / col("listeners_28d")
    return rolling_counts.filter(present("listeners_1d")).withColumn(
        "stickiness", stickiness
    )


def measure_retention(log: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of users grouped by the week of their first play."""
    user_weeks = (
        user_plays(log).select("user_id", week_start("ts").alias("week")).distinct()
    )
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    cohort_activity = (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_week", weeks_since)
        .agg(count("*").alias("active_users"))
    )
    # Every member is active in the cohort's first week, so the maximum count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    retention = (col("active_users") / cohort_size).alias("retention")
    return cohort_activity.select(
        "cohort_week",
        "weeks_since",
        cohort_size.alias("cohort_size"),
        "active_users",
        retention,
    )


def split_artist_audiences(log: DataFrame) -> DataFrame:
    """Count each artist's total, new, returning and cumulative listeners per week."""
    listener_weeks = (
        user_plays(log)
        .filter(present("artist"))
        .select("artist", "user_id", week_start("ts").alias("week_start"))
        .distinct()
    )
    first_week = F.min("week_start").over(Window.partitionBy("artist", "user_id"))
    weekly_counts = (
        listener_weeks.withColumn("is_new", col("week_start") == first_week)
        .groupBy("artist", "week_start")
        .agg(
            count("*").alias("listeners"),
            count_if("is_new").alias("new_listeners"),
            count_if(~col("is_new")).alias("returning_listeners"),
        )
    )
    running_total = F.sum("new_listeners").over(
        Window.partitionBy("artist").orderBy("week_start")
    )
    return weekly_counts.withColumn("listeners_to_date", running_total)


def find_streaks(log: DataFrame) -> DataFrame:
    """Return each user's number of daily listening streaks, longest streak and current streak.

    A streak is current if it includes the latest day with a play by any user.
    """
    user_days = get_listening_days(log)
    latest_day = user_plays(log).agg(utc_date(F.max("ts"))).scalar()
    row_number = F.row_number().over(Window.partitionBy("user_id").orderBy("day"))
    streaks = (
        user_days.withColumn("streak", date_sub("day", row_number))
        .groupBy("user_id", "streak")
        .agg(F.min("day").alias("first"), F.max("day").alias("last"))
        .withColumn("days", datediff("last", "first") + 1)
        .withColumn(
            "current", when(col("last") == latest_day, col("days")).otherwise(0)
        )
    )
    return streaks.groupBy("user_id").agg(
        count("*").cast("int").alias("streaks"),
        F.max("days").alias("longest_days"),
        min_by("first", struct(-col("days"), "first")).alias("longest_start"),
        F.max("current").alias("current_days"),
    )


def rolling_active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 1-, 7- and 28-day active listener counts per day."""
    return count_active_listeners(read_log(spark, data_dir))


def weekly_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each week's new listeners who are active in each later week."""
    return measure_retention(read_log(spark, data_dir))


def artist_new_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's weekly audience, split into new and returning listeners."""
    return split_artist_audiences(read_log(spark, data_dir))


def listening_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's longest and current streak of consecutive listening days."""
    return find_streaks(read_log(spark, data_dir))
