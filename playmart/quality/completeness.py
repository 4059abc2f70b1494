"""Completeness checks: missing events, late arrivals and reconciliation of the two feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, lit, struct, when

from playmart.functions.conditions import present
from playmart.functions.text import empty_as_null, parse_id, parse_item
from playmart.functions.times import utc_date
from playmart.operators.events import EVENT_KEY, scan_sessions, session_events
from playmart.operators.scans import lag
from playmart.sources.tables import read_log, read_table

COMPARED_FIELDS = ("user_id", "page", "artist", "song")


def find_item_gaps(log: DataFrame) -> DataFrame:
    """Return the ranges of missing item numbers in each session, between 0 and its maximum."""
    item = col("item_in_session")
    items = (
        log.filter(present("session_id") & (item >= 0)).select(*EVENT_KEY).distinct()
    )
    expected = coalesce(col("item_before") + 1, lit(0))
    return (
        scan_sessions(items, item_before=lag(item))
        .filter(item > expected)
        .select(
            "session_id",
            expected.alias("first_missing"),
            (item - 1).alias("last_missing"),
            (item - expected).alias("missing_items"),
        )
    )


def profile_delays(log: DataFrame) -> DataFrame:
    """Count events by event date and days to first delivery, with each date's cumulative share."""
    dedup_key = (*EVENT_KEY, "ts")
    events = (
        log.filter(present(*dedup_key))
        .groupBy(*dedup_key)
        .agg(F.min("file_date").alias("delivered"))
    )
    event_date = utc_date("ts")
    delays = events.groupBy(
        event_date.alias("event_date"),
        datediff("delivered", event_date).alias("delay_days"),
    ).agg(count("*").alias("events"))
    window = Window.partitionBy("event_date")
    cumulative_share = F.sum("events").over(window.orderBy("delay_days")) / F.sum(
        "events"
    ).over(window)
    return delays.withColumn("complete_share", cumulative_share)


def reconcile_feeds(log: DataFrame, export: DataFrame) -> DataFrame:
    """Return one row per event in the JSON log or the CSV export, flagging mismatches.

    The log's values take precedence. Timestamps come only from the log, because the export's have
    just six digits of precision.
    """
    fields = struct(*(empty_as_null(name).alias(name) for name in COMPARED_FIELDS))
    parsed_export = export.withColumns(
        {
            "session_id": parse_id("session_id"),
            "item_in_session": parse_item("item_in_session"),
        }
    )
    json_events = session_events(log.withColumn("json", fields), "json", "ts")
    csv_events = session_events(parsed_export.withColumn("csv", fields), "csv")
    in_both = present("json", "csv")
    return json_events.join(csv_events, list(EVENT_KEY), "full").select(
        *EVENT_KEY,
        when(in_both, "both")
        .when(present("json"), "json")
        .otherwise("csv")
        .alias("found_in"),
        *(coalesce("json", "csv")[name].alias(name) for name in COMPARED_FIELDS),
        "ts",
        when(in_both, col("json") != col("csv")).alias("differs"),
    )


def session_item_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing events, detected as gaps in each session's item numbers."""
    return find_item_gaps(read_log(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's completeness after each delivery, to size the reload lookback window."""
    return profile_delays(read_log(spark, data_dir))


def log_feeds_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the JSON log and the CSV export into one event history, flagging mismatches."""
    return reconcile_feeds(
        read_log(spark, data_dir), read_table(spark, data_dir, "event_export")
    )
