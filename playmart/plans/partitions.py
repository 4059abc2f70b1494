"""Maintain log tables that are partitioned by event time but receive data out of order."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from playmart.functions.times import month_parts, utc_date
from playmart.operators.events import timed_plays
from playmart.operators.joins import fits_broadcast
from playmart.operators.periods import get_affected_period
from playmart.operators.sieves import sieve_of, sift
from playmart.operators.unseen import filter_new_arrivals
from playmart.schemas import BY_MONTH, EVENT, MONTH, INGEST_METADATA, schema
from playmart.sources import filesystem
from playmart.sources.rewrites import FolderTable
from playmart.sources.scratch import materialize, scratch_path
from playmart.sources.sinks import save
from playmart.sources.tables import read_log

logger = logging.getLogger(__name__)

MONTHLY_PLAYS = schema(INGEST_METADATA, EVENT, MONTH)


def _deduplicate_events(log: DataFrame) -> DataFrame:
    """Deduplicate events. To save memory on large logs, only compare rows whose hash may repeat."""
    aggregations = F.min("arrival_no").alias("arrival_no"), count("*").alias("copies")
    if fits_broadcast(log):
        return log.groupBy(*EVENT.names).agg(*aggregations)
    hashed = log.withColumn("digest", xxhash64(*EVENT.names))
    duplicate_hashes = hashed.groupBy("digest").count().filter("count > 1")
    possible_duplicates, unique = sift(
        hashed, ["digest"], sieve_of(duplicate_hashes, ["digest"])
    )
    unique_events = unique.select(*EVENT.names, "arrival_no", lit(1).alias("copies"))
    return (
        possible_duplicates.groupBy(*EVENT.names)
        .agg(*aggregations)
        .unionByName(unique_events)
    )


def compact_log(log: DataFrame, path: str) -> DataFrame:
    """Deduplicate events, write them partitioned by event date and return the written table.

    Each event keeps its first arrival number and a count of ``copies``. Undated events are kept.
    """
    event_date = utc_date("ts").alias("event_date")
    events = _deduplicate_events(log).select(
        "arrival_no", event_date, "copies", *EVENT.names
    )
    # Rebalancing writes one file for a small partition and splits a large one across tasks.
    return save(events.hint("rebalance", "event_date"), path, ["event_date"])


def read_monthly_plays(spark: SparkSession, path: str) -> DataFrame:
    """Read the full month-partitioned play table."""
    return spark.read.schema(MONTHLY_PLAYS).parquet(path)


def read_month(spark: SparkSession, path: str, year: int, month: int) -> DataFrame:
    """Read one month of the play table, pruning all other partitions."""
    plays = read_monthly_plays(spark, path)
    return plays.filter((col("year") == year) & (col("month") == month))


def reload_months(batch: DataFrame, path: str) -> None:
    """Add a batch of plays to the table, rewriting only the affected month partitions.

    The load is idempotent, as rows are identified by arrival number. An interrupted load loses no
    existing rows.
    """
    table = FolderTable(batch.sparkSession, path, MONTHLY_PLAYS, BY_MONTH)
    incoming = (
        timed_plays(batch).withColumns(month_parts("ts")).select(*MONTHLY_PLAYS.names)
    )
    if not filesystem.exists(table.spark, path):
        table.overwrite(incoming)
        return
    table.recover()
    existing = table.read().filter(get_affected_period(incoming).in_months())
    table.rewrite(existing.unionByName(filter_new_arrivals(incoming, existing)))


def event_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the daily batches into one deduplicated table partitioned by event date."""
    return compact_log(read_log(spark, data_dir), scratch_path(spark, "compacted-log"))


def month_partition_reload(
    spark: SparkSession, data_dir: str, second_load: dt.date = dt.date(2025, 1, 1)
) -> DataFrame:
    """Return monthly row counts before and after loading files dated ``second_load`` or later.

    A month is flagged as ``rewritten`` if its data files changed.
    """
    log = read_log(spark, data_dir)
    path = scratch_path(spark, "monthly-plays")

    def get_partition_stats(state: str) -> DataFrame:
        files = read_monthly_plays(spark, path).select(*BY_MONTH, "_metadata.file_name")
        return files.groupBy(*BY_MONTH).agg(
            count("*").alias(f"rows_{state}"), F.min("file_name").alias(f"file_{state}")
        )

    reload_months(log.filter(col("file_date") < second_load), path)
    stats_before = materialize(get_partition_stats("before"), "months")
    reload_months(log.filter(col("file_date") >= second_load), path)
    month_plays = read_month(spark, path, second_load.year, second_load.month)
    logger.info("The month of %s now holds %d plays", second_load, month_plays.count())

    is_rewritten = ~col("file_after").eqNullSafe(col("file_before"))
    comparison = (
        get_partition_stats("after")
        .join(stats_before, list(BY_MONTH), "left")
        .fillna({"rows_before": 0})
    )
    return comparison.select(
        *BY_MONTH, "rows_before", "rows_after", is_rewritten.alias("rewritten")
    )
