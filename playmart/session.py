"""SparkSession setup for the CLI. Every job can also run in a caller-provided session."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Defaults for the library's Parquet writes, applied unless the session sets them explicitly.
WRITE_SETTINGS = {
    # Unlike INT96, this encoding has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Each task writes to only a few month partitions; one writer per partition avoids a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}
# None of these settings affects query results.
SETTINGS = {
    **WRITE_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Only affects how timestamps are displayed: date parts are always computed in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Each song file holds one record, so pack many files into each task.
    "spark.sql.files.openCostInBytes": "1m",
    # Micro-batches and iterative algorithms repeatedly generate the same code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Number of active default_settings contexts using each (session, setting) pair.
_settings_ref_counts = Counter()
_settings_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("playmart").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_width(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that the session has not set explicitly.

    Contexts may overlap across threads. The last one to exit restores the original configuration.
    """
    with _settings_lock:
        applied_keys = [
            key
            for key in settings
            if _settings_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            _settings_ref_counts[spark, key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _settings_lock:
            for key in applied_keys:
                _settings_ref_counts[spark, key] -= 1
                if not _settings_ref_counts[spark, key]:
                    del _settings_ref_counts[spark, key]
                    spark.conf.unset(key)
