"""Parquet and CSV sinks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from playmart.functions.csv_text import RFC_4180
from playmart.session import WRITE_SETTINGS, default_settings

# Multiline CSV files are not splittable (each is read by a single task), so keep them small.
RECORDS_PER_CSV_FILE = 1_000_000


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
    **options: str,
) -> None:
    """Write a DataFrame as Parquet. By default, fail if the path already exists."""
    with default_settings(rows.sparkSession, WRITE_SETTINGS):
        rows.write.options(**options).parquet(path, mode, list(partition_by) or None)


def overwrite(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite an entire Parquet table, regardless of the session's partition overwrite mode."""
    write_parquet(
        rows, path, partition_by, "overwrite", partitionOverwriteMode="static"
    )


def overwrite_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the partitions present in ``rows``, leaving all other files unchanged."""
    write_parquet(
        rows, path, partition_by, "overwrite", partitionOverwriteMode="dynamic"
    )


def save(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite a Parquet table and read it back with the same column order and types."""
    overwrite(rows, path, partition_by)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def overwrite_quoted_csv(rows: DataFrame, path: str) -> None:
    """Overwrite a directory with UTF-8 CSV files that have a header and all fields quoted."""
    writer = rows.write.mode("overwrite").option(
        "maxRecordsPerFile", RECORDS_PER_CSV_FILE
    )
    writer.options(**RFC_4180).csv(path, header=True, quoteAll=True, lineSep="\n")
