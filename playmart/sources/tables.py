"""Parquet tables in a data directory: landed source data and a warehouse snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart import schemas
from playmart.schemas import DATE, INT, LONG, TEXT, schema

TABLES = {
    "listen_log": schema(schemas.INGEST_METADATA, schemas.EVENT),
    "song_catalog": schema(schemas.INGEST_METADATA, schemas.SONG_RECORD),
    "event_export": schema(schema(arrival_no=LONG, file_path=TEXT), schemas.CSV_EVENT),
    "log_lines": schema(arrival_no=LONG, file_path=TEXT, raw_text=TEXT),
    "song_files": schema(file_path=TEXT, raw_text=TEXT),
    "csv_lines": schema(arrival_no=LONG, file_path=TEXT, line_no=INT, raw_text=TEXT),
    "stored_songplays": schemas.SONGPLAY,
    "stored_users": schemas.USER,
    "stored_songs": schemas.SONG,
    "stored_artists": schemas.ARTIST,
    "erasure_requests": schema(request_id=LONG, user_id=TEXT, requested_on=DATE),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory using its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw text table with enough partitions to parse it on every core.

    Parsing costs far more than a shuffle, but only tables with too few splits are repartitioned.
    """
    df = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() > parallelism:
        return df
    return df.repartition(parallelism, df.columns[0])


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed event log."""
    return read_table(spark, data_dir, "listen_log")


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed song catalog."""
    return read_table(spark, data_dir, "song_catalog")
