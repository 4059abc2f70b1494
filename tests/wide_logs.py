"""A synthetic log with wide rows that are costly to shuffle, and a catalog too large to broadcast."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit, md5, sha2, when

from playmart.session import default_settings
from playmart.sources.scratch import materialize
from playmart.sources.tables import TABLES
from tests.samples import MONDAY_MS, make_event, make_song_record

PLAYS, SONGS = 6_000, 3_000
# Lower bound on the size of one full shuffle of the log: each play holds 1,024 random characters.
LOG_BYTES = PLAYS * 1_000


def hash_padding(seed: Column | str, num_digests: int = 8) -> Column:
    return concat(
        *(sha2(concat_ws("-", seed, lit(n)), 512) for n in range(num_digests))
    )


def _rows(
    spark: SparkSession, name: str, size: int, defaults: dict, **overrides: Column
) -> DataFrame:
    values = {key: lit(value) for key, value in defaults.items()} | {
        "arrival_no": col("id")
    }
    columns = (
        (values | overrides)[f.name].cast(f.dataType).alias(f.name)
        for f in TABLES[name]
    )
    return materialize(spark.range(0, size, numPartitions=2).select(*columns), name)


def make_wide_log(spark: SparkSession, **overrides: Column) -> DataFrame:
    """Build a skewed log with one play per second: 90% on nine songs, the rest spread widely."""
    row_id = col("id")
    song_index = when(row_id % 10 == 0, row_id % SONGS).otherwise(row_id % 10)
    defaults = {
        "ts": MONDAY_MS + row_id * 1000,
        "item_in_session": row_id,
        "song": md5(song_index.cast("string")),
        "user_agent": hash_padding("id"),
    }
    return _rows(spark, "listen_log", PLAYS, make_event(), **defaults | overrides)


def make_large_catalog(spark: SparkSession) -> DataFrame:
    title = md5(col("id").cast("string"))
    return _rows(
        spark, "song_catalog", SONGS, make_song_record(), title=title, song_id=col("id")
    )


def low_broadcast_threshold(spark: SparkSession) -> AbstractContextManager:
    return default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"})
