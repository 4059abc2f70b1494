"""Daily checks for silent data issues: schema drift, volume anomalies and unloaded plays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bool_or,
    col,
    count_if,
    create_map,
    date_add,
    explode,
    json_object_keys,
    lit,
    median,
    unix_millis,
    when,
    zeroifnull,
)

from playmart.functions.conditions import present
from playmart.functions.json_text import json_object
from playmart.functions.times import SECOND_MS, ms_to_timestamp, utc_date
from playmart.operators.events import user_plays
from playmart.operators.joins import lookup_join
from playmart.operators.periods import build_date_spine
from playmart.operators.unions import union_with_label
from playmart.schemas import EVENT, NATURAL_KEYS, SONG_RECORD, camel_case
from playmart.sources.files import split_into_lines
from playmart.sources.scratch import materialize
from playmart.sources.tables import read_for_parsing, read_log, read_table

BASELINE_WEEKS = 4


def find_key_drift(lines: DataFrame, expected_keys: Sequence[str]) -> DataFrame:
    """Report each file's ``missing`` and ``unmapped`` JSON keys relative to ``expected_keys``.

    ``records`` is the number of affected JSON objects in the file. Staging ignores unknown keys
    and reads missing ones as null, so only this check detects a renamed field.
    """
    json_lines = lines.filter(json_object(col("raw_text"), []).isNotNull())
    key_counts = json_lines.groupBy(
        "file_path", json_object_keys("raw_text").alias("keys")
    ).count()
    expected = lit(list(expected_keys))
    keys_by_problem = create_map(
        lit("missing"),
        array_except(expected, "keys"),
        lit("unmapped"),
        array_except("keys", expected),
    )
    return (
        key_counts.select(
            "file_path", "count", explode(keys_by_problem).alias("problem", "keys")
        )
        .withColumn("key", explode("keys"))
        .groupBy("key", "problem", "file_path")
        .agg(F.sum("count").alias("records"))
    )


def check_delivery_volumes(df: DataFrame, tolerance: float = 2.0) -> DataFrame:
    """Compare each day's row count with the median same-weekday delivery of the prior four weeks.

    ``status`` is ``missing`` for a day without rows, ``low`` or ``high`` if the count deviates by
    more than a factor of ``tolerance``, ``new`` if there is no baseline, and ``ok`` otherwise. The
    result has a row for every day from the first delivery to the last.
    """
    daily_counts = materialize(df.groupBy("file_date").count(), "delivery-days")
    day_offsets = explode(lit([7 * (week + 1) for week in range(BASELINE_WEEKS)]))
    baselines = (
        daily_counts.withColumn("later", day_offsets)
        .groupBy(date_add("file_date", "later").alias("file_date"))
        .agg(median("count").alias("usual_rows"))
    )
    with_baselines = (
        build_date_spine(daily_counts, "file_date")
        .join(daily_counts, "file_date", "left")
        .join(baselines, "file_date", "left")
        .select("file_date", zeroifnull("count").alias("row_count"), "usual_rows")
    )
    row_count = col("row_count")
    baseline = col("usual_rows")
    status = (
        when(row_count == 0, "missing")
        .when(baseline.isNull(), "new")
        .when(row_count * tolerance < baseline, "low")
        .when(row_count > baseline * tolerance, "high")
    )
    return with_baselines.withColumn("status", status.otherwise("ok"))


def reconcile_fact(log: DataFrame, songplays: DataFrame, songs: DataFrame) -> DataFrame:
    """Reconcile the fact table with the log, counting matched and unmatched plays per UTC day.

    Plays are keyed by user, second and session. Those missing from the fact table are ``loadable``
    if their title is in ``songs``, else ``uncatalogued``. Those not in the log are ``unlogged``.
    """
    key_cols = NATURAL_KEYS["songplays"]
    plays = (
        user_plays(log)
        .withColumn("start_time", ms_to_timestamp("ts", SECOND_MS))
        .select(*key_cols, "song")
    )
    titles = songs.select(
        col("title").alias("song"), lit(True).alias("listed")
    ).distinct()
    log_plays = lookup_join(plays, titles, ["song"], "left").fillna({"listed": False})
    all_plays = log_plays.unionByName(
        songplays.select(*key_cols, lit(True).alias("stored")), allowMissingColumns=True
    )
    play_flags = all_plays.groupBy(*key_cols).agg(
        bool_or("listed").alias("listed"), bool_or("stored").alias("stored")
    )
    return play_flags.groupBy(
        utc_date(unix_millis("start_time")).alias("play_date")
    ).agg(
        count_if(present("listed", "stored")).alias("in_both"),
        count_if(~present("stored") & col("listed")).alias("loadable"),
        count_if(~present("stored") & ~col("listed")).alias("uncatalogued"),
        count_if(~present("listed")).alias("unlogged"),
    )


def source_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report JSON keys in the raw files that staging ignores, and expected keys that are absent."""
    event_lines = read_for_parsing(spark, data_dir, "log_lines")
    song_lines = split_into_lines(read_for_parsing(spark, data_dir, "song_files"))
    drift_by_table = {
        "log_lines": find_key_drift(
            event_lines, [camel_case(name) for name in EVENT.names]
        ),
        "song_files": find_key_drift(song_lines, SONG_RECORD.names),
    }
    return union_with_label("table_name", drift_by_table)


def delivery_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily log volumes, flagging those missing or far from their weekday baseline."""
    return check_delivery_volumes(read_log(spark, data_dir))


def fact_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's plays found only in the stored fact table, only in the log, or in both."""
    table_names = ("listen_log", "stored_songplays", "stored_songs")
    return reconcile_fact(*(read_table(spark, data_dir, name) for name in table_names))
