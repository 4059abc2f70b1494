"""Audits of the rows that different load strategies would keep or drop from the same delivery."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from playmart.functions.conditions import (
    all_non_empty,
    has_time_and_user,
    is_play,
    present,
)
from playmart.operators.dedup import first_per_key
from playmart.operators.dimensions import build_user_records
from playmart.operators.events import user_plays
from playmart.operators.unions import union_with_label
from playmart.plans.consolidation import parse_csv_lines
from playmart.plans.staging import STAGING_EVENTS_NUMERIC_USER, parse_lines
from playmart.plans.warehouse import InsertGuard, build_songplay_candidates
from playmart.schemas import EVENT, NATURAL_KEYS, SONG_RECORD, USER, camel_case, subset
from playmart.sources.files import split_into_lines
from playmart.sources.scratch import materialize
from playmart.sources.tables import read_for_parsing, read_log, read_table


def build_user_dimensions(log: DataFrame) -> dict[str, DataFrame]:
    """Build the users dimension from plays under each deduplication rule, keyed by rule name.

    ``one_per_level`` simulates a unique constraint on the level instead of the user.
    """
    plays = user_plays(log).select("arrival_no", "ts", *USER.names)
    dimensions = {
        "every_play": plays,
        "distinct_rows": plays.select(*USER.names).distinct(),
        "latest_level": build_user_records(plays),
        "one_per_level": first_per_key(plays.filter(present("level")), ["level"]),
    }
    return {rule: df.select(*USER.names) for rule, df in dimensions.items()}


def audit_user_rules(log: DataFrame) -> DataFrame:
    """Count the dimension's rows, distinct users and duplicated users under each rule."""
    per_user = (
        union_with_label("user_rule", build_user_dimensions(log))
        .groupBy("user_rule", "user_id")
        .count()
    )
    return per_user.groupBy("user_rule").agg(
        F.sum("count").alias("row_count"),
        count("*").alias("users"),
        count_if(col("count") > 1).alias("repeated_users"),
        F.max("count").alias("max_rows_per_user"),
    )


def audit_insert_guards(
    candidates: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Count the distinct candidates each guard would insert and the new rows it would drop.

    ``whole_key`` skips stored keys, ``user_only`` skips all rows of stored users, and
    ``first_load_only`` skips everything unless the table is empty.
    """
    new_rows = materialize(
        InsertGuard.WHOLE_KEY.admit(candidates, stored, key).select(*key), "unstored"
    )
    inserted = {guard: guard.admit(new_rows, stored, key) for guard in InsertGuard} | {
        InsertGuard.WHOLE_KEY: new_rows
    }
    inserted_count = count("*").alias("inserted")
    counts = {guard.value: df.agg(inserted_count) for guard, df in inserted.items()}
    lost_count = new_rows.agg(count("*")).scalar() - col("inserted")
    return union_with_label("guard", counts).withColumn("lost", lost_count)


def user_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report user coverage and duplicates for each way of building the users dimension."""
    return audit_user_rules(read_log(spark, data_dir))


def insert_guard_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new users and songplays silently dropped by guards coarser than the full key."""
    log = read_log(spark, data_dir)
    candidates = {
        "users": log.filter(is_play() & all_non_empty("user_id"))
        .select(*USER.names)
        .distinct(),
        "songplays": build_songplay_candidates(
            log, read_table(spark, data_dir, "stored_songs")
        ),
    }
    audits = {}
    for name, df in candidates.items():
        stored = read_table(spark, data_dir, f"stored_{name}")
        audits[name] = audit_insert_guards(df, stored, NATURAL_KEYS[name])
    return union_with_label("table_name", audits)


def _flag_retained_records(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Flag each source's records with ``kept``, according to that source's load rule.

    A null flag marks a placeholder row that is not counted as a record.
    """
    read_source = partial(read_table, spark, data_dir)
    read_raw = partial(read_for_parsing, spark, data_dir)
    event_schema = subset(STAGING_EVENTS_NUMERIC_USER.schema, *EVENT.names)
    song_lines = split_into_lines(read_raw("song_files"))
    is_valid = ~present("reject_reason")
    rules = {
        "listen_log": (read_source("listen_log"), is_play() & has_time_and_user()),
        "song_catalog": (read_source("song_catalog"), present("song_id", "artist_id")),
        "event_export": (read_source("event_export"), all_non_empty("artist")),
        "log_lines": (
            parse_lines(read_raw("log_lines"), event_schema, camel_case),
            is_valid,
        ),
        "song_files": (parse_lines(song_lines, SONG_RECORD, str), is_valid),
        "csv_lines": (
            parse_csv_lines(read_raw("csv_lines")),
            all_non_empty("artist") & ~present("unparsed"),
        ),
    }
    file_placeholders = {
        name: read_source(name).select("file_path", lit(None)) for name in rules
    }
    return {
        name: df.select("file_path", is_retained.alias("kept")).union(
            file_placeholders[name]
        )
        for name, (df, is_retained) in rules.items()
    }


def source_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's file count, rows read, rows kept by its load and maximum rows per file.

    Headers and blank lines are not counted as rows, but a file with only those still counts.
    """
    per_file = (
        union_with_label("table_name", _flag_retained_records(spark, data_dir))
        .groupBy("table_name", "file_path")
        .agg(count("kept").alias("read"), count_if("kept").alias("kept"))
    )
    return per_file.groupBy("table_name").agg(
        count("*").alias("files"),
        F.sum("read").alias("rows_read"),
        F.sum("kept").alias("rows_kept"),
        F.max("read").alias("max_rows_per_file"),
    )
