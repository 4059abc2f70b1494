"""Checks for key constraints, which Parquet does not enforce, and rows lost to key conflicts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from playmart.functions.conditions import all_non_empty, is_play, true_condition_names
from playmart.operators.dedup import first_per_key
from playmart.operators.dimensions import ARTIST_FIELDS, filter_records_with_ids
from playmart.operators.joins import lookup_join
from playmart.operators.ranking import number_rows
from playmart.operators.unions import union_with_label
from playmart.schemas import NATURAL_KEYS
from playmart.sources.tables import read_catalog, read_log, read_table

# Foreign keys as (referencing table, column, referenced dimension).
FOREIGN_KEYS = (
    ("songplays", "user_id", "users"),
    ("songplays", "song_id", "songs"),
    ("songplays", "artist_id", "artists"),
    ("songs", "artist_id", "artists"),
)
# The id column and attribute columns of each entity in a song record.
ENTITIES = {
    "song": ("song_id", ("title", "artist_id", "year", "duration")),
    "artist": ("artist_id", tuple(ARTIST_FIELDS)),
}


def repeated_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count`` and number of distinct ``versions``."""
    versions = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    key_counts = versions.groupBy(*key).agg(
        F.sum("_copies").alias("row_count"), count("*").alias("versions")
    )
    return key_counts.filter(col("row_count") > 1)


def find_orphan_keys(df: DataFrame, dimension: DataFrame, key_col: str) -> DataFrame:
    """Return the ids in ``key_col`` that are missing from the dimension, with their row counts."""
    key_counts = df.groupBy(key_col).agg(count("*").alias("row_count"))
    orphan_keys = key_counts.join(
        dimension.select(key_col).distinct(), key_col, "left_anti"
    )
    return orphan_keys.withColumnRenamed(key_col, "missing_id")


def find_discarded_revisions(
    records: DataFrame, key: str, fields: Sequence[str]
) -> DataFrame:
    """Return records that differ from the first for their key, listing the ``changed`` fields."""
    versions = records.select(col(key).alias("entity_id"), "arrival_no", *fields)
    first_versions = first_per_key(versions, ["entity_id"]).withColumnsRenamed(
        {name: f"kept_{name}" for name in ("arrival_no", *fields)}
    )
    differences = {name: ~col(name).eqNullSafe(col(f"kept_{name}")) for name in fields}
    compared = lookup_join(versions, first_versions, ["entity_id"]).select(
        "arrival_no",
        "entity_id",
        "kept_arrival_no",
        true_condition_names(differences).alias("changed"),
    )
    return compared.filter(all_non_empty("changed"))


def deduplicate_plays_by_ordinal(log: DataFrame) -> DataFrame:
    """Deduplicate plays using each row's zero-based ``ordinal`` in its file as the fact table key.

    Ordinals count all rows, including non-play events. Files load in path order, and the first play
    with each ordinal is kept.
    """
    numbered_plays = number_rows(
        log, ["arrival_no"], "ordinal", group=["file_path"]
    ).filter(is_play())
    return first_per_key(numbered_plays, ["ordinal"], ["file_path"])


def count_ordinal_collisions(log: DataFrame) -> DataFrame:
    """Count the plays per file that ``deduplicate_plays_by_ordinal`` keeps and drops."""
    kept_counts = (
        deduplicate_plays_by_ordinal(log.select("file_path", "arrival_no", "page"))
        .groupBy("file_path")
        .agg(count("*").alias("kept"), F.min("ordinal").alias("first_kept_ordinal"))
    )
    play_counts = log.groupBy("file_path").agg(count_if(is_play()).alias("plays"))
    dropped = (col("plays") - col("kept")).alias("dropped")
    counts = play_counts.join(kept_counts, "file_path", "left").fillna({"kept": 0})
    return counts.select("file_path", "plays", "kept", dropped, "first_kept_ordinal")


def primary_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in the stored star schema.

    The ``versions`` count distinguishes exact duplicates from conflicting rows.
    """
    reports = {}
    for name, key in NATURAL_KEYS.items():
        df = read_table(spark, data_dir, f"stored_{name}").drop("songplay_id")
        reports[name] = repeated_keys(df, key).withColumnRenamed(key[0], "key_id")
    return union_with_label("table_name", reports).select(
        "table_name", "key_id", "start_time", "session_id", "row_count", "versions"
    )


def orphan_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report foreign keys in the stored star schema that have no matching dimension row."""
    tables = {
        name: read_table(spark, data_dir, f"stored_{name}") for name in NATURAL_KEYS
    }
    reports = {
        f"{name}.{column}": find_orphan_keys(tables[name], tables[dimension], column)
        for name, column, dimension in FOREIGN_KEYS
    }
    return union_with_label("relation", reports)


def catalog_conflict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report catalogue revisions that a first-write-wins load discards, with the changed fields."""
    records = filter_records_with_ids(read_catalog(spark, data_dir))
    reports = {
        name: find_discarded_revisions(records, *entity)
        for name, entity in ENTITIES.items()
    }
    return union_with_label("entity", reports)


def file_ordinal_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the plays each log file would lose if the fact table were keyed by in-file ordinal."""
    return count_ordinal_collisions(read_log(spark, data_dir))
