"""Entity resolution for songs and artists: match audits, catalogue gaps and fuzzy matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
)

from playmart.functions.conditions import all_non_empty, is_play, present
from playmart.functions.text import empty_as_null, normalise_text
from playmart.functions.times import utc_date
from playmart.operators.dedup import first_per_key
from playmart.operators.events import SONG_KEY, timed_plays
from playmart.operators.graphs import connected_components
from playmart.operators.joins import lookup_join, chain_lookup_joins
from playmart.operators.matching import STRICT_KEY, rename_to_log_columns
from playmart.operators.similar_text import edit_distance_join
from playmart.sources.scratch import materialize
from playmart.sources.tables import read_catalog, read_log


def audit_match_rules(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count, per rule and day, the plays that joins on non-unique keys would drop or fan out.

    ``strict`` joins on title, artist name and duration, and ``title`` on the title alone.
    ``title_artist_time`` joins on title, on artist name and to a time table with a row per play.
    Fan-out is computed by multiplying match counts, so the joined rows are never materialized.
    """
    plays = timed_plays(log).select("arrival_no", "ts", *STRICT_KEY)
    duplicate_timestamps = (
        plays.groupBy("ts").agg(count("*").alias("by_time")).filter("by_time > 1")
    )
    # Wrap the join key in a struct so that it matches even when one of its fields is null.
    recording_key = struct(*STRICT_KEY).alias("recording")
    play_counts = materialize(
        lookup_join(plays, materialize(duplicate_timestamps, "crowded"), ["ts"], "left")
        .fillna({"by_time": 1})
        .groupBy(utc_date("ts").alias("play_date"), recording_key, "by_time")
        .count(),
        "tally",
    )
    count_cols = {STRICT_KEY: "by_all", ("song",): "by_title", ("artist",): "by_name"}
    songs = rename_to_log_columns(catalog)
    lookups = {
        key: songs.groupBy(*key).agg(count("*").alias(count_cols[key]))
        for key in count_cols
    }
    # Deduplicate so each recording is joined to the catalogue once, not once per play date.
    recordings = materialize(play_counts.select("recording.*").distinct(), "recordings")
    match_counts = (
        chain_lookup_joins(recordings, lookups, "left")
        .select(recording_key, *count_cols.values())
        .fillna(0)
    )
    play_counts = play_counts.join(match_counts, "recording")

    fanout_by_rule = {
        "strict": col("by_all"),
        "title": col("by_title"),
        "title_artist_time": col("by_title") * col("by_name") * col("by_time"),
    }
    play_count = col("count")
    fanout = col("times")
    return (
        play_counts.withColumns(fanout_by_rule)
        .unpivot(["play_date", "count"], list(fanout_by_rule), "match_rule", "times")
        .groupBy("match_rule", "play_date")
        .agg(
            F.sum(play_count).alias("plays"),
            F.sum(when(fanout == 0, play_count).otherwise(0)).alias("unmatched"),
            F.sum(when(fanout > 1, play_count).otherwise(0)).alias("multiplied"),
            F.sum(play_count * fanout).alias("fact_rows"),
            F.max(fanout).alias("max_multiplicity"),
        )
    )


def find_catalog_gaps(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find played songs with no catalogue match on title, artist and duration, with the reason."""
    songs = rename_to_log_columns(catalog)
    plays = log.filter(is_play() & present(*SONG_KEY)).select(
        "arrival_no", "user_id", *STRICT_KEY
    )
    unmatched = (
        lookup_join(
            plays, songs.select(*STRICT_KEY).distinct(), STRICT_KEY, "left_anti"
        )
        .groupBy(*SONG_KEY)
        .agg(
            count("*").alias("plays"),
            count_distinct(empty_as_null("user_id")).alias("listeners"),
        )
    )
    keys_by_reason = {"other_duration": SONG_KEY, "other_artist": ("song",)}
    lookups = {
        key: songs.select(*key).distinct().withColumn(name, lit(name))
        for name, key in keys_by_reason.items()
    }
    reason = coalesce(*keys_by_reason, lit("unknown_title")).alias("reason")
    return chain_lookup_joins(unmatched, lookups, "left").select(
        *SONG_KEY, reason, "plays", "listeners"
    )


def match_misspelt_titles(
    log: DataFrame, catalog: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Fuzzy-match each played song without an exact catalogue match to its artist's closest title.

    Case and surrounding spaces are ignored. Ties in edit distance are broken by the smallest id.
    """
    songs = rename_to_log_columns(catalog)
    plays_by_song = log.filter(is_play() & present(*SONG_KEY)).groupBy(*SONG_KEY)
    unmatched = (
        plays_by_song.agg(count("*").alias("plays"))
        .join(songs.select(*SONG_KEY).distinct(), list(SONG_KEY), "left_anti")
        .withColumns({"by": normalise_text("artist"), "probe": normalise_text("song")})
    )
    titles = (
        songs.filter(present("song_id", *SONG_KEY))
        .groupBy(
            normalise_text("artist").alias("by"), normalise_text("song").alias("text")
        )
        .agg(F.min("song_id").alias("song_id"))
    )
    candidates = edit_distance_join(unmatched, titles, ["by"], max_edits)
    matches = candidates.select(*SONG_KEY, "song_id", "edits", "plays")
    return first_per_key(matches, SONG_KEY, ["edits", "song_id"])


def cluster_artist_ids(catalog: DataFrame) -> DataFrame:
    """Cluster artist ids that are connected by shared names, directly or transitively.

    Each id gets an edge only to the smallest id for each of its names, which yields the same
    connected components as linking every pair.
    """
    records = catalog.filter(present("artist_id"))
    names = records.select(
        normalise_text("artist_name").alias("name"), col("artist_id").alias("src")
    )
    names = names.filter(all_non_empty("name")).distinct()
    edges = lookup_join(
        names, names.groupBy("name").agg(F.min("src").alias("dst")), ["name"]
    )
    vertices = records.select(col("artist_id").alias("id")).distinct()
    clusters = connected_components(vertices, edges).toDF("artist_id", "cluster_id")
    sizes = clusters.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    return lookup_join(clusters, sizes, ["cluster_id"]).select(
        *clusters.columns, "cluster_size"
    )


def song_match_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many plays each match rule resolves and how much it would fan out the fact."""
    return audit_match_rules(read_log(spark, data_dir), read_catalog(spark, data_dir))


def catalog_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report played songs with no catalogue match, with the reason and play and listener counts."""
    return find_catalog_gaps(read_log(spark, data_dir), read_catalog(spark, data_dir))


def fuzzy_song_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match misspelt titles to catalogued songs by the same artist."""
    return match_misspelt_titles(
        read_log(spark, data_dir), read_catalog(spark, data_dir)
    )


def artist_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clusters of artist ids that are ambiguous when matching by name."""
    return cluster_artist_ids(read_catalog(spark, data_dir))
