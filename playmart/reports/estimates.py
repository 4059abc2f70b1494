"""Approximate aggregations using mergeable sketches, whose size is bounded for any row count."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    count,
    explode,
    expr,
    format_string,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
    year,
)

from playmart.functions.conditions import PAID, at_level, present
from playmart.functions.times import month_start, week_start
from playmart.operators.events import timed_plays, user_plays
from playmart.operators.ranking import top_overall
from playmart.sources.scratch import materialize, scratch_path
from playmart.sources.sinks import save
from playmart.sources.tables import read_log, read_table

# 2^13 HyperLogLog registers of a byte each: 8 KB at most, with a standard error of 1.2%.
HLL_BITS = 13
# 2^14 theta entries: at most 256 KB, with a standard error of 0.8%.
THETA_BITS = 14
QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def sketch_artist_audiences(log: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of listeners per artist and UTC month."""
    month = month_start("ts")
    return (
        user_plays(log)
        .filter(present("artist"))
        .groupBy("artist", month.alias("month_start"))
        .agg(hll_sketch_agg("user_id", HLL_BITS).alias("sketch"))
    )


def estimate_artist_audiences(sketches: DataFrame) -> DataFrame:
    """Estimate each artist's distinct listeners per month and over ``all`` months from sketches.

    Sketches for the same month are merged, so those from later deliveries can simply be appended.
    """
    month = format_string("%04d-%02d", year("month_start"), F.month("month_start"))
    return (
        sketches.withColumn("period", explode(array(month, lit("all"))))
        .groupBy("artist", "period")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("listeners"))
    )


def estimate_session_quantiles(log: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 session durations by start week, for free and paid sessions."""
    sessions = (
        log.filter(present("session_id", "ts"))
        .groupBy("session_id")
        .agg(
            week_start(F.min("ts")).alias("week_start"),
            bool_or(at_level(PAID)).alias("paid"),
            (F.max("ts") - F.min("ts")).alias("duration"),
        )
    )
    quantiles = percentile_approx(
        "duration", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return sessions.groupBy("week_start", "paid").agg(
        count("*").alias("sessions"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def estimate_heavy_hitter_titles(log: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all titles with at least ``min_share`` of a month's plays, and none under half that.

    A frequent-items sketch that tracks ``n`` titles has an error below ``4 / n`` of the plays. It
    is sized for an error of ``min_share / 4``, and titles are filtered at ``0.75 * min_share``.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(16 / min_share)
    monthly_top_k = (
        timed_plays(log)
        .filter(present("song"))
        .groupBy(month_start("ts").alias("month_start"))
        .agg(
            expr(f"approx_top_k(song, {top_k}, {max_items_tracked})").alias("titles"),
            count("*").alias("month_plays"),
        )
    )
    titles = monthly_top_k.select(
        "month_start", inline("titles").alias("song", "plays"), "month_plays"
    )
    return titles.filter(col("plays") >= 0.75 * min_share * col("month_plays"))


def estimate_audience_overlaps(songplays: DataFrame, top_n: int = 100) -> DataFrame:
    """Estimate listener union and intersection sizes for each pair of the most played artists."""
    play_counts = songplays.groupBy("artist_id").count()
    top_artists = top_overall(play_counts, [-col("count"), "artist_id"], top_n).drop(
        "count"
    )
    # Ids are hashed first because a sketch ignores the empty string.
    sketch = theta_sketch_agg(xxhash64("user_id"), THETA_BITS).alias("sketch")
    sketches = (
        songplays.join(broadcast(top_artists), "artist_id")
        .groupBy(*top_artists.columns)
        .agg(sketch)
    )
    sketches = materialize(sketches, "audiences")

    preceding_ranks = explode(sequence(lit(1), col("position") - 1))
    other_sketches = sketches.filter(col("position") > 1).select(
        preceding_ranks.alias("position"),
        col("artist_id").alias("other_id"),
        col("sketch").alias("other_sketch"),
    )
    union_size = theta_sketch_estimate(
        theta_union("sketch", "other_sketch", THETA_BITS)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch", "other_sketch")
    )
    return other_sketches.join(sketches, "position").select(
        least("artist_id", "other_id").alias("artist_a"),
        greatest("artist_id", "other_id").alias("artist_b"),
        union_size.alias("combined_listeners"),
        least(intersection_size, union_size).alias("shared_listeners"),
    )


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each artist's monthly and overall listeners from stored monthly sketches."""
    sketches = sketch_artist_audiences(read_log(spark, data_dir))
    return estimate_artist_audiences(
        save(sketches, scratch_path(spark, "audience-sketches"))
    )


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly p50, p90 and p99 durations of free and paid sessions."""
    return estimate_session_quantiles(read_log(spark, data_dir))


def approx_heavy_hitter_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each month's heavy-hitter titles, which cause skew in joins on the title."""
    return estimate_heavy_hitter_titles(read_log(spark, data_dir))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the listener overlap for each pair of the 100 most played artists."""
    return estimate_audience_overlaps(read_table(spark, data_dir, "stored_songplays"))
