"""Recommendations of unplayed songs, based on the artist communities each user listens to.

A song's score for a user is the song's share of its community's listening, multiplied by that
community's share of the user's history. Songs within a community therefore rank the same for every
user, and a user who has played ``n`` of them has their top ten among the first ``n + 10``. The
result is exact under the model, at a cost linear in the listening history, not users times songs.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, least, lit, sequence, when

from playmart.discovery.scenes import assign_artist_communities
from playmart.functions.conditions import present
from playmart.functions.times import midnight_ms
from playmart.models.backtest import DEFAULT_CUTOFF
from playmart.operators.events import SONG_KEY, user_plays
from playmart.operators.joins import lookup_join
from playmart.operators.ranking import number_rows, top_per_group
from playmart.sources.scratch import materialize
from playmart.sources.tables import read_log

logger = logging.getLogger(__name__)

# The overall chart acts as an extra community for every user, providing fallback candidates.
OVERALL_WEIGHT = 0.1
_RANKS_PER_PAGE = 1024
_CHART_KEY = ("is_overall", "community")


def _song_plays(log: DataFrame) -> DataFrame:
    return user_plays(log).filter(present(*SONG_KEY))


def _build_chart_entries(user_songs: DataFrame) -> DataFrame:
    """Emit two rows per user and song: one for its community chart and one for the overall chart."""
    communities = assign_artist_communities(user_songs).select("artist", "community")
    return (
        lookup_join(user_songs, communities, ["artist"])
        .withColumn("is_overall", explode(lit([True, False])))
        .withColumn(
            "community", when(col("is_overall"), "").otherwise(col("community"))
        )
    )


def _get_candidate_ranks(
    entries: DataFrame, user_songs: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``weight`` and every candidate rank (``place``) for each user and chart."""
    library_sizes = user_songs.groupBy("user_id").agg(count("*").alias("library"))
    chart_volumes = entries.groupBy(*_CHART_KEY).agg(count("*").alias("volume"))
    played_counts = entries.groupBy("user_id", *_CHART_KEY).agg(
        count("*").alias("known")
    )
    user_chart_stats = lookup_join(played_counts, chart_volumes, _CHART_KEY).join(
        library_sizes, "user_id"
    )
    affinity = when(col("is_overall"), OVERALL_WEIGHT).otherwise(
        col("known") / col("library")
    )

    # Generate ranks in pages to bound the array size for users with very large libraries.
    max_rank = col("known") + top_n
    page_starts = sequence(lit(1), max_rank, lit(_RANKS_PER_PAGE))
    paged = user_chart_stats.withColumn("page", explode(page_starts))
    ranks = sequence("page", least(col("page") + _RANKS_PER_PAGE - 1, max_rank))
    weight = (affinity / col("volume")).alias("weight")
    return paged.select("user_id", *_CHART_KEY, weight, explode(ranks).alias("place"))


def score_candidates(log: DataFrame, cutoff: dt.date, top_n: int = 10) -> DataFrame:
    """Return each user's top unplayed songs from their communities and overall (``is_overall``)."""
    training_plays = _song_plays(log).filter(col("ts") < midnight_ms(cutoff))
    user_songs = materialize(
        training_plays.select("user_id", *SONG_KEY).distinct(), "heard"
    )
    entries = materialize(_build_chart_entries(user_songs), "chart-entries")
    listener_counts = entries.groupBy(*_CHART_KEY, *SONG_KEY).agg(
        count("*").alias("listeners")
    )
    charts = number_rows(
        listener_counts,
        [desc("listeners"), *SONG_KEY],
        "place",
        start=1,
        group=_CHART_KEY,
    )

    candidates = lookup_join(
        _get_candidate_ranks(entries, user_songs, top_n),
        materialize(charts, "charts"),
        [*_CHART_KEY, "place"],
    )
    score = (col("listeners") * col("weight")).alias("score")
    scored = candidates.select(*user_songs.columns, "is_overall", score)
    unplayed = scored.join(user_songs, user_songs.columns, "left_anti")
    top_songs = top_per_group(
        unplayed, ["user_id", "is_overall"], [desc("score"), *SONG_KEY], top_n
    )
    return materialize(top_songs.drop("position"), "candidates")


def select_top_candidates(candidates: DataFrame, top_n: int = 10) -> DataFrame:
    """Deduplicate the output of ``score_candidates`` and return the ``top_n`` songs per user."""
    scored = candidates.groupBy("user_id", *SONG_KEY).agg(F.max("score").alias("score"))
    top_songs = top_per_group(scored, ["user_id"], [desc("score"), *SONG_KEY], top_n)
    return top_songs.select("user_id", "position", *SONG_KEY, "score")


def count_hits(recommendations: DataFrame, log: DataFrame, cutoff: dt.date) -> int:
    """Count the users who played one of their recommended songs on or after the cutoff."""
    holdout_plays = _song_plays(log).filter(col("ts") >= midnight_ms(cutoff))
    played = holdout_plays.select("user_id", *SONG_KEY).distinct()
    hits = recommendations.join(played, played.columns, "left_semi")
    return hits.select("user_id").distinct().count()


def song_recommendations(
    spark: SparkSession, data_dir: str, cutoff: dt.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend ten songs to each user that they have not played yet."""
    log = read_log(spark, data_dir)
    candidates = score_candidates(log, cutoff)
    recommendations = select_top_candidates(candidates)
    logger.info(
        "Users hit: %d by the model, %d by the most popular songs",
        count_hits(recommendations, log, cutoff),
        count_hits(candidates.filter("is_overall"), log, cutoff),
    )
    return recommendations
