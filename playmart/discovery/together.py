"""Session co-occurrence analysis: related songs and frequent artist itemsets."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_list,
    count,
    desc,
    expr,
    get,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from playmart.functions.conditions import is_play, present
from playmart.operators.baskets import (
    find_baskets_with_pairs,
    find_frequent_pairs,
    with_basket_size,
)
from playmart.operators.joins import lookup_join, chain_lookup_joins
from playmart.operators.ranking import top_per_group
from playmart.sources.scratch import materialize
from playmart.sources.tables import read_log, read_table


def _find_frequent_items(
    basket_items: DataFrame, min_support: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ``support`` counts and basket rows of the items that meet ``min_support``."""
    counts = basket_items.groupBy("item").agg(count("*").alias("support"))
    support = counts.filter(col("support") >= min_support)
    return support, lookup_join(basket_items, support, ["item"], "left_semi")


def _with_support(df: DataFrame, support: DataFrame, *item_cols: str) -> DataFrame:
    return chain_lookup_joins(
        df, {(c,): support.toDF(c, f"{c}_support") for c in item_cols}
    )


def _group_songs_by_session_set(
    plays: DataFrame, session_keys: list[str], min_sessions: int
) -> DataFrame:
    """Group frequent songs that occur in exactly the same sessions.

    Returns each song with its ``support`` and its group's representative ``item``, which is the
    smallest song id in the group.
    """
    digests = (bit_xor(xxhash64(lit(seed), *session_keys)) for seed in (1, 2))
    songs = plays.groupBy("song_id").agg(
        count("*").alias("support"), array(*digests).alias("sessions")
    )
    frequent = songs.filter(col("support") >= min_sessions)
    group_keys = ["support", "sessions"]
    representatives = frequent.groupBy(*group_keys).agg(F.min("song_id").alias("item"))
    return materialize(
        lookup_join(frequent, representatives, group_keys).drop("sessions"), "twins"
    )


def find_related_songs(
    songplays: DataFrame, top_n: int = 10, min_sessions: int = 2
) -> DataFrame:
    """Find each song's ``top_n`` related songs by the Jaccard similarity of their session sets.

    Songs with identical session sets have identical scores, so only one representative per group
    is paired, and only a group's ``top_n + 1`` smallest ids can appear in any ranking. This avoids
    a quadratic number of pairs when very large sessions contain the same songs.
    """
    session_keys = ["user_id", "session_id"]
    plays = (
        songplays.filter(present("session_id"))
        .select(*session_keys, "song_id")
        .distinct()
    )
    plays = materialize(plays, "sessions")
    song_groups = _group_songs_by_session_set(plays, session_keys, min_sessions)
    support = song_groups.filter(col("song_id") == col("item")).select(
        "item", "support"
    )
    basket_items = lookup_join(
        plays.withColumnRenamed("song_id", "item"), support, ["item"], "left_semi"
    )
    pairs = find_frequent_pairs(
        with_basket_size(basket_items, session_keys), session_keys, min_sessions
    )

    union_size = col("item_a_support") + col("item_b_support") - col("baskets")
    symmetric_pairs = _with_support(pairs, support, "item_a", "item_b").select(
        expr("stack(2, item_a, item_b, item_b, item_a) AS (item, other)"),
        col("baskets").alias("shared_sessions"),
        (col("baskets") / union_size).alias("jaccard"),
    )
    scored_pairs = symmetric_pairs.union(
        support.select("item", "item", "support", lit(1.0))
    )
    top_ids = top_per_group(song_groups, ["item"], ["song_id"], top_n + 1).select(
        "item", "song_id"
    )
    candidates = scored_pairs.join(top_ids.toDF("other", "related_song_id"), "other")
    order_by = [desc("jaccard"), desc("shared_sessions"), "related_song_id"]
    output_cols = ["related_song_id", "shared_sessions", "jaccard"]
    rankings = top_per_group(candidates, ["item"], order_by, top_n + 1).groupBy("item")
    rankings = rankings.agg(
        sort_array(collect_list(struct("position", *output_cols))).alias("entries")
    )
    without_self = F.filter(
        "entries", lambda entry: entry["related_song_id"] != col("song_id")
    )
    reranked = transform(
        without_self, lambda entry, i: entry.withField("position", i + 1)
    )
    return lookup_join(song_groups, rankings, ["item"]).select(
        "song_id", inline(F.slice(reranked, 1, top_n))
    )


def _find_frequent_triples(
    baskets: DataFrame, pairs: DataFrame, support: DataFrame, min_support: int
) -> DataFrame:
    """Find frequent triples by mining pairs among items that frequently occur with an ``anchor``.

    The anchor is the triple's lowest-support item, so the most popular artists generate the
    fewest candidate pairs.
    """
    basket_pairs = _with_support(
        find_baskets_with_pairs(baskets, ["session_id"], pairs),
        support,
        "item_a",
        "item_b",
    )
    a_is_rarer = col("item_a_support") <= col("item_b_support")
    anchored_items = basket_pairs.select(
        "session_id",
        when(a_is_rarer, col("item_a")).otherwise(col("item_b")).alias("anchor"),
        when(a_is_rarer, col("item_b")).otherwise(col("item_a")).alias("item"),
    )
    basket_keys = ["session_id", "anchor"]
    anchored_baskets = with_basket_size(
        materialize(anchored_items, "partners"), basket_keys
    )
    return find_frequent_pairs(
        anchored_baskets, basket_keys, min_support, within=["anchor"]
    )


def mine_artist_sets(
    log: DataFrame, min_sessions: int = 10, support_divisor: int = 5000
) -> DataFrame:
    """Mine frequent pairs and triples of artists that co-occur in sessions.

    An itemset must occur in at least ``min_sessions`` sessions and at least ``1 / support_divisor``
    of all sessions. ``lift`` is the ratio of its observed support to the support expected if the
    artists were independent.
    """
    plays = log.filter(is_play() & present("session_id", "artist"))
    session_artists = plays.select("session_id", col("artist").alias("item")).distinct()
    session_artists = materialize(session_artists, "sessions")
    num_sessions = session_artists.select("session_id").distinct().count()
    min_support = max(min_sessions, math.ceil(num_sessions / support_divisor))

    support, basket_items = _find_frequent_items(session_artists, min_support)
    support = materialize(support, "support")
    baskets = with_basket_size(basket_items, ["session_id"])
    pairs = materialize(
        find_frequent_pairs(baskets, ["session_id"], min_support), "pairs"
    )
    triples = _find_frequent_triples(baskets, pairs, support, min_support)

    def score_itemsets(itemsets: DataFrame, *item_cols: str) -> DataFrame:
        expected = (
            math.prod(col(f"{c}_support") / num_sessions for c in item_cols)
            * num_sessions
        )
        artist_names = sort_array(array(*item_cols))
        return _with_support(itemsets, support, *item_cols).select(
            *(get(artist_names, i).alias(f"artist_{i + 1}") for i in range(3)),
            "baskets",
            (col("baskets") / expected).alias("lift"),
        )

    return score_itemsets(pairs, "item_a", "item_b").unionByName(
        score_itemsets(triples, "anchor", "item_a", "item_b")
    )


def related_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each song's ten most similar songs by session co-occurrence."""
    return find_related_songs(read_table(spark, data_dir, "stored_songplays"))


def frequent_artist_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return artist pairs and triples that frequently co-occur in a session, with their lift."""
    return mine_artist_sets(read_log(spark, data_dir))
