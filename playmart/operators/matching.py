"""Three rules for matching plays, which identify songs only by name, to catalogue ids.

Text and durations are compared exactly, and nulls never match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from playmart.functions.conditions import all_non_empty, present
from playmart.operators.dedup import first_per_key
from playmart.operators.joins import distinct_join, lookup_join, partial_broadcast_join
from playmart.sources.scratch import materialize

STRICT_KEY = ("song", "artist", "length")


def rename_to_log_columns(df: DataFrame) -> DataFrame:
    """Rename the catalogue's title, artist name and duration columns to match the log schema."""
    return df.withColumnsRenamed(
        {"title": "song", "artist_name": "artist", "duration": "length"}
    )


def build_strict_index(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Build a lookup with one song per title, artist name and duration from keyed dimensions.

    Duplicates are resolved by keeping the smallest ``song_id``.
    """
    artist_names = artists.select("artist_id", col("name").alias("artist_name"))
    recordings = songs.select("song_id", "artist_id", "title", "duration")
    candidates = rename_to_log_columns(
        lookup_join(recordings, artist_names, ["artist_id"])
    ).filter(present(*STRICT_KEY))
    return first_per_key(candidates, STRICT_KEY, ["song_id"])


def match_strictly(
    plays: DataFrame, index: DataFrame, key_count_source: DataFrame | None = None
) -> DataFrame:
    """Return each play once, with its ids from a ``build_strict_index`` lookup or nulls."""
    return partial_broadcast_join(plays, index, STRICT_KEY, "left", key_count_source)


def match_by_title(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Return distinct plays with the title replaced by each matching song and artist id pair.

    The artist name is not part of the join key.
    """
    valid_songs = songs.filter(present("song_id", "artist_id")).select(
        "title", "song_id", "artist_id"
    )
    return distinct_join(
        plays,
        materialize(rename_to_log_columns(valid_songs).distinct(), "titles"),
        ["song"],
    )


def match_by_title_and_name(
    plays: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Match song ids by title and artist ids by name independently, returning every combination."""
    titles = rename_to_log_columns(
        songs.filter(present("song_id")).select("title", "song_id")
    ).distinct()
    artist_names = rename_to_log_columns(
        artists.filter(all_non_empty("artist_id")).select("artist_name", "artist_id")
    )
    valid_plays = plays.filter(present("song", "artist"))
    title_matches = partial_broadcast_join(
        valid_plays, materialize(titles, "titles"), ["song"]
    )
    return partial_broadcast_join(
        title_matches,
        materialize(artist_names.distinct(), "names"),
        ["artist"],
        counted=valid_plays,
    )
