"""Consolidate the daily CSV event files into one play file with only the fields lookups need."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from playmart.functions.conditions import all_non_empty, present
from playmart.functions.csv_text import parse_csv_record, is_csv_record
from playmart.parallel import run_concurrently
from playmart.schemas import CSV_EVENT, camel_case, subset
from playmart.sources.files import read_csv_events
from playmart.sources.scratch import scratch_path
from playmart.sources.sinks import overwrite, overwrite_quoted_csv
from playmart.sources.tables import read_for_parsing

logger = logging.getLogger(__name__)

# Schema of the play file, in column order.
PLAY_FILE = subset(
    CSV_EVENT,
    "artist",
    "first_name",
    "gender",
    "item_in_session",
    "last_name",
    "length",
    "level",
    "location",
    "session_id",
    "song",
    "user_id",
)


@dataclass(frozen=True)
class ConsolidationStats:
    """Record counts for a consolidation run, excluding headers."""

    read: int
    quarantined: int
    written: int

    @property
    def dropped(self) -> int:
        """Number of well-formed records dropped for having no artist."""
        return self.read - self.quarantined - self.written


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse raw CSV lines into the ``read_csv_events`` format, skipping each file's header."""
    text = col("raw_text")
    validated = lines.filter(col("line_no") != 0).withColumn(
        "unparsed", when(~is_csv_record(text, len(CSV_EVENT)), text)
    )
    fields = parse_csv_record(when(~present("unparsed"), text), CSV_EVENT)
    parsed = validated.withColumn("fields", fields)
    return parsed.select("arrival_no", "file_path", "fields.*", "unparsed").fillna(
        "", CSV_EVENT.names
    )


def consolidate(
    events: DataFrame, output_root: str, stamped: bool = False
) -> ConsolidationStats:
    """Write the events that have an artist to ``plays``, and malformed ones to ``quarantine``.

    The play file is a directory of unordered, fully quoted CSV part files. If ``stamped`` is set,
    ``arrival_no`` is added as the last column for readers that need the original order.
    """
    output_columns = [col(name).alias(camel_case(name)) for name in PLAY_FILE.names]
    is_malformed = present("unparsed")
    is_valid_play = all_non_empty("artist") & ~is_malformed
    counts = Observation()
    observed = events.observe(
        counts,
        count("*").alias("read"),
        count_if(is_malformed).alias("quarantined"),
        count_if(is_valid_play).alias("written"),
    )
    plays = observed.filter(is_valid_play).select(
        *output_columns, *(["arrival_no"] if stamped else [])
    )
    quarantined = events.filter(is_malformed).select(
        "arrival_no", "file_path", "artist", "unparsed"
    )
    run_concurrently(
        events.sparkSession,
        [
            lambda: overwrite_quoted_csv(plays, f"{output_root}/plays"),
            lambda: overwrite(quarantined, f"{output_root}/quarantine"),
        ],
    )
    stats = ConsolidationStats(**counts.get)
    logger.info("%s, dropped=%d", stats, stats.dropped)
    return stats


def read_play_file(
    spark: SparkSession, output_root: str, stamped: bool = False
) -> DataFrame:
    """Read the play file written by ``consolidate``, keeping field values as raw strings."""
    plays = read_csv_events(
        spark, f"{output_root}/plays", PLAY_FILE, stamped, may_be_crlf=False
    )
    return plays.select(*PLAY_FILE.names, *(["arrival_no"] if stamped else []))


def csv_event_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the daily CSV event files into one play file and read it back."""
    output_root = scratch_path(spark, "consolidated")
    consolidate(
        parse_csv_lines(read_for_parsing(spark, data_dir, "csv_lines")), output_root
    )
    return read_play_file(spark, output_root)
