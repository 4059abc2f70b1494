"""Validate plays before loading and quarantine invalid rows with their rejection reasons."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from playmart.functions.conditions import (
    FREE,
    PAID,
    at_level,
    all_non_empty,
    is_play,
    true_condition_names,
    is_positive_finite,
    present,
)
from playmart.parallel import run_concurrently
from playmart.sources.scratch import scratch_path
from playmart.sources.sinks import save
from playmart.sources.tables import read_log

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationResult:
    """The valid and quarantine output tables and their row counts."""

    valid: DataFrame
    quarantine: DataFrame
    kept: int
    quarantined: int

    @property
    def read(self) -> int:
        """The number of plays checked."""
        return self.kept + self.quarantined


def play_rejection_rules() -> dict[str, Column]:
    """Return the conditions that make a play invalid for the fact, keyed tables or song lookup."""
    return {
        "no_time": ~present("ts"),
        "no_user": ~all_non_empty("user_id"),
        "no_session": ~present("session_id", "item_in_session"),
        "no_song": ~all_non_empty("song", "artist"),
        "bad_length": ~is_positive_finite("length"),
        "bad_level": ~at_level(FREE, PAID),
    }


def validate_plays(log: DataFrame, output_root: str) -> ValidationResult:
    """Write valid plays to ``valid`` and invalid ones, with ``reasons``, to ``quarantine``."""
    checked = log.filter(is_play()).withColumn(
        "reasons", true_condition_names(play_rejection_rules())
    )
    valid, quarantine = run_concurrently(
        log.sparkSession,
        [
            lambda: save(
                checked.filter(~all_non_empty("reasons")).drop("reasons"),
                f"{output_root}/valid",
            ),
            lambda: save(
                checked.filter(all_non_empty("reasons")), f"{output_root}/quarantine"
            ),
        ],
    )
    result = ValidationResult(valid, quarantine, valid.count(), quarantine.count())
    logger.info(
        "%d plays: %d kept, %d quarantined",
        result.read,
        result.kept,
        result.quarantined,
    )
    return result


def play_validation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plays that fail validation, with every rule that each one violates."""
    result = validate_plays(
        read_log(spark, data_dir), scratch_path(spark, "validation")
    )
    return result.quarantine.select("arrival_no", "file_path", "reasons")
