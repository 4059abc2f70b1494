"""Shared row predicates. They never evaluate to null, so they are safe to negate."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, when

# Values that the app writes to the page and level fields.
PLAY_PAGE = "NextSong"
UPGRADE_OFFER_PAGE = "Upgrade"
UPGRADE_PAGE = "Submit Upgrade"
DOWNGRADE_PAGE = "Submit Downgrade"
FREE = "free"
PAID = "paid"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def present(*columns: str) -> Column:
    """Check that all columns are non-null."""
    return all_of(col(name).isNotNull() for name in columns)


def all_non_empty(*columns: str) -> Column:
    """Check that all string columns are non-null and non-empty. Whitespace counts as non-empty."""
    return all_of(present(name) & (col(name) != "") for name in columns)


def is_positive_finite(column: str) -> Column:
    """Check that the value is positive and neither infinite nor NaN."""
    return present(column) & (col(column) > 0) & (col(column) < float("inf"))


def on_page(*pages: str) -> Column:
    """Check that the event's page is one of ``pages``."""
    return present("page") & col("page").isin(*pages)


def at_level(*levels: str) -> Column:
    """Check that the row's subscription level is one of ``levels``."""
    return present("level") & col("level").isin(*levels)


def is_play() -> Column:
    """Check that the event is a song play."""
    return on_page(PLAY_PAGE)


def has_time_and_user() -> Column:
    """Check that the event has both a timestamp and a logged-in user."""
    return present("ts") & all_non_empty("user_id")


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in order; empty if none is true."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
