"""String cleaning and parsing of the log's free-text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    lit,
    lower,
    nullif,
    regexp_extract,
    size,
    split,
    substring_index,
    trim,
    when,
)

UNKNOWN = "unknown"


def has_content(text: Column) -> Column:
    """Check that the text contains a character other than ASCII whitespace."""
    return text.rlike(r"\S")


def normalise_text(column: str) -> Column:
    """Lowercase the text and trim surrounding spaces."""
    return lower(trim(column))


def empty_as_null(column: str) -> Column:
    """Replace empty strings with null."""
    return nullif(col(column), lit(""))


def _parse(column: str, pattern: str, data_type: str) -> Column:
    return when(col(column).rlike(rf"\A{pattern}\z"), col(column).try_cast(data_type))


def parse_id(column: str) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint; return null for any other input."""
    return _parse(column, "[0-9]{1,18}", "bigint")


def parse_item(column: str) -> Column:
    """Parse 1 to 9 ASCII digits as an int; return null for any other input."""
    return _parse(column, "[0-9]{1,9}", "int")


def parse_decimal(column: str) -> Column:
    """Parse a plain decimal such as ``-201.5`` as a 32-bit float; return null for other input."""
    return _parse(column, r"-?[0-9]+(\.[0-9]+)?", "float")


def regions(location: str) -> Column:
    """Extract a location's trailing region codes, e.g. QB and QD from ``Aa-Bb, QB-QD``."""
    suffix = when(col(location).contains(", "), substring_index(location, ", ", -1))
    codes = array_remove(split(suffix, "-"), "")
    return when(size(codes) > 0, codes).otherwise(array(lit(UNKNOWN)))


def platform(user_agent: str) -> Column:
    """Extract the device platform: the first entry in a user agent's first parenthesised group."""
    entry = trim(regexp_extract(user_agent, r"\(([^;)]*)", 1))
    return coalesce(nullif(entry, lit("")), lit(UNKNOWN))
