"""RFC 4180 CSV parsing: quotes are doubled, backslashes are literal and whitespace is preserved."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import from_csv
from pyspark.sql.types import StructType

RFC_4180 = {
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Possessive quantifiers keep the match linear in the length of the record.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'


def is_csv_record(text: Column, num_fields: int) -> Column:
    """Check that the text is one correctly quoted CSV record with exactly ``num_fields`` fields."""
    return text.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{num_fields - 1}}}\z")


def parse_csv_record(text: Column, schema: StructType) -> Column:
    """Parse a CSV record into a struct, preserving line breaks inside quoted fields."""
    return from_csv(text, schema.simpleString(), {**RFC_4180, "lineSep": "\n"})
