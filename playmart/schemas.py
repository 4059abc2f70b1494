"""Explicit schemas for the two sources and the star schema tables. Schemas are never inferred."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
FLOAT = FloatType()
TIMESTAMP = TimestampType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from ``bases`` followed by ``columns``. Repeating a name overrides its type."""
    types = {field.name: field.dataType for base in bases for field in base} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def subset(base: StructType, *names: str) -> StructType:
    """Return a schema with only the named columns of ``base``."""
    return StructType([base[name] for name in names])


def text_schema(names: Iterable[str]) -> StructType:
    """Build a schema in which every column is a string."""
    return schema(**dict.fromkeys(names, TEXT))


def camel_case(column: str) -> str:
    """Convert a column name to the camelCase used in event files: ``first_name`` to ``firstName``."""
    head, *rest = column.split("_")
    return head + "".join(word.capitalize() for word in rest)


# Metadata added at ingestion: a unique, increasing sequence number, source file and delivery date.
INGEST_METADATA = schema(arrival_no=LONG, file_path=TEXT, file_date=DATE)

# The fields of one app event, in file order. ts and registration are epoch milliseconds.
EVENT = schema(
    artist=TEXT,
    auth=TEXT,
    first_name=TEXT,
    gender=TEXT,
    item_in_session=INT,
    last_name=TEXT,
    length=DOUBLE,
    level=TEXT,
    location=TEXT,
    method=TEXT,
    page=TEXT,
    registration=DOUBLE,
    session_id=LONG,
    song=TEXT,
    status=INT,
    ts=LONG,
    user_agent=TEXT,
    user_id=TEXT,
)

# CSV events have no user agent. Their numeric fields are unreliable, so they are read as strings.
CSV_EVENT = text_schema(name for name in EVENT.names if name != "user_agent")

# The fields of one song file, in file order.
SONG_RECORD = schema(
    num_songs=INT,
    artist_id=TEXT,
    artist_latitude=DOUBLE,
    artist_longitude=DOUBLE,
    artist_location=TEXT,
    artist_name=TEXT,
    song_id=TEXT,
    title=TEXT,
    duration=DOUBLE,
    year=INT,
)

SONG = schema(song_id=TEXT, title=TEXT, artist_id=TEXT, year=INT, duration=DOUBLE)
ARTIST = schema(
    artist_id=TEXT, name=TEXT, location=TEXT, latitude=DOUBLE, longitude=DOUBLE
)
USER = schema(user_id=TEXT, first_name=TEXT, last_name=TEXT, gender=TEXT, level=TEXT)
TIME = schema(
    start_time=TIMESTAMP, hour=INT, day=INT, week=INT, month=INT, year=INT, weekday=INT
)
SONGPLAY = schema(
    songplay_id=LONG,
    start_time=TIMESTAMP,
    user_id=TEXT,
    level=TEXT,
    song_id=TEXT,
    artist_id=TEXT,
    session_id=LONG,
    location=TEXT,
    user_agent=TEXT,
)
# Columns copied unchanged from an event to its songplay.
PLAY_CONTEXT = ("user_id", "level", "session_id", "location", "user_agent")

# Tables that grow with time are partitioned by UTC month.
MONTH = schema(year=INT, month=INT)
BY_MONTH = tuple(MONTH.names)

# The natural key of each star schema table, excluding surrogate keys.
NATURAL_KEYS = {
    "songs": ("song_id",),
    "artists": ("artist_id",),
    "users": ("user_id",),
    "songplays": ("user_id", "start_time", "session_id"),
}
