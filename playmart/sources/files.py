"""Readers for raw JSON and CSV files, using explicit schemas and the library's column names.

A path may be a directory, which is searched recursively, or a glob. In addition to its own fields,
every record has:

* ``arrival_no``, ``file_path`` and ``file_date``: the collector's ingest metadata, if present.
  Otherwise the last two are derived from the file, and ``number_arrivals`` assigns the first.
* ``unparsed``: the raw text of a record that doesn't match the schema, otherwise null.
* ``source``: the source it was read from, and ``split``: the file split within that source.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    nullif,
    parse_url,
    posexplode,
    regexp_replace,
    regexp_substr,
    replace,
    struct,
    substr,
    substring_index,
    unix_millis,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from playmart.functions.csv_text import RFC_4180
from playmart.functions.times import utc_date
from playmart.operators.joins import lookup_join
from playmart.operators.scans import scan_in_blocks, exclusive_running_sum
from playmart.schemas import (
    CSV_EVENT,
    EVENT,
    LONG,
    SONG_RECORD,
    INGEST_METADATA,
    TEXT,
    camel_case,
    schema,
)
from playmart.session import default_settings
from playmart.sources import filesystem, small_files
from playmart.sources.scratch import materialize

# Subdirectories of an input root.
SONG_FOLDER = "song_data"
LOG_FOLDER = "log_data"

_RECURSIVE_OPTIONS = {"recursiveFileLookup": "true"}
_JSON_READ_OPTIONS = {**_RECURSIVE_OPTIONS, "pathGlobFilter": "*.json"}
# Log part files may be gzipped.
_LOG_READ_OPTIONS = {**_RECURSIVE_OPTIONS, "pathGlobFilter": "{*.json,part-*.json.gz}"}
_LOG_PATH = r"(\.json|/part-[^/]*\.json\.gz)\z"

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")

Paths = str | list[str]
JsonKeyMapper = Callable[[str], str]
"""Maps a column name to its field name in the source files."""


def _source(uri_col: str = "_metadata.file_path") -> Column:
    """Return a file's source: the file itself, or the ``.json`` directory of a Spark part file."""
    path = col(uri_col)
    directory = substring_index(path, "/part-", 1)
    return when(directory.endswith(".json"), directory).otherwise(path)


def _relative_path(spark: SparkSession, directory: str, uri: Column | str) -> Column:
    """Decode a file URI into a path relative to ``directory``."""
    path = url_decode(replace(parse_url(uri, lit("PATH")), lit("+"), lit("%2B")))
    return substr(
        path, lit(len(filesystem.absolute_path(spark, directory).rstrip("/")) + 2)
    )


def _list_input_files(df: DataFrame) -> DataFrame:
    """List the ``uri`` of every input file of ``df``, including empty files that the scan skips.

    The URIs go from Spark's file listing directly to the executors, bypassing Python.
    """
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(df._jdf.inputFiles())
    encoder = jvm.org.apache.spark.sql.Encoders.STRING()
    uri_rdd = spark._jsc.sc().parallelize(
        uris, 1 + uris.length() // 10_000, encoder.clsTag()
    )
    uri_dataset = spark._jsparkSession.createDataset(uri_rdd, encoder)
    return DataFrame(uri_dataset.toDF(), spark).toDF("uri")


def _resolve_mounted_path(spark: SparkSession, directory: str) -> str | None:
    """Return a directory path tasks can open directly; None if unmounted, a glob or one source."""
    local_path = filesystem.mounted_path(spark, directory)
    is_plain = (
        local_path
        and not _GLOB_CHARACTER.search(local_path)
        and not local_path.endswith(".json")
    )
    return local_path if is_plain and os.path.isdir(local_path) else None


def _file_date(file_name_col: str, modified_ms: Column) -> Column:
    date_from_name = regexp_substr(file_name_col, lit(r"\d{4}-\d\d-\d\d")).try_cast(
        "date"
    )
    return coalesce(date_from_name, utc_date(modified_ms))


def _provenance_columns() -> list[Column]:
    split = struct("_metadata.file_name", "_metadata.file_block_start")
    return [_source().alias("source"), split.alias("split")]


def _build_file_schema(
    metadata: StructType, fields: StructType, key_of: JsonKeyMapper
) -> StructType:
    field_types = {key_of(field.name): field.dataType for field in fields}
    return schema(schema(**field_types), metadata, unparsed=TEXT)


def _normalize_records(
    raw: DataFrame, fields: StructType, key_of: JsonKeyMapper
) -> DataFrame:
    modified_ms = unix_millis("_metadata.file_modification_time")
    fallbacks = {
        "arrival_no": lit(None).cast("bigint"),
        "file_path": _source(),
        "file_date": _file_date("_metadata.file_name", modified_ms),
    }
    return raw.select(
        *(
            (coalesce(name, fallback) if name in raw.columns else fallback).alias(name)
            for name, fallback in fallbacks.items()
        ),
        *(col(key_of(name)).alias(name) for name in fields.names),
        "unparsed",
        *_provenance_columns(),
    )


def _read_json_records(
    reader: DataFrameReader | DataStreamReader,
    path: Paths,
    fields: StructType,
    key_of: JsonKeyMapper,
) -> DataFrame:
    options = _LOG_READ_OPTIONS if fields is EVENT else _JSON_READ_OPTIONS
    json_reader = reader.schema(
        _build_file_schema(INGEST_METADATA, fields, key_of)
    ).options(**options)
    return _normalize_records(
        json_reader.json(path, columnNameOfCorruptRecord="unparsed"), fields, key_of
    )


def _stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_json_events(spark: SparkSession, path: Paths) -> DataFrame:
    """Read events from JSON Lines log files."""
    return _read_json_records(spark.read, path, EVENT, camel_case)


def read_json_songs(spark: SparkSession, path: Paths) -> DataFrame:
    """Read records from JSON song files."""
    return _read_json_records(spark.read, path, SONG_RECORD, str)


def read_json_texts(spark: SparkSession, path: Paths) -> DataFrame:
    """Read each small JSON file into a single ``raw_text`` row with its file metadata."""
    texts = spark.read.options(**_JSON_READ_OPTIONS).text(path, wholetext=True)
    raw = texts.withColumn("unparsed", lit(None).cast("string"))
    return _normalize_records(raw, schema(raw_text=TEXT), lambda name: "value")


def read_selected_sources(
    read_fn: Callable[[SparkSession, Paths], DataFrame],
    spark: SparkSession,
    directory: str,
    sources: list[str],
) -> DataFrame:
    """Use ``read_fn`` to read only ``sources``, given as paths relative to ``directory``."""
    paths = [
        _GLOB_CHARACTER.sub(r"\\\g<0>", f"{directory}/{source}") for source in sources
    ]
    # Cap file listing parallelism; by default Spark would launch one task per file.
    parallelism = str(spark.sparkContext.defaultParallelism)
    with default_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    ):
        records = read_fn(spark, paths)
    with_relative_paths = records.withColumns(
        {
            "file_path": nullif("file_path", "source"),
            "source": _relative_path(spark, directory, "source"),
        }
    )
    return with_relative_paths.withColumn("file_path", coalesce("file_path", "source"))


def read_listed_texts(sources: DataFrame, directory: str) -> DataFrame | None:
    """Read the JSON files listed in the ``source`` column, which may have any number of rows.

    Equivalent to ``read_selected_sources`` with ``read_json_texts``. Returns None unless the
    directory is on a mounted file system.
    """
    if not (local_path := _resolve_mounted_path(sources.sparkSession, directory)):
        return None
    return small_files.read_texts(sources, local_path, ".json").select(
        lit(None).cast(LONG).alias("arrival_no"),
        col("source").alias("file_path"),
        _file_date("file_name", col("modified_ms")).alias("file_date"),
        "raw_text",
        lit(None).cast(TEXT).alias("unparsed"),
        "source",
        struct("file_name", lit(0).cast(LONG).alias("file_block_start")).alias("split"),
    )


def stream_json_events(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream events from JSON Lines log files as they arrive."""
    return _read_json_records(
        _stream_reader(spark, files_per_batch), path, EVENT, camel_case
    )


def stream_json_songs(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream records from JSON song files as they arrive."""
    return _read_json_records(
        _stream_reader(spark, files_per_batch), path, SONG_RECORD, str
    )


def stream_landed_log(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream rows from a landed Parquet log as its files arrive."""
    reader = _stream_reader(spark, files_per_batch).options(**_RECURSIVE_OPTIONS)
    return reader.schema(schema(INGEST_METADATA, EVENT)).parquet(path)


def read_csv_events(
    spark: SparkSession,
    path: str,
    fields: StructType = CSV_EVENT,
    stamped: bool = False,
    may_be_crlf: bool = True,
) -> DataFrame:
    """Read CSV files with headers into string columns, keeping empty fields as empty strings.

    If ``stamped``, files have an extra trailing ``arrival_no`` field. Records end in LF or CRLF.
    """
    metadata = schema(arrival_no=TEXT) if stamped else schema()
    reader = spark.read.schema(_build_file_schema(metadata, fields, camel_case))
    # Disable column pruning so a wrong field count is detected whichever columns are selected.
    raw = reader.options(**RFC_4180, **_RECURSIVE_OPTIONS, columnPruning="false").csv(
        path,
        header=True,
        multiLine=True,
        lineSep="\n",
        columnNameOfCorruptRecord="unparsed",
    )
    if stamped:
        raw = raw.withColumn("arrival_no", col("arrival_no").try_cast(LONG))
    elif may_be_crlf:
        # Spark's line ending detection would also rewrite CRLFs inside quoted fields.
        last_col = camel_case(fields.names[-1])
        raw = raw.withColumn(last_col, regexp_replace(last_col, r"\r\z", ""))
    return _normalize_records(raw, fields, camel_case).fillna("", fields.names)


def with_read_order(records: DataFrame) -> DataFrame:
    """Add the columns that ``number_by_read_order`` needs once the records are materialized.

    ``records`` must come directly from a reader.
    """
    order_cols = {
        "_split": xxhash64("source", "split"),
        "_serial": monotonically_increasing_id(),
    }
    return records.withColumns(order_cols)


def number_by_read_order(materialized: DataFrame, start: int = 0) -> DataFrame:
    """Assign ``arrival_no`` by file path and line. Sorts only per-split counts, never records."""
    splits = materialized.groupBy("source", "split", "_split").agg(
        count("*").alias("size"), F.min("_serial").alias("low")
    )
    cumulative = scan_in_blocks(
        splits, [], ["source", "split"], before=exclusive_running_sum("size")
    )
    offsets = cumulative.select(
        "_split", (col("before") + start - col("low")).alias("_offset")
    )
    joined = lookup_join(materialized, materialize(offsets, "offsets"), ["_split"])
    numbered = joined.withColumn("arrival_no", col("_serial") + col("_offset"))
    return numbered.drop("_split", "_serial", "_offset")


def number_arrivals(records: DataFrame, start: int = 0) -> DataFrame:
    """Assign ``arrival_no`` to records coming directly from a reader, parsing them only once."""
    return number_by_read_order(materialize(with_read_order(records), "records"), start)


def materialize_records(records: DataFrame, stamped: bool, start: int = 0) -> DataFrame:
    """Materialize a reader's records for reuse, assigning ``arrival_no`` unless ``stamped``."""
    if stamped:
        return materialize(records.drop("split"), "records")
    return number_arrivals(records, start).drop("split")


def list_json_sources(
    spark: SparkSession, directory: str, is_log: bool = False
) -> DataFrame:
    """List each JSON source's relative path (``source``) and size (``bytes``) without opening it.

    Source names end in ``.json``. If ``is_log``, their part files may be gzipped.
    """
    if local_path := _resolve_mounted_path(spark, directory):
        is_json = (
            col("path").rlike(_LOG_PATH) if is_log else col("path").endswith(".json")
        )
        listing = small_files.list_files(spark, local_path).filter(is_json)
        source = _source("path")
    else:
        reader = spark.read.format("binaryFile").options(
            **(_LOG_READ_OPTIONS if is_log else _JSON_READ_OPTIONS)
        )
        files = reader.load(directory)
        sizes = files.select(col("_metadata.file_path").alias("uri"), "length")
        listing = sizes.unionByName(
            _list_input_files(files).withColumn("length", lit(0))
        )
        source = _relative_path(spark, directory, _source("uri"))
    sources = listing.groupBy(source.alias("source")).agg(
        F.sum("length").alias("bytes")
    )
    return sources.filter(~col("source").endswith(".gz"))


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON files as unparsed lines, leaving ``arrival_no`` null."""
    lines = spark.read.options(**_LOG_READ_OPTIONS).text(path)
    return lines.select(
        lit(None).cast("bigint").alias("arrival_no"),
        _source().alias("file_path"),
        col("value").alias("raw_text"),
        *_provenance_columns(),
    )


def read_whole_files(
    spark: SparkSession, root: str, subdir: str, with_empty: bool = False
) -> DataFrame:
    """Read the full text of each small file in ``subdir``, with its path relative to ``root``."""
    files = spark.read.options(**_RECURSIVE_OPTIONS).text(
        f"{root}/{subdir}", wholetext=True
    )
    path = _relative_path(spark, root, "_metadata.file_path")
    texts = files.select(path.alias("file_path"), col("value").alias("raw_text"))
    if not with_empty:
        return texts
    listing = _list_input_files(files).select(
        _relative_path(spark, root, "uri").alias("file_path")
    )
    return listing.join(texts, "file_path", "left").fillna("")


def split_into_lines(files: DataFrame) -> DataFrame:
    """Explode files into one ``raw_text`` row per line, with ``file_path`` and 0-based ``line_no``."""
    lines = posexplode(F.split("raw_text", "\n")).alias("line_no", "raw_text")
    return files.select("file_path", lines)
