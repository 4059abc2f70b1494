"""Helpers for small control files on any Hadoop file system (HDFS, object store, local)."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

# File and directory names that Spark's readers ignore.
HIDDEN_NAME = re.compile(r"\A\.|\A_[^=]*\Z|\._COPYING_\Z")


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path, without scheme or host."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path for ``path``, or None if it is only accessible through Hadoop."""
    fs, _ = resolve_hadoop_path(spark, path)
    return absolute_path(spark, path) if fs.getUri().getScheme() == "file" else None


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def find_last_file_number(spark: SparkSession, path_of: Callable[[int], str]) -> int:
    """Find the highest file number by exponential search, avoiding a directory listing.

    Files must be numbered from 1 without gaps.
    """
    number, step = 0, 1
    while step:
        if exists(spark, path_of(number + step)):
            number, step = number + step, step * 2
        else:
            step //= 2
    return number


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Only use on one the caller named and created in this run."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)
