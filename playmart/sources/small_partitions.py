"""Read and write Parquet tables with many small partitions.

On a mounted file system, Hadoop may spawn a process for each file and directory it creates, and
Spark commits and lists them all from one machine. Here, tasks write, list and read the partition
directories directly, using Spark's Hive-style layout. Other file systems fall back to Spark's I/O.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from playmart.session import shuffle_width
from playmart.sources.filesystem import HIDDEN_NAME, mounted_path, publish_text
from playmart.sources.sinks import overwrite, write_parquet

ROWS_PER_BATCH = 2048

# Spark's placeholder for a null partition value, and the characters it percent-encodes in paths.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ESCAPED = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_STATIC_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

Batches = Iterator[pa.RecordBatch]


def overwrite_small_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Overwrite a table partitioned by string or integer columns, writing ``_SUCCESS`` last.

    The input must be hash-partitioned so that a retried task overwrites its own files.
    """
    spark = rows.sparkSession
    if not (root := mounted_path(spark, path)):
        overwrite(rows, path, partition_by)
        return
    file_schema = to_arrow_schema(rows.drop(*partition_by).schema)

    def escape(value: str | int | None) -> str:
        text = "" if value is None else str(value)
        return (
            _ESCAPED.sub(lambda match: f"%{ord(match[0]):02X}", text)
            or _HIVE_DEFAULT_PARTITION
        )

    def split_by_partition(batches: Batches) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            offset = 0
            data = batch.select(file_schema.names).cast(file_schema)
            for key, group in groupby(
                zip(*(batch[name].to_pylist() for name in partition_by))
            ):
                num_rows = sum(1 for _ in group)
                yield key, data.slice(offset, num_rows)
                offset += num_rows

    def write_partitions(batches: Batches) -> Batches:
        task = TaskContext.get()
        for index, (key, group) in enumerate(
            groupby(split_by_partition(batches), itemgetter(0))
        ):
            folder = os.path.join(
                root, *(f"{n}={escape(v)}" for n, v in zip(partition_by, key))
            )
            file_name = f"part-{task.partitionId():05d}-{index}.parquet"
            temp_path = f"{folder}/.{file_name}.{task.taskAttemptId()}"
            os.makedirs(folder, exist_ok=True)
            with open(temp_path, "wb") as file, pq.ParquetWriter(
                file, file_schema
            ) as writer:
                for _, chunk in group:
                    writer.write_batch(chunk)
            os.replace(temp_path, f"{folder}/{file_name}")
        yield from ()

    write_parquet(
        rows.limit(0), path, partition_by, "overwrite", **_STATIC_OVERWRITE_OPTIONS
    )
    write_df = rows.sortWithinPartitions(*partition_by).mapInArrow(
        write_partitions, "nothing int"
    )
    write_df.write.format("noop").mode("overwrite").save()
    publish_text(spark, f"{path}/_SUCCESS", "")


def _is_partitioned(folder: str, partition_by: Sequence[str]) -> bool:
    for name in partition_by:
        if not os.path.isdir(folder):
            return False
        with os.scandir(folder) as entries:
            folder = next(
                (e.path for e in entries if e.name.startswith(f"{name}=")), ""
            )
    return bool(folder)


def read_small_partitions(
    spark: SparkSession, path: str, schema: StructType, partition_by: Sequence[str]
) -> DataFrame:
    """Read a table that may be partitioned by ``partition_by``; each action relists partitions."""
    root = mounted_path(spark, path)
    if not (root and _is_partitioned(root, partition_by)):
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    arrow_schema = to_arrow_schema(schema)
    data_cols = [name for name in schema.names if name not in partition_by]

    def list_visible_paths(folder: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in os.listdir(folder)
            if not HIDDEN_NAME.search(name)
        ]

    def list_subfolders(batches: Batches) -> Batches:
        for folder in (
            folder for batch in batches for folder in batch["folder"].to_pylist()
        ):
            yield pa.record_batch(
                {"folder": pa.array(list_visible_paths(folder), pa.string())}
            )

    def build_batches(
        chunks: list[pa.RecordBatch], row_keys: list[list]
    ) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(chunks).combine_chunks()
        for name, column in zip(partition_by, zip(*row_keys)):
            table = table.append_column(name, pa.array(column, pa.string()))
        return table.select(arrow_schema.names).cast(arrow_schema).to_batches()

    def read_partitions(batches: Batches) -> Batches:
        chunks, row_keys = [], []
        for folder in (
            folder for batch in batches for folder in batch["folder"].to_pylist()
        ):
            escaped = (
                name.partition("=")[2]
                for name in folder.split("/")[-len(partition_by) :]
            )
            key = [
                None if text == _HIVE_DEFAULT_PARTITION else unquote(text)
                for text in escaped
            ]
            for file_path in list_visible_paths(folder):
                with pa.OSFile(file_path) as source, pq.ParquetFile(source) as file:
                    for chunk in file.iter_batches(
                        ROWS_PER_BATCH, None, data_cols, use_threads=False
                    ):
                        chunks.append(chunk)
                        row_keys += [key] * len(chunk)
                        if len(row_keys) >= ROWS_PER_BATCH:
                            yield from build_batches(chunks, row_keys)
                            chunks, row_keys = [], []
        if row_keys:
            yield from build_batches(chunks, row_keys)

    # An RDD-backed DataFrame has no size estimate, so Spark never mistakes this for a small table.
    folders = spark.createDataFrame(
        spark.sparkContext.parallelize([(root,)], 1), "folder string"
    )
    for _ in partition_by:
        folders = folders.mapInArrow(list_subfolders, folders.schema)
        folders = folders.repartition(shuffle_width(spark), "folder")
    return folders.mapInArrow(read_partitions, schema)
