"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``.

Nothing is cached on the executors. Rows that are needed more than once are written down instead,
which survives the loss of any executor and lets each reader skip the columns it doesn't use.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from playmart.sources.filesystem import remove_own_folder
from playmart.sources.sinks import write_parquet


def _unique_name(label: str) -> str:
    return f"{label}-{uuid.uuid4().hex}"


_scope_folder = ContextVar("scope_folder", default=_unique_name("playmart"))


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="playmart-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path inside the current scratch directory."""
    return f"{_get_scratch_root(spark)}/{_scope_folder.get()}/{_unique_name(label)}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a new scratch directory within the block and delete it on exit.

    A DataFrame built inside the block must be written or collected before the block exits.
    """
    name = _unique_name("playmart")
    scope_dir = f"{_get_scratch_root(spark)}/{name}"
    token = _scope_folder.set(name)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        remove_own_folder(spark, scope_dir)


def materialize(
    rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to the scratch directory and read it back.

    This truncates the lineage and gives the optimizer the actual data size instead of an estimate.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, label)
    write_parquet(rows, path, partition_by)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(dfs: Iterable[DataFrame], label: str) -> DataFrame:
    """Materialize the union of one or more DataFrames, writing each before fetching the next."""
    path = None
    for df in dfs:
        path = path or scratch_path(df.sparkSession, label)
        write_parquet(df, path, mode="append")
    return df.sparkSession.read.schema(df.schema).parquet(path)
