"""Crash-safe rewrites of a plain Parquet table's partitions with rows derived from that table.

Spark's overwrite deletes a partition before moving the new one in, so a crash in between would
lose the only copy. New rows are therefore staged next to the table first. One numbered write-ahead
log entry records that staging is complete, and a second that the rewrite has been applied. A
rewrite with only the first entry is replayed before the table is next read for an update.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit
from pyspark.sql.types import StructType

from playmart.sources import filesystem
from playmart.sources.sinks import overwrite, overwrite_partitions, write_parquet

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class FolderTable:
    """A Parquet directory whose partition columns, if any, hold dates or integers."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()

    def read(self) -> DataFrame:
        """Read the table's current contents."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the partition paths of the rows in ``df``, relative to the table root."""
        return {name for (name,) in df.select(self._partition()).distinct().collect()}

    def is_in(self, partitions: Collection[str]) -> Column:
        """Build a predicate matching rows in ``partitions``. Table scans prune all others."""
        return self._partition().isin(*partitions)

    def overwrite(self, df: DataFrame, to_truncate: Collection[str] = ()) -> None:
        """Overwrite the partitions in ``df`` and empty those in ``to_truncate``.

        The write is not staged, so ``df`` must be recomputable after a failure.
        """
        if not self.partition_by:
            overwrite(df, self.path)
            return
        overwrite_partitions(df, self.path, self.partition_by)
        for partition in to_truncate:
            overwrite(df.drop(*self.partition_by).limit(0), f"{self.path}/{partition}")

    def rewrite(self, df: DataFrame, may_be_emptied: set[str] = frozenset()) -> None:
        """Safely replace the partitions in ``df`` and truncate any others in ``may_be_emptied``."""
        staging_id = uuid.uuid4().hex
        write_parquet(df.select(*self.schema.names), self._beside(staging_id))
        to_truncate = may_be_emptied and may_be_emptied - self.partitions_of(
            self._staged(staging_id)
        )
        log_entry = json.dumps({"staged": staging_id, "emptied": sorted(to_truncate)})
        filesystem.publish_text(
            self.spark, self._note(self._last_note() + 1), log_entry
        )
        self._apply_open_note()
        filesystem.remove_own_folder(self.spark, self._beside(staging_id))

    def recover(self) -> None:
        """Complete an interrupted rewrite. Call before reading the table for another rewrite."""
        if staging_path := self._apply_open_note():
            logger.warning(
                "Finished a stopped rewrite. Its copy of rows can be removed: %s",
                staging_path,
            )

    def _apply_open_note(self) -> str | None:
        entry_no = self._last_note()
        if entry_no % 2 == 0:
            return None
        log_entry = json.loads(filesystem.read_text(self.spark, self._note(entry_no)))
        self.overwrite(self._staged(log_entry["staged"]), log_entry["emptied"])
        filesystem.publish_text(self.spark, self._note(entry_no + 1), "{}")
        return self._beside(log_entry["staged"])

    def _partition(self) -> Column:
        segments = (
            concat(lit(f"{n}="), col(n).cast("string")) for n in self.partition_by
        )
        return concat_ws("/", *segments)

    def _beside(self, name: str) -> str:
        return f"{self.path.rstrip('/')}.rewrites/{name}"

    def _staged(self, staging_id: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self._beside(staging_id))

    def _note(self, entry_no: int) -> str:
        return self._beside(f"{entry_no:012d}.json")

    def _last_note(self) -> int:
        return filesystem.find_last_file_number(self.spark, self._note)
