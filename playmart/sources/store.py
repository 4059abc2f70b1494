"""Parquet tables with atomic multi-table commits.

Spark writes each change to its own directory, ``data/part=<commit>/table=<name>``. A change becomes
visible only once a numbered file in ``_commits`` references that part, so a job that fails midway
leaves every table unchanged. Commits never modify or delete files, so a DataFrame keeps reading the
same snapshot until its table is dropped, reset or compacted. A store supports only one writing
application at a time.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import substring_index, when
from pyspark.sql.types import StructType

from playmart.operators.dedup import last_per_key
from playmart.parallel import run_concurrently
from playmart.schemas import TEXT, schema
from playmart.sources import filesystem
from playmart.sources.sinks import write_parquet

MAX_ROWS_PER_LOAD = 10**12
# Parquet falls back to plain encoding once a column's dictionary is full (1 MB by default).
# Each open file holds its dictionaries in memory, so larger ones are opt-in per table.
_LARGE_DICTIONARY_OPTIONS = {"parquet.dictionary.page.size": str(16 << 20)}


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition.

    With an ``upsert_key``, an appended row supersedes earlier rows with the same key, so a load
    writes only changed rows; keys must be unique within each append. The latest row is chosen by
    commit order, or by the highest ``newest_by`` value if that is set.

    Each file is sorted by ``sort_by`` so that range filters on that column can skip row groups.

    ``large_dictionaries`` reduces file size for repeated high-cardinality strings, such as titles.
    """

    name: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    upsert_key: tuple[str, ...] = ()
    newest_by: str | None = None
    sort_by: str | None = None
    large_dictionaries: bool = False


@dataclass(frozen=True, eq=False)
class Split:
    """Rows routed by a condition to one of two unpartitioned tables in a single pass.

    Pass the same ``Split`` to ``Store.commit`` as the change for both tables.
    """

    rows: DataFrame
    condition: Column
    if_true: Table
    otherwise: Table


Changes = Mapping[Table, DataFrame | Split]
Parts = list[str]
"""A table's parts, ordered from oldest to newest."""
Marks = Mapping[str, int | Callable[[], int]]
"""Progress markers to commit. Callables are evaluated after the data has been written."""


def _write_options(*tables: Table) -> Mapping[str, str]:
    return (
        _LARGE_DICTIONARY_OPTIONS
        if any(table.large_dictionaries for table in tables)
        else {}
    )


class Store:
    """The tables under one root directory, as of the latest commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._lock = threading.Lock()
        self._own_parts: set[tuple[str, str]] = set()
        self.version = filesystem.find_last_file_number(spark, self._commit_file)
        self._state = {
            "tables": {},
            "created": {},
            "parts": {},
            "marks": {},
            "loads": self.version,
        }
        if self.version:
            self._state |= json.loads(
                filesystem.read_text(spark, self._commit_file(self.version))
            )

    def tables(self) -> list[Table]:
        """Return the definitions of all existing tables."""
        return [
            Table(**{**definition, "schema": StructType.fromJson(definition["schema"])})
            for definition in self._state["tables"].values()
        ]

    def mark(self, name: str) -> int | None:
        """Return the last committed progress marker for ``name``, such as a stream's batch ID."""
        return self._state["marks"].get(name)

    def load_no(self) -> int:
        """Return the load number of the next commit."""
        return self._state["loads"] + 1

    def next_arrival_no(self) -> int:
        """Return the current load's starting arrival number, above those of all earlier loads."""
        return self.load_no() * MAX_ROWS_PER_LOAD

    def create(self, *tables: Table) -> None:
        """Create each table, empty, if it does not already exist."""
        existing = {table.name: table.schema for table in self.tables()}
        for table in tables:
            if existing.get(table.name, table.schema) != table.schema:
                raise ValueError(
                    f"{self.root} already has another table named {table.name}"
                )
        if missing := [table for table in tables if table.name not in existing]:
            self.reset(*missing)

    def reset(self, *tables: Table) -> None:
        """Drop the tables if they exist and recreate them empty, in a single commit."""
        with self._lock:
            definitions = {
                t.name: {**vars(t), "schema": t.schema.jsonValue()} for t in tables
            }
            self._publish(
                tables=self._state["tables"] | definitions,
                created=self._state["created"]
                | dict.fromkeys(definitions, self.version + 1),
                parts=self._state["parts"] | {name: [] for name in definitions},
            )
        self.free_superseded(*tables)

    def drop(self, *tables: Table) -> None:
        """Drop the tables if they exist."""
        with self._lock:
            remaining = sorted(
                self._state["tables"].keys() - {table.name for table in tables}
            )
            self._publish(
                tables={name: self._state["tables"][name] for name in remaining},
                created={name: self._state["created"][name] for name in remaining},
                parts={name: self._state["parts"][name] for name in remaining},
            )
        self.free_superseded(*tables)

    def free_superseded(self, *tables: Table) -> None:
        """Delete the tables' unreferenced directories that were committed by this instance.

        Data from earlier runs is left for its owner to delete; ``folders_in_use`` lists what to keep.
        """
        names = {table.name for table in tables}
        with self._lock:
            active = {
                (name, part)
                for name in names
                for part in self._state["parts"].get(name, [])
            }
            superseded = {
                entry for entry in self._own_parts if entry[0] in names
            } - active
            self._own_parts -= superseded
        for name, part in superseded:
            filesystem.remove_own_folder(self.spark, self._table_folder(part, name))

    def folders_in_use(self) -> list[str]:
        """Return the directories under ``data`` that the current version references."""
        table_parts = self._state["parts"].items()
        return [
            self._table_folder(part, name)
            for name, parts in table_parts
            for part in parts
        ]

    def created_in(self, table: Table) -> int:
        """Return the version in which the table was last created or reset."""
        self._require(table)
        return self._state["created"][table.name]

    def is_new(self, table: Table) -> bool:
        """Return True if nothing has been written to the table since it was created."""
        return not self._parts(table)

    def read(self, table: Table) -> DataFrame:
        """Read the current snapshot of a table."""
        return self._read_parts(table, self._parts(table)).select(*table.schema.names)

    def read_marking_new(self, table: Table, since_version: int) -> DataFrame:
        """Read a table, adding an ``is_new`` flag for rows written after ``since_version``."""
        is_new = substring_index("part", "-", 1).cast("bigint") > since_version
        df = self._read_parts(table, self._parts(table))
        return df.select(*table.schema.names, is_new.alias("is_new"))

    def create_views(self) -> None:
        """Register each table's current snapshot as a temporary view with the same name."""
        for table in self.tables():
            self.read(table).createOrReplaceTempView(table.name)

    def commit(
        self,
        append: Changes | None = None,
        replace: Changes | None = None,
        marks: Marks | None = None,
        ends_load: bool = True,
    ) -> None:
        """Atomically append to some tables, overwrite others and record progress markers.

        Each commit ends the current load; pass ``ends_load=False`` to continue it in the next one.
        """
        append, replace = append or {}, replace or {}
        part, written_tables = self._write({**append, **replace})
        progress = {
            name: mark() if callable(mark) else mark
            for name, mark in (marks or {}).items()
        }
        with self._lock:
            parts = self._state["parts"] | {table.name: [] for table in replace}
            self._publish(
                parts=parts | {name: [*parts[name], part] for name in written_tables},
                marks=self._state["marks"] | progress,
                loads=self._state["loads"] + ends_load,
            )
            self._own_parts.update((name, part) for name in written_tables)

    def compact(self, table: Table) -> None:
        """Compact a table built from many small commits into a single part of well-sized files.

        Rows are sorted by ``sort_by``, or else the upsert key, so filters on it skip most files.
        """
        if self.is_new(table):
            return
        df = self.read(table)
        sort_cols = [table.sort_by] if table.sort_by else table.upsert_key
        if sort_cols:
            repartitioned = df.repartitionByRange(*sort_cols).sortWithinPartitions(
                *sort_cols
            )
        else:
            repartitioned = df.hint("rebalance", *table.partition_by)
        self.commit(replace={table: repartitioned}, ends_load=False)
        self.free_superseded(table)

    def _require(self, table: Table) -> None:
        if table.name not in self._state["tables"]:
            raise LookupError(f"{self.root} has no table named {table.name}")

    def _parts(self, table: Table) -> Parts:
        self._require(table)
        return self._state["parts"][table.name]

    def _part_folder(self, part: str) -> str:
        return f"{self.root}/data/part={part}"

    def _table_folder(self, part: str, name: str) -> str:
        return f"{self._part_folder(part)}/table={name}"

    def _write(self, changes: Changes) -> tuple[str, list[str]]:
        """Write the changes concurrently; return the new part and the tables with files in it."""
        part = f"{self.version + 1:012d}-{uuid.uuid4().hex[:12]}"
        writes = {}
        for table, change in changes.items():
            self._require(table)
            if isinstance(change, Split):
                writes[change] = partial(self._write_split, change, part)
            else:
                writes[table] = partial(self._write_rows, table, change, part)
        if sum(isinstance(target, Split) for target in writes) > 1:
            raise ValueError("A commit can hold only one split")
        run_concurrently(self.spark, writes.values())
        path_exists = partial(filesystem.exists, self.spark)
        return part, [
            t.name for t in changes if path_exists(self._table_folder(part, t.name))
        ]

    def _write_rows(self, table: Table, df: DataFrame, part: str) -> None:
        output_df = df.select(*table.schema.names).to(table.schema)
        if table.sort_by:
            output_df = output_df.sortWithinPartitions(
                *table.partition_by, table.sort_by
            )
        folder = self._table_folder(part, table.name)
        write_parquet(output_df, folder, table.partition_by, **_write_options(table))

    def _write_split(self, split: Split, part: str) -> None:
        union_schema = schema(split.if_true.schema, split.otherwise.schema, table=TEXT)
        name = when(split.condition, split.if_true.name).otherwise(split.otherwise.name)
        df = (
            split.rows.withColumn("table", name)
            .select(*union_schema.names)
            .to(union_schema)
        )
        options = _write_options(split.if_true, split.otherwise)
        write_parquet(df, self._part_folder(part), ["table"], mode="append", **options)

    def _read_parts(self, table: Table, parts: Parts) -> DataFrame:
        read_schema = schema(table.schema, part=TEXT)
        if not parts:
            # Unlike an empty list of rows, the optimizer knows this is empty and eliminates joins.
            nulls = [
                f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                for f in read_schema
            ]
            return self.spark.range(0).selectExpr(*nulls).limit(0)
        reader = self.spark.read.schema(read_schema).option(
            "basePath", f"{self.root}/data"
        )
        df = reader.parquet(*(self._table_folder(part, table.name) for part in parts))
        if table.upsert_key and len(parts) > 1:
            return last_per_key(df, table.upsert_key, [table.newest_by or "part"])
        return df

    def _publish(self, **updates: dict | int) -> None:
        state = self._state | updates
        filesystem.publish_text(
            self.spark, self._commit_file(self.version + 1), json.dumps(state)
        )
        self._state, self.version = state, self.version + 1

    def _commit_file(self, version: int) -> str:
        return f"{self.root}/_commits/{version:012d}.json"
