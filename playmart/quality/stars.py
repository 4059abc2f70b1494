"""Integrity checks and diffs across all five tables of a stored star schema."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    isnull,
    last_day,
    lit,
    struct,
    trunc,
    unix_millis,
    when,
    xxhash64,
    zeroifnull,
)

from playmart import schemas
from playmart.functions.conditions import true_condition_names, present
from playmart.operators.joins import fits_broadcast
from playmart.operators.sieves import sieve_of, sift
from playmart.operators.unions import union_with_label
from playmart.parallel import run_concurrently
from playmart.plans import star, warehouse
from playmart.sources.scratch import scratch_path, scratch_scope
from playmart.sources.sinks import write_parquet
from playmart.sources.store import Store, Table
from playmart.sources.tables import read_catalog, read_log

logger = logging.getLogger(__name__)

# Columns to compare for each table of the keyed star: key first, metadata columns excluded.
_COMPARED_COLUMNS = {
    star.SONGPLAYS: schemas.SONGPLAY.names,
    star.USERS: schemas.USER.names,
    star.SONGS: schemas.SONG.names,
    star.ARTISTS: schemas.ARTIST.names,
    star.TIME: schemas.TIME.names,
}
_WAREHOUSE_KEYS = {**schemas.NATURAL_KEYS, "time": ("start_time",)}
_DIFF_TYPES = ("only_incremental", "only_rebuilt", "changed")
_SIDES = ("ours", "theirs")


def _find_diff_candidates(
    dfs: list[DataFrame], key: str, value_cols: list[str]
) -> list[DataFrame]:
    """Prefilter each side to a superset of rows with unmatched keys or differing 64-bit hashes."""
    # xxhash64 skips nulls, so also hash a null flag for each column.
    row_hash = xxhash64(*value_cols, *map(isnull, value_cols))
    left, right = (
        df.select(key, row_hash.alias(side)) for df, side in zip(dfs, _SIDES)
    )
    mismatches = left.join(right, key, "full").filter(
        ~col("ours").eqNullSafe(col("theirs"))
    )
    key_filter = sieve_of(mismatches, [key])
    return [sift(df, [key], key_filter)[0] for df in dfs]


def _find_differing_keys(incremental: Store, rebuilt: Store, table: Table) -> DataFrame:
    key, *value_cols = _COMPARED_COLUMNS[table]
    dfs = [incremental.read(table), rebuilt.read(table)]
    if table is star.SONGPLAYS and not all(map(fits_broadcast, dfs)):
        dfs = _find_diff_candidates(dfs, key, value_cols)
    left, right = (
        df.select(key, struct(*value_cols).alias(side)) for df, side in zip(dfs, _SIDES)
    )
    change_flags = {
        name: ~col("ours")[name].eqNullSafe(col("theirs")[name]) for name in value_cols
    }
    diff_type = when(~present("theirs"), "only_incremental").when(
        ~present("ours"), "only_rebuilt"
    )
    joined = left.join(right, key, "full")
    return joined.filter(~col("ours").eqNullSafe(col("theirs"))).select(
        (unix_millis(key) if table is star.TIME else col(key))
        .cast("string")
        .alias("row_key"),
        diff_type.otherwise("changed").alias("difference"),
        when(present("ours", "theirs"), true_condition_names(change_flags)).alias(
            "columns"
        ),
    )


def compare_stars(incremental: Store, rebuilt: Store, details_path: str) -> DataFrame:
    """Diff two keyed star schemas, counting rows, unmatched keys and changed rows per table.

    Each differing key is written to the new directory ``details_path`` with its table and changed
    columns; timestamp keys are written as epoch milliseconds. Neither store is modified.
    """
    with scratch_scope(incremental.spark):
        diffs = {
            table.name: _find_differing_keys(incremental, rebuilt, table)
            for table in _COMPARED_COLUMNS
        }
        all_diffs = union_with_label("table_name", diffs)
        write_parquet(all_diffs, details_path, ["table_name"])
    details = incremental.spark.read.schema(all_diffs.schema).parquet(details_path)

    def build_summary(table: Table) -> DataFrame:
        diff_counts = (
            count_if(col("difference") == diff_type).alias(diff_type)
            for diff_type in _DIFF_TYPES
        )
        row_counts = (
            store.read(table).agg(count("*")).scalar().alias(name)
            for store, name in (
                (incremental, "rows_incremental"),
                (rebuilt, "rows_rebuilt"),
            )
        )
        return (
            details.filter(col("table_name") == table.name)
            .agg(*diff_counts)
            .select(*row_counts, "*")
        )

    return union_with_label(
        "table_name", {table.name: build_summary(table) for table in _COMPARED_COLUMNS}
    )


def _check_keys(store: Store, table: Table) -> DataFrame:
    key_cols = _WAREHOUSE_KEYS[table.name]
    keys = store.read(table).select(*key_cols, lit(True).alias("stored"))
    if is_dimension := table is not warehouse.SONGPLAYS:
        keys = keys.union(store.read(warehouse.SONGPLAYS).select(*key_cols, lit(False)))
    row_count = col("rows")
    reference_count = col("uses")
    key_counts = keys.groupBy(*key_cols).agg(
        count_if("stored").alias("rows"), count_if(~col("stored")).alias("uses")
    )
    return key_counts.agg(
        zeroifnull(F.sum(row_count)).alias("row_count"),
        count_if(row_count > 0).alias("key_count"),
        count_if(row_count > 1).alias("repeated_keys"),
        when(lit(is_dimension), count_if(reference_count == 0)).alias("unused_keys"),
        when(lit(is_dimension), count_if(row_count == 0)).alias("missing_keys"),
        (count_if(row_count != 1) == 0).alias("passed"),
    )


def _log_first_rows(store: Store, table: Table) -> None:
    order_by = map(asc_nulls_last, [*_WAREHOUSE_KEYS[table.name], *table.schema.names])
    rows = store.read(table).orderBy(*order_by).take(5)
    logger.info(
        "First rows of %s:%s", table.name, "".join(f"\n  {row}" for row in rows)
    )


def check_warehouse(store: Store) -> DataFrame:
    """Report each star table's row count, duplicate keys and broken references; log its first rows.

    A table has ``passed`` if its keys are unique and every key referenced by a songplay exists.
    """
    tables = warehouse.STAR_TABLES
    run_concurrently(
        store.spark, [partial(_log_first_rows, store, table) for table in tables]
    )
    return union_with_label(
        "table_name", {table.name: _check_keys(store, table) for table in tables}
    )


def star_rebuild_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a keyed star schema loaded incrementally by month with a full rebuild."""
    catalog = read_catalog(spark, data_dir)
    log = read_log(spark, data_dir)
    first_day = trunc("file_date", "month")
    dates = catalog.select("file_date").union(log.select("file_date"))
    month_ranges = sorted(
        dates.select(first_day, last_day("file_date")).distinct().collect()
    )

    def build_star(batch_filters: list) -> Store:
        store = Store(spark, scratch_path(spark, "star"))
        store.create(*star.TABLES)
        for batch_filter in batch_filters:
            star.load_songs(store, catalog.filter(batch_filter))
            star.load_events(store, log.filter(batch_filter))
        return store

    monthly_filters = [col("file_date").between(*bounds) for bounds in month_ranges]
    stores = run_concurrently(
        spark, [partial(build_star, monthly_filters), partial(build_star, [lit(True)])]
    )
    return compare_stars(*stores, scratch_path(spark, "star-differences"))
