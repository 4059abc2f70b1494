"""Apply user erasure requests, rewriting only the affected partitions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    make_date,
    unix_millis,
    when,
    zeroifnull,
)

from playmart.functions.conditions import all_non_empty, present
from playmart.functions.times import month_parts
from playmart.operators.joins import lookup_join
from playmart.operators.unions import union_with_label
from playmart.parallel import run_concurrently
from playmart.schemas import BY_MONTH
from playmart.sources.rewrites import FolderTable
from playmart.sources.scratch import materialize, scratch_path
from playmart.sources.sinks import write_parquet
from playmart.sources.tables import read_log, read_table


def erase_users(table: FolderTable, requests: DataFrame) -> DataFrame:
    """Delete rows whose ``user_id`` exactly matches a request; null and empty ids never match.

    Returns before, erased and after row counts for each previously non-empty partition. Erased
    rows are physically removed from the table's files. An interrupted run loses no other rows, and
    rerunning it completes the erasure.
    """
    table.recover()
    df = table.read()
    partition_by = table.partition_by
    requested_ids = materialize(
        requests.filter(all_non_empty("user_id")).select("user_id").distinct(),
        "requests",
    )
    user_counts = df.groupBy(*partition_by, "user_id").count()
    flagged = lookup_join(
        user_counts, requested_ids.withColumn("asked", lit(True)), ["user_id"], "left"
    )
    counts_before = flagged.groupBy(*partition_by).agg(
        F.sum("count").alias("rows_before"),
        F.sum(when(present("asked"), col("count"))).alias("rows_erased"),
        count("asked").alias("users_erased"),
    )
    counts_before = materialize(counts_before, "erasure-plan")
    is_affected = col("rows_erased") > 0
    if affected_partitions := table.partitions_of(counts_before.filter(is_affected)):
        retained = lookup_join(
            df.filter(table.is_in(affected_partitions)),
            requested_ids,
            ["user_id"],
            "left_anti",
        )
        table.rewrite(retained, may_be_emptied=affected_partitions)

    counts_after = (
        table.read().groupBy(*partition_by).agg(count("*").alias("rows_after"))
    )
    metrics = ("rows_before", "rows_erased", "users_erased", "rows_after")
    grouped = counts_before.unionByName(counts_after, allowMissingColumns=True).groupBy(
        *partition_by
    )
    report = grouped.agg(*(zeroifnull(F.sum(name)).alias(name) for name in metrics))
    return report.filter(col("rows_before") > 0).withColumn("rewritten", is_affected)


def user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply erasure requests to copies of the tables and report the impact per partition."""
    requests = read_table(spark, data_dir, "erasure_requests")

    def erase_from_copy(
        df: DataFrame, partition_by: tuple[str, ...], date: Column
    ) -> DataFrame:
        copy = FolderTable(spark, scratch_path(spark, "copy"), df.schema, partition_by)
        write_parquet(df.hint("rebalance", *partition_by), copy.path, partition_by)
        report = erase_users(copy, requests)
        return report.select(date.cast("date").alias("partition_date"), "*").drop(
            *partition_by
        )

    songplays = read_table(spark, data_dir, "stored_songplays")
    monthly_plays = songplays.withColumns(month_parts(unix_millis("start_time")))
    tables = {
        "log": (read_log(spark, data_dir), ("file_date",), col("file_date")),
        "songplays": (monthly_plays, BY_MONTH, make_date(*BY_MONTH, lit(1))),
        "users": (read_table(spark, data_dir, "stored_users"), (), lit(None)),
    }
    reports = run_concurrently(
        spark, [partial(erase_from_copy, *table) for table in tables.values()]
    )
    return union_with_label("table_name", dict(zip(tables, reports)))
