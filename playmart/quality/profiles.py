"""Data profiling: completeness of the source tables and previews of the loaded tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, trim, when
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType, StructField

from playmart.operators.ranking import top_overall
from playmart.operators.unions import union_with_label
from playmart.schemas import EVENT, SONG_RECORD
from playmart.sources.tables import read_table

# The fields of each source, and the subset that feeds NOT NULL columns.
PROFILED = {
    "listen_log": (EVENT.names, ("ts", "user_id")),
    "song_catalog": (SONG_RECORD.names, ("song_id", "artist_id")),
}
# The key column and the most descriptive non-key column of each star table.
PREVIEWED = {
    "songplays": ("songplay_id", "song_id"),
    "users": ("user_id", "last_name"),
    "songs": ("song_id", "title"),
    "artists": ("artist_id", "name"),
}


def _typed_cell_sql(index: int, field: StructField) -> str:
    """Build a column's ``stack`` arguments, one per SQL type, to avoid casting numbers to text."""
    sql_types = {
        "bigint": IntegralType,
        "double": (FloatType, DoubleType),
        "string": DataType,
    }
    target_type = next(
        name for name, cls in sql_types.items() if isinstance(field.dataType, cls)
    )
    casts = (
        f"CAST({f'`{field.name}`' if name == target_type else 'NULL'} AS {name})"
        for name in sql_types
    )
    return f"{index}, {', '.join(casts)}"


def profile_columns(df: DataFrame, required_cols: Sequence[str] = ()) -> DataFrame:
    """Count rows, nulls, blanks and exact distinct values per column in a single scan.

    For columns in ``required_cols``, ``passed`` is true if there are no nulls or blanks.
    """
    stack_args = ", ".join(
        _typed_cell_sql(index, field) for index, field in enumerate(df.schema)
    )
    value_counts = (
        df.selectExpr(
            f"stack({len(df.columns)}, {stack_args}) AS (place, whole, real, text)"
        )
        .groupBy("place", "whole", "real", "text")
        .count()
    )
    is_null = isnull("whole") & isnull("real") & isnull("text")
    column_stats = value_counts.groupBy("place").agg(
        F.sum("count").alias("row_count"),
        F.sum(when(is_null, col("count"))).alias("nulls"),
        F.sum(when(trim("text") == "", col("count"))).alias("blanks"),
        count_if(~is_null).alias("distinct_values"),
    )
    column_names = df.sparkSession.tvf.posexplode(lit(df.columns)).toDF(
        "place", "column_name"
    )
    passed = when(
        col("column_name").isin(*required_cols), col("nulls") + col("blanks") == 0
    )
    profile = column_names.join(column_stats, "place", "left").drop("place").fillna(0)
    return profile.withColumn("passed", passed)


def preview(df: DataFrame, key: str, label_col: str, limit: int = 5) -> DataFrame:
    """Return the first rows ordered by key and label, nulls last, with the total row count."""
    order_by = [isnull(key), key, isnull(label_col), label_col]
    return top_overall(df.select(key, label_col), order_by, limit).select(
        "position",
        col(key).cast("string").alias("row_key"),
        col(label_col).alias("label"),
        df.agg(count("*")).scalar().alias("table_rows"),
    )


def source_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, blanks and distinct values per source field, and check the required fields."""
    profiles = {
        name: profile_columns(
            read_table(spark, data_dir, name).select(*fields), required_cols
        )
        for name, (fields, required_cols) in PROFILED.items()
    }
    return union_with_label("table_name", profiles)


def star_table_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored star table's row count and first five rows in key order."""
    previews = {
        name: preview(read_table(spark, data_dir, f"stored_{name}"), key, label_col)
        for name, (key, label_col) in PREVIEWED.items()
    }
    return union_with_label("table_name", previews)
