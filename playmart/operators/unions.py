"""Helpers for unioning DataFrames."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_with_label(label_col: str, dfs: Mapping[str | int, DataFrame]) -> DataFrame:
    """Union DataFrames by name, prepending a ``label_col`` column with each one's key in ``dfs``.

    Missing columns are filled with nulls.
    """
    labelled = (
        df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()
    )
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), labelled)
