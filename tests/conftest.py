"""Shared pytest fixtures."""

from tests.fixtures import (
    any_dir,
    at_scale,
    data_dir,
    empty_dir,
    large_dir,
    spark,
    store,
    untidy_dir,
)

__all__ = [
    "any_dir",
    "at_scale",
    "data_dir",
    "empty_dir",
    "large_dir",
    "spark",
    "store",
    "untidy_dir",
]
