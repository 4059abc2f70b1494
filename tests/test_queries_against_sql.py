"""Test that each query with a reference SQL file returns the same columns and rows as that SQL."""

import re

import pytest

from playmart.plans.increments import songplays_append_new
from playmart.queries import find_queries
from tests.comparing import (
    assert_matches_sql,
    get_physical_plan,
    collect_rows,
    sql_path,
)
from tests.samples import read_rows

QUERIES = find_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if sql_path(query).exists()]
# These queries return a fixed number of rows even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "insert_guard_audit": 6,
    "listening_by_weekday_hour": 168,
    "source_null_profile": 28,
    "star_rebuild_diff": 5,
    "upgrade_funnel": 4,
    "warehouse_incremental_load": 4,
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_typical_data(spark, data_dir, name):
    query = QUERIES[name]
    assert_matches_sql(query(spark, data_dir), sql_path(query).read_text(), data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_dirty_data_with_hot_keys(spark, untidy_dir, at_scale, name):
    result = QUERIES[name](spark, untidy_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result)
    )
    assert_matches_sql(result, sql_path(QUERIES[name]).read_text(), untidy_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_row_count_on_empty_tables(spark, empty_dir, name):
    assert len(
        collect_rows(QUERIES[name](spark, empty_dir))
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize(
    "name",
    ["rolling_active_listeners", "top_artists_by_region", "peak_concurrent_plays"],
)
def test_scans_push_down_play_filter_and_prune_columns(spark, data_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, data_dir))
    scans = re.findall("PushedFilters: (.*), ReadSchema: (.*)", plan)
    assert scans
    for filters, columns in scans:
        assert "EqualTo(page,NextSong)" in filters
        assert len(columns.split(",")) <= 5


def test_appended_songplays_get_new_unique_ids(spark, any_dir):
    inserted = songplays_append_new(spark, any_dir)
    sql = sql_path(songplays_append_new, "songplays_append_new_without_ids").read_text()
    assert_matches_sql(inserted.drop("songplay_id"), sql, any_dir)

    ids = [row[0] for row in collect_rows(inserted.select("songplay_id"))]
    assert len(set(ids)) == len(ids)
    assert min(ids) > max(
        row["songplay_id"] for row in read_rows(any_dir, "stored_songplays")
    )
