"""Tests for table store commits and the scratch directory."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error

from playmart.parallel import run_concurrently
from playmart.schemas import INT, TEXT, schema
from playmart.sources import scratch
from playmart.sources.store import Split, Store, Table
from tests.comparing import assert_rows
from tests.samples import make_dataframe

KEY_VALUE_SCHEMA = schema(key=TEXT, value=INT)
PLAIN_TABLE = Table("plain", KEY_VALUE_SCHEMA)
OTHER_TABLE = Table("other", KEY_VALUE_SCHEMA)
UPSERT_TABLE = Table("keyed", KEY_VALUE_SCHEMA, upsert_key=("key",))
ORDERED_UPSERT_TABLE = Table(
    "greatest", KEY_VALUE_SCHEMA, upsert_key=("key",), newest_by="value"
)
PARTITIONED_TABLE = Table("partitioned", KEY_VALUE_SCHEMA, partition_by=("key",))


@pytest.fixture
def pairs(spark, store):
    store.create(
        PLAIN_TABLE, OTHER_TABLE, UPSERT_TABLE, ORDERED_UPSERT_TABLE, PARTITIONED_TABLE
    )
    return lambda *rows: make_dataframe(spark, "key string, value int", rows)


def reopen_store(store: Store) -> Store:
    return Store(store.spark, store.root)


def test_commits_persist_after_reopening_store(store, pairs):
    store.commit(
        append={
            PLAIN_TABLE: pairs(("a", 1)),
            PARTITIONED_TABLE: pairs(("007", 1), (None, 2)),
        }
    )
    version = store.version
    snapshot_df = store.read(PLAIN_TABLE)
    store.commit(append={PLAIN_TABLE: pairs(("b", 2))}, marks={"job": 4})
    reopened = reopen_store(store)
    assert_rows(
        reopened.read_marking_new(PLAIN_TABLE, version),
        [("a", 1, False), ("b", 2, True)],
    )
    assert_rows(reopened.read(PARTITIONED_TABLE), [("007", 1), (None, 2)])
    assert (reopened.version, reopened.mark("job"), reopened.mark("other")) == (
        store.version,
        4,
        None,
    )

    reopened.commit(replace={PLAIN_TABLE: pairs()})
    assert_rows(reopened.read(PLAIN_TABLE), [])
    assert_rows(snapshot_df, [("a", 1)])


def test_failed_commit_leaves_tables_unchanged(store, pairs):
    store.commit(append={PLAIN_TABLE: pairs(("a", 1))})
    failing_df = pairs(("b", 2)).withColumn(
        "key", raise_error("disk full").cast("string")
    )
    with pytest.raises(Exception, match="disk full"):
        store.commit(
            replace={PLAIN_TABLE: pairs(("c", 3))},
            append={OTHER_TABLE: failing_df},
            marks={"job": 1},
        )
    assert_rows(reopen_store(store).read(PLAIN_TABLE), [("a", 1)])
    assert reopen_store(store).mark("job") is None


def test_conflicting_commit_is_rejected(store, pairs):
    concurrent_writer = reopen_store(store)
    store.commit(append={PLAIN_TABLE: pairs(("a", 1))})
    with pytest.raises(FileExistsError):
        concurrent_writer.commit(append={PLAIN_TABLE: pairs(("b", 2))})
    assert_rows(reopen_store(store).read(PLAIN_TABLE), [("a", 1)])


def list_parquet_dirs(store: Store) -> set[Path]:
    return {file.parent for file in Path(store.root).rglob("*.parquet")}


def test_upserts_supersede_rows_before_and_after_compaction(store, pairs):
    for rows in [("a", 5), ("b", 1)], [("a", 2)], [("b", 3)], [("c", 4), ("b", 2)]:
        store.commit(
            append={UPSERT_TABLE: pairs(*rows), ORDERED_UPSERT_TABLE: pairs(*rows)}
        )
    for expected_dir_count in 8, 2:
        assert len(list_parquet_dirs(store)) == expected_dir_count
        assert_rows(
            reopen_store(store).read(UPSERT_TABLE), [("a", 2), ("b", 2), ("c", 4)]
        )
        assert_rows(
            reopen_store(store).read(ORDERED_UPSERT_TABLE),
            [("a", 5), ("b", 3), ("c", 4)],
        )
        store.compact(UPSERT_TABLE)
        store.compact(ORDERED_UPSERT_TABLE)


def test_drop_and_reset_delete_only_files_from_current_run(store, pairs):
    store.commit(append={PLAIN_TABLE: pairs(("a", 1))})
    previous_run_dirs = list_parquet_dirs(store)
    reopened = reopen_store(store)
    reopened.commit(
        append=dict.fromkeys([PLAIN_TABLE, OTHER_TABLE, UPSERT_TABLE], pairs(("b", 2)))
    )
    reopened.commit(replace={OTHER_TABLE: pairs(("c", 3))})
    reopened.drop(PLAIN_TABLE)
    reopened.reset(OTHER_TABLE)
    assert list_parquet_dirs(store) == previous_run_dirs | set(
        map(Path, reopened.folders_in_use())
    )
    assert_rows(reopened.read(UPSERT_TABLE), [("b", 2)])


def test_load_can_span_multiple_commits(store):
    initial_arrival_no = store.next_arrival_no()
    store.commit(ends_load=False)
    assert reopen_store(store).next_arrival_no() == initial_arrival_no
    store.commit()
    assert reopen_store(store).next_arrival_no() > initial_arrival_no


def test_split_allows_one_empty_output(store, pairs):
    for rows in [("a", 1), ("b", 9), ("c", None)], [("d", 8)]:
        split = Split(pairs(*rows), col("value") > 5, PLAIN_TABLE, OTHER_TABLE)
        store.commit(
            append={PLAIN_TABLE: split, UPSERT_TABLE: pairs(*rows)},
            replace={OTHER_TABLE: split},
        )
        assert_rows(store.read(OTHER_TABLE), [row for row in rows if row[0] in "ac"])
    assert_rows(store.read(PLAIN_TABLE), [("b", 9), ("d", 8)])
    assert store.read(UPSERT_TABLE).count() == 4


def test_create_reset_and_drop_table(store, pairs):
    store.commit(append={PLAIN_TABLE: pairs(("a", 1))})
    store.create(PLAIN_TABLE)
    assert not store.is_new(PLAIN_TABLE)
    with pytest.raises(ValueError, match="another table named plain"):
        store.create(Table("plain", schema(key=INT)))
    store.reset(PLAIN_TABLE)
    assert store.read(PLAIN_TABLE).dtypes == pairs().dtypes
    assert store.read(PLAIN_TABLE).isEmpty()
    store.drop(PLAIN_TABLE)
    with pytest.raises(LookupError, match="no table named plain"):
        reopen_store(store).read(PLAIN_TABLE)


def test_scratch_scope_deletes_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))

    def write_scratch_file() -> Path:
        return Path.from_uri(
            scratch.materialize(spark.range(1), "rows").inputFiles()[0]
        )

    unscoped_file = write_scratch_file()
    with scratch.scratch_scope(spark):
        scoped_files = [
            write_scratch_file(),
            *run_concurrently(spark, [write_scratch_file]),
        ]
    assert all(
        file.is_relative_to(checkpoint_dir) for file in [unscoped_file, *scoped_files]
    )
    assert [file.exists() for file in [unscoped_file, *scoped_files]] == [
        True,
        False,
        False,
    ]


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(spark, "rows")
