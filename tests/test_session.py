"""Test that library defaults apply to library writes and leave the caller's session unchanged."""

from contextlib import ExitStack

import pyarrow.parquet as pq
import pytest

from playmart.session import default_settings
from playmart.sources.sinks import write_parquet

TIMESTAMP_TYPE_KEY = "spark.sql.parquet.outputTimestampType"


@pytest.fixture
def plain(spark):
    session = spark.newSession()
    session.conf.unset(TIMESTAMP_TYPE_KEY)
    return session


def test_writes_timestamps_with_min_max_statistics(plain, tmp_path):
    timestamps = plain.range(0, 2, numPartitions=1).selectExpr(
        "timestamp_millis(id) AS instant"
    )
    write_parquet(timestamps, str(tmp_path / "table"))
    [file] = tmp_path.glob("table/*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).statistics.has_min_max
    assert plain.conf.get(TIMESTAMP_TYPE_KEY, None) is None


def test_explicit_session_config_overrides_defaults(plain):
    plain.conf.set(TIMESTAMP_TYPE_KEY, "INT96")
    with default_settings(plain, {TIMESTAMP_TYPE_KEY: "TIMESTAMP_MICROS"}):
        assert plain.conf.get(TIMESTAMP_TYPE_KEY) == "INT96"
    assert plain.conf.get(TIMESTAMP_TYPE_KEY, None) == "INT96"


def test_setting_persists_until_last_overlapping_context_exits(plain):
    first, second = ExitStack(), ExitStack()
    for stack in first, second:
        stack.enter_context(
            default_settings(plain, {TIMESTAMP_TYPE_KEY: "TIMESTAMP_MICROS"})
        )
    first.close()
    assert plain.conf.get(TIMESTAMP_TYPE_KEY) == "TIMESTAMP_MICROS"
    second.close()
    assert plain.conf.get(TIMESTAMP_TYPE_KEY, None) is None
