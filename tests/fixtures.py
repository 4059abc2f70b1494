"""Fixtures for the Spark session, test datasets and running large-input code paths on small data."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from playmart.operators import baskets, events, joins
from playmart.session import build_session
from playmart.sources.store import Store
from playmart.sources.tables import TABLES
from tests.samples import write_tables
from tests.untidy import generate_dirty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.buffer.pageSize": "1m",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        # A large, fractional-hour UTC offset exposes any dependency on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.", returncode=4
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return a data directory with enough listeners to measure model accuracy reliably."""
    return _get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def untidy_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("untidy"), generate_dirty_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {name: [] for name in TABLES})


@pytest.fixture(params=["typical", "untidy"])
def any_dir(request) -> str:
    """Parametrize over typical data with default settings and dirty data with ``at_scale``."""
    if request.param == "typical":
        return request.getfixturevalue("data_dir")
    request.getfixturevalue("at_scale")
    return request.getfixturevalue("untidy_dir")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def at_scale(spark, monkeypatch):
    """Force large-input code paths: no automatic broadcasts, and many salts, blocks and tiles."""
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 7)
    monkeypatch.setattr(events, "USUAL_LAST_ITEM", 4)
    monkeypatch.setattr(baskets, "TILE_ITEMS", 4)
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in spark_conf.items():
        spark.conf.set(key, value)
    yield
    for key in spark_conf:
        spark.conf.unset(key)
