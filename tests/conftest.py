"""Shared fixtures for the Spark session and sample tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from netweft.session import get_or_create_session
from netweft.sources.tables import Warehouse
from tests.odd_network import EdgeCaseNetwork
from tests.support import write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        # On tables this small the optimizing JIT compiler takes more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # DST starts in this time zone on 2024-03-31, in the middle of the sample telemetry, so
        # any calculation that depends on the session time zone produces a wrong result.
        "spark.sql.session.timeZone": "Europe/Berlin",
    }
    session = get_or_create_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("odd"), **EdgeCaseNetwork(seed=2).tables()
    )


@pytest.fixture
def sources(tmp_path_factory):
    """Return a factory that writes records, keyed by table name, to a new source directory."""
    return lambda **tables: write_sources(tmp_path_factory.mktemp("sources"), **tables)


@pytest.fixture
def warehouse(spark, warehouse_dir) -> Warehouse:
    return Warehouse(spark, warehouse_dir)


@pytest.fixture
def warehouse_dir(tmp_path) -> str:
    return str(tmp_path / "warehouse")
