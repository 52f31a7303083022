"""Shared fixtures for the Spark session and feed directories."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

from spokehouse.session import build_session
from spokehouse.storage.warehouse import Warehouse
from tests.feeds import generate_dirty_feeds, write_feeds
from tests.running import CLUSTER_LIKE_SETTINGS, make_warehouse

# Small jobs don't benefit from the optimising JIT compiler, and spawn a process per file written.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
if sys.platform == "linux":
    JVM_OPTIONS += " -Djdk.lang.Process.launchMechanism=VFORK"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local Spark session that retries a failed task once."""
    settings = {
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_feeds(tmp_path_factory.mktemp("odd"), **generate_dirty_feeds())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_feeds(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return make_warehouse(spark, tmp_path)


@pytest.fixture
def configure(spark):
    """Override Spark session settings and restore them after the test."""
    original_conf = spark.conf.getAll
    changed_keys = set()

    def apply_settings(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            changed_keys.add(name)
            spark.conf.set(name, value)

    yield apply_settings
    for name in changed_keys:
        if name in original_conf:
            spark.conf.set(name, original_conf[name])
        else:
            spark.conf.unset(name)


@pytest.fixture
def like_a_cluster(configure):
    configure(CLUSTER_LIKE_SETTINGS)
