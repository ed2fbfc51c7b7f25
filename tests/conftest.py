"""Shared pytest fixtures, including the Spark session and test data directories."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tallyforge.session import build_session
from tallyforge.sources.files import create_marker
from tallyforge.sources.warehouse import Warehouse
from tests.messy_tables import build_messy_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir():
    """Return the path to a dataset large enough for meaningful holdout accuracy."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def messy_dir(sample_dir, tmp_path_factory):
    return build_messy_tables(sample_dir, tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def scattered(spark, monkeypatch):
    """Disable partition coalescing and force salted shuffle joins to simulate large-scale execution."""
    monkeypatch.setattr("tallyforge.operators.joins.BROADCAST_BYTES", 0)
    monkeypatch.setattr("tallyforge.operators.joins.ROWS_PER_SALT", 20)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield spark
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def stop_before_write(monkeypatch):
    """Return a context manager that injects and expects a failure between a table's file write and its commit."""

    @contextmanager
    def inject_commit_failure(table):
        def create_marker_or_fail(spark, path):
            if f"/{table}/" in path:
                raise OSError("the cluster went away")
            create_marker(spark, path)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="the cluster went away"
        ):
            patch.setattr(
                "tallyforge.sources.warehouse.create_marker", create_marker_or_fail
            )
            yield

    return inject_commit_failure
