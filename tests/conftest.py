"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import duckdb
import pytest

from pingtrail.operators import contacts, pairs, skew
from pingtrail.session import build_session
from tests.odd_rows import TABLES, write_with_edge_case_rows


@pytest.fixture(scope="session")
def spark():
    settings = {
        # Retry failed tasks, as a cluster would.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("pingtrail-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_tables():
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory, sample_tables):
    """Return the path to a copy of the sample tables with edge-case rows added."""
    folder = tmp_path_factory.mktemp("data")
    write_with_edge_case_rows(sample_tables / "sf0.01", folder)
    return str(folder)


@pytest.fixture(scope="session")
def duck(data_dir):
    """Yield a DuckDB connection with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        yield connection


@pytest.fixture
def session_setting(spark):
    """Yield a function that sets a Spark config value for the duration of the test."""
    changed_keys = []

    def set_conf(name, value):
        changed_keys.append(name)
        spark.conf.set(name, value)

    yield set_conf
    for name in changed_keys:
        spark.conf.unset(name)


@pytest.fixture
def as_if_huge(monkeypatch):
    """Lower thresholds so small data exercises the code paths for hot keys, large lookups and large groups."""
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 30)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(pairs, "LISTED_SIDE", 2)
    monkeypatch.setattr(pairs, "MATRIX_SIDE", 2)
    monkeypatch.setattr(contacts, "CROWDED_HOMES", 3)
