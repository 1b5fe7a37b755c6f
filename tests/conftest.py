"""Shared fixtures: one local session and the test data folders from TEST_DATA_DIR."""

from __future__ import annotations

import os

import duckdb
import pytest

from txrisk.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session(4, app="txrisk-tests")
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def duck(small_dir):
    con = duckdb.connect()
    for name in ["payments", "legacy_payments", "payment_requests", "banks", "tet_dates"]:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{small_dir}/{name}.parquet'")
    return con
