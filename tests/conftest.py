"""Shared fixtures: one local Spark session and DuckDB views over the sample tables.

The folder holding the sample scales (sf0.001, sf0.01, sf0.1) and the odd-rows copy is read
from the environment variable TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from marketlens.session import local_session
from marketlens.sources.tables import TABLE_NAMES


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="marketlens-tests-")
    # The shared checkpoint folder comes from the session's settings when they name one;
    # otherwise stored results go under this scratch warehouse.
    session = local_session(4, app="marketlens-tests", **{"spark.sql.warehouse.dir": f"{scratch}/warehouse"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf01() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


def duck_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return con


@pytest.fixture(scope="session")
def duck_sf01(sf01):
    return duck_for(sf01)


@pytest.fixture(scope="session")
def duck_odd(odd):
    return duck_for(odd)
