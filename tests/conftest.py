"""Shared fixtures: one local Spark session, the test-data folder, DuckDB views over it."""

from __future__ import annotations

import os
import tempfile

import pytest

from netprism.session import build_session, checkpoint_root

TABLES = ["netflow", "proxy_log", "wire_event", "host_segment", "watchlist", "web_hit",
          "service_note", "text_message", "embeddings"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[*]", app_name="netprism-tests", shuffle_partitions=8)
    checkpoint_root(session, tempfile.mkdtemp(prefix="netprism-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def duck(sf_dir):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="netprism-test-")
