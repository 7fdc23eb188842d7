"""Shared fixtures: one local Spark session, the test data folders and DuckDB views."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from tapline.session import build_session

TABLES = ("brewery_landing", "api_responses", "directory_listing", "dag", "dag_run", "task_instance")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp"))
    session = build_session(
        "tapline-tests",
        master="local[4]",
        **{
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": f"{scratch}/checkpoints",
            "spark.sql.warehouse.dir": f"{scratch}/warehouse",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{data_root()}/odd"


# Ids landed twice with the same fetch and landing stamps but different fields: which of the
# two is newer is left open, so exact comparisons of per-id results leave them out.
AMBIGUOUS_IDS = """
SELECT DISTINCT a.id FROM brewery_landing a JOIN brewery_landing b
  ON a.id = b.id AND a.fetched_at = b.fetched_at AND a.landed_at = b.landed_at
 AND row(a.country, a.id, a.name, a.brewery_type, a.state_province, a.state, a.city, a.street, a.address_1, a.address_2, a.address_3, a.postal_code, a.phone, a.website_url, a.latitude, a.longitude)
     IS DISTINCT FROM row(b.country, b.id, b.name, b.brewery_type, b.state_province, b.state, b.city, b.street, b.address_1, b.address_2, b.address_3, b.postal_code, b.phone, b.website_url, b.latitude, b.longitude)
"""


@pytest.fixture(scope="session")
def unambiguous_dirs(tmp_path_factory) -> dict[str, str]:
    """Copies of the sf0.001 and odd folders whose landing lacks the ambiguous ids."""
    out = {}
    for folder in ("sf0.001", "odd"):
        target = tmp_path_factory.mktemp(f"unambiguous-{folder}")
        source = f"{data_root()}/{folder}"
        con = duck_views(source)
        con.execute(
            f"COPY (SELECT * FROM brewery_landing WHERE id IS NULL OR id NOT IN ({AMBIGUOUS_IDS})) "
            f"TO '{target}/brewery_landing.parquet' (FORMAT parquet)"
        )
        for table in TABLES:
            if table != "brewery_landing":
                os.symlink(f"{source}/{table}.parquet", target / f"{table}.parquet")
        out[folder] = str(target)
    return out


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con
