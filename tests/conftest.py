"""Shared fixtures: one local Spark session, table folders, DuckDB views.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest

from leadsync.schemas import ALL_TABLES
from leadsync.session import local_session
from leadsync.sources.tables import ParquetTables


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    return os.path.join(data_dir(), scale)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="leadsync-tests")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="leadsync-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001():
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def tables001(spark, sf001):
    return ParquetTables(spark, sf001)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in ALL_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck001(sf001):
    return duck_for(sf001)


def with_lead_report(con: duckdb.DuckDBPyConnection, lead_report) -> duckdb.DuckDBPyConnection:
    """Adds a lead report that Spark made, for SQL that goes on from there."""
    folder = tempfile.mkdtemp(prefix="lead-report-") + "/rows"
    lead_report.write.parquet(folder)
    con.execute(f"CREATE OR REPLACE VIEW lead_report AS SELECT * FROM read_parquet('{folder}/*.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall())


def assert_same_rows(df, con, sql: str, show: int = 5):
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql)
    extra = got - want
    missing = want - got
    msg = (
        f"spark rows {sum(got.values())}, duckdb rows {sum(want.values())}; "
        f"only in spark {list(extra.elements())[:show]}; only in duckdb {list(missing.elements())[:show]}"
    )
    assert not extra and not missing, msg
