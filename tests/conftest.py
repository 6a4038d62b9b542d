"""Shared fixtures: one local Spark session, the test-data folders (from
TEST_DATA_DIR, which must be set) and DuckDB connections over them."""

from __future__ import annotations

import os

import duckdb
import pytest

from jobsight.operators.skills import default_terms
from jobsight.session import build_session
from jobsight.sources.tables import skill_terms

TABLES = ["raw_jobs", "search_requests", "response_pages", "skill_terms"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("jobsight-tests", master="local[4]",
                            conf={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g",
                                  "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints"))})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def terms(spark):
    """The default skill dictionary."""
    return default_terms(skill_terms(spark, f"{data_root()}/sf0.001"))


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
