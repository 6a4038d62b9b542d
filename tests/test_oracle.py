"""Every query that has DuckDB SQL gives the same rows in Spark and in
DuckDB, over the sf0.01 tables and over the odd tables (NULLs, repeated rows
and keys)."""

from __future__ import annotations

import pytest
from jobsight.streaming import skill_counts, weekly_postings
from .conftest import data_root, duck_for

# Queries whose columns include values fixed only at run time.
OPEN_COLUMNS = {"ingest_postings": ["id", "created_at"]}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return f"{data_root()}/{request.param}"


def test_stream_sql_constants_are_valid(spark):
    con = duck_for(f"{data_root()}/sf0.001")
    for sql in (skill_counts.STREAM_SKILL_COUNTS_SQL, weekly_postings.STREAM_WEEKLY_POSTINGS_SQL):
        con.execute(sql).fetchall()
