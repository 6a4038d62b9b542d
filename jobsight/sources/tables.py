"""Reading the project's tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..session import ensure_utc


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``: ``name.parquet`` (a file
    or a folder of parts) if it exists, else a folder called ``name``."""
    base = data_dir.rstrip("/")
    candidate = f"{base}/{name}.parquet"
    if "://" in base or os.path.exists(candidate):
        return candidate
    return f"{base}/{name}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table as Parquet with its declared schema, so that a wrong
    column type fails at once and only the columns a plan uses are read.
    The session is pinned to UTC, which the engine's time rules assume."""
    ensure_utc(spark)
    schema = schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def raw_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_jobs")


def skill_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "skill_terms")


def search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_requests")


def response_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "response_pages")
