"""Profiles and cleaning jobs over the raw history: missing values, shape,
statistics, duplicates, the two cleaners and their audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import profile
from ..operators.clean import dedup_by_identity, normalize_employment_type
from ..schemas import RAW_COLUMNS
from ..sources.tables import raw_jobs
from . import curated
from .curated import CURATED_SQL, sql_strip, sql_title


def clean_audit(raw: DataFrame, jobs: DataFrame) -> DataFrame:
    """NULLs per column before and after the full clean."""
    before = profile.null_counts(raw.select(*RAW_COLUMNS)).withColumnRenamed("null_count", "raw_nulls")
    after = profile.null_counts(jobs.select(*RAW_COLUMNS)).withColumnRenamed("null_count", "clean_nulls")
    return before.join(after, "column_name").select("column_name", "raw_nulls", "clean_nulls")


def preview_rows(jobs: DataFrame, n: int = 10) -> DataFrame:
    """The n jobs with the lowest ids; a bounded top-n, not a full sort."""
    return jobs.orderBy("id").limit(n)


# ---- runners -----------------------------------------------------------------

def run_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_counts(raw_jobs(spark, data_dir))


def run_null_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_mask(raw_jobs(spark, data_dir))


def run_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.table_profile(raw_jobs(spark, data_dir))


def run_describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_columns(raw_jobs(spark, data_dir), ["id", "created_at"])


def run_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.duplicate_rows(raw_jobs(spark, data_dir))


def run_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.duplicate_keys(raw_jobs(spark, data_dir),
                                  [["job_apply_link"], ["job_title", "job_city", "company_name"]])


def run_dedup_by_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_by_identity(raw_jobs(spark, data_dir))


def run_clean_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_audit(raw_jobs(spark, data_dir), curated.jobs(spark, data_dir))


def run_normalize_employment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_employment_type(raw_jobs(spark, data_dir))


def run_preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return preview_rows(curated.jobs(spark, data_dir))


# ---- the same results in DuckDB SQL ----------------------------------------

def _unpivot_nulls(table: str, value: str) -> str:
    return " UNION ALL ".join(
        f"SELECT {i} AS pos, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS {value} FROM {table}"
        for i, c in enumerate(RAW_COLUMNS))


NULL_COUNTS_SQL = f"""
SELECT column_name, null_count FROM ({_unpivot_nulls('raw_jobs', 'null_count')}) ORDER BY pos
"""

NULL_MASK_SQL = "SELECT id, " + ", ".join(f"{c} IS NULL AS {c}_null" for c in RAW_COLUMNS if c != "id") + \
    " FROM raw_jobs"

_TYPES = {"id": "bigint", "created_at": "timestamp_ntz"}

TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, '{_TYPES.get(c, 'string')}' AS data_type, "
    f"count({c}) AS non_null_count, count(*) AS row_count FROM raw_jobs"
    for i, c in enumerate(RAW_COLUMNS))


def _describe(c: str, expr: str, with_std: bool) -> str:
    std = f"CASE WHEN count({expr}) >= 2 THEN stddev_samp({expr}) END" if with_std else "CAST(NULL AS DOUBLE)"
    return (f"SELECT '{c}' AS column_name, count({expr}) AS count, avg({expr}) AS mean, {std} AS std, "
            f"min({expr}) AS min, quantile_cont({expr}, 0.25) AS p25, quantile_cont({expr}, 0.5) AS p50, "
            f"quantile_cont({expr}, 0.75) AS p75, max({expr}) AS max FROM raw_jobs")


DESCRIBE_COLUMNS_SQL = (_describe("id", "CAST(id AS DOUBLE)", True) + " UNION ALL " +
                        _describe("created_at", "CAST(epoch_us(created_at) AS DOUBLE) / 1000000", False))

DUPLICATE_ROWS_SQL = f"""
SELECT CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {", ".join(c for c in RAW_COLUMNS
                                                                      if c not in ("id", "created_at"))}
                                          FROM raw_jobs)) AS BIGINT) AS duplicate_rows
FROM raw_jobs
"""

DUPLICATE_KEYS_SQL = """
SELECT 'job_apply_link' AS key_columns,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT job_apply_link FROM raw_jobs)) AS BIGINT)
           AS duplicate_rows FROM raw_jobs
UNION ALL
SELECT 'job_title,job_city,company_name',
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT job_title, job_city, company_name FROM raw_jobs))
            AS BIGINT) FROM raw_jobs
"""

DEDUP_BY_IDENTITY_SQL = """
SELECT * FROM raw_jobs
QUALIFY row_number() OVER (PARTITION BY job_title, job_city, company_name ORDER BY id) = 1
"""

CLEAN_AUDIT_SQL = CURATED_SQL + f"""
, r AS ({_unpivot_nulls('raw_jobs', 'raw_nulls')}),
c AS ({_unpivot_nulls('jobs', 'clean_nulls')})
SELECT r.column_name, r.raw_nulls, c.clean_nulls FROM r JOIN c USING (column_name)
"""

NORMALIZE_EMPLOYMENT_TYPE_SQL = f"""
SELECT {sql_title(sql_strip('job_employment_type'))} AS job_employment_type, count(*) AS count
FROM raw_jobs WHERE job_employment_type IS NOT NULL GROUP BY 1 ORDER BY count DESC
"""

PREVIEW_ROWS_SQL = CURATED_SQL + "SELECT * FROM jobs ORDER BY id LIMIT 10"

CLEAN_FULL_SQL = CURATED_SQL + "SELECT * FROM jobs"

CLEAN_LIGHT_SQL = f"""
SELECT id, role_searched, job_title, company_name, job_description, job_employment_type,
       {sql_title(sql_strip("coalesce(job_city, 'Unknown')"))} AS job_city,
       coalesce(job_country, 'India') AS job_country,
       job_apply_link, posted_date, created_at
FROM raw_jobs
QUALIFY row_number() OVER (PARTITION BY job_apply_link ORDER BY id) = 1
"""
