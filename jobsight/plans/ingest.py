"""Landed pages: quarantine and source health; and the CSV export of the
curated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators.clean import clean_full
from ..operators.skills import build_job_skills, default_terms, extract_skills
from ..session import scratch_path
from ..sources import pages as P
from ..sources.csv_io import read_csv, write_csv
from ..sources.tables import raw_jobs, response_pages, search_requests, skill_terms


def page_health(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Per run: requests, landed pages, failed and empty pages, postings."""
    classified = P.classify_pages(pages, requests)
    per_page = classified.select(
        "request_id",
        F.when(F.col("reason") == P.FAILED_FETCH, 1).otherwise(0).alias("failed"),
        F.when(F.col("reason").isin(P.UNPARSABLE, P.NO_DATA), 1).otherwise(0).alias("empty"),
        F.when(F.col("reason").isNull(), F.size("data")).otherwise(0).alias("postings"))
    reqs = requests.select("request_id", "run_id")
    by_run_pages = (per_page.join(reqs, "request_id")
                    .groupBy("run_id").agg(F.count(F.lit(1)).alias("pages"), F.sum("failed").alias("failed_pages"),
                                           F.sum("empty").alias("empty_pages"),
                                           F.sum("postings").alias("postings")))
    by_run_requests = reqs.groupBy("run_id").agg(F.count(F.lit(1)).alias("requests"))
    out = by_run_requests.join(by_run_pages, "run_id", "left")
    return out.select("run_id", "requests",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                        for c in ["pages", "failed_pages", "empty_pages", "postings"]]).orderBy("run_id")


def export_curated(spark: SparkSession, jobs: DataFrame, skills: DataFrame, target: str) -> DataFrame:
    """Write both curated tables as CSV folders under ``target`` (any
    file-system URI) and return the jobs read back with their schema."""
    write_csv(jobs.select(*schemas.RAW_COLUMNS), f"{target}/transformed_jobs")
    write_csv(skills, f"{target}/job_skills")
    return read_csv(spark, f"{target}/transformed_jobs", schemas.TRANSFORMED_JOBS)


# ---- runners -----------------------------------------------------------------

def run_page_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    classified = P.classify_pages(response_pages(spark, data_dir), search_requests(spark, data_dir))
    out = P.quarantine(classified)
    out.write.mode("overwrite").parquet(scratch_path(spark, "page_quarantine"))
    return out


def run_page_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_health(response_pages(spark, data_dir), search_requests(spark, data_dir))


def run_export_curated_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    jobs = clean_full(raw_jobs(spark, data_dir))
    skills = build_job_skills(extract_skills(jobs, default_terms(skill_terms(spark, data_dir))))
    return export_curated(spark, jobs, skills, scratch_path(spark, "export"))


# ---- the same results in DuckDB SQL ----------------------------------------

_PAGES_SQL = """
WITH p AS (SELECT DISTINCT ON (page_id) * FROM response_pages ORDER BY page_id),
c AS (
    SELECT p.page_id, p.request_id, p.http_status, p.body, r.role_searched, r.request_id IS NOT NULL AS known,
           CASE WHEN p.http_status = 200 AND p.body IS NOT NULL AND json_valid(p.body)
                     AND json_type(p.body) = 'OBJECT' THEN true ELSE false END AS is_object
    FROM p LEFT JOIN search_requests r ON p.request_id = r.request_id
),
k AS (
    SELECT *, CASE WHEN http_status <> 200 OR body IS NULL THEN 'failed_fetch'
                   WHEN NOT is_object THEN 'unparsable'
                   WHEN NOT known THEN 'unknown_request'
                   WHEN coalesce(json_array_length(CASE WHEN is_object THEN body END, '$.data'), 0) = 0
                        OR json_type(CASE WHEN is_object THEN body END, '$.data') IS DISTINCT FROM 'ARRAY'
                        THEN 'no_data' END AS reason
    FROM c
),
posts AS (
    SELECT k.page_id, CAST(idx.pos - 1 AS INTEGER) AS position, k.role_searched,
           json_extract(k.body, '$.data[' || (idx.pos - 1) || ']') AS el
    FROM k, LATERAL (SELECT unnest(range(1, CAST(json_array_length(k.body, '$.data') AS BIGINT) + 1)) AS pos) AS idx
    WHERE k.reason IS NULL
)
"""

_FIELDS = ", ".join(f"json_extract_string(el, '$.{src}') AS {dst}" for src, dst in P.FIELD_MAP)

STREAM_POSTINGS_SQL = _PAGES_SQL + f"SELECT page_id, position, role_searched, {_FIELDS} FROM posts"

INGEST_POSTINGS_SQL = STREAM_POSTINGS_SQL

PAGE_QUARANTINE_SQL = _PAGES_SQL + """
SELECT page_id, request_id, http_status, reason FROM k WHERE reason IS NOT NULL
"""

PAGE_HEALTH_SQL = _PAGES_SQL + """
, pp AS (
    SELECT r.run_id, count(*) AS pages,
           count(*) FILTER (WHERE k.reason = 'failed_fetch') AS failed_pages,
           count(*) FILTER (WHERE k.reason IN ('unparsable', 'no_data')) AS empty_pages,
           coalesce(sum(CASE WHEN k.reason IS NULL THEN json_array_length(k.body, '$.data') END), 0) AS postings
    FROM k JOIN search_requests r ON k.request_id = r.request_id GROUP BY r.run_id
)
SELECT q.run_id, q.requests, coalesce(pp.pages, 0) AS pages, coalesce(pp.failed_pages, 0) AS failed_pages,
       coalesce(pp.empty_pages, 0) AS empty_pages, CAST(coalesce(pp.postings, 0) AS BIGINT) AS postings
FROM (SELECT run_id, count(*) AS requests FROM search_requests GROUP BY run_id) q
LEFT JOIN pp USING (run_id) ORDER BY q.run_id
"""
