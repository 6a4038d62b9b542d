"""Datasets behind the charts and dashboard panels.

These follow the pandas-style conventions of a dashboard: NULL groups are
dropped from value counts, columns carry display names, shares are
percentages to one decimal (exact ties to even).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.matching import is_remote, work_type
from ..operators.counting import (count_by, rounded_ratio, share_of_total, sort_by_count, top_k,
                                  top_k_per_group)
from . import curated
from .analyses import DATA_ROLES, explode_skills
from .curated import CURATED_SQL, sql_rounded_ratio


def report_top_skills(skills: DataFrame, k: int = 10) -> DataFrame:
    counts = count_by(skills, ["skill"], "Count", drop_nulls=True)
    return top_k(counts, k, "Count", ["skill"]).select(F.col("skill").alias("Skill"), "Count")


def report_known_cities(jobs: DataFrame, k: int = 10, unknown: str = "Unknown") -> DataFrame:
    kept = jobs.where(~F.col("job_city").eqNullSafe(unknown))
    return top_k(count_by(kept, ["job_city"], "count", drop_nulls=True), k, "count", ["job_city"])


def report_role_share(jobs: DataFrame) -> DataFrame:
    counts = count_by(jobs, ["role_searched"], "count", drop_nulls=True)
    return sort_by_count(share_of_total(counts, "count", "pct"), "count", ["role_searched"])


def report_top_skills_by_role(tagged: DataFrame, roles: Sequence[str] = DATA_ROLES,
                              k: int = 5) -> DataFrame:
    rows = explode_skills(tagged.where(F.col("role_searched").isin(list(roles))), "role_searched")
    counts = count_by(rows, ["role_searched", "skill"], "count")
    best = top_k_per_group(counts, ["role_searched"], "count", "skill", k, name="_rank")
    return best.orderBy("role_searched", "_rank").drop("_rank")


def report_work_type_share(jobs: DataFrame) -> DataFrame:
    labelled = jobs.select(work_type("job_title").alias("work_type"))
    counts = count_by(labelled, ["work_type"], "count")
    return sort_by_count(share_of_total(counts, "count", "pct"), "count", ["work_type"])


def report_overview(tagged: DataFrame) -> DataFrame:
    """One row: jobs, distinct skills, distinct cities, distinct roles, from a
    single pass over the tagged jobs (each job counted on its marker row)."""
    from .skill_insights import skill_rows_with_job_marker
    rows = skill_rows_with_job_marker(tagged, "job_city", "role_searched")
    return rows.agg(
        F.count_if("_job").alias("total_jobs"),
        F.count_distinct("skill").alias("unique_skills"),
        F.count_distinct("job_city").alias("cities_covered"),
        F.count_distinct("role_searched").alias("roles_analyzed"))


def report_listings(jobs: DataFrame) -> DataFrame:
    return jobs.select("job_title", "company_name", "job_city", "role_searched", "job_employment_type")


def report_role_skills(skills: DataFrame, role: str = "Data Engineer") -> DataFrame:
    """Skill counts of one role, from the role copied into the skill rows (no join)."""
    counts = count_by(skills.where(F.col("role_searched") == role), ["skill"], "count", drop_nulls=True)
    return sort_by_count(counts, "count", ["skill"])


def report_city_counts(jobs: DataFrame) -> DataFrame:
    counts = count_by(jobs, ["job_city"], "Count", drop_nulls=True)
    return sort_by_count(counts, "Count", ["job_city"]).select(F.col("job_city").alias("City"), "Count")


def report_role_counts(jobs: DataFrame) -> DataFrame:
    counts = count_by(jobs, ["role_searched"], "Count", drop_nulls=True)
    return sort_by_count(counts, "Count", ["role_searched"]).select(F.col("role_searched").alias("Role"),
                                                                   "Count")


def report_work_type_summary(jobs: DataFrame) -> DataFrame:
    """Onsite and remote totals (title-or-city rule) and the onsite share."""
    remote = is_remote("job_title", "job_city")
    totals = jobs.agg(F.count_if(~remote).alias("onsite_jobs"), F.count_if(remote).alias("remote_jobs"))
    return totals.select(
        F.coalesce("onsite_jobs", F.lit(0)).cast("long").alias("onsite_jobs"),
        F.coalesce("remote_jobs", F.lit(0)).cast("long").alias("remote_jobs"),
        rounded_ratio(F.col("onsite_jobs"), F.col("onsite_jobs") + F.col("remote_jobs"), scale=100)
        .alias("onsite_pct"))


# ---- runners -----------------------------------------------------------------

def run_report_top_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_top_skills(curated.job_skills(spark, data_dir))


def run_report_known_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_known_cities(curated.jobs(spark, data_dir))


def run_report_role_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_role_share(curated.jobs(spark, data_dir))


def run_report_top_skills_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_top_skills_by_role(curated.tagged(spark, data_dir))


def run_report_work_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_work_type_share(curated.jobs(spark, data_dir))


def run_report_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_overview(curated.tagged(spark, data_dir))


def run_report_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_listings(curated.jobs(spark, data_dir))


def run_report_role_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_role_skills(curated.job_skills(spark, data_dir))


def run_report_city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_city_counts(curated.jobs(spark, data_dir))


def run_report_role_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_role_counts(curated.jobs(spark, data_dir))


def run_report_work_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_work_type_summary(curated.jobs(spark, data_dir))


# ---- the same results in DuckDB SQL ----------------------------------------

def _pct(part: str, whole: str) -> str:
    return sql_rounded_ratio(part, whole)

REPORT_TOP_SKILLS_SQL = CURATED_SQL + """
SELECT skill AS "Skill", count(*) AS "Count" FROM skills WHERE skill IS NOT NULL
GROUP BY skill ORDER BY "Count" DESC, skill LIMIT 10
"""

REPORT_KNOWN_CITIES_SQL = CURATED_SQL + """
SELECT job_city, count(*) AS count FROM jobs
WHERE job_city IS NOT NULL AND job_city <> 'Unknown'
GROUP BY job_city ORDER BY count DESC, job_city LIMIT 10
"""

REPORT_ROLE_SHARE_SQL = CURATED_SQL + f"""
SELECT role_searched, count(*) AS count,
       {_pct("count(*)", "sum(count(*)) OVER ()")} AS pct
FROM jobs WHERE role_searched IS NOT NULL GROUP BY role_searched ORDER BY count DESC
"""

REPORT_TOP_SKILLS_BY_ROLE_SQL = CURATED_SQL + """
, counted AS (
    SELECT tj.role_searched, js.skill, count(*) AS count
    FROM skills js JOIN jobs tj ON js.job_id = tj.id
    WHERE tj.role_searched IN ('Data Engineer', 'Data Analyst', 'Data Scientist')
    GROUP BY tj.role_searched, js.skill
)
SELECT role_searched, skill, count FROM counted
QUALIFY row_number() OVER (PARTITION BY role_searched ORDER BY count DESC, skill) <= 5
"""

REPORT_WORK_TYPE_SHARE_SQL = CURATED_SQL + f"""
, labelled AS (
    SELECT CASE WHEN lower(job_title) LIKE '%remote%' THEN 'Remote' ELSE 'Onsite' END AS work_type FROM jobs
)
SELECT work_type, count(*) AS count,
       {_pct("count(*)", "sum(count(*)) OVER ()")} AS pct
FROM labelled GROUP BY work_type ORDER BY count DESC
"""

REPORT_OVERVIEW_SQL = CURATED_SQL + """
SELECT (SELECT count(*) FROM jobs) AS total_jobs,
       (SELECT count(DISTINCT skill) FROM skills) AS unique_skills,
       (SELECT count(DISTINCT job_city) FROM jobs) AS cities_covered,
       (SELECT count(DISTINCT role_searched) FROM jobs) AS roles_analyzed
"""

REPORT_LISTINGS_SQL = CURATED_SQL + """
SELECT job_title, company_name, job_city, role_searched, job_employment_type FROM jobs
"""

REPORT_ROLE_SKILLS_SQL = CURATED_SQL + """
SELECT skill, count(*) AS count FROM skills WHERE role_searched = 'Data Engineer'
GROUP BY skill ORDER BY count DESC
"""

REPORT_CITY_COUNTS_SQL = CURATED_SQL + """
SELECT job_city AS "City", count(*) AS "Count" FROM jobs WHERE job_city IS NOT NULL
GROUP BY job_city ORDER BY "Count" DESC
"""

REPORT_ROLE_COUNTS_SQL = CURATED_SQL + """
SELECT role_searched AS "Role", count(*) AS "Count" FROM jobs WHERE role_searched IS NOT NULL
GROUP BY role_searched ORDER BY "Count" DESC
"""

REPORT_WORK_TYPE_SUMMARY_SQL = CURATED_SQL + f"""
, flags AS (
    SELECT coalesce(lower(job_title) LIKE '%remote%', false)
           OR coalesce(lower(job_city) LIKE '%remote%', false) AS remote FROM jobs
)
SELECT count(*) FILTER (WHERE NOT remote) AS onsite_jobs,
       count(*) FILTER (WHERE remote) AS remote_jobs,
       CASE WHEN count(*) > 0
            THEN {_pct("count(*) FILTER (WHERE NOT remote)", "count(*)")} END AS onsite_pct
FROM flags
"""
