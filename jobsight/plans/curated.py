"""The curated inputs every analysis starts from, built lazily from a data
folder: the jobs table (full clean of raw_jobs), the jobs tagged with their
default-dictionary skills, and the job_skills rows.

``CURATED_SQL`` states the same tables in DuckDB SQL; the analyses' DuckDB
SQL builds on it and the tests compare both engines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.text import UNICODE_WHITESPACE
from ..operators.clean import clean_full
from ..operators.skills import build_job_skills, default_terms, extract_skills
from ..sources.tables import raw_jobs, skill_terms


def jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """clean_full over raw_jobs."""
    return clean_full(raw_jobs(spark, data_dir))


def tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated jobs with ``skills_found`` from the default dictionary.

    Analyses that need a job attribute next to its skills read this frame and
    explode it, instead of joining job_skills back to jobs: the skills were
    derived from the job row, so the join would only shuffle both sides to
    recover columns the row already carries.
    """
    return extract_skills(jobs(spark, data_dir), default_terms(skill_terms(spark, data_dir)))


def job_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """build_job_skills over the curated jobs."""
    return build_job_skills(tagged(spark, data_dir))


def _sql_chars(text: str) -> str:
    return " || ".join(f"chr({ord(c)})" for c in text)


_WS = _sql_chars(UNICODE_WHITESPACE)
_WORD = r"[\p{L}\p{N}_]"


def sql_strip(x: str) -> str:
    return f"trim({x}, {_WS})"


def sql_title(x: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all({x}, '\\p{{L}}+|\\P{{L}}+'), "
            f"lambda t: CASE WHEN regexp_matches(t, '^\\p{{L}}') THEN upper(left(t, 1)) || lower(substr(t, 2)) "
            f"ELSE t END), '')")


def sql_parse_instant(x: str) -> str:
    return (f"try_strptime({x}, ['%Y-%m-%dT%H:%M:%S.%gZ', '%Y-%m-%dT%H:%M:%SZ', "
            f"'%Y-%m-%dT%H:%MZ'])")


def sql_term_match(text: str, term: str) -> str:
    """DuckDB's regex engine has no look-behind. The text is split at each
    occurrence of the term; an occurrence counts when the piece before it does
    not end, and the piece after it does not start, with a word character.
    The patterns are constants, so DuckDB compiles them once."""
    parts = f"string_split({text}, {term})"
    return (f"len(list_filter(range(1, len({parts})), lambda i: "
            f"NOT regexp_matches({parts}[i], '{_WORD}$') "
            f"AND NOT regexp_matches({parts}[i + 1], '^{_WORD}'))) > 0")


# CTEs: raw_jobs -> jobs (full clean), terms (default dictionary),
# skills (one row per job and matched term).
CURATED_SQL = f"""
WITH firsts AS (
    SELECT * FROM raw_jobs
    QUALIFY row_number() OVER (PARTITION BY job_apply_link ORDER BY id) = 1
),
jobs AS (
    SELECT id,
           {sql_title(sql_strip('role_searched'))} AS role_searched,
           {sql_title(sql_strip('job_title'))} AS job_title,
           company_name,
           {sql_strip('job_description')} AS job_description,
           job_employment_type,
           {sql_title(sql_strip("coalesce(job_city, 'Unknown')"))} AS job_city,
           coalesce({sql_title(sql_strip('job_country'))}, 'India') AS job_country,
           job_apply_link,
           {sql_parse_instant('posted_date')} AS posted_date,
           created_at
    FROM firsts
),
terms AS (
    SELECT term_id, term FROM skill_terms WHERE in_default AND length(term) >= 2
),
candidates AS MATERIALIZED (
    SELECT j.id AS job_id, j.job_title, j.company_name, t.term_id, t.term AS skill, j.role_searched,
           lower(j.job_description) AS text
    FROM jobs j JOIN terms t ON contains(lower(j.job_description), lower(t.term))
),
skills AS (
    SELECT job_id, job_title, company_name, skill, role_searched FROM candidates
    WHERE {sql_term_match('text', 'lower(skill)')}
)
"""


def sql_rounded_ratio(part: str, whole: str, scale: int = 100) -> str:
    """``scale * part / whole`` to one decimal, exact ties to even, in integers."""
    num = f"(CAST({part} AS HUGEINT) * {scale * 10})"
    den = f"CAST({whole} AS HUGEINT)"
    q = f"({num} // {den})"
    r2 = f"(2 * ({num} - {q} * {den}))"
    return (f"CASE WHEN {den} > 0 THEN CAST({q} + CASE WHEN {r2} > {den} THEN 1 "
            f"WHEN {r2} = {den} THEN {q} % 2 ELSE 0 END AS DOUBLE) / 10 END")
