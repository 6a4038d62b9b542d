"""Skill tagging outputs and the analyses built on them: trends, shares,
association strength, dictionary coverage and custom dictionaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.matching import is_remote, work_type
from ..functions.text import week_start
from ..operators.counting import count_by, rounded_ratio, top_k_per_group
from ..operators.pairs import association_rules, skill_pairs
from ..operators.skills import build_job_skills, normalised_terms, tag_terms, unnest
from ..sources.tables import skill_terms
from . import curated
from .curated import CURATED_SQL, sql_rounded_ratio, sql_term_match, sql_strip


def extract_skills_view(tagged: DataFrame) -> DataFrame:
    """Each job with its list of default skills, in dictionary order."""
    return tagged.select("id", "role_searched", "skills_found")


def avg_skills_per_job(tagged: DataFrame) -> DataFrame:
    """Skills rows per job, jobs with no skill counted as 0."""
    return tagged.agg(rounded_ratio(F.sum(F.size("skills_found")), F.count(F.lit(1)), scale=1)
                      .alias("avg_skills"))


def roles_with_skills(skills: DataFrame) -> DataFrame:
    return skills.select("role_searched").distinct()


def skills_of_jobs(skills: DataFrame, jobs: DataFrame, role: str = "Data Scientist") -> DataFrame:
    """Skill rows whose job has the given role, selected by a semi join
    through the jobs table (the job ids are never collected)."""
    chosen = jobs.where(F.col("role_searched") == role).select(F.col("id").alias("job_id"))
    return skills.join(chosen, "job_id", "left_semi")


def work_type_labels(jobs: DataFrame) -> DataFrame:
    return jobs.select("id", work_type("job_title", "job_city").alias("work_type"),
                       work_type("job_title").alias("work_type_title"))


def skill_term_coverage(skills: DataFrame, terms: DataFrame) -> DataFrame:
    """Jobs matched by every default term, zero included. Both sides are
    bounded by the dictionary's size."""
    counts = skills.groupBy("skill").agg(F.count(F.lit(1)).alias("jobs_matched"))
    defaults = terms.where(F.col("in_default")).select("term_id", "term", "term_group")
    return (defaults.join(counts, defaults["term"] == counts["skill"], "left")
            .select("term_id", "term", "term_group",
                    F.coalesce("jobs_matched", F.lit(0)).cast("long").alias("jobs_matched"))
            .orderBy("term_id"))


def untagged_jobs(tagged: DataFrame) -> DataFrame:
    reason = F.when(F.coalesce(F.col("job_description"), F.lit("")) == "", F.lit("no_description")) \
        .otherwise(F.lit("no_match"))
    return tagged.where(F.size("skills_found") == 0).select("id", "role_searched", reason.alias("reason"))


def skill_count_histogram(tagged: DataFrame) -> DataFrame:
    k = F.size("skills_found").cast("int").alias("skills_per_job")
    return (tagged.select(k).groupBy("skills_per_job").agg(F.count(F.lit(1)).alias("jobs"))
            .orderBy("skills_per_job"))


def top_skills_per_company(tagged: DataFrame, k: int = 3) -> DataFrame:
    rows = unnest(tagged.where(F.col("company_name").isNotNull()), "skills_found", "skill", "company_name")
    counts = count_by(rows, ["company_name", "skill"], "skill_count")
    best = top_k_per_group(counts, ["company_name"], "skill_count", "skill", k)
    return best.select("company_name", F.col("rank").cast("int").alias("rank"), "skill", "skill_count")


def skill_rows_with_job_marker(tagged: DataFrame, *keep: str) -> DataFrame:
    """One row per (job, skill), plus one row with a NULL skill for a job
    without skills; ``_job`` is true on exactly one row per job. Counting
    jobs and skills from these rows needs a single pass over the jobs."""
    rows = tagged.select(*keep, F.posexplode_outer("skills_found").alias("_pos", "skill"))
    return rows.select(*keep, "skill", F.coalesce(F.col("_pos") == 0, F.lit(True)).alias("_job"))


def skill_penetration_by_role(tagged: DataFrame) -> DataFrame:
    """Share of each role's jobs asking for each skill, in one aggregation:
    per (role, skill) the jobs with the skill and, on each job's marker row,
    the role's jobs; a window over the small aggregate (one row per role and
    skill) spreads the role's total."""
    rows = skill_rows_with_job_marker(tagged, "role_searched")
    per = rows.groupBy("role_searched", "skill").agg(F.count("skill").alias("jobs_with_skill"),
                                                     F.count_if("_job").alias("_jobs"))
    with_total = per.withColumn("role_jobs", F.sum("_jobs").over(Window.partitionBy("role_searched")))
    return (with_total.where(F.col("skill").isNotNull())
            .select("role_searched", "skill", "jobs_with_skill", "role_jobs",
                    (F.col("jobs_with_skill") / F.col("role_jobs")).alias("share")))


def remote_share_by_role(jobs: DataFrame) -> DataFrame:
    remote = is_remote("job_title", "job_city")
    counts = jobs.groupBy("role_searched").agg(F.count(F.lit(1)).alias("jobs"),
                                               F.count_if(remote).alias("remote_jobs"))
    return counts.select("role_searched", "jobs", "remote_jobs",
                         rounded_ratio(F.col("remote_jobs"), F.col("jobs"), scale=100).alias("remote_pct"))


def skill_demand_by_week(tagged: DataFrame) -> DataFrame:
    """Jobs per skill by the Monday of the posting week; undated jobs form
    groups with a NULL week."""
    rows = unnest(tagged, "skills_found", "skill", week_start("posted_date").alias("week_start"))
    return count_by(rows, ["week_start", "skill"], "job_count")


# ---- runners -----------------------------------------------------------------

def run_extract_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_skills_view(curated.tagged(spark, data_dir))


def run_avg_skills_per_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_skills_per_job(curated.tagged(spark, data_dir))


def run_roles_with_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    return roles_with_skills(curated.job_skills(spark, data_dir))


def run_skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return skill_pairs(curated.tagged(spark, data_dir))


def run_skills_of_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    # Both tables derive from the same tagged jobs here, so the semi join's
    # selection is applied to the jobs before unnesting: one pass, no join.
    # ``skills_of_jobs`` is the form for stored tables.
    tagged = curated.tagged(spark, data_dir)
    return build_job_skills(tagged.where(F.col("role_searched") == "Data Scientist"))


def run_work_type_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return work_type_labels(curated.jobs(spark, data_dir))


def run_skill_term_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return skill_term_coverage(curated.job_skills(spark, data_dir), skill_terms(spark, data_dir))


def run_untagged_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return untagged_jobs(curated.tagged(spark, data_dir))


def run_skill_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return skill_count_histogram(curated.tagged(spark, data_dir))


def run_top_skills_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_skills_per_company(curated.tagged(spark, data_dir))


def run_skill_penetration_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    return skill_penetration_by_role(curated.tagged(spark, data_dir))


def run_skill_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return association_rules(curated.tagged(spark, data_dir))


def run_remote_share_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    return remote_share_by_role(curated.jobs(spark, data_dir))


def run_tag_custom_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag_terms(curated.jobs(spark, data_dir), normalised_terms(skill_terms(spark, data_dir)))


def run_skill_demand_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return skill_demand_by_week(curated.tagged(spark, data_dir))


# ---- the same results in DuckDB SQL ----------------------------------------

EXTRACT_SKILLS_SQL = CURATED_SQL + """
SELECT j.id, j.role_searched,
       coalesce((SELECT list(t.term ORDER BY t.term_id) FROM skills s JOIN terms t ON s.skill = t.term
                 WHERE s.job_id = j.id), []) AS skills_found
FROM jobs j
"""

BUILD_JOB_SKILLS_SQL = CURATED_SQL + """
SELECT job_id, job_title, company_name, skill, role_searched FROM skills
"""

AVG_SKILLS_PER_JOB_SQL = CURATED_SQL + f"""
SELECT {sql_rounded_ratio("(SELECT count(*) FROM skills)", "(SELECT count(*) FROM jobs)", scale=1)}
       AS avg_skills
"""

ROLES_WITH_SKILLS_SQL = CURATED_SQL + """
SELECT DISTINCT role_searched FROM skills
"""

SKILL_PAIRS_SQL = CURATED_SQL + """
SELECT a.job_id, a.skill AS skill1, b.skill AS skill2
FROM skills a JOIN skills b ON a.job_id = b.job_id AND a.skill < b.skill
"""

SKILLS_OF_JOBS_SQL = CURATED_SQL + """
SELECT * FROM skills WHERE job_id IN (SELECT id FROM jobs WHERE role_searched = 'Data Scientist')
"""

WORK_TYPE_LABELS_SQL = CURATED_SQL + """
SELECT id,
       CASE WHEN coalesce(lower(job_title) LIKE '%remote%', false)
              OR coalesce(lower(job_city) LIKE '%remote%', false) THEN 'Remote' ELSE 'Onsite' END AS work_type,
       CASE WHEN coalesce(lower(job_title) LIKE '%remote%', false) THEN 'Remote' ELSE 'Onsite' END
           AS work_type_title
FROM jobs
"""

SKILL_TERM_COVERAGE_SQL = CURATED_SQL + """
SELECT t.term_id, t.term, t.term_group, count(s.skill) AS jobs_matched
FROM skill_terms t LEFT JOIN skills s ON s.skill = t.term
WHERE t.in_default GROUP BY t.term_id, t.term, t.term_group ORDER BY t.term_id
"""

UNTAGGED_JOBS_SQL = CURATED_SQL + """
SELECT id, role_searched,
       CASE WHEN coalesce(job_description, '') = '' THEN 'no_description' ELSE 'no_match' END AS reason
FROM jobs WHERE id NOT IN (SELECT job_id FROM skills)
"""

SKILL_COUNT_HISTOGRAM_SQL = CURATED_SQL + """
, k AS (SELECT j.id, CAST(count(s.skill) AS INTEGER) AS k FROM jobs j LEFT JOIN skills s ON s.job_id = j.id
        GROUP BY j.id)
SELECT k AS skills_per_job, count(*) AS jobs FROM k GROUP BY k ORDER BY k
"""

TOP_SKILLS_PER_COMPANY_SQL = CURATED_SQL + """
, counted AS (
    SELECT tj.company_name, js.skill, count(*) AS skill_count
    FROM skills js JOIN jobs tj ON js.job_id = tj.id
    WHERE tj.company_name IS NOT NULL GROUP BY tj.company_name, js.skill
), ranked AS (
    SELECT company_name, CAST(row_number() OVER (PARTITION BY company_name ORDER BY skill_count DESC, skill)
           AS INTEGER) AS rank, skill, skill_count FROM counted
)
SELECT * FROM ranked WHERE rank <= 3
"""

SKILL_PENETRATION_BY_ROLE_SQL = CURATED_SQL + """
, role_jobs AS (SELECT role_searched, count(*) AS role_jobs FROM jobs GROUP BY role_searched)
SELECT tj.role_searched, js.skill, count(*) AS jobs_with_skill, r.role_jobs,
       count(*) / r.role_jobs AS share
FROM skills js JOIN jobs tj ON js.job_id = tj.id
JOIN role_jobs r ON r.role_searched IS NOT DISTINCT FROM tj.role_searched
GROUP BY tj.role_searched, js.skill, r.role_jobs
"""

SKILL_ASSOCIATION_RULES_SQL = CURATED_SQL + """
, n AS (SELECT count(*) AS n FROM jobs),
nx AS (SELECT skill, count(*) AS n_x FROM skills GROUP BY skill),
pairs AS (
    SELECT a.skill AS antecedent, b.skill AS consequent, count(*) AS pair_jobs
    FROM skills a JOIN skills b ON a.job_id = b.job_id AND a.skill <> b.skill
    GROUP BY a.skill, b.skill
)
SELECT p.antecedent, p.consequent, p.pair_jobs,
       p.pair_jobs / n.n AS support,
       p.pair_jobs / xa.n_x AS confidence,
       (p.pair_jobs / xa.n_x) * n.n / xb.n_x AS lift
FROM pairs p, n, nx xa, nx xb
WHERE xa.skill = p.antecedent AND xb.skill = p.consequent
"""

REMOTE_SHARE_BY_ROLE_SQL = CURATED_SQL + f"""
, flags AS (
    SELECT role_searched, coalesce(lower(job_title) LIKE '%remote%', false)
           OR coalesce(lower(job_city) LIKE '%remote%', false) AS remote FROM jobs
)
SELECT role_searched, count(*) AS jobs, count(*) FILTER (WHERE remote) AS remote_jobs,
       {sql_rounded_ratio("count(*) FILTER (WHERE remote)", "count(*)")} AS remote_pct
FROM flags GROUP BY role_searched
"""

TAG_CUSTOM_TERMS_SQL = CURATED_SQL + f"""
, norm AS (
    SELECT term_id, lower({sql_strip('term')}) AS term FROM skill_terms
), kept AS (
    SELECT term_id, term FROM norm WHERE length(term) >= 2
    QUALIFY row_number() OVER (PARTITION BY term ORDER BY term_id) = 1
), cand AS MATERIALIZED (
    SELECT j.id AS job_id, k.term_id, k.term AS skill, lower(j.job_description) AS text
    FROM jobs j JOIN kept k ON contains(lower(j.job_description), k.term)
)
SELECT job_id, term_id, skill FROM cand WHERE {sql_term_match('text', 'skill')}
"""

SKILL_DEMAND_BY_WEEK_SQL = CURATED_SQL + """
SELECT CAST(date_trunc('week', tj.posted_date) AS DATE) AS week_start, js.skill, count(*) AS job_count
FROM skills js JOIN jobs tj ON js.job_id = tj.id
GROUP BY 1, 2
"""
