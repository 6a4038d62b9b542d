"""Jobs over the sighting history: load statistics, link lifetimes, change
versions, multi-role postings and posting age."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import history as H
from ..operators.quantiles import exact_quantiles
from ..session import scratch_path
from ..sources.tables import raw_jobs
from ..sources.warehouse import Change, Warehouse
from . import curated
from .curated import CURATED_SQL, sql_strip, sql_title

# Loads are recorded on India's wall clock.
LOAD_TIME_ZONE = "Asia/Kolkata"


def age_hours(jobs: DataFrame) -> DataFrame:
    """role_searched and the age of each dated job at its load, in hours."""
    loaded = F.to_utc_timestamp(F.col("created_at").cast("timestamp"), LOAD_TIME_ZONE)
    age = (F.unix_micros(loaded) - F.unix_micros(F.col("posted_date"))) / F.lit(3_600_000_000.0)
    return jobs.where(F.col("posted_date").isNotNull()).select("role_searched", age.alias("age_hours"))


def posting_age_profile(jobs: DataFrame) -> DataFrame:
    """Per role: dated jobs, exact median, 90th percentile and maximum age,
    and the jobs posted after their load; one range-partitioned pass."""
    out = exact_quantiles(age_hours(jobs), "age_hours",
                          {"median_age_hours": 0.5, "p90_age_hours": 0.9, "max_age_hours": 1.0},
                          by=["role_searched"], counts={"future_posted": F.col("_v") < 0})
    return out.select("role_searched", F.col("n").alias("jobs_dated"), "median_age_hours", "p90_age_hours",
                      "max_age_hours", "future_posted")


def approx_posting_age_quantiles(jobs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile per role, each an actual age whose rank is
    within n / 100 of (n - 1) q, or the nearest rank where no rank is that
    close. One pass with a mergeable sketch, whose memory is bounded by the
    accuracy and not by the data.

    The sketch answers a share p with rank ceil(p n) - 1. So it is asked for
    every thousandth, and the one that falls on the nearest rank is taken.
    """
    steps = 1000
    shares = F.percentile_approx("age_hours", [k / steps for k in range(steps + 1)], accuracy)
    sketched = age_hours(jobs).groupBy("role_searched").agg(F.count(F.lit(1)).alias("jobs_dated"), shares.alias("_ages"))

    def at(q: float) -> F.Column:
        n = F.col("jobs_dated")
        return F.col("_ages")[F.ceil(steps * (F.round((n - 1) * q) + 0.5) / n).cast("int")]

    return sketched.select("role_searched", "jobs_dated", at(0.5).alias("approx_median_age_hours"),
                           at(0.9).alias("approx_p90_age_hours"))


def approx_distinct_links_by_week(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct links per load date (relative
    standard deviation ``rsd``)."""
    return (raw.groupBy(H.run_date().alias("run_date"))
            .agg(F.approx_count_distinct("job_apply_link", rsd).cast("double").alias("approx_links"))
            .orderBy("run_date"))


def id_batches(raw: DataFrame, n: int = 3) -> list[DataFrame]:
    """Split rows into ``n`` consecutive id ranges, as successive loads would
    arrive. Only the n - 1 cut points (approximate id quantiles) reach the
    driver."""
    cuts = raw.approxQuantile("id", [i / n for i in range(1, n)], 0.001)
    bounds = [None, *cuts, None]
    out = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("id") >= F.lit(int(lo)))
        if hi is not None:
            cond = cond & (F.col("id") < F.lit(int(hi)))
        out.append(raw.where(cond))
    return out


def fold_batches(warehouse: Warehouse, name: str, batches: Sequence[DataFrame],
                 merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> DataFrame:
    """Merge batches one after another into table ``name`` and return it. Each
    is committed with its number, so a later call with the same batches takes up
    only those that are missing."""
    for number, batch in enumerate(batches):
        if not warehouse.is_done(f"{name} {number}"):
            change = Change(warehouse)
            change.replace(name, merge(change.read(name), batch))
            change.commit(f"{name} {number}")
    return warehouse.read(name)


# ---- runners -----------------------------------------------------------------

def run_new_links_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.new_links_per_batch(raw_jobs(spark, data_dir))


def run_posting_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_jobs(spark, data_dir)
    state = fold_batches(Warehouse(spark, scratch_path(spark, "posting_lifetime")), "lifetime", id_batches(raw), H.merge_lifetime)
    return state.select("job_apply_link", "first_seen", "last_seen", "sightings", F.size("dates").cast("long").alias("runs"))


def run_posting_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_jobs(spark, data_dir)
    state = fold_batches(Warehouse(spark, scratch_path(spark, "posting_versions")), "versions", id_batches(raw), H.merge_versions)
    return H.versions_view(state)


def run_multi_role_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.multi_role_postings(raw_jobs(spark, data_dir))


def run_posting_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return posting_age_profile(curated.jobs(spark, data_dir))


def run_approx_posting_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_posting_age_quantiles(curated.jobs(spark, data_dir))


def run_approx_distinct_links_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_links_by_week(raw_jobs(spark, data_dir))


# ---- the same results in DuckDB SQL ----------------------------------------

NEW_LINKS_PER_BATCH_SQL = """
WITH firsts AS (
    SELECT CAST(min(created_at) AS DATE) AS run_date FROM raw_jobs
    WHERE job_apply_link IS NOT NULL GROUP BY job_apply_link
), per_run AS (
    SELECT CAST(created_at AS DATE) AS run_date, count(*) AS sightings,
           count(DISTINCT job_apply_link) AS distinct_links
    FROM raw_jobs GROUP BY 1
)
SELECT p.run_date, p.sightings, p.distinct_links,
       (SELECT count(*) FROM firsts f WHERE f.run_date = p.run_date) AS new_links
FROM per_run p ORDER BY p.run_date
"""

POSTING_LIFETIME_SQL = """
SELECT job_apply_link, min(created_at) AS first_seen, max(created_at) AS last_seen,
       count(*) AS sightings, count(DISTINCT CAST(created_at AS DATE)) AS runs
FROM raw_jobs WHERE job_apply_link IS NOT NULL GROUP BY job_apply_link
"""

POSTING_VERSIONS_SQL = """
WITH r AS (
    SELECT job_apply_link, id, created_at,
           CASE WHEN lag(id) OVER w IS NULL THEN 1
                WHEN (job_title, company_name, job_description, job_employment_type, job_city, job_country,
                      posted_date) IS NOT DISTINCT FROM
                     (lag(job_title) OVER w, lag(company_name) OVER w, lag(job_description) OVER w,
                      lag(job_employment_type) OVER w, lag(job_city) OVER w, lag(job_country) OVER w,
                      lag(posted_date) OVER w) THEN 0 ELSE 1 END AS chg
    FROM raw_jobs WHERE job_apply_link IS NOT NULL
    WINDOW w AS (PARTITION BY job_apply_link ORDER BY id)
), v AS (
    SELECT *, CAST(sum(chg) OVER (PARTITION BY job_apply_link ORDER BY id) AS INTEGER) AS version FROM r
), g AS (
    SELECT job_apply_link, version, min(id) AS first_id, count(*) AS sightings,
           arg_min(created_at, id) AS valid_from
    FROM v GROUP BY job_apply_link, version
)
SELECT job_apply_link, version, first_id, sightings, valid_from,
       lead(valid_from) OVER (PARTITION BY job_apply_link ORDER BY version) AS valid_to
FROM g
"""

MULTI_ROLE_POSTINGS_SQL = f"""
WITH r AS (
    SELECT job_apply_link, id, {sql_title(sql_strip('role_searched'))} AS role FROM raw_jobs
    WHERE job_apply_link IS NOT NULL
)
SELECT job_apply_link, list_sort(list(DISTINCT role)) AS roles, arg_min(role, id) AS first_role
FROM r GROUP BY job_apply_link HAVING count(DISTINCT role) >= 2
"""

_AGE = """
, ages AS (
    SELECT role_searched,
           (epoch_us(timezone('Asia/Kolkata', created_at)) - epoch_us(timezone('UTC', posted_date)))
               / 3600000000.0 AS age_hours
    FROM jobs WHERE posted_date IS NOT NULL
)
"""

POSTING_AGE_PROFILE_SQL = CURATED_SQL + _AGE + """
SELECT role_searched, count(*) AS jobs_dated,
       quantile_cont(age_hours, 0.5) AS median_age_hours, quantile_cont(age_hours, 0.9) AS p90_age_hours,
       max(age_hours) AS max_age_hours, count(*) FILTER (WHERE age_hours < 0) AS future_posted
FROM ages GROUP BY role_searched
"""
