"""Skill pairs and association rules.

Pairs are generated inside each job's row from its sorted skill list, so the
classic self-join of job_skills on job_id (two shuffles of the skill rows and a
join whose output is quadratic per job) becomes a narrow generator followed by
one partially aggregated count. A job with k skills yields k(k-1)/2 pairs,
at most 741 for the 39 default terms.

The generator is two position-numbered explodes of the sorted list, keeping
positions i < j; explodes run in generated code, about twice as fast as
building the pair list with lambda functions. Both are ``outer`` explodes so
Catalyst infers no ``size() > 0`` filter to push below the tagging.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored


def pair_list(skills: Column) -> Column:
    """Every unordered pair of distinct elements of ``skills`` as structs
    (skill1, skill2) with skill1 < skill2 in code-point order."""
    arr = F.array_sort(F.array_distinct(skills))
    return F.flatten(F.transform(
        arr,
        lambda x, i: F.transform(
            F.slice(arr, i + 2, F.greatest(F.size(arr) - i - 1, F.lit(1))),
            lambda y: F.struct(x.alias("skill1"), y.alias("skill2")))))


def _position_pairs(tagged: DataFrame, keep: list[str]) -> DataFrame:
    """Rows (keep..., i, x, j, y) for every pair of positions of a job's sorted
    distinct skills; an empty list gives one row with NULL positions."""
    s = tagged.select(*keep, F.array_sort(F.array_distinct("skills_found")).alias("_s"))
    a = s.select(*keep, "_s", F.posexplode_outer("_s").alias("_i", "_x"))
    return a.select(*keep, "_i", "_x", F.posexplode_outer("_s").alias("_j", "_y"))


def skill_pairs(tagged: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per job and unordered pair of its skills: job_id, skill1, skill2
    (plus any ``keep`` columns of the job)."""
    keep = keep or []
    rows = _position_pairs(tagged.withColumnRenamed("id", "job_id"), ["job_id", *keep])
    return rows.where(F.col("_i") < F.col("_j")).select(
        "job_id", *keep, F.col("_x").alias("skill1"), F.col("_y").alias("skill2"))


def nest_skills(job_skills: DataFrame, jobs: DataFrame) -> DataFrame:
    """Rebuild the tagged form from stored tables: each job with the list of
    its skills (empty when it has none). One aggregation of the skill rows by
    job and one join on the job id; used when job_skills was read back from
    storage rather than derived in the same plan."""
    lists = job_skills.groupBy("job_id").agg(F.collect_set("skill").alias("skills_found"))
    joined = jobs.join(lists, jobs["id"] == lists["job_id"], "left").drop("job_id")
    return joined.withColumn("skills_found",
                             F.coalesce("skills_found", F.array().cast("array<string>")))


def association_rules(tagged: DataFrame) -> DataFrame:
    """Support, confidence and lift for each ordered pair of skills that occur
    together in at least one job.

    One pass over the jobs: each job emits a (skill, NULL) row per skill and
    a (skill1, skill2) row per pair (or one NULL row when it has no skill),
    with one row per job flagged; a single grouped count gives every n_x and
    pair count, and n is the sum of the flags. That aggregate, with a row for
    each skill and pair, is stored: its views (one row per skill, one per pair)
    use different columns, so Spark would tag the jobs again for each.
    """
    positions = _position_pairs(tagged, [])
    # i = j: one skill; i < j: a pair; i NULL: a job without skills. Each job
    # is counted once, on its first position pair (or its NULL row).
    rows = positions.where(F.col("_i").isNull() | (F.col("_i") <= F.col("_j"))).select(
        F.col("_x").alias("a"), F.when(F.col("_i") < F.col("_j"), F.col("_y")).alias("b"),
        (F.col("_i").isNull() | ((F.col("_i") == 0) & (F.col("_j") == 0))).alias("_job"))
    counts = stored(rows.groupBy("a", "b").agg(F.count(F.lit(1)).alias("c"), F.count_if("_job").alias("_jobs")), "skill-pairs")
    n = counts.agg(F.sum("_jobs")).scalar()
    per_skill = counts.where(F.col("a").isNotNull() & F.col("b").isNull()).select("a", F.col("c").alias("n_x"))
    pair_counts = counts.where(F.col("b").isNotNull()).select("a", "b", F.col("c").alias("pair_jobs"))
    both = pair_counts.select(F.col("a").alias("antecedent"), F.col("b").alias("consequent"), "pair_jobs") \
        .unionByName(pair_counts.select(F.col("b").alias("antecedent"), F.col("a").alias("consequent"),
                                        "pair_jobs"))
    na = per_skill.select(F.col("a").alias("antecedent"), F.col("n_x").alias("n_a"))
    nb = per_skill.select(F.col("a").alias("consequent"), F.col("n_x").alias("n_b"))
    rules = both.join(na, "antecedent").join(nb, "consequent")
    confidence = F.col("pair_jobs") / F.col("n_a")
    return rules.select(
        "antecedent", "consequent", "pair_jobs",
        (F.col("pair_jobs") / n).alias("support"),
        confidence.alias("confidence"),
        (confidence * n / F.col("n_b")).alias("lift"))
