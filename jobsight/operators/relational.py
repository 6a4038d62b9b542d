"""Relational building blocks with a rule of their own: NULL-aware filters,
the skills-to-jobs join, value counts and list-element counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .counting import count_by, sort_by_count
from .skills import unnest


def exclude_value(df: DataFrame, column: str, value) -> DataFrame:
    """Drop rows equal to ``value``; NULL rows pass (null-safe inequality)."""
    return df.where(~F.col(column).eqNullSafe(value))


def filter_in(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    return df.where(F.col(column).isin(list(values)))


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns; names absent from ``df`` are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def join_skills_jobs(skills: DataFrame, jobs: DataFrame, job_columns: Sequence[str]) -> DataFrame:
    """Skill rows with the given columns of their job: an inner equi-join on
    job_id = id. Used when both tables come from storage; AQE picks the join
    strategy from measured sizes (neither side is forced into a broadcast,
    since both grow with the data) and splits skewed partitions."""
    right = jobs.select(F.col("id").alias("_jid"), *[F.col(c).alias(f"job_{c}") if c in skills.columns else c
                                                     for c in job_columns])
    return skills.join(right, skills["job_id"] == right["_jid"], "inner").drop("_jid")


def skill_pairs_with_job(skills: DataFrame, jobs: DataFrame, job_columns: Sequence[str]) -> DataFrame:
    """Unordered skill pairs per job with job attributes, from stored tables:
    the job's skills are gathered once (one aggregation by job_id), pairs are
    generated inside each row, and one join attaches the job columns."""
    from .pairs import pair_list
    lists = skills.groupBy("job_id").agg(F.collect_set("skill").alias("_skills"))
    pairs = unnest(lists, pair_list(F.col("_skills")), "p", "job_id").select("job_id", "p.skill1", "p.skill2")
    attrs = jobs.select(F.col("id").alias("job_id"), *job_columns)
    return pairs.join(attrs, "job_id")


def value_counts(df: DataFrame, column: str, name: str = "count") -> DataFrame:
    """Frequencies of a column's values, most frequent first, NULL dropped."""
    return sort_by_count(count_by(df, [column], name, drop_nulls=True), name, [column])


def element_counts(df: DataFrame, list_column: str, name: str = "count") -> DataFrame:
    """Frequency of each element across a list column."""
    return count_by(unnest(df, list_column, "element"), ["element"], name)


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    return df.select(column).where(F.col(column).isNotNull()).distinct()


def row_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows (0 for an empty input)."""
    return df.agg(F.count(F.lit(1)).alias("rows"))
