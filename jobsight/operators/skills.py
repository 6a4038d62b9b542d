"""Skill tagging: find dictionary terms in job descriptions.

A term matches when it occurs in the lower-cased description with no Unicode
letter, number or underscore directly before or after it. Each term is tested
on its own, so overlapping terms all match, and a term counts once per job.

The dictionary is a table that users maintain; it does not grow with the jobs.
A scalar subquery gathers it into one array, and each description keeps the
entries that match it. So tagging is a narrow projection, the same for a
dictionary of any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.matching import match_term, term_pattern, with_computed
from ..functions.text import strip_text
from .clean import keep_first

# Terms shorter than this are never matched.
MIN_TERM_LENGTH = 2


def default_terms(skill_terms: DataFrame) -> DataFrame:
    """The default dictionary rows (``in_default``)."""
    return skill_terms.where("in_default").select("term_id", "term", "term_group")


def normalised_terms(skill_terms: DataFrame) -> DataFrame:
    """The full dictionary as users entered it, normalised: stripped,
    lower-cased, shorter-than-two dropped, and among equal terms only the
    lowest term_id kept."""
    norm = (skill_terms
            .select("term_id", F.lower(strip_text("term")).alias("term"), "term_group")
            .where(F.length("term") >= MIN_TERM_LENGTH))
    return keep_first(norm, ["term"], order="term_id")


def _with_matches(jobs: DataFrame, terms: DataFrame) -> DataFrame:
    """``jobs`` with ``_matches``: the entries (term_id, skill, text, pattern)
    of the dictionary that match the description, in term_id order; empty for
    a NULL description. Of terms that are equal in lower case, the lowest
    term_id counts."""
    entries = (terms.where(F.length("term") >= MIN_TERM_LENGTH).groupBy(F.lower("term").alias("text"))
               .agg(F.min(F.struct("term_id", "term")).alias("first"))
               .select("first.term_id", F.col("first.term").alias("skill"), "text", term_pattern(F.col("text")).alias("pattern")))
    dictionary = entries.agg(F.array_sort(F.collect_list(F.struct("term_id", "skill", "text", "pattern")))).scalar()
    # The text is lowered once, in its own projection.
    lowered = jobs.select("*", F.lower(F.coalesce("job_description", F.lit(""))).alias("_text"),
                          dictionary.alias("_dictionary"))
    found = F.filter("_dictionary", lambda t: match_term(F.col("_text"), t["text"], t["pattern"]))
    return with_computed(lowered, "_matches", found).drop("_text", "_dictionary")


def extract_skills(jobs: DataFrame, terms: DataFrame) -> DataFrame:
    """Add ``skills_found`` to every job: the ``terms`` (term_id, term) that
    match, each once, in dictionary order (an empty list when nothing matches)."""
    return _with_matches(jobs, terms).withColumn("skills_found", F.col("_matches.skill")).drop("_matches")


def unnest(df: DataFrame, items: Column | str, name: str, *keep: Column | str) -> DataFrame:
    """One row per element of ``items`` (no row for an empty list), with the
    ``keep`` columns.

    Written as ``explode_outer`` plus a NULL filter on the produced column:
    for a plain ``explode`` Catalyst infers ``size(items) > 0`` and pushes it
    below the projection that computes ``items``, which would evaluate the
    whole tagging expression twice per row. The lists never hold NULL, so the
    result is the same.
    """
    items = F.col(items) if isinstance(items, str) else items
    return (df.select(*keep, F.explode_outer(items).alias(name))
              .where(F.col(name).isNotNull()))


def build_job_skills(tagged: DataFrame) -> DataFrame:
    """One row per (job, matched skill); jobs with no match give no row."""
    rows = unnest(tagged, "skills_found", "skill",
                  F.col("id").alias("job_id"), "job_title", "company_name", "role_searched")
    return rows.select("job_id", "job_title", "company_name", "skill", "role_searched")


def tag_terms(jobs: DataFrame, terms: DataFrame) -> DataFrame:
    """(job_id, term_id, skill) for every match of the ``terms``."""
    return (unnest(_with_matches(jobs, terms), "_matches", "m", F.col("id").alias("job_id"))
            .select("job_id", "m.term_id", "m.skill"))
