"""What costly steps repeat, move and store, on a few postings made up for these tests."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from jobsight import schemas
from jobsight.operators.history import merge_versions, versions_view
from jobsight.operators.pairs import association_rules
from jobsight.operators.skills import extract_skills
from jobsight.plans.market import missing_skill_terms
from jobsight.plans.outlook import learning_path
from jobsight.plans.skill_insights import untagged_jobs

START = dt.datetime(2025, 1, 5, 9, 0)


@pytest.fixture(scope="module")
def make(spark):
    def rows(*given):
        """Postings with ids from 1, each with a link of its own, from columns by name."""
        usual = {"role_searched": "Data Engineer", "created_at": START}
        return spark.createDataFrame([tuple({**usual, "id": i, "job_apply_link": str(i), **columns}.get(f.name) for f in schemas.RAW_JOBS)
                                      for i, columns in enumerate(given, 1)], schemas.RAW_JOBS)
    return rows


def plan_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def stored_bytes(spark) -> int:
    root = spark.conf.get("spark.checkpoint.dir")
    return sum(os.path.getsize(os.path.join(folder, f)) for folder, _, files in os.walk(root) for f in files)


def test_terms_are_looked_up_once_for_each_candidate(spark, make):
    terms = spark.createDataFrame([(1, "sql", "l", True)], schemas.SKILL_TERMS)
    plan = plan_of(missing_skill_terms(make({"job_description": "sql dbt"}), terms))
    assert "RLIKE" in plan[:plan.index("Aggregate")]


def test_filters_on_skills_dont_tag_again(make, terms):
    tagged = extract_skills(make({"job_description": "SQL"}, {"job_description": "none"}, {}), terms)
    assert plan_of(tagged.where("size(skills_found) = 0")).count("RLIKE") == 1
    assert plan_of(untagged_jobs(tagged)).count("lower(coalesce") == 1
    assert [tuple(r) for r in untagged_jobs(tagged).orderBy("id").collect()] == [
        (2, "Data Engineer", "no_match"), (3, "Data Engineer", "no_description")]
    assert [r["skill"] for r in learning_path(tagged).collect()] == ["sql"]


def test_rules_tag_the_jobs_once(make, terms):
    rules = association_rules(extract_skills(make({"job_description": "SQL, Python"}, {"job_description": "SQL"}), terms))
    assert "RLIKE" not in plan_of(rules)
    assert {tuple(r) for r in rules.collect()} == {("sql", "python", 1, 0.5, 0.5, 1.0), ("python", "sql", 1, 0.5, 1.0, 1.0)}


def test_versions_keep_digests_of_the_values(make):
    values = [("a", "bc"), ("ab", "c"), ("ab", "c"), ("abc", None), ("abc", ""), (None, "abc")]
    rows = make(*[{"job_apply_link": "x", "job_title": t, "company_name": c, "job_description": "long " * 1000} for t, c in values])
    state = merge_versions(merge_versions(None, rows.where("id < 3")), rows.where("id >= 3"))
    assert [r[1:4] for r in versions_view(state).orderBy("version").collect()] == [(1, 1, 1), (2, 2, 2), (3, 4, 1), (4, 5, 1), (5, 6, 1)]
    assert {r[0] for r in state.selectExpr("octet_length(_t)").collect()} == {32}
